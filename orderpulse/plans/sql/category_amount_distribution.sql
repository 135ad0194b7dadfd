-- Per category over placed orders: share, median amount, sample sd of log amounts.
SELECT category, count(*) AS orders, count(*) / sum(count(*)) OVER () AS share,
       quantile_cont(CAST(amount_mad AS DOUBLE), 0.5) AS median_mad,
       CASE WHEN count(*) >= 2 THEN stddev_samp(ln(CAST(amount_mad AS DOUBLE))) END AS log_sd
FROM event_store WHERE event_type = 'order_placed' GROUP BY category
