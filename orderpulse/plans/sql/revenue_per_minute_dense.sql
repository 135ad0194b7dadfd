-- Gap-free minute series for 19:31..20:30 of 2026-05-13 UTC.
WITH cal AS (
  SELECT unnest(generate_series(TIMESTAMP '2026-05-13 19:31:00', TIMESTAMP '2026-05-13 20:30:00',
                                INTERVAL 1 MINUTE)) AS bucket
), agg AS (
  SELECT date_trunc('minute', occurred_at AT TIME ZONE 'UTC') AS bucket,
         sum(amount_mad) FILTER (WHERE event_type = 'order_paid') AS revenue,
         count(*) FILTER (WHERE event_type = 'order_placed') AS orders,
         count(*) FILTER (WHERE event_type = 'order_cancelled') AS cancelled
  FROM event_store GROUP BY 1
)
SELECT cal.bucket, CAST(round_even(coalesce(revenue, 0), 2) AS DOUBLE) AS revenue_mad,
       coalesce(orders, 0) AS orders, coalesce(cancelled, 0) AS cancelled
FROM cal LEFT JOIN agg USING (bucket)
