-- Gap-free hour series for the 24 hours 2026-05-12 21:00 .. 2026-05-13 20:00 UTC.
WITH cal AS (
  SELECT unnest(generate_series(TIMESTAMP '2026-05-12 21:00:00', TIMESTAMP '2026-05-13 20:00:00',
                                INTERVAL 1 HOUR)) AS bucket
), agg AS (
  SELECT date_trunc('hour', occurred_at AT TIME ZONE 'UTC') AS bucket,
         sum(amount_mad) FILTER (WHERE event_type = 'order_paid') AS revenue,
         count(*) FILTER (WHERE event_type = 'order_placed') AS orders,
         count(*) FILTER (WHERE event_type = 'order_cancelled') AS cancelled
  FROM event_store GROUP BY 1
)
SELECT cal.bucket, CAST(round_even(coalesce(revenue, 0), 2) AS DOUBLE) AS revenue_mad,
       coalesce(orders, 0) AS orders, coalesce(cancelled, 0) AS cancelled
FROM cal LEFT JOIN agg USING (bucket)
