-- Counts and amounts per dimension value and type in the window 19:31..20:30 of 2026-05-13 UTC.
WITH w AS (
  SELECT * FROM event_store
  WHERE date_trunc('minute', occurred_at AT TIME ZONE 'UTC')
        BETWEEN TIMESTAMP '2026-05-13 19:31:00' AND TIMESTAMP '2026-05-13 20:30:00'
), long AS (
  SELECT 'category' AS dimension, category AS dim_value, event_type, amount_mad FROM w
  UNION ALL SELECT 'city', city, event_type, amount_mad FROM w
  UNION ALL SELECT 'payment_method', payment_method, event_type, amount_mad FROM w
)
SELECT dimension, dim_value, event_type, count(*) AS event_count,
       CAST(sum(amount_mad) AS DECIMAL(18, 2)) AS amount_sum
FROM long GROUP BY dimension, dim_value, event_type
