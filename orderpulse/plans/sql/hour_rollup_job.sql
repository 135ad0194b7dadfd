-- Per-hour buckets of all stored events for the four grouping sets.
WITH e AS (
  SELECT date_trunc('hour', occurred_at AT TIME ZONE 'UTC') AS bucket, * FROM event_store
)
SELECT 'all' AS dimension, bucket, '' AS dim_value, event_type, count(*) AS event_count,
       CAST(sum(amount_mad) AS DECIMAL(18, 2)) AS amount_sum FROM e GROUP BY bucket, event_type
UNION ALL
SELECT 'category', bucket, category, event_type, count(*), CAST(sum(amount_mad) AS DECIMAL(18, 2))
FROM e GROUP BY bucket, category, event_type
UNION ALL
SELECT 'city', bucket, city, event_type, count(*), CAST(sum(amount_mad) AS DECIMAL(18, 2))
FROM e GROUP BY bucket, city, event_type
UNION ALL
SELECT 'payment_method', bucket, payment_method, event_type, count(*), CAST(sum(amount_mad) AS DECIMAL(18, 2))
FROM e GROUP BY bucket, payment_method, event_type
