-- The store copied with its UTC day of event time.
SELECT seq, event_id, order_id, event_type, occurred_at, ingested_at, amount_mad, category, city,
       payment_method, customer_id, CAST(occurred_at AT TIME ZONE 'UTC' AS DATE) AS day
FROM event_store
