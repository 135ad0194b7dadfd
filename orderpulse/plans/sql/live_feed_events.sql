-- The 30 newest committed events as of 2026-05-13 20:30 UTC.
SELECT CAST(row_number() OVER (ORDER BY seq DESC) AS INTEGER) AS position, event_id, order_id, event_type,
       occurred_at, CAST(amount_mad AS DOUBLE) AS amount_mad, category, city, payment_method
FROM event_store WHERE ingested_at AT TIME ZONE 'UTC' <= TIMESTAMP '2026-05-13 20:30:00'
ORDER BY seq DESC LIMIT 30
