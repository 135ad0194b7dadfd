-- Event counts and exact amounts per type in the window 19:31..20:30 of 2026-05-13 UTC.
SELECT event_type, count(*) AS event_count, CAST(sum(amount_mad) AS DECIMAL(18, 2)) AS amount_sum
FROM event_store
WHERE date_trunc('minute', occurred_at AT TIME ZONE 'UTC')
      BETWEEN TIMESTAMP '2026-05-13 19:31:00' AND TIMESTAMP '2026-05-13 20:30:00'
GROUP BY event_type
