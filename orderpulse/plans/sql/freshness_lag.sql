-- Newest committed event time as of 2026-05-13 20:30 UTC and its lag in ms.
WITH n AS (
  SELECT max(occurred_at AT TIME ZONE 'UTC') AS newest FROM event_store
  WHERE ingested_at AT TIME ZONE 'UTC' <= TIMESTAMP '2026-05-13 20:30:00'
)
SELECT newest AS newest_event_at,
       round_even((epoch_us(TIMESTAMP '2026-05-13 20:30:00') - epoch_us(newest)) / 1000.0, 1) AS freshness_lag_ms
FROM n
