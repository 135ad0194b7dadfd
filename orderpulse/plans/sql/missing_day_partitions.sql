-- Days 2026-05-07 .. 2026-05-16 without stored events.
SELECT CAST(d AS DATE) AS day
FROM unnest(generate_series(TIMESTAMP '2026-05-07 00:00:00', TIMESTAMP '2026-05-16 00:00:00', INTERVAL 1 DAY)) AS t(d)
WHERE CAST(d AS DATE) NOT IN (SELECT DISTINCT CAST(occurred_at AT TIME ZONE 'UTC' AS DATE) FROM event_store)
