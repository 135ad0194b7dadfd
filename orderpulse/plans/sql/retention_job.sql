-- Rows removed and kept per table for now = 2026-05-14 00:00 UTC (cutoff 2026-05-06 00:00).
SELECT 'event_store' AS table_name,
       count(*) FILTER (WHERE CAST(CAST(occurred_at AT TIME ZONE 'UTC' AS DATE) AS TIMESTAMP) + INTERVAL 1 DAY
                              <= TIMESTAMP '2026-05-06 00:00:00') AS rows_removed,
       count(*) FILTER (WHERE CAST(CAST(occurred_at AT TIME ZONE 'UTC' AS DATE) AS TIMESTAMP) + INTERVAL 1 DAY
                              > TIMESTAMP '2026-05-06 00:00:00') AS rows_kept
FROM event_store
UNION ALL
SELECT 'dead_letter_archive',
       count(*) FILTER (WHERE received_at AT TIME ZONE 'UTC' < TIMESTAMP '2026-05-06 00:00:00'),
       count(*) FILTER (WHERE received_at AT TIME ZONE 'UTC' >= TIMESTAMP '2026-05-06 00:00:00')
FROM dead_letter_archive
