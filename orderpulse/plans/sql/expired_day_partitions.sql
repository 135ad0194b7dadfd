-- UTC days of stored events, expired when the day ends at or before 2026-05-06 00:00 (now - 8 days).
SELECT CAST(occurred_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS row_count,
       CAST(CAST(occurred_at AT TIME ZONE 'UTC' AS DATE) AS TIMESTAMP) + INTERVAL 1 DAY
         <= TIMESTAMP '2026-05-06 00:00:00' AS expired
FROM event_store GROUP BY 1
