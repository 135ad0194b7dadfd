-- One row per UTC day partition of the store.
SELECT CAST(occurred_at AT TIME ZONE 'UTC' AS DATE) AS day,
       strftime(CAST(occurred_at AT TIME ZONE 'UTC' AS DATE), '%Y%m%d') AS label,
       count(*) AS row_count, min(seq) AS min_seq, max(seq) AS max_seq,
       min(occurred_at) AS first_occurred_at, max(occurred_at) AS last_occurred_at,
       count(*) FILTER (WHERE ingested_at > occurred_at + INTERVAL 24 HOUR) AS late_rows
FROM event_store GROUP BY 1, 2
