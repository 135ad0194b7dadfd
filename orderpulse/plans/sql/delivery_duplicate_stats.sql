-- Per ingest minute: received deliveries, first arrivals and duplicates.
WITH r AS (SELECT *, row_number() OVER (PARTITION BY event_id, occurred_at ORDER BY ingested_at, stream_offset) AS rn
           FROM order_events WHERE occurred_at IS NOT NULL)
SELECT date_trunc('minute', ingested_at AT TIME ZONE 'UTC') AS minute_start, count(*) AS received,
       count(*) FILTER (WHERE rn = 1) AS inserted, count(*) FILTER (WHERE rn > 1) AS duplicates
FROM r GROUP BY 1
