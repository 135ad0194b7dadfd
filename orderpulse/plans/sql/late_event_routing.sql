-- Route each delivery with an event time by its lag behind arrival.
WITH one AS (SELECT *, row_number() OVER (PARTITION BY stream_offset) AS k FROM order_events WHERE occurred_at IS NOT NULL)
SELECT stream_offset, (epoch_us(ingested_at) - epoch_us(occurred_at)) / 1e6 AS lag_seconds,
       CASE WHEN occurred_at < ingested_at - INTERVAL 7 DAY THEN 'too_old'
            WHEN occurred_at > ingested_at + INTERVAL 300 SECOND THEN 'too_far_ahead' ELSE 'accepted' END AS route,
       CASE WHEN occurred_at >= ingested_at - INTERVAL 7 DAY AND occurred_at <= ingested_at + INTERVAL 300 SECOND
            THEN date_trunc('minute', occurred_at AT TIME ZONE 'UTC') END AS bucket
FROM one WHERE k = 1
