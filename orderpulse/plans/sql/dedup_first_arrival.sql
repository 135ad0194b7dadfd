-- One row per exact (event_id, occurred_at) with its first arrival and delivery counts.
SELECT event_id, occurred_at, arg_min(stream_offset, (ingested_at, stream_offset)) AS first_offset,
       min(ingested_at) AS first_ingested_at, count(*) AS deliveries, count(DISTINCT stream_offset) AS distinct_offsets
FROM order_events WHERE occurred_at IS NOT NULL GROUP BY event_id, occurred_at
