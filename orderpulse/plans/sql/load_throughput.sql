-- Per run throughput and outcomes.
WITH a AS (SELECT * FROM batch_acks WHERE http_status = 202 AND through_seq IS NOT NULL),
m AS (
  SELECT a.ack_id, a.run_id, min(f.received_at) AS covered_at
  FROM a LEFT JOIN snapshot_frames f
    ON f.run_id = a.run_id AND f.through_seq >= a.through_seq AND f.received_at >= a.acked_at
  GROUP BY a.ack_id, a.run_id
),
n AS (SELECT run_id, count(*) FILTER (WHERE covered_at IS NULL) AS never_seen FROM m GROUP BY run_id),
r AS (
  SELECT run_id, count(*) AS batches, coalesce(sum(accepted) FILTER (WHERE http_status = 202), 0) AS accepted_events,
         (epoch_us(max(acked_at)) - epoch_us(min(sent_at))) / 1e6 AS duration_s,
         count(*) FILTER (WHERE http_status = 429) AS throttled,
         count(*) FILTER (WHERE http_status = 503 OR http_status IS NULL) AS errors
  FROM batch_acks GROUP BY run_id
)
SELECT r.run_id, batches, accepted_events, duration_s,
       CASE WHEN duration_s > 0 THEN round_even(accepted_events / duration_s, 1) END AS events_per_second,
       throttled, errors, coalesce(n.never_seen, 0) AS never_seen
FROM r LEFT JOIN n USING (run_id)
