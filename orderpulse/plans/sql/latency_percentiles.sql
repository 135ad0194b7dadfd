-- Ack and end-to-end latency percentiles per run.
WITH a AS (SELECT * FROM batch_acks WHERE http_status = 202 AND through_seq IS NOT NULL),
m AS (
  SELECT a.ack_id, a.run_id, a.sent_at, min(f.received_at) AS covered_at
  FROM a LEFT JOIN snapshot_frames f
    ON f.run_id = a.run_id AND f.through_seq >= a.through_seq AND f.received_at >= a.acked_at
  GROUP BY a.ack_id, a.run_id, a.sent_at
),
s AS (
  SELECT run_id, 'ack_ms' AS metric, (epoch_us(acked_at) - epoch_us(sent_at)) / 1000.0 AS ms
  FROM batch_acks WHERE http_status = 202 AND acked_at IS NOT NULL
  UNION ALL
  SELECT run_id, 'end_to_end_ms', (epoch_us(covered_at) - epoch_us(sent_at)) / 1000.0 FROM m WHERE covered_at IS NOT NULL
),
g AS (SELECT DISTINCT run_id, metric FROM (SELECT run_id FROM batch_acks), (VALUES ('ack_ms'), ('end_to_end_ms')) v(metric))
SELECT g.run_id, g.metric, count(s.ms) AS samples,
       round_even(quantile_cont(s.ms, 0.5), 1) AS p50, round_even(quantile_cont(s.ms, 0.95), 1) AS p95,
       round_even(quantile_cont(s.ms, 0.99), 1) AS p99, round_even(max(s.ms), 1) AS max_ms
FROM g LEFT JOIN s USING (run_id, metric) GROUP BY g.run_id, g.metric
