-- First frame after the ack that covers each acknowledged batch.
WITH a AS (SELECT * FROM batch_acks WHERE http_status = 202 AND through_seq IS NOT NULL),
m AS (
  SELECT a.ack_id, a.run_id, a.sent_at,
         arg_min(f.frame_id, (f.received_at, f.frame_id)) AS frame_id, min(f.received_at) AS covered_at
  FROM a LEFT JOIN snapshot_frames f
    ON f.run_id = a.run_id AND f.through_seq >= a.through_seq AND f.received_at >= a.acked_at
  GROUP BY a.ack_id, a.run_id, a.sent_at
)
SELECT ack_id, run_id, frame_id, covered_at,
       (epoch_us(covered_at) - epoch_us(sent_at)) / 1000.0 AS end_to_end_ms
FROM m
