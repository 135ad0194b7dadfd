-- Key checks of the event store.
WITH per_id AS (SELECT event_id, count(DISTINCT occurred_at) AS times FROM event_store GROUP BY event_id)
SELECT (SELECT count(*) FROM event_store) AS row_count,
       (SELECT count(*) FROM (SELECT DISTINCT event_id, occurred_at FROM event_store)) AS distinct_keys,
       (SELECT count(DISTINCT event_id) FROM event_store) AS distinct_event_ids,
       (SELECT count(DISTINCT seq) FROM event_store) AS distinct_seq,
       (SELECT count(*) FROM per_id WHERE times > 1) AS reused_ids,
       (SELECT max(seq) FROM event_store) AS max_seq
