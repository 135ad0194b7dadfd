-- Alert rule inputs at every minute tick of 2026-05-04 00:00 .. 2026-05-13 23:59 UTC (w = 5).
WITH ticks AS (
  SELECT unnest(generate_series(TIMESTAMP '2026-05-04 00:00:00', TIMESTAMP '2026-05-13 23:59:00',
                                INTERVAL 1 MINUTE)) AS tick
), e AS (
  SELECT date_trunc('minute', occurred_at AT TIME ZONE 'UTC') AS b, ingested_at AT TIME ZONE 'UTC' AS ing,
         event_type, amount_mad
  FROM event_store
), d AS (SELECT received_at AT TIME ZONE 'UTC' AS rec FROM dead_letter_archive),
ev AS (
  SELECT t.tick,
         count(*) FILTER (WHERE e.event_type = 'order_placed' AND e.b BETWEEN t.tick - INTERVAL 4 MINUTE AND t.tick) AS placed,
         count(*) FILTER (WHERE e.event_type = 'order_cancelled' AND e.b BETWEEN t.tick - INTERVAL 4 MINUTE AND t.tick) AS cancelled,
         coalesce(sum(e.amount_mad) FILTER (WHERE e.event_type = 'order_paid' AND e.b >= t.tick - INTERVAL 5 MINUTE AND e.b < t.tick), 0) AS cur,
         coalesce(sum(e.amount_mad) FILTER (WHERE e.event_type = 'order_paid' AND e.b >= t.tick - INTERVAL 10 MINUTE AND e.b < t.tick - INTERVAL 5 MINUTE), 0) AS prev,
         count(*) FILTER (WHERE e.ing >= t.tick - INTERVAL 4 MINUTE) AS accepted,
         max(e.ing) AS newest
  FROM ticks t LEFT JOIN e ON e.ing <= t.tick
  GROUP BY t.tick
), dl AS (
  SELECT t.tick, count(d.rec) AS rejected
  FROM ticks t LEFT JOIN d ON d.rec <= t.tick AND d.rec >= t.tick - INTERVAL 4 MINUTE
  GROUP BY t.tick
)
SELECT ev.tick, placed, cancelled, CAST(cur AS DECIMAL(18, 2)) AS revenue_current_mad,
       CAST(prev AS DECIMAL(18, 2)) AS revenue_previous_mad, accepted, rejected,
       (epoch_us(ev.tick) - epoch_us(newest)) / 1e6 AS seconds_since_last_commit
FROM ev JOIN dl USING (tick)
