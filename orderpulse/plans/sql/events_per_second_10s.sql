-- Events per second over a sliding 10 s window, every second 20:00..20:30 of 2026-05-13 UTC.
WITH cal AS (
  SELECT unnest(generate_series(TIMESTAMP '2026-05-13 20:00:00', TIMESTAMP '2026-05-13 20:30:00',
                                INTERVAL 1 SECOND)) AS t
), s AS (SELECT min(ingested_at AT TIME ZONE 'UTC') AS start FROM event_store),
c AS (
  SELECT cal.t, count(e.ingested_at) AS events
  FROM cal LEFT JOIN event_store e
    ON e.ingested_at AT TIME ZONE 'UTC' > cal.t - INTERVAL 10 SECOND AND e.ingested_at AT TIME ZONE 'UTC' <= cal.t
  GROUP BY cal.t
)
SELECT c.t, c.events,
       CASE WHEN c.events = 0 THEN 0.0 ELSE round_even(c.events / least(10.0,
         greatest((epoch_us(c.t) - epoch_us(s.start)) / 1e6, 1.0)), 1) END AS events_per_second
FROM c, s
