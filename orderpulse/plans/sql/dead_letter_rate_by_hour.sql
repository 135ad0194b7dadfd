-- Share of incoming events rejected per UTC hour of arrival.
WITH u AS (
  SELECT date_trunc('hour', ingested_at AT TIME ZONE 'UTC') AS hour_start, 1 AS a, 0 AS r FROM event_store
  UNION ALL
  SELECT date_trunc('hour', received_at AT TIME ZONE 'UTC'), 0, 1 FROM dead_letter_archive
), g AS (SELECT hour_start, sum(a) AS accepted, sum(r) AS rejected FROM u GROUP BY 1)
SELECT hour_start, accepted, rejected,
       round_even(CAST(rejected AS DECIMAL(38, 10)) / (accepted + rejected), 4) AS dead_letter_rate
FROM g
