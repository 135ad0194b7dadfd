-- Four status rows with counts in the window 19:31..20:30 of 2026-05-13 UTC.
WITH s(position, status) AS (
  VALUES (1, 'order_placed'), (2, 'order_paid'), (3, 'order_shipped'), (4, 'order_cancelled')
), c AS (
  SELECT event_type, count(*) AS n FROM event_store
  WHERE date_trunc('minute', occurred_at AT TIME ZONE 'UTC')
        BETWEEN TIMESTAMP '2026-05-13 19:31:00' AND TIMESTAMP '2026-05-13 20:30:00'
  GROUP BY event_type
)
SELECT s.position, s.status, coalesce(c.n, 0) AS event_count
FROM s LEFT JOIN c ON c.event_type = s.status
