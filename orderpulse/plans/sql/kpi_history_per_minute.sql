-- Rolling 60-minute KPIs at every minute from 2026-05-04 00:00 to 2026-05-13 23:59 UTC.
WITH cal AS (
  SELECT unnest(generate_series(TIMESTAMP '2026-05-04 00:00:00', TIMESTAMP '2026-05-13 23:59:00',
                                INTERVAL 1 MINUTE)) AS minute_start
), m AS (
  SELECT date_trunc('minute', occurred_at AT TIME ZONE 'UTC') AS b,
         sum(amount_mad) FILTER (WHERE event_type = 'order_paid') AS rev,
         count(*) FILTER (WHERE event_type = 'order_placed') AS placed,
         count(*) FILTER (WHERE event_type = 'order_paid') AS paid,
         count(*) FILTER (WHERE event_type = 'order_cancelled') AS cancelled
  FROM event_store GROUP BY 1
), w AS (
  SELECT cal.minute_start, coalesce(sum(m.rev), 0) AS rev, coalesce(sum(m.placed), 0) AS orders,
         coalesce(sum(m.paid), 0) AS paid_orders, coalesce(sum(m.cancelled), 0) AS cancelled_orders
  FROM cal LEFT JOIN m ON m.b BETWEEN cal.minute_start - INTERVAL 59 MINUTE AND cal.minute_start
  GROUP BY cal.minute_start
)
SELECT minute_start, CAST(round_even(rev, 2) AS DOUBLE) AS revenue_mad, orders, paid_orders, cancelled_orders,
       CASE WHEN orders > 0 THEN round_even(CAST(cancelled_orders AS DECIMAL(38, 10)) / orders, 4) END AS cancellation_rate
FROM w
