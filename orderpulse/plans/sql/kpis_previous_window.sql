-- KPIs of the 60-minute window before the one ending at 2026-05-13 20:30 UTC.
WITH w AS (
  SELECT event_type, amount_mad
  FROM event_store
  WHERE date_trunc('minute', occurred_at AT TIME ZONE 'UTC')
        BETWEEN TIMESTAMP '2026-05-13 18:31:00' AND TIMESTAMP '2026-05-13 19:30:00'
), t AS (
  SELECT coalesce(sum(amount_mad) FILTER (WHERE event_type = 'order_paid'), 0) AS revenue,
         count(*) FILTER (WHERE event_type = 'order_placed') AS orders,
         count(*) FILTER (WHERE event_type = 'order_paid') AS paid_orders,
         count(*) FILTER (WHERE event_type = 'order_shipped') AS shipped_orders,
         count(*) FILTER (WHERE event_type = 'order_cancelled') AS cancelled_orders
  FROM w
)
SELECT CAST(round_even(revenue, 2) AS DOUBLE) AS revenue_mad, orders, paid_orders, shipped_orders,
       cancelled_orders,
       CASE WHEN paid_orders > 0 THEN round_even(CAST(revenue AS DECIMAL(38, 10)) / paid_orders, 2) END
         AS average_order_value_mad,
       CASE WHEN orders > 0 THEN round_even(CAST(cancelled_orders AS DECIMAL(38, 10)) / orders, 4) END
         AS cancellation_rate
FROM t
