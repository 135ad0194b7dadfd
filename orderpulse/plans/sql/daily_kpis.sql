-- Headline KPIs per UTC day of event time.
WITH t AS (
  SELECT CAST(occurred_at AT TIME ZONE 'UTC' AS DATE) AS day,
         coalesce(sum(amount_mad) FILTER (WHERE event_type = 'order_paid'), 0) AS revenue,
         count(*) FILTER (WHERE event_type = 'order_placed') AS orders,
         count(*) FILTER (WHERE event_type = 'order_paid') AS paid_orders,
         count(*) FILTER (WHERE event_type = 'order_shipped') AS shipped_orders,
         count(*) FILTER (WHERE event_type = 'order_cancelled') AS cancelled_orders
  FROM event_store GROUP BY 1
)
SELECT day, CAST(round_even(revenue, 2) AS DOUBLE) AS revenue_mad, orders, paid_orders, shipped_orders, cancelled_orders,
       CASE WHEN paid_orders > 0 THEN round_even(CAST(revenue AS DECIMAL(38, 10)) / paid_orders, 2) END AS average_order_value_mad,
       CASE WHEN orders > 0 THEN round_even(CAST(cancelled_orders AS DECIMAL(38, 10)) / orders, 4) END AS cancellation_rate
FROM t
