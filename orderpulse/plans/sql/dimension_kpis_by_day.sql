-- Revenue, orders and cancellation rate per day and dimension value.
WITH e AS (SELECT CAST(occurred_at AT TIME ZONE 'UTC' AS DATE) AS day, * FROM event_store),
long AS (
  SELECT day, 'category' AS dimension, category AS dim_value, event_type, amount_mad FROM e
  UNION ALL SELECT day, 'city', city, event_type, amount_mad FROM e
  UNION ALL SELECT day, 'payment_method', payment_method, event_type, amount_mad FROM e
), g AS (
  SELECT day, dimension, dim_value,
         coalesce(sum(amount_mad) FILTER (WHERE event_type = 'order_paid'), 0) AS revenue,
         count(*) FILTER (WHERE event_type = 'order_placed') AS orders,
         count(*) FILTER (WHERE event_type = 'order_cancelled') AS cancelled
  FROM long GROUP BY 1, 2, 3
)
SELECT day, dimension, dim_value, CAST(round_even(revenue, 2) AS DOUBLE) AS revenue_mad, orders, cancelled,
       CASE WHEN orders > 0 THEN round_even(CAST(cancelled AS DECIMAL(38, 10)) / orders, 4) END AS cancellation_rate
FROM g
