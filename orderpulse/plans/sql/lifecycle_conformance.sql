-- Lifecycle path and attribute consistency per order.
WITH o AS (
  SELECT order_id, CAST(count(*) AS INTEGER) AS events,
         list(event_type ORDER BY occurred_at, seq) AS types,
         arg_min(payment_method, (occurred_at, seq)) AS method,
         count(DISTINCT amount_mad) = 1 AND count(DISTINCT category) = 1 AND count(DISTINCT city) = 1
           AND count(DISTINCT payment_method) = 1 AS consistent
  FROM event_store GROUP BY order_id
)
SELECT order_id, events, types,
  CASE WHEN types = ['order_placed', 'order_cancelled'] THEN 'cancelled'
       WHEN types = ['order_placed', 'order_shipped', 'order_paid'] AND method = 'cash_on_delivery' THEN 'cash_on_delivery'
       WHEN types = ['order_placed', 'order_paid', 'order_shipped'] AND method <> 'cash_on_delivery' THEN 'prepaid'
       WHEN types = ['order_placed'] THEN 'incomplete'
       WHEN types = ['order_placed', 'order_shipped'] AND method = 'cash_on_delivery' THEN 'incomplete'
       WHEN types = ['order_placed', 'order_paid'] AND method <> 'cash_on_delivery' THEN 'incomplete'
       ELSE 'violation' END AS path,
  consistent
FROM o
