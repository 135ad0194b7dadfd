-- Share of orders cancelled per payment method of the order's first event.
WITH o AS (SELECT order_id, arg_min(payment_method, (occurred_at, seq)) AS payment_method, count(*) AS n,
                  max(CASE WHEN event_type = 'order_cancelled' THEN 1 ELSE 0 END) AS c
           FROM event_store GROUP BY order_id)
SELECT payment_method, count(*) AS orders, sum(c) AS cancelled_orders,
       sum(c) / count(*) AS cancelled_share, sum(n) / count(*) AS events_per_order
FROM o GROUP BY payment_method
