-- Average events per order and share of cancelled orders.
WITH o AS (SELECT order_id, count(*) AS n, max(CASE WHEN event_type = 'order_cancelled' THEN 1 ELSE 0 END) AS c
           FROM event_store GROUP BY order_id)
SELECT count(*) AS orders, coalesce(sum(n), 0) AS events,
       CASE WHEN count(*) > 0 THEN sum(n) / count(*) END AS events_per_order,
       coalesce(sum(c), 0) AS cancelled_orders,
       CASE WHEN count(*) > 0 THEN sum(c) / count(*) END AS cancelled_share
FROM o
