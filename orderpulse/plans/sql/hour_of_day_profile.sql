-- Placed orders per UTC hour of day, relative to the mean of the 24 hours.
WITH h AS (SELECT CAST(range AS INTEGER) AS hour_of_day FROM range(24)),
c AS (SELECT CAST(hour(occurred_at AT TIME ZONE 'UTC') AS INTEGER) AS hour_of_day, count(*) AS orders
      FROM event_store WHERE event_type = 'order_placed' GROUP BY 1),
d AS (SELECT h.hour_of_day, coalesce(c.orders, 0) AS orders FROM h LEFT JOIN c USING (hour_of_day))
SELECT hour_of_day, orders,
       CASE WHEN avg(orders) OVER () > 0 THEN orders / avg(orders) OVER () END AS relative
FROM d
