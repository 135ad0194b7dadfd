-- Ranking of category values by paid revenue, placed orders, name in the window 19:31..20:30 UTC.
WITH w AS (
  SELECT category AS name, event_type, amount_mad FROM event_store
  WHERE date_trunc('minute', occurred_at AT TIME ZONE 'UTC')
        BETWEEN TIMESTAMP '2026-05-13 19:31:00' AND TIMESTAMP '2026-05-13 20:30:00'
    AND event_type IN ('order_paid', 'order_placed')
), g AS (
  SELECT name, coalesce(sum(amount_mad) FILTER (WHERE event_type = 'order_paid'), 0) AS revenue,
         count(*) FILTER (WHERE event_type = 'order_placed') AS orders
  FROM w GROUP BY name
)
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, orders DESC, name COLLATE C ASC) AS INTEGER) AS rank,
       name, CAST(round_even(revenue, 2) AS DOUBLE) AS revenue_mad, orders
FROM g
