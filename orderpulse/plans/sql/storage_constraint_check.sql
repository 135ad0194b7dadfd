-- Deliveries that would break storage constraints, one row per stream offset.
WITH one AS (SELECT *, row_number() OVER (PARTITION BY stream_offset) AS k FROM order_events),
v AS (
  SELECT stream_offset, list_sort(list_filter([
    CASE WHEN amount_mad IS NULL OR amount_mad <= 0 THEN 'amount_mad' END,
    CASE WHEN category IS NULL THEN 'category' END,
    CASE WHEN city IS NULL THEN 'city' END,
    CASE WHEN customer_id IS NULL THEN 'customer_id' END,
    CASE WHEN event_id IS NULL THEN 'event_id' END,
    CASE WHEN event_type IS NULL OR event_type NOT IN ('order_placed', 'order_paid', 'order_shipped', 'order_cancelled') THEN 'event_type' END,
    CASE WHEN ingested_at IS NULL THEN 'ingested_at' END,
    CASE WHEN occurred_at IS NULL THEN 'occurred_at' END,
    CASE WHEN order_id IS NULL THEN 'order_id' END,
    CASE WHEN payment_method IS NULL THEN 'payment_method' END,
    CASE WHEN stream_offset IS NULL THEN 'stream_offset' END
  ], lambda x: x IS NOT NULL)) AS violated
  FROM one WHERE k = 1
)
SELECT stream_offset, violated, 'database_rejected' AS reason FROM v WHERE len(violated) > 0
