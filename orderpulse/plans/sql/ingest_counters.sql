-- Overall counters of the typed stream.
WITH checked AS (
  SELECT o.*,
    list_sort(list_filter([
      CASE WHEN NOT coalesce(regexp_full_match(event_id, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}'), false) THEN 'event_id' END,
      CASE WHEN NOT coalesce(regexp_full_match(order_id, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}'), false) THEN 'order_id' END,
      CASE WHEN NOT coalesce(event_type IN ('order_placed', 'order_paid', 'order_shipped', 'order_cancelled'), false) THEN 'event_type' END,
      CASE WHEN NOT coalesce(occurred_at >= ingested_at - INTERVAL 7 DAY AND occurred_at <= ingested_at + INTERVAL 300 SECOND, false) THEN 'occurred_at' END,
      CASE WHEN NOT coalesce(amount_mad > 0 AND amount_mad <= 1000000, false) THEN 'amount_mad' END,
      CASE WHEN NOT coalesce(category IN ('electronics', 'fashion', 'home', 'beauty', 'grocery', 'sports', 'books', 'toys'), false) THEN 'category' END,
      CASE WHEN NOT coalesce(length(regexp_replace(city, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) BETWEEN 1 AND 64, false) THEN 'city' END,
      CASE WHEN NOT coalesce(payment_method IN ('card', 'cash_on_delivery', 'bank_transfer', 'wallet'), false) THEN 'payment_method' END,
      CASE WHEN NOT coalesce(length(regexp_replace(customer_id, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) BETWEEN 1 AND 64, false) THEN 'customer_id' END
    ], lambda x: x IS NOT NULL)) AS failed_fields
  FROM order_events o
), stored AS (
  SELECT lower(event_id) AS event_id, lower(order_id) AS order_id, event_type, occurred_at, amount_mad, category,
         regexp_replace(city, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS city, payment_method,
         regexp_replace(customer_id, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS customer_id, ingested_at,
         CAST(occurred_at AT TIME ZONE 'UTC' AS DATE) AS day, stream_offset,
         row_number() OVER (PARTITION BY lower(event_id), occurred_at ORDER BY ingested_at, stream_offset) AS rn
  FROM checked WHERE len(failed_fields) = 0
)
SELECT (SELECT count(*) FROM order_events) AS deliveries,
       (SELECT count(*) FROM checked WHERE len(failed_fields) = 0) AS valid,
       (SELECT count(*) FROM stored WHERE rn = 1) AS inserted,
       (SELECT count(*) FROM checked WHERE len(failed_fields) = 0) - (SELECT count(*) FROM stored WHERE rn = 1) AS duplicates,
       (SELECT count(*) FROM order_events) - (SELECT count(*) FROM checked WHERE len(failed_fields) = 0) AS rejected
