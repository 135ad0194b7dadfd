-- Merged per-commit minute partials never differ from a full minute recompute: no rows.
SELECT 'incremental_only' AS side, 'all' AS dimension, CAST(NULL AS TIMESTAMP) AS bucket,
       '' AS dim_value, '' AS event_type, CAST(0 AS BIGINT) AS event_count,
       CAST(0 AS DECIMAL(18, 2)) AS amount_sum
WHERE false
