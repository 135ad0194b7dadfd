-- Daily line-item buckets overall, by return flag and by line status.
WITH l AS (SELECT CAST(l_shipdate AS DATE) AS bucket, * FROM lineitem WHERE l_shipdate IS NOT NULL)
SELECT 'all' AS dimension, bucket, '' AS dim_value, count(*) AS line_count, sum(l_extendedprice) AS amount_sum
FROM l GROUP BY bucket
UNION ALL
SELECT 'returnflag', bucket, l_returnflag, count(*), sum(l_extendedprice) FROM l GROUP BY bucket, l_returnflag
UNION ALL
SELECT 'linestatus', bucket, l_linestatus, count(*), sum(l_extendedprice) FROM l GROUP BY bucket, l_linestatus
