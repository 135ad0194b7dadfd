-- Stored dead letters by reason, failing field and error type.
WITH e AS (
  SELECT id, reason, unnest(CASE WHEN len(errors) = 0 THEN [NULL] ELSE errors END) AS entry
  FROM dead_letter_archive
)
SELECT reason, coalesce(array_to_string(entry.loc, '.'), '') AS field, coalesce(entry.type, '') AS error_type,
       count(entry) AS error_count, count(DISTINCT id) AS dead_letter_count
FROM e GROUP BY 1, 2, 3
