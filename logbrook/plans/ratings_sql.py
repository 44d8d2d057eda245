"""DuckDB statements stating what the rating jobs return (view: rating_lines)."""

# Means are rounded half-up in exact integer arithmetic (values carry at most 8 decimals).

PARSED_RATINGS_SQL = r"""
WITH s AS (
  SELECT CASE WHEN contains(value, chr(9)) THEN string_split(value, chr(9)) ELSE string_split(value, '::') END AS f
  FROM rating_lines
)
SELECT f[1] AS user_id, f[2] AS item_id, TRY_CAST(f[3] AS DOUBLE) AS rating, TRY_CAST(f[4] AS BIGINT) AS ts
FROM s
WHERE len(f) = 4 AND regexp_full_match(f[3], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
  AND regexp_full_match(f[4], '[+-]?[0-9]+') AND TRY_CAST(f[4] AS BIGINT) IS NOT NULL
"""

TOP_RATED_SQL = f"""
SELECT item_id, CASE WHEN count(rating) > 0 THEN CAST((2 * sum(CAST(round(rating * 100000000) AS HUGEINT)) + 1000000 * count(rating)) // (2000000 * count(rating)) AS DOUBLE) / 100 END AS avg_rating, count(*) AS cnt_rating
FROM ({PARSED_RATINGS_SQL}) GROUP BY item_id HAVING count(*) >= 2000
ORDER BY avg_rating DESC, cnt_rating DESC, item_id LIMIT 10
"""
