"""DuckDB statement stating which records are malformed (views: click_log, rating_lines, broker_messages)."""

MALFORMED_RECORDS_SQL = r"""
WITH c AS (SELECT value, regexp_extract_all(value, '[^ \t\n\r\f\x0B]+') AS f FROM click_log),
r AS (
  SELECT value, CASE WHEN contains(value, chr(9)) THEN string_split(value, chr(9)) ELSE string_split(value, '::') END AS f
  FROM rating_lines
),
m AS (
  SELECT topic, decode(value) AS value, string_split(decode(value), ',') AS f,
    string_split(regexp_replace(decode(value), ',+$', ''), ',') AS t,
    CASE WHEN json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT' THEN decode(value) END AS j
  FROM broker_messages
),
checked AS (
  SELECT 'click_log' AS source, value, len(f) = 6 AND regexp_full_match(f[4], '-?[0-9]+') AND regexp_full_match(f[5], '-?[0-9]+')
    AND TRY_CAST(f[4] AS INTEGER) IS NOT NULL AND TRY_CAST(f[5] AS INTEGER) IS NOT NULL AS ok FROM c
  UNION ALL
  SELECT 'rating_lines', value, len(f) = 4 AND regexp_full_match(f[3], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
    AND regexp_full_match(f[4], '[+-]?[0-9]+') AND TRY_CAST(f[4] AS BIGINT) IS NOT NULL FROM r
  UNION ALL
  SELECT topic, value, CASE topic
      WHEN 'search-log' THEN len(t) = 4
      WHEN 'station-log' THEN len(f) = 6 AND regexp_full_match(f[5], '[+-]?[0-9]+') AND regexp_full_match(f[6], '[+-]?[0-9]+')
        AND TRY_CAST(f[5] AS BIGINT) IS NOT NULL AND TRY_CAST(f[6] AS BIGINT) IS NOT NULL
      WHEN 'word-lines' THEN len(t) = 2 AND try_strptime(t[1], '%Y-%m-%d %H:%M:%S') IS NOT NULL
      WHEN 'order-events' THEN j IS NOT NULL AND json_extract_string(j, '$.orderId') IS NOT NULL
      ELSE j IS NOT NULL END
  FROM m WHERE topic IN ('search-log', 'station-log', 'word-lines', 'order-events', 'device-signal', 'user-events')
)
SELECT source, value FROM checked WHERE ok IS NOT TRUE
"""
