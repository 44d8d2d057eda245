"""DuckDB statements stating the final results of the topic jobs.

View: broker_messages (and ip_ranges for the search ETL). A stream's final
result over the whole dump equals these batch statements whatever the batch
boundaries.
"""

_TOPIC = """(SELECT "partition", "offset", "timestamp", decode(value) AS text FROM broker_messages WHERE topic = '{t}')"""

SEARCH_RECORDS_SQL = rf"""
WITH f AS (SELECT *, string_split(regexp_replace(text, ',+$', ''), ',') AS f FROM {_TOPIC.format(t='search-log')})
SELECT "partition" AS "partition", "offset" AS "offset", f[1] AS session_id, f[2] AS ip,
  CASE WHEN regexp_full_match(f[3], '[0-9]{{17}}') THEN try_strptime(f[3], '%Y%m%d%H%M%S%g') END AS search_time,
  f[4] AS keyword
FROM f WHERE len(f) = 4
"""

CALL_RECORDS_SQL = rf"""
WITH f AS (SELECT *, string_split(text, ',') AS f FROM {_TOPIC.format(t='station-log')})
SELECT "partition", "offset", f[1] AS station_id, f[2] AS caller, f[3] AS callee, f[4] AS status,
  epoch_ms(CAST(f[5] AS BIGINT)) AS call_time, CAST(f[6] AS BIGINT) AS duration_ms
FROM f
WHERE len(f) = 6 AND regexp_full_match(f[5], '[+-]?[0-9]+') AND regexp_full_match(f[6], '[+-]?[0-9]+')
  AND TRY_CAST(f[5] AS BIGINT) IS NOT NULL AND TRY_CAST(f[6] AS BIGINT) IS NOT NULL
"""

_VALID_OBJECT = "(json_valid(text) AND json_type(text) = 'OBJECT')"

DEVICE_FIELDS_SQL = f"""
SELECT "partition", "offset",
  json_extract_string(j, '$.device') AS device, json_extract_string(j, '$.deviceType') AS deviceType,
  json_extract_string(j, '$.signal') AS signal, json_extract_string(j, '$.time') AS time
FROM (SELECT *, CASE WHEN {_VALID_OBJECT} THEN text END AS j FROM {_TOPIC.format(t='device-signal')})
"""

SUCCESSFUL_CALLS_SQL = f"""
SELECT text AS value FROM {_TOPIC.format(t='station-log')}
WHERE len(string_split(text, ',')) = 6 AND string_split(text, ',')[4] = 'success'
"""

KEYWORD_TOTALS_SQL = f"""
WITH f AS (SELECT string_split(regexp_replace(text, ',+$', ''), ',') AS f FROM {_TOPIC.format(t='search-log')})
SELECT f[4] AS keyword, count(*) AS total FROM f WHERE len(f) = 4 GROUP BY 1
"""

FIRST_EVENTS_SQL = f"""
SELECT DISTINCT json_extract_string(j, '$.userID') AS userID,
  json_extract_string(j, '$.eventType') AS eventType, CAST(1 AS BIGINT) AS count
FROM (SELECT CASE WHEN {_VALID_OBJECT} THEN text END AS j FROM {_TOPIC.format(t='user-events')}) WHERE j IS NOT NULL
"""

DEVICE_STATS_SQL = f"""
WITH r AS (
  SELECT json_extract_string(j, '$.deviceType') AS deviceType,
    TRY_CAST(json_extract_string(j, '$.signal') AS DOUBLE) AS signal
  FROM (SELECT CASE WHEN {_VALID_OBJECT} THEN text END AS j FROM {_TOPIC.format(t='device-signal')}) WHERE j IS NOT NULL
)
SELECT deviceType, count(*) AS count_device,
  CAST((2 * sum(CAST(round(signal * 100000000) AS HUGEINT)) + 1000000 * count(*)) // (2000000 * count(*)) AS DOUBLE) / 100 AS avg_signal
FROM r WHERE signal IS NOT NULL AND NOT isnan(signal) AND signal > 30 GROUP BY deviceType
"""

WINDOW_WORD_COUNTS_SQL = rf"""
WITH f AS (SELECT string_split(regexp_replace(text, ',+$', ''), ',') AS f FROM {_TOPIC.format(t='word-lines')}),
t AS (SELECT try_strptime(f[1], '%Y-%m-%d %H:%M:%S') AS ts, f[2] AS words FROM f WHERE len(f) = 2),
w AS (SELECT ts, unnest(regexp_extract_all(words, '[^ \t\n\r\f\x0B]+')) AS word FROM t WHERE ts IS NOT NULL),
s AS (
  SELECT to_timestamp(floor(epoch(ts) / 5) * 5)::TIMESTAMP AS start, word FROM w
  UNION ALL
  SELECT to_timestamp(floor(epoch(ts) / 5) * 5 - 5)::TIMESTAMP AS start, word FROM w
)
SELECT start AS window_start, start + INTERVAL 10 SECOND AS window_end, word, count(*) AS count
FROM s GROUP BY start, word
"""

OFFSET_RANGES_SQL = """
SELECT topic, "partition", min("offset") AS from_offset, max("offset") + 1 AS until_offset, count(*) AS messages
FROM broker_messages GROUP BY topic, "partition"
"""

TOPIC_UNION_SQL = """
SELECT topic, decode(value) AS value FROM broker_messages WHERE topic IN ('search-log', 'station-log')
"""

SEARCH_ETL_LINES_SQL = rf"""
WITH f AS (SELECT string_split(regexp_replace(text, ',+$', ''), ',') AS f FROM {_TOPIC.format(t='search-log')}),
k AS (SELECT f, regexp_replace(f[2], '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g') AS _t FROM f WHERE len(f) = 4),
n AS (
  SELECT f,
    CASE WHEN regexp_full_match(_t, '[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+')
          AND TRY_CAST(split_part(_t, '.', 1) AS BIGINT) <= 255 AND TRY_CAST(split_part(_t, '.', 2) AS BIGINT) <= 255
          AND TRY_CAST(split_part(_t, '.', 3) AS BIGINT) <= 255 AND TRY_CAST(split_part(_t, '.', 4) AS BIGINT) <= 255
    THEN TRY_CAST(split_part(_t, '.', 1) AS BIGINT) * 16777216 + TRY_CAST(split_part(_t, '.', 2) AS BIGINT) * 65536
       + TRY_CAST(split_part(_t, '.', 3) AS BIGINT) * 256 + TRY_CAST(split_part(_t, '.', 4) AS BIGINT) END AS ipn
  FROM k
)
SELECT array_to_string(f, ',') || ',' || coalesce(split_part(r.region, '|', 3), 'unknown')
  || ',' || coalesce(split_part(r.region, '|', 4), 'unknown') AS value
FROM n LEFT JOIN ip_ranges r ON n.ipn BETWEEN r.ip_start AND r.ip_end
"""

KEYWORD_REGION_TOTALS_SQL = rf"""
WITH f AS (SELECT string_split(regexp_replace(text, ',+$', ''), ',') AS f FROM {_TOPIC.format(t='search-log')}),
k AS (SELECT f[4] AS keyword, regexp_replace(f[2], '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g') AS _t
      FROM f WHERE len(f) = 4),
n AS (
  SELECT keyword,
    CASE WHEN regexp_full_match(_t, '[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+')
          AND TRY_CAST(split_part(_t, '.', 1) AS BIGINT) <= 255 AND TRY_CAST(split_part(_t, '.', 2) AS BIGINT) <= 255
          AND TRY_CAST(split_part(_t, '.', 3) AS BIGINT) <= 255 AND TRY_CAST(split_part(_t, '.', 4) AS BIGINT) <= 255
    THEN TRY_CAST(split_part(_t, '.', 1) AS BIGINT) * 16777216 + TRY_CAST(split_part(_t, '.', 2) AS BIGINT) * 65536
       + TRY_CAST(split_part(_t, '.', 3) AS BIGINT) * 256 + TRY_CAST(split_part(_t, '.', 4) AS BIGINT) END AS ipn
  FROM k
)
SELECT coalesce(split_part(r.region, '|', 3), 'unknown') AS province, keyword, count(*) AS total
FROM n LEFT JOIN ip_ranges r ON n.ipn BETWEEN r.ip_start AND r.ip_end
GROUP BY 1, 2
"""

STATION_CALL_STATS_SQL = f"""
WITH c AS ({CALL_RECORDS_SQL})
SELECT time_bucket(INTERVAL 1 HOUR, call_time) AS window_start,
  time_bucket(INTERVAL 1 HOUR, call_time) + INTERVAL 1 HOUR AS window_end, station_id,
  count(*) AS calls, count(*) FILTER (WHERE lower(status) = 'success') AS successful,
  count(*) FILTER (WHERE lower(status) <> 'success') AS unsuccessful,
  CAST(coalesce(sum(duration_ms) FILTER (WHERE lower(status) = 'success'), 0) AS BIGINT) AS success_duration_ms
FROM c GROUP BY 1, 2, 3
"""

DEVICE_MINUTE_STATS_SQL = f"""
WITH r AS (
  SELECT json_extract_string(j, '$.deviceType') AS deviceType,
    TRY_CAST(json_extract_string(j, '$.signal') AS DOUBLE) AS signal,
    CASE WHEN regexp_full_match(json_extract_string(j, '$.time'), '[+-]?[0-9]+')
      THEN epoch_ms(TRY_CAST(json_extract_string(j, '$.time') AS BIGINT)) END AS t
  FROM (SELECT CASE WHEN {_VALID_OBJECT} THEN text END AS j FROM {_TOPIC.format(t='device-signal')}) WHERE j IS NOT NULL
)
SELECT time_bucket(INTERVAL 1 MINUTE, t) AS window_start, time_bucket(INTERVAL 1 MINUTE, t) + INTERVAL 1 MINUTE AS window_end,
  deviceType, count(*) AS readings,
  CAST((2 * sum(CAST(round(signal * 100000000) AS HUGEINT)) + 1000000 * count(*)) // (2000000 * count(*)) AS DOUBLE) / 100 AS avg_signal,
  max(signal) AS max_signal
FROM r WHERE signal IS NOT NULL AND NOT isnan(signal) AND t IS NOT NULL GROUP BY 1, 2, 3
"""

OVERDUE_ORDERS_SQL = f"""
WITH m AS (SELECT "timestamp" AS ts, "partition" AS p, "offset" AS o, CASE WHEN {_VALID_OBJECT} THEN text END AS j FROM {_TOPIC.format(t='order-events')}),
f AS (
  SELECT ts, p, o, json_extract_string(j, '$.orderId') AS id, json_extract_string(j, '$.userId') AS userId,
    TRY_CAST(json_extract_string(j, '$.orderStatus') AS INTEGER) AS status
  FROM m
),
k AS (SELECT * FROM f WHERE id IS NOT NULL AND status IS NOT NULL),
opened AS (SELECT id, userId, ts FROM k WHERE status = 0 QUALIFY row_number() OVER (PARTITION BY id ORDER BY ts, p, o) = 1)
SELECT id AS orderId, userId, ts AS opened_at FROM opened a
WHERE ts + INTERVAL 30 MINUTE < (SELECT max(ts) FROM k)
  AND NOT EXISTS (SELECT 1 FROM k WHERE k.id = a.id AND k.status <> 0 AND k.ts <= a.ts + INTERVAL 30 MINUTE)
"""
