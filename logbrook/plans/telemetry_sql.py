"""DuckDB statements stating what the telemetry jobs return (view: broker_messages)."""

from logbrook.streaming.streaming_sql import CALL_RECORDS_SQL

PEAK_CALLS_SQL = f"""
WITH c AS (
  SELECT DISTINCT station_id, caller, callee, epoch_ms(call_time) AS a, duration_ms AS d FROM ({CALL_RECORDS_SQL})
  WHERE status = 'success' AND duration_ms > 0
),
steps AS (SELECT station_id, a AS t, 1 AS x FROM c UNION ALL SELECT station_id, a + d, -1 FROM c),
load AS (
  SELECT DISTINCT station_id, t, CAST(sum(x) OVER (PARTITION BY station_id ORDER BY t) AS BIGINT) AS n FROM steps
)
SELECT station_id, max(n) AS peak_calls, epoch_ms(arg_min(t, (-n, t))) AS peak_time FROM load GROUP BY station_id
"""

ALARM_EPISODES_SQL = r"""
WITH m AS (SELECT decode(value) AS text FROM broker_messages WHERE topic = 'device-signal'),
j AS (SELECT CASE WHEN json_valid(text) AND json_type(text) = 'OBJECT' THEN text END AS j FROM m),
f AS (
  SELECT json_extract_string(j, '$.device') AS device, TRY_CAST(json_extract_string(j, '$.signal') AS DOUBLE) AS signal,
    json_extract_string(j, '$.time') AS t
  FROM j
),
r AS (
  SELECT device, CAST(t AS BIGINT) AS t, max(signal) AS signal FROM f
  WHERE device IS NOT NULL AND isfinite(signal) AND regexp_full_match(t, '[+-]?[0-9]+')
  GROUP BY ALL
),
n AS (SELECT *, count(*) FILTER (WHERE signal <= 30) OVER (PARTITION BY device ORDER BY t) AS run FROM r)
SELECT device, epoch_ms(min(t)) AS start_time, epoch_ms(max(t)) AS end_time, count(*) AS readings, max(signal) AS peak_signal
FROM n WHERE signal > 30 GROUP BY device, run
"""
