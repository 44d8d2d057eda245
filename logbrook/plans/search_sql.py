"""DuckDB statements stating what the search-click jobs return.

Views: click_log, term_dictionary. The segmentation walk is a recursive
CTE that visits one character position per step, independent of the Spark
plan's ``aggregate`` over positions.
"""

PARSED_CLICKS_SQL = r"""
WITH t AS (SELECT regexp_extract_all(value, '[^ \t\n\r\f\x0B]+') AS f FROM click_log)
SELECT f[1] AS query_time, f[2] AS user_id, replace(replace(f[3], '[', ''), ']', '') AS query_words,
  CAST(f[4] AS INTEGER) AS result_rank, CAST(f[5] AS INTEGER) AS click_rank, f[6] AS click_url
FROM t
WHERE len(f) = 6
  AND regexp_full_match(f[4], '-?[0-9]+') AND TRY_CAST(f[4] AS INTEGER) IS NOT NULL
  AND regexp_full_match(f[5], '-?[0-9]+') AND TRY_CAST(f[5] AS INTEGER) IS NOT NULL
"""

USER_QUERY_CLICKS_SQL = f"""
SELECT user_id, query_words, count(*) AS clicks FROM ({PARSED_CLICKS_SQL}) GROUP BY user_id, query_words
"""

CLICK_STATS_SQL = f"""
SELECT max(clicks) AS max_clicks, min(clicks) AS min_clicks, avg(clicks) AS mean_clicks
FROM ({USER_QUERY_CLICKS_SQL})
"""

HOURLY_TRAFFIC_SQL = f"""
SELECT substring(query_time, 1, 2) AS hour, count(*) AS count FROM ({PARSED_CLICKS_SQL}) GROUP BY 1
"""

SEARCH_SESSIONS_SQL = rf"""
WITH c AS (
  SELECT user_id, query_words, query_time, epoch(CAST(query_time AS TIME)) AS t FROM ({PARSED_CLICKS_SQL})
  WHERE regexp_full_match(query_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
),
g AS (SELECT *, t - lag(t) OVER (PARTITION BY user_id ORDER BY t) > 1800 AS pause FROM c),
s AS (SELECT *, count(*) FILTER (WHERE pause) OVER (PARTITION BY user_id ORDER BY t) AS session FROM g)
SELECT user_id, min(query_time) AS session_start, max(query_time) AS session_end, count(*) AS clicks,
  count(DISTINCT query_words) AS queries
FROM s GROUP BY user_id, session
"""

SEARCH_SUGGESTIONS_SQL = f"""
WITH q AS (
  SELECT lower(query_words) AS query, count(DISTINCT user_id) AS users FROM ({PARSED_CLICKS_SQL})
  WHERE query_words <> '' GROUP BY 1 HAVING count(DISTINCT user_id) >= 2
),
t AS (SELECT unnest([query[1:n] FOR n IN range(1, length(query))]) AS typed, query, users FROM q)
SELECT typed, CAST(row_number() OVER (PARTITION BY typed ORDER BY users DESC, query) AS INTEGER) AS rank, query, users
FROM t QUALIFY rank <= 5
"""

TOP_TERMS_SQL = rf"""
WITH RECURSIVE
q AS (
  SELECT lower(query_words) AS t, count(*) AS w FROM ({PARSED_CLICKS_SQL})
  WHERE regexp_matches(query_words, '[^ \t\n\r\f\x0B]') GROUP BY 1
),
lens AS (SELECT DISTINCT length(term) AS l FROM term_dictionary WHERE length(term) > 0),
pos AS (SELECT t, unnest(range(1, length(t) + 1)) AS p FROM q),
sub AS (
  SELECT pos.t, pos.p, lens.l, substring(pos.t, pos.p, lens.l) AS s
  FROM pos, lens WHERE pos.p + lens.l - 1 <= length(pos.t)
),
m AS (SELECT sub.t, sub.p, max(sub.l) AS m FROM sub JOIN term_dictionary d ON sub.s = d.term GROUP BY 1, 2),
walk(t, w, n, pos, run, tok) AS (
  SELECT t, w, length(t), 1, 0, CAST(NULL AS VARCHAR) FROM q
  UNION ALL
  SELECT t, w, n,
    CASE WHEN closing THEN pos WHEN mm > 0 THEN pos + mm ELSE pos + 1 END,
    CASE WHEN closing OR mm > 0 THEN 0 WHEN alnum THEN (CASE WHEN run > 0 THEN run ELSE pos END) ELSE 0 END,
    CASE WHEN closing THEN substring(t, run, pos - run)
         WHEN mm > 0 THEN substring(t, pos, mm)
         WHEN ws OR alnum THEN NULL
         ELSE c END
  FROM (
    SELECT x.*,
      x.run > 0 AND (x.pos > x.n OR x.mm > 0 OR NOT x.alnum) AS closing
    FROM (
      SELECT wk.t, wk.w, wk.n, wk.pos, wk.run, coalesce(m.m, 0) AS mm,
        substring(wk.t, wk.pos, 1) AS c,
        regexp_full_match(substring(wk.t, wk.pos, 1), '[\p{{L}}\p{{Nd}}]') AS alnum,
        regexp_full_match(substring(wk.t, wk.pos, 1), '[ \t\n\r\f\x0B]') AS ws
      FROM walk wk LEFT JOIN m ON m.t = wk.t AND m.p = wk.pos
      WHERE wk.pos <= wk.n OR wk.run > 0
    ) x
  ) y
)
SELECT tok AS term, sum(w) AS count FROM walk WHERE tok IS NOT NULL
GROUP BY tok ORDER BY count DESC, term LIMIT 10
"""
