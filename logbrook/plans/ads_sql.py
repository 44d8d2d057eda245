"""DuckDB statements stating what the advertising reports return.

They run over views named after the input tables (ad_log, ip_ranges) and
use the default report day, yesterday. Tests compare the Spark jobs with
them; they are written independently of the Spark code (plain range join,
FILTER clauses, integer rounding).
"""

# ad_log rows with province, city and isp from the matching range.
ENRICHED_AD_LOG_SQL = r"""
WITH trimmed AS (
  SELECT *, regexp_replace(ip, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g') AS _t FROM ad_log
), numbered AS (
  SELECT *,
    CASE WHEN regexp_full_match(_t, '[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+')
          AND TRY_CAST(split_part(_t, '.', 1) AS BIGINT) <= 255
          AND TRY_CAST(split_part(_t, '.', 2) AS BIGINT) <= 255
          AND TRY_CAST(split_part(_t, '.', 3) AS BIGINT) <= 255
          AND TRY_CAST(split_part(_t, '.', 4) AS BIGINT) <= 255
    THEN TRY_CAST(split_part(_t, '.', 1) AS BIGINT) * 16777216
       + TRY_CAST(split_part(_t, '.', 2) AS BIGINT) * 65536
       + TRY_CAST(split_part(_t, '.', 3) AS BIGINT) * 256
       + TRY_CAST(split_part(_t, '.', 4) AS BIGINT) END AS ip_number
  FROM trimmed
)
SELECT n.* EXCLUDE (_t),
  coalesce(split_part(r.region, '|', 3), 'unknown') AS province,
  coalesce(split_part(r.region, '|', 4), 'unknown') AS city,
  coalesce(split_part(r.region, '|', 5), 'unknown') AS isp
FROM numbered n LEFT JOIN ip_ranges r ON n.ip_number BETWEEN r.ip_start AND r.ip_end
"""

REPORT_DAY_SQL = "strftime(current_date - INTERVAL 1 DAY, '%Y-%m-%d')"

_STANDARD = {
    "orginal_req_cnt": "requestmode = 1 AND processnode >= 1",
    "valid_req_cnt": "requestmode = 1 AND processnode >= 2",
    "ad_req_cnt": "requestmode = 1 AND processnode = 3",
    "join_rtx_cnt": "adplatformproviderid >= 100000 AND iseffective = 1 AND isbilling = 1 AND isbid = 1 AND adorderid <> 0",
    "success_rtx_cnt": "adplatformproviderid >= 100000 AND iseffective = 1 AND isbilling = 1 AND iswin = 1",
    "ad_show_cnt": "requestmode = 2 AND iseffective = 1",
    "ad_click_cnt": "requestmode = 3 AND iseffective = 1",
    "media_show_cnt": "requestmode = 2 AND iseffective = 1 AND isbilling = 1",
    "media_click_cnt": "requestmode = 3 AND iseffective = 1 AND isbilling = 1",
    "dsp_pay_money": "adplatformproviderid >= 100000 AND iseffective = 1 AND isbilling = 1 AND iswin = 1 AND adorderid > 200000 AND adcreativeid > 200000",
    "dsp_cost_money": "adplatformproviderid >= 100000 AND iseffective = 1 AND isbilling = 1 AND iswin = 1 AND adorderid > 200000 AND adcreativeid > 200000",
}
_STRICT = dict(_STANDARD)
_STRICT["success_rtx_cnt"] += " AND adorderid <> 0"
_STRICT["ad_click_cnt"] += " AND adorderid <> 0"
_STRICT["media_show_cnt"] += " AND isbid = 1 AND iswin = 1"
_STRICT["media_click_cnt"] += " AND isbid = 1 AND iswin = 1"
_STRICT["dsp_cost_money"] += " AND isbid = 1"


def _measures(cond):
    out = []
    for name, c in cond.items():
        if name == "dsp_pay_money":
            out.append(f"CAST(coalesce(sum(floor(winprice / 1000)) FILTER (WHERE {c}), 0) AS BIGINT) AS {name}")
        elif name == "dsp_cost_money":
            out.append(f"CAST(coalesce(sum(floor(adpayment / 1000)) FILTER (WHERE {c}), 0) AS BIGINT) AS {name}")
        else:
            out.append(f"count(*) FILTER (WHERE {c}) AS {name}")
    return ",\n  ".join(out)


_ROUND = "CAST((200 * {a} + {b}) // (2 * {b}) AS DOUBLE) / 100"
_FLOOR = "CAST({a} // {b} AS DOUBLE)"


def _funnel(dims, cond, rate):
    r = _ROUND if rate == "round" else _FLOOR
    dim_list = ", ".join(dims)
    return f"""
WITH enriched AS ({ENRICHED_AD_LOG_SQL}),
m AS (
  SELECT {dim_list},
  {_measures(cond)}
  FROM enriched GROUP BY {dim_list}
)
SELECT {REPORT_DAY_SQL} AS report_date, {dim_list},
  orginal_req_cnt, valid_req_cnt, ad_req_cnt, join_rtx_cnt, success_rtx_cnt,
  ad_show_cnt, ad_click_cnt, media_show_cnt, media_click_cnt, dsp_pay_money, dsp_cost_money,
  {r.format(a='success_rtx_cnt', b='join_rtx_cnt')} AS success_rtx_rate,
  {r.format(a='ad_click_cnt', b='ad_show_cnt')} AS ad_click_rate,
  {r.format(a='media_click_cnt', b='media_show_cnt')} AS media_click_rate
FROM m
WHERE join_rtx_cnt <> 0 AND success_rtx_cnt <> 0 AND ad_show_cnt <> 0
  AND ad_click_cnt <> 0 AND media_show_cnt <> 0 AND media_click_cnt <> 0
"""


REGION_FUNNEL_STANDARD_SQL = _funnel(["province", "city"], _STANDARD, "round")
REGION_FUNNEL_STRICT_SQL = _funnel(["province", "city"], _STRICT, "floor")
CHANNEL_FUNNEL_STRICT_SQL = _funnel(["channelid"], _STRICT, "floor")
APP_FUNNEL_STANDARD_SQL = _funnel(["appname"], _STANDARD, "round")
CLIENT_FUNNEL_STANDARD_SQL = _funnel(["client"], _STANDARD, "round")
ISP_FUNNEL_STANDARD_SQL = _funnel(["isp"], _STANDARD, "round")

REGION_DISTRIBUTION_SQL = f"""
WITH enriched AS ({ENRICHED_AD_LOG_SQL})
SELECT {REPORT_DAY_SQL} AS report_date, province, city, count(*) AS count
FROM enriched GROUP BY province, city
"""

ADDRESS_REGIONS_SQL = f"""
WITH enriched AS ({ENRICHED_AD_LOG_SQL})
SELECT DISTINCT ip, ip_number, province, city FROM enriched WHERE ip IS NOT NULL
"""

ENRICHED_DAY_SQL = f"""
WITH enriched AS ({ENRICHED_AD_LOG_SQL})
SELECT sessionid, requestdate, ip, requestmode, processnode, iseffective, isbilling, isbid, iswin,
  adplatformproviderid, adorderid, adcreativeid, winprice, adpayment, channelid, appname, client,
  useragent, province, city, {REPORT_DAY_SQL} AS date_str
FROM enriched
"""

TOP_ADDRESSES_SQL = f"""
WITH enriched AS ({ENRICHED_AD_LOG_SQL}),
t AS (SELECT count(*) AS total FROM ad_log),
a AS (
  SELECT _t AS ip, count(*) AS requests FROM (
    SELECT regexp_replace(ip, '^[ \\t\\n\\r\\f\\x0B]+|[ \\t\\n\\r\\f\\x0B]+$', '', 'g') AS _t FROM ad_log
  ) WHERE length(_t) > 0 GROUP BY _t ORDER BY requests DESC, ip LIMIT 10
),
r AS (SELECT DISTINCT ip, province, city FROM (
  SELECT regexp_replace(ip, '^[ \\t\\n\\r\\f\\x0B]+|[ \\t\\n\\r\\f\\x0B]+$', '', 'g') AS ip, province, city FROM enriched))
SELECT {REPORT_DAY_SQL} AS report_date, a.ip, a.requests,
  CAST((a.requests * 20000 + t.total) // (2 * t.total) AS DOUBLE) / 10000 AS share, r.province, r.city
FROM a, t, r WHERE r.ip = a.ip
"""

HOURLY_REQUESTS_SQL = f"""
SELECT {REPORT_DAY_SQL} AS report_date, substring(requestdate, 12, 2) AS hour,
  count(*) FILTER (WHERE requestmode = 1) AS requests,
  count(*) FILTER (WHERE requestmode = 2) AS impressions,
  count(*) FILTER (WHERE requestmode = 3) AS clicks
FROM ad_log GROUP BY 2
"""

REACH_FREQUENCY_SQL = f"""
WITH enriched AS ({ENRICHED_AD_LOG_SQL}),
a AS (
  SELECT appname, ip_number, count(*) AS shows FROM enriched
  WHERE requestmode = 2 AND iseffective = 1 AND ip_number IS NOT NULL GROUP BY appname, ip_number
)
SELECT {REPORT_DAY_SQL} AS report_date, appname, shows, count(*) AS addresses FROM a GROUP BY appname, shows
"""
