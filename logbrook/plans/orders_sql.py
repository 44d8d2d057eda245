"""DuckDB statements stating what the order jobs return (view: broker_messages)."""

CUSTOMER_VALUE_GROUPS_SQL = r"""
WITH m AS (SELECT "timestamp" AS ts, "partition" AS p, "offset" AS o, decode(value) AS text FROM broker_messages WHERE topic = 'order-events'),
j AS (SELECT *, CASE WHEN json_valid(text) AND json_type(text) = 'OBJECT' THEN text END AS j FROM m),
f AS (
  SELECT json_extract_string(j, '$.orderId') AS id, ts, p, o, TRY_CAST(json_extract_string(j, '$.orderStatus') AS INTEGER) AS status,
    json_extract_string(j, '$.userId') AS userId, json_extract_string(j, '$.orderMoney') AS money
  FROM j
),
l AS (SELECT * FROM f WHERE id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY id ORDER BY ts DESC, p DESC, o DESC) = 1),
t AS (
  SELECT userId, count(*) AS orders,
    CAST(sum(coalesce(CAST(round(TRY_CAST(money AS DECIMAL(38,10)), 2) AS DECIMAL(28,2)), 0)) AS DECIMAL(38,2)) AS total_money
  FROM l WHERE status = 3 AND userId IS NOT NULL GROUP BY userId
),
r AS (
  SELECT *, row_number() OVER w AS rank, coalesce(sum(total_money) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS b,
    sum(total_money) OVER () AS s
  FROM t WINDOW w AS (ORDER BY total_money DESC, userId)
)
SELECT userId, orders, total_money, rank, CASE WHEN b * 100 < s * 80 THEN 'A' WHEN b * 100 < s * 95 THEN 'B' ELSE 'C' END AS value_group
FROM r
"""
