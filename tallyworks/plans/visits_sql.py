"""DuckDB statements of what the jobs on single visitors return, used to test them."""

from tallyworks.plans.access_log_sql import GOOD_LINES

TIMED = GOOD_LINES + """,
timed AS (
    SELECT remote_addr AS client, try_strptime(time_local, '%d/%b/%Y:%H:%M:%S %z') AS moment, request_uri FROM good
    WHERE json_type(line -> '$.remote_addr') = 'VARCHAR' AND try_strptime(time_local, '%d/%b/%Y:%H:%M:%S %z') IS NOT NULL
)
"""

CLIENT_VISITS = TIMED + """,
marked AS (
    SELECT *, coalesce(moment - lag(moment) OVER (PARTITION BY client ORDER BY moment) > INTERVAL 30 MINUTE, false) AS starts FROM timed
),
numbered AS (SELECT *, sum(starts::INT) OVER (PARTITION BY client ORDER BY moment) AS number FROM marked)
SELECT client, min(moment) AS started_at, max(moment) AS ended_at, CAST(count(*) AS BIGINT) AS requests,
    min({'moment': moment, 'uri': request_uri}).uri AS entry_uri
FROM numbered GROUP BY client, number
"""

REQUEST_BURSTS = TIMED + """,
held AS (
    SELECT client, moment, count(*) OVER (
        PARTITION BY client ORDER BY moment RANGE BETWEEN CURRENT ROW AND INTERVAL 599 SECOND FOLLOWING
    ) AS held FROM timed
)
SELECT client, CAST(count(*) AS BIGINT) AS requests, CAST(max(held) AS BIGINT) AS peak, min(moment) FILTER (held = top) AS peak_start
FROM (SELECT *, max(held) OVER (PARTITION BY client) AS top FROM held) GROUP BY client
"""

CART_ITEMS = GOOD_LINES + """,
posted AS (
    SELECT file_name, line_no, line ->> '$.request_body' AS body FROM good WHERE json_type(line -> '$.request_body') = 'VARCHAR'
),
items AS (
    SELECT file_name, line_no, unnest(CAST(CASE WHEN json_valid(body) AND json_type(body, '$.cart') = 'ARRAY'
        THEN json_extract(body, '$.cart') ELSE '[]' END AS JSON[])) AS item FROM posted
)
SELECT CAST(item -> '$.sku' AS BIGINT) AS sku, CAST(count(DISTINCT (file_name, line_no)) AS BIGINT) AS requests,
    CAST(sum(CAST(item -> '$.qty' AS BIGINT)) AS BIGINT) AS quantity
FROM items WHERE json_type(item -> '$.sku') IN ('UBIGINT', 'BIGINT') AND json_type(item -> '$.qty') IN ('UBIGINT', 'BIGINT')
GROUP BY 1
"""
