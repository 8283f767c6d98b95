"""DuckDB statements of what the access-log reports compute, used to test them.

Each statement reads the table ``access_lines`` and uses the reports' default
parameters (day 20240306, k 10). They restate the line rules independently of
Spark: a completed ``.log`` file, one row per (file_name, line_no), and a good
line is a JSON object whose ``request_uri`` is a JSON string.
"""

# Good landed lines, one per position, with their parsed status and bytes.
GOOD_LINES = """
WITH landed AS (
    SELECT log_day, file_name, line_no, any_value(line) AS line
    FROM access_lines
    WHERE file_name LIKE '%.log'
    GROUP BY log_day, file_name, line_no
),
good AS (
    SELECT
        log_day, file_name, line_no, line,
        line ->> '$.request_uri' AS request_uri,
        line ->> '$.remote_addr' AS remote_addr,
        line ->> '$.http_referer' AS http_referer,
        line ->> '$.http_user_agent' AS http_user_agent,
        line ->> '$.time_local' AS time_local,
        line ->> '$.request_time' AS request_time,
        CASE
            WHEN json_type(line -> '$.status') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(line ->> '$.status' AS BIGINT)
            WHEN json_type(line -> '$.status') = 'VARCHAR' AND regexp_full_match(line ->> '$.status', '[+-]?[0-9]+')
                THEN TRY_CAST(line ->> '$.status' AS BIGINT)
        END AS status,
        CASE
            WHEN json_type(line -> '$.body_bytes_sent') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(line ->> '$.body_bytes_sent' AS BIGINT)
            WHEN json_type(line -> '$.body_bytes_sent') = 'VARCHAR'
                AND regexp_full_match(line ->> '$.body_bytes_sent', '[+-]?[0-9]+')
                THEN TRY_CAST(line ->> '$.body_bytes_sent' AS BIGINT)
        END AS body_bytes_sent
    FROM landed
    WHERE json_valid(line) AND json_type(line) = 'OBJECT' AND json_type(line -> '$.request_uri') = 'VARCHAR'
)
"""

TOP_URIS = GOOD_LINES + """
SELECT CAST(count(*) AS BIGINT) AS total, request_uri
FROM good WHERE log_day = '20240306'
GROUP BY request_uri ORDER BY total DESC, request_uri LIMIT 10
"""

TOP_404_URIS = GOOD_LINES + """
SELECT CAST(count(*) AS BIGINT) AS total, request_uri
FROM good WHERE log_day = '20240306' AND status = 404
GROUP BY request_uri ORDER BY total DESC, request_uri LIMIT 10
"""

TOP_CLIENTS = GOOD_LINES + """
SELECT CAST(count(*) AS BIGINT) AS total, remote_addr
FROM good WHERE log_day = '20240306'
GROUP BY remote_addr ORDER BY total DESC, remote_addr NULLS LAST LIMIT 10
"""

TOP_REFERERS = GOOD_LINES + """
SELECT CAST(count(*) AS BIGINT) AS total, http_referer
FROM good WHERE log_day = '20240306' AND http_referer IS NOT NULL AND http_referer NOT IN ('-', '')
GROUP BY http_referer ORDER BY total DESC, http_referer LIMIT 10
"""

TOP_USER_AGENTS = GOOD_LINES + """
SELECT CAST(count(*) AS BIGINT) AS total, http_user_agent
FROM good WHERE log_day = '20240306'
GROUP BY http_user_agent ORDER BY total DESC, http_user_agent NULLS LAST LIMIT 10
"""

NORMALIZED_DAY = GOOD_LINES + """
SELECT
    line ->> '$.remote_addr' AS remoteAddr,
    line ->> '$.http_x_forwarded_for' AS httpXForwardedFor,
    line ->> '$.time_local' AS timeLocal,
    line ->> '$.server_protocol' AS serverProtocol,
    line ->> '$.request_time' AS requestTime,
    line ->> '$.request_method' AS requestMethod,
    request_uri AS requestUri,
    status,
    body_bytes_sent AS bodyBytesSent,
    line ->> '$.http_token' AS httpToken,
    line ->> '$.http_referer' AS httpReferer,
    line ->> '$.http_user_agent' AS httpUserAgent,
    line ->> '$.request_body' AS requestBody
FROM good WHERE log_day = '20240306'
"""

COMPACTED_TABLE = GOOD_LINES + """
SELECT
    log_day,
    line ->> '$.remote_addr' AS remoteAddr,
    line ->> '$.http_x_forwarded_for' AS httpXForwardedFor,
    line ->> '$.time_local' AS timeLocal,
    line ->> '$.server_protocol' AS serverProtocol,
    line ->> '$.request_time' AS requestTime,
    line ->> '$.request_method' AS requestMethod,
    request_uri AS requestUri,
    status,
    body_bytes_sent AS bodyBytesSent,
    line ->> '$.http_token' AS httpToken,
    line ->> '$.http_referer' AS httpReferer,
    line ->> '$.http_user_agent' AS httpUserAgent,
    line ->> '$.request_body' AS requestBody
FROM good
"""

BAD_LINES = """
WITH landed AS (
    SELECT log_day, file_name, line_no, any_value(line) AS line
    FROM access_lines WHERE file_name LIKE '%.log'
    GROUP BY log_day, file_name, line_no
)
SELECT log_day, file_name, line_no, line,
    CASE
        WHEN regexp_full_match(line, '\\s*') THEN 'empty'
        WHEN NOT json_valid(line) OR json_type(line) <> 'OBJECT' THEN 'not_json'
        ELSE 'no_uri'
    END AS reason
FROM landed
WHERE regexp_full_match(line, '\\s*') OR NOT json_valid(line) OR json_type(line) <> 'OBJECT'
    OR coalesce(json_type(line -> '$.request_uri'), '') <> 'VARCHAR'
"""

SHARE_404 = GOOD_LINES + """
SELECT CAST(count(*) FILTER (WHERE status = 404) AS DOUBLE) / nullif(count(*), 0) AS share FROM good
"""

DAILY_STATUS_SUMMARY = GOOD_LINES + """
SELECT log_day, status, CAST(count(*) AS BIGINT) AS requests, CAST(coalesce(sum(body_bytes_sent), 0) AS BIGINT) AS bytes
FROM good GROUP BY log_day, status
"""

URI_DAILY_TRAFFIC = GOOD_LINES + """
SELECT log_day, request_uri,
    CAST(count(*) AS BIGINT) AS requests,
    CAST(count(*) FILTER (WHERE status = 404) AS BIGINT) AS not_found,
    CAST(coalesce(sum(body_bytes_sent), 0) AS BIGINT) AS bytes,
    CAST(count(DISTINCT remote_addr) AS BIGINT) AS clients
FROM good GROUP BY log_day, request_uri
"""

DAILY_DISTINCT_CLIENTS = GOOD_LINES + """
SELECT log_day, CAST(count(*) AS BIGINT) AS requests, CAST(count(DISTINCT remote_addr) AS BIGINT) AS clients
FROM good GROUP BY log_day
"""

URI_404_SHARE = GOOD_LINES + """
SELECT request_uri, requests, not_found, CAST(not_found AS DOUBLE) / requests AS share
FROM (
    SELECT request_uri, CAST(count(*) AS BIGINT) AS requests, CAST(count(*) FILTER (WHERE status = 404) AS BIGINT) AS not_found
    FROM good GROUP BY request_uri
) WHERE requests >= 100
ORDER BY share DESC, requests DESC, request_uri LIMIT 20
"""

LANDING_DELAY_REPORT = GOOD_LINES + """
SELECT log_day, strftime(timezone('UTC', ts), '%Y%m%d') AS request_day, CAST(count(*) AS BIGINT) AS lines
FROM (SELECT log_day, try_strptime(time_local, '%d/%b/%Y:%H:%M:%S %z') AS ts FROM good)
WHERE ts IS NOT NULL GROUP BY ALL
"""

HOURLY_REQUEST_COUNTS = GOOD_LINES + """
SELECT timezone('UTC', date_trunc('hour', timezone('UTC', ts))) AS hour,
    CAST(count(*) AS BIGINT) AS requests,
    CAST(count(*) FILTER (WHERE status = 404) AS BIGINT) AS not_found
FROM (SELECT status, try_strptime(time_local, '%d/%b/%Y:%H:%M:%S %z') AS ts FROM good)
WHERE ts IS NOT NULL GROUP BY ALL
"""

BAD_LINE_SUMMARY = f"""
SELECT log_day, reason, CAST(count(*) AS BIGINT) AS lines, CAST(count(DISTINCT file_name) AS BIGINT) AS files
FROM ({BAD_LINES}) GROUP BY log_day, reason
"""

REDELIVERY_REPORT = """
SELECT log_day, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT (file_name, line_no)) AS BIGINT) AS lines,
    CAST(count(*) - count(DISTINCT (file_name, line_no)) AS BIGINT) AS redelivered
FROM access_lines WHERE file_name LIKE '%.log' GROUP BY log_day
"""

# Lines of completed files, once per position, with their arrival time.
LANDED_ONCE = """
WITH landed AS (
    SELECT file_name, line_no, any_value(arrived_at) AS arrived_at, any_value(line) AS line
    FROM access_lines WHERE NOT file_name LIKE '%.log.tmp'
    GROUP BY file_name, line_no
)
"""

LANDED_BY_ARRIVAL_HOUR = LANDED_ONCE + """
SELECT strftime(timezone('UTC', arrived_at), '%Y%m%d') AS dt, strftime(timezone('UTC', arrived_at), '%H') AS hr, line
FROM landed
"""

# The stream takes every file that is not still open (.log.tmp).
URI_TOTALS = """
WITH landed AS (
    SELECT file_name, line_no, any_value(line) AS line
    FROM access_lines WHERE NOT file_name LIKE '%.log.tmp'
    GROUP BY file_name, line_no
)
SELECT line ->> '$.request_uri' AS request_uri, CAST(count(*) AS BIGINT) AS total
FROM landed
WHERE json_valid(line) AND json_type(line) = 'OBJECT' AND json_type(line -> '$.request_uri') = 'VARCHAR'
GROUP BY 1
"""

NOT_FOUND_BY_HOUR_WITHIN_48H = """
WITH landed AS (
    SELECT file_name, line_no, any_value(arrived_at) AS arrived_at, any_value(line) AS line
    FROM access_lines WHERE NOT file_name LIKE '%.log.tmp'
    GROUP BY file_name, line_no
),
good AS (
    SELECT arrived_at, try_strptime(line ->> '$.time_local', '%d/%b/%Y:%H:%M:%S %z') AS ts,
        CASE
            WHEN json_type(line -> '$.status') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(line ->> '$.status' AS BIGINT)
            WHEN json_type(line -> '$.status') = 'VARCHAR' AND regexp_full_match(line ->> '$.status', '[+-]?[0-9]+')
                THEN TRY_CAST(line ->> '$.status' AS BIGINT)
        END AS status
    FROM landed
    WHERE json_valid(line) AND json_type(line) = 'OBJECT' AND json_type(line -> '$.request_uri') = 'VARCHAR'
)
SELECT timezone('UTC', date_trunc('hour', timezone('UTC', ts))) AS hour, CAST(count(*) AS BIGINT) AS not_found
FROM good
WHERE ts IS NOT NULL AND status = 404 AND arrived_at <= ts + INTERVAL 48 HOUR
GROUP BY ALL
"""

DAILY_NEW_CLIENTS = GOOD_LINES + """
SELECT log_day, CAST(count(*) AS BIGINT) AS new_clients
FROM (SELECT remote_addr, min(log_day) AS log_day FROM good WHERE remote_addr IS NOT NULL GROUP BY remote_addr)
GROUP BY log_day
"""

BROKEN_LINKS = GOOD_LINES + """
SELECT http_referer, request_uri, CAST(count(*) AS BIGINT) AS not_found,
    CAST(count(DISTINCT remote_addr) AS BIGINT) AS clients, max(log_day) AS last_day
FROM good WHERE status = 404 AND http_referer IS NOT NULL AND http_referer NOT IN ('-', '')
GROUP BY http_referer, request_uri
"""

LANDED_FILE_SIZES = """
WITH landed AS (
    SELECT file_name, line_no, date_trunc('hour', any_value(arrived_at)) AS hour, strlen(coalesce(any_value(line), '')) + 1 AS size
    FROM access_lines WHERE file_name LIKE '%.log' GROUP BY file_name, line_no
),
files AS (
    SELECT hour, file_name, count(*) AS lines, sum(size) AS bytes FROM landed GROUP BY hour, file_name
),
hours AS (SELECT unnest(generate_series(min(hour), max(hour), INTERVAL 1 HOUR)) AS hour FROM files)
SELECT hour, file_name, CAST(lines AS BIGINT) AS lines, CAST(bytes AS BIGINT) AS bytes,
    sum(lines) OVER (PARTITION BY file_name) > 10000 AS over_cap
FROM files
UNION ALL
SELECT hour, NULL, 0, 0, false FROM hours WHERE hour NOT IN (SELECT hour FROM files WHERE hour IS NOT NULL)
"""

SERVER_ERRORS_BY_PATH = GOOD_LINES + """
SELECT split_part(request_uri, '?', 1) AS path, CAST(count(*) AS BIGINT) AS errors,
    max(try_strptime(time_local, '%d/%b/%Y:%H:%M:%S %z')) AS last_error
FROM good WHERE status BETWEEN 500 AND 599 GROUP BY path
"""

DAY_RANKINGS = GOOD_LINES + """,
counted AS (
    SELECT 'all' AS ranking, request_uri, count(*) AS total FROM good WHERE log_day = '20240306' GROUP BY request_uri
    UNION ALL
    SELECT '404', request_uri, count(*) FROM good WHERE log_day = '20240306' AND status = 404 GROUP BY request_uri
)
SELECT ranking, CAST(row_number() OVER best AS INTEGER) AS rank, total, request_uri FROM counted
WINDOW best AS (PARTITION BY ranking ORDER BY total DESC, request_uri) QUALIFY rank <= 10
"""
