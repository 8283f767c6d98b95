"""DuckDB statements of what the warehouse jobs compute, used to test them."""

# The key/value table as loaded from the data file.
KV_TABLE = """
WITH src AS (
    SELECT
        CASE WHEN regexp_full_match(string_split(line, chr(1))[1], '[+-]?[0-9]+')
            THEN TRY_CAST(string_split(line, chr(1))[1] AS INTEGER) END AS key,
        string_split(line, chr(1))[2] AS value
    FROM kv_lines
)
"""

WAREHOUSE_LOOKUP = KV_TABLE + """
SELECT CAST(r.k AS INTEGER) AS key, 'val_' || r.k AS value, s.key AS src_key, s.value AS src_value
FROM range(1, 100) r(k) JOIN src s ON s.key = r.k
"""

WAREHOUSE_ROW_COUNT = "SELECT CAST(count(*) AS BIGINT) AS count FROM kv_lines"

LOW_KEY_LABELS = KV_TABLE + """
SELECT 'Key: ' || key || ', Value: ' || coalesce(value, 'null') AS value FROM src WHERE key < 10 ORDER BY key
"""
