"""DuckDB statements of what the scoring jobs compute, used to test them (day 20240306).

``run_time`` is not known to the statements, so ``update_time`` is left out of
the statements that score; tests compare the other columns.
"""

ORDERED_PAIRS = """
SELECT DISTINCT o.cust_id, o.free_prd_id FROM free_orders o
WHERE EXISTS (SELECT 1 FROM order_details d WHERE d.ord_id = o.ord_id AND d.ord_status = 2)
"""

VIEWED_PAIRS = "SELECT DISTINCT cust_id, free_prd_id FROM detail_page_views WHERE dt = '20240306'"

CANDIDATE_PAIRS = ORDERED_PAIRS + " UNION " + VIEWED_PAIRS

# A completed order outweighs a view, so a pair's score is its highest.
INTEREST_SCORES = f"""
WITH signals AS (
    SELECT cust_id, free_prd_id, 5 AS points FROM ({ORDERED_PAIRS})
    UNION ALL SELECT cust_id, free_prd_id, 2 FROM ({VIEWED_PAIRS})
),
best AS (SELECT cust_id, free_prd_id, max(points) AS points FROM signals GROUP BY ALL)
SELECT cust_id, free_prd_id, CAST(if(cust_id IS NULL, NULL, points) AS INTEGER) AS score,
    912580553 AS other, DATE '2024-03-06' AS stat_date
FROM best JOIN (SELECT free_prd_id FROM product_status WHERE status = 1) USING (free_prd_id)
"""

LATE_PAGE_VIEWS = """
SELECT dt, CAST(count(*) AS BIGINT) AS views,
    CAST(count(*) FILTER (WHERE strftime(timezone('UTC', view_time), '%Y%m%d') < dt) AS BIGINT) AS late
FROM detail_page_views GROUP BY dt
"""

PRODUCT_FUNNEL = f"""
WITH viewers AS (
    SELECT DISTINCT free_prd_id, cust_id FROM detail_page_views WHERE cust_id IS NOT NULL
),
buyers AS (
    SELECT DISTINCT free_prd_id, cust_id FROM ({ORDERED_PAIRS}) WHERE cust_id IS NOT NULL AND free_prd_id IS NOT NULL
),
products AS (SELECT free_prd_id FROM viewers UNION SELECT free_prd_id FROM buyers)
SELECT p.free_prd_id,
    CAST((SELECT count(*) FROM viewers v WHERE v.free_prd_id = p.free_prd_id) AS BIGINT) AS viewers,
    CAST((SELECT count(*) FROM buyers b WHERE b.free_prd_id = p.free_prd_id) AS BIGINT) AS buyers,
    CAST((SELECT count(*) FROM viewers v JOIN buyers b USING (free_prd_id, cust_id) WHERE v.free_prd_id = p.free_prd_id)
        AS BIGINT) AS both
FROM products p
"""

PRODUCT_STATUS_CONFLICTS = """
SELECT free_prd_id, CAST(count(*) AS BIGINT) AS rows,
    CAST(count(*) FILTER (WHERE status = 1) AS BIGINT) AS active_rows,
    CAST(count(DISTINCT status) AS BIGINT) AS statuses
FROM product_status GROUP BY free_prd_id HAVING count(*) > 1
"""

CURRENT_ORDER_STATUS = """
SELECT ord_id, arg_max(ord_status, (updated_at, ord_status)) AS ord_status, max(updated_at) AS updated_at
FROM order_details WHERE ord_status IS NOT NULL GROUP BY ord_id
"""

ORDERS_WITHOUT_STATUS = """
SELECT DISTINCT ord_id, cust_id, free_prd_id, ord_time FROM free_orders o
WHERE NOT EXISTS (SELECT 1 FROM order_details d WHERE d.ord_id = o.ord_id)
"""

ORPHAN_STATUS_RECORDS = """
SELECT ord_id, ord_status, updated_at FROM order_details d
WHERE NOT EXISTS (SELECT 1 FROM free_orders o WHERE o.ord_id = d.ord_id)
"""

ORDERS_FOR_UNLISTED_PRODUCTS = """
SELECT free_prd_id, CAST(count(DISTINCT ord_id) AS BIGINT) AS orders FROM free_orders o
WHERE free_prd_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM product_status p WHERE p.free_prd_id = o.free_prd_id)
GROUP BY free_prd_id
"""

STATUS_CHANGES_PER_DAY = """
WITH moments AS (
    SELECT ord_id, updated_at, max(ord_status) AS new_status
    FROM (SELECT ord_id, updated_at, ord_status FROM order_details
          UNION ALL SELECT ord_id, updated_at, ord_status FROM later_order_status)
    WHERE ord_status IS NOT NULL AND updated_at IS NOT NULL GROUP BY ord_id, updated_at
),
steps AS (SELECT *, lag(new_status) OVER (PARTITION BY ord_id ORDER BY updated_at) AS old_status FROM moments)
SELECT CAST(timezone('UTC', updated_at) AS DATE) AS day, old_status, new_status,
    CAST(count(DISTINCT coalesce(ord_id, -1)) AS BIGINT) AS orders
FROM steps WHERE old_status <> new_status GROUP BY ALL
"""
