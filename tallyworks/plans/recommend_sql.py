"""DuckDB statements of what the suggestion jobs return, used to test them."""

ALSO_VIEWED = """
WITH seen AS (SELECT DISTINCT cust_id, free_prd_id FROM detail_page_views WHERE cust_id IS NOT NULL AND free_prd_id IS NOT NULL),
viewers AS (SELECT free_prd_id, count(*) AS n FROM seen GROUP BY free_prd_id),
pairs AS (
    SELECT a.free_prd_id, b.free_prd_id AS also_prd_id, count(*) AS customers
    FROM seen a JOIN seen b ON a.cust_id = b.cust_id AND a.free_prd_id <> b.free_prd_id
    WHERE b.free_prd_id IN (SELECT free_prd_id FROM product_status WHERE status = 1)
    GROUP BY ALL
),
shares AS (
    SELECT p.*, customers / (v.n + w.n - customers) AS share
    FROM pairs p JOIN viewers v USING (free_prd_id) JOIN viewers w ON w.free_prd_id = also_prd_id
)
SELECT free_prd_id, CAST(row_number() OVER best AS INTEGER) AS rank, also_prd_id, customers, share FROM shares
WINDOW best AS (PARTITION BY free_prd_id ORDER BY share DESC, customers DESC, also_prd_id) QUALIFY rank <= 10
"""

# Hits of the ten most ordered products among first orders from 2024-03-11 on.
MOST_ORDERED_HITS = """
WITH active AS (SELECT DISTINCT free_prd_id FROM product_status WHERE status = 1),
past AS (SELECT DISTINCT cust_id, free_prd_id FROM free_orders
         WHERE ord_time < TIMESTAMP '2024-03-11' AND cust_id IS NOT NULL AND free_prd_id IS NOT NULL),
tests AS (
    SELECT DISTINCT cust_id, free_prd_id FROM free_orders JOIN active USING (free_prd_id)
    WHERE ord_time >= TIMESTAMP '2024-03-11' AND cust_id IS NOT NULL
      AND ord_id IN (SELECT ord_id FROM order_details WHERE ord_status = 2)
    EXCEPT SELECT * FROM past
),
popular AS (SELECT free_prd_id, count(*) AS n FROM past JOIN active USING (free_prd_id) GROUP BY free_prd_id),
lists AS (
    SELECT cust_id, free_prd_id FROM (SELECT DISTINCT cust_id FROM tests) CROSS JOIN popular
    ANTI JOIN past USING (cust_id, free_prd_id)
    QUALIFY row_number() OVER (PARTITION BY cust_id ORDER BY n DESC, free_prd_id) <= 10
)
SELECT (SELECT count(DISTINCT cust_id) FROM tests) AS customers,
    (SELECT count(DISTINCT cust_id) FROM lists JOIN tests USING (cust_id, free_prd_id)) AS baseline_hits
"""
