"""DuckDB statements of what the customer reports return."""

VIEWERS_WITHOUT_ORDERS = """
SELECT cust_id, free_prd_id, CAST(count(DISTINCT CAST(timezone('UTC', view_time) AS DATE)) AS BIGINT) AS view_days,
    min(view_time) AS first_view, max(view_time) AS last_view
FROM detail_page_views v
WHERE cust_id IS NOT NULL AND free_prd_id IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM free_orders o JOIN order_details d ON d.ord_id = o.ord_id
    WHERE d.ord_status = 2 AND o.cust_id = v.cust_id AND o.free_prd_id = v.free_prd_id
)
GROUP BY cust_id, free_prd_id HAVING view_days >= 2
"""

CUSTOMER_RETENTION = """
WITH seen AS (
    SELECT DISTINCT cust_id, CAST(timezone('UTC', view_time) AS DATE) AS day
    FROM detail_page_views WHERE cust_id IS NOT NULL AND view_time IS NOT NULL
),
firsts AS (SELECT cust_id, min(day) AS first_day FROM seen GROUP BY cust_id),
sizes AS (SELECT first_day, count(*) AS customers FROM firsts GROUP BY first_day),
grid AS (
    SELECT first_day, customers,
        CAST(unnest(generate_series(first_day, (SELECT max(day) FROM seen), INTERVAL 1 DAY)) AS DATE) AS return_day
    FROM sizes
)
SELECT first_day, CAST(return_day - first_day AS INTEGER) AS days_later, return_day, CAST(customers AS BIGINT) AS customers,
    CAST((SELECT count(*) FROM seen s JOIN firsts f USING (cust_id)
          WHERE f.first_day = grid.first_day AND s.day = grid.return_day) AS BIGINT) AS returned
FROM grid
"""

VIEWS_LEADING_TO_ORDERS = """
WITH orders AS (SELECT DISTINCT ord_id, cust_id, free_prd_id, ord_time FROM free_orders),
first_orders AS (SELECT cust_id, free_prd_id, ord_time, min(ord_id) AS ord_id FROM orders GROUP BY ALL),
led AS (
    SELECT o.ord_id, v.view_time
    FROM (SELECT DISTINCT cust_id, free_prd_id, view_time FROM detail_page_views) v
    ASOF JOIN first_orders o ON v.cust_id = o.cust_id AND v.free_prd_id = o.free_prd_id AND v.view_time <= o.ord_time
)
SELECT ord_id, cust_id, free_prd_id, ord_time, CAST(count(view_time) AS BIGINT) AS views,
    min(view_time) AS first_view, max(view_time) AS last_view
FROM orders LEFT JOIN led USING (ord_id) GROUP BY ALL
"""
