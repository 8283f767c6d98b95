"""DuckDB statements of what the layout jobs return, used to test them."""

ORDERS = "SELECT ord_id, cust_id, free_prd_id, ord_time FROM free_orders"
VIEWS = "SELECT cust_id, free_prd_id, dt, view_time FROM detail_page_views"
VIEWS_OF_DAY = VIEWS + " WHERE dt = '20240306'"
MERGED_ORDER_BATCHES = """
SELECT ord_id,
    CASE WHEN ord_time < TIMESTAMPTZ '2024-03-08 00:00:00+00' THEN cust_id END AS cust_id,
    CASE WHEN ord_time >= TIMESTAMPTZ '2024-03-08 00:00:00+00' THEN free_prd_id END AS free_prd_id,
    CASE WHEN ord_time < TIMESTAMPTZ '2024-03-08 00:00:00+00' THEN 1 ELSE 2 END AS batch
FROM free_orders
"""
