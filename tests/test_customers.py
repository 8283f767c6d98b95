"""Customer reports against DuckDB and rows worked out by hand."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from tallyworks.plans import customers as C
from tallyworks.plans import customers_sql as Q
from tests.helpers import assert_same_rows

CASES = [
    ("viewers_without_orders", Q.VIEWERS_WITHOUT_ORDERS),
    ("customer_retention", Q.CUSTOMER_RETENTION),
    ("views_leading_to_orders", Q.VIEWS_LEADING_TO_ORDERS),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_duckdb(spark, request, name, sql, which):
    root = request.getfixturevalue(which)
    assert_same_rows(getattr(C, name)(spark, root), root, sql)


def test_returns_and_reminders_of_a_few_customers(spark, tmp_path):
    # Made-up views for the test: customer 1 comes back after two days, 2 never, 3 starts later.
    at = lambda day, hour: dt.datetime(2024, 5, day, hour, tzinfo=dt.timezone.utc)
    views = [(1, 70, at(1, 3)), (1, 70, at(1, 4)), (1, 70, at(3, 1)), (2, 70, at(1, 23)), (3, 71, at(2, 0)), (3, 71, at(3, 9)), (None, 70, at(6, 1))]
    spark.createDataFrame(views, "cust_id long, free_prd_id long, view_time timestamp").write.parquet(f"{tmp_path}/detail_page_views.parquet")
    spark.createDataFrame([(5, 3, 71), (6, 1, 70)], "ord_id long, cust_id long, free_prd_id long").write.parquet(f"{tmp_path}/free_orders.parquet")
    spark.createDataFrame([(5, 2), (6, 1)], "ord_id long, ord_status int").write.parquet(f"{tmp_path}/order_details.parquet")
    found = [(r["first_day"].day, r["days_later"], r["customers"], r["returned"]) for r in C.customer_retention(spark, str(tmp_path)).collect()]
    assert sorted(found) == [(1, 0, 2, 2), (1, 1, 2, 0), (1, 2, 2, 1), (2, 0, 1, 1), (2, 1, 1, 1)]
    reminders = C.viewers_without_orders(spark, str(tmp_path)).select("cust_id", "free_prd_id", "view_days").collect()
    assert [tuple(r) for r in reminders] == [(1, 70, 2)]


def test_views_lead_to_the_next_order(spark, tmp_path):
    # Made-up customers for the test: the first pair has most rows, over many days; several orders share a moment.
    pick, start = random.Random(3), dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)
    pair = lambda: pick.choice([(1, 70)] * 6 + [(1, 71), (2, 70), (None, 70), (1, None)])
    moment = lambda: start + dt.timedelta(hours=pick.randint(0, 400))
    orders = [(i, *pair(), moment()) for i in range(60)]
    views = [(*pair(), moment()) for _ in range(500)]
    spark.createDataFrame(orders + orders[:9], "ord_id long, cust_id long, free_prd_id long, ord_time timestamp").write.parquet(f"{tmp_path}/free_orders.parquet")
    spark.createDataFrame(views + views[:50], "cust_id long, free_prd_id long, view_time timestamp").write.parquet(f"{tmp_path}/detail_page_views.parquet")
    led = {o[0]: [] for o in orders}
    for customer, product, at in set(views):
        later = [(o[3], o[0]) for o in orders if None not in (customer, product) and o[1:3] == (customer, product) and o[3] >= at]
        if later:
            led[min(later)[1]].append(at.replace(tzinfo=None))
    expected = {(o[0], o[1], o[2], o[3].replace(tzinfo=None), len(v), min(v, default=None), max(v, default=None)) for o in orders for v in [led[o[0]]]}
    found = C.views_leading_to_orders(spark, str(tmp_path)).collect()
    assert {tuple(r) for r in found} == expected and len(found) == 60
