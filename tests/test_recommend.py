"""Recommendations and products viewed together, against plain loops and DuckDB."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tallyworks.operators.indexing import dense_index


def test_dense_index_is_a_bijection(spark):
    df = spark.range(0, 5000, numPartitions=7).select((F.col("id") * 1_000_003 + 5_000_000_000).alias("v"))
    df = df.union(df).union(spark.createDataFrame([(None,)], "v long"))
    idx = dense_index(df, "v").collect()
    assert len(idx) == 5000
    assert sorted(r["idx"] for r in idx) == list(range(5000))
    assert len({r["v"] for r in idx}) == 5000


ORDERS = "ord_id long, cust_id long, free_prd_id long, ord_time timestamp"
VIEWS = "cust_id long, free_prd_id long, dt string, view_time timestamp"
START = dt.datetime(2023, 5, 1, tzinfo=dt.timezone.utc)


def shop(spark, seed=3, customers=60, products=15):
    """Made-up orders, of which viewed products take more than their part, and some rows without ids."""
    pick = random.Random(seed)
    orders, views = [], []
    for hour in range(800):
        customer, product = pick.randrange(customers), min(pick.randrange(products), pick.randrange(products))
        time = START + dt.timedelta(hours=hour)
        views.append((customer, product, "x", time))
        ordered = pick.choice(views)[:2] if pick.random() < 0.5 else (pick.randrange(customers), min(pick.randrange(products), 9))
        orders.append((hour, *ordered, time))
    orders += [(900, None, 1, START), (901, 2, None, START)]
    views += [(None, 1, "x", START), views[0]]
    catalog = [(p, 1) for p in range(products) if p != 4] + [(4, 0), (0, 1), (None, 1)]
    return (
        spark.createDataFrame(orders, ORDERS),
        spark.createDataFrame(views, VIEWS),
        spark.createDataFrame(catalog, "free_prd_id long, status int"),
    )
