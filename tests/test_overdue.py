"""Overdue orders over a stream in parts. All orders and records are made up for the test."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from tallyworks.streaming.overdue import EVENT, ORDER, RECORD, OverdueOrders, report_overdue_orders
from tallyworks.streaming.sources import run_to_end

START = dt.datetime(2024, 5, 1)
HOUR, DAY = dt.timedelta(hours=1), dt.timedelta(days=1)


def made_up(seed):
    pick = random.Random(seed)
    orders = [(i, pick.choice([1, 2, None]), pick.choice([7, None]), START + HOUR * pick.randint(0, 70)) for i in range(60)]
    records = [(i, pick.choice([1, 2, 3, 4, None]), at + HOUR * pick.choice([-1, 0, 1, 23, 24, 25, 60])) for i, _, _, at in orders * 2 if pick.random() < 0.6]
    records.append((999, 2, START + HOUR))
    return sorted(orders * 2, key=lambda o: o[3]), sorted(records + records[:9], key=lambda r: r[2])


def overdue(orders, records):
    latest = max(r[2] for r in records)
    settled = lambda i, at: any(r[0] == i and r[1] in (2, 3, 4) and at <= r[2] <= at + DAY for r in records)
    return sorted((*o, o[3] + DAY) for o in set(orders) if o[3] + DAY < latest and not settled(o[0], o[3]))


@pytest.mark.parametrize("ahead", ["orders", "records", "neither"])
def test_equals_judging_all_at_once(spark, tmp_path, ahead):
    orders, records = made_up(len(ahead))
    # Each micro-batch takes some of both streams; cuts fall between copies of one order as well.
    cuts = {"orders": [(81, 0), (120, 20)], "records": [(0, 50), (41, len(records))], "neither": [(33, 25), (77, 50)]}[ahead]
    table, taken = OverdueOrders(str(tmp_path)), (0, 0)
    for batch_id, upto in enumerate([*cuts, (len(orders), len(records))]):
        rows = [(*o, None, None) for o in orders[taken[0] : upto[0]]] + [(r[0], None, None, None, *r[1:]) for r in records[taken[1] : upto[1]]]
        for _ in range(1 + batch_id % 2):  # a micro-batch may run again after a failure
            table.write_batch(spark.createDataFrame(rows, EVENT), batch_id)
        taken = upto
    assert sorted(map(tuple, table.read(spark).collect()), key=str) == sorted(overdue(orders, records), key=str)
    # Only orders still waiting, or of the latest moment, are remembered.
    memory = spark.read.parquet(str(tmp_path / "memory" / str(batch_id % 2))).where("ord_time IS NOT NULL").collect()
    assert all(r["ord_time"] + DAY >= records[-1][2] or r["ord_time"] == orders[-1][3] for r in memory)


def test_resumes_from_its_checkpoint(spark, tmp_path):
    orders, records = made_up(5)
    for part, (some_orders, some_records) in enumerate([(orders[:50], records[:40]), (orders[50:], records[40:])]):
        spark.createDataFrame(some_orders, ORDER).write.parquet(str(tmp_path / "orders" / str(part)))
        spark.createDataFrame(some_records, RECORD).write.parquet(str(tmp_path / "records" / str(part)))
        streams = [spark.readStream.schema(s).parquet(str(tmp_path / n / "*")) for n, s in (("orders", ORDER), ("records", RECORD))]
        run_to_end(report_overdue_orders(*streams, str(tmp_path / "out"), str(tmp_path / "checkpoint")))
    found = OverdueOrders(str(tmp_path / "out")).read(spark).collect()
    assert sorted(map(tuple, found), key=str) == sorted(overdue(orders, records), key=str)
