"""Orders that nobody completed or cancelled in time, reported as soon as their time is over."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

ORDER = "ord_id long, cust_id long, free_prd_id long, ord_time timestamp"
RECORD = "ord_id long, ord_status int, updated_at timestamp"
EVENT = f"{ORDER}, ord_status int, updated_at timestamp"
# Statuses that settle an order: completed, cancelled, refunded.
SETTLED = (2, 3, 4)


def order_events(orders: DataFrame, records: DataFrame) -> DataFrame:
    """Orders and status records as one stream of events; an order has no ``updated_at``, a record no ``ord_time``."""
    missing = lambda *names: [F.lit(None).cast(kind).alias(name) for name, kind in names]
    return orders.select("ord_id", "cust_id", "free_prd_id", "ord_time", *missing(("ord_status", "int"), ("updated_at", "timestamp"))).union(
        records.select("ord_id", *missing(("cust_id", "long"), ("free_prd_id", "long"), ("ord_time", "timestamp")), "ord_status", "updated_at")
    )


class OverdueOrders:
    """The reports under ``table_dir``, and what has to be remembered between micro-batches.

    Orders come in order of ``ord_time`` and status records in order of ``updated_at``, but
    either may run ahead of the other. An order is overdue once a status record later than
    its due time has come and none has settled it from ``ord_time`` to then, both included.

    Remembered are orders that are not due yet, and settling records not older than the
    latest order, as theirs may still come. Of the latest moment, all orders and the newest
    record are kept too: they tell how far each stream has come, and copies of such an order
    are not reported again. Nothing else stays, however long the stream runs.

    Micro-batch n reads what n - 1 remembered from one of two folders and writes to the
    other. One that is run again after a failure therefore writes the same once more.
    """

    def __init__(self, table_dir: str, wait_hours: int = 24):
        self.reports, self.memory = f"{table_dir.rstrip('/')}/reports", f"{table_dir.rstrip('/')}/memory"
        self.due_at = F.col("ord_time") + F.make_dt_interval(hours=F.lit(wait_hours))

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        events = batch.withColumn("reported", F.lit(False))
        if batch_id:
            remembered = spark.read.schema(f"{EVENT}, reported boolean").parquet(f"{self.memory}/{(batch_id - 1) % 2}")
            events = events.union(remembered)
        events = events.distinct().persist()
        try:
            latest = events.agg(F.max(F.unix_micros("ord_time")), F.max(F.unix_micros("updated_at"))).first()
            last_order, last_record = (F.timestamp_micros(F.lit(micros).cast("long")) for micros in latest)
            placed = F.struct("cust_id", "free_prd_id", "ord_time")
            orders = events.where("ord_time IS NOT NULL").groupBy("ord_id").agg(F.max(placed).alias("o"), F.max("reported").alias("reported"))
            orders = orders.select("ord_id", "o.*", "reported").withColumn("due_at", self.due_at)
            orders = orders.withColumn("over", F.coalesce(F.col("due_at") < last_record, F.lit(False)))
            settling = events.where(F.col("ord_status").isin(*SETTLED)).select(F.col("ord_id").alias("settled"), "updated_at")
            in_time = (F.col("ord_id") == F.col("settled")) & F.col("updated_at").between(F.col("ord_time"), F.col("due_at"))
            open_orders = orders.join(settling, in_time, "left_anti")

            overdue = open_orders.where("over AND NOT reported").select("ord_id", "cust_id", "free_prd_id", "ord_time", "due_at")
            overdue.write.mode("overwrite").parquet(f"{self.reports}/batch_id={batch_id}")

            kept_orders = open_orders.where("NOT over").union(orders.where(F.col("ord_time") == last_order))
            may_settle = F.col("ord_status").isin(*SETTLED) & F.coalesce(F.col("updated_at") >= last_order, F.lit(True))
            kept_records = events.where(may_settle | (F.col("updated_at") == last_record)).where("updated_at IS NOT NULL")
            kept = kept_orders.select(
                "ord_id", "cust_id", "free_prd_id", "ord_time", F.lit(None).cast("int").alias("ord_status"),
                F.lit(None).cast("timestamp").alias("updated_at"), F.col("over").alias("reported"),
            ).union(kept_records)
            kept.write.mode("overwrite").parquet(f"{self.memory}/{batch_id % 2}")
        finally:
            events.unpersist()

    def read(self, spark: SparkSession) -> DataFrame:
        """Every order reported so far, once."""
        return spark.read.schema(f"{ORDER}, due_at timestamp, batch_id long").parquet(self.reports).drop("batch_id")


def report_overdue_orders(
    orders: DataFrame, records: DataFrame, table_dir: str, checkpoint_dir: str, wait_hours: int = 24, available_now: bool = True
) -> StreamingQuery:
    """Start reporting overdue orders under ``table_dir`` from a stream of orders and one of status records."""
    writer = order_events(orders, records).writeStream.foreachBatch(OverdueOrders(table_dir, wait_hours).write_batch)
    writer = writer.option("checkpointLocation", checkpoint_dir)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()
