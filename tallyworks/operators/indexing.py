"""Dense integer ids for values of any type, assigned without collecting the values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.session import checkpoint_ready

# monotonically_increasing_id puts the partition number in the upper 31 bits and
# the row position inside the partition in the lower 33 bits.
_ROW_BITS = 33


def dense_index(df: DataFrame, col: str, index_col: str = "idx") -> DataFrame:
    """Map each distinct non-NULL value of ``col`` to an id in 0..n-1.

    Rows are numbered inside each partition and shifted by the sizes of the
    partitions before them; only one count per partition reaches the driver. The
    mapping is checkpointed, so every later use sees the same ids.
    """
    checkpoint_ready(df.sparkSession)
    values = df.select(col).where(F.col(col).isNotNull()).distinct()
    numbered = values.select(
        col,
        F.shiftright(F.monotonically_increasing_id(), _ROW_BITS).alias("_part"),
        (F.monotonically_increasing_id() % F.lit(1 << _ROW_BITS)).alias("_row"),
    ).checkpoint(eager=True)
    sizes = sorted((r[0], r[1]) for r in numbered.groupBy("_part").count().collect())
    offsets, running = [], 0
    for part, size in sizes:
        offsets.append((part, running))
        running += size
    spark = df.sparkSession
    offset_df = spark.createDataFrame(offsets, "_part long, _offset long")
    # One row per input partition: a bounded side, broadcast.
    joined = numbered.join(F.broadcast(offset_df), "_part")
    return joined.select(col, (F.col("_offset") + F.col("_row")).cast("int").alias(index_col))
