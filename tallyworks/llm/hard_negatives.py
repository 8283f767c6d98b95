"""Hard negatives for contrastive training: rows of another label that score just below a positive.

An anchor has several positives, and each asks for the best negatives in a window of scores
below its own. The windows overlap. The positives' scores cut the scale into slots that do
not, so a scan keeps the best few negatives of each slot, whatever the number of windows
over it. The best few at or below a positive's score are then those of its slot followed by
those of all lower ones: a suffix of one falling list answers each window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.llm.tables import finite_vector, keep, map_batches, matrix_of, whole_numbers

FOUND = "anchor long, slot int, score long, vec_id long"
MINED = "anchor long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
STRIP = 256  # anchors scored at a time


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact products of the rows of two matrices of whole numbers, as long as they fit into 64 bits."""
    lengths = [np.sqrt((m.astype(np.float64) ** 2).sum(axis=1).max(initial=0)) for m in (a, b)]
    if lengths[0] * lengths[1] < 1 << 52:  # no sum on the way exceeds what a double holds exactly
        return (a.astype(np.float64) @ b.astype(np.float64).T).astype(np.int64)
    return a @ b.T


def best_of_slots(found: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` best entries of each anchor and slot; columns are anchor, slot, score and id."""
    found = found[:, np.lexsort((found[3], -found[2], found[1], found[0]))]
    fresh = np.ones(found.shape[1], dtype=bool)
    fresh[1:] = (found[:2, 1:] != found[:2, :-1]).any(axis=0)
    first = np.flatnonzero(fresh)
    rank = np.arange(found.shape[1]) - first[np.cumsum(fresh) - 1]
    return found[:, rank < count]


def scan(rows: DataFrame, anchors: pa.Table, limits: np.ndarray, floors: np.ndarray, count: int, same: bool) -> DataFrame:
    """The best ``count`` rows of each anchor and slot among those of its label, or of all other labels.

    ``limits`` has each anchor's upper limits of slots, falling, and ``floors`` its lowest
    score of use. Every task keeps its own best before they are compared between tasks.
    """
    labels = {label: number for number, label in enumerate(dict.fromkeys(anchors.column("label").to_pylist()))}
    own_labels = np.array([labels[label] for label in anchors.column("label").to_pylist()])
    own_ids, numbers = anchors.column("vec_id").to_numpy(), anchors.column("anchor").to_numpy()
    own_x = matrix_of(anchors.column("x").combine_chunks())

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = np.empty((4, 0), dtype=np.int64)
        # The score an entry must reach in its slot, once the slot is full.
        bars = np.full(limits.shape, np.iinfo(np.int64).min)
        for batch in batches:
            ids, x = batch.column("vec_id").to_numpy(), matrix_of(batch.column("x"))
            other = np.array([labels.get(label, -1) for label in batch.column("label").to_pylist()])
            fresh = [best]
            for top in range(0, len(own_x), STRIP):
                strip = slice(top, top + STRIP)
                scores = inner_products(own_x[strip], x)
                able = (scores <= limits[strip, :1]) & (scores >= np.maximum(floors[strip], bars[strip].min(axis=1))[:, None])
                able &= (own_labels[strip, None] == other) == same
                able &= own_ids[strip, None] != ids
                anchor, row = np.nonzero(able)
                scores = scores[anchor, row]
                slot = (scores[:, None] <= limits[top + anchor]).sum(axis=1) - 1
                over = scores >= bars[top + anchor, slot]
                fresh.append(np.stack([top + anchor[over], slot[over], scores[over], ids[row[over]]]))
            best = best_of_slots(np.concatenate(fresh, axis=1), count)
            last = best[:2, count - 1 :]  # of equal anchor and slot as the entry count - 1 before: the last of a full slot
            full = np.flatnonzero((last == best[:2, : last.shape[1]]).all(axis=0)) + count - 1
            bars[best[0, full], best[1, full]] = best[2, full]
        yield pa.RecordBatch.from_arrays(
            [pa.array(numbers[best[0]]), pa.array(best[1].astype(np.int32)), pa.array(best[2]), pa.array(best[3])],
            ["anchor", "slot", "score", "vec_id"],
        )

    rank = F.row_number().over(Window.partitionBy("anchor", "slot").orderBy(F.desc("score"), "vec_id"))
    found = map_batches(rows.select("vec_id", "label", "x"), search, FOUND)
    return found.withColumn("rank", rank).where(F.col("rank") <= count)


def blocks_of(anchors: DataFrame, block_bytes: int) -> Iterator[pa.Table]:
    """The anchors in blocks of vectors of one length, which take about ``block_bytes`` each."""
    sizes = anchors.groupBy(F.size("x")).count().collect()
    for size, count in sorted(map(tuple, sizes)):
        blocks = count * size * 8 // block_bytes + 1
        for block in range(blocks):
            held = anchors.where((F.size("x") == size) & (F.pmod(F.xxhash64("anchor"), F.lit(blocks)) == block)).toArrow()
            if held.num_rows:
                yield held


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 5,
    least_percent: int = 80,
    scale: int = 256,
    block_bytes: int = 32 << 20,
) -> DataFrame:
    """The hardest negatives of each anchor's positives.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``, and ``is_anchor`` says
    which rows to search for. Embeddings are multiplied by ``scale`` and rounded down, so that
    scores, their inner products with the anchor, are exact whole numbers. Higher scores
    come first, of equal ones the smaller ``vec_id``. An anchor's positives are its first
    ``positives`` other rows of the same label. For each, the first ``negatives`` rows of
    other labels are returned whose score lies between ``least_percent`` percent of the
    positive's and the positive's own: ``anchor_id``, ``positive_id``, ``rank``,
    ``negative_id``, ``positive_score`` and ``negative_score``. A positive with a score
    below zero has no negatives, as that range is empty.

    Rows without id or label take no part, nor do embeddings that are null, hold null or
    non-finite entries, or are so long (over a hundred million after scaling) that windows
    of scores do not fit into 64 bits. Vectors of different lengths are not compared. Rows with an
    anchor's id count as the anchor itself. Every repeated row counts on its own.

    All rows are scanned twice for each block of anchors; a block is what every task holds.
    """
    length = F.aggregate("x", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite_vector("embedding"))
    x = whole_numbers("embedding", scale).alias("x")
    anchors = rows.where(is_anchor).select("vec_id", "label", x).where(length < float(1 << 54))
    rows = rows.select("vec_id", "label", x).where(length < float(1 << 54))
    anchors = keep(anchors.withColumn("anchor", F.monotonically_increasing_id()), "anchors")
    mined = vectors.sparkSession.createDataFrame([], MINED)
    for block in blocks_of(anchors, block_bytes):
        alike = rows.where(F.size("x") == len(block.column("x")[0]))
        mined = mined.unionByName(keep(mine_block(alike, block, positives, negatives, least_percent), "negatives"))
    named = mined.join(anchors.select("anchor", F.col("vec_id").alias("anchor_id")), "anchor")
    return named.select("anchor_id", *mined.columns[1:])


def mine_block(rows: DataFrame, anchors: pa.Table, positives: int, negatives: int, least_percent: int) -> DataFrame:
    """:func:`mine_hard_negatives` for the anchors of one block."""
    count = anchors.num_rows
    highest, lowest = np.full((count, 1), np.iinfo(np.int64).max), np.full(count, np.iinfo(np.int64).min)
    near = keep(scan(rows, anchors, highest, lowest, positives, same=True), "positives")
    # One row for each anchor and positive: as many as the block's anchors allow.
    place = {number: at for at, number in enumerate(anchors.column("anchor").to_pylist())}
    limits = np.full((count, positives), np.iinfo(np.int64).min)
    scores = near.select("anchor", "score").distinct().orderBy("anchor", F.desc("score")).toArrow()
    at = np.array([place[number] for number in scores.column("anchor").to_pylist()], dtype=np.int64)
    fresh = np.ones(len(at), dtype=bool)
    fresh[1:] = at[1:] != at[:-1]
    limits[at, np.arange(len(at)) - np.flatnonzero(fresh)[np.cumsum(fresh) - 1]] = scores.column("score").to_numpy()
    # Below the lowest window nothing is of use. Positives below zero have no window.
    windows = np.where(limits >= 0, -(-limits * least_percent // 100), np.iinfo(np.int64).max)
    far = scan(rows, anchors, limits, windows.min(axis=1), negatives, same=False)
    falling = F.array_sort(F.collect_list(F.struct("slot", (-F.col("score")).alias("lower"), "vec_id")))
    far = far.groupBy("anchor").agg(falling.alias("falling"))
    slot = F.dense_rank().over(Window.partitionBy("anchor").orderBy(F.desc("score"))) - 1
    near = near.select("anchor", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"), slot.alias("own"))
    suffix = F.slice(F.filter("falling", lambda entry: entry["slot"] >= F.col("own")), 1, negatives)
    inside = F.filter(suffix, lambda entry: -entry["lower"] * 100 >= F.col("positive_score") * least_percent)
    mined = near.join(far, "anchor").select("anchor", "positive_id", "positive_score", F.posexplode(inside).alias("at", "negative"))
    return mined.select(
        "anchor",
        "positive_id",
        (F.col("at") + 1).alias("rank"),
        F.col("negative.vec_id").alias("negative_id"),
        "positive_score",
        (-F.col("negative.lower")).alias("negative_score"),
    )
