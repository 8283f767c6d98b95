"""Near-duplicate embeddings by exact cosine, comparing tiles of vectors a few dimensions at a time.

The vectors are turned so that their principal components come first. Products of
two tiles are summed over the leading components, where most of a vector's length
lies; what the others can still add is at most the product of the remaining
lengths. Pairs that cannot reach the threshold any more are dropped, and only the
rest is carried on to the next components. The turn keeps all cosines, so every
link is found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.llm.components import connected_components
from tallyworks.llm.near_text import whole_groups
from tallyworks.llm.tables import keep, map_batches
from tallyworks.sources.tables import read_table

BLOCK = 16  # components that are added at a time


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length 1 in the same directions. They are scaled first, so that no square is lost or too large."""
    vectors = vectors.astype(np.float64)
    # A power of two changes no digit of an entry.
    vectors = np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def principal_axes(vectors: DataFrame, sample: int = 10_000) -> dict[int, np.ndarray]:
    """For each vector length, an orthogonal matrix whose first columns hold most of the variation.

    Estimated on up to ``sample`` vectors of each of the lengths that occur; any sample gives right results.
    """
    axes = {}
    for (size,) in vectors.select(F.size("embedding")).distinct().collect():
        rows = vectors.where(F.size("embedding") == size).select("embedding").limit(sample).toPandas()
        unit = unit_rows(np.stack(rows["embedding"]))
        axes[size] = np.linalg.eigh(unit.T @ unit)[1][:, ::-1]
    return axes


def linked_pairs(a: np.ndarray, b: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows i of ``a`` and j of ``b``, both turned unit vectors, whose product reaches the threshold."""
    found = [np.empty((2, 0), dtype=np.int64)]
    # Length that is left after each block of components.
    rest_a, rest_b = (np.sqrt(np.maximum(0, np.cumsum((x**2)[:, ::-1], axis=1)[:, ::-1])) for x in (a, b))
    for top in range(0, len(a), 256):
        strip = slice(top, top + 256)
        sums = a[strip, :BLOCK] @ b[:, :BLOCK].T
        at = BLOCK
        reach = sums + (np.outer(rest_a[strip, at], rest_b[:, at]) if at < a.shape[1] else 0)
        i, j = np.nonzero(reach >= threshold - 1e-12)
        sums = sums[i, j]
        while at < a.shape[1]:
            part = slice(at, at + BLOCK)
            sums = sums + np.einsum("ij,ij->i", a[top + i, part], b[j, part])
            at += BLOCK
            if at < a.shape[1]:
                able = sums + rest_a[top + i, at] * rest_b[j, at] >= threshold - 1e-12
                i, j, sums = i[able], j[able], sums[able]
        near = sums >= threshold - 1e-15
        found.append(np.stack([top + i[near], j[near]]))
    i, j = np.concatenate(found, axis=1)
    return i, j


def local_groups(size: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For each of ``size`` nodes, the first node of its component under the links i-j."""
    low = np.arange(size)
    while True:
        new = low.copy()
        np.minimum.at(new, i, low[j])
        np.minimum.at(new, j, low[i])
        new = new[new]
        if np.array_equal(new, low):
            return low
        low = new


def compare_tiles(nodes: DataFrame, axes: dict[int, np.ndarray], threshold: float, tile: int) -> DataFrame:
    """``node``, ``other`` and ``links``: a spanning set of links, and how many vectors each node links to.

    ``nodes`` has ``node``, ``label``, ``embedding`` and ``copies``. Vectors further
    apart along the first axis than the threshold allows never meet: they are cut
    into cells of that width, of which only neighbours are compared, in tiles of
    about ``tile`` vectors.
    """
    width = float(np.sqrt(2 - 2 * threshold))

    def turn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            unit = [unit_rows(np.array([v.as_py()]))[0] for v in batch.column("embedding")]
            turned = [v @ axes[len(v)] for v in unit]
            cells = pa.array([int(v[0] // width) for v in turned], pa.int32())
            columns = [batch.column(c) for c in ("node", "label", "copies")]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(turned, pa.list_(pa.float64())), cells], ["node", "label", "copies", "turned", "cell"]
            )

    label = nodes.schema["label"].dataType.simpleString()
    turned = map_batches(nodes, turn, f"node long, label {label}, copies long, turned array<double>, cell int")
    turned = keep(turned.withColumn("size", F.size("turned")), "turned-vectors")
    keys = ["label", "size", "cell"]
    counts = turned.groupBy(*keys).agg(F.ceil(F.count("*") / tile).alias("tiles"))
    beside = counts.select("label", "size", (F.col("cell") - 1).alias("cell"), F.col("tiles").alias("next"))
    beside = beside.unionByName(counts.select(*keys, F.lit(0).cast("long").alias("next")))
    beside = beside.groupBy(*keys).agg(F.max("next").alias("next"))
    # In a cell's comparisons its own tiles come first, then those of the next cell.
    at_home = turned.join(counts.join(beside, keys), keys)
    at_home = at_home.withColumn("own", F.pmod(F.xxhash64("node"), F.col("tiles")))
    next_door = turned.withColumn("cell", F.col("cell") - 1).join(counts, keys)
    next_door = next_door.join(beside, keys).withColumn("own", F.col("tiles") + F.pmod(F.xxhash64("node"), F.col("next")))
    partners = F.sequence(F.lit(0).cast("long"), F.col("tiles") + F.col("next") - 1)
    own_partners = F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1)
    dealt = at_home.withColumn("other", F.explode(partners)).unionByName(
        next_door.withColumn("other", F.explode(own_partners))
    )
    groups = [*keys, "i", "j"]
    dealt = dealt.select(
        *keys, F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "own", "node", "copies", "turned"
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_groups(batches, groups):
            ids = [rows.column(k).to_numpy() for k in groups]
            breaks = np.flatnonzero(np.any([c[1:] != c[:-1] for c in ids], axis=0)) + 1
            for start, end in zip([0, *breaks.tolist()], [*breaks.tolist(), rows.num_rows], strict=True):
                group = rows.slice(start, end - start).combine_chunks()
                vectors = group.column("turned").combine_chunks().flatten().to_numpy().reshape(end - start, -1)
                node, copies, own = (group.column(c).to_numpy() for c in ("node", "copies", "own"))
                if ids[3][start] == ids[4][start]:
                    i, j = linked_pairs(vectors, vectors, threshold)
                    i, j = i[i < j], j[i < j]
                else:
                    left, right = np.flatnonzero(own == ids[3][start]), np.flatnonzero(own != ids[3][start])
                    i, j = linked_pairs(vectors[left], vectors[right], threshold)
                    i, j = left[i], right[j]
                links = np.bincount(i, copies[j], len(node)) + np.bincount(j, copies[i], len(node))
                first, some = node[local_groups(len(node), i, j)], links > 0
                yield pa.RecordBatch.from_arrays(
                    [pa.array(node[some]), pa.array(first[some]), pa.array(links[some].astype(np.int64))],
                    ["node", "other", "links"],
                )

    together = dealt.repartition(*groups).sortWithinPartitions(*groups)
    return map_batches(together, compare, "node long, other long, links long")


def group_near_vectors(vectors: DataFrame, threshold: float = 0.93, tile: int = 1_024) -> DataFrame:
    """Links between vectors of one label with a cosine of ``threshold`` or more.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``. Returns one row per input
    row: ``vec_id``, ``n_links`` (other rows linked directly), ``component_id``
    (smallest id that links reach) and ``kept`` (whether that is its own id). Rows
    without a label, and vectors that are null, zero, or hold null or non-finite
    components, link with nothing. Equal vectors are compared as one. Vectors of
    different lengths do not link. Every input row is a vector of its own, even if
    its id or the whole row repeats.
    """
    fine = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(F.col("label").isNotNull() & fine & F.exists("embedding", lambda x: x != 0), F.lit(False))
    rows = vectors.select(
        "vec_id",
        "label",
        "embedding",
        usable.alias("usable"),
        F.xxhash64("label", "embedding").alias("key"),
        F.hash("embedding", "label").alias("check"),
    )
    nodes = rows.where("usable").groupBy("key", "check")
    nodes = nodes.agg(
        F.first("label").alias("label"),
        F.first("embedding").alias("embedding"),
        F.count("*").alias("copies"),
        F.min("vec_id").alias("first"),
    )
    nodes = keep(nodes.withColumn("node", F.monotonically_increasing_id()), "vectors")
    axes = principal_axes(nodes)
    links = keep(compare_tiles(nodes.select("node", "label", "embedding", "copies"), axes, threshold, tile), "near-vectors")
    parts = connected_components(links.select(F.col("node").alias("a"), F.col("other").alias("b")))
    degrees = links.groupBy("node").agg(F.sum("links").alias("links"))
    placed = nodes.select("node", "key", "check", "copies", "first").join(parts, "node", "left").join(degrees, "node", "left")
    placed = placed.withColumn("component", F.coalesce("component", "node"))
    lowest = placed.groupBy("component").agg(F.min("first").alias("component_id"))
    near = placed.join(lowest, "component").select(
        "key", "check", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id"
    )
    alone = rows.where("not usable").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    linked = rows.where("usable").select("vec_id", "key", "check").join(near, ["key", "check"])
    every = linked.select("vec_id", "n_links", "component_id").unionByName(alone)
    return every.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def near_duplicate_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Groups of embeddings of one label that are nearly equal, to keep one of each."""
    return group_near_vectors(read_table(spark, root, "embeddings"))
