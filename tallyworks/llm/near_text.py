"""Near-duplicate documents by SimHash fingerprints that differ in a few bits.

Two fingerprints within ``max_bits`` differing bits agree on all but that many of
six blocks of bits, so they meet under one of the keys made of the blocks that
agree. Within such a meeting, a table of Hamming distances to reference
fingerprints discards pairs: by the triangle inequality, two fingerprints whose
distances to any one reference differ by more than ``max_bits`` are further apart
than that. Only the pairs that survive are compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyworks.llm.components import connected_components
from tallyworks.llm.tables import keep, map_batches, read_documents
from tallyworks.session import unique_name

LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
BLOCKS = 6


def fingerprint(text: str | None, words_per_shingle: int) -> int:
    """SimHash of a text over its word shingles: a bit is set if it is in over half of their hashes."""
    words = (text or "").encode().translate(LOWER).split()
    if not words:
        return 0
    if len(words) <= words_per_shingle:
        return xxhash.xxh64_intdigest(b" ".join(words), 42)
    shingles = zip(*(words[i:] for i in range(words_per_shingle)), strict=False)
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(s), 42) for s in shingles), dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 16_384):
        octets = hashes[at : at + 16_384].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words_per_shingle: int) -> DataFrame:
    """The fingerprint of each text as a signed 64-bit number ``print``, one row per input row.

    ``docs`` has ``doc_id`` and ``text``; two numbers derived from them identify the row later.
    """

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(text.as_py(), words_per_shingle) for text in batch.column("text")]
            column = pa.array(np.array(prints, dtype=np.uint64).view(np.int64))
            kept = [batch.column(name) for name in ("doc_id", "row_key", "row_check")]
            yield pa.RecordBatch.from_arrays([*kept, column], ["doc_id", "row_key", "row_check", "print"])

    key, check = row_identity()
    rows = docs.select("doc_id", "text", key.alias("row_key"), check.alias("row_check"))
    return map_batches(rows, compute, "doc_id long, row_key long, row_check int, print long")


def row_identity() -> tuple[Column, Column]:
    """96 bits that only rows with the same id and text share."""
    return F.xxhash64("doc_id", "text"), F.hash("text", "doc_id")


def block_masks(max_bits: int) -> list[int]:
    """Bit masks of every choice of blocks that ``max_bits`` differing bits can leave untouched."""
    edges = [round(64 * i / BLOCKS) for i in range(BLOCKS + 1)]
    blocks = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:], strict=False)]
    return [sum(chosen) for chosen in combinations(blocks, BLOCKS - max_bits)]


def reference_prints(count: int = 16) -> np.ndarray:
    """Fingerprints that lie 32 bits from each other: bit i of the k-th is the parity of i AND k."""
    bits = [[(i & k).bit_count() & 1 for i in range(64)] for k in range(1, count + 1)]
    return np.packbits(np.array(bits, dtype=np.uint8), axis=1, bitorder="little").view("<u8").ravel()


def spanning_links(prints: np.ndarray, distances: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that join the same fingerprints as all pairs within ``max_bits`` do.

    Walks the graph from print to print. One that is reached leaves the list of
    those to compare, so a dense group costs little more than its size.
    """
    links, left = [], np.arange(len(prints))
    while len(left):
        queue, left = [int(left[0])], left[1:]
        while queue and len(left):
            at = queue.pop()
            gap = np.abs(distances[left] - distances[at]).max(axis=1)
            near = gap <= max_bits
            near[near] = np.bitwise_count(prints[left[near]] ^ prints[at]) <= max_bits
            links += [(at, int(other)) for other in left[near]]
            queue += left[near].tolist()
            left = left[~near]
    return links


def near_prints(prints: DataFrame, max_bits: int, tile: int = 4_096) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints within ``max_bits`` bits of each other.

    ``prints`` has a column ``print`` without repeats. A meeting of more than
    ``tile`` fingerprints is dealt out to pairs of tiles, so that a task never
    holds more than two tiles of it, and every pair still meets in one task.
    """
    masks = F.array(*[F.lit(m - (1 << 64) if m >> 63 else m) for m in block_masks(max_bits)])
    keyed = prints.select("print", F.posexplode(masks).alias("choice", "mask")).select(
        "print", "choice", F.col("print").bitwiseAND(F.col("mask")).alias("shared")
    )
    meetings = keyed.groupBy("choice", "shared").agg(F.count("*").alias("members")).where("members > 1")
    tiles = F.ceil(F.col("members") / tile)
    own = F.pmod(F.xxhash64("print"), F.col("tiles"))
    dealt = (
        keyed.join(meetings, ["choice", "shared"])
        .withColumn("tiles", tiles)
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1)))
        .select("choice", "shared", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "print")
    )
    keys = ["choice", "shared", "i", "j"]
    references = reference_prints()

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in whole_groups(batches, keys):
            values = group.column("print").to_numpy().view(np.uint64)
            distances = np.bitwise_count(values[:, None] ^ references).astype(np.int8)
            ids = [group.column(k).to_numpy() for k in keys]
            breaks = np.flatnonzero(np.any([c[1:] != c[:-1] for c in ids], axis=0)) + 1
            links = [
                (start + x, start + y)
                for start, end in zip([0, *breaks.tolist()], [*breaks.tolist(), len(values)], strict=True)
                if end - start > 1
                for x, y in spanning_links(values[start:end], distances[start:end], max_bits)
            ]
            pairs = values.view(np.int64)[np.array(links, dtype=np.int64).reshape(-1, 2)]
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    together = dealt.repartition(*keys).sortWithinPartitions(*keys)
    return map_batches(together, link, "a long, b long")


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Tables of the same rows, in order, each ending where a group of equal ``keys`` ends."""
    rest: pa.Table | None = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        rows = rows if rest is None else pa.concat_tables([rest, rows])
        if not rows.num_rows:
            continue
        same = np.all([c == c[-1] for c in (rows.column(k).to_numpy() for k in keys)], axis=0)
        cut = int(len(same) - np.argmin(same[::-1])) if not same.all() else 0
        if cut:
            yield rows.slice(0, cut).combine_chunks()
        rest = rows.slice(cut)
    if rest is not None and rest.num_rows:
        yield rest.combine_chunks()


def place_prints(prints: DataFrame, max_bits: int) -> DataFrame:
    """``component`` of every distinct ``print``: one number per group of linked fingerprints."""
    distinct = prints.select("print").distinct()
    parts = connected_components(near_prints(distinct, max_bits)).withColumnRenamed("node", "print")
    return distinct.join(parts, "print", "left").select("print", F.coalesce("component", "print").alias("component"))


def group_near_documents(docs: DataFrame, words_per_shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """The fingerprint and near-duplicate group of each document.

    Returns one row per input row: ``doc_id``, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest id that links of ``max_bits`` or fewer differing
    bits reach. A document with no words (empty, blank or null text) has fingerprint
    zero and links like any other. Copies share a fingerprint and are compared once.
    A null id stands in no ``component_id`` unless its whole group has none.
    """
    prints = keep(fingerprints(docs, words_per_shingle), "fingerprints")
    placed = place_prints(prints, max_bits)
    lowest = prints.groupBy("print").agg(F.min("doc_id").alias("first")).join(placed, "print")
    lowest = lowest.groupBy("component").agg(F.min("first").alias("component_id"))
    group_of = placed.join(lowest, "component").select("print", "component_id")
    return prints.join(group_of, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_of_each(docs: DataFrame, words_per_shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """The documents, with all their columns, without near duplicates: of each group the one with the smallest id.

    Where several rows of a group share that id, one of them stays. Documents without an id come last.
    """
    prints = keep(fingerprints(docs, words_per_shingle), "fingerprints")
    row = F.struct(F.col("doc_id").isNull(), "doc_id", "row_key", "row_check")
    first = prints.groupBy("print").agg(F.min(row).alias("row")).join(place_prints(prints, max_bits), "print")
    first = first.groupBy("component").agg(F.min("row").alias("row")).select("row.row_key", "row.row_check")
    key, check = row_identity()
    chosen = docs.join(first, (key == first["row_key"]) & (check == first["row_check"]), "left_semi")
    # Exact repeats of a chosen row share its identity; only the first of them stays.
    copy = unique_name("copy")
    copies = F.row_number().over(Window.partitionBy(key, check).orderBy(key))
    return chosen.withColumn(copy, copies).where(F.col(copy) == 1).drop(copy)


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose texts are equal or nearly so, to train on one of each."""
    return group_near_documents(read_documents(spark, root))
