"""Packing documents into token sequences of one fixed length with little padding.

Only the length of a piece matters for where it fits, and there are no more
lengths than a sequence has tokens. So the packing is planned on the histogram of
lengths, whatever the size of the corpus: first every small set of pieces that
provably belongs in one sequence is fixed, which shrinks the problem without
giving up the optimum, then the rest is placed by best fit, longest first. Spark
counts the lengths, numbers the pieces of each length, and looks up their places.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyworks.llm.byte_pairs import Encoder, default_tokenizer
from tallyworks.llm.tables import keep, map_batches, read_documents

PIECE_COLUMNS = ["piece", "start", "length", "ids_crc32"]
Bins = list[tuple[int, list[tuple[int, int]]]]  # how many sequences, and their pieces as (length, copies)


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int) -> DataFrame:
    """Documents as pieces of at most ``capacity`` tokens; of a longer one, only the first may be shorter."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer)
        for batch in batches:
            source, columns = [], defaultdict(list)
            for row, text in enumerate(batch.column("text")):
                ids = np.append(encoder.ids(text.as_py() or ""), end_id).astype("<u4")
                first = len(ids) % capacity or capacity
                ends = range(first, len(ids) + 1, capacity)
                for piece, end in enumerate(ends):
                    start = max(0, end - capacity) if piece else 0
                    source.append(row)
                    columns["piece"].append(piece)
                    columns["start"].append(start)
                    columns["length"].append(end - start)
                    columns["ids_crc32"].append(zlib.crc32(ids[start:end]))
            kinds = {"piece": pa.int32()}
            arrays = [pa.array(columns[name], kinds.get(name, pa.int64())) for name in PIECE_COLUMNS]
            doc_ids = batch.column("doc_id").take(pa.array(source, pa.int64()))
            yield pa.RecordBatch.from_arrays([doc_ids, *arrays], ["doc_id", *PIECE_COLUMNS])

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long"
    return map_batches(docs.select("doc_id", "text"), cut, schema)


def dominating_set(left: np.ndarray, size: int) -> list[int] | None:
    """Lengths that provably belong with a piece of ``size``, or None if no small set is proven.

    ``left[n]`` is the number of pieces of length n that are still to place, the
    piece itself not counted. A set dominates another if the other's pieces can be
    swapped for its own, group by group, without taking more room anywhere.
    """
    room = len(left) - 1 - size
    fitting = np.flatnonzero(left[: room + 1])
    if not len(fitting):
        return []
    smallest = np.repeat(fitting[:3], np.minimum(left[fitting[:3]], 3))[:3]
    largest = int(fitting[-1])
    if largest == room or smallest[:2].sum() > room or len(smallest) < 2:
        return [largest]
    if len(smallest) == 3 and smallest.sum() <= room:
        return None  # sets of four and more pieces are not searched
    partner = np.array([next_fit(left, fitting, int(x), room) for x in fitting])
    if largest >= (fitting + partner)[partner > 0].max(initial=0):
        return [largest]
    best, second = int(partner[-1]), int(np.minimum(fitting, partner).max())
    return [largest, best] if best and best >= second else None


def next_fit(left: np.ndarray, fitting: np.ndarray, taken: int, room: int) -> int:
    """The longest piece that still fits beside one of length ``taken``, or 0."""
    at = int(np.searchsorted(fitting, room - taken, side="right")) - 1
    if at >= 0 and fitting[at] == taken and left[taken] < 2:
        at -= 1
    return int(fitting[at]) if at >= 0 else 0


def reduce_by_dominance(left: np.ndarray) -> Bins:
    """Fix every sequence that a dominating set proves right, taking its pieces out of ``left``."""
    fixed: Bins = []
    changed = True
    while changed:
        changed = False
        for size in np.flatnonzero(left)[::-1].tolist():
            while left[size]:
                left[size] -= 1
                others = dominating_set(left, size)
                left[size] += 1
                if others is None:
                    break
                pieces = [(n, (others + [size]).count(n)) for n in sorted({size, *others}, reverse=True)]
                times = min(int(left[n]) // copies for n, copies in pieces)
                for n, copies in pieces:
                    left[n] -= times * copies
                fixed.append((times, pieces))
                changed = True
    return fixed


def best_fit(left: np.ndarray) -> Bins:
    """Place the pieces in ``left``, longest first, each into the fullest sequence that has room for it."""
    capacity = len(left) - 1
    open_bins: dict[int, Bins] = defaultdict(list)  # by the room they have
    for size in np.flatnonzero(left)[::-1].tolist():
        count = int(left[size])
        while count:
            room = min((r for r, bins in open_bins.items() if r >= size and bins), default=capacity)
            times, pieces = open_bins[room].pop() if open_bins[room] else (count, [])
            copies = min(room // size, count)
            used = min(times, count // copies)
            if times > used and pieces:
                open_bins[room].append((times - used, pieces))
            open_bins[room - copies * size].append((used, [*pieces, (size, copies)]))
            count -= used * copies
    return [bin_ for bins in open_bins.values() for bin_ in bins]


def plan_places(counts: dict[int, int], capacity: int) -> dict[str, np.ndarray]:
    """Where the pieces of each length go, by their number within that length.

    Entry i holds for pieces of ``length[i]`` numbered from ``number[i]`` up to the
    next entry: ``copies[i]`` of them lie side by side from ``offset[i]`` on in each
    sequence, counting sequences from ``sequence[i]``.
    """
    left = np.zeros(capacity + 1, dtype=np.int64)
    for length, count in counts.items():
        left[length] = count
    bins = reduce_by_dominance(left)
    bins += best_fit(left)
    rows, numbered, sequence = [], defaultdict(int), 0
    for times, pieces in bins:
        offset = 0
        for length, copies in pieces:
            rows.append((length, numbered[length], copies, offset, sequence))
            numbered[length] += times * copies
            offset += length * copies
        sequence += times
    table = np.array(sorted(rows), dtype=np.int64).reshape(-1, 5)
    return dict(zip(["length", "number", "copies", "offset", "sequence"], table.T, strict=True))


def number_within_length(pieces: DataFrame, rows_per_share: int = 100_000) -> DataFrame:
    """Adds ``number``: 0, 1, 2 ... over the pieces of each length.

    The pieces of a common length are dealt to shares that are numbered side by
    side, so no task sorts all of them. Pieces that tie are equal in every column.
    """
    most = pieces.groupBy("length").count().agg(F.max("count")).first()[0] or 1
    share = F.pmod(F.xxhash64(*pieces.columns), F.lit(-(-most // rows_per_share)))
    shared = pieces.withColumn("share", share)
    before = Window.partitionBy("length").orderBy("share").rowsBetween(Window.unboundedPreceding, -1)
    starts = shared.groupBy("length", "share").count()
    starts = starts.select("length", "share", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    inside = F.row_number().over(Window.partitionBy("length", "share").orderBy(*pieces.columns)) - 1
    numbered = shared.withColumn("inside", inside).join(starts, ["length", "share"])
    return numbered.select(*pieces.columns, (F.col("first") + F.col("inside")).alias("number"))


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """Place every document in token sequences of at most ``capacity`` tokens.

    A document's tokens are followed by ``end_id``; null texts count as empty and
    still have that one token. Returns one row per piece: ``doc_id``, ``piece``,
    ``start`` (tokens of the document before it), ``length``, ``ids_crc32`` of its
    ids as little-endian 32-bit numbers, ``sequence_id`` and ``offset`` in that
    sequence, without gaps. Repeated rows are packed as often as they occur.
    """
    pieces = keep(token_pieces(docs, tokenizer, capacity, end_id), "pieces")
    counts = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    plan = plan_places(counts, capacity)
    number_bits = max(counts.values(), default=0).bit_length()

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Length and number as one sortable key.
        keys = (plan["length"] << number_bits) + plan["number"]
        for batch in batches:
            length, number = (batch.column(c).to_numpy() for c in ("length", "number"))
            at = np.searchsorted(keys, (length << number_bits) + number, side="right") - 1
            among = number - plan["number"][at]
            sequence = plan["sequence"][at] + among // plan["copies"][at]
            offset = plan["offset"][at] + among % plan["copies"][at] * length
            columns = [batch.column(c) for c in ("doc_id", *PIECE_COLUMNS)]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(sequence), pa.array(offset)],
                ["doc_id", *PIECE_COLUMNS, "sequence_id", "offset"],
            )

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    return map_batches(number_within_length(pieces), place, schema)


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into 1,024-token training sequences."""
    return pack_documents(read_documents(spark, root), default_tokenizer())
