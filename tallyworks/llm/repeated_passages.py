"""Removing passages that an earlier document already holds, found by their windows of words.

Most windows occur once, so sending them all around to be grouped would be waste. The
texts are dealt into parts. Each part counts its windows in a count-min sketch, and the
sketches are merged: a merged counter is never below the true count. Only windows with
an estimate of two or more are then grouped by their content. No repeated window is lost,
and the few that are estimated too high are found to be unique in the grouping.

A part sends its counters and windows in sorted runs, one for each slice of the hashes.
The answer to a run is one bit for each of its entries, as the part can build the run again.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.llm.tables import read_documents
from tallyworks.session import ship_code_by_value

SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
SKETCH_ROWS = 2
LAST = np.iinfo(np.int64).max  # stands for the id of a document without one
STRETCH = 1 << 18  # bytes hashed at a time
BASE = 0x9E3779B97F4A7C15 - 2  # leaves 3 when divided by 8, so that its powers repeat late


def mix(values: np.ndarray, seed: int) -> np.ndarray:
    """Spread 64-bit numbers over all 64 bits, differently for each ``seed``."""
    values = (values ^ np.uint64(xxhash.xxh64_intdigest(b"", seed))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def powers(base: int, count: int) -> np.ndarray:
    """``base`` to the powers 0 to ``count - 1``, modulo 2 to the 64."""
    factors = np.full(count, base, dtype=np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


LETTERS = mix(np.arange(256, dtype=np.uint64), 1)
RISING, FALLING = powers(BASE, STRETCH), powers(pow(BASE, -1, 1 << 64), STRETCH)


@dataclass
class Words:
    """The words of several texts: the ``document`` each is in and a 64-bit ``hash`` of it."""

    document: np.ndarray
    hash: np.ndarray

    @classmethod
    def of(cls, texts: list[bytes]) -> Words:
        ends = np.cumsum([len(t) + 1 for t in texts])
        octets = np.frombuffer(b" " + b" ".join(texts) + b" ", dtype=np.uint8)
        edges = np.flatnonzero(np.diff(SPACE[octets]))
        first, last = edges[::2] + 1, edges[1::2] + 1
        hashes = np.empty(len(first), dtype=np.uint64)
        at = 0
        while at < len(first):
            start = first[at]
            upto = int(np.searchsorted(last, start + STRETCH, side="right"))
            if upto == at:  # a word longer than a stretch
                hashes[at] = xxhash.xxh64_intdigest(octets[start : last[at]].tobytes())
                at += 1
                continue
            stretch = LETTERS[octets[start : last[upto - 1]]] * RISING[: last[upto - 1] - start]
            sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(stretch, dtype=np.uint64)])
            here = slice(at, upto)
            hashes[here] = (sums[last[here] - start] - sums[first[here] - start]) * FALLING[first[here] - start]
            at = upto
        return cls(np.searchsorted(ends, first - 1, side="right"), hashes)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where windows of ``size`` words start, and a 64-bit and a 32-bit hash of each one's words."""
        count = max(0, len(self.hash) - size + 1)
        starts = np.flatnonzero(self.document[:count] == self.document[len(self.hash) - count :])
        hashes = []
        for seed in (2, 3):
            words, sums = mix(self.hash, seed), np.zeros(count, dtype=np.uint64)
            for at, factor in enumerate(powers(BASE, size)):
                sums += words[at : at + count] * factor
            hashes.append(mix(sums[starts], seed))
        return starts, hashes[0], (hashes[1] >> np.uint64(32)).astype(np.uint32)


def pack(numbers: np.ndarray) -> bytes:
    """64-bit numbers with equal bytes of all of them together, which compresses well if they are small."""
    return numbers.view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack(column: pa.ChunkedArray) -> list[np.ndarray]:
    """The numbers that :func:`pack` packed, as unsigned ones."""
    return [np.frombuffer(x, dtype=np.uint8).reshape(8, -1).T.copy().view(np.uint64).ravel() for x in column.to_pylist()]


def pack_run(numbers: np.ndarray) -> bytes:
    """Sorted unsigned numbers as their differences."""
    return pack(np.diff(numbers, prepend=np.uint64(0)))


def unpack_runs(column: pa.ChunkedArray) -> list[np.ndarray]:
    """The numbers that :func:`pack_run` packed."""
    return [np.cumsum(steps, dtype=np.uint64) for steps in unpack(column)]


def runs(values: np.ndarray, width: int, slices: int) -> Iterator[tuple[int, slice]]:
    """The run of each slice in sorted ``values`` of ``width`` bits, if it has any."""
    edges = [-(-(number << width) // slices) for number in range(slices)]
    edges = np.searchsorted(values, np.array(edges, dtype=np.uint64)).tolist()
    for number, (low, high) in enumerate(zip(edges, [*edges[1:], len(values)], strict=True)):
        if low < high:
            yield number, slice(low, high)


def bits(octets: bytes, count: int) -> np.ndarray:
    """The first ``count`` bits of ``octets``."""
    return np.unpackbits(np.frombuffer(octets, dtype=np.uint8), count=count).astype(bool)


@dataclass
class Search:
    """Finds repeated windows of ``size`` words, with sketches of ``2 ** width`` counters a row."""

    size: int
    width: int
    slices: int

    def counters(self, hashes: np.ndarray, row: int) -> np.ndarray:
        """The counter of each window in a ``row`` of the sketch."""
        return mix(hashes, 10 + row) >> np.uint64(64 - self.width)

    def sketch(self, table: pa.Table) -> pa.Table:
        """The sketch of a part: its counters above zero, and which of them are above one."""
        _, hashes, _ = Words.of(texts_of(table)).windows(self.size)
        found = []
        for row in range(SKETCH_ROWS):
            counters, counts = np.unique(self.counters(hashes, row), return_counts=True)
            for number, run in runs(counters, self.width, self.slices):
                found.append((row * self.slices + number, pack_run(counters[run]), np.packbits(counts[run] > 1).tobytes()))
        return answer(table, found, ["slice", "entries", "more"])

    def merge_sketches(self, table: pa.Table) -> pa.Table:
        """Whether each counter sent for a slice is above one in the sum of all sketches."""
        sent = unpack_runs(table.column("entries"))
        twice = [bits(more.as_py(), len(s)) for more, s in zip(table.column("more"), sent, strict=True)]
        _, place = np.unique(np.concatenate(sent), return_inverse=True)
        sums = np.bincount(place, weights=np.concatenate(twice) + 1.0)
        return replies(table, sums[place] > 1, sent)

    def candidates(self, table: pa.Table, marks: pa.Table) -> Candidates:
        """The windows of a part that the merged sketch counts twice or more."""
        words = Words.of(texts_of(table))
        starts, hashes, checks = words.windows(self.size)
        often = np.ones(len(hashes), dtype=bool)
        for row in range(SKETCH_ROWS):
            counters, place = np.unique(self.counters(hashes, row), return_inverse=True)
            often &= self.answers(counters, self.width, marks, row * self.slices)[place]
        starts, hashes, checks = starts[often], hashes[often], checks[often]
        ids = table.column("doc_id").fill_null(LAST).to_numpy()
        order = np.lexsort((ids[words.document[starts]], checks, hashes))
        starts, hashes, checks = starts[order], hashes[order], checks[order]
        fresh = np.ones(len(order), dtype=bool)
        fresh[1:] = (hashes[1:] != hashes[:-1]) | (checks[1:] != checks[:-1])
        ids = ids[words.document[starts]]
        return Candidates(words, starts, ids, np.cumsum(fresh) - 1, hashes[fresh], checks[fresh], ids[fresh])

    def answers(self, values: np.ndarray, width: int, marks: pa.Table, first_slice: int) -> np.ndarray:
        """The bits that came back for the runs of ``values``."""
        known = dict(zip(marks.column("slice").to_pylist(), marks.column("bits").to_pylist(), strict=True))
        found = np.zeros(len(values), dtype=bool)
        for number, run in runs(values, width, self.slices):
            found[run] = bits(known[first_slice + number], run.stop - run.start)
        return found

    def send(self, table: pa.Table, marks: pa.Table) -> pa.Table:
        """The different candidates of a part, each with the smallest document id that has it there."""
        if not table.num_rows:
            return answer(table, [], ["slice", "entries", "checks", "ids"])
        own = self.candidates(table, marks)
        found = [
            (SKETCH_ROWS * self.slices + number, pack_run(own.hashes[run]), own.checks[run].tobytes(), pack(own.lowest[run]))
            for number, run in runs(own.hashes, 64, self.slices)
        ]
        return answer(table, found, ["slice", "entries", "checks", "ids"])

    def group(self, table: pa.Table) -> pa.Table:
        """Whether each window sent for a slice is in another part under a smaller document id."""
        sent = unpack_runs(table.column("entries"))
        hashes = np.concatenate(sent)
        checks = np.frombuffer(b"".join(table.column("checks").to_pylist()), dtype=np.uint32)
        ids = np.concatenate(unpack(table.column("ids"))).view(np.int64)
        order = np.lexsort((ids, checks, hashes))
        fresh = np.ones(len(order), dtype=bool)
        fresh[1:] = (np.diff(hashes[order]) != 0) | (np.diff(checks[order]) != 0)
        lowest = np.empty(len(order), dtype=np.int64)
        lowest[order] = ids[order][fresh][np.cumsum(fresh) - 1]
        return replies(table, lowest < ids, sent)

    def cut(self, table: pa.Table, marks: pa.Table) -> pa.Table:
        """The texts of a part without the words that repeated windows cover."""
        names = ["doc_id", "n_words", "n_removed", "text"]
        if not table.num_rows:
            return pa.table([[], [], [], []], pa.schema([*[(n, pa.int64()) for n in names[:3]], ("text", pa.string())]))
        own = self.candidates(table, marks)
        elsewhere = self.answers(own.hashes, 64, marks, SKETCH_ROWS * self.slices)
        repeated = own.starts[elsewhere[own.place] | (own.lowest[own.place] < own.ids)]
        change = np.zeros(len(own.words.hash) + 1, dtype=np.int64)
        change[repeated] += 1
        change[repeated + self.size] -= 1
        kept = np.cumsum(change[:-1]) == 0
        ends = np.searchsorted(own.words.document, np.arange(table.num_rows + 1))
        texts, removed = [], []
        for text, start, end in zip(texts_of(table), ends, ends[1:], strict=False):
            words, stay = text.split(), kept[start:end]
            removed.append(len(words) - int(stay.sum()))
            texts.append(b" ".join(np.array(words, dtype=object)[stay]) if removed[-1] else b" ".join(words))
        columns = [table.column("doc_id"), pa.array(np.diff(ends)), pa.array(removed, pa.int64())]
        return pa.table([*columns, pa.array(texts, pa.binary()).cast(pa.string())], names)


@dataclass
class Candidates:
    """Windows of a part that may repeat: occurrences in order of content, and the different ones among them."""

    words: Words
    starts: np.ndarray
    ids: np.ndarray
    place: np.ndarray
    hashes: np.ndarray
    checks: np.ndarray
    lowest: np.ndarray


def texts_of(table: pa.Table) -> list[bytes]:
    """The texts in UTF-8; a null one is empty."""
    return [text or b"" for text in table.column("text").cast(pa.binary()).to_pylist()]


def answer(table: pa.Table, rows: list[tuple], names: list[str]) -> pa.Table:
    """``rows`` with the number of the part they come from."""
    types = [pa.int32(), *[pa.binary()] * (len(names) - 1)]
    columns = [pa.array([row[i] for row in rows], kind) for i, kind in enumerate(types)]
    part = table.column("part")[0].as_py() if table.num_rows else None
    return pa.table([pa.array([part] * len(rows), pa.int32()), *columns], ["part", *names])


def replies(table: pa.Table, found: np.ndarray, sent: list[np.ndarray]) -> pa.Table:
    """For each run that was sent, its bits of ``found``."""
    ends = np.cumsum([len(s) for s in sent])[:-1]
    octets = pa.array([np.packbits(x).tobytes() for x in np.split(found, ends)], pa.binary())
    return pa.table([table.column("part"), table.column("slice"), octets], ["part", "slice", "bits"])


def remove_repeats(docs: DataFrame, size: int = 13, part_bytes: int = 8 << 20) -> DataFrame:
    """The documents without the passages that a document with a smaller id also holds.

    A word is removed if a window of ``size`` words that covers it also starts in a
    document with a smaller ``doc_id``. Words are parted by ASCII white space. Windows
    are judged on the texts as given, so a passage stays in the first document that has
    it, also where that repeats it. Returns one row per input row: ``doc_id``,
    ``n_words``, ``n_removed`` and ``text``, the words that stay, parted by single
    spaces. Null and empty texts have no words. Documents without an id count as the
    last ones; documents of the same id remove nothing from each other. Other columns
    are not read.

    Texts are dealt into parts of about ``part_bytes``; a longer text makes a longer part.
    """
    ship_code_by_value()
    volume = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    # A word takes about six bytes. Four counters for each window leave few estimates too high.
    windows = volume // 6 + 1
    search = Search(size, min(60, max(8, (4 * windows).bit_length())), max(1, windows >> 21))
    parts = volume // part_bytes + 1
    part = F.pmod(F.xxhash64("doc_id", "text"), F.lit(parts)).cast("int").alias("part")
    placed = docs.select(part, "doc_id", "text")
    by_part = placed.groupBy("part")
    answers = "part int, slice int, bits binary"
    # Python workers get plain functions: a bound method is not accepted.
    sketches = by_part.applyInArrow(lambda t: search.sketch(t), "part int, slice int, entries binary, more binary")
    often = sketches.groupBy("slice").applyInArrow(lambda t: search.merge_sketches(t), answers)
    sent = by_part.cogroup(often.groupBy("part")).applyInArrow(
        lambda t, marks: search.send(t, marks), "part int, slice int, entries binary, checks binary, ids binary"
    )
    elsewhere = sent.groupBy("slice").applyInArrow(lambda t: search.group(t), answers)
    marks = often.unionByName(elsewhere).groupBy("part")
    return by_part.cogroup(marks).applyInArrow(
        lambda t, marks: search.cut(t, marks), "doc_id long, n_words long, n_removed long, text string"
    )


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What stays of each document when passages of 13 or more words are kept only where they come first."""
    cut = remove_repeats(read_documents(spark, root))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
