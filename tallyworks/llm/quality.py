"""Text quality by gradient-boosted trees over statistics of whole documents.

Each document becomes a short row of numbers. Trees are grown on histograms of the
binned numbers, and stored as complete binary trees in flat arrays, so that numpy
walks a batch of documents down all trees at once.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.llm.tables import fold, map_batches, read_documents
from tallyworks.sources.tables import read_table

UPPER, LETTER, DIGIT, SPACE, BREAK, STOP, COMMA, SYMBOL, BEYOND = range(9)


def byte_classes() -> np.ndarray:
    """The kind of each byte: capital, small letter, digit, blank, line break, stop, comma, other symbol, beyond ASCII."""
    kinds = np.full(256, SYMBOL)
    kinds[ord("A") : ord("Z") + 1], kinds[ord("a") : ord("z") + 1], kinds[ord("0") : ord("9") + 1] = UPPER, LETTER, DIGIT
    kinds[[9, 32]], kinds[[10, 13]], kinds[[ord(c) for c in ".!?"]] = SPACE, BREAK, STOP
    kinds[[ord(c) for c in ",;:'"]], kinds[128:] = COMMA, BEYOND
    return kinds.astype(np.uint8)


BYTE_CLASSES = byte_classes()


def statistics(text: str | None) -> list[float]:
    """What describes a text: its size, its mix of characters, and how varied its words and lines are."""
    octets = (text or "").encode()
    size = max(1, len(octets))
    kinds = np.bincount(BYTE_CLASSES[np.frombuffer(octets, dtype=np.uint8)], minlength=9)
    words = octets.split()
    counts = Counter(words)
    number = max(1, len(words))
    lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words)) if words else np.zeros(1)
    lines = [line for line in octets.split(b"\n") if line.strip()]
    return [
        np.log1p(len(octets)),
        np.log1p(len(words)),
        *(kinds / size),
        kinds[STOP] / number,
        kinds[SYMBOL] / number,
        lengths.mean(),
        lengths.std(),
        np.log1p(lengths.max()),
        (lengths <= 3).mean(),
        len(counts) / number,
        len(counts) / np.sqrt(number),
        max(counts.values(), default=0) / number,
        np.log1p(len(lines)),
        len(set(lines)) / max(1, len(lines)),
        len(words) / max(1, len(lines)),
    ]


@dataclass
class Trees:
    """Boosted complete binary trees. Node i has the children 2i+1 and 2i+2; a larger feature goes to the second."""

    feature: np.ndarray  # trees x inner nodes
    limit: np.ndarray
    leaf: np.ndarray  # trees x leaves
    start: float

    def probability(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of statistics."""
        tree = np.arange(len(self.feature))
        at = np.zeros((len(rows), len(tree)), dtype=np.int64)
        row = np.arange(len(rows))[:, None]
        inner = self.feature.shape[1]
        while at.size and at[0, 0] < inner:
            at = 2 * at + 1 + (rows[row, self.feature[tree, at]] > self.limit[tree, at])
        total = self.start + self.leaf[tree, at - inner].sum(axis=1)
        return 1 / (1 + np.exp(-total))


def grow_trees(
    rows: np.ndarray, labels: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.1, bins: int = 64
) -> Trees:
    """Fit ``trees`` trees of ``depth`` levels to the log-odds of the labels, on histograms of ``bins`` bins."""
    edges = np.quantile(rows, np.linspace(0, 1, bins + 1)[1:-1], axis=0).T  # features x limits
    binned = np.stack([np.searchsorted(e, column) for e, column in zip(edges, rows.T, strict=True)])
    share = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
    start = float(np.log(share / (1 - share)))
    inner, total = 2**depth - 1, np.full(len(rows), start)
    model = Trees(np.zeros((trees, inner), int), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1)), start)
    for tree in range(trees):
        chance = 1 / (1 + np.exp(-total))
        slope, bend = labels - chance, chance * (1 - chance)
        at = np.zeros(len(rows), dtype=np.int64)
        for level in range(depth):
            first, width = 2**level - 1, 2**level
            cells = [(at - first) * bins + column for column in binned]
            g, h = (
                np.stack([np.bincount(c, w, width * bins) for c in cells]).reshape(-1, width, bins).cumsum(axis=2)
                for w in (slope, bend)
            )
            all_g, all_h = g[:, :, -1:], h[:, :, -1:]
            gain = g**2 / (h + 1) + (all_g - g) ** 2 / (all_h - h + 1) - all_g**2 / (all_h + 1)
            gain[(h < 1) | (all_h - h < 1)] = 0
            gain[:, :, -1] = 0
            for node in range(width):
                feature, cut = np.unravel_index(int(gain[:, node].argmax()), (len(binned), bins))
                if gain[feature, node, cut] > 0:
                    model.feature[tree, first + node] = feature
                    model.limit[tree, first + node] = edges[feature, cut]
            chosen = model.feature[tree, at]
            at = 2 * at + 1 + (rows[np.arange(len(rows)), chosen] > model.limit[tree, at])
        leaf = at - inner
        g, h = np.bincount(leaf, slope, inner + 1), np.bincount(leaf, bend, inner + 1)
        model.leaf[tree] = rate * g / (h + 1)
        total += model.leaf[tree, leaf]
    return model


def learn_quality(docs: DataFrame, labels: DataFrame, sample: int = 20_000) -> Trees:
    """Trees fitted to ``quality`` of up to ``sample`` labelled documents, chosen by a hash of the id.

    Without any labelled document every text scores one half.
    """
    chosen = labels.where("quality is not null and doc_id is not null").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [statistics(text.as_py()) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [pa.array(rows, pa.list_(pa.float64())), batch.column("quality")], ["numbers", "quality"]
            )

    # The sample is bounded, which makes this broadcast safe.
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", F.col("quality").cast("int"))
    found = map_batches(texts, describe, "numbers array<double>, quality int").toPandas()
    if found.empty:
        return Trees(np.zeros((1, 1), int), np.zeros((1, 1)), np.zeros((1, 2)), 0.0)
    return grow_trees(np.stack(found["numbers"]), found["quality"].to_numpy(dtype=np.float64))


def score_quality(docs: DataFrame, model: Trees, threshold: float = 0.3) -> DataFrame:
    """``doc_id``, ``score`` and ``predicted`` (1 from ``threshold`` on) of each whole text.

    One row per input row, of which only ``doc_id`` and ``text`` are read; null texts score as empty ones.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.array([statistics(text.as_py()) for text in batch.column("text")]).reshape(batch.num_rows, -1)
            scores = model.probability(rows) if batch.num_rows else np.empty(0)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(scores), pa.array((scores >= threshold).astype(np.int32))],
                ["doc_id", "score", "predicted"],
            )

    return map_batches(docs.select("doc_id", "text"), predict, "doc_id long, score double, predicted int")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, learned from four fifths of the labels; the rest are marked ``held_out``."""
    docs = read_documents(spark, root)
    held_out = fold(F.col("doc_id"), 5) == 0
    model = learn_quality(docs.where(~held_out), read_table(spark, root, "labels").where(~held_out))
    return score_quality(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")
