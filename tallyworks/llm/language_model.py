"""Log-probabilities of whole documents under a recurrent language model learned from the corpus.

The network predicts the most frequent words and "any other word"; which other
word it is follows from the corpus counts. Every training document takes part in
both. The network learns in rounds, each on another share of the documents: every task
trains its own copy on the documents it holds, all from the same start, and the copies
are averaged, weighted by their words. A document's state is carried on to its end, so
its probability is that of the whole text.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.llm import recurrent
from tallyworks.llm.tables import fold, keep, map_batches, read_documents

LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
END_OF_TEXT = b""  # stands among the counted words for the ends of texts
MOST_COUNTED = 200_000  # different words that a task holds before it hands on their counts
RATES = (0.02, 0.005)  # of learning, one for each round


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(LOWER).split()


@dataclass
class LanguageModel:
    """The network, and how often its frequent words occur in the training documents.

    ``numbers`` gives frequent words their numbers, from 1 on; 0 is the end of a
    text. The network knows the first ones, ``counts`` covers all of them and, at
    its end, the words without a number. ``words`` and ``distinct`` are the number of
    all words and of different ones; ``corpus`` holds the count ``n`` of every ``word``.
    """

    numbers: dict[bytes, int]
    parameters: dict[str, np.ndarray]
    counts: np.ndarray
    words: int
    distinct: int
    corpus: DataFrame


def number_of_others(numbers: dict[bytes, int]) -> int:
    """The number of all words without one: past the last, and never one that the network keeps for a frequent word."""
    return max(recurrent.OTHER, len(numbers) + 1)


def number_words(text: str | None, numbers: dict[bytes, int]) -> tuple[np.ndarray, list[bytes]]:
    """The numbers of a text's words and its end, and the words that have none."""
    words, other = words_of(text), number_of_others(numbers)
    found = [numbers.get(word, other) for word in words]
    rare = [word for word, number in zip(words, found, strict=True) if number == other]
    return np.array([*found, recurrent.END], dtype=np.int32), rare


def for_network(numbers: np.ndarray) -> np.ndarray:
    return np.minimum(numbers, recurrent.OTHER).astype(np.int16)


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often words and ends occur in the texts of a task; a word may be in several rows."""
    counts = Counter()

    def counted() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])

    for batch in batches:
        for text in batch.column("text"):
            counts.update(words_of(text.as_py()))
            counts[END_OF_TEXT] += 1
            if len(counts) > MOST_COUNTED:
                yield counted()
                counts.clear()
    yield counted()


def first_model(docs: DataFrame, frequent: int) -> LanguageModel:
    """Count all words of ``docs``, number the ``frequent`` ones, and let a new network predict them as often as they occur."""
    corpus = keep(map_batches(docs.select("text"), count_words, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n")), "words")
    totals = corpus.agg(F.sum("n"), F.count("*"), F.sum(F.when(F.col("word") == F.lit(END_OF_TEXT), F.col("n")))).first()
    words, distinct, ends = (value or 0 for value in totals)
    ranked = corpus.where(F.col("word") != F.lit(END_OF_TEXT)).orderBy(F.desc("n"), "word").limit(frequent).toArrow()
    numbers = {word: i + 1 for i, word in enumerate(ranked.column("word").to_pylist())}
    counts = np.zeros(number_of_others(numbers) + 1)
    counts[: len(numbers) + 1] = [ends, *ranked.column("n").to_pylist()]
    counts[-1] = words - counts.sum()
    parameters = recurrent.new_parameters()
    if words:
        recurrent.lean_on_counts(parameters, np.append(counts[: recurrent.OTHER], counts[recurrent.OTHER :].sum()))
    return LanguageModel(numbers, parameters, counts, words, distinct, corpus)


def train_round(docs: DataFrame, numbers: dict[bytes, int], start: dict[str, np.ndarray], rate: float) -> dict[str, np.ndarray]:
    """Train a copy of the network in every task, and average the copies."""

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trainer, words = recurrent.Trainer(start, rate), 0
        for batch in batches:
            texts = [for_network(number_words(text.as_py(), numbers)[0]) for text in batch.column("text")]
            trainer.learn(texts)
            words += sum(map(len, texts))
        if words:
            values = np.append(recurrent.pack(trainer.parameters).astype(np.float64), 1) * words
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(values)), pa.int32()), pa.array(values)], ["place", "value"])

    parts = map_batches(docs.select("text"), train, "place int, value double")
    sums = parts.groupBy("place").agg(F.sum("value").alias("value")).toPandas().sort_values("place")["value"].to_numpy()
    return recurrent.unpack(sums[:-1] / sums[-1]) if len(sums) else start


def learn_model(docs: DataFrame, frequent: int = 65_536) -> LanguageModel:
    """Count the words of every document in ``docs``, and train on each document once.

    The ``frequent`` words are counted inside the tasks; others are looked up in the corpus.
    """
    model = first_model(docs, frequent)
    share = F.pmod(F.xxhash64("doc_id", "text"), F.lit(len(RATES)))
    for i, rate in enumerate(RATES):
        model.parameters = train_round(docs.where(share == i), model.numbers, model.parameters, rate)
    return model


SCORED = (
    "doc_id long, training boolean, n_tokens long, n_other long, known long, "
    "network double, frequent double, frequent_other double, rare array<binary>"
)


def read_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """What the network and the frequent words give each document, and its rare words, which need the corpus."""
    names = [field.split()[0] for field in SCORED.split(", ")]
    weights = np.log10(model.counts + 0.1)
    weights[-1] = 0  # stands for all rare words
    seen = model.counts > 0
    seen[-1] = False
    numbers_of, parameters = model.numbers, model.parameters

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbered = [number_words(text.as_py(), numbers_of) for text in batch.column("text")]
            numbers = [n for n, _ in numbered]
            other = [n >= recurrent.OTHER for n in numbers]
            network = recurrent.log_probabilities(parameters, [for_network(n) for n in numbers]) / np.log(10)
            columns = [
                pa.array([len(n) for n in numbers], pa.int64()),
                pa.array([int(o.sum()) for o in other], pa.int64()),
                pa.array([int(seen[n].sum()) for n in numbers], pa.int64()),
                pa.array(network, pa.float64()),
                pa.array([float(weights[n].sum()) for n in numbers], pa.float64()),
                pa.array([float(weights[n[o]].sum()) for n, o in zip(numbers, other, strict=True)], pa.float64()),
                pa.array([rare for _, rare in numbered], pa.list_(pa.binary())),
            ]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("training"), *columns], names)

    return map_batches(docs.select("doc_id", "training", "text"), read, SCORED)


def score_documents(docs: DataFrame, held_out) -> DataFrame:
    """Score each whole document under a unigram and a recurrent model of the rows where ``held_out`` is false.

    Words are runs without white space, A-Z in lower case; the end of a text counts
    as one more. Returns one row per input row: ``doc_id``, ``held_out``,
    ``n_tokens``, ``n_known`` (seen in training), ``train_tokens``, ``base_score``
    (log10 under smoothed word counts) and ``score`` (log10 under the network). A
    null text counts as empty. Rare words are matched by 64-bit hashes.
    """
    docs = docs.select("doc_id", "text", (~held_out).alias("training"))
    model = learn_model(docs.where("training"))
    read = keep(read_texts(docs, model).withColumn("row", F.monotonically_increasing_id()), "read-texts")

    rare = read.select("row", F.explode("rare").alias("word")).select("row", F.xxhash64("word").alias("word"))
    counts = model.corpus.select(F.xxhash64("word").alias("word"), "n")
    sums = rare.join(counts, "word", "left").groupBy("row")
    sums = sums.agg(F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.1)).alias("rare_sum"), F.count("n").alias("rare_known"))

    network_words = model.counts[: recurrent.OTHER]
    all_mass = float(np.log10(model.words + 0.1 * (model.distinct + 1)))
    outside = model.words - network_words.sum(), model.distinct - (network_words > 0).sum()
    other_mass = float(np.log10(outside[0] + 0.1 * (outside[1] + 1)))
    rare_sum = F.coalesce("rare_sum", F.lit(0.0))
    return read.drop("rare").join(sums, "row", "left").select(
        "doc_id",
        (~F.col("training")).alias("held_out"),
        "n_tokens",
        (F.col("known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(model.words).cast("long").alias("train_tokens"),
        (F.col("frequent") + rare_sum - F.col("n_tokens") * all_mass).alias("base_score"),
        (F.col("network") + F.col("frequent_other") + rare_sum - F.col("n_other") * other_mass).alias("score"),
    )


def document_likelihoods(spark: SparkSession, root: str) -> DataFrame:
    """How likely every document is, learned from nine tenths of them, to find odd or broken texts."""
    return score_documents(read_documents(spark, root), fold(F.col("doc_id"), 10) == 0)
