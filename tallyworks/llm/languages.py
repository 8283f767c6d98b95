"""The languages of a document, as a mixture inferred from its character n-grams.

Every language has a distribution over hashed byte trigrams, learned from labelled
documents. A text's trigrams are taken as drawn from a mixture of these
distributions; expectation-maximisation estimates the proportions. Languages join
the mixture one by one, as long as each raises the likelihood by more than a
penalty that grows with the length of the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyworks.llm.tables import fold, map_batches, read_documents

BUCKETS = 1 << 14
UNDETERMINED = "und"
LETTER = regex.compile(r"\p{L}")


def trigram_counts(text: str) -> np.ndarray:
    """How often each bucket of hashed byte trigrams occurs in the lower-cased text, its ends padded by spaces."""
    octets = np.frombuffer(f" {text.lower()} ".encode(), dtype=np.uint8).astype(np.uint32)
    codes = (octets[:-2] << 16) | (octets[1:-1] << 8) | octets[2:]
    return np.bincount((codes * np.uint32(2_654_435_761)) >> np.uint32(18), minlength=BUCKETS)


@dataclass
class LanguageModel:
    """Trigram distributions of ``languages``: one column of ``likelihoods`` each."""

    languages: list[str]
    likelihoods: np.ndarray
    penalty: float = 10.0

    def mixture(self, text: str | None) -> tuple[str, float, dict[str, float]]:
        """The main language, its share of the text, and the shares of all languages found.

        A text that is null or has no letter is undetermined, with score 0, and so is
        every text if the model has no languages. Of languages with equal shares the
        first in order is the main one.
        """
        if not text or not self.languages or not LETTER.search(text):
            return UNDETERMINED, 0.0, {}
        counts = trigram_counts(text)
        seen = np.flatnonzero(counts)
        counts, likelihoods = counts[seen].astype(np.float64), self.likelihoods[seen]
        single = counts @ np.log(likelihoods)
        chosen, shares, best = [int(np.argmax(single))], np.ones(1), float(single.max())
        # Trigrams overlap, so a text has about a third as many independent ones.
        price = self.penalty * np.log(counts.sum() / 3 + 1) * 3
        while len(chosen) < len(self.languages):
            explained = likelihoods[:, chosen] @ shares
            # The gain in likelihood per unit of share given to each other language.
            gains = counts @ (likelihoods / explained[:, None]) - counts.sum()
            gains[chosen] = -np.inf
            if gains.max() <= 0:
                break
            wider = [*chosen, int(np.argmax(gains))]
            wider_shares, value = maximise_shares(counts, likelihoods[:, wider])
            if value - best <= price:
                break
            chosen, shares, best = wider, wider_shares, value
        found = {self.languages[i]: float(s) for i, s in sorted(zip(chosen, shares, strict=True))}
        main = max(found, key=found.get)
        return main, min(1.0, found[main]), found


def maximise_shares(counts: np.ndarray, likelihoods: np.ndarray, rounds: int = 50) -> tuple[np.ndarray, float]:
    """Shares of the languages that make the counted trigrams likeliest, and that log-likelihood."""
    shares = np.full(likelihoods.shape[1], 1 / likelihoods.shape[1])
    weights = counts / counts.sum()
    for _ in range(rounds):
        new = shares * ((weights / (likelihoods @ shares)) @ likelihoods)
        moved = np.abs(new - shares).max()
        shares = new
        if moved < 1e-4:
            break
    return shares, float(counts @ np.log(likelihoods @ shares))


def learn_languages(labelled: DataFrame, documents_per_language: int = 1_000) -> LanguageModel:
    """Trigram distributions from up to ``documents_per_language`` whole documents of each label in ``lang``.

    Which ones is decided by a hash of the id, so the choice is stable and spread over the table.
    Without any labelled text the model has no languages.
    """
    labelled = labelled.where("lang is not null and text is not null").select("doc_id", "text", "lang")
    # Thin each language out to little more than the bound before any task ranks what is left.
    sizes = F.broadcast(labelled.groupBy("lang").agg(F.count("*").alias("size")))
    slots = 1_000_000
    thinned = labelled.select("lang", "doc_id").join(sizes, "lang")
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(slots))
    thinned = thinned.where(slot <= 1.5 * slots * documents_per_language / F.col("size"))
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = thinned.withColumn("nth", F.row_number().over(order))
    chosen = chosen.where(F.col("nth") <= documents_per_language).select("lang", "doc_id").distinct()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums: dict[str, np.ndarray] = {}
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text"), strict=True):
                sums[lang] = sums.get(lang, 0) + trigram_counts(text.as_py())
            for lang, total in sums.items():
                seen = np.flatnonzero(total)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(seen)), pa.array(seen), pa.array(total[seen])], ["lang", "bucket", "n"]
                )

    # The chosen ids are few by construction, which makes this broadcast safe.
    texts = labelled.join(F.broadcast(chosen), ["lang", "doc_id"]).select("lang", "text")
    counted = map_batches(texts, count, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n"))
    rows = counted.collect()
    languages = sorted({row[0] for row in rows})
    table = np.full((BUCKETS, len(languages)), 0.5)
    for lang, bucket, n in rows:
        table[bucket, languages.index(lang)] += n
    return LanguageModel(languages, table / table.sum(axis=0))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The language of each whole text: ``doc_id``, ``lang_pred``, ``score`` and ``shares`` of all languages found.

    One row per input row, in which only ``doc_id`` and ``text`` are read. Texts
    that are null or hold no letter are ``und`` with score 0; so are all texts if
    the model has no languages.
    """
    schema = "doc_id long, lang_pred string, score double, shares map<string,double>"
    shares_type = pa.map_(pa.string(), pa.float64())

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.mixture(text.as_py()) for text in batch.column("text")]
            columns = [
                batch.column("doc_id"),
                pa.array([lang for lang, _, _ in found], pa.string()),
                pa.array([score for _, score, _ in found], pa.float64()),
                pa.array([list(shares.items()) for _, _, shares in found], shares_type),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "lang_pred", "score", "shares"])

    return map_batches(docs.select("doc_id", "text"), predict, schema)


def keep_identified(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The documents, with all their columns, whose language can be told.

    A model without languages, learned where no text is labelled, can tell none
    apart; then only texts that are null or hold no letter are dropped.
    """
    schema = docs.schema

    def identified(text: str | None) -> bool:
        if not model.languages:
            return bool(text and LETTER.search(text))
        return model.mixture(text)[0] != UNDETERMINED

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known = [identified(text.as_py()) for text in batch.column("text")]
            yield batch.filter(pa.array(known, pa.bool_()))

    return map_batches(docs, choose, schema)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from four fifths of the labels; the rest are marked ``held_out``."""
    docs = read_documents(spark, root)
    held_out = fold(F.col("doc_id"), 5) == 0
    model = learn_languages(docs.where(~held_out))
    return identify_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "shares")
