"""From raw documents to packed training sequences, one written table after each stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyworks.llm import contamination, languages, near_text, packing, personal_data
from tallyworks.llm.byte_pairs import default_tokenizer
from tallyworks.llm.tables import keep, read_documents
from tallyworks.sources.tables import read_table


def drop_unidentified(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents in no identifiable language; if none has a language label, only those without a letter."""
    return languages.keep_identified(docs, languages.learn_languages(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of copies and near copies."""
    return near_text.keep_one_of_each(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents of which a twentieth or more is benchmark text."""
    return contamination.drop_contaminated(docs, read_table(spark, root, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace e-mail addresses, IP addresses, card and phone numbers by their kind."""
    return personal_data.mask_documents(docs, personal_data.learn_spans(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Place the documents' tokens in sequences of 1,024."""
    return packing.pack_documents(docs, default_tokenizer())


STAGES = [
    ("identify languages", drop_unidentified),
    ("drop near duplicates", drop_near_duplicates),
    ("drop benchmark passages", drop_benchmark_passages),
    ("mask personal data", mask_personal_data),
    ("pack sequences", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the ``documents`` under ``root``; each starts from the files its predecessor wrote."""
    docs = read_documents(spark, root)
    for _, stage in STAGES:
        docs = keep(stage(spark, docs, root), "corpus")
    return docs
