"""Documents that contain passages of benchmark items, found by winnowed fingerprints.

Of every 9 consecutive five-word hashes of a text the least is kept. A passage of
13 words holds 9 such hashes, so two texts that share the passage keep the same
one of them, whatever stands around it. Documents and items are joined on the
kept hashes. Each hit is then extended to whole windows of 13 words: those of the
document are looked up among the benchmark's by hashes of all their words.
Everything runs as DataFrame functions, on rows that hold no more than one text.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.llm.tables import keep, read_documents
from tallyworks.sources.tables import read_table

WINDOW = 13  # words that must agree in a row
GRAM = 5  # words under one hash
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body's own functions use it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def words_of(text: Column) -> Column:
    """Lower-cased words: runs of digits, letters a to z and characters beyond ASCII. Null has none."""
    text = F.coalesce(text, F.lit(""))
    ascii_only = F.octet_length(text) == F.char_length(text)
    lowered = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))
    return F.array_remove(F.split(lowered, SEPARATORS), "")


def runs(values: Column, length: int, body: Callable[[Column], Column]) -> Column:
    """``body`` of each run of ``length`` neighbouring values, in order."""

    def of(values: Column) -> Column:
        places = F.sequence(F.lit(1), F.size(values) - (length - 1))
        each = F.transform(places, lambda i: body(F.slice(values, i, length)))
        return F.when(F.size(values) >= length, each).otherwise(F.array().cast("array<long>"))

    return bound(values, of)


def gram_hashes(words: Column, gram: int) -> Column:
    """A hash of every ``gram`` neighbouring words."""
    return runs(words, gram, lambda some: F.xxhash64(some))


def winnowed(words: Column, gram: int, window: int) -> Column:
    """The least hash of every ``window`` neighbouring words, each value once."""
    return F.array_distinct(runs(gram_hashes(words, gram), window - gram + 1, F.array_min))


def content_key() -> list[Column]:
    """96 bits that stand for a text: equal texts get equal results, so ids need not be unique."""
    text = F.coalesce("text", F.lit(""))
    return [F.xxhash64(text), F.crc32(text.cast("binary"))]


def named_key() -> list[Column]:
    return [column.alias(name) for column, name in zip(content_key(), ("key", "check"), strict=True)]


def longest_word(words: Column) -> Column:
    """The hash of the longest word, which few texts are likely to hold by chance."""
    sized = F.transform(words, lambda word: F.struct(F.length(word).alias("size"), word.alias("word")))
    return F.xxhash64(F.array(F.array_max(sized)["word"]))


def windows_of(words: Column, length: Column) -> Column:
    """Every run of ``length`` words: its ``place``, ``length``, and 96 bits that stand for the words."""
    places = F.filter(F.sequence(F.lit(0), F.size(words)), lambda place: place + length <= F.size(words))

    def window(place: Column) -> Column:
        return bound(
            F.slice(words, place + 1, length),
            lambda some: F.struct(
                place.alias("place"), length.alias("length"), F.xxhash64(some).alias("window"), F.hash(some).alias("window_check")
            ),
        )

    return F.transform(places, window)


def shared_windows(docs: DataFrame, kept: DataFrame, items: DataFrame) -> DataFrame:
    """Places where documents and items share whole windows: ``key``, ``check``, ``item_id``, ``place``, ``length``.

    ``kept`` has the distinct fingerprints ``prints`` of every document. ``items``
    has ``item_id``, ``words``, its fingerprints ``prints`` and ``length``, the
    words in a window of that item. Several texts may share an ``item_id``, also null.
    """
    prints = items.select(F.explode("prints").alias("print"), "length").distinct()
    hits = kept.select("key", "check", F.explode("prints").alias("print")).join(prints, "print")
    hits = hits.groupBy("key", "check").agg(F.collect_set("length").alias("lengths"))
    texts = docs.select(*named_key(), "text").join(hits, ["key", "check"]).dropDuplicates(["key", "check"])
    every = bound(
        words_of(F.col("text")),
        lambda words: F.flatten(F.transform("lengths", lambda length: windows_of(words, length))),
    )
    # From here on a window is a few numbers, so what a document takes grows with its words only.
    windows = texts.select("key", "check", F.inline(every))
    wanted = items.select("item_id", F.inline(windows_of(F.col("words"), F.col("length")))).drop("place").distinct()
    return windows.join(wanted, ["length", "window", "window_check"]).select("key", "check", "item_id", "length", "place")


def compare_with_benchmark(docs: DataFrame, benchmark: DataFrame, share: float) -> DataFrame:
    """What :func:`contaminated_documents` returns, with the ``key`` and ``check`` of each text."""
    docs = docs.select("doc_id", "text")
    items = benchmark.select("item_id", words_of(F.col("text")).alias("words")).distinct()
    items = items.withColumn("length", F.least(F.size("words"), F.lit(WINDOW)))
    long_items = items.where(F.size("words") >= WINDOW).withColumn("prints", winnowed(F.col("words"), GRAM, WINDOW))
    short_items = items.where(F.size("words").between(1, WINDOW - 1))
    short_items = short_items.withColumn("prints", F.array(longest_word(F.col("words"))))

    scanned = docs.select(
        "doc_id",
        *named_key(),
        bound(
            words_of(F.col("text")),
            lambda words: F.struct(F.size(words).alias("n_words"), winnowed(words, GRAM, WINDOW).alias("prints")),
        ).alias("scan"),
    )
    scanned = keep(scanned.select("doc_id", "key", "check", "scan.n_words", "scan.prints"), "winnowed")
    # A shorter item has no full window to choose from, so its longest word is looked up instead.
    singles = docs.select(*named_key(), F.array_distinct(gram_hashes(words_of(F.col("text")), 1)).alias("prints"))
    shared = shared_windows(docs, scanned, long_items).unionByName(shared_windows(docs, singles, short_items))
    shared = keep(shared.distinct(), "shared-windows")

    keys = ["key", "check"]
    covered = shared.select(*keys, F.explode(F.expr("sequence(place, place + length - 1)")).alias("word"))
    covered = covered.distinct().groupBy(*keys).agg(F.count("*").alias("n_hit"))
    which = shared.select(*keys, "item_id").distinct().groupBy(*keys)
    which = which.agg(
        F.count("*").alias("n_items"),
        F.array_join(F.array_sort(F.collect_list(F.col("item_id").cast("string"))), ",").alias("ids"),
    )
    hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    return (
        scanned.select("doc_id", *keys, F.col("n_words").cast("long").alias("n_words"))
        .join(covered.join(which, keys), keys, "left")
        .select(
            *keys,
            "doc_id",
            "n_words",
            hit.alias("n_hit"),
            F.coalesce("n_items", F.lit(0).cast("long")).alias("n_items"),
            F.sha2(F.coalesce("ids", F.lit("")), 256).alias("items_sha256"),
            ((hit > 0) & (hit >= share * F.col("n_words"))).alias("contaminated"),
        )
    )


def contaminated_documents(docs: DataFrame, benchmark: DataFrame, share: float = 0.05) -> DataFrame:
    """What each document shares with the benchmark, one row per input row.

    A window is 13 consecutive words of an item, or the whole of a shorter item
    that has words; a document's word is hit if a window that occurs in the
    document covers it. Columns: ``doc_id``, ``n_words``, ``n_hit``, ``n_items``,
    ``items_sha256`` (of the sorted item ids, comma-joined) and ``contaminated``:
    at least ``share`` of the words are hit. Documents without words are clean;
    items without words match nothing, a null item id counts as an item but adds
    nothing to the digest. Of ``docs`` only ``doc_id`` and ``text`` are read.
    """
    return compare_with_benchmark(docs, benchmark, share).drop("key", "check")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, share: float = 0.05) -> DataFrame:
    """The documents, with all their columns, that are not contaminated."""
    found = compare_with_benchmark(docs, benchmark, share).where("contaminated").select("key", "check").distinct()
    key, check = content_key()
    return docs.join(found, (key == found["key"]) & (check == found["check"]), "left_anti")


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark passages in every document, to keep test items out of the training text."""
    return contaminated_documents(read_documents(spark, root), read_table(spark, root, "benchmark"))
