"""Secrets in every stored version of a text, scanning each distinct content once per rule.

Versions, copies and moved files often hold the same text. The ledger is keyed by
content: it records which version of which rule has scanned a blob, and what it
found. A run scans only blobs and rule versions the ledger lacks, and joins all
findings back to every row that holds the blob. Adding a rule, or raising its
version, rescans old blobs for that rule alone.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.llm.tables import keep, map_batches, read_documents

LEDGER_SCHEMA = "blob binary, rules array<string>, spans array<struct<start:int,rule:string,end:int>>"


@dataclass(frozen=True)
class Rule:
    """A kind of secret: non-overlapping matches of ``pattern`` that ``accept`` takes. Raise ``version`` when either changes."""

    kind: str
    pattern: re.Pattern
    accept: Callable[[re.Match], bool] = lambda match: True
    version: int = 1

    @property
    def name(self) -> str:
        return f"{self.kind}@{self.version}"


def longer_than(size: int, group: int = 0) -> Callable[[re.Match], bool]:
    return lambda match: match.end(group) - match.start(group) >= size


BASE_RULES = [
    Rule(
        "assign",
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
        ),
        longer_than(8, group=2),
    ),
    Rule("access", re.compile("AKIA[A-Z0-9]+"), longer_than(16)),
    Rule("hex", re.compile("[0-9a-f]{32,}")),
]
# Forms that public services document for their own credentials.
SERVICE_RULES = [
    Rule("private_key", re.compile("-----BEGIN (?:[A-Z]+ )?PRIVATE KEY-----")),
    Rule("web_token", re.compile(r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}")),
    Rule("code_host", re.compile("gh[opsu]_[A-Za-z0-9]{36,}")),
]
RULES = BASE_RULES + SERVICE_RULES


def scan_unseen(docs: DataFrame, ledger: DataFrame | None = None, rules: list[Rule] = RULES) -> DataFrame:
    """New ledger entries for the texts in ``docs``: one per blob that some rule version has not scanned.

    Append them to the ledger. Null texts count as empty. Copies of one text are
    merged before any of them moves between executors.
    """
    names = [rule.name for rule in rules]
    blobs = docs.select(F.coalesce("text", F.lit("")).alias("text"))
    blobs = blobs.select(F.unhex(F.sha2("text", 256)).alias("blob"), "text").dropDuplicates(["blob"])
    wanted = F.array(*map(F.lit, names))
    if ledger is None:
        todo = blobs.withColumn("todo", wanted)
    else:
        seen = ledger.select("blob", F.explode("rules").alias("rule")).groupBy("blob").agg(F.collect_set("rule").alias("seen"))
        left = F.array_except(wanted, F.coalesce("seen", F.array().cast("array<string>")))
        todo = blobs.join(seen, "blob", "left").select("blob", "text", left.alias("todo")).where(F.size("todo") > 0)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span_type = pa.list_(pa.struct([("start", pa.int32()), ("rule", pa.string()), ("end", pa.int32())]))
        for batch in batches:
            found = []
            for text, due in zip(batch.column("text"), batch.column("todo").to_pylist(), strict=True):
                text = text.as_py()
                found.append(
                    [
                        {"start": match.start(), "rule": rule.name, "end": match.end()}
                        for rule in rules
                        if rule.name in due
                        for match in rule.pattern.finditer(text)
                        if rule.accept(match)
                    ]
                )
            columns = [batch.column("blob"), batch.column("todo"), pa.array(found, span_type)]
            yield pa.RecordBatch.from_arrays(columns, ["blob", "rules", "spans"])

    return map_batches(todo, scan, LEDGER_SCHEMA)


def find_secrets(docs: DataFrame, ledger: DataFrame, rules: list[Rule] = RULES) -> DataFrame:
    """The ledger's findings for every row of ``docs``, which must have been scanned with ``rules``.

    One row per input row: ``doc_id``; ``n_assign``, ``n_access`` and ``n_hex``, the
    spans of those base rules; ``base_sha256`` of their list; and ``spans``, those of
    all rules, as ``kind:start:end`` in order of start, then rule. What other
    versions of the rules have found is left out, and what two runs side by side
    have both entered counts once.
    """
    names = F.array(*[F.lit(rule.name) for rule in rules])
    of_rules = F.transform(
        F.filter("spans", lambda s: F.array_contains(names, s["rule"])),
        lambda s: F.struct(
            s["start"].alias("start"), (F.array_position(names, s["rule"]) - 1).cast("int").alias("kind"), s["end"].alias("end")
        ),
    )
    entries = ledger.select("blob", of_rules.alias("spans")).where(F.size("spans") > 0)
    entries = entries.groupBy("blob").agg(F.array_distinct(F.flatten(F.collect_list("spans"))).alias("spans"))
    blob = F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("blob")
    found = docs.select("doc_id", blob).join(entries, "blob", "left")
    spans = F.array_sort(F.coalesce("spans", F.array().cast("array<struct<start:int,kind:int,end:int>>")))
    found = found.select("doc_id", spans.alias("spans"))
    kinds = F.array(*[F.lit(rule.kind) for rule in rules])

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")

    def of_kinds(wanted: list[str]):
        return F.filter("spans", lambda s: F.get(kinds, s["kind"]).isin(wanted))

    counts = [F.size(of_kinds([rule.kind])).cast("long").alias(f"n_{rule.kind}") for rule in BASE_RULES]
    base = of_kinds([rule.kind for rule in BASE_RULES])
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def update_ledger(docs: DataFrame, ledger_dir: str, rules: list[Rule] = RULES) -> DataFrame:
    """Scan the texts of ``docs`` that the ledger in ``ledger_dir`` lacks, enter them, and return the whole ledger.

    The folder is started if it is absent. New entries are added at once when all are
    written, so a run that fails leaves the ledger as it was.
    """
    spark = docs.sparkSession
    # An empty addition makes sure that there is a ledger to read.
    spark.createDataFrame([], LEDGER_SCHEMA).write.mode("append").parquet(ledger_dir)
    scan_unseen(docs, spark.read.schema(LEDGER_SCHEMA).parquet(ledger_dir), rules).write.mode("append").parquet(ledger_dir)
    return spark.read.schema(LEDGER_SCHEMA).parquet(ledger_dir)


def document_secrets(spark: SparkSession, root: str, ledger_dir: str | None = None) -> DataFrame:
    """Secrets in every document, to remove them before training and to have them revoked.

    With ``ledger_dir``, only texts that no earlier run has entered there are scanned.
    """
    docs = read_documents(spark, root)
    ledger = update_ledger(docs, ledger_dir) if ledger_dir else keep(scan_unseen(docs), "secret-ledger")
    return find_secrets(docs, ledger)
