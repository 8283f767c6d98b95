"""Personal data in texts: fixed patterns, plus spans that a semi-Markov random field adds.

The patterns find e-mail addresses, IP addresses, payment cards and phone numbers
that stand alone. Where two of them follow each other, or a number is written a
little differently, a pattern runs over the boundary or misses it. A conditional
random field over segments covers those: it scores whole candidate spans by
features of the span, and dynamic programming chooses boundaries and kinds
together. It learns from the spans that the patterns find in a sample of the
documents, with telling marks hidden at random so that it does not depend on them, and from
the same numbers with their digits in other groups.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.llm.tables import map_batches, read_documents, spread_sample

KINDS = ["email", "ip", "card", "phone"]
Span = tuple[int, int, int]  # start, index in KINDS, end

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
ANCHOR = re.compile(r"[0-9@]")

MOST_DIGITS = 19  # of one span, as in the longest card number; each may stand alone, so also the most pieces


def digits_of(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit of a card number."""
    total = sum(map(int, digits[-1::-2])) + sum((0, 2, 4, 6, 8, 1, 3, 5, 7, 9)[int(d)] for d in digits[-2::-2])
    return total % 10 == 0


def is_address(text: str) -> bool:
    """Whether every part between dots is at most 255."""
    return all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in text.split("."))


def email_spans(text: str) -> Iterator[tuple[int, int]]:
    """Addresses by their ``@``: everything allowed before it, and a domain of two or more parts after it."""
    taken = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > taken and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            taken = domain.end()
            yield start, taken
        at = text.find("@", domain.end() if domain else at + 1)


def pattern_spans(text: str) -> list[Span]:
    """Spans of the fixed patterns in order of start, then kind; kinds may overlap each other."""
    spans = [(start, 0, end) for start, end in email_spans(text)]
    spans += [(m.start(), 1, m.end()) for m in IP.finditer(text) if is_address(m[0])]
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 14 and 14 <= len(number := digits_of(m[0])) <= 19 and passes_luhn(number):
            spans.append((m.start(), 2, m.end()))
    spans += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 10 <= len(digits_of(m[0])) <= 15]
    return sorted(spans)


def piece_runs(text: str) -> Iterator[list[tuple[int, int]]]:
    """Runs of neighbouring words that hold a digit or an ``@``, without the punctuation around each."""
    run: list[tuple[int, int]] = []
    until = 0  # end of the last word, punctuation included
    found = ANCHOR.search(text)
    while found:
        start = found.start()
        while start > until and not text[start - 1].isspace():
            start -= 1
        end = found.end()
        while end < len(text) and not text[end].isspace():
            end += 1
        if run and text[until:start] not in (" ", "  "):
            yield run
            run = []
        first, last = start, end
        while not (text[first].isalnum() or text[first] in "+(@"):
            first += 1
        while not (text[last - 1].isalnum() or text[last - 1] == "@"):
            last -= 1
        run.append((first, last))
        until = end
        found = ANCHOR.search(text, end)
    if run:
        yield run


FEATURES = [
    "any", "plus first", "bracketed area", "at sign", "domain after at", "letters", "four parts",
    "parts in range", "check digit", "only digits", "under 10 digits", "10 to 13 digits", "14 to 19 digits",
    "over 15 digits", "over 19 digits", "one piece", "several pieces", "hyphens", "groups of four",
    "hyphen before last four", "many dots",
]
HIDDEN = [FEATURES.index(name) for name in ("plus first", "bracketed area", "hyphens")]
TOO_LONG_FOR_PHONE = FEATURES.index("over 15 digits")


def span_features(text: str, pieces: int) -> list[bool]:
    """What describes a candidate span of so many pieces as a whole, in the order of FEATURES."""
    digits, groups = digits_of(text), re.split(r"[ -]", text)
    four = text.count(".") == 3 and re.fullmatch(r"[0-9.]+", text) is not None and ".." not in text
    return [
        True,
        text[0] == "+",
        "(" in text and ")" in text,
        text.count("@") == 1,
        "@" in text and DOMAIN.fullmatch(text.partition("@")[2]) is not None,
        any(map(str.isalpha, text)),
        four,
        four and is_address(text.strip(".")),
        len(digits) >= 12 and passes_luhn(digits),
        text.isdigit(),
        len(digits) < 10,
        10 <= len(digits) <= 13,
        14 <= len(digits) <= 19,
        len(digits) > 15,
        len(digits) > 19,
        pieces == 1,
        pieces > 1,
        "-" in text,
        len(groups) > 1 and all(len(g) == 4 for g in groups),
        re.search(r"[0-9]-[0-9]{4}$", text) is not None,
        text.count(".") > 3,
    ]


def segments_of(text: str, run: list[tuple[int, int]], first: int = 0, until: int | None = None):
    """Candidate segments of a run as (first piece, piece after the last), and their features.

    Those that start from piece ``first`` on and before ``until``, by default all.
    A segment of several pieces has at most MOST_DIGITS digits.
    """
    until = len(run) if until is None else min(len(run), until)
    digits = [len(digits_of(text[start:end])) for start, end in run[first : until + MOST_DIGITS]]
    ends = []
    for i in range(first, until):
        ends.append((i, i + 1))
        held = digits[i - first]
        for j in range(i + 2, min(len(run), i + MOST_DIGITS) + 1):
            held += digits[j - 1 - first]
            if held > MOST_DIGITS:
                break
            ends.append((i, j))
    features = [span_features(text[run[i][0] : run[j - 1][1]], j - i) for i, j in ends]
    return np.array(ends), np.array(features, dtype=np.float64)


class SegmentField:
    """A conditional random field over segments; label 0 is "nothing", which covers one piece at a time."""

    def __init__(self, weights: np.ndarray | None = None):
        self.weights = np.zeros((len(FEATURES), len(KINDS) + 1)) if weights is None else weights

    def scores(self, ends: np.ndarray, features: np.ndarray) -> np.ndarray:
        scores = features @ self.weights
        scores[ends[:, 1] - ends[:, 0] > 1, 0] = -np.inf
        scores[features[:, TOO_LONG_FOR_PHONE] > 0, KINDS.index("phone") + 1] = -np.inf
        return scores

    def best_spans(self, text: str, run: list[tuple[int, int]], block: int = 1_024) -> list[Span]:
        """The likeliest choice of segments and kinds in a run of pieces."""
        best, back = [0.0] + [-np.inf] * len(run), [(0, 0)] * (len(run) + 1)
        # A run can be a long table of numbers: only the features of one block of it are held at a time.
        for first in range(0, len(run), block):
            ends, features = segments_of(text, run, first, first + block)
            scores = self.scores(ends, features)
            labels, values = scores.argmax(axis=1), scores.max(axis=1)
            for (i, j), label, value in zip(ends.tolist(), labels.tolist(), values.tolist(), strict=True):
                if best[i] + value > best[j]:
                    best[j], back[j] = best[i] + value, (i, label)
        spans, at = [], len(run)
        while at:
            before, label = back[at]
            if label:
                spans.append((run[before][0], label - 1, run[at - 1][1]))
            at = before
        return spans[::-1]

    def learn(self, examples: list[tuple[np.ndarray, np.ndarray, np.ndarray]], epochs: int = 8) -> None:
        """Raise the likelihood of the true segments; ``examples`` hold ends, features and true labels (-1: not chosen)."""
        random = np.random.default_rng(7)
        for epoch in range(epochs):
            for at in random.permutation(len(examples)):
                ends, features, truth = examples[at]
                shown = features.copy()
                shown[:, [h for h in HIDDEN if random.random() < 0.5]] = 0
                expected = self.expected(ends, self.scores(ends, shown))
                true = np.zeros_like(expected)
                true[np.flatnonzero(truth >= 0), truth[truth >= 0]] = 1
                self.weights += 0.3 / (1 + epoch) * (shown.T @ (true - expected) - 1e-3 * self.weights)

    @staticmethod
    def expected(ends: np.ndarray, scores: np.ndarray) -> np.ndarray:
        """The probability that each segment is chosen with each label."""
        size = int(ends[:, 1].max())
        summed = np.logaddexp.reduce(scores, axis=1)
        ahead, behind = np.full(size + 1, -np.inf), np.full(size + 1, -np.inf)
        ahead[0] = behind[size] = 0
        for (i, j), s in zip(ends, summed, strict=True):
            ahead[j] = np.logaddexp(ahead[j], ahead[i] + s)
        for (i, j), s in zip(ends[::-1], summed[::-1], strict=True):
            behind[i] = np.logaddexp(behind[i], behind[j] + s)
        return np.exp(scores + (ahead[ends[:, 0]] + behind[ends[:, 1]] - ahead[size])[:, None])


def labelled_run(text: str, run: list[tuple[int, int]], spans: set[Span]):
    """A run with the labels of the patterns' spans, or None if one of them does not fit its segments."""
    ends, features = segments_of(text, run)
    truth, covered = np.full(len(ends), -1), set()
    inside = {s for s in spans if run[0][0] < s[2] and s[0] < run[-1][1]}
    for at, (i, j) in enumerate(ends.tolist()):
        for kind in range(len(KINDS)):
            if (span := (run[i][0], kind, run[j - 1][1])) in inside and not covered & set(range(i, j)):
                truth[at] = kind + 1
                covered |= set(range(i, j))
                inside.remove(span)
    for at, (i, j) in enumerate(ends.tolist()):
        if j == i + 1 and i not in covered:
            truth[at] = 0
    return None if inside else (ends, features, truth)


def regrouped(text: str, spans: set[Span], random: np.random.Generator) -> tuple[str, set[Span]]:
    """The card and phone numbers of a text with their digits in other groups, each before some unrelated words."""
    varied, moved = "", set()
    for start, kind, end in sorted(spans):
        if KINDS[kind] not in ("card", "phone"):
            continue
        digits, groups = digits_of(text[start:end]), []
        widest = int(random.integers(1, 5))
        while digits:
            size = int(random.integers(max(1, widest - 1), widest + 1))
            groups.append(digits[:size])
            digits = digits[size:]
        number = "+" * (text[start] == "+") + " ".join(groups)
        others = [str(random.integers(10 ** random.integers(1, 5))) for _ in range(random.integers(3))]
        if random.random() < 0.5:
            others.insert(0, str(np.datetime64("2000-01-01") + int(random.integers(20_000))))
        if random.random() < 0.25:  # the same digits within a word of letters, such as a file's hash, mean nothing
            others.append("c" + "af".join(groups))
        moved.add((len(varied), kind, len(varied) + len(number)))
        varied += " ".join([number, *others]) + random.choice([" ", "\n"])
    return varied, moved


def learn_spans(docs: DataFrame, sample: int = 1_000, longest_text: int = 100_000) -> SegmentField:
    """Train the field on the runs of up to ``sample`` documents with an ``@`` or four digits, chosen by a hash of the id.

    They are read on the driver, so texts of ``longest_text`` characters or more are not
    used to learn from. Spans are later searched for in all texts, of any length.
    """
    chosen = docs.select("doc_id", "text").where(F.col("text").rlike("@|[0-9]{4}") & (F.length("text") < longest_text))
    return learn_from_texts((row["text"] for row in spread_sample(chosen, sample).select("text").toLocalIterator()), 4 * sample)


def learn_from_texts(texts: Iterable[str], most: int, longest_run: int = 2 * MOST_DIGITS) -> SegmentField:
    """Train the field on up to ``most`` runs of the texts, and up to a quarter as many with numbers in other groups.

    Runs of more than ``longest_run`` pieces, such as tables of numbers, are not learnt from.
    """
    random = np.random.default_rng(5)
    written, varied = [], []
    for text in texts:
        spans = set(pattern_spans(text))
        for examples, bound, source, known in (
            (written, most, text, spans),
            (varied, most // 4, *regrouped(text, spans, random)),
        ):
            if len(examples) >= bound:
                continue
            runs = [run for run in piece_runs(source) if len(run) <= longest_run]
            examples += [found for run in runs if (found := labelled_run(source, run, known))]
    field = SegmentField()
    field.learn(written[:most] + varied[: most // 4])
    return field


def find_spans(text: str, field: SegmentField) -> tuple[list[Span], list[Span]]:
    """The patterns' spans, and all spans: those and the field's that touch none of them."""
    if not ANCHOR.search(text):
        return [], []
    base = pattern_spans(text)
    added = [span for run in piece_runs(text) for span in field.best_spans(text, run)]
    free = [s for s in added if not any(s[0] < b[2] and b[0] < s[2] for b in base)] if base else added
    return base, sorted(base + free)


def as_text(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def find_personal_data(docs: DataFrame, field: SegmentField) -> DataFrame:
    """Personal data in each whole text, one row per input row.

    ``n_email``, ``n_ip``, ``n_card`` and ``n_phone`` count the patterns' spans and
    ``base_sha256`` is the SHA-256 of their list; ``spans`` lists all spans as
    ``kind:start:end``, with offsets in characters. Null and empty texts have none.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [find_spans(text.as_py() or "", field) for text in batch.column("text")]
            counts = [pa.array([sum(s[1] == k for s in base) for base, _ in found], pa.int64()) for k in range(4)]
            digests = pa.array([hashlib.sha256(as_text(base).encode()).hexdigest() for base, _ in found], pa.string())
            spans = pa.array([as_text(every) for _, every in found], pa.string())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *counts, digests, spans],
                ["doc_id", *(f"n_{kind}" for kind in KINDS), "base_sha256", "spans"],
            )

    counts = ", ".join(f"n_{kind} long" for kind in KINDS)
    return map_batches(docs.select("doc_id", "text"), find, f"doc_id long, {counts}, base_sha256 string, spans string")


def mask_text(text: str, field: SegmentField) -> str:
    """The text with each stretch of personal data replaced by its kind in capitals and angle brackets."""
    parts, at = [], 0
    for start, kind, end in find_spans(text, field)[1]:
        if start >= at:
            parts += [text[at:start], f"<{KINDS[kind].upper()}>"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def mask_documents(docs: DataFrame, field: SegmentField) -> DataFrame:
    """The same rows and columns with personal data masked in ``text``, and ``n_chars`` brought up to date."""
    schema = docs.schema

    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [None if (t := text.as_py()) is None else mask_text(t, field) for text in batch.column("text")]
            new = pa.array(texts, batch.schema.field("text").type)
            columns = {name: batch.column(name) for name in batch.schema.names} | {"text": new}
            if "n_chars" in columns:
                kind = columns["n_chars"].type
                columns["n_chars"] = pc.coalesce(pc.utf8_length(new).cast(kind), columns["n_chars"])
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    return map_batches(docs, mask, schema)


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document, to mask it before training."""
    docs = read_documents(spark, root)
    return find_personal_data(docs, learn_spans(docs))
