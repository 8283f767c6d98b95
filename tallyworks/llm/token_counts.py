"""Token counts of whole documents, long ones encoded in overlapping chunks.

A tokenizer needs memory and time for a whole text at once, so a huge document
is encoded chunk by chunk. Neighbouring chunks overlap, and are spliced where
both encodings start a token at a place at which the tokenizer always splits,
whatever stands around it. Where an overlap has no such place it is widened.
The count therefore equals that of the undivided text.
"""

from __future__ import annotations

import bisect
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tallyworks.llm.byte_pairs import Encoder, default_tokenizer
from tallyworks.llm.tables import map_batches, read_documents

# Places where a token starts in any context: no token holds a blank after a
# visible character, or a punctuation mark after a letter or number.
STABLE = re.compile(r"(?<=\S)\s|(?<=[^\W_])[.,:;!?()、。，；：！？]")


def chunk_starts(encoder: Encoder, text: str, begin: int, end: int) -> list[int]:
    """Where the tokens of ``text[begin:end]`` start, as offsets into ``text``."""
    encoding = encoder.library.encode(text[begin:end], add_special_tokens=False)
    return [begin + start for start, _ in encoding.offsets]


def splice_point(text: str, left: list[int], right: list[int], begin: int, end: int) -> int | None:
    """A stable place in the overlap ``text[begin:end]`` where both encodings start a token, near its middle."""
    middle = (begin + end) // 2
    places = sorted((m.start() for m in STABLE.finditer(text, begin, end)), key=lambda p: abs(p - middle))
    for place in places:
        if all(i < len(s) and s[i] == place for s in (left, right) for i in [bisect.bisect_left(s, place)]):
            return place
    return None


def count_in_chunks(encoder: Encoder, text: str, chunk: int, overlap: int) -> int:
    """Number of tokens of ``text``, encoded in pieces of about ``chunk`` characters."""
    total, taken, end, step = 0, 0, chunk, chunk
    left = chunk_starts(encoder, text, 0, end)
    while end < len(text):
        width = overlap
        while True:
            begin = max(taken, end - width)
            right_end = min(len(text), end + step)
            right = chunk_starts(encoder, text, begin, right_end)
            place = splice_point(text, left, right, begin, end)
            if place is not None or begin == taken:
                break
            width *= 2
        if place is None:  # no stable place since the last splice: encode that stretch as one
            end, step = right_end, 2 * step  # longer steps keep the work in proportion to the stretch
            left = chunk_starts(encoder, text, taken, end)
            continue
        total += bisect.bisect_left(left, place) - bisect.bisect_left(left, taken)
        taken, left, end, step = place, right, right_end, chunk
    return total + len(left) - bisect.bisect_left(left, taken)


def count_tokens(
    docs: DataFrame,
    tokenizer: str,
    limit: int = 512,
    chunk: int = 32_768,
    overlap: int = 256,
) -> DataFrame:
    """Bytes and tokens of each document, and whether it has more than ``limit`` tokens.

    One row per input row, repeated rows included; a null text counts as empty,
    with 0 bytes and 0 tokens. Only ``doc_id`` and ``text`` are read. Documents of
    up to ``chunk`` characters are encoded whole.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer)
        for batch in batches:
            texts = [text or "" for text in batch.column("text").to_pylist()]
            tokens = [
                len(encoder.ids(text)) if len(text) <= chunk else count_in_chunks(encoder, text, chunk, overlap)
                for text in texts
            ]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array([len(text.encode()) for text in texts], pa.int64()),
                    pa.array(tokens, pa.int64()),
                    pa.array([n > limit for n in tokens], pa.bool_()),
                ],
                ["doc_id", "n_bytes", "n_tokens", "over_limit"],
            )

    schema = "doc_id long, n_bytes long, n_tokens long, over_limit boolean"
    return map_batches(docs.select("doc_id", "text"), count, schema)


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Token count of every document, to plan training budgets and find those beyond a 512-token context."""
    return count_tokens(read_documents(spark, root), default_tokenizer())
