"""Removal of repeated passages against a plain search of every window."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from tallyworks.llm import repeated_passages
from tallyworks.llm.repeated_passages import Words, remove_repeats


def plain_cut(rows, size):
    """The same by dictionaries: ids and texts in, kept text and counts out."""
    texts = [(i if i is not None else float("inf"), (t or "").encode().split()) for i, t in rows]
    first = defaultdict(lambda: float("inf"))
    for i, words in texts:
        for at in range(len(words) - size + 1):
            key = tuple(words[at : at + size])
            first[key] = min(first[key], i)
    found = Counter()
    for (doc_id, _), (i, words) in zip(rows, texts, strict=True):
        gone = set()
        for at in range(len(words) - size + 1):
            if first[tuple(words[at : at + size])] < i:
                gone.update(range(at, at + size))
        kept = b" ".join(w for at, w in enumerate(words) if at not in gone).decode()
        found[doc_id, len(words), len(gone), kept] += 1
    return found


def passages(seed):
    """Texts put together from shared passages, made up for the test, with odd rows between them."""
    pick = random.Random(seed)
    prose = lambda n: "".join(f"w{pick.randint(0, 40)}{pick.choice([' ', '  ', chr(10), chr(9)])}" for _ in range(n))
    shared = [prose(pick.randint(4, 30)) for _ in range(6)]
    texts = ["".join(pick.choice([prose(pick.randint(0, 12)), pick.choice(shared)]) for _ in range(5)) for _ in range(40)]
    rows = [(pick.randint(0, 10_000), t) for t in texts]
    long = "é x " * 60 + "z" * 700 + " " + shared[0]
    return rows + [(None, shared[0] * 2), (None, shared[0]), (5, None), (6, ""), (7, " \n"), (rows[0][0], rows[0][1]), (8, long), (9, long)]


@pytest.mark.parametrize("part_bytes", [200, 1 << 20])
def test_cut_equals_the_search_of_every_window(spark, part_bytes):
    for size in (3, 13):
        rows = passages(size)
        docs = spark.createDataFrame([(i, t, 1, "x") for i, t in rows], "doc_id long, text string, part int, slice string")
        cut = remove_repeats(docs, size, part_bytes)
        assert Counter(map(tuple, cut.select("doc_id", "n_words", "n_removed", "text").collect())) == plain_cut(rows, size)


def test_texts_without_any_window(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, "a b"), (3, None)], "doc_id long, text string")
    assert {tuple(r) for r in remove_repeats(docs).collect()} == {(1, 2, 0, "a b"), (2, 2, 0, "a b"), (3, 0, 0, "")}
    assert remove_repeats(docs.limit(0)).count() == 0


def test_equal_words_hash_alike_wherever_they_stand(monkeypatch):
    monkeypatch.setattr(repeated_passages, "STRETCH", 16)
    pick = random.Random(3)
    words = ["a", "aa", "ab", "ba", "b", "\x00", "\x00\x00", "x" * 16, "x" * 17, "y" * 40, "é"]
    texts = [" ".join(pick.choices(words, k=50)).encode() for _ in range(20)]
    found = Words.of([*texts, b""])
    spoken = [w for t in texts for w in t.split()]
    assert len(found.hash) == len(spoken) and np.array_equal(np.bincount(found.document), [50] * 20)
    assert len(set(zip(spoken, found.hash.tolist(), strict=True))) == len(set(spoken)) == len(set(found.hash.tolist()))
