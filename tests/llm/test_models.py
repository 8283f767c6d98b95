"""The learned parts of the corpus jobs against plain loops, enumeration and numeric gradients."""

from __future__ import annotations

import itertools
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tallyworks.llm import personal_data, quality, recurrent
from tallyworks.llm.languages import maximise_shares
from tallyworks.llm.tables import fold


def test_folds_are_remainders_of_the_checksum(spark):
    ids = spark.createDataFrame([(i,) for i in [*range(50), -3, None]], "doc_id long")
    found = {r["doc_id"]: r["fold"] for r in ids.select("doc_id", fold(F.col("doc_id"), 5).alias("fold")).collect()}
    assert found == {i: zlib.crc32(str(i).encode()) % 5 for i in [*range(50), -3]} | {None: 0}


def test_language_shares_are_as_likely_as_the_best_of_a_fine_grid():
    pick = np.random.default_rng(3)
    for _ in range(10):
        likelihoods = pick.dirichlet(np.full(200, 0.3), size=3).T + 1e-6
        counts = pick.multinomial(3_000, likelihoods @ pick.dirichlet(np.ones(3)) / (likelihoods @ np.ones(3) / 3).sum() * 0.99)
        shares, value = maximise_shares(counts.astype(float), likelihoods)
        grid = [(a / 100, b / 100, (100 - a - b) / 100) for a in range(101) for b in range(101 - a)]
        values = counts @ np.log(likelihoods @ np.array(grid).T + 1e-300)
        assert shares.sum() == pytest.approx(1) and value >= values.max() - 0.5
        assert np.abs(shares - grid[int(values.argmax())]).max() < 0.03


def test_flattened_trees_equal_walking_each_tree():
    pick = np.random.default_rng(5)
    rows = pick.normal(size=(300, 6)).round(1)
    model = quality.grow_trees(rows, (rows[:, 0] * rows[:, 3] > 0.2).astype(float), trees=12, depth=3)
    for row, chance in zip(rows, model.probability(rows), strict=True):
        total = model.start
        for feature, limit, leaf in zip(model.feature, model.limit, model.leaf, strict=True):
            node = 0
            while node < len(feature):
                node = 2 * node + (2 if row[feature[node]] > limit[node] else 1)
            total += leaf[node - len(feature)]
        assert chance == pytest.approx(1 / (1 + np.exp(-total)))


def plain_log_probability(p, text):
    """The network on one text, word by word, in double precision."""
    p = {name: value.astype(float) for name, value in p.items()}
    size = p["turn"].shape[0]
    state, previous, total = np.zeros(size), recurrent.END, 0.0
    for word in text:
        fed, turned = p["read"][previous] + p["bias"], state @ p["turn"]
        gates = 1 / (1 + np.exp(-fed[: 2 * size] - turned[: 2 * size]))
        candidate = np.tanh(fed[2 * size :] + gates[size:] * turned[2 * size :])
        state = state + gates[:size] * (candidate - state)
        kind, member = divmod(int(word), recurrent.MEMBERS)
        seen = np.append(state, 1)
        kinds = seen @ p["kind"]
        total += kinds[kind] - np.log(np.exp(kinds).sum())
        if kind < recurrent.CLASSES:
            words = seen @ p["word"][kind]
            total += words[member] - np.log(np.exp(words).sum())
        previous = word
    return total


def some_texts(seed, lengths):
    pick = np.random.default_rng(seed)
    return [np.append(pick.integers(1, recurrent.OTHER + 1, n - 1), recurrent.END).astype(np.int16) for n in lengths]


def loud_parameters():
    return {name: value * 8 for name, value in recurrent.new_parameters(hidden=4).items()}


def test_network_scores_equal_reading_word_by_word():
    texts = some_texts(1, [1, 2, 33, 64, 65, 200])
    found = recurrent.log_probabilities(loud_parameters(), texts)
    assert found == pytest.approx([plain_log_probability(loud_parameters(), t) for t in texts], rel=1e-4)


def test_gradients_equal_small_differences():
    parameters, texts = loud_parameters(), some_texts(2, [9, 14, 20])
    slopes = {}

    class Seen(recurrent.Trainer):
        def step(self, found, words):
            slopes.update(found)

    Seen(parameters, 0.1).learn(texts)
    pick = np.random.default_rng(4)
    for name, slope in slopes.items():
        strongest = np.argsort(-np.abs(slope).ravel())[:40]
        for at in pick.choice(strongest, 6, replace=False):
            place, values = np.unravel_index(at, slope.shape), []
            for change in (1e-4, -1e-4):
                moved = {n: v.astype(float) for n, v in parameters.items()}
                moved[name][place] += change
                values.append(sum(plain_log_probability(moved, t) for t in texts))
            assert slope[place] == pytest.approx((values[0] - values[1]) / 2e-4, rel=2e-3, abs=1e-3), name


def test_chosen_segments_score_as_high_as_any_choice():
    # The numbers are made up for the test.
    pick = random.Random(8)
    for seed in range(30):
        weights = np.random.default_rng(seed).normal(size=(len(personal_data.FEATURES), len(personal_data.KINDS) + 1))
        field = personal_data.SegmentField(weights)
        text = " ".join(pick.choice(["+49", "030", "12-34", "a@b.example", "7", "10.0.0.1", "4111"]) for _ in range(5))
        [run] = personal_data.piece_runs(text)
        ends, features = personal_data.segments_of(text, run)
        scores = field.scores(ends, features)
        value = {tuple(e): (s.max(), int(s.argmax())) for e, s in zip(ends.tolist(), scores, strict=True)}
        best, chosen = -np.inf, None
        for inner in itertools.chain.from_iterable(itertools.combinations(range(1, 5), n) for n in range(5)):
            cuts = list(itertools.pairwise([0, *inner, 5]))
            if all(c in value for c in cuts) and (total := sum(value[c][0] for c in cuts)) > best:
                best, chosen = total, [(run[i][0], value[i, j][1] - 1, run[j - 1][1]) for i, j in cuts if value[i, j][1]]
        assert field.best_spans(text, run) == chosen


def test_pipeline_on_odd_documents(spark, tmp_path):
    pick = random.Random(6)
    prose = lambda n: " ".join(pick.choice(["stone", "river", "light", "harbour", "winter", "café"]) + str(pick.randint(0, 99)) for _ in range(n))
    question, copied = prose(20), prose(60)
    texts = {1: copied, 2: copied, 3: None, 4: "", 5: "...", 6: f"{prose(10)} {question}", 7: prose(3_000), 8: prose(30)}
    rows = [(i, t, None, "web", 0, "k", 1) for i, t in texts.items()] + [(8, texts[8], None, "web", 0, "k", 1)]
    schema = "doc_id long, text string, lang string, source string, n_chars long, key string, piece int"
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "full" / "documents.parquet"))
    spark.createDataFrame([], schema).write.parquet(str(tmp_path / "empty" / "documents.parquet"))
    for folder in ("full", "empty"):
        items = spark.createDataFrame([(1, question), (2, None)], "item_id long, text string")
        items.write.parquet(str(tmp_path / folder / "benchmark.parquet"))
    pieces = corpus_pipeline.run(spark, str(tmp_path / "full")).collect()
    assert {r["doc_id"] for r in pieces} == {1, 7, 8}
    assert sum(r["doc_id"] == 8 for r in pieces) == 1 and sum(r["doc_id"] == 7 for r in pieces) > 1
    assert corpus_pipeline.run(spark, str(tmp_path / "empty")).count() == 0
