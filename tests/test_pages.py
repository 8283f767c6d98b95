"""Importance of pages, on made-up links."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tallyworks.plans import pages
from tests.helpers import assert_same_rows


def solved(pairs, damping):
    """Importance by its definition: one linear equation per page."""
    names = sorted({p for pair in pairs for p in pair if p is not None})
    place, n = {name: i for i, name in enumerate(names)}, len(names)
    follows = np.zeros((n, n))
    for source, target in {(s, t) for s, t in pairs if s is not None and s != t}:
        follows[place[target], place[source]] = 1
    out = follows.sum(axis=0)
    moves = np.where(out > 0, follows / np.maximum(out, 1), 1 / n)
    return dict(zip(names, np.linalg.solve(np.eye(n) - damping * moves, np.full(n, (1 - damping) / n)), strict=True)), follows


@pytest.mark.parametrize("damping", [0.5, 0.85])
def test_importance_solves_the_equations(spark, tmp_path, damping):
    pick = random.Random(8)
    # Links in a circle keep all of their amount; "hub" is linked from everywhere; "z" pages link nowhere.
    pairs = [("a", "b"), ("b", "a"), ("a", "a"), (None, "alone"), ("a", "z0")]
    pairs += [(f"p{i}", "hub") for i in range(30)] + [("hub", f"p{i}") for i in range(9)]
    pairs += [(f"p{pick.randint(0, 29)}", f"z{pick.randint(0, 9)}") for _ in range(60)]
    found = pages.rank_by_links(spark.createDataFrame(pairs, "source string, target string").distinct(), str(tmp_path), damping).collect()
    expected, follows = solved(pairs, damping)
    assert {r["page"]: r["importance"] for r in found} == pytest.approx(expected, rel=1e-9)
    assert sum(r["importance"] for r in found) == pytest.approx(1)
    links = {r["page"]: (r["links_in"], r["links_out"]) for r in found}
    assert links == {p: (follows[i].sum(), follows[:, i].sum()) for i, p in enumerate(sorted(expected))}


def test_no_pages(spark, tmp_path):
    nothing = spark.createDataFrame([], "source string, target string")
    assert pages.rank_by_links(nothing, str(tmp_path)).collect() == []


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_duckdb(spark, request, which):
    root = request.getfixturevalue(which)
    assert_same_rows(pages.page_importance(spark, root), root, pages.PAGE_IMPORTANCE)
