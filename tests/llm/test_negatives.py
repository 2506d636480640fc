"""Hard negatives against plain sorting of all scores."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from finloom.llm import negatives
from finloom.llm.negatives import SortedLists, hard_negatives

SCHEMA = "id long, vector array<double>, label int"


def sorted_out(rows, is_anchor, k=5):
    """The same result from all scores."""
    rows = [(i, [math.floor(256 * x) for x in v], label) for i, v, label in rows]
    found = []
    for anchor, vector, label in rows:
        if not is_anchor(anchor):
            continue
        scores = sorted((-sum(a * b for a, b in zip(v, vector)), i, other == label) for i, v, other in rows if i != anchor)
        for positive, i, _ in [s for s in scores if s[2]][:k]:
            near = [s for s in scores if not s[2] and -80 * positive <= -100 * s[0] <= -100 * positive][:k]
            found += [(anchor, i, rank, other, -positive, -score) for rank, (score, other, _) in enumerate(near, 1)]
    return sorted(found)


@pytest.mark.parametrize("scale", [1.0, 1e5, 3e6])  # exact in 32 bits, in 64 bits, and only as whole numbers
def test_same_as_sorting_all_scores(spark, monkeypatch, scale):
    monkeypatch.setattr(negatives, "BLOCK_ROWS", 70)
    monkeypatch.setattr(negatives, "BATCH_ANCHORS", 9)
    rng = random.Random(3)
    rows = [(k, [scale * round(rng.gauss(0.2 * (k % 3), 0.4), 1) for _ in range(6)], k % 4) for k in range(300)]
    rows += [(k, rows[7][1], k % 2) for k in range(300, 400)]  # ties
    got = hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("id") % 10 == 0)
    assert sorted(map(tuple, got.collect())) == sorted_out(rows, lambda i: i % 10 == 0)


def test_unusable_rows_take_no_part(spark):
    good = [(10, [1.0, 0.0], 1), (1, [1.0, 0.0], 1), (2, [0.9, 0.5], 2)]
    bad = [(3, None, 2), (4, [1.0, None], 2), (5, [float("nan"), 1.0], 2), (6, [float("inf"), 0.0], 2), (7, [1.0, 0.0], None), (None, [1.0, 0.0], 2), (8, [], 2)]
    got = hard_negatives(spark.createDataFrame(good + good + bad, SCHEMA), F.col("id") == 10)
    assert [tuple(r) for r in got.collect()] == [(10, 1, 1, 2, 65536, 58880)]
    assert hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).isEmpty()


def test_reading_ends_before_the_lists_do():
    """With one strong component the bound falls at once, so few rows are scored."""
    values = np.zeros((5000, 3), np.float32)
    values[:, 0] = np.arange(5000)
    lists, scored = SortedLists(values, np.arange(5000)), []

    class Counted(np.ndarray):
        def __getitem__(self, rows):
            scored.append(np.size(rows))
            return np.asarray(super().__getitem__(rows))

    lists.values = lists.values.view(Counted)
    ((rows, scores),) = lists.search(np.array([1, 0, 0], np.float32), np.ones(5000, bool), np.array([-1e9]), np.array([1e9]), 3)
    assert rows.tolist() == [4999, 4998, 4997] and scores.tolist() == [4999, 4998, 4997]
    assert sum(scored) < 1000
