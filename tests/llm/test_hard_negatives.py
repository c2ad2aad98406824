"""Hard negatives against a search through all rows, on small made-up vectors."""

import math
import random

import pytest
from pyspark.sql import functions as F

from relaytide.llm import hard_negatives
from relaytide.llm.hard_negatives import mine_hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, anchor int"


def search(rows, is_anchor, low, high, positives=5, negatives=3):
    usable = [(i, [math.floor(256 * x) for x in v], c) for i, v, c, _ in rows
              if i is not None and v is not None and c is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for a, u, own in usable:
        if not is_anchor(a):
            continue
        scored = sorted((-sum(x * y for x, y in zip(u, v)), i, c) for i, v, c in usable)
        for p, i, _ in [s for s in scored if s[2] == own and s[1] != a][:positives]:
            inside = [s for s in scored if s[2] != own and low * -p <= 100 * -s[0] <= high * -p][:negatives]
            out += [(a, i, rank, s[1], -p, -s[0]) for rank, s in enumerate(inside, 1)]
    return sorted(out)


@pytest.mark.parametrize("cell", [7, 2048])
def test_matches_a_search_through_all_rows(spark, monkeypatch, cell):
    monkeypatch.setattr(hard_negatives, "ROWS_PER_CELL", cell)
    monkeypatch.setattr(hard_negatives, "ANCHORS_PER_CELL", cell)
    rng = random.Random(cell)
    vectors = [[rng.choice([-1.0, -0.25, 0.0, 0.5, 0.75, 1.0]) for _ in range(4)] for _ in range(60)]
    rows = [(i, vectors[0] if i % 3 == 0 else rng.choice(vectors), rng.randrange(3), 1) for i in range(150)]
    rows += [(150, None, 1, 1), (155, [1.0, None, 0.0, 0.0], 1, 1), (160, [float("nan")] * 4, 1, 1), (165, [float("inf")] * 4, 2, 1),
             (170, [1.0, 1.0, 1.0, 1.0], None, 1), (None, [1.0, 1.0, 1.0, 1.0], 1, 1), (175, [], 1, 1), (180, [1.0, 0.5], 2, 1), (185, [1.0] * 6, 0, 1)]
    frame = spark.createDataFrame(rows, SCHEMA)
    for low, high in ((50, 95), (0, 100)):
        found = mine_hard_negatives(frame, F.col("vec_id") % 5 == 0, low=low, high=high)
        assert sorted(map(tuple, found.collect())) == search(rows, lambda i: i % 5 == 0, low, high)


def test_numbers_beyond_double_precision_stay_exact(spark):
    rows = [(0, [2.0 ** 19, 1.0], 0, 1), (1, [2.0 ** 19, 0.0], 0, 1), (2, [2.0 ** 18, 1.0], 1, 1), (3, [2.0 ** 18, 2.0], 1, 1), (4, [2.0 ** 18, 3.0], 2, 1)]
    assert sorted(map(tuple, mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 0).collect())) == search(rows, lambda i: i == 0, 50, 95)
    huge = [(i, [3e38, 1.0], i % 2, 1) for i in range(4)]
    assert mine_hard_negatives(spark.createDataFrame(huge, SCHEMA), F.lit(True), high=100).count() == 8


def test_without_rows_anchors_or_partners(spark):
    empty = spark.createDataFrame([], SCHEMA)
    one = spark.createDataFrame([(1, [1.0], 1, 1)], SCHEMA)
    assert mine_hard_negatives(empty, F.lit(True)).count() == 0
    assert mine_hard_negatives(one, F.lit(True)).count() == 0 and mine_hard_negatives(one, F.lit(None).cast("boolean")).count() == 0
