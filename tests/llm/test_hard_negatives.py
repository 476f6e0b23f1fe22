"""Mined negatives against a search through all pairs. All vectors are made up."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from cryoledger.llm import hard_negatives as module
from cryoledger.llm.hard_negatives import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, id string"


def all_pairs(rows, is_anchor, low, high, most):
    """(anchor, positive, rank, negative, positive score, negative score) by comparing every pair."""
    good = [
        (i, [math.floor(256 * float(x)) for x in v], y)
        for i, v, y, _ in rows
        if y is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)
    ]
    out = []
    for a, q, own in (r for r in good if is_anchor(r[0])):
        scored = sorted((-sum(x * y for x, y in zip(q, v)), i, label == own) for i, v, label in good if i != a)
        for s, p, _ in [r for r in scored if r[2]][:most]:
            fits = [r for r in scored if not r[2] and low * -s <= 100 * -r[0] <= high * -s][:most]
            out += [(a, p, k, n, -s, -t) for k, (t, n, _) in enumerate(fits, 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(4)
    middle = rng.normal(size=(6, 20))
    made = [(i, [float(np.float32(x)) for x in (middle[i % 6] + rng.normal(size=20) * 0.8) / 6], int(rng.integers(4)), "x") for i in range(700)]
    made[50:60] = [(i, made[7][1], i % 3, "x") for i in range(50, 60)]  # copies, so scores tie
    odd = [None, [], [0.0] * 20, [None] * 20, [math.nan] * 20, [math.inf] * 20, [1.0] * 3, [-1.0] * 25]
    return made + [(1000 + 10 * i, v, 1, "x") for i, v in enumerate(odd)] + [(2000, made[3][1], None, "x"), (2010, made[3][1], 99, "x")]


@pytest.mark.parametrize(("block", "thin"), [(16_384, None), (60, 8)])
def test_same_as_all_pairs(spark, rows, monkeypatch, block, thin):
    if thin:  # several levels of thinner shares, as on large tables
        monkeypatch.setattr(module, "_THIN", thin)
        monkeypatch.setattr(module, "_SMALL", 20)
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = hard_negatives(table, F.col("vec_id") % 10 == 0, block=block)
    assert sorted(map(tuple, found.collect())) == all_pairs(rows, lambda i: i % 10 == 0, 80, 100, 5)


def test_without_anchors_or_rows(spark, rows):
    table = spark.createDataFrame(rows, SCHEMA)
    assert hard_negatives(table, F.lit(None).cast("boolean")).count() == 0
    assert hard_negatives(table.limit(0), F.lit(True)).count() == 0
    assert hard_negatives(table.where("vec_id = 10"), F.lit(True)).count() == 0


def test_repeated_rows_count_one_by_one(spark):
    rows = [(0, [1.0], 1, ""), (0, [1.0], 1, ""), (1, [1.0], 1, ""), (1, [1.0], 1, ""), (2, [1.0], 2, ""), (2, [1.0], 2, "")]
    found = hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 0).collect()
    assert sorted((r.positive_id, r["rank"], r.negative_id) for r in found) == [(1, 1, 2), (1, 1, 2), (1, 2, 2), (1, 2, 2)]
