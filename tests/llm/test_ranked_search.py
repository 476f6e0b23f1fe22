"""Ranked search against scores computed one document at a time. All texts are made up."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from cryoledger.llm.ranked_search import BallTree, rank_documents

SCHEMA = "doc_id long, text string, score string"


def terms_of(text):
    lower = re.sub("[A-Z]+", lambda m: m.group().lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def one_by_one(docs, items, most):
    held = [(i, Counter(terms_of(t)), len(terms_of(t))) for i, t, _ in docs if terms_of(t)]
    n_docs, n_terms = len(held), sum(n for _, _, n in held)
    weight = lambda t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * sum(t in c for _, c, _ in held) + 1)))
    out = []
    for item, text in items:
        asked = [(t, weight(t)) for t in terms_of(text)]
        scores = []
        for i, c, n in held:
            m = 75 + 25 * n * n_docs // n_terms
            scores.append((-sum(w * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t, w in asked), i))
        out += [(item, k, i, -s) for k, (s, i) in enumerate(sorted(s for s in scores if s[0] < 0)[:most], 1)]
    return sorted(out, key=str)


@pytest.fixture(scope="module")
def texts():
    rng = np.random.default_rng(8)
    vocabulary = np.array([f"{a}{b}" for a in ["ka", "né", "So", "日本", "x9"] for b in range(40)])
    chance = 1 / np.arange(1, 201)
    draw = lambda n: " ".join(rng.choice(vocabulary, n, p=chance / chance.sum())) + "."
    made = [draw(n) for n in rng.integers(1, 120, 500)]
    return made + [None, "", "--- ", "KA1 " * 3000, made[3], made[3], made[4].upper()]


@pytest.mark.parametrize(("block", "thin"), [(2048, 64), (5, 4)])
def test_same_as_one_by_one(spark, texts, block, thin):
    docs = [(i * 3 % 1000, t, "x") for i, t in enumerate(texts)]
    items = [("a", texts[3]), ("b", None), ("c", "nowhere"), (None, texts[9]), ("a", "ka1 ka1 so7"), ("e", "KA0"), *[(str(i), texts[i][:60]) for i in range(20, 30)]]
    table = spark.createDataFrame(docs, SCHEMA).repartition(3)
    found = rank_documents(table, spark.createDataFrame(items, "item_id string, text string"), most=6, block=block, thin=thin)
    assert sorted(map(tuple, found.collect()), key=str) == one_by_one(docs, items, 6)


def test_empty_tables(spark, texts):
    docs, items = spark.createDataFrame([(1, "a b", "")], SCHEMA), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert rank_documents(docs.limit(0), items).count() == 0
    assert rank_documents(docs, items.limit(0)).count() == 0
    assert rank_documents(docs, items).count() == 1


def test_bounds_hold_and_balls_are_passed_over():
    rng = np.random.default_rng(1)
    sizes = rng.integers(1, 9, 400)
    terms = np.concatenate([rng.choice(10, n, replace=False) + 10 * (i % 10) for i, n in enumerate(sizes)])
    values, weights = rng.integers(1, 10**6, len(terms)), rng.integers(0, 9000, 100)
    tree = BallTree(sizes, terms, values, weights, leaf=8)
    query, counts = np.array([3, 7, 8, 60]), np.array([1, 2, 1, 1])
    full = np.zeros(100, np.int64)
    full[query] = weights[query] * counts
    scores = np.add.reduceat(full[tree.terms] * tree.values, tree.edge[:-1])
    bound = tree.bounds(query, counts)
    assert all(scores[a:b].max() <= u for a, b, u in zip(tree.first, tree.last, bound))
    assert sum(u < np.sort(scores)[-5] for u, c in zip(bound, tree.child) if not c) > 10
