"""Hard negatives for contrastive training, by exact threshold joins over inner products.

A hard negative looks nearly as close to an anchor as a true match does. For each anchor the nearest
rows of its own label are its positives; for each positive, the nearest rows of other labels whose
score falls into a window just below the positive's are its negatives.

Each task keeps an inverted index of the rows at hand, a few dimensions to a list. A row's last
dimensions are left out of the lists once the norm of what follows is too small to matter for the
score that is asked for. Partial scores are summed over the lists, and a pair of anchor and row goes
on only while the norms of what remains can still bring it into the window. The score asked for
starts high, at what a thin share of the rows shows to be near the top, and is lowered for those
windows that are not full yet. Each step looks only at scores below the step before, so no pair is
scored twice and the result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cryoledger.llm.tables import stored
from cryoledger.llm.text_arrays import slices

# Dimensions that share one list of the index.
_GROUP = 8
# Scaled components are cut off here, so that sums over 512 dimensions stay exact in doubles.
_LARGEST = 1 << 22
# One row in so many is searched first, to learn which scores are worth asking for.
_THIN = 64
# Tables with no more rows than this are searched at once.
_SMALL = 4096
_NONE = -(1 << 62)


def scaled_vectors(rows: DataFrame, anchors: Column, key: str, vector: str, label: str, scale: int = 256) -> DataFrame:
    """``(id, label, parts, lot, anchor)`` with each component ``x`` as the whole number ``floor(scale * x)``.

    Rows with a null label or vector, or with a null or non-finite component, are left out.
    Components beyond 4,194,304 after scaling count as that.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))
    whole = lambda x: F.floor(F.greatest(F.lit(-float(_LARGEST)), F.least(F.lit(float(_LARGEST)), x.cast("double") * scale))).cast("int")
    kept = rows.where(F.col(label).isNotNull() & F.col(vector).isNotNull() & F.forall(vector, finite))
    return kept.select(
        F.col(key).cast("long").alias("id"),
        F.col(label).cast("long").alias("label"),
        F.transform(vector, whole).alias("parts"),
        F.pmod(F.xxhash64(F.col(key).cast("long")), F.lit(1 << 40)).alias("lot"),
        F.coalesce(anchors, F.lit(False)).alias("anchor"),
    )


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """The vectors as rows of ``width`` numbers; shorter ones are filled up with zeros."""
    offsets = column.offsets.to_numpy()
    sizes = np.diff(offsets)
    values = column.values.to_numpy()[offsets[0] : offsets[-1]].astype(float)
    out = np.zeros((len(sizes), width))
    place = np.arange(len(values)) - np.repeat(offsets[:-1] - offsets[0], sizes)
    row = np.repeat(np.arange(len(sizes)), sizes)
    out[row[place < width], place[place < width]] = values[place < width]
    return out


def _rest(vectors: np.ndarray) -> np.ndarray:
    """The norm of each vector from each group of dimensions on, and 0 after the last."""
    groups = (vectors.reshape(len(vectors), -1, _GROUP) ** 2).sum(2)
    return np.sqrt(np.cumsum(np.pad(groups, ((0, 0), (0, 1)))[:, ::-1], 1)[:, ::-1])


@dataclass(frozen=True)
class _Windows:
    """Anchors, and the ``most`` highest scores from ``low`` to ``high`` that each asks for, one column for each window."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    low: np.ndarray
    high: np.ndarray
    same_label: bool
    most: int


def _first(group: np.ndarray, score: np.ndarray, key: np.ndarray, most: int) -> np.ndarray:
    """Places of each group's ``most`` highest scores; of equal ones the smallest keys."""
    order = np.lexsort((key, -score, group))
    group = group[order]
    nth = np.arange(len(group)) - np.searchsorted(group, group)
    return order[nth < most]


def _pairs(w: _Windows, vectors: np.ndarray, labels: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchors and rows whose score lies between the anchor's lowest ``low`` and highest ``high``."""
    low, high = w.low.min(1), w.high.max(1)
    own, other = _rest(w.vectors), _rest(vectors)
    groups = other.shape[1] - 1
    covered = max(0.0, low.min()) / 2 / max(1.0, own[:, 0].max())
    reach = (other[:, :-1] > covered).sum(1)  # how many lists a row stands in
    by_reach = np.argsort(-reach, kind="stable")
    vectors, labels, ids, other, reach = (x[by_reach] for x in (vectors, labels, ids, other, reach))

    score = np.zeros((len(w.ids), len(ids)))
    for g in range(groups):
        held, part = np.searchsorted(-reach, -g), slice(g * _GROUP, (g + 1) * _GROUP)
        score[:, :held] += w.vectors[:, part] @ vectors[:held, part].T
    slack = own[:, reach] * other[np.arange(len(ids)), reach] * (1 + 1e-9)
    open_ = (score + slack >= low[:, None]) & (score - slack <= high[:, None])
    open_ &= (w.labels[:, None] == labels) == w.same_label
    open_ &= w.ids[:, None] != ids
    anchor, row = np.nonzero(open_)
    score = score[anchor, row]
    for g in range(reach.min(initial=groups), groups):
        part, more = slice(g * _GROUP, (g + 1) * _GROUP), reach[row] <= g
        score[more] += np.einsum("ij,ij->i", w.vectors[anchor[more], part], vectors[row[more], part])
        slack = np.where(reach[row] <= g + 1, own[anchor, g + 1] * other[row, g + 1], np.inf) * (1 + 1e-9)
        near = (score + slack >= low[anchor]) & (score - slack <= high[anchor])
        anchor, row, score = anchor[near], row[near], score[near]
    return anchor, by_reach[row], score


def _search(index: DataFrame, windows: _Windows) -> DataFrame:
    """``(anchor_id, place, id, score)``: for each window the highest scores of each task's rows."""
    width = windows.vectors.shape[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, places = windows.low.shape
        low = windows.low.copy()
        best = [np.zeros(0, np.int64) for _ in range(3)]  # window, row, score
        for batch in slices(batches, lambda b: np.ones(b.num_rows), 4096):
            vectors = _matrix(batch.column("parts"), width)
            labels, ids = batch.column("label").to_numpy(), batch.column("id").to_numpy()
            for a in range(0, n, 256):
                part = slice(a, a + 256)
                own = replace(windows, ids=windows.ids[part], labels=windows.labels[part], vectors=windows.vectors[part], low=low[part], high=windows.high[part])
                anchor, row, score = _pairs(own, vectors, labels, ids)
                score, anchor = score.astype(np.int64), anchor + a
                for place in range(places):
                    inside = (score >= low[anchor, place]) & (score <= windows.high[anchor, place])
                    found = anchor[inside] * places + place, ids[row[inside]], score[inside]
                    keep = _first(found[0], found[2], found[1], windows.most)
                    best = [np.concatenate((b, f[keep])) for b, f in zip(best, found, strict=True)]
            keep = _first(best[0], best[2], best[1], windows.most)
            best = [b[keep] for b in best]
            full = np.bincount(best[0], minlength=n * places) >= windows.most
            last = np.flatnonzero(np.append(best[0][1:] != best[0][:-1], True)) if len(best[0]) else np.zeros(0, int)
            last = last[full[best[0][last]]]
            low.reshape(-1)[best[0][last]] = best[2][last]  # lower scores can no longer get in
        yield pa.RecordBatch.from_arrays(
            [pa.array(windows.ids[best[0] // places]), pa.array((best[0] % places).astype(np.int32)), pa.array(best[1]), pa.array(best[2])],
            ["anchor_id", "place", "id", "score"],
        )

    return index.select("id", "label", "parts").mapInArrow(run, "anchor_id long, place int, id long, score long")


def _ranked(found: DataFrame, most: int) -> DataFrame:
    """Each window's ``most`` highest scores with their ``rank`` from 1."""
    order = Window.partitionBy("anchor_id", "place").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def _fill(levels: list[DataFrame], windows: _Windows) -> DataFrame:
    """The rows that fill each window, from ``levels[0]``; each further level holds one of 64 rows of the one before."""
    floor, steps = windows.low, [windows.low]
    if len(levels) > 1:
        seen = _at_driver(_fill(levels[1:], windows), windows, "score", _NONE)
        steps = [np.maximum(floor, seen[:, :, 0]), np.maximum(floor, seen[:, :, -1]), floor]
    parts, high, missing = [], windows.high, np.full(floor.shape, windows.most)
    for low in steps:
        asked = (missing > 0) & (low <= high)
        rows = asked.any(1)
        if not rows.any():
            continue
        nothing = np.where(asked, low, 1 << 62), np.where(asked, high, _NONE)
        now = replace(
            windows, ids=windows.ids[rows], labels=windows.labels[rows], vectors=windows.vectors[rows], low=nothing[0][rows], high=nothing[1][rows]
        )
        parts.append(stored(_ranked(_search(levels[0], now), windows.most).drop("rank"), "nearest-rows"))
        missing = missing - (_at_driver(parts[-1], windows, "score", _NONE) > _NONE).sum(2)
        high = np.where(asked, low - 1, high)
    return _ranked(reduce(DataFrame.union, parts), windows.most) if parts else _ranked(_search(levels[0].limit(0), windows), windows.most)


def _at_driver(found: DataFrame, windows: _Windows, column: str, missing: int) -> np.ndarray:
    """A column of the rows that fill the windows, by anchor, window and rank; bounded by the block of anchors."""
    table = _ranked(found.drop("rank"), windows.most).select("anchor_id", "place", "rank", column).toArrow()
    out = np.full((*windows.low.shape, windows.most), missing)
    anchor = np.searchsorted(windows.ids, table.column("anchor_id").to_numpy())
    out[anchor, table.column("place").to_numpy(), table.column("rank").to_numpy() - 1] = table.column(column).to_numpy()
    return out


def hard_negatives(
    rows: DataFrame,
    anchors: Column,
    key: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    positives: int = 5,
    negatives: int = 5,
    window: tuple[int, int] = (80, 100),
    block: int = 16_384,
) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    ``anchors`` tells which rows are anchors. Scores are inner products of the scaled vectors (see
    ``scaled_vectors``). A positive's negatives have another label and a score within ``window``
    percent of the positive's, the highest first and of equal ones the smallest id. Anchors are
    searched in blocks of ``block``, which bounds what is sent to the tasks.

    An anchor is never its own partner. Of anchor rows with one id, the least takes part; other
    repeated rows all do, each as a row of its own. Vectors of unequal length are compared as if
    filled up with zeros. Without anchors, positives or rows inside a window there is no result row.
    Columns other than the three named are ignored.
    """
    index = stored(scaled_vectors(rows, anchors, key, vector, label), "scaled-vectors")
    levels, n = [index], index.count()
    while n > _SMALL:
        n //= _THIN
        levels.append(stored(levels[-1].where(F.col("lot") % _THIN ** len(levels) == 0), "thin-vectors"))
    own = index.where("anchor").groupBy("id").agg(F.min(F.struct("label", "parts")).alias("own")).select("id", "own.*")
    own = stored(own, "anchors")
    blocks = -(-own.count() // block)
    parts = [
        _mine(levels, own.where(F.pmod(F.hash("id"), F.lit(blocks)) == k).toArrow().sort_by("id"), positives, negatives, window)
        for k in range(blocks)
    ]
    empty = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    return reduce(DataFrame.union, parts) if parts else rows.sparkSession.createDataFrame([], empty)


def _mine(levels: list[DataFrame], anchors: pa.Table, positives: int, negatives: int, window: tuple[int, int]) -> DataFrame:
    """The hard negatives of one block of anchors."""
    parts = anchors.column("parts").combine_chunks()
    width = -(-max(1, *np.diff(parts.offsets.to_numpy())) // _GROUP) * _GROUP
    ids, labels = anchors.column("id").to_numpy(), anchors.column("label").to_numpy()
    any_score = np.full((len(ids), 1), 1 << 60)
    matches = _Windows(ids, labels, _matrix(parts, width), -any_score, any_score, True, positives)
    near = stored(_fill(levels, matches), "positives")
    score = _at_driver(near, matches, "score", _NONE)[:, 0]
    found = score > _NONE
    score = np.where(found, score, 0)
    low, high = -(-(window[0] * score) // 100), window[1] * score // 100
    below = replace(matches, low=np.where(found, low, 1), high=np.where(found, high, 0), same_label=False, most=negatives)
    near = near.select("anchor_id", (F.col("rank") - 1).alias("place"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    return _fill(levels, below).join(near, ["anchor_id", "place"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
