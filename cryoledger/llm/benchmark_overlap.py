"""Finds test-set passages in training documents through a distributed positional inverted index.

``build_index`` stores, for every document, its terms with their positions. Each row is the index of
one document, so the index grows with the corpus, is spread over all tasks and serves any number of
test sets. A test item is cut into windows of consecutive words. For each window the search takes
the positions of its rarest term, shifts them to where the window would begin, and intersects them
with the shifted positions of the next rarest terms, until only places with all terms are left.

Large test sets are searched in blocks, so that what is sent to the tasks stays bounded.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cryoledger.llm.tables import stored
from cryoledger.llm.text_arrays import blocks, flat, hashes, lean, lower_ascii, slices, words

# Words are runs of digits, letters and all characters beyond ASCII.
SEPARATORS = np.ones(256, bool)
SEPARATORS[[*range(48, 58), *range(97, 123), *range(128, 256)]] = False


def _terms(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The terms of all texts of a batch, and the text that each stands in."""
    data, bounds = flat(batch.column("text"))
    data = lower_ascii(data)
    starts, ends, text = words(data, bounds, SEPARATORS)
    return hashes(data, starts, ends), text


def _lists(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(counts))).astype(np.int32)), pa.array(values))


def build_index(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_words, terms, counts, positions)`` for every row of ``docs``.

    ``terms`` are the document's distinct terms as 64-bit hashes; ``counts`` says how many of the
    ``positions`` belong to each. A null text has no words.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text", 1 << 20):
            term, text = _terms(batch)
            n = batch.num_rows
            sizes = np.bincount(text, minlength=n)
            position = np.arange(len(term)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            order = np.lexsort((position, term, text))
            term, text, position = term[order], text[order], position[order]
            new = np.ones(len(term), bool)
            new[1:] = (term[1:] != term[:-1]) | (text[1:] != text[:-1])
            at = np.flatnonzero(new)
            distinct = np.bincount(text[at], minlength=n)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(sizes),
                    _lists(term[at], distinct),
                    _lists(np.diff(np.append(at, len(term))).astype(np.int32), distinct),
                    _lists(position.astype(np.int32), sizes),
                ],
                ["doc_id", "n_words", "terms", "counts", "positions"],
            )

    schema = "doc_id long, n_words long, terms array<long>, counts array<int>, positions array<int>"
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(lean(run), schema)


def item_windows(items: DataFrame, window: int) -> DataFrame:
    """``(item_id, terms)`` for each window of ``window`` words; a shorter item is one window."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text", 1 << 20):
            term, text = _terms(batch)
            sizes = np.bincount(text, minlength=batch.num_rows)
            first = np.cumsum(sizes) - sizes
            found = [
                (i, term[a : min(a + window, first[i] + sizes[i])])
                for i in np.flatnonzero(sizes)
                for a in range(first[i], first[i] + max(1, sizes[i] - window + 1))
            ]
            ids = batch.column("item_id").take(pa.array([i for i, _ in found], pa.int64()))
            yield pa.RecordBatch.from_arrays([ids, pa.array([t for _, t in found], pa.list_(pa.int64()))], ["item_id", "terms"])

    items = items.select(F.col("item_id").cast("string").alias("item_id"), "text")
    return items.mapInArrow(lean(run), "item_id string, terms array<long>")


def _postings(batch: pa.RecordBatch, vocabulary: np.ndarray, gap: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted ``term number * total + place`` of the vocabulary's terms, and each text's first place.

    Places count the words of all texts of the batch, with a gap after each text.
    """
    sizes = batch.column("n_words").to_numpy()
    first = np.concatenate(([0], np.cumsum(sizes + gap)))
    terms, counts, positions = (batch.column(c).flatten().to_numpy() for c in ("terms", "counts", "positions"))
    number = np.minimum(np.searchsorted(vocabulary, terms), len(vocabulary) - 1)
    number = np.repeat(np.where(vocabulary[number] == terms, number, -1), counts)
    place = np.repeat(first[:-1], sizes) + positions
    known = number >= 0
    return np.sort(number[known] * first[-1] + place[known]), first, sizes


def _places(postings: np.ndarray, total: int, windows: np.ndarray, order: np.ndarray, slop: int) -> tuple[np.ndarray, np.ndarray]:
    """Windows and the places where they begin, with each term at most ``slop`` words off its place.

    ``windows`` holds term numbers, -1 where a window is shorter; ``order`` its columns from the
    rarest term to the commonest.
    """
    rows = np.arange(len(windows))
    rarest = windows[rows, order[:, 0]].astype(np.int64)
    low, high = np.searchsorted(postings, rarest * total), np.searchsorted(postings, (rarest + 1) * total)
    window = np.repeat(rows, high - low)
    nth = np.arange(len(window)) - np.repeat(np.cumsum(high - low) - (high - low), high - low)
    begin = postings[low[window] + nth] - rarest[window] * total - order[window, 0]
    for k in range(1, windows.shape[1]):
        column = order[window, k]
        term = windows[window, column].astype(np.int64)
        wanted = term * total + begin + column
        found = np.minimum(np.searchsorted(postings, wanted - slop), max(0, len(postings) - 1))
        near = (term < 0) | (np.abs(postings[found] - wanted) <= slop) if len(postings) else term < 0
        window, begin = window[near], begin[near]
    return window, begin


def _exact(postings: np.ndarray, total: int, terms: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """Which of the windows beginning at ``begin`` have every one of their ``terms`` in its very place."""
    same = np.ones(len(begin), bool)
    for k in range(terms.shape[1]):
        wanted = terms[:, k].astype(np.int64) * total + begin + k
        found = np.minimum(np.searchsorted(postings, wanted), max(0, len(postings) - 1))
        same &= (terms[:, k] < 0) | (postings[found] == wanted if len(postings) else False)
    return same


def _search(index: DataFrame, tests: pa.Table, window: int, slop: int) -> DataFrame:
    """Hits of one block of test windows in every document."""
    sizes = np.array([len(t) for t in tests.column("terms")], np.int64)
    vocabulary, numbers = np.unique(tests.column("terms").combine_chunks().flatten().to_numpy(), return_inverse=True)
    vocabulary = vocabulary if len(vocabulary) else np.zeros(1, np.int64)
    windows = np.full((len(sizes), window), -1, np.int32)
    windows[np.arange(window) < sizes[:, None]] = numbers
    names, item = np.unique(np.array(tests.column("item_id").to_pylist(), object).astype(str), return_inverse=True)
    nameless = tests.column("item_id").is_null().to_numpy()

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = np.zeros(len(vocabulary), np.int64)
        for batch in batches:
            terms = batch.column("terms").flatten().to_numpy()
            number = np.minimum(np.searchsorted(vocabulary, terms), len(vocabulary) - 1)
            n += np.bincount(number[vocabulary[number] == terms], minlength=len(n))
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(n)), pa.array(n[n > 0])], ["term", "n"])

    counted = index.select("terms").mapInArrow(lean(frequencies), "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    held = np.zeros(len(vocabulary) + 1, np.int64)
    held[counted.column("term").to_numpy()] = counted.column("n").to_numpy()
    held[-1] = np.iinfo(np.int64).max  # absent words of short windows come last
    order = np.argsort(held[windows], axis=1, kind="stable").astype(np.int32)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, lambda b: b.column("n_words").to_numpy(), 1 << 18):
            postings, first, words_in = _postings(batch, vocabulary, window + 2 * slop)
            which, begin = _places(postings, first[-1], windows, order, slop)
            anchor = begin + order[which, 0]  # with words off their places, a match may seem to begin before its text
            near = np.unique(np.stack((np.searchsorted(first, anchor, "right") - 1, item[which]))[:, ~nameless[which]], axis=1)
            same = _exact(postings, first[-1], windows[which], begin)
            which, begin = which[same], begin[same]
            text = np.searchsorted(first, begin, "right") - 1
            edge = np.zeros(first[-1] + 1, np.int64)
            np.add.at(edge, begin, 1)
            np.add.at(edge, begin + sizes[which], -1)
            change = np.diff((np.cumsum(edge) > 0).astype(np.int8), prepend=0)
            start, end = np.flatnonzero(change > 0), np.flatnonzero(change < 0)
            of = np.searchsorted(first, start, "right") - 1
            exact = np.unique(np.stack((text, item[which]))[:, ~nameless[which]], axis=1)
            count = lambda texts: np.bincount(texts.astype(np.int64), minlength=batch.num_rows)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("row_id"),
                    batch.column("doc_id"),
                    pa.array(words_in),
                    _lists(start - first[of], count(of)),
                    _lists(end - first[of], count(of)),
                    _lists(names[exact[1]], count(exact[0])),
                    _lists(names[near[1]], count(near[0])),
                ],
                ["row_id", "doc_id", "n_words", "starts", "ends", "items", "near_items"],
            )

    schema = "row_id long, doc_id long, n_words long, starts array<long>, ends array<long>, items array<string>, near_items array<string>"
    return index.mapInArrow(lean(run), schema)


def find_overlap(docs: DataFrame, items: DataFrame, window: int = 10, slop: int = 2, block: int = 500_000) -> DataFrame:
    """Which words of each document stand in a passage of ``window`` words of a test item.

    Returns ``(doc_id, n_words, spans, items, near_items)`` for every row of ``docs``. ``spans`` are
    the hit word ranges ``(start, end)``, end exclusive; ``items`` the ids, as text, of items with an
    exact match, ``near_items`` of those whose words all stand within ``slop`` words of their place.
    An item without an id marks words but is not listed. ``block`` bounds the windows sent at once.
    """
    tests = stored(item_windows(items, window), "test-windows")
    index = stored(build_index(docs).withColumn("row_id", F.monotonically_increasing_id()), "positional-index")
    n = max(1, -(-tests.count() // block))
    parts = [_search(index, tests.where(F.pmod(F.xxhash64("item_id"), F.lit(n)) == k).toArrow(), window, slop) for k in range(n)]
    spans = F.zip_with("starts", "ends", lambda s, e: F.struct(s.alias("start"), e.alias("end")))
    found = reduce(DataFrame.union, parts).select("row_id", "doc_id", "n_words", spans.alias("spans"), "items", "near_items")
    if n == 1:
        return found.drop("row_id")
    join = lambda c: F.array_distinct(F.flatten(F.collect_list(c))).alias(c)
    return (
        found.groupBy("row_id")
        .agg(F.first("doc_id").alias("doc_id"), F.first("n_words").alias("n_words"), join("spans"), join("items"), join("near_items"))
        .drop("row_id")
    )


def words_hit(spans: Column) -> Column:
    """How many words the spans cover together; spans may overlap."""
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end"))
    step = lambda a, s: F.struct(
        (a["n"] + F.greatest(F.lit(0).cast("long"), s["end"] - F.greatest(s["start"], a["end"]))).alias("n"),
        F.greatest(s["end"], a["end"]).alias("end"),
    )
    return F.aggregate(F.array_sort(spans), start, step, lambda a: a["n"])
