"""Ranked full-text search: the best documents for each query text, exactly, through ball trees.

A document is a sparse vector with one whole number for each of its terms, which grows with the term's
occurrences and shrinks with the length of the document; a query weighs its terms by their rarity.
The score is the inner product. ``term_counts`` writes the documents' vectors once, for any number of
searches.

A search splits the rows that a task has at hand into a tree of balls, each with the mean of its
documents and the distance of the farthest. Mean and distance bound the score of all documents in a
ball, so whole subtrees are passed over once enough better documents are known. Balls are opened in
the order of their bounds, which are rounded up. Single documents are scored in whole numbers.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructType

from cryoledger.llm.benchmark_overlap import SEPARATORS
from cryoledger.llm.tables import stored
from cryoledger.llm.text_arrays import blocks, flat, hashes, lower_ascii, slices, words


def _lists(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(counts))).astype(np.int32)), pa.array(values))


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, ``sizes`` of them, one after the other."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def term_counts(texts: DataFrame, key: str) -> DataFrame:
    """``(key, n_terms, terms, counts)``: the distinct terms of each text, as 64-bit hashes, and how often they occur."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text", 1 << 20):
            data, bounds = flat(batch.column("text"))
            data = lower_ascii(data)
            starts, ends, text = words(data, bounds, SEPARATORS)
            term = hashes(data, starts, ends)
            order = np.lexsort((term, text))
            term, text = term[order], text[order]
            new = np.ones(len(term), bool)
            new[1:] = (term[1:] != term[:-1]) | (text[1:] != text[:-1])
            at = np.flatnonzero(new)
            distinct = np.bincount(text[at], minlength=batch.num_rows)
            counts = np.diff(np.append(at, len(term))).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(key), pa.array(np.bincount(text, minlength=batch.num_rows)), _lists(term[at], distinct), _lists(counts, distinct)],
                [key, "n_terms", "terms", "counts"],
            )

    schema = StructType([texts.schema[key]]).add("n_terms", "long").add("terms", ArrayType(LongType())).add("counts", ArrayType(IntegerType()))
    return texts.select(key, "text").mapInArrow(run, schema)


class BallTree:
    """Documents as rows of a sparse matrix, halved again and again into balls of similar ones.

    ``sizes`` says how many of the entries ``terms`` and ``values`` belong to each document, one at
    least. Distances are taken with each term weighed by the root of its ``weights``, as in the bound
    of a score, so common terms hardly count.
    """

    def __init__(self, sizes: np.ndarray, terms: np.ndarray, values: np.ndarray, weights: np.ndarray, leaf: int = 32) -> None:
        root = np.sqrt(weights)
        starts, scaled = np.cumsum(sizes) - sizes, values * root[terms]
        norms = np.add.reduceat(scaled**2, starts)
        order = np.arange(len(sizes))
        self.first, self.last, self.child, self.radius = [0], [len(sizes)], [], []
        means = []
        node = 0
        while node < len(self.first):
            own = slice(self.first[node], self.last[node])
            docs = order[own]
            entry, count = _ranges(starts[docs], sizes[docs]), sizes[docs]
            edge = np.cumsum(count) - count
            mean = np.bincount(terms[entry], scaled[entry], len(weights)) / len(docs)
            along = np.add.reduceat(scaled[entry] * mean[terms[entry]], edge)
            apart = norms[docs] - 2 * along + mean @ mean
            # The differences of large squares above may be off by a little; the radius must not be too small.
            self.radius.append(math.sqrt(max(0.0, apart.max())) + 1e-7 * math.sqrt(norms[docs].max()))
            held = np.flatnonzero(mean)
            means.append((held, np.full(len(held), node), mean[held]))
            self.child.append(0)
            if len(docs) > leaf:
                far = docs[np.argmax(apart)]
                pole = np.zeros(len(weights))
                mine = slice(starts[far], starts[far] + sizes[far])
                pole[terms[mine]] = scaled[mine]
                side = np.add.reduceat(scaled[entry] * pole[terms[entry]], edge) - along
                order[own] = docs[np.argsort(side, kind="stable")]
                middle = (self.first[node] + self.last[node]) // 2
                self.child[node] = len(self.first)
                self.first += [self.first[node], middle]
                self.last += [middle, self.last[node]]
            node += 1
        term, self.node, self.mean = map(np.concatenate, zip(*means, strict=True))
        by_term = np.argsort(term, kind="stable")
        self.node, self.mean = self.node[by_term], self.mean[by_term]
        self.lists = np.searchsorted(term[by_term], np.arange(len(weights) + 1))
        self.radius, self.order, self.root = np.array(self.radius), order, root
        entry = _ranges(starts[order], sizes[order])
        self.terms, self.values = terms[entry], values[entry]
        self.edge = np.concatenate(([0], np.cumsum(sizes[order])))

    def bounds(self, terms: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """No document of a ball scores higher than this for the query."""
        query, sizes = counts * self.root[terms], self.lists[terms + 1] - self.lists[terms]
        entry = _ranges(self.lists[terms], sizes)
        middle = np.bincount(self.node[entry], self.mean[entry] * np.repeat(query, sizes), len(self.radius))
        return (middle + math.sqrt(query @ query) * self.radius) * (1 + 1e-9) + 1

    def search(self, terms: np.ndarray, counts: np.ndarray, weights: np.ndarray, ids: np.ndarray, best: tuple[np.ndarray, np.ndarray], floor: int, most: int) -> tuple[np.ndarray, np.ndarray]:
        """Scores and ids of the ``most`` best documents, those in ``best`` included.

        ``weights`` holds the query's weight of each term. Scores below ``floor`` are of no use.
        """
        bound = self.bounds(terms, counts)
        scores, found = best
        open_ = [(-bound[0], 0)]
        while open_:
            above, node = heapq.heappop(open_)
            if -above < (max(floor, scores[-1]) if len(scores) == most else floor):
                break
            if child := self.child[node]:
                for k in (child, child + 1):
                    heapq.heappush(open_, (-bound[k], k))
                continue
            first, last = self.first[node], self.last[node]
            own = slice(self.edge[first], self.edge[last])
            score = np.add.reduceat(weights[self.terms[own]] * self.values[own], self.edge[first:last] - self.edge[first])
            good = score >= floor
            scores, found = np.concatenate((scores, score[good])), np.concatenate((found, ids[self.order[first:last][good]]))
            keep = np.lexsort((found, -scores))[:most]
            scores, found = scores[keep], found[keep]
        return scores, found


def _search(index: DataFrame, queries: pa.Table, n_docs: int, n_terms: int, floors: np.ndarray, weights: np.ndarray, vocabulary: np.ndarray, most: int) -> DataFrame:
    """``(query, doc_id, score)``: the best documents of each task for each query."""
    number = np.searchsorted(vocabulary, queries.column("terms").combine_chunks().flatten().to_numpy())
    counts = queries.column("counts").combine_chunks().flatten().to_numpy().astype(np.int64)
    cuts = np.cumsum([len(t) for t in queries.column("terms")])[:-1]
    asked = list(zip(np.split(number, cuts), np.split(counts, cuts), strict=True))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(asked)
        for batch in slices(batches, lambda b: np.diff(b.column("terms").offsets.to_numpy()) + 100, 1 << 20):
            length = batch.column("n_terms").to_numpy()
            terms, times = (batch.column(c).flatten().to_numpy() for c in ("terms", "counts"))
            doc = np.repeat(np.arange(batch.num_rows), np.diff(batch.column("terms").offsets.to_numpy()))
            at = np.minimum(np.searchsorted(vocabulary, terms), len(vocabulary) - 1)
            known = vocabulary[at] == terms
            doc, at, times = doc[known], at[known], times[known].astype(np.int64)
            if not len(doc):
                continue
            slowness = 75 + 25 * length * n_docs // n_terms
            values = 1_000_000_000 * times // (1000 * times + 12 * slowness[doc])
            docs, sizes = np.unique(doc, return_counts=True)
            ids = batch.column("doc_id").to_numpy()[docs]
            tree, weight = BallTree(sizes, at, values, weights), np.zeros(len(vocabulary), np.int64)
            for k, (own, count) in enumerate(asked):
                weight[own] = weights[own] * count
                best[k] = tree.search(own, count, weight, ids, best[k], floors[k], most)
                weight[own] = 0
        query = np.repeat(np.arange(len(asked)), [len(b[0]) for b in best])
        score, doc_id = (np.concatenate([b[k] for b in best]) for k in (0, 1))
        yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(doc_id), pa.array(score)], ["query", "doc_id", "score"])

    return index.mapInArrow(run, "query long, doc_id long, score long")


def _holders(index: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    """How many documents hold each term of the vocabulary."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = np.zeros(len(vocabulary), np.int64)
        for batch in batches:
            terms = batch.column("terms").flatten().to_numpy()
            at = np.minimum(np.searchsorted(vocabulary, terms), len(vocabulary) - 1)
            n += np.bincount(at[vocabulary[at] == terms], minlength=len(n))
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(n)), pa.array(n[n > 0])], ["term", "n"])

    counted = index.select("terms").mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    held = np.zeros(len(vocabulary), np.int64)
    held[counted.column("term").to_numpy()] = counted.column("n").to_numpy()
    return held


def _ranked(found: DataFrame, most: int) -> DataFrame:
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def _best(index: DataFrame, queries: pa.Table, n_docs: int, n_terms: int, most: int, thin: int) -> DataFrame:
    """The ranked documents of one block of queries, with the query's id."""
    vocabulary = np.unique(queries.column("terms").combine_chunks().flatten().to_numpy())
    held = _holders(index, vocabulary)
    weights = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * held + 1))).astype(np.int64)
    floors = np.ones(queries.num_rows, np.int64)
    if n_docs > thin * most:
        # The last place among a few of the documents is a score that the last place among all can't be below.
        few = _search(index.where(F.pmod(F.xxhash64("doc_id"), F.lit(thin)) == 0), queries, n_docs, n_terms, floors, weights, vocabulary, most)
        last = _ranked(few, most).where(F.col("rank") == most).select("query", "score").toArrow()
        floors[last.column("query").to_numpy()] = last.column("score").to_numpy()
    found = _ranked(_search(index, queries, n_docs, n_terms, floors, weights, vocabulary, most), most)
    names = index.sparkSession.createDataFrame(pa.table({"query": np.arange(queries.num_rows), "item_id": queries.column("item_id")}))
    return found.join(names, "query").select("item_id", "rank", "doc_id", "score")


def rank_documents(docs: DataFrame, items: DataFrame, most: int = 20, block: int = 2048, thin: int = 64) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the ``most`` best documents for each text of ``items``.

    Terms are runs of digits, letters and characters beyond ASCII, with A-Z in lower case. Only scores
    above 0 count; of equal ones the smaller ``doc_id`` comes first. ``block`` bounds the items that are
    searched, and sent to the tasks, at once. ``thin`` sets the share of documents that gives a first
    idea of the scores; results don't depend on it.

    Null and empty texts have no terms: such items get no rows and such documents are never found.
    Repeated rows are searched and found one by one. Documents without an id are left out.
    """
    index = stored(term_counts(docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long").alias("doc_id"), "text"), "doc_id"), "term-counts")
    queries = stored(term_counts(items, "item_id").where("n_terms > 0").withColumn("row", F.monotonically_increasing_id()), "query-terms")
    size = index.where("n_terms > 0").agg(F.count("*").alias("docs"), F.sum("n_terms").alias("terms")).first()
    n = -(-queries.count() // block) if size.docs else 0
    parts = [_best(index, queries.where(F.pmod(F.hash("row"), F.lit(n)) == k).toArrow(), size.docs, size.terms, most, thin) for k in range(n)]
    schema = StructType([items.schema["item_id"]]).add("rank", IntegerType()).add("doc_id", LongType()).add("score", LongType())
    return reduce(DataFrame.union, parts) if parts else items.sparkSession.createDataFrame([], schema)
