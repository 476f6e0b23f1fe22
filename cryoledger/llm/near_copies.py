"""Near-duplicate documents by SimHash fingerprints, linked through Golay-code keys.

A document's 64-bit fingerprint holds, bit by bit, the majority of the hashes of its word
shingles. Two documents are linked when their fingerprints differ in at most ``max_bits`` bits, and
linked documents form groups.

Candidates come from the binary Golay code, which gives each 23-bit word a codeword at most three
bits away. Any two words that differ in two bits or fewer have a codeword in common among those at
most four bits from each of them: one or six codewords for every word. A fingerprint is cut into
three segments. Of four differing bits, some two segments hold two or fewer together, so linked
fingerprints share a key made from the codewords of those two segments. Each candidate pair is then
verified by counting its differing bits.

Copies cost little: only distinct fingerprints get keys. Within a key, fingerprints are compared in
blocks, and a block reports only as many links as are needed to connect what belongs together.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from cryoledger.llm.tables import stored
from cryoledger.llm.text_arrays import blocks, lean
from cryoledger.operators.components import connected_components

# Generator polynomial of the binary Golay code of length 23: x^11+x^9+x^7+x^6+x^5+x+1.
_GENERATOR = 0b101011100011
# Lowest bit and width of each fingerprint segment.
_SEGMENTS = ((0, 22), (22, 21), (43, 21))
MOST_BITS = 4


def fingerprint(text: bytes, words_in_shingle: int) -> int:
    """The SimHash of a text: a bit is set if it is set in over half of the shingles' hashes."""
    tokens = text.lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = np.cumsum(np.fromiter(map(len, tokens), np.int64, len(tokens)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(tokens) - words_in_shingle + 1)
    stops = ends[words_in_shingle - 1 :] if len(tokens) >= words_in_shingle else ends[-1:]
    votes = np.zeros(64, np.int64)
    for a in range(0, n, 65_536):
        part = zip(starts[a : min(n, a + 65_536)].tolist(), stops[a : a + 65_536].tolist(), strict=True)
        found = np.array([xxh64_intdigest(joined[s:e], 42) for s, e in part], np.uint64)
        votes += np.unpackbits(found.view(np.uint8), bitorder="little").reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(votes * 2 > n, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, words_in_shingle: int) -> DataFrame:
    """``(doc_id, fp)`` of each row, ``fp`` as a signed long; a null text counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text", 1 << 20):
            texts = batch.column("text").cast(pa.large_binary())
            found = np.array([fingerprint(t.as_py() or b"", words_in_shingle) for t in texts], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found.view(np.int64))], ["doc_id", "fp"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(lean(run), "doc_id long, fp long")


@cache
def _codewords() -> tuple[np.ndarray, np.ndarray]:
    """For each syndrome, the differences to the codewords at most four bits away, and their number."""
    syndrome_of = [1]
    for _ in range(22):
        x = syndrome_of[-1] << 1
        syndrome_of.append(x ^ _GENERATOR if x >> 11 else x)
    found: list[list[int]] = [[] for _ in range(2048)]
    for weight in range(5):
        for bits in combinations(range(23), weight):
            syndrome = 0
            for b in bits:
                syndrome ^= syndrome_of[b]
            found[syndrome].append(sum(1 << b for b in bits))
    table = np.zeros((2048, 6), np.uint32)
    for i, row in enumerate(found):
        table[i, : len(row)] = row
    return table, np.array([len(row) for row in found])


def _syndrome(words: np.ndarray) -> np.ndarray:
    rest = words.copy()
    for b in range(22, 10, -1):
        rest ^= np.where(rest >> np.uint32(b) & np.uint32(1), np.uint32(_GENERATOR << (b - 11)), np.uint32(0))
    return rest


def golay_keys(found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The keys of the fingerprints, with the number of the fingerprint that each belongs to."""
    table, count = _codewords()
    near, size = [], []
    for low, width in _SEGMENTS:
        word = (found >> np.uint64(low) & np.uint64((1 << width) - 1)).astype(np.uint32)
        syndrome = _syndrome(word)
        near.append((word[:, None] ^ table[syndrome]) >> np.uint32(11))  # a codeword's index: its 12 free bits
        size.append(count[syndrome])
    keys, owners = [], []
    for n, (a, b) in enumerate(combinations(range(3), 2)):
        for i in range(6):
            for j in range(6):
                own = np.flatnonzero((size[a] > i) & (size[b] > j))
                keys.append((np.int64(n) << 24) | (near[a][own, i].astype(np.int64) << 12) | near[b][own, j])
                owners.append(own)
    return np.concatenate(keys), np.concatenate(owners)


def _connect(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """As few links as connect what the links from ``a`` to ``b`` connect."""
    nodes, ends = np.unique(np.concatenate((a, b)), return_inverse=True)
    a, b = ends[: len(a)], ends[len(a) :]
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        new = new[new]
        if (new == root).all():
            own = np.flatnonzero(root != np.arange(len(nodes)))
            return nodes[own], nodes[root[own]]
        root = new


def _pairs(keys: np.ndarray, found: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Connecting links among the fingerprints that share a key; equal keys stand together."""
    a, b, row, step = [], [], np.arange(len(keys)), 0
    while row.size:
        step += 1
        row = row[row + step < len(keys)]
        row = row[keys[row] == keys[row + step]]
        near = row[np.bitwise_count((found[row] ^ found[row + step]).view(np.uint64)) <= max_bits]
        a.append(found[near])
        b.append(found[near + step])
        if sum(map(len, a)) > 1_000_000:
            a, b = ([x] for x in _connect(np.concatenate(a), np.concatenate(b)))
    return _connect(np.concatenate(a), np.concatenate(b)) if a else (found[:0], found[:0])


def _links(keyed: DataFrame, max_bits: int, block: int | None) -> DataFrame:
    """``(a, b, key)`` from rows ``(key, fp)``: links between fingerprints, where ``key`` is null.

    Keys that hold over ``block`` fingerprints are not searched; their rows come back as ``a`` and
    ``key``, with ``b`` null, so that no task has to hold or compare them all.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, found, large = np.zeros(0, np.int64), np.zeros(0, np.int64), None

        def settle(own: np.ndarray, later: np.ndarray) -> pa.RecordBatch:
            a, b = _pairs(keys[own & ~later], found[own & ~later], max_bits)
            n, m = len(a), int((own & later).sum())
            is_link = np.arange(n + m) < n
            columns = (a, found[own & later]), (b, np.zeros(m, np.int64)), (a, keys[own & later])
            masks = None, ~is_link, is_link
            return pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(c), mask=m) for c, m in zip(columns, masks, strict=True)], ["a", "b", "key"]
            )

        for batch in batches:
            if not batch.num_rows:
                continue
            keys = np.concatenate((keys, batch.column("key").to_numpy()))
            found = np.concatenate((found, batch.column("fp").to_numpy()))
            _, place, size = np.unique(keys, return_inverse=True, return_counts=True)
            later = (size[place] > (block or np.inf)) | (keys == large if large is not None else False)
            large = keys[-1] if later[-1] else None
            goes_on = (keys == keys[-1]) & ~later  # the next batch may hold more of this key
            yield settle(~goes_on, later)
            keys, found = keys[goes_on], found[goes_on]
        yield settle(np.ones(len(keys), bool), np.zeros(len(keys), bool))

    return keyed.repartition("key").sortWithinPartitions("key").mapInArrow(lean(run), "a long, b long, key long")


def links(distinct: DataFrame, max_bits: int = MOST_BITS, block: int = 20_000) -> DataFrame:
    """``(a, b)`` pairs that connect all fingerprints in ``distinct`` (column ``fp``) that belong together."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = batch.column("fp").to_numpy()
            keys, owners = golay_keys(found.view(np.uint64))
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(found[owners])], ["key", "fp"])

    keyed = distinct.select("fp").mapInArrow(lean(run), "key long, fp long")
    first = stored(_links(keyed, max_bits, block), "near-copy-links")
    crowded = first.where("key is not null").select("key", F.col("a").alias("fp"))
    parts = crowded.groupBy("key").agg(F.ceil(F.count("*") / block).alias("parts"))
    own = F.pmod(F.xxhash64("fp"), F.col("parts"))
    cells = (
        crowded.join(parts, "key")
        .select("key", "fp", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
        .select(F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")).alias("key"), "fp")
    )
    return first.where("key is null").select("a", "b").union(_links(cells, max_bits, None).select("a", "b")).distinct()


def near_copy_groups(docs: DataFrame, words_in_shingle: int, max_bits: int = MOST_BITS) -> DataFrame:
    """``(doc_id, fp, component_id)`` for every row of ``docs`` (columns ``doc_id``, ``text``).

    ``component_id`` is the smallest ``doc_id`` that can be reached over links of at most
    ``max_bits`` (up to 4) differing bits. A null text counts as empty, and texts without words
    have fingerprint zero, which is linked like any other. Repeated rows stay as they are.
    """
    if not 0 <= max_bits <= MOST_BITS:
        raise ValueError(f"max_bits must be from 0 to {MOST_BITS}")
    marked = stored(fingerprints(docs, words_in_shingle), "fingerprints")
    first = stored(marked.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    near = links(first, max_bits)
    edges = (
        near.join(first.select(F.col("fp").alias("a"), F.col("first_id").alias("doc")), "a")
        .join(first.select(F.col("fp").alias("b"), F.col("first_id").alias("via")), "b")
        .select("doc", "via")
    )
    edges = stored(edges.union(edges.select(F.col("via").alias("doc"), "via")), "near-copy-edges")
    found = connected_components(edges.select("doc"), edges, "doc", "via")
    groups = first.join(found, first["first_id"] == found["doc"], "left").select(
        "fp", F.coalesce("component", "first_id").alias("component_id")
    )
    return marked.join(stored(groups, "near-copy-groups"), "fp").select("doc_id", "fp", "component_id")
