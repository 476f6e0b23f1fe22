"""SentencePiece encoding with sampled segmentations, and lossless decoding.

A text can be cut into the pieces of a vocabulary in many ways. Showing a model different cuts of the
same word makes it robust, so the encoder draws one cut for each place, in proportion to its
probability. It filters forward over the lattice of pieces, which gives the total weight of all ways
to reach each byte, and samples backward from the end. Random numbers come from the row's key and the
place in the text, so a rerun or another partitioning gives the same pieces.

Pieces never run over the start of a word, so the lattice of a text falls apart into one for each
word, and a word that was met before is not filtered again. Every byte also has a piece of its own;
whatever the text holds, its pieces join up to exactly that text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType
from sentencepiece import SentencePieceProcessor

from cryoledger.llm.tables import schema_with
from cryoledger.llm.text_arrays import RangeHashes, blocks, flat, lean, slices

_SPACE = "▁"
# Log-probability of spelling out a byte, far below that of any other piece.
_BYTE = -25.0


@dataclass(frozen=True)
class Pieces:
    """The bytes that each piece id stands for, and each piece's log-probability."""

    values: tuple[bytes, ...]
    weights: np.ndarray

    @cached_property
    def lookup(self) -> tuple[np.ndarray, np.ndarray, int, np.ndarray]:
        """Sorted hashes of all pieces that can be used, their ids, the greatest length in bytes, and a
        table that tells by the first bits of a hash that no piece starts with such bytes."""
        used = [i for i, v in enumerate(self.values) if v and np.isfinite(self.weights[i])]
        data = np.frombuffer(b"".join(self.values[i] for i in used), np.uint8)
        ends = np.cumsum([len(self.values[i]) for i in used])
        hashed, starts = RangeHashes(data), np.concatenate(([0], ends[:-1]))
        marks, longest = hashed(starts, ends), int((ends - starts).max())
        order = np.lexsort((-self.weights[used], marks))
        marks, ids = marks[order], np.array(used)[order]
        first = np.concatenate(([True], marks[1:] != marks[:-1]))  # the likelier of two equal pieces
        prefix = np.zeros(1 << 20, bool)
        for length in range(1, longest + 1):
            prefix[hashed(starts, np.minimum(starts + length, ends)).view(np.uint64) >> np.uint64(44)] = True
        return marks[first], ids[first], longest, prefix


def load_pieces(model_file: str, temperature: float = 1.0) -> Pieces:
    """The vocabulary of a SentencePiece model with byte pieces.

    The model ranks its pieces by frequency without giving probabilities, so these follow Zipf's law;
    a higher ``temperature`` makes rare cuts more frequent.
    """
    model = SentencePieceProcessor(model_file=model_file)
    values, weights, rank = [], [], 0
    for i in range(model.get_piece_size()):
        piece, value, weight = model.id_to_piece(i), b"", -np.inf
        if model.is_byte(i):
            value, weight = bytes([int(piece[3:5], 16)]), _BYTE
        elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
            value, rank = piece.replace(_SPACE, " ").encode(), rank + 1
            weight = -np.log(rank + 10) / temperature
            if b" " in value.lstrip(b" "):
                weight = -np.inf  # would run over the start of a word
        values.append(value)
        weights.append(weight)
    if len({v for v in values if len(v) == 1}) < 256:
        raise ValueError("the vocabulary has no piece for some bytes")
    return Pieces(tuple(values), np.array(weights))


def _lattice(hashed: RangeHashes, starts: np.ndarray, ends: np.ndarray, pieces: Pieces) -> tuple[np.ndarray, ...]:
    """Edges into each node of the words' lattices, with running probabilities for sampling.

    Word ``k`` has a node before each of its bytes and one at its end; its first is ``starts[k] + k``.
    Returns the first edge of each node, and for all edges the running probability, source and piece.
    """
    marks, ids, longest, prefix = pieces.lookup
    size = ends - starts
    word = np.repeat(np.arange(len(starts), dtype=np.int32), size)
    byte = np.arange(size.sum(), dtype=np.int32) + np.repeat((starts - np.cumsum(size) + size).astype(np.int32), size)
    left = np.repeat(ends.astype(np.int32), size) - byte
    own = np.arange(len(byte), dtype=np.int32)
    source, target, piece, rank = [], [], [], []
    for length in range(1, longest + 1):
        own = own[left[own] >= length]
        mark = hashed(byte[own], byte[own] + length)
        goes_on = prefix[mark.view(np.uint64) >> np.uint64(44)]
        own, mark = own[goes_on], mark[goes_on]
        at = np.minimum(np.searchsorted(marks, mark), len(marks) - 1)
        hit = marks[at] == mark
        found = own[hit]
        node = found + word[found]
        source.append(node)
        target.append(node + length)
        piece.append(ids[at[hit]])
        rank.append(np.full(len(node), length, np.int8))
    source, target, piece, rank = map(np.concatenate, (source, target, piece, rank))
    nodes = int(size.sum()) + len(starts)
    first_node = np.cumsum(size + 1) - size - 1
    place = np.arange(nodes) - np.repeat(first_node, size + 1)

    order = np.argsort((place[target] * nodes + target) * (longest + 1) + rank)  # by place, node, length
    source, target, piece = source[order], target[order], piece[order].astype(np.int32)
    del order, rank, word, byte, left, own
    weight, steps = pieces.weights[piece], np.searchsorted(place[target], np.arange(1, place.max(initial=0) + 2))
    total = np.zeros(nodes)
    running = np.zeros(len(source))
    first_edge, last_edge = np.zeros(nodes, np.int64), np.zeros(nodes, np.int64)
    for a, b in zip(steps[:-1], steps[1:], strict=True):
        head = np.flatnonzero(np.diff(target[a:b], prepend=-1))
        node, count = target[a:b][head], np.diff(head, append=b - a)
        value = total[source[a:b]] + weight[a:b]
        top = np.maximum.reduceat(value, head)
        share = np.exp(value - np.repeat(top, count))
        mass = np.add.reduceat(share, head)
        total[node] = top + np.log(mass)
        upto = np.cumsum(share / np.repeat(mass, count))
        running[a:b] = upto - np.repeat(np.concatenate(([0.0], upto[head[1:] - 1])), count)
        first_edge[node], last_edge[node] = a + head, a + head + count - 1
    return first_edge, last_edge, running, source, piece, first_node


class WordLattices:
    """Lattices of the words met so far, so that a word is filtered once for many texts.

    They are dropped when they reach ``most`` nodes, which bounds their memory.
    """

    def __init__(self, pieces: Pieces, most: int = 500_000) -> None:
        self._pieces, self._most = pieces, most
        self._clear()

    def _clear(self) -> None:
        self._marks, self._first = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.low, self.high, self.source, self.piece = (np.zeros(0, np.int32) for _ in range(4))
        self.running = np.zeros(0)

    def first_nodes(self, hashed: RangeHashes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The first node of each word's lattice; a word's last node follows by its length."""
        marks, example, word = np.unique(hashed(starts, ends), return_index=True, return_inverse=True)
        if len(self.low) > self._most:
            self._clear()
        new = example[~np.isin(marks, self._marks, assume_unique=True)]
        if len(new):
            low, high, running, source, piece, first = _lattice(hashed, starts[new], ends[new], self._pieces)
            nodes, edges = len(self.low), len(self.source)
            self.low = np.concatenate((self.low, (low + edges).astype(np.int32)))
            self.high = np.concatenate((self.high, (high + edges).astype(np.int32)))
            self.source = np.concatenate((self.source, (source + nodes).astype(np.int32)))
            self.piece = np.concatenate((self.piece, piece))
            self.running = np.concatenate((self.running, running))
            known = np.concatenate((self._marks, hashed(starts[new], ends[new])))
            order = np.argsort(known)
            self._marks, self._first = known[order], np.concatenate((self._first, first + nodes))[order]
        return self._first[np.searchsorted(self._marks, marks)][word]


def _uniform(seed: np.ndarray, step: int) -> np.ndarray:
    """A random number from 0 to 1 for each seed, by a counter-based generator."""
    x = seed + np.uint64(step * 0x9E3779B97F4A7C15 & (1 << 64) - 1)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return ((x ^ (x >> np.uint64(31))) >> np.uint64(11)).astype(float) / (1 << 53)


def sample_pieces(data: np.ndarray, bounds: np.ndarray, keys: np.ndarray, lattices: WordLattices) -> tuple[np.ndarray, np.ndarray]:
    """One sampled segmentation of each text: all piece ids in order, and their number by text."""
    space = data == 32
    first = np.zeros(len(data), bool)
    first[1:] = space[1:] & ~space[:-1]
    first[bounds[:-1][bounds[:-1] < bounds[1:]]] = True
    starts = np.flatnonzero(first)
    if not len(starts):
        return np.zeros(0, np.int32), np.zeros(len(keys), np.int64)
    ends = np.append(starts[1:], len(data))
    text = np.searchsorted(bounds, starts, "right") - 1
    home = lattices.first_nodes(RangeHashes(data), starts, ends)

    seed = keys[text].view(np.uint64) * np.uint64(0xD1342543DE82EF95) + (starts - bounds[text]).astype(np.uint64)
    node = home + (ends - starts)
    active, drawn = np.arange(len(starts)), []
    while active.size:
        low, high = lattices.low[node[active]], lattices.high[node[active]]
        wanted = _uniform(seed[active], len(drawn) + 1)
        while (open_ := low < high).any():
            middle = (low + high) // 2
            right = open_ & (lattices.running[middle] <= wanted)
            low, high = np.where(right, middle + 1, low), np.where(open_ & ~right, middle, high)
        drawn.append((active, lattices.piece[low]))
        node[active] = lattices.source[low]
        active = active[node[active] > home[active]]
    count = np.zeros(len(starts), np.int64)
    for own, _ in drawn:
        count[own] += 1
    after = np.cumsum(count)
    ids = np.zeros(after[-1], np.int32)
    for step, (own, found) in enumerate(drawn):
        ids[after[own] - 1 - step] = found
    return ids, np.bincount(text, weights=count, minlength=len(keys)).astype(np.int64)


def encode(docs: DataFrame, pieces: Pieces, key: str = "doc_id") -> DataFrame:
    """``docs`` with ``piece_ids``, a segmentation of ``text`` drawn by the row's integer ``key``.

    A null or empty text has no pieces. Rows with the same key and text get the same pieces.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattices = WordLattices(pieces)
        for batch in blocks(batches, "text", 1 << 20):
            data, bounds = flat(batch.column("text"))
            keys = batch.column(key).cast(pa.int64()).fill_null(-1).to_numpy()
            ids, count = sample_pieces(data, bounds, keys, lattices)
            offsets = pa.array(np.concatenate(([0], np.cumsum(count))).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.ListArray.from_arrays(offsets, pa.array(ids))], [*batch.schema.names, "piece_ids"]
            )

    docs = docs.drop("piece_ids")
    return docs.mapInArrow(lean(run), schema_with(docs, "piece_ids", ArrayType(IntegerType())))


def decode(encoded: DataFrame, pieces: Pieces, column: str = "decoded") -> DataFrame:
    """``encoded`` with the text that its ``piece_ids`` stand for; null ids give an empty text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = np.array(pieces.values, object)
        for batch in slices(batches, lambda b: np.diff(b.column("piece_ids").offsets.to_numpy()), 1 << 18):
            texts = [b"".join(values[i.values.to_numpy()]) if i.is_valid else b"" for i in batch.column("piece_ids")]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(texts, pa.binary()).cast(pa.string())], [*batch.schema.names, column]
            )

    encoded = encoded.drop(column)
    return encoded.mapInArrow(lean(run), schema_with(encoded, column, "string"))
