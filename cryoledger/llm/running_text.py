"""What each word of a running text costs, given the words before it, by logistic context mixing.

Every word that occurs twice or more in training has a binary code, short for frequent words; all others share
one code. A word is foreseen bit by bit along its code. Three predictors guess each bit from counts over all
training text: by the code so far alone, after the word before, and after the two words before. How often
these contexts were seen selects the weights that mix the guesses, and a table refines the result. Guesses are
rounded, so few combinations of them occur: how often a one followed each, over all training text, tells weights
and table, and what a bit costs is worked out once for each combination.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cryoledger.llm.mixing import LEVELS, bit_chances, fit_weights, guesses, refining_level
from cryoledger.llm.slot_counts import PACKED, add_up, packed
from cryoledger.llm.text_arrays import SPACES, blocks, flat, hashes, lean, lower_ascii, words

_DEPTH = 24  # bits of the longest code
_PREDICTORS = 3
_SLOTS = 1 << 20  # for each predictor
_LEVELS = 8  # of how often a context was seen, by powers of two
_KINDS = _LEVELS * LEVELS  # of contexts, by how often they were seen and by their rounded guess
_CELLS = LEVELS * _KINDS * _KINDS  # combinations of what the predictors say
_AT_ONCE = 1 << 14  # words coded together, so that long texts need little more memory


def places_in(marks: np.ndarray, mark: np.ndarray) -> np.ndarray:
    """Where each ``mark`` stands in the ordered ``marks``, or their number if it doesn't; repeated ones are looked up once."""
    if not len(marks):
        return np.zeros(len(mark), np.int64)
    distinct, back = np.unique(mark, return_inverse=True)
    place = np.minimum(np.searchsorted(marks, distinct), len(marks) - 1)
    return np.where(marks[place] == distinct, place, len(marks))[back]


@dataclass(frozen=True)
class WordCodes:
    """Codes by the words' hashes, in order; the last code stands for all words without their own."""

    marks: np.ndarray
    codes: np.ndarray
    sizes: np.ndarray

    def places(self, mark: np.ndarray) -> np.ndarray:
        """The place of each word's code."""
        return places_in(self.marks, mark)


def word_codes(marks: np.ndarray, counts: np.ndarray, n_words: int) -> WordCodes:
    """Shannon's code for the words with these counts among ``n_words``, without those too rare for a code."""
    coded = (counts > 1) & (counts > n_words / (1 << (_DEPTH - 2)))
    marks, counts = marks[coded], counts[coded].astype(np.int64)
    counts = np.append(counts, max(n_words - int(counts.sum()), n_words >> 20, 0) + 1)
    order = np.argsort(-counts, kind="stable")
    share = counts[order] / counts.sum()
    sizes = np.maximum(np.ceil(-np.log2(share)), 0).astype(np.int64)
    before = np.concatenate(([0], np.cumsum(counts[order])[:-1])) / counts.sum()
    codes = np.floor(before * 2.0**sizes).astype(np.int64) << (_DEPTH - sizes)
    back = np.empty_like(order)
    back[order] = np.arange(len(order))
    return WordCodes(marks, codes[back], sizes[back].astype(np.uint8))


def contexts(mark: np.ndarray, text: np.ndarray) -> np.ndarray:
    """For each word the hashes of nothing, of the word before, and of the two before, within its text."""
    found = np.zeros((_PREDICTORS, len(mark)), np.uint64)
    mark = mark.view(np.uint64)
    for back in range(1, _PREDICTORS):
        same = text[back:] == text[:-back]
        found[back] = found[back - 1] * np.uint64(0x9E3779B97F4A7C15)
        found[back, back:] += np.where(same, mark[:-back], 0)
    return found


@dataclass(frozen=True)
class CodedWords:
    """All bits of some words, the first bits of all words first. ``left`` words, in falling order of code size, have each bit."""

    words: np.ndarray
    left: np.ndarray
    bits: np.ndarray
    _nodes: np.ndarray
    _contexts: np.ndarray

    def slots(self) -> Iterator[np.ndarray]:
        """Each predictor's slots, one predictor after the other, so that its counts stay in the processor's cache."""
        for context in self._contexts:
            slot = self._repeated(context)
            slot ^= self._nodes
            slot *= np.uint64(0xD6E8FEB86659FD93)
            slot >>= np.uint64(44)
            yield slot.view(np.int64)

    def _repeated(self, values: np.ndarray) -> np.ndarray:
        return np.concatenate([values[:0], *(values[:n] for n in self.left)])

    def sums(self, values: np.ndarray) -> np.ndarray:
        """The sum of each word's ``values``, one for each bit."""
        total = np.zeros(len(self.words), values.dtype)
        for n, end in zip(self.left, np.cumsum(self.left), strict=True):
            total[:n] += values[end - n : end]
        return total


def _coded(codes: WordCodes, place: np.ndarray, mark: np.ndarray, text: np.ndarray) -> Iterator[CodedWords]:
    """The words, whose codes stand at ``place``, in groups of similar code size."""
    context = contexts(mark, text)
    order = np.argsort(255 - codes.sizes[place], kind="stable")
    for a in range(0, len(order), _AT_ONCE):
        part = order[a : a + _AT_ONCE]
        code, size = codes.codes[place[part]], codes.sizes[place[part]].astype(np.int64)
        left = np.searchsorted(-size, -np.arange(size.max()), "left")
        node = np.concatenate([code[:0], *(code[:n] >> (_DEPTH - depth) | 1 << depth for depth, n in enumerate(left))])
        bit = np.concatenate([code[:0], *(code[:n] >> (_DEPTH - 1 - depth) & 1 for depth, n in enumerate(left))])
        yield CodedWords(part, left, bit, node.view(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F), context[:, part])


def _level(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    return np.minimum(np.log2(zeros + ones + 1), _LEVELS - 1).astype(np.int64)


def _kinds(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """What each predictor's slots say: the rounded guess, and but for the first predictor how often the context was seen."""
    found = refining_level(guesses(zeros, ones)).astype(np.int16)
    found[1:] += (_level(zeros[1:], ones[1:]) * LEVELS).astype(np.int16)
    return found


def _cells(kinds: Iterable[np.ndarray], bits: np.ndarray) -> np.ndarray:
    """The number of the combination that the predictors' kinds make; those of ones follow after those of zeros."""
    cell = bits.copy()
    for kind, many in zip(kinds, (LEVELS, _KINDS, _KINDS), strict=True):
        cell *= many
        cell += kind
    return cell


def _guesses_and_gates(cell: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The predictors' guesses in each combination, and the gate that selects their weights."""
    first, second, third = cell // _KINDS**2, cell // _KINDS % _KINDS, cell % _KINDS
    return (np.stack([first, second % LEVELS, third % LEVELS]) - LEVELS // 2) / 2, second // LEVELS * _LEVELS + third // LEVELS


@dataclass(frozen=True)
class RunningModel:
    """The kind of each predictor's slots, and what a zero and then a one costs in each combination of kinds."""

    codes: WordCodes
    kinds: np.ndarray
    costs: np.ndarray

    def word_costs(self, mark: np.ndarray, text: np.ndarray, place: np.ndarray | None = None) -> np.ndarray:
        """The base-10 logarithm of the probability of each word's code after the words before it.

        ``place`` says where the words' codes stand, if that is known already.
        """
        found = np.zeros(len(mark))
        for part in _coded(self.codes, self.codes.places(mark) if place is None else place, mark, text):
            kinds = (own.take(slot) for own, slot in zip(self.kinds, part.slots(), strict=True))
            found[part.words] = part.sums(self.costs.take(_cells(kinds, part.bits)))
        return found


def _words_of(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    data, bounds = flat(batch.column("text"))
    data = lower_ascii(data)
    starts, ends, text = words(data, bounds, SPACES)
    return hashes(data, starts, ends), text


def fit_running(docs: DataFrame, codes: WordCodes, n_words: int) -> RunningModel:
    """A model of the running texts of ``docs`` (``text``), which hold ``n_words`` words; all of them count and teach."""
    one = np.min_scalar_type(_DEPTH * n_words).type(1)  # no slot is met more often; small numbers are counted faster

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[CodedWords]:
        for batch in blocks(batches, "text", 1 << 20):
            mark, text = _words_of(batch)
            yield from _coded(codes, codes.places(mark), mark, text)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((_PREDICTORS, 2 * _SLOTS), one.dtype)
        for part in coded(batches):
            for own, slot in zip(counts, part.slots(), strict=True):
                np.add.at(own, slot + part.bits * _SLOTS, one)
        yield from packed(counts.ravel())

    counts = add_up(docs.select("text").mapInArrow(lean(count), PACKED), 2 * _PREDICTORS * _SLOTS).reshape(_PREDICTORS, 2, _SLOTS)
    zeros, ones = counts[:, 0], counts[:, 1]
    # Each bit is taken out of its contexts' counts first, as if it were new.
    others = np.hstack([_kinds(np.maximum(zeros - 1, 0), ones), _kinds(zeros, np.maximum(ones - 1, 0))])

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        met = np.zeros(2 * _CELLS, one.dtype)
        for part in coded(batches):
            kinds = (own.take(slot + part.bits * _SLOTS) for own, slot in zip(others, part.slots(), strict=True))
            np.add.at(met, _cells(kinds, part.bits), one)
        yield from packed(met)

    met = add_up(docs.select("text").mapInArrow(lean(meet), PACKED), 2 * _CELLS).reshape(2, -1)
    cell = np.flatnonzero(met.any(axis=0))
    weights, refined = fit_weights(*_guesses_and_gates(cell), *met[:, cell], _LEVELS * _LEVELS)
    costs = np.empty((2, _CELLS), np.float32)
    for first in range(0, _CELLS, _KINDS**2):
        part = slice(first, first + _KINDS**2)
        likely = bit_chances(*_guesses_and_gates(np.arange(part.start, part.stop)), weights, refined)
        costs[:, part] = np.log10(np.stack([1 - likely, likely]))
    return RunningModel(codes, _kinds(zeros, ones), costs.ravel())
