"""Arrow text columns as flat byte arrays, so that whole batches are tokenised by numpy at once."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_VALUES = np.random.default_rng(20_240_229).integers(0, 1 << 64, 256, dtype=np.uint64) | np.uint64(1)

# Bytes that separate words: blank and the control characters tab to carriage return.
SPACES = np.isin(np.arange(256), [32, *range(9, 14)])


def lean(run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """``run`` for ``mapInArrow``, giving freed memory back to the system when the task ends.

    Spark keeps Python workers for later tasks, and Arrow's own allocator keeps what they have freed, so
    idle workers would take memory from the stages that follow.
    """

    def wrapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pool = pa.system_memory_pool()
        pa.set_memory_pool(pool)
        yield from run(batches)
        pool.release_unused()

    return wrapped


def slices(batches: Iterator[pa.RecordBatch], sizes: Callable[[pa.RecordBatch], np.ndarray], limit: int) -> Iterator[pa.RecordBatch]:
    """The batches cut so that the ``sizes`` of a slice's rows add up to ``limit`` at most, or one larger row each."""
    for batch in batches:
        if not batch.num_rows:
            continue
        bounds = np.concatenate(([0], np.cumsum(sizes(batch))))
        start = 0
        while start < batch.num_rows:
            end = max(start + 1, int(np.searchsorted(bounds, bounds[start] + limit, "right")) - 1)
            yield batch.slice(start, end - start)
            start = end


def blocks(batches: Iterator[pa.RecordBatch], column: str, limit: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The batches cut into slices of about ``limit`` bytes of text, or one longer row each."""
    return slices(batches, lambda batch: np.diff(flat(batch.column(column))[1]), limit)


def flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts of a column as one byte array, with the bounds of each text; nulls are empty."""
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or not data.size:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The bytes with the letters A-Z in lower case."""
    return _LOWER[data]


def words(data: np.ndarray, bounds: np.ndarray, separators: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each word, and the number of the text that it stands in.

    ``separators`` says for each byte value whether it separates words; words end with their text.
    """
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~separators[data]
    first = inside[1:-1] & ~inside[:-2]
    last = inside[1:-1] & ~inside[2:]
    cuts = bounds[1:-1][(bounds[1:-1] > 0) & (bounds[1:-1] < len(data))]
    first[cuts] = inside[cuts + 1]
    last[cuts - 1] = inside[cuts]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(bounds, starts, "right") - 1


class RangeHashes:
    """64-bit hashes of byte ranges, the same wherever the bytes stand.

    Prefix sums of a polynomial give any range's hash in constant time, so overlapping ranges cost no
    more than separate words.
    """

    def __init__(self, data: np.ndarray) -> None:
        powers = np.full(len(data) + 1, _BASE, np.uint64)
        powers[0] = 1
        np.multiply.accumulate(powers, out=powers)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_VALUES[data] * powers[:-1], out=self._sums[1:])
        powers[1:] = _INVERSE
        powers[0] = 1
        self._inverse = np.multiply.accumulate(powers, out=powers)

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        value = (self._sums[ends] - self._sums[starts]) * self._inverse[starts]
        value ^= value >> np.uint64(32)
        return (value * np.uint64(0xD6E8FEB86659FD93)).view(np.int64)


def hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The hash of each byte range of ``data``."""
    return RangeHashes(data)(starts, ends)
