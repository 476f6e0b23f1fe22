"""Counts in a numbered row of slots, taken by many tasks and added up by Spark.

A task sends its counts as compressed stretches of slots, so what it sends is bounded by the number of slots.
Stretches are added one after the other, so no task holds more than one sum for each stretch.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cryoledger.llm.text_arrays import lean

PACKED = "first long, width int, counts binary"
_STRETCH = 1 << 15  # slots in one row


def packed(counts: np.ndarray) -> Iterator[pa.RecordBatch]:
    """One task's whole-numbered ``counts`` as rows of ``PACKED``; stretches of zeros are left out."""
    for first in range(0, len(counts), _STRETCH):
        part = counts[first : first + _STRETCH]
        if part.any():
            part = part.astype(np.min_scalar_type(int(part.max())))
            columns = [pa.array([first]), pa.array([part.itemsize], pa.int32()), pa.array([zlib.compress(part, 1)], pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["first", "width", "counts"])


def add_up(parts: DataFrame, slots: int) -> np.ndarray:
    """The sums of all tasks' counts ``parts``, rows of ``PACKED``, for each of ``slots`` slots."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for first, width, counts in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                part = np.frombuffer(zlib.decompress(counts), f"u{width}")
                sums[first] = sums.get(first, 0) + part.astype(np.int64)
        for first, total in sums.items():
            yield pa.RecordBatch.from_arrays([pa.array([first]), pa.array([total.astype(np.float32).tobytes()], pa.binary())], ["first", "counts"])

    found = np.zeros(slots, np.float32)
    for row in parts.repartition("first").mapInArrow(lean(run), "first long, counts binary").collect():
        part = np.frombuffer(row["counts"], np.float32)
        found[row["first"] : row["first"] + len(part)] = part
    return found
