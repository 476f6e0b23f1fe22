"""Removes passages that occur more than once in a corpus, wherever they stand.

A string of ``length`` bytes that starts at two places is repeated, and each byte that such a string
covers is removed. Comparing the strings at all places would move the corpus many times over, so
places are compared by anchors first. The anchor of a string is the short piece inside it with the
smallest hash. Equal strings have the same anchor at the same distance, and neighbouring strings mostly
share theirs. A text so falls into a few stretches for each anchor, and only those leave the task, as
hashes.

Stretches that occur twice as a whole are settled by that. Where an anchor is repeated in different
surroundings, as at the edges of a repeated passage, the strings of one example of each stretch are
compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from zstandard import compress, decompress

from cryoledger.llm.tables import stored
from cryoledger.llm.text_arrays import RangeHashes, blocks, flat

_ANCHOR = 32  # bytes; strings must be longer
_ROW = ["doc_id", "mark"]  # tells rows apart, but for exact repeats, which get the same result
_PLACE = 28  # bits for the place of an anchor in a block, below those of its hash


def stretches(data: np.ndarray, bounds: np.ndarray, length: int) -> dict[str, np.ndarray]:
    """Runs of neighbouring strings of ``length`` bytes with the same anchor.

    ``text`` and ``start`` say where the first string of a run starts, ``n`` how many there are, ``lead`` how
    far the anchor is; ``anchor`` and ``whole`` are hashes of the anchor, and of all bytes with ``lead``.
    """
    names = ("text", "start", "n", "lead", "anchor", "whole")
    if len(data) < length:
        return dict.fromkeys(names, np.zeros(0, np.int64))
    marks = RangeHashes(data)
    place = np.arange(len(data) - _ANCHOR + 1)
    anchor = marks(place, place + _ANCHOR)
    low = (1 << _PLACE) - 1
    least = (anchor.view(np.uint64) >> np.uint64(_PLACE) << np.uint64(_PLACE)) | (low - place).astype(np.uint64)
    width, span = length - _ANCHOR + 1, 1
    while span * 2 <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if width > span:
        least = np.minimum(least[: span - width], least[width - span :])
    at = low - (least & np.uint64(low)).astype(np.int64)  # each string's anchor, the last of equal ones
    start = np.arange(len(at))
    text = np.searchsorted(bounds, start, "right") - 1
    inside = start + length <= bounds[text + 1]
    start, text, at = start[inside], text[inside], at[inside]
    if not len(start):
        return dict.fromkeys(names, np.zeros(0, np.int64))
    first = np.flatnonzero((np.diff(at, prepend=-1) != 0) | (np.diff(text, prepend=-1) != 0))
    n = np.diff(first, append=len(start))
    start, text, at = start[first], text[first], at[first]
    whole = marks(start, start + n - 1 + length) * 31 + (at - start)
    return dict(zip(names, (text, start - bounds[text], n, at - start, anchor[at], whole), strict=True))


def _find_stretches(docs: DataFrame, length: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text", 2 << 20):
            found = stretches(*flat(batch.column("text")), length)
            rows = pa.array(found["text"])
            values = [pa.array(found[c].astype(np.int32)) for c in ("start", "n")] + [pa.array(found[c]) for c in ("anchor", "whole")]
            yield pa.RecordBatch.from_arrays([*(batch.column(c).take(rows) for c in _ROW), *values], [*_ROW, "start", "n", "anchor", "whole"])

    return docs.mapInArrow(run, "doc_id long, mark int, start int, n int, anchor long, whole long")


def _strings(texts: DataFrame, length: int) -> DataFrame:
    """``(anchor, whole, strings)`` of chosen stretches; ``strings`` holds six bytes of each string's hash."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, chosen in zip(batch.column("text"), batch.column("chosen").to_pylist(), strict=True):
                data = np.frombuffer(decompress(text.as_py()), np.uint8)
                marks, strings = RangeHashes(data), []
                for row in chosen:
                    start = np.arange(row["start"], row["start"] + row["n"])
                    found = marks(start, start + length)
                    strings.append(found.view(np.uint8).reshape(-1, 8)[:, 2:].tobytes())
                ids = [pa.array([row[c] for row in chosen], pa.int64()) for c in ("anchor", "whole")]
                yield pa.RecordBatch.from_arrays([*ids, pa.array(strings, pa.binary())], ["anchor", "whole", "strings"])

    return texts.mapInArrow(run, "anchor long, whole long, strings binary")


def _repeated_strings(strings: DataFrame) -> DataFrame:
    """``(whole, first, last)``: runs of strings in a stretch that another stretch with its anchor has, too."""

    def settle(rows: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
        size = np.array([len(r[2]) // 6 for r in rows], np.int64)
        value = np.zeros((int(size.sum()), 8), np.uint8)
        value[:, :6] = np.frombuffer(b"".join(r[2] for r in rows), np.uint8).reshape(-1, 6)
        group = np.repeat(np.array([r[0] for r in rows], np.int64), size)
        value[:, 6:] = group.view(np.uint8).reshape(-1, 8)[:, 6:]
        _, place, count = np.unique(value.view(np.uint64)[:, 0], return_inverse=True, return_counts=True)
        again = np.zeros(len(place) + len(rows) + 1, np.int8)
        again[np.arange(len(place)) + np.repeat(np.arange(len(rows)), size) + 1] = count[place] > 1
        change = np.diff(again, append=0)
        first, last = np.flatnonzero(change > 0), np.flatnonzero(change < 0)
        begin = np.cumsum(size + 1) - size - 1
        row = np.searchsorted(begin, first, "right") - 1
        whole = np.array([r[1] for r in rows], np.int64)[row]
        return pa.RecordBatch.from_arrays([pa.array(whole), pa.array(first - begin[row]), pa.array(last - 1 - begin[row])], ["whole", "first", "last"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[tuple[int, int, bytes]] = []
        for batch in batches:
            waiting += zip(*(c.to_pylist() for c in batch.columns), strict=True)
            end = next((i for i in range(len(waiting) - 1, 0, -1) if waiting[i - 1][0] != waiting[-1][0]), 0)
            if end:
                yield settle(waiting[:end])
                waiting = waiting[end:]
        if waiting:
            yield settle(waiting)

    ordered = strings.repartition("anchor").sortWithinPartitions("anchor")
    return ordered.mapInArrow(run, "whole long, first long, last long")


def _compressed(docs: DataFrame) -> DataFrame:
    """``docs`` with compressed texts, for the way between executors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [compress(t.as_py().encode(), 1) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in _ROW), pa.array(texts, pa.binary())], [*_ROW, "text"])

    return docs.select(*_ROW, "text").mapInArrow(run, "doc_id long, mark int, text binary")


def remove_repeated(docs: DataFrame, length: int = 200) -> DataFrame:
    """``(doc_id, n_bytes, n_removed, n_spans, kept)`` for every row of ``docs``.

    ``kept`` holds the UTF-8 bytes that are left without all repeated strings of ``length`` bytes;
    ``n_spans`` counts the runs removed. A null text is empty. Strings are judged on the input, so all
    copies of a passage go, and a row that is itself repeated counts as another copy.
    """
    if length <= _ANCHOR:
        raise ValueError(f"length must be over {_ANCHOR}")
    text = F.coalesce("text", F.lit(""))
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.hash(text).alias("mark"), text.alias("text"))
    found = stored(_find_stretches(docs, length), "stretches")
    kinds = stored(found.groupBy("anchor", "whole").agg(F.count("*").alias("times")), "stretch-kinds")
    varied = kinds.groupBy("anchor").agg((F.count("*") > 1).alias("varied"))
    kinds = kinds.join(stored(varied.where("varied"), "varied-anchors"), "anchor", "left").where("times > 1 or varied")
    placed = stored(found.drop("anchor").join(stored(kinds, "stretch-kinds"), "whole"), "repeated-stretches")

    example = F.min(F.struct(*_ROW, "start", "n", "anchor", "times")).alias("example")
    unclear = stored(placed.where("varied").groupBy("whole").agg(example).select("whole", "example.*"), "examples")
    chosen = unclear.groupBy(_ROW).agg(F.collect_list(F.struct("anchor", "whole", "start", "n")).alias("chosen"))
    repeated = _repeated_strings(_strings(_compressed(docs.where(F.octet_length("text") >= length)).join(stored(chosen, "chosen"), _ROW), length))
    edges = repeated.join(unclear.where("times = 1"), "whole").select(
        *_ROW, (F.col("start") + F.col("first")).alias("first"), (F.col("start") + F.col("last") + length).alias("end")
    )
    whole = placed.where("times > 1").select(
        *_ROW, F.col("start").cast("long").alias("first"), (F.col("start") + F.col("n") - 1 + length).cast("long").alias("end")
    )
    spans = edges.union(whole).groupBy(_ROW).agg(F.collect_set(F.struct("first", "end")).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch.column("text"), batch.column("spans").to_pylist(), strict=True):
                data = decompress(text.as_py())
                kept, at, removed, n = [], 0, 0, 0
                for span in sorted((s["first"], s["end"]) for s in spans or ()):
                    if span[0] > at or not n:
                        kept.append(data[at : span[0]])
                        n += 1
                        at = span[0]
                    removed += max(0, span[1] - at)
                    at = max(at, span[1])
                rows.append((len(data), removed, n, b"".join([*kept, data[at:]])))
            columns = [pa.array([r[i] for r in rows], pa.binary() if i == 3 else pa.int64()) for i in range(4)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    joined = _compressed(docs).join(stored(spans, "repeated-spans"), _ROW, "left")
    return joined.select("doc_id", "text", "spans").mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
