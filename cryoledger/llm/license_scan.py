"""Finds licences in texts by ordered signature rules.

Words are compared first: only around a rule's keyword is its pattern tried at all, so hundreds of
rules cost little on texts that mention no licence. Where detections overlap, one that lies within
another of the same or a higher rank is dropped, so "GNU Lesser General Public License, version 2.1"
counts once and not also as the licences whose names it holds.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cryoledger.llm.benchmark_overlap import SEPARATORS
from cryoledger.llm.license_rules import CONFIDENCE, Rule, parse_rules
from cryoledger.llm.text_arrays import blocks, flat, hashes, lower_ascii, words

# No pattern matches more words than this, so it is enough to look this far to both sides of a keyword.
_REACH = 40
_SPANS = "array<struct<label:string,start:long,end:long,rank:int>>"


def word_marks(text: Iterable[str]) -> np.ndarray:
    """The hashes of single words, as they are found in texts."""
    data = [w.encode() for w in text]
    ends = np.cumsum([len(w) for w in data])
    return hashes(np.frombuffer(b"".join(data), np.uint8), np.concatenate(([0], ends[:-1])), ends)


def resolve(found: Sequence[tuple[int, int, int, int]]) -> list[tuple[int, int, int, int]]:
    """Detections ``(start, end, rank, rule)`` without those inside another of the same or a higher rank.

    Of equal ones the earlier rule's stays.
    """
    kept, reach = [], [0] * (max(CONFIDENCE) + 1)
    for start, end, rank, rule in sorted(found, key=lambda d: (d[0], -d[1], -d[2], d[3])):
        if max(reach[rank:]) < end:
            kept.append((start, end, rank, rule))
            reach[rank] = end
    return kept


class _Scanner:
    """The rules by keyword, compiled once for each task."""

    def __init__(self, rules: Sequence[Rule], phrases: Mapping[str, str]) -> None:
        self.rules = rules
        keywords = sorted({k for r in rules for k in r.keywords})
        marks = word_marks(keywords)
        self.order = np.argsort(marks)
        self.marks = marks[self.order]
        number = {k: i for i, k in enumerate(keywords)}
        self.by_keyword = defaultdict(list)
        for i, rule in enumerate(rules):
            pattern = re.compile(rf"(?<![^ ])(?:{rule.pattern})(?![^ ])".encode())
            for k in rule.keywords:
                self.by_keyword[number[k]].append((i, pattern))
        self.phrases = [(label, word_marks(phrase.split())) for phrase, label in phrases.items()]

    def places(self, mark: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where each phrase's words stand one after the other in a text: start, end and number of the phrase."""
        out = []
        for k, (_, phrase) in enumerate(self.phrases):
            n = len(mark) - len(phrase) + 1
            here = text[: max(n, 0)] == text[len(phrase) - 1 :]
            for j, wanted in enumerate(phrase):
                here &= mark[j : j + len(here)] == wanted
            start = np.flatnonzero(here)
            out.append((start, start + len(phrase), np.full(len(start), k)))
        start, end, phrase = map(np.concatenate, zip(*out, strict=True)) if out else [np.zeros(0, np.int64)] * 3
        order = np.argsort(start, kind="stable")
        return start[order], end[order], phrase[order]

    def detections(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, mark: np.ndarray, first: np.ndarray) -> dict[int, list]:
        """The resolved detections of each text that has any; ``first`` holds the number of each text's first word."""
        at = np.minimum(np.searchsorted(self.marks, mark), len(self.marks) - 1)
        hit = np.flatnonzero(self.marks[at] == mark)
        if not len(hit):
            return {}
        inside = np.zeros(len(data) + 1, np.int8)
        inside[starts] += 1
        np.add.at(inside, ends, -1)
        inside = np.cumsum(inside[:-1]).astype(bool)
        kept = inside.copy()
        kept[ends[ends < len(data)]] = True  # one separator after each word
        plain = np.where(inside, data, 32)[kept].astype(np.uint8).tobytes()
        begin = np.cumsum(kept)[starts] - 1
        stop = begin + ends - starts

        keyword = self.order[at[hit]]
        text = np.searchsorted(first, hit, "right") - 1
        order = np.lexsort((hit, keyword, text))
        hit, keyword, text = hit[order], keyword[order], text[order]
        low, high = np.maximum(hit - _REACH, first[text]), np.minimum(hit + _REACH + 1, first[text + 1])
        new = np.ones(len(hit), bool)
        new[1:] = (text[1:] != text[:-1]) | (keyword[1:] != keyword[:-1]) | (low[1:] > high[:-1])
        group = np.flatnonzero(new)
        found = defaultdict(set)
        for a, b in zip(group, np.append(group[1:], len(hit)) - 1, strict=True):
            offset = begin[low[a]]
            part = plain[offset : stop[high[b] - 1]]
            for rule, pattern in self.by_keyword[keyword[a]]:
                for m in pattern.finditer(part):
                    start, end = np.searchsorted(begin, (offset + m.start(), offset + m.end()))
                    found[text[a]].add((int(start - first[text[a]]), int(end - first[text[a]]), self.rules[rule].rank, rule))
        return {t: resolve(list(f)) for t, f in found.items()}


def scan_licenses(docs: DataFrame, rules: Sequence[Rule] | None = None, phrases: Mapping[str, str] | None = None) -> DataFrame:
    """``(doc_id, n_words, found, phrases, certainty)`` for every row of ``docs``.

    ``found`` holds the detections ``(label, start, end, rank)`` of ``rules`` in word numbers from 0, end
    exclusive. ``phrases`` maps further phrases of lower-case words to labels; they are listed wherever
    they stand, also within a detection. ``certainty``, from 0 to 1, says how sure it is that the text
    names a licence.

    Words are runs of digits, letters and characters beyond ASCII, with A-Z in lower case. A null or
    empty text has no words. Repeated rows are scanned one by one; other columns are ignored.
    """
    rules, phrases = parse_rules() if rules is None else list(rules), dict(phrases or {})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = _Scanner(rules, phrases)
        labels = pa.array([label for label, _ in scanner.phrases], pa.string())
        for batch in blocks(batches, "text", 1 << 20):
            data, bounds = flat(batch.column("text"))
            data = lower_ascii(data)
            starts, ends, text = words(data, bounds, SEPARATORS)
            mark = hashes(data, starts, ends)
            first = np.searchsorted(text, np.arange(batch.num_rows + 1))
            found = scanner.detections(data, starts, ends, mark, first)
            start, end, phrase = scanner.places(mark, text)
            of = text[start]
            spans = pa.StructArray.from_arrays(
                [labels.take(pa.array(phrase)), pa.array(start - first[of]), pa.array(end - first[of]), pa.array(np.zeros(len(of), np.int32))],
                ["label", "start", "end", "rank"],
            )
            offsets = np.concatenate(([0], np.cumsum(np.bincount(of, minlength=batch.num_rows)))).astype(np.int32)
            sure = np.zeros(batch.num_rows)
            rows = [[]] * batch.num_rows
            for t, own in found.items():
                rows[t] = [{"label": rules[r].label, "start": s, "end": e, "rank": rank} for s, e, rank, r in own]
                sure[t] = 1 - np.prod([1 - CONFIDENCE[rank] for _, _, rank, _ in own])
            sure[of] = np.maximum(sure[of], CONFIDENCE[2])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(first)), pa.array(rows, pa.list_(spans.type)), pa.ListArray.from_arrays(pa.array(offsets), spans), pa.array(sure)],
                ["doc_id", "n_words", "found", "phrases", "certainty"],
            )

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return texts.mapInArrow(run, f"doc_id long, n_words long, found {_SPANS}, phrases {_SPANS}, certainty double")
