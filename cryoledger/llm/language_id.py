"""Language identification by cross-parsing: the language whose text explains a document best wins.

For each language a suffix automaton is built from a sample of labelled text; it knows every substring
of the sample. A document is read through it greedily: a phrase goes on as long as the sample contains
it, then a new one begins. In its own language a document falls into few long phrases, in others into
many short ones. Case, digits and punctuation don't count, so noise between words does no harm.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cryoledger.llm.tables import schema_with
from cryoledger.llm.text_arrays import blocks, flat, lower_ascii

UNKNOWN = "und"
# Bytes that are read as they are: small letters, and all bytes of characters beyond ASCII.
_LETTERS = np.zeros(256, bool)
_LETTERS[[*range(97, 123), *range(128, 256)]] = True
_SAMPLED = 200  # characters of the stretches that are learned
_STRETCH = 2048  # texts are parsed in stretches of this many letters, all stretches side by side


@dataclass(frozen=True)
class LanguageModel:
    """Automata as tables: ``next[state, symbol] = 2 * state + 1 if a phrase begins``."""

    languages: tuple[str, ...]
    symbols: np.ndarray
    tables: tuple[np.ndarray, ...]


def _letters(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The letters of all texts with single blanks between words, and the new bounds."""
    data = lower_ascii(data)
    letter = _LETTERS[data]
    keep = letter.copy()
    keep[1:] |= letter[:-1]
    return np.where(letter, data, 32)[keep], np.concatenate(([0], np.cumsum(keep)))[bounds]


def suffix_automaton(text: bytes) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that accepts every substring of ``text``; 0 is the start."""
    step: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for symbol in text:
        new = len(step)
        step.append({})
        length.append(length[last] + 1)
        link.append(0)
        at, last = last, new
        while at != -1 and symbol not in step[at]:
            step[at][symbol] = new
            at = link[at]
        if at == -1:
            continue
        target = step[at][symbol]
        if length[target] == length[at] + 1:
            link[new] = target
            continue
        twin = len(step)
        step.append(dict(step[target]))
        length.append(length[at] + 1)
        link.append(link[target])
        link[new] = link[target] = twin
        while at != -1 and step[at].get(symbol) == target:
            step[at][symbol] = twin
            at = link[at]
    return step


def _table(text: bytes, symbols: np.ndarray) -> np.ndarray:
    steps = suffix_automaton(bytes(symbols[np.frombuffer(text, np.uint8)]))
    table = np.ones((len(steps), int(symbols.max()) + 1), np.int32)
    for symbol, state in steps[0].items():
        table[:, symbol] = 2 * state + 1
    for state, step in enumerate(steps):
        for symbol, target in step.items():
            table[state, symbol] = 2 * target + (state == 0)
    return table


def fit_languages(docs: DataFrame, rows: int = 64, sample: int = 30_000) -> LanguageModel:
    """A model from labelled ``docs`` (``doc_id``, ``text``, ``lang``); rows without either are left out.

    For each language at most ``rows`` documents are read, chosen by the hash of their id, and about ``sample``
    bytes of letters kept, whatever the number of languages. They are stretches from all over the texts,
    chosen by hash and taken from each text in turn, so what many texts open with doesn't prevail. The model
    takes some 10 to 40 MB for a language.
    """
    labelled = docs.where("lang is not null and length(text) > 0").select("doc_id", "lang")
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = labelled.withColumn("n", F.row_number().over(order)).where(F.col("n") <= rows).select("doc_id").distinct()
    found = docs.join(F.broadcast(chosen), "doc_id").where("lang is not null and length(text) > 0")
    numbers = F.sequence(F.lit(0), F.floor((F.length("text") - 1) / _SAMPLED).cast("int"))
    mixed = F.array_sort(F.transform(numbers, lambda i: F.struct(F.xxhash64("doc_id", i).alias("key"), i.alias("i"))))
    stretches = F.transform(F.slice(mixed, 1, sample // _SAMPLED + 1), lambda m: F.substring("text", m["i"] * _SAMPLED + 1, F.lit(_SAMPLED)))
    parts = found.select("lang", "doc_id", F.posexplode(stretches).alias("turn", "part")).distinct()
    kept: dict[str, bytearray] = {}
    for row in parts.orderBy("lang", "turn", F.xxhash64("doc_id"), "part").collect():
        text = kept.setdefault(row.lang, bytearray())
        if len(text) < sample:
            data = np.frombuffer(row.part.encode(), np.uint8)
            text += _letters(data, np.array([0, len(data)]))[0].tobytes() + b" "
    cut = {lang: bytes(text[:sample]) for lang, text in kept.items()}
    seen = np.unique(np.frombuffer(b" " + b"".join(cut.values()), np.uint8))
    symbols = np.zeros(256, np.uint8)
    symbols[seen] = np.arange(1, len(seen) + 1)
    languages = tuple(sorted(cut))
    return LanguageModel(languages, symbols, tuple(_table(cut[lang], symbols) for lang in languages))


def _phrases(symbols: np.ndarray, bounds: np.ndarray, tables: tuple[np.ndarray, ...]) -> np.ndarray:
    """The number of phrases of each text by each table."""
    parts = -(-np.diff(bounds) // _STRETCH)
    text = np.repeat(np.arange(len(parts)), parts)
    start = bounds[text] + _STRETCH * (np.arange(len(text)) - np.repeat(np.cumsum(parts) - parts, parts))
    size = np.minimum(bounds[text + 1] - start, _STRETCH)
    order = np.argsort(-size, kind="stable")
    text, start, size = text[order], start[order], size[order]
    active = np.searchsorted(-size, -np.arange(size.max(initial=0)), "left")
    state = [np.zeros(len(text), np.int32) for _ in tables]
    count = np.zeros((len(tables), len(text)), np.int64)
    for step, n in enumerate(active):
        symbol = symbols[start[:n] + step]
        for k, table in enumerate(tables):
            found = table[state[k][:n], symbol]
            count[k, :n] += found & 1
            state[k][:n] = found >> 1
    return np.stack([np.bincount(text, weights=c, minlength=len(parts)) for c in count], axis=1)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``lang_score``, from 0 to 1, how clearly it wins.

    A text that is null or has no letter gets ``und`` and 0, and so does every text if the model has
    no language. Of equally good languages the first by name is taken.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*model.languages, UNKNOWN], object)
        for batch in blocks(batches, "text"):
            letters, bounds = _letters(*flat(batch.column("text")))
            known = np.diff(bounds) > 0
            for i in np.flatnonzero(known):
                part = letters[bounds[i] : min(bounds[i + 1], bounds[i] + 200)]
                if (part < 128).any() and (part[part < 128] != 32).any():
                    continue
                known[i] = any(c.isalpha() for c in batch.column("text")[i].as_py())
            best, score = np.full(len(known), len(names) - 1), np.zeros(len(known))
            if model.languages:
                count = _phrases(model.symbols[letters], bounds, model.tables)
                best = np.where(known, count.argmin(axis=1), best)
                score = np.where(known, 1 / np.exp(np.maximum(count.min(axis=1)[:, None] - count, -50)).sum(axis=1), 0)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(names[best], pa.string()), pa.array(score)],
                [*batch.schema.names, "lang_pred", "lang_score"],
            )

    docs = docs.drop("lang_pred", "lang_score")
    schema = schema_with(docs, "lang_pred", "string").add("lang_score", "double")
    return docs.mapInArrow(run, schema)
