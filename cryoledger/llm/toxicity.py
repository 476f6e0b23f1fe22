"""Toxicity scores by weak supervision: many simple voters, a label model, a linear classifier.

Voters look at a whole text and vote on one thing each: whether a word or word stem occurs, whether it
makes up an unusual share of all words, or a pattern such as shouting. Which words and stems vote is learned from a sample of labelled rows, where they stand out
among toxic texts. A generative label model then estimates from the votes alone how often each voter
fires on toxic and on clean texts, and how far voters only repeat each other, and gives each sampled
text a posterior label. A linear classifier is trained on those posteriors; it is what scores texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cryoledger.llm.tables import schema_with, stored
from cryoledger.llm.text_arrays import RangeHashes, blocks, flat, lean, lower_ascii, words

# Words are runs of letters; all characters beyond ASCII count as letters.
_SEPARATORS = np.ones(256, bool)
_SEPARATORS[[*range(65, 91), *range(97, 123), *range(128, 256)]] = False
# Lengths in bytes of the word stems that can vote.
_STEMS = (4, 5, 6)
_PATTERNS = 3
# Shares of a text's words from which on a term's voter fires; the first one fires on any occurrence.
_SHARES = np.array([0.0, 0.005, 0.01])


@dataclass(frozen=True)
class ToxicityModel:
    """Voters as rows (hash of a word or stem, number of its share), and the classifier's weights."""

    voters: np.ndarray
    weights: np.ndarray
    bias: float


def _terms(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words and stems, the text that each stands in, and the words of each text."""
    data = lower_ascii(data)
    starts, ends, text = words(data, bounds, _SEPARATORS)
    mark = RangeHashes(data)
    found, of = [mark(starts, ends)], [text]
    for length in _STEMS:
        long = ends - starts > length
        found.append(mark(starts[long], starts[long] + length) + length)
        of.append(text[long])
    return np.concatenate(found), np.concatenate(of), np.bincount(text, minlength=len(bounds) - 1)


def _fires(count: np.ndarray, size: np.ndarray, share: np.ndarray) -> np.ndarray:
    """Whether ``count`` occurrences among ``size`` words reach a share; one alone is no unusual share."""
    return count >= np.where(share > 0, np.maximum(2, share * size), 1)


def _patterns(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Votes of the pattern voters: shouted words, repeated exclamation marks, masked letters."""
    sums = lambda flags: np.concatenate(([0], np.cumsum(flags)))
    per_text = lambda flags: np.diff(sums(flags)[bounds])
    upper, lower = (data > 64) & (data < 91), (data > 96) & (data < 123)
    letter = upper | lower
    marks = np.zeros(len(data), bool)
    marks[1:] = (data[1:] == 33) & (data[:-1] == 33)
    masked = np.zeros(len(data), bool)
    masked[1:-1] = np.isin(data[1:-1], [36, 42, 64]) & letter[:-2] & letter[2:]
    capitals = per_text(upper)
    return np.stack((capitals > np.maximum(20, per_text(lower)), per_text(marks) > 0, per_text(masked) > 0), axis=1)


def _votes(batch: pa.RecordBatch, voters: np.ndarray) -> np.ndarray:
    """One row of votes for each text."""
    data, bounds = flat(batch.column("text"))
    votes = np.zeros((batch.num_rows, len(voters) + _PATTERNS), bool)
    votes[:, len(voters) :] = _patterns(data, bounds)
    if len(voters):
        bases, base = np.unique(voters[:, 0], return_inverse=True)
        term, text, size = _terms(data, bounds)
        place = np.minimum(np.searchsorted(bases, term), len(bases) - 1)
        known = bases[place] == term
        count = np.bincount(text[known] * len(bases) + place[known], minlength=len(size) * len(bases))
        count = count.reshape(len(size), len(bases))[:, base]
        votes[:, : len(voters)] = _fires(count, size[:, None], _SHARES[voters[:, 1]])
    return votes


def _find_voters(texts: DataFrame, most: int) -> np.ndarray:
    """The voters that mark toxic texts best, from rows ``(text, toxic)``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text", 1 << 20):
            term, text, size = _terms(*flat(batch.column("text")))
            # One entry for each term of each text, with its number of occurrences.
            _, at, count = np.unique(term * 0x5851F42D4C957F2D + text, return_index=True, return_counts=True)
            toxic = batch.column("toxic").to_numpy(zero_copy_only=False) == 1
            for share in range(len(_SHARES)):
                own = at[_fires(count, size[text[at]], _SHARES[share])]
                found, place = np.unique(term[own], return_inverse=True)
                bad = np.bincount(place, weights=toxic[text[own]], minlength=len(found)).astype(np.int64)
                good = np.bincount(place, minlength=len(found)) - bad
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found), pa.array(np.full(len(found), share)), pa.array(bad), pa.array(good)],
                    ["term", "share", "bad", "good"],
                )

    total = texts.agg(F.count_if(F.col("toxic") == 1).alias("bad"), F.count_if(F.col("toxic") == 0).alias("good")).first()
    if not total.bad or not total.good:
        return np.zeros((0, 2), np.int64)
    odds = F.log((F.col("bad") + 0.5) / (total.bad + 1)) - F.log((F.col("good") + 0.5) / (total.good + 1))
    found = (
        texts.mapInArrow(lean(run), "term long, share long, bad long, good long")
        .groupBy("term", "share")
        .agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
        .where((F.col("bad") >= max(3, total.bad // 100)) & (odds > 2))
        .orderBy((odds * F.col("bad")).desc(), "term", "share")
        .limit(most)
    )
    return np.array(found.select("term", "share").collect(), np.int64).reshape(-1, 2)


def label_posteriors(votes: np.ndarray, given: np.ndarray, trust: float = 0.95, rounds: int = 20) -> np.ndarray:
    """How likely each text is toxic, by expectation and maximisation over the votes.

    The ``given`` labels count as one more voter, right in a share ``trust`` of cases. A voter that does
    not fire abstains: it says nothing about texts that are toxic in another way or language. Its
    evidence is weighed by how little it repeats other voters among toxic texts.
    """
    votes = votes.astype(float)
    stated = np.where(given, 1, -1) * np.log(trust / (1 - trust))
    likely = np.where(given, trust, 1 - trust)
    for _ in range(rounds):
        on_bad = (likely @ votes + 0.5) / (likely.sum() + 1)
        on_good = ((1 - likely) @ votes + 0.5) / ((1 - likely).sum() + 1)
        rest = (votes - on_bad) * np.sqrt(likely)[:, None]
        spread = np.sqrt((rest**2).sum(0) + 1e-9)
        repeats = np.clip((rest.T @ rest) / np.outer(spread, spread), 0, 1)
        np.fill_diagonal(repeats, 1)
        weight = 1 / (repeats * (repeats > 0.2)).sum(1)
        evidence = votes @ (weight * np.log(on_bad / on_good)) + stated
        likely = 1 / (1 + np.exp(-np.clip(evidence, -30, 30)))
    return likely


def _fit_linear(votes: np.ndarray, target: np.ndarray, rounds: int = 25, ridge: float = 0.1) -> tuple[np.ndarray, float]:
    """Logistic regression on soft labels by Newton's method."""
    x = np.column_stack((votes.astype(float), np.ones(len(votes))))
    keep = np.full(x.shape[1], ridge)
    weight = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ weight, -30, 30)))
        slope = x.T @ (target - p) - keep * weight
        weight += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(keep), slope)
    return weight[:-1], float(weight[-1])


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample: int = 20_000, most_voters: int = 200) -> ToxicityModel:
    """A model from ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    At most ``sample`` labelled rows are used, chosen by the hash of their id. Texts that repeat count
    once. Rows with a null label are left out; without labels of both kinds, only patterns vote.
    """
    chosen = labels.where("toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(sample)  # bounds what is broadcast
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(chosen), "doc_id")
    texts = stored(texts.dropDuplicates(["text"]).select("text", "toxic"), "toxicity-sample")
    voters = _find_voters(texts, most_voters)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text", 1 << 20):
            votes = np.packbits(_votes(batch, voters), axis=1)
            yield pa.RecordBatch.from_arrays(
                [pa.array([v.tobytes() for v in votes], pa.binary()), batch.column("toxic")], ["votes", "toxic"]
            )

    rows = texts.mapInArrow(lean(run), "votes binary, toxic int").collect()
    if not rows:
        return ToxicityModel(voters, np.zeros(len(voters) + _PATTERNS), -3.0)
    votes = np.unpackbits(np.frombuffer(b"".join(r.votes for r in rows), np.uint8).reshape(len(rows), -1), axis=1)
    votes = votes[:, : len(voters) + _PATTERNS]
    weights, bias = _fit_linear(votes, label_posteriors(votes, np.array([r.toxic == 1 for r in rows])))
    return ToxicityModel(voters, weights, bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``toxicity``, from 0 to 1; a null text is scored as an empty one."""
    column = "toxicity"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text", 1 << 20):
            score = 1 / (1 + np.exp(-np.clip(_votes(batch, model.voters) @ model.weights + model.bias, -30, 30)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(score)], [*batch.schema.names, column])

    docs = docs.drop(column)
    return docs.mapInArrow(lean(run), schema_with(docs, column, "double"))
