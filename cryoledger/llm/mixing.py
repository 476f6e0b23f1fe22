"""Logistic mixing of several guesses of one bit, learned online or from counts."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

CONSTANT = 0.3  # a guess that is always the same
LEVELS = 33  # of odds, in steps of one half


def guesses(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """The logarithmic odds that counts of zeros and ones give to a one."""
    return np.log((ones + 0.2) / (zeros + 0.2))


def chance(odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(odds, -16, 16)))


def mix(odds: np.ndarray, weights: np.ndarray, gate: np.ndarray) -> np.ndarray:
    """The predictors' guesses and a constant, weighted by the gate's weights."""
    mixed = weights[gate, -1] * CONSTANT
    for k, row in enumerate(odds):
        mixed += weights[:, k][gate] * row
    return mixed


def refining_level(odds: np.ndarray) -> np.ndarray:
    """The column of the refining table that mixed odds fall into, from 0 to 32."""
    return np.clip(np.rint(odds * 2), -16, 16).astype(np.int64) + 16


def bit_chances(found: np.ndarray, gate: np.ndarray, weights: np.ndarray, refined: np.ndarray) -> np.ndarray:
    """How likely a one follows the predictors' guesses ``found``."""
    odds = mix(found, weights, gate)
    return (chance(odds) + refined[gate, refining_level(odds)]) / 2


def fit_weights(found: np.ndarray, gate: np.ndarray, zeros: np.ndarray, ones: np.ndarray, gates: int) -> tuple[np.ndarray, np.ndarray]:
    """Mixing weights and refining table by gate, from how often zeros and ones followed each combination of guesses.

    The weights are the likeliest ones, found by Newton's method; a gate seen rarely stays near equal weights.
    """
    inputs = np.vstack([found, np.full(len(gate), CONSTANT)])
    weights = np.full((gates, len(inputs)), 0.3)
    add = lambda values: np.bincount(gate, weights=values, minlength=gates)
    for _ in range(30):
        one = chance(mix(found, weights, gate))
        error, bend = ones - (zeros + ones) * one, (zeros + ones) * one * (1 - one)
        slope = np.stack([add(error * row) for row in inputs], axis=-1) - 20 * (weights - 0.3)
        curve = np.stack([np.stack([add(bend * a * b) for b in inputs], axis=-1) for a in inputs], axis=-1)
        step = np.clip(np.linalg.solve(curve + 20 * np.eye(len(inputs)), slope[..., None])[..., 0], -0.25, 0.25)
        weights += step
        if np.abs(step).max() < 1e-4:
            break
    place = gate * LEVELS + refining_level(mix(found, weights, gate))
    count = lambda values: np.bincount(place, weights=values, minlength=gates * LEVELS).reshape(gates, LEVELS)
    return weights, (count(ones) + 20 * chance((np.arange(LEVELS) - LEVELS // 2) / 2)) / (count(zeros + ones) + 20)


class Mixer:
    """Mixing weights for each gate, and how often a one followed such mixed odds."""

    def __init__(self, gates: int, predictors: int, rate: float = 0.02) -> None:
        self.weights = np.full((gates, predictors + 1), 0.3)
        self._hits = np.tile(chance((np.arange(33) - 16) / 2) * 20, (gates, 1))
        self._seen = np.full((gates, 33), 20.0)
        self._rate = rate

    @property
    def refined(self) -> np.ndarray:
        return self._hits / self._seen

    def learn(self, bit: np.ndarray, counts: np.ndarray, gate_of: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> None:
        """Learn from bits and their contexts' ``counts`` of zeros and ones, each bit taken out first, as if it were new."""
        zeros, ones = np.maximum(counts[0] - (1 - bit), 0), np.maximum(counts[1] - bit, 0)
        found, gate = guesses(zeros, ones), gate_of(zeros, ones)
        odds = mix(found, self.weights, gate)
        error = bit - chance(odds)
        times = np.sqrt(np.maximum(np.bincount(gate, minlength=len(self.weights)), 1))
        for k, row in enumerate([*found, CONSTANT]):
            self.weights[:, k] += self._rate * np.bincount(gate, weights=error * row, minlength=len(times)) / times
        np.add.at(self._hits, (gate, refining_level(odds)), bit)
        np.add.at(self._seen, (gate, refining_level(odds)), 1)
