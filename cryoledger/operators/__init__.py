"""Reusable DataFrame operators."""

from cryoledger.operators.cast import cast_by_dictionary, resolve_dictionary
from cryoledger.operators.grid import running_total, zero_filled_grid
from cryoledger.operators.skew import dealt_join, ordered_join, spread_join

__all__ = [
    "cast_by_dictionary",
    "resolve_dictionary",
    "running_total",
    "dealt_join",
    "ordered_join",
    "spread_join",
    "zero_filled_grid",
]
