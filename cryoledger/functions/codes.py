"""Decoding of numeric tracker codes into labels."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def code_text(code: Column) -> Column:
    """A numeric code as text: ``9.0`` gives ``"9"``, ``1.5`` gives ``"1.5"``, null stays null."""
    return F.when(code == F.rint(code), F.format_string("%.0f", code.cast("double"))).otherwise(code.cast("string"))


def decode(code: Column, labels: Mapping[int, str]) -> Column:
    """Replace each known code by its label; an unknown code becomes its text, null stays null."""
    out = None
    for value, label in labels.items():
        test = code == F.lit(value)
        out = F.when(test, F.lit(label)) if out is None else out.when(test, F.lit(label))
    if out is None:
        return code_text(code)
    return out.otherwise(code_text(code))
