"""Zero-filled period x series grids and running totals over them.

A report curve has a value for every observed period and every observed series, zero where a
series has nothing in a period. The heavy work (counting the rows of a large table per period
and series) happens before these operators run; the grid itself is small, bounded by the
calendar and the code books.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def zero_filled_grid(counts: DataFrame, row_keys: Sequence[str], series_keys: Sequence[str], value: str) -> DataFrame:
    """Give every series a row at every row key, with ``value`` 0 where it has none.

    ``counts`` holds observed ``(row_keys, series_keys, value)`` cells; cells found twice are added up.
    Row keys are those present in ``counts``; so are series. Each pair of both gets a cell of 0, to
    which the observed ones are added.
    """
    counts = counts.checkpoint(eager=True)
    kind = counts.schema[value].dataType
    empty = counts.select(*row_keys).distinct().crossJoin(counts.select(*series_keys).distinct()).withColumn(value, F.lit(0).cast(kind))
    cells = empty.unionByName(counts.select(*row_keys, *series_keys, value)).groupBy(*row_keys, *series_keys)
    return cells.agg(F.sum(value).cast(kind).alias(value))


def running_total(
    df: DataFrame,
    series_keys: Sequence[str],
    order_keys: Sequence[str],
    value: str,
    out: str,
) -> DataFrame:
    """Add ``out``, the running sum of ``value`` within each series in ``order_keys`` order."""
    window = (
        Window.partitionBy(*series_keys)
        .orderBy(*order_keys)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return df.withColumn(out, F.sum(value).over(window))
