"""Mapping of data-dictionary dtypes (pandas names) to Spark types."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# dtype prefix -> Spark type name, tried in order.
PREFIX_TYPES = (
    ("int", "bigint"),
    ("float", "double"),
    ("bool", "boolean"),
    ("datetime64", "timestamp_ntz"),
)
# dtypes stored as text.
TEXT_DTYPES = ("object", "str", "category")

_SPARK_TYPES = {
    "bigint": T.LongType(),
    "double": T.DoubleType(),
    "boolean": T.BooleanType(),
    "timestamp_ntz": T.TimestampNTZType(),
    "string": T.StringType(),
}


def spark_type_for(dtype: str) -> str:
    """Spark type name of a dictionary dtype; an unknown dtype raises ``ValueError``."""
    for prefix, name in PREFIX_TYPES:
        if dtype.startswith(prefix):
            return name
    if dtype in TEXT_DTYPES:
        return "string"
    raise ValueError(f"unknown dictionary dtype: {dtype!r}")


def spark_data_type(dtype: str) -> T.DataType:
    """Spark ``DataType`` of a dictionary dtype."""
    return _SPARK_TYPES[spark_type_for(dtype)]


def spark_type_name(dtype: Column) -> Column:
    """The same mapping as a column expression; an unknown dtype fails the job."""
    out = None
    for prefix, name in PREFIX_TYPES:
        test = dtype.startswith(prefix)
        out = F.when(test, F.lit(name)) if out is None else out.when(test, F.lit(name))
    out = out.when(dtype.isin(*TEXT_DTYPES), F.lit("string"))
    return out.otherwise(F.raise_error(F.concat(F.lit("unknown dictionary dtype: "), dtype)))
