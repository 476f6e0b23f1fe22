"""Column expressions shared by the jobs. All are built-in Spark expressions (JVM side)."""

from cryoledger.functions.codes import code_text, decode
from cryoledger.functions.dates import as_of_timestamp, lookback_start, month_end, parse_collection_date
from cryoledger.functions.types import spark_type_for, spark_type_name

__all__ = [
    "as_of_timestamp",
    "code_text",
    "decode",
    "lookback_start",
    "month_end",
    "parse_collection_date",
    "spark_type_for",
    "spark_type_name",
]
