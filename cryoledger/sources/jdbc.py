"""Rows of a SQL query run on a remote database, through Spark's JDBC source.

The database parses, plans and runs the query; Spark receives the rows with the column names
the database reports. With ``partition_column`` and bounds the read is split into parallel
range queries instead of one cursor.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def jdbc_options(
    url: str,
    query: str,
    user: str | None = None,
    password: str | None = None,
    driver: str | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    fetch_size: int = 10_000,
    extra: Mapping[str, str] | None = None,
) -> dict[str, str]:
    """Options of the JDBC source for one query. Credentials come from the caller (a secret
    store or the job's configuration), never from a prompt."""
    options = {"url": url, "fetchsize": str(fetch_size)}
    if partition_column is None:
        options["query"] = query
    else:
        if None in (lower_bound, upper_bound, num_partitions):
            raise ValueError("a partitioned read needs lower_bound, upper_bound and num_partitions")
        options.update(
            dbtable=f"({query}) q",
            partitionColumn=partition_column,
            lowerBound=str(lower_bound),
            upperBound=str(upper_bound),
            numPartitions=str(num_partitions),
        )
    for key, value in (("user", user), ("password", password), ("driver", driver)):
        if value is not None:
            options[key] = value
    options.update(extra or {})
    return options


def read_sql(spark: SparkSession, url: str, query: str, **kwargs) -> DataFrame:
    """Run ``query`` on the database at ``url`` and return its rows."""
    return spark.read.format("jdbc").options(**jdbc_options(url, query, **kwargs)).load()
