"""Stored tables as Parquet folders, published together in numbered snapshots.

Rows are first written to a new folder that no reader looks at. Publishing then adds one small file,
``<root>/_snapshots/<number>.json``, which names the folders that make up every table. Readers follow
the newest of these files, so they see all tables of a refresh change at once or not at all, and a
job that stops half-way leaves the tables as they were. Numbers follow each other whatever the
writers' clocks say; of two writers that reach for the same number one tries again with the next.

A table can be stored in parts, one for each value of a column, which are then replaced one by one.
Older folders are kept, so earlier snapshots can still be read and compared. Removing them is left
to the storage's retention rules.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_MARKER = "_SUCCESS"
_PART = "_part"

#: The folders of a table by part; a table that isn't cut into parts has one, under "".
Folders = dict[str, str]


class TableChanged(RuntimeError):
    """Another writer has replaced a table since it was read."""


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _children(spark: SparkSession, folder: str) -> list[str]:
    fs, hpath = _fs(spark, folder)
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath)) if fs.exists(hpath) else []


def committed_children(spark: SparkSession, folder: str) -> list[str]:
    """The names of the completely written folders within ``folder``, in order."""
    return [name for name in _children(spark, folder) if _MARKER in _children(spark, f"{folder}/{name}")]


def committed_versions(spark: SparkSession, table_dir: str) -> list[str]:
    """All completely written folders of a table, oldest first, whether published or not."""
    folder = table_dir.rstrip("/")
    return [f"{folder}/{name}" for name in committed_children(spark, folder) if name.startswith("v=")]


# ---------------------------------------------------------------------------- snapshots


def snapshots(spark: SparkSession, root: str) -> list[int]:
    """The numbers of all snapshots under ``root``, oldest first."""
    names = _children(spark, f"{root.rstrip('/')}/_snapshots")
    return [int(name[:-5]) for name in names if name.endswith(".json") and name[:-5].isdigit()]


def _manifest(spark: SparkSession, root: str, number: int) -> dict[str, Folders]:
    fs, path = _fs(spark, f"{root.rstrip('/')}/_snapshots/{number:012d}.json")
    stream = fs.open(path)
    try:
        return json.loads(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def _claim(spark: SparkSession, root: str, number: int, tables: Mapping[str, Folders]) -> bool:
    """Make ``tables`` the snapshot of this number, unless another writer has taken the number."""
    jvm, folder = spark.sparkContext._jvm, f"{root.rstrip('/')}/_snapshots"
    fs, draft = _fs(spark, f"{folder}/.draft-{uuid.uuid4().hex}")
    out = fs.create(draft, False)
    out.write(bytearray(json.dumps(tables, indent=1, sort_keys=True).encode()))
    out.close()
    plain = spark.sparkContext._gateway.new_array(getattr(jvm.org.apache.hadoop.fs, "Options$Rename"), 0)
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(draft.toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    target = jvm.org.apache.hadoop.fs.Path(f"{folder}/{number:012d}.json")
    try:
        context.rename(fs.makeQualified(draft), fs.makeQualified(target), plain)
    except Exception:
        fs.delete(draft, False)
        if fs.exists(target):
            return False
        raise
    return True


def publish(
    spark: SparkSession,
    root: str,
    tables: Mapping[str, Folders],
    parts: Mapping[str, Sequence[str]] | None = None,
    read_at: int | None = None,
) -> int:
    """Publish written tables in one step and return the snapshot's number.

    Tables not named stay as they are. For a table in ``parts`` only the listed parts are replaced, or
    removed if nothing was written for them. With ``read_at``, the snapshot that the new rows were
    derived from, ``TableChanged`` is raised if a table has been replaced since.
    """
    while True:
        number = max(snapshots(spark, root), default=0)
        current = _manifest(spark, root, number) if number else {}
        if read_at is not None and number != read_at:
            base = _manifest(spark, root, read_at) if read_at else {}
            if changed := [t for t in tables if current.get(t) != base.get(t)]:
                raise TableChanged(f"replaced meanwhile: {changed}")
        new = dict(current)
        for table, folders in tables.items():
            kept = {}
            if parts and table in parts:
                kept = {part: path for part, path in current.get(table, {}).items() if part not in parts[table]}
            new[table] = {part: path for part, path in (kept | folders).items() if part or len(kept | folders) == 1}
        if _claim(spark, root, number + 1, new):
            return number + 1


# ---------------------------------------------------------------------------- writing


def stage_table(df: DataFrame, root: str, table: str, lookup_by: Sequence[str] = (), part_by: str | None = None) -> Folders:
    """Write ``df`` to a new folder that no reader sees before it is published.

    With ``lookup_by``, rows are sorted within each file by the first of these columns and each gets
    Bloom filters, so that a search for single values skips most of the table. ``part_by`` cuts the
    table into one part for each value of that column; there should be few.
    """
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d%H%M%S%f")
    name = f"{table}/v={stamp}-{uuid.uuid4().hex[:8]}"
    path = f"{root.rstrip('/')}/{name}"
    if lookup_by:
        df = df.sortWithinPartitions(lookup_by[0])
    if part_by:
        df = df.withColumn(_PART, F.col(part_by).cast("string"))
    writer = df.write.mode("errorifexists")
    for column in lookup_by:
        writer = writer.option(f"parquet.bloom.filter.enabled#{column}", "true").option("parquet.bloom.filter.adaptive.enabled", "true")
    if not part_by:
        writer.parquet(path)
        return {"": name}
    writer.partitionBy(_PART).parquet(path)
    found = [folder for folder in _children(df.sparkSession, path) if folder.startswith(f"{_PART}=")]
    if found:
        return {unquote(folder.removeprefix(f"{_PART}=")): f"{name}/{folder}" for folder in found}
    df.drop(_PART).limit(0).write.parquet(f"{path}/empty")
    return {"": f"{name}/empty"}


def write_table(df: DataFrame, root: str, table: str, lookup_by: Sequence[str] = (), read_at: int | None = None) -> str:
    """Write ``df`` as the new version of ``table`` under ``root`` and publish it; returns its folder."""
    folders = stage_table(df, root, table, lookup_by)
    publish(df.sparkSession, root, {table: folders}, read_at=read_at)
    return f"{root.rstrip('/')}/{folders['']}"


def write_parts(df: DataFrame, root: str, table: str, part_by: str, only: Sequence[str] | None = None) -> int:
    """Replace ``table``, stored in one part for each value of ``part_by``; returns the snapshot's number.

    With ``only``, just these parts are replaced and all others stay untouched; rows of other values
    are not written.
    """
    if only is not None:
        df = df.where(F.col(part_by).cast("string").isin(list(only)))
    folders = stage_table(df, root, table, part_by=part_by)
    return publish(df.sparkSession, root, {table: folders}, parts=None if only is None else {table: list(only)})


# ---------------------------------------------------------------------------- reading


def table_folders(spark: SparkSession, root: str, table: str, snapshot: int | None = None) -> list[str]:
    """The folders that hold ``table`` in a snapshot, by default the newest; none if it isn't there."""
    number = max(snapshots(spark, root), default=0) if snapshot is None else snapshot
    folders = _manifest(spark, root, number).get(table, {}) if number else {}
    return [f"{root.rstrip('/')}/{name}" for name in folders.values()]


def read_table(spark: SparkSession, root: str, table: str, snapshot: int | None = None) -> DataFrame:
    """``table`` as of a snapshot, by default the newest."""
    folders = table_folders(spark, root, table, snapshot)
    if not folders:
        raise FileNotFoundError(f"no table {table!r} under {root}")
    return spark.read.parquet(*folders)


def has_table(spark: SparkSession, root: str, table: str) -> bool:
    return bool(table_folders(spark, root, table))
