"""Curation of raw feeds into typed tables: identity, enrolment, aliquots, draws, extracts.

Each builder is a function from raw DataFrames to a curated DataFrame; ``refresh`` writes
them all and publishes them as one snapshot, identity first because enrolment and aliquots join it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cryoledger import codebooks as cb
from cryoledger.functions import decode, parse_collection_date
from cryoledger.operators import cast_by_dictionary, resolve_dictionary, union_by_name
from cryoledger.operators.cast import latest_entries
from cryoledger.functions.types import spark_type_name
from cryoledger.sources.sinks import Folders, publish, read_table, snapshots, stage_table, table_folders

IDENTITY_COLUMNS = ("pid", "mrn", "first_name", "last_name", "db")
ENROLMENT_COLUMNS = (
    "pid", "mrn", "first_name", "last_name", "initial_visit", "cancer_type", "consent_biobank",
    "consent_blood", "most_recent_blood", "oncologist", "consented_by", "clinic",
)
ALIQUOT_COLUMNS = (
    "pid", "mrn", "first_name", "last_name", "specimen_id", "disease_db", "collection_date",
    "processing_type", "volume_ml", "draw_time", "freeze_time", "position", "box", "processor",
    "comment", "status",
)
DRAW_COLUMNS = ("pid", "visit_id", "specimen_id", "collection_date", "proc_type", "volume_drawn")
METASTASES_COLUMNS = ("pid", "met_site", "met_date", "laterality", "confirmed")
EXTRACTS = ("p", "d", "v", "s")


def decode_feed(feed, mapping: Mapping[str, str] = cb.DISEASE_BY_FEED):
    out = None
    for code, label in mapping.items():
        test = feed == F.lit(code)
        out = F.when(test, F.lit(label)) if out is None else out.when(test, F.lit(label))
    return out


def build_identity(id_feeds: DataFrame, feeds: Mapping[str, str] = cb.DISEASE_BY_FEED) -> DataFrame:
    """Tagged union of the identity feeds: one row per input row, nothing deduplicated.

    ``id_feeds`` holds every feed's rows with the feed code in ``feed``; ``db`` is its disease.
    """
    return id_feeds.select(
        F.col("pid").cast("bigint").alias("pid"),
        F.col("mrn").cast("string").alias("mrn"),
        F.col("first_name").cast("string").alias("first_name"),
        F.col("last_name").cast("string").alias("last_name"),
        decode_feed(F.col("feed"), feeds).alias("db"),
    )


def build_identity_from_feeds(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Identity from separately read feeds (``{feed code: frame}``), tagged and unioned by name."""
    tagged = [df.withColumn("feed", F.lit(code)) for code, df in feeds.items()]
    return build_identity(union_by_name(tagged))


def build_enrolment(
    tracker: DataFrame,
    identity: DataFrame,
    oncologists: Sequence[str] = cb.DEFAULT_ONCOLOGISTS,
) -> DataFrame:
    """Enrolment: tracker rows with a pid, codes decoded, and the MRN of every identity row.

    A pid held by two identity rows gives two enrolment rows; a pid absent from identity keeps
    its row with a null MRN. ``clinic`` is the tracker sheet.
    """
    rows = tracker.where(F.col("pid").isNotNull()).select(
        F.col("pid").cast("bigint").alias("pid"),
        "first_name",
        "last_name",
        F.col("initial_visit").cast("timestamp_ntz").alias("initial_visit"),
        decode(F.col("cancer_type"), cb.CANCER_TYPE).alias("cancer_type"),
        decode(F.col("consent_biobank"), cb.CONSENT_BIOBANK).alias("consent_biobank"),
        decode(F.col("consent_blood"), cb.CONSENT_BLOOD).alias("consent_blood"),
        F.col("most_recent_blood").cast("timestamp_ntz").alias("most_recent_blood"),
        decode(F.col("oncologist"), cb.oncologist_codes(oncologists)).alias("oncologist"),
        "consented_by",
        F.col("sheet").alias("clinic"),
    )
    mrns = identity.where(F.col("pid").isNotNull()).select("pid", "mrn")
    return rows.join(mrns, "pid", "left").select(*ENROLMENT_COLUMNS)


def build_aliquots(aliquot_rows: DataFrame, identity: DataFrame) -> DataFrame:
    """Aliquots with a pid, each joined to every identity row of its pid for MRN and names.

    Repeated aliquot rows stay; a pid missing from identity keeps its rows with null names.
    The skewed pid of a pooled reference material meets at most a few identity rows, so the
    join is split by adaptive skew handling (or broadcast when identity is small).
    """
    rows = aliquot_rows.where(F.col("pid").isNotNull())
    names = identity.where(F.col("pid").isNotNull()).select("pid", "mrn", "first_name", "last_name")
    return rows.join(names, "pid", "left").select(*ALIQUOT_COLUMNS)


def normalise_sample_type(proc_type, synonyms: Mapping[str, str] = cb.SAMPLE_SYNONYMS):
    """Merge exact spelling variants into one sample type; other text (and null) is kept."""
    out = None
    for name in sorted(set(synonyms.values())):
        variants = [v for v, n in synonyms.items() if n == name]
        test = proc_type.isin(*variants)
        out = F.when(test, F.lit(name)) if out is None else out.when(test, F.lit(name))
    return proc_type if out is None else out.otherwise(proc_type)


def volume_of(sample_type, volumes: Mapping[str, float] = cb.VOLUME_ML):
    """Millilitres drawn for a normalised sample type; unknown types and null give null."""
    out = None
    for name, ml in volumes.items():
        test = sample_type == F.lit(name)
        out = F.when(test, F.lit(float(ml))) if out is None else out.when(test, F.lit(float(ml)))
    return out.otherwise(F.lit(None).cast("double"))


def build_draws(
    draw_feeds: DataFrame,
    synonyms: Mapping[str, str] = cb.SAMPLE_SYNONYMS,
    volumes: Mapping[str, float] = cb.VOLUME_ML,
) -> DataFrame:
    """Dated draws with a parsed date, a normalised sample type and the volume drawn.

    Records without a collection date are not draws and are dropped; repeats are kept. This is
    a narrow, shuffle-free plan.
    """
    proc = normalise_sample_type(F.col("proc_type"), synonyms)
    return draw_feeds.where(F.col("collection_date").isNotNull()).select(
        F.col("pid").cast("bigint").alias("pid"),
        F.col("vid").alias("visit_id"),
        F.col("spid").alias("specimen_id"),
        parse_collection_date(F.col("collection_date")).alias("collection_date"),
        proc.alias("proc_type"),
        volume_of(proc, volumes).alias("volume_drawn"),
    )


def build_metastases(metastases: DataFrame | Sequence[DataFrame]) -> DataFrame:
    """Metastasis rows of all feeds, union by name; a column a feed lacks is null there.

    The feed is not kept. Values are passed through unchanged.
    """
    if isinstance(metastases, DataFrame):
        metastases = [metastases]
    rows = union_by_name(metastases)
    present = set(rows.columns)
    return rows.select(
        *[F.col(c) if c in present else F.lit(None).cast("string").alias(c) for c in METASTASES_COLUMNS]
    )


def dictionary_schema(entries: DataFrame) -> DataFrame:
    """Declared dtype and Spark type of every (extract, field); the later entry wins."""
    return latest_entries(entries).select(
        "extract", "field", "dtype", spark_type_name(F.col("dtype")).alias("spark_type")
    )


def build_extract(extract: DataFrame, entries: DataFrame, name: str) -> DataFrame:
    """Cast one text extract by the dictionary entries of ``name`` (p, d, v or s)."""
    return cast_by_dictionary(extract, resolve_dictionary(entries, name))


# Columns by which staff look patients up in the stored tables.
LOOKUP_COLUMNS = {"identity": ("pid", "mrn"), "aliquots": ("pid", "mrn"), "draws": ("pid",)}
CURATED_TABLES = ("identity", "enrolment", "aliquots", "draws", *(f"extract_{name}" for name in EXTRACTS))


def stage_curated(spark: SparkSession, raw: Mapping[str, DataFrame], root: str) -> dict[str, Folders]:
    """Write every curated table to new folders under ``root``, without publishing them.

    Identity is written first and read back, so enrolment and aliquots join what is stored.
    """
    staged = {}

    def stage(name: str, df: DataFrame) -> None:
        staged[name] = stage_table(df, root, name, LOOKUP_COLUMNS.get(name, ()))

    stage("identity", build_identity(raw["id_feeds"]))
    identity = spark.read.parquet(f"{root.rstrip('/')}/{staged['identity']['']}")
    stage("enrolment", build_enrolment(raw["tracker_rows"], identity).orderBy(F.col("initial_visit").asc_nulls_last()))
    stage("aliquots", build_aliquots(raw["aliquot_rows"], identity))
    stage("draws", build_draws(raw["draw_feeds"]))
    for name in EXTRACTS:
        stage(f"extract_{name}", build_extract(raw[f"extract_{name}"], raw["dictionary_entries"], name))
    return staged


def refresh_tables(spark: SparkSession, raw: Mapping[str, DataFrame], root: str) -> int:
    """Rebuild every curated table and publish them all in one step; returns the snapshot's number.

    A refresh that stops part-way leaves the old tables in use, and running it again does all of it.
    """
    return publish(spark, root, stage_curated(spark, raw, root))


def refresh(spark: SparkSession, raw: Mapping[str, DataFrame], root: str) -> DataFrame:
    """Rebuild every curated table under ``root`` as one snapshot and report its row counts."""
    snapshot = refresh_tables(spark, raw, root)
    counts = [(name, read_table(spark, root, name, snapshot).count()) for name in CURATED_TABLES]
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def filled_counts(spark: SparkSession, root: str, snapshot: int, tables: Sequence[str] = CURATED_TABLES) -> DataFrame:
    """``(table_name, column_name, row_count, filled_count)`` for each column; one pass over each table."""
    out = []
    for name in tables:
        df = read_table(spark, root, name, snapshot)
        rows, *filled = df.agg(F.count(F.lit(1)), *[F.count(F.col(c)) for c in df.columns]).first()
        out += [(name, column, rows, n) for column, n in zip(df.columns, filled, strict=True)]
    return spark.createDataFrame(out, "table_name string, column_name string, row_count bigint, filled_count bigint")


def row_counts(before: DataFrame | None, after: DataFrame) -> DataFrame:
    """How often each distinct row is found before (``_old``) and after (``_new``).

    Rows go by two 64-bit hashes, so tasks exchange these and not the rows.
    """
    one = lambda df, old, new: df.select("*", F.lit(old).alias("_old"), F.lit(new).alias("_new"))
    both = one(after, 0, 1) if before is None else one(before, 1, 0).unionByName(one(after, 0, 1))
    # Hashes pass over nulls, so they also take in which columns are null.
    nulls = F.concat(*[F.when(F.col(c).isNull(), "1").otherwise("0") for c in after.columns])
    marks = [F.xxhash64(F.lit(seed), nulls, *after.columns).alias(f"_mark{seed}") for seed in (0, 1)]
    return both.select(*marks, "_old", "_new").groupBy("_mark0", "_mark1").agg(F.sum("_old").alias("_old"), F.sum("_new").alias("_new"))


def table_changes(before: DataFrame | None, after: DataFrame) -> tuple[int, int, int, int]:
    """Rows before and after, and the rows added and removed between them.

    Rows are compared on all columns, nulls being equal, and by number: a row found twice before and
    five times after counts as three added.
    """
    more = lambda a, b: F.sum(F.greatest(F.col(a) - F.col(b), F.lit(0)))
    totals = row_counts(before, after).agg(F.sum("_old"), F.sum("_new"), more("_new", "_old"), more("_old", "_new")).first()
    return tuple(n or 0 for n in totals)


def refresh_with_changes(spark: SparkSession, raw: Mapping[str, DataFrame], root: str) -> DataFrame:
    """Rebuild every curated table as one snapshot and report what changed since the one before it.

    ``(table_name, rows_before, rows_after, rows_added, rows_removed)``; a table that was not stored
    before counts as empty.
    """
    old = max(snapshots(spark, root), default=0)
    new = refresh_tables(spark, raw, root)
    changes = []
    for name in CURATED_TABLES:
        before = read_table(spark, root, name, old) if old and table_folders(spark, root, name, old) else None
        changes.append((name, *table_changes(before, read_table(spark, root, name, new))))
    return spark.createDataFrame(changes, "table_name string, rows_before bigint, rows_after bigint, rows_added bigint, rows_removed bigint")
