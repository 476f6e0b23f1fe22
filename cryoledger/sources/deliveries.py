"""A delivery: the files that clinics and databases export, read as the raw tables of the curation jobs.

A delivery is one folder::

    identity/<feed>.csv      draws/<feed>.csv         one file, or folder of files, for each disease feed
    extracts/<name>.csv      dictionaries/<name>.csv  clinical extracts p, d, v, s and their dictionaries
    tracker/*.xlsx           a sheet for each clinic
    aliquots/*.xlsm          a sheet for each freezer box; the availability note has no header
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cryoledger import codebooks as cb
from cryoledger.operators import union_by_name
from cryoledger.sources.csv_feeds import read_csv_feed, read_csv_feeds
from cryoledger.sources.workbooks import read_workbooks

# The headers that the exports carry, and the raw tables' names for them.
IDENTITY_HEADERS = {"PID": "pid", "MRN": "mrn", "FirstName": "first_name", "LastName": "last_name"}
DRAW_HEADERS = {"PID": "pid", "VID": "vid", "SpID": "spid", "CollectionDate": "collection_date", "ProcType": "proc_type"}
TRACKER_HEADERS = {
    "PID": "pid",
    "FirstName": "first_name",
    "LastName": "last_name",
    "InitialVisit": "initial_visit",
    "CancerType": "cancer_type",
    "ConsentToBiorepository": "consent_biobank",
    "ConsentToBlood": "consent_blood",
    "MostRecentBlood": "most_recent_blood",
    "MedicalOncologist": "oncologist",
    "ConsentedBy": "consented_by",
}
ALIQUOT_HEADERS = {
    "PID": "pid",
    "SpecimenID": "specimen_id",
    "DiseaseDB": "disease_db",
    "CollectionDate": "collection_date",
    "ProcessingType": "processing_type",
    "Volume(mL)": "volume_ml",
    "DrawTime": "draw_time",
    "FreezeTime": "freeze_time",
    "Position": "position",
    "Processor": "processor",
    "Comment:": "comment",
}

_KINDS = {
    "pid": T.LongType(),
    "position": T.LongType(),
    "volume_ml": T.DoubleType(),
    **dict.fromkeys(("cancer_type", "consent_biobank", "consent_blood", "oncologist"), T.DoubleType()),
    **dict.fromkeys(("initial_visit", "most_recent_blood", "collection_date"), T.TimestampNTZType()),
}


def _schema(*columns: str) -> T.StructType:
    return T.StructType([T.StructField(c, _KINDS.get(c, T.StringType())) for c in columns])


def _feeds(spark: SparkSession, folder: str, headers: Mapping[str, str], feeds: Sequence[str]) -> DataFrame:
    """The files of all disease feeds with the columns of ``headers``, tagged with their feed."""
    tagged = [read_csv_feeds(spark, [f"{folder}/{feed}.csv"], {"PID": "bigint"}).withColumn("feed", F.lit(feed)) for feed in feeds]
    return union_by_name(tagged).select(*[F.col(h).alias(c) for h, c in headers.items()], "feed")


def _dictionary(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One extract's data dictionary with its entries numbered in file order."""
    entries = read_csv_feed(spark, f"{folder}/{name}.csv").coalesce(1)
    return entries.select(
        F.monotonically_increasing_id().alias("entry_no"), F.lit(name).alias("extract"), F.col("Field").alias("field"), "dtype"
    )


def read_delivery(
    spark: SparkSession, folder: str, feeds: Sequence[str] = tuple(cb.DISEASE_BY_FEED), extracts: Sequence[str] = ("p", "d", "v", "s")
) -> dict[str, DataFrame]:
    """The raw tables held by the files of one delivery, under the names that the curation jobs use."""
    folder = folder.rstrip("/")
    return {
        "id_feeds": _feeds(spark, f"{folder}/identity", IDENTITY_HEADERS, feeds),
        "draw_feeds": _feeds(spark, f"{folder}/draws", DRAW_HEADERS, feeds),
        "tracker_rows": read_workbooks(spark, f"{folder}/tracker", _schema(*TRACKER_HEADERS.values(), "sheet"), headers=TRACKER_HEADERS),
        "aliquot_rows": read_workbooks(
            spark,
            f"{folder}/aliquots",
            _schema(*ALIQUOT_HEADERS.values(), "status", "box"),
            sheet_column="box",
            blank_header="status",
            headers=ALIQUOT_HEADERS,
        ),
        **{f"extract_{name}": read_csv_feed(spark, f"{folder}/extracts/{name}.csv") for name in extracts},
        "dictionary_entries": union_by_name(_dictionary(spark, f"{folder}/dictionaries", name) for name in extracts),
    }
