"""Reviews of patients and their samples: histories, consent, drawn volume and handling times.

Large tables are reduced to one row per patient, visit or calendar day before they meet, so
material that holds a large share of all rows costs no task more than others.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cryoledger import codebooks as cb
from cryoledger.functions import decode, is_available
from cryoledger.plans.curate import decode_feed
from cryoledger.plans.lookup import SLOT, requested_pids, roster_names


def metastasis_by_disease(metastases_rows: DataFrame) -> DataFrame:
    """Confirmed metastases and their patients per disease and site, whatever the site's case."""
    return (
        metastases_rows.where(F.col("confirmed") == "Y")
        .groupBy(decode_feed(F.col("feed")).alias("disease"), F.lower("met_site").alias("site"))
        .agg(F.count(F.lit(1)).alias("n_metastases"), F.countDistinct("pid").alias("n_patients"))
    )


def visit_timeline(visits: DataFrame, other_visits: DataFrame, draws: DataFrame) -> DataFrame:
    """Recorded visits and the visits that only draws name, with the specimens drawn at each.

    A visit in both visit tables is described by ``visits``. Rows are ordered by patient and time.
    """

    def recorded(df: DataFrame, rank: int) -> DataFrame:
        visit = F.struct(F.lit(rank).alias("rank"), "visit_date", "visit_type")
        return df.select("pid", F.col("vid").alias("visit_id"), visit.alias("visit"))

    drawn = draws.select("pid", "visit_id", "specimen_id", "collection_date")
    rows = recorded(visits, 0).unionByName(recorded(other_visits, 1)).unionByName(drawn, allowMissingColumns=True)
    found = rows.groupBy("pid", "visit_id").agg(
        F.min("visit").alias("visit"),
        F.countDistinct("specimen_id").alias("n_draws"),
        F.min("collection_date").alias("first_draw"),
    )
    return found.select(
        "pid",
        "visit_id",
        F.col("visit").isNotNull().alias("recorded"),
        "visit.visit_date",
        "visit.visit_type",
        "n_draws",
        "first_draw",
    ).orderBy("pid", F.coalesce("visit_date", "first_draw"), "visit_id")


def samples_without_consent(aliquot_rows: DataFrame, tracker: DataFrame) -> DataFrame:
    """Patients with stored aliquots but no biobank consent in any clinic's sheet."""
    stored = (
        aliquot_rows.where(F.col("pid").isNotNull())
        .groupBy("pid")
        .agg(F.countDistinct(*SLOT).alias("n_aliquots"), F.max("collection_date").cast("timestamp_ntz").alias("last_collected"))
    )
    label = decode(F.col("consent_biobank"), cb.CONSENT_BIOBANK)
    consents = tracker.select("pid", label.alias("consent")).groupBy("pid").agg(F.array_sort(F.collect_set("consent")).alias("labels"))
    return (
        stored.join(consents, "pid", "left")
        .where(~F.coalesce(F.array_contains("labels", cb.CONSENTED), F.lit(False)))
        .select("pid", F.nullif(F.array_join("labels", ", "), F.lit("")).alias("consents"), "n_aliquots", "last_collected")
    )


def peak_volume_by_patient(draws: DataFrame, days: int = cb.VOLUME_LOOKBACK_DAYS) -> DataFrame:
    """The greatest volume drawn from each patient in any ``days`` days and the day after them.

    Volumes are added up by calendar day first, so the moving sum reads a row per day, not per draw.
    """
    day = F.unix_date(F.to_date("collection_date"))
    daily = (
        draws.where(F.col("volume_drawn").isNotNull())
        .dropDuplicates(["specimen_id"])
        .groupBy("pid", day.alias("day"))
        .agg(F.sum("volume_drawn").alias("volume"))
    )
    recent = Window.partitionBy("pid").orderBy("day").rangeBetween(-days, Window.currentRow)
    moving = daily.select("pid", F.struct(F.sum("volume").over(recent).alias("volume"), (-F.col("day")).alias("before")).alias("peak"))
    return moving.groupBy("pid").agg(F.max("peak").alias("peak")).select(
        "pid", F.col("peak.volume").alias("peak_volume"), F.date_from_unix_date(-F.col("peak.before")).alias("peak_day")
    )


def freeze_delay_by_processor(aliquot_rows: DataFrame) -> DataFrame:
    """Minutes from draw to freezing per sample type and processor; times past midnight wrap.

    There are at most 1,440 different delays, which bounds what the exact median keeps per group.
    """

    def minutes(clock: str) -> Column:
        return F.substring_index(clock, ":", 1).cast("long") * 60 + F.substring_index(clock, ":", -1).cast("long")

    delay = F.pmod(minutes("freeze_time") - minutes("draw_time"), F.lit(1440))
    timed = aliquot_rows.where(F.col("draw_time").isNotNull() & F.col("freeze_time").isNotNull()).dropDuplicates(list(SLOT))
    return timed.groupBy("processing_type", "processor").agg(
        F.count(F.lit(1)).alias("n_aliquots"), F.median(delay).alias("median_minutes"), F.max(delay).alias("max_minutes")
    )


def annotated_specimens(draws: DataFrame, patients: DataFrame, diagnoses: DataFrame, metastases: DataFrame) -> DataFrame:
    """Each drawn specimen with its patient's sex, age, latest diagnosis and spread at that time.

    Collection times and diagnoses of a patient are put in one order, in which each time takes the
    diagnosis before it; no specimen is paired with every diagnosis.
    """
    specimens = draws.select("specimen_id", "pid", "collection_date", "proc_type").dropDuplicates(["specimen_id"])
    times = specimens.select("pid", F.col("collection_date").alias("at")).distinct()
    known = diagnoses.where(F.col("dx_date").isNotNull()).select(
        "pid", F.col("dx_date").alias("at"), "dx_seq", F.struct("stage", "gleason").alias("diagnosis")
    )
    so_far = Window.partitionBy("pid").orderBy("at", F.col("dx_seq").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    state = (
        times.unionByName(known, allowMissingColumns=True)
        .select("pid", F.col("at").alias("collection_date"), "dx_seq", F.last("diagnosis", ignorenulls=True).over(so_far).alias("diagnosis"))
        .where(F.col("dx_seq").isNull())
        .drop("dx_seq")
    )
    spread = metastases.where("confirmed = 'Y'").groupBy("pid").agg(F.min(F.to_date("met_date")).alias("first_met"))
    born, taken = F.col("birth_date"), F.col("collection_date")
    before_birthday = F.month(taken) * 100 + F.day(taken) < F.month(born) * 100 + F.day(born)
    return (
        specimens.join(state, ["pid", "collection_date"], "left")
        .join(patients.select("pid", "sex", "birth_date"), "pid", "left")
        .join(spread, "pid", "left")
        .select(
            "specimen_id",
            "pid",
            "collection_date",
            "proc_type",
            "sex",
            (F.year(taken) - F.year(born) - before_birthday.cast("int")).alias("age"),
            "diagnosis.stage",
            "diagnosis.gleason",
            F.coalesce(F.col("first_met") <= F.to_date(taken), F.lit(False)).alias("metastatic"),
        )
    )


def patient_timeline(
    enrolment: DataFrame, draws: DataFrame, diagnoses: DataFrame, visits: DataFrame, metastases: DataFrame
) -> DataFrame:
    """Every distinct dated event ``(pid, event_time, event, detail)``, ordered by patient and time."""
    sources = (
        ("enrolled", enrolment, "initial_visit", "clinic"),
        ("draw", draws, "collection_date", "proc_type"),
        ("diagnosis", diagnoses, "dx_date", "stage"),
        ("visit", visits, "visit_date", "visit_type"),
        ("metastasis", metastases, "met_date", "met_site"),
    )
    events = [
        df.select("pid", F.col(time).cast("timestamp_ntz").alias("event_time"), F.lit(event).alias("event"), F.col(detail).alias("detail"))
        for event, df, time, detail in sources
    ]
    dated = reduce(DataFrame.unionByName, events).where("pid is not null and event_time is not null")
    return dated.distinct().orderBy("pid", "event_time", "event", "detail")


def requests_fulfilment(requests: DataFrame, identity: DataFrame, aliquots: DataFrame) -> DataFrame:
    """Stored and still available aliquots of the patients that each lookup request names.

    Aliquots are counted per patient before the requests join.
    """
    available = is_available(F.col("status"))
    held = (
        aliquots.select("pid", *SLOT, "status", "volume_ml")
        .dropDuplicates(list(SLOT))
        .groupBy("pid")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(available).alias("n_free"),
            F.sum(F.when(available, F.col("volume_ml"))).alias("volume"),
        )
    )
    per_request = requested_pids(requests, identity).join(held, "pid").groupBy("request_id").agg(
        F.sum("n").alias("n"), F.sum("n_free").alias("n_free"), F.sum("volume").alias("volume_available")
    )
    count = lambda name: F.coalesce(name, F.lit(0)).cast("bigint")
    return requests.select("request_id").distinct().join(per_request, "request_id", "left").select(
        "request_id", count("n").alias("n_aliquots"), count("n_free").alias("n_available"), "volume_available"
    )


def roster_name_suggestions(rosters: DataFrame, tracker: DataFrame) -> DataFrame:
    """Enrolled patients whose name is at most one character off a roster name nobody has.

    Two names are that close only if they agree after at most one character is left out of each.
    So names meet by those shortened forms, and are then compared; distinct names are matched once.
    """
    clean = F.trim(F.regexp_replace(F.lower(F.concat_ws(" ", "first_name", "last_name")), "[ \t\r]+", " "))
    enrolled = tracker.where("pid is not null and first_name is not null and last_name is not null")
    open_lines = (
        roster_names(rosters)
        .join(enrolled.select("first_name", "last_name").distinct(), ["first_name", "last_name"], "left_anti")
        .select("roster_id", "line_no", clean.alias("wanted"))
        .where("wanted <> ''")
    )
    people = enrolled.select("pid", clean.alias("name")).distinct()

    def forms(df: DataFrame, name: str) -> DataFrame:
        text = F.col(name)
        shorter = F.transform(
            F.sequence(F.lit(1), F.greatest(F.length(text), F.lit(1))), lambda i: F.concat(text.substr(F.lit(1), i - 1), text.substr(i + 1, F.length(text)))
        )
        return df.select(name).distinct().select(name, F.explode(F.array_distinct(F.array_append(shorter, text))).alias("form"))

    distance = F.levenshtein("wanted", "name")
    near = forms(open_lines, "wanted").join(forms(people, "name"), "form").where(distance <= 1).select("wanted", "name", distance.alias("distance")).distinct()
    return open_lines.join(near, "wanted").join(people, "name").select("roster_id", "line_no", "pid", "name", "distance")
