"""Patient features tied to a time: recent activity, and counts as they stood
when a label was taken."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyforge.operators.features import COUNT_COLUMNS, PATIENT_COUNTS, time_without_zone
from tallyforge.sources.raw import EVENT_TIME, PATIENT_KEY

FIRST_VERSION = "2013-01-01 00:00:00"
LAST_VERSION = "2027-01-01 00:00:00"


def recent_activity(patients: DataFrame, encounters: DataFrame, medications: DataFrame, cutoff) -> DataFrame:
    """One row per patient: visits and their cost in the last 90 and 365 days
    before ``cutoff``, days since the latest visit, and medication still taken.

    Activity that starts at or after ``cutoff`` does not count. Each activity
    table is reduced to one row per patient before the joins."""
    at = time_without_zone(cutoff)
    recent = {days: F.col("Start") >= at - F.expr(f"INTERVAL '{days}' DAY") for days in (90, 365)}
    emergency = F.col("EncounterClass").rlike(r"(?i)^\s*emergency\s*$")
    visits = encounters.where((F.col("Start") < at) & F.col("Patient").isNotNull()).groupBy("Patient").agg(
        F.count_if(recent[90]).alias("VisitCount90"),
        F.count_if(recent[365]).alias("VisitCount365"),
        F.count_if(recent[365] & emergency).alias("EmergencyCount365"),
        F.sum(F.when(recent[365], F.col("Total_Claim_Cost"))).alias("VisitCost365"),
        F.max("Start").alias("LastVisit"),
    )
    taken = (F.col("Start") < at) & (F.col("Stop").isNull() | (F.col("Stop") > at)) & F.col("Patient").isNotNull()
    medication = medications.where(taken).groupBy("Patient").agg(F.count("*").alias("ActiveMedicationCount"))
    counts = lambda *names: [F.coalesce(n, F.lit(0)).alias(n) for n in names]
    return (
        patients.select(F.col("Id").alias("Patient")).join(visits, "Patient", "left").join(medication, "Patient", "left")
        .select(
            F.col("Patient").alias("PatientId"),
            *counts("VisitCount90", "VisitCount365", "EmergencyCount365"),
            F.coalesce("VisitCost365", F.lit(0.0)).alias("VisitCost365"),
            F.extract(F.lit("DAY"), at - F.col("LastVisit")).cast("int").alias("DaysSinceVisit"),
            *counts("ActiveMedicationCount"),
        )
    )


def monthly_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """``patient``, ``version`` and five counts: the activity that first counts at the
    start of month ``version``, as it happened, and arrived, in the month before.

    Rows without a patient or a time are left out; unknown patients are not."""
    activity = []
    for table, count in PATIENT_COUNTS.items():
        times = [F.col(c) for c in EVENT_TIME[table]]
        known = F.greatest(*times) if len(times) > 1 else times[0]
        usable = reduce(lambda a, b: a & b, [c.isNotNull() for c in [F.col(PATIENT_KEY[table]), *times]])
        version = F.add_months(F.trunc(known.cast("date"), "month"), 1)
        activity.append(tables[table].where(usable).select(
            F.col(PATIENT_KEY[table]).alias("patient"), version.alias("version"), F.lit(count).alias("activity")))
    return reduce(DataFrame.unionByName, activity).groupBy("patient", "version").agg(
        *[F.count_if(F.col("activity") == c).alias(c) for c in COUNT_COLUMNS])


def count_history(tables: dict[str, DataFrame], first_version: str = FIRST_VERSION, last_version: str = LAST_VERSION) -> DataFrame:
    """Every published state of the patient counts, one row per patient and period.

    Counts are published at the start of each month from ``first_version`` to
    ``last_version``. A row holds from ``valid_from`` until another version with other
    counts was published at ``valid_to``, null for the newest state. Patients without
    activity have one row of zeros; activity of unknown patients is left out.

    A patient has at most one row per month before the running sums, however busy."""
    day = lambda moment: F.to_date(F.lit(moment))
    changes = monthly_counts(tables).where(F.col("version") <= day(last_version)).withColumn("version", F.greatest("version", day(first_version)))
    start = tables["patients"].select(
        F.col("Id").alias("patient"), day(first_version).alias("version"), *[F.lit(0).cast("bigint").alias(c) for c in COUNT_COLUMNS], F.lit(1).alias("known"))
    states = changes.withColumn("known", F.lit(0)).unionByName(start).groupBy("patient", "version").agg(
        *[F.sum(c).alias(c) for c in (*COUNT_COLUMNS, "known")])
    by_time = Window.partitionBy("patient").orderBy("version")
    return states.select(
        F.col("patient").alias("PatientId"),
        F.col("version").cast("timestamp_ntz").alias("valid_from"),
        F.lead("version").over(by_time).cast("timestamp_ntz").alias("valid_to"),
        *[F.sum(c).over(by_time).alias(c) for c in (*COUNT_COLUMNS, "known")],
    ).where("known > 0").drop("known")


def counts_at(history: DataFrame, moment) -> DataFrame:
    """The patient counts of a :func:`count_history` as they were published last by ``moment``."""
    at = time_without_zone(moment)
    current = (F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))
    return history.where(current).select("PatientId", *COUNT_COLUMNS)


def counts_at_label_time(labels: DataFrame, tables: dict[str, DataFrame], first_version: str = FIRST_VERSION) -> DataFrame:
    """Dated labels with the activity counts published last before each label.

    Counts are published at the start of every month from ``first_version`` on
    and hold what happened, and arrived, before that moment. Labels from earlier
    times, without a patient, or of an unknown patient have null counts.

    Activity is first counted by patient and month, so the running sums see at
    most one row per patient and month, however busy the patient is."""
    monthly = monthly_counts(tables).withColumn("wanted", F.lit(False))

    month = F.trunc(F.col("LabelledAt").cast("date"), "month")
    dated = labels.select("LabelId", "PatientId", "LabelledAt", "Healthcare_Coverage").withColumn(
        "version", F.when(F.col("LabelledAt") >= F.lit(first_version).cast("timestamp_ntz"), month))
    known_patients = tables["patients"].select(F.col("Id").alias("patient"))
    wanted = (
        dated.select(F.col("PatientId").alias("patient"), "version").where("version is not null").distinct()
        .join(known_patients, "patient", "left_semi")
        .select("patient", "version", *[F.lit(0).cast("bigint").alias(c) for c in COUNT_COLUMNS], F.lit(True).alias("wanted"))
    )
    so_far = Window.partitionBy("patient").orderBy("version")
    published = monthly.unionByName(wanted).select(
        "patient", "version", "wanted", *[F.sum(c).over(so_far).alias(c) for c in COUNT_COLUMNS]).where("wanted")
    return dated.withColumn("patient", F.col("PatientId")).join(published, ["patient", "version"], "left").select(
        "LabelId", "PatientId", "LabelledAt", F.col("version").cast("timestamp_ntz").alias("version_at"),
        *COUNT_COLUMNS, "Healthcare_Coverage")
