"""Patient counts from cleaned activity.

Copies of activity rows go, of each claim only the latest state stays, and rows whose
patient key is misspelt or missing are given to the patient they belong to.

Rows are counted by the keys they came with before any key is looked up, so a key that
holds a large part of all rows is one row in every join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyforge.operators.claims import claims_latest_version
from tallyforge.operators.features import COUNT_COLUMNS, PATIENT_COUNTS
from tallyforge.operators.quality import normalised_key
from tallyforge.sources.raw import PATIENT_KEY, VISIT_KEY


def _sums() -> list[Column]:
    return [F.sum(c).alias(c) for c in COUNT_COLUMNS]


def clean_activity_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """``stored``, ``visit`` and five counts: the activity rows left after cleaning, by
    their patient key as stored and, only where that is null, by their visit."""
    rows = []
    for table, count in PATIENT_COUNTS.items():
        kept = claims_latest_version(tables[table]) if table == "claims" else tables[table].distinct()
        stored, visit = F.col(PATIENT_KEY[table]), F.col(VISIT_KEY[table]) if table in VISIT_KEY else F.lit(None).cast("string")
        rows.append(kept.select(stored.alias("stored"), F.when(stored.isNull(), visit).alias("visit"), F.lit(count).alias("activity")))
    return reduce(DataFrame.unionByName, rows).groupBy("stored", "visit").agg(
        *[F.count_if(F.col("activity") == c).alias(c) for c in COUNT_COLUMNS])


def clean_patient_counts(keys: DataFrame, patients: DataFrame, encounters: DataFrame) -> DataFrame:
    """One row per patient: five zero-filled counts of the rows in ``keys`` (see
    :func:`clean_activity_keys`) that belong to the patient, and ``repaired_rows``, how
    many of them came with another key or none.

    A key belongs to the patient with that Id, else to the only one whose Id equals it
    without letter case and outer white space. A row without a key goes to the patient
    of its visit. All other rows count for nobody."""
    visits = encounters.where("Id is not null and Patient is not null").groupBy(F.col("Id").alias("visit")).agg(F.min("Patient").alias("key"))
    named = keys.where("stored is not null").select(F.col("stored").alias("key"), F.lit(False).alias("repaired"), *COUNT_COLUMNS)
    unnamed = keys.where("visit is not null").join(visits, "visit").groupBy("key").agg(*_sums()).withColumn("repaired", F.lit(True))
    by_key = named.unionByName(unnamed)

    ids = patients.select(F.col("Id").alias("PatientId"))
    exact = by_key.join(ids, F.col("key") == F.col("PatientId"))
    alike = ids.groupBy(normalised_key(F.col("PatientId")).alias("plain")).agg(F.min("PatientId").alias("PatientId"), F.count("*").alias("n")).where("n = 1")
    misspelt = by_key.join(ids, F.col("key") == F.col("PatientId"), "left_anti").withColumn("repaired", F.lit(True))
    found = exact.unionByName(misspelt.withColumn("plain", normalised_key(F.col("key"))).join(alike, "plain").drop("plain", "n"))

    repaired = F.when(F.col("repaired"), reduce(lambda a, b: a + b, map(F.col, COUNT_COLUMNS))).otherwise(0)
    totals = found.groupBy("PatientId").agg(*_sums(), F.sum(repaired).alias("repaired_rows"))
    return ids.join(totals, "PatientId", "left").na.fill(0)


def cleaning_report(tables: dict[str, DataFrame], keys: DataFrame, counts: DataFrame) -> DataFrame:
    """Per activity table: rows delivered, ``copies_removed`` (with older states of
    claims) and ``rows_without_patient`` among those left."""
    kept, counted = (df.agg(*_sums()).first() for df in (keys, counts))
    rows = []
    for table, count in PATIENT_COUNTS.items():
        delivered, left = tables[table].count(), kept[count] or 0
        rows.append((table, delivered, delivered - left, left - (counted[count] or 0)))
    return keys.sparkSession.createDataFrame(rows, "fact_table string, delivered bigint, copies_removed bigint, rows_without_patient bigint")
