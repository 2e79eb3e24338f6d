"""Feature jobs over a folder of raw Parquet tables: the prepared patient
table, as-of features, visit features and per-key activity counts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tallyforge.operators import features as feat
from tallyforge.plans.common import raw_tables, warehouse_for
from tallyforge.sources.raw import RAW_TABLES

DEFAULT_CUTOFF = dt.datetime(2024, 1, 1)


def patient_count_features(spark: SparkSession, source_dir: str, warehouse=None) -> DataFrame:
    """Build the prepared patient table and write it as
    ``prepared_patient_data``, replacing the old one; returns the written rows."""
    wh = warehouse_for(spark, warehouse)
    prepared = feat.patient_count_features(raw_tables(spark, source_dir))
    wh.overwrite("prepared_patient_data", prepared)
    return wh.read("prepared_patient_data")


def patient_count_features_sql(spark: SparkSession, source_dir: str) -> DataFrame:
    """The prepared patient table from its SQL statement, run by Spark over
    temporary views of the raw tables."""
    for name, df in raw_tables(spark, source_dir).items():
        df.createOrReplaceTempView(name)
    prepared = spark.sql(feat.PATIENT_COUNT_FEATURES_SQL)
    for name in RAW_TABLES:  # the views would hide tables of the same names
        spark.catalog.dropTempView(name)
    return prepared


def patient_features_asof(spark: SparkSession, source_dir: str, cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Patient count features as known at ``cutoff``."""
    return feat.patient_features_asof(raw_tables(spark, source_dir), cutoff)


def encounter_count_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count features per visit."""
    return feat.encounter_count_features(raw_tables(spark, source_dir))


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over views named after the raw tables.

PATIENT_COUNT_FEATURES_SQL = feat.PATIENT_COUNT_FEATURES_SQL

PATIENT_FEATURES_ASOF_SQL = feat.patient_counts_sql("2024-01-01 00:00:00")

ENCOUNTER_COUNT_FEATURES_SQL = """
WITH visits AS (SELECT DISTINCT Id, Patient, Start, EncounterClass FROM encounters),
c AS (SELECT AppointmentId AS k, COUNT(*) AS n FROM claims WHERE AppointmentId IS NOT NULL GROUP BY 1),
m AS (SELECT Encounter AS k, COUNT(*) AS n FROM medications WHERE Encounter IS NOT NULL GROUP BY 1),
p AS (SELECT Encounter AS k, COUNT(*) AS n FROM procedures WHERE Encounter IS NOT NULL GROUP BY 1),
i AS (SELECT Encounter AS k, COUNT(*) AS n FROM immunizations WHERE Encounter IS NOT NULL GROUP BY 1)
SELECT v.Id, v.Patient, v.Start, v.EncounterClass,
       CAST(COALESCE(c.n, 0) AS BIGINT) AS ClaimCount, CAST(COALESCE(m.n, 0) AS BIGINT) AS MedicationCount,
       CAST(COALESCE(p.n, 0) AS BIGINT) AS ProcedureCount, CAST(COALESCE(i.n, 0) AS BIGINT) AS ImmunizationCount
FROM visits v LEFT JOIN c ON c.k = v.Id LEFT JOIN m ON m.k = v.Id LEFT JOIN p ON p.k = v.Id LEFT JOIN i ON i.k = v.Id
"""
