"""Data-quality jobs over a folder of raw Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyforge.operators import claims as cl
from tallyforge.operators import quality as q
from tallyforge.plans.common import raw_tables, warehouse_for
from tallyforge.sources.raw import FACT_TABLES, RAW_TABLES


def fact_counts_by_patient(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows per activity table and patient key as stored."""
    return q.fact_counts_by_patient(raw_tables(spark, source_dir, FACT_TABLES))


def orphan_fact_rows(spark: SparkSession, source_dir: str, warehouse=None) -> DataFrame:
    """Unattributable activity rows by table, reason and key. The full rows
    are also kept in one quarantine table per activity table
    (``<table>_quarantine``)."""
    wh = warehouse_for(spark, warehouse)
    tables = raw_tables(spark, source_dir)
    wh.overwrite("orphan_keys", q.orphan_fact_rows(tables))
    report = wh.read("orphan_keys")
    for fact in FACT_TABLES:
        wh.overwrite(f"{fact}_quarantine", q.unattributed_rows(tables, fact, report))
    return report


def repeated_fact_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact repeated rows per raw table."""
    return q.repeated_fact_rows(raw_tables(spark, source_dir), RAW_TABLES)


def entity_key_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Null and repeated keys of the keyed raw tables."""
    tables = raw_tables(spark, source_dir, ("patients", "encounters", "claims"))
    return q.entity_key_violations(tables, {"patients": "Id", "encounters": "Id", "claims": "Id"})


def near_miss_patient_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Activity keys that would match a patient after trimming and lower-casing."""
    return q.near_miss_patient_keys(raw_tables(spark, source_dir))


def approx_claim_heavy_hitters(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten patient keys holding the most claim rows."""
    return q.approx_claim_heavy_hitters(raw_tables(spark, source_dir, ("claims",))["claims"])


def approx_distinct_patients_per_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct patient keys per activity table."""
    return q.approx_distinct_patients_per_fact(raw_tables(spark, source_dir, FACT_TABLES))


def claims_latest_version(spark: SparkSession, source_dir: str) -> DataFrame:
    """The current state of each claim."""
    return cl.claims_latest_version(raw_tables(spark, source_dir, ("claims",))["claims"])


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over views named after the raw tables, stating what the
# jobs above return.

_FACT_KEYS = """fact_keys AS (
    SELECT 'claims' AS fact_table, PatientId AS patient_key FROM claims
    UNION ALL SELECT 'immunizations', Patient FROM immunizations
    UNION ALL SELECT 'encounters', Patient FROM encounters
    UNION ALL SELECT 'medications', Patient FROM medications
    UNION ALL SELECT 'procedures', Patient FROM procedures
)"""

FACT_COUNTS_BY_PATIENT_SQL = f"""
WITH {_FACT_KEYS}
SELECT fact_table, patient_key, COUNT(*) AS row_count
FROM fact_keys WHERE patient_key IS NOT NULL GROUP BY fact_table, patient_key
"""

ORPHAN_FACT_ROWS_SQL = f"""
WITH {_FACT_KEYS}
SELECT fact_table, CASE WHEN patient_key IS NULL THEN 'null_key' ELSE 'unknown_key' END AS reason,
       patient_key, COUNT(*) AS row_count
FROM fact_keys
WHERE patient_key IS NULL OR patient_key NOT IN (SELECT Id FROM patients WHERE Id IS NOT NULL)
GROUP BY 1, 2, 3
"""


def _repeated(table: str, with_ids: bool) -> str:
    ids = f"(SELECT COUNT(DISTINCT Id) FROM {table})" if with_ids else "CAST(NULL AS BIGINT)"
    return (
        f"SELECT '{table}' AS table_name, (SELECT COUNT(*) FROM {table}) AS total_rows, "
        f"(SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {table})) AS distinct_rows, "
        f"(SELECT COUNT(*) FROM {table}) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {table})) AS repeated_rows, "
        f"{ids} AS distinct_ids"
    )


REPEATED_FACT_ROWS_SQL = "\nUNION ALL ".join(
    _repeated(t, t in ("patients", "encounters", "claims")) for t in RAW_TABLES
)


def _violations(table: str) -> str:
    return (
        f"SELECT '{table}' AS table_name, CAST(Id AS VARCHAR) AS key_value, SUM(n) AS occurrences, "
        f"COUNT(*) = 1 AS identical FROM (SELECT *, COUNT(*) AS n FROM {table} GROUP BY ALL) "
        f"GROUP BY Id HAVING Id IS NULL OR SUM(n) > 1"
    )


ENTITY_KEY_VIOLATIONS_SQL = "\nUNION ALL ".join(_violations(t) for t in ("patients", "encounters", "claims"))

NEAR_MISS_PATIENT_KEYS_SQL = f"""
WITH {_FACT_KEYS},
counted AS (SELECT fact_table, patient_key AS raw_key, COUNT(*) AS row_count FROM fact_keys
            WHERE patient_key IS NOT NULL GROUP BY 1, 2),
misses AS (SELECT * FROM counted WHERE raw_key NOT IN (SELECT Id FROM patients WHERE Id IS NOT NULL)),
ids AS (SELECT lower(regexp_replace(Id, '^\\s+|\\s+$', '', 'g')) AS norm, MIN(Id) AS matched_id, COUNT(*) AS m
        FROM patients WHERE Id IS NOT NULL GROUP BY 1)
SELECT fact_table, raw_key, matched_id, row_count
FROM misses JOIN ids ON lower(regexp_replace(raw_key, '^\\s+|\\s+$', '', 'g')) = ids.norm
WHERE ids.m = 1
"""

CLAIMS_LATEST_VERSION_SQL = """
SELECT Id, PatientId, ProviderId, AppointmentId, ServiceDate, Status, Total, Outstanding, Diagnosis1, LoadedAt
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY Id
        ORDER BY LoadedAt DESC NULLS LAST, Outstanding ASC NULLS FIRST, Status ASC NULLS FIRST,
                 PatientId ASC NULLS FIRST, ProviderId ASC NULLS FIRST, AppointmentId ASC NULLS FIRST,
                 ServiceDate ASC NULLS FIRST, Total ASC NULLS FIRST, Diagnosis1 ASC NULLS FIRST
    ) AS rn
    FROM claims
) WHERE rn = 1
"""
