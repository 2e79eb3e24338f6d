"""The patient feature table from cleaned activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyforge.operators import cleaning
from tallyforge.operators import feature_tables as ft
from tallyforge.plans.common import raw_tables, warehouse_for

CLEAN_TABLE = "clean_patient_data_features"
REPORT_TABLE = "activity_cleaning_report"
KEYS_TABLE = "clean_activity_keys"


def clean_patient_features(spark: SparkSession, source_dir: str, warehouse=None) -> DataFrame:
    """Publish ``clean_patient_data_features`` (primary key PatientId): the patient
    counts without copies, with only the latest state of each claim, and with rows
    under misspelt or missing keys given to their patient. Sending activity again
    changes nothing.

    ``activity_cleaning_report`` tells per activity table how many copies went and how
    many rows still have no patient."""
    wh = warehouse_for(spark, warehouse)
    tables = raw_tables(spark, source_dir)
    wh.overwrite(KEYS_TABLE, cleaning.clean_activity_keys(tables))
    keys = wh.read(KEYS_TABLE)
    rows = cleaning.clean_patient_counts(keys, tables["patients"], tables["encounters"])
    ft.create_feature_table(wh, CLEAN_TABLE, ["PatientId"], rows.schema, "patient counts from cleaned activity")
    ft.write_feature_table(wh, CLEAN_TABLE, rows)
    published = wh.read(CLEAN_TABLE)
    wh.overwrite(REPORT_TABLE, cleaning.cleaning_report(tables, keys, published))
    return published


# Reference SQL (DuckDB, views named after the raw tables): every cleaned row looks for its patient.
CLEAN_PATIENT_FEATURES_SQL = r"""
WITH latest AS (
    SELECT PatientId, AppointmentId FROM claims
    QUALIFY row_number() OVER (PARTITION BY Id ORDER BY LoadedAt DESC NULLS LAST, Outstanding NULLS FIRST, Status NULLS FIRST,
        PatientId NULLS FIRST, ProviderId NULLS FIRST, AppointmentId NULLS FIRST, ServiceDate NULLS FIRST, Total NULLS FIRST, Diagnosis1 NULLS FIRST) = 1
), cleaned AS (
    SELECT 'c' AS t, PatientId AS stored, AppointmentId AS visit FROM latest
    UNION ALL SELECT 'i', Patient, Encounter FROM (SELECT DISTINCT * FROM immunizations)
    UNION ALL SELECT 'e', Patient, NULL FROM (SELECT DISTINCT * FROM encounters)
    UNION ALL SELECT 'm', Patient, Encounter FROM (SELECT DISTINCT * FROM medications)
    UNION ALL SELECT 'p', Patient, Encounter FROM (SELECT DISTINCT * FROM procedures)
), visits AS (SELECT Id, MIN(Patient) AS patient FROM encounters GROUP BY Id),
keyed AS (
    SELECT t, stored, COALESCE(stored, v.patient) AS k FROM cleaned LEFT JOIN visits v ON v.Id = visit
), plain AS (
    SELECT lower(regexp_replace(Id, '^\s+|\s+$', '', 'g')) AS norm, MIN(Id) AS Id FROM patients GROUP BY 1 HAVING COUNT(*) = 1
), owned AS (
    SELECT t, stored, COALESCE(p.Id, n.Id) AS owner FROM keyed
    LEFT JOIN patients p ON p.Id = k LEFT JOIN plain n ON n.norm = lower(regexp_replace(k, '^\s+|\s+$', '', 'g'))
)
SELECT Id AS PatientId, COUNT(*) FILTER (WHERE t = 'c') AS ClaimCount, COUNT(*) FILTER (WHERE t = 'i') AS ImmunizationCount,
       COUNT(*) FILTER (WHERE t = 'e') AS EncounterCount, COUNT(*) FILTER (WHERE t = 'm') AS MedicationCount,
       COUNT(*) FILTER (WHERE t = 'p') AS ProcedureCount, COUNT(*) FILTER (WHERE t IS NOT NULL AND stored IS DISTINCT FROM Id) AS repaired_rows
FROM patients LEFT JOIN owned ON owner = Id GROUP BY Id
"""
