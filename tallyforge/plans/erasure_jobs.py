"""Erase patients from every stored table, as a deletion request demands."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyforge.operators.quality import normalised_key
from tallyforge.plans import patient_model as pm
from tallyforge.plans import scoring_jobs as sj
from tallyforge.sources.raw import PATIENT_KEY, VISIT_KEY
from tallyforge.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

LABELS_TABLE = "coverage_labels"
# So many erased patients and visits are sent to every executor; if there are more, the
# tables' rows are shuffled to meet them.
BROADCAST_KEYS = 1_000_000


def _subject(patient: str, visit: str | None = None) -> Column:
    """Whom a row is about: its patient or, where that is null, its visit."""
    named = F.concat(F.lit("patient "), normalised_key(F.col(patient)))
    return F.coalesce(named, F.concat(F.lit("visit "), F.col(visit))) if visit else named


def _sent(keys: DataFrame) -> DataFrame:
    return F.broadcast(keys) if keys.count() <= BROADCAST_KEYS else keys


def _without(rows: DataFrame, subject: Column, erased: DataFrame) -> DataFrame:
    return rows.withColumn("_subject", subject).join(erased, "_subject", "left_anti").select(rows.columns)


def erase_patients(wh: Warehouse, patient_keys: DataFrame, model_name: str = pm.MODEL_NAME) -> DataFrame:
    """Remove the patients in the only column of ``patient_keys`` from the raw,
    label, prepared, feature and prediction tables.

    Keys match without regard to letter case and outer white space. Activity
    without a patient key goes when it belongs to an erased patient's visit.
    Predictions have no key, so the patients left are scored anew. Returns
    ``table_name, rows_removed, rows_left``.

    Each table is replaced whole, and visits go after all rows that are found
    through them, so a stopped run can be started again. Superseded files that ``wh``
    wrote are deleted at the end. Those of earlier runs still hold erased rows: a
    warning names their folders, for the owner of the store to delete.
    """
    key = patient_keys.columns[0]
    patients = patient_keys.where(F.col(key).isNotNull()).select(_subject(key).alias("_subject")).distinct().persist()
    # Only visits that rows without a patient key name are looked up.
    named = reduce(DataFrame.union, [
        wh.read(name).where(F.col(PATIENT_KEY[name]).isNull()).select(F.col(visit).alias("Id")) for name, visit in VISIT_KEY.items()])
    visits = (
        wh.read("encounters").withColumn("_subject", _subject(PATIENT_KEY["encounters"])).join(_sent(patients), "_subject", "left_semi")
        .select("Id").join(named, "Id", "left_semi")
        .select(F.concat(F.lit("visit "), F.col("Id")).alias("_subject")).distinct()
    )
    found = patients.union(visits).persist()
    erased = _sent(found)
    subjects = {name: _subject(PATIENT_KEY[name], visit) for name, visit in VISIT_KEY.items()} | {
        "encounters": _subject(PATIENT_KEY["encounters"]),
        LABELS_TABLE: _subject("PatientId"),
        "patients": _subject("Id"),
        pm.PREPARED_TABLE: _subject(pm.KEY),
        pm.FEATURE_TABLE: _subject(pm.KEY),
    }
    before = {name: wh.read(name).count() for name in (*subjects, sj.PREDICTIONS_TABLE)}
    try:
        for name, subject in subjects.items():
            wh.overwrite(name, _without(wh.read(name), subject, erased))
    finally:
        found.unpersist()
        patients.unpersist()
    sj.score_latest_model(wh, model_name)
    left = {name: wh.read(name).count() for name in before}
    for name in before:
        for folder in wh.vacuum(name):
            log.warning("delete %s: it still holds erased rows of %s", folder, name)
    return wh.spark.createDataFrame(
        [(name, n - left[name], left[name]) for name, n in before.items()],
        "table_name string, rows_removed bigint, rows_left bigint")


# ---------------------------------------------------------------- reference SQL
# A DuckDB statement over views named after the raw tables: what goes when all
# patients who died before 2020 are erased.

def _plain(column: str) -> str:
    return f"lower(regexp_replace({column}, '^\\s+|\\s+$', '', 'g'))"


def _marked(table: str, source: str, key: str, visit: str | None = None) -> str:
    by_visit = f" OR ({key} IS NULL AND {visit} IN (FROM visits))" if visit else ""
    return f"SELECT '{table}' AS table_name, {_plain(key)} IN (FROM listed){by_visit} AS gone FROM {source}"


ERASE_PATIENTS_SQL = f"""
WITH listed AS (SELECT DISTINCT {_plain('Id')} FROM patients WHERE DeathDate < DATE '2020-01-01'),
visits AS (SELECT DISTINCT Id FROM encounters WHERE Id IS NOT NULL AND {_plain('Patient')} IN (FROM listed)),
marked AS (
""" + "\nUNION ALL ".join([
    *[_marked(t, t, PATIENT_KEY[t], visit) for t, visit in VISIT_KEY.items()],
    _marked("encounters", "encounters", "Patient"),
    _marked(LABELS_TABLE, LABELS_TABLE, "PatientId"),
    *[_marked(t, "patients", "Id") for t in ("patients", pm.PREPARED_TABLE, pm.FEATURE_TABLE, sj.PREDICTIONS_TABLE)],
]) + """
)
SELECT table_name, COUNT(*) FILTER (WHERE gone) AS rows_removed, COUNT(*) FILTER (WHERE gone IS NOT TRUE) AS rows_left
FROM marked GROUP BY table_name
"""
