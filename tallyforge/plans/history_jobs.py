"""Jobs over dated activity: a second feature table of recent activity, and
training rows whose features were known when the label was taken."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyforge.functions.trees import TreeModel, score
from tallyforge.operators import feature_tables as ft
from tallyforge.operators.boosting import BoostSettings, fit_boosted_trees
from tallyforge.operators.history import FIRST_VERSION, LAST_VERSION, count_history, counts_at_label_time, recent_activity
from tallyforge.plans import patient_model as pm
from tallyforge.plans.common import raw_tables, warehouse_for
from tallyforge.plans.feature_jobs import DEFAULT_CUTOFF

log = logging.getLogger(__name__)

RECENT_TABLE = "patient_recent_activity_features"
DATED_ROWS_TABLE = "dated_training_rows"
HISTORY_TABLE = "patient_feature_history"


def recent_activity_features(spark: SparkSession, source_dir: str, warehouse=None, cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Publish ``patient_recent_activity_features`` (primary key PatientId) as
    of ``cutoff``; null or repeated keys are refused and keep the old rows."""
    wh = warehouse_for(spark, warehouse)
    tables = raw_tables(spark, source_dir, ("patients", "encounters", "medications"))
    rows = recent_activity(**tables, cutoff=cutoff)
    ft.create_feature_table(wh, RECENT_TABLE, ["PatientId"], rows.schema, "recent patient activity")
    ft.write_feature_table(wh, RECENT_TABLE, rows)
    return wh.read(RECENT_TABLE)


def feature_table_point_in_time_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Labelled rows with the feature-table version current at each label's
    time. Labels without a value are left out; their number is logged."""
    labels = spark.read.parquet(f"{source_dir.rstrip('/')}/coverage_labels.parquet")
    log.info("left out %d labels without a value", labels.where("Healthcare_Coverage is null").count())
    return counts_at_label_time(labels.where("Healthcare_Coverage is not null"), raw_tables(spark, source_dir))


def patient_feature_history(spark: SparkSession, source_dir: str, warehouse=None,
                            first_version: str = FIRST_VERSION, last_version: str = LAST_VERSION) -> DataFrame:
    """Write ``patient_feature_history``: every monthly state of the patient counts,
    one row per patient and period without a change. ``history.counts_at`` reads the
    state of any moment from it."""
    wh = warehouse_for(spark, warehouse)
    wh.overwrite(HISTORY_TABLE, count_history(raw_tables(spark, source_dir), first_version, last_version))
    return wh.read(HISTORY_TABLE)


def backtest_by_year(spark: SparkSession, source_dir: str, warehouse=None, first_year: int = 2016,
                     settings: BoostSettings = BoostSettings(n_estimators=10, max_depth=3)) -> DataFrame:
    """How the model would have done in each year: fitted on labels taken before
    it, tested on the labels of the year.

    Returns ``test_year, earlier_rows, tested_rows, baseline_rmse, model_rmse`` for
    years that have both; the baseline predicts the mean of all earlier labels.
    Earlier rows in the validation split only decide when to stop. If no others
    exist, the mean is the model."""
    wh = warehouse_for(spark, warehouse)
    dated = pm.with_hash_split(feature_table_point_in_time_lookup(spark, source_dir))
    use = F.when(F.col("split") == "val", F.lit("val")).otherwise(F.lit("train"))
    wh.overwrite(DATED_ROWS_TABLE, dated.select(F.year("LabelledAt").alias("year"), *pm.FEATURES, pm.LABEL, use.alias("split")))
    rows = wh.read(DATED_ROWS_TABLE)
    per_year = rows.groupBy("year").agg(F.count("*").alias("n"), F.sum(pm.LABEL).alias("total")).orderBy("year").collect()
    results, earlier, total = [], 0, 0.0
    for year, n, label_sum in per_year:
        if earlier and year >= first_year:
            mean = total / earlier
            fit = fit_boosted_trees(rows.where(F.col("year") < year), pm.FEATURES, pm.LABEL, [settings], scratch_dir=f"{wh.root}/_scratch")[0]
            model = fit.model if fit.error is None else TreeModel(mean, pm.FEATURES)
            rmse = lambda guess: F.sqrt(F.avg((F.col(pm.LABEL) - guess) ** 2))
            errors = score(rows.where(F.col("year") == year), model).agg(rmse(F.lit(mean)), rmse(F.col("prediction"))).first()
            results.append((year, earlier, n, *errors))
        earlier, total = earlier + n, total + label_sum
    return spark.createDataFrame(
        results, "test_year int, earlier_rows bigint, tested_rows bigint, baseline_rmse double, model_rmse double")


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over views named after the raw tables.

RECENT_ACTIVITY_FEATURES_SQL = """
WITH t AS (SELECT TIMESTAMP '2024-01-01' AS cutoff),
v AS (
    SELECT Patient, COUNT(*) FILTER (WHERE Start >= cutoff - INTERVAL 90 DAY) AS v90,
           COUNT(*) FILTER (WHERE Start >= cutoff - INTERVAL 365 DAY) AS v365,
           COUNT(*) FILTER (WHERE Start >= cutoff - INTERVAL 365 DAY AND lower(trim(EncounterClass)) = 'emergency') AS e365,
           SUM(Total_Claim_Cost) FILTER (WHERE Start >= cutoff - INTERVAL 365 DAY) AS cost, MAX(Start) AS latest
    FROM encounters, t WHERE Start < cutoff GROUP BY Patient
),
m AS (SELECT Patient, COUNT(*) AS n FROM medications, t WHERE Start < cutoff AND (Stop IS NULL OR Stop > cutoff) GROUP BY Patient)
SELECT Id AS PatientId, COALESCE(v90, 0) AS VisitCount90, COALESCE(v365, 0) AS VisitCount365,
       COALESCE(e365, 0) AS EmergencyCount365, COALESCE(cost, 0) AS VisitCost365,
       CAST(date_sub('day', latest, (SELECT cutoff FROM t)) AS INTEGER) AS DaysSinceVisit,
       COALESCE(n, 0) AS ActiveMedicationCount
FROM patients LEFT JOIN v ON v.Patient = Id LEFT JOIN m ON m.Patient = Id
"""

FEATURE_TABLE_POINT_IN_TIME_LOOKUP_SQL = """
WITH l AS (
    SELECT *, CASE WHEN LabelledAt >= TIMESTAMP '2013-01-01' THEN CAST(date_trunc('month', LabelledAt) AS TIMESTAMP) END AS version_at
    FROM coverage_labels WHERE Healthcare_Coverage IS NOT NULL
),
known AS (SELECT l.* FROM l JOIN patients ON Id = PatientId WHERE version_at IS NOT NULL),
c AS (SELECT LabelId, COUNT(*) AS n FROM known k JOIN claims f ON f.PatientId = k.PatientId AND f.ServiceDate < version_at AND f.LoadedAt < version_at GROUP BY 1),
i AS (SELECT LabelId, COUNT(*) AS n FROM known k JOIN immunizations f ON f.Patient = k.PatientId AND f.Date < version_at GROUP BY 1),
e AS (SELECT LabelId, COUNT(*) AS n FROM known k JOIN encounters f ON f.Patient = k.PatientId AND f.Start < version_at GROUP BY 1),
m AS (SELECT LabelId, COUNT(*) AS n FROM known k JOIN medications f ON f.Patient = k.PatientId AND f.Start < version_at GROUP BY 1),
p AS (SELECT LabelId, COUNT(*) AS n FROM known k JOIN procedures f ON f.Patient = k.PatientId AND f.Start < version_at GROUP BY 1),
counted AS (
    SELECT k.LabelId, COALESCE(c.n, 0) AS ClaimCount, COALESCE(i.n, 0) AS ImmunizationCount, COALESCE(e.n, 0) AS EncounterCount,
           COALESCE(m.n, 0) AS MedicationCount, COALESCE(p.n, 0) AS ProcedureCount
    FROM known k LEFT JOIN c USING (LabelId) LEFT JOIN i USING (LabelId) LEFT JOIN e USING (LabelId) LEFT JOIN m USING (LabelId) LEFT JOIN p USING (LabelId)
)
SELECT LabelId, PatientId, LabelledAt, version_at, ClaimCount, ImmunizationCount, EncounterCount, MedicationCount, ProcedureCount, Healthcare_Coverage
FROM l LEFT JOIN counted USING (LabelId)
"""

# Counts every version of every patient afresh, then keeps the versions that differ from the one before.
PATIENT_FEATURE_HISTORY_SQL = """
WITH versions AS (SELECT CAST(v AS TIMESTAMP) AS v FROM generate_series(TIMESTAMP '2013-01-01', TIMESTAMP '2027-01-01', INTERVAL 1 MONTH) AS s(v)),
activity AS (
    SELECT 0 AS t, PatientId AS patient, CASE WHEN ServiceDate IS NOT NULL AND LoadedAt IS NOT NULL THEN greatest(ServiceDate, LoadedAt) END AS moment FROM claims
    UNION ALL SELECT 1, Patient, Date FROM immunizations
    UNION ALL SELECT 2, Patient, Start FROM encounters
    UNION ALL SELECT 3, Patient, Start FROM medications
    UNION ALL SELECT 4, Patient, Start FROM procedures
), states AS (
    SELECT Id, v, COUNT(*) FILTER (WHERE t = 0) AS c, COUNT(*) FILTER (WHERE t = 1) AS i, COUNT(*) FILTER (WHERE t = 2) AS e,
           COUNT(*) FILTER (WHERE t = 3) AS m, COUNT(*) FILTER (WHERE t = 4) AS p
    FROM patients CROSS JOIN versions LEFT JOIN activity ON patient = Id AND moment < v GROUP BY Id, v
), changed AS (
    SELECT * FROM states QUALIFY (c, i, e, m, p) IS DISTINCT FROM lag((c, i, e, m, p)) OVER (PARTITION BY Id ORDER BY v)
)
SELECT Id AS PatientId, v AS valid_from, lead(v) OVER (PARTITION BY Id ORDER BY v) AS valid_to,
       c AS ClaimCount, i AS ImmunizationCount, e AS EncounterCount, m AS MedicationCount, p AS ProcedureCount
FROM changed
"""
