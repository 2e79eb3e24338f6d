"""Jobs of the patient cost model: feature table, training set, splits,
boosting, search, run selection and registration.

Each job reads a folder of raw Parquet tables, rebuilds what it needs in the
warehouse (prepared table, feature table) and returns its result. Jobs that
write take an optional warehouse (a ``Warehouse`` or a root path); by
default tables go under the session's warehouse folder.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyforge.functions.metrics import regression_metrics
from tallyforge.functions.trees import score
from tallyforge.operators import boosting as bst
from tallyforge.operators import feature_tables as ft
from tallyforge.operators import features as feat
from tallyforge.operators import registry as reg
from tallyforge.operators import search as srch
from tallyforge.operators.split import SPLIT_HASH_SQL
from tallyforge.plans import patient_model as pm
from tallyforge.plans.common import raw_tables, warehouse_for
from tallyforge.plans.feature_jobs import PATIENT_FEATURES_ASOF_SQL
from tallyforge.sources.warehouse import Warehouse

DIFF_CUTOFF = dt.datetime(2024, 1, 1)


# ---------------------------------------------------------------- feature table

def publish_patient_feature_table(spark: SparkSession, source_dir: str, warehouse=None) -> DataFrame:
    """Build ``prepared_patient_data`` and publish ``prepared_patient_data_features``
    (primary key PatientId); returns the published rows."""
    wh = pm.prepare_and_publish(spark, source_dir, warehouse)
    return wh.read(pm.FEATURE_TABLE)


def patient_label_frame(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each patient's key as PatientId with the Healthcare_Coverage label."""
    return pm.patient_labels(raw_tables(spark, source_dir, ("patients",))["patients"])


def _training_set(spark: SparkSession, source_dir: str, warehouse=None) -> tuple[Warehouse, ft.TrainingSet]:
    wh = pm.prepare_and_publish(spark, source_dir, warehouse)
    patients = raw_tables(spark, source_dir, ("patients",))["patients"]
    return wh, pm.training_set(patients, wh)


def training_set_from_feature_table(spark: SparkSession, source_dir: str, warehouse=None) -> DataFrame:
    """Label rows (null labels dropped and counted) with all features of the
    published feature table."""
    return _training_set(spark, source_dir, warehouse)[1].df


def feature_lookup_subset(spark: SparkSession, source_dir: str, warehouse=None,
                          feature_names=("ClaimCount", "EncounterCount")) -> DataFrame:
    """Every label row (null labels kept) with a named subset of features."""
    wh = pm.prepare_and_publish(spark, source_dir, warehouse)
    labels = pm.patient_labels(raw_tables(spark, source_dir, ("patients",))["patients"])
    return ft.lookup_features(labels, wh, ft.FeatureLookup(pm.FEATURE_TABLE, pm.KEY, list(feature_names)))


def label_quality_report(spark: SparkSession, source_dir: str, warehouse=None) -> DataFrame:
    """Null, zero and negative labels and label rows lacking features."""
    wh = pm.prepare_and_publish(spark, source_dir, warehouse)
    labels = pm.patient_labels(raw_tables(spark, source_dir, ("patients",))["patients"])
    present = wh.read(pm.FEATURE_TABLE).select(F.col(pm.KEY).alias("_fk"), F.lit(True).alias("_present"))
    joined = labels.join(present, labels[pm.KEY] == present["_fk"], "left").withColumn(
        "_present", F.coalesce(F.col("_present"), F.lit(False)))
    return ft.label_quality(joined, pm.LABEL, "_present")


def feature_table_diff(spark: SparkSession, source_dir: str, warehouse=None, cutoff: dt.datetime = DIFF_CUTOFF) -> DataFrame:
    """Patients whose features differ between the as-of-``cutoff`` version
    and the current published table."""
    wh = pm.prepare_and_publish(spark, source_dir, warehouse)
    previous = feat.patient_features_asof(raw_tables(spark, source_dir), cutoff)
    return ft.feature_table_diff(previous, wh.read(pm.FEATURE_TABLE), pm.KEY, pm.FEATURES)


# ---------------------------------------------------------------- splits and profiles

def split_hash(spark: SparkSession, source_dir: str, warehouse=None) -> DataFrame:
    """Each training row's split by the seeded key hash."""
    ts = _training_set(spark, source_dir, warehouse)[1]
    return pm.with_hash_split(ts.df).select(pm.KEY, "split")


def split_exact_sizes(spark: SparkSession, source_dir: str, warehouse=None) -> DataFrame:
    """Each training row's split with exact 40/30/30 sizes."""
    ts = _training_set(spark, source_dir, warehouse)[1]
    return pm.with_exact_split(ts.df).select(pm.KEY, "split")


def split_training_set(spark, source_dir, warehouse=None, seed: int = pm.SEED) -> tuple[Warehouse, DataFrame]:
    """The training set from the feature table, with each row's split."""
    wh, ts = _training_set(spark, source_dir, warehouse)
    return wh, pm.with_hash_split(ts.df, seed)


def approx_label_quantiles(spark: SparkSession, source_dir: str, warehouse=None) -> DataFrame:
    """Approximate median, p90 and p99 of the label in each split."""
    _, df = split_training_set(spark, source_dir, warehouse)
    q = F.percentile_approx(pm.LABEL, [0.5, 0.9, 0.99], 20000)
    return df.groupBy("split").agg(q.alias("_q")).select(
        "split", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def feature_quantile_bins(spark: SparkSession, source_dir: str, max_bins: int = bst.MAX_BINS) -> DataFrame:
    """Bin upper bounds of each count feature for histogram boosting."""
    prepared = feat.patient_count_features(raw_tables(spark, source_dir))
    bounds = bst.numbered_bin_bounds(prepared, pm.FEATURES, max_bins)
    rows = [(f, i, b) for f in pm.FEATURES for b, i in bounds[f].items()]
    return spark.createDataFrame(rows, "feature string, bin int, upper_bound double")


def model_input_example(spark: SparkSession, source_dir: str, warehouse=None) -> DataFrame:
    """The five train rows with the smallest key: key and features."""
    _, df = split_training_set(spark, source_dir, warehouse)
    return srch.input_example(df.where(F.col("split") == "train"), pm.KEY, pm.FEATURES)


def model_signature(spark: SparkSession, source_dir: str, warehouse=None) -> DataFrame:
    """Input and output schema of a model trained on the training set: all
    columns but the key and label, in feature-table order, and the label."""
    _, df = split_training_set(spark, source_dir, warehouse)
    train = df.where(F.col("split") == "train")
    inputs = [c for c in train.columns if c not in (pm.KEY, pm.LABEL, "split")]
    rows = srch.signature_rows(srch.signature_json(train, inputs, pm.LABEL))
    return spark.createDataFrame(rows, "role string, position int, column_name string, column_type string")


# ---------------------------------------------------------------- boosting

def best_first_split(spark: SparkSession, source_dir: str, warehouse=None, feature: str = "EncounterCount") -> DataFrame:
    """Best first-round split of one feature on the train rows."""
    _, df = split_training_set(spark, source_dir, warehouse)
    return bst.best_first_split(df.where(F.col("split") == "train"), feature, pm.LABEL)


def _fit(spark, source_dir, warehouse, settings: bst.BoostSettings):
    wh, df = split_training_set(spark, source_dir, warehouse)
    fit = bst.fit_boosted_trees(df, pm.FEATURES, pm.LABEL, [settings], scratch_dir=f"{wh.root}/_scratch")[0]
    return wh, df, fit


def boosting_validation_curve(spark: SparkSession, source_dir: str, warehouse=None,
                              n_estimators: int = 100, max_depth: int = 4) -> DataFrame:
    """Validation RMSE after each round, the best round and the kept rounds."""
    _, df, fit = _fit(spark, source_dir, warehouse, bst.BoostSettings(n_estimators, max_depth))
    rows = [(i, float(v), i == fit.best_round, i <= fit.best_round) for i, v in enumerate(fit.curve)]
    return spark.createDataFrame(rows, "round int, validation_rmse double, is_best boolean, kept boolean")


def gbt_fit(spark: SparkSession, source_dir: str, warehouse=None, n_estimators: int = 10, max_depth: int = 3,
            run_id: str | None = None) -> DataFrame:
    """Fit, store the trees as node rows under ``run_id`` (a new id by
    default), and report per-split RMSE and R^2 of the kept model."""
    run_id = run_id or f"gbt-fit-{uuid.uuid4().hex[:12]}"
    wh, df, fit = _fit(spark, source_dir, warehouse, bst.BoostSettings(n_estimators, max_depth))
    registry = reg.Registry(wh)
    registry.save_models([(run_id, fit.model, pm.LABEL, srch.signature_json(df, pm.FEATURES, pm.LABEL), "[]")])
    stored = registry.load_model(run_id)
    scored = score(df, stored)
    out = regression_metrics(scored, pm.LABEL, "prediction", by=["split"],
                             names=["example_count", "root_mean_squared_error", "r2_score"])
    return out


def training_diagnostics(spark: SparkSession, source_dir: str, warehouse=None, n_estimators: int = 10,
                         max_depth: int = 3) -> DataFrame:
    """How a fitted model uses each feature: split count, total gain and
    training rows covered, from its node table."""
    wh, df, fit = _fit(spark, source_dir, warehouse, bst.BoostSettings(n_estimators, max_depth))
    nodes = spark.createDataFrame(fit.model.node_rows("diagnostics"), reg.NODE_SCHEMA)
    return (nodes.where(F.col("feature").isNotNull()).groupBy("feature")
            .agg(F.count(F.lit(1)).alias("split_count"), F.sum("gain").alias("total_gain"),
                 F.sum("cover").alias("rows_covered")))


def gbt_fit_leaf_limit(spark: SparkSession, source_dir: str, warehouse=None, n_estimators: int = 20,
                       max_depth: int = 5, max_leaves: int = 6) -> DataFrame:
    """Fit with a leaf cap; one row per kept tree with its leaf count and depth."""
    _, df, fit = _fit(spark, source_dir, warehouse, bst.BoostSettings(n_estimators, max_depth, max_leaves))
    rows = [(t, *fit.model.tree_shape(t)) for t in range(len(fit.model.trees))]
    return spark.createDataFrame(rows, "tree_id int, leaf_count int, depth int")


# ---------------------------------------------------------------- search and registry

RUN_COLUMNS = ["run_id", "trial", "status", "n_estimators", "max_depth", "max_leaves", "best_round", "loss"]


def run_search(spark, source_dir, warehouse=None, n_trials: int = 32, seed: int = pm.SEED,
               experiment: str = pm.EXPERIMENT, search_id: str | None = None, stop_after: int | None = None):
    """Training set from the feature table, hash split, search, logged runs;
    one seed drives both the split and the search."""
    wh, df = split_training_set(spark, source_dir, warehouse, seed)
    registry = reg.Registry(wh)
    result = srch.hyperparameter_search(df, registry, pm.FEATURES, pm.LABEL, pm.KEY, experiment, n_trials, seed,
                                        search_id=search_id, stop_after=stop_after)
    return wh, registry, result


def hyperparameter_search(spark: SparkSession, source_dir: str, warehouse=None, n_trials: int = 32,
                          seed: int = pm.SEED) -> DataFrame:
    """The runs rows of a new search."""
    _, _, result = run_search(spark, source_dir, warehouse, n_trials, seed)
    return result.runs.select(*RUN_COLUMNS)


def log_search_runs(spark: SparkSession, source_dir: str, warehouse=None, n_trials: int = 4,
                    seed: int = pm.SEED) -> DataFrame:
    """Final metrics of every ok run of a new search, long form."""
    _, registry, result = run_search(spark, source_dir, warehouse, n_trials, seed)
    ok = result.runs.where(F.col("status") == "ok").select("run_id")
    metrics = registry.table("run_metrics").where(F.col("round").isNull())
    return metrics.join(ok, "run_id").select("experiment", "run_id", "split", "metric", "value")


def select_lowest_error_run(spark: SparkSession, source_dir: str, warehouse=None, n_trials: int = 32,
                            seed: int = pm.SEED, experiment: str = pm.EXPERIMENT) -> DataFrame:
    """The ok run of the experiment with the lowest validation RMSE."""
    _, registry, _ = run_search(spark, source_dir, warehouse, n_trials, seed, experiment)
    best = reg.best_runs(registry.table("runs"), registry.table("run_metrics"), experiment)
    return best.select("run_id", "metric_value")


def runs_leaderboard(spark: SparkSession, source_dir: str, warehouse=None, n_trials: int = 32,
                     seed: int = pm.SEED, experiment: str = pm.EXPERIMENT) -> DataFrame:
    """The five best runs of the experiment by validation RMSE."""
    _, registry, _ = run_search(spark, source_dir, warehouse, n_trials, seed, experiment)
    return reg.leaderboard(registry.table("runs"), registry.table("run_metrics"), experiment)


def register_highest_test_rmse(registry: reg.Registry, experiment: str, model_name: str) -> DataFrame:
    """Register the run with the highest test RMSE, ties to the smallest
    run_id, as the next version - the order the registration job has always
    used (``best_runs`` with ascending order picks the lowest-error run
    instead). Fails without writing when no run qualifies."""
    chosen = reg.best_runs(registry.table("runs"), registry.table("run_metrics"), experiment,
                           split="test", ascending=False, require_ok=False).select("run_id").collect()
    if not chosen:
        raise LookupError(f"no run of experiment {experiment} has a test RMSE")
    return registry.register(model_name, chosen[0]["run_id"])


def register_best_run(spark: SparkSession, source_dir: str, warehouse=None, n_trials: int = 32,
                      seed: int = pm.SEED, experiment: str = pm.EXPERIMENT, model_name: str = pm.MODEL_NAME) -> DataFrame:
    """Search, then register the run with the highest test RMSE."""
    _, registry, _ = run_search(spark, source_dir, warehouse, n_trials, seed, experiment)
    return register_highest_test_rmse(registry, experiment, model_name)


def model_version_lineage(spark: SparkSession, source_dir: str, warehouse=None, n_trials: int = 32,
                          seed: int = pm.SEED, experiment: str = pm.EXPERIMENT,
                          model_name: str = pm.MODEL_NAME) -> DataFrame:
    """Search, register twice, and list every version with its run's
    settings and errors."""
    _, registry, _ = run_search(spark, source_dir, warehouse, n_trials, seed, experiment)
    register_highest_test_rmse(registry, experiment, model_name)
    register_highest_test_rmse(registry, experiment, model_name)
    return reg.lineage(registry.table("model_versions"), registry.table("runs"), registry.table("run_metrics"), model_name)


def registered_row(registry: reg.Registry, registered: DataFrame) -> DataFrame:
    """A registered version row with its run's validation and test RMSE."""
    metrics = registry.table("run_metrics")
    val = reg.final_metric(metrics, "val", "root_mean_squared_error", "val_rmse")
    test = reg.final_metric(metrics, "test", "root_mean_squared_error", "test_rmse")
    return registered.join(val, "run_id", "left").join(test, "run_id", "left").select(
        "name", "version", "run_id", "val_rmse", "test_rmse")


def train_model_from_feature_table(spark: SparkSession, source_dir: str, warehouse=None,
                                   experiment_name: str = pm.EXPERIMENT, n_trials: int = 32,
                                   feature_table: str = pm.FEATURE_TABLE, model_name: str = pm.MODEL_NAME,
                                   seed: int = pm.SEED) -> DataFrame:
    """Publish the features, look them up for labelled patients, search, log
    runs and register a version; returns the registered row."""
    wh = pm.prepare_and_publish(spark, source_dir, warehouse)
    return train_from_feature_table(wh, raw_tables(spark, source_dir, ("patients",))["patients"],
                                    experiment_name, n_trials, feature_table, model_name, seed)


def train_from_feature_table(wh: Warehouse, patients: DataFrame, experiment_name: str, n_trials: int,
                             feature_table: str, model_name: str, seed: int = pm.SEED) -> DataFrame:
    """Train from an already published feature table; features are every
    non-key column of that table, bound by name."""
    ts = pm.training_set(patients, wh, feature_table)
    df = pm.with_hash_split(ts.df, seed)
    registry = reg.Registry(wh)
    srch.hyperparameter_search(df, registry, ts.features, pm.LABEL, pm.KEY, experiment_name, n_trials, seed)
    registered = register_highest_test_rmse(registry, experiment_name, model_name)
    return registered_row(registry, registered)


def retrain_and_promote_if_better(spark: SparkSession, source_dir: str, warehouse, n_trials: int = 32, seed: int = pm.SEED,
                                  experiment: str = pm.EXPERIMENT, model_name: str = pm.MODEL_NAME) -> DataFrame:
    """Search on current data, and register the search's best run on validation
    rows only if its error on test rows is below that of the version in use."""
    wh, df = split_training_set(spark, source_dir, warehouse, seed)
    registry = reg.Registry(wh)
    version, current = registry.load_registered(model_name)
    result = srch.hyperparameter_search(df, registry, pm.FEATURES, pm.LABEL, pm.KEY, experiment, n_trials, seed)
    best = reg.best_runs(registry.table("runs"), registry.table("run_metrics"), experiment, search_id=result.search_id)
    run_id = next((r["run_id"] for r in best.select("run_id").collect()), None)

    def test_rmse(model) -> float | None:
        scored = score(df.where("split = 'test'"), model)
        found = regression_metrics(scored, pm.LABEL, "prediction", names=["root_mean_squared_error"]).first()
        return found["root_mean_squared_error"]

    before = test_rmse(current)
    after = None if run_id is None else test_rmse(registry.load_model(run_id))
    promoted = before is not None and after is not None and after < before
    if promoted:
        registry.register(model_name, run_id)
    row = (version, before, run_id, after, promoted, registry.resolve(model_name)[0])
    return spark.createDataFrame([row], "current_version int, current_test_rmse double, candidate_run_id string, "
                                        "candidate_test_rmse double, promoted boolean, newest_version int")


def tpe_propose(spark: SparkSession, source_dir: str, warehouse=None, n_startup: int = 8, n_proposals: int = 4,
                seed: int = pm.SEED) -> DataFrame:
    """Fit ``n_startup`` random trials, then propose the next settings from
    their losses by TPE."""
    _, _, result = run_search(spark, source_dir, warehouse, n_startup, seed)
    history = result.runs.where(F.col("status") == "ok").select("n_estimators", "max_depth", "max_leaves", "loss")
    return srch.propose_tpe(spark, history, n_proposals, seed, n_startup)


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over views named after the raw tables. The published
# feature table holds every patient's counts, so the training set is the
# prepared table's labelled rows.

_PREPARED = f"prepared AS ({feat.PATIENT_COUNT_FEATURES_SQL})"
_COUNTS = "ClaimCount, ImmunizationCount, EncounterCount, MedicationCount, ProcedureCount"

PUBLISH_PATIENT_FEATURE_TABLE_SQL = f"WITH {_PREPARED} SELECT {_COUNTS}, PatientId FROM prepared"

PATIENT_LABEL_FRAME_SQL = "SELECT Id AS PatientId, Healthcare_Coverage FROM patients"

TRAINING_SET_FROM_FEATURE_TABLE_SQL = (
    f"WITH {_PREPARED} SELECT PatientId, {_COUNTS}, Healthcare_Coverage FROM prepared "
    "WHERE Healthcare_Coverage IS NOT NULL"
)

FEATURE_LOOKUP_SUBSET_SQL = (
    f"WITH {_PREPARED} SELECT PatientId, Healthcare_Coverage, ClaimCount, EncounterCount FROM prepared"
)

SPLIT_HASH_QUERY_SQL = (
    f"SELECT PatientId, {SPLIT_HASH_SQL} AS split FROM "
    "(SELECT Id AS PatientId FROM patients WHERE Healthcare_Coverage IS NOT NULL)"
)

SPLIT_EXACT_SIZES_SQL = """
WITH rows AS (
    SELECT PatientId, row_number() OVER (ORDER BY h, PatientId) - 1 AS pos, COUNT(*) OVER () AS n
    FROM (SELECT Id AS PatientId,
                 CAST(('0x' || substr(md5('42:' || CAST(Id AS VARCHAR)), 1, 8)) AS BIGINT) AS h
          FROM patients WHERE Healthcare_Coverage IS NOT NULL)
), sized AS (
    SELECT *, n - CAST(ceil(n * 3 / 5.0) AS BIGINT) AS n_train,
           CAST(ceil(n * 3 / 5.0) AS BIGINT) - CAST(ceil(CAST(ceil(n * 3 / 5.0) AS BIGINT) / 2.0) AS BIGINT) AS n_val
    FROM rows
)
SELECT PatientId, CASE WHEN pos < n_train THEN 'train' WHEN pos < n_train + n_val THEN 'val' ELSE 'test' END AS split
FROM sized
"""

MODEL_INPUT_EXAMPLE_SQL = (
    f"WITH {_PREPARED} SELECT PatientId, {_COUNTS} FROM prepared "
    f"WHERE Healthcare_Coverage IS NOT NULL AND ({SPLIT_HASH_SQL.replace('PatientId', 'prepared.PatientId')}) = 'train' "
    "ORDER BY PatientId LIMIT 5"
)

LABEL_QUALITY_REPORT_SQL = """
SELECT COUNT(*) AS total_rows,
       COUNT(*) FILTER (WHERE Healthcare_Coverage IS NULL) AS null_label_rows,
       COUNT(*) FILTER (WHERE Healthcare_Coverage = 0) AS zero_label_rows,
       COUNT(*) FILTER (WHERE Healthcare_Coverage < 0) AS negative_label_rows,
       CAST(0 AS BIGINT) AS missing_feature_rows,
       MIN(Healthcare_Coverage) AS min_label, MAX(Healthcare_Coverage) AS max_label,
       AVG(Healthcare_Coverage) AS mean_label
FROM patients
"""

MODEL_SIGNATURE_SQL = """
SELECT * FROM (VALUES
    ('input', 0, 'ClaimCount', 'long'), ('input', 1, 'ImmunizationCount', 'long'),
    ('input', 2, 'EncounterCount', 'long'), ('input', 3, 'MedicationCount', 'long'),
    ('input', 4, 'ProcedureCount', 'long'), ('output', 0, 'Healthcare_Coverage', 'double')
) AS t(role, position, column_name, column_type)
"""

FEATURE_TABLE_DIFF_SQL = f"""
WITH {_PREPARED},
previous AS ({PATIENT_FEATURES_ASOF_SQL}),
cmp AS (
    SELECT COALESCE(c.PatientId, p.PatientId) AS PatientId,
           p.PatientId IS NULL AS added, c.PatientId IS NULL AS removed,
           list_sort(list_filter([
               CASE WHEN c.ClaimCount IS DISTINCT FROM p.ClaimCount THEN 'ClaimCount' END,
               CASE WHEN c.ImmunizationCount IS DISTINCT FROM p.ImmunizationCount THEN 'ImmunizationCount' END,
               CASE WHEN c.EncounterCount IS DISTINCT FROM p.EncounterCount THEN 'EncounterCount' END,
               CASE WHEN c.MedicationCount IS DISTINCT FROM p.MedicationCount THEN 'MedicationCount' END,
               CASE WHEN c.ProcedureCount IS DISTINCT FROM p.ProcedureCount THEN 'ProcedureCount' END
           ], lambda x: x IS NOT NULL)) AS diff
    FROM prepared c FULL OUTER JOIN previous p ON c.PatientId = p.PatientId
)
SELECT PatientId,
       CASE WHEN added THEN 'added' WHEN removed THEN 'removed' ELSE 'changed' END AS change,
       CASE WHEN added OR removed THEN CAST([] AS VARCHAR[]) ELSE diff END AS changed_features
FROM cmp WHERE added OR removed OR len(diff) > 0
"""
