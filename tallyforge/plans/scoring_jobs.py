"""Batch scoring with registered models, and model-quality reports.

Scoring is one narrow stage - scan, project the prediction, write - with no
shuffle. The model (bounded by its settings) travels with the plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyforge.functions.metrics import regression_metrics
from tallyforge.functions.trees import TreeModel, feature_importance, score
from tallyforge.operators import feature_tables as ft
from tallyforge.operators.drift import score_drift
from tallyforge.operators.registry import Registry
from tallyforge.plans import patient_model as pm
from tallyforge.sources.warehouse import Warehouse

PREDICTIONS_TABLE = "model_predictions"


def score_rows(df: DataFrame, model: TreeModel, keys=(pm.KEY,), features=pm.FEATURES) -> DataFrame:
    """Keys, the feature columns (as named by the model's input) and
    ``prediction``. Features bind by name in any order and case."""
    scored = score(df, model)
    by_lower = {c.lower(): c for c in scored.columns}
    return scored.select(*[by_lower[k.lower()] for k in keys], *[F.col(by_lower[f.lower()]).alias(f) for f in features],
                         "prediction")


def write_predictions(wh: Warehouse, scored: DataFrame, table: str = PREDICTIONS_TABLE) -> DataFrame:
    wh.overwrite(table, scored)
    return wh.read(table)


def score_prepared(wh: Warehouse, model: TreeModel, keys=(), table: str = PREDICTIONS_TABLE) -> DataFrame:
    """Score ``prepared_patient_data`` and replace ``model_predictions``.
    ``keys=()`` gives the keyless shape: five features and prediction."""
    return write_predictions(wh, score_rows(wh.read(pm.PREPARED_TABLE), model, keys), table)


def score_latest_model(wh: Warehouse, model_name: str = pm.MODEL_NAME, keys=()) -> DataFrame:
    """Resolve the newest version of ``model_name`` by number and score the
    prepared table into ``model_predictions``."""
    _, model = Registry(wh).load_registered(model_name)
    return score_prepared(wh, model, keys)


def score_latest_model_from_features(wh: Warehouse, patients: DataFrame, model_name: str = pm.MODEL_NAME,
                                     feature_table: str = pm.FEATURE_TABLE) -> DataFrame:
    """Score every patient with features fetched by key from the feature
    table (absent keys get null features, which take each split's missing
    side); writes ``model_predictions`` with the key."""
    _, model = Registry(wh).load_registered(model_name)
    labels = patients.select(F.col("Id").alias(pm.KEY))
    rows = ft.lookup_features(labels, wh, ft.FeatureLookup(feature_table, pm.KEY))
    return write_predictions(wh, score_rows(rows, model, (pm.KEY,)))


def compare_versions(wh: Warehouse, rows: DataFrame, model_name: str = pm.MODEL_NAME, label: str = pm.LABEL,
                     split_col: str = "split") -> DataFrame:
    """RMSE and MAE of the newest version and the one before it, per split."""
    registry = Registry(wh)
    latest, _ = registry.resolve(model_name)
    versions = registry.table("model_versions").where(
        (F.col("name") == model_name) & (F.col("version") <= latest)).select("version").distinct()
    chosen = [int(r["version"]) for r in versions.orderBy(F.col("version").desc()).limit(2).collect()]
    parts = []
    for v in chosen:
        _, model = registry.load_registered(model_name, v)
        scored = score(rows, model).withColumn("version", F.lit(v))
        parts.append(scored.select("version", split_col, label, "prediction"))
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return regression_metrics(union, label, "prediction", by=["version", split_col],
                              names=["example_count", "root_mean_squared_error", "mean_absolute_error"])


def score_drift_by_version(wh: Warehouse, rows: DataFrame, model_name: str = pm.MODEL_NAME) -> DataFrame:
    """How each registered version shifts the predictions of the one before it."""
    registry = Registry(wh)
    versions = registry.table("model_versions").where(F.col("name") == model_name).select("version").distinct().collect()
    return score_drift(rows, {v: registry.load_registered(model_name, v)[1] for (v,) in versions})


def error_by_segment(rows: DataFrame, model: TreeModel, by=("Gender", "Race"), label: str = pm.LABEL) -> DataFrame:
    """Error metrics per segment; null is a segment of its own."""
    return regression_metrics(score(rows, model), label, "prediction", by=list(by),
                              names=["example_count", "root_mean_squared_error", "mean_absolute_error", "mean_on_target"])


def importance(rows: DataFrame, model: TreeModel) -> DataFrame:
    return feature_importance(rows, model)
