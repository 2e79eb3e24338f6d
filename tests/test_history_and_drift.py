"""Dated features against their reference SQL, and shifts between model versions."""

import duckdb
import pytest
from pyspark.sql import functions as F

from tallyforge.functions.trees import Node, TreeModel
from tallyforge.operators.drift import score_drift
from tallyforge.operators.registry import Registry
from tallyforge.plans import history_jobs as hj
from tallyforge.plans import patient_model as pm
from tallyforge.plans.training_jobs import retrain_and_promote_if_better

TABLES = ("patients", "encounters", "claims", "medications", "procedures", "immunizations", "coverage_labels")


def _same(rows, sql, folder):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    plain = lambda rs: sorted(str(tuple(round(x, 3) if isinstance(x, float) else x for x in r)) for r in rs)
    assert plain(rows) == plain(con.execute(sql).fetchall())


def test_recent_activity(spark, data_dir, wh):
    folder = f"{data_dir}/sf0.001"
    _same(hj.recent_activity_features(spark, folder, wh).collect(), hj.RECENT_ACTIVITY_FEATURES_SQL, folder)


def test_point_in_time_lookup(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    _same(hj.feature_table_point_in_time_lookup(spark, folder).collect(), hj.FEATURE_TABLE_POINT_IN_TIME_LOOKUP_SQL, folder)


def _step(threshold: float) -> TreeModel:
    tree = {0: Node(0, "x", threshold, True, 1, 2), 1: Node(1, leaf_value=1.0), 2: Node(2, leaf_value=5.0)}
    return TreeModel(0.0, ["x"], [tree])


def test_drift_between_versions(spark):
    rows = spark.range(100).select(F.col("id").cast("double").alias("x"))
    got = score_drift(rows, {10: _step(69), 2: _step(49), 1: _step(49)}).orderBy("version").collect()
    assert [(r.version, r.previous_version, r.row_count, r.changed_rows) for r in got] == [(2, 1, 100, 0), (10, 2, 100, 20)]
    assert [r.distribution_gap for r in got] == [0, pytest.approx(0.2)]
    assert (got[1].previous_mean, got[1].current_mean) == (pytest.approx(3), pytest.approx(2.2))
    assert (got[1].mean_absolute_change, got[1].max_absolute_change) == (pytest.approx(0.8), 4)


@pytest.mark.parametrize("constant", [1e9, None])
def test_only_better_models_are_promoted(spark, data_dir, wh, constant):
    """Against a hopeless constant, and against the mean of the test rows themselves."""
    registry = Registry(wh)
    folder = f"{data_dir}/sf0.001"
    hopeless = constant is not None
    if not hopeless:
        labels = spark.read.parquet(f"{folder}/patients.parquet").where("Healthcare_Coverage is not null")
        rows = pm.with_hash_split(labels.withColumnRenamed("Id", "PatientId")).where("split = 'test'")
        constant = rows.agg(F.avg("Healthcare_Coverage")).first()[0]
    registry.save_models([("old", TreeModel(constant, pm.FEATURES, []), pm.LABEL, "{}", "[]")])
    registry.register(pm.MODEL_NAME, "old")
    row = retrain_and_promote_if_better(spark, folder, wh, n_trials=1).first()
    assert row.promoted == (row.candidate_test_rmse < row.current_test_rmse)
    assert row.newest_version == registry.resolve(pm.MODEL_NAME)[0] == 1 + row.promoted
    assert row.promoted or not hopeless
