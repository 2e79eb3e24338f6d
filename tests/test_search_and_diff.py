import datetime as dt

from pyspark.sql import functions as F

from tallyforge.operators import feature_tables as ft
from tallyforge.operators import search as srch
from tallyforge.operators.features import COUNT_COLUMNS, patient_count_features, patient_features_asof
from tallyforge.plans.common import raw_tables


def test_random_draws_lie_in_the_space_and_repeat(spark):
    a = srch.sample_trials(spark, 200, 42).collect()
    b = srch.sample_trials(spark, 200, 42).collect()
    assert a == b
    for r in a:
        assert 5 <= r["n_estimators"] <= 100 and r["max_depth"] in (3, 4, 5)
        assert r["max_leaves"] is None or 5 <= r["max_leaves"] <= 100
    assert any(r["max_leaves"] is None for r in a) and any(r["max_leaves"] is not None for r in a)


def test_tpe_prefers_good_region(spark):
    hist = srch.sample_trials(spark, 20, 7).withColumn("loss", F.abs(F.col("n_estimators") - 20) + F.lit(0.0))
    props = srch.propose_tpe(spark, hist, 8, 7, 20).collect()
    assert [r["trial"] for r in props] == list(range(20, 28))
    mean_prop = sum(r["n_estimators"] for r in props) / len(props)
    mean_all = sum(r["n_estimators"] for r in hist.collect()) / 20
    assert abs(mean_prop - 20) < abs(mean_all - 20)


def test_signature_rows():
    sig = '{"inputs": [{"name": "A", "type": "long"}], "outputs": [{"name": "y", "type": "double"}]}'
    assert srch.signature_rows(sig) == [("input", 0, "A", "long"), ("output", 0, "y", "double")]


def test_feature_diff_laws(spark, data_dir):
    tables = raw_tables(spark, f"{data_dir}/odd")
    now = patient_count_features(tables)
    before = patient_features_asof(tables, dt.datetime(2024, 1, 1))
    diff = {r["PatientId"]: r for r in ft.feature_table_diff(before, now, "PatientId", COUNT_COLUMNS).collect()}
    same = ft.feature_table_diff(now, now, "PatientId", COUNT_COLUMNS).count()
    assert same == 0
    assert all(r["change"] == "changed" and r["changed_features"] == sorted(r["changed_features"]) for r in diff.values())
    fewer = now.where("PatientId > 'm'")
    gone = ft.feature_table_diff(now, fewer, "PatientId", COUNT_COLUMNS).where("change = 'removed'").count()
    assert gone == now.count() - fewer.count()
