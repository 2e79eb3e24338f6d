import math

from pyspark.sql import functions as F

from tallyforge.functions.metrics import metrics_from_tracked, metrics_side_by_side, regression_metrics, tracked_metrics
from tallyforge.operators.split import assign_split_exact, assign_split_hash, exact_sizes


def test_exact_sizes():
    assert exact_sizes(10) == (4, 3, 3)
    assert exact_sizes(11) == (4, 3, 4)
    assert exact_sizes(1500) == (600, 450, 450)


def test_exact_split_counts_and_order(spark):
    for n in (10, 11, 295):
        df = spark.range(n).select(F.concat(F.lit("k"), F.col("id").cast("string")).alias("PatientId"))
        got = {r["split"]: r["count"] for r in assign_split_exact(df, "PatientId").groupBy("split").count().collect()}
        t, v, s = exact_sizes(n)
        assert (got.get("train", 0), got.get("val", 0), got.get("test", 0)) == (t, v, s)


def test_hash_split_ignores_partitioning(spark):
    df = spark.range(500).select(F.concat(F.lit("key-"), F.col("id").cast("string")).alias("PatientId"))
    a = {r["PatientId"]: r["split"] for r in assign_split_hash(df, "PatientId").collect()}
    b = {r["PatientId"]: r["split"] for r in assign_split_hash(df.repartition(7), "PatientId").collect()}
    assert a == b
    assert set(a.values()) == {"train", "val", "test"}


def test_metric_fixture(spark):
    df = spark.createDataFrame([(10.0, 12.0), (20.0, 18.0), (30.0, 33.0), (40.0, 40.0)], "y double, p double")
    r = regression_metrics(df, "y", "p").first()
    assert r["example_count"] == 4
    assert math.isclose(r["mean_absolute_error"], 1.75)
    assert math.isclose(r["mean_squared_error"], 4.25)
    assert math.isclose(r["root_mean_squared_error"], 2.0615528128088303)
    assert math.isclose(r["r2_score"], 0.966)
    assert r["max_error"] == 3.0
    assert math.isclose(r["mean_absolute_percentage_error"], 0.1)
    assert r["sum_on_target"] == 100.0 and r["mean_on_target"] == 25.0


def test_constant_label_has_null_r2_and_side_by_side(spark):
    df = spark.createDataFrame([(5.0, 4.0, "train"), (5.0, 6.0, "train"), (1.0, 1.0, "val")], "y double, p double, split string")
    by_split = regression_metrics(df, "y", "p", by=["split"])
    assert all(r["r2_score"] is None for r in by_split.collect())
    side = {r["metric"]: r for r in metrics_side_by_side(by_split).collect()}
    assert side["example_count"]["train"] == 2.0 and side["example_count"]["test"] is None


from hypothesis import given, settings
from hypothesis import strategies as st


@given(st.integers(min_value=0, max_value=10_000_000))
@settings(max_examples=300, deadline=None)
def test_exact_sizes_property(n):
    train, val, test = exact_sizes(n)
    rest = -((-3 * n) // 5)
    assert train + val + test == n
    assert train == n - rest and test == -((-rest) // 2)


def test_hash_split_depends_only_on_key(spark):
    df = spark.range(300).select(F.concat(F.lit("id-"), F.col("id").cast("string")).alias("PatientId"))
    full = {r["PatientId"]: r["split"] for r in assign_split_hash(df, "PatientId").collect()}
    part = {r["PatientId"]: r["split"] for r in assign_split_hash(df.where("PatientId < 'id-2'"), "PatientId").collect()}
    assert all(full[k] == v for k, v in part.items())


def test_flat_metric_names_there_and_back(spark):
    by_split = spark.createDataFrame([("train", 1.0, 2.0), ("test", 3.0, None)], "split string, rmse double, test_score double")
    flat = tracked_metrics(by_split, names=["rmse", "test_score"])
    assert {(r.metric, r.value) for r in flat.collect()} == {("train_rmse", 1.0), ("train_test_score", 2.0), ("test_rmse", 3.0), ("test_test_score", None)}
    back = metrics_from_tracked(flat.union(spark.createDataFrame([("seconds", 5.0)], "metric string, value double")))
    assert {tuple(r) for r in back.collect()} == {
        ("train", "rmse", 1.0), ("train", "test_score", 2.0), ("test", "rmse", 3.0), ("test", "test_score", None), (None, "seconds", 5.0)}
