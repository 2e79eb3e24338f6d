"""Generated SQL, times without zone, missing values, tied quantiles and fits without a checkpoint folder."""

import datetime as dt
import math

from pyspark.sql import functions as F

from tallyforge.functions.trees import Node, TreeModel, score
from tallyforge.operators import boosting as bst
from tallyforge.operators.features import time_without_zone
from tallyforge.plans import feature_jobs as fj


def test_sql_statement_equals_dataframe_job(spark, data_dir):
    by_sql = fj.patient_count_features_sql(spark, f"{data_dir}/sf0.001")
    by_job = fj.feat.patient_count_features(fj.raw_tables(spark, f"{data_dir}/sf0.001")).select(by_sql.columns)
    assert by_sql.exceptAll(by_job).isEmpty() and by_job.exceptAll(by_sql).isEmpty()


def test_cutoff_is_the_same_in_every_time_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            text = spark.range(1).select(time_without_zone(dt.datetime(2024, 1, 1)).cast("string")).first()[0]
            assert text == "2024-01-01 00:00:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_null_and_nan_score_alike_both_ways(spark):
    for left in (True, False):
        tree = {0: Node(0, "x", 1.0, left, 1, 2), 1: Node(1, leaf_value=1.0), 2: Node(2, leaf_value=-1.0)}
        model = TreeModel(0.0, ["x"], [tree])
        rows = spark.createDataFrame([(0, None), (1, math.nan), (2, 0.5), (3, 2.0)], "id int, x double")
        expected = [1.0 if left else -1.0] * 2 + [1.0, -1.0]
        for method in ("expression", "udf"):
            assert [r.prediction for r in score(rows, model, method=method).orderBy("id").collect()] == expected


def test_tied_quantiles_keep_their_numbers(spark):
    rows = spark.range(1000).select(F.when(F.col("id") < 400, 0.0).otherwise(F.col("id").cast("double")).alias("x"))
    bounds = bst.numbered_bin_bounds(rows, ["x"])["x"]
    for bound, number in bounds.items():
        assert abs(rows.where(F.col("x") <= bound).count() / 1000 - number / 256) < 0.01


def test_fit_without_checkpoint_folder_learns_a_null_split(spark):
    # 600 distinct values say nothing about the label; a missing value says all.
    rows = spark.range(1200).select(
        F.col("id"),
        F.when(F.col("id") % 2 == 0, F.col("id").cast("double")).alias("x"),
        F.when(F.col("id") % 2 == 0, 10.0).otherwise(0.0).alias("y"),
        F.when(F.col("id") % 5 == 0, "val").otherwise("train").alias("split"),
    )
    fit = bst.fit_boosted_trees(rows, ["x"], "y", [bst.BoostSettings(n_estimators=5, max_depth=1)])[0]
    assert len(fit.model.trees) == 5 and fit.curve[4] < fit.curve[0]
    low, high = (score(rows.where(f"id = {i}"), fit.model).first().prediction for i in (1, 2))
    assert low < 3 and high > 7
