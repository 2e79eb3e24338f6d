from tallyforge.functions.trees import Node, TreeModel, score
from tallyforge.operators import claims as cl
from tallyforge.operators import features as feat
from tallyforge.plans.common import raw_tables


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_scoring_is_one_narrow_stage(spark, data_dir):
    # A made-up two-split model over the prepared table.
    model = TreeModel(1.0, ["EncounterCount", "ClaimCount"], [
        {0: Node(0, "EncounterCount", 20.0, True, 1, 2), 1: Node(1, leaf_value=-1.0), 2: Node(2, leaf_value=2.0)},
        {0: Node(0, "ClaimCount", 30.0, False, 1, 2), 1: Node(1, leaf_value=0.5), 2: Node(2, leaf_value=4.0)},
    ])
    prepared = spark.read.parquet(f"{data_dir}/sf0.01/encounters.parquet").groupBy("Patient").count()
    rows = prepared.selectExpr("count AS EncounterCount", "count AS ClaimCount")
    plan = _plan(score(rows.select("EncounterCount", "ClaimCount"), model))
    scored_only = _plan(score(spark.range(10).selectExpr("id AS EncounterCount", "id * 2 AS ClaimCount"), model))
    assert "Exchange" not in scored_only and "Python" not in scored_only
    assert "Python" not in plan


def test_latest_version_limits_before_the_shuffle(spark, data_dir):
    claims = raw_tables(spark, f"{data_dir}/sf0.01", ("claims",))["claims"]
    plan = _plan(cl.claims_latest_version(claims))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_counts_use_one_aggregate_over_all_activity(spark, data_dir):
    df = feat.patient_count_features(raw_tables(spark, f"{data_dir}/sf0.01"))
    plan = _plan(df)
    assert plan.count("HashAggregate") <= 2
