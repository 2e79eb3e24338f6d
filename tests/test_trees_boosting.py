import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyforge.functions.trees import Node, TreeModel, feature_importance, score
from tallyforge.operators import boosting
from tallyforge.operators.boosting import BoostSettings, best_first_split, feature_bin_bounds, fit_boosted_trees

FEATURES = ["order_count", "line_count", "event_count"]

# A small made-up model: base 2500000, missing values go left.
MODEL = TreeModel(2500000.0, FEATURES, [
    {0: Node(0, "order_count", 10.0, True, 1, 2), 1: Node(1, leaf_value=-500000.0), 2: Node(2, leaf_value=750000.0)},
    {0: Node(0, "line_count", 40.0, True, 1, 2), 1: Node(1, "event_count", 0.0, True, 3, 4),
     2: Node(2, leaf_value=125000.0), 3: Node(3, leaf_value=-100000.0), 4: Node(4, leaf_value=-50000.0)},
])


def test_fixed_model_values_and_paths_agree(spark):
    df = spark.createDataFrame([(10, 40, 0), (11, 41, 5), (None, None, None)], "order_count bigint, line_count bigint, event_count bigint")
    by_expr = [r["prediction"] for r in score(df, MODEL, method="expression").collect()]
    by_udf = [r["prediction"] for r in score(df, MODEL, method="udf").collect()]
    assert by_expr == [1900000.0, 3375000.0, 1900000.0]
    assert by_udf == by_expr
    x = np.array([[10, 40, 0], [11, 41, 5], [np.nan] * 3], dtype=float)
    assert list(MODEL.predict_numpy(x)) == by_expr


def test_binding_by_name(spark):
    df = spark.createDataFrame([(0, 40, 10)], "EVENT_COUNT bigint, Line_Count bigint, order_count bigint")
    assert score(df, MODEL).first()["prediction"] == 1900000.0
    with pytest.raises(ValueError, match="line_count"):
        score(df.drop("Line_Count"), MODEL)


def test_importance(spark):
    df = spark.createDataFrame([(1, 10, 0), (20, 50, 1), (5, 30, 3)], "order_count bigint, line_count bigint, event_count bigint")
    got = {r["feature"]: (r["split_count"], r["rows_routed"]) for r in feature_importance(df, MODEL).collect()}
    assert got == {"order_count": (1, 3), "line_count": (1, 3), "event_count": (1, 2)}


def _data(spark, n=400, seed=3):
    rng = np.random.default_rng(seed)
    a = rng.integers(0, 30, n)
    b = rng.integers(0, 5, n)
    y = 1000.0 * a + 5000.0 * (b > 2) + rng.normal(0, 500, n)
    split = np.where(np.arange(n) % 10 < 5, "train", np.where(np.arange(n) % 10 < 8, "val", "test"))
    rows = [(int(a[i]) if i % 37 else None, int(b[i]), float(y[i]), str(split[i])) for i in range(n)]
    return spark.createDataFrame(rows, "a bigint, b bigint, y double, split string")


def test_best_first_split_against_brute_force(spark):
    df = _data(spark).where("split = 'train'")
    got = best_first_split(df, "a", "y").first()
    pdf = df.toPandas()
    r = pdf["y"] - pdf["y"].mean()
    best = None
    for t in sorted(pdf["a"].dropna().unique()):
        left = pdf["a"] <= t
        gl, nl = r[left].sum(), left.sum()
        gr, nr = r[~left].sum(), (~left).sum()
        if nr == 0:
            continue
        gain = gl ** 2 / (nl + 1) + gr ** 2 / (nr + 1) - r.sum() ** 2 / (len(r) + 1)
        if best is None or gain > best[0] + 1e-9 * abs(best[0]):
            best = (gain, t, nl, nr)
    assert got["threshold"] == best[1] and got["left_rows"] == best[2] and got["right_rows"] == best[3]
    assert got["gain"] == pytest.approx(best[0], rel=1e-9)


def test_booster_caps_patience_and_scoring(spark):
    df = _data(spark).persist()
    fits = fit_boosted_trees(df, ["a", "b"], "y", [BoostSettings(30, 3), BoostSettings(8, 4, 5)])
    for fit in fits:
        s = fit.settings
        assert len(fit.model.trees) == fit.best_round + 1 <= s.n_estimators
        curve = fit.curve
        assert fit.best_round == int(np.argmin(curve))
        assert len(curve) == min(s.n_estimators, fit.best_round + 6)
        for t in range(len(fit.model.trees)):
            leaves, depth = fit.model.tree_shape(t)
            assert depth <= s.max_depth and leaves <= (s.max_leaves or 2 ** s.max_depth)
        # The stored trees reproduce the validation curve at the kept round.
        val = score(df.where("split = 'val'"), fit.model).select(
            F.sqrt(F.avg((F.col("y") - F.col("prediction")) ** 2)).alias("rmse")).first()["rmse"]
        assert val == pytest.approx(curve[fit.best_round], rel=1e-9)
        baseline = df.where("split = 'val'").select(
            F.sqrt(F.avg((F.col("y") - F.lit(df.where("split='train'").agg(F.avg("y")).first()[0])) ** 2))).first()[0]
        assert val < baseline


def test_bins_exact_when_few(spark):
    df = spark.createDataFrame([(v,) for v in [3, 1, 2, 2, None]], "x bigint")
    assert feature_bin_bounds(df, ["x"]) == {"x": [1.0, 2.0, 3.0]}
    many = spark.range(5000).select((F.col("id") % 1000).alias("x"))
    bounds = feature_bin_bounds(many, ["x"])["x"]
    assert len(bounds) <= 255 and bounds == sorted(set(bounds))


def test_shared_fits_equal_separate_fits(spark):
    df = _data(spark, n=300, seed=5).persist()
    together = fit_boosted_trees(df, ["a", "b"], "y", [BoostSettings(12, 3), BoostSettings(4, 3), BoostSettings(7, 3, 50)])
    for fit in together:
        alone = fit_boosted_trees(df, ["a", "b"], "y", [fit.settings])[0]
        assert fit.curve == alone.curve and fit.best_round == alone.best_round
        assert fit.model.node_rows("r") == alone.model.node_rows("r")


def test_quantile_bounds_are_close_to_their_fractions(spark):
    df = spark.range(20000).select(((F.col("id") * 7919) % 5003).alias("x"))
    bounds = feature_bin_bounds(df, ["x"])["x"]
    values = np.array([r["x"] for r in df.collect()], dtype=float)
    for i, b in enumerate(bounds, start=1):
        assert b in set(values)
    assert len(bounds) == 255 and bounds == sorted(set(bounds))
    for i, b in enumerate(bounds, start=1):
        assert abs((values <= b).mean() - i / 256) <= 0.01


def test_many_blocks_and_a_shared_summary_give_the_same_trees(spark, monkeypatch):
    df = _data(spark).withColumn("y", F.round("y")).persist()  # whole labels: sums don't depend on their order
    settings = [BoostSettings(6, 3), BoostSettings(6, 4, 5)]
    whole = fit_boosted_trees(df, ["a", "b"], "y", settings)
    monkeypatch.setattr(boosting, "ROWS_PER_BLOCK", 40)
    summary = boosting.summarise(df, ["a", "b"], "y")
    assert summary.n_blocks > 3
    for s, one in zip(settings, whole):
        fit = fit_boosted_trees(df, ["a", "b"], "y", [s], summary)[0]
        assert fit.curve == pytest.approx(one.curve, rel=1e-9)
        shape = lambda f: [[(n.node_id, n.feature, n.threshold, n.cover) for n in t.values()] for t in f.model.trees]
        assert shape(fit) == shape(one)
    summary.release()


def test_passes_of_a_fit_use_all_cores_and_plan_no_queries(spark, monkeypatch):
    df = _data(spark).persist()
    monkeypatch.setattr(boosting, "ROWS_PER_BLOCK", 200)
    summary = boosting.summarise(df, ["a", "b"], "y")
    assert summary.n_blocks >= spark.sparkContext.defaultParallelism
    planned, whole = [], type(df).mapInPandas
    monkeypatch.setattr(type(df), "mapInPandas", lambda *args, **kwargs: planned.append(1) or whole(*args, **kwargs))
    fit = fit_boosted_trees(df, ["a", "b"], "y", [BoostSettings(4, 3)], summary)[0]
    assert fit.model.trees and not planned
    summary.release()
