import math
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyforge.functions.metrics import METRIC_NAMES, regression_metrics
from tallyforge.functions.trees import Node, TreeModel, score
from tallyforge.operators import registry as reg
from tallyforge.operators import search
from tallyforge.operators.boosting import BoostSettings, FitResult
from tallyforge.operators.search import hyperparameter_search, parallel_search, propose_open


def _data(spark, n=240, seed=11):
    # Made-up training rows: two count features, a label and a split.
    rng = np.random.default_rng(seed)
    a = rng.integers(0, 25, n)
    b = rng.integers(0, 4, n)
    y = 800.0 * a + 3000.0 * (b > 1) + rng.normal(0, 400, n)
    split = np.where(np.arange(n) % 10 < 5, "train", np.where(np.arange(n) % 10 < 8, "val", "test"))
    rows = [(f"k{i:04d}", int(a[i]), int(b[i]), float(y[i]), str(split[i])) for i in range(n)]
    return spark.createDataFrame(rows, "key string, a bigint, b bigint, y double, split string")


def test_search_logs_complete_runs_and_resumes(spark, wh):
    df = _data(spark)
    registry = reg.Registry(wh)
    first = hyperparameter_search(df, registry, ["a", "b"], "y", "key", "exp", n_trials=3, seed=1,
                                  search_id="s1", stop_after=1)
    assert [r["trial"] for r in first.runs.collect()] == [0]
    first_id = first.runs.first()["run_id"]
    done = hyperparameter_search(df, registry, ["a", "b"], "y", "key", "exp", n_trials=3, seed=1, search_id="s1")
    runs = done.runs.orderBy("trial").collect()
    assert [r["trial"] for r in runs] == [0, 1, 2]
    assert len({r["run_id"] for r in runs}) == 3
    assert runs[0]["run_id"] == first_id
    metrics = registry.table("run_metrics")
    for r in runs:
        assert r["status"] == "ok"
        assert 5 <= r["n_estimators"] <= 100 and r["max_depth"] in (3, 4, 5)
        model = registry.load_model(r["run_id"])
        assert len(model.trees) <= r["n_estimators"]
        val = score(df.where("split = 'val'"), model).agg(
            F.sqrt(F.avg((F.col("y") - F.col("prediction")) ** 2))).first()[0]
        assert math.isclose(val, r["loss"], rel_tol=1e-9)
        final = metrics.where((F.col("run_id") == r["run_id"]) & F.col("round").isNull())
        assert final.count() == 27
    best = reg.best_runs(registry.table("runs"), metrics, "exp").first()
    assert best["metric_value"] == min(r["loss"] for r in runs)
    board = reg.leaderboard(registry.table("runs"), metrics, "exp").collect()
    assert [r["rank"] for r in board] == [1, 2, 3]
    assert [r["val_rmse"] for r in board] == sorted(r["loss"] for r in runs)


def test_parallel_trials_are_logged_one_by_one(spark, wh):
    # Made-up fits: trial 2 fails, trial 3 stops the search while others run.
    df, registry, tried = _data(spark), reg.Registry(wh), []
    model = TreeModel(10.0, ["a", "b"], [])

    def fit(trial, settings):
        tried.append(trial)
        if trial == 2:
            raise ValueError("made to fail")
        if trial == 3 and tried.count(3) == 1:
            raise ConnectionError("made to stop")
        time.sleep(0.5)
        return FitResult(settings, model, curve=[1.0], best_round=0)

    search = lambda: parallel_search(df, registry, ["a", "b"], "y", "key", "exp", 8, seed=3, search_id="s", n_startup=4, max_running=2, fit=fit)
    with pytest.raises(ConnectionError):
        search()
    logged = {r["trial"] for r in registry.table("runs").collect()}
    assert {0, 1, 2} <= logged and 3 not in logged
    runs = {r["trial"]: r for r in search().runs.collect()}
    assert sorted(runs) == list(range(8)) and all(tried.count(t) == 1 for t in range(8) if t != 3)
    assert [t for t in runs if runs[t]["status"] == "failed"] == [2] and runs[2]["loss"] is None
    times = {r["run_id"]: (r["started_at"], r["finished_at"]) for r in registry.table("run_times").collect()}
    assert set(times) == {r["run_id"] for r in runs.values()}
    open_at = lambda moment: sum(a <= moment < b for a, b in times.values())
    assert max(open_at(a) for a, _ in times.values()) == 2


def test_open_trials_are_not_proposed_again(spark):
    history = [(10 * i + 5, 3 + i % 3, None, float(i)) for i in range(8)]
    opened = []
    for trial in range(20, 24):
        opened.append(propose_open(spark, history, opened, trial, seed=1))
    assert len(set(opened)) == 4 and all(isinstance(s, BoostSettings) for s in opened)


def test_a_search_sums_up_its_training_rows_once(spark, wh, monkeypatch):
    # Made-up fits: only the number of summaries matters.
    fits = lambda df, features, label, settings, summary, **options: [
        FitResult(s, TreeModel(10.0, features, []), curve=[1.0], best_round=0) for s in settings]
    monkeypatch.setattr(search, "fit_boosted_trees", fits)
    made, whole = [], search.summarise
    monkeypatch.setattr(search, "summarise", lambda *args: made.append(1) or whole(*args))
    runs = parallel_search(_data(spark), reg.Registry(wh), ["a", "b"], "y", "key", "exp", 3, max_running=2).runs
    assert runs.where("status = 'ok'").count() == 3 and len(made) == 1
    hyperparameter_search(_data(spark), reg.Registry(wh), ["a", "b"], "y", "key", "exp", 3, n_startup=2)
    assert len(made) == 2


def test_trials_with_the_same_trees_are_scored_once(spark, monkeypatch):
    # Made-up models: trials 0 and 5 ended with equal trees, trial 3 has none.
    tree = lambda: {0: Node(0, "a", 12.0, True, 1, 2), 1: Node(1, leaf_value=-5.0), 2: Node(2, leaf_value=5.0)}
    fit = lambda *trees: FitResult(BoostSettings(9, 3), TreeModel(100.0, ["a", "b"], list(trees)), [1.0])
    fits, df, prepared = [(0, fit(tree())), (3, fit()), (5, fit(tree()))], _data(spark), []
    arrays = TreeModel._arrays
    monkeypatch.setattr(TreeModel, "_arrays", lambda model: prepared.append(model) or arrays(model))
    found = {(r["trial"], r["split"]): r for r in search._batch_metrics(df, "y", fits, "split").collect()}
    assert len(prepared) == 2
    assert set(found) == {(t, s) for t in (0, 3, 5) for s in ("train", "val", "test")}
    for trial, f in fits:
        for r in regression_metrics(score(df, f.model), "y", "prediction", ["split"]).collect():
            assert all(math.isclose(found[trial, r["split"]][m], r[m], rel_tol=1e-9) for m in METRIC_NAMES)
