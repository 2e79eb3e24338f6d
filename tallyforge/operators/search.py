"""Hyperparameter search over boosted-tree settings, logged as runs.

Space: ``n_estimators`` uniform integer 5..100, ``max_depth`` one of 3, 4, 5,
``max_leaves`` none or uniform integer 5..100 (even odds).

* ``sample_trials``: seeded random draws as a Spark query over
  ``spark.range`` (hash-derived uniforms), so a trial's draw depends only on
  the seed and its number.
* ``propose_tpe``: Tree-structured Parzen Estimator proposals (Bergstra et
  al., 2011) as a query over the finished trials: the best quarter by loss
  is "good", the rest "bad"; each parameter gets smoothed frequencies over
  coarse cells with the prior mixed in (the leaf count is scored only where
  it is active); candidate draws are scored by the summed log density
  ratio and the top ones proposed. Everything is small equi-joins and
  aggregates - no pairing of candidates with trials.
* ``hyperparameter_search``: the first trials are random, later batches
  adaptive. Each batch of trials is fitted in shared Spark passes, scored on
  all splits in one aggregate, and logged: model and metrics first, the
  ``runs`` row last. Re-running with the same ``search_id`` continues from
  the logged runs without refitting finished trials.
"""

from __future__ import annotations

import datetime as dt
import json
import logging
import math
import uuid
from collections.abc import Callable
from concurrent.futures import FIRST_COMPLETED, Future, ThreadPoolExecutor, wait
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyforge.functions.metrics import METRIC_NAMES, metric_columns
from tallyforge.functions.trees import TreeModel
from tallyforge.operators.boosting import BoostSettings, FitResult, TrainingSummary, fit_boosted_trees, summarise
from tallyforge.operators.features import resolve_column
from tallyforge.operators.registry import Registry

log = logging.getLogger(__name__)

N_MIN, N_MAX = 5, 100
DEPTHS = (3, 4, 5)
LEAVES_MIN, LEAVES_MAX = 5, 100
CELL = 8  # width of the integer cells the TPE densities are kept over


def _uniform(seed: int, trial: str, name: str) -> str:
    return f"(pmod(xxhash64({int(seed)}, {trial}, '{name}'), 9007199254740992) / 9007199254740992.0D)"


def sample_trials(spark: SparkSession, n: int, seed: int, start: int = 0, stream: str = "draw") -> DataFrame:
    """``n`` random settings for trial numbers ``start .. start+n-1``."""
    t = "id"
    return spark.range(start, start + n).selectExpr(
        "CAST(id AS INT) AS trial",
        f"CAST({N_MIN} + floor({_uniform(seed, t, stream + ':n_estimators')} * {N_MAX - N_MIN + 1}) AS INT) AS n_estimators",
        f"CAST(element_at(array({', '.join(map(str, DEPTHS))}), CAST(1 + floor({_uniform(seed, t, stream + ':max_depth')} * {len(DEPTHS)}) AS INT)) AS INT) AS max_depth",
        f"IF({_uniform(seed, t, stream + ':leaf_choice')} < 0.5D, CAST(NULL AS INT), "
        f"CAST({LEAVES_MIN} + floor({_uniform(seed, t, stream + ':max_leaves')} * {LEAVES_MAX - LEAVES_MIN + 1}) AS INT)) AS max_leaves",
    )


def _cells(df: DataFrame) -> DataFrame:
    """Each trial's parameters as ``(param, cell)`` rows."""
    return df.selectExpr(
        "*",
        f"inline(array("
        f"named_struct('param', 'n_estimators', 'cell', CAST(floor((n_estimators - {N_MIN}) / {CELL}) AS STRING)),"
        f"named_struct('param', 'max_depth', 'cell', CAST(max_depth AS STRING)),"
        f"named_struct('param', 'leaf_choice', 'cell', IF(max_leaves IS NULL, 'none', 'int')),"
        f"named_struct('param', 'max_leaves', 'cell', IF(max_leaves IS NULL, NULL, CAST(floor((max_leaves - {LEAVES_MIN}) / {CELL}) AS STRING)))"
        f"))",
    ).where(F.col("cell").isNotNull())


def _prior(spark: SparkSession) -> DataFrame:
    """Prior probability of each ``(param, cell)`` under the search space."""
    rows = []
    n_vals = N_MAX - N_MIN + 1
    for c in range(math.ceil(n_vals / CELL)):
        rows.append(("n_estimators", str(c), min(CELL, n_vals - c * CELL) / n_vals))
    for d in DEPTHS:
        rows.append(("max_depth", str(d), 1 / len(DEPTHS)))
    rows += [("leaf_choice", "none", 0.5), ("leaf_choice", "int", 0.5)]
    l_vals = LEAVES_MAX - LEAVES_MIN + 1
    for c in range(math.ceil(l_vals / CELL)):
        rows.append(("max_leaves", str(c), min(CELL, l_vals - c * CELL) / l_vals))
    return spark.createDataFrame(rows, "param string, cell string, prior double")


def propose_tpe(spark: SparkSession, history: DataFrame, n: int, seed: int, start: int, n_candidates: int = 64,
                gamma: float = 0.25, prior_weight: float = 1.0) -> DataFrame:
    """``n`` proposals (trial numbers ``start..``) from finished trials
    ``history(n_estimators, max_depth, max_leaves, loss)``."""
    finished = history.where(F.col("loss").isNotNull() & ~F.isnan("loss"))
    n_hist = finished.count()
    if n_hist < 2:
        return sample_trials(spark, n, seed, start)
    n_good = max(1, math.ceil(gamma * n_hist))
    ranked = finished.selectExpr("*", "row_number() OVER (ORDER BY loss, n_estimators, max_depth, max_leaves) AS _r")
    grouped = ranked.withColumn("grp", F.when(F.col("_r") <= n_good, F.lit("good")).otherwise(F.lit("bad")))
    counts = _cells(grouped).groupBy("param", "cell").agg(
        F.count_if(F.col("grp") == "good").alias("n_good"), F.count_if(F.col("grp") == "bad").alias("n_bad"))
    group_sizes = _cells(grouped).groupBy("param").agg(
        F.count_if(F.col("grp") == "good").alias("tot_good"), F.count_if(F.col("grp") == "bad").alias("tot_bad"))
    w = float(prior_weight)
    dens = (
        _prior(spark).join(counts, ["param", "cell"], "left").join(group_sizes, "param", "left").fillna(0)
        .select(
            "param", "cell",
            ((F.col("n_good") + w * F.col("prior")) / (F.col("tot_good") + w)).alias("l"),
            ((F.col("n_bad") + w * F.col("prior")) / (F.col("tot_bad") + w)).alias("g"),
        )
    )
    # Candidate draws use their own random stream, numbered after the trial.
    cands = sample_trials(spark, n_candidates, seed, start * 1000, stream=f"tpe{start}").withColumnRenamed("trial", "cand")
    scored = (
        _cells(cands).join(F.broadcast(dens), ["param", "cell"])
        .groupBy("cand", "n_estimators", "max_depth", "max_leaves")
        .agg(F.sum(F.log(F.col("l") / F.col("g"))).alias("score"))
    )
    best = scored.orderBy(F.col("score").desc(), F.col("cand")).limit(n)
    return best.selectExpr(
        f"CAST({start} - 1 + row_number() OVER (ORDER BY score DESC, cand) AS INT) AS trial",
        "n_estimators", "max_depth", "max_leaves",
    )


@dataclass
class SearchResult:
    search_id: str
    runs: DataFrame


def signature_json(df: DataFrame, features: list[str], label: str) -> str:
    """Input and output columns with their type names, bound by name."""
    names = {"bigint": "long", "int": "integer", "double": "double", "float": "float", "string": "string",
             "boolean": "boolean", "date": "date", "timestamp": "datetime", "timestamp_ntz": "datetime",
             "smallint": "integer", "tinyint": "integer", "binary": "binary"}
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    return json.dumps({
        "inputs": [{"name": f, "type": names.get(types[f], types[f])} for f in features],
        "outputs": [{"name": label, "type": names.get(types[label], types[label])}],
    })


def signature_rows(signature_json: str) -> list[tuple]:
    """``(role, position, column_name, column_type)`` rows of a signature."""
    sig = json.loads(signature_json)
    rows = [("input", i, c["name"], c["type"]) for i, c in enumerate(sig["inputs"])]
    rows += [("output", i, c["name"], c["type"]) for i, c in enumerate(sig["outputs"])]
    return rows


def input_example(df: DataFrame, key: str, features: list[str], n: int = 5) -> DataFrame:
    """The first ``n`` training rows by key, features only plus the key."""
    return df.orderBy(F.col(key).asc()).limit(n).select(key, *features)


def _batch_metrics(df: DataFrame, label: str, fits: list[tuple[int, FitResult]], split_col: str) -> DataFrame:
    """Final metrics of every fitted trial on every split, in one aggregate.
    One vectorised UDF call per Arrow batch predicts with all models at once. Trials
    that ended with the same trees share a model, so each row is scored once for it."""
    models: list[TreeModel] = []
    trials_of: list[list[int]] = []
    for trial, fit in fits:
        if fit.model not in models:
            models.append(fit.model)
            trials_of.append([])
        trials_of[models.index(fit.model)].append(trial)
    features = models[0].features
    prepared = [(m.base_score, m._arrays()) for m in models]

    @F.pandas_udf("array<double>")
    def predict_all(*series: pd.Series) -> pd.Series:
        x = np.column_stack([pd.to_numeric(s, errors="coerce").astype("float64").to_numpy() for s in series])
        preds = np.column_stack([TreeModel(base, features).predict_numpy(x, arrays) for base, arrays in prepared])
        return pd.Series(list(preds))

    names = models[0].bind_names(df)
    scored = df.where(F.col(label).isNotNull()).select(
        F.col(split_col).alias("split"), F.col(label).cast("double").alias("label"),
        predict_all(*[F.expr(names[f.lower()]) for f in features]).alias("_p"),
    )
    long = scored.select("split", "label", F.posexplode("_p").alias("_model", "prediction"))
    metrics = long.groupBy("_model", "split").agg(*metric_columns(F.col("label"), F.col("prediction")))
    trials = F.array(*[F.array(*[F.lit(t) for t in same]) for same in trials_of])
    return metrics.withColumn("trial", F.explode(F.get(trials, F.col("_model")))).drop("_model")


def _shared_summary(data: DataFrame, features: list[str], label: str, split_col: str) -> TrainingSummary | None:
    """The summary that all fits of a search use; none if the data don't allow it, so
    that each trial's own fit fails and is logged."""
    try:
        return summarise(data, features, label, split_col)
    except (ValueError, ArithmeticError, LookupError) as exc:
        log.warning("no summary of the training rows: %s", exc)
        return None


def _fit_trials(data: DataFrame, features: list[str], label: str, settings: list[BoostSettings], split_col: str,
                scratch_dir: str, summary: TrainingSummary | None = None) -> list[FitResult]:
    """Fit all trials together; if that fails, each alone, so that only trials
    whose own settings or data fail are marked. Errors of the cluster are raised:
    a resumed search then fits these trials again."""
    try:
        return fit_boosted_trees(data, features, label, settings, summary, split_col=split_col, scratch_dir=scratch_dir)
    except (ValueError, ArithmeticError, LookupError) as exc:
        if len(settings) > 1:
            return [_fit_trials(data, features, label, [s], split_col, scratch_dir, summary)[0] for s in settings]
        log.warning("fit failed for %s: %s", settings[0], exc)
        return [FitResult(settings[0], None, error=str(exc))]


def _log_trials(registry: Registry, data: DataFrame, label: str, split_col: str, search: tuple[str, str],
                fits: dict[int, FitResult], about: tuple[str, str]) -> dict[int, str]:
    """Log finished trials: models and metrics first, the ``runs`` rows last. Returns their run ids.

    ``search`` is the experiment and the search id, ``about`` the models' signature and input example."""
    experiment, search_id = search
    run_ids = {i: uuid.uuid4().hex for i in fits}
    ok = [(i, f) for i, f in fits.items() if f.error is None]
    metric_rows, losses = [], {}
    if ok:
        for r in _batch_metrics(data, label, ok, split_col).collect():
            i = int(r["trial"])
            metric_rows += [(experiment, run_ids[i], r["split"], m, None, None if r[m] is None else float(r[m])) for m in METRIC_NAMES]
            if r["split"] == "val":
                losses[i] = float(r["root_mean_squared_error"])
        metric_rows += [(experiment, run_ids[i], "val", "root_mean_squared_error", rnd, float(v)) for i, f in ok for rnd, v in enumerate(f.curve)]
        registry.save_models([(run_ids[i], f.model, label, *about) for i, f in ok])
        registry.append("run_metrics", metric_rows)
    rows = []
    for i, f in fits.items():
        done, s = f.error is None, f.settings
        rows.append((experiment, search_id, run_ids[i], i, "ok" if done else "failed", s.n_estimators, s.max_depth, s.max_leaves,
                     f.best_round if done else None, losses.get(i, math.nan) if done else None))
    registry.append("runs", rows)
    return run_ids


def hyperparameter_search(
    df: DataFrame,
    registry: Registry,
    features: list[str],
    label: str,
    key: str,
    experiment: str,
    n_trials: int = 32,
    seed: int = 42,
    search_id: str | None = None,
    n_startup: int = 20,
    batch_size: int = 12,
    split_col: str = "split",
    stop_after: int | None = None,
) -> SearchResult:
    """Run (or continue) a search; returns this search's ``runs`` rows.

    ``df`` holds the key, features, label and split columns. ``stop_after``
    ends the call after that many new trials have been logged (a stop part
    way through a search)."""
    spark = df.sparkSession
    features = [resolve_column(df, f) for f in features]
    search_id = search_id or uuid.uuid4().hex
    registry.create_experiment(experiment)
    signature = signature_json(df, features, label)
    example_rows = input_example(df.where(F.col(split_col) == "train"), key, features).toPandas()
    example = example_rows.to_json(orient="records")
    data = df.persist()
    summary = None
    logged = 0
    try:
        while True:
            runs = registry.table("runs").where((F.col("experiment") == experiment) & (F.col("search_id") == search_id))
            done = {int(r["trial"]) for r in runs.select("trial").collect()}
            remaining = [i for i in range(n_trials) if i not in done]
            if not remaining:
                break
            first = remaining[0]
            if first < n_startup:
                batch = [i for i in remaining if i < min(n_startup, n_trials)]
                proposals = sample_trials(spark, n_trials, seed).where(F.col("trial").isin(batch))
            else:
                start = n_startup + ((first - n_startup) // batch_size) * batch_size
                batch = [i for i in remaining if start <= i < min(start + batch_size, n_trials)]
                history = runs.where(F.col("trial") < start).select("n_estimators", "max_depth", "max_leaves", "loss")
                proposals = propose_tpe(spark, history, min(batch_size, n_trials - start), seed, start)
                proposals = proposals.where(F.col("trial").isin(batch))
            if stop_after is not None:
                batch = batch[: max(stop_after - logged, 0)]
                proposals = proposals.where(F.col("trial").isin(batch))
                if not batch:
                    break
            settings = {int(r["trial"]): BoostSettings(int(r["n_estimators"]), int(r["max_depth"]),
                                                       None if r["max_leaves"] is None else int(r["max_leaves"]))
                        for r in proposals.collect()}
            order = sorted(settings)
            summary = summary or _shared_summary(data, features, label, split_col)
            fits = _fit_trials(data, features, label, [settings[i] for i in order], split_col, f"{registry.wh.root}/_scratch", summary)
            _log_trials(registry, data, label, split_col, (experiment, search_id), dict(zip(order, fits)), (signature, example))
            logged += len(order)
            if stop_after is not None and logged >= stop_after:
                break
    finally:
        if summary:
            summary.release()
        data.unpersist()
    runs = registry.table("runs").where((F.col("experiment") == experiment) & (F.col("search_id") == search_id))
    return SearchResult(search_id, runs)


def propose_open(spark: SparkSession, history: list[tuple], running: list[BoostSettings], trial: int, seed: int) -> BoostSettings:
    """Settings for one more trial while others run.

    ``history`` holds ``(n_estimators, max_depth, max_leaves, loss)`` of finished trials.
    A running one counts as if it ended with the worst loss so far, so that the next
    proposal keeps away from it, and is never proposed again."""
    worst = max((h[3] for h in history), default=0.0)
    assumed = [(s.n_estimators, s.max_depth, s.max_leaves, worst) for s in running]
    known = spark.createDataFrame([*history, *assumed], "n_estimators int, max_depth int, max_leaves int, loss double")
    proposed = propose_tpe(spark, known, len(running) + 1, seed, trial).orderBy("trial").collect()
    return _first_new([BoostSettings(r["n_estimators"], r["max_depth"], r["max_leaves"]) for r in proposed], running)


def _first_new(proposed: list[BoostSettings], running: list[BoostSettings]) -> BoostSettings:
    return next(s for s in proposed if s not in running)


def parallel_search(
    df: DataFrame,
    registry: Registry,
    features: list[str],
    label: str,
    key: str,
    experiment: str,
    n_trials: int = 32,
    seed: int = 42,
    search_id: str | None = None,
    n_startup: int = 20,
    max_running: int = 4,
    split_col: str = "split",
    fit: Callable[[int, BoostSettings], FitResult] | None = None,
) -> SearchResult:
    """Run (or continue) a search with up to ``max_running`` trials at a time.

    Each trial is fitted by Spark jobs of its own and logged as soon as it ends, so a
    stop costs only the trials that are running. A trial whose own settings or data
    fail is logged as failed and the search goes on; errors of the cluster end it once
    the running trials are done. :func:`hyperparameter_search` fits trials together,
    which takes fewer jobs in all. ``fit`` replaces the fit of a trial."""
    spark = df.sparkSession
    features = [resolve_column(df, f) for f in features]
    search_id = search_id or uuid.uuid4().hex
    registry.create_experiment(experiment)
    example = input_example(df.where(F.col(split_col) == "train"), key, features).toPandas().to_json(orient="records")
    about, data = (signature_json(df, features, label), example), df.persist()
    summary = None if fit else _shared_summary(data, features, label, split_col)
    fit = fit or (lambda _, s: fit_boosted_trees(data, features, label, [s], summary, split_col=split_col, scratch_dir=f"{registry.wh.root}/_scratch")[0])

    def run(trial: int, settings: BoostSettings) -> None:
        started = dt.datetime.now()
        try:
            found = fit(trial, settings)
        except (ValueError, ArithmeticError, LookupError) as exc:
            log.warning("fit failed for %s: %s", settings, exc)
            found = FitResult(settings, None, error=str(exc))
        finished = dt.datetime.now()
        run_ids = _log_trials(registry, data, label, split_col, (experiment, search_id), {trial: found}, about)
        registry.append("run_times", [(run_ids[trial], started, finished)])

    mine = lambda: registry.table("runs").where((F.col("experiment") == experiment) & (F.col("search_id") == search_id))
    done = {r["trial"] for r in mine().select("trial").collect()}
    draws = {r["trial"]: BoostSettings(r["n_estimators"], r["max_depth"], r["max_leaves"])
             for r in sample_trials(spark, n_trials + max_running, seed).collect()}
    running: dict[Future, BoostSettings] = {}
    try:
        with ThreadPoolExecutor(max_running) as pool:
            for trial in (t for t in range(n_trials) if t not in done):
                if len(running) == max_running:
                    ended, _ = wait(running, return_when=FIRST_COMPLETED)
                    for future in ended:
                        del running[future]
                        future.result()
                now = list(running.values())
                if trial < n_startup:
                    settings = _first_new([draws[trial], *(draws[n_trials + i] for i in range(max_running))], now)
                else:
                    ok = mine().where("status = 'ok' AND NOT isnan(loss)").select("n_estimators", "max_depth", "max_leaves", "loss")
                    settings = propose_open(spark, [tuple(r) for r in ok.collect()], now, trial, seed)
                running[pool.submit(run, trial, settings)] = settings
            for future in running:
                future.result()
    finally:
        if summary:
            summary.release()
        data.unpersist()
    return SearchResult(search_id, mine())
