"""Runs, metrics, models and model versions as ordinary tables.

Tables (all append-only, with a partition for each run or version, so that jobs
can log at the same time):

* ``runs``           - one row per trial: settings, status, best round, loss.
* ``run_times``      - when a run's fit started and ended.
* ``run_metrics``    - long-form metrics per run, split and metric; ``round``
                       is null for final metrics and set for per-round curves.
* ``models``         - base score, feature names, label, signature and input
                       example per run.
* ``model_nodes``    - the tree nodes of each run's model.
* ``model_versions`` - registered versions: name, integer version, run.

A trial writes its model and metrics first and its ``runs`` row last, so a
run that appears in ``runs`` is always complete. Readers that pick runs
join through ``runs``.
"""

from __future__ import annotations

import datetime as dt
import json
from itertools import count
from urllib.parse import quote

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyforge.functions.trees import NODE_SCHEMA, TreeModel
from tallyforge.sources.warehouse import Warehouse

__all__ = ["NODE_SCHEMA", "Registry", "best_runs", "final_metric", "latest_versions", "leaderboard", "lineage"]

RUNS_SCHEMA = (
    "experiment string, search_id string, run_id string, trial int, status string, n_estimators int, "
    "max_depth int, max_leaves int, best_round int, loss double"
)
RUN_METRICS_SCHEMA = "experiment string, run_id string, split string, metric string, round int, value double"
MODELS_SCHEMA = (
    "run_id string, base_score double, features array<string>, label string, signature_json string, "
    "input_example_json string"
)
MODEL_VERSIONS_SCHEMA = "name string, version int, run_id string"
EXPERIMENTS_SCHEMA = "experiment string, created_at timestamp"

#: Columns and partition columns of each table.
TABLES = {
    "experiments": (EXPERIMENTS_SCHEMA, ["experiment"]),
    "runs": (RUNS_SCHEMA, ["experiment", "run_id"]),
    "run_times": ("run_id string, started_at timestamp, finished_at timestamp", ["run_id"]),
    "run_metrics": (RUN_METRICS_SCHEMA, ["experiment", "run_id"]),
    "models": (MODELS_SCHEMA, ["run_id"]),
    "model_nodes": (NODE_SCHEMA, ["run_id"]),
    "model_versions": (MODEL_VERSIONS_SCHEMA, ["name", "version"]),
}


class Registry:
    """The tracking tables in a warehouse."""

    def __init__(self, wh: Warehouse):
        self.wh = wh
        self.spark = wh.spark

    def table(self, name: str) -> DataFrame:
        schema = StructType.fromDDL(TABLES[name][0])
        return self.wh.read_or_empty(name, schema).select(schema.names)

    def append(self, name: str, rows) -> None:
        schema, partitions = TABLES[name]
        df = rows if isinstance(rows, DataFrame) else self.spark.createDataFrame(rows, schema)
        self.wh.replace_partitions(name, df, partitions)

    # ------------------------------------------------------------ experiments
    def create_experiment(self, experiment: str) -> None:
        """Create the experiment on first use; a second call is a no-op."""
        exists = self.table("experiments").where(F.col("experiment") == experiment).limit(1).count() > 0
        if not exists:
            self.append("experiments", [(experiment, dt.datetime.now())])

    # ------------------------------------------------------------ models
    def save_models(self, entries: list[tuple[str, TreeModel, str, str, str]]) -> None:
        """Store models: ``(run_id, model, label, signature_json, input_example_json)``.
        Node rows are written before the model rows that make them findable."""
        if not entries:
            return
        ids = [run_id for run_id, *_ in entries]
        if len(set(ids)) != len(ids) or self.table("models").where(F.col("run_id").isin(ids)).limit(1).count():
            raise ValueError(f"a model is already stored for one of the runs {ids}; run ids must be new")
        nodes = [row for run_id, model, *_ in entries for row in model.node_rows(run_id)]
        self.append("model_nodes", nodes)
        self.append("models", [(run_id, float(m.base_score), list(m.features), label, sig, ex)
                               for run_id, m, label, sig, ex in entries])

    def load_model(self, run_id: str) -> TreeModel:
        """A run's model. The node rows are bounded by the model's settings."""
        meta = self.table("models").where(F.col("run_id") == run_id).limit(1).collect()
        if not meta:
            raise LookupError(f"no model stored for run {run_id}")
        nodes = self.table("model_nodes").where(F.col("run_id") == run_id).collect()
        return TreeModel.from_rows(meta[0]["base_score"], meta[0]["features"], nodes)

    def signature(self, run_id: str) -> dict:
        meta = self.table("models").where(F.col("run_id") == run_id).limit(1).collect()
        return json.loads(meta[0]["signature_json"]) if meta and meta[0]["signature_json"] else {}

    # ------------------------------------------------------------ versions
    def _claim(self, name: str, version: int) -> bool:
        """Take a version number; only one job can create the file that stands for it."""
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(f"{self.wh.root}/model_versions_taken/{quote(name, safe='')}/{version}")
        fs = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if fs.getScheme() == "file":  # Hadoop's local files are not created atomically
            fs.mkdirs(path.getParent())
            return jvm.java.io.File(path.toUri().getPath()).createNewFile()
        try:
            fs.create(path, False).close()
        except Py4JJavaError:
            if fs.exists(path):
                return False
            raise
        return True

    def register(self, name: str, run_id: str) -> DataFrame:
        """Add ``run_id`` as the next version of ``name``. Jobs that register at the
        same time get different numbers."""
        newest = self.table("model_versions").where(F.col("name") == name).agg(F.max("version")).first()[0]
        version = next(v for v in count(int(newest or 0) + 1) if self._claim(name, v))
        row = self.spark.createDataFrame([(name, version, run_id)], MODEL_VERSIONS_SCHEMA)
        self.append("model_versions", row)
        return row

    def register_version(self, name: str, version: int, run_id: str) -> None:
        """Add ``run_id`` under a version number of the caller's choice."""
        if not self._claim(name, int(version)):
            raise ValueError(f"version {version} of {name} is taken")
        self.append("model_versions", [(name, int(version), run_id)])

    def latest_versions(self) -> DataFrame:
        return latest_versions(self.table("model_versions"))

    def resolve(self, name: str, version: int | None = None) -> tuple[int, str]:
        """``(version, run_id)``: the given version, or the newest by number."""
        versions = self.table("model_versions").where(F.col("name") == name)
        if version is not None:
            rows = versions.where(F.col("version") == version).select("version", "run_id").limit(1).collect()
        else:
            rows = latest_versions(versions).select("version", "run_id").collect()
        if not rows:
            raise LookupError(f"model {name} has no version {version if version is not None else ''}".strip())
        return int(rows[0]["version"]), rows[0]["run_id"]

    def load_registered(self, name: str, version: int | None = None) -> tuple[int, TreeModel]:
        v, run_id = self.resolve(name, version)
        return v, self.load_model(run_id)


def latest_versions(model_versions: DataFrame) -> DataFrame:
    """Per model name, the row with the largest integer version."""
    return model_versions.groupBy("name").agg(
        F.max("version").alias("version"), F.max_by("run_id", "version").alias("run_id")
    )


def final_metric(run_metrics: DataFrame, split: str, metric: str, alias: str = "value") -> DataFrame:
    """``(run_id, <alias>)`` for one final (round-less) metric."""
    return (
        run_metrics.where((F.col("split") == split) & (F.col("metric") == metric) & F.col("round").isNull())
        .groupBy("run_id")
        .agg(F.first("value").alias(alias))
    )


def _usable(c):
    return c.isNotNull() & ~F.isnan(c)


def best_runs(runs: DataFrame, run_metrics: DataFrame, experiment: str, metric: str = "root_mean_squared_error",
              split: str = "val", ascending: bool = True, require_ok: bool = True, search_id: str | None = None,
              k: int = 1) -> DataFrame:
    """The top ``k`` runs of an experiment by one final metric; runs with a
    null or NaN value are skipped and ties go to the smallest run_id."""
    r = runs.where(F.col("experiment") == experiment)
    if require_ok:
        r = r.where(F.col("status") == "ok")
    if search_id is not None:
        r = r.where(F.col("search_id") == search_id)
    m = final_metric(run_metrics.where(F.col("experiment") == experiment), split, metric, "metric_value")
    j = r.join(m, "run_id").where(_usable(F.col("metric_value")))
    order = F.col("metric_value").asc() if ascending else F.col("metric_value").desc()
    return j.orderBy(order, F.col("run_id").asc()).limit(k)


def leaderboard(runs: DataFrame, run_metrics: DataFrame, experiment: str, k: int = 5) -> DataFrame:
    """The ``k`` best ok runs by validation RMSE with settings and test RMSE."""
    top = best_runs(runs, run_metrics, experiment, k=k)
    test = final_metric(run_metrics.where(F.col("experiment") == experiment), "test", "root_mean_squared_error", "test_rmse")
    ranked = top.join(test, "run_id", "left").withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("metric_value").asc(), F.col("run_id").asc())).cast("int")
    )
    return ranked.select("rank", "run_id", "n_estimators", "max_depth", "max_leaves",
                         F.col("metric_value").alias("val_rmse"), "test_rmse")


def lineage(model_versions: DataFrame, runs: DataFrame, run_metrics: DataFrame, name: str) -> DataFrame:
    """Every version of ``name`` with its run's settings and errors."""
    versions = model_versions.where(F.col("name") == name).select("version", "run_id")
    settings = runs.select("run_id", "n_estimators", "max_depth", "max_leaves").dropDuplicates(["run_id"])
    val = final_metric(run_metrics, "val", "root_mean_squared_error", "val_rmse")
    test = final_metric(run_metrics, "test", "root_mean_squared_error", "test_rmse")
    return (
        versions.join(settings, "run_id", "left").join(val, "run_id", "left").join(test, "run_id", "left")
        .select("version", "run_id", "n_estimators", "max_depth", "max_leaves", "val_rmse", "test_rmse")
    )
