"""Jobs that start from headed CSV files: ingest, the whole feature job and
the whole training job."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyforge.operators import registry as reg
from tallyforge.operators import search as srch
from tallyforge.plans import patient_model as pm
from tallyforge.plans import scoring_jobs as sj
from tallyforge.plans.common import warehouse_for
from tallyforge.plans.training_jobs import register_highest_test_rmse, registered_row
from tallyforge.sources.csv import infer_csv_types, ingest_csv_tables, ingest_damaged_csv
from tallyforge.sources.raw import RAW_SCHEMAS, RAW_TABLES
from tallyforge.sources.warehouse import Warehouse


def ingest_raw_tables(spark: SparkSession, csv_root: str, warehouse=None, names=RAW_TABLES) -> DataFrame:
    """Load each ``<csv_root>/<name>.csv`` into table ``<name>`` with its
    declared schema; returns ``(table_name, row_count)``."""
    return ingest_csv_tables(spark, warehouse_for(spark, warehouse), csv_root, list(names), RAW_SCHEMAS)


def ingest_undeclared_tables(spark: SparkSession, csv_root: str, names, warehouse=None) -> DataFrame:
    """Load each ``<csv_root>/<name>.csv`` into table ``<name>`` with types taken
    from its values; returns one row per column with its type and how many rows
    and distinct values it has. Each column is counted from a scan of itself."""
    wh = warehouse_for(spark, warehouse)
    ingest_csv_tables(spark, wh, csv_root, list(names))
    return column_report(wh, names)


def column_report(wh: Warehouse, names) -> DataFrame:
    """One row per column of each table: type, rows, filled rows and distinct values."""
    columns = []
    for name in names:
        table = wh.read(name)
        for i, field in enumerate(table.schema):
            value = F.col(f"`{field.name}`")
            columns.append(table.agg(
                F.lit(name).alias("table_name"), F.lit(i).alias("position"), F.lit(field.name).alias("column_name"),
                F.lit(field.dataType.simpleString().removesuffix("_ntz")).alias("column_type"), F.count("*").alias("row_count"),
                F.count(value).alias("filled_rows"), F.count_distinct(value).alias("distinct_values")))
    return reduce(DataFrame.unionByName, columns)


def refresh_and_score_named_tables(spark: SparkSession, csv_root: str, warehouse=None, model_name: str = pm.MODEL_NAME) -> DataFrame:
    """The regular refresh: load the raw tables, rebuild the prepared and the
    feature table, and score with the newest registered model. Returns name, rows
    and columns of all nine tables. SQL users find them by their bare names if the
    warehouse is in their current database."""
    wh = warehouse_for(spark, warehouse)
    ingest_raw_tables(spark, csv_root, wh)
    pm.publish_features(wh, pm.build_prepared(spark, _tables_from_warehouse(wh), wh))
    sj.score_latest_model(wh, model_name)
    named = {n: wh.read(n) for n in (*RAW_TABLES, pm.PREPARED_TABLE, pm.FEATURE_TABLE, sj.PREDICTIONS_TABLE)}
    return reduce(DataFrame.unionByName, [
        t.agg(F.lit(n).alias("table_name"), F.count("*").alias("row_count"), F.array(*map(F.lit, t.columns)).alias("column_names"))
        for n, t in named.items()])


def csv_type_inference(spark: SparkSession, csv_root: str, names=("patients", "encounters", "claims")) -> DataFrame:
    """Inferred type per column of each ``<name>.csv``."""
    return infer_csv_types(spark, {f"{n}.csv": f"{csv_root.rstrip('/')}/{n}.csv" for n in names})


def _tables_from_warehouse(wh: Warehouse) -> dict[str, DataFrame]:
    missing = [n for n in RAW_TABLES if not wh.exists(n)]
    if missing:
        raise LookupError(f"raw tables missing from the warehouse: {missing}")
    return {n: wh.read(n) for n in RAW_TABLES}


def feature_table_from_csv(spark: SparkSession, csv_root: str, warehouse=None, table_name="claims") -> DataFrame:
    """Reload ``table_name`` (one name or a list) from CSV, then build
    ``prepared_patient_data`` from the six raw tables and publish the keyed
    feature table; returns the published rows."""
    wh = warehouse_for(spark, warehouse)
    ingest_raw_tables(spark, csv_root, wh, [table_name] if isinstance(table_name, str) else table_name)
    prepared = pm.build_prepared(spark, _tables_from_warehouse(wh), wh)
    return pm.publish_features(wh, prepared)


def train_model_from_prepared(spark: SparkSession, csv_root: str, warehouse=None, table_name="claims",
                              experiment_name: str = pm.EXPERIMENT, n_trials: int = 32,
                              model_name: str = pm.MODEL_NAME, seed: int = pm.SEED) -> DataFrame:
    """Reload ``table_name`` from CSV, build the prepared table, train on its
    labelled rows (five counts, hash split), log the search and register the
    run with the highest test RMSE (the registration job's established
    order); returns the registered row with
    its validation and test RMSE."""
    wh = warehouse_for(spark, warehouse)
    ingest_raw_tables(spark, csv_root, wh, [table_name] if isinstance(table_name, str) else table_name)
    pm.build_prepared(spark, _tables_from_warehouse(wh), wh)
    return train_from_prepared(wh, experiment_name, n_trials, model_name, seed)


def train_from_prepared(wh: Warehouse, experiment_name: str, n_trials: int, model_name: str, seed: int = pm.SEED) -> DataFrame:
    """The training part of :func:`train_model_from_prepared`, from the prepared table as it is."""
    rows = pm.prepared_training_rows(wh.read(pm.PREPARED_TABLE), seed)
    registry = reg.Registry(wh)
    srch.hyperparameter_search(rows, registry, pm.FEATURES, pm.LABEL, pm.KEY, experiment_name, n_trials, seed)
    return registered_row(registry, register_highest_test_rmse(registry, experiment_name, model_name))


def score_newest_version(wh: Warehouse, model_name: str = pm.MODEL_NAME) -> DataFrame:
    """``(PatientId, prediction)`` for every prepared patient with the newest
    registered version."""
    from tallyforge.functions.trees import score

    _, model = reg.Registry(wh).load_registered(model_name)
    return score(wh.read(pm.PREPARED_TABLE), model).select(pm.KEY, F.col("prediction"))


def ingest_damaged_claims(spark: SparkSession, csv_root: str, warehouse=None) -> DataFrame:
    """Load the sound lines of ``<csv_root>/claims.csv`` into table ``claims`` and keep
    the damaged ones in ``claims_rejected``. Returns one row per line of the file: the
    claim's keys as written, why the line was rejected, and ``Total`` as loaded."""
    lines = ingest_damaged_csv(spark, warehouse_for(spark, warehouse), csv_root, "claims", RAW_SCHEMAS["claims"])
    written = lambda c: F.when(F.col("reason").isNull(), F.col(c)).otherwise(F.col(f"texts.{c}")).alias(c)
    return lines.select(written("Id"), written("PatientId"), "reason", "bad_column", F.when(F.col("reason").isNull(), F.col("Total")).alias("Total"))
