"""Shared plumbing for the end-to-end jobs: where tables live and how the
raw tables are read."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tallyforge.sources.raw import RAW_TABLES, read_parquet_tables
from tallyforge.sources.warehouse import Warehouse


def default_warehouse(spark: SparkSession) -> Warehouse:
    """A new table store under the session's warehouse folder
    (``spark.sql.warehouse.dir``), which a cluster points at shared storage.

    Each job that names no store gets its own, so the runs and versions of one
    job never mix with another's."""
    root = spark.conf.get("spark.sql.warehouse.dir")
    return Warehouse(spark, f"{root.rstrip('/')}/tallyforge/{uuid.uuid4().hex}")


def warehouse_for(spark: SparkSession, warehouse: Warehouse | str | None) -> Warehouse:
    if warehouse is None:
        return default_warehouse(spark)
    if isinstance(warehouse, str):
        return Warehouse(spark, warehouse)
    return warehouse


def raw_tables(spark: SparkSession, source_dir: str, names=RAW_TABLES) -> dict[str, DataFrame]:
    """The raw tables of a delivery folder holding ``<name>.parquet`` files."""
    return read_parquet_tables(spark, source_dir, names)
