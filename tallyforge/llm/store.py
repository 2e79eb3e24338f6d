"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def shared_folder(spark: SparkSession) -> str:
    """A new folder name under ``spark.checkpoint.dir``.

    Only a session on one machine may leave that setting out; it then gets a
    temporary folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local[") and spark.sparkContext.master != "local":
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = tempfile.gettempdir()
    return f"{root.rstrip('/')}/tallyforge-{uuid4().hex}"


#: Makes Spark remove a query's shuffle files when the query ends.
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame) -> DataFrame:
    """Write the rows to a shared folder and read them back, so that later jobs start from there.

    Nothing reads the shuffle files of the write again, so they go at once.
    """
    spark = df.sparkSession
    path, before = shared_folder(spark), spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def join_on_key(rows: DataFrame, groups: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Join rows with a grouped table on its key, splitting keys that hold many rows.

    ``groups`` is already partitioned by the key, and Spark would deal out the
    rows in the same way, one task per key. A second join column, derived from
    the key, makes it deal out both sides anew; adaptive execution can then
    split the partitions that a frequent key makes large.
    """
    spread = F.xxhash64(F.col(key))
    left = rows.withColumn("_spread", spread)
    right = groups.withColumn("_spread", spread)
    return left.join(right, [key, "_spread"], how).drop("_spread")


def numbered(rows: DataFrame, group: str, *order: str) -> DataFrame:
    """Add ``at``, each row's place in its group from 0, and ``size``, the group's number of rows.

    Rows are sorted over all partitions; only each partition's count per group is summed up further.
    """
    sorted_rows = rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    placed = stored(sorted_rows.withColumns({"part": F.spark_partition_id(), "seq": F.monotonically_increasing_id()}))
    whole = Window.partitionBy(group)
    before = F.sum("rows").over(whole.orderBy("part")) - F.col("rows")
    runs = placed.groupBy(group, "part").agg(F.min("seq").alias("low"), F.count("*").alias("rows"))
    runs = runs.select(group, "part", (before - F.col("low")).alias("shift"), F.sum("rows").over(whole).alias("size"))
    return placed.join(runs, [group, "part"]).withColumn("at", F.col("seq") + F.col("shift")).drop("part", "seq", "shift")
