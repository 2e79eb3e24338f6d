"""How far a new model version shifts the predictions for the same rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyforge.functions.trees import TreeModel, score

#: Parts into which the distinct predictions are cut, so that running shares need no single task.
PARTS = 256


def score_drift(rows: DataFrame, models: dict[int, TreeModel]) -> DataFrame:
    """One row per version that has a predecessor: means, changes per row, and
    the largest gap between the two versions' cumulative shares of rows."""
    versions = sorted(models)
    scored = rows
    for v in versions:
        scored = score(scored, models[v]).withColumnRenamed("prediction", f"_version_{v}")
    pairs = scored.select(F.inline(F.array(*[
        F.struct(F.lit(new).alias("version"), F.lit(old).alias("previous_version"),
                 F.col(f"_version_{old}").alias("previous"), F.col(f"_version_{new}").alias("current"))
        for old, new in zip(versions, versions[1:])
    ])))
    change = F.abs(F.col("current") - F.col("previous"))
    summary = pairs.groupBy("version", "previous_version").agg(
        F.count("*").alias("row_count"),
        F.avg("previous").alias("previous_mean"),
        F.avg("current").alias("current_mean"),
        F.avg(change).alias("mean_absolute_change"),
        F.max(change).alias("max_absolute_change"),
        F.count_if(F.col("previous") != F.col("current")).alias("changed_rows"),
    )
    return summary.join(_largest_gap(pairs), "version").select(
        *summary.columns, (F.col("gap") / F.col("row_count")).alias("distribution_gap"))


def _largest_gap(pairs: DataFrame) -> DataFrame:
    """``version, gap``: the largest difference in rows at or below any value."""
    sides = F.array(F.struct(F.col("previous").alias("value"), F.lit(-1).alias("n")),
                    F.struct(F.col("current").alias("value"), F.lit(1).alias("n")))
    steps = pairs.select("version", F.inline(sides)).groupBy("version", "value").agg(F.sum("n").alias("n"))
    cuts = steps.groupBy("version").agg(F.percentile_approx("value", [i / PARTS for i in range(1, PARTS)]).alias("cuts"))
    parted = steps.join(cuts, "version").select(
        "version", "value", "n", F.size(F.filter("cuts", lambda c: c < F.col("value"))).alias("part"))
    before = Window.partitionBy("version").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parted.groupBy("version", "part").agg(F.sum("n").alias("total")).select(
        "version", "part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("before"))
    inside = F.sum("n").over(Window.partitionBy("version", "part").orderBy("value"))
    return parted.withColumn("inside", inside).join(parts, ["version", "part"]).groupBy("version").agg(
        F.max(F.abs(F.col("before") + F.col("inside"))).alias("gap"))
