"""Regression error metrics as one aggregate.

With ``e = label - prediction``:

==================================  ===========================================
example_count                       ``count(*)``
mean_absolute_error                 ``avg(|e|)``
mean_squared_error                  ``avg(e^2)``
root_mean_squared_error             ``sqrt(avg(e^2))``
r2_score                            ``1 - avg(e^2) / var_pop(label)``, null if the
                                    label is constant
max_error                           ``max(|e|)``
mean_absolute_percentage_error      ``avg(|e| / max(|label|, eps))``
sum_on_target, mean_on_target       ``sum(label)``, ``avg(label)``
==================================  ===========================================

Any grouping (split, trial, segment) is one ``groupBy`` and one pass, with
partial aggregation map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The smallest positive double step above 1: the floor under |label| in the
# percentage error.
EPSILON = 2.220446049250313e-16

METRIC_NAMES = [
    "example_count",
    "mean_absolute_error",
    "mean_squared_error",
    "root_mean_squared_error",
    "r2_score",
    "max_error",
    "mean_absolute_percentage_error",
    "sum_on_target",
    "mean_on_target",
]


def metric_columns(label: Column, prediction: Column, names=METRIC_NAMES) -> list[Column]:
    """Aggregate expressions for the named metrics."""
    e = label - prediction
    mse = F.avg(e * e)
    var = F.var_pop(label)
    exprs = {
        "example_count": F.count(F.lit(1)),
        "mean_absolute_error": F.avg(F.abs(e)),
        "mean_squared_error": mse,
        "root_mean_squared_error": F.sqrt(mse),
        "r2_score": F.when(var > 0, F.lit(1.0) - mse / var),
        "max_error": F.max(F.abs(e)),
        "mean_absolute_percentage_error": F.avg(F.abs(e) / F.greatest(F.abs(label), F.lit(EPSILON))),
        "sum_on_target": F.sum(label).cast("double"),
        "mean_on_target": F.avg(label),
    }
    return [exprs[n].alias(n) for n in names]


def regression_metrics(df: DataFrame, label: str, prediction: str, by=(), names=METRIC_NAMES) -> DataFrame:
    """One row per group (one row overall without ``by``) with the metrics.
    Rows with a null label are left out."""
    rows = df.where(F.col(label).isNotNull())
    aggs = metric_columns(F.col(label).cast("double"), F.col(prediction).cast("double"), names)
    if by:
        return rows.groupBy(*by).agg(*aggs)
    return rows.agg(*aggs)


def metrics_long(wide: DataFrame, keys=(), names=METRIC_NAMES) -> DataFrame:
    """Wide metrics to ``(keys..., metric, value)`` rows."""
    cast = wide.select(*keys, *[F.col(n).cast("double").alias(n) for n in names])
    return cast.unpivot(list(keys), list(names), "metric", "value")


def metrics_side_by_side(by_split: DataFrame, split_col: str = "split", splits=("train", "val", "test"), names=METRIC_NAMES) -> DataFrame:
    """One row per metric with one column per split (null where the split is
    absent). Metric names carry no split prefix."""
    long = metrics_long(by_split, [split_col], names)
    wide = long.groupBy("metric").pivot(split_col, list(splits)).agg(F.first("value"))
    order = F.array_position(F.array(*[F.lit(n) for n in names]), F.col("metric"))
    return wide.select("metric", *[F.col(s).cast("double").alias(s) for s in splits]).orderBy(order)


def prefixed(metric: Column, split: Column) -> Column:
    """``<split>_<metric>``, the flat metric name used by tracking tools."""
    return F.concat_ws("_", split, metric)


def strip_split_prefix(name: Column) -> Column:
    """Remove a leading ``train_``, ``val_`` or ``test_`` only."""
    return F.regexp_replace(name, r"^(train|val|test)_", "")


def tracked_metrics(by_split: DataFrame, split_col: str = "split", names=METRIC_NAMES) -> DataFrame:
    """Metrics per split as ``(metric, value)`` rows with flat names such as ``val_rmse``."""
    long = metrics_long(by_split, [split_col], names)
    return long.select(prefixed(F.col("metric"), F.col(split_col)).alias("metric"), "value")


def metrics_from_tracked(tracked: DataFrame) -> DataFrame:
    """``(split, metric, value)`` rows from flat names; names without a split have a null one."""
    split = F.nullif(F.regexp_extract("metric", r"^(train|val|test)_", 1), F.lit(""))
    return tracked.select(split.alias("split"), strip_split_prefix(F.col("metric")).alias("metric"), "value")
