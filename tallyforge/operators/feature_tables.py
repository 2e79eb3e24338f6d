"""Keyed feature tables: declare, publish, look up, assemble training sets,
and compare versions.

A feature table is a catalog table declared with primary keys, a schema
and a description, and stored in buckets by its keys. Publishing checks that the rows have the declared
columns and types (matched by name, case-insensitively) and that the keys
are non-null and unique; a refused write leaves the old rows in place.
Lookups are left joins on the key, so label rows are never lost and never
multiply (the feature table's keys are unique).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyforge.operators.features import resolve_column
from tallyforge.sources.warehouse import Warehouse


class FeatureTableError(ValueError):
    """A feature table write or lookup that breaks the table's contract."""


def create_feature_table(wh: Warehouse, name: str, primary_keys: list[str], schema: StructType, description: str = "") -> None:
    """Declare the table. The same definition again is a no-op; a different
    one is an error."""
    for k in primary_keys:
        if k.lower() not in [f.name.lower() for f in schema.fields]:
            raise FeatureTableError(f"primary key {k} is not a column of the schema")
    wh.create(name, schema, primary_keys, description)
    shape = lambda s: [(f.name.lower(), f.dataType) for f in s]
    found = shape(wh.read(name).schema), wh.primary_keys(name), wh.described(name).get("Comment", "")
    if found != (shape(schema), list(primary_keys), description):
        raise FeatureTableError(f"table {name} is already declared with a different definition")


def write_feature_table(wh: Warehouse, name: str, df: DataFrame, mode: str = "overwrite") -> None:
    """Replace all rows of a declared feature table with ``df``.

    Refused (old rows kept) when the columns differ by name or type from the
    declaration, or when a key is null or repeated. The input is computed once:
    null keys are counted while it is written, and repeated ones are looked for in
    the written buckets, before the new rows become visible."""
    if mode != "overwrite":
        raise FeatureTableError(f"unsupported write mode {mode!r}")
    keys = wh.primary_keys(name) if wh.exists(name) else []
    if not keys:
        raise FeatureTableError(f"feature table {name} is not declared")
    schema = wh.read(name).schema
    declared = {f.name.lower(): f.dataType for f in schema.fields}
    given = {f.name.lower(): f.dataType for f in df.schema.fields}
    if declared != given:
        raise FeatureTableError(
            f"columns of the write {sorted((c, t.simpleString()) for c, t in given.items())} differ from "
            f"the declared {sorted((c, t.simpleString()) for c, t in declared.items())}"
        )
    rows = df.select(*[F.col(f"`{resolve_column(df, f.name)}`").alias(f.name) for f in schema.fields])
    seen = Observation()
    null_key = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])

    def check(written: DataFrame) -> None:
        nulls = seen.get["null_keys"]
        repeated = written.groupBy(*keys).count().where("count > 1").count()
        if nulls or repeated:
            raise FeatureTableError(f"refusing write to {name}: {nulls} rows with a null key, {repeated} repeated key values")

    wh.overwrite(name, rows.observe(seen, F.count_if(null_key).alias("null_keys")), check)


@dataclass(frozen=True)
class FeatureLookup:
    """Fetch features of ``table`` by ``lookup_key``: all non-key columns, or
    the named subset (matched case-insensitively; unknown names are errors)."""

    table: str
    lookup_key: str | list[str]
    feature_names: list[str] | None = None

    def keys(self) -> list[str]:
        return [self.lookup_key] if isinstance(self.lookup_key, str) else list(self.lookup_key)


def _lookup_frame(wh: Warehouse, lookup: FeatureLookup) -> tuple[DataFrame, list[str], list[str]]:
    table = wh.read(lookup.table)
    table_keys = wh.primary_keys(lookup.table) or lookup.keys()
    table_keys = [resolve_column(table, k) for k in table_keys]
    non_key = [c for c in table.columns if c not in table_keys]
    if lookup.feature_names is None:
        names = non_key
    else:
        by_lower = {c.lower(): c for c in non_key}
        unknown = [n for n in lookup.feature_names if n.lower() not in by_lower]
        if unknown:
            raise FeatureTableError(f"unknown feature(s) in {lookup.table}: {', '.join(unknown)}")
        names = [by_lower[n.lower()] for n in lookup.feature_names]
    return table.select(*table_keys, *names), table_keys, names


def lookup_features(labels: DataFrame, wh: Warehouse, lookup: FeatureLookup) -> DataFrame:
    """``labels`` plus the looked-up features; unmatched keys get nulls."""
    feats, table_keys, names = _lookup_frame(wh, lookup)
    label_keys = [resolve_column(labels, k) for k in lookup.keys()]
    renamed = feats.select(*[F.col(tk).alias(f"_k{i}") for i, tk in enumerate(table_keys)], *names)
    cond = reduce(lambda a, b: a & b, [labels[lk] == renamed[f"_k{i}"] for i, lk in enumerate(label_keys)])
    joined = labels.join(renamed, cond, "left")
    return joined.select(*[labels[c] for c in labels.columns], *[renamed[n] for n in names])


@dataclass
class TrainingSet:
    """Label rows with looked-up features; ``dropped_null_labels`` counts the
    label rows left out because their label is null."""

    df: DataFrame
    features: list[str]
    label: str
    keys: list[str]
    dropped_null_labels: int

    def load_df(self) -> DataFrame:
        return self.df


def create_training_set(labels: DataFrame, wh: Warehouse, lookups: list[FeatureLookup], label: str, drop_null_labels: bool = True) -> TrainingSet:
    """Apply the lookups to the label frame. Columns: keys, features in
    lookup order, label. Rows with a null label are dropped and counted."""
    label = resolve_column(labels, label)
    keys = [resolve_column(labels, k) for lk in lookups for k in lk.keys()]
    keys = list(dict.fromkeys(keys))
    out = labels
    features: list[str] = []
    for lk in lookups:
        before = set(out.columns)
        out = lookup_features(out, wh, lk)
        features += [c for c in out.columns if c not in before]
    dropped = 0
    if drop_null_labels:
        dropped = labels.where(F.col(label).isNull()).count()
        out = out.where(F.col(label).isNotNull())
    return TrainingSet(out.select(*keys, *features, label), features, label, keys, dropped)


def label_frame(entity: DataFrame, id_column: str, label: str, key_name: str = "PatientId") -> DataFrame:
    """The entity's key renamed to ``key_name`` with its label; nulls kept."""
    return entity.select(F.col(resolve_column(entity, id_column)).alias(key_name), F.col(resolve_column(entity, label)).alias(label))


def feature_table_diff(previous: DataFrame, current: DataFrame, key: str, features: list[str]) -> DataFrame:
    """Keys whose features were added, removed or changed between two
    versions: ``(key, change, changed_features)``; unchanged keys give no row."""
    p = previous.select(F.col(key).alias("_k"), *[F.col(f).alias(f"p_{f}") for f in features], F.lit(True).alias("_p"))
    c = current.select(F.col(key).alias("_k"), *[F.col(f).alias(f"c_{f}") for f in features], F.lit(True).alias("_c"))
    j = p.join(c, "_k", "full_outer")
    differs = [F.when(~F.col(f"p_{f}").eqNullSafe(F.col(f"c_{f}")), F.lit(f)) for f in features]
    changed = F.array_sort(F.filter(F.array(*differs), lambda x: x.isNotNull()))
    change = (
        F.when(F.col("_p").isNull(), F.lit("added"))
        .when(F.col("_c").isNull(), F.lit("removed"))
        .when(F.size(changed) > 0, F.lit("changed"))
    )
    empty = F.array().cast("array<string>")
    return (
        j.select(F.col("_k").alias(key), change.alias("change"),
                 F.when(F.col("_p").isNull() | F.col("_c").isNull(), empty).otherwise(changed).alias("changed_features"))
        .where(F.col("change").isNotNull())
    )


def label_quality(training: DataFrame, label: str, feature_present: str) -> DataFrame:
    """Profile of a label frame joined to its features, before dropping null
    labels. ``feature_present`` is a column that is non-null exactly when the
    key was found in the feature table."""
    y = F.col(label)
    return training.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(y.isNull()).alias("null_label_rows"),
        F.count_if(y == 0).alias("zero_label_rows"),
        F.count_if(y < 0).alias("negative_label_rows"),
        F.count_if(~F.col(feature_present)).alias("missing_feature_rows"),
        F.min(y).cast("double").alias("min_label"),
        F.max(y).cast("double").alias("max_label"),
        F.avg(y).cast("double").alias("mean_label"),
    )
