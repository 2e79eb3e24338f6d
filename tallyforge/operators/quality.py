"""Data-quality reports over the raw tables: per-key activity counts,
orphaned activity rows, repeated rows, key violations, near-miss keys and
approximate profiles.

Every report aggregates before it joins (counts per key first, then the
small per-key result meets the patient keys), so a hot key is reduced
map-side and never lands whole in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyforge.operators.features import resolve_column
from tallyforge.sources.raw import FACT_TABLES, PATIENT_KEY


def _fact_keys(tables: dict[str, DataFrame], names=FACT_TABLES) -> DataFrame:
    """``(fact_table, patient_key)`` for every activity row, nulls included."""
    parts = [
        tables[n].select(F.lit(n).alias("fact_table"), F.col(PATIENT_KEY[n]).alias("patient_key")) for n in names
    ]
    return reduce(DataFrame.unionByName, parts)


def fact_counts_by_patient(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows per activity table and non-null patient key value as stored;
    keys matching no patient are kept."""
    return (
        _fact_keys(tables)
        .where(F.col("patient_key").isNotNull())
        .groupBy("fact_table", "patient_key")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )


def _patient_ids(tables: dict[str, DataFrame]) -> DataFrame:
    return tables["patients"].select(F.col("Id").alias("_id")).where(F.col("_id").isNotNull()).distinct()


def orphan_fact_rows(tables: dict[str, DataFrame], names=FACT_TABLES) -> DataFrame:
    """Activity rows the features cannot attribute, counted by table, reason
    and key: ``null_key`` or ``unknown_key`` (matches no patient exactly)."""
    per_key = _fact_keys(tables, names).groupBy("fact_table", "patient_key").agg(F.count(F.lit(1)).alias("row_count"))
    ids = _patient_ids(tables)
    orphans = per_key.join(ids, per_key["patient_key"] == ids["_id"], "left_anti")
    return orphans.select(
        "fact_table",
        F.when(F.col("patient_key").isNull(), F.lit("null_key")).otherwise(F.lit("unknown_key")).alias("reason"),
        "patient_key",
        "row_count",
    )


def unattributed_rows(tables: dict[str, DataFrame], fact: str, orphan_keys: DataFrame | None = None) -> DataFrame:
    """The full rows of one activity table whose patient key is null or
    matches no patient, for a quarantine table.

    ``orphan_keys`` is the stored result of ``orphan_fact_rows``, null key
    included, so the activity table is read once. Spark chooses the join by the
    size it measures, and splits a skewed key."""
    df = tables[fact]
    if orphan_keys is None:
        orphan_keys = orphan_fact_rows(tables, (fact,))
    orphans = orphan_keys.where(F.col("fact_table") == fact).select(F.col("patient_key").alias("_orphan"))
    return df.join(orphans, df[PATIENT_KEY[fact]].eqNullSafe(orphans["_orphan"]), "left_semi")


def repeated_fact_rows(tables: dict[str, DataFrame], names, id_tables=("patients", "encounters", "claims")) -> DataFrame:
    """Per table: rows, distinct rows (all columns, nulls equal), repeats and
    distinct non-null Ids where the table has an Id column."""
    parts = []
    for n in names:
        df = tables[n]
        cols = [F.col(f"`{c}`") for c in df.columns]
        grouped = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
        ids = F.count_distinct(F.col("Id")) if n in id_tables else F.lit(None).cast("bigint")
        parts.append(
            grouped.agg(
                F.sum("_n").cast("bigint").alias("total_rows"),
                F.count(F.lit(1)).alias("distinct_rows"),
                ids.alias("distinct_ids"),
            ).select(
                F.lit(n).alias("table_name"),
                F.coalesce("total_rows", F.lit(0).cast("bigint")).alias("total_rows"),
                "distinct_rows",
                (F.coalesce("total_rows", F.lit(0).cast("bigint")) - F.col("distinct_rows")).alias("repeated_rows"),
                "distinct_ids",
            )
        )
    return reduce(DataFrame.unionByName, parts)


def key_violations(df: DataFrame, key: str, table_name: str) -> DataFrame:
    """Key values that are null or occur in more than one row, with whether
    all rows sharing the value are identical in every column (nulls equal)."""
    key = resolve_column(df, key)
    others = [F.col(f"`{c}`") for c in df.columns if c != key]
    variants = df.groupBy(F.col(key).alias("_k"), *others).agg(F.count(F.lit(1)).alias("_n"))
    per_key = variants.groupBy("_k").agg(F.sum("_n").cast("bigint").alias("occurrences"), F.count(F.lit(1)).alias("_v"))
    return per_key.where(F.col("_k").isNull() | (F.col("occurrences") > 1)).select(
        F.lit(table_name).alias("table_name"),
        F.col("_k").cast("string").alias("key_value"),
        "occurrences",
        (F.col("_v") == 1).alias("identical"),
    )


def entity_key_violations(tables: dict[str, DataFrame], keys: dict[str, str]) -> DataFrame:
    """``key_violations`` for each ``{table: key column}``."""
    return reduce(DataFrame.unionByName, [key_violations(tables[t], k, t) for t, k in keys.items()])


_EDGE_BLANKS = r"^\s+|\s+$"


def normalised_key(c: Column) -> Column:
    """A key without letter case and outer white space."""
    return F.lower(F.regexp_replace(c, _EDGE_BLANKS, ""))


def near_miss_patient_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Activity keys that match no patient as stored but match exactly one
    patient after trimming white space and lower-casing both sides."""
    per_key = fact_counts_by_patient(tables).withColumnRenamed("patient_key", "raw_key")
    ids = _patient_ids(tables)
    misses = per_key.join(ids, per_key["raw_key"] == ids["_id"], "left_anti")
    norm_ids = (
        ids.groupBy(normalised_key(F.col("_id")).alias("_norm"))
        .agg(F.count(F.lit(1)).alias("_m"), F.min("_id").alias("matched_id"))
        .where(F.col("_m") == 1)
    )
    keyed = misses.withColumn("_norm", normalised_key(F.col("raw_key")))
    return keyed.join(norm_ids, "_norm", "inner").select("fact_table", "raw_key", "matched_id", "row_count")


def approx_claim_heavy_hitters(claims: DataFrame, key: str = "PatientId", k: int = 10) -> DataFrame:
    """The ``k`` keys holding the most claim rows.

    Counting per key is a partial-then-final hash aggregate, so the counts
    are exact at no extra cost over a sketch; the top-k is taken without a
    global sort (``TakeOrderedAndProject``)."""
    return (
        claims.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("approx_count"))
        .orderBy(F.col("approx_count").desc(), F.col(key))
        .limit(k)
    )


def approx_distinct_patients_per_fact(tables: dict[str, DataFrame], rsd: float = 0.0065) -> DataFrame:
    """Estimated distinct non-null patient keys per activity table
    (HyperLogLog++, relative standard deviation ``rsd``; the default gives
    2^15 registers, so a 2% error is more than three standard deviations)."""
    return (
        _fact_keys(tables)
        .where(F.col("patient_key").isNotNull())
        .groupBy("fact_table")
        .agg(F.approx_count_distinct("patient_key", rsd).alias("approx_distinct_keys"))
    )
