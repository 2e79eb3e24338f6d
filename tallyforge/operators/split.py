"""Train / validation / test assignment by a seeded hash of the key.

The hash is the first 8 hex digits of MD5 of ``'<seed>:' || key``, read as
an unsigned 32-bit integer. Membership depends only on the key, so it does
not change with row order or partitioning.

* ``assign_split_hash``: ``h % 100`` against cumulative percentages; no
  shuffle at all, sizes near the proportions.
* ``assign_split_exact``: exact sizes (``r = ceil(0.6 n)``, train ``n - r``,
  test ``ceil(0.5 r)``, val the rest) with rows ordered by ``(h, key)``.
  Global ranks come from per-bucket ranks plus cumulative bucket counts,
  so no single-partition window is needed; buckets are the top bits of the
  hash, which spreads distinct keys evenly.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SPLITS = ("train", "val", "test")


def key_hash(key: Column, seed: int = 42) -> Column:
    text = F.concat(F.lit(f"{seed}:"), key.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def assign_split_hash(df: DataFrame, key: str, seed: int = 42, weights=(0.4, 0.3, 0.3), out: str = "split") -> DataFrame:
    """Adds ``out``: 'train' if h mod 100 < 40, 'val' if < 70, else 'test'
    (for the default weights)."""
    cut1 = round(weights[0] * 100)
    cut2 = round((weights[0] + weights[1]) * 100)
    bucket = F.pmod(key_hash(F.col(key), seed), F.lit(100))
    return df.withColumn(
        out,
        F.when(bucket < cut1, F.lit("train")).when(bucket < cut2, F.lit("val")).otherwise(F.lit("test")),
    )


def exact_sizes(n: int, test_size: float = 0.6, second_test_size: float = 0.5) -> tuple[int, int, int]:
    """``(train, val, test)`` for two successive holdout splits."""
    rest = _ceil_fraction(n, test_size)
    test = _ceil_fraction(rest, second_test_size)
    return n - rest, rest - test, test


def _ceil_fraction(n: int, fraction: float) -> int:
    """``ceil(fraction * n)`` computed exactly for decimal fractions."""
    num, den = Fraction(str(fraction)).as_integer_ratio()
    return -((-n * num) // den)


def assign_split_exact(df: DataFrame, key: str, seed: int = 42, out: str = "split", bucket_bits: int = 12) -> DataFrame:
    """Adds ``out`` with exact 40/30/30 sizes, ranked by ``(h, key)``."""
    h = key_hash(F.col(key), seed)
    shift = 32 - bucket_bits
    ranked = df.withColumn("_h", h).withColumn("_b", F.shiftright(F.col("_h"), shift))
    counts = ranked.groupBy("_b").agg(F.count(F.lit(1)).alias("_c"))
    # At most 2**bucket_bits rows: a running sum over them is cheap.
    offsets = counts.select(
        "_b",
        (F.sum("_c").over(Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
        F.sum("_c").over(Window.partitionBy()).alias("_n"),
    ).fillna(0, ["_off"])
    within = F.row_number().over(Window.partitionBy("_b").orderBy("_h", key))
    joined = ranked.withColumn("_r", within).join(F.broadcast(offsets), "_b")
    pos = F.col("_off") + F.col("_r") - 1
    # ceil(0.6 n) and ceil(0.5 r) in integer arithmetic.
    rest = F.floor((F.col("_n") * 3 + 4) / 5).cast("bigint")
    n_train = F.col("_n") - rest
    n_test = F.floor((rest + 1) / 2).cast("bigint")
    n_val = rest - n_test
    label = F.when(pos < n_train, F.lit("train")).when(pos < n_train + n_val, F.lit("val")).otherwise(F.lit("test"))
    return joined.withColumn(out, label).drop("_h", "_b", "_r", "_off", "_n")


# The hash split as a DuckDB expression over a ``PatientId`` column.
SPLIT_HASH_SQL = (
    "CASE WHEN CAST(('0x' || substr(md5('42:' || CAST(PatientId AS VARCHAR)), 1, 8)) AS BIGINT) % 100 < 40 THEN 'train'"
    " WHEN CAST(('0x' || substr(md5('42:' || CAST(PatientId AS VARCHAR)), 1, 8)) AS BIGINT) % 100 < 70 THEN 'val'"
    " ELSE 'test' END"
)
