"""Mix sources to target weights by pivotal dependent rounding.

Each document should be taken ``target / source size`` times, which is rarely a
whole number. Two documents with fractional copies trade words until one of them
has a whole number of copies; chance decides which way the words go, so every
document keeps its expected copies and the words of a pair stay the same. What is
left of a group, at most one fractional document per source, meets the leftovers
of other groups in a tree. In the end each source misses its target by less than
one document.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyforge.llm.store import numbered, stored
from tallyforge.llm.words import SPACED, Words, with_columns

#: Documents in a group of the first level, and groups whose leftovers meet on each later level.
GROUP_DOCS, FAN_IN = 20_000, 64


def with_targets(sources: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Add ``rank`` and ``target`` to ``source, source_size``: shares of all words by weight.

    What exceeds ``most`` times a source's size is shared again among those below that,
    until none is above."""
    named = sources.withColumns({"all": F.lit(0), "last": F.col("source").isNull()})
    ranked = numbered(named, "all", "last", "source").withColumnRenamed("at", "rank")
    weight = F.array(*map(F.lit, map(float, weights)))[(F.col("rank") % len(weights)).cast("int")]
    rows = ranked.select("source", "source_size", "rank", weight.alias("weight"), F.lit(None).cast("double").alias("target"))
    total = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    while True:
        rows, open_ = stored(rows), F.col("target").isNull()
        full, free = rows.agg(F.sum("target"), F.sum(F.when(open_, F.col("weight")))).first()
        if free is None:
            return rows.drop("weight")
        level, limit = F.col("weight") * ((total - (full or 0.0)) / free), F.col("source_size") * float(most)
        if rows.where(open_ & (level > limit)).isEmpty():
            return rows.withColumn("target", F.coalesce("target", level)).drop("weight")
        rows = rows.withColumn("target", F.when(open_ & (level > limit), limit).otherwise(F.col("target")))


def _pivot(size: list[int], part: list[float], rng: np.random.Generator) -> tuple[list[float], int | None]:
    """Round copy fractions of one source's documents; returns them and the one still open."""
    held = None
    for i in range(len(size)):
        if not 0 < part[i] < 1:
            continue
        if held is None:
            held = i
            continue
        up = min((1 - part[held]) * size[held], part[i] * size[i])  # words that can go to the held document
        down = min(part[held] * size[held], (1 - part[i]) * size[i])
        words = up if rng.random() * (up + down) < down else -down
        a, b = part[held] + words / size[held], part[i] - words / size[i]
        part[held], part[i] = (round(x) if min(abs(x), abs(1 - x)) < 1e-9 else x for x in (a, b))
        held = next((k for k in (held, i) if 0 < part[k] < 1), None)
    return part, held


def _rounded(docs: DataFrame, group: str, last: bool, seed: int) -> DataFrame:
    """One level of the tree: round the documents of each group; ``part`` stays fractional for those left.

    Long documents go first, so that the one left at the end tends to be short.
    """

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("rank", "ascending"), ("size", "descending"), ("order", "ascending")])
        rank, size, part = (table.column(c).to_numpy().copy() for c in ("rank", "size", "part"))
        rng = np.random.default_rng([seed, last, int(table.column(group)[0].as_py())])
        cuts = [0, *(np.flatnonzero(np.diff(rank)) + 1), len(rank)]
        for a, b in zip(cuts, cuts[1:]):
            done, held = _pivot(size[a:b].tolist(), part[a:b].tolist(), rng)
            if last and held is not None:
                done[held] = float(rng.random() < done[held])
            part[a:b] = done
        return table.set_column(table.schema.get_field_index("part"), "part", pa.array(part))

    return docs.groupBy(group).applyInArrow(run, docs.schema)


def mixed(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    share: float = 1.5,
    most: float = 2,
    text: str = "text",
    key: str = "doc_id",
    source: str = "source",
    seed: int = 17,
) -> DataFrame:
    """How often to take each document: ``key, size, source_size, target, copies``.

    Sources in the order of their code points, null last, have the given weights
    in turn. The mix holds ``share`` times all words; no source gives more than
    ``most`` times its own. Reruns agree. A text without words is never taken.
    Rows that repeat a key each count; a null key is a key.
    """

    def count(part: pa.RecordBatch) -> list[pa.Array]:
        return [pa.array(Words.of(part.column("text"), SPACED, lower=False).counts)]

    named = docs.select(F.col(key).alias("id"), F.col(source).alias("source"), F.col(text).alias("text"))
    sized = stored(with_columns(named, "text", [T.StructField("size", T.LongType())], count).drop("text"))
    per_source = stored(sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n")))
    table = with_targets(per_source.drop("n"), weights, share, most).withColumnRenamed("source", "_source")
    rate = F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    order = F.xxhash64(F.lit(seed), "id", "size")
    level = (
        sized.join(table, F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("order", order)
        .select("id", "size", "rank", "source_size", "target", "order", F.floor(rate).alias("whole"), (rate - F.floor(rate)).alias("part"))
    )
    groups = 1 + (per_source.agg(F.sum("n")).first()[0] or 0) // GROUP_DOCS
    level = level.withColumn("group", F.pmod("order", F.lit(groups)))
    done = []
    while True:
        level = stored(_rounded(level, "group", groups == 1, seed))
        if groups == 1:
            break
        open_ = (F.col("part") > 0) & (F.col("part") < 1)
        done.append(level.where(~open_))
        groups = -(-groups // FAN_IN)
        level = level.where(open_).withColumn("group", F.pmod("group", F.lit(groups)))
    for rows in done:
        level = level.unionByName(rows)
    return level.select(F.col("id").alias(key), "size", "source_size", "target", (F.col("whole") + F.col("part")).cast("long").alias("copies"))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document the mix takes, with its source's size and target."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return mixed(docs).select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
