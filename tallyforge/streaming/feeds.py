"""Structured Streaming jobs over the activity feeds.

Every job reads a folder of Parquet files as a stream, processes what is
available (``trigger(availableNow=True)``) and records progress in a
checkpoint folder, so a stopped job restarts from its last committed batch.
A table belongs to one checkpoint.

Tables that only grow are written by Spark's file sink, which lists each batch's
files once. Tables with one row per key are merged: a batch replaces its own
partition of a table of changes, so a batch that is replayed after a failure is
applied once, and the changes are merged into the table every few batches and when
the stream ends. The table's folder is named after the last batch it holds.

* ``quarantine_late_claims`` - on-time and late claim rows to two tables.
* ``upsert_current_claims``  - latest state of each claim.
* ``count_claims_per_patient`` - running per-(patient key, claim Id) counts
  kept in Spark's state store; readers sum them per key.
* ``dedup_encounters``       - drop re-sent visits (state of seen Ids).
* ``upsert_patient_features`` - add each batch's activity counts to the
  touched patients' rows of the feature table.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tallyforge.operators.claims import claims_latest_version, split_late
from tallyforge.operators.features import PATIENT_COUNTS
from tallyforge.sources.raw import PATIENT_KEY
from tallyforge.sources.warehouse import Warehouse


def read_feed(spark: SparkSession, path: str, schema: StructType | str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A folder (or glob) of Parquet files as a stream, oldest files first."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(path)


def _finish(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming job failed: {query.exception()}")


def _grow(stream: DataFrame, wh: Warehouse, table: str, checkpoint: str) -> None:
    """Add the stream's rows to a table that only grows."""
    wh.create(table, stream.schema)
    writer = stream.writeStream.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    _finish(writer.toTable(wh.full_name(table)))


def _label(batch_id: int) -> str:
    return f"through_{batch_id}"


def _last_batch(wh: Warehouse, table: str) -> int:
    """The last batch that is merged into the table, -1 if none is."""
    found = re.search(r"/through_(-?\d+)-[^/]*$", wh.described(table)["Location"])
    return int(found[1]) if found else -1


def _changes(wh: Warehouse, table: str) -> DataFrame | None:
    """Rows of later batches, None if there are none."""
    if not wh.exists(f"{table}_changes"):
        return None
    rows = wh.read(f"{table}_changes").where(F.col("batch") > _last_batch(wh, table))
    return None if rows.isEmpty() else rows


def _upsert(stream: DataFrame, wh: Warehouse, table: str, checkpoint: str, reduced: Callable[[DataFrame], DataFrame],
            merged: Callable[[Warehouse, str], DataFrame], compact_every: int, output_mode: str = "append") -> None:
    """Merge a stream into a table. ``reduced`` gives a batch's changes, ``merged`` the table with all changes so far."""

    def settle(batch_id: int) -> None:
        wh.overwrite(table, merged(wh, table), label=_label(batch_id))
        wh.drop(f"{table}_changes")

    def batch(df: DataFrame, batch_id: int) -> None:
        held = _last_batch(wh, table)
        if batch_id > held:
            rows = reduced(df).withColumn("batch", F.lit(int(batch_id)).cast("bigint"))
            wh.replace_partitions(f"{table}_changes", rows, ["batch"])
            if batch_id - held >= compact_every:
                settle(batch_id)

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(batch).option("checkpointLocation", checkpoint)
    _finish(writer.trigger(availableNow=True).start())
    left = _changes(wh, table)
    if left is not None:
        settle(left.agg(F.max("batch")).first()[0])


# ---------------------------------------------------------------- late claims

def quarantine_late_claims(stream: DataFrame, wh: Warehouse, checkpoint: str, max_delay_days: int = 30,
                           on_time_table: str = "on_time_claims", late_table: str = "late_claims") -> None:
    """Route each claim row to ``late_table`` when it arrived more than
    ``max_delay_days`` after its service date, else to ``on_time_table``.
    Both tables keep every column unchanged; together they equal the feed."""
    on_time, late = split_late(stream, max_delay_days)
    _grow(late, wh, late_table, f"{checkpoint}/late")
    _grow(on_time, wh, on_time_table, f"{checkpoint}/on_time")


# ---------------------------------------------------------------- claim upsert

def _split_by_keys(base: DataFrame, keys: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """``(untouched, touched)`` rows of ``base`` against a key set."""
    cols = base.columns
    return base.join(keys, key, "left_anti").select(*cols), base.join(keys, key, "left_semi").select(*cols)


def current_claims(wh: Warehouse, table: str = "current_claims") -> DataFrame:
    """The latest state of each claim: the table's rows, with those reduced again
    that later batches have messages for."""
    base, delta = wh.read(table), _changes(wh, table)
    if delta is None:
        return base
    untouched, touched = _split_by_keys(base, delta.select("Id").distinct(), "Id")
    return untouched.unionByName(claims_latest_version(touched.unionByName(delta.select(base.columns))))


def upsert_current_claims(stream: DataFrame, wh: Warehouse, checkpoint: str, table: str = "current_claims",
                          compact_every: int = 16) -> None:
    """Merge the claim feed into ``table`` by claim Id: a message replaces the
    stored row only when it wins the latest-version rule, so an older message
    arriving late never undoes a newer one."""
    wh.create(table, stream.schema, ["Id"], "current state of each claim")
    _upsert(stream, wh, table, checkpoint, lambda df: claims_latest_version(df), current_claims, compact_every)


# ---------------------------------------------------------------- running counts

PAIR_COUNTS_SCHEMA = "PatientId string, Id string, rows bigint"


def claim_pair_counts(wh: Warehouse, table: str = "claim_pair_counts") -> DataFrame:
    """The newest row count of each pair of patient key and claim Id."""
    base, delta = wh.read(table), _changes(wh, table)
    if delta is None:
        return base
    newest = base.withColumn("batch", F.lit(-1).cast("bigint")).unionByName(delta)
    return newest.groupBy("PatientId", "Id").agg(F.max_by("rows", "batch").alias("rows"))


def count_claims_per_patient(stream: DataFrame, wh: Warehouse, checkpoint: str, table: str = "claim_pair_counts",
                             compact_every: int = 16) -> None:
    """Keep running row counts per (patient key as stored, claim Id) in the
    streaming state store; each batch hands on the pairs it updated with their
    new totals. Null keys are not counted."""
    wh.create(table, StructType.fromDDL(PAIR_COUNTS_SCHEMA))
    running = stream.where(F.col("PatientId").isNotNull()).groupBy("PatientId", "Id").agg(F.count(F.lit(1)).alias("rows"))
    _upsert(running, wh, table, checkpoint, lambda df: df, claim_pair_counts, compact_every, output_mode="update")


def claims_per_patient(wh: Warehouse, table: str = "claim_pair_counts") -> DataFrame:
    """``(PatientId, claim_rows, distinct_claims)`` from the running counts."""
    return claim_pair_counts(wh, table).groupBy("PatientId").agg(
        F.sum("rows").cast("bigint").alias("claim_rows"), F.count(F.lit(1)).alias("distinct_claims"))


# ---------------------------------------------------------------- dedup

def dedup_encounters(stream: DataFrame, wh: Warehouse, checkpoint: str, table: str = "encounters_dedup") -> None:
    """Keep the first copy of each visit Id; seen Ids live in the state store
    across batches and restarts."""
    _grow(stream.dropDuplicates(["Id"]), wh, table, checkpoint)


# ---------------------------------------------------------------- feature upsert

FEATURE_COUNTS = list(PATIENT_COUNTS.values())


def _add_patients(wh: Warehouse, ids: DataFrame, table: str) -> None:
    """Give each patient whom the feature table lacks a row of zeros."""
    wh.create(table, StructType.fromDDL(", ".join([f"{c} bigint" for c in FEATURE_COUNTS] + ["PatientId string"])),
              ["PatientId"], "patient features")
    known = wh.read(table)
    new = ids.join(known, "PatientId", "left_anti").select(*[F.lit(0).cast("bigint").alias(c) for c in FEATURE_COUNTS], "PatientId")
    if not new.isEmpty():
        wh.overwrite(table, known.unionByName(new), label=_label(_last_batch(wh, table)))


def patient_features(wh: Warehouse, table: str = "prepared_patient_data_features") -> DataFrame:
    """The feature table plus the counts of later batches, summed for the touched patients only."""
    base, delta = wh.read(table), _changes(wh, table)
    if delta is None:
        return base
    untouched, touched = _split_by_keys(base, delta.select("PatientId").distinct(), "PatientId")
    summed = touched.unionByName(delta.select(base.columns)).groupBy("PatientId").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in FEATURE_COUNTS])
    return untouched.unionByName(summed.select(*FEATURE_COUNTS, "PatientId"))


def upsert_patient_features(streams: dict[str, DataFrame], patients: DataFrame, wh: Warehouse, checkpoint: str,
                            table: str = "prepared_patient_data_features", compact_every: int = 16) -> None:
    """Add each batch's matched activity rows to the counts of the patients
    they touch. Repeated rows count; null and unmatched keys count for
    nobody; untouched patients keep their row, and patients who are new since the
    last run get one."""
    ids = patients.select(F.col("Id").alias("PatientId")).dropDuplicates()
    _add_patients(wh, ids, table)
    names = list(PATIENT_COUNTS)
    keyed = [streams[n].select(F.col(PATIENT_KEY[n]).alias("PatientId"), F.lit(i).alias("_src")) for i, n in enumerate(names)]

    def counted(df: DataFrame) -> DataFrame:
        counts = [F.count_if(F.col("_src") == i).alias(PATIENT_COUNTS[n]) for i, n in enumerate(names)]
        return df.where(F.col("PatientId").isNotNull()).groupBy("PatientId").agg(*counts).join(ids, "PatientId", "left_semi")

    _upsert(reduce(DataFrame.unionByName, keyed), wh, table, checkpoint, counted, patient_features, compact_every)
