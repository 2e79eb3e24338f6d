"""The claim message feed: current state per claim and late arrivals.

A claim is sent, re-sent and corrected; each message is a row. The current
state of a claim is its latest received message.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CLAIM_COLUMNS = [
    "Id", "PatientId", "ProviderId", "AppointmentId", "ServiceDate", "Status",
    "Total", "Outstanding", "Diagnosis1", "LoadedAt",
]


def latest_order(columns: list[str]) -> list[Column]:
    """Which message of a claim wins: greatest ``LoadedAt``, then smallest
    ``Outstanding``, then smallest ``Status``, then smallest in the remaining
    columns in table order."""
    first = [F.col("LoadedAt").desc(), F.col("Outstanding").asc(), F.col("Status").asc()]
    rest = [F.col(c).asc() for c in columns if c not in ("Id", "LoadedAt", "Outstanding", "Status")]
    return first + rest


def claims_latest_version(claims: DataFrame) -> DataFrame:
    """One row per claim Id: its winning message, values unchanged.

    ``row_number() ... = 1`` lets Spark insert a partial window-group limit
    before the shuffle, so each partition forwards at most one row per Id and
    a heavily repeated Id costs no more than any other."""
    w = Window.partitionBy("Id").orderBy(*latest_order(claims.columns))
    return claims.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def is_late(max_delay_days: int = 30) -> Column:
    """A claim message is late when it arrived more than ``max_delay_days``
    after the service date (exactly that long is on time)."""
    return F.col("LoadedAt") > F.col("ServiceDate") + F.expr(f"INTERVAL {int(max_delay_days)} DAYS")


def split_late(claims: DataFrame, max_delay_days: int = 30) -> tuple[DataFrame, DataFrame]:
    """``(on_time, late)``; together they are exactly the input rows.
    A row with a null time cannot be judged late and counts as on time."""
    late = F.coalesce(is_late(max_delay_days), F.lit(False))
    return claims.where(~late), claims.where(late)
