"""Turn reply trees into training conversations.

Each path from a tree's first message to a leaf is a possible conversation. Paths
are found by self-joins that double the distance to the ancestor each time, ranked
by score, and written out with a template that marks turns.
"""

from __future__ import annotations

import hashlib
import re

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyforge.llm.store import stored
from tallyforge.llm.words import with_columns

START, END = "<|im_start|>", "<|im_end|>"
_TURN = re.compile(re.escape(START) + r"(.*?)\n(.*?)" + re.escape(END) + "\n", re.S)


def escape(text: str) -> str:
    """Add a backslash inside each ``<|``, so that no marker can stand in a text."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def format_turns(turns: list[dict]) -> tuple[str, list[dict]]:
    """The conversation as one text, and the spans of assistant texts, which the loss counts."""
    parts, mask, at = [], [], 0
    for turn in turns:
        head = f"{START}{escape(turn['role'] or '').replace(chr(10), ' ')}\n"
        text = escape(turn["text"] or "")
        if turn["role"] == "assistant":
            mask.append({"start": at + len(head), "end": at + len(head) + len(text)})
        parts.append(f"{head}{text}{END}\n")
        at += len(parts[-1])
    return "".join(parts), mask


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """Role and text of each turn of a formatted conversation."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def conversations(messages: DataFrame, branches: int | None = None) -> DataFrame:
    """``tree, leaf, score, formatted, loss``: one conversation for each chosen path of each tree.

    Messages have ``tree, id, parent, role, text, score``. A message whose parent is
    null or missing starts its tree. Paths are ranked by mean score, then by leaf;
    ``branches`` keeps the best ones of each tree. A null text is empty, a null
    score is 0. Messages without a tree or id are left out, and so are those in a
    circle and those that reply to one.
    """
    nodes = messages.where("tree is not null and id is not null")
    ids = nodes.select("tree", "id")
    jump = nodes.select("tree", "id", F.col("parent").alias("up")).join(ids.withColumnRenamed("id", "up"), ["tree", "up"], "left_semi")
    jump = stored(jump.select("tree", "id", "up"))
    leaves = ids.join(jump.select("tree", F.col("up").alias("id")), ["tree", "id"], "left_anti")
    path, step = leaves.select("tree", F.col("id").alias("leaf"), "id", F.lit(0).cast("long").alias("back")), 1
    longest = nodes.groupBy("tree").count().agg(F.max("count")).first()[0] or 0
    while step <= longest and not jump.isEmpty():
        further = path.join(jump, ["tree", "id"]).select("tree", "leaf", F.col("up").alias("id"), (F.col("back") + step).alias("back"))
        path = stored(path.union(further))
        second = jump.select("tree", F.col("id").alias("up"), F.col("up").alias("top"))
        jump, step = stored(jump.join(second, ["tree", "up"]).select("tree", "id", F.col("top").alias("up"))), step * 2
    path = path.join(jump.select("tree", F.col("id").alias("leaf")), ["tree", "leaf"], "left_anti")  # these never reach a root
    if branches is not None:
        scored = path.join(nodes.select("tree", "id", F.coalesce("score", F.lit(0.0)).alias("score")), ["tree", "id"])
        rank = F.row_number().over(Window.partitionBy("tree").orderBy(F.desc("score"), "leaf"))
        best = scored.groupBy("tree", "leaf").agg(F.avg("score").alias("score")).withColumn("rank", rank).where(F.col("rank") <= branches)
        path = path.join(best.select("tree", "leaf"), ["tree", "leaf"])
    turn = F.struct((-F.col("back")).alias("at"), "role", "text", F.coalesce("score", F.lit(0.0)).alias("score"))
    whole = path.join(nodes.select("tree", "id", "role", "text", "score"), ["tree", "id"]).groupBy("tree", "leaf").agg(
        F.sort_array(F.collect_list(turn)).alias("turns"), F.avg(F.coalesce("score", F.lit(0.0))).alias("score")
    )

    def write(part: pa.RecordBatch) -> list[pa.Array]:
        done = [format_turns(turns) for turns in part.column("turns").to_pylist()]
        return [pa.array([x[0] for x in done], pa.string()), pa.array([x[1] for x in done], pa.list_(_SPAN))]

    span = T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())])
    fields = [T.StructField("formatted", T.StringType()), T.StructField("loss", T.ArrayType(span))]
    return with_columns(whole.withColumn("formatted", F.lit("")), "formatted", fields, write).drop("turns")


_SPAN = pa.struct([("start", pa.int64()), ("end", pa.int64())])


def threads(rows: DataFrame) -> DataFrame:
    """Messages of conversations without branches (``conv_id, turn, role, text``): each turn replies to the one before."""
    at = F.row_number().over(Window.partitionBy("conv_id").orderBy(F.asc_nulls_last("turn"), "role", "text"))
    return rows.withColumn("id", at).select(
        F.col("conv_id").alias("tree"), "id", (F.col("id") - 1).alias("parent"), "role", "text", F.lit(0.0).alias("score")
    )


def formatted_digests(rows: DataFrame) -> DataFrame:
    """Format conversations, read them back, and return digests of their turns and of the text that the loss counts."""

    def digest(part: pa.RecordBatch) -> list[pa.Array]:
        out = []
        for text, loss in zip(part.column("formatted").to_pylist(), part.column("loss").to_pylist()):
            turns = parse_turns(text)
            masked = "".join(unescape(text[s["start"] : s["end"]]) for s in loss)
            whole = "".join(f"{role}\n{said}\n" for role, said in turns)
            sha = [hashlib.sha256(x.encode()).hexdigest() for x in (whole, masked)]
            out.append((len(turns), sha[0], len(masked), sha[1], len(text)))
        return [pa.array(list(c)) for c in zip(*out)]

    names = {"n_turns": T.LongType(), "turns_sha256": T.StringType(), "loss_chars": T.LongType(), "loss_sha256": T.StringType(), "formatted_chars": T.LongType()}
    found = with_columns(conversations(threads(rows)), "formatted", [T.StructField(n, k) for n, k in names.items()], digest)
    return found.select(F.col("tree").alias("conv_id"), *names)
