"""Merkle manifest of a table: one digest for all rows, with a proof for each row.

Rows are the leaves of one binary tree per group; the groups' roots are the leaves
of a last tree, whose root stands for the whole table. The tree is stored as node
rows. Each names its parent and holds the sibling digests on the way there, so that
one link passes up to ``LINK_LEVELS`` levels. To check a row, a recursive query
climbs from its leaf to the root, takes up the siblings it meets and folds the row's
digest with them. Any change to a row changes the root that its climb ends in.
"""

from __future__ import annotations

import hashlib
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyforge.llm.store import numbered, stored

#: Levels of a tree that one stored link passes; a task holds 2 to this power nodes at a time.
LINK_LEVELS = 10
ROOT = "root"

_PAIR = T.StructType().add("before", "binary").add("after", "binary")
_LINK = T.StructType().add("up", "binary").add("siblings", T.ArrayType(_PAIR))
_ROW_LIMIT = "spark.sql.cteRecursionRowLimit"

#: Fold a digest with the siblings of one link; digests are hashed as lower-case hex text.
_FOLD = "aggregate({siblings}, {start}, (h, s) -> unhex(sha2(lower(hex(concat(s.before, h, s.after))), 256)))"
_PROOF = "aggregate({siblings}, {start}, (p, s) -> concat(p, s.before, s.after))"

CLIMB_SQL = f"""
WITH RECURSIVE climb AS (
    SELECT key, leaf, node, folded, proof, subroot, up AS root FROM {{leaves}}
    UNION ALL
    SELECT c.key, c.leaf, n.parent, {_FOLD.format(siblings="n.siblings", start="c.folded")},
           {_PROOF.format(siblings="n.siblings", start="c.proof")}, coalesce(c.subroot, n.subroot), n.up
    FROM climb c JOIN {{nodes}} n ON c.node = n.node
)
SELECT key, lower(hex(leaf)) AS leaf, lower(hex(subroot)) AS subroot, lower(hex(root)) AS root,
       sha2(lower(hex(proof)), 256) AS proof_sha256, lower(hex(folded)) AS folded_root, folded = root AS verified
FROM climb WHERE node = '{ROOT}'
"""


def row_digest(*values: Column | str) -> Column:
    """SHA-256 of the values, each written with its length so that no two rows read alike; a null is ``-``."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def _link(rows: pa.Table, link_levels: int) -> pa.Table:
    """Hash neighbouring nodes of one tree together, level by level, and give each node its siblings on the way up."""
    rows = rows.sort_by("at")
    nodes, levels = rows["digest"].to_pylist(), min(link_levels, (rows["size"][0].as_py() - 1).bit_length())
    known, at = [b""], np.arange(len(nodes))
    before, after = np.zeros((2, len(at), levels), np.int64)
    for level in range(levels):
        first, other = len(known), at ^ 1
        known += nodes
        found = np.where(other < len(nodes), first + other, 0)
        before[:, level], after[:, level] = np.where(at % 2, found, 0), np.where(at % 2, 0, found)
        nodes = [hashlib.sha256(b"".join(nodes[i : i + 2]).hex().encode()).digest() for i in range(0, len(nodes), 2)]
        at = at // 2
    digests = pa.array(known)
    pairs = pa.StructArray.from_arrays([digests.take(pa.array(x.ravel())) for x in (before, after)], ["before", "after"])
    siblings = pa.ListArray.from_arrays(pa.array(np.arange(len(at) + 1) * levels, pa.int32()), pairs)
    return rows.append_column("up", pa.array([nodes[0]] * len(at))).append_column("siblings", siblings)


def _grown(rows: DataFrame, top: str, link_levels: int) -> list[DataFrame]:
    """Node rows of whole trees, one table for each link on the way up.

    The root of a tree is called ``top`` and the tree's name, and ``is_top`` marks the links that end there.
    """
    links: list[DataFrame] = []
    block, blocks = F.shiftright("at", link_levels), F.ceil(F.col("size") / F.lit(1 << link_levels))
    while not links or not rows.isEmpty():
        shape = T.StructType([*rows.schema.fields, *_LINK.fields])
        linked = rows.groupBy("tree", block).applyInArrow(lambda part: _link(part, link_levels), shape)
        above = F.concat(F.lit(f"{top}{len(links) + 1}:"), block, F.lit(":"), "tree")
        linked = linked.withColumns({"is_top": blocks == 1, "parent": F.when(blocks == 1, F.concat(F.lit(top), "tree")).otherwise(above)})
        links.append(stored(linked))
        heads = links[-1].where((F.col("at") % (1 << link_levels) == 0) & ~F.col("is_top"))
        rows = heads.select("tree", F.col("parent").alias("node"), F.col("up").alias("digest"), blocks.alias("size"), block.alias("at"))
    return links


def manifest(
    docs: DataFrame, leaf: Column, key: str = "doc_id", group: str = "lang", found: str | None = None, link_levels: int = LINK_LEVELS
) -> tuple[DataFrame, DataFrame]:
    """Leaf rows and inner node rows of the table's tree.

    Leaves ascend by key in each group, null keys first, rows that share a key by
    digest. Groups ascend by name; rows without a group form the first one. An empty
    table has no nodes. ``found`` names a column with the digests that the rows have
    now, if they are to be checked.
    """
    rows = docs.select(
        F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("tree"),
        F.col(key).alias("key"), F.unhex(leaf).alias("digest"), F.unhex(F.col(found) if found else leaf).alias("found"),
    )
    trees = _grown(numbered(rows, "tree", "key", "digest"), "subroot", link_levels)
    tops = [t.where("is_top AND at = 0").select(F.lit("").alias("tree"), F.col("parent").alias("node"), F.col("up").alias("digest")) for t in trees]
    last = _grown(numbered(reduce(DataFrame.union, tops), "tree", "node"), ROOT, link_levels)
    subroot = F.when(F.col("is_top"), F.col("up"))
    inner = [t.select("node", "parent", "up", "siblings", subroot.alias("subroot")) for t in trees[1:]]
    inner += [t.select("node", "parent", "up", "siblings", F.lit(None).cast("binary").alias("subroot")) for t in last]
    return trees[0].withColumn("subroot", subroot), reduce(DataFrame.union, inner)


def audited(docs: DataFrame, leaf: Column, key: str = "doc_id", group: str = "lang", found: str | None = None, link_levels: int = LINK_LEVELS) -> DataFrame:
    """Climb from every row to the root: one result row for each, also for null or repeated keys.

    ``leaf``, ``subroot``, ``root`` and ``proof_sha256`` describe the table as it was;
    ``folded_root`` is the root that the row's digest in ``found`` leads to, and
    ``verified`` says whether it is the same. See :func:`manifest`.
    """
    leaves, nodes = manifest(docs, leaf, key, group, found, link_levels)
    first = leaves.select(
        "key", F.col("digest").alias("leaf"), F.col("parent").alias("node"), "up", "subroot",
        F.expr(_FOLD.format(siblings="siblings", start="found")).alias("folded"),
        F.expr(_PROOF.format(siblings="siblings", start="CAST('' AS BINARY)")).alias("proof"),
    )
    spark = docs.sparkSession
    before = spark.conf.get(_ROW_LIMIT)
    spark.conf.set(_ROW_LIMIT, "-1")  # by default a recursive query may make a million rows in all
    try:
        return stored(spark.sql(CLIMB_SQL, leaves=first, nodes=nodes)).withColumnRenamed("key", key)
    finally:
        spark.conf.set(_ROW_LIMIT, before)
