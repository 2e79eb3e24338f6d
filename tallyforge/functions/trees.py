"""Tree-ensemble models as rows, and scoring them inside Spark.

A model is a base score plus trees; each tree is a set of node rows
``(tree_id, node_id, feature, threshold, missing_left, left_id, right_id,
leaf_value, gain, cover)``. A row goes left when ``value <= threshold`` and
to the node's missing side when the value is null; leaves have a null
feature and their ``leaf_value`` already includes the learning rate. A
prediction is the base score plus one leaf value per tree, summed in tree
order.

Scoring compiles the trees into one column expression (nested ``CASE
WHEN``), which stays inside whole-stage codegen and needs no shuffle. Very
large ensembles switch to a vectorised pandas UDF, which walks all trees for
a whole Arrow batch at once with NumPy. The model itself is bounded by its
settings (trees x 2^(depth+1) nodes), so shipping it with the plan is safe.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NODE_SCHEMA = (
    "run_id string, tree_id int, node_id int, feature string, threshold double, missing_left boolean, "
    "left_id int, right_id int, leaf_value double, gain double, cover bigint"
)

def sql_double(x: float) -> str:
    """A double literal in Spark SQL text (exact round trip of the value)."""
    x = float(x)
    if math.isnan(x):
        return "CAST('NaN' AS DOUBLE)"
    if math.isinf(x):
        return "CAST('Infinity' AS DOUBLE)" if x > 0 else "CAST('-Infinity' AS DOUBLE)"
    return f"{x!r}D"


@dataclass(frozen=True)
class Node:
    node_id: int
    feature: str | None = None
    threshold: float | None = None
    missing_left: bool = True
    left_id: int | None = None
    right_id: int | None = None
    leaf_value: float | None = None
    gain: float | None = None
    cover: int | None = None

    @property
    def is_leaf(self) -> bool:
        return self.feature is None


@dataclass
class TreeModel:
    """Base score, the feature names the trees refer to, and the trees."""

    base_score: float
    features: list[str]
    trees: list[dict[int, Node]] = field(default_factory=list)

    # ------------------------------------------------------------ rows
    def node_rows(self, run_id: str) -> list[tuple]:
        out = []
        for t, tree in enumerate(self.trees):
            for n in sorted(tree):
                v = tree[n]
                out.append((run_id, t, v.node_id, v.feature, v.threshold, v.missing_left, v.left_id,
                            v.right_id, v.leaf_value, v.gain, v.cover))
        return out

    @staticmethod
    def from_rows(base_score: float, features: list[str], rows) -> "TreeModel":
        trees: dict[int, dict[int, Node]] = {}
        for r in rows:
            d = r.asDict() if hasattr(r, "asDict") else dict(r)
            trees.setdefault(int(d["tree_id"]), {})[int(d["node_id"])] = Node(
                int(d["node_id"]), d["feature"], d["threshold"], bool(d["missing_left"]) if d["missing_left"] is not None else True,
                d["left_id"], d["right_id"], d["leaf_value"], d["gain"], d["cover"],
            )
        return TreeModel(float(base_score), list(features), [trees[k] for k in sorted(trees)])

    def node_count(self) -> int:
        return sum(len(t) for t in self.trees)

    def truncated(self, n_trees: int) -> "TreeModel":
        return TreeModel(self.base_score, self.features, self.trees[:n_trees])

    # ------------------------------------------------------------ shape
    @staticmethod
    def _root(tree: dict[int, Node]) -> int:
        children = {c for n in tree.values() for c in (n.left_id, n.right_id) if c is not None}
        roots = [k for k in tree if k not in children]
        return min(roots) if roots else min(tree)

    def tree_shape(self, t: int) -> tuple[int, int]:
        """``(leaf count, depth)`` of tree ``t``; a lone root has depth 0."""
        tree = self.trees[t]
        leaves, depth = 0, 0
        stack = [(self._root(tree), 0)]
        while stack:
            k, d = stack.pop()
            n = tree[k]
            if n.is_leaf:
                leaves += 1
                depth = max(depth, d)
            else:
                stack.extend([(n.left_id, d + 1), (n.right_id, d + 1)])
        return leaves, depth

    def leaf_paths(self, t: int) -> list[tuple[int, list[int]]]:
        """Each leaf of tree ``t`` with the split nodes on its path."""
        tree = self.trees[t]
        out, stack = [], [(self._root(tree), [])]
        while stack:
            k, path = stack.pop()
            n = tree[k]
            if n.is_leaf:
                out.append((k, path))
            else:
                stack.extend([(n.left_id, path + [k]), (n.right_id, path + [k])])
        return out

    # ------------------------------------------------------------ expressions
    # Trees are compiled to SQL text and parsed once on the JVM, rather than
    # assembled from thousands of individual Column calls.
    def _tree_sql(self, tree: dict[int, Node], names: dict[str, str], node_id: int, leaf_ids: bool) -> str:
        n = tree[node_id]
        if n.is_leaf:
            return str(int(n.node_id)) if leaf_ids else sql_double(n.leaf_value)
        c = f"CAST({names[n.feature.lower()]} AS DOUBLE)"
        thr = sql_double(n.threshold)
        go_left = f"({c} IS NULL OR isnan({c}) OR {c} <= {thr})" if n.missing_left else f"{c} <= {thr}"
        left = self._tree_sql(tree, names, n.left_id, leaf_ids)
        right = self._tree_sql(tree, names, n.right_id, leaf_ids)
        return f"CASE WHEN {go_left} THEN {left} ELSE {right} END"

    def bind_names(self, df: DataFrame) -> dict[str, str]:
        """Quoted column names of ``df`` for each feature (lower-cased key);
        matching ignores case and order. A missing feature is an error naming it."""
        by_lower = {c.lower(): c for c in df.columns}
        missing = [f for f in self.features if f.lower() not in by_lower]
        if missing:
            raise ValueError(f"input lacks model feature column(s): {', '.join(missing)}")
        return {f.lower(): "`" + by_lower[f.lower()].replace("`", "``") + "`" for f in self.features}

    def bind(self, df: DataFrame) -> dict[str, Column]:
        by_lower = {c.lower(): c for c in df.columns}
        self.bind_names(df)
        return {f.lower(): df[by_lower[f.lower()]] for f in self.features}

    def prediction_sql(self, df: DataFrame) -> str:
        names = self.bind_names(df)
        terms = [sql_double(self.base_score)] + [self._tree_sql(t, names, self._root(t), False) for t in self.trees]
        return " + ".join(f"({x})" for x in terms)

    def prediction_expr(self, df: DataFrame) -> Column:
        return F.expr(self.prediction_sql(df))

    def leaf_expr(self, df: DataFrame, t: int) -> Column:
        """The id of the leaf a row reaches in tree ``t``."""
        tree = self.trees[t]
        return F.expr(self._tree_sql(tree, self.bind_names(df), self._root(tree), True))

    # ------------------------------------------------------------ vectorised
    def _arrays(self):
        """Dense per-tree arrays for the NumPy walker."""
        index = {f.lower(): i for i, f in enumerate(self.features)}
        packed = []
        for tree in self.trees:
            ids = sorted(tree)
            pos = {k: i for i, k in enumerate(ids)}
            feat = np.array([index[tree[k].feature.lower()] if not tree[k].is_leaf else -1 for k in ids])
            thr = np.array([tree[k].threshold if not tree[k].is_leaf else 0.0 for k in ids], dtype=float)
            ml = np.array([bool(tree[k].missing_left) for k in ids])
            left = np.array([pos[tree[k].left_id] if not tree[k].is_leaf else pos[k] for k in ids])
            right = np.array([pos[tree[k].right_id] if not tree[k].is_leaf else pos[k] for k in ids])
            val = np.array([tree[k].leaf_value if tree[k].is_leaf else 0.0 for k in ids], dtype=float)
            packed.append((pos[self._root(tree)], feat, thr, ml, left, right, val))
        return packed

    def predict_numpy(self, x: np.ndarray, arrays=None) -> np.ndarray:
        """Predictions for a 2-D float array (NaN = missing), columns in
        ``features`` order. ``arrays`` saves building them again."""
        out = np.full(x.shape[0], float(self.base_score))
        rows = np.arange(x.shape[0])
        for root, feat, thr, ml, left, right, val in arrays or self._arrays():
            node = np.full(x.shape[0], root)
            while True:
                f = feat[node]
                internal = f >= 0
                if not internal.any():
                    break
                v = x[rows, np.where(internal, f, 0)]
                go_left = np.where(np.isnan(v), ml[node], v <= thr[node])
                node = np.where(internal, np.where(go_left, left[node], right[node]), node)
            out = out + val[node]
        return out


def score(df: DataFrame, model: TreeModel, out: str = "prediction", method: str = "expression") -> DataFrame:
    """``df`` plus the model's prediction. ``method`` is ``expression`` or
    ``udf``, which is faster for models of hundreds of nodes; both give the
    same. A null or NaN feature is missing."""
    if method == "expression":
        return df.withColumn(out, model.prediction_expr(df))
    cols, arrays = model.bind(df), model._arrays()

    @F.pandas_udf("double")
    def predict(*series: pd.Series) -> pd.Series:
        x = np.column_stack([pd.to_numeric(s, errors="coerce").astype("float64").to_numpy() for s in series])
        return pd.Series(model.predict_numpy(x, arrays))

    return df.withColumn(out, predict(*[cols[f.lower()] for f in model.features]))


def feature_importance(df: DataFrame, model: TreeModel) -> DataFrame:
    """Per feature used by some split: ``split_count`` (split nodes on it) and
    ``rows_routed`` (input rows reaching those nodes, summed).

    Each row's leaf per tree is computed by expression; leaves are counted
    with one aggregate, and a leaf's count is credited to the split nodes on
    its path (a table bounded by the model's size)."""
    spark = df.sparkSession
    leaves = F.array(*[F.struct(F.lit(t).alias("tree_id"), model.leaf_expr(df, t).alias("leaf_id"))
                       for t in range(len(model.trees))])
    per_leaf = df.select(F.inline(leaves)).groupBy("tree_id", "leaf_id").agg(F.count(F.lit(1)).alias("rows"))
    paths = [(t, leaf, node) for t in range(len(model.trees)) for leaf, path in model.leaf_paths(t) for node in path]
    path_df = spark.createDataFrame(paths, "tree_id int, leaf_id int, node_id int")
    reach = (
        path_df.join(per_leaf, ["tree_id", "leaf_id"], "left")
        .groupBy("tree_id", "node_id")
        .agg(F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("reached"))
    )
    splits = spark.createDataFrame(
        [(t, n.node_id, n.feature) for t, tree in enumerate(model.trees) for n in tree.values() if not n.is_leaf],
        "tree_id int, node_id int, feature string",
    )
    return (
        splits.join(reach, ["tree_id", "node_id"], "left")
        .groupBy("feature")
        .agg(F.count(F.lit(1)).alias("split_count"), F.coalesce(F.sum("reached"), F.lit(0)).cast("bigint").alias("rows_routed"))
    )
