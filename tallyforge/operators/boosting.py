"""Gradient-boosted regression trees trained with Spark aggregations.

Squared error, a learning rate, an L2 penalty ``lambda`` on leaf values,
level-by-level growth to ``max_depth`` with an optional cap on leaves per
tree, a learned side for missing values, and early stopping on the
validation split. With residual sum ``G`` and row count ``n`` in a node,

    leaf  = learning_rate * G / (n + lambda)
    gain  = GL^2/(nL + lambda) + GR^2/(nR + lambda) - G^2/(n + lambda)

(Chen and Guestrin, 2016, for a squared loss whose hessian is 1 per row).
The first prediction is the mean training label.

How the work is distributed
---------------------------
1. Each feature is cut into at most 256 bins (exact distinct values when
   there are few, approximate quantiles otherwise); null is bin 0.
2. Rows are grouped by ``(split, bin vector)`` keeping the row count and
   the sums of ``y`` and ``y^2``. Every row in such a group always reaches
   the same leaf, so this is lossless for squared error, and it is the only
   table the loop touches. It stays distributed and is cached in blocks of
   arrays, as an RDD: a fit takes hundreds of short passes, which would cost more
   to plan as queries than to run. A reliable checkpoint every few rounds bounds
   the lineage.
3. Per tree level, each block adds up its residuals by trial, node, feature and
   bin. The blocks' sums for a node meet in one task, whose running sums over
   the bins give every threshold's gain, with nulls tried on either side, and
   only the best split of each trial and node comes back to the driver.
   The same pass also sums each trial's validation error of the previous
   round, so a round costs one job per level.
4. Several trials are trained in the same pass: each has its own
   predictions, so one job serves all of them.
   A trial leaves the batch when it stops early or reaches its tree count.

The fitted model is a ``TreeModel`` whose thresholds are bin upper bounds,
so scoring raw values with ``value <= threshold`` reproduces training.
"""

from __future__ import annotations

import gc
import math
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field, replace

from pyspark import RDD, StorageLevel
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyforge.functions.trees import Node, TreeModel, sql_double
from tallyforge.operators.features import resolve_column
from tallyforge.session import checkpoint_dir

MAX_BINS = 256
# Most summary rows in a block, and tree nodes whose rows are summed at once.
ROWS_PER_BLOCK = 100_000
NODES_AT_ONCE = 64
# Tree nodes whose best splits one task finds.
NODES_PER_TASK = 32
# Gains that differ by less than this share are equal.
TIE = 1e-12
# Rounds after which the state is written out and its lineage cut.
CHECKPOINT_ROUNDS = 10

BEST_SPLIT_SCHEMA = (
    "feature string, threshold double, left_rows bigint, right_rows bigint, "
    "left_value double, right_value double, gain double"
)


@dataclass(frozen=True)
class BoostSettings:
    n_estimators: int
    max_depth: int
    max_leaves: int | None = None
    learning_rate: float = 0.3
    reg_lambda: float = 1.0
    patience: int | None = 5


@dataclass
class FitResult:
    settings: BoostSettings
    model: TreeModel
    curve: list[float] = field(default_factory=list)
    best_round: int = 0
    error: str | None = None

    @property
    def rounds_run(self) -> int:
        return len(self.curve)


# ---------------------------------------------------------------- binning

def feature_bin_bounds(df: DataFrame, features: list[str], max_bins: int = MAX_BINS, accuracy: int = 20000) -> dict[str, list[float]]:
    """Upper bin bounds per feature, see :func:`numbered_bin_bounds`."""
    return {f: list(b) for f, b in numbered_bin_bounds(df, features, max_bins, accuracy).items()}


def numbered_bin_bounds(df: DataFrame, features: list[str], max_bins: int = MAX_BINS,
                        accuracy: int = 20000) -> dict[str, dict[float, int]]:
    """Upper bin bounds per feature, ascending and strictly increasing.

    A feature with at most ``max_bins`` distinct non-null values gets exactly
    those values. Otherwise it gets at most ``max_bins - 1`` bounds, each a
    value of the feature near the ``i / max_bins`` quantile (values above the
    last bound fall in one more bin). Distinct counts come first, so
    quantile sketches are built only for the features that need them; what
    reaches the driver is at most ``max_bins`` values per feature.

    Each bound has a number. For quantiles it is the last ``i`` that the bound
    stands for, so about ``i / max_bins`` of the rows are not above it, also when
    one value is very frequent. NaN counts as missing."""
    if not features:
        return {}
    counts = df.agg(*[F.count_distinct(F.nanvl(F.col(f).cast("double"), F.lit(None).cast("double"))).alias(f"d{i}") for i, f in enumerate(features)]).first()
    few = [f for i, f in enumerate(features) if counts[f"d{i}"] <= max_bins]
    many = [f for f in features if f not in few]
    bounds: dict[str, list[float]] = {f: [] for f in features}
    numbered: dict[str, dict[float, int]] = {f: {} for f in features}
    if few:
        parts = [
            df.select(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")).where(F.col("value").isNotNull() & ~F.isnan("value"))
            for f in few
        ]
        union = parts[0]
        for p in parts[1:]:
            union = union.unionByName(p)
        for r in union.distinct().collect():
            bounds[r["feature"]].append(float(r["value"]))
        for f in few:
            numbered[f] = {v: n + 1 for n, v in enumerate(sorted(bounds[f]))}
    if many:
        fractions = [i / max_bins for i in range(1, max_bins)]
        row = df.agg(*[F.percentile_approx(F.nanvl(F.col(f).cast("double"), F.lit(None).cast("double")), fractions, accuracy).alias(f"q{i}")
                       for i, f in enumerate(many)]).first()
        for i, f in enumerate(many):
            numbered[f] = {float(q): n + 1 for n, q in enumerate(row[f"q{i}"] or [])}
    return numbered


def _upper_bound(bounds: list[float], number: int) -> float:
    """The greatest value of a bin; the bin above all bounds has no end."""
    return float(bounds[number - 1]) if number <= len(bounds) else math.inf


def bin_sql(column_sql: str, bounds: list[float]) -> str:
    """Bin number of a value as SQL text: 0 for null or NaN, else the smallest ``i``
    (1-based) with ``value <= bounds[i-1]``, or ``len(bounds) + 1`` above
    them all. A balanced comparison tree: log2(bins) comparisons per row."""
    v = f"CAST({column_sql} AS DOUBLE)"

    def search(lo: int, hi: int) -> str:
        if lo == hi:
            return str(lo)
        mid = (lo + hi) // 2
        return f"IF({v} <= {sql_double(bounds[mid - 1])}, {search(lo, mid)}, {search(mid + 1, hi)})"

    return f"IF({v} IS NULL OR isnan({v}), 0, {search(1, len(bounds) + 1)})"


def bin_expr(col_name: str, bounds: list[float]) -> Column:
    return F.expr(bin_sql("`" + col_name.replace("`", "``") + "`", bounds))


# ---------------------------------------------------------------- one split

def best_first_split(df: DataFrame, feature: str, label: str, reg_lambda: float = 1.0, buckets: int = 1024) -> DataFrame:
    """The best single split of ``feature`` for residuals from the mean label.

    For each distinct value ``t``: left = rows with value <= t, right = the
    rest (nulls included), right non-empty. Largest gain wins, ties to the
    smaller ``t``. Columns: feature, threshold, left_rows, right_rows,
    left_value, right_value (before the learning rate), gain. No row when no
    split is possible.

    Exact for any number of distinct values: the per-value sums are cut into
    ``buckets`` value ranges (approximate quantiles), running sums are taken
    within each range and offset by the totals of the ranges below, so no
    step sorts all values in one task."""
    feature = resolve_column(df, feature)
    rows = df.where(F.col(label).isNotNull()).select(F.col(feature).cast("double").alias("v"), F.col(label).cast("double").alias("y"))
    stats = rows.agg(F.avg("y"), F.sum(F.col("y")), F.count(F.lit(1))).first()
    mean = stats[0]
    if mean is None:
        return df.sparkSession.createDataFrame([], BEST_SPLIT_SCHEMA)
    n_all = int(stats[2])
    g_all = float(stats[1]) - mean * n_all
    per_value = rows.where(F.col("v").isNotNull()).groupBy("v").agg(
        F.sum(F.col("y") - F.lit(mean)).alias("g"), F.count(F.lit(1)).alias("n"))
    cuts = sorted(set(per_value.approxQuantile("v", [i / buckets for i in range(1, buckets)], 1.0 / (4 * buckets))))
    ranged = per_value.withColumn("_r", F.expr(bin_sql("v", cuts)) if cuts else F.lit(1))
    # At most ``buckets`` rows: running totals over the ranges are cheap.
    totals = ranged.groupBy("_r").agg(F.sum("g").alias("_rg"), F.sum("n").alias("_rn"))
    below = Window.orderBy("_r").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_r", F.coalesce(F.sum("_rg").over(below), F.lit(0.0)).alias("_og"),
                            F.coalesce(F.sum("_rn").over(below), F.lit(0)).alias("_on"))
    within = Window.partitionBy("_r").orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
    lam = F.lit(float(reg_lambda))
    scored = ranged.join(F.broadcast(offsets), "_r").select(
        "v",
        (F.col("_og") + F.sum("g").over(within)).alias("gl"),
        (F.col("_on") + F.sum("n").over(within)).alias("nl"),
    ).select("v", "gl", "nl", (F.lit(g_all) - F.col("gl")).alias("gr"), (F.lit(n_all) - F.col("nl")).alias("nr"))
    scored = scored.where(F.col("nr") > 0)
    gain = (F.col("gl") ** 2 / (F.col("nl") + lam) + F.col("gr") ** 2 / (F.col("nr") + lam)
            - F.lit(g_all ** 2 / (n_all + reg_lambda)))
    best = scored.withColumn("gain", gain).orderBy(F.col("gain").desc(), F.col("v").asc()).limit(1)
    return best.select(
        F.lit(feature).alias("feature"),
        F.col("v").alias("threshold"),
        F.col("nl").cast("bigint").alias("left_rows"),
        F.col("nr").cast("bigint").alias("right_rows"),
        (F.col("gl") / (F.col("nl") + lam)).alias("left_value"),
        (F.col("gr") / (F.col("nr") + lam)).alias("right_value"),
        F.col("gain"),
    )


# ---------------------------------------------------------------- the booster

@dataclass
class _Trial:
    index: int
    settings: BoostSettings
    trees: list[dict[int, Node]] = field(default_factory=list)
    curve: list[float] = field(default_factory=list)
    best_round: int = -1
    best_rmse: float = math.inf
    done: bool = False
    open_nodes: dict[int, tuple[float, int]] = field(default_factory=dict)
    nodes: dict[int, Node] = field(default_factory=dict)
    splits: dict[int, tuple[int, int, bool]] = field(default_factory=dict)
    leaves: int = 1


_PACKED_SCHEMA = "block int, n_train int, bins binary, sums binary"
_SPLIT_COLUMNS = ["t", "node", "Gt", "Nt", "f", "bin", "ml", "gain", "GL", "NL"]


@dataclass(frozen=True)
class _Block:
    """Rows of the summary, those of the train split first: ``bins`` (features x rows),
    ``sums`` (``c, sy, syy`` x rows) and each trial's ``predictions`` (trials x rows)."""

    number: int
    n_train: int
    bins: np.ndarray
    sums: np.ndarray
    predictions: np.ndarray | None = None


@dataclass(frozen=True)
class _Tree:
    """Splits of a growing tree by node number: feature (-1 in leaves), bin bound, side of nulls."""

    feature: np.ndarray
    bound: np.ndarray
    nulls_left: np.ndarray
    depth: int

    @staticmethod
    def of(splits: dict[int, tuple[int, int, bool]], depth: int) -> "_Tree":
        size = max(splits, default=0) * 2 + 3
        tree = _Tree(np.full(size, -1), np.zeros(size, int), np.zeros(size, bool), depth)
        for k, (f, b, ml) in splits.items():
            tree.feature[k], tree.bound[k], tree.nulls_left[k] = f, b, ml
        return tree

    def nodes(self, bins: np.ndarray) -> np.ndarray:
        """The node that each column of ``bins`` (features x rows) reaches."""
        rows = np.arange(bins.shape[1])
        node = np.zeros(bins.shape[1], int)
        for _ in range(self.depth):
            f = self.feature[node]
            b = bins[f, rows]
            left = np.where(b == 0, self.nulls_left[node], b <= self.bound[node])
            node = np.where(f < 0, node, 2 * node + 2 - left)
        return node


def _pack(n_features: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Turns each partition of the summary into one block."""
    bins = [f"b{i}" for i in range(n_features)]

    def pack(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = [p for p in parts if len(p)]
        if held:
            rows = pd.concat(held).sort_values(["split_", *bins])  # "train" comes before "val"
            packed = rows[bins].to_numpy(np.int32).T.tobytes(), rows[["c", "sy", "syy"]].to_numpy(float).T.tobytes()
            yield pd.DataFrame([(rows["part"].iloc[0], (rows["split_"] == "train").sum(), *packed)],
                               columns=["block", "n_train", "bins", "sums"])

    return pack


def _unpack(row) -> _Block:
    sums = np.frombuffer(row.sums).reshape(3, -1)
    return _Block(row.block, row.n_train, np.frombuffer(row.bins, np.int32).reshape(-1, sums.shape[1]), sums)


def _count_blocks(n_rows: int, slots: int) -> int:
    """Blocks for a summary of ``n_rows``: enough to keep all ``slots`` busy to the end
    of a pass, unless they would hold less than a quarter of what they may."""
    full = math.ceil(n_rows / ROWS_PER_BLOCK)
    return max(1, min(math.ceil(full / slots) * slots, math.ceil(4 * n_rows / ROWS_PER_BLOCK)))


def _set_modules_aside() -> None:
    """Python workers collect garbage after each task. Unless what they have loaded is
    set aside, they search all of it each time, which takes longer than a short pass."""
    if not gc.get_freeze_count():
        gc.freeze()


def _node_sums(state: RDD, n_bins: int, growing: dict[int, _Tree], sse_for: list[int]) -> RDD:
    """Each block's residual sums and row counts by feature and bin, for every node at
    the lowest level of the ``growing`` trees (train rows), plus the validation
    squared-error sums of the trials ``sse_for`` (with node -1), as
    ``((trial, node), (block, sums, counts))``."""

    def add_up(block: _Block) -> Iterator[tuple]:
        _set_modules_aside()
        k = block.n_train
        c, sy, syy = block.sums[:, k:]
        for t in sse_for:
            p = block.predictions[t, k:]
            yield (t, -1), (block.number, np.sum(syy - 2.0 * p * sy + c * p * p), 0)
        bins, (c, sy, _) = block.bins[:, :k], block.sums[:, :k]
        for t, tree in growing.items():
            node = tree.nodes(bins)
            low = np.flatnonzero(node >= 2 ** tree.depth - 1)
            low = slice(None) if len(low) == k else low
            open_nodes, at = np.unique(node[low], return_inverse=True)
            counts, found = c[low], [b[low] for b in bins]
            residual = sy[low] - counts * block.predictions[t, :k][low]
            for first in range(0, len(open_nodes), NODES_AT_ONCE):
                ids = open_nodes[first : first + NODES_AT_ONCE]
                mine = (at >= first) & (at < first + len(ids)) if len(ids) < len(open_nodes) else slice(None)
                start, shape = (at[mine] - first) * n_bins, (len(ids), n_bins)
                cells = [start + b[mine] for b in found]
                g = np.stack([np.bincount(x, residual[mine], len(ids) * n_bins).reshape(shape) for x in cells], 1)
                n = np.stack([np.bincount(x, counts[mine], len(ids) * n_bins).reshape(shape) for x in cells], 1)
                for i, node_id in enumerate(ids):
                    yield (t, int(node_id)), (block.number, g[i], n[i])

    return state.flatMap(add_up)


def _best_split(g: np.ndarray, n: np.ndarray, lam: float) -> tuple:
    """``Gt, Nt, f, bin, ml, gain, GL, NL`` of a node's best split, from its sums by
    feature and bin (gain NaN when the node cannot be split). Ties go to the first
    feature, then the smallest bin; nulls go left unless right is better."""
    # Splits into the same rows tie, whatever order their sums were added in.
    g_t, n_t = g.sum(1, np.longdouble, keepdims=True).astype(float), n.sum(1, keepdims=True)
    g_left, n_left = np.cumsum(g[:, 1:], 1, np.longdouble).astype(float), np.cumsum(n[:, 1:], 1)

    def gain(gl, nl):
        gr, nr = g_t - gl, n_t - nl
        with np.errstate(divide="ignore", invalid="ignore"):
            found = gl ** 2 / (nl + lam) + gr ** 2 / (nr + lam) - g_t ** 2 / (n_t + lam)
        return np.where((n[:, 1:] > 0) & (nl >= 1) & (nr >= 1) & ~np.isnan(found), found, -np.inf)

    with_nulls = gain(g_left + g[:, :1], n_left + n[:, :1])
    without = gain(g_left, n_left)
    best = np.maximum(with_nulls, without)
    top = best.max(initial=-np.inf)
    least = top - TIE * abs(top) if top > -np.inf else top
    f, b = np.unravel_index(np.argmax(best >= least), best.shape)
    ml = bool(with_nulls[f, b] >= min(without[f, b], least))
    gl, nl = g_left[f, b] + ml * g[f, 0], n_left[f, b] + ml * n[f, 0]
    return g_t[f, 0], int(n_t[f, 0]), f, b + 1, ml, best[f, b] if best[f, b] > -np.inf else math.nan, gl, int(nl)


def _best_splits(sums: RDD, n_blocks: int, n_nodes: int, lam: float) -> pd.DataFrame:
    """The best split of each trial and node, chosen where the blocks' sums for the node
    meet, so that only one row for each comes to the driver. Rows with node -1 carry
    a trial's validation error in Gt."""

    def choose(found: Iterable[tuple]) -> Iterator[tuple]:
        _set_modules_aside()
        of_node = defaultdict(list)
        for key, part in found:
            of_node[key].append(part)
        for (t, node), parts in of_node.items():
            parts.sort(key=lambda p: p[0])  # added in the blocks' order, so that reruns agree
            g, n = sum(p[1] for p in parts), sum(p[2] for p in parts)
            yield (t, node, g, 0, -1, -1, False, math.nan, 0.0, 0) if node < 0 else (t, node, *_best_split(g, n, lam))

    if n_blocks > 1:
        sums = sums.partitionBy(math.ceil(n_nodes / NODES_PER_TASK))
    return pd.DataFrame(sums.mapPartitions(choose).collect(), columns=_SPLIT_COLUMNS)


def _start(blocks: RDD, n_trials: int, base: float) -> RDD:
    """The blocks with every trial's first prediction."""
    return blocks.map(lambda b: replace(b, predictions=np.full((n_trials, b.bins.shape[1]), base)))


def _fold(state: RDD, grown: dict[int, tuple[_Tree, np.ndarray]]) -> RDD:
    """The blocks with each grown tree's leaf values (by node number) added to its trial's predictions."""

    def fold(block: _Block) -> _Block:
        predictions = block.predictions.copy()
        for t, (tree, values) in grown.items():
            predictions[t] += values[tree.nodes(block.bins)]
        return replace(block, predictions=predictions)

    return state.map(fold)


def _remove_own_folder(spark, path: str) -> None:
    """Delete a scratch folder this fit created."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)


def _shared_key(s: BoostSettings) -> BoostSettings:
    """Settings that grow the same trees: the tree count only caps the
    rounds, and a leaf cap of at least 2^depth never binds."""
    cap = s.max_leaves if s.max_leaves is not None and s.max_leaves < 2 ** s.max_depth else None
    return BoostSettings(0, s.max_depth, cap, s.learning_rate, s.reg_lambda, s.patience)


def _truncate(fit: FitResult, settings: BoostSettings) -> FitResult:
    """The result a fit with fewer rounds would have given: the shared curve
    cut where this trial would have stopped, trees up to its own best round."""
    if fit.error is not None:
        return FitResult(settings, fit.model, error=fit.error)
    curve, best, best_round = [], math.inf, -1
    for r, v in enumerate(fit.curve):
        curve.append(v)
        if math.isnan(v):
            best_round = r
        elif v < best:
            best, best_round = v, r
        stop = settings.patience is not None and not math.isnan(v) and r - best_round >= settings.patience
        if stop or r + 1 >= settings.n_estimators:
            break
    model = TreeModel(fit.model.base_score, fit.model.features, fit.model.trees[: best_round + 1])
    return FitResult(settings, model, curve, best_round)


@dataclass
class TrainingSummary:
    """What fits need of the training rows: cached blocks of binned rows and totals.
    Several fits over the same rows can share one; ``release`` frees the cache."""

    spark: SparkSession
    features: list[str]
    bounds: dict[str, list[float]]
    blocks: RDD
    n_blocks: int
    n_train: int
    n_val: int
    base: float

    def release(self) -> None:
        self.blocks.unpersist()


def summarise(df: DataFrame, features: list[str], label: str, split_col: str = "split", train: str = "train",
              val: str = "val", max_bins: int = MAX_BINS) -> TrainingSummary:
    """Bin the features and sum the labels of equal rows, see the module's notes."""
    features = [resolve_column(df, f) for f in features]
    rows = df.where(F.col(label).isNotNull())
    bounds = feature_bin_bounds(rows.where(F.col(split_col) == F.lit(train)), features, max_bins)

    y = F.col(label).cast("double")
    binned = rows.select(
        F.when(F.col(split_col) == F.lit(train), F.lit("train"))
        .when(F.col(split_col) == F.lit(val), F.lit("val")).otherwise(F.lit("other")).alias("split_"),
        *[bin_expr(f, bounds[f]).alias(f"b{i}") for i, f in enumerate(features)],
        y.alias("y"),
    )
    bins = [f"b{i}" for i in range(len(features))]
    compact = (
        binned.where(F.col("split_") != F.lit("other"))
        .groupBy("split_", *bins)
        .agg(F.count(F.lit(1)).alias("c"), F.sum("y").alias("sy"), F.sum(F.col("y") * F.col("y")).alias("syy"))
    ).persist(StorageLevel.MEMORY_AND_DISK)
    totals = {r["split_"]: r for r in compact.groupBy("split_").agg(
        F.count(F.lit(1)).alias("groups"), F.sum("c").alias("c"), F.sum("sy").alias("sy")).collect()}
    n_train, n_val = (int(totals[s]["c"]) if s in totals else 0 for s in ("train", "val"))
    spark = df.sparkSession
    n_blocks = _count_blocks(sum(r["groups"] for r in totals.values()), spark.sparkContext.defaultParallelism)
    blocks = (
        compact.repartition(n_blocks, "split_", *bins).withColumn("part", F.spark_partition_id())
        .mapInPandas(_pack(len(features)), _PACKED_SCHEMA).rdd.map(_unpack).persist(StorageLevel.MEMORY_AND_DISK)
    )
    blocks.count()
    compact.unpersist()
    return TrainingSummary(spark, features, bounds, blocks, n_blocks, n_train, n_val, float(totals["train"]["sy"]) / n_train if n_train else 0.0)


def fit_boosted_trees(
    df: DataFrame,
    features: list[str],
    label: str,
    settings: list[BoostSettings],
    summary: TrainingSummary | None = None,
    checkpoint_every: int | None = None,
    scratch_dir: str | None = None,
    parallelism: int = 1,
    **kwargs,
) -> list[FitResult]:
    """Fit one model per settings entry on the ``train`` rows, early-stopping
    on the ``val`` rows (strictly lower RMSE is an improvement; the trees up
    to the best round are kept). Entries that grow the same trees (they
    differ only in tree count, or in a leaf cap that cannot bind) share one
    fit; the rest share each Spark pass. ``summary`` is that of the same rows, if
    there is one already; otherwise it is made here, with ``kwargs`` as in
    :func:`summarise`. See ``_fit_distinct`` for the other options."""
    if not settings:
        return []
    groups: dict[BoostSettings, int] = {}
    for s in settings:
        k = _shared_key(s)
        groups[k] = max(groups.get(k, 0), s.n_estimators)
    distinct = [BoostSettings(n, k.max_depth, k.max_leaves, k.learning_rate, k.reg_lambda, k.patience)
                for k, n in groups.items()]
    if len({s.reg_lambda for s in settings}) != 1:
        raise ValueError("trials trained together must share reg_lambda")
    used = summary or summarise(df, features, label, **kwargs)
    try:
        fits = dict(zip(groups, _fit_distinct(used, distinct, checkpoint_every, scratch_dir, parallelism)))
    finally:
        if summary is None:
            used.release()
    return [_truncate(fits[_shared_key(s)], s) for s in settings]


def _fit_distinct(summary: TrainingSummary, settings: list[BoostSettings], checkpoint_every: int | None,
                  scratch_dir: str | None, parallelism: int) -> list[FitResult]:
    """Fit one model per (distinct) settings entry. The entries are dealt into up to
    ``parallelism`` groups whose rounds run concurrently, and within a group every entry
    shares each Spark pass. One group is the default: every pass then scans
    the summary once for all trials, which is what matters on large data;
    more groups only overlap per-job latency on small data.

    Every ``checkpoint_every`` rounds (ten by default) the state is checkpointed to the
    session's checkpoint folder, which cuts the growing lineage. Without a
    checkpoint folder the state is written to files under ``scratch_dir``
    (shared storage) and read back; the folder made for this fit is removed
    at the end. Without either it stays with the executors, and the fit fails
    if one of them is lost."""
    if summary.n_train == 0:
        return [FitResult(s, TreeModel(0.0, summary.features), error="no training rows") for s in settings]
    groups_of = _deal(settings, parallelism)

    def run(idx: list[int]) -> list[FitResult]:
        return _grow(summary, [settings[i] for i in idx], checkpoint_every or CHECKPOINT_ROUNDS, scratch_dir)

    if len(groups_of) == 1:
        outs = [run(groups_of[0])]
    else:
        # Independent groups of trials run their passes concurrently from
        # driver threads; results do not depend on timing.
        with ThreadPoolExecutor(max_workers=len(groups_of)) as pool:
            outs = list(pool.map(run, groups_of))
    results: list[FitResult] = [None] * len(settings)
    for idx, out in zip(groups_of, outs):
        for i, r in zip(idx, out):
            results[i] = r
    return results


def _deal(settings: list[BoostSettings], parallelism: int) -> list[list[int]]:
    """Indexes of ``settings`` dealt into at most ``parallelism`` groups,
    deepest and longest first, round robin."""
    order = sorted(range(len(settings)), key=lambda i: (-settings[i].max_depth, -settings[i].n_estimators, i))
    k = max(1, min(parallelism, len(settings)))
    return [sorted(order[g::k]) for g in range(k)]


def _grow(summary: TrainingSummary, settings: list[BoostSettings], checkpoint_every: int, scratch_dir: str | None) -> list[FitResult]:
    """Boosting rounds for one group of trials over the cached summary."""
    spark, features, bounds, n_val = summary.spark, summary.features, summary.bounds, summary.n_val
    lam, n_bins = settings[0].reg_lambda, max((len(b) for b in bounds.values()), default=0) + 2
    trials = [_Trial(i, s) for i, s in enumerate(settings)]
    state = _start(summary.blocks, len(trials), summary.base).persist(StorageLevel.MEMORY_AND_DISK)
    cached = [state]

    def best_splits(growing: list[_Trial], depth: int, sse_for: list[_Trial]) -> pd.DataFrame:
        sums = _node_sums(state, n_bins, {t.index: _Tree.of(t.splits, depth) for t in growing}, [t.index for t in sse_for])
        n_nodes = sum(len(t.open_nodes) for t in growing) + len(sse_for)
        return _best_splits(sums, summary.n_blocks, n_nodes, lam)

    can_checkpoint = checkpoint_dir(spark) is not None
    own_scratch = None
    if not can_checkpoint and scratch_dir:
        own_scratch = f"{scratch_dir.rstrip('/')}/fit-{uuid.uuid4().hex}"
    pending: list[_Trial] = []
    stale: list[RDD] = []
    rnd = 0

    def record(errs: dict[int, float]) -> None:
        for t in pending:
            rmse = math.sqrt(max(errs.get(t.index, 0.0), 0.0) / n_val) if n_val else math.nan
            r = len(t.curve)
            t.curve.append(rmse)
            if not n_val:
                t.best_round = r
            elif rmse < t.best_rmse:
                t.best_rmse, t.best_round = rmse, r
            patience = t.settings.patience
            if n_val and patience is not None and r - t.best_round >= patience:
                t.done = True
            if len(t.trees) >= t.settings.n_estimators:
                t.done = True

    while True:
        starting = [t for t in trials if not t.done and len(t.trees) < t.settings.n_estimators]
        sse_for = pending if n_val else []
        if not starting and not sse_for:
            break
        for t in starting:
            t.open_nodes, t.nodes, t.splits, t.leaves = {0: (math.nan, 0)}, {}, {}, 1
        best = best_splits(starting, 0, sse_for)
        for old in stale:
            old.unpersist()
        stale = []
        errs = {int(r.t): float(r.Gt) for r in best[best["node"] < 0].itertuples()}
        record(errs)
        pending = []
        active = [t for t in starting if not t.done]
        if not active:
            continue
        depth = 0
        while True:
            growing = [t for t in active if t.open_nodes and depth < t.settings.max_depth]
            if not growing:
                break
            if depth > 0:
                best = best_splits(growing, depth, [])
            by_trial = {k: g for k, g in best[best["node"] >= 0].groupby("t")}
            for t in growing:
                lr = t.settings.learning_rate
                rows_t = {int(r.node): r for r in by_trial[t.index].itertuples()} if t.index in by_trial else {}
                for k in list(t.open_nodes):
                    if k in rows_t:
                        t.open_nodes[k] = (float(rows_t[k].Gt), int(rows_t[k].Nt))
                cands = [r for k, r in rows_t.items() if k in t.open_nodes and not math.isnan(r.gain) and r.gain > 0]
                cands.sort(key=lambda r: (-r.gain, r.f, r.bin))
                cap = t.settings.max_leaves if t.settings.max_leaves else math.inf
                nxt = {}
                for r in cands:
                    if t.leaves >= cap:
                        break
                    t.leaves += 1
                    k, fi, b = int(r.node), int(r.f), int(r.bin)
                    g_t, n_t = t.open_nodes[k]
                    t.nodes[k] = Node(k, features[fi], _upper_bound(bounds[features[fi]], b), bool(r.ml),
                                      2 * k + 1, 2 * k + 2, None, float(r.gain), n_t)
                    gl, nl = float(r.GL), int(r.NL)
                    nxt[2 * k + 1] = (gl, nl)
                    nxt[2 * k + 2] = (g_t - gl, n_t - nl)
                    t.splits[k] = (fi, b, bool(r.ml))
                for k, (g_t, n_t) in t.open_nodes.items():
                    if k not in t.nodes:
                        t.nodes[k] = Node(k, leaf_value=lr * g_t / (n_t + lam), cover=n_t)
                t.open_nodes = nxt
                if depth + 1 >= t.settings.max_depth:
                    for k, (g_t, n_t) in nxt.items():
                        t.nodes[k] = Node(k, leaf_value=lr * g_t / (n_t + lam), cover=n_t)
                    t.open_nodes = {}
            depth += 1
        # Fold the finished trees into the predictions.
        grown = {}
        for t in active:
            tree = _Tree.of(t.splits, t.settings.max_depth)
            values = np.zeros(len(tree.feature))
            for k, node in t.nodes.items():
                values[k] = node.leaf_value or 0.0
            grown[t.index] = (tree, values)
            t.trees.append(dict(t.nodes))
        state = _fold(state, grown).persist(StorageLevel.MEMORY_AND_DISK)
        rnd += 1
        if rnd % checkpoint_every == 0:
            # The next pass writes it, while the previous state is still cached.
            if can_checkpoint:
                state.checkpoint()
            elif not own_scratch:
                state.localCheckpoint()
            else:
                path = f"{own_scratch}/round-{rnd:05d}"
                state.saveAsPickleFile(path, 1)
                cached.append(state)
                state = spark.sparkContext.pickleFile(path).persist(StorageLevel.MEMORY_AND_DISK)
        # The previous state is released once the next pass has read this one.
        stale, cached = cached, [state]
        pending = active
        if not n_val:
            record({})
            pending = []
    for d in stale + cached:
        d.unpersist()
    if own_scratch:
        _remove_own_folder(spark, own_scratch)
    return [FitResult(t.settings, TreeModel(summary.base, features, t.trees[: t.best_round + 1]), t.curve, t.best_round)
            for t in trials]
