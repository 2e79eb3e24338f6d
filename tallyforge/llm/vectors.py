"""Near-duplicate vectors by small-world graphs, one per shard of a label's vectors.

Every shard's vectors are searched for in its own graph and in those of all later
shards of the label. A sample of each search is held against a full comparison;
the beam is widened until enough of the true neighbours are found. Shards with few
links are compared in full, as a sample could miss them. Cosines are then computed
in double precision, and links are joined to components.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyforge.llm.graph import components
from tallyforge.llm.store import stored

#: Vectors in a shard, about; neighbours of a node; vectors that join a graph or are searched for at once.
SHARD, NEIGHBOURS, BATCH = 2048, 16, 512
#: Share of the true links that each audit must find, and searches with true links in an audit.
AUDIT_RECALL, AUDIT = 0.99, 64


class SmallWorld:
    """Hierarchical navigable small-world graph over unit vectors.

    Each layer holds about a sixteenth of the one below. Vectors join in batches;
    each is linked to near vectors that are not near each other.
    """

    def __init__(self, vectors: np.ndarray, seed: int = 6) -> None:
        self.vectors, size = vectors, len(vectors)
        rng = np.random.default_rng(seed)
        level = np.minimum(-np.log(rng.random(size)) / np.log(NEIGHBOURS), 4).astype(int)
        self.members = [m for m in (np.flatnonzero(level >= i) for i in range(level.max() + 1)) if len(m)]
        self.layers = [np.full((size, 2 * NEIGHBOURS), -1) for _ in self.members]
        for links, members in zip(self.layers, self.members):
            start = 0
            while start < len(members):
                batch = members[start : start + min(BATCH, max(start, NEIGHBOURS))]
                known = members[:start] if start else batch
                entry = known[rng.integers(0, len(known), (len(batch), 4))]
                found = self._beam(links, batch, entry, 2 * NEIGHBOURS) if start else np.tile(batch, (len(batch), 1))
                self._connect(links, batch, found)
                start += len(batch)

    def _connect(self, links: np.ndarray, batch: np.ndarray, found: np.ndarray) -> None:
        near = self._sims(batch, found)
        near[(found < 0) | (found == batch[:, None])] = -2
        order = np.argsort(-near, axis=1)
        found, near = np.take_along_axis(found, order, 1), np.take_along_axis(near, order, 1)
        between = np.einsum("bid,bjd->bij", self.vectors[found], self.vectors[found])
        kept = np.zeros(found.shape, bool)
        for i in range(found.shape[1]):
            closest = np.where(kept, between[:, i], -2).max(axis=1)
            kept[:, i] = (near[:, i] > -2) & ((closest < near[:, i]) | (i < 2)) & (kept.sum(axis=1) < NEIGHBOURS)
        row, column = np.nonzero(kept)
        a, b = batch[row], found[row, column]
        for source, target in ((a, b), (b, a)):
            order = np.argsort(source, kind="stable")
            source, target = source[order], target[order]
            nth = np.arange(len(source)) - np.searchsorted(source, source)
            for turn in range(nth.max(initial=-1) + 1):
                one, other = source[nth == turn], target[nth == turn]
                slots = links[one]
                weight = np.where(slots < 0, -3, self._sims(one, slots))
                weight[(slots == other[:, None]).any(axis=1)] = 9
                worst = weight.argmin(axis=1)
                new = weight[np.arange(len(one)), worst] < np.einsum("bd,bd->b", self.vectors[one], self.vectors[other])
                links[one[new], worst[new]] = other[new]

    def _sims(self, one: np.ndarray, others: np.ndarray) -> np.ndarray:
        return np.einsum("bd,bkd->bk", self.vectors[one], self.vectors[others])

    def _beam(self, links: np.ndarray, queries: np.ndarray, entry: np.ndarray, width: int, vectors: np.ndarray | None = None) -> np.ndarray:
        """The ``width`` nearest nodes that a search from the entry nodes meets, for each query; -1 fills up."""
        wanted = (self.vectors if vectors is None else vectors)[queries]
        every = np.arange(len(queries))[:, None]
        seen = np.zeros((len(queries), len(self.vectors) + 1), bool)
        beam = np.full((len(queries), width), -1)
        near = np.full((len(queries), width), -2.0, np.float32)
        open_ = np.zeros(beam.shape, bool)
        new = entry
        while True:
            new = np.sort(new, axis=1)
            new[:, 1:][new[:, 1:] == new[:, :-1]] = -1
            new = np.where(seen[every, new], -1, new)
            seen[every, new] = True
            seen[:, -1] = False
            sims = np.where(new < 0, -2, np.einsum("bd,bkd->bk", wanted, self.vectors[new]))
            ids, sims, fresh = np.hstack([beam, new]), np.hstack([near, sims]), np.hstack([open_, new >= 0])
            top = np.argpartition(-sims, width - 1, axis=1)[:, :width]
            beam, near, open_ = (np.take_along_axis(x, top, 1) for x in (ids, sims, fresh))
            if not open_.any():
                return beam
            step = np.argsort(-np.where(open_, near, -3), axis=1)[:, :4]
            chosen = np.where(np.take_along_axis(open_, step, 1), np.take_along_axis(beam, step, 1), -1)
            np.put_along_axis(open_, step, False, 1)
            new = np.where(chosen[..., None] < 0, -1, links[chosen]).reshape(len(queries), -1)

    def search(self, queries: np.ndarray, vectors: np.ndarray, width: int) -> np.ndarray:
        """Nearest nodes of the given query vectors, from the top layer down."""
        top = self.members[-1]
        entry = np.tile(top[:: max(1, len(top) // 8)], (len(queries), 1))
        for links in self.layers[:0:-1]:
            entry = self._beam(links, queries, entry, 4, vectors)
        return self._beam(self.layers[0], queries, entry, width, vectors)


def _compared(vectors: np.ndarray, queries: np.ndarray, at: np.ndarray, least: float) -> np.ndarray:
    """Pairs (query, vector) by a full comparison of the queries ``at``."""
    row, column = np.nonzero(queries[at] @ vectors.T >= least)
    return np.stack([at[row], column], axis=1)


def _searched(graph: SmallWorld, queries: np.ndarray, at: np.ndarray, least: float, width: int) -> np.ndarray:
    """Pairs (query, vector) by the graph; the beam doubles for queries whose whole beam is near."""
    found = []
    while len(at) and width < len(graph.vectors):
        beam = graph.search(at, queries, width)
        near = (beam >= 0) & (np.einsum("bd,bkd->bk", queries[at], graph.vectors[beam]) >= least)
        whole = near.all(axis=1)
        row, column = np.nonzero(near & ~whole[:, None])
        found.append(np.stack([at[row], beam[row, column]], axis=1))
        at, width = at[whole], width * 2
    return np.concatenate([*found, _compared(graph.vectors, queries, at, least)])


def near_pairs(vectors: np.ndarray, queries: np.ndarray, least: float, same: bool = False) -> np.ndarray:
    """Pairs (query, vector) whose unit vectors have a dot product of at least ``least``.

    With ``same``, the queries are the vectors, and none is paired with itself.
    Searches are audited until enough of them have true links. The beam doubles
    while they find too few, of all links or of a search's own on average, so that
    neither large nor small groups hide a loss. A beam as wide as the shard is a
    full comparison. So is an audit that meets few links: then its pairs are the result.
    """
    order, truth, linked, end = np.random.default_rng(1).permutation(len(queries)), [np.zeros((0, 2), np.int64)], 0, 0
    while linked < AUDIT and end < len(queries):
        pairs = _compared(vectors, queries, order[end : end + AUDIT], least)
        truth.append(pairs[pairs[:, 0] != pairs[:, 1]] if same else pairs)
        linked, end = linked + len(np.unique(truth[-1][:, 0])), end + AUDIT
    true = np.concatenate(truth)
    if end >= len(queries):
        return true
    graph, width = SmallWorld(vectors), 2 * NEIGHBOURS
    audit, own, links = np.unique(true[:, 0], return_inverse=True, return_counts=True)
    while width < len(vectors):
        hit = np.isin(true @ [len(vectors), 1], _searched(graph, queries, audit, least, width) @ [len(vectors), 1])
        if min(hit.mean(), (np.bincount(own, hit) / links).mean()) >= AUDIT_RECALL:
            break
        width *= 2
    found = np.concatenate([_searched(graph, queries, np.arange(i, min(i + BATCH, len(queries))), least, width) for i in range(0, len(queries), BATCH)])
    return found[found[:, 0] != found[:, 1]] if same else found


def _spanning(a: np.ndarray, b: np.ndarray, size: int) -> np.ndarray:
    """The least node that each node can reach over the links."""
    root = np.arange(size)
    while True:
        low = root.copy()
        np.minimum.at(low, a, root[b])
        np.minimum.at(low, b, root[a])
        low = low[low]
        if (low == root).all():
            return root
        root = low


def near_duplicate_vectors(
    rows: DataFrame, cosine: float = 0.98, key: str = "vec_id", vector: str = "embedding", label: str = "label"
) -> DataFrame:
    """``key, n_links, component_id``: links between vectors of one label with at least this cosine.

    ``n_links`` counts the vectors linked directly. Vectors without a label, a
    key or a length, or with null or non-finite parts, are linked with nothing; so
    are vectors of different sizes. A component is named by its least key.
    """
    values = F.col(vector).cast("array<double>")
    plain = rows.select(F.col(key).alias("id"), F.col(label).alias("label"), values.alias("vector"))
    sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    usable = plain.where("id is not null and label is not null and vector is not null").where(sound).withColumn("dim", F.size("vector"))
    shards = usable.groupBy("label", "dim").agg((1 + F.floor(F.count("*") / SHARD)).alias("shards"))
    dealt = (
        usable.join(F.broadcast(shards) if shards.count() <= 10_000 else shards, ["label", "dim"])
        .withColumn("own", F.pmod(F.xxhash64("id"), "shards"))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("shards") - 1)))
        .withColumn("task", F.struct("label", "dim", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")))
        .select("task", "id", "own", "vector")
    )
    kind = plain.schema["id"].dataType

    def link(table: pa.Table) -> pa.Table:
        table = table.sort_by("id").combine_chunks()
        exact = np.asarray(table.column("vector").combine_chunks().flatten()).reshape(len(table), -1)
        exact = exact / np.abs(exact).max(axis=1, keepdims=True)
        exact /= np.sqrt((exact**2).sum(axis=1, keepdims=True))
        unit, own = exact.astype(np.float32), table.column("own").to_numpy()
        one, other = np.flatnonzero(own == own.min()), np.flatnonzero(own == own.max())
        task = table.column("task")[0].as_py()
        if task["i"] != task["j"] and own.min() == own.max():
            one = one[:0]
        pairs = near_pairs(unit[other], unit[one], cosine - 1e-5, task["i"] == task["j"]) if len(one) else np.zeros((0, 2), np.int64)
        a, b = one[pairs[:, 0]], other[pairs[:, 1]]
        a, b = np.divmod(np.unique(np.minimum(a, b)[a != b] * len(table) + np.maximum(a, b)[a != b]), len(table))
        sure = [np.einsum("bd,bd->b", exact[a[i : i + 65536]], exact[b[i : i + 65536]]) >= cosine for i in range(0, len(a), 65536)]
        sure = np.concatenate([*sure, np.zeros(0, bool)])
        a, b = a[sure], b[sure]
        count = np.bincount(a, minlength=len(table)) + np.bincount(b, minlength=len(table))
        at = np.flatnonzero(count)
        ids = table.column("id")
        return pa.table({"a": ids.take(pa.array(at)), "b": ids.take(pa.array(_spanning(a, b, len(table))[at])), "n": count[at]})

    shape = T.StructType([T.StructField("a", kind), T.StructField("b", kind), T.StructField("n", T.LongType())])
    links = stored(dealt.groupBy("task").applyInArrow(link, shape))
    counts = links.groupBy(F.col("a").alias("id")).agg(F.sum("n").alias("n_links"))
    found = plain.select("id").join(counts, "id", "left").join(components(links), "id", "left")
    return found.select(F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "id").alias("component_id"))


def near_duplicate_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each embedding's links and group of near copies, of which the one with the least id is kept."""
    found = near_duplicate_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))
