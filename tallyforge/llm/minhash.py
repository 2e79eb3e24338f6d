"""Near-duplicate documents by b-bit MinHash, confirmed on full shingle sets.

1. Each document keeps the minima of its shingles under several hash functions:
   groups of minima become band keys, and the low byte of each minimum is packed
   into a signature. Documents with equal shingle sets go on as one.
2. Documents that share a band key are compared by signature. Each bucket gives
   a spanning forest of its likeliest links and a star around its most typical
   member, never all pairs.
3. Links are confirmed on the full sets and joined to components.
4. In buckets that still hold different components, all likely links between them
   are confirmed on the spot, so that none is lost.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyforge.llm.graph import components
from tallyforge.llm.store import join_on_key, stored
from tallyforge.llm.words import SPACED, Words, mix, signed, slices, span_hashes, with_columns

#: 16 bands of 4 minima miss one in 100,000 pairs of similarity 0.85.
BANDS, ROWS = 16, 4
#: Members of a bucket in one task, by signature and with their full sets; larger buckets are compared block by block.
BLOCK, SET_BLOCK = 2048, 512
_RNG = np.random.default_rng(5)
_XOR, _ODD = _RNG.integers(0, 2**63, (2, BANDS * ROWS), dtype=np.uint64)
_ODD |= np.uint64(1)


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, in order, and where each text's begin.

    A text with fewer words than a shingle has them all as one; one without words has none.
    """
    windows, first = words.windows(size), words.first
    short = span_hashes(words.hashes, first[:-1], first[1:])
    sets = []
    for i, count in enumerate(words.counts):
        sets.append(np.unique(windows[first[i] : first[i + 1] - size + 1]) if count >= size else short[i : i + (count > 0)])
    return np.concatenate([*sets, short[:0]]), np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int64)


def _signatures(texts: pa.Array, size: int) -> list[pa.Array]:
    hashes, first = shingles(Words.of(texts, SPACED, lower=True), size)
    counts = np.diff(first)
    full = np.flatnonzero(counts)
    minima = np.zeros((len(full), BANDS * ROWS), np.uint64)
    same = np.zeros((len(full), 2), np.uint64)
    if len(full):
        at = first[full]
        for i in range(BANDS * ROWS):
            minima[:, i] = np.minimum.reduceat((hashes ^ _XOR[i]) * _ODD[i], at)
        same[:, 0] = np.add.reduceat(mix(hashes), at)
        same[:, 1] = span_hashes(hashes, at, first[full + 1])
    bands = mix((mix(minima) * _ODD).reshape(-1, BANDS, ROWS).sum(axis=2) + np.arange(BANDS, dtype=np.uint64))
    rows = np.full(len(counts), -1)
    rows[full] = np.arange(len(full))
    rows = pa.array(rows, mask=counts == 0)
    packed = [pa.array([x.tobytes() for x in v], pa.binary()) for v in (same, (minima & np.uint64(255)).astype(np.uint8))]
    lists = pa.ListArray.from_arrays(pa.array(np.arange(len(full) + 1, dtype=np.int32) * BANDS), signed(bands.ravel()))
    return [pa.array(counts), packed[0].take(rows), packed[1].take(rows), lists.take(rows)]


def _forest(low: np.ndarray, need: float) -> Iterator[tuple[int, int]]:
    """Likeliest links that hold a bucket together, and links to its most typical member."""
    typical = np.zeros(len(low), np.int64)
    for column in low.T:
        typical += np.bincount(column, minlength=256)[column]
    centre = current = int(np.argmax(typical))
    likely, link = np.full(len(low), -1), np.zeros(len(low), np.int64)
    for _ in range(len(low) - 1):
        equal = (low == low[current]).sum(axis=1)
        if current == centre:
            yield from ((int(i), centre) for i in np.flatnonzero(equal >= need) if i != centre)
        nearer = (equal > likely) & (likely < 999)
        likely[nearer], link[nearer] = equal[nearer], current
        likely[current] = 999
        current = int(np.argmax(np.where(likely < 999, likely, -1)))
        if likely[current] >= need and link[current] != centre:
            yield current, int(link[current])


def _missed(key: int, table: pa.Table, need: float, percent: int) -> Iterator[tuple[int, int]]:
    """Confirmed links between the different parts of a bucket, one for each two parts that join."""
    part = table.column("part").combine_chunks().dictionary_encode().indices.to_numpy().copy()
    if (part == part[0]).all():
        return
    low, bands = _matrix(table.column("low"), np.uint8), np.array(table.column("bands").to_pylist())
    sets = [np.asarray(x.values) for x in table.column("shingles")]
    sizes = np.array([len(x) for x in sets])
    for i in range(len(part) - 1):
        other = i + 1 + np.flatnonzero(part[i + 1 :] != part[i])
        other = other[(low[other] == low[i]).sum(axis=1) >= need]
        shared = bands[other] == bands[i]
        other = other[bands[i][shared.argmax(axis=1)] == key]  # a pair is looked at in the first bucket it shares
        if len(other):
            held = np.isin(np.concatenate([sets[j] for j in other]), sets[i])
            common = np.add.reduceat(held, np.cumsum(sizes[other]) - sizes[other], dtype=np.int64)
            for j in other[100 * common >= percent * (sizes[i] + sizes[other] - common)]:
                if part[j] != part[i]:
                    yield i, int(j)
                    part[part == part[j]] = part[i]


def _matrix(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), -1)


def _least_equal(percent: int) -> float:
    """Equal low bytes of two signatures that may reach the similarity.

    That is five standard deviations below it, and more for bytes that are equal by chance.
    """
    total, similarity = BANDS * ROWS, percent / 100
    least = similarity - 5 * (similarity * (1 - similarity) / total) ** 0.5
    return total * (least + (1 - least) / 256)


def _links(members: DataFrame, block: int, find: Callable[[int, pa.Table], Iterator[tuple[int, int]]]) -> DataFrame:
    """Pairs ``a, b`` that ``find`` sees in each bucket (``key``, of ``n`` members).

    A task has many small buckets, or two blocks of a large one.
    """

    def link(table: pa.Table) -> pa.Table:
        table = table.sort_by("key").combine_chunks()
        key, found = table.column("key").to_numpy(), []
        cuts = [0, *(np.flatnonzero(np.diff(key)) + 1), len(key)]
        for start, end in zip(cuts, cuts[1:]):
            if end - start > 1:
                found += [(start + i, start + j) for i, j in find(int(key[start]), table.slice(start, end - start))]
        a, b = np.array(found, np.int64).reshape(-1, 2).T
        return pa.table({"a": table.column("id").take(pa.array(a)), "b": table.column("id").take(pa.array(b))})

    packs = F.lit(1 + members.count() // block)
    blocks = F.ceil(F.col("n") / block).cast("long")
    dealt = members.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
    own = F.pmod(F.xxhash64("id"), blocks)
    bucket = F.when(blocks == 1, F.pmod("key", packs)).otherwise(F.col("key"))
    task = F.struct((blocks == 1).alias("small"), bucket.alias("bucket"), F.least(own, "other").alias("i"), F.greatest(own, "other").alias("j"))
    kind = members.schema["id"].dataType
    shape = T.StructType([T.StructField("a", kind), T.StructField("b", kind)])
    pairs = dealt.select(task.alias("task"), *members.columns).groupBy("task").applyInArrow(link, shape)
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a != b").distinct()


def near_duplicates(
    docs: DataFrame, percent: int = 85, words: int = 5, text: str = "text", key: str = "doc_id"
) -> DataFrame:
    """``key, n_shingles, component_id``: which documents are near copies of each other.

    Two documents are linked when their sets of ``words``-word shingles have at
    least ``percent`` percent of their union in common; letter case (A-Z) doesn't
    count. A component is named by its least key. A text that is null or without
    words is linked with nothing. A row without a key is in no component; rows
    that repeat a key are one document.
    """
    texts = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    kind = texts.schema["id"].dataType
    fields = [
        T.StructField("n_shingles", T.LongType()),
        T.StructField("same", T.BinaryType()),
        T.StructField("low", T.BinaryType()),
        T.StructField("bands", T.ArrayType(T.LongType())),
    ]
    signed_texts = stored(with_columns(texts, "text", fields, lambda part: _signatures(part.column("text"), words)).drop("text"))
    full = signed_texts.where("n_shingles > 0 and id is not null")
    first = full.groupBy("same").agg(F.min("id").alias("first"))
    named = stored(join_on_key(full, first, "same"))
    single = named.where("id = first").select("id", "low", "bands").dropDuplicates(["id"])

    keys = single.select("id", F.explode("bands").alias("key"))
    sizes = keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    members = stored(join_on_key(keys, sizes, "key").join(single.select("id", "low"), "id"))
    need = _least_equal(percent)
    likely = stored(_links(members, BLOCK, lambda _, bucket: _forest(_matrix(bucket.column("low"), np.uint8), need)))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            hashes, start = shingles(Words.of(part.column("text"), SPACED, lower=True), words)
            lists = pa.ListArray.from_arrays(pa.array(start, pa.int32()), signed(hashes))
            yield pa.RecordBatch.from_arrays([part.column("id"), lists], ["id", "shingles"])

    linked = likely.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    shape = T.StructType([T.StructField("id", kind), T.StructField("shingles", T.ArrayType(T.LongType()))])
    full_sets = stored(texts.join(linked, "id").mapInArrow(sets, shape))

    left = full_sets.select(F.col("id").alias("a"), F.col("shingles").alias("x"))
    right = full_sets.select(F.col("id").alias("b"), F.col("shingles").alias("y"))
    both = likely.join(left, "a").join(right, "b").withColumn("common", F.size(F.array_intersect("x", "y")).cast("long"))
    links = stored(both.where(100 * F.col("common") >= percent * (F.size("x") + F.size("y") - F.col("common"))).select("a", "b"))
    parts = components(links)

    apart = members.join(parts.select("id", F.col("component").alias("part")), "id", "left").withColumn("part", F.coalesce("part", "id"))
    several = apart.groupBy("key").agg(F.min("part").alias("low_part"), F.max("part").alias("high_part")).where("low_part < high_part")
    open_ = join_on_key(apart, several.select("key"), "key").join(single.select("id", "bands"), "id").join(full_sets, "id")
    more = stored(_links(stored(open_), SET_BLOCK, lambda key, bucket: _missed(key, bucket, need, percent)))
    if not more.isEmpty():
        parts = components(links.union(more))
    joined = named.select("id", "first").distinct().join(parts.withColumnRenamed("id", "first"), "first", "left")
    joined = joined.groupBy("id").agg(F.min(F.coalesce("component", "first")).alias("component_id"))
    return (
        signed_texts.select("id", "n_shingles").join(joined, "id", "left")
        .select(F.col("id").alias(key), "n_shingles", F.coalesce("component_id", "id").alias("component_id"))
    )


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's group of near copies, of which the one with the least id is kept."""
    found = near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))
