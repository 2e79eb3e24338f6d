"""Phrases whose words stand together more often than their parts suggest.

Phrases are counted with counting quotient filters. A word has a 64-bit id, and a
phrase is its ids side by side. An invertible permutation spreads these numbers
evenly; their leading bits (the quotient) name a bucket, and a bucket keeps the rest
of each number in full (the remainder), sorted, with a counter. So nothing is lost:
counts are exact, and the phrase can be read back. Every task fills filters from its
texts, and filters of the same bucket are merged in sorted order.

Phrases of each length are counted in turn. One can only be frequent if both phrases
that are a word shorter are, so a Bloom filter of bounded size over those leaves most
of the others out. Its false positives are counted like all others and dropped after.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyforge.llm.store import join_on_key, stored
from tallyforge.llm.words import Words, mix, slices, text_bytes

_BREAKS = np.isin(np.arange(256), list(b".,;:!?\n\x0b\x0c\r"))
_LETTERS = ~_BREAKS & ~np.isin(np.arange(256), list(b" \t"))
#: Texts are worked on in slices of about this many bytes, to meet the same words less often.
_SLICE_BYTES = 1 << 22
#: A task passes its filters on when they hold this many phrases.
_FILTER_SIZE = 1 << 21
#: At most so many bits (8 MiB) tell which shorter phrases are frequent.
_MAX_BITS = 1 << 26
#: A bucket stands for about this many places in the texts.
_BUCKET_PLACES = 1 << 19

_FILTERS = T.StructType().add("bucket", "long").add("slots", "binary").add("counts", "binary")
_COUNTS = T.StructType().add("key", "binary").add("a", "long")


def _codes(seed: int) -> np.ndarray:
    return np.random.default_rng(seed).integers(1, 2**63, 256, dtype=np.uint64)


def _lang_hashes(langs: pa.Array, seed: int) -> np.ndarray:
    data, offsets = text_bytes(langs)
    return Words(data, offsets, np.arange(len(langs) + 1), offsets[:-1], offsets[1:], lower=False).hashes_by(_codes(seed))


def _worded(part: pa.RecordBatch, seed: int) -> tuple[Words, np.ndarray, np.ndarray]:
    """Words of a slice, their ids, and whether each word and the next stand in one piece of text.

    A word has another id in each language, and other ids under another seed.
    """
    words = Words.of(part.column("text"), _LETTERS, lower=True)
    ids = mix(words.hashes_by(_codes(seed)) ^ mix(_lang_hashes(part.column("lang"), seed))[words.text])
    breaks = np.concatenate([[0], np.cumsum(_BREAKS[words.data])])
    joined = np.zeros(len(ids), bool)
    joined[:-1] = (breaks[words.ends[:-1]] == breaks[words.starts[1:]]) & (words.text[:-1] == words.text[1:])
    return words, ids, joined


def _permuted(slots: np.ndarray) -> np.ndarray:
    """Add a scrambled sum of the other ids to the first one; the same step again undoes it."""
    rest = np.zeros(len(slots), np.uint64)
    for i in range(1, slots.shape[1]):
        rest = mix(rest * np.uint64(3) + slots[:, i])
    return np.column_stack([slots[:, 0] ^ rest, slots[:, 1:]])


def _merged(slots: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort slots and sum the counters of equal ones."""
    order = np.argsort(slots[:, 0])
    new = np.ones(len(order), bool)
    new[1:] = (slots[order[1:]] != slots[order[:-1]]).any(axis=1)
    if (new[1:] & (slots[order[1:], 0] == slots[order[:-1], 0])).any():  # different phrases begin alike: sort by all ids
        order = np.lexsort(slots.T[::-1])
        new[1:] = (slots[order[1:]] != slots[order[:-1]]).any(axis=1)
    return slots[order[new]], np.add.reduceat(counts[order], np.flatnonzero(new)) if len(order) else counts


def _bits(keys: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    return keys % np.uint64(size), (keys >> np.uint64(32)) % np.uint64(size)


def word_counts(texts: DataFrame) -> tuple[DataFrame, int]:
    """``lang, word, id, a`` for each word of each language, and the seed that gives every one its own id."""
    for seed in range(99):

        def counted(batches: Iterator[pa.RecordBatch], seed: int = seed) -> Iterator[pa.RecordBatch]:
            for part in slices(batches, "text", _SLICE_BYTES):
                words, ids, _ = _worded(part, seed)
                sizes = words.ends - words.starts
                letters = words.data[_LETTERS[words.data]]
                letters = np.where((letters >= 65) & (letters <= 90), letters + 32, letters).astype(np.uint8)
                at = np.concatenate([[0], np.cumsum(sizes)])
                spelled = pa.LargeStringArray.from_buffers(len(ids), pa.py_buffer(at), pa.py_buffer(letters)).dictionary_encode()
                lang = np.asarray(part.column("lang").dictionary_encode().indices)
                _, first, counts = np.unique(lang[words.text] * len(spelled.dictionary) + np.asarray(spelled.indices), return_index=True, return_counts=True)
                langs = part.column("lang").take(pa.array(words.text[first]))
                yield pa.RecordBatch.from_arrays(
                    [langs, spelled.take(pa.array(first)).dictionary_decode().cast(pa.string()), pa.array(ids[first].view(np.int64)), pa.array(counts)],
                    ["lang", "word", "id", "a"],
                )

        shape = T.StructType().add("lang", "string").add("word", "string").add("id", "long").add("a", "long")
        words = stored(texts.mapInArrow(counted, shape).groupBy("lang", "word", "id").agg(F.sum("a").alias("a")))
        if words.groupBy("id").count().where("count > 1").isEmpty():
            return words, seed
    raise ValueError("no seed gives every word an id of its own")


def _known(frequent: DataFrame) -> np.ndarray:
    """A Bloom filter over the first id of each permuted phrase."""
    count = frequent.count()
    size = min(_MAX_BITS, max(1 << 12, 1 << (16 * count).bit_length()))

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            for slots in [_slots(part.column("key"))] if part.num_rows else []:
                at = np.unique(np.concatenate(_bits(_permuted(slots)[:, 0], size)))
                byte, first = np.unique(at // np.uint64(8), return_index=True)
                yield pa.RecordBatch.from_arrays([pa.array(byte.astype(np.int64)), pa.array(np.bitwise_or.reduceat(1 << (at % np.uint64(8)).astype(np.int64), first))], ["at", "bits"])

    rows = frequent.select("key").mapInArrow(places, "at long, bits long").groupBy("at").agg(F.bit_or("bits").alias("bits")).toArrow()
    out = np.zeros(size // 8, np.uint8)
    out[np.asarray(rows["at"])] = np.asarray(rows["bits"])
    return out


def _slots(keys: pa.Array) -> np.ndarray:
    data = np.frombuffer(b"".join(keys.to_pylist()), ">u8").astype(np.uint64)
    return data.reshape(len(keys), -1)


def phrase_counts(texts: DataFrame, shorter: DataFrame, size: int, min_count: int, seed: int, places: int) -> DataFrame:
    """``key, a`` for each phrase of ``size`` words that occurs ``min_count`` times or more.

    ``shorter`` holds the frequent phrases that are a word shorter; a key is the word
    ids, eight bytes each.
    """
    known = texts.sparkSession.sparkContext.broadcast(_known(shorter))
    buckets = max(10, math.ceil(math.log2(places / _BUCKET_PLACES + 1)))
    low = np.uint64(64 - buckets)

    def filters(slots: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        bucket, first = np.unique(slots[:, 0] >> low, return_index=True)
        slots[:, 0] &= (np.uint64(1) << low) - np.uint64(1)
        ends = [*first[1:], len(slots)]
        return pa.RecordBatch.from_arrays(
            [pa.array(bucket.astype(np.int64)), pa.array([slots[i:j].tobytes() for i, j in zip(first, ends)]), pa.array([counts[i:j].tobytes() for i, j in zip(first, ends)])],
            _FILTERS.names,
        )

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, total, bits = [], 0, known.value
        for part in slices(batches, "text", _SLICE_BYTES):
            _, ids, joined = _worded(part, seed)
            many = len(ids) - size + 2
            if many < 2:
                continue
            keys = _permuted(np.column_stack([ids[i : i + many] for i in range(size - 1)]))[:, 0]
            found = np.ones(many, bool)
            for at in _bits(keys, len(bits) * 8):
                found &= bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1 == 1
            whole = reduce(np.logical_and, (joined[i : i + many - 1] for i in range(size - 1)))
            start = np.flatnonzero(found[:-1] & found[1:] & whole)
            slots = _permuted(np.column_stack([ids[start + i] for i in range(size)]))
            held.append(_merged(slots, np.ones(len(slots), np.int64)))
            total += len(held[-1][0])
            if total > _FILTER_SIZE:
                held = [_merged(*map(np.concatenate, zip(*held)))]
                total = len(held[0][0])
                if total > _FILTER_SIZE // 2:
                    yield filters(*held[0])
                    held, total = [], 0
        if total:
            yield filters(*_merged(*map(np.concatenate, zip(*held))))

    def merge(part: pa.Table) -> pa.Table:
        slots = np.frombuffer(b"".join(part["slots"].to_pylist()), np.uint64).reshape(-1, size)
        slots, counts = _merged(slots, np.frombuffer(b"".join(part["counts"].to_pylist()), np.int64))
        slots, counts = slots[counts >= min_count], counts[counts >= min_count]
        slots[:, 0] |= np.uint64(part["bucket"][0].as_py()) << low
        data = _permuted(slots).astype(">u8").tobytes()
        return pa.table([pa.array([data[i : i + 8 * size] for i in range(0, len(data), 8 * size)], pa.binary()), pa.array(counts)], _COUNTS.names)

    try:
        return stored(texts.mapInArrow(counted, _FILTERS).groupBy("bucket").applyInArrow(merge, _COUNTS))
    finally:
        known.unpersist()


def collocations(
    docs: DataFrame, text: str = "text", lang: str = "lang", max_words: int = 5, min_count: int = 100, covered: int = 100
) -> DataFrame:
    """``lang, phrase, a, l, r, n, score`` for the frequent phrases of each language.

    Texts are cut into pieces at punctuation and line ends, A-Z are lower-cased, and
    phrases of 2 to ``max_words`` words are counted within pieces. A phrase that occurs
    ``a`` times and whose parts occur ``l`` and ``r`` times scores 1000 * a * n / (l * r),
    rounded down, with ``n`` words in its language; of all cuts into two parts, the one
    that scores least counts. A phrase is left out if a longer one that holds it occurs
    at least ``covered`` percent as often. Null texts have no words; rows without a
    language are ``und``. Repeated rows count each time.
    """
    texts = docs.select(F.col(text).alias("text"), F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"))
    words, seed = word_counts(texts)
    totals = words.groupBy("lang").agg(F.sum("a").alias("n"))
    places = words.agg(F.sum("a")).first()[0] or 0
    single = words.where(F.col("a") >= min_count)
    levels = [single.select(F.unhex(F.lpad(F.hex("id"), 16, "0")).alias("key"), "a")]
    for size in range(2, max_words + 1):
        levels.append(phrase_counts(texts, levels[-1], size, min_count, seed, places))
    counts = stored(reduce(DataFrame.union, levels)).withColumn("size", (F.octet_length("key") / 8).cast("int"))
    phrases = counts.where("size > 1")

    within = phrases.where("size > 2").select("a", F.expr("""
        explode(flatten(transform(sequence(2, size - 1), m -> transform(sequence(0, size - m), i -> substring(key, 8 * i + 1, 8 * m)))))
    """).alias("key"))
    longer = within.groupBy("key").agg(F.max("a").alias("longer"))
    kept = phrases.join(longer, "key", "left").where(F.coalesce(F.lit(100) * F.col("longer") < F.lit(covered) * F.col("a"), F.lit(True)))

    spelled = kept.select("key", "a", F.expr("posexplode(transform(sequence(0, size - 1), i -> conv(hex(substring(key, 8 * i + 1, 8)), 16, -10)))"))
    named = join_on_key(spelled.select("key", "a", "pos", F.col("col").cast("long").alias("id")), single.select("id", "word", "lang"), "id")
    named = named.groupBy("key", "a").agg(F.first("lang").alias("lang"), F.array_sort(F.collect_list(F.struct("pos", "word"))).alias("words"))
    named = named.select("key", "a", "lang", F.array_join("words.word", " ").alias("phrase"), F.size("words").alias("size")).join(totals, "lang")

    cut = F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k")
    cuts = named.select("*", cut).withColumns({"left": F.expr("substring(key, 1, 8 * k)"), "right": F.expr("substring(key, 8 * k + 1)")})
    for side, name in (("left", "l"), ("right", "r")):
        cuts = join_on_key(cuts, counts.select(F.col("key").alias(side), F.col("a").alias(name)), side)
    exact = "CAST({} AS DECIMAL(19, 0))"
    score = f"(1000 * {exact.format('a')} * {exact.format('n')}) DIV ({exact.format('l')} * {exact.format('r')})"
    least = cuts.withColumn("score", F.expr(score)).groupBy("lang", "phrase", "a", "n")
    least = least.agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    return least.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def top_collocations(spark: SparkSession, sf_dir: str, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language, by score, then by count, then by spelling."""
    found = collocations(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")
