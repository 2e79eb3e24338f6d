"""Find passages that already stand in an earlier document, by seed and extend.

Each window of ``min_words`` words has an anchor: the least hash among its short
word runs. Two equal windows have the same anchor, so documents that share a
passage share anchors. Few anchors exist per text, and most of them stand in one
document only. The steps are:

1. seed: anchors that stand in two or more places;
2. extend: the runs of windows around each shared anchor, to its left and right.
   A run that an earlier document holds as well repeats as a whole. Only the first
   document of each different run goes on to compare single windows, so a passage
   with thousands of copies is compared once;
3. keep: repeated runs and windows, merged to maximal spans.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyforge.llm.store import join_on_key, stored
from tallyforge.llm.words import SPACED, SPANS, Words, cut, mix, signed, slices, span_hashes, with_columns


def _least(values: np.ndarray, size: int) -> np.ndarray:
    """Least of each ``size`` neighbouring values."""
    total, span = len(values) - size + 1, 1
    if total <= 0:
        return values[:0]
    while span * 2 <= size:
        values, span = np.minimum(values[:-span], values[span:]), span * 2
    return np.minimum(values[:total], values[size - span :][:total])


def _anchors(words: Words, min_words: int, anchor_words: int) -> np.ndarray:
    """The anchor of the window from each word on."""
    return _least(words.windows(anchor_words), min_words - anchor_words + 1)


def _runs(anchors: np.ndarray, whole: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where runs of windows with the same anchor start and end."""
    change = np.ones(len(anchors) + 1, bool)
    change[1:-1] = (anchors[1:] != anchors[:-1]) | ~whole[1:] | ~whole[:-1]
    return np.flatnonzero(whole & change[:-1]), np.flatnonzero(whole & change[1:]) + 1


def _own(keys: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Keys made different for each text of a batch."""
    return keys ^ mix(text.astype(np.uint64) + np.uint64(1))


def _listed(keys: np.ndarray, text: np.ndarray, lists: pa.Array) -> np.ndarray:
    """Which keys, each of a given text, are in their own text's list; a null list holds none."""
    owner = np.repeat(np.arange(len(lists)), np.asarray(lists.value_lengths().fill_null(0)))
    wanted = np.asarray(lists.flatten()).astype(np.int64).view(np.uint64)
    found = np.zeros(len(keys), bool)
    near = np.flatnonzero(np.isin(text, np.unique(owner)))
    found[near] = np.isin(_own(keys[near], text[near]), _own(wanted, owner))
    return found


def repeated_spans(
    docs: DataFrame, min_words: int = 13, anchor_words: int = 5, text: str = "text", key: str = "doc_id"
) -> DataFrame:
    """Add ``repeats``: byte spans of the text that earlier documents hold too.

    A span covers every word of each ``min_words`` consecutive words that also
    stand in a document with a smaller key. Words are runs of anything but ASCII
    blanks. A null or short text and a row without a key have no spans. Rows
    that repeat a key count as one document. Other columns stay; one called
    ``repeats`` is replaced.
    """
    texts = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    kind = texts.schema["id"].dataType
    pair = T.StructType([T.StructField("key", T.LongType()), T.StructField("id", kind)])

    def seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            words = Words.of(part.column("text"), SPACED, lower=False)
            whole = words.whole(min_words)
            anchors, doc = _anchors(words, min_words, anchor_words)[whole], words.text[: len(whole)][whole]
            new = np.ones(len(anchors), bool)
            new[1:] = (anchors[1:] != anchors[:-1]) | (doc[1:] != doc[:-1])
            yield pa.RecordBatch.from_arrays([signed(anchors[new]), part.column("id").take(pa.array(doc[new]))], ["key", "id"])

    def extended(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            words = Words.of(part.column("text"), SPACED, lower=False)
            windows, anchors = words.windows(min_words), _anchors(words, min_words, anchor_words)
            head, tail = _runs(anchors, words.whole(min_words))
            shared = _listed(anchors[head], words.text[head], part.column("keys"))
            head, tail = head[shared], tail[shared]
            cuts = np.concatenate([[0], np.cumsum(tail - head)])
            at = np.repeat(head - cuts[:-1], tail - head) + np.arange(cuts[-1])
            lists = pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), signed(windows[at]))
            ids = part.column("id").take(pa.array(words.text[head]))
            yield pa.RecordBatch.from_arrays([signed(span_hashes(windows, head, tail)), ids, lists], ["key", "id", "windows"])

    def keep(part: pa.RecordBatch) -> list[pa.Array]:
        words, known = Words.of(part.column(text), SPACED, lower=False), part.column("_keys")
        windows, whole = words.windows(min_words), words.whole(min_words)
        head, tail = _runs(_anchors(words, min_words, anchor_words), whole)
        again = _listed(span_hashes(windows, head, tail), words.text[head], known)
        single = np.flatnonzero(whole & _listed(windows, words.text[: len(windows)], known))
        sizes = np.concatenate([(tail - head)[again] + min_words - 1, np.full(len(single), min_words)])
        return [words.spans(words.covered(np.concatenate([head[again], single]), sizes))]

    known = texts.where("id is not null")
    anchors = known.mapInArrow(seeds, pair)
    shared = anchors.groupBy("key").count().where("count > 1").select("key")
    seeded = stored(join_on_key(anchors, shared, "key").groupBy("id").agg(F.collect_set("key").alias("keys")))
    run = T.StructType([*pair.fields, T.StructField("windows", T.ArrayType(T.LongType()))])
    runs = stored(known.join(seeded, "id").mapInArrow(extended, run))
    first = stored(runs.groupBy("key").agg(F.min("id").alias("low"), F.min_by("windows", "id").alias("windows")))
    later = join_on_key(runs.select("key", "id"), first.select("key", "low"), "key").where("id > low").select("key", "id")
    windows = first.select(F.explode("windows").alias("key"), F.col("low").alias("id"))
    again = join_on_key(windows, windows.groupBy("key").agg(F.min("id").alias("low")), "key").where("id > low").select("key", "id")
    later = stored(later.union(again).groupBy("id").agg(F.collect_set("key").alias("_keys")))
    joined = docs.join(later.withColumnRenamed("id", key), key, "left").select(*docs.columns, "_keys")
    return with_columns(joined, text, [T.StructField("repeats", SPANS)], keep).drop("_keys")


def without_spans(docs: DataFrame, spans: str, text: str = "text") -> DataFrame:
    """Cut byte spans out of the text and drop the column that lists them."""

    def make(part: pa.RecordBatch) -> list[pa.Array]:
        kept = part.column(text).to_pylist()
        for i, found in enumerate(part.column(spans).to_pylist()):
            if found:
                kept[i] = cut(kept[i].encode(), found).decode()
        return [pa.array(kept, pa.string())]

    names = [c for c in docs.columns if c != spans]
    return with_columns(docs, text, [T.StructField(text, T.StringType())], make).select(names)


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For each document, how many words repeat 13-word passages of earlier ones, and a digest of the rest."""

    def digest(part: pa.RecordBatch) -> list[pa.Array]:
        words = Words.of(part.column("text"), SPACED, lower=False)
        removed, kept = words.per_text(words.inside(part.column("repeats"))), []
        for i, spans in enumerate(part.column("repeats").to_pylist()):
            body = words.bytes_of(i)
            kept.append(hashlib.sha256(b" ".join((cut(body, spans) if spans else body).split())).hexdigest())
        return [pa.array(words.counts), pa.array(removed), pa.array(kept)]

    fields = [T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType()), T.StructField("kept_sha256", T.StringType())]
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return with_columns(repeated_spans(docs), "text", fields, digest).drop("text", "repeats")
