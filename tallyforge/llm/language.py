"""Languages of web pages, from text, markup, address and host taken together.

The text gives a likelihood per language, from letter sequences counted over all
documents of a known language. The declared language, the address suffix and the
host give more evidence: how often each goes with a language is counted over all
pages. A host with few pages leans on its domain, and a domain on all pages.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyforge.llm.store import join_on_key, stored
from tallyforge.llm.words import slices, text_bytes, with_columns

#: Letter sequences are counted in this many slots, so the model has a fixed size per language.
SLOTS = 1 << 14
#: Bytes of text that are counted at once.
BLOCK = 1 << 18
_HIDDEN = re.compile(rb"<(script|style|nav)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>", re.S | re.I)
#: Pages that a host or domain needs for its own counts to weigh as much as those above it.
SMOOTHING = 5.0


def slot_counts(data: np.ndarray) -> np.ndarray:
    """How many three-byte sequences fall in each slot; ASCII letter case doesn't count.

    Long texts are counted in blocks, so the memory needed doesn't grow with them."""
    total = np.zeros(SLOTS, np.int64)
    for start in range(0, len(data) - 2, BLOCK):
        part = data[start : start + BLOCK + 2]
        codes = np.where((part >= 65) & (part <= 90), part + 32, part).astype(np.int64)
        total += np.bincount((codes[:-2] * 40503 + codes[1:-1] * 2654435 + codes[2:] * 97) % SLOTS, minlength=SLOTS)
    return total


def letter_model(docs: DataFrame, text: str = "text", lang: str = "lang") -> tuple[list[str], np.ndarray]:
    """Languages, and log probabilities of letter sequences in each, from all documents with a language."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(SLOTS, np.int64))
        for part in slices(batches, "text"):
            data, offsets = text_bytes(part.column("text"))
            for i, language in enumerate(part.column("lang").to_pylist()):
                total[language] += slot_counts(data[offsets[i] : offsets[i + 1]])
        for language, counts in total.items():
            seen = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array([language] * len(seen), pa.string()), pa.array(seen), pa.array(counts[seen])], ["lang", "slot", "n"])

    known = docs.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where("lang is not null")
    languages = sorted(r[0] for r in known.select("lang").distinct().collect())
    at = {language: i for i, language in enumerate(languages)}
    counts = np.full((len(languages), SLOTS), 0.5)
    for row in known.mapInArrow(count, "lang string, slot long, n long").groupBy("lang", "slot").agg(F.sum("n").alias("n")).toLocalIterator():
        counts[at[row["lang"]], row["slot"]] += row["n"]
    return languages, np.log(counts / counts.sum(axis=1, keepdims=True))


def page_languages(pages: DataFrame, languages: list[str], letters: np.ndarray, key: str = "page_id") -> DataFrame:
    """``key, host, declared, text_lang, lang, probability`` for pages with ``url`` and ``html``.

    A null page or address gives no evidence. Rows that repeat a key each count.
    """
    shared = pages.sparkSession.sparkContext.broadcast(letters)
    n = len(languages)

    def likelihoods(part: pa.RecordBatch) -> list[pa.Array]:
        out = []
        for page in part.column("html").to_pylist():
            counts = slot_counts(np.frombuffer(_HIDDEN.sub(b" ", (page or "").encode()), np.uint8))
            score = shared.value @ counts / np.sqrt(1 + counts.sum())  # neighbouring letters aren't independent
            chance = np.exp(score - score.max())
            out.append((chance / chance.sum()).tolist())
        return [pa.array(out, pa.list_(pa.float64()))]

    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[a-zA-Z]+://([^/:?#]*)", 1))
    declared = F.lower(F.regexp_extract(F.coalesce("html", F.lit("")), r"(?i)<html[^>]*\blang=[\"']?([a-z]+)", 1))
    rows = pages.select(F.col(key).alias("id"), host.alias("host"), declared.alias("declared"), F.col("html"))
    rows = rows.withColumn("domain", F.substring_index("host", ".", -2)).withColumn("suffix", F.substring_index("host", ".", -1))
    chances = T.StructField("text", T.ArrayType(T.DoubleType()))
    scored = stored(with_columns(rows, "html", [chances], likelihoods).drop("html"))

    joined = scored
    for level in ("declared", "suffix", "domain", "host"):
        sums = F.array(*(F.sum(F.col("text")[i]) for i in range(n))).alias(f"n_{level}")
        joined = join_on_key(joined, scored.groupBy(level).agg(sums), level)
    everywhere = np.array(scored.agg(F.array(*(F.sum(F.col("text")[i]) for i in range(n)))).first()[0] or [0.0] * n, float)

    def fuse(part: pa.RecordBatch) -> list[pa.Array]:
        get = lambda c: np.array(part.column(c).to_pylist(), float).reshape(-1, n)
        own = get("text")
        prior = (everywhere + 1) / (everywhere.sum() + n)
        for level in ("n_domain", "n_host"):
            others = np.maximum(get(level) - own, 0)  # a page is no evidence for itself
            prior = (others + SMOOTHING * prior) / (others.sum(axis=1, keepdims=True) + SMOOTHING)
        total = np.log(own + 1e-12) + np.log(prior)
        for level in ("n_declared", "n_suffix"):
            total += np.log((np.maximum(get(level) - own, 0) + 1) / (everywhere + n))
        chance = np.exp(total - total.max(axis=1, keepdims=True))
        chance /= chance.sum(axis=1, keepdims=True)
        best = [pa.array([languages[i] for i in x.argmax(axis=1)], pa.string()) for x in (own, chance)]
        return [*best, pa.array(chance.max(axis=1))]

    fields = [T.StructField("text_lang", T.StringType()), T.StructField("lang", T.StringType()), T.StructField("probability", T.DoubleType())]
    return with_columns(joined, "host", fields, fuse).select(F.col("id").alias(key), "host", "declared", "text_lang", "lang", "probability")


def web_page_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of each page, with letter statistics from all documents."""
    languages, letters = letter_model(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return page_languages(spark.read.parquet(f"{sf_dir}/pages.parquet"), languages, letters)
