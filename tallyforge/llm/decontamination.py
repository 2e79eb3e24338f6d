"""Find benchmark passages in documents with one FM-index per shard of texts.

A shard's texts become a sequence of word numbers. Words that no benchmark item
uses can't be part of a passage, so only runs of benchmark words are indexed. A
phrase is found by backward search: one step per word narrows the range of
suffixes that start with the phrase's tail. The range's positions come from a
sample of suffix positions.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyforge.llm.words import ALNUM, SPANS, Words, with_columns

#: Benchmark items are searched for in blocks of about this many characters, one broadcast each.
BLOCK_CHARS = 2_000_000


class FMIndex:
    """Full-text index of a sequence of numbers from 0 up, in which 0 ends each run."""

    def __init__(self, symbols: np.ndarray, sample: int = 8) -> None:
        order = _suffix_order(symbols)
        before = symbols[order - 1]
        self.before = before
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(symbols))])
        self.levels: list[tuple[int, np.ndarray]] = []
        for bit in range(int(symbols.max()).bit_length() - 1, -1, -1):
            high = (before >> bit) & 1 == 1
            self.levels.append((bit, np.concatenate([[0], np.cumsum(~high)])))
            before = np.concatenate([before[~high], before[high]])
        known = (order % sample == 0) | (self.before == 0)
        self.known, self.nth, self.position = known, np.cumsum(known) - 1, order[known]

    def rank(self, symbol: np.ndarray, end: np.ndarray) -> np.ndarray:
        """How often each symbol stands before ``end``, through the levels of a wavelet tree."""
        start = np.zeros_like(end)
        for bit, zeros in self.levels:
            high = (symbol >> bit) & 1 == 1
            start = np.where(high, zeros[-1] + start - zeros[start], zeros[start])
            end = np.where(high, zeros[-1] + end - zeros[end], zeros[end])
        return end - start

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of all phrases, and which phrase stands there. Rows are padded on the right with -1."""
        which = np.flatnonzero((phrases < len(self.smaller) - 1).all(axis=1))
        low, high = np.zeros(len(which), np.int64), np.full(len(which), len(self.before))
        for column in range(phrases.shape[1] - 1, -1, -1):
            symbol = phrases[which, column]
            step = symbol >= 0
            low[step] = self.smaller[symbol[step]] + self.rank(symbol[step], low[step])
            high[step] = self.smaller[symbol[step]] + self.rank(symbol[step], high[step])
            left = high > low
            which, low, high = which[left], low[left], high[left]
        sizes = high - low
        rows = np.repeat(low - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        return self._locate(rows), np.repeat(which, sizes)

    def _locate(self, rows: np.ndarray) -> np.ndarray:
        rows, steps = rows.copy(), np.zeros(len(rows), np.int64)
        while len(open_ := np.flatnonzero(~self.known[rows])):
            symbol = self.before[rows[open_]]
            rows[open_] = self.smaller[symbol] + self.rank(symbol, rows[open_])
            steps[open_] += 1
        return self.position[self.nth[rows]] + steps


def _suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order, by doubling the compared length."""
    size, span, rank = len(symbols), 1, symbols.astype(np.int64)
    while True:
        key = rank * (size + int(symbols.max()) + 2)
        key[:-span] += rank[span:] + 1
        order = np.argsort(key, kind="stable")
        new = np.concatenate([[0], np.cumsum(np.diff(key[order]) > 0)])
        rank = np.empty(size, np.int64)
        rank[order] = new
        span *= 2
        if new[-1] == size - 1 or span >= size:
            return order


@dataclass
class Phrases:
    """The word windows of some benchmark items; a shorter item is one window."""

    vocabulary: np.ndarray
    codes: np.ndarray
    sizes: np.ndarray
    first_item: np.ndarray
    items: np.ndarray
    ids: pa.Array

    @classmethod
    def of(cls, ids: pa.Array, texts: pa.Array, size: int) -> Phrases | None:
        words = Words.of(texts, ALNUM, lower=True)
        if not len(words.hashes):
            return None
        vocabulary, code = np.unique(words.hashes, return_inverse=True)
        short = np.minimum(words.counts, size)
        per_item = np.where(words.counts > 0, words.counts - short + 1, 0)
        item = np.repeat(np.arange(len(ids)), per_item)
        at = np.repeat(words.first[:-1] - np.cumsum(per_item) + per_item, per_item) + np.arange(per_item.sum())
        column = np.arange(size)
        padded = np.concatenate([code + 1, np.zeros(size, np.int64)])
        codes = np.where(column < short[item][:, None], padded[at[:, None] + column], -1)
        codes, phrase = np.unique(codes, axis=0, return_inverse=True)
        pairs = np.unique(np.stack([phrase.ravel(), item], axis=1), axis=0)
        first = np.searchsorted(pairs[:, 0], np.arange(len(codes) + 1))
        return cls(vocabulary, codes, (codes > 0).sum(axis=1), first, pairs[:, 1], ids)

    def hits(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Words of the texts at which a phrase starts, and the phrase."""
        none = np.zeros(0, np.int64)
        if not len(words.hashes):
            return none, none
        place = np.minimum(np.searchsorted(self.vocabulary, words.hashes), len(self.vocabulary) - 1)
        known = self.vocabulary[place] == words.hashes
        new_run = np.ones(len(known), bool)
        new_run[1:] = (known[1:] != known[:-1]) | (words.text[1:] != words.text[:-1])
        run = np.cumsum(new_run) - 1
        long = known & (np.bincount(run)[run] >= self.sizes.min())
        at = np.flatnonzero(long)
        if not len(at):
            return none, none
        slot = np.arange(len(at)) + np.concatenate([[0], np.cumsum(np.diff(run[at]) > 0)])
        symbols = np.zeros(slot[-1] + 2, np.int64)
        symbols[slot] = place[at] + 1
        word = np.zeros(len(symbols), np.int64)
        word[slot] = at
        where, phrase = FMIndex(symbols).search(self.codes)
        return word[where], phrase


def contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, text: str = "text", item: str = "item_id"
) -> DataFrame:
    """Add what each text shares with benchmark items.

    New columns (others of these names are replaced): ``n_words``; ``n_hit``,
    the words inside a passage; ``leaks``, the byte spans of the passages; and
    ``items``, the items they come from, sorted. A passage is ``window``
    consecutive words of an item, or all words of a shorter item. Letter case and
    punctuation don't count. A text that is null or has no words shares nothing;
    so does such an item. Items without an id mark passages but are not listed.
    """
    spark = docs.sparkSession
    known = benchmark.select(F.col(item).alias("id"), F.col("text")).where("text is not null").distinct()
    id_type = known.schema["id"].dataType
    chars = known.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + chars // BLOCK_CHARS
    fields = [
        T.StructField("n_words", T.LongType()),
        T.StructField("n_hit", T.LongType()),
        T.StructField("leaks", SPANS),
        T.StructField("items", T.ArrayType(id_type)),
    ]

    for block in range(blocks):
        rows = known.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).toArrow().combine_chunks()
        ids, texts = (pa.chunked_array(rows.column(c)).combine_chunks() for c in ("id", "text"))
        shared = spark.sparkContext.broadcast(Phrases.of(ids, texts, window))

        def search(part: pa.RecordBatch, shared=shared, earlier=block > 0) -> list[pa.Array]:
            words, phrases = Words.of(part.column(text), ALNUM, lower=True), shared.value
            marked = words.inside(part.column("leaks")) if earlier else np.zeros(len(words.starts), bool)
            found = part.column("items").to_pylist() if earlier else [[] for _ in range(part.num_rows)]
            if phrases:
                at, phrase = phrases.hits(words)
                marked |= words.covered(at, phrases.sizes[phrase])
                for doc, p in np.unique(np.stack([words.text[at], phrase], axis=1), axis=0):
                    own = phrases.items[phrases.first_item[p] : phrases.first_item[p + 1]]
                    found[doc] += phrases.ids.take(pa.array(own)).drop_null().to_pylist()
            kind = pa.list_(phrases.ids.type if phrases else part.column("items").type.value_type if earlier else pa.int64())
            items = pa.array([sorted(set(x)) for x in found], kind)
            return [pa.array(words.counts), pa.array(words.per_text(marked)), words.spans(marked), items]

        docs = with_columns(docs, text, fields, search)
    return docs


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For each document, the words it shares with benchmark items and a digest of those items' ids."""

    def digest(part: pa.RecordBatch) -> list[pa.Array]:
        items = [sorted(map(str, x)) for x in part.column("items").to_pylist()]
        return [pa.array([len(x) for x in items]), pa.array([hashlib.sha256(",".join(x).encode()).hexdigest() for x in items])]

    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    found = contaminated_spans(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    fields = [T.StructField("n_items", T.LongType()), T.StructField("items_sha256", T.StringType())]
    return with_columns(found, "text", fields, digest).select(
        "doc_id", "n_words", "n_hit", "n_items", "items_sha256", (F.col("n_hit") > 0).alias("contaminated")
    )
