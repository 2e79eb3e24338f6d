"""Find license notices by an exact set-similarity join of text blocks with templates.

A block is a run of words, up to twice as long as the template, from any of the
template's words on. Line breaks don't end it, as notices are often wrapped. It holds
a notice when it has a large enough part of the template's words. The words are
ordered by how often they occur in all documents. Then a matching block must have one
of the template's rarest words (prefix filter) and enough words at all (length
filter), and only words in reach of a rare one are counted (positional filter).
Where the template names its license, the block must name it too: notices of other
licenses often differ in that word alone.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyforge.llm.words import ALNUM, Words, slices, with_columns

#: Phrases whose words stand one after another, and the license they name.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
#: Sentences of common license notices, and the license they belong to.
TEMPLATES = (
    ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software", "mit"),
    ("Released under the MIT License", "mit"),
    ("Licensed under the Apache License, Version 2.0", "apache"),
    ("You may not use this file except in compliance with the License", "apache"),
    ("This work is licensed under the GNU General Public License", "gpl"),
    ("you can redistribute it and/or modify it under the terms of the GNU General Public License", "gpl"),
    ("Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software", "boost"),
    ("Distributed under the Boost Software License, Version 1.0", "boost"),
    ("Permission is hereby granted, free of charge, to any person obtaining a copy of the Font Software", "ofl"),
    ("This Font Software is licensed under the SIL Open Font License, Version 1.1", "ofl"),
    ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted", "isc"),
    ("This program and the accompanying materials are made available under the terms of the Eclipse Public License", "epl"),
    ("Released under the BSD License", "bsd"),
    ("Redistribution and use in source and binary forms, with or without modification, are permitted", "bsd"),
    ("This Source Code Form is subject to the terms of the Mozilla Public License", "mpl"),
    ("Licensed under CC BY-NC 4.0", "cc-by-nc"),
    ("Licensed under CC BY 4.0", "cc-by"),
    ("This work is licensed under a Creative Commons Attribution 4.0 International License", "cc-by"),
    ("Licensed under the Creative Commons Attribution 4.0 International License", "cc-by"),
    ("SPDX-License-Identifier: MIT", "mit"),
    ("SPDX-License-Identifier: Apache-2.0", "apache"),
    ("SPDX-License-Identifier: GPL", "gpl"),
    ("SPDX-License-Identifier: BSD", "bsd"),
    ("SPDX-License-Identifier: MPL", "mpl"),
    ("SPDX-License-Identifier: BSL-1.0", "boost"),
    ("SPDX-License-Identifier: OFL", "ofl"),
    ("SPDX-License-Identifier: ISC", "isc"),
    ("SPDX-License-Identifier: EPL", "epl"),
)
#: Words that name a license, in one or more ways. A notice must have all words of a way that its template has.
NAMES = {
    "mit": ("mit",), "apache": ("apache",), "gpl": ("gnu public", "gpl"), "bsd": ("bsd",), "mpl": ("mozilla", "mpl"),
    "boost": ("boost", "organization", "bsl"), "ofl": ("open font", "font", "ofl"), "isc": ("isc", "fee"), "epl": ("eclipse", "epl"),
    "cc-by-nc": ("nc",), "cc-by": ("attribution", "cc by"),
}
#: Words that no notice of a license has, though those of similar licenses do.
FOREIGN = {"mit": "organization font", "cc-by": "nc"}
#: Greatest length of a block, in lengths of the template: leaves room for names, links and comment marks.
ROOM = 2


def _hashes(texts: Sequence[str]) -> list[np.ndarray]:
    words = Words.of(pa.array(texts, pa.string()), ALNUM, lower=True)
    return np.split(words.hashes, words.first[1:-1])


def _word_counts(docs: DataFrame, text: str, vocabulary: np.ndarray) -> np.ndarray:
    """How often each template word occurs in all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(vocabulary), np.int64)
        for part in slices(batches, text):
            hashes = Words.of(part.column(text), ALNUM, lower=True).hashes
            place = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
            total += np.bincount(place[vocabulary[place] == hashes], minlength=len(vocabulary))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["word", "n"])

    counts = np.zeros(len(vocabulary), np.int64)
    for row in docs.select(text).mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).collect():
        counts[row["word"]] = row["n"]
    return counts


def _any(places: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Whether one of the sorted places lies in each range ``low`` to ``high - 1``."""
    return np.searchsorted(places, low) < np.searchsorted(places, high)


def _distinct(at: np.ndarray, kind: np.ndarray, low: np.ndarray) -> np.ndarray:
    """How many kinds of words the block from each place in ``at`` on holds.

    The word at a place is in the blocks that start from ``low`` on. It counts in
    those that start after the last word of its kind.
    """
    order = np.argsort(kind, kind="stable")
    again = kind[order[1:]] == kind[order[:-1]]
    begin = np.searchsorted(at, low)
    begin[order[1:][again]] = np.maximum(begin[order[1:][again]], order[:-1][again] + 1)
    return np.cumsum(np.bincount(begin, minlength=len(at))) - np.arange(len(at))


def with_licenses(
    docs: DataFrame,
    containment: float = 0.8,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    phrases: Mapping[str, str] = PHRASES,
    names: Mapping[str, Sequence[str]] = NAMES,
    foreign: Mapping[str, str] = FOREIGN,
    text: str = "text",
) -> DataFrame:
    """Add the licenses that each text mentions.

    New columns (others of these names are replaced): ``n_words``; ``n_base``, the
    places of the phrases, with ``first_word`` and ``last_word``, the least and
    greatest start; ``base_labels``, from phrases; ``labels``, from phrases and from
    blocks with at least ``containment`` of a template's words, its license's
    ``names`` among them and none of its ``foreign`` words; and ``score``, the best containment of any block that has
    these and a template's rare words, or 1 with a phrase. Letter case doesn't count. A null text is empty.
    """
    spoken = _hashes([t for t, _ in templates])
    sets = [np.unique(h) for h in spoken]
    vocabulary = np.unique(np.concatenate(sets))
    order = np.lexsort((vocabulary, _word_counts(docs, text, vocabulary)))
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    ranked = [np.sort(rank[np.searchsorted(vocabulary, s)]) for s in sets]
    spelled = _hashes(list(phrases))

    def ranks_of(words: str) -> np.ndarray:
        hashes = _hashes([words])[0]
        return rank[np.searchsorted(vocabulary, hashes[np.isin(hashes, vocabulary)])]

    ways = lambda label: [ranks_of(way) for way in names.get(label, ()) if np.isin(_hashes([way])[0], vocabulary).all()]
    naming = [next((w for w in ways(label) if np.isin(w, own).all()), []) for own, (_, label) in zip(ranked, templates)]
    barred = [ranks_of(foreign.get(label, "")) for _, label in templates]

    def find(part: pa.RecordBatch) -> list[pa.Array]:
        words = Words.of(part.column(text), ALNUM, lower=True)
        base: list[set[str]] = [set() for _ in range(part.num_rows)]
        more: list[set[str]] = [set() for _ in range(part.num_rows)]
        score, starts = np.zeros(part.num_rows), [np.zeros(0, np.int64)]
        for phrase, label in zip(spelled, phrases.values()):
            at = np.flatnonzero(words.hashes == phrase[0])
            at = at[at + len(phrase) <= words.first[1:][words.text[at]]]
            for i, word in enumerate(phrase):
                at = at[words.hashes[at + i] == word]
            starts.append(at)
            for doc in np.unique(words.text[at]):
                base[doc].add(label)
        at = np.sort(np.concatenate(starts))
        n_base = np.bincount(words.text[at], minlength=part.num_rows)
        end = np.cumsum(n_base)
        none = n_base == 0
        first, last = (np.concatenate([at, [0]])[np.where(none, -1, i)] - words.first[:-1] for i in (end - n_base, end - 1))
        score[~none] = 1

        place = np.minimum(np.searchsorted(vocabulary, words.hashes), len(vocabulary) - 1)
        used = np.flatnonzero(vocabulary[place] == words.hashes)
        ranks = rank[place[used]]
        for own, said, named, others, (_, label) in zip(ranked, spoken, naming, barred, templates):
            need, most = math.ceil(containment * len(own) - 1e-9), ROOM * len(said)
            rare = used[np.isin(ranks, own[: len(own) - need + 1])]
            near = _any(rare, used - most + 1, used + most) & np.isin(ranks, own)
            at, kind = used[near], ranks[near]
            doc = words.text[at]
            end = np.minimum(at + most, words.first[1:][doc])
            share = _distinct(at, kind, np.maximum(at - most + 1, words.first[doc])) / len(own)
            fit = _any(rare, at, end) & (end - at >= need)
            for name in named:
                fit &= _any(used[ranks == name], at, end)
            for name in others:
                fit &= ~_any(used[ranks == name], at, end)
            np.maximum.at(score, doc[fit], share[fit])
            for i in np.unique(doc[fit & (share >= containment - 1e-9)]):
                more[i].add(label)
        joined = [pa.array([",".join(sorted(x)) for x in v], pa.string()) for v in (base, [a | b for a, b in zip(base, more)])]
        return [pa.array(words.counts), pa.array(n_base), pa.array(first, mask=none), pa.array(last, mask=none), *joined, pa.array(score)]

    longs = [T.StructField(n, T.LongType()) for n in ("n_words", "n_base", "first_word", "last_word")]
    strings = [T.StructField(n, T.StringType()) for n in ("base_labels", "labels")]
    return with_columns(docs, text, [*longs, *strings, T.StructField("score", T.DoubleType())], find)


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The licenses that each document mentions."""
    return with_licenses(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")).drop("text")
