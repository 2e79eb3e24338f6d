"""Toxicity scores from a small bidirectional gated recurrent network.

Words enter as two kinds of input: how far the word leans to toxic texts in the
training rows, and fixed random projections of its characters. The network reads
overlapping windows in both directions, pools each by attention, and a document
scores as its worst window. It is trained in numpy on a bounded sample.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyforge.llm.words import ALNUM, Words, with_columns

#: Labelled texts that the network is fitted on, at most.
MAX_TEXTS = 3000
WINDOW, STRIDE, HIDDEN, CHARS = 32, 16, 8, 6
_RNG_SEED = 8
_LETTERS = np.random.default_rng(_RNG_SEED).normal(size=(256, CHARS)).astype(np.float32)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


@dataclass
class ToxicityModel:
    """Leaning of known words, network weights, and the share of toxic training texts."""

    known: np.ndarray
    leaning: np.ndarray
    weights: dict[str, np.ndarray]
    prior: float

    def inputs(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Input rows of the distinct words, a last row of zeros for padding, and each word's row."""
        hashes, at, row = np.unique(words.hashes, return_index=True, return_inverse=True)
        out = np.zeros((len(hashes) + 1, 1 + CHARS), np.float32)
        if len(hashes):
            if len(self.known):
                place = np.minimum(np.searchsorted(self.known, hashes), len(self.known) - 1)
                out[:-1, 0] = np.where(self.known[place] == hashes, self.leaning[place], 0)
            sizes = words.ends[at] - words.starts[at]
            first = np.cumsum(sizes) - sizes
            spelled = words.data[np.repeat(words.starts[at] - first, sizes) + np.arange(sizes.sum())]
            out[:-1, 1:] = np.add.reduceat(_LETTERS[spelled | 0x20], first) / sizes[:, None]
        return out, row

    def logits(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Logit of every window, its text, and the inputs that made it."""
        text, index = windows(words)
        table, row = self.inputs(words)
        rows = np.concatenate([row, [len(table) - 1]]).astype(np.int32)[index]
        parts = [_forward(self.weights, table, rows[i : i + 2048], learn=False)[0] for i in range(0, len(rows), 2048)]
        return np.concatenate([*parts, np.zeros(0, np.float32)]), text, table, rows

    def scores(self, words: Words) -> np.ndarray:
        """Score from 0 to 1 for each text; one without words gets the share of toxic training texts."""
        logit, text, _, _ = self.logits(words)
        worst = np.full(len(words.counts), -np.inf)
        np.maximum.at(worst, text, logit)
        return np.where(words.counts > 0, _sigmoid(np.where(np.isfinite(worst), worst, 0)), self.prior)


def windows(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Text and word numbers of all overlapping windows; -1 pads texts shorter than a window."""
    counts = words.counts
    per_text = np.where(counts > 0, 1 + np.maximum(0, -(-(counts - WINDOW) // STRIDE)), 0)
    text = np.repeat(np.arange(len(counts)), per_text)
    nth = np.arange(len(text)) - np.repeat(np.cumsum(per_text) - per_text, per_text)
    start = np.minimum(nth * STRIDE, np.maximum(counts[text] - WINDOW, 0))
    step = start[:, None] + np.arange(WINDOW)
    return text, np.where(step < counts[text][:, None], words.first[text][:, None] + step, -1)


def _forward(w: dict[str, np.ndarray], table: np.ndarray, rows: np.ndarray, learn: bool = True) -> tuple[np.ndarray, dict]:
    """Logits of windows given by rows of the input table, and what the backward pass needs."""
    steps, pad = np.ascontiguousarray(rows.T), len(table) - 1
    states = np.zeros((WINDOW, len(rows), 2 * HIDDEN), np.float32)
    kept: dict = {"steps": steps, "table": table, "cells": {}}
    for side, order in (("f", range(WINDOW)), ("b", range(WINDOW - 1, -1, -1))):
        ready = table @ w[f"x{side}"] + w[f"c{side}"]
        h = np.zeros((len(rows), HIDDEN), np.float32)
        half = slice(0, HIDDEN) if side == "f" else slice(HIDDEN, None)
        for t in order:
            x, u = ready[steps[t]], h @ w[f"h{side}"]
            gates = _sigmoid(x[:, : 2 * HIDDEN] + u[:, : 2 * HIDDEN])
            z, r = gates[:, :HIDDEN], gates[:, HIDDEN:]
            new = np.tanh(x[:, 2 * HIDDEN :] + r * u[:, 2 * HIDDEN :])
            live = (steps[t] != pad)[:, None]
            if learn:
                kept["cells"][side, t] = (h, z, r, new, u[:, 2 * HIDDEN :], live)
            h = np.where(live, new + z * (h - new), h)
            states[t, :, half] = h
    focus = np.where(steps != pad, states @ w["focus"], -1e9)
    focus = np.exp(focus - focus.max(axis=0))
    focus /= focus.sum(axis=0)
    pooled = np.einsum("tw,twh->wh", focus, states)
    return pooled @ w["out"] + w["bias"][0], kept | {"states": states, "focus": focus, "pooled": pooled}


def _backward(w: dict[str, np.ndarray], kept: dict, error: np.ndarray) -> dict[str, np.ndarray]:
    """Gradients of all weights for the given errors of the logits."""
    states, focus, steps, table = kept["states"], kept["focus"], kept["steps"], kept["table"]
    grad = {k: np.zeros_like(v) for k, v in w.items()}
    grad["out"], grad["bias"][0] = kept["pooled"].T @ error, error.sum()
    pooled = error[:, None] * w["out"]
    pull = focus * (np.einsum("wh,twh->tw", pooled, states) - (pooled * kept["pooled"]).sum(axis=1))
    grad["focus"] = np.einsum("tw,twh->h", pull, states)
    outer = focus[..., None] * pooled + pull[..., None] * w["focus"]
    for side, order in (("f", range(WINDOW - 1, -1, -1)), ("b", range(WINDOW))):
        half = slice(0, HIDDEN) if side == "f" else slice(HIDDEN, None)
        back = np.zeros((len(error), HIDDEN), np.float32)
        for t in order:
            h, z, r, new, u, live = kept["cells"][side, t]
            total = back + outer[t, :, half]
            moved = np.where(live, total, 0)
            d_new = moved * (1 - z) * (1 - new**2)
            gates = np.concatenate([moved * (h - new) * z * (1 - z), d_new * u * r * (1 - r), d_new], axis=1)
            through = np.concatenate([gates[:, : 2 * HIDDEN], d_new * r], axis=1)
            grad[f"x{side}"] += table[steps[t]].T @ gates
            grad[f"c{side}"] += gates.sum(axis=0)
            grad[f"h{side}"] += h.T @ through
            back = np.where(live, moved * z + through @ w[f"h{side}"].T, total)
    return grad


def fit_network(texts: pa.Array, toxic: np.ndarray, epochs: int = 12, batch: int = 128, least_steps: int = 100) -> ToxicityModel:
    """Fit on labelled texts. Each text is learned from the window that looks worst so far."""
    words = Words.of(texts, ALNUM, lower=True)
    rng, prior = np.random.default_rng(_RNG_SEED), float(toxic.mean()) if len(toxic) else 0.0
    pairs = np.unique(np.stack([words.hashes, words.text.astype(np.uint64)], axis=1), axis=0)
    known, row, n = np.unique(pairs[:, 0], return_inverse=True, return_counts=True)
    hits = np.bincount(row, toxic[pairs[:, 1].astype(np.int64)], len(known)) if len(known) else np.zeros(0)
    # Standard deviations by which toxic texts with the word exceed their expected number.
    leaning = np.clip((hits - n * prior) / np.sqrt(n * prior * (1 - prior) + 0.5), -8, 8).astype(np.float32) / 2
    sure = np.abs(leaning) > 1.5
    size = 1 + CHARS
    w = {f"x{s}": rng.normal(0, size**-0.5, (size, 3 * HIDDEN)) for s in "fb"} | {f"h{s}": rng.normal(0, HIDDEN**-0.5, (HIDDEN, 3 * HIDDEN)) for s in "fb"}
    w |= {f"c{s}": np.zeros(3 * HIDDEN) for s in "fb"} | {"focus": rng.normal(0, 0.3, 2 * HIDDEN), "out": rng.normal(0, 0.3, 2 * HIDDEN), "bias": np.array([-1.0])}
    w = {k: v.astype(np.float32) for k, v in w.items()}
    model = ToxicityModel(known[sure], leaning[sure], w, min(prior, 0.49))
    if not 0 < prior < 1 or not len(known):
        w["out"][:], w["bias"][0] = 0, 4.0 if prior == 1 else -4.0
        return model
    mean, square, step = {k: np.zeros_like(v) for k, v in w.items()}, {k: np.zeros_like(v) for k, v in w.items()}, 0
    for epoch in range(max(epochs, least_steps * batch // len(toxic))):
        if epoch % 4 == 0:
            logit, text, table, rows = model.logits(words)
            if epoch == 0:
                logit = table[rows, 0].max(axis=1)
            order = np.lexsort((logit, text))
            worst = order[np.append(text[order][1:] != text[order][:-1], True)]
        for at in np.array_split(rng.permutation(worst), -(-len(worst) // batch)):
            logit, kept = _forward(w, table, rows[at])
            label = toxic[text[at]]
            error = ((_sigmoid(logit) - label) * np.where(label == 1, 2, 1) / len(at)).astype(np.float32)
            step += 1
            for k, g in _backward(w, kept, error).items():
                mean[k] += 0.1 * (g - mean[k])
                square[k] += 0.001 * (g * g - square[k])
                w[k] -= (0.01 * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.999**step)) + 1e-8)).astype(np.float32)
    return model


def held_out(key: Column) -> Column:
    """The fifth of all documents that no model may learn from."""
    return F.crc32(key.cast("string")) % 5 == 0


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_texts: int = MAX_TEXTS) -> ToxicityModel:
    """Fit on at most ``max_texts`` labelled documents (``doc_id``, ``text``; ``toxic`` 0 or 1), chosen by a hash.

    Held-out documents, null labels and labels without a document are left out.
    """
    usable = labels.where("toxic in (0, 1) and doc_id is not null").where(~held_out(F.col("doc_id"))).select("doc_id", "toxic")
    chosen = usable.join(docs.select("doc_id"), "doc_id", "left_semi").orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_texts)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").orderBy("doc_id").toArrow().combine_chunks()
    texts = pa.chunked_array(rows.column("text"), pa.string()).combine_chunks()
    return fit_network(texts, rows.column("toxic").to_numpy().astype(np.float64))


def with_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Add ``toxicity``, from 0 to 1; a column of that name is replaced. A null text counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(part: pa.RecordBatch) -> list[pa.Array]:
        return [pa.array(shared.value.scores(Words.of(part.column(text), ALNUM, lower=True)).astype(np.float64))]

    return with_columns(docs, text, [T.StructField("toxicity", T.DoubleType())], score, size=1 << 19)


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of each document, by a model that has not seen the held-out fifth."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    model = fit_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    score = F.col("toxicity")
    return with_toxicity(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), score.alias("score"), (score >= 0.5).cast("int").alias("predicted")
    )
