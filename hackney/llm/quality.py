"""Document quality by naive-Bayes support vectors.

A text's features are n-gram indicators: runs of one to three word shapes,
each present, or making up at least 1/32 or 1/4 of the text's words.  Every
indicator is scaled by its class log-count ratio, and a linear hinge-loss model is
fitted to the scaled indicators by dual coordinate descent.  A logistic curve
over the margins turns them into probabilities.

A word's shape keeps its punctuation and the order of its capitals, small
letters and digits, and says whether the word repeats the one before.  So the
model sees layout, shouting, symbol noise and repetition in any language.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from hackney.llm.labelled import fold, sample_labels, score_documents, training_features
from hackney.llm.textbytes import LOWER_ASCII, mix, split_bytes, text_bytes
from hackney.sources.tables import read_table

_SIZES = 3
_SLOTS = 1 << 16
_SHARES = (0.0, 1 / 32, 1 / 4)

_SHAPE = np.arange(256, dtype=np.uint8)
_SHAPE[128:] = _SHAPE[97:123] = ord("a")
_SHAPE[65:91] = ord("A")
_SHAPE[48:58] = ord("0")
_SHAPE[9:14] = ord(" ")


def shape_grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Indicator numbers of each text and the offset of each text's first."""
    data, bounds = text_bytes(texts)
    shape = _SHAPE[data]
    keep = np.ones(len(shape), dtype=bool)
    keep[1:] = shape[1:] != shape[:-1]
    keep[bounds[:-1][bounds[:-1] < len(shape)]] = True
    kept = np.concatenate([[0], np.cumsum(keep)])
    shapes = split_bytes(shape[keep], kept[bounds])
    words = split_bytes(LOWER_ASCII[data], bounds)
    repeat = np.zeros(len(words.hashes), dtype=np.uint64)
    repeat[1:] = words.hashes[1:] == words.hashes[:-1]
    token = mix(shapes.hashes + repeat)
    n_words = np.diff(words.first)
    text_of = np.repeat(np.arange(len(texts)), n_words)
    keys, gram = [], np.zeros(len(token), dtype=np.uint64)
    for size in range(_SIZES):
        n = len(token) - size
        if n <= 0:
            break
        gram = mix(gram[:n] * np.uint64(31) + token[size:])
        whole = text_of[:n] == text_of[size:]
        keys.append((text_of[:n] * _SLOTS + (gram % np.uint64(_SLOTS)).astype(np.int64))[whole])
    found, counts = np.unique(np.concatenate(keys) if keys else np.zeros(0, np.int64), return_counts=True)
    text, slot = found // _SLOTS, found % _SLOTS
    share = counts / np.maximum(n_words[text], 1)
    marks = [(text[share >= s], slot[share >= s] + band * _SLOTS) for band, s in enumerate(_SHARES)]
    text, slot = (np.concatenate(x) for x in zip(*marks))
    order = np.argsort(text, kind="stable")
    return slot[order], np.searchsorted(text[order], np.arange(len(texts) + 1))


def fit(labels: np.ndarray, features: list[np.ndarray], cost: float = 0.1, passes: int = 20) -> tuple[np.ndarray, np.ndarray, float, float]:
    """Indicator weights and log-count ratios, and the slope and shift of the logistic curve over the margins.

    With fewer than two classes there is nothing to separate: every text then
    gets the smoothed share of label 1.
    """
    size = _SLOTS * len(_SHARES)
    positive = (labels == 1).sum()
    prior = np.log((positive + 1) / (len(labels) - positive + 1))
    if positive in (0, len(labels)):
        return np.zeros(size), np.zeros(size), 1.0, float(prior)
    counts = [np.ones(size), np.ones(size)]
    for y, x in zip(labels, features):
        counts[int(y)][x] += 1
    ratio = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
    scaled = [ratio[x] / max(np.linalg.norm(ratio[x]), 1e-9) for x in features]
    sign = np.where(labels == 1, 1.0, -1.0)
    limit = np.where(labels == 1, cost * len(labels) / (2 * positive), cost * len(labels) / (2 * (len(labels) - positive)))
    weights, bias, alpha = np.zeros(size), 0.0, np.zeros(len(labels))
    rng = np.random.default_rng(0)
    for _ in range(passes):
        moved = 0.0
        for i in rng.permutation(len(labels)):
            gap = sign[i] * (weights[features[i]] @ scaled[i] + bias) - 1
            new = min(max(alpha[i] - gap / 2, 0.0), limit[i])
            if step := (new - alpha[i]) * sign[i]:
                weights[features[i]] += step * scaled[i]
                bias += step
                alpha[i] = new
                moved = max(moved, abs(step))
        if moved < 1e-3:
            break
    margins = np.array([weights[x] @ s + bias for x, s in zip(features, scaled)])
    slope, shift = 1.0, 0.0
    target = np.where(labels == 1, (positive + 1) / (positive + 2), 1 / (len(labels) - positive + 2))
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(slope * margins + shift, -30, 30)))
        g, h = p - target, p * (1 - p) + 1e-9
        hessian = np.array([[(h * margins**2).sum() + 1e-3, (h * margins).sum()], [(h * margins).sum(), h.sum() + 1e-3]])
        ds, dc = np.linalg.solve(hessian, [(g * margins).sum(), g.sum()])
        step = min(1.0, 2.0 / max(abs(ds), abs(dc), 1e-9))
        slope, shift = slope - step * ds, shift - step * dc
    return weights, ratio, float(slope), float(shift + slope * bias)


def score_quality(docs: DataFrame, labels: DataFrame, rows_per_class: int = 8000, column: str = "score") -> DataFrame:
    """Every row of ``docs`` with the new ``column``, the probability of quality label 1.

    ``labels`` (doc_id, quality) says what to learn from; at most
    ``rows_per_class`` documents of each class are used.  Null and empty texts
    have no indicators and get the model's constant.  Repeated rows score
    alike.
    """
    sample = sample_labels(labels, "quality", rows_per_class)
    known, features = training_features(docs, sample, shape_grams)
    model = docs.sparkSession.sparkContext.broadcast(fit(known, features))

    def score(texts: pa.Array) -> np.ndarray:
        weights, ratio, slope, shift = model.value
        keys, first = shape_grams(texts)
        of = np.repeat(np.arange(len(texts)), np.diff(first))
        norm = np.sqrt(np.bincount(of, ratio[keys] ** 2, minlength=len(texts)))
        margin = np.bincount(of, weights[keys] * ratio[keys], minlength=len(texts)) / np.maximum(norm, 1e-9)
        return 1 / (1 + np.exp(-np.clip(slope * margin + shift, -30, 30)))

    return score_documents(docs, score, column)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learnt from labels outside the held-out quarter of ids."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").where(fold("doc_id", 4) != 2)
    return score_quality(docs, labels).select(
        "doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
