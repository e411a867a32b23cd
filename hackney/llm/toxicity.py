"""Document toxicity from confirmed toxic examples and unlabelled text.

Only some toxic documents are confirmed, and the rest of the corpus is a
mixture.  The classifier is therefore trained by non-negative positive-unlabelled
learning: the risk on the negative class is estimated as the unlabelled risk
less the class prior's share of the positive risk, and never allowed below zero.

Features are words and word beginnings of the whole text, hashed to slots; the
model keeps those whose document frequency differs clearly between the samples.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from hackney.llm.labelled import fold, sample_labels, score_documents, training_features
from hackney.llm.textbytes import LOWER_ASCII, mix, split_bytes, text_bytes
from hackney.sources.tables import read_table

_SLOTS = 1 << 20
_BEGINNINGS = (4, 5, 6)
_LEAST_DEVIATIONS = 3.5

_NOT_LETTERS = np.ones(256, dtype=bool)
_NOT_LETTERS[97:123] = _NOT_LETTERS[128:] = False


def word_slots(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Slots of the distinct words and word beginnings of each text, and the offset of each text's first."""
    data, bounds = text_bytes(texts)
    lower = LOWER_ASCII[data]
    words = split_bytes(lower, bounds, _NOT_LETTERS)
    text_of = np.repeat(np.arange(len(texts)), np.diff(words.first))
    keys = [text_of * _SLOTS + (words.hashes % np.uint64(_SLOTS)).astype(np.int64)]
    for size in _BEGINNINGS:
        long = words.ends - words.starts > size
        at = words.starts[long]
        begin = np.full(len(at), size, dtype=np.uint64)
        for k in range(size):
            begin = begin * np.uint64(257) + lower[at + k]
        keys.append(text_of[long] * _SLOTS + (mix(begin) % np.uint64(_SLOTS)).astype(np.int64))
    found = np.unique(np.concatenate(keys))
    return found % _SLOTS, np.searchsorted(found // _SLOTS, np.arange(len(texts) + 1))


def _sums(weights: np.ndarray, keys: np.ndarray, first: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0.0], np.cumsum(weights[keys])])
    return total[first[1:]] - total[first[:-1]]


def fit(positive: list[np.ndarray], unlabelled: list[np.ndarray], prior: float, n_features: int = 4096,
        steps: int = 300, rate: float = 0.05, decay: float = 1e-4) -> tuple[np.ndarray, float]:
    """Slot weights and bias that minimise the non-negative positive-unlabelled risk."""
    weights = np.zeros(_SLOTS)
    if not positive or not unlabelled:
        return weights, -3.0
    seen = [np.bincount(np.concatenate(x), minlength=_SLOTS) for x in (positive, unlabelled)]
    p, u = seen[0] / len(positive), seen[1] / len(unlabelled)
    pooled = (seen[0] + seen[1] + 1) / (len(positive) + len(unlabelled) + 2)
    strength = np.abs(p - u) / np.sqrt(pooled * (1 - pooled) * (1 / len(positive) + 1 / len(unlabelled)))
    best = np.argsort(-strength, kind="stable")[:n_features]
    best = best[strength[best] >= _LEAST_DEVIATIONS]
    place = np.full(_SLOTS, -1)
    place[best] = np.arange(len(best))

    def rows(sample):
        kept = [place[x][place[x] >= 0] for x in sample]
        return np.concatenate(kept), np.concatenate([[0], np.cumsum([len(x) for x in kept])])

    (pk, pf), (uk, uf) = rows(positive), rows(unlabelled)
    w, bias = np.zeros(len(best)), -1.0
    first, second = np.zeros(len(best) + 1), np.zeros(len(best) + 1)
    sigmoid = lambda x: 1 / (1 + np.exp(-np.clip(x, -30, 30)))

    def gradient(keys, starts, slope):
        return np.append(np.bincount(keys, np.repeat(slope, np.diff(starts)), minlength=len(best)), slope.sum())

    for t in range(1, steps + 1):
        sp, su = sigmoid(_sums(w, pk, pf) + bias), sigmoid(_sums(w, uk, uf) + bias)
        up_p = gradient(pk, pf, sp * (1 - sp) / len(sp))
        up_u = gradient(uk, uf, su * (1 - su) / len(su))
        negative = su.mean() - prior * sp.mean()
        # Below zero the negative risk is overfitted: step back up it alone.
        g = prior * up_p - up_u if negative < 0 else up_u - 2 * prior * up_p
        g = g + decay * np.append(w, 0)
        first, second = 0.9 * first + 0.1 * g, 0.999 * second + 0.001 * g * g
        step = rate * (first / (1 - 0.9**t)) / (np.sqrt(second / (1 - 0.999**t)) + 1e-8)
        w, bias = w - step[:-1], bias - step[-1]
    weights[best] = w
    return weights, float(bias)


def score_toxicity(docs: DataFrame, labels: DataFrame, unlabelled: DataFrame | None = None,
                   rows_per_class: int = 6000, column: str = "score") -> DataFrame:
    """Every row of ``docs`` with the new ``column``, the probability that its text is toxic.

    ``labels`` (doc_id, toxic) names the confirmed toxic documents and gives the
    class prior.  ``unlabelled`` (``docs`` when not given) holds the mixed text to
    learn from.  At most ``rows_per_class`` documents of each are used.  Null
    and empty texts have no words and get the model's constant, which is low;
    without confirmed examples all texts get it.
    """
    known = labels.where(F.col("toxic").isin(0, 1))
    share = known.agg(F.avg("toxic")).first()[0] or 0.0
    confirmed = sample_labels(known.where("toxic = 1"), "toxic", rows_per_class)
    pool = docs if unlabelled is None else unlabelled
    mixed = (pool.where("doc_id IS NOT NULL").select("doc_id").distinct().orderBy(F.xxhash64("doc_id", F.lit(1)), "doc_id")
             .limit(rows_per_class).withColumn("label", F.lit(0)))
    sample = confirmed.withColumn("label", F.lit(1)).unionByName(mixed)
    kind, slots = training_features(pool, sample, word_slots)
    model = docs.sparkSession.sparkContext.broadcast(
        fit([x for k, x in zip(kind, slots) if k == 1], [x for k, x in zip(kind, slots) if k == 0], share))

    def score(texts: pa.Array) -> np.ndarray:
        weights, bias = model.value
        keys, first = word_slots(texts)
        return 1 / (1 + np.exp(-np.clip(_sums(weights, keys, first) + bias, -30, 30)))

    return score_documents(docs, score, column)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from rows outside the held-out fifth of ids."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    learn = fold("doc_id", 5) != 0
    labels = read_table(spark, tables_dir, "labels").where(learn)
    return score_toxicity(docs, labels, docs.where(learn)).select(
        "doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
