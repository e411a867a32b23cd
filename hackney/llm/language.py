"""Language of a text by averaged embeddings of hashed subwords.

Subwords are runs of one to four characters within a word, with its borders
marked.  Each is hashed to a row of an embedding table; the mean of a text's rows
goes through a linear softmax layer.  Table and layer are trained together by
stochastic gradient descent.  Part of the training documents is held back to
calibrate the probabilities by one temperature, and to find the score from which
on predictions are reliable.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from hackney.llm.labelled import fold
from hackney.llm.textbytes import text_slices
from hackney.sources.tables import read_table

UNDETERMINED = "und"
_ROWS, _WIDTH, _LONGEST = 1 << 15, 8, 4
_BLOCK = 1 << 18
_FACTOR = np.uint32(0x9E3779B1)


class LanguageModel(NamedTuple):
    """Learnt languages, embeddings, softmax layer, temperature, and the least score of a reliable prediction."""

    languages: list[str]
    embeddings: np.ndarray
    layer: np.ndarray
    temperature: float
    reliable: float


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def _codes(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case code points of all texts, 0 for all but letters and at both ends of a text, and each text's first place."""
    lower = [f"\0{(t or '').lower()}\0" for t in texts]
    codes = np.frombuffer("".join(lower).encode("utf-32-le"), np.uint32)
    return codes * _letters()[codes], np.cumsum([0, *map(len, lower)])


def _subwords(codes: np.ndarray, begin: int, end: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places from ``begin`` to ``end`` where subwords start, and their rows in the table, for each length.

    A border of a word counts as a character but may only come first or last.
    """
    block = codes[begin:end + _LONGEST + 1]
    hashes = np.zeros(len(block), np.uint32)
    inner = np.ones(len(block), bool)
    for size in range(1, _LONGEST + 2):
        n = min(end - begin, len(block) - size + 1)
        if n <= 0:
            return
        last = block[size - 1:size - 1 + n]
        hashes = (hashes[:n] ^ last) * _FACTOR
        hashes ^= hashes >> np.uint32(15)
        if size > 2:
            inner = inner[:n] & (block[size - 2:size - 2 + n] != 0)
        found = np.flatnonzero(inner[:n] & ((block[:n] != 0) | (last != 0)))
        yield found + begin, (hashes[found] >> np.uint32(2)) % np.uint32(_ROWS)


def mean_embeddings(texts: list[str | None], embeddings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The mean embedding of each text's subwords, and their number (0 without letters)."""
    codes, first = _codes(texts)
    total, count = np.zeros((len(texts), embeddings.shape[1])), np.zeros(len(texts))
    for begin in range(0, len(codes), _BLOCK):
        for places, rows in _subwords(codes, begin, min(begin + _BLOCK, len(codes))):
            cuts = np.searchsorted(places, first)
            filled = np.flatnonzero(np.diff(cuts))
            if len(filled):
                total[filled] += np.add.reduceat(embeddings[rows], cuts[filled], axis=0)
                count[filled] += np.diff(cuts)[filled]
    return total / np.maximum(count, 1)[:, None], count


def _histogram(text: str) -> tuple[np.ndarray, np.ndarray]:
    """A text's table rows and the share of its subwords in each."""
    codes, _ = _codes([text])
    counts = np.zeros(_ROWS)
    for begin in range(0, len(codes), _BLOCK):
        for _, rows in _subwords(codes, begin, min(begin + _BLOCK, len(codes))):
            counts += np.bincount(rows, minlength=_ROWS)
    rows = np.flatnonzero(counts)
    return rows.astype(np.int32), (counts[rows] / max(counts.sum(), 1)).astype(np.float32)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def fit(languages: list[str], labels: np.ndarray, examples: list[tuple[np.ndarray, np.ndarray]], passes: int = 5, rate: float = 0.2,
        wrong: float = 0.01) -> LanguageModel:
    """Train on four fifths of the examples and calibrate on the rest.

    A prediction is reliable when, among the calibration examples that score at
    least as high, no more than the share ``wrong`` is wrong.
    """
    rng = np.random.default_rng(0)
    embeddings = rng.uniform(-1, 1, (_ROWS, _WIDTH)).astype(np.float32) / _WIDTH
    layer = np.zeros((_WIDTH, len(languages)), np.float32)
    order = rng.permutation(len(labels))
    held = order[:len(order) // 5]
    train = order[len(held):]
    for step in range(passes * len(train)):
        i = train[step % len(train)]
        speed = rate * (1 - step / (passes * len(train)))
        rows, share = examples[i]
        mean = share @ embeddings[rows]
        error = _softmax(mean @ layer)
        error[labels[i]] -= 1
        back = layer @ error
        layer -= speed * np.outer(mean, error)
        embeddings[rows] -= (speed / (share @ share)) * share[:, None] * back
    if not len(held):
        return LanguageModel(languages, embeddings, layer, 1.0, 0.0)
    logits = np.array([share @ embeddings[rows] for rows, share in (examples[i] for i in held)]) @ layer
    truth = labels[held]
    loss = lambda t: -np.log(_softmax(logits / t)[np.arange(len(held)), truth] + 1e-12).sum()
    temperature = float(min(np.geomspace(0.1, 20, 60), key=loss))
    probability = _softmax(logits / temperature)
    score, right = probability.max(axis=1), probability.argmax(axis=1) == truth
    best = np.argsort(-score, kind="stable")
    safe = np.flatnonzero(np.cumsum(~right[best]) <= wrong * np.arange(1, len(best) + 1))
    return LanguageModel(languages, embeddings, layer, temperature, float(score[best[safe[-1]]]) if len(safe) else 1.0)


def train_language_model(docs: DataFrame, documents: int = 6000) -> LanguageModel:
    """A model of the values of ``lang`` in ``docs`` (doc_id, text, lang).

    At most ``documents`` documents are used, the same number of each language,
    chosen by a hash of their ids.  Each gives two examples: the whole text and a
    passage of up to 120 characters, so that short texts are learnt too.
    Documents without language, id or letters teach nothing.
    """
    known = docs.where("lang IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", "lang")
    counts = known.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(documents).collect()
    languages = sorted(r["lang"] for r in counts)
    if not languages:
        return LanguageModel([], np.zeros((_ROWS, _WIDTH), np.float32), np.zeros((_WIDTH, 0), np.float32), 1.0, 0.0)
    # About twice the wanted documents of a language pass by their hash, so that few rows are ranked however common it is.
    each = documents // len(languages)
    passing = docs.sparkSession.createDataFrame([(r["lang"], (2.0 * each + 100) / r["count"] * 2**32) for r in counts], "lang string, below double")
    place = F.row_number().over(Window.partitionBy("lang").orderBy("hash", "doc_id"))
    chosen = (known.withColumn("hash", F.pmod(F.xxhash64("doc_id"), F.lit(2**32))).join(F.broadcast(passing), "lang").where("hash < below").distinct()
              .withColumn("place", place).where(F.col("place") <= each).select("doc_id").distinct())
    sample = (docs.where("lang IS NOT NULL").select("doc_id", "lang", "text").join(F.broadcast(chosen), "doc_id")
              .groupBy("doc_id").agg(F.min(F.struct("lang", "text")).alias("row")).select("doc_id", "row.*"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, lang, text in zip(*(batch[c].to_pylist() for c in ("doc_id", "lang", "text"))):
                text = text or ""
                start = int(np.random.default_rng(abs(hash(doc_id))).integers(max(len(text) - 120, 0) + 1))
                parts = [_histogram(t) for t in (text, text[start:start + 120])]
                yield pa.record_batch({"doc_id": pa.array([doc_id] * 2, pa.int64()), "part": pa.array([0, 1], pa.int32()),
                                       "lang": pa.array([lang] * 2), "rows": pa.array([r.tobytes() for r, _ in parts], pa.binary()),
                                       "share": pa.array([s.tobytes() for _, s in parts], pa.binary())})

    found = (sample.withColumn("doc_id", F.col("doc_id").cast("long")).mapInArrow(extract, "doc_id long, part int, lang string, rows binary, share binary")
             .where(F.length("rows") > 0).toArrow().sort_by([("doc_id", "ascending"), ("part", "ascending")]))
    number = {lang: i for i, lang in enumerate(languages)}
    examples = [(np.frombuffer(r.as_buffer(), np.int32), np.frombuffer(s.as_buffer(), np.float32)) for r, s in zip(found["rows"], found["share"])]
    return fit(languages, np.array([number[x] for x in found["lang"].to_pylist()], np.int64), examples)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with lang_pred, score (its calibrated probability) and reliable, for every whole ``text``.

    Texts that are null or without a letter are ``und`` with score 0, as are all
    texts if the model knows no language.  Unreliable predictions are still
    given; filter on ``reliable`` to reject them.  Columns of ``docs`` with these
    three names are replaced.
    """
    docs = docs.drop("lang_pred", "score", "reliable")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        names = np.array([*known.languages, UNDETERMINED], object)
        for batch in batches:
            for a, b in text_slices(batch["text"]):
                rows = batch.slice(a, b - a)
                mean, count = mean_embeddings(rows["text"].to_pylist(), known.embeddings)
                chance = _softmax(np.column_stack([mean @ known.layer / known.temperature, np.full(len(mean), -np.inf)])) if known.languages else np.zeros((len(mean), 1))
                best = np.where(count > 0, chance.argmax(axis=1), len(known.languages))
                score = np.where(best < len(known.languages), chance.max(axis=1), 0.0)
                added = [pa.array(names[best], pa.string()), pa.array(score), pa.array((score >= known.reliable) & (best < len(known.languages)))]
                yield pa.RecordBatch.from_arrays([*rows.columns, *added], names=[*rows.schema.names, "lang_pred", "score", "reliable"])

    columns = [*docs.dtypes, ("lang_pred", "string"), ("score", "double"), ("reliable", "boolean")]
    return docs.mapInArrow(run, ", ".join(f"`{n.replace('`', '``')}` {t}" for n, t in columns))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learnt from those outside the held-out third of ids."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    model = train_language_model(docs.where(fold("doc_id", 3) != 1))
    return identify_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "lang_pred", "score", "reliable")
