"""Bounded training samples of labelled documents, and scoring of whole tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from hackney.llm.textbytes import text_slices

#: Makes a text column's sparse features: their numbers and the offset of each text's first one.
Featurizer = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


def fold(doc_id: str, folds: int):
    """The fold of a document: crc32 of its id as text, modulo the number of folds."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % folds, F.lit(-1))


def sample_labels(labels: DataFrame, column: str, rows_per_class: int) -> DataFrame:
    """(doc_id, label) of at most ``rows_per_class`` documents of each class.

    The choice depends on the ids alone, so a rerun trains on the same rows.
    A document labelled more than once takes its larger label.
    """
    known = (labels.where(F.col(column).isin(0, 1) & F.col("doc_id").isNotNull())
             .groupBy("doc_id").agg(F.max(column).alias("label")))
    pick = lambda c: known.where(F.col("label") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows_per_class)
    return pick(0).unionByName(pick(1))


def training_features(docs: DataFrame, sample: DataFrame, featurize: Featurizer) -> tuple[np.ndarray, list[np.ndarray]]:
    """Labels and features of the sampled documents.

    ``sample`` is bounded by the caller, so it is broadcast and only the
    sampled documents' features reach the driver, never their texts.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in text_slices(batch["text"]):
                keys, first = featurize(batch["text"][a:b])
                keys = keys.astype(np.int32)
                yield pa.record_batch({"label": batch["label"][a:b].cast(pa.int32()),
                                       "keys": pa.array([keys[i:j].tobytes() for i, j in zip(first[:-1], first[1:])], pa.binary())})

    chosen = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", "label")
    rows = chosen.mapInArrow(extract, "label int, keys binary").toArrow()
    features = [np.frombuffer(key.as_buffer(), np.int32) for chunk in rows["keys"].chunks for key in chunk]
    return rows["label"].to_numpy(), features


def score_documents(docs: DataFrame, score: Callable[[pa.Array], np.ndarray], column: str = "score") -> DataFrame:
    """Add each whole text's score as ``column``, keeping the columns of ``docs`` (one of the same name is replaced)."""
    docs = docs.drop(column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [score(batch["text"][a:b]) for a, b in text_slices(batch["text"])]
            found = np.concatenate(parts) if parts else np.zeros(0)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.float64())],
                                             names=[*batch.schema.names, column])

    schema = ", ".join(f"`{n.replace('`', '``')}` {t}" for n, t in [*docs.dtypes, (column, "double")])
    return docs.mapInArrow(run, schema)
