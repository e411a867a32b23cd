"""From raw documents to packed training sequences.

Each stage takes the documents that the one before kept.  Between stages the
documents are written as Parquet and read again, so a lost executor repeats
part of one stage at most, and a stage's result can be inspected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hackney.llm.near_copies import drop_near_copies
from hackney.llm.packing import default_tokenizer, pack_documents
from hackney.llm.quality import score_quality
from hackney.llm.toxicity import score_toxicity
from hackney.session import new_output_dir
from hackney.sources.tables import read_table


def keep_good_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier takes for good text."""
    labels = read_table(spark, tables_dir, "labels")
    return score_quality(docs, labels, column="__quality").where("__quality >= 0.5").select(*docs.columns)


def drop_toxic_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity classifier doesn't take for toxic."""
    labels = read_table(spark, tables_dir, "labels")
    return score_toxicity(docs, labels, column="__toxicity").where("__toxicity < 0.5").select(*docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group that shares 80 in a hundred of its five-word runs."""
    return drop_near_copies(docs, size=5, percent=80)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of the documents' pieces, placed in sequences of 1,024 tokens with each source's share."""
    return pack_documents(docs, default_tokenizer())


STAGES = [
    ("quality", keep_good_text),
    ("toxicity", drop_toxic_text),
    ("near_copies", drop_copies),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the packed pieces."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        folder = new_output_dir(spark, f"corpus-{name}")
        stage(spark, docs, tables_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
