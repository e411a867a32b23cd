"""Packing of tokenized documents into training sequences with a controlled mixture.

Each source has a queue of documents.  Deficit round-robin serves them: a source
earns credit at its target rate, its next document is served once the credit covers
all that it has served before, and what a document overdraws is carried on until
credit has caught up.  So every window of sequences holds each source's target
share, but for the rest of one turn.  Long documents are served in several turns.

Credit grows evenly.  So the time at which a turn is due follows from the tokens
before it in its source and from the source's rate, and no loop has to visit the
sources: turns are sorted by that time over the whole cluster, and a running sum of
their tokens gives their places.  Only counts are sorted; the tokens are moved once,
to meet their places.  Any number of sources gets its share this way.
"""

from __future__ import annotations

import json
import os
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from hackney.llm.bpe_automaton import byte_symbols
from hackney.llm.components import checkpointed
from hackney.llm.textbytes import text_slices
from hackney.sources.tables import read_table

_KEPT_BYTES = 1 << 26
#: Longer stretches without a blank aren't remembered; an entry takes about so many bytes besides its text.
_LONG_CHUNK, _ENTRY_BYTES = 256, 150
_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space next to a blank, or at the end: the blank may then not begin a word.
_LOOSE_BLANK = re.compile(r"\s | \s|\s\Z")


class ByteLevelEncoder:
    """Ids of texts under a byte-level vocabulary; remembers the ids of chunks between single blanks."""

    def __init__(self, definition: str) -> None:
        spec = json.loads(definition)
        byte_of = {c: b for b, c in enumerate(byte_symbols())}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {bytes(byte_of[c] for c in t): i for t, i in spec["model"]["vocab"].items() if t not in self.special}
        self.encoding = tiktoken.Encoding("byte-level", pat_str=_PATTERN, mergeable_ranks=ranks, special_tokens=self.special)
        self.width = np.uint16 if self.encoding.max_token_value < 1 << 16 else np.uint32
        self.chunks: dict[str, bytes] = {}
        self.kept = 0

    def _ids(self, text: str) -> bytes:
        return np.array(self.encoding.encode(text, allowed_special="all"), dtype=self.width).tobytes()

    def encode(self, text: str) -> bytes:
        if _LOOSE_BLANK.search(text) or any(s in text for s in self.special):
            return self._ids(text)
        first, *others = text.split(" ")
        if self.kept > _KEPT_BYTES:
            self.chunks.clear()
            self.kept = 0
        known, out = self.chunks, [self._ids(first)]
        for chunk in others:
            ids = known.get(chunk)
            if ids is None:
                ids = self._ids(" " + chunk)
                if len(chunk) < _LONG_CHUNK:
                    known[chunk] = ids
                    self.kept += _ENTRY_BYTES + 4 * len(chunk)
            out.append(ids)
        return b"".join(out)


@lru_cache(maxsize=1)
def load_encoder(definition: str) -> ByteLevelEncoder:
    """A worker process keeps the encoder and its known chunks for later tasks."""
    return ByteLevelEncoder(definition)


def due_places(turns: DataFrame) -> DataFrame:
    """``turns`` (task, row, source, begin, at, n, rate) as (task, row, at, n, place), in the order in which they are due.

    ``begin`` counts the source's tokens before a turn, and ``place`` all tokens.
    The sorted turns are checkpointed, so that parts and their sums stay as they are.
    """
    order = ["due", "source", "begin"]
    due = turns.withColumn("due", F.col("begin") / F.col("rate")).repartitionByRange(*order).withColumn("part", F.spark_partition_id())
    due = checkpointed(due.select("task", "row", "at", "n", "part", *order))
    parts = due.groupBy("part").agg(F.sum("n").alias("held"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per part of the sorted turns.
    parts = F.broadcast(parts.select("part", F.coalesce(F.sum("held").over(before), F.lit(0)).alias("earlier")))
    inside = Window.partitionBy("part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return due.join(parts, "part").select("task", "row", "at", "n", (F.col("earlier") + F.coalesce(F.sum("n").over(inside), F.lit(0))).alias("place"))


def pack_documents(docs: DataFrame, tokenizer_json: str, end_id: int = 0, length: int = 1024, turn: int = 8192,
                   weights: dict[str, float] | None = None) -> DataFrame:
    """Pieces of documents placed in sequences of at most ``length`` tokens.

    ``docs`` has doc_id, text and source; every document is followed by
    ``end_id``.  Returns one row per piece: doc_id, source, start, length, ids
    (little-endian unsigned 32-bit), doc_tokens, sequence_id and offset.  Only the
    last sequence may need padding.
    ``weights`` gives the sources' target proportions (1 for others); by default
    they are the sources' shares of all tokens, so every queue lasts to the end.
    A source without tokens left leaves its share to the others.  Documents of
    more than ``turn`` tokens are served in several turns.

    Null and empty texts consist of ``end_id`` alone.  Null and empty sources
    share a queue.  Repeated rows are packed each.  Without documents there are no
    pieces.
    """
    if weights and min(weights.values()) <= 0:
        raise ValueError("weights must be positive")
    spark = docs.sparkSession
    with open(tokenizer_json, encoding="utf-8") as f:
        definition = spark.sparkContext.broadcast(f.read())

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task, row, ahead = load_encoder(definition.value), TaskContext.get().partitionId(), 0, defaultdict(int)
        end = np.array([end_id], dtype=encoder.width).tobytes()
        for batch in batches:
            for a, b in text_slices(batch["text"]):
                rows = batch.slice(a, b - a)
                ids = [encoder.encode(t or "") + end for t in rows["text"].to_pylist()]
                counts, starts = [len(i) // len(end) for i in ids], []
                for source, n in zip(rows["source"].to_pylist(), counts):
                    starts.append(ahead[source])
                    ahead[source] += n
                yield pa.record_batch({"doc_id": rows["doc_id"], "source": rows["source"], "task": pa.array([task] * len(ids), pa.int32()),
                                       "row": pa.array(range(row, row + len(ids)), pa.int64()), "ahead": pa.array(starts, pa.int64()),
                                       "n_tokens": pa.array(counts, pa.int64()), "ids": pa.array(ids, pa.binary())})
                row += len(ids)

    tokens = checkpointed(docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("source").cast("string"), F.lit("")).alias("source"), "text")
                          .mapInArrow(tokenize, "doc_id long, source string, task int, row long, ahead long, n_tokens long, ids binary"))
    held = tokens.groupBy("source", "task").agg(F.sum("n_tokens").alias("held"))
    earlier = Window.partitionBy("source").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    rate = F.sum("held").over(Window.partitionBy("source")).cast("double")
    if weights is not None:
        # As many rows as the caller has named.
        named = F.broadcast(spark.createDataFrame(list(weights.items()), "source string, weight double"))
        held, rate = held.join(named, "source", "left"), F.coalesce("weight", F.lit(1.0))
    queues = held.select("source", "task", F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("earlier"), rate.alias("rate"))
    turns = (tokens.select("source", "task", "row", "ahead", "n_tokens").join(queues, ["source", "task"])
             .withColumn("at", F.explode(F.sequence(F.lit(0), F.col("n_tokens") - 1, F.lit(turn))))
             .select("task", "row", "source", "at", "rate", (F.col("earlier") + F.col("ahead") + F.col("at")).alias("begin"),
                     F.least(F.col("n_tokens") - F.col("at"), F.lit(turn)).alias("n")))
    places = due_places(turns).groupBy("task", "row").agg(F.sort_array(F.collect_list(F.struct("at", "n", "place"))).alias("turns"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, ids, size = [], [], 0
            for row in batch.to_pylist():
                data = np.frombuffer(row["ids"], np.dtype(f"<u{len(row['ids']) // row['n_tokens']}")).astype("<u4")
                for served in row["turns"]:
                    at, left, where = served["at"], served["n"], served["place"]
                    while left > 0:
                        n = min(left, length - where % length)
                        rows.append((row["doc_id"], row["source"], at, n, len(data), where // length, where % length))
                        ids.append(data[at:at + n].tobytes())
                        at, where, left, size = at + n, where + n, left - n, size + 4 * n
                if size > 1 << 23:
                    yield _pieces(rows, ids)
                    rows, ids, size = [], [], 0
            if rows:
                yield _pieces(rows, ids)

    return (tokens.select("task", "row", "doc_id", "source", "n_tokens", "ids").join(places, ["task", "row"]).drop("task", "row")
            .mapInArrow(cut, "doc_id long, source string, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"))


def _pieces(rows: list[tuple], ids: list[bytes]) -> pa.RecordBatch:
    names = ["doc_id", "source", "start", "length", "doc_tokens", "sequence_id", "offset"]
    types = [pa.int64(), pa.string()] + [pa.int64()] * 5
    columns = [pa.array(c, t) for c, t in zip(zip(*rows), types)]
    return pa.RecordBatch.from_arrays([*columns, pa.array(ids, pa.binary())], names=[*names, "ids"])


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Places and checksums of all documents' pieces in sequences of 1,024 tokens."""
    return digest_pieces(pack_documents(read_table(spark, tables_dir, "documents"), default_tokenizer(tokenizer_dir)))


def default_tokenizer(tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def digest_pieces(pieces: DataFrame) -> DataFrame:
    """Pieces with the crc32 of their ids in place of the ids."""
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "source")
