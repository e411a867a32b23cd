"""Which sources of a language write alike, and which terms set a source apart.

A source's term frequencies are smoothed and held as whole billionths, so all
results are exact.  Two sources differ by the sum of ``(p - q)² / (p + q)`` over
the terms that the language keeps.

Every source has sorted (term id, count) arrays, one per block of terms.  A task
gets the arrays of two bundles of sources and merges each unordered pair once: the
shorter array's ids are searched in the longer one, which prices the terms that
both have, those that one has, and those that neither has.  The result counts in
both directions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from hackney.llm.components import checkpointed
from hackney.llm.textbytes import LOWER_ASCII, text_bytes, text_slices
from hackney.sources.tables import read_table

BILLION = 1_000_000_000
_SLICE_BYTES = 1 << 23
_BLOCK_TERMS = 8192
_BUNDLE = 32

_IS_TERM = np.zeros(256, bool)
_IS_TERM[65:91] = _IS_TERM[97:123] = _IS_TERM[128:] = True


def _codes(column: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """A number for each entry, and the different entries by number."""
    known = column.dictionary_encode()
    return known.indices.to_numpy().astype(np.int64), known.dictionary


def _cut_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Text and term number of every term occurrence, and the terms."""
    data, bounds = text_bytes(texts)
    data = LOWER_ASCII[data]
    inside = np.concatenate([[False], _IS_TERM[data], [False]])
    head = np.zeros(len(data) + 1, bool)
    head[bounds] = True
    starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | head[:-1]))
    kept = np.concatenate([[0], np.cumsum(inside[1:-1])])
    offsets = np.append(kept[starts], kept[-1])
    terms = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(data[inside[1:-1]]))
    number, known = _codes(terms)
    return np.searchsorted(bounds, starts, "right") - 1, number, known


def count_terms(docs: DataFrame) -> DataFrame:
    """(lang, source, term, count, docs) of every term of ``docs``; null columns count as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in text_slices(batch["text"], _SLICE_BYTES):
                rows = batch.slice(a, b - a)
                text, term, terms = _cut_terms(rows["text"])
                width = max(len(terms), 1)
                seen, times = np.unique(text * width + term, return_counts=True)
                (lang, langs), (source, sources) = _codes(rows["lang"]), _codes(rows["source"])
                text, term = np.divmod(seen, width)
                group = (lang * len(sources) + source)[text] * width + term
                found, place = np.unique(group, return_inverse=True)
                group, term = np.divmod(found, width)
                yield pa.record_batch({
                    "lang": langs.take(pa.array(group // max(len(sources), 1))), "source": sources.take(pa.array(group % max(len(sources), 1))),
                    "term": terms.take(pa.array(term)).cast(pa.string()),
                    "count": pa.array(np.bincount(place, times, len(found)).astype(np.int64)), "docs": pa.array(np.bincount(place, minlength=len(found)))})

    filled = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    return (filled.mapInArrow(run, "lang string, source string, term string, count long, docs long")
            .groupBy("lang", "source", "term").agg(F.sum("count").alias("count"), F.sum("docs").alias("docs")))


def billionths(part: Column, whole: Column) -> Column:
    """``part / whole`` in whole billionths, rounded down, for ``part`` <= ``whole``; three digits at a time, so nothing overflows."""
    share, rest = F.lit(0), part
    for _ in range(3):
        share = share * 1000 + F.call_function("div", rest * 1000, whole)
        rest = (rest * 1000) % whole
    return share


def shares(counts: np.ndarray, total: int, terms: int) -> np.ndarray:
    """Smoothed frequencies of terms with these counts, in billionths and at least 1."""
    whole, rest, share = max(total + 2 * terms, 1), counts + 2, np.zeros(len(counts), np.int64)
    for _ in range(3):
        more, rest = np.divmod(rest * 1000, whole)
        share = share * 1000 + more
    return share + 1


def difference(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


class SourceTerms:
    """A source's sorted term ids in one block, with their smoothed frequencies and that of an absent term."""

    def __init__(self, ids: np.ndarray, counts: np.ndarray, total: int, terms: int) -> None:
        self.ids = ids
        frequency = shares(np.append(counts, 0), total, terms)
        self.present, self.absent = frequency[:-1], frequency[-1]

    def distance(self, other: "SourceTerms", block_terms: int) -> int:
        """The sum of differences over all terms of the block."""
        short, long = (self, other) if len(self.ids) <= len(other.ids) else (other, self)
        at = np.searchsorted(long.ids, short.ids)
        both = np.zeros(len(at), bool)
        inside = at < len(long.ids)
        both[inside] = long.ids[at[inside]] == short.ids[inside]
        only = np.ones(len(long.ids), bool)
        only[at[both]] = False
        shared = difference(short.present[both], long.present[at[both]]).sum()
        one_sided = difference(short.present[~both], long.absent).sum() + difference(long.present[only], short.absent).sum()
        neither = block_terms - len(short.ids) - int(only.sum())
        return int(shared + one_sided + neither * difference(short.absent, long.absent))


def _merge_pairs(task: tuple, rows: pa.Table) -> pa.Table:
    """Distances of the source pairs that fall to a task: across its two bundles, or within one."""
    lang, _, low, high = (k.as_py() for k in task)
    sources, bundles = rows["source"].to_pylist(), rows["bundle"].to_pylist()
    totals, terms, block_terms = (rows[c].to_pylist() for c in ("total", "terms", "block_terms"))
    held = []
    for entries, total, n in zip(rows["entries"], totals, terms):
        pairs = entries.values
        ids, counts = (pairs.field(k).to_numpy().astype(np.int64) if pairs is not None else np.zeros(0, np.int64) for k in ("term_id", "count"))
        held.append(SourceTerms(ids, counts, total, n))
    found = [(sources[i], sources[j], held[i].distance(held[j], block_terms[i])) for i in range(len(held)) for j in range(len(held))
             if (bundles[i], bundles[j]) == (low, high) and (low != high or sources[i] < sources[j])]
    a, b, value = zip(*found) if found else ([], [], [])
    return pa.table({"lang": pa.array([lang] * len(a), pa.string()), "a": pa.array(a, pa.string()), "b": pa.array(b, pa.string()), "value": pa.array(value, pa.int64())})


def source_divergence(docs: DataFrame, min_docs: int = 10, top_terms: int = 10) -> DataFrame:
    """(lang, source, part, item, value, rank) for every source of every language in ``docs`` (text, lang, source).

    Part ``pair`` ranks the language's other sources by their difference from the
    source, part ``term`` the ``top_terms`` terms that the source uses more than
    its language does.  A language keeps the terms that at least ``min_docs`` of
    its documents contain; without any, sources differ by 0.

    Null texts, languages and sources count as empty, and repeated rows count each.
    A source without terms is compared too.  A table without rows gives none.
    """
    counts = checkpointed(count_terms(docs))
    kept = counts.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("count").alias("lang_count")).where(F.col("docs") >= min_docs)
    kept = checkpointed(kept.withColumn("term_id", F.monotonically_increasing_id()).drop("docs"))
    langs = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_count").alias("lang_total")).withColumn(
        "blocks", F.ceil(F.col("terms") / _BLOCK_TERMS).cast("long"))
    kept = kept.join(langs, "lang").withColumn("block", F.pmod(F.xxhash64("term_id"), "blocks"))
    entries = checkpointed(counts.drop("docs").join(kept, ["lang", "term"]))

    sources = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")]).distinct()
    bundles = sources.groupBy("lang").agg(F.ceil(F.count("*") / _BUNDLE).cast("long").alias("bundles"))
    totals = entries.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    sources = checkpointed(sources.join(totals, ["lang", "source"], "left").join(bundles, "lang").join(langs.select("lang", "terms"), "lang", "left")
                           .select("lang", "source", "bundles", F.pmod(F.xxhash64("source"), "bundles").alias("bundle"),
                                   F.coalesce("total", F.lit(0)).alias("total"), F.coalesce("terms", F.lit(0)).alias("terms")))

    arrays = entries.groupBy("lang", "source", "block").agg(F.sort_array(F.collect_list(F.struct("term_id", "count"))).alias("entries"))
    blocks = kept.groupBy("lang", "block").agg(F.count("*").alias("block_terms"))
    every = (sources.join(blocks, "lang", "left").select("*", F.sequence(F.lit(0), F.col("bundles") - 1).alias("others"))
             .withColumn("block", F.coalesce("block", F.lit(0))).withColumn("block_terms", F.coalesce("block_terms", F.lit(0))))
    tasks = (every.join(arrays, ["lang", "source", "block"], "left").withColumn("other", F.explode("others"))
             .select("lang", "block", F.least("bundle", "other").alias("low"), F.greatest("bundle", "other").alias("high"),
                     "source", "bundle", "total", "terms", "block_terms", "entries"))
    merged = (tasks.groupBy("lang", "block", "low", "high").applyInArrow(_merge_pairs, "lang string, a string, b string, value long")
              .groupBy("lang", "a", "b").agg(F.sum("value").alias("value")))
    ways = F.explode(F.array(F.struct(F.col("a").alias("source"), F.col("b").alias("item")), F.struct(F.col("b").alias("source"), F.col("a").alias("item"))))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = merged.select("lang", "value", ways.alias("way")).select("lang", "way.*", "value").withColumn("rank", F.row_number().over(order))

    p = billionths(F.col("count") + 2, F.col("total") + 2 * F.col("terms")) + 1
    q = billionths(F.col("lang_count") + 2, F.col("lang_total") + 2 * F.col("terms")) + 1
    terms = (entries.join(sources.select("lang", "source", "total"), ["lang", "source"]).select("lang", "source", F.col("term").alias("item"), p.alias("p"), q.alias("q"))
             .where("p > q").select("lang", "source", "item", F.expr("(p - q) * (p - q) div (p + q)").alias("value"))
             .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top_terms))
    return pairs.withColumn("part", F.lit("pair")).unionByName(terms.withColumn("part", F.lit("term"))).select(
        "lang", "source", "part", "item", "value", "rank")


def document_source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Differences between all sources of each language of the documents, and each source's ten typical terms."""
    return source_divergence(read_table(spark, tables_dir, "documents"))
