"""Near-duplicate documents by SetSketch registers.

A document's set holds its distinct runs of words.  Its sketch keeps, for each of
many hash functions, the smallest exponential value over the set, truncated to
an exponentially spaced scale.  Sketches of parts merge by their maximum, and
two sets agree in a register about as often as their Jaccard similarity.

Equal sets form one class.  Classes that agree in a whole band of registers
belong to one family.  Within a family the counts of smaller, equal and larger
registers give a joint likelihood of the similarity; pairs for which the wanted
similarity isn't ruled out are verified on their full sets, best first.  Pairs
that verified links connect already need no check.

In a family of many different texts, each text is first compared with the most
central text that it shares a band with.  That connects copies of one text at a
cost in proportion to their number.  Only texts outside the family's largest
cluster are then compared with the others, in blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from hackney.llm.components import checkpointed, connected_components
from hackney.llm.textbytes import mix, split_words, text_slices, word_runs
from hackney.sources.tables import read_table

BANDS, BAND_SIZE = 26, 5
_REGISTERS = BANDS * BAND_SIZE
_BASE, _RATE = 1.02, 20.0
_FACTORS = np.random.default_rng(11).integers(0, 2**32, _REGISTERS, dtype=np.uint32) | np.uint32(1)
#: A similarity is ruled out when its log-likelihood is this far below the best one.
_RULED_OUT = 12.0
_BLOCK = 256


def sketch_registers(minima: np.ndarray) -> np.ndarray:
    """Exponential values of uniform 32-bit minima on the truncated scale; the emptier, the smaller."""
    exponential = -np.log1p(-(minima.astype(np.float64) + 0.5) / 2**32)
    return np.clip(np.floor(1 - np.log(exponential / _RATE) / np.log(_BASE)), 0, 65535).astype(np.uint16)


def _sketches(texts: pa.Array, size: int) -> tuple[np.ndarray, list[bytes], np.ndarray]:
    """Set sizes, 128-bit set identities and registers of a column of texts."""
    runs, first = word_runs(split_words(texts), size)
    filled = np.flatnonzero(np.diff(first))
    minima = np.full((len(texts), _REGISTERS), 2**32 - 1, dtype=np.uint32)
    short = (runs >> np.uint64(32)).astype(np.uint32)
    if len(runs):
        for k in range(_REGISTERS):
            minima[filled, k] = np.minimum.reduceat(short * _FACTORS[k], first[filled])
    text_of = np.repeat(np.arange(len(texts)), np.diff(first))
    order = np.lexsort((runs, text_of))
    text_of, runs = text_of[order], runs[order]
    new = np.ones(len(runs), dtype=bool)
    new[1:] = (runs[1:] != runs[:-1]) | (text_of[1:] != text_of[:-1])
    sizes = np.bincount(text_of[new], minlength=len(texts))
    total = np.zeros((len(texts), 2), dtype=np.uint64)
    np.add.at(total[:, 0], text_of[new], mix(runs[new]))
    np.add.at(total[:, 1], text_of[new], mix(runs[new] ^ np.uint64(0x5DEECE66D)))
    return sizes, [t.tobytes() for t in total], sketch_registers(minima)


def sketch_documents(docs: DataFrame, size: int) -> DataFrame:
    """(doc_id, row_key, n_shingles, set_id, sketch) of every row of ``docs``; ``row_key`` hashes id and text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in text_slices(batch["text"]):
                sizes, ids, registers = _sketches(batch["text"][a:b], size)
                yield pa.record_batch({"doc_id": batch["doc_id"][a:b], "row_key": batch["row_key"][a:b],
                                       "n_shingles": pa.array(sizes, pa.int64()), "set_id": pa.array(ids, pa.binary()),
                                       "sketch": pa.array([r.astype(">u2").tobytes() for r in registers], pa.binary())})

    return _keyed(docs).mapInArrow(run, "doc_id long, row_key long, n_shingles long, set_id binary, sketch binary")


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), F.xxhash64(F.col("doc_id").cast("long"), "text").alias("row_key"), "text")


def not_ruled_out(sketches: np.ndarray, sizes: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs (i < j) whose similarity may reach ``percent``, and its likeliest value, from registers and set sizes."""
    n = len(sketches)
    equal, above = np.zeros((n, n), np.int16), np.zeros((n, n), np.int16)
    for register in sketches.T:
        equal += register[:, None] == register
        above += register[:, None] > register
    share = sizes[:, None] / (sizes[:, None] + sizes)
    possible = np.minimum(sizes[:, None], sizes) * 100 >= percent * np.maximum(sizes[:, None], sizes)
    i, j = np.nonzero(np.triu(possible & (equal > _REGISTERS * (percent / 100 - 0.35)), 1))
    u, same, more = share[i, j], equal[i, j], above[i, j]
    scale = (_BASE - 1) / _BASE
    chance = lambda x: -np.log(1 - np.clip(x, 1e-9, 1) * scale) / np.log(_BASE)
    best, best_at, wanted = np.full(len(i), -np.inf), np.zeros(len(i)), np.full(len(i), -np.inf)
    most = np.minimum(u / (1 - u), (1 - u) / u)
    for similarity in np.append(np.arange(0.3, percent / 100, 0.025), np.linspace(percent / 100, 0.999, 8)):
        s = np.minimum(similarity, most)
        larger, smaller = chance(u - (1 - u) * s), chance(1 - u - u * s)
        fit = more * np.log(larger) + (_REGISTERS - same - more) * np.log(smaller) + same * np.log(np.maximum(1 - larger - smaller, 1e-9))
        best_at = np.where(fit > best, s, best_at)
        best = np.maximum(best, fit)
        if similarity >= percent / 100:
            wanted = np.maximum(wanted, fit)
    keep = wanted >= best - _RULED_OUT
    return i[keep], j[keep], best_at[keep]


def _text_sets(unit: pa.Table, size: int) -> Callable[[int], np.ndarray]:
    """The sorted shingle set of a row's text."""
    texts = unit["text"].combine_chunks()
    texts = texts.chunk(0) if isinstance(texts, pa.ChunkedArray) else texts
    return lambda k: np.unique(word_runs(split_words(texts[k:k + 1]), size)[0])


def _similar(x: np.ndarray, y: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets share at least ``percent`` in a hundred of their union."""
    if len(x) > len(y):
        x, y = y, x
    at = np.searchsorted(y, x)
    common = int((y[np.minimum(at, len(y) - 1)] == x).sum())
    return 100 * common >= percent * (len(x) + len(y) - common)


def _hub_links(hub: int, unit: pa.Table, size: int, percent: int) -> list[tuple[int, int]]:
    """Verified links of the unit's nodes with the hub, which is one of them."""
    nodes, shingles = unit["node"].to_pylist(), _text_sets(unit, size)
    centre = shingles(nodes.index(hub))
    return [(node, hub) for k, node in enumerate(nodes) if node != hub and _similar(shingles(k), centre, percent)]


def _links(unit: pa.Table, size: int, percent: int) -> list[tuple[int, int]]:
    """Verified links that connect the unit's nodes as all its links would; nodes of one cluster are connected already."""
    nodes = unit["node"].to_pylist()
    sketches = np.stack([np.frombuffer(s, ">u2") for s in unit["sketch"].to_pylist()]).astype(np.uint16)
    i, j, likely = not_ruled_out(sketches, unit["n_shingles"].to_numpy().astype(float), percent)
    shingles = cache(_text_sets(unit, size))
    first: dict[int, int] = {}
    root = [first.setdefault(c, k) for k, c in enumerate(unit["cluster"].to_pylist())]

    def top(k: int) -> int:
        while root[k] != k:
            root[k] = k = root[root[k]]
        return k

    links = []
    for k in np.argsort(-likely, kind="stable"):
        a, b = int(i[k]), int(j[k])
        if top(a) != top(b) and _similar(shingles(a), shingles(b), percent):
            root[top(a)] = top(b)
            links.append((nodes[a], nodes[b]))
    return links


def _bands(nodes: DataFrame) -> DataFrame:
    """(node, bucket): a key for each band of registers of every node's sketch."""
    width = 2 * BAND_SIZE
    keys = F.array(*[F.xxhash64(F.lit(b), F.substring("sketch", b * width + 1, width)) for b in range(BANDS)])
    return nodes.select("node", F.explode(keys).alias("bucket"))


def _hubs(nodes: DataFrame) -> DataFrame:
    """(node, hub): for each of ``nodes`` the text of its bands that shares the most bands with others."""
    bands = _bands(nodes)
    shared = bands.join(bands.groupBy("bucket").count(), "bucket").groupBy("node").agg(F.sum("count").alias("shared"), F.collect_list("bucket").alias("buckets"))
    ranked = shared.select("node", "shared", F.explode("buckets").alias("bucket"))
    centres = ranked.groupBy("bucket").agg(F.max(F.struct("shared", "node")).alias("hub"))
    return ranked.join(centres, "bucket").groupBy("node").agg(F.max("hub").alias("hub")).select("node", F.col("hub.node").alias("hub"))


def _star_units(hubs: DataFrame) -> DataFrame:
    """(node, hub, part): every node and, in each part, the hub itself."""
    parts = hubs.groupBy("hub").agg(F.ceil(F.count("*") / _BLOCK).cast("int").alias("parts"))
    spokes = hubs.where("node <> hub").join(parts, "hub").select("node", "hub", F.pmod(F.xxhash64("node", F.lit(7)), F.col("parts")).cast("int").alias("part"))
    return spokes.unionByName(parts.select(F.col("hub").alias("node"), "hub", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")))


def _outside_units(clustered: DataFrame) -> DataFrame:
    """``clustered`` (node, component, cluster) with the ``units`` in which texts outside the largest cluster meet all others."""
    clusters = clustered.groupBy("component", "cluster").agg(F.count("*").alias("n"))
    largest = clusters.groupBy("component").agg(F.max(F.struct("n", "cluster")).alias("largest"), F.sum("n").alias("n"))
    sizes = largest.where("n > largest.n").select(
        "component", F.col("largest.cluster").alias("main"), F.ceil(F.col("largest.n") / _BLOCK).cast("int").alias("inner"),
        F.ceil((F.col("n") - F.col("largest.n")) / _BLOCK).cast("int").alias("outer"))
    inside = F.col("cluster") == F.col("main")
    own = F.pmod(F.xxhash64("node", F.lit(5)), F.when(inside, F.col("inner")).otherwise(F.col("outer"))).cast("int")
    upto = lambda c: F.sequence(F.lit(0), F.col(c) - 1)
    outside = F.concat(F.transform(upto("inner"), lambda k: F.concat_ws("+", F.col("own"), k)),
                       F.transform(F.filter(upto("outer"), lambda k: k != F.col("own")), lambda k: F.concat_ws("-", F.least(k, "own"), F.greatest(k, "own"))))
    return clustered.join(sizes, "component").withColumn("own", own).select(
        "node", "component", "cluster", F.when(inside, F.transform(upto("outer"), lambda k: F.concat_ws("+", k, F.col("own")))).otherwise(outside).alias("units"))


def group_near_copies(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, row_key, n_shingles, component_id, keeper_key) for every row of ``docs`` (doc_id, text).

    Documents are linked when the Jaccard similarity of their sets of
    ``size``-word runs is at least ``percent`` in a hundred.  ``component_id`` is
    the smallest doc_id reachable by links, and ``keeper_key`` the ``row_key`` of
    that document.  A text with fewer words is one
    run; null and empty texts have none and stay alone.  Repeated rows are
    linked like any copies.
    """
    sketched = checkpointed(sketch_documents(docs, size))
    classes = checkpointed(sketched.where("n_shingles > 0").groupBy("set_id").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key")).alias("first"),
        F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch")).withColumn("node", F.col("first.row_key")))
    bands = _bands(classes)
    leaders = bands.groupBy("bucket").agg(F.min("node").alias("b"), F.max("node").alias("other")).where("b <> other")
    families = connected_components(bands.join(leaders, "bucket").select(F.col("node").alias("a"), "b"))

    sizes = families.groupBy("component").agg(F.count("*").alias("n"))
    families = checkpointed(families.join(sizes, "component").join(classes.select("node", "n_shingles", "sketch"), "node"))
    texts = checkpointed(_keyed(docs).withColumnRenamed("row_key", "node").join(families.select("node"), "node").dropDuplicates(["node"]).select("node", "text"))
    small, large = families.where(F.col("n") <= _BLOCK), families.where(F.col("n") > _BLOCK)

    def table(found: list[tuple[int, int]]) -> pa.Table:
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})

    dealt = small.select("node", "component", F.col("node").alias("cluster"), F.array(F.lit("")).alias("units"))
    star_links = None
    if not large.isEmpty():
        stars = _star_units(_hubs(large)).join(texts, "node").groupBy("hub", "part")
        star_links = checkpointed(stars.applyInArrow(lambda key, unit: table(_hub_links(key[0].as_py(), unit, size, percent)), "a long, b long"))
        # A node has one hub at most, and texts with the same hub are connected through it.
        clustered = large.select("node", "component").join(star_links.select(F.col("a").alias("node"), F.col("b").alias("cluster")), "node", "left")
        dealt = dealt.unionByName(_outside_units(clustered.withColumn("cluster", F.coalesce("cluster", "node"))))
    units = (dealt.join(families.select("node", "n_shingles", "sketch"), "node").join(texts, "node")
             .withColumn("unit", F.explode("units")).drop("units").groupBy("component", "unit"))
    links = units.applyInArrow(lambda unit: table(_links(unit, size, percent)), "a long, b long")
    links = links if star_links is None else links.unionByName(star_links)
    linked = connected_components(links)
    labelled = classes.select("set_id", "first", "node").join(linked, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = labelled.groupBy("component").agg(F.min("first").alias("keeper"))
    return (sketched.select("doc_id", "row_key", "n_shingles", "set_id")
            .join(labelled.join(smallest, "component").select("set_id", "keeper"), "set_id", "left")
            .select("doc_id", "row_key", "n_shingles", F.coalesce("keeper.doc_id", "doc_id").alias("component_id"),
                    F.coalesce("keeper.row_key", "row_key").alias("keeper_key")))


def drop_near_copies(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of near copies: that of the smallest doc_id.

    Texts without words are no copies of each other, but a row that repeats
    both doc_id and text is dropped in any case.
    """
    groups = group_near_copies(docs, size, percent)
    kept = groups.where("row_key = keeper_key").select(F.col("row_key").alias("__row_key")).distinct()
    keyed = docs.withColumn("__row_key", F.xxhash64(F.col("doc_id").cast("long"), "text"))
    return keyed.join(kept, "__row_key", "left_semi").dropDuplicates(["__row_key"]).select(*docs.columns)


def near_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 in a hundred of their three-word runs."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return group_near_copies(docs, size=3, percent=85).select(
        "doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))
