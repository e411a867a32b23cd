"""Approximate nearest neighbours with vantage-point trees.

Vectors are dealt to shards, and each shard's task builds a vantage-point tree:
a node splits its vectors at the median distance to one of them.  Queries come
to every shard in blocks.  By the triangle inequality the far side of a split
can hold a nearer vector only if the split is closer to the query than its
k-th neighbour so far.  Dividing that radius by ``relax`` skips more; with 1 the
search is exact.  The shards' best are then ranked together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from hackney.llm.vectors import matrix, unit, valid_vectors
from hackney.sources.tables import read_table

_LEAF = 128


class VantageTree:
    """A tree over vectors with ids, searched with many queries at once."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray, k: int) -> None:
        directions = unit(rows)
        keys = np.ascontiguousarray(directions).view(f"V{8 * directions.shape[1]}").ravel()
        _, group = np.unique(keys, return_inverse=True)
        order = np.lexsort((ids, group))
        new_group = np.diff(group[order], prepend=-1) != 0
        new_id = new_group | (np.diff(ids[order], prepend=ids[order[:1]]) != 0)
        place, nth_id = np.arange(len(order)), np.cumsum(new_id)
        first = lambda new: np.maximum.accumulate(np.where(new, place, 0))
        # Of equal vectors only k rows of each of the k + 1 smallest ids can be among the k nearest: one id may be the query's.
        kept = order[(nth_id - nth_id[first(new_group)] <= k) & (place - first(new_id) < k)]
        self.ids, self.rows, self.directions, self.k = ids[kept], rows[kept], directions[kept], k
        self.root = self._build(np.arange(len(kept)), np.random.default_rng(0))

    def _build(self, members: np.ndarray, rng: np.random.Generator):
        if len(members) <= _LEAF:
            return members
        point = self.directions[members[rng.integers(len(members))]]
        away = np.sqrt(np.maximum(2 - 2 * self.directions[members] @ point, 0))
        split = float(np.median(away))
        inside = away <= split
        if inside.all():
            inside = away < split
        if not inside.any():
            return members
        return point, split, self._build(members[inside], rng), self._build(members[~inside], rng)

    def search(self, query_ids: np.ndarray, queries: np.ndarray, relax: float) -> tuple[np.ndarray, np.ndarray]:
        """Places (-1 for none) of each query's k nearest vectors of other ids, and their cosines."""
        directions = unit(queries)
        places = np.full((len(queries), self.k), -1)
        close = np.full((len(queries), self.k), -np.inf)

        def visit(node, who: np.ndarray) -> None:
            if not len(who):
                return
            if isinstance(node, np.ndarray):
                found = np.round(directions[who] @ self.directions[node].T, 13)
                found[query_ids[who, None] == self.ids[node]] = -np.inf
                better = found.max(axis=1) >= close[who, -1]
                who, found = who[better], found[better]
                scores = np.concatenate([close[who], found], axis=1)
                at = np.concatenate([places[who], np.broadcast_to(node, found.shape)], axis=1)
                best = np.lexsort((self.ids[at], -scores), axis=-1)[:, :self.k]
                close[who] = np.take_along_axis(scores, best, 1)
                places[who] = np.where(np.isfinite(close[who]), np.take_along_axis(at, best, 1), -1)
                return
            point, split, inside, outside = node
            gap = np.sqrt(np.maximum(2 - 2 * directions[who] @ point, 0)) - split
            for near, far, mine in ((inside, outside, gap <= 0), (outside, inside, gap > 0)):
                visit(near, who[mine])
                radius = np.sqrt(np.maximum(2 - 2 * np.maximum(close[who[mine], -1], -1), 0))
                visit(far, who[mine][np.abs(gap[mine]) <= radius / relax])

        visit(self.root, np.arange(len(queries)))
        return places, close


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 5, relax: float = 4.0, shard_rows: int = 16384) -> DataFrame:
    """(query_id, rank, vec_id, score) of the ``k`` nearest found for each query, by cosine.

    ``vectors`` and ``queries`` have vec_id and embedding.  A query isn't
    compared with rows of its own vec_id; ties go to the smaller vec_id.  With
    fewer candidates than ``k`` all are returned.  Vectors without a direction
    (null, zero, or with null or non-finite components) take no part, and
    vectors are compared only with others of the same length.  A query row that
    repeats a vec_id is answered once.
    """
    valid = valid_vectors(vectors)
    shards = max(1, -(-valid.count() // shard_rows))
    asked = valid_vectors(queries).dropDuplicates(["vec_id"])
    size, all_shards = F.size("embedding").alias("size"), F.sequence(F.lit(0), F.lit(shards - 1))
    held = valid.select(size, F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int").alias("shard"), F.lit(False).alias("asks"), "vec_id", "embedding")
    sent = asked.select(size, F.explode(all_shards).alias("shard"), F.lit(True).alias("asks"), "vec_id", "embedding")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, held, tree = None, [], None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            for size, shard, asks in dict.fromkeys(zip(*(batch[c].to_pylist() for c in ("size", "shard", "asks")))):
                if (size, shard) != key:
                    key, held, tree = (size, shard), [], None
                part = table.filter((pc.field("size") == size) & (pc.field("shard") == shard) & (pc.field("asks") == asks))
                ids, rows = part["vec_id"].to_numpy(), matrix(part["embedding"])
                if not asks:
                    held.append((ids, rows))
                elif held or tree:
                    if tree is None:
                        tree, held = VantageTree(*(np.concatenate(x) for x in zip(*held)), k), []
                    places, _ = tree.search(ids, rows, relax)
                    who, rank = np.nonzero(places >= 0)
                    found = tree.rows[places[who, rank]]
                    norm = lambda x: np.sqrt((x * x).sum(axis=1))
                    score = (rows[who] * found).sum(axis=1) / (norm(rows[who]) * norm(found))
                    yield pa.record_batch({"query_id": ids[who], "vec_id": tree.ids[places[who, rank]], "score": score})

    found = (held.unionByName(sent).repartition("size", "shard").sortWithinPartitions("size", "shard", "asks")
             .mapInArrow(run, "query_id long, vec_id long, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    return nearest_vectors(vectors, vectors.where("vec_id % 50 = 0"))
