"""Near-duplicate vectors by an exact range join in metric space.

On unit vectors, a least cosine is a greatest distance r.  Pivots partition the
vectors, and the triangle inequality says which cells a vector must visit:

- *Balls* are the vectors within r/2 of a dense pivot.  All of them are linked
  with each other, so they are counted, never paired, however many they are.
  Only vectors within 3r/2 of the pivot can link with a member, and these
  visit the ball.
- All other vectors go to the *cell* of their nearest pivot, and visit each
  cell whose border is at most r away.

Vectors of each length have pivots, balls and cells of their own.

Homes are split into blocks, and visitors stream past a block.  So a task holds
one block and one batch of visitors, and cells join independently.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F

from hackney.llm.components import checkpointed, connected_components
from hackney.llm.vectors import matrix, unit, valid_vectors
from hackney.sources.tables import read_table

_SAMPLE, _MOST_PIVOTS, _BLOCK = 4096, 512, 4096
_ROUNDING = 1e-9


class Pivots(NamedTuple):
    balls: np.ndarray
    cells: np.ndarray
    radius: float


def choose_pivots(sample: np.ndarray, n_cells: int, radius: float) -> Pivots:
    """Ball pivots where the sample is dense, at least r/2 apart, and ``n_cells`` pivots of the other vectors."""
    near = sample @ sample.T >= 1 - (radius / 2) ** 2 / 2
    dense, taken = [], np.zeros(len(sample), dtype=bool)
    for i in np.argsort(-near.sum(axis=1), kind="stable"):
        if near[i].sum() < 2 or len(dense) == _MOST_PIVOTS:
            break
        if not taken[i]:
            dense.append(i)
            taken |= near[i]
    return Pivots(sample[dense], np.concatenate([sample[~taken], sample[taken]])[:max(n_cells, 1)], radius)


def _distances(rows: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * rows @ pivots.T, 0))


def _home(rows: np.ndarray, pivots: Pivots) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each row's unit (balls first, then cells), and its distances to both kinds of pivots."""
    to_cells = _distances(rows, pivots.cells)
    home = len(pivots.balls) + to_cells.argmin(axis=1)
    to_balls = _distances(rows, pivots.balls) if len(pivots.balls) else np.full((len(rows), 1), np.inf)
    inside = to_balls.min(axis=1) <= pivots.radius / 2 - _ROUNDING
    return np.where(inside, to_balls.argmin(axis=1), home), to_balls, to_cells


def _visits(home: np.ndarray, to_balls: np.ndarray, to_cells: np.ndarray, pivots: Pivots) -> tuple[np.ndarray, np.ndarray]:
    """(row, unit) of every unit that a row must visit.

    Of two balls the one with the smaller number is visited.  A cell's border is
    the plane halfway between its pivot and the row's own.
    """
    n_balls, reach = len(pivots.balls), pivots.radius + _ROUNDING
    near = (to_balls <= 1.5 * pivots.radius + _ROUNDING) & (np.arange(to_balls.shape[1]) < home[:, None])
    row, ball = np.nonzero(near)
    free = np.flatnonzero(home >= n_balls)
    own = home[free] - n_balls
    apart = _distances(pivots.cells, pivots.cells)[own]
    to_own = np.take_along_axis(to_cells[free], own[:, None], 1)
    beyond = to_cells[free] ** 2 - to_own**2 > 2 * reach * apart + _ROUNDING
    who, cell = np.nonzero(~beyond)
    return np.concatenate([row, free[who]]), np.concatenate([ball, cell + n_balls])


class Space(NamedTuple):
    """The pivots for vectors of one length, and the number of their first unit."""

    pivots: Pivots
    first: int


def _by_length(batch: pa.RecordBatch, spaces: dict[int, Space]) -> Iterator[tuple[Space, np.ndarray, np.ndarray]]:
    """The space, nodes and directions of a batch's vectors of each length."""
    lengths = pc.list_value_length(batch["embedding"])
    for length in pc.unique(lengths).to_pylist():
        part = batch.filter(pc.equal(lengths, length))
        yield spaces[length], part["vec_id"].to_numpy(), unit(matrix(part["embedding"]))


def _spanning(a: np.ndarray, b: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect the same nodes as all links (a, b) do."""
    root: dict[int, int] = {}

    def top(x: int) -> int:
        while root.setdefault(x, x) != x:
            root[x] = x = root[root[x]]
        return x

    kept = []
    for x, y in zip(a.tolist(), b.tolist()):
        if (p := top(x)) != (q := top(y)):
            root[p] = q
            kept.append((x, y))
    return kept


def _table(links: list[tuple[int, int]], nodes: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    """Rows of links (a, b) and of link counts (a, n)."""
    counted = np.flatnonzero(counts)
    a = [x for x, _ in links] + nodes[counted].tolist()
    return pa.record_batch({"a": pa.array(a, pa.int64()), "b": pa.array([y for _, y in links] + [None] * len(counted), pa.int64()),
                            "n": pa.array([None] * len(links) + counts[counted].tolist(), pa.int64())})


def link_vectors(vectors: DataFrame, least_cosine: float = 0.9) -> DataFrame:
    """(vec_id, n_links, component_id) for every row of ``vectors`` (vec_id, embedding).

    Two vectors are linked when their cosine is at least ``least_cosine``, which
    must lie between 0 and 1.  ``n_links`` counts a row's directly linked other
    rows, and ``component_id`` is the smallest vec_id reachable by links.
    Vectors without a direction (null, zero, or with null or non-finite
    components) link with nothing, and vectors of different lengths don't link
    with each other.  Repeated rows are vectors of their own.
    """
    spark, radius = vectors.sparkSession, float(np.sqrt(2 - 2 * least_cosine))
    rows = checkpointed(vectors.select(F.monotonically_increasing_id().alias("node"), F.col("vec_id").cast("long"), "embedding"))
    valid = valid_vectors(rows.select(F.col("node").alias("vec_id"), "embedding"))
    sizes = valid.groupBy(F.size("embedding").alias("size")).count().orderBy("size").collect()
    if not sizes:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    spaces, balls, first = {}, set(), 0
    for size, count in sizes:
        sample = valid.where(F.size("embedding") == size).orderBy(F.xxhash64("vec_id"), "vec_id").limit(_SAMPLE).toArrow()
        pivots = choose_pivots(unit(matrix(sample["embedding"])), min(-(-count // (2 * _BLOCK)), _MOST_PIVOTS), radius)
        spaces[size] = Space(pivots, first)
        balls.update(range(first, first + len(pivots.balls)))
        first += len(pivots.balls) + len(pivots.cells)
    shared = spark.sparkContext.broadcast(spaces)

    def homes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for space, _, directions in _by_length(batch, shared.value):
                yield pa.record_batch({"unit": pa.array(space.first + _home(directions, space.pivots)[0], pa.int32())})

    counts = {r["unit"]: r["count"] for r in valid.mapInArrow(homes, "unit int").groupBy("unit").count().collect()}
    blocks = {u: -(-n // _BLOCK) for u, n in counts.items()}

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for (pivots, first), node, directions in _by_length(batch, shared.value):
                home, to_balls, to_cells = _home(directions, pivots)
                who, where = _visits(home, to_balls, to_cells, pivots)
                home, where = home + first, where + first
                times = np.array([blocks.get(first + u, 0) for u in range(len(pivots.balls) + len(pivots.cells))])[where - first]
                row = np.concatenate([np.arange(len(home)), np.repeat(who, times)])
                place = np.concatenate([home, np.repeat(where, times)])
                block = np.concatenate([node % np.array([blocks[u] for u in home]), np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)])
                visits = np.arange(len(row)) >= len(home)
                for at in range(0, len(row), 8192):
                    part = slice(at, at + 8192)
                    yield pa.record_batch({"unit": pa.array(place[part], pa.int32()), "block": pa.array(block[part], pa.int32()), "visits": visits[part],
                                           "node": node[row[part]], "direction": pa.array([d.tobytes() for d in directions[row[part]]], pa.binary())})

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, nodes, held, found = None, [], [], None
        for batch in batches:
            place, block, visits, node = (batch[c].to_numpy(zero_copy_only=False) for c in ("unit", "block", "visits", "node"))
            packed = batch["direction"].to_pylist()
            cuts = np.flatnonzero((np.diff(place) != 0) | (np.diff(block) != 0) | (np.diff(visits.astype(int)) != 0)) + 1
            for a, b in zip([0, *cuts], [*cuts, len(batch)] if len(batch) else []):
                directions = np.frombuffer(b"".join(packed[a:b])).reshape(b - a, -1)
                if key != (place[a], block[a]):
                    if found is not None:
                        yield _table([], np.concatenate(nodes), found)
                    key, nodes, held, found = (place[a], block[a]), [], [], None
                if not visits[a]:
                    nodes.append(node[a:b])
                    held.append(directions)
                    continue
                if not held:
                    continue
                own, ball = np.concatenate(nodes), int(key[0]) in balls
                linked = np.concatenate(held) @ directions.T >= least_cosine
                linked &= own[:, None] != node[a:b]
                found = linked.sum(axis=1) + (0 if found is None else found)
                if ball:  # members are all connected, so one link connects a visitor
                    seen = linked.sum(axis=0)
                    yield _table([(int(x), -1 - int(key[0])) for x in node[a:b][seen > 0]], node[a:b], seen)
                else:
                    i, j = np.nonzero(linked)
                    yield _table(_spanning(own[i], node[a:b][j]), own[:0], np.zeros(0, dtype=int))
        if found is not None:
            yield _table([], np.concatenate(nodes), found)

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for (pivots, first), node, directions in _by_length(batch, shared.value):
                home = _home(directions, pivots)[0]
                inside = np.flatnonzero(home < len(pivots.balls))
                node, home = node[inside], home[inside] + first
                others = np.array([counts[u] - 1 for u in home], dtype=int)
                yield _table(list(zip(node.tolist(), (-1 - home).tolist())), node, others)

    schema = "a long, b long, n long"
    dealt = valid.mapInArrow(deal, "unit int, block int, visits boolean, node long, direction binary")
    found = checkpointed(dealt.repartition("unit", "block").sortWithinPartitions("unit", "block", "visits").mapInArrow(join, schema)
                         .unionByName(valid.mapInArrow(members, schema)))
    total = found.where("n IS NOT NULL").groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("n_links"))
    component = connected_components(found.where("b IS NOT NULL").select("a", "b"))
    known = component.join(rows.select("node", "vec_id"), "node")
    smallest = known.groupBy("component").agg(F.min("vec_id").alias("component_id"))
    return (rows.select("node", "vec_id").join(total, "node", "left").join(component.join(smallest, "component").select("node", "component_id"), "node", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")))


def embedding_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and groups of embeddings with a cosine of at least 0.9."""
    return link_vectors(read_table(spark, tables_dir, "embeddings")).withColumn("kept", F.col("vec_id") == F.col("component_id"))
