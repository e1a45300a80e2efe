"""Nearest neighbours along shifted Hilbert curves, completed to exact results.

Vectors are projected to a few dimensions and ordered along several Hilbert curves, each over
shifted coordinates, so that neighbours parted by one curve meet on another.  Spark sorts
each curve by ranges; every query is compared with the vectors around it, and the best of all
curves are merged.  The distance of a query's last result then bounds what can still be nearer: only
blocks of the curve whose bounding ball reaches into that distance are compared with it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopledger.llm.batches import whole_groups
from shopledger.llm.storage import stored, table

_DIMENSIONS, _BITS = 8, 7


@dataclass(frozen=True)
class Search:
    """``curves`` orderings, ``reach`` neighbours on either side, and the sizes of compared blocks."""

    curves: int = 4
    reach: int = 128
    block: int = 4096
    query_block: int = 1024
    seed: int = 11


def hilbert_keys(cells: np.ndarray, bits: int = _BITS) -> np.ndarray:
    """Place of each row of cell coordinates (below 2**bits) along the Hilbert curve.

    Gray-code method: undo the rotations and reflections of each level, then interleave.
    """
    x = cells.T.astype(np.int64).copy()
    top = 1 << (bits - 1)
    q = top
    while q > 1:
        for i in range(len(x)):
            low = np.where(x[i] & q, 0, (x[0] ^ x[i]) & (q - 1))
            x[0] ^= np.where(x[i] & q, q - 1, low)
            x[i] ^= low
        q >>= 1
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turn, q = np.zeros_like(x[0]), top
    while q > 1:
        turn ^= np.where(x[-1] & q, q - 1, 0)
        q >>= 1
    x ^= turn
    key = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for row in x:
            key = key << 1 | row >> bit & 1
    return key


def nearest(vectors: DataFrame, is_query: Column, k: int = 10, search: Search = Search()) -> DataFrame:
    """The ``k`` vectors with the smallest Euclidean distance to each query.

    ``vectors`` has vec_id and embedding; ``is_query`` picks the queries by vec_id.  Returns query_id,
    rank (from 1), vec_id and score, the distance in double precision; ties go to the smaller vec_id.
    A query is no neighbour of itself; with fewer other vectors than ``k``, all are returned.  Vectors
    that are null, empty, zero or hold a null or non-finite component take no part, nor do those with
    another length than most, or without an id.  A repeated id counts once.
    """
    points = _usable(vectors)
    size, scale = points.agg(F.mode(F.size("v")), F.percentile_approx(
        F.sqrt(F.aggregate("v", F.lit(0.0), lambda a, x: a + x * x) / F.size("v")), 0.5)).first()
    points = points.where(F.size("v") == (size or 0))
    placed = _Curves(size or 1, scale or 1.0, search)
    near = stored(_along_curves(points.withColumn("q", is_query), placed, k, search), "windows")
    bound = stored(_best(near, k).groupBy("query_id").agg(
        F.when(F.count("*") >= k, F.max("score")).otherwise(float("inf")).alias("bound")), "bounds")
    queries = points.where(is_query)
    bounded = queries.join(bound.withColumnRenamed("query_id", "vec_id"), "vec_id", "left") \
        .withColumn("bound", F.coalesce("bound", F.lit(float("inf"))))
    rest = _within_bounds(_in_blocks(points.withColumn("bound", F.lit(0.0)), placed, search.block),
                          _in_blocks(bounded, placed, search.query_block), k)
    return _best(near.union(rest), k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth vector of ``embeddings``."""
    return nearest(table(spark, root, "embeddings"), F.col("vec_id") % 100 == 0)


def _usable(vectors: DataFrame) -> DataFrame:
    v = F.col("embedding").cast("array<double>")
    finite = F.forall(v, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return vectors.where(F.col("vec_id").isNotNull() & finite & F.exists(v, lambda x: x != 0)) \
        .select(F.col("vec_id").cast("bigint").alias("vec_id"), v.alias("v")).dropDuplicates(["vec_id"])


class _Curves:
    """Keys of vectors along each of the shifted curves."""

    def __init__(self, size: int, scale: float, search: Search):
        rng = np.random.default_rng(search.seed)
        spread = rng.standard_normal((search.curves, size, min(_DIMENSIONS, size)))
        self.axes = np.linalg.qr(spread)[0] / scale
        self.shift = rng.random((search.curves, 1, self.axes.shape[2]))

    def key(self, points: np.ndarray, curve: int) -> np.ndarray:
        # most coordinates lie within three deviations; the shift takes up another unit
        unit = (np.clip(points @ self.axes[curve], -3, 3) + 3) / 7 + self.shift[curve] / 7
        return hilbert_keys((unit * (1 << _BITS)).astype(np.int64).clip(0, (1 << _BITS) - 1))


def _matrix(column: pa.Array) -> np.ndarray:
    values = column.flatten().to_numpy()
    return values.reshape(len(column), -1) if len(column) else values.reshape(0, 0)


def _along_curves(points: DataFrame, placed: _Curves, k: int, search: Search) -> DataFrame:
    """For each query the nearest vectors of its window on every curve."""
    def keys(batches):
        for batch in batches:
            v = _matrix(batch["v"])
            for curve in range(search.curves if len(v) else 0):
                yield batch.append_column("curve", pa.repeat(curve, len(v)).cast(pa.int32())) \
                    .append_column("key", pa.array(placed.key(v, curve)))

    def windows(batches):
        for batch in batches:
            v, ids, curve = _matrix(batch["v"]), batch["vec_id"].to_numpy(), batch["curve"].to_numpy()
            for at in np.flatnonzero(batch["q"].to_numpy(zero_copy_only=False)):
                around = np.arange(max(0, at - search.reach), min(len(v), at + search.reach + 1))
                around = around[(around != at) & (curve[around] == curve[at])]
                far = np.sqrt(((v[around] - v[at]) ** 2).sum(1))
                best = np.lexsort((ids[around], far))[:k]
                yield _found(np.repeat(ids[at], len(best)), ids[around[best]], far[best])

    ordered = points.mapInArrow(keys, "vec_id bigint, v array<double>, q boolean, curve int, key bigint") \
        .repartitionByRange("curve", "key", "vec_id").sortWithinPartitions("curve", "key", "vec_id")
    return ordered.mapInArrow(windows, _FOUND).distinct()


_FOUND = "query_id bigint, vec_id bigint, score double"


def _found(query: np.ndarray, ids: np.ndarray, score: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(query), pa.array(ids), pa.array(score)], ["query_id", "vec_id", "score"])


def _best(found: DataFrame, k: int) -> DataFrame:
    nearest_first = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.dropDuplicates(["query_id", "vec_id"]).withColumn("rank", F.row_number().over(nearest_first)) \
        .where(F.col("rank") <= k)


def _in_blocks(points: DataFrame, placed: _Curves, size: int) -> DataFrame:
    """Rows (block, vec_id, v, bound) in blocks of about ``size``; a block's first row has its ball.

    A block is a stretch of the first curve.  Stretches are cut by the number of points alone, however
    many partitions hold them, and a crowded one is dealt into several blocks.
    """
    def cells(batches):
        for batch in batches:
            if len(batch):
                yield batch.append_column("cell", pa.array(placed.key(_matrix(batch["v"]), 0) >> shift))

    def blocks(batches):
        for rows in whole_groups(batches, ["cell", "part"]):
            group = rows["group"].to_numpy()
            borders = np.flatnonzero(np.concatenate(([True], group[1:] != group[:-1], [True])))
            for begin, end in zip(borders[:-1].tolist(), borders[1:].tolist()):
                part = rows[begin:end]
                v = _matrix(part["v"])
                centre = v.mean(0)
                radius = float(np.sqrt(((v - centre) ** 2).sum(1).max()))
                rest = [None] * (len(part) - 1)
                yield pa.RecordBatch.from_arrays(
                    [pa.repeat(part["vec_id"][0], len(part)), part["vec_id"], part["v"], part["bound"],
                     pa.array([centre.tolist(), *rest], pa.list_(pa.float64())), pa.array([radius, *rest], pa.float64())],
                    ["block", "vec_id", "v", "bound", "centre", "radius"])

    key_bits = placed.axes.shape[2] * _BITS
    shift = key_bits - min(key_bits, (points.count() // size).bit_length())
    in_cells = points.select("vec_id", "v", "bound").mapInArrow(
        cells, "vec_id bigint, v array<double>, bound double, cell bigint")
    parts = in_cells.groupBy("cell").agg(F.ceil(F.count("*") / size).alias("parts"))
    dealt = in_cells.join(parts, "cell").withColumn("part", F.pmod(F.xxhash64("vec_id"), "parts")).drop("parts") \
        .repartition("cell", "part").sortWithinPartitions("cell", "part", "vec_id")
    return stored(dealt.mapInArrow(blocks, "block bigint, vec_id bigint, v array<double>, bound double, "
                                           "centre array<double>, radius double"), "vector-blocks")


def _within_bounds(candidates: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Vectors at most as far from a query as its bound, from all blocks that reach that near."""
    lanes = 64  # spreads the comparison of balls; each query ball visits every lane
    balls = candidates.where("centre is not null").select("block", "centre", "radius") \
        .withColumn("lane", F.pmod(F.xxhash64("block"), F.lit(lanes)).cast("int"))
    asked = queries.groupBy(F.col("block").alias("q_block")).agg(
        F.max("bound").alias("bound"), F.max("centre").alias("q_centre"), F.max("radius").alias("q_radius")) \
        .withColumn("lane", F.explode(F.sequence(F.lit(0), F.lit(lanes - 1))))
    apart = F.sqrt(F.aggregate(F.zip_with("centre", "q_centre", lambda a, b: (a - b) * (a - b)),
                               F.lit(0.0), lambda a, x: a + x))
    pairs = stored(balls.join(asked, "lane").where(apart - F.col("radius") - F.col("q_radius") <= F.col("bound") + 1e-9)
                   .select("block", "q_block"), "block-pairs")
    rows = candidates.select("block", "vec_id", "v", "bound", F.lit(False).alias("q")).join(pairs, "block").unionByName(
        queries.select(F.col("block").alias("q_block"), "vec_id", "v", "bound", F.lit(True).alias("q")).join(pairs, "q_block"))

    def compare(batches):
        for batch in whole_groups(batches, ["q_block", "block"]):
            group, is_query = batch["group"].to_numpy(), batch["q"].to_numpy(zero_copy_only=False)
            ids, bound, v = batch["vec_id"].to_numpy(), batch["bound"].to_numpy(), _matrix(batch["v"])
            for g in range(group[-1] + 1):
                begin, end = np.searchsorted(group, [g, g + 1])
                rows_ = np.arange(begin, end)
                asked_, others = rows_[is_query[begin:end]], rows_[~is_query[begin:end]]
                yield from _nearer(ids, bound, v, asked_, others, k)

    return rows.select("q_block", "block", "q", "vec_id", "v", "bound").repartition("q_block", "block") \
        .sortWithinPartitions("q_block", "block").mapInArrow(compare, _FOUND)


def _nearer(ids: np.ndarray, bound: np.ndarray, v: np.ndarray, asked: np.ndarray, others: np.ndarray, k: int):
    square = (v[others] ** 2).sum(1)
    for begin in range(0, len(asked), 256):
        part = asked[begin:begin + 256]
        own = (v[part] ** 2).sum(1)[:, None]
        rough = own + square - 2 * v[part] @ v[others].T
        fits = rough <= bound[part, None] ** 2 + 1e-9 * (own + square)
        for at, row in zip(part, fits):
            near = others[row]
            near = near[ids[near] != ids[at]]
            far = np.sqrt(((v[near] - v[at]) ** 2).sum(1))
            best = np.lexsort((ids[near], far))[:k]
            yield _found(np.repeat(ids[at], len(best)), ids[near[best]], far[best])
