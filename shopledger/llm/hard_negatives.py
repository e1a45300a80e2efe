"""Hard negatives: vectors of other labels that are nearly as close to an anchor as its own kind.

Scores are inner products.  With one more coordinate that gives all vectors the same length, a higher score
is a smaller distance, so a window of scores is a ring around the anchor and the triangle inequality holds.
A multiway tree cuts the vectors up: a node's split points divide its vectors by which of them is
nearest, and for every split point the node keeps how near and how far the vectors of each of its siblings lie.
A sibling whose range cannot meet an anchor's ring is left out with all below it.  The leaves that remain
are compared whole, so results are exact whatever the tree looks like.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopledger.llm.batches import whole_groups
from shopledger.llm.storage import stored


@dataclass(frozen=True)
class Mining:
    """What to look for, and how the tree is cut."""

    positives: int = 5
    negatives: int = 10
    low_pct: int = 30         # of the positive's score, which a negative must reach
    high_pct: int = 90        # and must not exceed
    sample: int = 2048        # vectors that the tree's split points are chosen from
    fanout: int = 6
    levels: int = 2
    leaf_part: int = 2048     # vectors of one leaf compared at a time, about
    anchor_block: int = 512   # anchors compared with them


#: Fixed-point units of a component, and the magnitude from which scores might not fit into 64 bits.
UNITS, _TOO_LARGE = 256, 2**20
_FOUND = "anchor_id bigint, slot int, vec_id bigint, score bigint"


class SplitTree:
    """Split points by level and node; child ``j`` of node ``n`` is node ``n * fanout + j`` of the next level."""

    def __init__(self, sample: np.ndarray, fanout: int, levels: int):
        self.fanout, self.levels = fanout, levels
        self.points = {(0, 0): _far_apart(sample, fanout)}
        nodes = np.zeros(len(sample), np.int64)
        for level in range(levels - 1):
            nodes = nodes * fanout + self._choices(sample, level, nodes)
            for (_, node), points in [at for at in self.points.items() if at[0][0] == level]:
                for child in range(node * fanout, node * fanout + len(points)):
                    members = sample[nodes == child]
                    self.points[level + 1, child] = _far_apart(members, fanout) if len(members) else \
                        points[child % fanout:][:1]
        self.near = {at: np.full((fanout, fanout), np.inf) for at in self.points}
        self.far = {at: np.full((fanout, fanout), -np.inf) for at in self.points}

    def _choices(self, x: np.ndarray, level: int, nodes: np.ndarray) -> np.ndarray:
        out = np.zeros(len(x), np.int64)
        for node in np.unique(nodes).tolist():
            rows = np.flatnonzero(nodes == node)
            out[rows] = np.argmin(_distances(x[rows], self.points[level, node]), 1)
        return out

    def leaves(self, x: np.ndarray) -> np.ndarray:
        """The leaf of each vector."""
        nodes = np.zeros(len(x), np.int64)
        for level in range(self.levels):
            nodes = nodes * self.fanout + self._choices(x, level, nodes)
        return nodes

    def ranges(self, x: np.ndarray, leaves: np.ndarray) -> Iterator[tuple[int, int, int, int, float, float]]:
        """(level, node, split point, child, nearest, farthest) over the vectors ``x`` of the given leaves."""
        for level in range(self.levels):
            child = leaves // self.fanout ** (self.levels - level - 1)
            for at in np.unique(child).tolist():
                node, j = divmod(at, self.fanout)
                apart = _distances(x[child == at], self.points[level, node])
                for i, (near, far) in enumerate(zip(apart.min(0).tolist(), apart.max(0).tolist())):
                    yield level, node, i, j, near, far

    def meets(self, anchors: np.ndarray, inner: np.ndarray, outer: np.ndarray) -> np.ndarray:
        """Which leaves may hold a vector between ``inner`` and ``outer`` from each anchor."""
        alive = np.ones((len(anchors), 1), bool)
        slack = 1e-9 * (1 + outer[:, None])
        for level in range(self.levels):
            below = np.zeros((len(anchors), self.fanout ** (level + 1)), bool)
            for node in range(self.fanout ** level):
                if (level, node) not in self.points or not alive[:, node].any():
                    continue
                apart = _distances(anchors, self.points[level, node])
                near, far = self.near[level, node], self.far[level, node]
                for j in range(self.fanout):
                    fits = alive[:, node, None] & (near[:apart.shape[1], j] <= apart + outer[:, None] + slack) \
                        & (far[:apart.shape[1], j] >= np.maximum(apart - outer[:, None], inner[:, None] - apart) - slack)
                    below[:, node * self.fanout + j] = fits.all(1)
            alive = below
        return alive


def _distances(x: np.ndarray, points: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum((x ** 2).sum(1)[:, None] + (points ** 2).sum(1) - 2 * x @ points.T, 0))


def _far_apart(x: np.ndarray, n: int) -> np.ndarray:
    """Up to ``n`` of the rows, each as far as possible from those before."""
    chosen, apart = [0], _distances(x, x[:1])[:, 0]
    while len(chosen) < n and apart.max() > 0:
        chosen.append(int(apart.argmax()))
        apart = np.minimum(apart, _distances(x, x[chosen[-1:]])[:, 0])
    return x[chosen]


@dataclass
class _Index:
    """The tree with the sample it was grown from; its size does not depend on the number of vectors."""

    tree: SplitTree
    length: float        # that the further coordinate gives every vector, squared
    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray

    def lengthened(self, v: np.ndarray) -> np.ndarray:
        return np.column_stack((v, np.sqrt(np.maximum(self.length - (v ** 2).sum(1), 0))))

    def leaves_for(self, v: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Which leaves may hold scores from ``low`` to ``high`` with the anchors ``v``."""
        whole = (v ** 2).sum(1) + self.length
        inner, outer = (np.sqrt(np.maximum(whole - 2 * s, 0)) for s in (np.minimum(high, whole), low))
        return self.tree.meets(np.column_stack((v, np.zeros(len(v)))), inner, outer)


def hard_negatives(vectors: DataFrame, is_anchor: Column, mining: Mining = Mining()) -> DataFrame:
    """The best negatives of every anchor and each of its positives.

    ``vectors`` has vec_id, embedding and label; ``is_anchor`` picks the anchors by vec_id.  A component counts
    in whole units of 1/256, rounded down, so scores are whole numbers; higher ones come first, ties by smaller vec_id.
    An anchor's positives are the first vectors of its label; negatives have another label and a score within
    ``low_pct`` to ``high_pct`` per cent of the positive's.  Returns anchor_id, positive_id, rank (from 1),
    negative_id, positive_score and negative_score; pairs without a negative have no row.

    Rows take no part without an id, label or vector, with a null or non-finite component or one beyond a million,
    or if their vector is of another length than most.  Of rows that repeat an id, that with the smallest label and vector
    counts.  Other columns are not read.
    """
    points = _usable(vectors)
    index = _fitted(points, mining)
    if index is None:
        return vectors.sparkSession.createDataFrame(
            [], "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, "
                "negative_score bigint")
    placed = stored(points.mapInArrow(lambda batches: _placed(batches, index),
                                      "vec_id bigint, label bigint, v array<bigint>, leaf int"), "placed-vectors")
    _measure(placed, index)
    anchors = stored(placed.where(is_anchor).mapInArrow(
        lambda batches: _first_windows(batches, index, mining),
        "anchor_id bigint, label bigint, v array<bigint>, leaf int, low array<bigint>, high array<bigint>"), "anchors")
    order = [F.col("score").desc(), F.col("vec_id")]
    found = _compared(anchors, placed, index, mining, True).withColumn(
        "rank", F.row_number().over(Window.partitionBy("anchor_id").orderBy(*order)))
    positives = stored(found.where(F.col("rank") <= mining.positives), "positives")
    windows = positives.where("score >= 0").groupBy("anchor_id").agg(F.array_sort(F.collect_list(F.struct(
        "rank", F.expr(f"(score * {mining.low_pct} + 99) div 100").alias("low"),
        F.expr(f"score * {mining.high_pct} div 100").alias("high")))).alias("w"))
    asked = stored(anchors.drop("low", "high").join(windows, "anchor_id").select(
        "anchor_id", "label", "v", "leaf", F.col("w.low").alias("low"), F.col("w.high").alias("high")), "asked")
    negatives = _compared(asked, placed, index, mining, False).withColumn(
        "rank", F.row_number().over(Window.partitionBy("anchor_id", "slot").orderBy(*order)).cast("int")) \
        .where(F.col("rank") <= mining.negatives)
    return negatives.join(positives.select("anchor_id", (F.col("rank") - 1).alias("slot"),
                                           F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")),
                          ["anchor_id", "slot"]) \
        .select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
                F.col("score").alias("negative_score"))


def _usable(vectors: DataFrame) -> DataFrame:
    v = F.col("embedding").cast("array<double>")
    fits = F.forall(v, lambda x: F.coalesce(F.abs(x) < _TOO_LARGE, F.lit(False)))
    points = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & fits & (F.size(v) > 0)) \
        .groupBy(F.col("vec_id").cast("bigint").alias("vec_id")).agg(F.min(F.struct(
            F.col("label").cast("bigint").alias("label"),
            F.transform(v, lambda x: F.floor(x * UNITS)).alias("v"))).alias("p"))
    points = stored(points.select("vec_id", "p.*"), "usable-vectors")
    size = points.agg(F.mode(F.size("v"), True)).first()[0]
    return points.where(F.size("v") == (size or 0))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1).astype(float) if len(column) else np.zeros((0, 1))


def _fitted(points: DataFrame, mining: Mining) -> _Index | None:
    sample = points.orderBy(F.xxhash64("vec_id"), "vec_id").limit(mining.sample).toArrow().combine_chunks()
    if not len(sample):
        return None
    length = float(points.agg(F.max(F.aggregate("v", F.lit(0.0), lambda a, x: a + x * x))).first()[0])
    v = _matrix(sample["v"].combine_chunks())
    index = _Index(None, length, sample["vec_id"].to_numpy(), sample["label"].to_numpy(), v)
    index.tree = SplitTree(index.lengthened(v), mining.fanout, mining.levels)
    return index


def _placed(batches: Iterator[pa.RecordBatch], index: _Index) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        leaves = index.tree.leaves(index.lengthened(_matrix(batch["v"]))) if len(batch) else np.zeros(0)
        yield batch.append_column("leaf", pa.array(leaves.astype(np.int32)))


def _measure(placed: DataFrame, index: _Index) -> None:
    """Fill in the tree's ranges over all vectors: a few numbers for each pair of siblings."""
    def ranges(batches):
        for batch in batches:
            if len(batch):
                found = index.tree.ranges(index.lengthened(_matrix(batch["v"])), batch["leaf"].to_numpy())
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)],
                                                 ["level", "node", "point", "child", "near", "far"])

    parts = placed.mapInArrow(ranges, "level bigint, node bigint, point bigint, child bigint, near double, far double")
    for r in parts.groupBy("level", "node", "point", "child").agg(F.min("near"), F.max("far")).collect():
        level, node, point, child, near, far = r
        index.tree.near[level, node][point, child] = near
        index.tree.far[level, node][point, child] = far


def _first_windows(batches: Iterator[pa.RecordBatch], index: _Index, mining: Mining) -> Iterator[pa.RecordBatch]:
    """Anchors with the score that their last positive reaches at least, as some in the sample do."""
    for batch in batches:
        if not len(batch):
            continue
        scores = _matrix(batch["v"]) @ index.vectors.T
        own = batch["vec_id"].to_numpy()[:, None] == index.ids
        scores[own | (batch["label"].to_numpy()[:, None] != index.labels)] = -2.0**62
        k = mining.positives
        low = np.sort(scores, 1)[:, -k] if scores.shape[1] >= k else np.full(len(batch), -2.0**62)
        each = pa.array(np.arange(len(batch) + 1, dtype=np.int32))
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.ListArray.from_arrays(each, pa.array(low.astype(np.int64))),
             pa.ListArray.from_arrays(each, pa.array(np.full(len(batch), 2**62)))],
            ["anchor_id", "label", "v", "leaf", "low", "high"])


def _compared(anchors: DataFrame, placed: DataFrame, index: _Index, mining: Mining, same_label: bool) -> DataFrame:
    """The best vectors of each leaf for every window (``slot``) of every anchor.

    Anchors of neighbouring leaves are compared together, and a crowded leaf in several parts.
    """
    def number(df: DataFrame) -> np.ndarray:
        out = np.zeros(mining.fanout ** mining.levels, np.int64)
        for leaf, n in df.groupBy("leaf").count().collect():
            out[leaf] = n
        return out

    parts = -(-number(placed) // mining.leaf_part)
    asked = number(anchors)
    blocks = np.maximum(-(-asked // mining.anchor_block), 1)  # of leaves with very many anchors
    first = np.cumsum(asked) // mining.anchor_block + np.cumsum(blocks - 1)

    def visits(batches):
        for batch in batches:
            if not len(batch):
                continue
            v, leaf, ids = _matrix(batch["v"]), batch["leaf"].to_numpy(), batch["anchor_id"].to_numpy()
            block = first[leaf] - ids % blocks[leaf]
            low, high = batch["low"], batch["high"]
            owner = np.repeat(np.arange(len(batch)), np.diff(low.offsets.to_numpy()))
            meets = index.leaves_for(v[owner], *(c.flatten().to_numpy().astype(float) for c in (low, high)))
            row, leaf = np.nonzero(meets)
            pairs = np.unique(np.column_stack((owner[row], leaf)), axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(block[pairs[:, 0]]), pa.array(pairs[:, 1]),
                                              batch["anchor_id"].take(pa.array(pairs[:, 0]))], ["block", "leaf", "anchor_id"])

    visited = stored(anchors.mapInArrow(visits, "block bigint, leaf bigint, anchor_id bigint"), "visits")
    part = F.element_at(F.array(*(F.lit(int(max(p, 1))) for p in parts)), (F.col("leaf") + 1).cast("int"))
    none = F.lit(None).cast("array<bigint>")
    members = placed.withColumn("part", F.pmod(F.xxhash64("vec_id"), part)) \
        .join(visited.select("block", "leaf").distinct(), "leaf") \
        .select("block", "leaf", "part", F.lit(False).alias("asks"), "vec_id", "label", "v", none.alias("low"), none.alias("high"))
    asking = visited.join(anchors.drop("leaf"), "anchor_id") \
        .withColumn("part", F.explode(F.sequence(F.lit(0).cast("bigint"), part.cast("bigint") - 1))) \
        .select("block", "leaf", "part", F.lit(True).alias("asks"), "anchor_id", "label", "v", "low", "high")
    key = ["block", "leaf", "part"]
    k = mining.positives if same_label else mining.negatives
    return members.union(asking).repartition(*key).sortWithinPartitions(*key, "asks") \
        .mapInArrow(lambda batches: _best_of_leaves(batches, key, same_label, k), _FOUND)


def _best_of_leaves(batches: Iterator[pa.RecordBatch], key: list[str], same_label: bool, k: int) -> Iterator[pa.RecordBatch]:
    for rows in whole_groups(batches, key):
        group, asks = rows["group"].to_numpy(), rows["asks"].to_numpy(zero_copy_only=False)
        ids, labels, v = rows["vec_id"].to_numpy(), rows["label"].to_numpy(), _matrix(rows["v"])
        exact = v.shape[1] * np.abs(v).max() ** 2 < 2**53 if len(v) else True
        v = v if exact else v.astype(np.int64)
        found = []
        for g in np.unique(group).tolist():
            begin, end = np.searchsorted(group, [g, g + 1])
            middle = begin + int(np.searchsorted(asks[begin:end], True))
            others, other_labels = ids[begin:middle], labels[begin:middle]
            every = (v[middle:end] @ v[begin:middle].T).astype(np.int64)
            for at, scores in zip(range(middle, end), every):
                fits = (other_labels == labels[at]) == same_label
                fits &= others != ids[at]
                for slot, (low, high) in enumerate(zip(rows["low"][at].as_py(), rows["high"][at].as_py())):
                    near = np.flatnonzero(fits & (scores >= low) & (scores <= high))
                    if len(near) > k:
                        near = near[scores[near] >= np.partition(scores[near], -k)[-k]]
                    best = near[np.lexsort((others[near], -scores[near]))[:k]]
                    found.append((np.full(len(best), ids[at]), np.full(len(best), slot, np.int32), others[best], scores[best]))
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)],
                                             ["anchor_id", "slot", "vec_id", "score"])
