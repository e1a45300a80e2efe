"""Hard negatives against a comparison of everything with everything."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopledger.llm import hard_negatives as mining
from shopledger.llm.hard_negatives import Mining, SplitTree, hard_negatives

SCHEMA = "vec_id bigint, embedding array<double>, label int, leaf string, score string"


def plain_negatives(rows, m):
    """Everything compared; rows are (id, vector, label) without unusable ones."""
    units = [(i, [math.floor(256 * x) for x in v], label) for i, v, label in rows]
    out = []
    for i, v, label in units:
        if i % 10:
            continue
        scored = sorted((-sum(a * b for a, b in zip(v, w)), j, other) for j, w, other in units if j != i)
        positives = [(-s, j) for s, j, other in scored if other == label][:m.positives]
        for p, j in positives:
            fits = [(k, -s) for s, k, other in scored
                    if other != label and m.low_pct * p <= -100 * s <= m.high_pct * p][:m.negatives]
            out += [(i, j, rank + 1, k, p, s) for rank, (k, s) in enumerate(fits)]
    return sorted(out)


@pytest.fixture(scope="module")
def clustered():
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(6, 8))
    rows = [(i, (centres[i % 6] + 0.1 * rng.normal(size=8)).tolist(), int(rng.integers(3))) for i in range(400)]
    return rows + [(i, [1.5] * 8, i % 2) for i in range(400, 700)]  # ties by the hundred


@pytest.mark.parametrize("m", [Mining(), Mining(fanout=3, levels=3, sample=40, leaf_part=30, anchor_block=7),
                               Mining(positives=2, negatives=3, low_pct=0, high_pct=100)])
def test_negatives_match_all_pairs(spark, clustered, m):
    nan = float("nan")
    odd = [(None, [1.0] * 8, 1, "", ""), (900, None, 1, "", ""), (910, [1.0] * 8, None, "", ""),
           (920, [nan] * 8, 1, "", ""), (930, [None] * 8, 1, "", ""), (940, [1.0] * 3, 1, "", ""), (950, [], 1, "", "")]
    df = spark.createDataFrame([(*r, "x", "y") for r in clustered + clustered[:50]] + odd, SCHEMA)
    found = hard_negatives(df, F.col("vec_id") % 10 == 0, m)
    assert sorted(tuple(r) for r in found.collect()) == plain_negatives(clustered, m)


def test_rings_leave_out_far_siblings_and_no_vector_inside(clustered):
    v = np.array([r[1] for r in clustered])
    tree = SplitTree(v[::5], 4, 2)
    leaves = tree.leaves(v)
    for level, node, point, child, near, far in tree.ranges(v, leaves):
        tree.near[level, node][point, child], tree.far[level, node][point, child] = near, far
    apart = mining._distances(v, v)
    inner, outer = np.full(len(v), 0.5), np.full(len(v), 1.5)
    meets = tree.meets(v, inner, outer)
    for at in range(len(v)):
        assert meets[at, leaves[(apart[at] >= 0.5) & (apart[at] <= 1.5)]].all()
    assert meets[:, np.unique(leaves)].mean() < 0.6


def test_no_vectors_give_no_rows(spark):
    assert hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 10 == 0).count() == 0
