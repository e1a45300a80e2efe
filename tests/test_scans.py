"""Scans over a global order against plain loops, with a group that fills most chunks."""

import random

import pytest
from pyspark.sql import functions as F

from shopledger.operators.scans import beside, in_chunks, running_sums


@pytest.fixture()
def many_chunks(spark):
    """Small partitions stay apart, as large ones do."""
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(key, "false")
    yield
    spark.conf.unset(key)


def test_running_sums_and_neighbours_cross_chunks(spark, many_chunks):
    rng = random.Random(3)
    rows = [(k, i, rng.randrange(9)) for k, n in (("hot", 700), ("a", 3), (None, 40), ("b", 1)) for i in range(n)]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "k string, i int, n bigint").repartition(5)
    chunks = in_chunks(df, ["k", "i"])
    assert chunks.where("k = 'hot'").select("chunk").distinct().count() > 1
    summed = running_sums(chunks, ["k"], ["i"], {"upto": F.col("n"), "place": F.lit(1)})
    placed = beside(beside(summed, ["k", "i"], ["k", "i"], -1, "before"), ["k", "i"], ["i"], 1, "after").collect()
    ordered = sorted(rows, key=lambda r: (r[0] is not None, r[0] or "", r[1]))
    found = {(r.k, r.i): r for r in placed}
    assert len(placed) == len(rows)
    total, last = 0, object()
    for at, (k, i, n) in enumerate(ordered):
        total = n if k != last else total + n
        last = k
        r = found[k, i]
        assert (r.upto, r.place) == (total, i + 1)
        assert r.before == (ordered[at - 1][:2] if at else None)
        assert (r.after and r.after.i) == (ordered[at + 1][1] if at + 1 < len(ordered) else None)


def test_scans_of_an_empty_table(spark):
    chunks = in_chunks(spark.createDataFrame([], "k string, i int"), ["k", "i"])
    assert running_sums(chunks, ["k"], ["i"], {"n": F.lit(1)}).count() == 0
    assert beside(chunks, ["i"], ["i"], 1, "after").count() == 0
