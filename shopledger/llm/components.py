"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopledger.llm.storage import stored

#: Links that one task joins at a time, about.
BLOCK = 1 << 20


def connected_components(links: DataFrame) -> DataFrame:
    """Map every linked node to the smallest node that it reaches: ``node``, ``component``.

    ``links`` has two bigint columns, one link a row, in any direction; links
    with a null end and links of a node to itself are left out.  Each round hangs
    every node's neighbours on its smallest neighbour, first the larger ones,
    then the smaller ones, until nothing moves.  Before each round the links are dealt
    into blocks, and a task joins those of its block at once; a single block needs no round.  A node with very many links
    is one row on one side of each join, so Spark can split the other side.
    """
    a, b = (F.col(c) for c in links.columns)
    edges = links.where(a != b).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct()
    while True:
        edges = stored(edges, "links")
        blocks = edges.count() // BLOCK + 1
        edges = edges.repartition(blocks).mapInArrow(_joined_in_block, "u bigint, v bigint")
        if blocks == 1 or _settled(edges):
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                edges.select("v", "v")).distinct()
        edges = _towards_smallest(_larger_to_smallest(edges))


def _joined_in_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One link from every node of a task's links to the smallest node that it reaches over them."""
    block = list(batches)
    if not block:
        return
    links = pa.Table.from_batches(block)
    nodes, ends = np.unique(np.concatenate((links["u"].to_numpy(), links["v"].to_numpy())), return_inverse=True)
    a, b = ends.reshape(2, -1)
    smallest = np.arange(len(nodes))
    while (smallest[a] != smallest[b]).any():
        one, other = smallest[a], smallest[b]
        np.minimum.at(smallest, np.maximum(one, other), np.minimum(one, other))
        while (smallest[smallest] != smallest).any():
            smallest = smallest[smallest]
    hangs = smallest != np.arange(len(nodes))
    yield pa.RecordBatch.from_arrays([pa.array(nodes[hangs]), pa.array(nodes[smallest[hangs]])], ["u", "v"])


def _settled(edges: DataFrame) -> bool:
    """Whether every node hangs on one other node, on which hang others only."""
    ends = edges.select(F.col("u").alias("node"), F.col("v").alias("on"), F.lit(False).alias("holds")).union(
        edges.select("v", F.lit(None), F.lit(True)))
    return ends.groupBy("node").agg(F.min("on").alias("lo"), F.max("on").alias("hi"), F.max("holds").alias("holds")) \
        .where("lo < hi or lo is not null and holds").isEmpty()


def _larger_to_smallest(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("v", "u"))
    smallest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return edges.select(F.col("v").alias("u"), F.col("u").alias("w")).join(smallest, "u") \
        .select(F.col("w").alias("u"), F.col("m").alias("v"))


def _towards_smallest(edges: DataFrame) -> DataFrame:
    smallest = edges.groupBy("u").agg(F.min("v").alias("m"))
    hung = edges.join(smallest, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return hung.union(smallest).distinct()
