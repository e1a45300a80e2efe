"""Scans over one global order: running sums and neighbouring rows, without a task that holds a whole group.

The rows are stored once in chunks, each a range of the order.  Every chunk is scanned on its own,
and only a small table with one row per chunk carries results across the borders.  So a single
day or key with most of the rows is spread like any other.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopledger.session import run_folder

CHUNK = "chunk"


def in_chunks(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """``df`` stored with a column ``chunk``: chunks follow one another in ascending ``order``, nulls first.

    Storing them fixes the borders, which Spark would otherwise draw anew whenever it repeats a task.
    Rows alike in all of ``order`` share a chunk.
    """
    path = f"{run_folder(df.sparkSession, 'chunks')}"
    ranged = df.repartitionByRange(*order).withColumn(CHUNK, F.spark_partition_id())
    ranged.write.parquet(path)
    return df.sparkSession.read.schema(ranged.schema).parquet(path)


def running_sums(chunks: DataFrame, by: Sequence[str], order: Sequence[str], sums: Mapping[str, Column]) -> DataFrame:
    """Add the sum of each bigint column of ``sums`` over the rows of a ``by`` group up to and with each row.

    The chunks must be in the order of ``by`` and then ``order``, which names no row twice within a group.
    """
    group = [CHUNK, *by]
    upto = Window.partitionBy(*group).orderBy(*(order or [F.lit(0)])).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(*by).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    parts = chunks.groupBy(*group).agg(*(F.sum(c).alias(name) for name, c in sums.items()))
    # a group lies in more than one chunk only where it crosses a border, so at most one row a chunk is left
    carried = parts.select(*(F.col(c).alias(f"_{c}") for c in group),
                           *(F.sum(name).over(earlier).alias(f"_carried_{name}") for name in sums)) \
        .where(" or ".join(f"`_carried_{name}` is not null" for name in sums))
    same = F.lit(True)
    for c in group:
        same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
    found = chunks.withColumns({name: F.sum(c).over(upto) for name, c in sums.items()}) \
        .join(F.broadcast(carried), same, "left")
    return found.withColumns({name: F.col(name) + F.coalesce(f"_carried_{name}", F.lit(0)) for name in sums}) \
        .drop(*(f"_{c}" for c in group), *(f"_carried_{name}" for name in sums))


def beside(chunks: DataFrame, order: Sequence[str], columns: Sequence[str], step: int, name: str) -> DataFrame:
    """Add ``name``: ``columns`` of the row before (step -1) or after (step 1) in the global order, as a struct.

    It is null at the end of the order.
    """
    within = Window.partitionBy(CHUNK).orderBy(*order)
    edge = F.min if step > 0 else F.max
    value = F.struct(*columns)
    edges = chunks.groupBy(CHUNK).agg(edge(F.struct(F.struct(*order).alias("at"), value.alias("value"))).alias("edge"))
    across = edges.select(F.col(CHUNK).alias("_chunk"),
                          F.lag("edge.value", -step).over(Window.orderBy(CHUNK)).alias("_across"))
    return chunks.withColumn(name, F.lag(value, -step).over(within)) \
        .join(F.broadcast(across), F.col(CHUNK) == F.col("_chunk"), "left") \
        .withColumn(name, F.coalesce(name, "_across")).drop("_chunk", "_across")
