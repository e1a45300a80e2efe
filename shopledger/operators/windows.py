"""Window operators over aggregated, bounded series (one row per day or member)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopledger.operators.scans import CHUNK, beside, in_chunks


def position(order: Sequence[Column | str], by: Sequence[str] = ()) -> Column:
    """1-based row number in the given order within ``by``."""
    return F.row_number().over(Window.partitionBy(*by).orderBy(*order)).cast("int")


def day_ordinal(df: DataFrame, by: Sequence[str] = (), column: str = "day") -> DataFrame:
    return df.withColumn("day_number", position([column], by))


def with_previous(df: DataFrame, columns: Sequence[str], by: Sequence[str] = (), order: str = "day",
                  prefix: str = "prev_") -> DataFrame:
    """Adds the previous observed row's values (lag 1) for each column."""
    w = Window.partitionBy(*by).orderBy(order)
    for c in [order, *columns]:
        df = df.withColumn(prefix + c, F.lag(c).over(w))
    return df


def trailing_sum(df: DataFrame, columns: Sequence[str], by: Sequence[str], days: int,
                 order: str = "day", prefix: str = "rolling_", through_current: bool = True) -> DataFrame:
    """Sums over a calendar-day range frame (days without rows add nothing)."""
    day_no = F.unix_date(F.col(order))
    lo, hi = (-(days - 1), 0) if through_current else (-days, -1)
    w = Window.partitionBy(*by).orderBy(day_no).rangeBetween(lo, hi)
    for c in columns:
        df = df.withColumn(prefix + c, F.sum(c).over(w))
    return df


def run_spans(df: DataFrame, columns: Sequence[str], order: str = "position", suffix: str = "_span") -> DataFrame:
    """Merged-cell spans: a run of equal adjacent values gets its length on its
    first row and 0 elsewhere, each column on its own.

    ``order`` numbers the rows from 1 without gaps.  Rows are scanned in chunks, and a run may cross their borders.
    """
    chunks = in_chunks(df, [order])
    rows = beside(chunks, [order], columns, -1, "_before")
    last = chunks.agg(F.max(order).alias("_last"))
    for c in columns:
        starts = rows.where(F.col("_before").isNull() | ~F.col(f"_before.{c}").eqNullSafe(F.col(c)))
        spans = beside(starts.select(CHUNK, order), [order], [order], 1, "_next").crossJoin(F.broadcast(last)).select(
            order, (F.coalesce(f"_next.{order}", F.col("_last") + 1) - F.col(order)).cast("int").alias(c + suffix))
        rows = rows.join(spans, order, "left").fillna(0, [c + suffix])
    return rows.drop("_before", CHUNK)


def bucketed_position(df: DataFrame, by: Sequence[str], bucket: Sequence[Column], bucket_names: Sequence[str],
                      inner_order: Sequence[Column], alias: str = "position") -> DataFrame:
    """1-based row number within ``by`` without sorting a whole group in one task.

    The order is (bucket, inner_order), where ``bucket`` is a coarse prefix of
    the sort key such as the day.  Rows are numbered inside each (by, bucket)
    cell, and each cell's offset is the running count of the earlier cells of
    its group, computed on the small table of cell counts.  ``bucket`` holds
    the sort expressions (with direction) of the columns in ``bucket_names``.
    """
    keys = [*by, *bucket_names]
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n"))
    before = Window.partitionBy(*by).orderBy(*bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("__offset", F.coalesce(F.sum("__n").over(before), F.lit(0))).drop("__n")
    inner = df.withColumn("__inner", F.row_number().over(Window.partitionBy(*keys).orderBy(*inner_order)))
    o = offsets.select(*[F.col(k).alias(f"__k_{k}") for k in keys], "__offset")
    cond = None
    for k in keys:
        c = inner[k].eqNullSafe(o[f"__k_{k}"])
        cond = c if cond is None else cond & c
    joined = inner.join(o, cond).drop(*[f"__k_{k}" for k in keys])
    return joined.withColumn(alias, (F.col("__offset") + F.col("__inner")).cast("bigint")).drop("__offset", "__inner")
