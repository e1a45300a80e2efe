"""Grouped metrics built from sums, so every aggregation combines map-side."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopledger.functions.ratios import guarded_ratio, nullable_ratio

SUM_TYPE = "decimal(28,6)"


def dsum(c: str | Column, alias: str | None = None) -> Column:
    """Exact decimal sum, 0 over no rows."""
    col = F.col(c) if isinstance(c, str) else c
    out = F.coalesce(F.sum(col), F.lit(0)).cast(SUM_TYPE)
    return out.alias(alias or (c if isinstance(c, str) else "sum"))


def traffic_metrics(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Visitors, amount, visitor value and visitor-weighted order value and conversion.

    Weighted means are Σ(value × visitors) / Σvisitors, each ratio 0 when the
    group has no visitors; the exported visitor value is ignored.
    """
    agg = df.groupBy(*by).agg(
        F.sum("visitors").alias("_v"),
        F.sum("amount").alias("_a"),
        F.sum(F.col("order_value") * F.col("visitors")).alias("_ov"),
        F.sum(F.col("conversion_rate") * F.col("visitors")).alias("_cv"),
    )
    return agg.select(
        *by,
        F.col("_v").cast(SUM_TYPE).alias("visitors"),
        F.col("_a").cast(SUM_TYPE).alias("amount"),
        guarded_ratio("_a", "_v").alias("visitor_value"),
        guarded_ratio("_ov", "_v").alias("order_value"),
        guarded_ratio("_cv", "_v").alias("conversion_rate"),
    )


def weighted_mean(df: DataFrame, by: Sequence[str], value: str, weight: str, alias: str | None = None) -> DataFrame:
    """Σ(value × weight) / Σweight per group, 0 when Σweight <= 0."""
    agg = df.groupBy(*by).agg(F.sum(F.col(value) * F.col(weight)).alias("_n"), F.sum(weight).alias("_d"))
    return agg.select(*by, guarded_ratio("_n", "_d").alias(alias or value))


def share_of_total(grouped: DataFrame, measure: str, within: Sequence[str] = (), alias: str = "share_pct") -> DataFrame:
    """Each row's percentage of its group's total, null when that total <= 0.

    Runs on already-aggregated rows: the window holds one row per member.
    """
    total = F.sum(measure).over(Window.partitionBy(*within))
    return grouped.withColumn(alias, nullable_ratio(F.col(measure), total, 100.0))
