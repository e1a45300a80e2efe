"""Streaming board jobs: a current table kept by a stream, and the board figure over it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopledger.plans.revenue import campaign_attainment
from shopledger.plans.sales import sales_daily
from shopledger.plans.traffic import traffic_daily, traffic_day_over_day
from shopledger.streaming.current_stream import read_current, start_current_stream


def run_current_stream(spark: SparkSession, fact: str, lines: DataFrame, export_file: DataFrame,
                       state_dir: str) -> DataFrame:
    """Process every available line of a stream into the current table under ``state_dir``.

    Runs with an available-now trigger, so calling it again after more lines
    arrived resumes from the checkpoint and takes only the new lines.
    """
    queries = start_current_stream(fact, lines, export_file, f"{state_dir}/checkpoint",
                                   f"{state_dir}/changelog", f"{state_dir}/quarantine")
    for q in queries:
        q.awaitTermination()
    return read_current(spark, fact, f"{state_dir}/changelog", export_file)


def streamed_sales_daily(spark: SparkSession, lines: DataFrame, export_file: DataFrame, state_dir: str) -> DataFrame:
    """Daily units and cost per department over the streamed current sales."""
    return sales_daily(run_current_stream(spark, "sales", lines, export_file, state_dir))


def streamed_campaign_attainment(spark: SparkSession, lines: DataFrame, export_file: DataFrame,
                                 state_dir: str) -> DataFrame:
    """Campaign turnover against target over the streamed current revenue."""
    return campaign_attainment(run_current_stream(spark, "revenue", lines, export_file, state_dir))


def streamed_traffic_cards(spark: SparkSession, lines: DataFrame, export_file: DataFrame,
                           state_dir: str) -> DataFrame:
    """The traffic board's latest-day cards over the streamed current traffic."""
    return traffic_day_over_day(traffic_daily(run_current_stream(spark, "traffic", lines, export_file, state_dir)))
