"""A training corpus from raw documents: quality, near duplicates, benchmark text, mixing and sharding.

Each stage takes (spark, docs, root) and returns a DataFrame, which is written as Parquet and read
again as the next stage's documents.  All but the last return the columns of ``documents``.
Null and empty texts pass like others, repeated rows count as copies, and further columns are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopledger.llm.decontamination import without_benchmark_text
from shopledger.llm.mixing import Mix, mixed
from shopledger.llm.near_duplicates import without_near_duplicates
from shopledger.llm.quality import of_good_quality
from shopledger.llm.sharding import sharded
from shopledger.llm.storage import stored, table


def good_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that read like the labelled bad ones."""
    return of_good_quality(docs, table(spark, root, "documents"), table(spark, root, "labels"))


def one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return without_near_duplicates(docs)


def no_benchmarks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold ten consecutive words of a benchmark item."""
    return without_benchmark_text(docs, table(spark, root, "benchmark"))


def mixed_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat documents of small sources, up to twice; every document stays."""
    return mixed(docs, Mix(max_repeats=2.0)).select(docs.columns)


def shards(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Give every row a shard of near-equal bytes and a place in it, with the repeats of a document apart."""
    return sharded(docs, spread_repeats=True)


STAGES = [
    ("quality classifier", good_quality),
    ("near-duplicates", one_of_each),
    ("benchmark decontamination", no_benchmarks),
    ("source mixing", mixed_sources),
    ("sharding", shards),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the ``documents`` under ``root``."""
    docs = table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
