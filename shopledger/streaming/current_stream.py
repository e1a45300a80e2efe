"""Keep a current table up to date while export lines stream in.

Lines arrive in any order and any number of times, and a re-export may come
long after the file it restates.  The stream cleans each line once, as it arrives, and appends it to a
changelog, under ``batch_id=N``.  The current table is made from the changelog when it is read: copies of a line are
dropped, lines are summed per file and key, and the latest file per key stays.  So nothing has to be kept in
memory between two batches, however long the history is.

The stream itself never looks at the export files.  What only the file knows (export time,
department or shop, missing columns) is joined when the current table is read, so lines that arrive
before their file is listed are kept and count as soon as it is.

There is no watermark, so no line is ever dropped for lateness.  A batch that Spark replays after a
failure appends the same lines again, which are copies like any other.  Progress lives in the query
checkpoint, so a restart resumes after the last committed batch.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopledger.functions.clean import clean_text, parse_day, parse_number
from shopledger.plans.current import (
    DAMAGE_KEY, PRODUCT_IN_SHOP, REVENUE_KEY, SALES_KEY, TRAFFIC_KEY, TRAFFIC_MEASURES, current_summed, lines_by_key,
    resolve_latest_line,
)
from shopledger.plans.ingest import export_headers, join_files

MEASURE_TYPE = T.DecimalType(18, 6)


@dataclass(frozen=True)
class Fact:
    """``from_file`` names the part of the key that the export file tells, not the line."""

    name: str
    key: tuple[str, ...]
    from_file: tuple[str, ...]
    measures: tuple[str, ...]
    summed: bool

    @property
    def line_key(self) -> list[str]:
        return ["file_id", *(k for k in self.key if k not in self.from_file)]


FACTS = {
    "revenue": Fact("revenue", tuple(REVENUE_KEY), (), ("amount", "target"), True),
    "sales": Fact("sales", tuple(SALES_KEY), ("department",), ("quantity", "cost"), True),
    "damage": Fact("damage", tuple(DAMAGE_KEY), ("department",), ("quantity",), True),
    "traffic": Fact("traffic", tuple(TRAFFIC_KEY), ("shop",), tuple(TRAFFIC_MEASURES), False),
}


def changelog_schema(fact: Fact) -> T.StructType:
    types = {"file_id": T.LongType(), "day": T.DateType()}
    return T.StructType([
        *(T.StructField(k, types.get(k, T.StringType())) for k in fact.line_key),
        *(T.StructField(m, MEASURE_TYPE) for m in fact.measures),
        T.StructField("line_no", T.IntegerType())])


def typed_lines(fact: Fact, lines: DataFrame) -> DataFrame:
    """Cleaned keys and numeric measures of raw lines."""
    texts = [k for k in fact.line_key if k not in ("file_id", "day")]
    return lines.select("file_id", "line_no", parse_day("date_text").alias("day"),
                        *(clean_text(k).alias(k) for k in texts), *(parse_number(m).alias(m) for m in fact.measures))


def _batch_writer(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").parquet(f"{path}/batch_id={batch_id}")
    return write


def start_current_stream(fact_name: str, lines: DataFrame, export_file: DataFrame, checkpoint: str,
                         changelog: str, quarantine: str | None = None, available_now: bool = True):
    """Start the streaming queries that maintain one current table; returns them.

    Under ``quarantine``, the raw sales lines of files that lack a required column are kept, with
    those of files not listed yet; ``read_quarantine`` tells them apart.
    """
    fact = FACTS[fact_name]
    trigger = {"availableNow": True} if available_now else {"processingTime": "30 seconds"}
    queries = [
        typed_lines(fact, lines).writeStream.foreachBatch(_batch_writer(changelog))
        .option("checkpointLocation", f"{checkpoint}/current").trigger(**trigger).start()
    ]
    if fact.name == "sales" and quarantine:
        complete = export_headers(export_file).select("file_id", (F.size("missing") == 0).alias("complete"))
        held = join_files(lines, complete, export_file, "left").where(~F.coalesce("complete", F.lit(False))).drop("complete")
        queries.append(held.writeStream.foreachBatch(_batch_writer(quarantine))
                       .option("checkpointLocation", f"{checkpoint}/quarantine").trigger(**trigger).start())
    return queries


def read_quarantine(spark: SparkSession, quarantine: str, export_file: DataFrame) -> DataFrame:
    """Distinct raw lines of the listed files that lack a required column, with the ``missing`` names."""
    held = spark.read.parquet(quarantine).drop("batch_id").distinct()
    return held.join(export_headers(export_file).where(F.size("missing") > 0).select("file_id", "missing"), "file_id")


def read_current(spark: SparkSession, fact_name: str, changelog: str, export_file: DataFrame) -> DataFrame:
    """The current table: per key, the latest listed file among the lines of the changelog."""
    fact = FACTS[fact_name]
    key, measures = list(fact.key), list(fact.measures)
    log = spark.read.schema(changelog_schema(fact)).parquet(changelog)
    files = export_headers(export_file).select("file_id", "exported_at", "missing", "has_cost", *fact.from_file)
    rows = join_files(log, files, export_file)
    if fact.name == "sales":
        rows = rows.where(F.size("missing") == 0) \
            .withColumn("cost", F.when(F.col("has_cost"), F.col("cost")).otherwise(F.lit(0).cast(MEASURE_TYPE)))
    if fact.summed:
        by = PRODUCT_IN_SHOP if "product" in key else key
        return current_summed(lines_by_key(rows, key, measures, by, log.count()), key, measures)
    return resolve_latest_line(rows)
