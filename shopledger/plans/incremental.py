"""Load export files into the four current tables as they arrive, resumably.

Files are loaded in exported_at order in load units of one export period (a
month by default).  A load writes, for every fact, the per-(key, file)
candidate rows of its files under ``<state>/<fact>/load=<id>``, the lines of
quarantined sales files under ``<state>/quarantine/load=<id>``, and finally one
record per file under ``<state>/loads/load=<id>``.  That record is the commit:
candidates of a file without it are ignored and the file is taken again on the
next run (appending candidates identical to the earlier ones, which the latest-file
choice cannot tell apart); files with a record are never taken again.  Nothing
is ever deleted or overwritten.  A current table is the latest file per
key over the committed candidates, so loading files in several runs, or the
same file twice, gives the same table as one load of everything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from shopledger.plans import ingest
from shopledger.plans.current import (
    DAMAGE_KEY, PRODUCT_IN_SHOP, REVENUE_KEY, SALES_KEY, lines_by_key, per_file_sums, resolve_latest_file,
    resolve_latest_line, tasks_for, traffic_candidates,
)
from shopledger.sources.tables import ExportTables

SUMMED = {
    "revenue": (REVENUE_KEY, ["amount", "target"]),
    "sales": (SALES_KEY, ["quantity", "cost"]),
    "damage": (DAMAGE_KEY, ["quantity"]),
}
KIND_TABLE = {"revenue": "revenue_line", "sales": "unit_sale_line", "damage": "damage_line",
              "traffic": "traffic_line"}

LOAD_LOG_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()), T.StructField("kind", T.StringType()),
    T.StructField("exported_at", T.TimestampNTZType()), T.StructField("status", T.StringType()),
    T.StructField("lines", T.LongType()), T.StructField("load", T.StringType()),
])


def _read_or_none(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame | None:
    try:
        r = spark.read
        if schema is not None:
            r = r.schema(schema)
        return r.parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


class ExportLoader:
    """Resumable loader of the export files under ``root`` into tables under ``state``."""

    def __init__(self, spark: SparkSession, root: str, state: str, period: str = "month"):
        self.spark = spark
        self.tables = ExportTables(spark, root, spread_lines=False)
        self.state = state
        self.period = period

    # ------------------------------------------------------------ state
    def load_log(self) -> DataFrame | None:
        return _read_or_none(self.spark, f"{self.state}/loads", LOAD_LOG_SCHEMA)

    def _load_id(self) -> F.Column:
        return F.date_format(F.date_trunc(self.period, "exported_at"), "yyyyMMdd")

    def pending_loads(self) -> list[str]:
        """Load ids (export periods) that still hold unrecorded files, oldest first.

        One small value per period reaches the driver to drive the loop.
        """
        files = self.tables.export_file.select("file_id", "exported_at")
        log = self.load_log()
        if log is not None:
            files = files.join(log.select("file_id"), "file_id", "left_anti")
        ids = files.select(self._load_id().alias("load")).distinct().orderBy("load")
        return [r["load"] for r in ids.collect()]

    # ------------------------------------------------------------ load
    def load(self, load_id: str) -> None:
        files = self.tables.export_file.where(self._load_id() == F.lit(load_id))
        log = self.load_log()
        if log is not None:
            files = files.join(log.select("file_id"), "file_id", "left_anti")
        lines_by_kind, n_lines = {}, {}
        for kind, table in KIND_TABLE.items():
            lines = ingest.join_files(self.tables.table(table), files.select("file_id"), files, "left_semi")
            lines_by_kind[kind], n_lines[kind] = lines, lines.count()
            out = f"{self.state}/{kind}/load={load_id}"
            if kind == "revenue":
                rows = ingest.with_file_time(ingest.conform_revenue(lines, dedupe=False), files)
            elif kind == "sales":
                rows, bad = ingest.conform_unit_sales(lines, files, dedupe=False)
                bad.distinct().write.mode("append").parquet(f"{self.state}/quarantine/load={load_id}")
            elif kind == "damage":
                rows = ingest.conform_damage(lines, files, dedupe=False)
            else:
                traffic_candidates(ingest.conform_traffic(lines, files, dedupe=False)).write.mode(
                    "append").parquet(out)
                continue
            key, measures = SUMMED[kind]
            rows = lines_by_key(rows, key, measures, key if kind == "revenue" else PRODUCT_IN_SHOP, n_lines[kind])
            per_file_sums(rows, key, measures).write.mode("append").parquet(out)
        self._record(load_id, files, {
            kind: lines.select("file_id", "line_no").repartition(tasks_for(lines, n_lines[kind]), "file_id", "line_no")
            for kind, lines in lines_by_kind.items()})

    def _record(self, load_id: str, files: DataFrame, lines_by_kind: dict[str, DataFrame]) -> None:
        headers = ingest.export_headers(files)
        counts = None
        for kind, lines in lines_by_kind.items():
            c = ingest.distinct_lines(lines).groupBy("file_id").agg(
                F.count(F.lit(1)).alias("n")).withColumn("kind", F.lit(kind))
            counts = c if counts is None else counts.unionByName(c)
        quarantined = (F.col("kind") == "sales") & (F.size("missing") > 0)
        record = headers.join(counts, ["file_id", "kind"], "left").select(
            "file_id", "kind", "exported_at",
            F.when(quarantined, F.lit("quarantined")).otherwise(F.lit("loaded")).alias("status"),
            F.when(quarantined, F.lit(0)).otherwise(F.coalesce("n", F.lit(0))).cast("bigint").alias("lines"),
        )
        record.write.mode("append").parquet(f"{self.state}/loads/load={load_id}")

    def run(self, max_loads: int | None = None) -> DataFrame:
        """Load pending periods in order (at most ``max_loads``); returns the load log."""
        for i, load_id in enumerate(self.pending_loads()):
            if max_loads is not None and i >= max_loads:
                break
            self.load(load_id)
        return self.load_log()

    # ------------------------------------------------------------ read
    def _committed(self, kind: str) -> DataFrame | None:
        cand = _read_or_none(self.spark, f"{self.state}/{kind}")
        log = self.load_log()
        if cand is None or log is None:
            return None
        return cand.drop("load").join(log.select("file_id"), "file_id", "left_semi")

    def current(self, kind: str) -> DataFrame | None:
        cand = self._committed(kind)
        if cand is None:
            return None
        if kind == "traffic":
            return resolve_latest_line(cand)
        key, measures = SUMMED[kind]
        return resolve_latest_file(cand, key, measures)

    def file_status(self) -> DataFrame:
        """One row per recorded file (a load retried after a failure may record it twice)."""
        log = self.load_log()
        return log.select("file_id", "kind", "exported_at", "status", "lines").dropDuplicates(["file_id"])


def incremental_export_load(spark: SparkSession, root: str, state: str, period: str = "month",
                            max_loads: int | None = None) -> DataFrame:
    """Load every pending export file under ``root`` into the tables under ``state``."""
    loader = ExportLoader(spark, root, state, period)
    loader.run(max_loads)
    return loader.file_status()


# -------------------------------------------------------- reference SQL

INCREMENTAL_EXPORT_LOAD_SQL = f"""WITH {ingest.HEADERS_CTE},
lines AS (
  SELECT DISTINCT 'revenue' AS kind, file_id, line_no FROM revenue_line
  UNION SELECT DISTINCT 'sales', file_id, line_no FROM unit_sale_line
  UNION SELECT DISTINCT 'damage', file_id, line_no FROM damage_line
  UNION SELECT DISTINCT 'traffic', file_id, line_no FROM traffic_line),
counts AS (SELECT kind, file_id, count(*) AS n FROM lines GROUP BY ALL)
SELECT c.file_id, c.kind, c.exported_at,
       CASE WHEN c.kind = 'sales' AND len(c.missing) > 0 THEN 'quarantined' ELSE 'loaded' END AS status,
       CAST(CASE WHEN c.kind = 'sales' AND len(c.missing) > 0 THEN 0 ELSE coalesce(n, 0) END AS BIGINT) AS lines
FROM checked c LEFT JOIN counts n ON c.file_id = n.file_id AND c.kind = n.kind"""
