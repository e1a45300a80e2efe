"""Current tables: restated lines resolved per business key.

For each business key the current lines are those of the file with the latest
``exported_at`` among the files holding that key (ties to the larger file_id).

Lines move over the network once, by columns of their business key.  Copies of a line share its key, so
they meet there too and need no shuffle of their own.  Lines are then summed per (key, file), and the winning
file per key is the maximum of a struct that starts with (exported_at, file_id).
The same maximum merges a stored current table with newly arrived files,
which makes the merge idempotent and independent of arrival order.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopledger.plans import ingest
from shopledger.session import run_folder
from shopledger.sources.merged import merge_into
from shopledger.sources.tables import ExportTables

SUM_TYPE = "decimal(28,6)"

REVENUE_KEY = ["day", "department", "platform", "sub_platform"]
SALES_KEY = ["department", "day", "platform", "sub_platform", "product"]
DAMAGE_KEY = SALES_KEY
TRAFFIC_KEY = ["shop", "day", "department", "product", "channel"]
# A product in a shop: its days stay together, so that sums over months or years need no more shuffles.
PRODUCT_IN_SHOP = ["department", "platform", "sub_platform", "product"]
TRAFFIC_MEASURES = ["visitors", "visitor_value", "order_value", "conversion_rate", "amount"]
# Lines that a task can group in memory; more of them would go to disk and back.
LINES_IN_A_TASK = 500_000


def per_file_sums(rows: DataFrame, key: list[str], measures: list[str]) -> DataFrame:
    """One row per (key, file): measure sums and line count of that file's lines."""
    return rows.groupBy(*key, "file_id", "exported_at").agg(
        *[F.sum(m).cast(SUM_TYPE).alias(m) for m in measures],
        F.count(F.lit(1)).alias("lines"),
    )


def tasks_for(rows: DataFrame, n_lines: int) -> int:
    """In how many partitions ``n_lines`` of ``rows`` can be grouped in memory."""
    return max(rows.sparkSession.sparkContext.defaultParallelism, math.ceil(n_lines / LINES_IN_A_TASK))


def lines_by_key(rows: DataFrame, key: list[str], measures: list[str], by: list[str], n_lines: int,
                 in_order: bool = False) -> DataFrame:
    """Distinct lines of conformed ``rows``, those alike in the key columns ``by`` in one partition.

    Whatever is then grouped by these columns and others moves no row again.  The partitions grow in
    number with ``n_lines``, the lines that ``rows`` may hold, and not in size.  With ``in_order`` each
    partition is a range in the order of ``by``.
    """
    line = [*key, "file_id", "line_no"]
    lines = rows.select(*line, "exported_at", *measures)
    move = lines.repartitionByRange if in_order else lines.repartition
    return move(tasks_for(rows, n_lines), *by).dropDuplicates(line)


def resolve_latest_file(per_file: DataFrame, key: list[str], measures: list[str]) -> DataFrame:
    """Keep, per key, the per-file row of the latest export (exported_at, then file_id)."""
    fields = ["exported_at", "file_id", *measures, "lines"]
    best = per_file.groupBy(*key).agg(F.max(F.struct(*fields)).alias("w"))
    return best.select(
        *key,
        *[F.col(f"w.{m}").cast(SUM_TYPE).alias(m) for m in measures],
        F.col("w.file_id").alias("file_id"),
        F.col("w.exported_at").alias("exported_at"),
        F.col("w.lines").cast("bigint").alias("lines"),
    )


def merge_summed(stored: DataFrame | None, incoming_per_file: DataFrame,
                 key: list[str], measures: list[str]) -> DataFrame:
    """Merge per-file sums of newly loaded files into a stored current table.

    Files are loaded whole, so a file's per-key sums are final.  Re-merging a
    file yields the identical candidate and leaves the table unchanged.
    """
    cols = [*key, "file_id", "exported_at", *measures, "lines"]
    candidates = incoming_per_file.select(*cols)
    if stored is not None:
        candidates = stored.select(*cols).unionByName(candidates)
    return resolve_latest_file(candidates, key, measures)


def current_summed(rows: DataFrame, key: list[str], measures: list[str]) -> DataFrame:
    return resolve_latest_file(per_file_sums(rows, key, measures), key, measures)


def traffic_candidates(rows: DataFrame) -> DataFrame:
    return rows.select(*TRAFFIC_KEY, "exported_at", "file_id", "line_no", *TRAFFIC_MEASURES)


def resolve_latest_line(candidates: DataFrame) -> DataFrame:
    """Per traffic key, the line of the latest file with the largest line_no.

    Measures are rates and counts of one shop-day, so they are taken, never summed.
    """
    fields = ["exported_at", "file_id", "line_no", *TRAFFIC_MEASURES]
    best = candidates.groupBy(*TRAFFIC_KEY).agg(F.max(F.struct(*fields)).alias("w"))
    return best.select(
        *TRAFFIC_KEY,
        *[F.col(f"w.{m}").alias(m) for m in TRAFFIC_MEASURES],
        F.col("w.file_id").alias("file_id"),
        F.col("w.exported_at").alias("exported_at"),
    )


class CurrentTables:
    """Current revenue, sales, damage and traffic of one export root, built lazily."""

    def __init__(self, tables: ExportTables):
        self.tables = tables

    @classmethod
    def of(cls, spark, root: str) -> "CurrentTables":
        return cls(ExportTables(spark, root))

    # ``in_order`` places lines by ranges of days, ready to be stored by month

    def revenue_per_file(self, in_order: bool = False) -> DataFrame:
        t = self.tables
        rows = ingest.with_file_time(ingest.conform_revenue(t.revenue_line, dedupe=False), t.export_file)
        lines = lines_by_key(rows, REVENUE_KEY, ["amount", "target"], REVENUE_KEY, t.count("revenue_line"), in_order)
        return per_file_sums(lines, REVENUE_KEY, ["amount", "target"])

    def sales_per_file(self, in_order: bool = False) -> DataFrame:
        t = self.tables
        rows, _ = ingest.conform_unit_sales(t.unit_sale_line, t.export_file, dedupe=False)
        by = ["day", *PRODUCT_IN_SHOP] if in_order else PRODUCT_IN_SHOP
        lines = lines_by_key(rows, SALES_KEY, ["quantity", "cost"], by, t.count("unit_sale_line"), in_order)
        return per_file_sums(lines, SALES_KEY, ["quantity", "cost"])

    def damage_per_file(self, in_order: bool = False) -> DataFrame:
        t = self.tables
        rows = ingest.conform_damage(t.damage_line, t.export_file, dedupe=False)
        by = ["day", *PRODUCT_IN_SHOP] if in_order else PRODUCT_IN_SHOP
        lines = lines_by_key(rows, DAMAGE_KEY, ["quantity"], by, t.count("damage_line"), in_order)
        return per_file_sums(lines, DAMAGE_KEY, ["quantity"])

    def traffic_lines(self) -> DataFrame:
        t = self.tables
        return traffic_candidates(ingest.conform_traffic(t.traffic_line, t.export_file, dedupe=False))

    def revenue(self) -> DataFrame:
        return resolve_latest_file(self.revenue_per_file(), REVENUE_KEY, ["amount", "target"])

    def sales(self) -> DataFrame:
        return resolve_latest_file(self.sales_per_file(), SALES_KEY, ["quantity", "cost"])

    def damage(self) -> DataFrame:
        return resolve_latest_file(self.damage_per_file(), DAMAGE_KEY, ["quantity"])

    def traffic(self) -> DataFrame:
        return resolve_latest_line(self.traffic_lines())


REVENUE_COLUMNS = [*REVENUE_KEY, "amount", "target", "file_id", "exported_at", "lines"]
SALES_COLUMNS = [*SALES_KEY, "quantity", "cost", "file_id", "exported_at", "lines"]
DAMAGE_COLUMNS = [*DAMAGE_KEY, "quantity", "file_id", "exported_at", "lines"]
TRAFFIC_COLUMNS = [*TRAFFIC_KEY, *TRAFFIC_MEASURES, "file_id", "exported_at"]


def _merged(spark, path: str | None, per_file: DataFrame, key: list[str], measures: list[str]) -> DataFrame:
    return merge_into(spark, path or run_folder(spark, "current"), per_file,
                      lambda rows: resolve_latest_file(rows, key, measures), in_order=True)


def upsert_revenue_restatements(spark, root: str, path: str | None = None) -> DataFrame:
    """Merge revenue exports into the current table at ``path`` (by default a new one) and return it.

    Per (day, department, platform, shop) the latest export's lines stay.  ``root`` may hold all
    exports or only new ones; merging a file again changes nothing.
    """
    return _merged(spark, path, CurrentTables.of(spark, root).revenue_per_file(in_order=True), REVENUE_KEY,
                   ["amount", "target"]).select(*REVENUE_COLUMNS)


def upsert_unit_sales_restatements(spark, root: str, path: str | None = None) -> DataFrame:
    """The same for sales, per (department, day, platform, shop, product)."""
    return _merged(spark, path, CurrentTables.of(spark, root).sales_per_file(in_order=True), SALES_KEY,
                   ["quantity", "cost"]).select(*SALES_COLUMNS)


def upsert_damage_restatements(spark, root: str, path: str | None = None) -> DataFrame:
    """The same for damage, per (department, day, platform, shop, product)."""
    return _merged(spark, path, CurrentTables.of(spark, root).damage_per_file(in_order=True), DAMAGE_KEY,
                   ["quantity"]).select(*DAMAGE_COLUMNS)


def upsert_traffic_restatements(spark, root: str, path: str | None = None) -> DataFrame:
    """The same for traffic: per (shop, day, department, product, channel) the latest exported line stays."""
    return merge_into(spark, path or run_folder(spark, "current"), CurrentTables.of(spark, root).traffic_lines(),
                      resolve_latest_line).select(*TRAFFIC_COLUMNS)


# -------------------------------------------------------- reference SQL

def _summed_sql(source: str, key: list[str], measures: list[str]) -> str:
    k = ", ".join(key)
    sums = ", ".join(f"CAST(sum({m}) AS DECIMAL(28,6)) AS {m}" for m in measures)
    return f"""
  SELECT {k}, {', '.join(measures)}, file_id, exported_at, lines FROM (
    SELECT *, row_number() OVER (PARTITION BY {k} ORDER BY exported_at DESC, file_id DESC) AS rn
    FROM (SELECT {k}, file_id, exported_at, {sums}, count(*) AS lines
          FROM {source} GROUP BY ALL)
  ) WHERE rn = 1"""


CURRENT_REVENUE_CTE = (
    f"{ingest.CONFORMED_REVENUE_CTE},\n"
    f"current_revenue AS ({_summed_sql('revenue_conformed', REVENUE_KEY, ['amount', 'target'])})"
)
CURRENT_SALES_BODY = f"current_sales AS ({_summed_sql('sales_conformed', SALES_KEY, ['quantity', 'cost'])})"
CURRENT_DAMAGE_BODY = f"current_damage AS ({_summed_sql('damage_conformed', DAMAGE_KEY, ['quantity'])})"
CURRENT_SALES_CTE = f"{ingest.CONFORMED_SALES_CTE},\n{CURRENT_SALES_BODY}"
CURRENT_DAMAGE_CTE = f"{ingest.CONFORMED_DAMAGE_CTE},\n{CURRENT_DAMAGE_BODY}"
CURRENT_SALES_AND_DAMAGE_CTE = (
    f"{ingest.HEADERS_CTE},{ingest.SALES_CONFORMED},{ingest.DAMAGE_CONFORMED},\n"
    f"{CURRENT_SALES_BODY},\n{CURRENT_DAMAGE_BODY}"
)
CURRENT_TRAFFIC_CTE = f"""{ingest.CONFORMED_TRAFFIC_CTE},
current_traffic AS (
  SELECT {', '.join(TRAFFIC_COLUMNS)} FROM (
    SELECT *, row_number() OVER (PARTITION BY {', '.join(TRAFFIC_KEY)}
                                 ORDER BY exported_at DESC, file_id DESC, line_no DESC) AS rn
    FROM traffic_conformed
  ) WHERE rn = 1
)"""

UPSERT_REVENUE_SQL = f"WITH {CURRENT_REVENUE_CTE} SELECT * FROM current_revenue"
UPSERT_SALES_SQL = f"WITH {CURRENT_SALES_CTE} SELECT * FROM current_sales"
UPSERT_DAMAGE_SQL = f"WITH {CURRENT_DAMAGE_CTE} SELECT * FROM current_damage"
UPSERT_TRAFFIC_SQL = f"WITH {CURRENT_TRAFFIC_CTE} SELECT * FROM current_traffic"
