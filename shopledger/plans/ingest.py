"""Conform raw export lines into typed facts.

Each line table is de-duplicated on (file_id, line_no) (a repeated line is an
identical copy), cleaned with the shared rules and, where the line does not
carry it, given its department or shop from the export file.  Sales files
whose header lacks a required column are quarantined: their lines are kept
aside with the missing names instead of entering the sales fact.

The export-file side of the joins is one short row per file, so it goes to every executor and no line moves
for a join.  Only beyond ``MOST_SENT_FILES`` files is the choice left to Spark, which then moves the lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopledger.functions.clean import (
    clean_text, header_names, is_number, parse_day, parse_number,
)
from shopledger.plans import duckdb_rules as q
from shopledger.session import run_folder
from shopledger.sources.sinks import read_report, write_report
from shopledger.sources.tables import ExportTables

# Required header names per export kind; each entry lists accepted spellings.
REQUIRED_COLUMNS = {
    "revenue": (("部门",), ("平台",), ("成交金额",)),
    "sales": (("统计日期", "日期"), ("平台",), ("子平台",), ("产品名称", "产品"), ("销售数量",)),
    "damage": (("统计日期", "日期"), ("平台",), ("子平台",), ("产品名称", "产品"), ("销售数量",)),
    "traffic": (("日期",), ("部门",), ("商品",), ("渠道",), ("访客数(UV)",), ("UV价值",),
                ("客单价",), ("成交转化率",), ("成交金额",)),
}
# Accepted spellings of the sales cost column.
COST_COLUMNS = ("销售金额", "销售成本")

MEASURES = {
    "revenue": ("amount", "target"),
    "sales": ("quantity", "cost"),
    "damage": ("quantity",),
    "traffic": ("visitors", "visitor_value", "order_value", "conversion_rate", "amount"),
}

# Files whose attributes every executor can hold: under 100 bytes each.
MOST_SENT_FILES = 4_000_000


def _missing_for(names: Column, required: tuple[tuple[str, ...], ...]) -> Column:
    checks = [
        F.when(~F.arrays_overlap(names, F.array(*[F.lit(s) for s in spellings])), F.lit(spellings[0]))
        for spellings in required
    ]
    return F.filter(F.array(*checks), lambda x: x.isNotNull())


def missing_columns(kind: Column, names: Column) -> Column:
    """Required names absent from a header, first spelling, in the listed order."""
    expr = None
    for k, required in REQUIRED_COLUMNS.items():
        branch = _missing_for(names, required)
        expr = F.when(kind == k, branch) if expr is None else expr.when(kind == k, branch)
    return expr.otherwise(F.array().cast("array<string>"))


def export_headers(export_file: DataFrame) -> DataFrame:
    """One row per export file with its parsed header, missing names and cleaned attributes."""
    names = header_names("header_text")
    return (
        export_file.select(
            "file_id", "kind", "file_name", "exported_at",
            clean_text("department").alias("department"),
            clean_text("shop").alias("shop"),
            names.alias("header_names"),
        )
        # a function's argument is computed once, a column once for every place that names it
        .withColumn("missing", F.transform(F.array("header_names"), lambda names: missing_columns(F.col("kind"), names))[0])
        .withColumn("has_cost", F.arrays_overlap("header_names", F.array(*[F.lit(c) for c in COST_COLUMNS])))
    )


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per (file_id, line_no).

    Rows sharing (file_id, line_no) are identical copies, so a distinct over
    all columns is the same de-duplication and runs as a hash aggregation.
    """
    return lines.distinct()


def conform_revenue(lines: DataFrame, dedupe: bool = True) -> DataFrame:
    return (distinct_lines(lines) if dedupe else lines).select(
        "file_id", "line_no",
        parse_day("date_text").alias("day"),
        clean_text("date_text").alias("date_text"),
        clean_text("department").alias("department"),
        clean_text("platform").alias("platform"),
        clean_text("sub_platform").alias("sub_platform"),
        parse_number("amount").alias("amount"),
        parse_number("target").alias("target"),
    )


def join_files(lines: DataFrame, files: DataFrame, export_file: DataFrame, how: str = "inner") -> DataFrame:
    """``lines`` with the columns of ``files``, which has at most one row for each row of ``export_file``."""
    return lines.join(F.broadcast(files) if export_file.count() <= MOST_SENT_FILES else files, "file_id", how)


def _with_file(lines: DataFrame, export_file: DataFrame, *extra: str, dedupe: bool = True) -> DataFrame:
    files = export_headers(export_file).select("file_id", "exported_at", *extra)
    return join_files(distinct_lines(lines) if dedupe else lines, files, export_file)


def conform_unit_sales(lines: DataFrame, export_file: DataFrame,
                       dedupe: bool = True) -> tuple[DataFrame, DataFrame]:
    """Typed sales rows (with exported_at) and the quarantined lines of incomplete files."""
    joined = _with_file(lines, export_file, "department", "missing", "has_cost", dedupe=dedupe)
    ok = joined.where(F.size("missing") == 0)
    sales = ok.select(
        "file_id", "line_no", "department",
        parse_day("date_text").alias("day"),
        clean_text("date_text").alias("date_text"),
        clean_text("platform").alias("platform"),
        clean_text("sub_platform").alias("sub_platform"),
        clean_text("product").alias("product"),
        parse_number("quantity").alias("quantity"),
        F.when(F.col("has_cost"), parse_number("cost")).otherwise(F.lit(0).cast("decimal(18,6)")).alias("cost"),
        "exported_at",
    )
    quarantine = joined.where(F.size("missing") > 0).select(
        "file_id", "line_no", "missing", "date_text", "platform", "sub_platform", "product",
        "quantity", "cost",
    )
    return sales, quarantine


def conform_damage(lines: DataFrame, export_file: DataFrame, dedupe: bool = True) -> DataFrame:
    joined = _with_file(lines, export_file, "department", dedupe=dedupe)
    return joined.select(
        "file_id", "line_no", "department",
        parse_day("date_text").alias("day"),
        clean_text("date_text").alias("date_text"),
        clean_text("platform").alias("platform"),
        clean_text("sub_platform").alias("sub_platform"),
        clean_text("product").alias("product"),
        parse_number("quantity").alias("quantity"),
        "exported_at",
    )


def conform_traffic(lines: DataFrame, export_file: DataFrame, dedupe: bool = True) -> DataFrame:
    """Typed traffic rows with the shop of their file.

    The current-traffic step keeps one line per key by a max over (file, line),
    which copies cannot change, so it may skip the de-duplication shuffle.
    """
    joined = _with_file(lines, export_file, "shop", dedupe=dedupe)
    return joined.select(
        "file_id", "line_no", "shop",
        parse_day("date_text").alias("day"),
        clean_text("date_text").alias("date_text"),
        clean_text("department").alias("department"),
        clean_text("product").alias("product"),
        clean_text("channel").alias("channel"),
        *[parse_number(c).alias(c) for c in MEASURES["traffic"]],
        "exported_at",
    )


def with_file_time(conformed: DataFrame, export_file: DataFrame) -> DataFrame:
    """Attach exported_at to conformed rows that lack it (revenue lines name no file attributes)."""
    return join_files(conformed, export_file.select("file_id", "exported_at"), export_file)


# ---------------------------------------------------------------- jobs

REVENUE_COLUMNS = ["file_id", "line_no", "day", "date_text", "department", "platform",
                   "sub_platform", "amount", "target"]
SALES_COLUMNS = ["file_id", "line_no", "department", "day", "date_text", "platform",
                 "sub_platform", "product", "quantity", "cost"]
DAMAGE_COLUMNS = ["file_id", "line_no", "department", "day", "date_text", "platform",
                  "sub_platform", "product", "quantity"]
TRAFFIC_COLUMNS = ["file_id", "line_no", "shop", "day", "date_text", "department", "product",
                   "channel", "visitors", "visitor_value", "order_value", "conversion_rate", "amount"]


def _curated(spark, rows: DataFrame, path: str, columns: list[str], **partitions: Column) -> DataFrame:
    """Write ``rows`` in folders by ``partitions`` and return them as stored."""
    rows = rows.select(*columns)
    write_report(rows.withColumns(partitions).hint("rebalance", *map(F.col, partitions)), path, list(partitions))
    return read_report(spark, path, rows.schema).select(*columns)


def ingest_revenue_exports(spark, root: str, out: str | None = None) -> DataFrame:
    """Store the typed revenue lines of every export under ``root`` by month, and return them.

    This and the other curated tables go to a new folder in ``out``, by default one of the run's own.
    """
    return _curated(spark, conform_revenue(ExportTables(spark, root).revenue_line),
                    f"{out or run_folder(spark, 'curated')}/revenue", REVENUE_COLUMNS, month=F.trunc("day", "month"))


def ingest_unit_sales_exports(spark, root: str, out: str | None = None) -> DataFrame:
    """Store typed sales lines by department and year, and return them.

    Lines of files that lack a required column go to ``sales_quarantine`` beside them, with the missing names.
    """
    t, out = ExportTables(spark, root), out or run_folder(spark, "curated")
    sales, quarantine = conform_unit_sales(t.unit_sale_line, t.export_file, dedupe=False)
    write_report(quarantine.distinct(), f"{out}/sales_quarantine")
    # copies of a line share its file and folder, so lines move once, both to lose their copies and to be written
    rows = sales.select(*SALES_COLUMNS, F.year("day").alias("year")).repartition("department", "year", "file_id").distinct()
    write_report(rows, f"{out}/sales", ["department", "year"])
    return read_report(spark, f"{out}/sales", rows.schema).select(*SALES_COLUMNS)


def ingest_damage_exports(spark, root: str, out: str | None = None) -> DataFrame:
    """Store typed monthly damage lines by department and month, signs intact, and return them."""
    t = ExportTables(spark, root)
    return _curated(spark, conform_damage(t.damage_line, t.export_file),
                    f"{out or run_folder(spark, 'curated')}/damage", DAMAGE_COLUMNS,
                    department=F.col("department"), month=F.trunc("day", "month"))


def ingest_traffic_exports(spark, root: str, out: str | None = None) -> DataFrame:
    """Store typed storefront traffic lines by department and month, and return them."""
    t = ExportTables(spark, root)
    return _curated(spark, conform_traffic(t.traffic_line, t.export_file),
                    f"{out or run_folder(spark, 'curated')}/traffic", TRAFFIC_COLUMNS,
                    department=F.col("department"), month=F.trunc("day", "month"))


# ------------------------------------------------------ header checks

_LINE_MEASURES = {
    "revenue_line": ("revenue", MEASURES["revenue"]),
    "unit_sale_line": ("sales", MEASURES["sales"]),
    "damage_line": ("damage", MEASURES["damage"]),
    "traffic_line": ("traffic", MEASURES["traffic"]),
}


def line_quality(lines: DataFrame, kind: str, measures: tuple[str, ...]) -> DataFrame:
    """Per file: distinct lines, lines with an invalid day, lines with a non-numeric measure."""
    bad_number = F.lit(False)
    for m in measures:
        bad_number = bad_number | (F.col(m).isNotNull() & ~F.coalesce(is_number(m), F.lit(False)))
    return (
        distinct_lines(lines)
        .groupBy("file_id")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count(F.when(parse_day("date_text").isNull(), 1)).alias("bad_day_lines"),
            F.count(F.when(bad_number, 1)).alias("bad_number_lines"),
        )
        .withColumn("kind", F.lit(kind))
    )


def validate_headers(tables: ExportTables) -> DataFrame:
    headers = export_headers(tables.export_file)
    quality = None
    for name, (kind, measures) in _LINE_MEASURES.items():
        part = line_quality(tables.table(name), kind, measures)
        quality = part if quality is None else quality.unionByName(part)
    joined = headers.join(quality, ["file_id", "kind"], "left")
    return joined.select(
        "file_id", "kind",
        (F.size("missing") == 0).alias("header_ok"),
        "missing",
        F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce("bad_day_lines", F.lit(0)).cast("bigint").alias("bad_day_lines"),
        F.coalesce("bad_number_lines", F.lit(0)).cast("bigint").alias("bad_number_lines"),
    )


def validate_export_headers(spark, root: str) -> DataFrame:
    """Header check and invalid-value counts for every export file."""
    return validate_headers(ExportTables(spark, root))


def business_dates(tables: ExportTables) -> DataFrame:
    parts = None
    for name in _LINE_MEASURES:
        part = tables.table(name).select(F.lit(name).alias("source"), "file_id", "line_no", "date_text")
        parts = part if parts is None else parts.unionByName(part)
    per_text = (
        parts.dropDuplicates(["source", "file_id", "line_no"])
        .groupBy("date_text")
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    day = parse_day("date_text")
    return per_text.select("date_text", day.alias("day"), day.isNotNull().alias("valid"), "lines")


def parse_business_dates(spark, root: str) -> DataFrame:
    """Every raw date spelling with the business day it maps to."""
    return business_dates(ExportTables(spark, root))


# -------------------------------------------------------- reference SQL

def _distinct(table: str) -> str:
    return f"(SELECT DISTINCT * FROM {table})"


INGEST_REVENUE_SQL = f"""
SELECT file_id, line_no, {q.day('date_text')} AS day, {q.text('date_text')} AS date_text,
       {q.text('department')} AS department, {q.text('platform')} AS platform,
       {q.text('sub_platform')} AS sub_platform,
       {q.number('amount')} AS amount, {q.number('target')} AS target
FROM {_distinct('revenue_line')} l
"""

_HEADERS_CTE = f"""
headers AS (
  SELECT file_id, kind, exported_at, file_name, {q.text('department')} AS department,
         {q.text('shop')} AS shop, {q.header_names('header_text')} AS names
  FROM export_file
),
checked AS (
  SELECT *,
    list_filter(CASE kind
      WHEN 'revenue' THEN [CASE WHEN NOT list_contains(names, '部门') THEN '部门' END,
                           CASE WHEN NOT list_contains(names, '平台') THEN '平台' END,
                           CASE WHEN NOT list_contains(names, '成交金额') THEN '成交金额' END]
      WHEN 'traffic' THEN [{', '.join(f"CASE WHEN NOT list_contains(names, '{n}') THEN '{n}' END" for (n,) in REQUIRED_COLUMNS['traffic'])}]
      WHEN 'sales' THEN [CASE WHEN NOT (list_contains(names, '统计日期') OR list_contains(names, '日期')) THEN '统计日期' END,
                         CASE WHEN NOT list_contains(names, '平台') THEN '平台' END,
                         CASE WHEN NOT list_contains(names, '子平台') THEN '子平台' END,
                         CASE WHEN NOT (list_contains(names, '产品名称') OR list_contains(names, '产品')) THEN '产品名称' END,
                         CASE WHEN NOT list_contains(names, '销售数量') THEN '销售数量' END]
      WHEN 'damage' THEN [CASE WHEN NOT (list_contains(names, '统计日期') OR list_contains(names, '日期')) THEN '统计日期' END,
                         CASE WHEN NOT list_contains(names, '平台') THEN '平台' END,
                         CASE WHEN NOT list_contains(names, '子平台') THEN '子平台' END,
                         CASE WHEN NOT (list_contains(names, '产品名称') OR list_contains(names, '产品')) THEN '产品名称' END,
                         CASE WHEN NOT list_contains(names, '销售数量') THEN '销售数量' END]
      ELSE CAST([] AS VARCHAR[]) END, lambda x: x IS NOT NULL) AS missing,
    (list_contains(names, '销售金额') OR list_contains(names, '销售成本')) AS has_cost
  FROM headers
)"""

SALES_CONFORMED = f"""
sales_conformed AS (
  SELECT l.file_id, l.line_no, h.department, {q.day('l.date_text')} AS day,
         {q.text('l.date_text')} AS date_text, {q.text('l.platform')} AS platform,
         {q.text('l.sub_platform')} AS sub_platform, {q.text('l.product')} AS product,
         {q.number('l.quantity')} AS quantity,
         CASE WHEN h.has_cost THEN {q.number('l.cost')} ELSE CAST(0 AS DECIMAL(18,6)) END AS cost,
         h.exported_at
  FROM {_distinct('unit_sale_line')} l JOIN checked h ON l.file_id = h.file_id
  WHERE len(h.missing) = 0
)"""

DAMAGE_CONFORMED = f"""
damage_conformed AS (
  SELECT l.file_id, l.line_no, h.department, {q.day('l.date_text')} AS day,
         {q.text('l.date_text')} AS date_text, {q.text('l.platform')} AS platform,
         {q.text('l.sub_platform')} AS sub_platform, {q.text('l.product')} AS product,
         {q.number('l.quantity')} AS quantity, h.exported_at
  FROM {_distinct('damage_line')} l JOIN checked h ON l.file_id = h.file_id
)"""

TRAFFIC_CONFORMED = f"""
traffic_conformed AS (
  SELECT l.file_id, l.line_no, h.shop, {q.day('l.date_text')} AS day,
         {q.text('l.date_text')} AS date_text, {q.text('l.department')} AS department,
         {q.text('l.product')} AS product, {q.text('l.channel')} AS channel,
         {q.number('l.visitors')} AS visitors, {q.number('l.visitor_value')} AS visitor_value,
         {q.number('l.order_value')} AS order_value, {q.number('l.conversion_rate')} AS conversion_rate,
         {q.number('l.amount')} AS amount, h.exported_at
  FROM {_distinct('traffic_line')} l JOIN checked h ON l.file_id = h.file_id
)"""

HEADERS_CTE = _HEADERS_CTE
CONFORMED_SALES_CTE = f"{HEADERS_CTE},{SALES_CONFORMED}"
CONFORMED_DAMAGE_CTE = f"{HEADERS_CTE},{DAMAGE_CONFORMED}"
CONFORMED_TRAFFIC_CTE = f"{HEADERS_CTE},{TRAFFIC_CONFORMED}"

CONFORMED_REVENUE_CTE = f"""
revenue_conformed AS (
  SELECT r.*, e.exported_at FROM ({INGEST_REVENUE_SQL}) r JOIN export_file e ON r.file_id = e.file_id
)"""

INGEST_UNIT_SALES_SQL = f"WITH {CONFORMED_SALES_CTE} SELECT {', '.join(SALES_COLUMNS)} FROM sales_conformed"
INGEST_DAMAGE_SQL = f"WITH {CONFORMED_DAMAGE_CTE} SELECT {', '.join(DAMAGE_COLUMNS)} FROM damage_conformed"
INGEST_TRAFFIC_SQL = f"WITH {CONFORMED_TRAFFIC_CTE} SELECT {', '.join(TRAFFIC_COLUMNS)} FROM traffic_conformed"


def _quality_sql(table: str, kind: str, measures: tuple[str, ...]) -> str:
    bad = " OR ".join(f"({m} IS NOT NULL AND NOT coalesce({q.is_number(m)}, false))" for m in measures)
    return (f"SELECT file_id, '{kind}' AS kind, count(*) AS lines, "
            f"count(*) FILTER (WHERE {q.day('date_text')} IS NULL) AS bad_day_lines, "
            f"count(*) FILTER (WHERE {bad}) AS bad_number_lines "
            f"FROM {_distinct(table)} GROUP BY file_id")


VALIDATE_EXPORT_HEADERS_SQL = f"""
WITH {_HEADERS_CTE},
quality AS (
  {' UNION ALL '.join(_quality_sql(t, k, m) for t, (k, m) in _LINE_MEASURES.items())}
)
SELECT c.file_id, c.kind, len(c.missing) = 0 AS header_ok, c.missing,
       CAST(coalesce(qq.lines, 0) AS BIGINT) AS lines,
       CAST(coalesce(qq.bad_day_lines, 0) AS BIGINT) AS bad_day_lines,
       CAST(coalesce(qq.bad_number_lines, 0) AS BIGINT) AS bad_number_lines
FROM checked c LEFT JOIN quality qq ON c.file_id = qq.file_id AND c.kind = qq.kind
"""

PARSE_BUSINESS_DATES_SQL = f"""
WITH lines AS (
  SELECT DISTINCT 'revenue_line' AS source, file_id, line_no, date_text FROM revenue_line
  UNION SELECT DISTINCT 'unit_sale_line', file_id, line_no, date_text FROM unit_sale_line
  UNION SELECT DISTINCT 'damage_line', file_id, line_no, date_text FROM damage_line
  UNION SELECT DISTINCT 'traffic_line', file_id, line_no, date_text FROM traffic_line
), per_text AS (
  SELECT date_text, count(*) AS lines FROM lines GROUP BY date_text
)
SELECT date_text, {q.day('date_text')} AS day, {q.day('date_text')} IS NOT NULL AS valid, lines
FROM per_text
"""
