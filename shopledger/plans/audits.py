"""Data-quality and restatement audits over the raw exports and current tables."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopledger.functions.clean import clean_text, parse_day, trim_ws
from shopledger.functions.labels import freshness_label
from shopledger.functions.ratios import nullable_ratio
from shopledger.operators.aggregates import dsum
from shopledger.operators.topk import top_k
from shopledger.plans import duckdb_rules as q
from shopledger.plans import ingest
from shopledger.plans.current import (
    CURRENT_DAMAGE_BODY, CURRENT_REVENUE_CTE, CURRENT_SALES_BODY, CURRENT_TRAFFIC_CTE,
    SALES_KEY, CurrentTables,
)
from shopledger.sources.tables import ExportTables

# Line table, export kind and the within-file business key of each fact.
LINE_TABLES = (
    ("revenue_line", "revenue", ("department", "platform", "sub_platform")),
    ("unit_sale_line", "sales", ("platform", "sub_platform", "product")),
    ("damage_line", "damage", ("platform", "sub_platform", "product")),
    ("traffic_line", "traffic", ("department", "product", "channel")),
)
LATE_AFTER_DAYS = 45
REEXPORT_SUFFIX = "_重导.csv"


def late_export_lines(tables: ExportTables, late_after: int = LATE_AFTER_DAYS) -> DataFrame:
    """Lines per fact and business month, how many arrived late and the worst delay.

    Lines are first counted per (file, day), so the join with the export files
    and the lateness arithmetic run on one row per file-day.
    """
    parts = None
    for table, kind, _ in LINE_TABLES:
        per_day = (ingest.distinct_lines(tables.table(table))
                   .select("file_id", parse_day("date_text").alias("day"))
                   .where(F.col("day").isNotNull())
                   .groupBy("file_id", "day").agg(F.count(F.lit(1)).alias("n"))
                   .withColumn("kind", F.lit(kind)))
        parts = per_day if parts is None else parts.unionByName(per_day)
    files = tables.export_file.select("file_id", "exported_at", "file_name")
    joined = parts.join(files, "file_id")
    lateness = F.datediff(F.to_date("exported_at"), F.col("day"))
    return joined.withColumn("lateness", lateness).groupBy("kind", F.trunc("day", "month").alias("month")).agg(
        F.sum("n").cast("bigint").alias("lines"),
        F.coalesce(F.sum(F.when(F.col("lateness") > late_after, F.col("n"))), F.lit(0)).cast("bigint").alias("late_lines"),
        F.max("lateness").cast("int").alias("max_lateness_days"),
        F.coalesce(F.sum(F.when(F.col("file_name").endswith(REEXPORT_SUFFIX), F.col("n"))), F.lit(0))
        .cast("bigint").alias("reexport_lines"),
    )


def duplicate_detail_keys(tables: ExportTables) -> DataFrame:
    """Per export file: distinct lines, distinct business keys, and the surplus."""
    parts = None
    for table, kind, cols in LINE_TABLES:
        lines = ingest.distinct_lines(tables.table(table))
        keyed = lines.select("file_id", parse_day("date_text").alias("day"), *[clean_text(c).alias(c) for c in cols])
        per_key = keyed.groupBy("file_id", "day", *cols).agg(F.count(F.lit(1)).alias("n"))
        per_file = per_key.groupBy("file_id").agg(F.sum("n").alias("lines"), F.count(F.lit(1)).alias("keys"))
        part = per_file.select("file_id", F.lit(kind).alias("kind"), F.col("lines").cast("bigint"),
                               F.col("keys").cast("bigint"))
        parts = part if parts is None else parts.unionByName(part)
    return parts.withColumn("surplus", F.col("lines") - F.col("keys"))


def sales_restatement_audit(tables: ExportTables) -> DataFrame:
    """Per file that is current for some sales key: keys replaced and added, units before and after."""
    per_file = CurrentTables(tables).sales_per_file().drop("cost", "lines")
    ranked = top_k(per_file, SALES_KEY, [F.col("exported_at").desc(), F.col("file_id").desc()], 2, "_r")
    per_key = ranked.groupBy(*SALES_KEY).agg(
        F.max(F.when(F.col("_r") == 1, F.col("file_id"))).alias("file_id"),
        F.max("_r").alias("_files"),
        F.sum(F.when(F.col("_r") == 1, F.col("quantity"))).alias("_after"),
        F.sum(F.when(F.col("_r") == 2, F.col("quantity"))).alias("_before"),
    )
    replaced = F.col("_files") == 2
    return per_key.groupBy("file_id").agg(
        F.count(F.when(replaced, 1)).cast("bigint").alias("keys_replaced"),
        F.count(F.when(~replaced, 1)).cast("bigint").alias("keys_new"),
        dsum(F.when(replaced, F.col("_before")), "quantity_before"),
        dsum(F.when(replaced, F.col("_after")), "quantity_after"),
    )


_BLANK_COLUMNS = {
    "revenue": ("department", "platform", "sub_platform"),
    "sales": ("department", "platform", "sub_platform", "product"),
    "damage": ("department", "platform", "sub_platform", "product"),
    "traffic": ("shop", "department", "product", "channel"),
}


def blank_member_rows(current: CurrentTables) -> DataFrame:
    """Blank dimension values per fact and column, with the revenue amount they carry."""
    facts = {"revenue": current.revenue(), "sales": current.sales(), "damage": current.damage(),
             "traffic": current.traffic()}
    parts = None
    for fact, cols in _BLANK_COLUMNS.items():
        df = facts[fact]
        aggs = [F.count(F.lit(1)).alias("rows")]
        for c in cols:
            aggs.append(F.count(F.when(F.col(c) == "", 1)).alias(f"b_{c}"))
            if fact == "revenue":
                aggs.append(F.sum(F.when(F.col(c) == "", F.col("amount"))).alias(f"a_{c}"))
        if fact == "revenue":
            aggs.append(F.sum("amount").alias("total"))
        one = df.agg(*aggs)
        for c in cols:
            share = (nullable_ratio(F.coalesce(F.col(f"a_{c}"), F.lit(0)), F.col("total"), 100.0)
                     if fact == "revenue" else F.lit(None).cast("double"))
            part = one.select(F.lit(fact).alias("fact"), F.lit(c).alias("column"),
                              F.col(f"b_{c}").cast("bigint").alias("blank_rows"),
                              F.col("rows").cast("bigint"), share.alias("amount_share_pct"))
            parts = part if parts is None else parts.unionByName(part)
    return parts


def fact_freshness(current: CurrentTables) -> DataFrame:
    parts = None
    for fact, df in (("revenue", current.revenue()), ("sales", current.sales()),
                     ("damage", current.damage()), ("traffic", current.traffic())):
        part = df.agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"),
                      F.count(F.lit(1)).cast("bigint").alias("rows")).select(
            F.lit(fact).alias("fact"), "first_day", "last_day", freshness_label("last_day").alias("label"), "rows")
        parts = part if parts is None else parts.unionByName(part)
    return parts


def nfkc(c):
    """Unicode NFKC normalization (full-width forms to ASCII, compatibility characters folded).

    An Arrow-batched pandas UDF; the function is built here so that Python
    workers receive it by value and need only the standard library.
    """
    def normalize(values: pd.Series) -> pd.Series:
        return values.map(lambda v: None if v is None else unicodedata.normalize("NFKC", v))

    return F.pandas_udf(normalize, T.StringType())(c)


def product_name_variants(current_sales: DataFrame, current_damage: DataFrame) -> DataFrame:
    """Product spellings that collapse to one name under NFKC and trimming.

    Normalization runs once per distinct product value, after the fact rows
    have been reduced to per-product counts.
    """
    s = current_sales.select("product", F.lit(1).alias("s"), F.lit(0).alias("d"))
    d = current_damage.select("product", F.lit(0).alias("s"), F.lit(1).alias("d"))
    per_product = (s.unionByName(d).where(F.col("product") != "")
                   .groupBy("product").agg(F.sum("s").cast("bigint").alias("sales_rows"),
                                           F.sum("d").cast("bigint").alias("damage_rows")))
    named = per_product.withColumn("normalized_name", trim_ws(nfkc(F.col("product"))))
    spellings = F.count(F.lit(1)).over(Window.partitionBy("normalized_name"))
    return (named.withColumn("_n", spellings).where(F.col("_n") >= 2)
            .select("normalized_name", "product", "sales_rows", "damage_rows"))


# ---------------------------------------------------------------- jobs

def late_export_lines_job(spark, root: str) -> DataFrame:
    """Lateness of export lines per fact and business month."""
    return late_export_lines(ExportTables(spark, root))


def duplicate_detail_keys_job(spark, root: str) -> DataFrame:
    """Surplus lines repeating a business key inside one export file."""
    return duplicate_detail_keys(ExportTables(spark, root))


def sales_restatement_audit_job(spark, root: str) -> DataFrame:
    """Keys replaced and added by each superseding sales file."""
    return sales_restatement_audit(ExportTables(spark, root))


def blank_member_rows_job(spark, root: str) -> DataFrame:
    """Current rows with blank dimension values per fact and column."""
    return blank_member_rows(CurrentTables.of(spark, root))


def fact_freshness_job(spark, root: str) -> DataFrame:
    """Earliest and latest valid day and freshness label of each fact."""
    return fact_freshness(CurrentTables.of(spark, root))


def product_name_variants_job(spark, root: str) -> DataFrame:
    """Product names that differ only in width, bracket style or surrounding space."""
    cur = CurrentTables.of(spark, root)
    return product_name_variants(cur.sales(), cur.damage())


# -------------------------------------------------------- reference SQL

def _lines_sql(table: str, kind: str, cols: tuple[str, ...]) -> str:
    keys = ", ".join(f"{q.text(c)} AS {c}" for c in cols)
    return f"SELECT file_id, '{kind}' AS kind, {q.day('date_text')} AS day, {keys} FROM (SELECT DISTINCT * FROM {table})"


LATE_EXPORT_LINES_SQL = f"""
WITH l AS ({' UNION ALL '.join(f"SELECT file_id, '{k}' AS kind, {q.day('date_text')} AS day FROM (SELECT DISTINCT * FROM {t})" for t, k, _ in LINE_TABLES)}),
j AS (SELECT l.kind, l.day, date_diff('day', l.day, CAST(e.exported_at AS DATE)) AS lateness, e.file_name
      FROM l JOIN export_file e ON l.file_id = e.file_id WHERE l.day IS NOT NULL)
SELECT kind, CAST(date_trunc('month', day) AS DATE) AS month, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(*) FILTER (WHERE lateness > 45) AS BIGINT) AS late_lines, CAST(max(lateness) AS INTEGER) AS max_lateness_days,
       CAST(count(*) FILTER (WHERE file_name LIKE '%_重导.csv') AS BIGINT) AS reexport_lines
FROM j GROUP BY ALL"""

DUPLICATE_DETAIL_KEYS_SQL = "\nUNION ALL\n".join(
    f"""SELECT file_id, '{k}' AS kind, CAST(count(*) AS BIGINT) AS lines,
  CAST(count(DISTINCT ({', '.join(['day', *c])})) AS BIGINT) AS keys,
  CAST(count(*) - count(DISTINCT ({', '.join(['day', *c])})) AS BIGINT) AS surplus
FROM ({_lines_sql(t, k, c)}) GROUP BY file_id""" for t, k, c in LINE_TABLES)

_SK = ", ".join(SALES_KEY)
SALES_RESTATEMENT_AUDIT_SQL = f"""WITH {ingest.CONFORMED_SALES_CTE},
pf AS (SELECT {_SK}, file_id, exported_at, sum(quantity) AS quantity FROM sales_conformed GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY {_SK} ORDER BY exported_at DESC, file_id DESC) AS rn FROM pf),
k AS (SELECT {_SK}, max(file_id) FILTER (WHERE rn = 1) AS file_id, max(rn) AS files,
             sum(quantity) FILTER (WHERE rn = 1) AS after, sum(quantity) FILTER (WHERE rn = 2) AS before
      FROM r WHERE rn <= 2 GROUP BY ALL)
SELECT file_id, CAST(count(*) FILTER (WHERE files = 2) AS BIGINT) AS keys_replaced,
       CAST(count(*) FILTER (WHERE files = 1) AS BIGINT) AS keys_new,
       CAST(coalesce(sum(before) FILTER (WHERE files = 2), 0) AS DECIMAL(28,6)) AS quantity_before,
       CAST(coalesce(sum(after) FILTER (WHERE files = 2), 0) AS DECIMAL(28,6)) AS quantity_after
FROM k GROUP BY file_id"""

_ALL_CURRENT_CTE = (
    f"{CURRENT_TRAFFIC_CTE},{ingest.SALES_CONFORMED},{ingest.DAMAGE_CONFORMED},{CURRENT_SALES_BODY},"
    f"{CURRENT_DAMAGE_BODY},{CURRENT_REVENUE_CTE}"
)


def _blank_sql(fact: str, table: str, cols: tuple[str, ...]) -> str:
    out = []
    for c in cols:
        share = (q.ratio_null(f"coalesce(sum(amount) FILTER (WHERE {c} = ''), 0)", "sum(amount)", "100.0")
                 if fact == "revenue" else "CAST(NULL AS DOUBLE)")
        out.append(f"SELECT '{fact}' AS fact, '{c}' AS \"column\", CAST(count(*) FILTER (WHERE {c} = '') AS BIGINT) AS blank_rows, "
                   f"CAST(count(*) AS BIGINT) AS rows, {share} AS amount_share_pct FROM {table}")
    return " UNION ALL ".join(out)


BLANK_MEMBER_ROWS_SQL = f"WITH {_ALL_CURRENT_CTE}\n" + " UNION ALL ".join(
    _blank_sql(f, f"current_{f}", c) for f, c in _BLANK_COLUMNS.items())

FACT_FRESHNESS_SQL = f"WITH {_ALL_CURRENT_CTE}\n" + " UNION ALL ".join(
    f"SELECT '{f}' AS fact, min(day) AS first_day, max(day) AS last_day, "
    f"coalesce(strftime(max(day), '%Y-%m-%d'), '—') AS label, CAST(count(*) AS BIGINT) AS rows FROM current_{f}"
    for f in ("revenue", "sales", "damage", "traffic"))
