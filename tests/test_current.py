"""Restated lines: the latest export wins per business key, merges are idempotent."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shopledger.plans.current import (
    LINES_IN_A_TASK, PRODUCT_IN_SHOP, SALES_KEY, CurrentTables, current_summed, lines_by_key, merge_summed, per_file_sums,
    resolve_latest_line, traffic_candidates,
)
from shopledger.sources.tables import SCHEMAS, ExportTables

T0 = dt.datetime(2026, 7, 1, 9, 0)
T1 = dt.datetime(2026, 8, 1, 9, 0)

SCHEMA = ("department string, day date, platform string, sub_platform string, product string, "
          "quantity decimal(18,6), cost decimal(18,6), file_id long, exported_at timestamp_ntz, line_no int")


def _rows(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def _sales(spark):
    d = dt.date(2026, 6, 1)
    return _rows(spark, [
        ("常温", d, "天猫", "s1", "p", Decimal(2), Decimal(10), 1, T0, 2),
        ("常温", d, "天猫", "s1", "p", Decimal(3), Decimal(15), 1, T0, 3),   # same key twice in one file
        ("常温", d, "天猫", "s1", "p", Decimal(7), Decimal(70), 2, T1, 2),   # a later re-export
        ("常温", d, "天猫", "s1", "q", Decimal(1), Decimal(5), 1, T0, 4),
        ("常温", None, "天猫", "s1", "q", Decimal(4), Decimal(4), 1, T0, 5),  # a null day is a key value
        ("低温", d, "京东", "s2", "p", Decimal(5), Decimal(5), 3, T0, 2),
        ("低温", d, "京东", "s2", "p", Decimal(6), Decimal(6), 4, T0, 2),    # same time: larger file wins
    ])


def test_latest_file_wins_and_same_file_lines_add(spark):
    out = {(r.department, r.day, r.product): r for r in
           current_summed(_sales(spark), SALES_KEY, ["quantity", "cost"]).collect()}
    d = dt.date(2026, 6, 1)
    assert out[("常温", d, "p")].quantity == Decimal(7) and out[("常温", d, "p")].file_id == 2
    assert out[("常温", d, "q")].quantity == Decimal(1)
    assert out[("常温", None, "q")].quantity == Decimal(4)
    assert out[("低温", d, "p")].file_id == 4 and out[("低温", d, "p")].quantity == Decimal(6)
    assert len(out) == 4


def test_merge_is_idempotent_and_order_free(spark):
    rows = _sales(spark)
    m = ["quantity", "cost"]
    per = per_file_sums(rows, SALES_KEY, m)
    once = merge_summed(None, per, SALES_KEY, m)
    first, second = per.where(F.col("file_id").isin(1, 3)), per.where(F.col("file_id").isin(2, 4))
    a = merge_summed(merge_summed(None, first, SALES_KEY, m), second, SALES_KEY, m)
    b = merge_summed(merge_summed(None, second, SALES_KEY, m), first, SALES_KEY, m)
    again = merge_summed(once, per, SALES_KEY, m)
    norm = lambda df: sorted(map(tuple, df.select(*SALES_KEY, *m, "file_id", "lines").collect()), key=str)
    assert norm(a) == norm(once) == norm(b) == norm(again)


def test_traffic_takes_the_last_line_of_the_latest_file(spark):
    d = dt.date(2026, 8, 13)
    schema = ("shop string, day date, department string, product string, channel string, exported_at timestamp_ntz, "
              "file_id long, line_no int, visitors decimal(18,6), visitor_value decimal(18,6), "
              "order_value decimal(18,6), conversion_rate decimal(18,6), amount decimal(18,6)")
    v = lambda n: Decimal(n)
    rows = spark.createDataFrame([
        ("s", d, "八喜", "all", "all", T0, 1, 5, v(10), v(1), v(1), v(0), v(10)),
        ("s", d, "八喜", "all", "all", T0, 1, 9, v(20), v(1), v(1), v(0), v(20)),
        ("s", d, "八喜", "all", "all", T0, 1, 9, v(20), v(1), v(1), v(0), v(20)),  # an identical copy
        ("s", d, "八喜", "all", "all", T1, 2, 1, v(30), v(1), v(1), v(0), v(30)),
        ("s", d, "八喜", "550g", "品牌", T0, 1, 7, v(3), v(1), v(1), v(0), v(3)),
    ], schema)
    out = {r.product: r for r in resolve_latest_line(traffic_candidates(rows)).collect()}
    assert out["all"].visitors == Decimal(30) and out["all"].file_id == 2
    assert out["550g"].visitors == Decimal(3)


def _stored_exports(spark, folder):
    files = [(1, "a.csv", "sales", "常温", None, T0, "日期,平台,子平台,产品,销售数量,销售金额"),
             (2, "b.csv", "sales", "常温", None, T1, "日期,平台,子平台,产品,销售数量,销售金额")]
    lines = [(1, 2, "2026-06-01", "天猫", "s1", "p", "2", "10"), (1, 2, "2026-06-01", "天猫", "s1", "p", "2", "10"),
             (1, 3, "2026-06-01", " 天猫", "s1", "p", "3", "15"), (1, 4, "2026-06-02", "天猫", "s1", "p", "1", "5"),
             (2, 2, "2026/6/2", "天猫", "s1", "p", "4", "20"), (2, 2, "2026/6/2", "天猫", "s1", "p", "4", "20")]
    for name, rows in (("export_file", files), ("unit_sale_line", lines)):
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    return ExportTables(spark, folder, spread_lines=False)


def test_lines_are_shuffled_once_for_current_sales_and_their_months(spark, scratch):
    sales = CurrentTables(_stored_exports(spark, scratch)).sales()
    months = sales.groupBy("department", "platform", "sub_platform", "product", F.trunc("day", "month").alias("month")).agg(
        F.sum("quantity").alias("quantity"), F.sum("lines").alias("lines"))
    assert months._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert [(r.quantity, r.lines) for r in months.collect()] == [(Decimal(9), 3)]


def test_lines_move_once_however_many_files_there_are(spark, small_root, capsys):
    """A file table too large for Spark to send by itself must not make every line move to meet its file."""
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        current = CurrentTables(ExportTables(spark, small_root, spread_lines=False))
        for table in (current.revenue, current.sales, current.damage, current.traffic):
            table().explain()
            plan = capsys.readouterr().out
            assert plan.count("Exchange hashpartitioning") == 1 and "SortMergeJoin" not in plan
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_more_lines_make_more_tasks_and_not_larger_ones(spark):
    """A task that has to group too many lines writes them to disk several times over."""
    rows = _sales(spark)
    lines = lambda n: lines_by_key(rows.union(rows), SALES_KEY, ["quantity", "cost"], PRODUCT_IN_SHOP, n)
    many = lines(100 * LINES_IN_A_TASK)
    assert many.rdd.getNumPartitions() == 100
    assert many.count() == lines(1).count() == rows.count()
