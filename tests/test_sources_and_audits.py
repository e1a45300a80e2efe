"""CSV exports, product-name variants and plan properties."""

import os
import unicodedata
from decimal import Decimal

import pytest

from shopledger.plans import audits, ingest
from shopledger.plans.current import CurrentTables


def test_name_variants_match_python_nfkc(spark, small_root):
    cur = CurrentTables.of(spark, small_root)
    got = {(r.normalized_name, r.product) for r in audits.product_name_variants(cur.sales(), cur.damage()).collect()}
    products = {r.product for r in cur.sales().select("product").union(cur.damage().select("product")).distinct()
                .collect() if r.product}
    from shopledger.functions.clean import WHITESPACE
    groups = {}
    for p in products:
        groups.setdefault(unicodedata.normalize("NFKC", p).strip(WHITESPACE), set()).add(p)
    expected = {(n, p) for n, ps in groups.items() if len(ps) > 1 for p in ps}
    assert got == expected


def test_report_plans_stay_in_the_jvm(spark, small_root):
    from shopledger.plans import sales, traffic
    for df in (sales.sales_board_job(spark, small_root), traffic.traffic_detail_job(spark, small_root)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_range_filter_reaches_the_scan(spark, scratch, small_root):
    import datetime as dt
    from pyspark.sql import functions as F
    path = os.path.join(scratch, "current_sales")
    CurrentTables.of(spark, small_root).sales().write.parquet(path)
    df = spark.read.parquet(path).where(F.col("day").between(F.lit(dt.date(2026, 5, 13)), F.lit(dt.date(2026, 6, 20))))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(day), GreaterThanOrEqual(day" in plan


def test_curated_sales_are_stored_with_their_quarantine(spark, scratch, small_root):
    from shopledger.plans import ingest
    from shopledger.sources.tables import ExportTables
    returned = ingest.ingest_unit_sales_exports(spark, small_root, scratch)
    stored = spark.read.parquet(f"{scratch}/sales")
    assert set(stored.columns) >= {"department", "year", "day", "quantity"}
    t = ExportTables(spark, small_root)
    sales, quarantine = ingest.conform_unit_sales(t.unit_sale_line, t.export_file)
    direct = sales.select(*returned.columns)
    assert returned.exceptAll(direct).count() == 0 and direct.exceptAll(returned).count() == 0
    assert spark.read.parquet(f"{scratch}/sales_quarantine").count() == quarantine.count()


def test_sales_file_without_a_required_column_is_set_aside(spark, scratch):
    import datetime as dt
    from shopledger.plans import ingest
    from shopledger.sources.tables import SCHEMAS
    files = [(1, "a.csv", "sales", "常温", None, dt.datetime(2026, 6, 1), "统计日期,平台,子平台,产品名称,销售数量"),
             (2, "b.csv", "sales", "常温", None, dt.datetime(2026, 6, 2), "统计日期,平台,产品名称,销售数量")]
    lines = [(1, 2, "2026-05-01", "天猫", "s", "p", "3", "9"), (2, 2, "2026-05-01", "天猫", None, "p", "4", None)]
    for name, rows in (("export_file", files), ("unit_sale_line", lines)):
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{scratch}/in/{name}.parquet")
    kept = ingest.ingest_unit_sales_exports(spark, f"{scratch}/in", f"{scratch}/out").collect()
    assert [(r.file_id, r.quantity, r.cost) for r in kept] == [(1, 3, 0)]
    aside = spark.read.parquet(f"{scratch}/out/sales_quarantine").collect()
    assert [(r.file_id, r.missing) for r in aside] == [(2, ["子平台"])]


def test_revenue_filter_and_cascade(spark):
    import datetime as dt
    from pyspark.sql import functions as F
    from shopledger.functions.ordering import sort_facts
    from shopledger.operators.filters import cascading_members, filter_revenue
    d = dt.date(2026, 6, 1)
    df = spark.createDataFrame([(d, "常温", "天猫", "a", 1), (d, "", "天猫", "b", 2), (d, "常温", "", "c", 3),
                                (None, "常温", "京东", "d", 4), (d, "常温", "新平台", "e", 5)],
                               "day date, department string, platform string, sub_platform string, amount int")
    assert filter_revenue(df, d, d).count() == 2
    assert filter_revenue(df, d, d, platforms=["天猫"]).count() == 1
    assert filter_revenue(df, d, d, platforms=[""]).count() == 1
    platforms, subs = cascading_members(df, d, d, "天猫")
    assert {r[0] for r in platforms.collect()} == {"天猫", "", "新平台"}
    assert {r.sub_platform for r in subs.collect()} == {"a", "b"}
    order = [r.sub_platform for r in sort_facts(df, "revenue").collect()]
    assert order == ["b", "a", "c", "e", "d"]


def test_visitor_value_mismatch_brute_force(spark, small_root):
    from shopledger.plans import traffic
    cur = CurrentTables.of(spark, small_root).traffic()
    expected = {(r.shop, r.day, r.department, r.product, r.channel) for r in cur.collect()
                if r.visitors > 0 and abs(float(r.visitor_value) - float(r.amount) / float(r.visitors)) > 0.01}
    found = traffic.visitor_value_mismatch(cur)
    assert found.columns == ["shop", "day", "department", "product", "channel", "visitor_value", "recomputed",
                             "difference"]
    assert {tuple(r[:5]) for r in found.collect()} == expected and expected


def test_sales_lines_lose_their_copies_on_the_way_to_their_folders(spark, small_root, scratch, monkeypatch):
    monkeypatch.setattr("shopledger.plans.ingest.distinct_lines", lambda lines: pytest.fail("lines move for their copies alone"))
    stored = ingest.ingest_unit_sales_exports(spark, small_root, scratch)
    assert stored.count() == stored.select("file_id", "line_no").distinct().count() > 0
