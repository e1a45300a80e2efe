"""Approximate reports stay within their error bounds; analytics recover planted patterns."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from shopledger.plans import analytics, sales
from shopledger.plans.current import CurrentTables
from shopledger.plans.traffic import traffic_daily


SALES = ("department string, day date, platform string, sub_platform string, product string, "
         "quantity decimal(28,6), cost decimal(28,6)")


def test_forecast_recovers_a_weekday_pattern(spark):
    start = dt.date(2025, 9, 1)
    rows = []
    for i in range(120):
        d = start + dt.timedelta(days=i)
        rows.append(("常温", d, "天猫", "s", "p", Decimal(20 if d.weekday() >= 5 else 10), Decimal(0)))
    f = analytics.daily_sales_forecast(spark.createDataFrame(rows, SALES)).collect()
    assert len(f) == 14
    for r in f:
        assert abs(r.forecast_quantity - (20 if r.day.weekday() >= 5 else 10)) < 1e-9


def test_clusters_separate_two_shapes(spark):
    rows = []
    for p in range(6):
        for w in range(52):
            d = dt.date(2025, 1, 1) + dt.timedelta(days=7 * w)
            q = (w + 1) if p < 3 else (52 - w)
            rows.append(("常温", d, "天猫", "s", f"{'up' if p < 3 else 'down'}{p}", Decimal(q * (p + 1)), Decimal(0)))
    out = analytics.product_demand_clusters(spark.createDataFrame(rows, SALES), k=2).collect()
    groups = {}
    for r in out:
        groups.setdefault(r.cluster, set()).add(r.product[:2])
    assert sorted(map(sorted, groups.values())) == [["do"], ["up"]]


def test_forecast_holds_up_on_held_out_days(spark, data_dir):
    import os
    for sf in ("sf0.001", "sf0.01"):
        cur = CurrentTables.of(spark, os.path.join(data_dir, sf)).sales().where(F.col("day").isNotNull())
        last = cur.agg(F.max("day")).first()[0]
        cut = last - dt.timedelta(days=14)
        hist = cur.where(F.col("day") <= cut)
        fc = analytics.daily_sales_forecast(hist)
        actual = cur.where(F.col("day") > cut).groupBy("department", "platform", "day").agg(
            F.sum("quantity").cast("double").alias("a"))
        flat = hist.where(F.col("day") > cut - dt.timedelta(days=28)).groupBy("department", "platform").agg(
            (F.sum("quantity").cast("double") / 28).alias("flat"))
        j = (fc.join(actual, ["department", "platform", "day"], "left")
             .join(flat, ["department", "platform"], "left").fillna(0.0, ["a", "flat"]))
        r = j.agg(F.sum(F.abs(F.col("forecast_quantity") - F.col("a"))).alias("fe"),
                  F.sum(F.abs(F.col("flat") - F.col("a"))).alias("ne")).first()
        assert fc.count() == 14 * fc.select("department", "platform").distinct().count()
        assert r.fe <= 1.05 * r.ne


def test_steady_sales_forecast_steady_sales_around_a_campaign(spark):
    for last in (dt.date(2026, 5, 30), dt.date(2026, 6, 12), dt.date(2026, 6, 20), dt.date(2026, 8, 1)):
        days = [last - dt.timedelta(days=n) for n in range(200)]
        rows = [("常温", d, "天猫", "s", "p", Decimal(10), Decimal(0)) for d in days]
        rows.append(("常温", days[150], "京东", "s", "p", Decimal(5), Decimal(0)))  # long without sales
        out = analytics.daily_sales_forecast(spark.createDataFrame(rows, SALES)).collect()
        assert len(out) == 28 and all(x is not None for r in out for x in r)
        steady = [r for r in out if r.platform == "天猫" and not dt.date(2026, 5, 13) <= r.day <= dt.date(2026, 6, 20)]
        assert all(abs(r.forecast_quantity - 10) < 0.2 for r in steady)


def test_products_without_sales_in_the_year_are_clustered_too(spark):
    rows = [("常温", dt.date(2025, 1, 1 + p), "天猫", "s", f"p{p}", Decimal(p + 1), Decimal(0)) for p in range(6)]
    rows += [("常温", dt.date(2026, 3, 1), "天猫", "s", "new", Decimal(4), Decimal(0)),
             ("常温", dt.date(2025, 3, 1), "天猫", "s", "returned", Decimal(-4), Decimal(0))]
    found = analytics.product_demand_clusters(spark.createDataFrame(rows, SALES), k=2).collect()
    assert {r["product"] for r in found} == {f"p{p}" for p in range(6)} | {"new", "returned"}


def test_weekly_curves_are_means_over_all_years(spark):
    def sold(product, day, quantity):
        return "常温", day, "天猫", "s", product, Decimal(quantity), Decimal(0)

    rows = [sold("old", dt.date(2025, 1, 1), 10), sold("old", dt.date(2026, 1, 2), 30), sold("old", dt.date(2025, 7, 2), 20),
            sold("new", dt.date(2026, 2, 5), 6), sold("new", dt.date(2026, 3, 11), 2)]
    found = {r["product"]: r for r in analytics.weekly_shapes(spark.createDataFrame(rows, SALES)).collect()}
    assert {w: round(x, 9) for w, x in enumerate(found["old"]["shape"]) if x} == {0: 0.5, 26: 0.5}
    assert {w: round(x, 9) for w, x in enumerate(found["new"]["shape"]) if x} == {5: 0.75, 9: 0.25}
    assert found["old"].total_quantity == 60 and found["new"].active_weeks == 2


def test_forecast_reads_the_sales_once(spark, scratch):
    day = dt.date(2026, 3, 2)
    spark.createDataFrame([("常温", "天猫", f"p{i % 8}", day + dt.timedelta(days=i), Decimal(i % 7 + 1)) for i in range(80)],
                          "department string, platform string, product string, day date, quantity decimal(28,6)").write.parquet(f"{scratch}/sales")
    sales = spark.read.parquet(f"{scratch}/sales")
    assert not any(f.startswith(f"file://{scratch}") for f in analytics.daily_sales_forecast(sales).inputFiles())


def test_weekly_curves_read_the_sales_once(spark, scratch):
    spark.range(80).selectExpr("concat('p', id % 8) product", "date_add(date '2026-03-02', int(id)) day", "cast(id % 7 + 1 as decimal(28,6)) quantity") \
        .write.parquet(f"{scratch}/sales")
    shapes = analytics.weekly_shapes(spark.read.parquet(f"{scratch}/sales"))
    assert shapes.count() == 8 and not any(f.startswith(f"file://{scratch}") for f in shapes.inputFiles())
