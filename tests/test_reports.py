"""Report rules on small hand-made tables: worked examples and edge cases."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from shopledger.operators.windows import bucketed_position, run_spans
from shopledger.plans import  sales, traffic

D = Decimal
T0 = dt.datetime(2026, 9, 1)

TRAFFIC = ("shop string, day date, department string, product string, channel string, visitors decimal(18,6), "
           "visitor_value decimal(18,6), order_value decimal(18,6), conversion_rate decimal(18,6), "
           "amount decimal(18,6), file_id long, exported_at timestamp_ntz")
SALES = ("department string, day date, platform string, sub_platform string, product string, "
         "quantity decimal(28,6), cost decimal(28,6), file_id long, exported_at timestamp_ntz, lines long")
REVENUE = ("day date, department string, platform string, sub_platform string, amount decimal(28,6), "
           "target decimal(28,6), file_id long, exported_at timestamp_ntz, lines long")


def _t(day, product, channel, visitors, order_value, conversion, amount, dept="八喜"):
    return ("s", day, dept, product, channel, D(visitors), D(0), D(order_value), D(conversion), D(amount), 1, T0)


def test_weighted_traffic_metrics_and_channel_shares(spark):
    d = dt.date(2026, 8, 13)
    rows = spark.createDataFrame([
        _t(d, "1100g", "品牌", 359, "142.83", "0.0613", "3142.15"),
        _t(d, "1100g", "站内", 748, "123.94", "0.0802", "7436.55"),
        _t(d, "1100g", "站外", 1528, "112.68", "0.0478", "8226"),
        _t(d, "1100g", "直播", 0, "50", "0.5", "0"),  # an unlisted channel with no visitors
    ], TRAFFIC)
    day = traffic.featured_product_daily(rows).first()
    assert day.visitors == D(2635) and day.amount == D("18804.70")
    assert day.order_value == pytest.approx(119.984110, abs=1e-6)
    assert day.conversion_rate == pytest.approx(0.058837, abs=1e-6)
    assert day.visitor_value == pytest.approx(7.136509, abs=1e-6)
    by_channel = traffic.traffic_daily_by_channel(rows)
    shares = {r.channel: r.share_pct for r in traffic.channel_share(by_channel).collect()}
    assert shares == {"品牌": 16.71, "站内": 39.55, "站外": 43.74, "直播": 0.0}
    pos = {r.channel: r.channel_position for r in by_channel.collect()}
    assert pos == {"品牌": 1, "站内": 2, "站外": 3, "直播": 4}
    zero = by_channel.where(F.col("channel") == "直播").first()
    assert (zero.visitor_value, zero.order_value, zero.conversion_rate) == (0.0, 0.0, 0.0)


def test_channel_share_is_null_on_zero_turnover(spark):
    d = dt.date(2026, 8, 13)
    rows = spark.createDataFrame([_t(d, "550g", "品牌", 5, "1", "0.1", "0")], TRAFFIC)
    assert traffic.channel_share(traffic.traffic_daily_by_channel(rows)).first().share_pct is None


def test_day_over_day_cards(spark):
    rows = spark.createDataFrame([
        _t(dt.date(2026, 8, 19), "all", "all", 11147, "116.24", "0.1247", "161573.71"),
        _t(dt.date(2026, 8, 20), "all", "all", 26502, "90.46", "0.1028", "246414.06"),
        _t(dt.date(2026, 8, 20), "550g", "品牌", 99999, "1", "1", "1"),  # product rows never enter store cards
    ], TRAFFIC)
    card = traffic.traffic_day_over_day(traffic.traffic_daily(rows)).first()
    assert card.latest_day == dt.date(2026, 8, 20) and card.previous_day == dt.date(2026, 8, 19)
    assert card.visitors_change_pct == pytest.approx(137.750067, abs=1e-6)
    assert card.amount_change_pct == pytest.approx(52.508759, abs=1e-6)
    assert card.conversion_change_pts == pytest.approx(-2.19, abs=1e-9)
    assert card.visitor_value_change == pytest.approx(-5.196874, abs=1e-6)
    assert card.order_value_change == pytest.approx(-25.78, abs=1e-9)


def test_single_store_day_has_no_deltas(spark):
    rows = spark.createDataFrame([_t(dt.date(2026, 8, 1), "all", "all", 10, "1", "0.1", "5")], TRAFFIC)
    card = traffic.traffic_day_over_day(traffic.traffic_daily(rows)).first()
    assert card.previous_day is None and card.visitors_change_pct is None and card.order_value_change is None


def test_traffic_detail_orders_by_date_not_text(spark):
    rows = spark.createDataFrame([
        _t(dt.date(2026, 8, 19), "550g", "品牌", 1, "1", "1", "1"),
        _t(dt.date(2026, 8, 20), "550g", "品牌", 1, "1", "1", "1"),
        _t(None, "550g", "品牌", 1, "1", "1", "1"),
    ], TRAFFIC)
    got = [(r.day, r.position) for r in traffic.traffic_detail(rows).orderBy("position").collect()]
    assert got == [(dt.date(2026, 8, 20), 1), (dt.date(2026, 8, 19), 2), (None, 3)]


def test_bucketed_position_equals_row_number(spark):
    df = spark.range(0, 500).select((F.col("id") % 3).cast("string").alias("g"),
                                    F.when(F.col("id") % 7 == 0, None).otherwise(F.col("id") % 11).alias("b"),
                                    F.col("id"))
    ranked = bucketed_position(df, ["g"], [F.col("b").desc_nulls_last()], ["b"], [F.col("id")], "p")
    from pyspark.sql import Window
    check = ranked.withColumn("q", F.row_number().over(Window.partitionBy("g").orderBy(
        F.col("b").desc_nulls_last(), "id")))
    assert check.where(F.col("p") != F.col("q")).count() == 0 and check.count() == 500


def test_run_spans(spark):
    df = spark.createDataFrame([(1, "a", "p"), (2, "a", "q"), (3, "b", "q"), (4, "b", "p")],
                               "position int, department string, platform string")
    out = run_spans(df, ["department", "platform"]).orderBy("position").collect()
    assert [r.department_span for r in out] == [2, 0, 2, 0]
    assert [r.platform_span for r in out] == [1, 2, 0, 1]


def _sales_rows(spark, rows):
    return spark.createDataFrame([(*r, 1, T0, 1) for r in rows], SALES)


def test_top_products_breaks_ties_by_name(spark):
    d = dt.date(2026, 5, 1)
    rows = [("常温", d, "天猫", "s", f"p{i:02d}", D(100 - i), D(0)) for i in range(14)]
    rows += [("常温", d, "天猫", "s", "zz", D(10), D(0)), ("常温", d, "天猫", "s", "yy", D(10), D(0))]
    top = sales.top_products(_sales_rows(spark, rows)).orderBy("rank").collect()
    assert len(top) == 15 and top[-1].product == "yy"


def test_detail_rounds_half_to_even(spark):
    d = dt.date(2026, 5, 1)
    rows = [("常温", d, "天猫", "s", "a", D("2.5"), D("1.005")), ("常温", d, "天猫", "s", "b", D("3.5"), D("1.015"))]
    out = {r.product: (r.quantity, r.cost) for r in sales.sales_detail(_sales_rows(spark, rows)).collect()}
    assert out == {"a": (D(2), D("1.00")), "b": (D(4), D("1.02"))}


def test_unknown_department_is_an_error(spark):
    rows = _sales_rows(spark, [("常温", dt.date(2026, 5, 1), "天猫", "s", "a", D(1), D(1))])
    with pytest.raises(ValueError):
        sales.department_sales_slice(rows, rows.drop("cost"), "不存在", 2026)


def test_board_ranges_go_to_the_rows_and_not_all_rows_of_a_department_to_one_task(spark):
    d = dt.date(2026, 6, 20)
    rows = spark.createDataFrame([("常温", d, "天猫", "s", "p", D(2), D(3)), ("常温", dt.date(2026, 5, 1), "天猫", "s", "p", D(9), D(9))],
                                 "department string, day date, platform string, sub_platform string, product string, "
                                 "quantity decimal(28,6), cost decimal(28,6)")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        detail = sales.sales_board_tables(rows, rows)["detail"]
        assert "SortMergeJoin" not in detail._jdf.queryExecution().executedPlan().toString()
        assert [(r.day, r.quantity) for r in detail.collect()] == [(d, 2)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
