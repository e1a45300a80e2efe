"""Traffic board reports over current traffic.

Store rows (product ``all``) are measured on their own and are never derived
from, or added to, product rows.  Order value and conversion are weighted by
visitors; visitor value is recomputed as amount / visitors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopledger.functions.labels import compact_wan_label, month_day_label
from shopledger.functions.ordering import CHANNEL_ORDER, business_rank
from shopledger.functions.ratios import guarded_ratio, nullable_ratio, pct_change, round_share
from shopledger.operators.aggregates import dsum, traffic_metrics
from shopledger.operators.filters import trailing_ranges, valid_days
from shopledger.operators.topk import top_k
from shopledger.operators.windows import bucketed_position, day_ordinal, position, with_previous
from shopledger.plans import duckdb_rules as q
from shopledger.plans.current import CURRENT_TRAFFIC_CTE, TRAFFIC_KEY, CurrentTables

STORE = "all"
FEATURED_PRODUCTS = ("550g", "1100g")
BOARD_DAYS = 14
METRICS = ["visitors", "amount", "visitor_value", "order_value", "conversion_rate"]


def store_rows(current: DataFrame) -> DataFrame:
    return current.where(F.col("product") == STORE)


def product_rows(current: DataFrame) -> DataFrame:
    return current.where(F.col("product") != STORE)


def traffic_daily(current: DataFrame) -> DataFrame:
    return traffic_metrics(valid_days(store_rows(current)), ["department", "day"])


def traffic_daily_by_channel(current: DataFrame) -> DataFrame:
    by = ["department", "product", "day", "channel"]
    m = traffic_metrics(valid_days(product_rows(current)), by)
    return m.withColumn("channel_position", position(
        [business_rank("channel", CHANNEL_ORDER), F.col("channel")], ["department", "product", "day"]))


def with_channel_share(by_channel: DataFrame) -> DataFrame:
    """Add each channel's percentage of the product-day turnover, 2 decimals; null on a zero total."""
    total = F.sum("amount").over(Window.partitionBy("department", "product", "day"))
    return by_channel.withColumn("share_pct", F.when(
        total.cast("double") != 0, round_share(F.col("amount").cast("double") / total.cast("double") * F.lit(100.0))))


def channel_share(by_channel: DataFrame) -> DataFrame:
    return with_channel_share(by_channel).select("department", "product", "day", "channel", "amount", "share_pct")


def traffic_day_over_day(daily: DataFrame) -> DataFrame:
    """Latest store day against the previous observed store day, per department."""
    prev = with_previous(daily, METRICS[:1] + METRICS[1:], ["department"])
    latest = top_k(prev, ["department"], [F.col("day").desc()], 1, "_r")
    return latest.select(
        "department", F.col("day").alias("latest_day"), F.col("prev_day").alias("previous_day"),
        "visitors", "amount", "conversion_rate", "visitor_value", "order_value",
        pct_change("visitors", "prev_visitors").alias("visitors_change_pct"),
        pct_change("amount", "prev_amount").alias("amount_change_pct"),
        ((F.col("conversion_rate") - F.col("prev_conversion_rate")) * F.lit(100.0)).alias("conversion_change_pts"),
        (F.col("visitor_value") - F.col("prev_visitor_value")).alias("visitor_value_change"),
        (F.col("order_value") - F.col("prev_order_value")).alias("order_value_change"),
    )


def traffic_chart_series(daily: DataFrame) -> DataFrame:
    return day_ordinal(daily, ["department"]).select(
        "department", "day", "day_number", month_day_label("day").alias("day_label"),
        (F.col("amount").cast("double") / F.lit(10000.0)).alias("amount_wan"),
        compact_wan_label("amount").alias("amount_label"),
        (F.col("conversion_rate") * F.lit(100.0)).alias("conversion_pct"),
        "visitor_value", "order_value",
    )


def traffic_detail(current: DataFrame) -> DataFrame:
    ranked = bucketed_position(current, ["department"], [F.col("day").desc_nulls_last()], ["day"],
                               [F.col("product"), F.col("channel"), F.col("shop")], "position")
    return ranked.select("shop", "day", "department", "product", "channel", "visitors", "visitor_value",
                         "order_value", "conversion_rate", "amount", "position")


def featured_product_daily(current: DataFrame, products=FEATURED_PRODUCTS) -> DataFrame:
    rows = valid_days(current).where(F.col("product").isin(list(products)))
    return traffic_metrics(rows, ["department", "product", "day"])


def product_weighted_metrics(current: DataFrame) -> DataFrame:
    return traffic_metrics(valid_days(product_rows(current)), ["department", "product"])


def store_vs_product_traffic_gap(current: DataFrame) -> DataFrame:
    is_store = F.col("product") == STORE
    agg = valid_days(current).groupBy("department", "day").agg(
        dsum(F.when(is_store, F.col("visitors")), "store_visitors"),
        dsum(F.when(is_store, F.col("amount")), "store_amount"),
        dsum(F.when(~is_store, F.col("visitors")), "product_visitors"),
        dsum(F.when(~is_store, F.col("amount")), "product_amount"),
    )
    return agg.withColumn("untracked_visitor_pct", nullable_ratio(
        F.col("store_visitors") - F.col("product_visitors"), F.col("store_visitors"), 100.0))


def visitor_value_mismatch(current: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Rows with visitors whose exported visitor value is off amount / visitors by more than ``tolerance``."""
    recomputed = F.col("amount").cast("double") / F.col("visitors").cast("double")
    return (current.where(F.col("visitors") > 0)
            .withColumn("recomputed", recomputed)
            .withColumn("difference", F.col("visitor_value").cast("double") - F.col("recomputed"))
            .where(F.abs("difference") > F.lit(tolerance))
            .select(*TRAFFIC_KEY, F.col("visitor_value").cast("decimal(18,6)").alias("visitor_value"),
                    "recomputed", "difference"))


def traffic_board_tables(current: DataFrame, days: int = BOARD_DAYS,
                         products=FEATURED_PRODUCTS) -> dict[str, DataFrame]:
    """The traffic board's default view per department: its last ``days`` calendar days."""
    is_store = F.col("product") == STORE
    per_day = valid_days(current).groupBy("department", "day").agg(
        dsum(F.when(is_store, F.col("visitors")), "visitors"),
        dsum(F.when(is_store, F.col("amount")), "amount"),
        F.max(is_store.cast("int")).alias("has_store"),
    )
    ranges = trailing_ranges(per_day, days)
    in_range = per_day.join(ranges, "department").where(F.col("day").between(F.col("start_day"), F.col("end_day")))
    sums = in_range.groupBy("department").agg(dsum("visitors"), dsum("amount"))
    store_days = top_k(per_day.where(F.col("has_store") == 1), ["department"], [F.col("day").desc()], 2, "_r")
    last_two = store_days.groupBy("department").agg(
        F.max(F.when(F.col("_r") == 1, F.col("day"))).alias("latest_store_day"),
        F.max(F.when(F.col("_r") == 2, F.col("day"))).alias("previous_store_day"))
    zero = F.lit(0).cast("decimal(28,6)")
    headline = (ranges.join(sums, "department", "left").join(last_two, "department", "left")
                .select("department", "start_day", "end_day",
                        F.coalesce("visitors", zero).alias("visitors"), F.coalesce("amount", zero).alias("amount"),
                        "latest_store_day", "previous_store_day")
                .withColumn("visitor_value", guarded_ratio("amount", "visitors"))
                .select("department", "start_day", "end_day", "visitors", "amount", "visitor_value",
                        "latest_store_day", "previous_store_day"))
    # sent to the rows, which would otherwise meet in one task per department
    in_view = lambda df: df.join(F.broadcast(ranges), "department").where(
        F.col("day").between(F.col("start_day"), F.col("end_day"))).drop("start_day", "end_day")
    by_channel = traffic_daily_by_channel(in_view(valid_days(current)))
    tables = {
        "headline": headline,
        "store_trend": traffic_chart_series(in_view(traffic_daily(current))),
        "cards": traffic_day_over_day(traffic_daily(current)),
        "detail": traffic_detail(in_view(valid_days(current))),
    }
    for p in products:
        tables[f"channels_{p}"] = with_channel_share(by_channel.where(F.col("product") == p))
    return tables


# ---------------------------------------------------------------- jobs

def _traffic(spark, root):
    return CurrentTables.of(spark, root).traffic()


def traffic_daily_job(spark, root: str) -> DataFrame:
    """Whole-store traffic metrics per department and day."""
    return traffic_daily(_traffic(spark, root))


def traffic_daily_by_channel_job(spark, root: str) -> DataFrame:
    """Product traffic metrics per department, product, day and channel."""
    return traffic_daily_by_channel(_traffic(spark, root))


def channel_share_job(spark, root: str) -> DataFrame:
    """Each channel's share of a product's daily turnover."""
    return channel_share(traffic_daily_by_channel(_traffic(spark, root)))


def traffic_day_over_day_job(spark, root: str) -> DataFrame:
    """Headline cards: latest store day against the previous one."""
    return traffic_day_over_day(traffic_daily(_traffic(spark, root)))


def traffic_chart_series_job(spark, root: str) -> DataFrame:
    """The store trend series with ordinals and compact labels."""
    return traffic_chart_series(traffic_daily(_traffic(spark, root)))


def traffic_detail_job(spark, root: str) -> DataFrame:
    """Current traffic rows in the board's detail order."""
    return traffic_detail(_traffic(spark, root))


def featured_product_daily_job(spark, root: str) -> DataFrame:
    """Daily metrics of the featured products summed across channels."""
    return featured_product_daily(_traffic(spark, root))


def product_weighted_metrics_job(spark, root: str) -> DataFrame:
    """Whole-history weighted metrics per department and product link."""
    return product_weighted_metrics(_traffic(spark, root))


def store_vs_product_traffic_gap_job(spark, root: str) -> DataFrame:
    """Store visitors and turnover against the sum over product rows."""
    return store_vs_product_traffic_gap(_traffic(spark, root))


def visitor_value_mismatch_job(spark, root: str) -> DataFrame:
    """Rows whose exported visitor value disagrees with turnover / visitors."""
    return visitor_value_mismatch(_traffic(spark, root))


def traffic_board_job(spark, root: str) -> DataFrame:
    """Headline row per department of the traffic board's default view."""
    return traffic_board_tables(_traffic(spark, root))["headline"]


# -------------------------------------------------------- reference SQL

_DEC = "DECIMAL(28,6)"


def _metrics_sql(where: str, by: str) -> str:
    return f"""(SELECT {by}, CAST(sum(visitors) AS {_DEC}) AS visitors, CAST(sum(amount) AS {_DEC}) AS amount,
        {q.ratio0('sum(amount)', 'sum(visitors)')} AS visitor_value,
        {q.ratio0('sum(CAST(order_value AS DECIMAL(37,6)) * visitors)', 'sum(visitors)')} AS order_value,
        {q.ratio0('sum(CAST(conversion_rate AS DECIMAL(37,6)) * visitors)', 'sum(visitors)')} AS conversion_rate
      FROM current_traffic WHERE day IS NOT NULL AND {where} GROUP BY {by})"""


_DAILY = _metrics_sql("product = 'all'", "department, day")

TRAFFIC_DAILY_SQL = f"WITH {CURRENT_TRAFFIC_CTE} SELECT * FROM {_DAILY}"

_BY_CHANNEL = _metrics_sql("product <> 'all'", "department, product, day, channel")

TRAFFIC_DAILY_BY_CHANNEL_SQL = f"""WITH {CURRENT_TRAFFIC_CTE}
SELECT *, CAST(row_number() OVER (PARTITION BY department, product, day ORDER BY {q.channel_rank('channel')}, channel) AS INTEGER) AS channel_position
FROM {_BY_CHANNEL}"""

CHANNEL_SHARE_SQL = f"""WITH {CURRENT_TRAFFIC_CTE}, b AS {_BY_CHANNEL},
s AS (SELECT *, sum(amount) OVER (PARTITION BY department, product, day) AS total FROM b)
SELECT department, product, day, channel, amount,
  CASE WHEN CAST(total AS DOUBLE) <> 0 THEN CAST(round_even(CAST(CAST(amount AS DOUBLE) / CAST(total AS DOUBLE) * 100.0 AS DECIMAL(28,12)), 2) AS DOUBLE) END AS share_pct
FROM s"""

TRAFFIC_DAY_OVER_DAY_SQL = f"""WITH {CURRENT_TRAFFIC_CTE}, d AS {_DAILY},
l AS (SELECT *, lag(day) OVER w AS pd, lag(visitors) OVER w AS pv, lag(amount) OVER w AS pa,
             lag(conversion_rate) OVER w AS pc, lag(visitor_value) OVER w AS pvv, lag(order_value) OVER w AS pov,
             row_number() OVER (PARTITION BY department ORDER BY day DESC) AS rn
      FROM d WINDOW w AS (PARTITION BY department ORDER BY day))
SELECT department, day AS latest_day, pd AS previous_day, visitors, amount, conversion_rate, visitor_value, order_value,
  CASE WHEN CAST(pv AS DOUBLE) <> 0 THEN CAST(visitors - pv AS DOUBLE) / CAST(pv AS DOUBLE) * 100.0 END AS visitors_change_pct,
  CASE WHEN CAST(pa AS DOUBLE) <> 0 THEN CAST(amount - pa AS DOUBLE) / CAST(pa AS DOUBLE) * 100.0 END AS amount_change_pct,
  (conversion_rate - pc) * 100.0 AS conversion_change_pts, visitor_value - pvv AS visitor_value_change,
  order_value - pov AS order_value_change
FROM l WHERE rn = 1"""

TRAFFIC_CHART_SERIES_SQL = f"""WITH {CURRENT_TRAFFIC_CTE}, d AS {_DAILY},
v AS (SELECT *, CAST(amount AS DECIMAL(38,12)) * 0.0001 AS wan FROM d)
SELECT department, day, CAST(row_number() OVER (PARTITION BY department ORDER BY day) AS INTEGER) AS day_number,
  coalesce(strftime(day, '%m-%d'), '') AS day_label, CAST(amount AS DOUBLE) / 10000.0 AS amount_wan,
  CASE WHEN abs(wan) >= 1 THEN CAST(round_even(wan, 1) AS VARCHAR) || '万'
       WHEN abs(wan) >= 0.01 THEN CAST(round_even(wan, 2) AS VARCHAR) || '万'
       ELSE CAST(CAST(round_even(amount, 0) AS DECIMAL(28,0)) AS VARCHAR) END AS amount_label,
  conversion_rate * 100.0 AS conversion_pct, visitor_value, order_value
FROM v"""

TRAFFIC_DETAIL_SQL = f"""WITH {CURRENT_TRAFFIC_CTE}
SELECT shop, day, department, product, channel, visitors, visitor_value, order_value, conversion_rate, amount,
  CAST(row_number() OVER (PARTITION BY department ORDER BY day DESC NULLS LAST, product, channel, shop) AS BIGINT) AS position
FROM current_traffic"""

FEATURED_PRODUCT_DAILY_SQL = f"""WITH {CURRENT_TRAFFIC_CTE}
SELECT * FROM {_metrics_sql("product IN ('550g', '1100g')", 'department, product, day')}"""

PRODUCT_WEIGHTED_METRICS_SQL = f"""WITH {CURRENT_TRAFFIC_CTE}
SELECT * FROM {_metrics_sql("product <> 'all'", 'department, product')}"""

STORE_VS_PRODUCT_TRAFFIC_GAP_SQL = f"""WITH {CURRENT_TRAFFIC_CTE},
a AS (SELECT department, day,
  CAST(coalesce(sum(visitors) FILTER (WHERE product = 'all'), 0) AS {_DEC}) AS store_visitors,
  CAST(coalesce(sum(amount) FILTER (WHERE product = 'all'), 0) AS {_DEC}) AS store_amount,
  CAST(coalesce(sum(visitors) FILTER (WHERE product <> 'all'), 0) AS {_DEC}) AS product_visitors,
  CAST(coalesce(sum(amount) FILTER (WHERE product <> 'all'), 0) AS {_DEC}) AS product_amount
  FROM current_traffic WHERE day IS NOT NULL GROUP BY ALL)
SELECT *, {q.ratio_null('store_visitors - product_visitors', 'store_visitors', '100.0')} AS untracked_visitor_pct FROM a"""

TRAFFIC_BOARD_SQL = f"""WITH {CURRENT_TRAFFIC_CTE},
v AS (SELECT * FROM current_traffic WHERE day IS NOT NULL),
r AS (SELECT department, greatest(max(day) - 13, min(day)) AS start_day, max(day) AS end_day FROM v GROUP BY department),
s AS (SELECT v.department, sum(visitors) AS visitors, sum(amount) AS amount FROM v JOIN r USING (department)
      WHERE product = 'all' AND day BETWEEN start_day AND end_day GROUP BY ALL),
sd AS (SELECT DISTINCT department, day FROM v WHERE product = 'all'),
k AS (SELECT *, row_number() OVER (PARTITION BY department ORDER BY day DESC) AS rn FROM sd),
t AS (SELECT department, max(day) FILTER (WHERE rn = 1) AS latest_store_day,
             max(day) FILTER (WHERE rn = 2) AS previous_store_day FROM k GROUP BY department)
SELECT r.department, start_day, end_day, CAST(coalesce(s.visitors, 0) AS {_DEC}) AS visitors,
  CAST(coalesce(s.amount, 0) AS {_DEC}) AS amount,
  {q.ratio0('coalesce(s.amount, 0)', 'coalesce(s.visitors, 0)')} AS visitor_value,
  latest_store_day, previous_store_day
FROM r LEFT JOIN s USING (department) LEFT JOIN t USING (department)"""
