"""Sales board reports over current sales (and current damage where the board shows it).

Reports aggregate to (department, day, ...) first and apply per-department
ranges to those aggregates; the range table has one row per department, so
no shuffle is ever keyed on the department alone.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopledger.functions.ordering import DEPARTMENT_ORDER, PLATFORM_ORDER, business_rank
from shopledger.functions.ratios import growth_pct
from shopledger.operators.aggregates import dsum, share_of_total
from shopledger.operators.filters import trailing_ranges, valid_days
from shopledger.operators.periods import compare_sides
from shopledger.operators.topk import top_k
from shopledger.operators.windows import position, trailing_sum
from shopledger.plans import duckdb_rules as q
from shopledger.plans.current import CURRENT_SALES_AND_DAMAGE_CTE, CURRENT_SALES_CTE, CurrentTables
from shopledger.plans.damage import damage_month_pivot
from shopledger.sources.sinks import stored

SUM_TYPE = "decimal(28,6)"
BOARD_DAYS = 7
CAMPAIGN_START = _dt.date(2026, 5, 13)
CAMPAIGN_END = _dt.date(2026, 6, 20)


def sales_daily(current: DataFrame) -> DataFrame:
    """Units and cost per department and day with rows (a file without cost adds 0 cost)."""
    return valid_days(current).groupBy("department", "day").agg(dsum("quantity"), dsum("cost"))


def sales_kpis(current: DataFrame) -> DataFrame:
    agg = valid_days(current).groupBy("department").agg(
        dsum("quantity"), dsum("cost"), F.count_distinct("product").alias("products"))
    return agg.select("department", "quantity", "cost",
                      (F.col("cost").cast("double") / F.lit(1000000.0)).alias("cost_millions"),
                      F.col("products").cast("bigint"))


def sales_by_platform(current: DataFrame) -> DataFrame:
    grouped = valid_days(current).groupBy("department", "platform").agg(dsum("quantity"), dsum("cost"))
    shared = share_of_total(grouped, "quantity", ["department"], "quantity_share_pct")
    return shared.withColumn(
        "position", position([business_rank("platform", PLATFORM_ORDER), F.col("platform")], ["department"]))


def board_ranges(current: DataFrame, days: int = BOARD_DAYS) -> DataFrame:
    """Per department: its last ``days`` calendar days ending at its latest day."""
    daily = valid_days(current).groupBy("department", "day").agg(F.count(F.lit(1)).alias("_n"))
    return trailing_ranges(daily, days)


def _in_range(lo: str = "start_day", hi: str = "end_day", shift: int = 0):
    d = F.col("day")
    if shift:
        return d.between(F.date_sub(F.col(lo), shift), F.date_sub(F.col(hi), shift))
    return d.between(F.col(lo), F.col(hi))


def active_platform_cascade(current: DataFrame, days: int = BOARD_DAYS) -> DataFrame:
    members = valid_days(current).select("department", "day", "platform", "sub_platform").distinct()
    ranges = board_ranges(current, days)
    return (members.join(ranges, "department").where(_in_range())
            .select("department", "platform", "sub_platform").distinct())


def top_products(current: DataFrame, k: int = 15) -> DataFrame:
    per_product = valid_days(current).groupBy("department", "product").agg(dsum("quantity"))
    ranked = top_k(per_product, ["department"], [F.col("quantity").desc(), F.col("product")], k)
    return ranked.select("department", "rank", "product", "quantity")


def sales_detail(current: DataFrame) -> DataFrame:
    return valid_days(current).select(
        "department", "day", "platform", "sub_platform", "product",
        F.bround("quantity", 0).cast("decimal(28,0)").alias("quantity"),
        F.bround("cost", 2).cast("decimal(28,2)").alias("cost"),
    )


def shop_sales_leaderboard(current: DataFrame, k: int = 10) -> DataFrame:
    rows = valid_days(current).where((F.col("platform") != "") & (F.col("sub_platform") != ""))
    per_shop = rows.groupBy("platform", "sub_platform").agg(dsum("cost"), dsum("quantity"))
    ranked = top_k(per_shop, ["platform"], [F.col("cost").desc(), F.col("sub_platform")], k)
    return ranked.select("platform", "rank", "sub_platform", "cost", "quantity")


def department_platform_month_sales(current: DataFrame) -> DataFrame:
    rows = valid_days(current).withColumn("month", F.trunc("day", "month"))
    return rows.groupBy("department", "platform", "month").agg(
        dsum("quantity"), dsum("cost"),
        F.count_distinct(F.when(F.col("sub_platform") != "", F.col("sub_platform"))).cast("bigint").alias("active_shops"),
        F.count_distinct(F.when(F.col("product") != "", F.col("product"))).cast("bigint").alias("active_products"),
    )


def rolling_seven_day_sales(current: DataFrame, days: int = 7) -> DataFrame:
    """Trailing calendar-day sums per department; the window holds one row per day."""
    daily = sales_daily(current)
    out = trailing_sum(daily, ["quantity", "cost"], ["department"], days)
    return out.select("department", "day", "quantity", "cost",
                      F.col("rolling_quantity").cast(SUM_TYPE), F.col("rolling_cost").cast(SUM_TYPE))


def sales_anomaly_days(current: DataFrame, baseline_days: int = 28, threshold: float = 3.0) -> DataFrame:
    """Department days whose units lie more than ``threshold`` standard deviations
    from the preceding ``baseline_days`` calendar days (missing days count as 0)."""
    from pyspark.sql import Window
    daily = sales_daily(current).select("department", "day", "quantity")
    day_no = F.unix_date("day")
    w = Window.partitionBy("department").orderBy(day_no).rangeBetween(-baseline_days, -1)
    n = float(baseline_days)
    stats = (daily
             .withColumn("_s1", F.coalesce(F.sum("quantity").over(w), F.lit(0)))
             .withColumn("_s2", F.coalesce(F.sum(F.col("quantity") * F.col("quantity")).over(w), F.lit(0)))
             .withColumn("_first", F.min("day").over(Window.partitionBy("department"))))
    var_num = F.lit(baseline_days) * F.col("_s2") - F.col("_s1") * F.col("_s1")
    mean = F.col("_s1").cast("double") / F.lit(n)
    std = F.sqrt(var_num.cast("double") / F.lit(n * n))
    scored = stats.where(F.col("day") >= F.date_add("_first", baseline_days)).select(
        "department", "day", "quantity", mean.alias("mean"), std.alias("std"))
    scored = scored.withColumn("z", (F.col("quantity").cast("double") - F.col("mean")) / F.col("std"))
    return scored.where((F.col("std") > 0) & (F.abs("z") > F.lit(threshold)))


def campaign_product_uplift(current: DataFrame, start=CAMPAIGN_START, end=CAMPAIGN_END) -> DataFrame:
    """Average daily units in the campaign against the equally long period just before it."""
    length = (end - start).days + 1
    b_start, b_end = start - _dt.timedelta(days=length), start - _dt.timedelta(days=1)
    in_c = F.col("day").between(F.lit(start), F.lit(end))
    in_b = F.col("day").between(F.lit(b_start), F.lit(b_end))
    per = current.where(in_c | in_b).groupBy("department", "product").agg(
        dsum(F.when(in_c, F.col("quantity")), "cq"), dsum(F.when(in_b, F.col("quantity")), "bq"))
    cd = F.col("cq").cast("double") / F.lit(float(length))
    bd = F.col("bq").cast("double") / F.lit(float(length))
    return per.select("department", "product", cd.alias("campaign_daily"), bd.alias("before_daily")).withColumn(
        "uplift_pct", F.when(F.col("before_daily") > 0,
                             (F.col("campaign_daily") - F.col("before_daily")) / F.col("before_daily") * F.lit(100.0)))


def monthly_sales_yoy(current: DataFrame, year: int = 2026) -> DataFrame:
    rows = valid_days(current).withColumn("m", F.trunc("day", "month"))
    cur = rows.where(F.year("day") == year).select(
        "department", "platform", F.col("m").alias("month"), "quantity", "cost",
        F.lit(0).alias("prior_quantity"), F.lit(0).alias("prior_cost"))
    pri = rows.where(F.year("day") == year - 1).select(
        "department", "platform", F.add_months("m", 12).alias("month"), F.lit(0).alias("quantity"),
        F.lit(0).alias("cost"), F.col("quantity").alias("prior_quantity"), F.col("cost").alias("prior_cost"))
    agg = cur.unionByName(pri).groupBy("department", "platform", "month").agg(
        dsum("quantity"), dsum("cost"), dsum("prior_quantity"), dsum("prior_cost"))
    return agg.withColumn("growth_pct", growth_pct("quantity", "prior_quantity"))


def department_sales_slice(current_sales: DataFrame, current_damage: DataFrame, department: str,
                           year: int, known_departments=DEPARTMENT_ORDER) -> DataFrame:
    """One department's current sales of one year plus its damage, as the board's source."""
    if department not in known_departments:
        raise ValueError(f"unknown department: {department!r}")
    cols = ["day", "platform", "sub_platform", "product"]
    sel = lambda df: df.where((F.col("department") == department) & (F.year("day") == year))
    s = sel(current_sales).select(F.lit("sales").alias("source"), *cols, F.col("quantity").cast(SUM_TYPE),
                                  F.col("cost").cast(SUM_TYPE))
    d = sel(current_damage).select(F.lit("damage").alias("source"), *cols, F.col("quantity").cast(SUM_TYPE),
                                   F.lit(0).cast(SUM_TYPE).alias("cost"))
    return s.unionByName(d)


def sales_board_tables(current_sales: DataFrame, current_damage: DataFrame,
                       days: int = BOARD_DAYS, shift_days: int = 365, k: int = 15) -> dict[str, DataFrame]:
    """The sales board's default view per department: its last ``days`` calendar days."""
    # ranges, sums and product counts all start from these sums
    per_product = stored(valid_days(current_sales).groupBy("department", "day", "product").agg(
        dsum("quantity"), dsum("cost")), "product-days")
    daily_all = per_product.groupBy("department", "day").agg(dsum("quantity"), dsum("cost"))
    ranges = trailing_ranges(daily_all, days)
    in_view = daily_all.join(ranges, "department")
    zero = F.lit(0).cast(SUM_TYPE)
    cur = in_view.where(_in_range()).select("department", "quantity", "cost", zero.alias("prior_quantity"),
                                            zero.alias("damage_units"), F.lit(None).cast("bigint").alias("products"))
    pri = in_view.where(_in_range(shift=shift_days)).select(
        "department", zero.alias("quantity"), zero.alias("cost"), F.col("quantity").alias("prior_quantity"),
        zero.alias("damage_units"), F.lit(None).cast("bigint").alias("products"))
    prod = (per_product.select("department", "day", "product")
            .join(ranges, "department").where(_in_range())
            .groupBy("department").agg(F.count_distinct("product").cast("bigint").alias("products"))
            .select("department", zero.alias("quantity"), zero.alias("cost"), zero.alias("prior_quantity"),
                    zero.alias("damage_units"), "products"))
    dmg_daily = valid_days(current_damage).groupBy("department", "day").agg(
        F.sum(F.abs("quantity")).alias("damage_units"))
    dmg = (dmg_daily.join(ranges, "department")
           .where(F.col("day").between(F.trunc("start_day", "month"), F.last_day("end_day")))
           .select("department", zero.alias("quantity"), zero.alias("cost"), zero.alias("prior_quantity"),
                   F.col("damage_units").cast(SUM_TYPE), F.lit(None).cast("bigint").alias("products")))
    per_dept = cur.unionByName(pri).unionByName(prod).unionByName(dmg).groupBy("department").agg(
        dsum("quantity"), dsum("cost"), dsum("prior_quantity"), dsum("damage_units"),
        F.coalesce(F.max("products"), F.lit(0)).cast("bigint").alias("products"))
    headline = ranges.join(per_dept, "department", "left").select(
        "department", "start_day", "end_day",
        F.coalesce("quantity", zero).alias("quantity"), F.coalesce("cost", zero).alias("cost"),
        (F.coalesce("cost", zero).cast("double") / F.lit(1000000.0)).alias("cost_millions"),
        F.coalesce("products", F.lit(0)).cast("bigint").alias("products"),
        F.coalesce("damage_units", zero).alias("damage_units"),
        F.coalesce("prior_quantity", zero).alias("prior_quantity"),
    ).withColumn("yoy_growth_pct", growth_pct("quantity", "prior_quantity"))
    # current rows are many and departments few: joined by department, one task would read all rows of one
    sent = F.broadcast(ranges)
    view_rows = valid_days(current_sales).join(sent, "department").where(_in_range())
    cur_daily = in_view.where(_in_range()).select("department", "day", "quantity", "cost")
    prior_daily = in_view.where(_in_range(shift=shift_days)).select(
        "department", F.date_add("day", shift_days).alias("day"), "quantity", "cost")
    return {
        "headline": headline,
        "daily": cur_daily,
        "yoy_daily": compare_sides(cur_daily, prior_daily, ["department", "day"], ["quantity", "cost"]),
        "platform": sales_by_platform(view_rows.drop("start_day", "end_day")),
        "top_products": top_products(view_rows.drop("start_day", "end_day"), k),
        "detail": sales_detail(view_rows.drop("start_day", "end_day")),
        "damage": (valid_days(current_damage).join(sent, "department")
                   .where(F.col("day").between(F.trunc("start_day", "month"), F.last_day("end_day")))
                   .groupBy("department", "platform").agg(dsum(F.abs("quantity"), "damage_units"))),
        "damage_months": damage_month_pivot(
            valid_days(current_damage).join(sent, "department")
            .where(F.col("day").between(F.trunc("start_day", "month"), F.last_day("end_day")))
            .drop("start_day", "end_day")),
    }


# ---------------------------------------------------------------- jobs

def _sales(spark, root):
    return CurrentTables.of(spark, root).sales()


def sales_daily_job(spark, root: str) -> DataFrame:
    """Daily units and cost per department."""
    return sales_daily(_sales(spark, root))


def sales_kpis_job(spark, root: str) -> DataFrame:
    """Whole-history unit and cost totals and product counts per department."""
    return sales_kpis(_sales(spark, root))


def sales_by_platform_job(spark, root: str) -> DataFrame:
    """Units, cost and unit share per platform within each department."""
    return sales_by_platform(_sales(spark, root))


def active_platform_cascade_job(spark, root: str) -> DataFrame:
    """Platforms and shops active in each department's default seven-day range."""
    return active_platform_cascade(_sales(spark, root))


def top_products_job(spark, root: str) -> DataFrame:
    """Fifteen best-selling products per department."""
    return top_products(_sales(spark, root))


def sales_detail_job(spark, root: str) -> DataFrame:
    """Current sales rows rounded as the detail table shows them."""
    return sales_detail(_sales(spark, root))


def shop_sales_leaderboard_job(spark, root: str) -> DataFrame:
    """Ten shops with the highest sales amount on each platform."""
    return shop_sales_leaderboard(_sales(spark, root))


def department_platform_month_sales_job(spark, root: str) -> DataFrame:
    """Monthly units, cost, active shops and products per department and platform."""
    return department_platform_month_sales(_sales(spark, root))


def rolling_seven_day_sales_job(spark, root: str) -> DataFrame:
    """Trailing seven-calendar-day units and cost per department."""
    return rolling_seven_day_sales(_sales(spark, root))


def sales_anomaly_days_job(spark, root: str) -> DataFrame:
    """Department days more than three deviations from the previous four weeks."""
    return sales_anomaly_days(_sales(spark, root))


def campaign_product_uplift_job(spark, root: str) -> DataFrame:
    """Campaign daily units per product against the period just before it."""
    return campaign_product_uplift(_sales(spark, root))


def monthly_sales_yoy_job(spark, root: str) -> DataFrame:
    """Monthly 2026 units and cost per department and platform against 2025."""
    return monthly_sales_yoy(_sales(spark, root))


def department_sales_slice_job(spark, root: str, department: str = "常温", year: int = 2026) -> DataFrame:
    """One department's current sales and damage of one year."""
    cur = CurrentTables.of(spark, root)
    return department_sales_slice(cur.sales(), cur.damage(), department, year)


def sales_board_job(spark, root: str) -> DataFrame:
    """Headline row per department of the sales board's default view."""
    cur = CurrentTables.of(spark, root)
    return sales_board_tables(cur.sales(), cur.damage())["headline"]


def sales_board_daily_job(spark, root: str) -> DataFrame:
    """Days of the sales board's default view beside the aligned prior-year days."""
    cur = CurrentTables.of(spark, root)
    return sales_board_tables(cur.sales(), cur.damage())["yoy_daily"]


# -------------------------------------------------------- reference SQL

_V = "(SELECT * FROM current_sales WHERE day IS NOT NULL)"
_DEC = "DECIMAL(28,6)"

SALES_DAILY_SQL = f"""WITH {CURRENT_SALES_CTE}
SELECT department, day, CAST(sum(quantity) AS {_DEC}) AS quantity, CAST(sum(cost) AS {_DEC}) AS cost
FROM {_V} GROUP BY ALL"""

SALES_KPIS_SQL = f"""WITH {CURRENT_SALES_CTE},
a AS (SELECT department, CAST(sum(quantity) AS {_DEC}) AS quantity, CAST(sum(cost) AS {_DEC}) AS cost,
             count(DISTINCT product) AS products FROM {_V} GROUP BY department)
SELECT department, quantity, cost, CAST(cost AS DOUBLE) / 1000000.0 AS cost_millions, CAST(products AS BIGINT) AS products FROM a"""

SALES_BY_PLATFORM_SQL = f"""WITH {CURRENT_SALES_CTE},
a AS (SELECT department, platform, CAST(sum(quantity) AS {_DEC}) AS quantity, CAST(sum(cost) AS {_DEC}) AS cost
      FROM {_V} GROUP BY ALL)
SELECT department, platform, quantity, cost,
       {q.ratio_null('quantity', 'sum(quantity) OVER (PARTITION BY department)', '100.0')} AS quantity_share_pct,
       CAST(row_number() OVER (PARTITION BY department ORDER BY {q.platform_rank('platform')}, platform) AS INTEGER) AS position
FROM a"""

_RANGES = f"""ranges AS (SELECT department, greatest(max(day) - 6, min(day)) AS start_day, max(day) AS end_day
                FROM {_V} GROUP BY department)"""

ACTIVE_PLATFORM_CASCADE_SQL = f"""WITH {CURRENT_SALES_CTE}, {_RANGES}
SELECT DISTINCT s.department, s.platform, s.sub_platform
FROM {_V} s JOIN ranges r ON s.department = r.department AND s.day BETWEEN r.start_day AND r.end_day"""

TOP_PRODUCTS_SQL = f"""WITH {CURRENT_SALES_CTE},
a AS (SELECT department, product, CAST(sum(quantity) AS {_DEC}) AS quantity FROM {_V} GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY department ORDER BY quantity DESC, product) AS rank FROM a)
SELECT department, CAST(rank AS INTEGER) AS rank, product, quantity FROM r WHERE rank <= 15"""

SALES_DETAIL_SQL = f"""WITH {CURRENT_SALES_CTE}
SELECT department, day, platform, sub_platform, product,
       CAST(round_even(quantity, 0) AS DECIMAL(28,0)) AS quantity, CAST(round_even(cost, 2) AS DECIMAL(28,2)) AS cost
FROM {_V}"""

SHOP_SALES_LEADERBOARD_SQL = f"""WITH {CURRENT_SALES_CTE},
a AS (SELECT platform, sub_platform, CAST(sum(cost) AS {_DEC}) AS cost, CAST(sum(quantity) AS {_DEC}) AS quantity
      FROM {_V} WHERE platform <> '' AND sub_platform <> '' GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY platform ORDER BY cost DESC, sub_platform) AS rank FROM a)
SELECT platform, CAST(rank AS INTEGER) AS rank, sub_platform, cost, quantity FROM r WHERE rank <= 10"""

DEPARTMENT_PLATFORM_MONTH_SALES_SQL = f"""WITH {CURRENT_SALES_CTE}
SELECT department, platform, CAST(date_trunc('month', day) AS DATE) AS month,
       CAST(sum(quantity) AS {_DEC}) AS quantity, CAST(sum(cost) AS {_DEC}) AS cost,
       CAST(count(DISTINCT sub_platform) FILTER (WHERE sub_platform <> '') AS BIGINT) AS active_shops,
       CAST(count(DISTINCT product) FILTER (WHERE product <> '') AS BIGINT) AS active_products
FROM {_V} GROUP BY ALL"""

ROLLING_SEVEN_DAY_SALES_SQL = f"""WITH {CURRENT_SALES_CTE},
d AS (SELECT department, day, CAST(sum(quantity) AS {_DEC}) AS quantity, CAST(sum(cost) AS {_DEC}) AS cost
      FROM {_V} GROUP BY ALL)
SELECT department, day, quantity, cost,
  CAST(sum(quantity) OVER (PARTITION BY department ORDER BY day RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) AS {_DEC}) AS rolling_quantity,
  CAST(sum(cost) OVER (PARTITION BY department ORDER BY day RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) AS {_DEC}) AS rolling_cost
FROM d"""

SALES_ANOMALY_DAYS_SQL = f"""WITH {CURRENT_SALES_CTE},
d AS (SELECT department, day, CAST(sum(quantity) AS {_DEC}) AS quantity FROM {_V} GROUP BY ALL),
w AS (SELECT *,
   coalesce(sum(quantity) OVER (PARTITION BY department ORDER BY day RANGE BETWEEN INTERVAL 28 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING), 0) AS s1,
   coalesce(sum(quantity * quantity) OVER (PARTITION BY department ORDER BY day RANGE BETWEEN INTERVAL 28 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING), 0) AS s2,
   min(day) OVER (PARTITION BY department) AS first_day FROM d),
s AS (SELECT department, day, quantity, CAST(s1 AS DOUBLE) / 28.0 AS mean,
             sqrt(CAST(28 * s2 - s1 * s1 AS DOUBLE) / 784.0) AS std
      FROM w WHERE day >= first_day + 28)
SELECT department, day, quantity, mean, std, (CAST(quantity AS DOUBLE) - mean) / std AS z
FROM s WHERE std > 0 AND abs((CAST(quantity AS DOUBLE) - mean) / std) > 3.0"""

CAMPAIGN_PRODUCT_UPLIFT_SQL = f"""WITH {CURRENT_SALES_CTE},
a AS (SELECT department, product,
        coalesce(sum(quantity) FILTER (WHERE day BETWEEN DATE '2026-05-13' AND DATE '2026-06-20'), 0) AS cq,
        coalesce(sum(quantity) FILTER (WHERE day BETWEEN DATE '2026-04-04' AND DATE '2026-05-12'), 0) AS bq
      FROM current_sales WHERE day BETWEEN DATE '2026-04-04' AND DATE '2026-06-20' GROUP BY ALL),
b AS (SELECT department, product, CAST(CAST(cq AS {_DEC}) AS DOUBLE) / 39.0 AS campaign_daily,
             CAST(CAST(bq AS {_DEC}) AS DOUBLE) / 39.0 AS before_daily FROM a)
SELECT *, CASE WHEN before_daily > 0 THEN (campaign_daily - before_daily) / before_daily * 100.0 END AS uplift_pct FROM b"""

MONTHLY_SALES_YOY_SQL = f"""WITH {CURRENT_SALES_CTE},
u AS (
  SELECT department, platform, CAST(date_trunc('month', day) AS DATE) AS month, quantity, cost,
         0 AS prior_quantity, 0 AS prior_cost FROM {_V} WHERE year(day) = 2026
  UNION ALL
  SELECT department, platform, CAST(date_trunc('month', day) + INTERVAL 12 MONTH AS DATE), 0, 0, quantity, cost
  FROM {_V} WHERE year(day) = 2025),
a AS (SELECT department, platform, month, CAST(sum(quantity) AS {_DEC}) AS quantity, CAST(sum(cost) AS {_DEC}) AS cost,
             CAST(sum(prior_quantity) AS {_DEC}) AS prior_quantity, CAST(sum(prior_cost) AS {_DEC}) AS prior_cost
      FROM u GROUP BY ALL)
SELECT *, {q.ratio0('quantity - prior_quantity', 'prior_quantity', '100.0')} AS growth_pct FROM a"""

DEPARTMENT_SALES_SLICE_SQL = f"""WITH {CURRENT_SALES_AND_DAMAGE_CTE}
SELECT 'sales' AS source, day, platform, sub_platform, product, quantity, cost FROM current_sales
WHERE department = '常温' AND year(day) = 2026
UNION ALL
SELECT 'damage', day, platform, sub_platform, product, quantity, CAST(0 AS DECIMAL(28,6)) FROM current_damage
WHERE department = '常温' AND year(day) = 2026"""

SALES_BOARD_SQL = f"""WITH {CURRENT_SALES_AND_DAMAGE_CTE}, {_RANGES},
d AS (SELECT department, day, sum(quantity) AS quantity, sum(cost) AS cost FROM {_V} GROUP BY ALL),
cur AS (SELECT d.department, sum(quantity) AS quantity, sum(cost) AS cost FROM d JOIN ranges r USING (department)
        WHERE day BETWEEN start_day AND end_day GROUP BY ALL),
pri AS (SELECT d.department, sum(quantity) AS prior_quantity FROM d JOIN ranges r USING (department)
        WHERE day BETWEEN start_day - 365 AND end_day - 365 GROUP BY ALL),
prod AS (SELECT s.department, count(DISTINCT product) AS products FROM {_V} s JOIN ranges r USING (department)
         WHERE day BETWEEN start_day AND end_day GROUP BY ALL),
dmg AS (SELECT r.department, sum(abs(quantity)) AS damage_units FROM current_damage c JOIN ranges r USING (department)
        WHERE c.day BETWEEN date_trunc('month', start_day) AND last_day(end_day) GROUP BY ALL),
h AS (SELECT r.department, start_day, end_day, CAST(coalesce(cur.quantity, 0) AS {_DEC}) AS quantity,
             CAST(coalesce(cur.cost, 0) AS {_DEC}) AS cost, CAST(coalesce(products, 0) AS BIGINT) AS products,
             CAST(coalesce(damage_units, 0) AS {_DEC}) AS damage_units,
             CAST(coalesce(prior_quantity, 0) AS {_DEC}) AS prior_quantity
      FROM ranges r LEFT JOIN cur USING (department) LEFT JOIN pri USING (department)
      LEFT JOIN prod USING (department) LEFT JOIN dmg USING (department))
SELECT department, start_day, end_day, quantity, cost, CAST(cost AS DOUBLE) / 1000000.0 AS cost_millions,
       products, damage_units, prior_quantity,
       {q.ratio0('quantity - prior_quantity', 'prior_quantity', '100.0')} AS yoy_growth_pct
FROM h"""
