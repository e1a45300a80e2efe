"""Forecasting and demand-shape clustering over current sales.

Both jobs reduce the fact to small per-series aggregates first (per department,
platform and day, or per product and week); every later step works on those.
"""

from __future__ import annotations

import datetime as _dt
import warnings

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopledger.operators.filters import valid_days
from shopledger.plans.current import CurrentTables
from shopledger.sources.sinks import stored

# The mid-year campaign window, as month and day of its first and last day.
CAMPAIGN_WINDOW = ((5, 13), (6, 20))


def _in_window(day: F.Column, window=CAMPAIGN_WINDOW) -> F.Column:
    (m1, d1), (m2, d2) = window
    md = F.month(day) * 100 + F.dayofmonth(day)
    return md.between(m1 * 100 + d1, m2 * 100 + d2)


def daily_sales_forecast(current: DataFrame, horizon: int = 14, level_days: int = 28, pattern_days: int = 56,
                         window=CAMPAIGN_WINDOW) -> DataFrame:
    """Next ``horizon`` days of units per department and platform.

    forecast = level × weekday factor × campaign factor, where
    level is the mean daily units of the last ``level_days`` non-campaign
    calendar days before the department's latest day; the weekday factor is the
    department's mean on that weekday over the last ``pattern_days``
    non-campaign days divided by its overall mean there (pooled over platforms,
    which keeps sparse platforms from inventing weekday swings); the campaign factor, applied on campaign
    days only, is the last campaign's mean daily units over the mean of the
    equally long period before it.  Missing days count as 0 units.  Every platform that a department
    ever sold on gets a forecast.
    """
    daily = stored(valid_days(current).groupBy("department", "platform", "day").agg(F.sum("quantity").alias("q")), "daily-sales")
    anchors = daily.groupBy("department").agg(F.max("day").alias("anchor"))
    (m1, d1), (m2, d2) = window
    length = (_dt.date(2001, m2, d2) - _dt.date(2001, m1, d1)).days + 1
    # one campaign at most lies in these days, so they hold enough days outside it
    calendar = anchors.select("department", "anchor", F.explode(
        F.sequence(F.date_sub("anchor", pattern_days + length - 1), F.col("anchor"))).alias("day"))
    back = F.row_number().over(Window.partitionBy("department").orderBy(F.desc("day")))
    calendar = calendar.where(~_in_window(F.col("day"), window)).withColumn("back", back) \
        .where(F.col("back") <= pattern_days).withColumn("dow", F.dayofweek("day")) \
        .withColumn("recent", F.col("back") <= level_days)
    n_all = calendar.groupBy("department").agg(F.count(F.lit(1)).alias("n_all"),
                                                F.count(F.when(F.col("recent"), 1)).alias("n_recent"))
    n_dow = calendar.groupBy("department", "dow").agg(F.count(F.lit(1)).alias("n_dow"))
    hist = daily.join(calendar.select("department", "day", "dow", "recent"), ["department", "day"])
    sums = hist.groupBy("department", "platform").agg(
        F.sum("q").alias("s_all"), F.sum(F.when(F.col("recent"), F.col("q"))).alias("s_recent"))
    dow_sums = hist.groupBy("department", "dow").agg(F.sum("q").alias("s_dow"))
    dept_sums = hist.groupBy("department").agg(F.sum("q").alias("s_dept"))

    year = F.when(F.col("anchor") > F.make_date(F.year("anchor"), F.lit(m2), F.lit(d2)), F.year("anchor")).otherwise(
        F.year("anchor") - 1)
    bounds = anchors.select("department", F.make_date(year, F.lit(m1), F.lit(d1)).alias("c_start")).withColumn(
        "c_end", F.date_add("c_start", length - 1)).withColumn("b_start", F.date_sub("c_start", length))
    camp = daily.join(bounds, "department").groupBy("department", "platform").agg(
        F.sum(F.when(F.col("day").between(F.col("c_start"), F.col("c_end")), F.col("q"))).alias("s_c"),
        F.sum(F.when((F.col("day") >= F.col("b_start")) & (F.col("day") < F.col("c_start")), F.col("q"))).alias("s_b"))

    series = (camp.join(n_all, "department").join(sums, ["department", "platform"], "left")
              .join(anchors, "department"))
    level = F.coalesce(F.col("s_recent").cast("double"), F.lit(0.0)) / F.greatest(F.col("n_recent"), F.lit(1))
    camp_factor = F.when(F.coalesce(F.col("s_b"), F.lit(0)) > 0,
                         F.coalesce(F.col("s_c"), F.lit(0)).cast("double") / F.col("s_b").cast("double")).otherwise(F.lit(1.0))
    series = series.select("department", "platform", "anchor", level.alias("level"),
                           camp_factor.alias("campaign_factor"))
    days = series.select("*", F.explode(F.sequence(F.date_add("anchor", 1), F.date_add("anchor", horizon))).alias("day"))
    days = days.withColumn("dow", F.dayofweek("day"))
    dept_mean = dept_sums.join(n_all, "department").select(
        "department", (F.col("s_dept").cast("double") / F.greatest(F.col("n_all"), F.lit(1))).alias("dept_mean"))
    weekday = (dow_sums.join(n_dow, ["department", "dow"]).join(dept_mean, "department")
               .select("department", "dow", F.when(F.col("dept_mean") > 0, F.col("s_dow").cast("double") / F.col("n_dow")
                                                   / F.col("dept_mean")).alias("dow_factor")))
    out = days.join(weekday, ["department", "dow"], "left")
    factor = F.coalesce(F.col("dow_factor"), F.lit(1.0))
    out = out.withColumn("weekday_factor", factor)
    applied = F.when(_in_window(F.col("day"), window), F.col("campaign_factor")).otherwise(F.lit(1.0))
    return out.select("department", "platform", "day",
                      (F.col("level") * F.col("weekday_factor") * applied).alias("forecast_quantity"),
                      "level", "weekday_factor", applied.alias("campaign_factor"))


def weekly_shapes(current: DataFrame) -> DataFrame:
    """Per product: mean units per week of the year (weeks 0-52) divided by the sum of their absolute values.

    The mean is over all years from the first to the last day of ``current``; a week that these days
    cover in part counts by its days.  ``total_quantity`` is the sum of all sales.
    """
    week = F.floor((F.dayofyear("day") - 1) / 7).cast("int").alias("week")
    weekly = stored(valid_days(current).groupBy("product", week).agg(
        F.sum("quantity").cast("double").alias("units"), F.min("day").alias("a"), F.max("day").alias("b")), "weekly-sales")
    covered = weekly.agg(F.min("a").alias("a"), F.max("b").alias("b")).where("a is not null") \
        .select(F.explode(F.sequence("a", "b")).alias("day")).groupBy(week).agg(F.count("*").alias("days"))
    weekly = weekly.join(covered, "week")
    length = F.when(F.col("week") < 52, 7).otherwise(1)
    wide = weekly.withColumn("q", F.col("units") * length / F.col("days")) \
        .withColumn("total", F.sum("units").over(Window.partitionBy("product"))) \
        .groupBy("product", "total").pivot("week", list(range(53))).agg(F.first("q")).fillna(0.0)
    week_cols = [str(w) for w in range(53)]
    moved = sum((F.abs(f"`{c}`") for c in week_cols), F.lit(0.0))
    wide = wide.withColumnRenamed("total", "total_quantity").withColumn("moved", F.when(moved > 0, moved).otherwise(1.0))
    active = sum((F.when(F.col(f"`{c}`") != 0, 1).otherwise(0) for c in week_cols), F.lit(0))
    return wide.select("product", "total_quantity", active.alias("active_weeks"),
                       F.array(*[(F.col(f"`{c}`") / F.col("moved")) for c in week_cols]).alias("shape"))


def product_demand_clusters(current: DataFrame, k: int = 4, max_iter: int = 100, tol: float = 1e-6,
                            seed: int = 7) -> DataFrame:
    """Cluster products by the shape of their weekly sales curve with k-means.

    Assignment and centre updates repeat until the centres move less than
    ``tol``; a warning tells if they still do after ``max_iter`` rounds.  The distance to the assigned centre is
    returned with each product.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector, vector_to_array

    shapes = weekly_shapes(current).withColumn("features", array_to_vector("shape"))
    model = KMeans(k=k, maxIter=max_iter, tol=tol, seed=seed, featuresCol="features",
                   predictionCol="cluster").fit(shapes)
    if model.summary.numIter >= max_iter:
        warnings.warn(f"cluster centres still moved after {max_iter} rounds", stacklevel=2)
    centres = F.array(*[F.array(*[F.lit(float(x)) for x in c]) for c in model.clusterCenters()])
    assigned = model.transform(shapes)
    centre = F.element_at(centres, F.col("cluster") + 1)
    sq = F.aggregate(F.zip_with(vector_to_array("features"), centre, lambda a, b: (a - b) * (a - b)),
                     F.lit(0.0), lambda acc, x: acc + x)
    return assigned.select("product", F.col("cluster").cast("int"), "total_quantity", "active_weeks",
                           F.sqrt(sq).alias("distance"))


def daily_sales_forecast_job(spark, root: str) -> DataFrame:
    """Fourteen-day unit forecast per department and platform."""
    return daily_sales_forecast(CurrentTables.of(spark, root).sales())


def product_demand_clusters_job(spark, root: str) -> DataFrame:
    """Products grouped by the shape of their weekly sales curve over all years."""
    return product_demand_clusters(CurrentTables.of(spark, root).sales())
