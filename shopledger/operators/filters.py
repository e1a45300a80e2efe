"""Row filters used by the boards.

Fixed ranges are plain predicates on the ``day`` column, which Catalyst pushes
into the Parquet scan of a curated table.  Data-dependent ranges (the latest
day, the last N days with data) are computed as small aggregates and applied
through equi- or semi-joins, never by collecting values to the driver.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DayLike = _dt.date | str


def _day(d: DayLike) -> _dt.date:
    return d if isinstance(d, _dt.date) else _dt.date.fromisoformat(d)


def filter_date_range(df: DataFrame, start: DayLike | None, end: DayLike | None,
                      column: str = "day") -> DataFrame:
    """Inclusive day range; rows with no valid day drop out. No bound -> no day filter."""
    if start is None or end is None:
        return df
    return df.where(F.col(column).between(F.lit(_day(start)), F.lit(_day(end))))


def filter_month_overlap(df: DataFrame, start: DayLike, end: DayLike, column: str = "day") -> DataFrame:
    """Every row of each calendar month the range touches, without proration."""
    s, e = _day(start), _day(end)
    first = s.replace(day=1)
    last = (e.replace(day=28) + _dt.timedelta(days=4)).replace(day=1) - _dt.timedelta(days=1)
    return df.where(F.col(column).between(F.lit(first), F.lit(last)))


def filter_members(df: DataFrame, **members: Sequence[str] | None) -> DataFrame:
    """AND of IN-lists per column; an empty or absent list means no predicate."""
    for column, values in members.items():
        if values:
            df = df.where(F.col(column).isin(list(values)))
    return df


def drop_blank_members(df: DataFrame, columns: Iterable[str] = ("department", "platform")) -> DataFrame:
    """The revenue board's "all": every non-blank member of each column."""
    for c in columns:
        df = df.where(F.col(c) != "")
    return df


def valid_days(df: DataFrame, column: str = "day") -> DataFrame:
    return df.where(F.col(column).isNotNull())


def last_n_days_with_data(df: DataFrame, n: int = 10, column: str = "day") -> DataFrame:
    """The last ``n`` distinct days that have rows (all of them if fewer), one row each."""
    days = df.where(F.col(column).isNotNull()).select(column).distinct()
    return days.orderBy(F.col(column).desc()).limit(n)


def filter_last_n_days(df: DataFrame, n: int = 10, column: str = "day") -> DataFrame:
    """Rows on the last ``n`` days with data. The day list is at most ``n`` rows."""
    days = last_n_days_with_data(df, n, column)
    return df.join(F.broadcast(days), column, "left_semi")


def latest_day(df: DataFrame, column: str = "day"):
    """The latest valid day as a scalar subquery (evaluated once, used as a value)."""
    return df.agg(F.max(column)).scalar()


def latest_day_rows(df: DataFrame, column: str = "day") -> DataFrame:
    """Rows of the latest valid day."""
    return df.where(F.col(column) == latest_day(df, column))


def trailing_ranges(daily: DataFrame, days: int, by: Sequence[str] = ("department",),
                    column: str = "day") -> DataFrame:
    """Per group: the last ``days`` calendar days ending at its latest valid day,
    clamped to its earliest day.  Input should already be aggregated per day.

    The result has one row per group of a small dimension (departments);
    adaptive execution broadcasts it by its measured size when it is joined
    to day-level rows, and the day-level side is reused from the same shuffle.
    """
    return (
        daily.where(F.col(column).isNotNull())
        .groupBy(*by)
        .agg(F.min(column).alias("first_day"), F.max(column).alias("end_day"))
        .select(*by, F.greatest(F.date_sub("end_day", days - 1), F.col("first_day")).alias("start_day"),
                "end_day")
    )


def filter_product_level(df: DataFrame, product: str = "all") -> DataFrame:
    """Store rows (``all``) or one product's rows, never both summed together."""
    return df.where(F.col("product") == product)


def filter_revenue(df: DataFrame, start: DayLike | None = None, end: DayLike | None = None,
                   departments: Sequence[str] | None = None, platforms: Sequence[str] | None = None) -> DataFrame:
    """The revenue board's filter: a day range, and chosen members or else all non-blank ones."""
    df = filter_date_range(df, start, end) if start is not None and end is not None else df
    df = df.where(F.col("department") != "") if not departments else df.where(F.col("department").isin(list(departments)))
    return df.where(F.col("platform") != "") if not platforms else df.where(F.col("platform").isin(list(platforms)))


def cascading_members(df: DataFrame, start: DayLike, end: DayLike, platform: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Platforms active in the range, and the sub-platforms active under ``platform`` (all when None)."""
    rows = filter_date_range(df, start, end)
    platforms = rows.select("platform").distinct()
    subs = (rows.where(F.col("platform") == platform) if platform else rows).select("platform", "sub_platform").distinct()
    return platforms, subs
