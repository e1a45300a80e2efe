"""Business order of dimension values.

Listed values come first in list order; any other value follows, ordered by
its Unicode code points (Spark compares strings by UTF-8 bytes, which is the
same order).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sales platforms in the boards' display order.
PLATFORM_ORDER = ("京东", "天猫", "拼多多", "抖音", "新零售", "多多买菜", "小程序及其他")
# Departments in the boards' display order.
DEPARTMENT_ORDER = ("常温", "低温", "八喜", "奶粉")
# Traffic channels in the traffic board's display order.
CHANNEL_ORDER = ("品牌", "站内", "站外")


def business_rank(c: Column | str, order: Sequence[str]) -> Column:
    """1-based list position, or len(order) + 1 for values outside the list."""
    c = F.col(c) if isinstance(c, str) else c
    pos = F.array_position(F.array(*[F.lit(v) for v in order]), c)
    return F.when(pos > 0, pos).otherwise(F.lit(len(order) + 1)).cast("int")


def business_sort_keys(c: str, order: Sequence[str]) -> list[Column]:
    """Sort keys placing listed values first, the rest by code point."""
    return [business_rank(c, order), F.col(c)]


# Output order of each fact's rows: valid days first, ascending, then these keys.
FACT_ORDER = {
    "revenue": ("department", "platform_rank", "platform", "sub_platform"),
    "sales": ("platform", "sub_platform", "product"),
    "damage": ("platform", "sub_platform", "product"),
    "traffic": ("department", "product", "channel"),
}


def sort_facts(df, fact: str):
    """Sort a fact for output: day ascending with invalid days last, then the fact's keys."""
    keys = []
    for k in FACT_ORDER[fact]:
        keys.append(business_rank("platform", PLATFORM_ORDER) if k == "platform_rank" else F.col(k))
    return df.orderBy(F.col("day").asc_nulls_last(), *keys)
