"""Spark-native reporting over e-commerce export files.

Raw spreadsheet exports (revenue, unit sales, damage, storefront traffic) are
conformed into typed tables, restated lines are resolved into current tables,
and the revenue, sales and traffic boards' reports are computed from them as
DataFrame transformations built from Spark's own expressions.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
