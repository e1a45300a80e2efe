"""Cleaning rules on small hand-made values, odd spellings included."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from shopledger.functions.clean import clean_text, header_names, is_number, parse_day, parse_number


def _one(spark, expr, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_day_spellings_map_to_one_day(spark):
    got = _one(spark, parse_day, ["2026-8-3", "2026-08-03", "2026/8/3", "20260803", "2026-8-3 10:00:00",
                                  " 2026-08-03 00:00:00\t", "2026-08-03 00:00"])
    assert set(got) == {dt.date(2026, 8, 3)}


def test_invalid_days_are_null(spark):
    got = _one(spark, parse_day, ["2026-02-30", "nan", "", None, "#N/A", "日期", "2026-13-01", "2026-8/3",
                                  "20261301", "2026-08-03x", "26-8-3"])
    assert got == [None] * 11


def test_leap_day(spark):
    assert _one(spark, parse_day, ["2024-2-29", "2023-02-29"]) == [dt.date(2024, 2, 29), None]


def test_text_trims_unicode_space_and_missing_tokens(spark):
    got = _one(spark, clean_text, ["\t 天猫　", "NA", "N/A", "None", "<NA>", None, "nan", " x y ", "NAN"])
    assert got == ["天猫", "", "", "", "", "", "", "x y", "NAN"]


def test_numbers(spark):
    got = _one(spark, parse_number, ["x", "", None, "1,234", "1e3", " 2.5 ", "-7.0", "6.13%", "NaN", "inf",
                                     "+5", ".5", "5.", "#VALUE!", "-", "无", "1.2345678"])
    assert got == [Decimal(v) for v in ["0", "0", "0", "0", "1000", "2.5", "-7", "0", "0", "0", "5", "0.5", "5",
                                         "0", "0", "0", "1.234568"]]


def test_is_number(spark):
    got = _one(spark, is_number, ["1", " 1.5\t", "1,5", "NA", "1e-3", "e3"])
    assert got == [True, True, False, False, True, False]


def test_header_names(spark):
    df = spark.createDataFrame([("﻿ 统计日期 , 平台 ,子平台",)], "h string")
    assert df.select(header_names("h")).first()[0] == ["统计日期", "平台", "子平台"]
