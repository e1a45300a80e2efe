"""Cleaning rules shared by every fact.

Text: Unicode white space is trimmed (tab and U+3000 included) and the usual
"no value" tokens become the empty string.  Days: ``yyyy-M-d`` or ``yyyy/M/d``
(one or two digit month and day) or ``yyyyMMdd``, optionally followed by a time
of day; impossible dates give null.  Numbers: a plain decimal with optional sign,
point and exponent; anything else (thousands separators, percent signs, ``nan``,
``inf``, null) is 0.

Every function returns a Column expression, so the rules run inside Spark's
generated code and never call back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MEASURE_TYPE = "decimal(18,6)"

# Unicode white space trimmed from text: ASCII space, tab, LF, VT, FF, CR, NEL,
# and the space, line and paragraph separators (categories Zs, Zl, Zp).
WHITESPACE = (" \t\n\x0b\x0c\r\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006"
              "\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000")
_WS = r"[\s\p{Z}\x{0B}\x{85}]"
TRIM_PATTERN = rf"^{_WS}+|{_WS}+$"

# Exported spellings of "no value"; after trimming they clean to ''.
MISSING_TOKENS = ("NA", "N/A", "n/a", "#N/A", "null", "NULL", "nan", "NaN", "None", "<NA>")

NUMBER_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
_TIME = r"(?: \d{1,2}:\d{2}(?::\d{2}(?:\.\d+)?)?)?"
SEPARATED_DAY_PATTERN = rf"^(\d{{4}})([-/])(\d{{1,2}})\2(\d{{1,2}}){_TIME}$"
COMPACT_DAY_PATTERN = rf"^(\d{{4}})(\d{{2}})(\d{{2}}){_TIME}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c: Column | str) -> Column:
    """Strip Unicode white space from both ends (Spark's default ``trim`` keeps tabs and U+3000)."""
    return F.trim(_col(c), F.lit(WHITESPACE))


def clean_text(c: Column | str) -> Column:
    """Null -> '', trimmed, missing-value tokens -> ''. Never null."""
    t = trim_ws(F.coalesce(_col(c).cast("string"), F.lit("")))
    return F.when(t.isin(*MISSING_TOKENS), F.lit("")).otherwise(t)


def parse_day(c: Column | str) -> Column:
    """Business day of a raw date text, or null when it is not a valid day.

    The shape is checked by one anchored pattern; the date itself is then read
    by the strict date parser, which rejects impossible days such as 02-30.
    """
    t = trim_ws(_col(c))
    date_part = F.translate(F.substring_index(t, " ", 1), "/", "-")
    return (
        F.when(t.rlike(SEPARATED_DAY_PATTERN), F.try_to_date(date_part, "yyyy-M-d"))
        .when(t.rlike(COMPACT_DAY_PATTERN), F.try_to_date(F.substring(t, 1, 8), "yyyyMMdd"))
    )


def is_number(c: Column | str) -> Column:
    """True when the trimmed text reads as a decimal number (null text gives null)."""
    return trim_ws(_col(c)).rlike(NUMBER_PATTERN)


def parse_number(c: Column | str, dtype: str = MEASURE_TYPE) -> Column:
    """Decimal value of a measure text; invalid, out-of-range or missing -> 0.

    Text made only of digits, signs, points and exponent letters that the
    decimal parser accepts is exactly the decimal syntax of ``NUMBER_PATTERN``,
    so a character check replaces the pattern match on this hot path.
    """
    t = trim_ws(_col(c))
    plain = F.translate(t, "0123456789+-.eE", "") == F.lit("")
    return F.coalesce(F.when(plain, t.try_cast(dtype)), F.lit(0).cast(dtype))


def header_names(header_text: Column | str) -> Column:
    """Column names of an export header: drop a leading BOM, split on commas, trim."""
    h = F.regexp_replace(F.coalesce(_col(header_text), F.lit("")), "^\uFEFF", "")
    return F.transform(F.split(h, ","), lambda x: trim_ws(x))
