"""Laws across reports, and the cleaning rules against a plain-Python statement of them."""

import datetime as dt
import re
from decimal import Decimal, InvalidOperation

from hypothesis import given, settings
from hypothesis import strategies as st

from shopledger.functions.clean import WHITESPACE, parse_day, parse_number
from shopledger.plans import sales
from shopledger.plans.current import CurrentTables


def _day_rule(text):
    """The day rule written directly in Python."""
    if text is None:
        return None
    t = text.strip(WHITESPACE)
    time = r"(?: \d{1,2}:\d{2}(?::\d{2}(?:\.\d+)?)?)?"
    m = re.fullmatch(r"(\d{4})([-/])(\d{1,2})\2(\d{1,2})" + time, t, re.ASCII) or \
        re.fullmatch(r"(\d{4})()(\d{2})(\d{2})" + time, t, re.ASCII)
    if not m:
        return None
    try:
        return dt.date(int(m.group(1)), int(m.group(3)), int(m.group(4)))
    except ValueError:
        return None


def _number_rule(text):
    if text is None:
        return Decimal(0)
    t = text.strip(WHITESPACE)
    if not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", t, re.ASCII):
        return Decimal(0)
    try:
        v = Decimal(t).quantize(Decimal("0.000001"), rounding="ROUND_HALF_UP")
    except InvalidOperation:
        return Decimal(0)
    return v if abs(v) < Decimal(10) ** 12 else Decimal(0)


_days = st.one_of(
    st.builds(lambda y, m, d, s, t: f"{y:04d}{s}{m}{s}{d}{t}", st.integers(1990, 2030), st.integers(0, 13),
              st.integers(0, 32), st.sampled_from(["-", "/"]), st.sampled_from(["", " 10:00:00", " 1:02", "x"])),
    st.builds(lambda y, m, d: f"{y:04d}{m:02d}{d:02d}", st.integers(1990, 2030), st.integers(0, 13),
              st.integers(0, 32)),
    st.text(alphabet="0123456789-/ :\t　", max_size=14),
)
_numbers = st.one_of(st.decimals(allow_nan=False, allow_infinity=False, places=4).map(str),
                     st.text(alphabet="0123456789+-.eE ,%\t", max_size=10))


@settings(max_examples=1, deadline=None)
@given(days=st.lists(_days, min_size=200, max_size=200), numbers=st.lists(_numbers, min_size=200, max_size=200))
def test_rules_match_plain_python(spark, days, numbers):
    df = spark.createDataFrame(list(zip(days, numbers)), "d string, n string")
    for d, n, pd_, pn in df.select("d", "n", parse_day("d"), parse_number("n")).collect():
        assert pd_ == _day_rule(d), d
        assert pn == _number_rule(n), n


def test_repartitioning_changes_nothing(spark, small_root):
    cur = CurrentTables.of(spark, small_root).sales()
    a = sales.sales_by_platform(cur)
    b = sales.sales_by_platform(cur.repartition(3, "product"))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
