"""The cleaning rules written as DuckDB SQL expressions.

Reference SQL for the reports is composed from these fragments, so a report's
SQL text states the same rules as the Spark expressions in
``shopledger.functions.clean``.
"""

from __future__ import annotations

from shopledger.functions.clean import MISSING_TOKENS, NUMBER_PATTERN
from shopledger.functions.ordering import CHANNEL_ORDER, DEPARTMENT_ORDER, PLATFORM_ORDER

_WS = r"[\s\pZ\x{0B}\x{85}]"
_TIME = r"( \d{1,2}:\d{2}(:\d{2}(\.\d+)?)?)?"
_DASHED = rf"^(\d{{4}})-(\d{{1,2}})-(\d{{1,2}}){_TIME}$"
_SLASHED = rf"^(\d{{4}})/(\d{{1,2}})/(\d{{1,2}}){_TIME}$"
_COMPACT = rf"^(\d{{4}})(\d{{2}})(\d{{2}}){_TIME}$"


def trim(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def text(x: str) -> str:
    t = trim(f"coalesce(CAST({x} AS VARCHAR), '')")
    tokens = ", ".join(f"'{v}'" for v in MISSING_TOKENS)
    return f"(CASE WHEN {t} IN ({tokens}) THEN '' ELSE {t} END)"


def _canonical(t: str, pattern: str) -> str:
    return (
        f"regexp_extract({t}, '{pattern}', 1) || '-' || "
        f"lpad(regexp_extract({t}, '{pattern}', 2), 2, '0') || '-' || "
        f"lpad(regexp_extract({t}, '{pattern}', 3), 2, '0')"
    )


def day(x: str) -> str:
    t = trim(x)
    canon = (
        f"CASE WHEN regexp_matches({t}, '{_DASHED}') THEN {_canonical(t, _DASHED)} "
        f"WHEN regexp_matches({t}, '{_SLASHED}') THEN {_canonical(t, _SLASHED)} "
        f"WHEN regexp_matches({t}, '{_COMPACT}') THEN {_canonical(t, _COMPACT)} END"
    )
    return f"CAST(try_strptime({canon}, '%Y-%m-%d') AS DATE)"


def is_number(x: str) -> str:
    return f"regexp_matches({trim(x)}, '{NUMBER_PATTERN}')"


def number(x: str) -> str:
    t = trim(x)
    return (
        f"coalesce(CASE WHEN regexp_matches({t}, '{NUMBER_PATTERN}') "
        f"THEN TRY_CAST({t} AS DECIMAL(18,6)) END, CAST(0 AS DECIMAL(18,6)))"
    )


def header_names(x: str) -> str:
    return f"list_transform(string_split(regexp_replace(coalesce({x}, ''), '^\\x{{FEFF}}', ''), ','), lambda n: {trim('n')})"


def rank(x: str, order: tuple[str, ...]) -> str:
    lst = ", ".join(f"'{v}'" for v in order)
    return f"(CASE WHEN list_position([{lst}], {x}) > 0 THEN list_position([{lst}], {x}) ELSE {len(order) + 1} END)"


def platform_rank(x: str) -> str:
    return rank(x, PLATFORM_ORDER)


def department_rank(x: str) -> str:
    return rank(x, DEPARTMENT_ORDER)


def channel_rank(x: str) -> str:
    return rank(x, CHANNEL_ORDER)


def ratio0(num: str, den: str, scale: str = "") -> str:
    """num / den (* scale) as double, or 0 when den <= 0."""
    s = f" * {scale}" if scale else ""
    return (f"(CASE WHEN CAST({den} AS DOUBLE) > 0 THEN CAST({num} AS DOUBLE) / CAST({den} AS DOUBLE){s} "
            f"ELSE CAST(0 AS DOUBLE) END)")


def ratio_null(num: str, den: str, scale: str = "") -> str:
    """num / den (* scale) as double, or null when den <= 0."""
    s = f" * {scale}" if scale else ""
    return f"(CASE WHEN CAST({den} AS DOUBLE) > 0 THEN CAST({num} AS DOUBLE) / CAST({den} AS DOUBLE){s} END)"
