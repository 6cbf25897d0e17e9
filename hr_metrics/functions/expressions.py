"""Column expressions shared by the operators: exact half-up ratios, scale-6 means, month
arithmetic, UTC calendar helpers and optional-filter predicates.

All of them are built-in Spark expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from typing import Union

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

DateLike = Union[str, dt.date, Column, None]

RATE6 = DecimalType(38, 6)
PCT1 = DecimalType(38, 1)
PCT2 = DecimalType(38, 2)

# Employment labels shown to users and the codes stored in the marts; codes map to themselves.
EMPLOYMENT_CODES = {
    "Full-time": "full_time",
    "Part-time": "part_time",
    "Contractor": "contractor",
    "full_time": "full_time",
    "part_time": "part_time",
    "contractor": "contractor",
}

# Valid job levels: individual contributors IC1-IC5 and managers M1-M4.
IC_LEVELS = ["IC1", "IC2", "IC3", "IC4", "IC5"]
MANAGER_LEVELS = ["M1", "M2", "M3", "M4"]
LEVELS = IC_LEVELS + MANAGER_LEVELS

# Valid employment type codes.
EMPLOYMENT_TYPES = ["full_time", "part_time", "contractor"]

# Recruiting funnel stages in order, with the mart column holding each stage's count.
FUNNEL_STAGES = [
    ("applied", "applied_count"),
    ("phone_screen", "phone_screen_count"),
    ("interview", "interview_count"),
    ("offer", "offer_count"),
    ("hired", "hired_count"),
]

YEAR_MONTH_PATTERN = r"^[0-9]{4}-(0[1-9]|1[0-2])$"
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def half_up_ratio(num: Column, den: Column, scale: int) -> Column:
    """num / den rounded half away from zero to `scale` decimals, computed exactly on integers.

    Both inputs are integral. The quotient is formed as (2|n|10^s + |d|) div 2|d| with an exact
    remainder, so no intermediate rounding can move a value across a half boundary. Null when
    the denominator is 0 or null.
    """
    n = num.cast("decimal(38,0)")
    d = den.cast("decimal(38,0)")
    b = F.when(d != 0, F.abs(d) * F.lit(2))
    a = F.abs(n) * F.lit(2 * 10**scale) + F.abs(d)
    q = (a - a % b) / b
    signed = F.when((n < 0) & (d > 0) | (n > 0) & (d < 0), -q).otherwise(q)
    return (signed / F.lit(10**scale)).cast(DecimalType(38, scale))


def percent(part: Column, total: Column, scale: int = 1) -> Column:
    """100 x part / total, half-up to `scale` decimals; null when total is 0 or null."""
    return half_up_ratio(part.cast("decimal(38,0)") * F.lit(100), total, scale)


def mean6(c: Column) -> Column:
    """Plain mean of a decimal column, half-up to 6 decimals, nulls skipped; null if none.

    The sum is exact; one decimal division rounds once to scale 6.
    """
    return F.try_divide(F.sum(c), F.count(c).cast("decimal(20,0)")).cast(RATE6)


def to_date_value(value: DateLike) -> Column | None:
    """A date parameter as a Column: ISO text, a date, or an existing Column; None stays None."""
    if value is None or (isinstance(value, str) and value == ""):
        return None
    if isinstance(value, Column):
        return value
    if isinstance(value, dt.datetime):
        return F.lit(value.date())
    if isinstance(value, dt.date):
        return F.lit(value)
    return F.lit(dt.date.fromisoformat(str(value)))


def month_bound(value: DateLike) -> str | None:
    """A month bound as yyyy-MM text: a date or date-like text is cut to its first 7 characters."""
    if value is None or value == "":
        return None
    if isinstance(value, dt.date):
        return value.strftime("%Y-%m")
    return str(value)[:7]


def as_list(value) -> list | None:
    """Normalise an optional filter argument: None, '' or [] mean all (None); a scalar is a list."""
    if value is None:
        return None
    if isinstance(value, str):
        return None if value == "" else [value]
    if isinstance(value, Iterable):
        items = list(value)
        return items or None
    return [value]


def match_any(column: Column, value) -> Column | None:
    """Exact, case-sensitive match of `column` against a value or list; None when unfiltered.

    A null in the column never matches.
    """
    items = as_list(value)
    if items is None:
        return None
    return column.isin(items)


def all_of(predicates: Iterable[Column | None]) -> Column | None:
    """AND together the predicates that are set; None when none are."""
    out = None
    for p in predicates:
        if p is None:
            continue
        out = p if out is None else (out & p)
    return out


def where_all(df, predicates: Iterable[Column | None]):
    """Apply the predicates that are set; an empty set leaves `df` untouched."""
    cond = all_of(predicates)
    return df if cond is None else df.where(cond)


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def utc_hour_start(ts: Column) -> Column:
    """Start of the UTC hour holding a timestamp."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / F.lit(3600)) * F.lit(3600))


def valid_year_month(ym: Column) -> Column:
    """True when text is exactly yyyy-MM with a month 01-12."""
    return F.coalesce(ym.rlike(YEAR_MONTH_PATTERN), F.lit(False))


def month_index(ym: Column) -> Column:
    """Months since year 0 for a valid yyyy-MM text; null otherwise."""
    return F.when(
        valid_year_month(ym),
        F.substring(ym, 1, 4).cast("int") * 12 + F.substring(ym, 6, 2).cast("int") - 1,
    )


def year_month_of_index(idx: Column) -> Column:
    """Inverse of month_index: yyyy-MM text."""
    return F.format_string("%04d-%02d", F.floor(idx / 12).cast("int"), (idx % 12 + 1).cast("int"))


def parse_iso_date(text: Column) -> Column:
    """Text that is exactly a valid yyyy-MM-dd date, as a date; null for anything else."""
    return F.when(text.rlike(ISO_DATE_PATTERN), F.try_to_date(text, "yyyy-MM-dd"))


def employment_code(label: Column) -> Column:
    """Map an employment label or code to its code; unknown labels, 'All' and null give null."""
    pairs = []
    for k, v in EMPLOYMENT_CODES.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), label)
