"""Column expressions shared by the loads and the reports.

Everything here is a built-in Spark expression, so it stays inside
whole-stage code generation. Several helpers exist because the obvious Spark
spelling differs from the mart's documented semantics: week numbers, day and
month names, integer means and rounded percentages.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snowmart.model import MONEY


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ---------------------------------------------------------------- dates

def date_key(d) -> Column:
    """yyyyMMdd integer key of a date, computed arithmetically (no string formatting)."""
    d = _col(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast(T.IntegerType())


def key_to_date(k) -> Column:
    """Inverse of :func:`date_key`."""
    k = _col(k)
    return F.make_date(
        (k / 10000).cast("int"), ((k / 100).cast("int") % 100), (k % 100)
    )


def day_of_week(d) -> Column:
    """1 = Sunday ... 7 = Saturday."""
    return F.dayofweek(_col(d))


def day_name(d) -> Column:
    """Full English day name ('Wednesday'); F.dayname would give 'Wed'."""
    return F.date_format(_col(d), "EEEE")


def month_name(d) -> Column:
    """Full English month name ('February'); F.monthname would give 'Feb'."""
    return F.date_format(_col(d), "MMMM")


def week_of_year(d) -> Column:
    """Week number with weeks starting on Sunday and week 1 holding 1 January.

    This is not the ISO week of F.weekofyear: a year has weeks 1 to 53 or 54,
    and its first and last weeks may be partial.
    """
    d = _col(d)
    jan1_weekday = F.dayofweek(F.trunc(d, "year"))
    return (F.floor((F.dayofyear(d) + jan1_weekday - 2) / 7) + 1).cast(T.IntegerType())


def days_between(start, end) -> Column:
    """Whole days from start to end (negative when end precedes start)."""
    return F.datediff(_col(end), _col(start))


def month_start(d) -> Column:
    return F.trunc(_col(d), "month")


# ---------------------------------------------------------------- text

def clean_text(s) -> Column:
    """Trim surrounding spaces; an empty result becomes NULL."""
    t = F.trim(_col(s))
    return F.when(t == "", F.lit(None).cast("string")).otherwise(t)


def category_code(product_key) -> Column:
    """Category code encoded in a product key: first five characters, '-' read as '_'."""
    return F.translate(F.substring(_col(product_key), 1, 5), "-", "_")


def _decode(raw, mapping: dict[str, str]) -> Column:
    v = F.upper(F.trim(_col(raw)))
    out = None
    for spelling, value in mapping.items():
        out = (F.when(v == spelling, value) if out is None else out.when(v == spelling, value))
    return out.otherwise(F.lit(None).cast("string"))


# Standard values of the customer attributes, keyed by trimmed upper-case spelling.
CRM_GENDER = {"M": "Male", "F": "Female"}
ERP_GENDER = {"M": "Male", "MALE": "Male", "F": "Female", "FEMALE": "Female"}
CRM_MARITAL = {"S": "Single", "M": "Married"}


def decode_crm_gender(raw) -> Column:
    return _decode(raw, CRM_GENDER)


def decode_erp_gender(raw) -> Column:
    return _decode(raw, ERP_GENDER)


def decode_marital_status(raw) -> Column:
    return _decode(raw, CRM_MARITAL)


# ---------------------------------------------------------------- numbers

# Unit cost as typed in the product feed: digits, optionally '.' and one or two digits.
COST_PATTERN = r"^[0-9]+(\.[0-9]{1,2})?\z"


def cost_is_valid(raw) -> Column:
    """True when the raw cost text is NULL or a plain decimal after trimming spaces."""
    raw = _col(raw)
    return raw.isNull() | F.trim(raw).rlike(COST_PATTERN)


def parse_cost(raw) -> Column:
    """Decimal cost of a valid raw cost text, else NULL (never fails the job)."""
    raw = _col(raw)
    return F.when(F.trim(raw).rlike(COST_PATTERN), F.trim(raw).try_cast(MONEY))


def gross_margin(amount, cost, quantity) -> Column:
    """amount - cost * quantity, exact decimal(30,2); NULL when cost is NULL."""
    return _col(amount) - _col(cost) * _col(quantity)


def _exact_quotient(a: Column, b: Column) -> Column:
    """Integer quotient of two longs truncated toward zero, computed exactly.

    a - (a % b) is an exact multiple of b (Spark's % keeps the dividend's
    sign), so the decimal division has no rounding step.
    """
    return ((a - a % b).cast("decimal(38,0)") / b.cast("decimal(38,0)")).cast("long")


def int_mean(c: str) -> Column:
    """Aggregate: mean of an integer column truncated toward zero; NULL for no values.

    F.avg would return a double whose floor differs for negative means
    (-1.5 floors to -2, while truncation gives -1).
    """
    total = F.sum(F.col(c)).cast("long")
    n = F.count(F.col(c))
    return F.when(n > 0, _exact_quotient(total, n)).cast(T.IntegerType())


def truncated_mean(total, n) -> Column:
    """total / n truncated toward zero, from a pre-aggregated sum and count; NULL when n is 0."""
    t, c = _col(total).cast("long"), _col(n).cast("long")
    return F.when(c > 0, _exact_quotient(t, c)).cast(T.IntegerType())


def percent_of_counts(k, n, precision: int = 5) -> Column:
    """k * 100 / n rounded half up to two places, for non-negative counts.

    Integer arithmetic: floor((20000 k + n) / 2n) hundredths, so there is no
    double rounding. NULL when n is 0.
    """
    k, n = _col(k).cast("long"), _col(n).cast("long")
    hundredths = _exact_quotient(k * 20000 + n, n * 2)
    value = hundredths.cast("decimal(20,0)") * F.lit(Decimal("0.01"))
    return F.when(n > 0, value.cast(T.DecimalType(precision, 2)))


def percent_change(numer, denom, precision: int = 12) -> Column:
    """numer * 100 / denom for decimals, rounded half up to two places.

    Both sides have at most two places. Integer arithmetic on their hundredths
    rounds once. NULL when either side is NULL or denom is 0.
    """
    numer, denom = _col(numer), _col(denom)

    def cents(c: Column) -> Column:
        return (F.abs(c).cast("decimal(30,2)") * F.lit(100)).cast("decimal(30,0)")

    hundredths = _exact_quotient(cents(numer) * F.lit(20000) + cents(denom), cents(denom) * F.lit(2))
    value = hundredths.cast("decimal(20,0)") * F.lit(Decimal("0.01"))
    signed = F.when((numer < 0) != (denom < 0), -value).otherwise(value)
    return F.when(denom != 0, signed.cast(T.DecimalType(precision, 2)))
