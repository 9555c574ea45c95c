"""Column expressions shared by all operators.

Everything here is a built-in Spark expression, so it stays inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY = T.DecimalType(28, 10)

# A plain decimal number: optional sign, digits with an optional fraction, and
# an optional exponent.  Anything else (thousands separators, currency signs,
# NaN, Infinity) is not a number in an export.
NUMBER_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$"
MONTH_PATTERN = r"^[0-9]{4}-[0-9]{2}$"
DAY_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(text: str | Column) -> Column:
    """Text without white space around it."""
    return F.trim(col(text), F.lit(" \t\n\r\f\v"))


def parse_double(text: str | Column) -> Column:
    """Trimmed number text as a double, null when it is not a plain number."""
    t = trimmed(text)
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def parse_units(text: str | Column) -> Column:
    """Units sold: the number truncated toward zero; anything unreadable is 0."""
    return F.coalesce(parse_double(text).try_cast("bigint"), F.lit(0).cast("bigint"))


def parse_money(text: str | Column) -> Column:
    """Money text as DECIMAL(28,10); anything unreadable is 0."""
    t = trimmed(text)
    return F.coalesce(F.when(t.rlike(NUMBER_PATTERN), t.try_cast(MONEY)), F.lit(0).cast(MONEY))


def parse_month(text: str | Column) -> Column:
    """First day of the sale month for ``YYYY-MM`` or ``YYYY-MM-DD`` text, else null."""
    t = trimmed(text)
    return (
        F.when(t.rlike(MONTH_PATTERN), F.try_to_date(t, "yyyy-MM"))
        .when(t.rlike(DAY_PATTERN), F.trunc(F.try_to_date(t, "yyyy-MM-dd"), "month"))
    )


def parse_share(text: str | Column) -> Column:
    """Ownership share in percent; missing, unreadable or non-positive means 100."""
    v = parse_double(text)
    return F.when(v > 0, v).otherwise(F.lit(100.0))


def month_label(date: str | Column) -> Column:
    return F.date_format(col(date), "yyyy-MM")


def round_money(c: str | Column, digits: int = 2) -> Column:
    """Round a decimal half to even and return it as a double."""
    return F.bround(col(c), digits).cast("double")


def round_even(c: str | Column, digits: int) -> Column:
    """Round a double half to even at ``digits`` decimals."""
    scale = float(10**digits)
    return F.rint(col(c) * F.lit(scale)) / F.lit(scale)


def as_double(c: str | Column) -> Column:
    return col(c).cast("double")


def ratio(num: str | Column, den: str | Column) -> Column:
    """num / den as doubles; null when den is 0 or null."""
    return F.try_divide(as_double(num), as_double(den))


def pct(num: str | Column, den: str | Column, digits: int = 1) -> Column:
    """Rounded 100 * num / den; null when den is 0."""
    return round_even(F.lit(100.0) * as_double(num) / F.nullif(as_double(den), F.lit(0.0)), digits)


def stream_rate(gross: str | Column, units: str | Column, *, zero_units: str = "zero") -> Column:
    """Unrounded gross earnings per unit.

    No lines (both null) and 0/0 give 0.  With 0 units and non-zero earnings the
    result is 0 (``zero_units="zero"``) or null (``zero_units="null"``).
    """
    g = F.coalesce(as_double(gross), F.lit(0.0))
    q = F.coalesce(as_double(units), F.lit(0.0))
    on_zero = F.lit(0.0) if zero_units == "zero" else F.when(g == 0.0, F.lit(0.0))
    return F.when(q == 0.0, on_zero).otherwise(g / q)


def sum_if(cond: Column, value: str | Column) -> Column:
    """Sum of ``value`` over rows where ``cond`` holds; null when there are none."""
    return F.try_sum(F.when(cond, col(value)))


def zero_if_null(c: str | Column, kind: str = "bigint") -> Column:
    return F.coalesce(col(c), F.lit(0).cast(kind))
