"""Column expressions shared by the silver tables and the marts.

Every mean, percentage and rate in the marts is reported rounded half up to a fixed number of
places. Rounding a floating-point quotient is not reliable for that: 201/200 is stored as
1.00499999... and rounds down. So the helpers here work on exact integers (counts, day spans,
money in cents) and round the quotient with integer arithmetic, which gives the same answer
whatever the partitioning or the order of summation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EXACT = "decimal(38,0)"
MONEY = "decimal(18,2)"
MONEY_SUM = "decimal(28,2)"


def _scaled(column: Column, scale: int) -> Column:
    """The column times 10**scale, as an exact integer."""
    if scale:
        column = column * F.lit(10**scale)
    return column.cast(EXACT)


def integer_divide(left: Column, right: Column) -> Column:
    """Floor of left / right for exact non-negative integers, as a long.

    Dividing decimals rounds the quotient to a fixed scale, so 4.9999999 could come back as
    5.000000; subtracting the remainder first makes the division exact.
    """
    return ((left - left % right) / right).cast("long")


def half_up_ratio(
    numerator: Column,
    denominator: Column,
    places: int = 2,
    factor: int = 1,
    numerator_scale: int = 0,
    denominator_scale: int = 0,
) -> Column:
    """``factor * numerator / denominator`` rounded half up (away from zero) to ``places``.

    Both inputs must be exact: integers, or decimals with at most ``numerator_scale`` and
    ``denominator_scale`` places (2 for money). The result is a double, NULL when either input
    is NULL or the denominator is 0.
    """
    n = _scaled(numerator, numerator_scale) * F.lit(factor) * F.lit(10**denominator_scale)
    d = _scaled(denominator, denominator_scale) * F.lit(10**numerator_scale)
    n, d = n.cast(EXACT), d.cast(EXACT)
    quotient = integer_divide(
        (F.abs(n) * F.lit(2 * 10**places) + F.abs(d)).cast(EXACT), (F.abs(d) * F.lit(2)).cast(EXACT)
    )
    signed = F.when((n < 0) != (d < 0), -quotient).otherwise(quotient)
    return F.when(d != 0, signed.cast("double") / F.lit(float(10**places)))


def half_up_mean(total: Column, count: Column, places: int = 2, scale: int = 0) -> Column:
    """Mean from an exact sum and a count, rounded half up; NULL when the count is 0."""
    return half_up_ratio(total, count, places=places, numerator_scale=scale)


def percentage(part: Column, whole: Column, places: int = 2, scale: int = 0) -> Column:
    """100 * part / whole rounded half up; NULL when the whole is 0 or NULL.

    The product is taken before the division, so 23/160 gives 14.38 rather than 14.37.
    """
    return half_up_ratio(
        part, whole, places=places, factor=100, numerator_scale=scale, denominator_scale=scale
    )


def money(column: Column) -> Column:
    """An exact money sum reported as a double rounded half up to cents."""
    return F.round(column, 2).cast("double")


def round_double(column: Column, places: int = 2) -> Column:
    """Half-up rounding of a floating-point value (used for means of means)."""
    return F.round(column, places).cast("double")


def day_span(start: Column, end: Column) -> Column:
    """Calendar-date boundaries from start to end in the session zone; negative if end is first.

    23:59 to 00:01 the next day counts as one day.
    """
    return F.datediff(end, start)


def month_start(ts: Column) -> Column:
    """First instant of the timestamp's month in the session zone."""
    return F.date_trunc("month", ts)


def month_label(ts: Column) -> Column:
    """'yyyy-MM' of the timestamp in the session zone."""
    return F.date_format(ts, "yyyy-MM")


def count_true(flag: Column) -> Column:
    """Number of rows whose flag is true (NULL and false do not count)."""
    return F.count(F.when(flag, F.lit(1)))


def star_bucket(score: Column) -> Column:
    """Mean review score rounded half up to a whole star: 1.5 is 2, 4.5 is 5."""
    return F.round(score, 0).cast("int")
