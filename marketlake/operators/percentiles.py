"""Exact order statistics per group without holding a group in one task's memory.

``percentile_disc`` keeps every value of a group in memory. Here the values are numbered within
their group by the range-partitioned ``sequence_within`` and the wanted positions are picked with
a join, so a group of any size is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.operators.ranking import sequence_within


def lower_position(n: Column, fraction: float) -> Column:
    """1-based position ``ceil(fraction * n)``, in exact integer arithmetic."""
    ratio = Fraction(fraction).limit_denominator(1_000_000)
    a, b = ratio.numerator, ratio.denominator
    return F.floor((n * F.lit(a) + F.lit(b - 1)) / F.lit(b)).cast("long")


def lower_percentiles(
    df: DataFrame, by: Sequence[str], value: str, fractions: dict[str, float]
) -> DataFrame:
    """Per group, the value at 1-based position ``ceil(p * n)`` in ascending order, for each
    named fraction ``p``; NULL values are ignored and a group without values gets no row."""
    by = list(by)
    values = df.filter(F.col(value).isNotNull()).select(*by, value)
    numbered = sequence_within(values, by, [F.col(value).asc()], "_position")
    sizes = values.groupBy(*by).agg(F.count(F.lit(1)).alias("_n"))
    wanted = sizes.select(
        *by,
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(name).alias("_name"),
                        lower_position(F.col("_n"), p).alias("_position"),
                    )
                    for name, p in fractions.items()
                ]
            )
        ).alias("_w"),
    ).select(*by, "_w._name", "_w._position")
    picked = numbered.join(wanted, [*by, "_position"])
    return picked.groupBy(*by).pivot("_name", list(fractions)).agg(F.first(value))
