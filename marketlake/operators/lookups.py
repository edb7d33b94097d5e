"""Looking up one value per row when a few keys hold most of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_PIECE, _PIECE_OF, _KEY = "_piece", "_piece_of", "_key"


def has_few_rows(lookup: DataFrame, most: int = 300_000) -> bool:
    """Whether every task can hold ``lookup``; counts no further than that."""
    return lookup.select(F.lit(1)).limit(most + 1).count() <= most


def join_lookup(rows: DataFrame, lookup: DataFrame, key: str, value: str, spread: str, pieces: int, small: bool = False) -> DataFrame:
    """``rows`` with the ``value`` that ``lookup`` has for their ``key``, NULL for unknown keys.

    Every row stays exactly once: of several values of a key the smallest counts. The rows of one key are dealt into
    ``pieces`` by a hash of ``spread`` and the lookup is repeated for each piece, so no task gets all rows of a hot
    key. Choose ``pieces`` so that the repeated lookup stays smaller than ``rows``. It is repeated only after it has one
    value per key and is spread over tasks, and never broadcast: Spark judges it by its size before it was
    repeated. A ``small`` lookup is broadcast once instead, and no row moves. Where nothing reads ``value``, Spark
    drops the join.
    """
    values = lookup.select(F.col(key).alias(_KEY), value).groupBy(_KEY).agg(F.min(value).alias(value))
    if small:
        return rows.join(F.broadcast(values), F.col(key) == F.col(_KEY), "left").drop(_KEY)
    piece = F.explode(F.sequence(F.lit(0), F.lit(pieces - 1))).alias(_PIECE_OF)
    repeated = values.select(_KEY, value, piece).repartition(_KEY, _PIECE_OF)
    repeated = repeated.groupBy(_KEY, _PIECE_OF).agg(F.min(value).alias(value)).hint("merge")  # shows Spark that keys are unique
    dealt = rows.withColumn(_PIECE, F.pmod(F.hash(spread), F.lit(pieces)))
    same = (F.col(key) == F.col(_KEY)) & (F.col(_PIECE) == F.col(_PIECE_OF))
    return dealt.join(repeated, same, "left").drop(_PIECE, _PIECE_OF, _KEY)
