"""Latest (or earliest) row per key, and distinct rows of append-only tables."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_TASK = 500_000


def _order(order_by: Sequence[str], descending: bool) -> list[Column]:
    return [F.col(c).desc() if descending else F.col(c).asc() for c in order_by]


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str],
                  descending: bool = False) -> DataFrame:
    """One row per key: the first by ``order_by`` (the last with ``descending``).

    Written as ``row_number() == 1`` so Spark plans a partial group limit on
    the map side: every input partition keeps at most one row per key before
    the shuffle, so a hot key costs no more shuffle than a cold one.
    """
    window = Window.partitionBy(*keys).orderBy(*_order(order_by, descending))
    return (df.withColumn("_rn", F.row_number().over(window))
            .where(F.col("_rn") == 1).drop("_rn"))


def last_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    return first_per_key(df, keys, order_by, descending=True)


def tasks_for(stored: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> int:
    """Tasks to deal the rows of a stored table out to, so that a task's memory stays the same as the table grows.

    Shuffled sightings take few bytes, so partitions that are merged up to a
    size in bytes would hold millions of rows. Counting a stored table reads
    only its files' footers.
    """
    return max(int(stored.sparkSession.conf.get("spark.sql.shuffle.partitions")),
               math.ceil(stored.count() / rows_per_task))


def distinct_by(df: DataFrame, keys: Sequence[str], tasks: int | None = None) -> DataFrame:
    """Drop rows stored twice: rows equal in ``keys`` are copies of one row.

    Nearly every row has a key of its own, so combining before the shuffle
    would hold a whole input split in memory and save nothing. The rows are
    dealt out by key first, to ``tasks`` tasks if given; each task then holds
    only its share of the keys.
    """
    dealt = df.repartition(*keys) if tasks is None else df.repartition(tasks, *keys)
    return dealt.dropDuplicates(list(keys))
