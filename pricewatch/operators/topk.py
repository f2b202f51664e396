"""Top-k overall and per group, with deterministic tie-breaking."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first k rows by ``order``, numbered from 1.

    ``orderBy().limit()`` plans a TakeOrderedAndProject: every partition
    keeps its own k best, and only those reach the final merge.
    """
    if k <= 0:
        raise ValueError("k must be positive")
    best = df.orderBy(*order).limit(k)
    # The ranking window sees at most k rows.
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("bigint"))


def top_k_per_group(df: DataFrame, groups: Sequence[str], order: Sequence[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """The first k rows of every group, numbered from 1 within the group.

    The ``rank <= k`` filter on ``row_number`` lets Spark cut each group to k
    rows on the map side before the shuffle, so hot groups stay cheap.
    """
    if k <= 0:
        raise ValueError("k must be positive")
    window = Window.partitionBy(*groups).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(window).cast("bigint"))
            .where(F.col(rank_col) <= k))
