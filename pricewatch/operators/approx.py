"""Approximate distinct counts that stay exact for small groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct(df: DataFrame, groups: Sequence[str], value: str, out: str,
                    exact_below: int = 1000, rsd: float = 0.01) -> DataFrame:
    """Distinct non-null ``value`` per group: a HyperLogLog++ estimate.

    Groups whose estimate falls under ``exact_below`` are counted exactly
    instead: their (group, value) pairs are few, so the exact pass costs
    little, and small counts come out without estimation error. At
    ``rsd=0.01`` a group of fewer than 100 values is always estimated far
    below ``exact_below``.

    A group whose values are all null counts 0; a null group key is a
    group of its own, matched null-safely in the exact pass.
    """
    estimate = df.groupBy(*groups).agg(F.approx_count_distinct(value, rsd).alias("_est"))
    keys = [f"_key{i}" for i in range(len(groups))]
    small = (estimate.where(F.col("_est") < exact_below)
             .select(*[F.col(g).alias(k) for g, k in zip(groups, keys)]))
    exact = (df.where(F.col(value).isNotNull())
             .join(small, _same_keys(groups, keys), "left_semi")
             .select(*groups, value).distinct()
             .groupBy(*groups).agg(F.count(F.lit(1)).alias("_exact"))
             .select(*[F.col(g).alias(k) for g, k in zip(groups, keys)], "_exact"))
    return (estimate.join(exact, _same_keys(groups, keys), "left")
            .select(*groups, F.coalesce("_exact", "_est").cast("bigint").alias(out)))


def _same_keys(groups: Sequence[str], keys: Sequence[str]):
    cond = None
    for g, k in zip(groups, keys):
        c = F.col(g).eqNullSafe(F.col(k))
        cond = c if cond is None else cond & c
    return cond
