"""Shared helpers of the corpus jobs: table readers, stored intermediates, word pattern."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewatch.session import run_folder

# A word is a run of characters other than space, tab, line feed, vertical tab,
# form feed and carriage return.
WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, job: str, free_shuffles: bool = False) -> DataFrame:
    """Write ``df`` once to the shared folder and return the stored table.

    Later steps read the files instead of recomputing the rows, and a lost
    executor costs nothing but the reads it had under way. With
    ``free_shuffles`` Spark deletes what the job shuffled as soon as the table
    is written; ``df`` itself must then not be used again.
    """
    spark = df.sparkSession
    path = run_folder(spark, job)
    before = spark.conf.get(_FREE_SHUFFLES)
    if free_shuffles:
        spark.conf.set(_FREE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        if free_shuffles:
            spark.conf.set(_FREE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def plain_text(column: str = "text") -> Column:
    """The text, empty where it is null."""
    return F.coalesce(F.col(column), F.lit(""))
