"""Streams equal their batch forms across late rows, copies and restarts."""

from __future__ import annotations

import datetime as dt
import glob
import os
import shutil
import uuid

import pytest
from pyspark.sql import functions as F

from pricewatch.plans import catalogue, listings, pages
from pricewatch.plans.ingest import Store
from pricewatch.session import checkpoint_root, local_path
from pricewatch.sources.storage import VersionedTable
from pricewatch.sources.tables import Tables


def folder(spark, name: str) -> str:
    return f"{local_path(checkpoint_root(spark))}/{name}-{uuid.uuid4().hex}"


def split_files(spark, df, parts: int, key: str) -> list[str]:
    """Write ``df`` as ``parts`` files whose rows are spread by a hash of ``key``.

    Every file mixes old and new rows, so later files carry late rows, and
    copies of a row may land in different files.
    """
    out = folder(spark, "split")
    (df.withColumn("_part", F.pmod(F.xxhash64(F.col(key), F.rand(7)), F.lit(parts)))
     .repartition(parts, "_part").drop("_part").write.parquet(out))
    return sorted(glob.glob(f"{out}/part-*.parquet"))


_clock = [1_700_000_000]


def deliver(src: str, dest: str) -> None:
    """Copy a file into a stream's folder with a later modification time than any before.

    The file source takes files in modification-time order.
    """
    shutil.copy(src, dest)
    _clock[0] += 10
    target = dest if not os.path.isdir(dest) else os.path.join(dest, os.path.basename(src))
    os.utime(target, (_clock[0], _clock[0]))


def feed(files: list[str], source: str) -> None:
    os.makedirs(source, exist_ok=True)
    for f in files:
        deliver(f, source)


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.fixture(scope="module")
def part_files(spark, sf0001):
    """The stored tables, each as a folder of several part files."""
    out = folder(spark, "tables")
    for name in ("products", "price_history", "search_requests"):
        getattr(Tables(spark, sf0001), name).repartition(3).write.parquet(f"{out}/{name}.parquet")
    return out


def test_old_versions_of_a_run_go_and_those_of_others_stay(spark):
    root = folder(spark, "versions")
    one = spark.range(1).select(F.lit(7).alias("x"))
    VersionedTable(spark, root).publish(one, 1)
    table = VersionedTable(spark, root, keep=2)
    for version in range(2, 6):
        table.publish(one, version)
    assert sorted(os.path.basename(p) for p in glob.glob(f"{root}/snapshot=*")) == [
        "snapshot=1", "snapshot=4", "snapshot=5"]
    assert table.read().count() == 1
