"""Stored catalogue snapshots, the partitioned price history and the batch log.

Plain Parquet has no transactional upsert, so the catalogue is versioned: each
ingest writes a complete new snapshot into its own folder and only then
appends a line to a manifest; readers take the highest published version.
A snapshot is never written over the one being read.

The price history is append-only and partitioned by observation date and
batch id. A batch overwrites exactly its own partitions (dynamic partition
overwrite), so a retried batch replaces what an earlier attempt left instead
of appending twice, and a genuine repeated sighting in another batch is kept.
The batch log records finished batches so that a rerun is a no-op. Its line is
what makes a load count: a history that is given the log shows only the rows of
the attempts recorded there, and pages count as loaded once their batch does.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from ..functions.text import utc_day
from .tables import PRODUCTS

MANIFEST = T.StructType([
    T.StructField("version", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("published_at", T.TimestampType()),
])

BATCH_LOG = T.StructType([
    T.StructField("batch_id", T.StringType()),
    T.StructField("finished_at", T.TimestampType()),
    T.StructField("attempt", T.StringType()),
])
ONLY_ATTEMPT = "only"



def _read_if_exists(spark: SparkSession, path: str, fmt: str,
                    schema: T.StructType | None = None) -> DataFrame | None:
    """Read ``path`` or return None when nothing was written there yet."""
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    try:
        return reader.load(path)
    except AnalysisException as err:
        text = str(err)
        if "PATH_NOT_FOUND" in text or "does not exist" in text or "UNABLE_TO_INFER_SCHEMA" in text:
            return None
        raise


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller wrote, on whatever file system it lies."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


class VersionedTable:
    """A table kept as complete snapshots, one folder per version, under ``root``.

    A version is published by appending its line to the manifest after the
    snapshot is fully written; readers take the highest published version.

    With ``keep`` only that many of the versions published through this object
    stay; older ones are deleted once a newer one is out. Versions of earlier
    runs are never touched.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType | None = None, keep: int | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.keep = keep
        self._published: list[str] = []
        self.manifest_path = f"{self.root}/_manifest"

    def _manifest(self) -> DataFrame | None:
        return _read_if_exists(self.spark, self.manifest_path, "json", MANIFEST)

    def current_version(self) -> int | None:
        m = self._manifest()
        if m is None:
            return None
        row = m.agg(F.max("version")).first()
        return None if row[0] is None else int(row[0])

    def snapshot_path(self, version: int, attempt: int = 0) -> str:
        suffix = "" if attempt == 0 else f"-{attempt}"
        return f"{self.root}/snapshot={version}{suffix}"

    def read_path(self, path: str) -> DataFrame:
        reader = self.spark.read
        if self.schema is not None:
            reader = reader.schema(self.schema)
        return reader.parquet(path)

    def read(self, version: int | None = None, before: int | None = None) -> DataFrame | None:
        """The published snapshot of ``version``, or the latest (below version ``before``)."""
        m = self._manifest()
        if m is None:
            return None
        if version is not None:
            m = m.where(F.col("version") == version)
        if before is not None:
            m = m.where(F.col("version") < before)
        row = m.orderBy(F.desc("version"), F.desc("published_at")).select("path").first()
        return None if row is None else self.read_path(row[0])

    def check(self, snapshot: DataFrame, baseline: DataFrame | None = None) -> None:
        """Raise when a written snapshot must not be published."""

    def write(self, table: DataFrame, version: int, attempt: int = 0) -> DataFrame:
        """Write ``table`` as an unpublished ``version`` and return the written rows."""
        path = self.snapshot_path(version, attempt)
        out = table if self.schema is None else table.select(*self.schema.fieldNames())
        out.write.mode("overwrite").parquet(path)
        return self.read_path(path)

    def mark_published(self, version: int, attempt: int = 0) -> None:
        entry = self.spark.createDataFrame(
            [(version, self.snapshot_path(version, attempt), _now())], MANIFEST)
        entry.coalesce(1).write.mode("append").json(self.manifest_path)

    def publish(self, table: DataFrame, version: int,
                baseline: DataFrame | None = None, known_current: int | None = -1) -> DataFrame:
        """Write ``table`` as ``version`` and publish it once complete.

        A version already published is left alone (a retried publish); an
        unpublished leftover of a failed attempt is overwritten. A caller that
        tracks the published version passes it as ``known_current`` (None for
        an empty table) to skip reading the manifest.
        """
        current = self.current_version() if known_current == -1 else known_current
        if current is not None and version <= current:
            return self.read(version)
        written = self.write(table, version)
        self.check(written, baseline)
        self.mark_published(version)
        self._published.append(self.snapshot_path(version))
        while self.keep and len(self._published) > self.keep:
            delete_folder(self.spark, self._published.pop(0))
        return written


class CatalogueStore(VersionedTable):
    """Versioned catalogue snapshots; a snapshot failing its checks is refused.

    A snapshot is checked against the catalogue it was built from (its
    ``baseline``): only rows that broke the same check there, with equal
    values, may break it again. Without a baseline every violation refuses
    the snapshot.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root, PRODUCTS)

    def check(self, snapshot: DataFrame, baseline: DataFrame | None = None) -> None:
        check_catalogue(snapshot, baseline)


class CatalogueError(RuntimeError):
    """A catalogue snapshot breaks one of its promises."""


def check_catalogue(catalogue: DataFrame, baseline: DataFrame | None = None) -> None:
    """Refuse a snapshot with duplicate ids or links, blank names or half marks.

    Rows that already broke the same check in ``baseline``, with equal values,
    are let through; repairing other rows never makes up for a new violation.
    """
    from ..plans.catalogue import catalogue_integrity_check, violating_rows
    # Counting needs only ids and links; whole rows are compared when a check fails.
    if catalogue_integrity_check(catalogue).where(F.col("violations") > 0).isEmpty():
        return
    found = violating_rows(catalogue)
    if baseline is not None:
        found = found.subtract(violating_rows(baseline))
    bad = {r["check_name"]: r["count"] for r in found.groupBy("check_name").count().collect()}
    if bad:
        raise CatalogueError(f"catalogue snapshot fails its checks: {bad}")


class BatchLog:
    """Finished batches, each with the attempt that finished it; none of them is run again."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def finished(self) -> DataFrame:
        """``batch_id`` and ``attempt`` of the finished batches."""
        log = _read_if_exists(self.spark, self.root, "json", BATCH_LOG)
        if log is None:
            log = self.spark.createDataFrame([], BATCH_LOG)
        return log.select("batch_id", "attempt").distinct()

    def done(self, batch_id: str) -> bool:
        return not self.finished().where(F.col("batch_id") == batch_id).isEmpty()

    def record(self, batch_id: str, attempt: str = ONLY_ATTEMPT) -> None:
        entry = self.spark.createDataFrame([(batch_id, _now(), attempt)], BATCH_LOG)
        entry.coalesce(1).write.mode("append").json(self.root)


class HistoryStore:
    """Price history rows partitioned by observation date, batch and attempt.

    With a batch log only the rows of finished attempts are read, so what a
    stopped load left behind never shows. Without one every row counts, and a
    batch written again replaces its own rows.
    """

    PARTITIONS = ("observed_date", "batch_id", "attempt")

    def __init__(self, spark: SparkSession, root: str, batches: BatchLog | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.batches = batches

    def append(self, rows: DataFrame, batch_id: str, attempt: str = ONLY_ATTEMPT) -> None:
        """Write a batch's rows, replacing what was written for the same batch and attempt.

        Rows of a day are brought together first; otherwise every task would
        write a file for every day.
        """
        out = (rows.withColumn("observed_date", utc_day(F.col("observed_at")))
               .withColumn("batch_id", F.lit(batch_id)).withColumn("attempt", F.lit(attempt)))
        (out.hint("rebalance", F.col("observed_date"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*self.PARTITIONS).parquet(self.root))

    def read(self) -> DataFrame | None:
        found = _read_if_exists(self.spark, self.root, "parquet")
        if found is None:
            return None
        # Ids are texts, also those that look like numbers.
        declared = T.StructType([T.StructField(f.name, T.StringType() if f.name in ("batch_id", "attempt") else f.dataType)
                                 for f in found.schema])
        rows = self.spark.read.schema(declared).parquet(self.root)
        if self.batches is not None:
            rows = rows.join(self.batches.finished(), ["batch_id", "attempt"], "left_semi")
        return rows.select(*[c for c in found.columns if c != "attempt"])

    def read_batch(self, batch_id: str) -> DataFrame | None:
        rows = self.read()
        if rows is None:
            return None
        return rows.where(F.col("batch_id") == batch_id).drop("observed_date", "batch_id")


class PageLog:
    """Urls of the pages of each batch; they count as loaded once the batch is finished."""

    SCHEMA = T.StructType([T.StructField("url", T.StringType()), T.StructField("batch_id", T.StringType())])

    def __init__(self, spark: SparkSession, root: str, batches: BatchLog):
        self.spark = spark
        self.root = root.rstrip("/")
        self.batches = batches

    def unseen(self, pages: DataFrame, batch_id: str) -> DataFrame:
        """The pages that no other batch has loaded."""
        log = _read_if_exists(self.spark, self.root, "parquet", self.SCHEMA)
        if log is None:
            return pages
        known = (log.where(F.col("batch_id") != batch_id)
                 .join(self.batches.finished(), "batch_id", "left_semi").select("url").distinct())
        return pages.join(known, "url", "left_anti").select(*pages.columns)

    def record(self, pages: DataFrame, batch_id: str) -> None:
        (pages.select("url").distinct().withColumn("batch_id", F.lit(batch_id))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(self.root))


def write_quarantine(rejected: DataFrame, path: str, batch_id: str = "all") -> None:
    """Keep rejected rows, with their reason, partitioned by batch."""
    (rejected.withColumn("batch_id", F.lit(batch_id))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(path))
