"""Spark session settings and the shared work folder."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC session time, adaptive execution with
# skew-join splitting and partition coalescing, Arrow for pandas exchange,
# and streaming state kept in RocksDB on local disk (with changelog
# checkpoints) rather than on the executor heap, since the de-duplication
# state of the streams grows with the keys they have seen.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Pandas functions get Arrow batches of at most 64 MiB: stored pages run
    # to about 150 KB each, so the default 10,000 rows could make 1.5 GB.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(64 * 1024 * 1024),
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "pricewatch",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings above."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    On a cluster the setting must be present: a machine-local folder would
    not survive the loss of an executor. Only a local-mode session without
    the setting gets a fresh folder of its own.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs need a shared folder for "
            "snapshots, checkpoints and state")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="pricewatch-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder under the shared root for one run of ``job``."""
    return f"{checkpoint_root(spark)}/{job}/{uuid.uuid4().hex}"


STORE_DIR = "pricewatch.store.dir"


def store_folder(spark: SparkSession, job: str, tables_dir: str) -> str:
    """Where ``job`` keeps what it has loaded from ``tables_dir``.

    The setting ``pricewatch.store.dir`` names a lasting folder: a job that is
    run again there goes on where it stopped and loads nothing twice. Without
    it every run starts a new folder.
    """
    root = spark.conf.get(STORE_DIR, None)
    if not root:
        return run_folder(spark, job)
    return f"{root.rstrip('/')}/{job}-{hashlib.sha1(tables_dir.rstrip('/').encode()).hexdigest()[:12]}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python code can use the path."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    return os.path.abspath(path)


_SHIPPED_KEY = "pricewatch.worker.package"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (once per session).

    Jobs that run Python on the executors (page parsing, stateful dialog
    streams) need the package there; it is zipped on the driver and handed
    to ``addPyFile``, which distributes it with the tasks.
    """
    if spark.conf.get(_SHIPPED_KEY, None):
        return
    import shutil
    package_dir = os.path.dirname(os.path.abspath(__file__))
    out_dir = tempfile.mkdtemp(prefix="pricewatch-pkg-")
    archive = shutil.make_archive(os.path.join(out_dir, "pricewatch"), "zip",
                                  root_dir=os.path.dirname(package_dir),
                                  base_dir=os.path.basename(package_dir))
    spark.sparkContext.addPyFile(archive)
    spark.conf.set(_SHIPPED_KEY, archive)
