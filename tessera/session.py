"""Session helpers: a tuned SparkSession and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution (coalescing, skew-join
# splitting), UTC session time and Arrow for the few pandas steps.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Tasks per core that list a table's folders.
LISTINGS_PER_CORE = 4


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "tessera", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a SparkSession with the settings tessera expects."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder for stores, checkpoints and written tables.

    It is the cluster's ``spark.checkpoint.dir``. Only a local session without
    that setting gets a fresh private folder, which is then registered as its
    checkpoint folder, so that tests and single-machine runs work unchanged.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="tessera-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder below :func:`work_root` for one job's output."""
    return f"{work_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def new_database(spark: SparkSession, purpose: str) -> str:
    """Create a database for stored tables in a folder of its own below :func:`work_root`."""
    name = f"{purpose}_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{work_root(spark)}/{name}'")
    return name


def list_folders_together(spark: SparkSession) -> None:
    """Let a task list many folders of a table.

    Spark starts a task for each folder, up to 10,000, which takes longer than listing it.
    Tables with thousands of partitions are read much faster with a few tasks per core.
    A lower limit of the session stays.
    """
    limit = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    tasks = LISTINGS_PER_CORE * spark.sparkContext.defaultParallelism
    if int(spark.conf.get(limit)) > tasks:
        spark.conf.set(limit, tasks)


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Jobs that run inside remove their shuffle files when they end, not at some later garbage collection.

    It is for steps that store their result. A long chain of them needs the disk of one step only.
    """
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


@contextmanager
def shuffle_part_per_core(spark: SparkSession) -> Iterator[None]:
    """Shuffles planned inside have at most as many parts as the cluster has cores. A lower setting stays."""
    setting = "spark.sql.shuffle.partitions"
    before = spark.conf.get(setting)
    spark.conf.set(setting, min(int(before), spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so that local paths can be listed."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    return os.path.abspath(path)
