"""Session helpers: building a session and finding a shared work folder.

Jobs that write tables or stage rewrites put them under the folder the cluster
names in ``spark.checkpoint.dir`` (a shared file system on a cluster).  A
temporary folder is set only when a session on one machine has none, as in tests.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession

_RUN_ID = uuid.uuid4().hex[:12]
PARTITION_SIZE = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


def build_session(master: str = "local[*]", app: str = "tillroll", shuffle_partitions: int = 8,
                  extra: dict | None = None) -> SparkSession:
    """A session with the settings the jobs assume: UTC, AQE on, no web UI."""
    builder = (
        SparkSession.builder.master(master).appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


@contextmanager
def few_listing_tasks(spark: SparkSession):
    """Within the block, folders with very many sub-folders are listed by one task per core, not per sub-folder."""
    key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    previous = spark.conf.get(key)
    spark.conf.set(key, str(spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        spark.conf.set(key, previous)


@contextmanager
def small_shuffle_tasks(spark: SparkSession, mb: int = 16):
    """Within the block, a task is given about ``mb`` of shuffled data at most, or less if the session says so.

    Short rows such as those of register lines shrink well in a shuffle: sorting, joining and summing them takes
    over 20 times the memory of what a task reads.
    """
    previous = spark.conf.get(PARTITION_SIZE)
    number, unit = re.match(r"(\d+)\s*([kmgtp]?)", previous.lower()).groups()
    if int(number) * 1024 ** " kmgtp".index(unit or " ") > mb * 1024 ** 2:
        spark.conf.set(PARTITION_SIZE, f"{mb}m")
    try:
        yield
    finally:
        spark.conf.set(PARTITION_SIZE, previous)


def small_files_session(spark: SparkSession) -> SparkSession:
    """A session beside ``spark`` for streams over very many small files.

    A stream reads by the settings of its session for as long as it runs.  Here a task reads some thousand
    small files, by default 32 at most, and folders are listed by one task per core.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.files.openCostInBytes", "64k")
    session.conf.set("spark.sql.sources.parallelPartitionDiscovery.parallelism", str(spark.sparkContext.defaultParallelism))
    return session


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    If none is set, a session on one machine gets a temporary folder; on a cluster this is an
    error, as the workers would not see each other's files.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all workers share")
        configured = tempfile.mkdtemp(prefix="tillroll-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh folder path for one job step, unique to this run, under the checkpoint root."""
    return f"{checkpoint_root(spark)}/tillroll-{_RUN_ID}/{name}-{uuid.uuid4().hex[:8]}"


def work_database(spark: SparkSession) -> str:
    """A catalog database for the tables this run creates, stored under the checkpoint root."""
    name = f"tillroll_{_RUN_ID}"
    location = f"{checkpoint_root(spark)}/tillroll-{_RUN_ID}/warehouse"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{location}'")
    return name


def fresh_table_name(spark: SparkSession, stem: str) -> str:
    """A qualified, unused table name in the work database."""
    return f"{work_database(spark)}.{stem}_{uuid.uuid4().hex[:8]}"
