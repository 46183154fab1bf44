"""Spark session settings and the shared work folder used by jobs that write."""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

#: Settings every shoplens job relies on: wall-clock timestamps without a zone are
#: interpreted in UTC, adaptive execution re-plans joins and skewed partitions.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "shoplens",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None,
                  checkpoint_dir: str | None = None) -> SparkSession:
    """Create (or reuse) a session carrying :data:`DEFAULT_CONF`.

    ``checkpoint_dir`` is the shared folder for stored tables and lineage cuts; Spark
    takes it only when the session starts.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    conf.setdefault("spark.ui.enabled", "false")
    conf.setdefault("spark.ui.showConsoleProgress", "false")
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    if checkpoint_dir:
        conf["spark.checkpoint.dir"] = checkpoint_dir
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    for key, value in DEFAULT_CONF.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs store their tables, stream checkpoints and lineage cuts below it, so
    every executor sees the same files.  The setting is read from the session;
    it is an error to run a writing job without it.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs that write need a shared folder")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Register the shared folder as the RDD checkpoint directory and return it."""
    root = checkpoint_root(spark)
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(f"{root}/lineage")
    return root


def job_folder(spark: SparkSession, job: str, source: str) -> str:
    """Stable output folder for ``job`` run over the raw tables at ``source``.

    The folder depends only on the library version, the job name and the source
    path, so a rerun after a stop writes to (and replaces) the same tables and
    resumes the same stream checkpoints, while a new library version, whose
    stored layout may differ, starts in a folder of its own.
    """
    from shoplens import __version__

    place = source if "://" in source else os.path.abspath(source)
    digest = hashlib.sha1(place.encode()).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/shoplens-{__version__}/{job}/{digest}"


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder below the shared one for the intermediate tables of a single run."""
    return f"{checkpoint_root(spark)}/{job}-{uuid.uuid4().hex}"


@contextmanager
def brief_shuffles(spark: SparkSession) -> Iterator[None]:
    """Free the disk of an action's shuffles when the action ends, not when its frames are collected.

    For jobs that store their steps: they run each plan once, so no later action needs its shuffles.
    """
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(key, "false")
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        spark.conf.set(key, before)


#: Order lines per shuffle partition and stored bucket of a load.
LINES_PER_PARTITION = 2_000_000


@contextmanager
def partitions_for(spark: SparkSession, lines: int) -> Iterator[None]:
    """Shuffle into partitions of about :data:`LINES_PER_PARTITION` order lines, at least one per core.

    Tables stored meanwhile get as many buckets, so the number of their files follows their size.
    """
    key = "spark.sql.shuffle.partitions"
    before = shuffle_partitions(spark)
    spark.conf.set(key, str(max(spark.sparkContext.defaultParallelism, -(-lines // LINES_PER_PARTITION))))
    try:
        yield
    finally:
        spark.conf.set(key, str(before))


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
