"""Session settings of the jobs, and where they may keep state: the shared checkpoint folder of the cluster."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Streaming checkpoints, staged outputs and lineage cuts live there so that
    every executor sees them and a lost executor loses nothing.  The setting is
    read from the session and never chosen here.
    """
    root = None
    try:
        root = spark.conf.get("spark.checkpoint.dir", None)
    except Exception:
        root = None
    if not root:
        try:
            context = spark.sparkContext
            root = context.getConf().get("spark.checkpoint.dir", None) or context.getCheckpointDir()
        except Exception:
            root = None
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/ticklake/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def small_files_grouped(spark: SparkSession) -> Iterator[None]:
    """Look up and read the small files of a micro-batch in a few tasks per core.

    Spark otherwise starts one task for every file it looks up, and one for about every 32
    files it reads, each with an output file of its own.  For small landed files that takes
    longer than reading them and sends a task's metrics to the driver each time.  Large
    files are split among tasks as before.
    """
    tasks = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    open_cost = "spark.sql.files.openCostInBytes"
    before = {key: spark.conf.get(key) for key in (tasks, open_cost)}
    spark.conf.set(tasks, str(min(int(before[tasks]), 2 * spark.sparkContext.defaultParallelism)))
    spark.conf.set(open_cost, "256k")
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
