"""Session helpers shared by the jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC; windows and hours are epoch-aligned in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` for this session.

    Streaming checkpoints, result tables and lineage cuts go below it, so
    that they survive the loss of any executor. The setting must be made
    by whoever builds the session; this library never picks a local folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example an object-store prefix) before running stateful jobs"
        )
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder below the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def lineage_cuts_enabled(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` write below the session's checkpoint folder.

    Only propagates the configured ``spark.checkpoint.dir`` to the context
    when the context has none; it never chooses a folder itself.
    """
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))
