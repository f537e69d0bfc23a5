"""Where jobs keep what they write, and the session settings they expect.

Jobs that store a result (a stored stream, a keyed table, a streaming
checkpoint) write below the cluster's shared checkpoint folder, which the
session names in ``spark.checkpoint.dir``. Every run takes a fresh sub-folder,
so runs never overwrite each other and executors on any machine can read it.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings the jobs are written for. Time zone UTC makes record times and
# date texts independent of the machine; adaptive execution re-plans joins at
# run time and splits skewed partitions. Long texts go to Python in batches of 16 MB,
# which keeps the memory of Python workers low.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "16m",
}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when the session names none: jobs must not fall back to a
    machine-local folder that other executors cannot see.
    """
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder to write to")
    return root.rstrip("/")


def new_folder(spark: SparkSession, name: str) -> str:
    """A path below the checkpoint root that no other run uses."""
    return f"{checkpoint_root(spark)}/eventweave/{name}-{uuid.uuid4().hex[:12]}"


def table_path(folder: str, name: str) -> str:
    """Path of the Parquet table ``name`` in ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def apply_recommended(spark: SparkSession) -> None:
    """Sets the recommended settings on a session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


@contextmanager
def settings(spark: SparkSession, conf: Mapping[str, str]) -> Iterator[None]:
    """Sets session settings for a while, then puts back what was there."""
    before = {key: spark.conf.get(key, None) for key in conf}
    try:
        for key, value in conf.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
