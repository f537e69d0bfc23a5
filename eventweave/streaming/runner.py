"""Reading logs as streams and running streaming queries.

A log folder is read as a stream of new files. The watermark is set on the
raw record time, before any decoding or filtering, so every record moves it,
including control records that decode to nothing (see
:func:`append_end_markers`). Right after the watermark each stream records
its input per micro-batch with ``observe`` (record count and newest record
time, reported in the query progress). Spark does not push filters below an
observation, so the later decoding filters cannot bypass the watermark.
"""

from __future__ import annotations

import json
import threading
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery, StreamingQueryListener

from eventweave.schemas import LOG_COLUMNS, LOG_SCHEMA
from eventweave.session import settings

# Allowed lateness of record times behind the newest seen.
DEFAULT_LATENESS = "10 minutes"
# Record time of the markers that end a finite replay.
END_OF_REPLAY = "2100-01-01 00:00:00"
# A query's state is dealt over so many partitions per core, and over the least number on a small or still growing cluster.
STATE_PARTITIONS_PER_CORE = 2
LEAST_STATE_PARTITIONS = 16


def watermarked(log: DataFrame, lateness: str | None = DEFAULT_LATENESS) -> DataFrame:
    """A stream of log records, watermarked on the record time.

    ``log`` is any stream in the log layout: a log folder (see
    :func:`eventweave.sources.log.read_log_stream`) or a Kafka topic.
    """
    stream = log.select(*LOG_COLUMNS)
    if lateness:
        stream = stream.withWatermark("timestamp", lateness)
    return stream.observe(
        f"log_input_{uuid.uuid4().hex[:8]}",
        F.count(F.lit(1)).alias("records"),
        F.max("timestamp").alias("newest_record_time"),
    )


def append_end_markers(spark: SparkSession, path: str, topic: str, count: int = 2, at: str = END_OF_REPLAY, first: int = 0) -> None:
    """Ends a finite replay of a log folder with far-future control records.

    A finite replay never moves the watermark past its last records, so rows
    waiting for it would never be released. Each marker is a record with NULL
    key and value (no reader decodes it) whose time moves the watermark past
    all real records; the second one gives the query a micro-batch in which
    the released rows flow through every later operator. Markers use
    partition -1, which real records never do, and offsets from ``first`` on.
    """
    for i in range(first, first + count):
        marker = spark.createDataFrame(
            [(None, None, topic, -1, i, None)], LOG_SCHEMA
        ).withColumn("timestamp", F.lit(at).cast("timestamp"))
        marker.coalesce(1).write.mode("append").parquet(path)


class ProgressLog(StreamingQueryListener):
    """Keeps the progress of every micro-batch of the query called ``name``.

    A query itself remembers only its latest micro-batches.
    """

    def __init__(self, name: str) -> None:
        self.name = name
        self.batches: list[dict] = []
        self.run = None
        self.ended = threading.Event()

    def onQueryStarted(self, event) -> None:
        if event.name == self.name:
            self.run = event.runId

    def onQueryProgress(self, event) -> None:
        if event.progress.runId == self.run:
            self.batches.append(json.loads(event.progress.json))

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        if event.runId == self.run:
            self.ended.set()


def query_id(batch: DataFrame) -> str:
    """The id of the streaming query that hands over ``batch``; it lives in the checkpoint, so restarts keep it."""
    return batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")


def start(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Starts a streaming query whose state has no more partitions than keep the cores busy.

    Every micro-batch opens and commits the state of each partition, also of an
    empty one, so that cost grows with their number and not with the input. A
    smaller ``spark.sql.shuffle.partitions`` of the session holds. A query keeps
    its number for the life of its checkpoint.
    """
    partitions = max(LEAST_STATE_PARTITIONS, STATE_PARTITIONS_PER_CORE * spark.sparkContext.defaultParallelism)
    conf = {
        "spark.sql.shuffle.partitions": str(min(partitions, int(spark.conf.get("spark.sql.shuffle.partitions")))),
        # A commit uploads what changed, not whole files of the state store.
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }
    # A query takes a copy of the session's settings when it starts.
    with settings(spark, conf):
        return writer.start()


def run_to_end(
    stream: DataFrame,
    *,
    checkpoint: str,
    path: str | None = None,
    fmt: str = "parquet",
    output_mode: str = "append",
    foreach_batch: Callable[[DataFrame, int], None] | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Runs a streaming query over everything available now, then returns.

    Progress and state go to ``checkpoint``; a later run on the same
    checkpoint resumes after the last committed micro-batch. Output goes to
    ``path`` in ``fmt``, or to ``foreach_batch``.
    """
    writer = stream.writeStream.option("checkpointLocation", checkpoint).outputMode(output_mode)
    if name:
        writer = writer.queryName(name)
    if foreach_batch is not None:
        writer = writer.foreachBatch(foreach_batch)
    else:
        writer = writer.format(fmt).option("path", path)
    query = start(stream.sparkSession, writer.trigger(availableNow=True))
    query.awaitTermination()
    return query
