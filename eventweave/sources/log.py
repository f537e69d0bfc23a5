"""Replayable logs: a folder of Parquet files in Kafka's record layout.

A log holds ``key, value, topic, partition, offset, timestamp`` records. Values
are raw payload bytes; decoding happens in :mod:`eventweave.sources.decode`.
The same functions work on a Kafka topic read with ``format('kafka')``, whose
columns are the same.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventweave.schemas import LOG_COLUMNS, LOG_SCHEMA


def read_log(spark: SparkSession, path: str, spread_over: int | None = None) -> DataFrame:
    """Reads a log folder (or file) as a batch DataFrame in the log layout.

    Decoding JSON is the CPU-heavy step of every job, and it runs in the scan's
    tasks. A log stored as one large row group is one task; ``spread_over``
    deals its records to that many tasks first, at the price of a shuffle.
    """
    log = spark.read.schema(LOG_SCHEMA).option("recursiveFileLookup", "true").parquet(path).select(*LOG_COLUMNS)
    return log.repartition(spread_over) if spread_over else log


def read_log_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Reads a log folder as a stream; new files are picked up in arrival order."""
    reader = spark.readStream.schema(LOG_SCHEMA).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path).select(*LOG_COLUMNS)


def as_text(log: DataFrame) -> DataFrame:
    """The raw records with key and value read as UTF-8 text; nothing is parsed."""
    return log.select(
        "topic",
        "partition",
        "offset",
        "timestamp",
        F.col("key").cast("string").alias("key_text"),
        F.col("value").cast("string").alias("value_text"),
    )


def from_offsets(log: DataFrame, starts: Mapping[int, int | str] | None = None, default: int | str = "earliest") -> DataFrame:
    """Records at or after a start offset per partition, as a restartable consumer reads.

    ``starts`` maps a partition to ``'earliest'``, ``'latest'`` or an offset;
    unlisted partitions use ``default``. ``'latest'`` returns nothing already in
    the log. The filter is a plain predicate on ``partition`` and ``offset``, so
    Parquet row-group statistics skip whole blocks of old records.
    """

    def condition(start: int | str) -> Column:
        if start == "earliest":
            return F.lit(True)
        if start == "latest":
            return F.lit(False)
        return F.col("offset") >= F.lit(int(start))

    starts = dict(starts or {})
    rest = condition(default)
    if starts:
        listed = F.col("partition").isin(list(starts))
        per_partition = F.lit(False)
        for part, start in starts.items():
            per_partition = per_partition | ((F.col("partition") == F.lit(part)) & condition(start))
        return log.where(per_partition | (~listed & rest))
    return log.where(rest)


def drop_landed_twice(log: DataFrame) -> DataFrame:
    """Removes stretches landed twice: one record per ``(topic, partition, offset)``.

    Copies at one position are identical, so any copy may stay. A sensor that
    re-sends a record gives a new offset, and that record stays. Spark plans a
    partial aggregate before the shuffle, so copies collapse map-side.
    """
    return log.dropDuplicates(["topic", "partition", "offset"])


def record_columns(log: DataFrame) -> list[Column]:
    """System columns of a record: key as text, record time, partition and offset."""
    return [
        F.col("key").cast("string").alias("_rowkey"),
        F.col("timestamp").alias("_rowtime"),
        F.col("partition").alias("_partition"),
        F.col("offset").alias("_offset"),
    ]
