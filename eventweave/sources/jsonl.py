"""JSON-lines files as log records, one record per non-empty line.

Lines arrive as ``(source_file, line_no, line)`` rows, as Spark's text reader
gives them with the file name and position added. A trailing carriage return
and a leading byte-order mark are removed; lines then empty give no record.
Comments and broken JSON become records too: deciding what decodes is the
readers' job, and the processing log shows what did not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventweave.sinks.log_writer import as_log, key_partition

BOM = "﻿"


def clean_line(line):
    """The line without a trailing carriage return or a leading byte-order mark."""
    no_cr = F.regexp_replace(line, "\r$", "")
    return F.when(no_cr.startswith(BOM), F.substring(no_cr, 2, 1 << 30)).otherwise(no_cr)


def lines_as_log(
    lines: DataFrame,
    *,
    topic: str,
    load_time: str,
    partitions: int = 1,
    base_offsets: DataFrame | None = None,
) -> DataFrame:
    """Log records for the non-empty lines; offsets rise with line number per file.

    Each file goes to one partition (a hash of its name), so the offsets of a
    file's lines rise with ``line_no`` within that partition.
    """
    cleaned = lines.select("source_file", "line_no", clean_line(F.col("line")).alias("text")).where(
        F.col("text") != F.lit("")
    )
    return as_log(
        cleaned,
        key=None,
        value=F.encode(F.col("text"), "UTF-8"),
        topic=topic,
        timestamp=F.lit(load_time).cast("timestamp"),
        partition=key_partition(F.col("source_file"), partitions),
        order=["source_file", "line_no"],
        base_offsets=base_offsets,
    )
