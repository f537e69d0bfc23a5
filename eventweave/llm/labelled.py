"""Labelled texts for training: a fixed split by id and a bounded, repeatable sample."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(identifier: str, folds: int) -> Column:
    """Fold number of a row: CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col(identifier).cast("string").cast("binary")) % folds


def sample_per_label(rows: DataFrame, label: str, limit: int) -> DataFrame:
    """At most ``limit`` (doc_id, text, label) rows of each label, the same ones on every run.

    Ids are picked by the smallest hash of the id, so the sample does not depend on
    how the table is partitioned. Each task keeps its own smallest before anything is sent.
    """
    order = F.xxhash64("doc_id")
    values = [row[0] for row in rows.where(F.col(label).isNotNull()).select(label).distinct().collect()]
    picked = None
    for value in sorted(values):
        part = rows.where(F.col(label) == value).select("doc_id", "text", label).orderBy(order, "doc_id").limit(limit)
        picked = part if picked is None else picked.unionByName(part)
    return rows.select("doc_id", "text", label).limit(0) if picked is None else picked
