"""A primary-keyed table on Parquet: one row per key, merged when it is read.

Layout of a table folder::

    _versions/   the table's state after each write, see :mod:`eventweave.sinks.manifest`
    data-<id>/   the rows of one write, or of one compaction, by bucket of the key
    _rejects/    rows refused because a key part was NULL

A write reduces its rows to one per key, appends them and names the buckets they
fall into. It never reads what the table holds. Readers reduce the buckets that
several writes have touched: with ``'ignore'`` the row written first stays, with
``'update'`` the last one. Once many writes have touched a bucket, it is
compacted into one piece, and the other buckets are left alone. A reader works on
the state it found, so it never sees two rows for a key or half a write.

Writes come from one writer at a time; a second one is refused. A streaming query calls
:meth:`KeyedTable.write` from ``foreachBatch``, and a micro-batch that it repeats changes nothing.
"""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from eventweave.sinks.manifest import Manifest

_BUCKET = "_bucket"
_PIECE = "_piece"
# Buckets of a new table. Each should hold what one task can compact.
BUCKETS = 16
# A bucket is compacted once more writes than this have touched it.
PIECES = 8
_ROW = "_row"


def null_key(key: Sequence[str]):
    """True where any key part is NULL."""
    any_null = F.lit(False)
    for k in key:
        any_null = any_null | F.col(k).isNull()
    return any_null


def one_per_key(rows: DataFrame, key: Sequence[str], order: Sequence[str], keep: str = "first") -> DataFrame:
    """One row per key: the first (or last) in ``order``; order columns dropped.

    A ``min_by``/``max_by`` aggregate: Spark reduces each key map-side before
    the shuffle, so a key holding many rows never gathers in one task.
    """
    key, order = list(key), list(order)
    value_cols = [c for c in rows.columns if c not in key and c not in order]
    pick = F.min_by if keep == "first" else F.max_by
    reduced = rows.groupBy(*key).agg(pick(F.struct(*value_cols), F.struct(*order)).alias(_ROW))
    return reduced.select(*key, *[F.col(f"{_ROW}.{c}").alias(c) for c in value_cols])


class SchemaMismatch(ValueError):
    """A write whose column names or types differ from the table's."""


class KeyedTable:
    """A keyed table stored in ``path``; ``buckets`` counts only when the table is created."""

    def __init__(self, spark: SparkSession, path: str, key: Sequence[str], on_conflict: str = "ignore", buckets: int = BUCKETS):
        if on_conflict not in ("ignore", "update"):
            raise ValueError("on_conflict must be 'ignore' or 'update'")
        self.spark = spark
        self.path = path.rstrip("/")
        self.key = list(key)
        self.on_conflict = on_conflict
        self.keep = "first" if on_conflict == "ignore" else "last"
        self.buckets = buckets
        self.versions = Manifest(spark, f"{self.path}/_versions")

    # -- state ------------------------------------------------------------

    def _state(self) -> tuple[int, dict]:
        """The newest version: its number, and columns, bucket count, pieces in the order written and last micro-batches."""
        found = self.versions.latest()
        if found is None:
            raise SchemaMismatch(f"no table at {self.path}")
        return found

    def schema(self) -> StructType | None:
        """The declared schema, or None when the table does not exist."""
        found = self.versions.latest()
        return None if found is None else StructType.fromJson(found[1]["columns"])

    def table_schema_for(self, rows_schema: StructType) -> StructType:
        """Key columns first, not nullable, then the others in input order."""
        by_name = {f.name: f for f in rows_schema.fields}
        missing = [k for k in self.key if k not in by_name]
        if missing:
            raise SchemaMismatch(f"key columns {missing} are not among the rows' columns")
        keys = [StructField(k, by_name[k].dataType, nullable=False) for k in self.key]
        rest = [StructField(f.name, f.dataType, nullable=True) for f in rows_schema.fields if f.name not in self.key]
        return StructType(keys + rest)

    def create(self, rows_schema: StructType) -> StructType:
        """Creates an empty table for rows of ``rows_schema``; returns its schema."""
        schema = self.table_schema_for(rows_schema)
        self.versions.commit(0, {"columns": schema.jsonValue(), "buckets": self.buckets, "pieces": [], "batches": {}})
        return schema

    def create_from(self, rows: DataFrame) -> None:
        """Creates the table holding ``rows``, which must be unique by key."""
        self.create(rows.schema)
        self._add_piece(rows)

    def check(self, rows_schema: StructType) -> StructType:
        """The table schema; raises :class:`SchemaMismatch` when ``rows`` differ."""
        schema = self.schema()
        if schema is None:
            raise SchemaMismatch("table does not exist")
        want = {f.name: f.dataType for f in schema.fields}
        got = {f.name: f.dataType for f in rows_schema.fields}
        if want != got:
            raise SchemaMismatch(f"rows {sorted(got.items())} do not match table {sorted(want.items())}")
        return schema

    # -- reading ----------------------------------------------------------

    def read(self) -> DataFrame:
        """The table's rows, columns in table order."""
        state = self._state()[1]
        return self._rows(state, range(state["buckets"]))

    def _rows(self, state: dict, buckets: Iterable[int]) -> DataFrame:
        """One row per key of the given buckets. Buckets in one piece are scanned as they are."""
        schema, buckets = StructType.fromJson(state["columns"]), set(buckets)
        touched = Counter(bucket for piece in state["pieces"] for bucket in piece["buckets"])
        single, several = [], []
        for number, piece in enumerate(state["pieces"]):
            rows = self.spark.read.schema(StructType([*schema.fields, StructField(_BUCKET, IntegerType())])).parquet(f"{self.path}/{piece['folder']}")
            for parts, wanted in ((single, lambda n: n == 1), (several, lambda n: n > 1)):
                own = [bucket for bucket in piece["buckets"] if bucket in buckets and wanted(touched[bucket])]
                if own:
                    parts.append(rows.where(F.col(_BUCKET).isin(own)).select(*schema.fieldNames(), F.lit(number).alias(_PIECE)))
        merged = [one_per_key(reduce(DataFrame.unionByName, several), self.key, [_PIECE], self.keep)] if several else []
        parts = [rows.select(*schema.fieldNames()) for rows in single + merged]
        return reduce(DataFrame.unionByName, parts) if parts else self.spark.createDataFrame([], schema)

    def rejects(self) -> DataFrame:
        """Rows refused because a key part was NULL, as JSON text with a reason."""
        try:
            return self.spark.read.option("recursiveFileLookup", "true").parquet(f"{self.path}/_rejects")
        except AnalysisException:
            return self.spark.createDataFrame([], "reason STRING, row STRING")

    # -- writing ----------------------------------------------------------

    def write(self, rows: DataFrame, order: Sequence[str] = (), batch: str | None = None) -> None:
        """Writes ``rows`` under the conflict rule; creates the table if needed.

        ``order`` ranks rows that share a key (first wins for ``'ignore'``,
        last for ``'update'``); its columns are not stored. Rows with a NULL
        key part go to the rejects folder. ``batch`` names a micro-batch as
        ``<query>-<number>``; one that the table already holds is left out.
        """
        order = list(order)
        payload = [c for c in rows.columns if c not in order]
        schema = self.schema()
        if schema is None:
            self.create(rows.select(*payload).schema)
        else:
            self.check(rows.select(*payload).schema)
        query, _, number = (batch or "").rpartition("-")
        if batch and self._state()[1]["batches"].get(query, -1) >= int(number):
            return

        # The rows feed two writes (rejects and table); keep them once instead
        # of running their plan twice. Lost blocks are recomputed from lineage.
        rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            self._write_rejects(rows.select(*payload), batch)
            good = rows.where(~null_key(self.key))
            fresh = one_per_key(good, self.key, order, self.keep) if order else good.dropDuplicates(self.key)
            self._add_piece(fresh, {query: int(number)} if batch else {})
        finally:
            rows.unpersist()
        self._compact()

    def _write_rejects(self, rows: DataFrame, batch: str | None) -> None:
        bad = rows.where(null_key(self.key)).select(F.lit("NULL key part").alias("reason"), F.to_json(F.struct("*")).alias("row"))
        if batch is None:
            bad.write.mode("append").parquet(f"{self.path}/_rejects")
        else:
            bad.write.mode("overwrite").parquet(f"{self.path}/_rejects/batch={batch}")

    def _add_piece(self, rows: DataFrame, batches: dict | None = None, replaced: Iterable[int] = ()) -> None:
        """Stores ``rows``, unique by key, and commits them; they replace all there is in the ``replaced`` buckets."""
        number, state = self._state()
        folder = f"data-{uuid.uuid4().hex[:12]}"
        bucket = F.pmod(F.xxhash64(*self.key), F.lit(state["buckets"])).cast("int")
        columns = [field["name"] for field in state["columns"]["fields"]]
        rows.select(*columns, bucket.alias(_BUCKET)).hint("rebalance", _BUCKET).write.partitionBy(_BUCKET).parquet(f"{self.path}/{folder}")
        filled = sorted(int(name.split("=")[1]) for name in self.versions.subfolders(f"{self.path}/{folder}") if name.startswith(f"{_BUCKET}="))
        replaced = set(replaced)
        left = [{**piece, "buckets": [b for b in piece["buckets"] if b not in replaced]} for piece in state["pieces"]]
        pieces = [piece for piece in left if piece["buckets"]] + ([{"folder": folder, "buckets": filled}] if filled else [])
        self.versions.commit(number + 1, {**state, "pieces": pieces, "batches": {**state["batches"], **(batches or {})}})

    def _compact(self) -> None:
        """Puts each bucket that many writes have touched into one piece."""
        state = self._state()[1]
        touched = Counter(bucket for piece in state["pieces"] for bucket in piece["buckets"])
        full = [bucket for bucket, pieces in touched.items() if pieces > PIECES]
        if full:
            self._add_piece(self._rows(state, full), replaced=full)

    def columns_report(self) -> DataFrame:
        """One row per column: position, name, Spark type name, key flag, nullability."""
        schema = self.schema()
        rows = [
            (i + 1, f.name, f.dataType.simpleString(), f.name in self.key, f.nullable)
            for i, f in enumerate(schema.fields)
        ]
        return self.spark.createDataFrame(
            rows, "position INT, column_name STRING, data_type STRING, is_key BOOLEAN, nullable BOOLEAN"
        )
