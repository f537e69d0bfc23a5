"""Benchmark passages in training documents, found by Wu-Manber multi-pattern search over words.

Every run of ten consecutive words of a benchmark item is a pattern; an item of
fewer words is one pattern of its own length. For each pattern length the search
keeps a shift table over blocks of two words. A block that no pattern contains
lets the search skip a whole pattern length, a block inside a pattern skips to
where that pattern could end, and a block that ends a pattern opens the bucket of
patterns with that suffix, which are compared word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventweave.llm.words import map_with_ids, split_words, utf8
from eventweave.session import table_path

WINDOW_WORDS = 10
# One broadcast holds at most so many bytes of benchmark text; more items take more passes.
MAX_PATTERN_BYTES = 16 * 2**20
_FIELDS = "text_key string, n_words bigint, spans array<struct<start:bigint,end:bigint>>, items array<string>"


class PatternTables:
    """Shift tables and suffix buckets of all patterns of one length."""

    def __init__(self, patterns: dict[tuple[bytes, ...], list[str]], length: int):
        self.length = length
        self.block = min(2, length)
        self.skip = length - self.block + 1
        self.shift: dict = {}
        self.bucket: dict = {}
        for words, items in patterns.items():
            for end in range(self.block, length + 1):
                key = words[end - self.block : end]
                self.shift[key] = min(self.shift.get(key, self.skip), length - end)
            self.bucket.setdefault(words[-self.block :], []).append((words, items))

    def find(self, words: list[bytes]) -> Iterator[tuple[int, list[str]]]:
        """Start of each occurrence with the items that hold the pattern."""
        end, count, length, block, skip = self.length, len(words), self.length, self.block, self.skip
        shift = self.shift.get
        while end <= count:
            step = shift(tuple(words[end - block : end]), skip)
            if step:
                end += step
                continue
            for pattern, items in self.bucket.get(tuple(words[end - block : end]), ()):
                if tuple(words[end - length : end]) == pattern:
                    yield end - length, items
            end += 1


def pattern_tables(items: list[tuple[str | None, str | None]], window: int = WINDOW_WORDS) -> list[PatternTables]:
    """Search tables for (item id, text) pairs, one per pattern length."""
    by_length: dict[int, dict[tuple[bytes, ...], list[str]]] = {}
    for item, text in items:
        words = split_words(text)
        length = min(window, len(words))
        for start in range(len(words) - length + 1 if length else 0):
            owners = by_length.setdefault(length, {}).setdefault(tuple(words[start : start + length]), [])
            if not owners or owners[-1] != item:
                owners.append(item)
    return [PatternTables(patterns, length) for length, patterns in sorted(by_length.items())]


def search(text: str | None, tables: list[PatternTables]) -> tuple[int, list[tuple[int, int]], set[str]]:
    """Word count of a text, the merged word spans that lie in occurrences, and the items found."""
    words = split_words(text)
    found = sorted((start, start + table.length, items) for table in tables for start, items in table.find(words))
    spans: list[tuple[int, int]] = []
    for start, end, _ in found:
        if spans and start <= spans[-1][1]:
            spans[-1] = (spans[-1][0], max(end, spans[-1][1]))
        else:
            spans.append((start, end))
    return len(words), spans, {item for _, _, items in found for item in items if item is not None}


def _search_block(documents: DataFrame, items: list[tuple[str | None, str | None]], window: int, several: bool) -> DataFrame:
    shared = documents.sparkSession.sparkContext.broadcast(items)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tables = pattern_tables(shared.value, window)
        for batch in batches:
            rows = [(doc, *search(text, tables)) for doc, text in zip(batch.doc_id, batch.text)]
            yield pd.DataFrame(
                {
                    "doc_id": batch.doc_id,
                    "text_key": [xxhash.xxh128_hexdigest(utf8(text)) for text in batch.text] if several else None,
                    "n_words": [row[1] for row in rows],
                    "spans": [[{"start": start, "end": end} for start, end in row[2]] for row in rows],
                    "items": [sorted(row[3]) for row in rows],
                }
            )

    return map_with_ids(documents.select("doc_id", "text"), run, _FIELDS)


def _item_blocks(benchmark: DataFrame) -> Iterator[list[tuple[str | None, str | None]]]:
    """The benchmark's (item id, text) pairs in blocks that fit into one broadcast each."""
    items = benchmark.select(F.col("item_id").cast("string"), "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // MAX_PATTERN_BYTES) or 1
    for block in range(blocks):
        yield [tuple(row) for row in items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).orderBy("item_id").collect()]


def find_passages(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Per document row: doc_id, n_words, hit word spans (merged, end exclusive) and sorted item ids.

    ``documents`` needs doc_id and text, ``benchmark`` item_id and text; other columns are ignored.
    NULL, empty and word-less texts have no words, match nothing and are never matched. Rows of the
    benchmark that repeat an id belong to one item; an item without an id marks words but is not listed. Every document row
    counts by itself, also where ids repeat or are NULL.
    """
    blocks = list(_item_blocks(benchmark))
    parts = [_search_block(documents, items, window, len(blocks) > 1) for items in blocks]
    if len(parts) == 1:
        return parts[0].drop("text_key")
    merged = parts[0]
    for part in parts[1:]:
        merged = merged.unionByName(part)
    # Rows of equal id and text have equal results; each gets its own again.
    found = merged.groupBy("doc_id", "text_key").agg(
        (F.count("*") / len(parts)).cast("int").alias("copies"),
        F.max("n_words").alias("n_words"),
        _merge_spans(F.array_sort(F.flatten(F.collect_list("spans")))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
    )
    return found.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select("doc_id", "n_words", "spans", "items")


def _merge_spans(spans):
    """Unites touching spans of a sorted array."""
    empty = F.array().cast("array<struct<start:bigint,end:bigint>>")

    def add(done, span):
        last = F.element_at(done, -1)
        joined = F.struct(last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"))
        touches = (F.size(done) > 0) & (span["start"] <= F.try_element_at(done, F.lit(-1))["end"])
        return F.when(touches, F.concat(F.slice(done, 1, F.size(done) - 1), F.array(joined))).otherwise(F.concat(done, F.array(span)))

    return F.aggregate(spans, empty, add)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document lie in a benchmark passage, and from which items."""
    documents = spark.read.parquet(table_path(folder, "documents"))
    benchmark = spark.read.parquet(table_path(folder, "benchmark"))
    hit = F.aggregate("spans", F.lit(0).cast("bigint"), lambda total, span: total + span["end"] - span["start"])
    return find_passages(documents, benchmark).select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"),
    )


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Documents without any benchmark passage, with all their columns. Each row is judged by its own text, whatever its id."""
    for items in _item_blocks(benchmark):
        documents = _without_passages(documents, items, window)
    return documents


def _without_passages(documents: DataFrame, items: list[tuple[str | None, str | None]], window: int) -> DataFrame:
    shared = documents.sparkSession.sparkContext.broadcast(items)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = pattern_tables(shared.value, window)
        for batch in batches:
            yield batch.filter(pa.array([not search(text, tables)[1] for text in batch.column("text").to_pylist()], pa.bool_()))

    return documents.mapInArrow(run, documents.schema)
