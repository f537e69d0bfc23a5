"""Ranks all documents for each query by the terms they share with it.

A score depends only on how often a document has the queries' terms and on its length, so
documents that agree in both are scored once:

1. Restrict each document to its bag: the terms that any query has, and how often they occur.
2. Count documents and terms over the whole corpus, which gives the terms' weights.
3. Put equal bags of equal length measure into one class, found by hash and told apart by the
   bags themselves. A class keeps the ids it could bring into a result, its smallest ones.
4. Score the classes, each task keeping the best for each query, then list their documents.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from eventweave.llm.words import batches_by_size, stored, word_runs
from eventweave.session import table_path

BEST = 10
# Queries are answered in blocks of about so many bytes of text and so many queries; each block reads the documents once.
BLOCK_BYTES = 16_000_000
BLOCK_QUERIES = 4096
SLICE_CHARS = 4_000_000
# Scores kept at once in a task: documents of a slice times queries.
SLICE_SCORES = 4_000_000
# How much a document's length counts, in percent.
LENGTH_SHARE = 75


class Queries:
    """The terms of a block of queries: a number for each, and which queries have it how often."""

    def __init__(self, texts: list[list[str | None]]):
        self.size = len(texts)
        self.numbers: dict[bytes, int] = {}
        self.askers: list[dict[int, int]] = []
        for query, parts in enumerate(texts):
            for term, repeats in Counter(word for text in parts for words in word_runs(text) for word in words).items():
                number = self.numbers.setdefault(term, len(self.numbers))
                if number == len(self.askers):
                    self.askers.append({})
                self.askers[number][query] = repeats

    def weighted(self, weights: dict[int, int]) -> dict[int, tuple[np.ndarray, np.ndarray]]:
        """Per term with a weight: the queries that have it, and the weight times its repeats there."""
        return {
            number: (np.array(list(self.askers[number]), np.int64), weight * np.array(list(self.askers[number].values()), np.int64))
            for number, weight in weights.items() if weight
        }


def term_bags(documents: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """Per document row with a term: doc_id, size (all its terms), and the terms in ``numbers`` with their counts."""
    schema = StructType([documents.schema["doc_id"], StructField("size", LongType()), StructField("terms", ArrayType(IntegerType())), StructField("counts", ArrayType(IntegerType()))])
    shared = documents.sparkSession.sparkContext.broadcast(numbers)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = shared.value.get
        for batch in batches:
            for part in batches_by_size(pc.utf8_length(batch.column("text")).fill_null(0).to_pylist(), SLICE_CHARS):
                rows = batch.slice(part.start, part.stop - part.start)
                sizes, terms, counts, ends = [], [], [], [0]
                for text in rows.column("text"):
                    size, found = 0, Counter()
                    for words in word_runs(text.as_py()):
                        size += len(words)
                        found.update(map(number, words))
                    found.pop(None, None)
                    bag = sorted(found.items())
                    sizes.append(size)
                    terms.extend(term for term, _ in bag)
                    counts.extend(count for _, count in bag)
                    ends.append(len(terms))
                lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values, pa.int32())) for values in (terms, counts)]
                bags = pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(sizes, pa.int64()), *lists], ["doc_id", "size", "terms", "counts"])
                yield bags.filter(pc.greater(bags.column("size"), 0))

    return documents.select("doc_id", "text").mapInArrow(run, schema)


def bag_classes(bags: DataFrame, measure: str, best: int) -> DataFrame:
    """One row per class of equal terms, counts and length measure, with its ``best`` smallest ids in order.

    Each task drops all but those of a class before anything is sent, so a class may hold any share of the documents.
    """
    same = ["hash", "terms", "counts", "measure"]
    rows = bags.where(F.size("terms") > 0).withColumn("measure", F.expr(measure)).withColumn("hash", F.xxhash64("terms", "counts", "measure"))
    place = F.row_number().over(Window.partitionBy(*same).orderBy(F.col("doc_id").asc_nulls_last()))
    members = F.transform(F.array_sort(F.collect_list(F.struct("place", "doc_id"))), lambda member: member["doc_id"])
    return rows.withColumn("place", place).where(F.col("place") <= best).groupBy(*same).agg(members.alias("members")).drop("hash")


def _impacts(counts: np.ndarray, measure: np.ndarray) -> np.ndarray:
    """What a term's occurrences in a document are worth, in millionths of its weight."""
    return 1_000_000_000 * counts // (1000 * counts + 8 * measure)


def _scores(batch: pa.RecordBatch, size: int, weighted: dict[int, tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """Scores of each query (row) for each class of the batch (column)."""
    lists = batch.column("terms")
    lengths = np.diff(lists.offsets.to_numpy())
    terms, counts = (batch.column(name).flatten().to_numpy().astype(np.int64) for name in ("terms", "counts"))
    impacts = _impacts(counts, np.repeat(batch.column("measure").to_numpy(), lengths))
    order = np.argsort(terms, kind="stable")
    columns, impacts = np.repeat(np.arange(len(lengths)), lengths)[order], impacts[order]
    present, starts = np.unique(terms[order], return_index=True)
    scores = np.zeros((size, len(lengths)), np.int64)
    for term, start, end in zip(present.tolist(), starts.tolist(), [*starts[1:].tolist(), len(terms)]):
        if term in weighted:
            queries, weights = weighted[term]
            scores[queries[:, None], columns[start:end]] += np.multiply.outer(weights, impacts[start:end])
    return scores


def _best_places(scores: np.ndarray, least: np.ndarray, best: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of each row's ``best`` scores above 0, the first columns among equals; ``least`` rises to the worst of them."""
    if scores.shape[1] > best:
        np.maximum(least, np.partition(scores, -best, axis=1)[:, -best], out=least)
    rows, columns = np.nonzero(scores >= np.maximum(least, 1)[:, None])
    order = np.lexsort((columns, -scores[rows, columns], rows))
    rows, columns = rows[order], columns[order]
    chosen = np.arange(len(rows)) - np.searchsorted(rows, rows) < best
    return rows[chosen], columns[chosen]


def best_classes(classes: DataFrame, queries: Queries, weights: dict[int, int], best: int) -> DataFrame:
    """Rows (query, score, members): at least the classes that hold a query's ``best`` documents."""
    schema = StructType([StructField("query", IntegerType()), StructField("score", LongType()), classes.schema["members"]])
    shared = classes.sparkSession.sparkContext.broadcast((queries.size, queries.weighted(weights)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size, weighted = shared.value
        least = np.zeros(size, np.int64)
        for batch in batches:
            # Columns follow the smallest ids, so that equal scores are kept in their order.
            batch = batch.take(pc.array_sort_indices(pc.list_element(batch.column("members"), 0)))
            step = max(1, SLICE_SCORES // size)
            for start in range(0, batch.num_rows, step):
                part = pa.RecordBatch.from_arrays([pa.concat_arrays([column]) for column in batch.slice(start, step).columns], batch.schema.names)
                part = part.take(pa.array(np.arange(part.num_rows)))
                scores = _scores(part, size, weighted)
                rows, columns = _best_places(scores, least, best)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(rows, pa.int32()), pa.array(scores[rows, columns], pa.int64()), part.column("members").take(pa.array(columns))], ["query", "score", "members"]
                )

    return classes.mapInArrow(run, schema)


def _rank_block(documents: DataFrame, items: list[tuple], best: int, schema: StructType) -> DataFrame:
    spark = documents.sparkSession
    texts: dict = {}
    for item, text in items:
        texts.setdefault(item, []).append(text)
    queries = Queries(list(texts.values()))
    bags = stored(term_bags(documents, queries.numbers), "bags")
    documents_with_terms, all_terms = bags.agg(F.count("*"), F.sum("size")).first()
    holders = dict(bags.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weights = {term: math.floor(1000 * math.log((2 * documents_with_terms + 2) / (2 * count + 1))) for term, count in holders.items()}
    share = f"cast({LENGTH_SHARE} * cast(size as decimal(20, 0)) * {documents_with_terms} as decimal(38, 0)) div {all_terms or 1}"
    classes = bag_classes(bags, f"{100 - LENGTH_SHARE} + {share}", best)
    found = best_classes(classes, queries, weights, best).select("query", "score", F.explode("members").alias("doc_id"))
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), F.col("doc_id").asc_nulls_last()))
    names = spark.createDataFrame([(number, item) for number, item in enumerate(texts)], StructType([StructField("query", IntegerType()), schema["item_id"]]))
    return found.withColumn("rank", rank).where(F.col("rank") <= best).join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score")


def rank_documents(documents: DataFrame, queries: DataFrame, best: int = BEST) -> DataFrame:
    """Per query its ``best`` documents with a score above 0: item_id, rank from 1, doc_id, score.

    ``documents`` needs doc_id and text, ``queries`` item_id and text; other columns are ignored. Equal
    scores go by ascending doc_id, those without an id last. Every document row counts by itself. Query
    rows that repeat an id, or have none, are one query of all their texts; whole repeats count once. NULL, empty and
    word-less texts have no terms: they are not counted, not found and find nothing. Empty tables give
    an empty result. Texts are read whole, at any length.
    """
    items = queries.select("item_id", "text").distinct()
    size, count = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0)), F.count_distinct("item_id")).first()
    blocks = max(1, -(-size // BLOCK_BYTES), -(-count // BLOCK_QUERIES))
    parts = []
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).orderBy("item_id", "text").collect()
        parts.append(_rank_block(documents, [tuple(row) for row in rows], best, queries.schema))
    return reduce(DataFrame.unionByName, parts)


def benchmark_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that rank highest for each benchmark item."""
    return rank_documents(*(spark.read.parquet(table_path(folder, name)) for name in ("documents", "benchmark")))
