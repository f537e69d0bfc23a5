"""Nearest neighbours by largest inner product, over a graph built by NN-descent.

The graph starts from exact neighbours within small leaves of random projection trees.
Each round then compares, for every vector, the vectors that its links lead to: a
neighbour of a neighbour is likely a neighbour. Queries walk the graph greedily: they
follow the links of their best candidates so far until none of those is unvisited, and
the best candidates are scored again on the original vectors.

Equal vectors are one node of the graph, so a large group of copies costs no more than
one vector. Links are cut to the best few within each batch of rows before they are
gathered, so a popular vector never collects all vectors that point to it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventweave.llm.words import stored
from eventweave.session import table_path

KEPT = 24  # neighbours kept per node while the graph is built
LINKS = 36  # links per node, in either direction
ROUNDS = 3  # rounds of descent
TREES, LEAF = 4, 1000
TREE_ROWS = 20_000
BEAM = 256  # best candidates whose links a query follows
_LISTS = "node bigint, ids binary, scores binary"


def best(owners: np.ndarray, ids: np.ndarray, scores: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``count`` best distinct ids of each owner, best first."""
    order = np.lexsort((ids, owners))
    owners, ids, scores = owners[order], ids[order], scores[order]
    fresh = np.ones(len(ids), bool)
    fresh[1:] = (owners[1:] != owners[:-1]) | (ids[1:] != ids[:-1])
    owners, ids, scores = owners[fresh], ids[fresh], scores[fresh]
    order = np.lexsort((-scores, owners))
    owners, ids, scores = owners[order], ids[order], scores[order]
    rank = np.arange(len(owners)) - np.searchsorted(owners, owners)
    kept = rank < count
    return owners[kept], ids[kept], scores[kept]


def _lists(owners: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> pd.DataFrame:
    """One row per owner with its ids and scores as bytes; owners come sorted."""
    nodes, starts = np.unique(owners, return_index=True)
    ends = np.append(starts[1:], len(owners))
    ids, scores = ids.astype("<i8"), scores.astype("<f4")
    return pd.DataFrame({"node": nodes, "ids": [ids[a:b].tobytes() for a, b in zip(starts, ends)], "scores": [scores[a:b].tobytes() for a, b in zip(starts, ends)]})


def _flat(nodes: pd.Series, ids: pd.Series, scores: pd.Series) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Reverses ``_lists``."""
    owners = np.repeat(nodes.to_numpy(np.int64), [len(part) // 8 for part in ids])
    return owners, np.frombuffer(b"".join(ids), "<i8"), np.frombuffer(b"".join(scores), "<f4")


def _merged(lists: DataFrame, count: int) -> DataFrame:
    """The best ``count`` of all lists of each node."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield _lists(*best(*_flat(batch.node, batch.ids.map(b"".join), batch.scores.map(b"".join)), count))

    grouped = lists.groupBy("node").agg(F.collect_list(F.struct("ids", "scores")).alias("parts"))
    return grouped.select("node", F.col("parts.ids").alias("ids"), F.col("parts.scores").alias("scores")).mapInPandas(run, _LISTS)


def _both_ways(lists: DataFrame, count: int) -> DataFrame:
    """The best ``count`` links of each node, whichever end found them."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            owners, ids, scores = _flat(batch.node, batch.ids, batch.scores)
            yield _lists(*best(np.append(owners, ids), np.append(ids, owners), np.append(scores, scores), count))

    return _merged(lists.mapInPandas(run, _LISTS), count)


def _leaves(vectors: np.ndarray, draw: np.random.Generator) -> list[np.ndarray]:
    """Halves the rows at the median of random projections until they fit into leaves."""
    done, waiting = [], [np.arange(len(vectors))]
    while waiting:
        rows = waiting.pop()
        if len(rows) <= LEAF:
            done.append(rows)
            continue
        order = rows[np.argsort(vectors[rows] @ draw.normal(size=vectors.shape[1]).astype("f4"), kind="stable")]
        waiting += [order[: len(order) // 2], order[len(order) // 2 :]]
    return done


def _first_neighbours(nodes: DataFrame, seed: int) -> DataFrame:
    """Neighbours within the leaves of one random projection tree, whose first cuts are Spark's partitions."""
    @F.pandas_udf("float")
    def projection(vectors: pd.Series) -> pd.Series:
        matrix = np.frombuffer(b"".join(vectors), "<f4").reshape(len(vectors), -1)
        return pd.Series(matrix @ np.random.default_rng(seed).normal(size=matrix.shape[1]).astype("f4"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        draw, waiting, size = np.random.default_rng(seed + 1), [], 0

        def neighbours() -> Iterator[pd.DataFrame]:
            rows = pd.concat(waiting)
            ids, matrix = rows.node.to_numpy(np.int64), np.frombuffer(b"".join(rows.vector), "<f4").reshape(len(rows), -1)
            for leaf in _leaves(matrix, draw):
                count = min(KEPT, len(leaf) - 1)
                if count > 0:
                    near = matrix[leaf] @ matrix[leaf].T
                    np.fill_diagonal(near, -np.inf)
                    top = np.argpartition(-near, count - 1, axis=1)[:, :count]
                    yield _lists(*best(np.repeat(ids[leaf], count), ids[leaf][top].ravel(), np.take_along_axis(near, top, 1).ravel(), count))

        for batch in batches:
            waiting.append(batch)
            size += len(batch)
            if size >= TREE_ROWS:
                yield from neighbours()
                waiting, size = [], 0
        if size:
            yield from neighbours()

    return nodes.select("node", "vector").repartitionByRange(projection("vector")).mapInPandas(run, _LISTS)


def _entry_type(size: int) -> np.dtype:
    return np.dtype([("node", "<i8"), ("vector", "<f2", (size,))])


def _linked_vectors(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """Per node the entries (id and half-precision vector) of all nodes it links to."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            owners, ids, _ = _flat(batch.node, batch.ids, batch.scores)
            yield pd.DataFrame({"owner": owners, "node": ids})

    pairs = links.mapInPandas(run, "owner bigint, node bigint")
    return pairs.join(nodes.select("node", "entry"), "node").groupBy("owner").agg(F.collect_list("entry").alias("entries")).withColumnRenamed("owner", "node")


def _descend(lists: DataFrame, nodes: DataFrame, size: int) -> DataFrame:
    """One round: the vectors linked to a common node learn of each other."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 2000):
                owners, ids, scores = [], [], []
                for entries in batch.entries.iloc[start : start + 2000]:
                    group = np.frombuffer(b"".join(entries), _entry_type(size))
                    count = min(6, len(group) - 1)
                    if count < 1:
                        continue
                    matrix = group["vector"].astype("f4")
                    near = matrix @ matrix.T
                    np.fill_diagonal(near, -np.inf)
                    top = np.argpartition(-near, count - 1, axis=1)[:, :count]
                    owners.append(np.repeat(group["node"], count))
                    ids.append(group["node"][top].ravel())
                    scores.append(np.take_along_axis(near, top, 1).ravel())
                if owners:
                    yield _lists(*best(np.concatenate(owners), np.concatenate(ids), np.concatenate(scores), KEPT))

    found = _linked_vectors(_both_ways(lists, LINKS - 4), nodes).select("entries").mapInPandas(run, _LISTS)
    return _merged(lists.unionByName(found), KEPT)


def build_graph(nodes: DataFrame, size: int) -> DataFrame:
    """Neighbour lists (node, ids, scores) of all nodes; ``nodes`` has node, vector and entry."""
    start = _first_neighbours(nodes, 1)
    for tree in range(1, TREES):
        start = start.unionByName(_first_neighbours(nodes, 10 * tree + 1))
    lists = stored(_merged(start, KEPT), "neighbours")
    for _ in range(ROUNDS):
        lists = stored(_descend(lists, nodes, size), "neighbours")
    return lists


def _search(queries: DataFrame, graph: DataFrame, size: int, beam: int) -> DataFrame:
    """Greedy search: per query node the best ``beam`` nodes found, as (query, ids, scores).

    A query's state is one row with its candidates; ``visited`` marks those whose links it followed.
    """
    state_type = "query bigint, vector binary, ids binary, scores binary, visited binary"

    def frontier(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            open_ids = [np.frombuffer(ids, "<i8")[np.frombuffer(visited, bool) == 0] for ids, visited in zip(batch.ids, batch.visited)]
            counts = [len(ids) for ids in open_ids]
            lowest = [np.frombuffer(scores, "<f4").min() if len(scores) >= 4 * beam else -np.inf for scores in batch.scores]
            yield pd.DataFrame({"node": np.concatenate(open_ids), "query": np.repeat(batch["query"], counts), "vector": np.repeat(batch.vector, counts), "least": np.repeat(lowest, counts)})

    def follow(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            owners, ids, scores = [], [], []
            for query, vector, least, links in zip(batch["query"], batch.vector, batch.least, batch.links):
                group = np.frombuffer(links, _entry_type(size))
                near = group["vector"].astype("f4") @ np.frombuffer(vector, "<f4")
                kept = near >= least
                owners.append(np.full(int(kept.sum()), query))
                ids.append(group["node"][kept])
                scores.append(near[kept])
            if owners:
                yield _lists(*best(np.concatenate(owners), np.concatenate(ids), np.concatenate(scores), beam)).rename(columns={"node": "query"})

    def update(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for query, vector, old_ids, old_scores, visited, ids, scores in batch.itertuples(index=False):
                # All former candidates have been followed by now; they come first, so they win over repeats.
                every = np.frombuffer(old_ids + b"".join(ids), "<i8")
                values = np.frombuffer(old_scores + b"".join(scores), "<f4")
                distinct, first = np.unique(every, return_index=True)
                done = first < len(old_ids) // 8
                top = np.argsort(-values[first], kind="stable")[:beam]
                rows.append((query, vector, distinct[top].tobytes(), values[first][top].tobytes(), done[top].tobytes()))
            yield pd.DataFrame(rows, columns=["query", "vector", "ids", "scores", "visited"])

    state = stored(queries.mapInPandas(lambda batches: (_first_state(batch) for batch in batches), state_type), "search")
    while True:
        steps = state.mapInPandas(frontier, "node bigint, query bigint, vector binary, least float")
        found = steps.join(graph, "node").select("query", "vector", "least", "links").mapInPandas(follow, "query bigint, ids binary, scores binary")
        found = found.groupBy("query").agg(F.collect_list(F.struct("ids", "scores")).alias("parts"))
        joined = state.join(found, "query", "left").select(
            "query", "vector", "ids", "scores", "visited",
            F.coalesce("parts.ids", F.array().cast("array<binary>")).alias("more_ids"), F.coalesce("parts.scores", F.array().cast("array<binary>")).alias("more_scores"),
        )
        state = stored(joined.mapInPandas(update, state_type), "search")
        if state.where(F.instr(F.hex("visited"), "00") > 0).isEmpty():
            return state.select("query", "ids", "scores")


def _first_state(batch: pd.DataFrame) -> pd.DataFrame:
    """A query starts at its own node."""
    own = [np.frombuffer(vector, "<f4") for vector in batch.vector]
    return pd.DataFrame(
        {
            "query": batch.node,
            "vector": batch.vector,
            "ids": [np.array([node], "<i8").tobytes() for node in batch.node],
            "scores": [np.array([vector @ vector], "<f4").tobytes() for vector in own],
            "visited": [b"\0"] * len(batch),
        }
    )


def nearest(embeddings: DataFrame, is_query: Column, count: int = 20, beam: int = BEAM) -> DataFrame:
    """Per query its ``count`` nearest other rows: query_id, rank (from 1), vec_id and score.

    ``embeddings`` has a unique vec_id and embedding, an array of numbers of one common length.
    Nearness is the inner product in double precision, ties go to the smaller vec_id. Rows without
    an id, and vectors that are NULL, zero or hold a NULL or non-finite component, take no part.
    Rows that repeat an id with the same vector count once.
    """
    finite = F.forall("embedding", lambda value: value.isNotNull() & ~F.isnan(value) & (F.abs(value) < float("inf")))
    usable = embeddings.where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda value: value != 0)).select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"), is_query.alias("is_query")).distinct()
    sizes = usable.agg(F.max(F.size("embedding"))).first()[0]
    if not sizes:
        return usable.select(F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id", F.lit(0.0).alias("score")).limit(0)

    # Copies beyond the first count + 1 can never be among the nearest.
    order = Window.partitionBy("embedding").orderBy("vec_id")
    copies = usable.select("vec_id", "embedding").withColumn("place", F.row_number().over(order)).where(F.col("place") <= count + 1)
    copies = copies.groupBy("embedding").agg(F.min("vec_id").alias("node"), F.array_sort(F.collect_list("vec_id")).alias("copies"))

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            matrix = np.stack(batch.embedding) if len(batch) else np.empty((0, sizes))
            entries = np.zeros(len(batch), _entry_type(sizes))
            largest = np.abs(matrix).max(initial=1.0)
            entries["node"], entries["vector"] = batch.node, np.clip(matrix, -65000, 65000) if largest > 65000 else matrix
            yield pd.DataFrame({"node": batch.node, "vector": [row.tobytes() for row in matrix.astype("<f4")], "entry": [entry.tobytes() for entry in entries], "embedding": batch.embedding, "copies": batch.copies})

    nodes = stored(copies.mapInPandas(pack, "node bigint, vector binary, entry binary, embedding array<double>, copies array<bigint>"), "vectors")
    queries = stored(usable.where("is_query").select(F.col("vec_id").alias("query_id"), "embedding").join(nodes.select("embedding", "node", "vector"), "embedding"), "queries")

    @F.pandas_udf("binary")
    def packed(entries: pd.Series) -> pd.Series:
        return entries.map(b"".join)

    lists = build_graph(nodes, sizes)
    graph = _linked_vectors(_both_ways(lists, LINKS), nodes).select("node", packed("entries").alias("links")).repartition("node").persist(StorageLevel.DISK_ONLY)
    found = _search(queries.select("node", "vector").distinct(), graph, sizes, beam)

    def candidates(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            owners, ids, _ = best(*_flat(batch["query"], batch.ids, batch.scores), 3 * count)
            yield pd.DataFrame({"query": owners, "node": ids})

    @F.pandas_udf("double")
    def product(first: pd.Series, second: pd.Series) -> pd.Series:
        return pd.Series([float(np.dot(a, b)) for a, b in zip(first, second)], dtype="float64")

    near = found.mapInPandas(candidates, "query bigint, node bigint").join(nodes.select("node", F.col("embedding").alias("other"), "copies"), "node").select("query", "other", "copies")
    scored = (
        queries.select("query_id", F.col("node").alias("query"), "embedding").join(near, "query")
        .select("query_id", product("embedding", "other").alias("score"), F.explode("copies").alias("vec_id")).where("vec_id <> query_id")
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    result = stored(scored.withColumn("rank", rank).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score"), "nearest")
    graph.unpersist()
    return result


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest rows of every embedding whose id is divisible by 20."""
    return nearest(spark.read.parquet(table_path(folder, "embeddings")), F.col("vec_id") % 20 == 0)
