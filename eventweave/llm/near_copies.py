"""Near-copies among documents: texts whose sets of five-word shingles overlap by 0.8 or more.

A MinHash LSH forest finds the candidates. Each tree orders the texts by a signature of
its own; texts that share a long prefix are likely alike. The matched prefix is shortened
until a pair at the threshold meets in some tree with the target chance, and only then are
the shingle sets compared exactly. Texts with equal sets count as one text with copies.

A bucket with many texts is cut into blocks, and each pair of blocks is compared by itself,
so no group has to fit into one task and no pair becomes a row: a comparison returns each
text's number of links and the links that hold its group together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventweave.llm.components import components
from eventweave.llm.words import WordHashes, map_with_ids, mixed, shingles, split_words, stored
from eventweave.session import table_path

SIMILARITY = 0.8
TREES = 8
LONGEST_PREFIX = 8
TARGET_RECALL = 0.996
BLOCK_TEXTS = 200


def prefix_length(similarity: float = SIMILARITY, trees: int = TREES, recall: float = TARGET_RECALL) -> int:
    """Longest prefix at which a pair of the given similarity meets in some tree with chance ``recall``."""
    for length in range(LONGEST_PREFIX, 1, -1):
        if 1 - (1 - similarity**length) ** trees >= recall:
            return length
    return 1


def signature(runs: np.ndarray, trees: int, length: int) -> np.ndarray:
    """One key per tree: a hash of the first ``length`` minimum hashes of that tree."""
    least = np.array([mixed(runs ^ np.uint64((number + 1) * 0x9E3779B97F4A7C15 % 2**64)).min() for number in range(trees * length)], np.uint64)
    keys = np.arange(1, trees + 1, dtype=np.uint64)
    for column in least.reshape(trees, length).T:
        keys = mixed(keys * np.uint64(31) + column)
    return keys.view(np.int64)


def text_set(runs: np.ndarray) -> int:
    """Identity of a shingle set."""
    return xxhash.xxh64_intdigest(runs.tobytes()) - 2**63


def _document_key() -> Column:
    """Tells documents apart also where ids repeat or are missing."""
    return F.xxhash64("doc_id", "text")


def _signatures(documents: DataFrame, trees: int, length: int) -> DataFrame:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for batch in batches:
            rows = []
            for doc, document, text in zip(batch.doc_id, batch.document, batch.text):
                runs = shingles(hashes.of(split_words(text)))
                rows.append((doc, document, text_set(runs), signature(runs, trees, length) if len(runs) else None))
            yield pd.DataFrame(rows, columns=["doc_id", "document", "text_set", "keys"])

    return map_with_ids(documents.select("doc_id", _document_key().alias("document"), "text"), run, "document bigint, text_set bigint, keys array<bigint>")


def _shingle_sets(documents: DataFrame) -> DataFrame:
    """Per document: text_set and its shingle hashes as bytes."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for batch in batches:
            sets = [shingles(hashes.of(split_words(text))) for text in batch.text]
            yield pd.DataFrame({"text_set": [text_set(runs) for runs in sets], "runs": [runs.tobytes() for runs in sets]})

    return documents.select("text").mapInPandas(run, "text_set bigint, runs binary")


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Matrix of Jaccard similarities of sorted distinct arrays."""
    sizes = np.array([len(part) for part in sets])
    _, codes, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    kept = counts[codes] > 1
    renumbered = np.cumsum(counts > 1) - 1
    codes, owner = renumbered[codes[kept]], owner[kept]
    order = np.argsort(codes, kind="stable")
    codes, owner = codes[order], owner[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(codes[-1]) + 1 if len(codes) else 0, 8192):
        part = slice(*np.searchsorted(codes, [start, start + 8192]))
        holds = np.zeros((len(sets), 8192), np.float32)
        holds[owner[part], codes[part] - start] = 1
        common += holds @ holds.T
    np.fill_diagonal(common, sizes)
    return common / np.maximum(1, sizes[:, None] + sizes[None, :] - common)


def _compare(similarity: float):
    def run(group: pd.DataFrame) -> pd.DataFrame:
        group = group.drop_duplicates("text_set")
        alike = overlaps([np.frombuffer(runs, np.uint64) for runs in group.runs]) >= similarity
        np.fill_diagonal(alike, False)
        if group.first_block.iat[0] != group.second_block.iat[0]:
            alike &= group.block.to_numpy()[:, None] != group.block.to_numpy()[None, :]
        # A pair that already met in an earlier tree is counted there.
        keys, fresh = np.stack(group["keys"].to_list()), alike.copy()
        for tree in range(group.tree.iat[0]):
            fresh &= keys[:, tree][:, None] != keys[:, tree][None, :]
        links = fresh @ group.copies.to_numpy()
        label = group.text_set.to_numpy().copy()
        while True:  # smallest text of each group within this comparison
            least = np.minimum(label, np.where(alike, label[None, :], np.iinfo(np.int64).max).min(axis=1))
            if (least == label).all():
                break
            label = least
        found = alike.any(axis=1)
        return pd.DataFrame({"u": group.text_set[found], "v": label[found], "links": links[found]})

    return run


def _linked_texts(documents: DataFrame, similarity: float, trees: int, recall: float) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Signatures per document row, the distinct texts with words, and per linked text (node) its component and links."""
    length = prefix_length(similarity, trees, recall)
    signatures = stored(_signatures(documents, trees, length), "signatures")
    texts = signatures.where("keys is not null").groupBy("text_set").agg(F.count("*").alias("copies"), F.min("doc_id").alias("first_doc"), F.min("document").alias("document"), F.first("keys").alias("keys"))
    entries = texts.select("text_set", "copies", "document", "keys", F.posexplode("keys").alias("tree", "key"))
    # Buckets of different trees with the same texts are compared once, in the first such tree.
    buckets = entries.groupBy("tree", "key").agg(
        F.count("*").alias("texts"), F.sum(F.xxhash64("text_set").cast("decimal(38,0)")).alias("sum"), F.min("text_set").alias("least")
    ).where("texts > 1")
    buckets = buckets.groupBy("texts", "sum", "least").agg(F.min(F.struct("tree", "key")).alias("first")).select("first.*", "texts")
    members = stored(entries.join(buckets, ["tree", "key"]), "members")
    wanted = members.select("document").distinct()
    # The wanted documents grow with the corpus, so they are never broadcast.
    sets = _shingle_sets(documents.select(_document_key().alias("document"), "text").join(wanted.hint("merge"), "document", "left_semi"))
    blocks = F.ceil(F.col("texts") / BLOCK_TEXTS).cast("int")
    placed = (
        members.withColumn("blocks", blocks)
        .withColumn("block", F.pmod(F.xxhash64("text_set"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("tree", "key", "block", F.least("block", "other").alias("first_block"), F.greatest("block", "other").alias("second_block"), "text_set", "copies", "keys")
    )
    links = stored(
        placed.join(sets, "text_set").groupBy("tree", "key", "first_block", "second_block").applyInPandas(_compare(similarity), "u bigint, v bigint, links bigint"), "links"
    )
    grouped = components(links.select("u", "v"))
    counted = links.groupBy("u").agg(F.sum("links").alias("links")).withColumnRenamed("u", "node")
    return signatures, texts, grouped.join(counted, "node", "left")


def near_copies(documents: DataFrame, similarity: float = SIMILARITY, trees: int = TREES, recall: float = TARGET_RECALL) -> DataFrame:
    """Per document row: doc_id, class_id and n_links.

    ``class_id`` is the smallest doc_id of the documents that links connect with it, its own if
    there are none; ``n_links`` counts the other documents with a similarity of at least
    ``similarity``, exact copies included. Only doc_id and text are read. A text of fewer than five
    words is one shingle; NULL and word-less texts are linked to nothing. Repeated rows are copies.
    """
    signatures, texts, linked = _linked_texts(documents, similarity, trees, recall)
    classes = linked.join(texts.select(F.col("text_set").alias("node"), "first_doc"), "node")
    heads = classes.groupBy("component").agg(F.min("first_doc").alias("class_id"))
    by_text = classes.join(heads, "component").select(F.col("node").alias("text_set"), "class_id", "links")
    return (
        signatures.select("doc_id", "text_set", F.col("keys").isNotNull().alias("has_words"))
        .join(texts.select("text_set", "copies", "first_doc"), "text_set", "left")
        .join(by_text, "text_set", "left")
        .select(
            "doc_id",
            F.when(F.col("has_words"), F.coalesce("class_id", "first_doc")).otherwise(F.col("doc_id")).alias("class_id"),
            F.when(F.col("has_words"), F.coalesce("links", F.lit(0)) + F.col("copies") - 1).otherwise(0).cast("bigint").alias("n_links"),
        )
    )


def near_copy_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Class and number of links of every document."""
    return near_copies(spark.read.parquet(table_path(folder, "documents")))


def keep_first_copies(documents: DataFrame) -> DataFrame:
    """One row of each class, with all its columns: the one with the smallest id, rows without an id coming last.

    Rows that repeat an id with the same text are one document, also where the text has no words.
    """
    signatures, _, linked = _linked_texts(documents, SIMILARITY, TREES, TARGET_RECALL)
    rows = signatures.select("doc_id", "document", "text_set", F.col("keys").isNotNull().alias("has_words"))
    grouped = rows.where("has_words").join(linked.select(F.col("node").alias("text_set"), "component"), "text_set", "left")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "document")).alias("first")
    kept = grouped.groupBy(F.coalesce("component", "text_set")).agg(first).select("first.document").union(rows.where("not has_words").select("document").distinct())
    return (
        documents.select(F.struct("*").alias("row"), _document_key().alias("document")).join(kept.hint("merge"), "document", "left_semi")
        .dropDuplicates(["document"]).select("row.*")
    )
