"""Packs tokenised documents into as few fixed-length sequences as it can.

Which pieces share a sequence depends on their lengths alone, so the problem is solved
on the length histogram, at most one row per length. The configuration linear program
asks how often to use each way of filling a sequence. Multiplicative weights solve it:
lengths that lag behind their demand get a higher price, and a knapsack dynamic program
finds the best-priced filling. The solution is rounded down, and what is left is packed
longest first. Spark then numbers the pieces of each length and looks up their places.
"""

from __future__ import annotations

import base64
import os
from collections import Counter
from collections.abc import Iterator
from functools import cached_property
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventweave.llm.words import map_with_ids, stored
from eventweave.session import table_path

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2
# Share of the fractional solution that is rounded down to whole sequences; the pieces of the
# rest, of every length, leave the last fillings enough choice to waste next to nothing.
ROUNDED_SHARE = 0.5
RANKS_FILE = "byte_bpe_50k.tiktoken"
VOCABULARY_FILE = "byte_bpe_50k.json"
# Split pattern that belongs to the rank file.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Token that the vocabulary adds to the ranks; it is found wherever a text spells it out.
ADDED_TOKENS = {"<|endoftext|>": 50256}
_PIECES = "piece int, start bigint, length bigint, ids_crc32 bigint, part int, place bigint"


def load_encoding(folder: str):
    """Byte-pair encoding from the rank file in a tokenizer folder."""
    import tiktoken

    with open(os.path.join(folder, RANKS_FILE), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=ADDED_TOKENS)


class TokenIds:
    """Ids of texts by the vocabulary in a tokenizer folder.

    Both libraries give the same ids. tiktoken is faster, but its split pattern gives up on a very
    long run of blanks; such a text goes to tokenizers.
    """

    def __init__(self, folder: str):
        self.folder = folder
        self.encoding = load_encoding(folder)

    @cached_property
    def tokenizer(self):
        from tokenizers import Tokenizer

        return Tokenizer.from_file(os.path.join(self.folder, VOCABULARY_FILE))

    def of(self, text: str) -> list[int]:
        try:
            return self.encoding.encode(text, allowed_special="all")
        except ValueError:
            return self.tokenizer.encode(text, add_special_tokens=False).ids


def tokenized_pieces(documents: DataFrame, tokenizers: str | None = None, limit: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pieces of at most ``limit`` tokens; only a document's first piece may be shorter than the limit.

    Each document's ids end with ``END_OF_DOCUMENT``; a NULL or empty text is that id alone.
    ``tokenizers`` names the folder with both vocabulary files on every worker (default: TOKENIZER_DIR).
    ``part`` and ``place`` number the pieces of one length within a task.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids_of = TokenIds(tokenizers or os.environ["TOKENIZER_DIR"]).of
        part, used = TaskContext.get().partitionId(), Counter()
        for batch in batches:
            rows = []
            for doc, text in zip(batch.doc_id, batch.text):
                ids = np.array([*ids_of(text or ""), END_OF_DOCUMENT], "<u4")
                start, end = 0, (len(ids) - 1) % limit + 1
                piece = 0
                while start < len(ids):
                    size = end - start
                    rows.append((doc, piece, start, size, crc32(ids[start:end].tobytes()), part, used[size]))
                    used[size] += 1
                    start, end, piece = end, end + limit, piece + 1
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32", "part", "place"])

    return map_with_ids(documents.select("doc_id", "text"), run, _PIECES)


def best_filling(lengths: np.ndarray, prices: np.ndarray, limit: int) -> Counter:
    """Lengths, with repeats, that fit into ``limit`` and have the largest summed price (unbounded knapsack)."""
    best, choice = np.zeros(limit + 1), np.full(limit + 1, -1)
    fitting = np.searchsorted(lengths, np.arange(limit + 1), side="right")
    for room in range(1, limit + 1):
        best[room] = best[room - 1]
        if count := fitting[room]:
            values = best[room - lengths[:count]] + prices[:count]
            top = int(values.argmax())
            if values[top] > best[room]:
                best[room], choice[room] = values[top], top
    filling, room = Counter(), limit
    while room > 0:
        if choice[room] < 0:
            room -= 1
        else:
            filling[int(lengths[choice[room]])] += 1
            room -= int(lengths[choice[room]])
    return filling


def fractional_fillings(demand: dict[int, int], limit: int, rounds: int = 300, rate: float = 0.3) -> list[tuple[Counter, float]]:
    """Fillings with their (fractional) numbers of uses, from multiplicative weights on the configuration program."""
    lengths = np.array(sorted(demand))
    wanted = np.array([demand[length] for length in lengths], float)
    covered, weights = np.zeros(len(lengths)), np.ones(len(lengths))
    share = (lengths * wanted).sum() / limit / rounds
    place = {int(length): at for at, length in enumerate(lengths)}
    uses: dict[tuple, float] = {}
    for _ in range(rounds):
        filling = best_filling(lengths, lengths * weights, limit)
        at = np.array([place[length] for length in filling])
        each = np.array(list(filling.values()), float)
        amount = min(share, float((wanted[at] / each).min()))
        key = tuple(sorted(filling.items()))
        uses[key] = uses.get(key, 0.0) + amount
        covered[at] += each * amount / wanted[at]
        weights = np.exp(-rate * (covered - covered.mean()))
    return [(Counter(dict(key)), amount) for key, amount in uses.items()]


def fullest_filling(left: Counter, room: int) -> Counter:
    """Available lengths that sum to as much of ``room`` as can be (subset sums kept as bits of integers)."""
    within, sums, steps = (1 << (room + 1)) - 1, 1, []
    for length in sorted(length for length, count in left.items() if count and length <= room):
        for _ in range(min(left[length], room // length)):
            steps.append((length, sums))
            sums |= (sums << length) & within
    total, filling = sums.bit_length() - 1, Counter()
    for length, before in reversed(steps):
        if total >= length and before >> (total - length) & 1:
            filling[length] += 1
            total -= length
    return filling


def pack_lengths(demand: dict[int, int], limit: int = SEQUENCE_TOKENS) -> list[tuple[Counter, int]]:
    """Whole numbers of uses of each filling that together hold every piece exactly once.

    ``demand`` maps a length (1 to ``limit``) to its number of pieces. The number of distinct
    fillings depends on ``limit``, not on the number of pieces.
    """
    left = Counter({length: count for length, count in demand.items() if count and length < limit})
    packed = [(Counter({limit: 1}), demand[limit])] if demand.get(limit) else []
    if left:
        # A filling that wastes room would cost a sequence for every so many uses, so it is rounded to none.
        full = [use for use in fractional_fillings(dict(left), limit) if sum(length * count for length, count in use[0].items()) == limit]
        for filling, amount in sorted(full, key=lambda use: -use[1]):
            times = min(int(amount * ROUNDED_SHARE), *(left[length] // count for length, count in filling.items()))
            if times:
                packed.append((filling, times))
                for length, count in filling.items():
                    left[length] -= count * times
        left = +left
    while left:
        longest = max(left)
        left[longest] -= 1
        filling = fullest_filling(left, limit - longest)
        left[longest] += 1
        filling[longest] += 1
        times = min(left[length] // count for length, count in filling.items())
        packed.append((filling, times))
        for length, count in filling.items():
            left[length] -= count * times
        left = +left
    return packed


def places(packed: list[tuple[Counter, int]]) -> list[tuple[int, int, int, int, int, int]]:
    """Rows (length, first number, end number, repeats in a filling, first sequence, offset).

    The pieces of one length, numbered from 0, take the places of the rows of that length in order.
    """
    rows, sequence, numbered = [], 0, Counter()
    for filling, times in packed:
        offset = 0
        for length, repeats in sorted(filling.items(), reverse=True):
            first = numbered[length]
            numbered[length] += repeats * times
            rows.append((length, first, numbered[length], repeats, sequence, offset))
            offset += length * repeats
        sequence += times
    return rows


def pack_documents(documents: DataFrame, tokenizers: str | None = None, limit: int = SEQUENCE_TOKENS) -> DataFrame:
    """Per piece: doc_id, piece, start, length, ids_crc32, sequence_id and offset within the sequence.

    Every row is packed by itself, also where ids repeat. An empty table gives an empty result.
    """
    spark = documents.sparkSession
    pieces = stored(tokenized_pieces(documents, tokenizers, limit), "pieces")
    counts = pieces.groupBy("part", "length").agg(F.count("*").alias("pieces"))
    demand = {row[0]: row[1] for row in pieces.groupBy("length").count().collect()}
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("part", "length", F.coalesce(F.sum("pieces").over(before), F.lit(0)).alias("earlier"))
    table = spark.createDataFrame(places(pack_lengths(demand, limit)), "of bigint, first bigint, end bigint, repeats bigint, sequence bigint, begin bigint")
    number = F.col("place") + F.col("earlier")
    return (
        pieces.join(offsets, ["part", "length"])
        .withColumn("number", number)
        .join(F.broadcast(table), (F.col("length") == F.col("of")) & (F.col("number") >= F.col("first")) & (F.col("number") < F.col("end")))
        .withColumn("within", F.col("number") - F.col("first"))
        .select(
            "doc_id",
            "piece",
            "start",
            "length",
            "ids_crc32",
            F.expr("sequence + within div repeats").alias("sequence_id"),
            (F.col("begin") + F.col("within") % F.col("repeats") * F.col("length")).alias("offset"),
        )
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Places of all documents' tokens in training sequences."""
    return pack_documents(spark.read.parquet(table_path(folder, "documents")))
