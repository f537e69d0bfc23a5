"""Words, shingles and stored tables that several corpus operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventweave.session import new_folder

# ASCII letters fold to lower case; digits and all bytes of non-ASCII characters
# stay; every other byte ends a word.
_FOLD = bytes(
    byte + 32 if 65 <= byte <= 90 else byte if 48 <= byte <= 57 or 97 <= byte <= 122 or byte >= 128 else 32
    for byte in range(256)
)
FACTOR = 0x9E3779B97F4A7C15
_MIX = np.uint64(FACTOR)
SHINGLE_WORDS = 5
# Spark's setting to delete a query's shuffle files when it ends, not when the driver next collects garbage.
_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def utf8(text: str | None) -> bytes:
    """UTF-8 bytes of a text; NULL has none."""
    return (text or "").encode("utf-8", "replace")


def split_words(text: str | None) -> list[bytes]:
    """Words of a text as UTF-8 bytes, with A-Z in lower case."""
    return utf8(text).translate(_FOLD).split()


def word_runs(text: str | None, size: int = 1_000_000) -> Iterator[list[bytes]]:
    """Words of a text as :func:`split_words` gives them, from about ``size`` bytes at a time."""
    folded = utf8(text).translate(_FOLD)
    start = 0
    while start < len(folded):
        end = folded.find(b" ", start + size)
        end = len(folded) if end < 0 else end
        yield folded[start:end].split()
        start = end


def mixed(values: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values over the whole range (a finalizer of a multiplicative hash)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class Powers:
    """Powers of an odd factor and of its inverse modulo 2**64, long enough for the longest text so far."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(0, np.uint64)

    def reach(self, size: int) -> None:
        if size > len(self.up):
            self.up, self.down = (np.cumprod(np.full(size, factor % 2**64, np.uint64)) for factor in (FACTOR, pow(FACTOR, -1, 2**64)))


class WordHashes(dict):
    """Stable 64-bit hash of each word, computed once per distinct word."""

    def __missing__(self, word: bytes) -> int:
        import xxhash

        if len(self) > 2_000_000:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value

    def of(self, words: Sequence[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def shingles(word_hashes: np.ndarray, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``size`` words; a shorter text is one run."""
    if not len(word_hashes):
        return word_hashes
    size = min(size, len(word_hashes))
    count = len(word_hashes) - size + 1
    runs = word_hashes[:count].copy()
    for shift in range(1, size):
        runs = runs * _MIX + word_hashes[shift : shift + count]
    return np.unique(mixed(runs))


def map_with_ids(frame: DataFrame, run: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]], fields: str, identifier: str = "doc_id") -> DataFrame:
    """``mapInPandas`` for a function that passes ids on, to rows of the id and ``fields``.

    Ids travel as text: beside a NULL, pandas would round large ones.
    """
    found = frame.withColumn(identifier, F.col(identifier).cast("string")).mapInPandas(run, f"{identifier} string, {fields}")
    return found.withColumn(identifier, F.col(identifier).cast(frame.schema[identifier].dataType))


def batches_by_size(sizes: Sequence[int], limit: int) -> Iterator[slice]:
    """Consecutive slices whose sizes sum to about ``limit`` at most; a larger item stands alone."""
    start = total = 0
    for position, size in enumerate(sizes):
        if total and total + size > limit:
            yield slice(start, position)
            start, total = position, 0
        total += size
    if start < len(sizes):
        yield slice(start, len(sizes))


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Writes a frame below the session's shared checkpoint folder and reads it back.

    The written table cuts the lineage: a lost executor costs a re-read, not a recomputation.
    """
    path = new_folder(frame.sparkSession, name)
    before = frame.sparkSession.conf.get(_FREE_SHUFFLES, None)
    frame.sparkSession.conf.set(_FREE_SHUFFLES, "true")
    try:
        frame.write.parquet(path, compression="zstd")
    finally:
        frame.sparkSession.conf.unset(_FREE_SHUFFLES) if before is None else frame.sparkSession.conf.set(_FREE_SHUFFLES, before)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
