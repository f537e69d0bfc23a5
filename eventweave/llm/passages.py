"""Removes passages that already occur in an earlier document, wherever they start.

A byte goes if it lies in a run of ``MATCH`` bytes that also starts in a document with a
smaller id. The search is that of longest previous factors: in suffix order, strings with a
common beginning are neighbours, and the nearest suffix from a smaller document is the best
earlier match. One suffix array over all documents would not fit anywhere, so the suffixes
are first dealt out: every string of ``MATCH`` bytes is filed under the smallest hash of the
``GRAM``-byte strings in it, which is the same wherever the string occurs. Consecutive
strings mostly share that smallest hash and travel together as one fragment.

1. Find the smallest hashes that occur in different texts. Most occur once and end here.
2. Send the fragments of the others to the task of their hash.
3. Order the suffixes of each task's fragments and mark those with an earlier match.

Documents whose whole text is a copy of an earlier one skip all this. Within a batch of rows
a hash or fragment that several documents share is settled at once and sent on only once, so
a passage in a third of all documents does not gather them in one task.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventweave.llm.words import FACTOR, Powers, batches_by_size, mixed, utf8
from eventweave.session import table_path

MATCH = 50
GRAM = 16
SLICE_BYTES = 1_000_000
BUCKET_BYTES = 2_000_000  # of all text, for each task that compares hashes or suffixes
COMPARED_AT_ONCE = 100_000

_LETTERS = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(FACTOR))


class Slice:
    """Hashes over several texts laid end to end."""

    def __init__(self, texts: list[bytes], powers: Powers):
        self.data = np.frombuffer(b"".join(texts), np.uint8)
        powers.reach(len(self.data) + 1)
        self.ends = np.cumsum([len(text) for text in texts])
        self.begins = self.ends - [len(text) for text in texts]
        self.sums = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(_LETTERS[self.data] * powers.up[: len(self.data)], out=self.sums[1:])
        self.down = powers.down

    def hash(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash of each string data[start:end], the same wherever the string lies."""
        return mixed((self.sums[ends] - self.sums[starts]) * self.down[starts])

    def fragments(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Maximal runs of match starts with one smallest hash: text number, first start, end of the last match, hash."""
        size = len(self.data)
        if size < MATCH:
            return tuple(np.zeros(0, kind) for kind in (np.int64, np.int64, np.int64, np.uint64))
        count = size - GRAM + 1
        least = mixed((self.sums[GRAM:] - self.sums[:count]) * self.down[:count])
        reach, width = MATCH - GRAM + 1, 1
        while width < reach:
            step = min(width, reach - width)
            least = np.minimum(least[:-step], least[step:])
            width += step
        change = np.ones(len(least), bool)
        change[1:] = least[1:] != least[:-1]
        whole = self.ends - self.begins >= MATCH
        change[self.begins[whole]] = True
        starts = np.flatnonzero(change)
        text = np.searchsorted(self.ends, starts, side="right")
        last = self.ends[text] - MATCH  # last start within the text
        valid = starts <= last
        stops = np.minimum(np.append(starts[1:], len(least)) - 1, last)
        return text[valid], starts[valid], stops[valid] + MATCH, least[starts[valid]]


def _slices(batches: Iterator[pd.DataFrame], powers: Powers) -> Iterator[tuple[pd.DataFrame, Slice]]:
    for batch in batches:
        for part in batches_by_size([len(text or "") for text in batch.text], SLICE_BYTES):
            yield batch.iloc[part], Slice([utf8(text) for text in batch.text.iloc[part]], powers)


def _first_of_runs(*keys: np.ndarray) -> np.ndarray:
    """Marks rows of sorted arrays that differ from the row before."""
    fresh = np.ones(len(keys[0]), bool)
    fresh[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return fresh


def _filed(least: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of each smallest hash, and 32 bits that tell it apart there.

    Two hashes that these bits confuse only cost a comparison.
    """
    spread = mixed(least)
    return (spread >> np.uint64(32)).astype(np.int64) % buckets, spread.astype(np.uint32)


def _send_hashes(texts: DataFrame, buckets: int) -> DataFrame:
    """Rows by bucket with each hash of a slice, once or from two texts; pairs of hash and text that are settled at once go along."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows, part in _slices(batches, Powers()):
            text, _, _, least = part.fragments()
            if not len(text):
                continue
            identity = rows.identity.to_numpy(np.int64)[text]
            order = np.lexsort((identity, least))
            least, identity = least[order], identity[order]
            one_text = _first_of_runs(least, identity)
            least, identity = least[one_text], identity[one_text]
            head = _first_of_runs(least)
            start = np.flatnonzero(head)[np.cumsum(head) - 1]
            shared = np.append(~head[1:], False) | ~head
            bucket, short = _filed(least, buckets)
            settled = {"settled_hashes": short[shared].tobytes(), "settled_texts": identity[shared].tobytes()}
            # Two texts are enough to show others that the hash is shared.
            sent = np.flatnonzero(np.arange(len(least)) - start < 2)
            order = sent[np.argsort(bucket[sent], kind="stable")]
            edges = np.searchsorted(bucket[order], np.arange(buckets + 1))
            cuts = [order[a:b] for a, b in zip(edges[:-1], edges[1:]) if b > a]
            packed = pd.DataFrame({"bucket": [bucket[cut[0]] for cut in cuts], "hashes": [short[cut].tobytes() for cut in cuts], "texts": [identity[cut].tobytes() for cut in cuts]})
            yield _with_settled(packed, settled)

    return texts.mapInPandas(run, "bucket bigint, hashes binary, texts binary, settled_hashes binary, settled_texts binary")


def _with_settled(packed: pd.DataFrame, settled: dict[str, bytes]) -> pd.DataFrame:
    """Lets what needs no more comparison travel with one of the rows, a different one for each slice."""
    carrier = zlib.crc32(packed.iat[0, 1]) % len(packed)
    return packed.assign(**{name: [value if row == carrier else b"" for row in range(len(packed))] for name, value in settled.items()})


def _shared_hashes(group: pd.DataFrame) -> pd.DataFrame:
    """The hashes that occur in different texts, with the texts that sent them."""
    short, texts = np.frombuffer(b"".join(group.hashes), "<u4"), np.frombuffer(b"".join(group.texts), "<i8")
    order = np.lexsort((texts, short))
    short, texts = short[order], texts[order]
    number = np.cumsum(_first_of_runs(short)) - 1
    shared = np.bincount(number, _first_of_runs(short, texts))[number] > 1
    return pd.DataFrame({"hashes": [short[shared].tobytes(), *group.settled_hashes], "texts": [texts[shared].tobytes(), *group.settled_texts]})


def _by_text(shared: DataFrame, groups: int) -> DataFrame:
    """One row per text with all its shared hashes; they travel packed by groups of texts."""
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts, hashes = np.frombuffer(b"".join(batch.texts), "<i8"), np.frombuffer(b"".join(batch.hashes), "<u4")
            group = texts % groups
            order = np.argsort(group, kind="stable")
            found, starts = np.unique(group[order], return_index=True)
            cuts = [order[a:b] for a, b in zip(starts, np.append(starts[1:], len(order)))]
            yield pd.DataFrame({"texts_group": found, "texts": [texts[cut].tobytes() for cut in cuts], "hashes": [hashes[cut].tobytes() for cut in cuts]})

    def split(rows: pd.DataFrame) -> pd.DataFrame:
        texts, hashes = np.frombuffer(b"".join(rows.texts), "<i8"), np.frombuffer(b"".join(rows.hashes), "<u4")
        order = np.argsort(texts, kind="stable")
        found, starts = np.unique(texts[order], return_index=True)
        return pd.DataFrame({"identity": found, "hashes": [hashes[order[a:b]].tobytes() for a, b in zip(starts, np.append(starts[1:], len(order)))]})

    packed = shared.mapInPandas(pack, "texts_group bigint, texts binary, hashes binary")
    return packed.groupBy("texts_group").applyInPandas(split, "identity bigint, hashes binary")


def _send_fragments(documents: DataFrame, buckets: int) -> DataFrame:
    """Rows by bucket with the fragments to compare; ranges that are settled at once go along."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows, part in _slices(batches, Powers()):
            text, starts, ends, least = part.fragments()
            bucket, short = _filed(least, buckets)
            wanted = [np.unique(np.frombuffer(hashes, "<u4")) for hashes in rows.hashes]
            edges = np.searchsorted(text, np.arange(len(rows) + 1))
            kept = np.concatenate([np.isin(short[a:b], own) for a, b, own in zip(edges[:-1], edges[1:], wanted)]) if len(rows) else np.zeros(0, bool)
            text, starts, ends, bucket = text[kept], starts[kept], ends[kept], bucket[kept]
            if not len(text):
                continue
            docs, whole = rows.doc_id.to_numpy(np.int64)[text], part.hash(starts, ends)
            order = np.lexsort((docs, whole))
            text, starts, ends, bucket, docs, whole = (values[order] for values in (text, starts, ends, bucket, docs, whole))
            head = _first_of_runs(whole)
            first = docs[head][np.cumsum(head) - 1]
            known, within = docs > first, starts - part.begins[text]
            settled = {f"settled_{name}": values[known].tobytes() for name, values in (("docs", docs), ("starts", within), ("sizes", ends - starts))}
            order = np.flatnonzero(~known)
            order = order[np.argsort(bucket[order], kind="stable")]
            edges = np.searchsorted(bucket[order], np.arange(buckets + 1))
            cuts = [order[a:b] for a, b in zip(edges[:-1], edges[1:]) if b > a]
            packed = pd.DataFrame(
                {
                    "bucket": [bucket[cut[0]] for cut in cuts],
                    "docs": [docs[cut].tobytes() for cut in cuts],
                    "starts": [within[cut].tobytes() for cut in cuts],
                    "sizes": [(ends - starts)[cut].tobytes() for cut in cuts],
                    "data": [b"".join(part.data[a:b].tobytes() for a, b in zip(starts[cut], ends[cut])) for cut in cuts],
                }
            )
            yield _with_settled(packed, settled)

    return documents.mapInPandas(run, "bucket bigint, docs binary, starts binary, sizes binary, data binary, settled_docs binary, settled_starts binary, settled_sizes binary")


def earlier_matches(data: bytes, sizes: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fragment number and place of each suffix of ``MATCH`` bytes or more that begins like one of a smaller document.

    ``data`` holds the fragments end to end. Suffixes are ordered by their first ``MATCH`` bytes, then
    by document. Where those bytes agree, the factor is long enough, and the previous smaller document
    in this order is the first one of the run of equals; there is never a next smaller one.
    """
    counts = sizes - MATCH + 1
    owner = np.repeat(np.arange(len(sizes)), counts)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    at = (np.cumsum(sizes) - sizes)[owner] + place
    letters = np.frombuffer(data, np.uint8)
    order = np.argsort(docs[owner], kind="stable")
    suffixes = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(letters, MATCH)[at[order]]).view(f"S{MATCH}").ravel()
    del at
    ranked = np.argsort(suffixes, kind="stable")
    order = order[ranked]
    head = np.ones(len(ranked), bool)
    for begin in range(1, len(ranked), COMPARED_AT_ONCE):  # a sorted copy of all suffixes would double the memory
        end = min(begin + COMPARED_AT_ONCE, len(ranked))
        head[begin:end] = suffixes[ranked[begin:end]] != suffixes[ranked[begin - 1 : end - 1]]
    first = docs[owner[order]][head][np.cumsum(head) - 1]
    found = np.sort(order[docs[owner[order]] > first])
    return owner[found], place[found]


def _match_fragments(group: pd.DataFrame) -> pd.DataFrame:
    """Packed ranges of bytes with an earlier match: (docs, starts, sizes)."""
    docs, starts, sizes = (np.frombuffer(b"".join(group[name]), "<i8") for name in ("docs", "starts", "sizes"))
    data = b"".join(group.data)
    begins = np.cumsum(sizes) - sizes
    whole = np.array([xxhash.xxh64_intdigest(data[a : a + b]) for a, b in zip(begins, sizes)], np.uint64)
    order = np.lexsort((docs, whole))
    head = _first_of_runs(whole[order])
    repeat = docs[order] > docs[order[head]][np.cumsum(head) - 1]
    repeats, first = order[repeat], order[~repeat]  # ``first``: every place of a fragment in its smallest document
    owner, place = earlier_matches(b"".join(data[begins[at] : begins[at] + sizes[at]] for at in first), sizes[first], docs[first])
    fresh = np.ones(len(owner), bool)
    fresh[1:] = (owner[1:] != owner[:-1]) | (place[1:] != place[:-1] + 1)
    heads = np.flatnonzero(fresh)
    lengths = np.diff(np.append(heads, len(owner))) + MATCH - 1
    found = first[owner[heads]]
    values = (np.append(docs[repeats], docs[found]), np.append(starts[repeats], starts[found] + place[heads]), np.append(sizes[repeats], lengths))
    return pd.DataFrame({name: [value.astype("<i8").tobytes(), *group[f"settled_{name}"]] for name, value in zip(("docs", "starts", "sizes"), values)})


def merged_ranges(starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of the maximal ranges that the given ones cover; touching ones unite."""
    if not len(starts):
        return starts, starts
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate((starts + sizes)[order])
    fresh = np.append(True, starts[1:] > reach[:-1])
    return starts[fresh], reach[np.append(fresh[1:], True)]


def _single_ranges(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row per range found, so that their number depends on the texts alone."""
    for batch in batches:
        yield pd.DataFrame({name: np.frombuffer(b"".join(batch[column]), "<i8") for name, column in (("doc_id", "docs"), ("start", "starts"), ("size", "sizes"))})


def _identified(documents: DataFrame) -> DataFrame:
    return documents.where("doc_id is not null").select("doc_id", "text", F.xxhash64("text").alias("identity"))


def repeated_ranges(documents: DataFrame) -> DataFrame:
    """Per document with a repeated passage: doc_id, and lists of starts and sizes, which may overlap.

    A size of -1 stands for a whole text that an earlier document already has.
    """
    texts = _identified(documents)
    keyed = texts.select("doc_id", "identity", F.octet_length("text").alias("size")).where(F.col("size") >= MATCH)
    buckets = int((keyed.agg(F.sum("size")).first()[0] or 0) // BUCKET_BYTES) + 1
    firsts = keyed.groupBy("identity").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))
    copies = keyed.join(firsts.where("copies > 1").select("identity", F.col("doc_id").alias("first")), "identity").where("doc_id > first").select("doc_id").distinct()

    sent = _send_hashes(texts.select("identity", "text"), buckets)
    shared = _by_text(sent.groupBy("bucket").applyInPandas(_shared_hashes, "hashes binary, texts binary"), buckets)
    wanted = shared.join(firsts, "identity").select("doc_id", "hashes")
    fragments = _send_fragments(texts.join(wanted, "doc_id").select("doc_id", "text", "hashes"), buckets)
    found = fragments.groupBy("bucket").applyInPandas(_match_fragments, "docs binary, starts binary, sizes binary").mapInPandas(_single_ranges, "doc_id bigint, start int, size int")
    everything = copies.select("doc_id", F.lit(0).alias("start"), F.lit(-1).alias("size"))
    return found.unionByName(everything).groupBy("doc_id").agg(F.collect_list("start").alias("starts"), F.collect_list("size").alias("sizes"))


def remove_repeated_passages(documents: DataFrame) -> DataFrame:
    """Per document row: doc_id, n_bytes, n_removed, n_spans (maximal removed runs), kept (the remaining bytes).

    Only doc_id and text are read. A NULL text is empty. Ids are unique, but for rows repeated whole, which
    all get the same result. Rows without an id are kept whole and remove nothing elsewhere.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc, text, starts, sizes in zip(batch.doc_id, batch.text, batch.starts, batch.sizes):
                raw = utf8(text)
                begin, size = (np.array(() if part is None else part, np.int64) for part in (starts, sizes))
                if (size < 0).any():
                    begin, size = np.zeros(1, np.int64), np.array([len(raw)])
                begin, end = merged_ranges(begin, size)
                edges = [0, *np.stack([begin, end], axis=1).ravel().tolist(), len(raw)]
                kept = b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2]))
                rows.append((doc, len(raw), len(raw) - len(kept), len(begin), kept))
            yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"]).astype({"doc_id": "Int64"})

    # The same rows as in the search for ranges, so that Spark deals the texts out only once.
    joined = _identified(documents).select("doc_id", "text").join(repeated_ranges(documents), "doc_id", "left")
    nameless = documents.where("doc_id is null").select("doc_id", "text", *(F.lit(None).cast("array<int>").alias(name) for name in ("starts", "sizes")))
    joined = joined.unionByName(nameless)
    return joined.mapInPandas(run, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")


def documents_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats earlier ones, with a checksum of the rest."""
    documents = spark.read.parquet(table_path(folder, "documents"))
    return remove_repeated_passages(documents).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
