"""Toxic passages found by a linear-chain conditional random field over words.

Labels exist for whole texts only. Word labels for training come from word beginnings
that occur in many toxic texts and in next to no clean one; the field then learns from
all parts of the labelled words and from their neighbours. In use, the marginal chance
of each word being toxic gives both the score of the text and the offending places.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventweave.llm.crf import ChainModel, hashed
from eventweave.llm.labelled import fold, sample_per_label
from eventweave.llm.words import batches_by_size, map_with_ids, split_words
from eventweave.session import table_path

TOXIC_SCORE = 0.7
SAMPLE_PER_LABEL = 2500
HELD_OUT = (3, 1)  # number of folds and the fold that training leaves out
_WORD = re.compile("[0-9A-Za-z\x80-\U0010ffff]+")
_SLICE_CHARS = 8_000_000
SPAN = "array<struct<start:int,end:int,chance:double>>"


def word_features(word: bytes) -> list[int]:
    """The whole word, its beginnings and its last bytes."""
    return hashed([b"=" + word, *(b"<" + word[:size] for size in range(3, min(len(word), 8) + 1)), b">" + word[-4:]])


def _parts(word: bytes) -> list[bytes]:
    """The whole word (ended by a blank) and its beginnings of four to eight bytes."""
    return [word + b" ", *(word[:size] for size in range(4, min(len(word), 8) + 1))]


def toxic_beginnings(toxic: list[list[bytes]], clean: list[list[bytes]], chance: float = 1e-4) -> set[bytes]:
    """Whole words and word beginnings that mark toxic texts.

    A marker's share of the toxic texts is at least fifty times its share of the clean ones, and
    it occurs in so many toxic texts, between different neighbours each time, that a word spread
    evenly over all texts would do so with less than ``chance``. Asking for different neighbours
    keeps copies of one text from counting as evidence.
    """
    if not toxic or not clean:
        return set()
    inside = Counter(part for words in toxic for part in {part for word in set(words) for part in _parts(word)})
    outside = Counter(part for words in clean for part in {part for word in set(words) for part in _parts(word)})
    least = math.log(chance) / math.log(len(toxic) / (len(toxic) + len(clean)))
    ratio = 50 * len(toxic) / len(clean)
    likely = {part for part, count in inside.items() if count >= least and count >= ratio * outside[part]}
    neighbours: dict[bytes, set] = {part: set() for part in likely}
    for words in toxic:
        for before, word, after in zip([b"", *words], words, [*words[1:], b""]):
            for part in _parts(word):
                if part in likely:
                    neighbours[part].add((before, after))
    return {part for part, pairs in neighbours.items() if len(pairs) >= least}


def _labels(words: list[bytes], markers: set[bytes]) -> np.ndarray:
    return np.array([not markers.isdisjoint(_parts(word)) for word in words], np.int64)


def fit_tagger(toxic: list[str | None], clean: list[str | None]) -> ChainModel:
    """Field with the states clean (0) and toxic (1), from texts of either kind."""
    toxic_words, clean_words = [split_words(text) for text in toxic], [split_words(text) for text in clean]
    markers = toxic_beginnings(toxic_words, clean_words)
    sequences = [(words, _labels(words, markers)) for words in toxic_words]
    sequences = [pair for pair in sequences if pair[1].any()] + [(words, np.zeros(len(words), np.int64)) for words in clean_words]
    return ChainModel([0, 1], word_features, initial=np.array([0.0, -3.0])).fit(sequences, rate=1.0)


def train_tagger(documents: DataFrame, labels: DataFrame, per_label: int = SAMPLE_PER_LABEL) -> ChainModel:
    """Field from at most ``per_label`` labelled texts of each kind (``labels``: doc_id, toxic 0 or 1).

    The fold named by ``HELD_OUT`` never takes part.
    """
    folds, left_out = HELD_OUT
    known = labels.where(F.col("toxic").isin(0, 1)).where(fold("doc_id", folds) != left_out).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    chosen = sample_per_label(known.withColumn("text", F.lit(None).cast("string")), "toxic", per_label).drop("text")
    rows = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").collect()
    rows.sort(key=lambda row: row.doc_id)
    return fit_tagger(*[[row.text for row in rows if row.toxic == kind] for kind in (1, 0)])


def tag_toxic(documents: DataFrame, model: ChainModel) -> DataFrame:
    """Per document row: doc_id, score (0 to 1) and the toxic words' character offsets with their chances.

    The score is the highest chance of any word; NULL and word-less texts score 0. Every row counts
    by itself, also where ids repeat; columns other than doc_id and text are ignored, an empty table
    gives an empty result, and texts are read whole at any length.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tagger = shared.value.tagger()
        for batch in batches:
            for part in batches_by_size([len(text or "") for text in batch.text], _SLICE_CHARS):
                texts = batch.text.iloc[part].tolist()
                scores, spans = [], []
                for text, chances in zip(texts, tagger.tag([split_words(text) for text in texts])):
                    toxic = chances[:, 1]
                    scores.append(float(toxic.max()) if len(toxic) else 0.0)
                    places = list(_WORD.finditer(text)) if scores[-1] >= 0.5 else []
                    spans.append([{"start": places[at].start(), "end": places[at].end(), "chance": float(toxic[at])} for at in np.flatnonzero(toxic >= 0.5)] if places else [])
                yield pd.DataFrame({"doc_id": batch.doc_id.iloc[part].tolist(), "score": scores, "spans": spans})

    return map_with_ids(documents.select("doc_id", "text"), run, f"score double, spans {SPAN}")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score, verdict and offending places of every document."""
    documents = spark.read.parquet(table_path(folder, "documents")).select("doc_id", "text")
    model = train_tagger(documents, spark.read.parquet(table_path(folder, "labels")))
    folds, left_out = HELD_OUT
    return tag_toxic(documents, model).select(
        "doc_id",
        (fold("doc_id", folds) == left_out).alias("held_out"),
        "score",
        (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"),
        "spans",
    )
