"""Language of texts by a linear-chain conditional random field that labels each word.

Every word is described by its beginning, its end, its letter pairs and triples and by
the word itself. Training sequences are pieces of texts in different languages joined
together, as in code-switched writing, so the learned transitions allow a change of
language inside a text. A text gets the language with the largest summed word chances.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventweave.llm.crf import ChainModel, hashed
from eventweave.llm.labelled import fold, sample_per_label
from eventweave.llm.words import batches_by_size, map_with_ids, split_words
from eventweave.session import table_path

SAMPLE_PER_LANGUAGE = 400
HELD_OUT = (4, 2)  # number of folds and the fold that training leaves out
UNKNOWN = "und"
_LETTER = re.compile(r"[^\W\d_]")
WORD_BYTES = 24
# At most WORD_BYTES bytes that end where a character does.
_PARTS = re.compile(rb"(?s).{1,%d}(?![\x80-\xbf])" % WORD_BYTES)
_SLICE_CHARS = 8_000_000
_TRAINING_WORDS = 1_000_000


def has_letter(text: str) -> bool:
    """Whether a text has a letter; signs such as Ⅷ or ² are numbers."""
    return any(match[0].isalpha() for match in _LETTER.finditer(text))


def _chain_words(text: str | None) -> list[bytes]:
    """Words in lower case. Longer ones, such as a sentence in a script without blanks, are cut between characters."""
    words = split_words(text and text.lower())
    if all(len(word) <= WORD_BYTES for word in words):
        return words
    return [part for word in words for part in (_PARTS.findall(word) if len(word) > WORD_BYTES else (word,))]


def word_features(word: bytes) -> list[int]:
    """Whole word, affixes of up to four bytes, and byte pairs and triples."""
    edged = b"^" + word + b"$"
    return hashed(
        [b"=" + word]
        + [b"<" + word[:size] for size in (1, 2, 3, 4)]
        + [b">" + word[-size:] for size in (2, 3, 4)]
        + [edged[at : at + 2] for at in range(len(edged) - 1)]
        + [edged[at : at + 3] for at in range(len(edged) - 2)]
    )


def switched_sequences(texts: dict[str, list[list[bytes]]], seed: int = 11) -> list[tuple[list[bytes], np.ndarray]]:
    """Joins pieces of 5 to 60 words of the texts, in random order, into labelled sequences of eight pieces."""
    draw = np.random.default_rng(seed)
    pieces = []
    for state, language in enumerate(sorted(texts)):
        for words in texts[language]:
            at = 0
            while at < len(words):
                size = int(draw.integers(5, 61))
                pieces.append((state, words[at : at + size]))
                at += size
    order = draw.permutation(len(pieces))
    joined = []
    for start in range(0, len(order), 8):
        group = [pieces[at] for at in order[start : start + 8]]
        joined.append(([word for _, words in group for word in words], np.concatenate([np.full(len(words), state) for state, words in group])))
    return joined


def fit_identifier(texts: dict[str, list[str | None]]) -> ChainModel:
    """Field with one state per language, from texts by language."""
    words = {language: [_chain_words(text) for text in part] for language, part in texts.items()}
    sequences, total = [], 0
    for sequence in switched_sequences(words):
        if total >= _TRAINING_WORDS:
            break
        sequences.append(sequence)
        total += len(sequence[0])
    return ChainModel(sorted(texts), word_features).fit(sequences, rounds=20)


def train_identifier(documents: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> ChainModel:
    """Field from at most ``per_language`` texts of each language named in ``lang``.

    The fold named by ``HELD_OUT`` never takes part, nor do rows without a language.
    """
    folds, left_out = HELD_OUT
    known = documents.where("lang is not null").where(fold("doc_id", folds) != left_out)
    chosen = sample_per_label(known.select("doc_id", "lang", F.lit(None).cast("string").alias("text")), "lang", per_language).drop("text")
    rows = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").collect()
    texts: dict[str, list[str | None]] = {}
    for row in sorted(rows, key=lambda row: row.doc_id):
        texts.setdefault(row.lang, []).append(row.text)
    return fit_identifier(texts)


def identify(documents: DataFrame, model: ChainModel) -> DataFrame:
    """Per document row: doc_id, lang_pred and score, the mean chance of that language over the words.

    A NULL text, one without letters, and any text under a model without languages is ``und`` with score 0.
    Every row counts by itself, also where ids repeat; columns other than doc_id and text are ignored, an
    empty table gives an empty result, and texts are read whole at any length.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tagger = shared.value.tagger()
        states = shared.value.states
        for batch in batches:
            for part in batches_by_size([len(text or "") for text in batch.text], _SLICE_CHARS):
                texts = [text if text and states and has_letter(text) else None for text in batch.text.iloc[part]]
                languages, scores = [], []
                for text, chances in zip(texts, tagger.tag([_chain_words(text) for text in texts])):
                    mean = chances.mean(axis=0) if text and len(chances) else None
                    languages.append(UNKNOWN if mean is None else states[int(mean.argmax())])
                    scores.append(0.0 if mean is None else min(1.0, float(mean.max())))
                yield pd.DataFrame({"doc_id": batch.doc_id.iloc[part].tolist(), "lang_pred": languages, "score": scores})

    return map_with_ids(documents.select("doc_id", "text"), run, "lang_pred string, score double")


def document_language(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document."""
    documents = spark.read.parquet(table_path(folder, "documents")).select("doc_id", "text", "lang")
    folds, left_out = HELD_OUT
    return identify(documents, train_identifier(documents)).select("doc_id", (fold("doc_id", folds) == left_out).alias("held_out"), "lang_pred", "score")
