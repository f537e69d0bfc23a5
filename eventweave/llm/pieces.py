"""Encodes texts with a merge-type SentencePiece vocabulary, and decodes them again.

A text starts as single characters. An agenda holds every pair of neighbours whose joined text
is a piece; the pair with the best score is joined first, the leftmost among equals, and its new
neighbours enter the agenda. Where no piece spans two characters, what stands before and after
them never meets, so a text is cut there and each distinct part is joined only once per task.

Each Arrow batch is checked against the sentencepiece library. Should the two differ on a text,
the library's ids count and the row says so.
"""

from __future__ import annotations

import codecs
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StringType, StructField, StructType

from eventweave.llm.words import batches_by_size
from eventweave.session import table_path

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"
# Texts are encoded and compared in stretches of about so many characters, cut at a space.
STRETCH_CHARS = 1_000_000
_CACHED_PARTS = 500_000
_SHORT_CHARS = 64  # longer parts are not remembered either
# Kinds of pieces in a model file.
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6

codecs.register_error("each_byte", lambda error: ("\ufffd", error.start + 1))


def joined_by_score(text: str, order: dict[str, int]) -> list[str]:
    """Joins neighbouring characters and pieces, best score first, until no two neighbours make a piece.

    ``order`` numbers the pieces from the best score on.
    """
    return _joined_short(text, order) if len(text) <= _SHORT_CHARS else _joined_long(text, order)


def _joined_short(text: str, order: dict[str, int]) -> list[str]:
    """The agenda as a plain list: for a word, looking through it costs less than keeping a heap."""
    symbols, none = list(text), len(order)
    agenda = [order.get(left + right, none) for left, right in zip(text, text[1:])]
    while agenda and (best := min(agenda)) < none:
        at = agenda.index(best)
        symbols[at : at + 2] = (joined := symbols[at] + symbols[at + 1],)
        del agenda[at]
        if at:
            agenda[at - 1] = order.get(symbols[at - 1] + joined, none)
        if at < len(agenda):
            agenda[at] = order.get(joined + symbols[at + 1], none)
    return symbols


def _joined_long(text: str, order: dict[str, int]) -> list[str]:
    symbols, size = list(text), len(text)
    before, after = list(range(-1, size - 1)), list(range(1, size + 1))

    def entry(left: int, right: int) -> tuple[int, int, int, str] | None:
        if left < 0 or right >= size:
            return None
        joined = symbols[left] + symbols[right]
        return (order[joined], left, right, joined) if joined in order else None

    agenda = [found for at in range(size - 1) if (found := entry(at, at + 1))]
    heapify(agenda)
    while agenda:
        _, left, right, joined = heappop(agenda)
        # Either symbol may have been joined to another since the pair was entered.
        if not symbols[left] or not symbols[right] or symbols[left] + symbols[right] != joined:
            continue
        symbols[left], symbols[right] = joined, ""
        after[left] = after[right]
        if after[left] < size:
            before[after[left]] = left
        for found in (entry(before[left], left), entry(left, after[left])):
            if found:
                heappush(agenda, found)
    return [symbol for symbol in symbols if symbol]


class PieceVocabulary(dict):
    """Pieces and scores of a model file; as a dictionary, the ids of text parts as bytes of 32-bit integers.

    Only merge-type models that leave characters as they are and have no user-defined or unused pieces are read.
    """

    def __init__(self, path: str):
        from sentencepiece import sentencepiece_model_pb2

        model = sentencepiece_model_pb2.ModelProto()
        with open(path, "rb") as file:
            model.ParseFromString(file.read())
        rules = model.normalizer_spec
        kinds = {piece.type for piece in model.pieces}
        if (
            model.trainer_spec.model_type != model.trainer_spec.BPE or model.trainer_spec.treat_whitespace_as_suffix
            or rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.add_dummy_prefix or not rules.escape_whitespaces
            or not kinds <= {_NORMAL, _UNKNOWN, _CONTROL, _BYTE}
        ):
            raise ValueError(f"{path} is not a plain merge-type vocabulary")
        self.texts = [piece.piece if piece.type == _NORMAL else "" for piece in model.pieces]
        scores = {piece.piece: piece.score for piece in model.pieces if piece.type == _NORMAL}
        # Pieces of equal score share a number, so that the leftmost pair comes first.
        places = {score: place for place, score in enumerate(sorted(set(scores.values()), reverse=True))}
        self.order = {text: places[score] for text, score in scores.items()}
        self.ids = {piece.piece: number for number, piece in enumerate(model.pieces) if piece.type == _NORMAL}
        self.unknown = next(number for number, piece in enumerate(model.pieces) if piece.type == _UNKNOWN)
        self.texts[self.unknown] = " ⁇ "
        self.bytes = {int(piece.piece[1:-1], 16): number for number, piece in enumerate(model.pieces) if piece.type == _BYTE}
        for value, number in self.bytes.items():
            # Python's stand-in for a byte outside a character: encoding gives the byte back.
            self.texts[number] = bytes([value]).decode("ascii", "surrogateescape")
        longer = [text for text in scores if len(text) > 1]
        joining = sorted(set("".join(longer)) - {SPACE})
        kinds = ["".join(re.escape(letter) for letter in joining if letter.isalpha() == kind) for kind in (True, False)]
        if any(one != SPACE != other and one.isalpha() != other.isalpha() for text in longer for one, other in zip(text, text[1:])):
            kinds = ["".join(kinds)]
        # A part is a run of letters or of other signs with the spaces before it, or spaces alone, or a character that joins no other.
        apart = all(SPACE not in text.lstrip(SPACE) for text in longer)
        runs = "|".join(f"[{kind}]+" for kind in kinds if kind)
        self.parts = re.compile(f"{SPACE}*(?:{runs})|{SPACE}+|." if apart and runs else ".+", re.DOTALL)
        self.cut = re.compile(f"(?<=[^{SPACE} ])[{SPACE} ]" if apart else r"(?!)")

    def _other_ids(self, symbol: str) -> list[int]:
        return [self.bytes[value] for value in symbol.encode()] if self.bytes else [self.unknown]

    def __missing__(self, part: str) -> bytes:
        numbers = array("i")
        for symbol in joined_by_score(part, self.order):
            if symbol in self.ids:
                numbers.append(self.ids[symbol])
            else:
                numbers.extend(self._other_ids(symbol))
        ids = numbers.tobytes()
        if len(part) <= _SHORT_CHARS:
            if len(self) > _CACHED_PARTS:
                self.clear()
            self[part] = ids
        return ids

    def stretches(self, text: str) -> Iterator[str]:
        """A text in stretches that are encoded apart; each but the first lacks the space it began with."""
        start = 0
        while len(text) - start > STRETCH_CHARS and (found := self.cut.search(text, start + STRETCH_CHARS)):
            yield text[start : found.start()]
            start = found.end()
        yield text[start:]

    def encode(self, stretch: str) -> np.ndarray:
        """Ids of a stretch; the space before its first word is implied."""
        if not stretch:
            return np.zeros(0, np.int32)
        return np.frombuffer(b"".join(map(self.__getitem__, self.parts.findall(SPACE + stretch.replace(" ", SPACE)))), np.int32)

    def decode(self, ids: list[int]) -> str:
        """The text of ids, without the implied space; bytes that form no character become U+FFFD each."""
        text = "".join(map(self.texts.__getitem__, ids)).encode("utf-8", "surrogateescape").decode("utf-8", "each_byte")
        return (text[1:] if text.startswith(SPACE) else text).replace(SPACE, " ")


@lru_cache(maxsize=1)
def _vocabulary(path: str) -> PieceVocabulary:
    """A Python worker reads the file once and keeps the parts it has seen for its next tasks."""
    return PieceVocabulary(path)


def encode_documents(documents: DataFrame, tokenizers: str | None = None, model_file: str = MODEL_FILE) -> DataFrame:
    """Per document row: doc_id, ids, their text decoded again, and whether the library gives the same for both.

    ``tokenizers`` is the folder of the model file on every worker, the environment's ``TOKENIZER_DIR`` by
    default. A NULL or empty text has no ids. Every row counts by itself, also where ids repeat or are
    NULL; other columns are ignored, and an empty table gives an empty result. Texts of any length are
    taken whole, in stretches of STRETCH_CHARS.
    """
    schema = StructType([documents.schema["doc_id"], StructField("ids", ArrayType(IntegerType())), StructField("decoded", StringType()), StructField("agrees", BooleanType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import sentencepiece

        path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], model_file)
        vocabulary = _vocabulary(path)
        library = sentencepiece.SentencePieceProcessor(model_file=path)
        for batch in batches:
            texts = [text or "" for text in batch.column("text").to_pylist()]
            for part in batches_by_size([len(text) for text in texts], STRETCH_CHARS):
                stretches = [list(vocabulary.stretches(text)) for text in texts[part]]
                every = [stretch for own in stretches for stretch in own]
                given = library.encode(every, num_threads=1)
                read = library.decode(given)
                ids = list(map(vocabulary.encode, every))
                same = [own.tolist() == right for own, right in zip(ids, given)]
                ids = [own if right else np.array(other, np.int32) for own, other, right in zip(ids, given, same)]
                same = [ok and vocabulary.decode(other) == text for ok, other, text in zip(same, given, read)]
                ends = np.cumsum([0, *map(len, stretches)])
                offsets = np.cumsum([0, *map(len, ids)])[ends].astype(np.int32)
                spans = list(zip(ends[:-1].tolist(), ends[1:].tolist()))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(part.start, part.stop - part.start),
                        pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(ids), pa.int32())),
                        pa.array([" ".join(read[start:end]) for start, end in spans], pa.string()),
                        pa.array([all(same[start:end]) for start, end in spans], pa.bool_()),
                    ],
                    schema.names,
                )

    return documents.select("doc_id", "text").mapInArrow(run, schema)


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of every document's piece ids, and the digest of the text decoded from them."""
    found = encode_documents(spark.read.parquet(table_path(folder, "documents")))
    return found.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "agrees",
    )
