"""Ranked search, piece encoding and whitening against plain forms, on rows made up for the test."""

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest

from eventweave.llm import pieces, search, whitening

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return WORD.findall("".join(chr(ord(letter) + 32) if "A" <= letter <= "Z" else letter for letter in text or ""))


def ranked(documents, items, best=10):
    bags = [(identifier, Counter(terms(text))) for identifier, text in documents if terms(text)]
    count, total = len(bags), sum(sum(bag.values()) for _, bag in bags)
    held = Counter(term for _, bag in bags for term in bag)
    rows = []
    for item, text in items:
        found = []
        for identifier, bag in bags:
            measure = 25 + 75 * sum(bag.values()) * count // total
            score = sum(
                math.floor(1000 * math.log((2 * count + 2) / (2 * held[term] + 1))) * (10**9 * bag[term] // (1000 * bag[term] + 8 * measure))
                for term in terms(text) if bag[term]
            )
            if score:
                found.append((-score, identifier is None, identifier or 0))
        rows += [(item, rank, None if missing else identifier, -score) for rank, (score, missing, identifier) in enumerate(sorted(found)[:best], 1)]
    return rows


def searched_documents():
    draw = random.Random(3)
    vocabulary = ["Alpha", "beta", "été", "漢字", "x1", "rare", "the", "THE", "q", "zeta9"]
    texts = [" ".join(draw.choices(vocabulary, range(10, 0, -1), k=draw.randint(1, 30))) for _ in range(80)]
    rows = [(2 * number, text) for number, text in enumerate(texts)]
    # Copies in reverse order of id, texts without terms, a very long text and a row without an id.
    rows += [(1001 - number, "rare, alpha; RARE") for number in range(40)]
    return rows + [(2001, None), (2002, ""), (2003, " .,!"), (2004, "beta gamma " * 150_000), (2**60 + 1, "zeta9 q"), (None, "zeta9 q")]


def test_ranking_equals_scoring_every_document(spark, monkeypatch):
    documents = searched_documents()
    items = [("a", "alpha rare"), ("b", "The the QUICK été"), ("c", "zeta9"), ("d", None), ("e", "?!"), ("f", "nowhere"), ("g", "beta " * 5 + "q")]
    table = spark.createDataFrame([(text, identifier, "other") for identifier, text in documents], "text string, doc_id bigint, terms string").repartition(5)
    asked = spark.createDataFrame([*items, items[0]], "item_id string, text string")
    expected = ranked(documents, items)
    assert sorted(map(tuple, search.rank_documents(table, asked).collect())) == expected
    # The same in blocks of few queries, and with few scores at once.
    monkeypatch.setattr(search, "BLOCK_QUERIES", 3)
    assert sorted(map(tuple, search.rank_documents(table, asked).collect())) == expected


def test_best_places_keep_the_first_of_equal_scores_over_several_slices():
    draw = np.random.default_rng(1)
    scores = draw.integers(0, 4, (3, 60))
    least, kept = np.zeros(3, np.int64), []
    for start in range(0, 60, 20):
        rows, columns = search._best_places(scores[:, start : start + 20], least, 5)
        kept += [(int(row), -int(scores[row, start + column]), start + int(column)) for row, column in zip(rows, columns)]
    for row in range(3):
        best = sorted((-int(score), column) for column, score in enumerate(scores[row]) if score)[:5]
        assert sorted((score, column) for at, score, column in kept if at == row)[:5] == best


def test_ranking_of_empty_tables_is_empty(spark):
    documents = spark.createDataFrame([(1, "alpha")], "doc_id bigint, text string")
    items = spark.createDataFrame([("a", "alpha")], "item_id string, text string")
    assert search.rank_documents(documents.limit(0), items).collect() == []
    assert search.rank_documents(documents, items.limit(0)).collect() == []


@pytest.fixture(scope="module")
def library():
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE))


def piece_texts():
    draw = random.Random(5)
    letters = "ab the in er\n\r\t ▁é漢😀,.;1230xX<>/\\ing "
    texts = ["".join(draw.choice(letters) for _ in range(draw.randrange(60))) for _ in range(1500)]
    return [*texts, None, "", " ", "  a  ", "▁x ▁▁ y", "<s> </s> <0x0A>", "\x00", "x" * 5000, " ".join(texts) * 3]


def test_own_joining_equals_the_library(library, monkeypatch):
    monkeypatch.setattr(pieces, "STRETCH_CHARS", 3000)
    vocabulary = pieces.PieceVocabulary(os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE))
    for text in map(lambda text: text or "", piece_texts()):
        stretches = list(vocabulary.stretches(text))
        ids = [number for stretch in stretches for number in vocabulary.encode(stretch).tolist()]
        assert ids == library.encode(text)
        assert " ".join(vocabulary.decode(vocabulary.encode(stretch).tolist()) for stretch in stretches) == library.decode(ids)
    draw = random.Random(7)
    for _ in range(500):  # any ids, also bytes that form no character
        ids = [draw.choice([draw.randrange(3, 259), draw.randrange(32000)]) for _ in range(draw.randrange(8))]
        assert vocabulary.decode(ids) == library.decode(ids)


def test_documents_are_encoded_whole_and_keep_their_ids(spark, library):
    rows = [(None if number % 50 == 1 else 2**60 + number, text, 1) for number, text in enumerate(piece_texts())]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, ids int")
    found = pieces.encode_documents(table).collect()
    assert all(row["agrees"] for row in found)
    expected = Counter((identifier, tuple(library.encode(text or "")), library.decode(library.encode(text or ""))) for identifier, text, _ in rows)
    assert Counter((row["doc_id"], tuple(row["ids"]), row["decoded"]) for row in found) == expected
    assert pieces.encode_documents(table.limit(0)).collect() == []


def test_changed_spectrum_is_that_of_the_changed_matrix():
    draw = np.random.default_rng(2)
    for size in (1, 2, 5, 20):
        found, vectors = whitening.Spectrum.empty(size), np.floor(draw.normal(size=(40, size)) * 64 * draw.uniform(0.01, 1, size))
        vectors[::5] = vectors[0]
        for vector in vectors:
            found.add(vector)
        offsets = vectors - vectors.mean(0)
        np.testing.assert_allclose(found.vectors * found.values @ found.vectors.T, offsets.T @ offsets, atol=1e-9 * np.square(offsets).sum())
        np.testing.assert_allclose(found.vectors.T @ found.vectors, np.eye(size), atol=1e-12)


def embeddings(spark, rows):
    return spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, component string")


def test_whitening_equals_a_plain_decomposition_of_the_distinct_vectors(spark):
    draw = np.random.default_rng(4)
    vectors = (draw.normal(size=(300, 6)) * [3, 2, 1.5, 1, 0.7, 0.4] @ np.linalg.qr(draw.normal(size=(6, 6)))[0]).astype(np.float32)
    rows = [(number, vector.tolist(), "") for number, vector in enumerate(vectors)]
    rows += [(2**60 + number, vectors[0].tolist(), "") for number in range(50)]
    odd = [None, [], [1.0, None, 0.0, 0.0, 0.0, 0.0], [math.nan] + [0.0] * 5, [math.inf] + [0.0] * 5, [1.0, 2.0]]
    rows += [(900 + number, vector, "") for number, vector in enumerate(odd)] + [(None, vectors[1].tolist(), "")]
    found = whitening.whiten(embeddings(spark, rows).repartition(12), 4).collect()

    steps = np.floor(64 * vectors.astype(float)).astype(np.int64) + 1_000_000
    distinct = np.unique(steps, axis=0)
    count, sums = len(distinct), distinct.sum(0)
    offsets = distinct - sums / count
    values, directions = np.linalg.eigh(offsets.T @ offsets / count)
    assert len(found) == 4 * (300 + 50 + 1) and {row["n"] for row in found} == {count}
    by_place = {(row["vec_id"], row["component"]): row for row in found}
    for component in range(1, 5):
        expected = (steps - sums / count) @ directions[:, -component] / np.sqrt(values[-component])
        own = np.array([by_place[number, component]["whitened"] for number in range(300)])
        np.testing.assert_allclose(own * np.sign(own[0] * expected[0]), expected, atol=1e-9)
        row = by_place[7, component]
        assert row["deviation"] == sum((count * int(step) - int(total)) ** 2 for step, total in zip(steps[7], sums))
        assert row["explained"] == pytest.approx(values[-component] / values.sum(), rel=1e-9) and row["identity_error"] < 1e-9
        assert by_place[2**60 + 3, component]["whitened"] == by_place[0, component]["whitened"]
        assert by_place[None, component]["whitened"] == by_place[1, component]["whitened"]


def test_vectors_without_variance_have_no_whitened_values(spark):
    found = whitening.whiten(embeddings(spark, [(1, [1.0, 2.0], ""), (2, [1.0, 2.0], "")])).collect()
    assert len(found) == 4 and {(row["whitened"], row["explained"], row["identity_error"], row["deviation"]) for row in found} == {(None, None, None, 0)}
    assert whitening.whiten(embeddings(spark, [(1, None, "")])).collect() == []
