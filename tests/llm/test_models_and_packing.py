"""Trained models on held-out texts, page text, packing and nearest neighbours, on rows made up for the test."""

import os
import random
from collections import defaultdict
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventweave.llm import language, neighbours, packing, pages, quality, toxicity

DOCUMENT = "doc_id bigint, text string, lang string"
# Invented vocabularies, one per made-up language.
WORDS = {"aa": "talo katu puu kissa lintu joki", "bb": "strada casello fiume gatto albero", "cc": "haus baum fluss katze vogel weg"}


def sentences(rows: int, seed: int = 3) -> list[tuple]:
    draw = random.Random(seed)
    return [(number, " ".join(draw.choices(WORDS[lang].split(), k=25)), lang) for number in range(rows) for lang in [draw.choice(sorted(WORDS))]]


def test_language_of_texts_left_out_of_training(spark):
    rows = [*sentences(200), (900, None, "aa"), (901, "", None), (902, "12 34 !", "bb")]
    documents = spark.createDataFrame(rows, DOCUMENT)
    found = {row.doc_id: row for row in language.identify(documents, language.train_identifier(documents)).collect()}
    assert all(found[doc].lang_pred == lang for doc, _, lang in rows if doc < 900 and crc32(str(doc).encode()) % 4 == 2)
    assert {found[doc].lang_pred for doc in (900, 901, 902)} == {"und"}
    nothing = documents.limit(0)
    assert {row.lang_pred for row in language.identify(documents, language.train_identifier(nothing)).collect()} == {"und"}


def test_toxic_words_and_texts_left_out_of_training(spark):
    # "grobnar" stands for an insult; it is an invented word.
    draw = random.Random(5)
    rows, labels = [], []
    for number, text, lang in sentences(300):
        toxic = draw.random() < 0.3
        words = text.split()
        if toxic:
            words[draw.randrange(20)] = "grobnar"
        rows.append((number, " ".join(words), lang))
        labels.append((number, int(toxic)))
    documents = spark.createDataFrame([*rows, (900, None, None), (901, "", None)], DOCUMENT)
    model = toxicity.train_tagger(documents, spark.createDataFrame(labels, "doc_id bigint, toxic int"))
    found = {row.doc_id: row for row in toxicity.tag_toxic(documents, model).collect()}
    for (number, text, _), (_, toxic) in zip(rows, labels):
        assert (found[number].score >= toxicity.TOXIC_SCORE) == bool(toxic)
        assert [text[span.start : span.end] for span in found[number].spans] == ["grobnar"] * toxic
    assert found[900].score == found[901].score == 0


def test_quality_learns_from_every_labelled_text(spark):
    # Made-up texts: six thousand good ones in lower case, and as many bad ones in upper case.
    documents = spark.range(12000).selectExpr("id as doc_id", "if(id % 2 = 0, concat('plain words here ', id), concat('LOUD WORDS HERE ', id)) as text")
    labels = documents.selectExpr("doc_id", "int(doc_id % 2 = 0) as quality")
    everything = documents.where(quality.fold("doc_id", quality.HELD_OUT[0]) != quality.HELD_OUT[1])
    expected = np.mean([quality.measures(row.text) for row in everything.collect()], axis=0)
    ranker = quality.train_ranker(documents, labels)
    assert np.allclose(ranker.mean, expected, atol=1e-9)
    kept = quality.drop_low_quality(documents, ranker)
    assert kept.count() == 6000 and kept.where("doc_id % 2 = 1").isEmpty()


def test_quality_ranks_texts_left_out_of_training(spark):
    draw = random.Random(8)
    rows = [(number, text if number % 3 else "".join(draw.choices("#$%&=+ A9", k=120)), lang) for number, text, lang in sentences(300)]
    documents = spark.createDataFrame([*rows, (900, None, None), (901, "", None)], DOCUMENT)
    labels = spark.createDataFrame([(number, int(number % 3 > 0)) for number, _, _ in rows], "doc_id bigint, quality int")
    ranker = quality.train_ranker(documents, labels)
    scores = {row.doc_id: row.score for row in documents.select("doc_id", quality.quality_score(ranker).alias("score")).collect()}
    assert all((scores[number] >= quality.CUT_SCORE) == bool(number % 3) for number in range(300))
    assert all(0 <= score <= 1 for score in scores.values())
    assert quality.drop_low_quality(documents, quality.train_ranker(documents, labels.limit(0))).count() == documents.count()


def test_blocks_that_a_site_repeats_are_removed(spark):
    frame = "<html><body><div><p>Site slogan</p></div>{}<script>x</script></body></html>"
    rows = [(number, "http://site.test/a", frame.format(f"<p>Story {number} &amp; \n more</p><p>End</p>")) for number in range(6)]
    rows += [(10, "http://other.test/", frame.format("<p>Alone</p>")), (11, None, None), (12, "x", ""), (13, "http://m.test", "<nav>menu</nav><article><header><h1>T</h1></header>Body<br>x</article><p>after")]
    found = {row.page_id: (row.text, row.n_chars) for row in pages.extract_text(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    assert "Site slogan" not in found[3][0] and found[3][0].startswith("Story 3 & more")
    assert found[10][0] == "Site slogan\n\nAlone"
    assert found[11] == found[12] == ("", 0)
    assert found[13] == ("T\n\nBody x", 9)


def test_recurrence_decides_inside_articles(spark):
    page = (
        '<main><h2 id="search-algorithms">Search {0}</h2><section id="social-impact"><p>Impact {0}</p></section><h3>Notes</h3>'
        '<figure><figcaption>Figure {0}</figcaption></figure><div class="related-work">Work {0}</div><div class="box"><p>Sign up</p></div></main>'
    )
    rows = [(number, "http://site.test/a", page.format(number)) for number in range(6)]
    found = {row.page_id: row.text for row in pages.extract_text(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    assert found == {number: "\n\n".join(f"{part} {number}" if part != "Notes" else part for part in ("Search", "Impact", "Notes", "Figure", "Work")) for number in range(6)}


def test_packed_pieces_hold_every_token_once(spark):
    from tokenizers import Tokenizer

    draw = random.Random(2)
    texts = [None, "", "x", "one<|endoftext|>two <|endoftext|> <|endoftext|", *(" ".join(draw.choices(WORDS["cc"].split(), k=draw.randint(1, 900))) for _ in range(120))]
    rows = [(number, text, None) for number, text in enumerate(texts)]
    found = packing.pack_documents(spark.createDataFrame(rows, DOCUMENT)).collect()
    encoder = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    sequences, documents = defaultdict(list), defaultdict(list)
    for row in found:
        sequences[row.sequence_id].append((row.offset, row.length))
        documents[row.doc_id].append(row)
    for doc, text, _ in rows:
        ids, at = [*encoder.encode(text or "", add_special_tokens=False).ids, 2], 0
        for number, row in enumerate(sorted(documents[doc], key=lambda row: row.piece)):
            assert (row.piece, row.start, row.ids_crc32) == (number, at, crc32(np.array(ids[at : at + row.length], "<u4").tobytes()))
            at += row.length
        assert at == len(ids)
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 1024
    assert len(sequences) <= sum(row.length for row in found) / 1024 * 1.05 + 1
    assert packing.pack_documents(spark.createDataFrame([], DOCUMENT)).count() == 0


@pytest.mark.parametrize("count", [1, 400])
def test_nearest_neighbours_against_all_pairs(spark, count):
    draw = np.random.default_rng(4)
    vectors = draw.normal(size=(count, 16)).round(3)
    vectors[count // 2 :: 7] = vectors[0]
    rows = [(number, vector.tolist()) for number, vector in enumerate(vectors)]
    odd = [(5000, None), (5001, [0.0] * 16), (5002, [float("nan")] + [1.0] * 15), (5003, [None] + [1.0] * 15), (None, [1.0] * 16)]
    found = neighbours.nearest(spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>"), F.col("vec_id") % 20 == 0).collect()
    if count == 1:
        assert not found
        return
    hits = total = 0
    for query in range(0, count, 20):
        scores = vectors @ vectors[query]
        best = [number for number in np.lexsort((np.arange(count), -scores.round(9))) if number != query][:20]
        mine = {row.vec_id: row.score for row in found if row.query_id == query}
        assert len(mine) == 20 and all(abs(scores[number] - score) < 1e-9 for number, score in mine.items())
        hits, total = hits + len(mine.keys() & set(best)), total + 20
    assert hits >= 0.9 * total
