"""Odd rows that several operators must take: large ids beside NULL ones, very long texts without breaks, wrapped pages."""

from collections import Counter
from zlib import crc32

import numpy as np
import pytest

from eventweave.llm import contamination, language, near_copies, packing, pages, toxicity

DOCUMENT = "doc_id bigint, text string"
LARGE = 2**60 + 1


def _models():
    words = ["alpha beta gamma delta", "uno dos tres cuatro"]
    return language.fit_identifier({"aa": [words[0]] * 5, "bb": [words[1]] * 5}), toxicity.fit_tagger(["bad awful x"] * 5, [words[0]] * 20)


def test_large_ids_stay_exact_beside_missing_ones(spark):
    documents = spark.createDataFrame([(None, "alpha beta"), (LARGE, "gamma delta"), (LARGE + 1, None)], DOCUMENT).coalesce(1)
    items = spark.createDataFrame([("a", "alpha beta")], "item_id string, text string")
    identifier, tagger = _models()
    results = [
        language.identify(documents, identifier), toxicity.tag_toxic(documents, tagger), contamination.find_passages(documents, items),
        packing.pack_documents(documents), near_copies.near_copies(documents),
    ]
    for result in results:
        assert {row["doc_id"] for row in result.collect()} == {None, LARGE, LARGE + 1}
    crawled = spark.createDataFrame([(None, "http://a/", "<p>x</p>"), (LARGE, "http://a/", "<p>y</p>")], "page_id bigint, url string, html string").coalesce(1)
    assert {row["page_id"] for row in pages.extract_text(crawled).collect()} == {None, LARGE}


def test_number_signs_are_no_letters_and_long_words_are_read_whole(spark):
    identifier = language.fit_identifier({"aa": ["漢字仮名交文" * 40] * 5, "bb": ["한국어문장입니다" * 40] * 5})
    documents = spark.createDataFrame([(1, "5² + 3½"), (2, "Ⅷ 12"), (3, "한" + "漢字仮名交文" * 30), (4, "漢" + "한국어문장입니다" * 5000)], DOCUMENT)
    assert {row.doc_id: row.lang_pred for row in language.identify(documents, identifier).collect()} == {1: "und", 2: "und", 3: "aa", 4: "bb"}


def test_a_very_long_run_of_blanks_is_packed(spark):
    text = "a" + " " * 1_000_000 + "b"
    found = packing.tokenized_pieces(spark.createDataFrame([(1, text)], DOCUMENT)).orderBy("piece").collect()
    from tokenizers import Tokenizer
    import os

    ids = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY_FILE)).encode(text, add_special_tokens=False).ids
    ids = np.array([*ids, packing.END_OF_DOCUMENT], "<u4")
    assert [row.ids_crc32 for row in found] == [crc32(ids[row.start : row.start + row.length].tobytes()) for row in found]
    assert sum(row.length for row in found) == len(ids)


@pytest.mark.parametrize(
    "html,text",
    [
        ("<body><form id='f'><nav>menu</nav><div><h1>Title</h1><p>Text</p></div></form></body>", "Title\n\nText"),
        ("<form><main><p>Text</p><form><label>Mail</label></form></main><p>Log in</p></form>", "Text"),
        ("<p>Text</p><form><label>Mail</label></form>", "Text"),
    ],
)
def test_pages_inside_a_form_keep_their_text(html, text):
    assert "\n\n".join(block for block, _ in pages.parse(html)) == text


def test_benchmark_of_several_blocks_gives_each_row_its_result(spark, monkeypatch):
    documents = spark.createDataFrame([(1, "alpha beta x"), (1, "alpha beta x"), (1, "gamma delta"), (None, "alpha beta"), (None, "none")], DOCUMENT)
    items = spark.createDataFrame([(f"i{number}", text) for number, text in enumerate(["alpha beta", "gamma delta", "beta x", "other"])], "item_id string, text string")

    def found():
        return Counter((row.doc_id, row.n_words, tuple((span.start, span.end) for span in row.spans), tuple(row["items"])) for row in contamination.find_passages(documents, items).collect())

    whole = found()
    assert sum(whole.values()) == 5
    monkeypatch.setattr(contamination, "MAX_PATTERN_BYTES", 12)
    assert found() == whole
