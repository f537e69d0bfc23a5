"""Line, passage and near-copy removal, and benchmark search, against brute force on rows made up for the test."""

import hashlib
import random
import re

import pytest

from eventweave.llm import contamination, near_copies, passages
from eventweave.llm.words import split_words

DOCUMENT = "doc_id bigint, text string"


def prose(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("abcdefghij") for _ in range(draw.randint(2, 8))) for _ in range(words))


def edited(text: str, edits: int, seed: int) -> str:
    draw = random.Random(seed)
    for _ in range(edits):
        at = draw.randrange(len(text))
        text = text[:at] + draw.choice(["", "x", text[at] + "y"]) + text[at + 1 :]
    return text


def distance(first: str, second: str) -> int:
    row = list(range(len(second) + 1))
    for at, letter in enumerate(first, 1):
        above, row[0] = row[0], at
        for to, other in enumerate(second, 1):
            above, row[to] = row[to], min(row[to] + 1, row[to - 1] + 1, above + (letter != other))
    return row[-1]


def test_passages_of_fifty_bytes_go_from_later_documents(spark):
    shared = [prose(seed, 20) for seed in range(4)]
    texts = [shared[0], prose(10, 30) + shared[0] + "é" + shared[1], None, "", shared[1][:49], shared[1][3:60] + "z" + shared[2], shared[2] * 3, shared[0], "é" * 40, "é" * 30]
    rows = list(enumerate(texts))
    expected, before = {}, set()
    for number, text in rows:
        raw = (text or "").encode()
        strings = [raw[at : at + 50] for at in range(len(raw) - 49)]
        gone = {place for at, part in enumerate(strings) if part in before for place in range(at, at + 50)}
        before.update(strings)
        kept = bytes(byte for place, byte in enumerate(raw) if place not in gone)
        expected[number] = (len(raw), len(gone), sum(place - 1 not in gone for place in gone), hashlib.sha256(kept).hexdigest())
    found = passages.remove_repeated_passages(spark.createDataFrame(rows, DOCUMENT)).collect()
    assert {row.doc_id: (row.n_bytes, row.n_removed, row.n_spans, hashlib.sha256(row.kept).hexdigest()) for row in found} == expected


def test_near_copies_have_the_links_and_classes_of_all_pairs(spark):
    texts = [None, "", "one two", "one two", "!!!"]
    for group in range(6):
        words = prose(group, 150).split()
        for copy in range(7):
            changed = list(words)
            for at in random.Random(copy).sample(range(150), copy // 2):
                changed[at] = "changed"
            texts.append(" ".join(changed))
    sets = []
    for text in texts:
        words = split_words(text)
        sets.append({tuple(words[at : at + 5]) for at in range(max(1, len(words) - 4))} if words else set())
    alike = [[a != b and bool(sets[a]) and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]) for b in range(len(texts))] for a in range(len(texts))]
    label = list(range(len(texts)))
    for _ in texts:
        label = [min([label[a], *(label[b] for b in range(len(texts)) if alike[a][b])]) for a in range(len(texts))]
    found = near_copies.near_copies(spark.createDataFrame(list(enumerate(texts)), DOCUMENT)).collect()
    assert {row.doc_id: (row.class_id, row.n_links) for row in found} == {at: (label[at], sum(alike[at])) for at in range(len(texts))}


def test_one_row_of_each_class_stays_with_repeated_and_missing_ids(spark):
    words = prose(3, 150).split()
    near = " ".join(["changed", *words[1:]])
    texts = [(1, prose(1, 40)), (1, prose(1, 40)), (1, prose(2, 40)), (None, " ".join(words)), (None, near), (None, near), (None, prose(4, 40)), (5, prose(4, 40)), (6, None), (6, None), (7, None)]
    found = near_copies.keep_first_copies(spark.createDataFrame(texts, DOCUMENT)).collect()
    assert sum(row.text in (near, " ".join(words)) for row in found) == 1
    rest = sorted((tuple(row) for row in found if row.doc_id is not None), key=str)
    assert len(found) == len(rest) + 1 and rest == sorted([(1, prose(1, 40)), (1, prose(2, 40)), (5, prose(4, 40)), (6, None), (7, None)], key=str)


def test_contaminated_rows_go_by_their_own_text(spark):
    items = spark.createDataFrame([("a", prose(1, 14))], "item_id string, text string")
    rows = [(None, prose(1, 14)), (None, prose(2, 14)), (1, "x " + prose(1, 14)), (1, prose(3, 14)), (2, None)]
    found = contamination.drop_contaminated(spark.createDataFrame(rows, DOCUMENT), items).collect()
    assert sorted(map(tuple, found), key=str) == sorted([rows[1], rows[3], rows[4]], key=str)


def test_benchmark_windows_are_found_wherever_they_occur(spark):
    items = [("a", prose(1, 14)), ("b", "Two WORDS"), ("c", None), ("d", "..."), ("e", prose(2, 10)), ("a", prose(1, 14))]
    texts = [None, "", prose(3, 30), prose(3, 9) + " " + prose(1, 14), prose(1, 12).upper(), "x two, words two", prose(2, 9), f"{prose(2, 10)} {prose(2, 10)}"]
    word = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    split = lambda text: word.findall(re.sub(rb"[A-Z]", lambda letter: letter[0].lower(), (text or "").encode()))
    expected = {}
    for number, text in enumerate(texts):
        words, hit, owners = split(text), set(), set()
        for item, passage in items:
            parts = split(passage)
            size = min(10, len(parts))
            for start in range(len(parts) - size + 1 if size else 0):
                for at in range(len(words) - size + 1):
                    if words[at : at + size] == parts[start : start + size]:
                        hit.update(range(at, at + size))
                        owners.add(item)
        expected[number] = (len(words), len(hit), sorted(owners))
    found = contamination.find_passages(spark.createDataFrame(list(enumerate(texts)), DOCUMENT), spark.createDataFrame(items, "item_id string, text string")).collect()
    assert {row.doc_id: (row.n_words, sum(span.end - span.start for span in row.spans), row["items"]) for row in found} == expected


@pytest.mark.parametrize("operator", [ passages.remove_repeated_passages, near_copies.near_copies, near_copies.keep_first_copies])
def test_empty_tables_and_columns_named_like_inner_ones(spark, operator):
    schema = DOCUMENT + ", document bigint, cut string, line string, identity string, text_set string, class_id string, row string, n_copies string"
    extra = ("7",) * 7
    rows = [(1, prose(1, 30), 7, *extra), (None, prose(2, 30), 7, *extra), (3, None, 7, *extra)]
    assert operator(spark.createDataFrame([], schema)).count() == 0
    assert operator(spark.createDataFrame(rows, schema)).count() == 3
