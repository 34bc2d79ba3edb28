"""Near-duplicate classes and repeated passages against brute force."""

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tagtrends.llm import near_duplicates, passages
from tagtrends.llm.components import connected

from .rows import SCHEMA, copies_with_a_common_passage, documents, odd_documents, prose


def with_edits(text, seed, edits):
    r, words = random.Random(seed), text.split()
    for _ in range(edits):
        words[r.randrange(len(words))] = "edited"
    return " ".join(words)


def test_components_match_union_find(spark):
    r = random.Random(2)
    links = [(r.randrange(300), r.randrange(300)) for _ in range(220)] + [(i, i + 1) for i in range(400, 460)]
    top = {}

    def find(x):
        while top.setdefault(x, x) != x:
            x = top[x]
        return x

    for a, b in links:
        a, b = find(a), find(b)
        top[max(a, b)] = min(a, b)
    got = {x.node: x.component for x in connected(spark.createDataFrame([*links, (None, 3)], "a long, b long")).collect()}
    assert got == {x: find(x) for a, b in links if a != b for x in (a, b)}


def test_edit_distance_matches_the_full_table():
    r = random.Random(3)
    for _ in range(300):
        a, b = ([r.randrange(4) for _ in range(r.randrange(14))] for _ in "ab")
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            last, row[0] = row[0], i
            for j, y in enumerate(b, 1):
                last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
        assert near_duplicates.edit_distance(a, b, 14) == row[-1]
        assert near_duplicates.edit_distance(a, b, row[-1] - 1) is None
        assert near_duplicates.whole_distance(np.array(a, np.uint64), np.array(b, np.uint64)) == row[-1]


def test_classes_hold_copies_and_near_copies(spark):
    texts = []
    for k in range(12):
        base = prose(k, 200)
        texts += [base, base, *(with_edits(base, k * 100 + i, 3) for i in range(4))]
    texts += [prose(1000 + k, 200) for k in range(20)]
    moved = prose(0, 200).split()
    texts.append(" ".join(moved[100:] + moved[:100]))  # the same words in another order are another text
    got = {r.doc_id: r for r in near_duplicates.classes(documents(spark, texts)).collect()}
    for i in range(len(texts)):
        first = i // 6 * 6 if i < 72 else i
        assert (got[i].class_id, got[i].class_size, got[i].kept) == (first, 6 if i < 72 else 1, i == first)


def test_copies_that_lack_different_parts_join_their_page(spark):
    texts = []
    for k in range(40):
        words = prose(2000 + k, 200).split()
        texts += [" ".join(words), *(" ".join(words[:i] + words[i + 30:]) for i in (0, 45, 90, 135, 170))]
    got = near_duplicates.classes(documents(spark, texts)).collect()
    assert [r.doc_id for r in got if r.class_id != r.doc_id // 6 * 6] == []


def test_texts_that_only_share_a_common_passage_still_find_their_copy(spark):
    texts = copies_with_a_common_passage()
    keys = [set(k) for k in near_duplicates.order_sketches(pa.array(texts, pa.large_string())).to_pylist()]
    got = {r.doc_id: r.class_id for r in near_duplicates.classes(documents(spark, texts)).collect()}
    pairs = [k for k in range(0, 120, 2) if keys[k] & keys[k + 1]]
    assert len(pairs) > 30 and [k for k in pairs if got[k] != got[k + 1]] == []


def test_texts_with_a_long_common_passage_are_linked_as_if_all_were_compared(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "PART", 16)
    r, passage = random.Random(8), prose(1, 150)
    own = [prose(100 + k, 60).split() for k in range(9)]
    texts = [f"{passage} {' '.join(r.choice(own)[:r.randrange(30, 60)])} {prose(200 + k, r.randrange(5, 30))}" for k in range(90)]
    words = [near_duplicates.split_words(pa.array([t], pa.large_string())).hashes for t in texts]
    keys = [set(k) for k in near_duplicates.order_sketches(pa.array(texts, pa.large_string())).to_pylist()]
    top = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if keys[i] & keys[j] and near_duplicates.similarity(words[i], words[j]):
                top = [min(top[i], top[j]) if t in (top[i], top[j]) else t for t in top]
    compared = []
    search = near_duplicates._links_of_the_rest
    monkeypatch.setattr(near_duplicates, "_links_of_the_rest", lambda *a: compared.append(1) or search(*a))
    got = {x.doc_id: x.class_id for x in near_duplicates.classes(documents(spark, texts)).collect()}
    assert compared and 1 < len(set(top)) < len(texts)
    assert [got[i] for i in range(len(texts))] == top


def test_one_row_of_each_class_stays(spark):
    docs = odd_documents(spark)
    kept = near_duplicates.keep_one(docs)
    assert kept.columns == docs.columns
    # one empty text, three made texts and the others that are alone
    assert sorted(kept.select(F.coalesce("text", F.lit(""))).toPandas().iloc[:, 0]) == sorted(
        {r.text or "" for r in docs.collect()})
    assert near_duplicates.keep_one(spark.createDataFrame([], SCHEMA)).count() == 0


def test_every_shared_passage_is_cut_but_once(spark):
    shared = [prose(500 + k, 50 + 9 * k) for k in range(12)]
    texts, clean = [], [prose(900 + k, 150) for k in range(10)]
    for k, s in enumerate(shared):
        for copy in range(3):
            texts.append(f"{prose(k * 10 + copy, 40)} {s}\n{prose(k * 10 + copy + 5000, 33)}")
    phrase = prose(77, 20)  # too short to be a passage
    texts += [f"{t} {phrase}" for t in clean]
    got = {r.doc_id: r.text for r in passages.remove_repeats(documents(spark, texts)).collect()}
    for k, s in enumerate(shared):
        assert [s in got[3 * k + copy] for copy in range(3)] == [True, False, False]
        assert got[3 * k + 1] == f"{prose(k * 10 + 1, 40)} {prose(k * 10 + 5001, 33)}"
    assert [got[36 + k] for k in range(10)] == texts[36:]


def test_edited_and_inner_repeats(spark):
    base = prose(1, 120)
    inner = f"{base} {prose(2, 30)} {base}"
    rows = passages.repeats(documents(spark, [base, with_edits(base, 5, 1), inner])).collect()
    spans = {(r.doc_id, r.start) for r in rows}
    assert (2, 0) in spans and (2, 150) in spans and any(d == 1 for d, _ in spans)
    assert {r.first_id for r in rows} == {0} and len({r.passage for r in rows}) == 1


def test_odd_rows_keep_their_other_columns(spark):
    docs = odd_documents(spark).withColumn("start", F.lit(1)).withColumn("keys", F.lit("own"))
    out = passages.remove_repeats(docs)
    assert out.columns == docs.columns and out.count() == docs.count()
    assert out.where("text is null").count() == 2
    assert passages.remove_repeats(spark.createDataFrame([], SCHEMA)).count() == 0


def spans(spark, texts):
    return {(r.doc_id, r.first_id, r.start, r.end) for r in passages.repeats(documents(spark, texts)).collect()}


def test_common_passages_join_small_gaps(spark):
    a = [f"word{i}" for i in range(200)]
    b = [*a[:100], "edited", *a[101:]]
    assert spans(spark, [" ".join(a), " ".join(b)]) == {(1, 0, 0, 200)}
    b[::20] = ["edited"] * 10
    assert spans(spark, [" ".join(a), " ".join(b)]) == set()


def test_texts_that_quote_parts_do_not_hide_a_common_passage(spark):
    words = prose(1, 60).split()
    texts = [" ".join([*words[:45], prose(2, 40)]), " ".join([prose(3, 40), *words[-45:]]),
             f"{prose(4, 40)} {' '.join(words)}", f"{prose(5, 40)} {' '.join(words)} {prose(6, 9)}"]
    assert spans(spark, texts) == {(3, 2, 40, 100)}


def test_a_passage_is_found_among_many_texts_that_quote_a_part_of_it(spark):
    quote = prose(31, 40).split()
    texts = [f"{prose(7000 + k, 30)} {' '.join(quote)} {prose(8000 + k, 30)}" for k in range(150)]
    want = set()
    for k in range(12):  # pairs that go on alike after the quote: as it is, or with a word changed, added or left out
        rest = prose(9000 + k, 25).split()
        other = [rest, [*rest[:4], "edited", *rest[5:]], [*rest[:4], "edited", *rest[4:]], [*rest[:4], *rest[5:]]][k % 4]
        for words in (rest, other):
            texts.insert(20 + 9 * k, " ".join([prose(9100 + len(texts), 30), *quote, *words, prose(9500 + len(texts), 30)]))
    for i, text in enumerate(texts):
        for k in range(12):
            if " ".join(prose(9000 + k, 25).split()[-15:]) in text:
                want.add((k, i))
    later = {max(i for k, i in want if k == n) for n in range(12)}
    assert len(want) == 24 and {doc for doc, *_ in spans(spark, texts)} == later


def test_texts_that_share_less_than_half_a_paragraph_are_not_looked_up_word_by_word(spark, monkeypatch):
    stored, store = [], passages.store
    monkeypatch.setattr(passages, "store", lambda df: stored.append(store(df)) or stored[-1])
    assert spans(spark, [f"{prose(7000 + k, 40)} {prose(31, 22)} {prose(8000 + k, 40)}" for k in range(20)]) == set()
    assert any("rank" in t.columns and "words" in t.columns and t.count() >= 20 for t in stored)
    assert [t.count() for t in stored if "outline" in t.columns] == [0, 0]


def test_a_passage_with_an_inserted_word_is_one_passage(spark):
    words = prose(11, 80).split()
    texts = [f"{prose(12, 40)} {' '.join(words)} {prose(13, 40)}",
             " ".join([prose(14, 40), *words[:40], "inserted", *words[40:], prose(15, 40)])]
    assert spans(spark, texts) == {(1, 0, 40, 121)}


def test_a_sentence_said_over_and_over_stays_once(spark):
    text = " ".join([prose(21, 40), *[prose(22, 30)] * 20, prose(23, 40)])
    assert spans(spark, [text]) == {(0, 0, 70, 640)}


def test_every_short_passage_with_one_edit_is_found(spark):
    texts = []
    for k in range(200):
        passage = prose(3000 + k, 52 + k % 9)
        texts += [f"{prose(4000 + k, 40)} {passage}", f"{prose(5000 + k, 40)} {with_edits(passage, k, 1)} {prose(6000 + k, 9)}"]
    assert {doc for doc, *_ in spans(spark, texts)} == set(range(1, 400, 2))
