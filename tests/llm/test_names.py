"""Tables whose own columns have the names that operators use inside, and odd hosts."""

import random
import time

import pytest
from pyspark.sql import functions as F

from tagtrends.llm import fingerprints, near_duplicates, passages, url_filter

from .rows import documents, prose

NAMES = ["row_key", "_row_key", "cuts", "_cuts", "Row_Key_", "judged", "_judged", "found", "doc", "words", "key", "id"]


def test_columns_of_any_name_stay(spark):
    docs = documents(spark, [prose(1, 80), prose(1, 80), prose(2, 80), None]).withColumns({n: F.lit(n) for n in NAMES})
    kept = near_duplicates.keep_one(docs)
    assert kept.columns == docs.columns and kept.count() == 3
    cut = passages.remove_repeats(docs)
    assert cut.columns == docs.columns and {r[n] for r in cut.collect() for n in NAMES} == set(NAMES)
    pages = docs.withColumn("url", F.concat(F.lit("x://a.org/"), "doc_id"))
    rules = spark.createDataFrame([("org", "/", "block")], "host string, path string, verdict string")
    judged = url_filter.judge(pages, rules)
    assert judged.columns == [*pages.columns, "host", "path", "rule", "verdict"] and judged.where("verdict = 'block'").count() == 4


def test_a_host_of_very_many_labels_takes_little_time(spark):
    urls = spark.createDataFrame([("x://" + "a." * 50_000 + "b.org/",)], "url string")
    rules = spark.createDataFrame([("b.org", "/", "block")], "host string, path string, verdict string")
    start = time.monotonic()
    assert url_filter.judge(urls, rules).first().verdict == "block" and time.monotonic() - start < 20


def test_few_ranges_give_the_same_next_texts(spark, monkeypatch):
    monkeypatch.setattr(fingerprints, "ROWS_PER_RANGE", 1)
    texts = [prose(i, 3) for i in range(90)]
    got = fingerprints.with_next(documents(spark, texts), "doc_id", "text", "after").collect()
    assert {r.doc_id: r.after for r in got} == {i: texts[i - 1] for i in range(90)}


@pytest.mark.parametrize("edited", [False, True])
def test_planted_passages_lose_no_word_of_their_own(spark, edited):
    """500 passages in two texts each: the later text loses the passage and nothing else."""
    r, texts, want = random.Random(8), [], []
    for k in range(500):
        passage = prose(10_000 + k, r.randint(51, 90)).split()
        # words of its own on both sides, since made-up neighbours may be equal by chance
        before, after = f"{prose(20_000 + k, r.randint(0, 60))} left{k}", f"right{k} {prose(30_000 + k, r.randint(0, 60))}"
        texts.append(" ".join([prose(40_000 + k, 30), *passage, prose(50_000 + k, 30)]))
        if edited:
            passage[len(passage) // 2] = "edited"
        texts.append(" ".join([*before.split(), *passage, *after.split()]))
        want.append(" ".join([*before.split(), *after.split()]))
    got = {x.doc_id: x.text for x in passages.remove_repeats(documents(spark, texts)).collect()}
    assert all(got[2 * k] == texts[2 * k] for k in range(500))
    assert [k for k, w in enumerate(want) if got[2 * k + 1] != w] == []
