"""Languages, quality, leaks, fingerprints, URL verdicts, shards and the pipeline."""

import random
from hashlib import sha256
from zlib import crc32

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tagtrends.llm import decontamination, fingerprints, language, quality, queries, shards, url_filter

from .rows import SCHEMA, copies_with_a_common_passage, documents, odd_documents, prose


def test_languages_of_held_out_documents(spark, sf_medium):
    got = queries.document_languages(spark, sf_medium).join(queries.table(spark, sf_medium, "documents"), "doc_id")
    held = got.where("held_out").select("lang", "lang_pred", "score").collect()
    assert sum(r.lang == r.lang_pred for r in held) >= 0.97 * len(held) > 100
    assert all(0 <= r.score <= 1 for r in held)


def test_texts_without_letters_have_no_language(spark):
    known = language.learn_prototypes(documents(spark, [prose(1, 50), None, "12"]))
    got = language.identify(odd_documents(spark).withColumn("score", F.lit("x")), known).collect()
    assert {r.doc_id for r in got if r.lang_pred == "und" and r.score == 0} == {None, 1, 2, 3, 4}
    nothing = language.learn_prototypes(spark.createDataFrame([], SCHEMA))
    assert {r.lang_pred for r in language.identify(odd_documents(spark), nothing).collect()} == {"und"}


def test_quality_of_held_out_documents(spark, sf_medium):
    rows = queries.document_quality(spark, sf_medium).where("held_out").join(
        queries.table(spark, sf_medium, "labels"), "doc_id").collect()
    good, bad = ([r.score for r in rows if r.quality == q] for q in (1, 0))
    assert sum(g > b for g in good for b in bad) >= 0.95 * len(good) * len(bad) > 0
    assert all(r.predicted == (r.score >= 0.3) for r in rows)


def test_quality_without_labels_and_odd_rows(spark):
    docs = odd_documents(spark)
    forest = quality.train(docs, spark.createDataFrame([(None, 1), (6, None)], "doc_id long, quality int"))
    assert {r.score for r in quality.score(docs, forest).collect()} == {0.5}
    forest = quality.train(docs, spark.createDataFrame([(6, 1), (6, 0), (2, 0)], "doc_id long, quality int"))
    assert quality.score(docs, forest).count() == docs.count()


def test_nearest_end_matches_the_full_table():
    r = random.Random(5)
    for _ in range(300):
        item, text = ("".join(r.choice("abc") for _ in range(n)) for n in (r.randint(1, 12), r.randrange(30)))
        row = list(range(len(item) + 1))
        best = row[-1]
        for c in text:
            last = 0
            for j, x in enumerate(item, 1):
                last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != c))
            best = min(best, row[-1])
        assert decontamination.nearest_end(item, text)[0] == best


def test_items_are_found_with_edits(spark, monkeypatch):
    r, items = random.Random(6), [prose(300 + k, 40) for k in range(20)]
    texts = []
    for k, item in enumerate(items):
        letters = list(item)
        for _ in range(len(item) // decontamination.CHARS_PER_EDIT if k % 2 else 0):
            i = r.randrange(len(letters))
            letters[i:i + 1] = r.choice(["", "x", letters[i] + "q"])
        texts.append(f"{prose(k, 50)}\n{''.join(letters).upper()}  {prose(k + 50, 50)}")
    texts += [prose(k + 700, 140) for k in range(20)]
    table = spark.createDataFrame([*enumerate(items), (98, None), (99, " ")], "item_id long, text string")
    got = {d.doc_id: [x.item_id for x in d.leaks] for d in decontamination.find_items(documents(spark, texts), table).collect()}
    assert got == {i: [i] if i < 20 else [] for i in range(40)}
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 2_000)  # several blocks
    again = decontamination.find_items(documents(spark, texts), table)
    assert again.columns == [*documents(spark, []).columns, "leaks"]
    assert {d.doc_id: [x.item_id for x in d.leaks] for d in again.collect()} == got
    assert decontamination.find_items(odd_documents(spark), table.limit(0)).where("size(leaks) > 0").count() == 0


def test_next_texts_and_fingerprints(spark, monkeypatch):
    monkeypatch.setattr(fingerprints, "ROWS_PER_RANGE", 7)
    texts = [prose(i, i % 90) for i in range(100)] + [None, ""]
    rows = fingerprints.with_next(documents(spark, texts).repartition(5), "doc_id", "text", "after").collect()
    assert {r.doc_id: r.after for r in rows} == {i: texts[i - 1] or "" for i in range(len(texts))} and len(rows) == 102
    alone = fingerprints.with_next(documents(spark, ["x"]), "doc_id", "text", "after").first()
    assert alone.after == "x"
    odd = fingerprints.with_next(odd_documents(spark), "doc_id", "text", "after")
    assert odd.count() == 12 and odd.where("after is null").count() == 0
    assert fingerprints.with_next(spark.createDataFrame([], SCHEMA), "doc_id", "text", "after").count() == 0


def test_fingerprint_estimates(spark):
    a, b = prose(1, 4000), prose(2, 1000)
    row = spark.createDataFrame([(a, f"{a} {b}", b)], "a string, both string, b string").select(
        *(fingerprints.sketch(c).alias(c) for c in ("a", "both", "b"))).select(
        fingerprints.resemblance(F.col("a"), F.col("both")), fingerprints.containment(F.col("b"), F.col("both")),
        fingerprints.resemblance(F.col("a"), F.col("b")), (F.size(F.array_except(F.array_union("a", "b"), "both")) == 0)).first()
    assert abs(row[0] - 0.8) < 0.06 and row[1] > 0.98 and row[2] < 0.02 and row[3]


def test_fingerprint_job_on_small_tables(spark, sf_small):
    docs = {r.doc_id: r.text or "" for r in queries.table(spark, sf_small, "documents").collect()}
    ids = sorted(docs, reverse=True)
    after = dict(zip(ids, ids[1:] + ids[:1]))
    for r in queries.document_fingerprints(spark, sf_small).collect():
        text, half = docs[r.doc_id], len(docs[r.doc_id]) // 2
        edited = text[:len(text) - half] + docs[after[r.doc_id]][:half]
        assert (r.n_chars, r.edited_sha256) == (len(text), sha256(edited.encode()).hexdigest())


def test_url_verdicts_match_a_plain_search(spark, sf_medium):
    urls = [r.url for r in queries.table(spark, sf_medium, "pages").collect()] + [
        None, "", "no scheme", "http://", "HTTP://Example.ORG/es/x?y", "x://sub.example.org/en/12#a", "x://example.org",
        "x://org/", "x://notorg/", "x://a.com/fr/", "x://a.com/de/?://", "x://com?/fr/", "a://b.com\n/fr/", "x://..org/"]
    rules = spark.createDataFrame(queries.URL_RULES, "host string, path string, verdict string")
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls)], "page_id long, url string, Rule string")
    got = url_filter.judge(pages, rules).collect()
    assert len(got) == len(urls)
    for r in got:
        rest = (r.url or "").partition("://")[2]
        cut = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
        host, tail = rest[:cut].lower(), rest[cut:]
        path = tail[:min([tail.find(c) for c in "?#" if c in tail], default=len(tail))]
        fits = [(len(h + p), h + p, v) for h, p, v in queries.URL_RULES
                if (host == h or host.endswith("." + h)) and path.startswith(p)]
        _, rule, verdict = max(fits, default=(0, None, "allow"))
        assert (r.host, r.path, r.rule, r.verdict) == (host, path, rule, verdict)
    assert {r.verdict for r in url_filter.judge(pages, rules.limit(0), default="block").collect()} == {"block"}


def test_the_filter_passes_every_listed_key_and_few_others(spark):
    keys = spark.range(20_000).selectExpr("concat('k', id) as key")
    table = url_filter.build_filter(keys.where("key < 'k5'"))
    passed = keys.where(url_filter.may_be_listed(spark, F.col("key"), table))
    assert passed.where("key < 'k5'").count() == keys.where("key < 'k5'").count()
    assert passed.where("key >= 'k5'").count() < 100


def test_shards(spark, sf_medium):
    rows = queries.document_shards(spark, sf_medium).collect()
    texts = {r.doc_id: (r.text or "").encode() for r in queries.table(spark, sf_medium, "documents").collect()}
    slots = {}
    for r in rows:
        assert r.size == len(texts[r.doc_id]) + 16 and r.text_crc32 == crc32(texts[r.doc_id])
        assert r.grown_shard in (r.shard, 40) and 0 <= r.shard < 40
        slots.setdefault(r.shard, []).append(r.slot)
    assert len(rows) == len(texts) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert 0 < sum(r.grown_shard == 40 for r in rows) < 0.06 * len(rows)


def test_shards_follow_weights_and_take_odd_rows(spark):
    dealt = spark.range(20_000).select(shards.shard_of(F.col("id"), [1, 3]).alias("s")).where("s = 1").count()
    assert abs(dealt - 15_000) < 300
    out = shards.assign_shards(odd_documents(spark), [1.0, 1.0]).collect()
    assert len(out) == 12 and len({(r.shard, r.slot) for r in out}) == 12
    assert shards.assign_shards(spark.createDataFrame([], SCHEMA), [1.0]).count() == 0


@pytest.mark.parametrize("odd", [False, True])
def test_pipeline_stages_keep_the_columns(spark, sf_small, odd):
    docs = odd_documents(spark) if odd else queries.table(spark, sf_small, "documents")
    rows = docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, sf_small)
        assert out.dtypes == docs.dtypes and out.count() <= rows
    assert "token_ids" in corpus_pipeline.STAGES[-1][1](spark, docs, sf_small).columns


def test_pipeline_drops_copies_that_share_a_common_passage_with_many(spark):
    docs = documents(spark, copies_with_a_common_passage())
    assert corpus_pipeline.one_of_each(spark, docs, "").count() < 90


def test_pipeline_takes_an_empty_table(spark, sf_small):
    docs = spark.createDataFrame([], SCHEMA)
    assert [stage(spark, docs, sf_small).count() for _, stage in corpus_pipeline.STAGES] == [0] * 5
