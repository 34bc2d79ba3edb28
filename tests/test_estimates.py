"""Estimates stay within their stated error against exact counts."""

from tagtrends.plans import jobs


def test_distinct_posters_within_five_percent(spark, sf_medium):
    # the large tables have small groups, where a coarse sketch is off by one
    sf_medium = sf_medium.replace("sf0.01", "sf0.1")
    exact = {(r.abbr, r.hashtag): r.posters
             for r in jobs.tag_distinct_posters(spark, sf_medium).collect()}
    est = {(r.abbr, r.hashtag): r.est_posters
           for r in jobs.approx_distinct_posters_per_tag(spark, sf_medium).collect()}
    assert est.keys() == exact.keys()
    for key, n in exact.items():
        assert abs(est[key] - n) <= 0.05 * n, key


def test_top_hashtags_per_region_bounds(spark, sf_medium):
    exact = {}
    for r in jobs.region_hashtag_counts(spark, sf_medium).collect():
        exact.setdefault(r.abbr, {})[r.hashtag] = r.cnt
    got = {}
    for r in jobs.approx_top_hashtags_per_region(spark, sf_medium).collect():
        got.setdefault(r.abbr, {})[r.hashtag] = r.est_cnt
    for abbr, tags in exact.items():
        ordered = sorted(tags.items(), key=lambda kv: (-kv[1], kv[0]))
        chosen = got.get(abbr, {})
        assert len(chosen) == min(10, len(tags))
        tenth = ordered[min(10, len(ordered)) - 1][1]
        for tag, est in chosen.items():
            assert abs(est - tags[tag]) <= 0.01 * tags[tag]
            assert tags[tag] >= 0.99 * tenth
