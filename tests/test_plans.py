"""Physical plans keep the work in the JVM and use the intended strategies."""

import pytest

from tagtrends.plans import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas",
                "FlatMapGroupsInPandas")


@pytest.mark.parametrize("name", ["regional_subtopics", "region_hashtag_counts",
                                  "hashtag_counts_global", "tag_cooccurrence_pairs",
                                  "regional_report", "batch_top10_fused", "decode_feed_messages",
                                  "example_posts_per_region", "tag_distinct_posters"])
def test_no_python_evaluation(spark, sf_small, name):
    plan = _plan(getattr(jobs, name)(spark, sf_small))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_flagship_plan(spark, sf_small):
    df = jobs.regional_subtopics(spark, sf_small)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "NestedLoop" not in plan
    assert "WindowGroupLimit" in plan
    scan = df._jdf.queryExecution().sparkPlan().toString()
    assert "EqualTo(lang,en)" in scan.replace(" ", "")
    assert "ReadSchema: struct<post_id:bigint,lang:string,lat:double,lon:double,text:string>" in scan


def test_top10_is_take_ordered(spark, sf_small):
    plan = _plan(jobs.batch_top10_standard(spark, sf_small))
    assert "TakeOrderedAndProject" in plan
