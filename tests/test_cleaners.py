"""The three hashtag cleaners token by token, and tokenisation rules."""

import pytest
from pyspark.sql import functions as F

from tagtrends.functions.hashtags import clean_hashtag, post_token_array, rejection_reason
from tagtrends.operators.posts import keyword_posts, post_hashtags, post_tokens

# token: (standard, fused, lenient); None means the profile drops it.
TOKENS = {
    "#COVID19": ("#covid19", "#covid19", "#covid19"),
    "#Coronavirus": ("#covid19", "#covid19", "#covid19"),
    "#covidー19": ("#covid19", "#covid19", "#covid19"),
    "#COVID19,": ("#covid19", "#COVID19", "#covid19"),
    "#coronavirus.": ("#covid19", "#coronavirus", "#covid19"),
    "#covid-": ("#covid19", "#covid", "#covid19"),
    "covid19-virus": (None, None, None),
    "#StayHome": ("#StayHome", "#StayHome", "#StayHome"),
    "#stayhome": ("#stayhome", "#stayhome", "#stayhome"),
    "#StayHome!": ("#StayHome", "#StayHome", "#StayHome"),
    "#wow!!": ("#wow!", "#wow!", "#wow!"),
    "#support": (None, None, "#support"),
    "#support.": ("#support", "#support", "#support"),
    "#newsRT": (None, None, "#newsRT"),
    "#breaking": (None, None, None),
    "#BREAKING": (None, None, "#BREAKING"),
    "#BREAKING:": ("#BREAKING", "#BREAKING", "#BREAKING"),
    "#lockd…": (None, None, None),
    "#a@b": (None, None, None),
    "#": (None, None, None),
    "#.": ("#", "#", "#"),
    "(#masks)": (None, None, None),
    "#masks)": ("#masks", "#masks", "#masks"),
    "#Ohio's": ("#Ohio's", "#Ohio's", "#Ohio's"),
    "#a#b": ("#a#b", "#a#b", "#a#b"),
    "plain": (None, None, None),
    "#Watch": (None, None, "#Watch"),
    "#tag\r": ("#tag\r", "#tag\r", "#tag\r"),
    "#x.\r": ("#x.\r", "#x.\r", "#x.\r"),
}


@pytest.mark.parametrize("profile_index,profile", list(enumerate(["standard", "fused", "lenient"])))
def test_token_table(spark, profile_index, profile):
    df = spark.createDataFrame([(k,) for k in TOKENS], "token string")
    got = {r.token: r.tag for r in df.select(
        "token", clean_hashtag(F.col("token"), profile).alias("tag")).collect()}
    want = {k: v[profile_index] for k, v in TOKENS.items()}
    assert got == want


def test_rejection_reasons_follow_test_order(spark):
    rows = [("#",), ("#…@",), ("#a@brt",), ("#airport",), ("#WATCH",), ("#fine",)]
    df = spark.createDataFrame(rows, "token string")
    got = [r.reason for r in df.select(rejection_reason(F.col("token")).alias("reason")).collect()]
    assert got == ["too_short", "ellipsis", "mention", "rt_suffix", "stop_word", None]


def test_split_keeps_empty_tokens_and_does_not_split_tabs(spark):
    # Made-up post texts for the test, including a tab and a no-break space.
    df = spark.createDataFrame([("a  b",), ("x\ty z",), ("",), ("one\r\ntwo",)], "text string")
    got = [r.t for r in df.select(post_token_array("text").alias("t")).collect()]
    assert got == [["a", "", "b"], ["x\ty z"], [""], ["one", "", "two"]]


def _posts(spark, rows):
    return spark.createDataFrame(rows, "post_id long, ts timestamp, user_id long, lang string, "
                                       "lat double, lon double, text string")


def test_newline_between_tags_gives_two_tags_and_copies_count_once(spark):
    import datetime as dt
    ts = dt.datetime(2020, 4, 10)
    # Made-up posts: post 1 is delivered twice; post 2 has null text.
    rows = [(1, ts, 7, "en", 1.0, 1.0, "#one\n#two #one"), (1, ts, 7, "en", 1.0, 1.0,
                                                             "#one\n#two #one"),
            (2, ts, 8, "en", None, None, None)]
    tags = post_hashtags(_posts(spark, rows)).orderBy("pos").collect()
    assert [(r.post_id, r.pos, r.hashtag) for r in tags] == [(1, 0, "#one"), (1, 1, "#two"),
                                                             (1, 2, "#one")]
    toks = post_tokens(_posts(spark, rows)).collect()
    assert len(toks) == 3


def test_keyword_match_is_whole_token(spark):
    import datetime as dt
    ts = dt.datetime(2020, 4, 10)
    texts = ["#COVID19,", "#covid19s", "xcovid19", "covid19-virus", "see #Coronavirus!", "nothing"]
    rows = [(i, ts, 1, "en", None, None, x) for i, x in enumerate(texts)]
    got = sorted(r.post_id for r in keyword_posts(_posts(spark, rows)).collect())
    assert got == [0, 3, 4]
