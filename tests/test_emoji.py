"""Emoji detection, lexicon labels and the boost on hand-made rows."""

import pytest
from pyspark.sql import functions as F

from crowdpulse.functions.emoji import lexicon_map
from crowdpulse.operators import labelling as L

# A small lexicon: (emoji, pos, neg, neu).
LEXICON = [
    ("😂", 0.88, 0.02, 0.10),
    ("😍", 0.95, 0.01, 0.04),
    ("🤓", 0.65, 0.05, 0.30),
    ("❤", 0.95, 0.01, 0.04),
    ("🖤", 0.55, 0.25, 0.20),
    ("👍", 0.90, 0.02, 0.08),
    ("🔥", 0.80, 0.05, 0.15),
    ("🤔", 0.15, 0.15, 0.70),
    ("😏", 0.35, 0.30, 0.35),
    ("😭", 0.05, 0.90, 0.05),
    ("🤦", 0.05, 0.80, 0.15),
    ("👻", 0.35, 0.35, 0.30),
]


@pytest.fixture(scope="module")
def lex(spark):
    return lexicon_map(spark.createDataFrame(LEXICON, "emoji string, pos double, neg double, neu double"))


EMOJI_ONLY_CASES = [
    ("😍", 1, "Positive", 0.95),
    ("😂😂😭", 3, "Positive", 0.6033),
    ("👍\U0001F3FD", 1, "Positive", 0.9),
    ("🤦‍♂️", 2, "Negative", 0.565),
    ("❤️‍🔥", 2, "Positive", 0.875),
    ("🇹🇳", 1, "Neutral", 0.34),
    ("😏", 1, "Positive", 0.35),
    ("👻", 1, "Positive", 0.35),
    ("© 😍", 1, "Positive", 0.95),
]


@pytest.mark.parametrize("text,n_clusters,label,confidence", EMOJI_ONLY_CASES)
def test_emoji_only_label(spark, lex, text, n_clusters, label, confidence):
    df = spark.createDataFrame([(text,)], "comment string")
    flagged = L.emoji_clusters(L.flag_emoji_only(df)).first()
    assert flagged["is_emoji_only"] is True
    assert len(flagged["clusters"]) == n_clusters
    row = L.classify_emoji(df, lex).first()
    assert (row["predicted_sentiment"], row["confidence"], row["prediction_source"]) == (label, confidence, "emoji_lexicon")


@pytest.mark.parametrize("text", ["😍!", "😍 ", "1️⃣", "©", "️", "ok 😍", None, "", "   "])
def test_not_emoji_only(spark, text):
    df = spark.createDataFrame([(text,)], "comment string")
    assert L.flag_emoji_only(df).first()["is_emoji_only"] is False


def test_routes(spark):
    rows = [("😍",), ("  \t",), (None,), ("​",), ("bravo",), ("",)]
    got = [(r["route"], r["predicted_sentiment"], r["confidence"], r["prediction_source"])
           for r in L.route_comments(spark.createDataFrame(rows, "comment string")).collect()]
    assert got == [
        ("emoji", None, None, None),
        ("blank", "Neutral", 0.0, "empty"),
        ("blank", "Neutral", 0.0, "empty"),
        ("model", None, None, None),
        ("model", None, None, None),
        ("blank", "Neutral", 0.0, "empty"),
    ]


BOOST_CASES = [
    ("ok 😍", "Neutral", "Positive", 0.95, "hf_llm_batch+emoji_override"),
    ("ok 🤓", "Neutral", "Positive", 0.65, "hf_llm_batch+emoji_override"),
    ("ok 🤦‍♂️", "Neutral", "Negative", 0.8, "hf_llm_batch+emoji_override"),
    ("ok 🖤", "Neutral", "Neutral", 1.0, "hf_llm_batch"),
    ("ok 🤔", "Neutral", "Neutral", 0.85, "hf_llm_batch"),
    ("ok 🇹🇳", "Neutral", "Neutral", 1.0, "hf_llm_batch"),
    ("bravo 😍", "Positive", "Positive", 0.975, "hf_llm_batch"),
    ("nul 😍", "Negative", "Negative", 1.0, "hf_llm_batch"),
]


@pytest.mark.parametrize("text,model,label,confidence,source", BOOST_CASES)
def test_boost(spark, lex, text, model, label, confidence, source):
    df = spark.createDataFrame([(text, model, 1.0, "hf_llm_batch")],
                               "comment string, predicted_sentiment string, confidence double, prediction_source string")
    row = L.emoji_boost(df, lex).first()
    assert (row["predicted_sentiment"], row["confidence"], row["prediction_source"]) == (label, confidence, source)


def test_known_scores_skip_unknown(spark, lex):
    df = spark.createDataFrame([("🇹🇳 😍 🤦‍♂",), ("no emoji",)], "comment string")
    rows = L.emoji_scores(df, lex).collect()
    assert rows[0]["n_known"] == 2 and rows[0]["emoji_label"] == "Positive"
    assert rows[0]["pos"] == pytest.approx((0.95 + 0.05) / 2)
    assert rows[1]["n_known"] == 0 and rows[1]["emoji_label"] is None and rows[1]["pos"] is None


def test_mean_is_summed_in_text_order(spark):
    # 29 copies of 0.65 summed left to right fall just below 0.65, so Neutral wins the tie-break.
    lex = lexicon_map(spark.createDataFrame([("🤓", 0.65, 0.05, 0.30)], "emoji string, pos double, neg double, neu double"))
    df = spark.createDataFrame([("🤓" * 29,)], "comment string")
    total = 0.0
    for _ in range(29):
        total += 0.65
    row = L.classify_emoji(df, lex).first()
    assert row["confidence"] == round(total / 29, 4)


def test_lexicon_size_is_checked(spark):
    big = spark.range(30).select(F.col("id").cast("string").alias("emoji"), F.lit(0.3).alias("pos"),
                                 F.lit(0.3).alias("neg"), F.lit(0.4).alias("neu"))
    with pytest.raises(ValueError):
        lexicon_map(big, max_entries=10)
