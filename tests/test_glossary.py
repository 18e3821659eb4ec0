"""Glossary labeller: rules on hand-made text, and agreement with the offline model backend."""

import pytest
from pyspark.sql import functions as F

from crowdpulse.operators import labelling as L
from crowdpulse.operators.inference import glossary_label_text
from tests.conftest import data_dir

# A made-up glossary for the rules: one- and two-word terms and a negator.
TERMS = [("bahi", 1), ("khayeb", -1), ("normal", 0), ("mouch", -2), ("ya3tik saha", 1), ("saha", -1)]

CASES = [
    ("bahi barcha", "Positive", 1.0),
    ("khayeb", "Negative", 1.0),
    ("mouch bahi", "Negative", 1.0),
    ("mouch walou bahi", "Positive", 1.0),
    ("ya3tik saha", "Positive", 1.0),
    ("saha", "Negative", 1.0),
    ("bahi khayeb", "Neutral", 0.0),
    ("bahi khayeb normal", "Neutral", 1 / 3),
    ("BAHI, bahi! khayeb", "Positive", 2 / 3),
    ("walou", "Neutral", 0.0),
    ("", "Neutral", 0.0),
    (None, "Neutral", 0.0),
]


@pytest.fixture(scope="module")
def terms(spark):
    return spark.createDataFrame(TERMS, "term string, polarity int")


def test_rules(spark, terms):
    comments = spark.createDataFrame([(i, text) for i, (text, _, _) in enumerate(CASES)], "id int, comment string")
    rows = {r["id"]: r for r in L.glossary_sentiment(comments, terms).collect()}
    for i, (text, label, confidence) in enumerate(CASES):
        assert (text, rows[i]["predicted_sentiment"]) == (text, label)
        assert rows[i]["confidence"] == pytest.approx(confidence)
        assert glossary_label_text(text, dict(TERMS)) == label


def test_spark_labeller_agrees_with_backend_on_real_text(spark):
    base = data_dir("sf0.01")
    glossary = spark.read.parquet(f"{base}/glossary.parquet")
    plain = {r["term"]: r["polarity"] for r in glossary.collect()}
    comments = spark.read.parquet(f"{base}/youtube_comments.parquet").where(F.col("comment").isNotNull())
    rows = L.glossary_sentiment(comments.select("comment"), glossary).collect()
    mismatches = [r["comment"] for r in rows if glossary_label_text(r["comment"], plain) != r["predicted_sentiment"]]
    assert not mismatches[:5]


def test_large_glossaries_are_joined(spark, terms):
    more = spark.range(300_000).selectExpr("concat('made up ', id) term", "cast(1 as int) polarity")
    texts = [("behi barcha",), ("behi barcha",), ("nothing here",), (None,)]
    comments = spark.createDataFrame(texts, "comment string")
    small = L.glossary_sentiment(comments, terms)
    large = L.glossary_sentiment(comments, terms.unionByName(more))
    assert sorted(map(str, large.collect())) == sorted(map(str, small.collect()))
    assert "ya3tik" not in large._jdf.queryExecution().optimizedPlan().toString()
