"""Reading labels out of model replies, including broken ones."""

import pytest

from crowdpulse.operators import labelling as L

CASES = [
    ('[{"id":1,"sentiment":"nEGATIVE"}]', ["Neutral", "Negative"], "parsed"),
    ('```json\n[{"id":1,"sentiment":"nEGATIVE"}]\n```', ["Neutral", "Negative"], "parsed"),
    ('[{"id":0,"sentiment":"Positive"},{"id":0,"sentiment":"Negative"}]', ["Negative", "Neutral"], "parsed"),
    ('[{"id":0,"sentiment":"Positive"},{"id":0}]', ["Neutral", "Neutral"], "parsed"),
    ('[{"id":0,"sentiment":"Positive"},{"id":0,"sentiment":null}]', ["Positive", "Neutral"], "parsed"),
    ('[{"id":"0","sentiment":"Positive"},{"id":2,"sentiment":"Positive"}]', ["Neutral", "Neutral"], "parsed"),
    ('[{"id":1.0,"sentiment":"Positive"},{"id":true,"sentiment":"Negative"}]', ["Neutral", "Negative"], "parsed"),
    ("positive []", ["Neutral", "Neutral"], "parsed"),
    ('[{"id":0,"sentiment":"Positive"},{"id":1', ["Positive", "Positive"], "keyword"),
    ('[{"id":0,"sentiment":"Negative"},7]', ["Negative", "Negative"], "keyword"),
    ('[{"id":0,"sentiment":"Positive"},7,{"id":1,"sentiment":"Negative"}]', ["Positive", "Neutral"], "default"),
    ('[{"id":0,"sentiment":"Positive"}] see [1]', ["Positive", "Positive"], "keyword"),
    ("one positive, one negative", ["Neutral", "Neutral"], "default"),
    ("[{'id':0,'sentiment':'Negative'}]", ["Negative", "Negative"], "keyword"),
    ("no array at all", ["Neutral", "Neutral"], "default"),
]


@pytest.mark.parametrize("response,labels,status", CASES)
def test_parse(spark, response, labels, status):
    df = spark.createDataFrame([(1, "b", 2, response)], "reply_id long, batch_id string, n int, response string")
    rows = sorted(L.parse_responses(df).collect(), key=lambda r: r["slot"])
    assert [r["label"] for r in rows] == labels
    assert {r["parse_status"] for r in rows} == {status}


def test_keyword_substrings(spark):
    df = spark.createDataFrame([(1, "b", 3, "Positively great")], "reply_id long, batch_id string, n int, response string")
    assert L.keyword_fallback(df).first()["batch_label"] == "Positive"


def test_disagreement(spark):
    rows = [
        (1, "a", 2, '[{"id":0,"sentiment":"Positive"},{"id":1,"sentiment":"Negative"}]'),
        (2, "a", 3, '[{"id":0,"sentiment":"Positive"},{"id":1,"sentiment":"Positive"}]'),
        (3, "b", 1, "[]"),
    ]
    df = spark.createDataFrame(rows, "reply_id long, batch_id string, n int, response string")
    got = {(r["batch_id"], r["n_replies"], r["disagreeing_slots"]) for r in L.reply_disagreement(df).collect()}
    assert got == {("a", 2, 2)}
