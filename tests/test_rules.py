"""Single rules on hand-made rows, with results written by hand."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from crowdpulse.functions.emoji import lexicon_map
from crowdpulse.operators import audience as A
from crowdpulse.operators import collection as K
from crowdpulse.operators import labelling as L
from crowdpulse.operators import scoring as S
from crowdpulse.plans import jobs
from crowdpulse.schemas import LANDED_PAGES, LEDGER_KEYS, TABLES
from crowdpulse.sources import landed
from tests.conftest import bag

AT = dt.datetime(2024, 5, 1)


def pages(spark, rows):
    """Landed pages from (page_id, platform, kind, user, video, page_no, body)."""
    return spark.createDataFrame([(i, p, k, u, v, n, 200, body if isinstance(body, str) else json.dumps(body), AT) for i, p, k, u, v, n, body in rows], LANDED_PAGES)


@pytest.fixture(scope="module")
def lexicon(spark):
    return lexicon_map(spark.createDataFrame([("😍", 0.9, 0.05, 0.05), ("😡", 0.1, 0.8, 0.1)], "emoji string, pos double, neg double, neu double"))


def test_boost_keeps_a_null_confidence(spark, lexicon):
    rows = [("a", "😍 x", "Positive", None), ("b", "😍 x", "Positive", 0.5), ("c", "😡 x", "Neutral", None)]
    df = spark.createDataFrame([(*r, L.MODEL_SOURCE) for r in rows], "user_name string, comment string, predicted_sentiment string, confidence double, prediction_source string")
    found = {r["user_name"]: (r["predicted_sentiment"], r["confidence"]) for r in L.emoji_boost(df, lexicon).collect()}
    assert found == {"a": ("Positive", None), "b": ("Positive", 0.7), "c": ("Negative", 0.8)}


def test_reply_with_text_after_the_array_is_not_parsed(spark):
    text = '{"labels": [{"id": 0, "sentiment": "Positive"}], "notes": ["negative"]}'
    df = spark.createDataFrame([(1, "b", 1, text)], "reply_id long, batch_id string, n int, response string")
    assert [(r["label"], r["parse_status"]) for r in L.parse_responses(df).collect()] == [("Neutral", "default")]


@pytest.mark.parametrize("more,kept", [(True, 2), ("true", 2), (1, 2), ("1", 2), ("True", 1), (0, 1), (None, 1)])
def test_pages_after_the_last_one(spark, more, kept):
    body = lambda m: {"comments": [{"cid": "1"}], "has_more": m}
    df = pages(spark, [(1, "tiktok", "comment_list", "u", "v", 0, body(more)), (2, "tiktok", "comment_list", "u", "v", 1, body(0))])
    assert K.valid_pages(df).count() == K.valid_pages(landed.parsed_pages(df)).count() == kept


def test_only_strings_name_videos(spark):
    items = [{"id": {"videoId": x}, "snippet": {"title": "t"}} for x in ("ok", 5, "", None, {"a": 1})]
    df = pages(spark, [(1, "youtube", "video_list", "u", None, 0, {"items": items})])
    assert [r["video_id"] for r in landed.youtube_videos(df).collect()] == ["ok"]


def shared_channel(spark):
    """Two roster names whose search led to the same channel with one video of three comments."""
    rows = []
    for i, user in enumerate(("a", "b")):
        hit = {"items": [{"snippet": {"channelId": "C", "channelTitle": "Same"}}]}
        rows += [(10 * i + 1, "youtube", "channel_search", user, None, 0, hit)]
        rows += [(10 * i + 2, "youtube", "video_list", user, None, 0, {"items": [{"id": {"videoId": "v"}, "snippet": {"title": "t"}}]})]
    comment = lambda t: {"snippet": {"topLevelComment": {"snippet": {"textDisplay": t}}}}
    rows += [(50, "youtube", "comment_threads", "a", "v", 0, {"items": [comment(f"c{i}") for i in range(3)]})]
    return pages(spark, rows), spark.createDataFrame([("a",), ("b",)], "username string")


def test_a_shared_channel_gives_each_comment_once(spark):
    df, roster = shared_channel(spark)
    nothing = spark.createDataFrame([], LEDGER_KEYS)
    taken = K.collected_comments(roster, df, nothing, "youtube")
    assert sorted(r["comment"] for r in taken.collect()) == ["c0", "c1", "c2"]
    saved = K.update_ledger(df, nothing)
    assert K.collected_comments(roster, df, saved, "youtube").count() == 0
    assert K.collected_comments(roster, df, nothing, "youtube", maximum=2).count() == 2


def test_confidences_count_in_full(spark):
    df = spark.createDataFrame([("tiktok", "u", "Positive", 0.12345), ("tiktok", "u", "Negative", 0.1)], "platform string, user_name string, predicted_sentiment string, confidence double")
    assert float(S.sentiment_sums(df, "user_name").first()["_weighted"]) == 0.02345


def test_model_replies_reach_their_comments(spark, lexicon):
    sent = spark.createDataFrame([(1, "x", 0, "tiktok", "u", "fine"), (2, "x", 1, "tiktok", "u", "ok 😍"), (3, "x", 2, "tiktok", "u", "late"), (4, "y", 0, "tiktok", "u", "none")], "sent_id long, batch_id string, slot int, platform string, user_name string, comment string")
    first, second = '[{"id":0,"sentiment":"Positive"}]', '[{"id":0,"sentiment":"Negative"}]'
    replies = spark.createDataFrame([(1, "x", 3, first, AT), (2, "x", 2, second, AT), (3, "z", 1, first, AT)], "reply_id long, batch_id string, n int, response string, generated_at timestamp")
    found = {r["sent_id"]: tuple(r)[4:] for r in A.apply_model_replies(sent, replies, lexicon).collect()}
    assert found == {
        1: ("Negative", 1.0, L.MODEL_SOURCE, "parsed"), 2: ("Positive", 0.9, L.BOOST_SOURCE, "parsed"),
        3: (None, None, None, "pending"), 4: (None, None, None, "pending"),
    }


def test_months_follow_each_other(spark):
    at = lambda y, m, d: int(dt.datetime(y, m, d, 23, 59, tzinfo=dt.timezone.utc).timestamp())
    rows = [("u", at(2024, 1, 31), "Positive", 0.5), ("u", at(2024, 2, 29), "Negative", 1.0), ("u", at(2024, 2, 1), "Neutral", 1.0), ("u", at(2024, 4, 1), "Positive", 1.0)]
    df = spark.createDataFrame(rows, "user_name string, timestamp long, predicted_sentiment string, confidence double")
    day = lambda m: dt.date(2024, m, 1)
    assert bag(A.monthly_sentiment_trend(df).collect()) == bag([("u", day(1), 1, 50.0, None), ("u", day(2), 2, -50.0, 50.0), ("u", day(4), 1, 100.0, None)])


def test_roster_scorecard(spark):
    later = dt.datetime(2024, 6, 1)
    roster = spark.createDataFrame([("a", "old", AT), ("a", "new", later), ("a", None, later), ("b", "new", AT), ("c", "new", AT), ("d", None, AT), ("e", "new", AT)], "username string, category string, added_at timestamp")
    channels = spark.createDataFrame([("a", "A title"), ("b", None)], "user_name string, channel_title string")
    summary = spark.createDataFrame([("youtube", "A title", 10.0, 2), ("youtube", "a", 99.0, 5), ("tiktok", "a", 20.0, 1), ("youtube", "b", 50.0, 3), ("tiktok", "c", 15.0, 1)], "platform string, user_name string, sentiment_score double, total_comments long")
    found = A.roster_scorecard(roster, channels, summary).collect()
    assert bag(found) == bag([
        ("a", "new", 3, 10.0, 20.0, 15.0, 2), ("b", "new", 3, 50.0, None, 50.0, 1), ("c", "new", 1, None, 15.0, 15.0, 2),
        ("d", None, 0, None, None, None, None), ("e", "new", 0, None, None, None, None),
    ])


def test_requests_hold_the_glossary(spark):
    glossary = spark.createDataFrame([("behi", 1), ("3ajib", 1), ("mouch", -2), ("khayeb", -1)], "term string, polarity int")
    prompts = spark.createDataFrame([("b", 1, 'Comments:\n0: "é"')], "batch_id string, n int, prompt string")
    (row,) = A.model_requests(prompts, glossary).collect()
    system, user = row["messages"]
    lines = system["content"].split("\n")
    assert {"Positive: 3ajib, behi", "Negative: khayeb", "Negation: mouch"} <= set(lines)
    assert not any(line.startswith("Neutral: ") for line in lines)
    assert (system["role"], user["role"], user["content"]) == ("system", "user", 'Comments:\n0: "é"')


def test_video_reception_counts_all_listed_videos(spark):
    df, _ = shared_channel(spark)
    comments = K.comment_records(df).withColumn("predicted_sentiment", F.when(F.col("comment") == "c0", "Negative").otherwise("Positive")).withColumn("confidence", F.lit(0.5))
    found = bag(A.video_reception(df, comments).collect())
    score = 100 * 0.5 / 3
    assert found == bag([("youtube", u, "v", "t", 3, 2, 1, 0, score, score) for u in ("a", "b")])


def test_video_reception_of_odd_comments(spark, tmp_path):
    """Made-up pages that landed twice: missing, empty and repeated texts, and a video without comments."""
    comment = lambda t: {"snippet": {"topLevelComment": {"snippet": {"textDisplay": t}}}}
    listed = {"items": [{"id": {"videoId": v}, "snippet": {"title": v.upper()}} for v in ("v", "w")]}
    df = pages(spark, [
        (1, "youtube", "video_list", "a", None, 0, listed),
        (2, "youtube", "comment_threads", "a", "v", 0, {"items": [comment(t) for t in (None, "", "NA", "😍", "behi", "behi")]}),
    ])
    df.unionByName(df).write.parquet(str(tmp_path / "landed_pages.parquet"))
    spark.createDataFrame([("😍", 0.9, 0.05, 0.05)], TABLES["emoji_lexicon"]).write.parquet(str(tmp_path / "emoji_lexicon.parquet"))
    spark.createDataFrame([("behi", 1)], TABLES["glossary"]).write.parquet(str(tmp_path / "glossary.parquet"))
    score = 100 * 2.9 / 6
    assert bag(jobs.video_reception(spark, str(tmp_path)).collect()) == bag([
        ("youtube", "a", "v", "V", 6, 3, 0, 3, score, score), ("youtube", "a", "w", "W", 0, 0, 0, 0, None, score),
    ])


def test_appending_works_out_each_budget_once(spark, tmp_path, monkeypatch):
    """Made-up pages that landed twice, stored comments without text, and roster names that repeat or share a channel."""
    df, roster = shared_channel(spark)
    of = lambda name, rows: spark.createDataFrame(rows, TABLES[name]).write.parquet(str(tmp_path / f"{name}.parquet"))
    df.unionByName(df).write.parquet(str(tmp_path / "landed_pages.parquet"))
    of("roster", [(r["username"], None, None, AT) for r in roster.collect() * 2])
    of("youtube_comments", [("x", None), ("x", None)])
    of("tiktok_comments", [("x", "", None)])
    of("stopped_crawl_ledger", [])
    budgets, calls = K.budgets, []
    monkeypatch.setattr(K, "budgets", lambda *args, **rule: calls.append(1) or budgets(*args, **rule))
    stored = [("youtube", "x", None, None)] * 2 + [("tiktok", "x", "", None)]
    new = [("youtube", "Same", f"c{i}", None) for i in range(3)]
    ledger = str(tmp_path / "ledger")
    assert bag(jobs.append_comments(spark, str(tmp_path), ledger).collect()) == bag(stored + new)
    assert len(calls) == 2  # one a platform
    assert bag(jobs.append_comments(spark, str(tmp_path), ledger).collect()) == bag(stored)
