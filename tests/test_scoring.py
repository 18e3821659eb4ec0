"""Per-creator scores, the platform merge and the ranking on hand-made rows."""

import pytest

from crowdpulse.operators import scoring as S

SCHEMA = "user_name string, platform string, predicted_sentiment string, confidence double"

SCORE_CASES = [
    ([("Positive", 1.0), ("Positive", 1.0)], (100.0, 0.0, 0.0), 100.0),
    ([("Negative", 1.0)], (0.0, 100.0, 0.0), -100.0),
    ([("Positive", 1.0), ("Negative", 1.0)], (50.0, 50.0, 0.0), 0.0),
    ([("Positive", 1.0), ("Positive", 0.95), ("Negative", 0.8), ("Neutral", 1.0)], (50.0, 25.0, 25.0), 28.75),
    ([("Positive", 1.0), ("Positive", None), ("Mixed", 1.0)], (66.67, 0.0, 0.0), 33.33),
]


@pytest.mark.parametrize("rows,shares,score", SCORE_CASES)
def test_summary(spark, rows, shares, score):
    df = spark.createDataFrame([("c", "youtube", s, c) for s, c in rows], SCHEMA)
    r = S.summarise_platform_sentiment(df).first()
    assert (r["positive_pct"], r["negative_pct"], r["neutral_pct"]) == shares
    assert r["sentiment_score"] == score
    assert r["total_comments"] == len(rows)


def test_null_names_are_ignored(spark):
    df = spark.createDataFrame([(None, "youtube", "Positive", 1.0), ("a", "youtube", "Negative", 1.0)], SCHEMA)
    assert [r["user_name"] for r in S.summarise_platform_sentiment(df).collect()] == ["a"]


def _summary(spark, rows):
    cols = ["platform", "user_name"] + [m for m, _ in S.SUMMARY_MEASURES]
    data = [(p, u, n, 0, 0.0, 0, 0.0, n, 100.0, score) for p, u, n, score in rows]
    return spark.createDataFrame(data, cols)


MERGE_CASES = [
    ((300, 80.0), (10, 20.0), 50.0),
    ((50, 80.0), None, 80.0),
    (None, (50, -40.0), -40.0),
    ((50, 80.0), (50, 0.0), 40.0),
    ((50, 5.35), (50, 0.0), 2.67),
]


@pytest.mark.parametrize("yt,tt,expected", MERGE_CASES)
def test_global_score(spark, yt, tt, expected):
    rows = []
    if yt:
        rows.append(("youtube", "c", yt[0], yt[1]))
    if tt:
        rows.append(("tiktok", "c", tt[0], tt[1]))
    merged = S.merge_global_sentiment(_summary(spark, rows)).first()
    assert merged["global_score"] == expected
    if not tt:
        assert merged["tiktok_total_comments"] == 0 and merged["tiktok_sentiment_score"] == 0.0


def test_rank_spans_partitions(spark):
    rows = [("youtube", f"u{i:03d}", 1, float(i % 7)) for i in range(50)]
    merged = S.merge_global_sentiment(_summary(spark, rows))
    ranked = S.rank_creators(merged).collect()
    assert [r["rank"] for r in ranked] == list(range(1, 51))
    expected = sorted(((-r[3], r[1]) for r in rows))
    assert [r["user_name"] for r in ranked] == [u for _, u in expected]
    top = S.rank_creators(merged, k=5).collect()
    assert [r["user_name"] for r in top] == [u for _, u in expected[:5]]
