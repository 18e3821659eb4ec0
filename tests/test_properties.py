"""Properties: scores stay in range, and the labeller keeps every comment exactly once."""

from hypothesis import given, settings
from hypothesis import strategies as st

from crowdpulse.functions.emoji import lexicon_map
from crowdpulse.operators import scoring as S
from crowdpulse.operators.identity import assign_ids
from crowdpulse.operators.inference import GlossaryBackend
from crowdpulse.plans.labeller import label_comments
from crowdpulse.sources.exports import read_comment_exports
from tests.conftest import data_dir

ROW = st.tuples(
    st.sampled_from(["a", "b", None]),
    st.sampled_from(["youtube", "tiktok"]),
    st.sampled_from(["Positive", "Negative", "Neutral", "Mixed", "positive", "", None]),
    st.one_of(st.none(), st.floats(0, 1).map(lambda x: round(x, 4))),
)


@settings(max_examples=25, deadline=None)
@given(rows=st.lists(ROW, min_size=1, max_size=30))
def test_scores_in_range(spark, rows):
    df = spark.createDataFrame(rows, "user_name string, platform string, predicted_sentiment string, confidence double")
    for r in S.summarise_platform_sentiment(df).collect():
        assert -100.0 <= r["sentiment_score"] <= 100.0
        assert r["positive_count"] + r["negative_count"] + r["neutral_count"] <= r["total_comments"]
        assert r["positive_pct"] + r["negative_pct"] + r["neutral_pct"] <= 100.02
    merged = S.merge_global_sentiment(S.summarise_platform_sentiment(df))
    for r in merged.collect():
        assert -100.0 <= r["global_score"] <= 100.0


def test_labeller_keeps_every_comment_once(spark):
    base = data_dir("sf0.001")
    comments = read_comment_exports(
        spark.read.parquet(f"{base}/youtube_comments.parquet"), spark.read.parquet(f"{base}/tiktok_comments.parquet")
    )
    with_ids = assign_ids(comments)
    terms = {r["term"]: r["polarity"] for r in spark.read.parquet(f"{base}/glossary.parquet").collect()}
    labels = label_comments(with_ids, lexicon_map(spark.read.parquet(f"{base}/emoji_lexicon.parquet")), GlossaryBackend(terms))
    ids_in = sorted(r["comment_id"] for r in with_ids.select("comment_id").collect())
    ids_out = sorted(r["comment_id"] for r in labels.select("comment_id").collect())
    assert ids_in == ids_out
    assert len(set(ids_in)) == len(ids_in) == comments.count()
    sources = {r["prediction_source"] for r in labels.select("prediction_source").distinct().collect()}
    assert sources <= {"emoji_lexicon", "empty", "hf_llm_batch", "hf_llm_batch+emoji_override"}
    assert all(r["predicted_sentiment"] in ("Positive", "Negative", "Neutral") for r in labels.collect())
