"""Physical plans: Python only where a model is called, windows partitioned, scans pruned."""

import re

import pytest

from crowdpulse.operators import collection as K
from crowdpulse.plans import jobs
from tests.conftest import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "PythonMapInArrow", "FlatMapGroupsInPandas")

# Jobs over comment-level data that must stay on the JVM.
JVM_ONLY = [
    "drop_null_rows", "keep_active_creators", "cap_per_creator", "low_volume_audit", "cleaning_funnel",
    "assign_comment_ids", "route_comments", "classify_emoji", "emoji_scores", "emoji_boost",
    "glossary_sentiment", "assign_batches", "build_prompts", "parse_responses", "most_frequent_comments",
    "top_emoji_per_creator", "valid_pages", "cap_per_video", "comment_rows", "expand_roster",
    "youtube_budget", "tiktok_budget", "approx_distinct_commenters", "duplicate_row_count", "rank_creators",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JVM_ONLY)
def test_no_python_and_no_global_window(spark, name):
    plan = _plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES)
    for line in plan.splitlines():
        # The only unpartitioned window allowed runs over the slice-size table (one row per slice).
        if re.search(r"\bWindow \[", line) and "_size" not in line:
            # Window [functions], [partition spec], [order spec]: the partition spec is never empty.
            assert not re.search(r"\], \[\], \[", line), line


def test_inference_is_the_python_step(spark):
    from pyspark.sql import functions as F

    from crowdpulse.operators import labelling as L
    from crowdpulse.operators.inference import GlossaryBackend, infer_batches

    base = data_dir("sf0.001")
    _, routed = jobs._model_route_with_ids(spark, base)
    rows = routed.where(F.col("route") == "model").select("comment_id", "platform", "comment")
    plan = _plan(infer_batches(L.prompt_batches(L.assign_batches(rows)), GlossaryBackend({"bahi": 1})))
    assert "MapInPandas" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scans_read_only_needed_columns(spark):
    from crowdpulse.operators import scoring as S

    summary = S.summarise_platform_sentiment(jobs.labelled(spark, data_dir("sf0.001")))
    plan = _plan(summary)
    schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert "comment:" not in schema and "comment_likes" not in schema
    assert "predicted_sentiment" in schema and "confidence" in schema


def test_filters_reach_the_scan(spark):
    plan = _plan(jobs.drop_null_rows(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(username)" in plan


def test_budgets_read_stored_page_states_without_comment_texts_or_exchange(spark):
    """The window over a video's pages sits right on the bucketed scan, which holds no text."""
    index = jobs.page_index(spark, data_dir("sf0.001"))
    assert not {"body", "_v", "text"} & set(index.states.columns)
    assert {r["kind"] for r in index.listings.select("kind").distinct().collect()} <= {"channel_search", "video_list", "profile"}
    steps = [line.strip(" :+-*()0123456789") for line in _plan(K.video_availability(index)).splitlines()]
    assert any("Bucketed: true" in step for step in steps)
    assert not any(step.startswith("Exchange") for step in steps)
    budget = _plan(K.youtube_budget(index, jobs.ledger(spark, data_dir("sf0.001"))))
    assert "body" not in budget and "comment_threads" not in budget


def test_videos_and_creators_are_scored_from_stored_sums(spark):
    """The result adds up one row a video; neither comments nor replies are read again for the creators."""
    plan = jobs.video_reception(spark, data_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert "_weighted" in plan
    assert not any(column in plan for column in ("response#", "comment#", "predicted_sentiment#", "_v#"))
