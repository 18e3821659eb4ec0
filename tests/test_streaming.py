"""Restartable runs: a stopped stream resumes without lost or repeated rows."""

import os
import shutil
import tempfile
import time

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from crowdpulse.functions.emoji import lexicon_map
from crowdpulse.operators import scoring as S
from crowdpulse.operators.identity import assign_ids
from crowdpulse.operators.inference import GlossaryBackend
from crowdpulse.sources.exports import read_comment_exports
from crowdpulse.streaming import intake, labelling, summaries
from tests.conftest import bag, data_dir


def _split(table_path: str, folder: str, stem: str, parts: int) -> list[str]:
    """Cut one stored table into ``parts`` files so a stream sees several arrivals."""
    table = pq.read_table(table_path)
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"{stem}-{i}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


@pytest.fixture()
def work():
    path = tempfile.mkdtemp(prefix="crowdpulse-stream-")
    yield path


def test_summary_stream_resumes(spark, work):
    source = os.path.join(work, "in")
    staging = os.path.join(work, "staging")
    os.makedirs(source)
    os.makedirs(staging)
    files = _split(os.path.join(data_dir("sf0.01"), "labelled_comments.parquet"), staging, "labelled_comments", 3)
    shutil.copy(files[0], source)
    args = (spark, source, f"{work}/summary", f"{work}/ckpt")
    summaries.start_summary_stream(*args, file_glob="labelled_comments*.parquet").awaitTermination()
    for f in files[1:]:
        shutil.copy(f, source)
    summaries.start_summary_stream(*args, file_glob="labelled_comments*.parquet").awaitTermination()
    got = summaries.read_summary(spark, f"{work}/summary").collect()
    whole = spark.read.parquet(os.path.join(data_dir("sf0.01"), "labelled_comments.parquet"))
    want = S.summarise_platform_sentiment(whole).collect()
    assert bag(got) == bag(want)


def test_intake_stream_resumes(spark, work):
    source = os.path.join(work, "in")
    staging = os.path.join(work, "staging")
    os.makedirs(source)
    os.makedirs(staging)
    base = data_dir("odd")
    yt = _split(os.path.join(base, "youtube_comments.parquet"), staging, "youtube_comments", 3)
    tt = _split(os.path.join(base, "tiktok_comments.parquet"), staging, "tiktok_comments", 3)
    shutil.copy(yt[0], source)
    shutil.copy(tt[0], source)
    args = (spark, source, f"{work}/table", f"{work}/ckpt")
    # One file per micro-batch and a cumulative count table after every second batch.
    options = {"max_files_per_trigger": 1, "compact_every": 2}
    intake.start_intake_stream(*args, **options).awaitTermination()
    for f in yt[1:] + tt[1:]:
        shutil.copy(f, source)
    intake.start_intake_stream(*args, **options).awaitTermination()
    assert os.path.isdir(f"{work}/table/totals/batch_id=1")
    got = intake.read_intake(spark, f"{work}/table")
    whole = read_comment_exports(
        spark.read.parquet(os.path.join(base, "youtube_comments.parquet")),
        spark.read.parquet(os.path.join(base, "tiktok_comments.parquet")),
    )
    want = assign_ids(whole)
    assert bag(got.collect()) == bag(want.select(*got.columns).collect())


def test_streams_read_tables_stored_as_folders(spark, work):
    """Each table is a folder of several files, as Spark writes it."""
    from crowdpulse.streaming import jobs as streaming_jobs

    base = data_dir("sf0.001")
    names = ("labelled_comments", "youtube_comments", "tiktok_comments")
    whole = {name: spark.read.parquet(f"{base}/{name}.parquet") for name in names}
    for name, table in whole.items():
        table.repartition(3).write.parquet(f"{work}/tables/{name}.parquet")
    summary = streaming_jobs.stream_platform_sentiment(spark, f"{work}/tables")
    assert bag(summary.collect()) == bag(S.summarise_platform_sentiment(whole["labelled_comments"]).collect())
    taken = streaming_jobs.stream_comment_intake(spark, f"{work}/tables")
    want = assign_ids(read_comment_exports(whole["youtube_comments"], whole["tiktok_comments"]))
    assert bag(taken.collect()) == bag(want.select(*taken.columns).collect())


def test_labelling_resumes_after_first_commit(spark, work):
    # Made-up comments for the test: 250 distinct texts that go to the model route.
    rows = [("youtube", "c", f"comment number {i} bahi" if i % 3 else f"comment {i} khayeb", None) for i in range(250)]
    df = assign_ids(spark.createDataFrame(rows, "platform string, user_name string, comment string, comment_likes long"))
    lex = lexicon_map(spark.createDataFrame([("😍", 0.95, 0.01, 0.04)], "emoji string, pos double, neg double, neu double"))
    backend = GlossaryBackend({"bahi": 1, "khayeb": -1})
    labelling.stage(df, lex, work, commit_rows=100, buckets=1)
    query = labelling.start_labelling_stream(spark, work, lex, backend, available_now=False, files_per_commit=1)
    try:
        deadline = time.time() + 120
        while not any(p["numInputRows"] > 0 for p in query.recentProgress) and time.time() < deadline:
            time.sleep(0.2)
    finally:
        query.stop()
    first = labelling.read_labels(spark, work)
    assert 0 < first.count() < 250
    assert first.count() % 100 == 0
    labels = labelling.label_incrementally(df, lex, backend, work, commit_rows=100, buckets=1)
    assert labels.count() == 250
    assert labels.select("comment_id").distinct().count() == 250
    again = labelling.label_incrementally(df, lex, backend, work, commit_rows=100, buckets=1)
    assert again.count() == 250
    more = [*rows, *(("youtube", "c", f"later {i} bahi", None) for i in range(30))]
    later = assign_ids(spark.createDataFrame(more, "platform string, user_name string, comment string, comment_likes long"))
    grown = labelling.label_incrementally(later, lex, backend, work, commit_rows=100, buckets=1)
    assert grown.count() == grown.select("comment_id").distinct().count() == 280
    positives = labels.where(F.col("predicted_sentiment") == "Positive").count()
    assert positives == sum(1 for i in range(250) if i % 3)


class StopsOnce:
    """A model that fails after 200 texts, but not again; it notes how many texts it answered."""

    def __init__(self, folder):
        self.folder = folder

    def cache_key(self):
        return self.folder

    def load(self):
        folder = self.folder

        def generate(prompts, texts):
            if len(os.listdir(folder)) == 2 and not os.path.exists(f"{folder}/stopped"):
                open(f"{folder}/stopped", "w").close()
                raise RuntimeError("stopped")
            with open(tempfile.mktemp(dir=folder, prefix="answered-"), "w") as out:
                out.write(str(sum(map(len, texts))))
            return ['[{"id": 0, "sentiment": "Positive"}]' for _ in prompts]

        return generate


def test_a_stopped_micro_batch_keeps_its_replies(spark, work):
    """One file holds five commits; the model stops after two, and is then asked for the other three only."""
    rows = [("youtube", "c", f"made-up comment {i}", None) for i in range(500)]
    df = assign_ids(spark.createDataFrame(rows, "platform string, user_name string, comment string, comment_likes long"))
    lex = lexicon_map(spark.createDataFrame([("😍", 0.95, 0.01, 0.04)], "emoji string, pos double, neg double, neu double"))
    os.makedirs(f"{work}/model")
    backend = StopsOnce(f"{work}/model")
    labelling.stage(df, lex, work, commit_rows=500, buckets=1)
    with pytest.raises(Exception, match="stopped"):
        labelling.start_labelling_stream(spark, work, lex, backend, commit_rows=100).awaitTermination()
    labelling.start_labelling_stream(spark, work, lex, backend, commit_rows=100).awaitTermination()
    answered = [int(open(f"{work}/model/{name}").read()) for name in os.listdir(f"{work}/model") if name != "stopped"]
    assert answered == [100] * 5
    labels = labelling.read_labels(spark, work)
    assert labels.count() == labels.select("comment_id").distinct().count() == 500
    assert labels.where("predicted_sentiment = 'Positive'").count() == 25


def test_stream_labels_equal_batch_labels(spark, work):
    from crowdpulse.plans.labeller import label_comments

    base = data_dir("sf0.001")
    comments = read_comment_exports(
        spark.read.parquet(f"{base}/youtube_comments.parquet"), spark.read.parquet(f"{base}/tiktok_comments.parquet")
    )
    with_ids = assign_ids(comments)
    lex = lexicon_map(spark.read.parquet(f"{base}/emoji_lexicon.parquet"))
    terms = {r["term"]: r["polarity"] for r in spark.read.parquet(f"{base}/glossary.parquet").collect()}
    backend = GlossaryBackend(terms)
    batch = label_comments(with_ids, lex, backend)
    streamed = labelling.label_incrementally(with_ids, lex, backend, work, commit_rows=400)
    cols = batch.columns
    assert bag(streamed.select(*cols).collect()) == bag(batch.collect())


def test_ingest_takes_each_creator_once_and_later_pages_too(spark, work):
    from crowdpulse.operators import collection as K
    from crowdpulse.schemas import LEDGER_KEYS
    from crowdpulse.streaming import ingest

    base = data_dir("sf0.001")
    pages = spark.read.parquet(f"{base}/landed_pages.parquet")
    roster = spark.read.parquet(f"{base}/roster.parquet")
    nothing = spark.createDataFrame([], LEDGER_KEYS)
    want = K.collected_comments(roster, pages, nothing, "youtube").unionByName(
        K.collected_comments(roster, pages, nothing, "tiktok")
    ).collect()
    late = sorted({r["user_name"] for r in want})[0]
    early = pages.where(F.col("user_name") != late)

    # Stop after the first batch, then resume.
    ingest.stage_work(early.repartition(3), nothing, work)
    query = ingest.start_ingest_stream(spark, roster, work, available_now=False, files_at_once=1)
    try:
        deadline = time.time() + 180
        while not any(p["numInputRows"] > 0 for p in query.recentProgress) and time.time() < deadline:
            time.sleep(0.2)
    finally:
        query.stop()
    resumed = ingest.ingest_incrementally(roster, early, nothing, work)
    assert bag(resumed.collect()) == bag([r for r in want if r["user_name"] != late])

    # A creator whose pages land later gives exactly its own comments; another run adds none.
    for _ in range(2):
        grown = ingest.ingest_incrementally(roster, pages, nothing, work)
        assert bag(grown.collect()) == bag(want)
    saved = ingest.read_ledger_keys(spark, work)
    assert saved.count() == saved.distinct().count() > 0


def _landed(spark, *pages):
    """Made-up responses of one video-site creator: page number, then video and body."""
    kinds = {None: "video_list", "?": "channel_search"}
    rows = [(i, "youtube", kinds.get(v, "comment_threads"), "ana", v, n, 200, body, None) for i, n, v, body in pages]
    return spark.createDataFrame(rows, (
        "page_id long, platform string, kind string, user_name string, video_id string, "
        "page_no int, status int, body string, fetched_at timestamp"
    ))


def _comment(text, more=False):
    item = '{"snippet": {"topLevelComment": {"snippet": {"textDisplay": "%s"}}}}' % text
    return '{"items": [%s]%s}' % (item, ', "nextPageToken": "t"' if more else "")


def test_ingest_waits_for_the_rest_of_a_video(spark, work):
    """The second page of a video lands after the first was staged; a later video is already there."""
    from crowdpulse.schemas import LEDGER_KEYS
    from crowdpulse.streaming import ingest

    channel = (1, 0, "?", '{"items": [{"snippet": {"channelId": "UC1", "channelTitle": "Ana"}}]}')
    listing = (2, 0, None, '{"items": [{"id": {"videoId": "v1"}, "snippet": {}}, {"id": {"videoId": "v2"}, "snippet": {}}]}')
    first, other = (3, 0, "v1", _comment("c0", more=True)), (4, 0, "v2", _comment("d0"))
    second = (5, 1, "v1", _comment("c1"))
    roster = spark.createDataFrame([("ana",), ("ana",), ("nobody",)], "username string")
    nothing = spark.createDataFrame([], LEDGER_KEYS)
    landed = []
    for new, expected in [([first, other], []), ([channel], []), ([listing], []), ([second], ["c0", "c1", "d0"]), ([], ["c0", "c1", "d0"])]:
        landed += new
        found = ingest.ingest_incrementally(roster, _landed(spark, *landed), nothing, work)
        assert sorted(r["comment"] for r in found.collect()) == expected
    keys = {(r["kind"], r["key"]) for r in ingest.read_ledger_keys(spark, work).collect()}
    assert keys == {("creator", "UC1"), ("video", "v1"), ("video", "v2")}


def test_completeness_rules():
    from crowdpulse.streaming.ingest import budget_met, closed_size, is_complete

    page = lambda no, items=5, last=False, error=False: (no, no, items, last, error)
    assert closed_size([]) is None and closed_size([page(0)]) is None and closed_size([page(1, last=True)]) is None
    assert closed_size([page(1, last=True), page(0)]) == 10
    assert closed_size([page(0), page(1, error=True), page(2, last=True)]) == 5
    assert [budget_met("youtube", [n] * k) for n, k in ((10, 9), (10, 10), (600, 10), (4, 20), (4, 30))] == [False, True, True, False, True]
    assert [budget_met("tiktok", [n] * k) for n, k in ((150, 6), (150, 7), (9, 11), (9, 12), (20, 9))] == [False, True, False, True, False]
    profile = (1, "profile", None, None, 3, True, False, ["a", "b", "a"], 0)
    comments = lambda page_id, video, n: (page_id, "comments", video, 0, n, True, False, None, 0)
    assert not is_complete("tiktok", [profile, comments(2, "a", 5)])
    assert is_complete("tiktok", [profile, comments(2, "a", 5), comments(3, "b", 0)])
    assert is_complete("tiktok", [profile, comments(2, "a", 1000)])  # the budget never reaches b
    assert not is_complete("tiktok", [comments(2, "a", 1000)])
