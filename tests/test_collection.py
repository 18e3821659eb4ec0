"""Collection budgets and pagination rules on hand-made rows."""

import pytest

from crowdpulse.operators import collection as K

BUDGET_CASES = [
    ([150] * 12, (10, 1000), (7, 1000)),
    ([10] * 25, (10, 100), (10, 100)),
    ([9] * 10 + [200] * 15, (20, 1000), (11, 290)),
    ([3] * 4, (4, 12), (4, 12)),
    ([600] * 3, (3, 300), (2, 1000)),
    ([4] * 35, (30, 120), (25, 100)),
]


@pytest.mark.parametrize("avail,youtube,tiktok", BUDGET_CASES)
def test_budgets(spark, avail, youtube, tiktok):
    videos = spark.createDataFrame(
        [("c", f"v{i}", i + 1, a) for i, a in enumerate(avail)], "user_name string, video_id string, video_no int, avail long"
    )
    yt = K.youtube_take(videos).collect()
    tt = K.tiktok_take(videos).collect()
    assert (len(yt), sum(r["taken"] for r in yt)) == youtube
    assert (len(tt), sum(r["taken"] for r in tt)) == tiktok


def _page(page_id, video, page_no, status, body):
    return (page_id, "youtube", "comment_threads", "c", video, page_no, status, body, None)


SCHEMA = (
    "page_id long, platform string, kind string, user_name string, video_id string, "
    "page_no int, status int, body string, fetched_at timestamp"
)


def test_valid_pages(spark):
    items = '{"items": [{"snippet": {"topLevelComment": {"snippet": {"textDisplay": "x"}}}}]%s}'
    more = items % ', "nextPageToken": "t"'
    last = items % ""
    pages = [
        _page(1, "a", 0, 200, more), _page(2, "a", 1, 200, more), _page(3, "a", 2, 403, '{"error": {}}'),
        _page(4, "a", 3, 200, last),
        _page(5, "b", 0, 200, more), _page(6, "b", 2, 200, last),
        _page(7, "c", 0, 200, last), _page(8, "c", 1, 200, more),
        _page(9, "d", 0, 200, "{not json"),
        _page(1, "a", 0, 200, more),
    ]
    df = spark.createDataFrame(pages, SCHEMA)
    got = sorted((r["page_id"], r["cursor"]) for r in K.valid_pages(df).collect())
    assert got == [(1, 0), (2, 1), (5, 0), (7, 0)]


def test_malformed_field_keeps_its_page(spark):
    from crowdpulse.sources import landed

    body = (
        '{"entries": [{"id": "1", "url": "", "like_count": "lots", "title": null},'
        ' null, {"id": 2, "webpage_url": "w", "view_count": 7}, {"url": "u"}]}'
    )
    pages = spark.createDataFrame(
        [(1, "tiktok", "profile", "me", None, 0, 200, body, None), (1, "tiktok", "profile", "me", None, 0, 200, body, None)],
        SCHEMA,
    )
    rows = sorted(tuple(r) for r in landed.tiktok_videos(pages).collect())
    assert rows == [
        (1, "me", 0, "1", "https://www.tiktok.com/@me/video/1", "", 0, 0, "N/A"),
        (1, "me", 2, "2", "w", "", 0, 7, "N/A"),
        (1, "me", 3, "", "u", "", 0, 0, "N/A"),
    ]


def test_collection_follows_budgets_with_nothing_saved(spark):
    from pyspark.sql import functions as F

    from crowdpulse.schemas import LEDGER_KEYS
    from tests.conftest import data_dir

    base = data_dir("sf0.01")
    pages = spark.read.parquet(f"{base}/landed_pages.parquet")
    roster = spark.read.parquet(f"{base}/roster.parquet")
    nothing = spark.createDataFrame([], LEDGER_KEYS)
    totals = {
        (r["platform"], r["user_name"]): r["comments"]
        for r in K.collection_totals(pages, nothing).collect()
    }
    names = {r["username"] for r in roster.collect()}
    for platform in ("youtube", "tiktok"):
        rows = K.collected_comments(roster, pages, nothing, platform)
        got = {(platform, r["user_name"]): r["n"] for r in rows.groupBy("user_name").agg(F.count("*").alias("n")).collect()}
        want = {k: v for k, v in totals.items() if k[0] == platform and k[1] in names and v > 0}
        assert got == want
        assert got
