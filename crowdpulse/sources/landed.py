"""Flattening stored API responses (one row per fetched page) into record tables.

Each landed page carries its JSON body as text. A body is parsed once into a
VARIANT with a strict parser (single quotes and trailing text are rejected), and
only the fields a job needs are cast out of it, so the shuffles that follow carry
narrow records rather than whole bodies. Pages landed twice are exact copies with
the same ``page_id``; they are removed after flattening, on the narrow records.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crowdpulse.functions.text import (
    AID_PATTERN,
    DEFAULT_AID,
    MS_TOKEN_PATTERN,
    REGION_PATTERN,
    first_match,
    strict_json,
    tiktok_video_url,
    youtube_watch_url,
)

OK = 200

PROFILE_FIELDS = [
    ("id", "$.id", "string"),
    ("url", "$.url", "string"),
    ("webpage_url", "$.webpage_url", "string"),
    ("title", "$.title", "string"),
    ("like_count", "$.like_count", "bigint"),
    ("view_count", "$.view_count", "bigint"),
    ("upload_date", "$.upload_date", "string"),
]
APP_COMMENT_FIELDS = [
    ("cid", "$.cid", "string"),
    ("text", "$.text", "string"),
    ("digg_count", "$.digg_count", "bigint"),
    ("reply_comment_total", "$.reply_comment_total", "bigint"),
    ("create_time", "$.create_time", "bigint"),
    ("unique_id", "$.user.unique_id", "string"),
    ("nickname", "$.user.nickname", "string"),
]
# Truthy values of the app's has_more flag, compared as text (case matters).
HAS_MORE_TRUE = ["1", "true"]


def parsed_body(pages: DataFrame) -> Column:
    """The body as a VARIANT, or null when it is not one strict JSON value."""
    return F.col("_v") if "_v" in pages.columns else strict_json(F.col("body"))


def with_body(pages: DataFrame) -> DataFrame:
    """Pages with the parsed body as column ``_v`` (parsed once per page)."""
    return pages.withColumn("_v", parsed_body(pages))


def parsed_pages(pages: DataFrame) -> DataFrame:
    """All pages with their parsed body in place of its text; the body of an HTML page is null.

    A job that reads pages of several kinds, or one kind for several purposes, stores
    this table first: every function here takes it as it takes the landed pages, and
    nothing is parsed again.
    """
    return pages.withColumn("_v", F.when(F.col("kind") != "video_page", parsed_body(pages))).drop("body")


LISTING_KINDS = ["channel_search", "video_list", "profile"]


class PageIndex(NamedTuple):
    """Landed pages beside two stored tables without comment texts, for rules about pages and videos.

    ``states`` is ``comment_page_states``, bucketed by video, so per-video rules need no
    exchange. ``listings`` holds the parsed channel, listing and profile pages. Texts are read
    from ``pages`` when a job returns them.
    """

    pages: DataFrame
    states: DataFrame
    listings: DataFrame


def all_pages(pages: DataFrame | PageIndex) -> DataFrame:
    return pages.pages if isinstance(pages, PageIndex) else pages


def listing_pages(pages: DataFrame | PageIndex) -> DataFrame:
    """Pages among which all channel, listing and profile pages are."""
    return pages.listings if isinstance(pages, PageIndex) else pages


def field(v: Column, path: str, dtype: str) -> Column:
    return F.try_variant_get(v, path, dtype)


def records(v: Column, path: str, fields: list[tuple[str, str, str]]) -> Column:
    """Elements of the JSON array at ``path`` as flat structs, each field cast on its own.

    A malformed field becomes null without losing its element (or the page's
    other elements); a JSON null element stays a null element.
    """
    items = F.try_variant_get(v, path, "array<variant>")
    empty = F.array().cast("array<variant>")

    def one(x: Column) -> Column:
        record = F.struct(*[F.try_variant_get(x, fpath, ftype).alias(name) for name, fpath, ftype in fields])
        return F.when(F.is_variant_null(x), F.lit(None)).otherwise(record)

    return F.transform(F.coalesce(items, empty), one)


def pages_of(pages: DataFrame, platform: str, kind: str, ok_only: bool = True) -> DataFrame:
    cond = (F.col("platform") == platform) & (F.col("kind") == kind)
    if ok_only:
        cond = cond & (F.col("status") == OK)
    return pages.where(cond)


def resolve_channels(pages: DataFrame) -> DataFrame:
    """Channel id and title of each crawled creator, from its latest channel search.

    Only the first hit of each page is shuffled; the latest page is chosen with
    ``max_by`` on (fetched_at, page_id).
    """
    v = F.col("_v")
    hits = with_body(pages_of(pages, "youtube", "channel_search")).select(
        "user_name",
        F.struct("fetched_at", "page_id").alias("_at"),
        F.struct(
            F.size(field(v, "$.items", "array<variant>")).alias("_n"),
            field(v, "$.items[0].snippet.channelId", "string").alias("_id"),
            field(v, "$.items[0].snippet.channelTitle", "string").alias("_title"),
        ).alias("_hit"),
    )
    latest = hits.groupBy("user_name").agg(F.max_by("_hit", "_at").alias("_hit")).select("user_name", "_hit.*")
    resolved = F.coalesce(F.col("_n") > 0, F.lit(False))
    return latest.select(
        "user_name",
        F.when(resolved, F.col("_id")).alias("channel_id"),
        F.when(resolved, F.col("_title")).alias("channel_title"),
        resolved.alias("resolved"),
    )


def youtube_videos(pages: DataFrame) -> DataFrame:
    """One row per listed video of the stored video-list pages."""
    v = F.col("_v")
    flat = with_body(pages_of(pages, "youtube", "video_list")).select(
        "page_id",
        "user_name",
        "page_no",
        field(v, "$.nextPageToken", "string").alias("next_page_token"),
        F.posexplode(records(v, "$.items", [("video_id", "$.id.videoId", "variant"), ("title", "$.snippet.title", "string")])).alias(
            "pos", "item"
        ),
    )
    listed = F.col("item")["video_id"]  # only a JSON string names a video
    video_id = F.when(F.schema_of_variant(listed) == "STRING", F.try_variant_get(listed, "$", "string"))
    return (
        flat.where(video_id.isNotNull() & (video_id != ""))
        .select(
            "page_id",
            "user_name",
            "page_no",
            F.col("pos").cast("int").alias("pos"),
            video_id.alias("video_id"),
            F.col("item")["title"].alias("title"),
            youtube_watch_url(video_id).alias("url"),
            "next_page_token",
        )
        .dropDuplicates(["page_id", "pos"])
    )


def youtube_listing_pages(pages: DataFrame) -> DataFrame:
    """Video-list pages with their item count; a page with no items ends a listing."""
    v = F.col("_v")
    return (
        with_body(pages_of(pages, "youtube", "video_list"))
        .select(
            "page_id",
            "user_name",
            "page_no",
            F.coalesce(F.size(field(v, "$.items", "array<variant>")), F.lit(0)).alias("n_items"),
        )
        .dropDuplicates(["page_id"])
    )


def youtube_page_comments(pages: DataFrame) -> DataFrame:
    """Top-level comment texts of stored comment-thread pages, replies left out."""
    v = F.col("_v")
    return (
        with_body(pages_of(pages, "youtube", "comment_threads"))
        .select(
            "page_id",
            "user_name",
            "video_id",
            "page_no",
            F.posexplode(records(v, "$.items", [("text", "$.snippet.topLevelComment.snippet.textDisplay", "string")])).alias(
                "pos", "item"
            ),
        )
        .select(
            "page_id",
            "user_name",
            "video_id",
            "page_no",
            F.col("pos").cast("int").alias("pos"),
            F.col("item")["text"].alias("text"),
        )
        .dropDuplicates(["page_id", "pos"])
    )


def tiktok_videos(pages: DataFrame) -> DataFrame:
    """One row per non-null profile entry, with defaults for missing or null fields."""
    v = F.col("_v")
    flat = with_body(pages_of(pages, "tiktok", "profile")).select(
        "page_id",
        "user_name",
        F.posexplode(records(v, "$.entries", PROFILE_FIELDS)).alias("pos", "e"),
    )
    e = F.col("e")
    video_id = F.coalesce(e["id"], F.lit(""))
    url = F.coalesce(
        F.nullif(e["url"], F.lit("")),
        F.nullif(e["webpage_url"], F.lit("")),
        tiktok_video_url(F.col("user_name"), video_id),
    )
    return (
        flat.where(e.isNotNull())
        .select(
            "page_id",
            "user_name",
            F.col("pos").cast("int").alias("pos"),
            video_id.alias("video_id"),
            url.alias("url"),
            F.coalesce(e["title"], F.lit("")).alias("title"),
            F.coalesce(e["like_count"], F.lit(0)).cast("bigint").alias("likes"),
            F.coalesce(e["view_count"], F.lit(0)).cast("bigint").alias("views"),
            F.coalesce(e["upload_date"], F.lit("N/A")).alias("date"),
        )
        .dropDuplicates(["page_id", "pos"])
    )


def tiktok_comment_details(pages: DataFrame) -> DataFrame:
    """Full comment records of stored app comment pages."""
    v = F.col("_v")
    flat = with_body(pages_of(pages, "tiktok", "comment_list")).select(
        "page_id",
        "user_name",
        "video_id",
        "page_no",
        F.posexplode(records(v, "$.comments", APP_COMMENT_FIELDS)).alias("pos", "c"),
    )
    c = F.col("c")
    return flat.select(
        "page_id",
        "user_name",
        "video_id",
        "page_no",
        F.col("pos").cast("int").alias("pos"),
        F.coalesce(c["text"], F.lit("")).alias("text"),
        F.coalesce(c["unique_id"], F.lit("")).alias("author_username"),
        F.coalesce(c["nickname"], F.lit("")).alias("author_nickname"),
        F.coalesce(c["digg_count"], F.lit(0)).cast("bigint").alias("likes"),
        F.coalesce(c["reply_comment_total"], F.lit(0)).cast("bigint").alias("replies"),
        c["create_time"].cast("bigint").alias("timestamp"),
        c["cid"].alias("comment_id"),
    ).dropDuplicates(["page_id", "pos"])


def comment_page_states(pages: DataFrame | PageIndex) -> DataFrame:
    """Comment pages of both platforms, each once, as ``comment_page_copies`` describes them."""
    return pages.states if isinstance(pages, PageIndex) else comment_page_copies(pages).dropDuplicates(["page_id"])


def comment_page_copies(pages: DataFrame) -> DataFrame:
    """Comment pages of both platforms with error and last-page flags and item counts; a page landed twice is there twice.

    A page is an error when its status is not 200 or its body is not valid JSON.
    A video-site page is last when it has no continuation token; an app page is
    last when ``has_more`` is not truthy or its comment list is empty or null.
    """
    v = F.col("_v")
    comment_kinds = ((F.col("platform") == "youtube") & (F.col("kind") == "comment_threads")) | (
        (F.col("platform") == "tiktok") & (F.col("kind") == "comment_list")
    )
    yt_items = F.size(field(v, "$.items", "array<variant>"))
    tt_items = F.size(field(v, "$.comments", "array<variant>"))
    n_items = F.coalesce(F.when(F.col("platform") == "youtube", yt_items).otherwise(tt_items), F.lit(0))
    token = field(v, "$.nextPageToken", "string")
    has_more = field(v, "$.has_more", "string").isin(HAS_MORE_TRUE)
    is_last = F.when(
        F.col("platform") == "youtube", token.isNull() | (token == "")
    ).otherwise(~F.coalesce(has_more, F.lit(False)) | F.coalesce(tt_items, F.lit(0)).__eq__(0))
    return (
        with_body(pages.where(comment_kinds))
        .select(
            "page_id",
            "platform",
            "user_name",
            "video_id",
            "page_no",
            ((F.col("status") != OK) | v.isNull()).alias("is_error"),
            F.coalesce(is_last, F.lit(True)).alias("is_last"),
            n_items.cast("int").alias("n_items"),
        )
    )


def extract_page_fields(pages: DataFrame) -> DataFrame:
    """Request fields aid, msToken and region read from stored app video pages."""
    html = F.col("body")
    return (
        pages.where((F.col("platform") == "tiktok") & (F.col("kind") == "video_page"))
        .select(
            "page_id",
            "user_name",
            "video_id",
            F.coalesce(first_match(html, AID_PATTERN), F.lit(DEFAULT_AID)).alias("aid"),
            first_match(html, MS_TOKEN_PATTERN).alias("ms_token"),
            first_match(html, REGION_PATTERN).alias("region"),
        )
        .dropDuplicates(["page_id"])
    )


RETRYABLE_REASONS = ["quotaExceeded", "dailyLimitExceeded"]


def classify_fetch_errors(pages: DataFrame) -> DataFrame:
    """Failed fetches with their reason; a video-site 403 for quota is retryable."""
    reason = F.coalesce(
        field(parsed_body(pages), "$.error.errors[0].reason", "string"), F.lit("")
    )
    return (
        pages.where(F.col("status") != OK)
        .select("page_id", "platform", "kind", "user_name", "status", reason.alias("reason"))
        .dropDuplicates(["page_id"])
        .withColumn(
            "retryable",
            (F.col("platform") == "youtube") & (F.col("status") == 403) & F.col("reason").isin(RETRYABLE_REASONS),
        )
    )
