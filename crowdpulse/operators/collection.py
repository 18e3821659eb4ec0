"""Collection jobs over landed API pages: pagination, video order, budgets, progress.

Collection is re-expressed over stored responses: instead of paging through an
API in nested loops, every page that was fetched is a row, and the loop's stop
rules become window functions over (video, page number) and (creator, video
number). The stop rules are monotone, so prefix sums reproduce them exactly.

``pages`` are landed pages, or a ``PageIndex`` of them, with which only those
functions that return comments read their texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crowdpulse.functions.text import one_line
from crowdpulse.operators.ranking import row_number_in_slices
from crowdpulse.sources import landed
from crowdpulse.sources.landed import PageIndex

PER_VIDEO = 100
MINIMUM = 100
MAXIMUM = 1000
VIDEOS_PER_PAGE = 10
TIKTOK_TARGET_VIDEOS = 10

_before = Window.unboundedPreceding


def valid_pages(pages: DataFrame | PageIndex) -> DataFrame:
    """Usable comment pages of each video, with the running item cursor.

    Per (platform, video) in page order, pages are kept up to the first error,
    the first missing page number or the first last page (inclusive), whichever
    comes first.
    """
    states = landed.comment_page_states(pages)
    w = Window.partitionBy("platform", "video_id").orderBy("page_no", "page_id")
    upto = w.rowsBetween(_before, Window.currentRow)
    earlier = w.rowsBetween(_before, -1)
    flagged = states.select(
        "*",
        (F.row_number().over(w) - 1).alias("_expected"),
        F.max(F.col("is_error").cast("int")).over(upto).alias("_errors"),
        F.coalesce(F.max(F.col("is_last").cast("int")).over(earlier), F.lit(0)).alias("_ended"),
        F.coalesce(F.sum("n_items").over(earlier), F.lit(0)).cast("bigint").alias("cursor"),
    )
    return flagged.where(
        (F.col("_errors") == 0) & (F.col("page_no") == F.col("_expected")) & (F.col("_ended") == 0)
    ).select("page_id", "platform", "user_name", "video_id", "page_no", "n_items", "cursor")


def page_comments(pages: DataFrame | PageIndex) -> DataFrame:
    """Comments of both platforms on valid pages: platform, user_name, video_id, page_no, pos, text."""
    valid = valid_pages(pages).select("page_id")
    yt = landed.youtube_page_comments(landed.all_pages(pages)).select(
        F.lit("youtube").alias("platform"), "page_id", "user_name", "video_id", "page_no", "pos", "text"
    )
    tt = landed.tiktok_comment_details(landed.all_pages(pages)).select(
        F.lit("tiktok").alias("platform"), "page_id", "user_name", "video_id", "page_no", "pos", "text"
    )
    return yt.unionByName(tt).join(valid, "page_id", "left_semi")


def valid_app_comments(pages: DataFrame | PageIndex) -> DataFrame:
    """Full app comment records on valid pages."""
    valid = valid_pages(pages).where(F.col("platform") == "tiktok").select("page_id")
    return landed.tiktok_comment_details(landed.all_pages(pages)).join(valid, "page_id", "left_semi")


def cap_per_video(pages: DataFrame | PageIndex, limit: int = PER_VIDEO) -> DataFrame:
    """The first ``limit`` comments of each video in page order."""
    w = Window.partitionBy("platform", "video_id").orderBy("page_no", "pos")
    return (
        page_comments(pages)
        .withColumn("_r", F.row_number().over(w))
        .where(F.col("_r") <= limit)
        .select("platform", "user_name", "video_id", "page_no", "pos", "text")
    )


def order_videos(pages: DataFrame | PageIndex) -> DataFrame:
    """Each creator's videos numbered from 1 in listing order (see ``listed_videos``)."""
    return listed_videos(pages).drop("title")


def listed_videos(pages: DataFrame | PageIndex) -> DataFrame:
    """Each creator's videos with title, numbered from 1 in listing order; a repeat keeps its first place.

    A video-site listing stops at its first page without items.
    """
    listing = landed.youtube_listing_pages(landed.listing_pages(pages))
    stops = (
        listing.where(F.col("n_items") == 0)
        .groupBy("user_name")
        .agg(F.min(F.struct("page_no", "page_id")).alias("_stop"))
    )
    yt = (
        landed.youtube_videos(landed.listing_pages(pages))
        .join(stops, "user_name", "left")
        .where(F.col("_stop").isNull() | (F.struct("page_no", "page_id") < F.col("_stop")))
        .select(
            F.lit("youtube").alias("platform"),
            "user_name",
            "video_id",
            "title",
            F.struct(F.col("page_no").cast("long").alias("a"), F.col("page_id").alias("b"), F.col("pos").cast("long").alias("c")).alias("_at"),
        )
    )
    tt = landed.tiktok_videos(landed.listing_pages(pages)).select(
        F.lit("tiktok").alias("platform"),
        "user_name",
        "video_id",
        "title",
        F.struct(F.col("page_id").alias("a"), F.lit(0).cast("long").alias("b"), F.col("pos").cast("long").alias("c")).alias("_at"),
    )
    first = yt.unionByName(tt).groupBy("platform", "user_name", "video_id").agg(
        F.min("_at").alias("_at"), F.min(F.struct("_at", "title"))["title"].alias("title")
    )
    # Numbered per listing page (the leading order key), so a creator with a huge
    # listing is spread over many tasks; pages are shifted by earlier pages' sizes.
    numbered = row_number_in_slices(
        first.withColumn("_page", F.col("_at.a")), ["platform", "user_name"], "_page", [F.col("_at"), F.col("video_id")], "_no"
    )
    return numbered.select("platform", "user_name", "video_id", "title", F.col("_no").cast("int").alias("video_no"))


def video_availability(pages: DataFrame | PageIndex) -> DataFrame:
    """Comments a video offers on its valid pages: (platform, video_id, avail)."""
    return valid_pages(pages).groupBy("platform", "video_id").agg(F.sum("n_items").cast("bigint").alias("avail"))


def _budget_input(pages: DataFrame | PageIndex, ledger: DataFrame, platform: str) -> DataFrame:
    videos = order_videos(pages).where(F.col("platform") == platform)
    avail = video_availability(pages).where(F.col("platform") == platform).drop("platform")
    done = ledger.where((F.col("platform") == platform) & (F.col("kind") == "video")).select(
        F.col("key").alias("video_id"), F.lit(True).alias("_done")
    )
    return (
        videos.join(avail, "video_id", "left")
        .join(done, "video_id", "left")
        .select(
            "user_name",
            "video_id",
            "video_no",
            F.when(F.col("_done"), F.lit(0)).otherwise(F.coalesce("avail", F.lit(0))).cast("bigint").alias("avail"),
        )
    )


def _with_priors(videos: DataFrame, amount: Column, page_size: int) -> DataFrame:
    """Add ``_n`` (= amount), ``_prior`` (sum of ``_n`` over the creator's earlier videos)
    and ``_prior_pages`` (sum over videos of earlier listing pages of ``page_size``).

    Prefix sums run inside each listing page (at most ``page_size`` videos per
    window) and are shifted by the page totals of earlier pages, so a creator with
    a long listing is never summed by one task over all its videos.
    """
    staged = videos.withColumn("_n", amount).withColumn(
        "_page", F.floor((F.col("video_no") - 1) / page_size).cast("bigint")
    )
    in_page = Window.partitionBy("user_name", "_page").orderBy("video_no").rowsBetween(_before, -1)
    local = staged.withColumn("_local", F.coalesce(F.sum("_n").over(in_page), F.lit(0)))
    pages = staged.groupBy("user_name", "_page").agg(F.sum("_n").alias("_page_total"))
    earlier = Window.partitionBy("user_name").orderBy("_page").rowsBetween(_before, -1)
    offsets = pages.select("user_name", "_page", F.coalesce(F.sum("_page_total").over(earlier), F.lit(0)).alias("_prior_pages"))
    return local.join(offsets, ["user_name", "_page"]).withColumn("_prior", F.col("_prior_pages") + F.col("_local"))


def youtube_take(
    videos: DataFrame,
    per_video: int = PER_VIDEO,
    minimum: int = MINIMUM,
    maximum: int = MAXIMUM,
    page_size: int = VIDEOS_PER_PAGE,
) -> DataFrame:
    """Budget rule of the video site over (user_name, video_id, video_no, avail) rows.

    Whole listing pages of ``page_size`` videos are taken until ``minimum``
    comments are reached (tested only between pages), never passing ``maximum``;
    a video gives at most ``per_video`` comments.
    """
    staged = _with_priors(videos, F.least(F.col("avail"), F.lit(per_video)), page_size)
    return staged.where((F.col("_prior_pages") < minimum) & (F.col("_prior") < maximum)).select(
        "user_name",
        "video_id",
        "video_no",
        "avail",
        F.least(F.col("_n"), F.lit(maximum) - F.col("_prior")).cast("bigint").alias("taken"),
    )


def tiktok_take(
    videos: DataFrame, target_videos: int = TIKTOK_TARGET_VIDEOS, minimum: int = MINIMUM, maximum: int = MAXIMUM
) -> DataFrame:
    """Budget rule of the app over (user_name, video_id, video_no, avail) rows.

    Videos are taken until ``maximum`` comments, or until both ``target_videos``
    videos and ``minimum`` comments are reached; there is no per-video cap.
    """
    staged = _with_priors(videos, F.col("avail"), VIDEOS_PER_PAGE)
    keep = (F.col("_prior") < maximum) & ~((F.col("video_no") > target_videos) & (F.col("_prior") >= minimum))
    return staged.where(keep).select(
        "user_name",
        "video_id",
        "video_no",
        "avail",
        F.least(F.col("avail"), F.lit(maximum) - F.col("_prior")).cast("bigint").alias("taken"),
    )


def youtube_budget(pages: DataFrame | PageIndex, ledger: DataFrame, **rule) -> DataFrame:
    """Videos of each resolved video-site creator to collect, and the comments each gives.

    A finished video keeps its place in the listing but gives nothing.
    """
    resolved = landed.resolve_channels(landed.listing_pages(pages)).where("resolved").select("user_name")
    videos = _budget_input(pages, ledger, "youtube").join(resolved, "user_name", "left_semi")
    return youtube_take(videos, **rule)


def tiktok_budget(pages: DataFrame | PageIndex, ledger: DataFrame, **rule) -> DataFrame:
    """Videos of each app creator to collect, and the comments each gives."""
    return tiktok_take(_budget_input(pages, ledger, "tiktok"), **rule)


def budgets(pages: DataFrame | PageIndex, ledger: DataFrame, **rule) -> DataFrame:
    yt = youtube_budget(pages, ledger, **rule).withColumn("platform", F.lit("youtube"))
    tt = tiktok_budget(pages, ledger, **rule).withColumn("platform", F.lit("tiktok"))
    return yt.unionByName(tt)


def collection_totals(pages: DataFrame | PageIndex, ledger: DataFrame) -> DataFrame:
    per_creator = budgets(pages, ledger).groupBy("platform", "user_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("videos"), F.sum("taken").cast("bigint").alias("comments")
    )
    per_platform = per_creator.groupBy("platform").agg(F.sum("comments").cast("bigint").alias("platform_comments"))
    return per_creator.join(per_platform, "platform").select(
        "platform", "user_name", "videos", "comments", "platform_comments"
    )


def roster_names(roster: DataFrame) -> DataFrame:
    return roster.select("username").distinct()


def shortfall_creators(roster: DataFrame, pages: DataFrame | PageIndex, ledger: DataFrame, minimum: int = MINIMUM) -> DataFrame:
    """Roster creators with landed pages of a platform still under ``minimum`` comments."""
    crawled = landed.all_pages(pages).select("platform", F.col("user_name").alias("username")).distinct()
    creators = crawled.join(roster_names(roster), "username", "left_semi")
    totals = collection_totals(pages, ledger).select("platform", F.col("user_name").alias("username"), "comments")
    return (
        creators.join(totals, ["platform", "username"], "left")
        .select("platform", "username", F.coalesce("comments", F.lit(0)).cast("bigint").alias("collected"))
        .where(F.col("collected") < minimum)
    )


def pending_creators(roster: DataFrame, pages: DataFrame | PageIndex, ledger: DataFrame) -> DataFrame:
    """Roster creators not finished per platform; unresolved video-site creators are pending."""
    names = roster_names(roster)
    done = ledger.where(F.col("kind") == "creator")
    tt_done = done.where(F.col("platform") == "tiktok").select(F.col("key").alias("username"))
    tt = names.join(tt_done, "username", "left_anti").select(F.lit("tiktok").alias("platform"), "username")
    channels = landed.resolve_channels(landed.listing_pages(pages)).select(F.col("user_name").alias("username"), "channel_id")
    yt_done = done.where(F.col("platform") == "youtube").select(F.col("key").alias("channel_id"), F.lit(True).alias("_done"))
    yt = (
        names.join(channels, "username", "left")
        .join(yt_done, "channel_id", "left")
        .where(F.col("_done").isNull())
        .select(F.lit("youtube").alias("platform"), "username")
    )
    return yt.unionByName(tt)


def pending_videos(pages: DataFrame | PageIndex, ledger: DataFrame) -> DataFrame:
    done = ledger.where(F.col("kind") == "video").select("platform", F.col("key").alias("video_id"))
    return order_videos(pages).join(done, ["platform", "video_id"], "left_anti").select(
        "platform", "user_name", "video_id", "video_no"
    )


def finished_keys(pages: DataFrame | PageIndex, ledger: DataFrame, budget: DataFrame | None = None) -> DataFrame:
    """Creators and videos finished by this run, as ledger keys; ``budget`` is ``budgets`` of the same input, if at hand."""
    videos = valid_pages(pages).select("platform", F.lit("video").alias("kind"), F.col("video_id").alias("key"))
    budget = budgets(pages, ledger) if budget is None else budget
    kept = budget.select("platform", "user_name").distinct()
    channels = landed.resolve_channels(landed.listing_pages(pages)).where("resolved").select("user_name", "channel_id")
    yt = kept.where(F.col("platform") == "youtube").join(channels, "user_name").select(
        "platform", F.lit("creator").alias("kind"), F.col("channel_id").alias("key")
    )
    tt = kept.where(F.col("platform") == "tiktok").select("platform", F.lit("creator").alias("kind"), F.col("user_name").alias("key"))
    return videos.unionByName(yt).unionByName(tt).where(F.col("key").isNotNull()).distinct()


def update_ledger(pages: DataFrame | PageIndex, ledger: DataFrame) -> DataFrame:
    """Saved progress plus the work finished in this run, as a set of keys."""
    return ledger.select("platform", "kind", "key").unionByName(finished_keys(pages, ledger)).distinct()


def expand_roster(roster: DataFrame, pages: DataFrame | PageIndex) -> DataFrame:
    """Roster creators -> their listed videos -> the comments stored for each video."""
    videos = order_videos(pages).join(
        roster_names(roster).withColumnRenamed("username", "user_name"), "user_name", "left_semi"
    )
    comments = page_comments(pages).select("platform", "video_id", "page_no", "pos", "text")
    return videos.join(comments, ["platform", "video_id"]).select(
        "platform", F.col("user_name").alias("username"), "video_id", "video_no", "page_no", "pos", "text"
    )


COMMENT_ROW_COLUMNS = ["platform", "user_name", "channel_title", "video_id", "comment", "comment_likes", "source_id"]


def comment_records(pages: DataFrame | PageIndex) -> DataFrame:
    valid = valid_pages(pages).select("page_id")
    titles = landed.resolve_channels(landed.listing_pages(pages)).select("user_name", F.col("channel_title"))
    yt = (
        landed.youtube_page_comments(landed.all_pages(pages))
        .join(valid, "page_id", "left_semi")
        .join(titles, "user_name", "left")
        .select(
            F.lit("youtube").alias("platform"),
            "page_id",
            "user_name",
            "channel_title",
            "video_id",
            "page_no",
            "pos",
            one_line(F.col("text")).alias("comment"),
            F.lit(None).cast("bigint").alias("comment_likes"),
            F.lit(None).cast("string").alias("source_id"),
        )
    )
    tt = landed.tiktok_comment_details(landed.all_pages(pages)).join(valid, "page_id", "left_semi").select(
        F.lit("tiktok").alias("platform"),
        "page_id",
        "user_name",
        F.lit(None).cast("string").alias("channel_title"),
        "video_id",
        "page_no",
        "pos",
        F.col("text").alias("comment"),
        F.col("likes").alias("comment_likes"),
        F.col("comment_id").alias("source_id"),
    )
    return yt.unionByName(tt)


def comment_rows(pages: DataFrame | PageIndex) -> DataFrame:
    """Flattened comments narrowed to the shared comment table, keyed by roster handle.

    On the video site the text is made one line and the channel title is kept;
    on the app the raw text, its likes and the platform's comment id are kept.
    """
    return comment_records(pages).select(*COMMENT_ROW_COLUMNS)


def collected_comments(
    roster: DataFrame, pages: DataFrame | PageIndex, ledger: DataFrame, platform: str, maximum: int = MAXIMUM,
    budget: DataFrame | None = None,
) -> DataFrame:
    """The comment export of one platform under the budgets, skipping finished work.

    Pending roster creators are walked to their videos; each kept video gives its
    first ``taken`` comments in page order, and finished videos give none. A video that
    several roster names list, because they share a channel, is taken once. ``budget`` is
    ``budgets`` of the same pages, ledger and maximum, if at hand.
    """
    budget = budgets(pages, ledger, maximum=maximum) if budget is None else budget
    pending = pending_creators(roster, pages, ledger).where(F.col("platform") == platform).select(
        F.col("username").alias("user_name")
    )
    plan = (
        budget.where((F.col("platform") == platform) & (F.col("taken") > 0))
        .join(pending, "user_name", "left_semi")
        .groupBy("video_id")
        .agg(F.max("taken").alias("taken"))
    )
    w = Window.partitionBy("video_id").orderBy("page_no", "pos")
    return (
        comment_records(pages)
        .where(F.col("platform") == platform)
        .join(plan, "video_id")
        .withColumn("_r", F.row_number().over(w))
        # taken never exceeds the maximum; the literal bound lets Spark cut each
        # task's rows per video before the shuffle (a partial window group limit).
        .where((F.col("_r") <= F.lit(maximum)) & (F.col("_r") <= F.col("taken")))
        .select(*COMMENT_ROW_COLUMNS)
    )


def unresolved_creators(roster: DataFrame, pages: DataFrame | PageIndex) -> DataFrame:
    """Rejects: roster names without a channel, and app creators whose profile listed no video."""
    names = roster_names(roster)
    resolved = landed.resolve_channels(landed.listing_pages(pages)).where("resolved").select(F.col("user_name").alias("username"))
    yt = names.join(resolved, "username", "left_anti").select(
        F.lit("youtube").alias("platform"),
        "username",
        F.concat(F.lit("[ERROR] channel not found: "), F.col("username")).alias("message"),
    )
    profiled = landed.pages_of(landed.listing_pages(pages), "tiktok", "profile", ok_only=False).select(F.col("user_name").alias("username")).distinct()
    listed = landed.tiktok_videos(landed.listing_pages(pages)).select(F.col("user_name").alias("username")).distinct()
    tt = (
        names.join(profiled, "username", "left_semi")
        .join(listed, "username", "left_anti")
        .select(
            F.lit("tiktok").alias("platform"),
            "username",
            F.concat(F.lit("[WARN] no videos: "), F.col("username")).alias("message"),
        )
    )
    return yt.unionByName(tt)


def crawl_error_rates(pages: DataFrame | PageIndex) -> DataFrame:
    distinct = pages.select("page_id", "platform", "kind", "status").dropDuplicates(["page_id"])
    return distinct.groupBy("platform", "kind").agg(
        F.count(F.lit(1)).cast("bigint").alias("pages"),
        F.count_if(F.col("status") != landed.OK).cast("bigint").alias("error_pages"),
    ).withColumn("error_rate", F.col("error_pages") / F.col("pages"))


def title_handle_mismatch(pages: DataFrame | PageIndex) -> DataFrame:
    ch = landed.resolve_channels(landed.listing_pages(pages)).where("resolved")
    differs = ~F.coalesce(F.col("channel_title") == F.col("user_name"), F.lit(False))
    return ch.where(differs).select(
        "user_name",
        "channel_title",
        F.when(F.lower("channel_title") == F.lower("user_name"), F.lit("case_only")).otherwise(F.lit("different")).alias(
            "mismatch"
        ),
    )
