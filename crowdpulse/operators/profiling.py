"""Profiles of the comment data: frequent texts, overlaps, emoji, commenters, volumes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crowdpulse.functions import emoji as E
from crowdpulse.operators.ranking import top_k

# Relative accuracy parameter of percentile_approx: rank error at most n / 10000.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01
# Creators whose sketch estimate is below this get an exact distinct count.
EXACT_BELOW = 200


def most_frequent_comments(comments: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most repeated non-null texts per platform (ties by text), with creators reached.

    ``row_number() <= k`` lets Spark cut each task's rows to k per platform before
    the shuffle, so the final ranking sees at most k rows per task and platform.
    """
    counts = (
        comments.where(F.col("comment").isNotNull())
        .groupBy("platform", "comment")
        .agg(F.count(F.lit(1)).alias("comment_count"), F.count_distinct("user_name").alias("n_creators"))
    )
    w = Window.partitionBy("platform").orderBy(F.desc("comment_count"), F.asc("comment"))
    return (
        counts.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("platform", "rank", "comment", F.col("comment_count").cast("bigint"), F.col("n_creators").cast("bigint"))
    )


def creator_platform_overlap(active: DataFrame) -> DataFrame:
    """Active creator names on both platforms, on the video site only, or on the app only."""
    yt = active.where(F.col("platform") == "youtube").select("user_name").distinct().withColumn("_yt", F.lit(True))
    tt = active.where(F.col("platform") == "tiktok").select("user_name").distinct().withColumn("_tt", F.lit(True))
    both = yt.join(tt, "user_name", "full").select(
        F.when(F.col("_yt") & F.col("_tt"), F.lit("both"))
        .when(F.col("_yt"), F.lit("youtube_only"))
        .otherwise(F.lit("tiktok_only"))
        .alias("presence")
    )
    counts = both.groupBy("presence").agg(F.count(F.lit(1)).alias("n"))
    grid = active.sparkSession.createDataFrame([("both",), ("youtube_only",), ("tiktok_only",)], "presence string")
    return grid.join(counts, "presence", "left").select(
        "presence", F.coalesce("n", F.lit(0)).cast("bigint").alias("n_creators")
    )


def top_emoji_per_creator(comments: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` emoji clusters each creator's comments use most (ties by cluster)."""
    uses = (
        comments.select("platform", "user_name", F.explode(E.clusters(F.col("comment"))).alias("cluster"))
        .groupBy("platform", "user_name", "cluster")
        .agg(F.count(F.lit(1)).alias("uses"))
    )
    w = Window.partitionBy("platform", "user_name").orderBy(F.desc("uses"), F.asc("cluster"))
    return (
        uses.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("platform", "user_name", "rank", "cluster", F.col("uses").cast("bigint"))
    )


def top_commenters(app_comments: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` app authors with most comments, and how many creators they reached."""
    per_author = (
        app_comments.where(F.col("author_username") != "")
        .groupBy("author_username")
        .agg(F.count(F.lit(1)).alias("comments"), F.count_distinct("user_name").alias("creators"))
    )
    ranked = top_k(per_author, [F.desc("comments"), F.asc("author_username")], k)
    return ranked.select("rank", "author_username", F.col("comments").cast("bigint"), F.col("creators").cast("bigint"))


def approx_distinct_commenters(app_comments: DataFrame, exact_below: int = EXACT_BELOW) -> DataFrame:
    """Distinct commenters per app creator: a sketch estimate, exact for small audiences.

    A HyperLogLog++ sketch (1 % relative deviation) is merged per creator without
    moving author names. Creators whose estimate is below ``exact_below`` are then
    counted exactly from their (creator, author) pairs, which are few by definition.
    """
    rows = app_comments.where(F.col("author_username") != "").select("user_name", "author_username")
    sketch = rows.groupBy("user_name").agg(F.approx_count_distinct("author_username", DISTINCT_RSD).alias("_approx"))
    small = sketch.where(F.col("_approx") < exact_below).select("user_name")
    exact = (
        rows.join(small, "user_name", "left_semi")
        .distinct()
        .groupBy("user_name")
        .agg(F.count(F.lit(1)).alias("_exact"))
    )
    return sketch.join(exact, "user_name", "left").select(
        "user_name", F.coalesce("_exact", "_approx").cast("bigint").alias("commenters")
    )


def approx_creator_volume_quantiles(comments: DataFrame) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of comments per creator, per platform."""
    counts = (
        comments.where(F.col("user_name").isNotNull())
        .groupBy("platform", "user_name")
        .agg(F.count(F.lit(1)).alias("c"))
    )
    q = counts.groupBy("platform").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_creators"),
        F.percentile_approx("c", [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias("_q"),
    )
    return q.select(
        "platform",
        "n_creators",
        F.col("_q")[0].cast("bigint").alias("p50"),
        F.col("_q")[1].cast("bigint").alias("p90"),
        F.col("_q")[2].cast("bigint").alias("p99"),
    )
