"""Per-creator sentiment summaries, the cross-platform merge and label statistics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crowdpulse.functions.numeric import round_exact, round_rint
from crowdpulse.operators.ranking import global_rank, top_k
from crowdpulse.schemas import SUMMARY_MEASURES

LABEL_VALUES = {"Positive": 1, "Neutral": 0, "Negative": -1}
MEASURES = [name for name, _ in SUMMARY_MEASURES]
PLATFORMS = ("youtube", "tiktok")
# Confidences are summed as decimals with all their digits, so that the sum is exact and
# does not depend on the order in which partitions are added.
EXACT_SUM = "decimal(28,18)"


def sentiment_value(label: Column) -> Column:
    """1 for exactly Positive, 0 for Neutral, -1 for Negative, null otherwise."""
    return (
        F.when(label == "Positive", F.lit(1))
        .when(label == "Neutral", F.lit(0))
        .when(label == "Negative", F.lit(-1))
        .cast("int")
    )


def signed_confidence() -> Column:
    """A row's exact contribution to a score: its confidence, negated for Negative and 0 for Neutral."""
    confidence = F.col("confidence").cast(EXACT_SUM)
    value = sentiment_value(F.col("predicted_sentiment"))
    return F.when(value == 1, confidence).when(value == -1, -confidence).when(value == 0, F.lit(0).cast(EXACT_SUM))


def sentiment_sums(labelled: DataFrame, *keys: str) -> DataFrame:
    """Comments, label counts and the exact weighted sum per group; sums of parts can be added up."""
    label = F.col("predicted_sentiment")
    return labelled.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("total_comments"),
        F.count_if(label == "Positive").alias("positive_count"),
        F.count_if(label == "Negative").alias("negative_count"),
        F.count_if(label == "Neutral").alias("neutral_count"),
        F.coalesce(F.sum(signed_confidence()), F.lit(0).cast(EXACT_SUM)).alias("_weighted"),
    )


def summarise_platform_sentiment(labelled: DataFrame) -> DataFrame:
    """One row per (platform, creator): label counts, shares and the weighted score.

    One aggregate computes every measure (partial aggregation before the shuffle).
    The score is the sum of confidence x value over the creator's rows divided by
    all its rows, so rows with an unknown label or a null confidence dilute it.
    """
    return summary_from_sums(sentiment_sums(labelled.where(F.col("user_name").isNotNull()), "platform", "user_name"))


def summary_from_sums(sums: DataFrame) -> DataFrame:
    """Shares and score from counts and the exact weighted sum."""
    total = F.col("total_comments").cast("double")

    def share(c: str) -> Column:
        return round_rint(F.col(c).cast("double") / total * F.lit(100.0))

    return sums.select(
        "platform",
        "user_name",
        F.col("total_comments").cast("bigint"),
        F.col("positive_count").cast("bigint"),
        share("positive_count").alias("positive_pct"),
        F.col("negative_count").cast("bigint"),
        share("negative_count").alias("negative_pct"),
        F.col("neutral_count").cast("bigint"),
        share("neutral_count").alias("neutral_pct"),
        round_rint(F.col("_weighted").cast("double") / total * F.lit(100.0)).alias("sentiment_score"),
    )


def merge_global_sentiment(summary: DataFrame) -> DataFrame:
    """Full outer join of the two platform summaries by creator name, with a global score.

    The global score is the unweighted mean of the two (already rounded) platform
    scores when the creator is present on both, else the present platform's score.
    """
    sides = []
    for p in PLATFORMS:
        side = summary.where(F.col("platform") == p).select(
            "user_name", *[F.col(m).alias(f"{p}_{m}") for m in MEASURES]
        )
        sides.append(side)
    merged = sides[0].join(sides[1], "user_name", "full")
    filled = merged.select(
        "user_name",
        *[
            F.coalesce(F.col(f"{p}_{m}"), F.lit(0).cast(dtype)).cast(dtype).alias(f"{p}_{m}")
            for p in PLATFORMS
            for m, dtype in SUMMARY_MEASURES
        ],
    )
    yt_on = F.col("youtube_total_comments") > 0
    tt_on = F.col("tiktok_total_comments") > 0
    yt, tt = F.col("youtube_sentiment_score"), F.col("tiktok_sentiment_score")
    score = (
        F.when(yt_on & tt_on, round_exact((yt + tt) / F.lit(2.0), 2))
        .when(yt_on, round_exact(yt, 2))
        .when(tt_on, round_exact(tt, 2))
        .otherwise(F.lit(0.0))
    )
    return filled.withColumn("global_score", score)


def rank_creators(merged: DataFrame, k: int | None = None) -> DataFrame:
    """Add each creator's rank by global score, best first, ties by name; optionally only the top ``k``."""
    if k is not None:
        head = top_k(merged, [F.desc("global_score"), F.asc("user_name")], k)
        return head.withColumn("rank", F.col("rank").cast("bigint")).orderBy("rank")
    return global_rank(merged, "global_score", "user_name").orderBy("rank")


def label_distribution(labelled: DataFrame) -> DataFrame:
    """Count and share of each of the three labels per platform, zeros included."""
    label = F.col("predicted_sentiment")
    per_platform = labelled.groupBy("platform").agg(
        F.count(F.lit(1)).alias("_total"),
        F.count_if(label == "Positive").alias("Positive"),
        F.count_if(label == "Negative").alias("Negative"),
        F.count_if(label == "Neutral").alias("Neutral"),
    )
    long = per_platform.select(
        "platform",
        "_total",
        F.explode(
            F.array(*[F.struct(F.lit(n).alias("label"), F.col(n).alias("label_count")) for n in LABEL_VALUES])
        ).alias("x"),
    )
    return long.select(
        "platform",
        F.col("x.label").alias("label"),
        F.col("x.label_count").cast("bigint").alias("label_count"),
        round_exact(F.col("x.label_count") / F.col("_total") * F.lit(100.0), 1).alias("pct"),
    )


def source_breakdown(labelled: DataFrame) -> DataFrame:
    """Count and share of rows per prediction source and platform."""
    counts = labelled.groupBy("platform", "prediction_source").agg(F.count(F.lit(1)).alias("source_count"))
    totals = counts.groupBy("platform").agg(F.sum("source_count").alias("_total"))
    return counts.join(totals, "platform").select(
        "platform",
        "prediction_source",
        F.col("source_count").cast("bigint"),
        round_exact(F.col("source_count") / F.col("_total") * F.lit(100.0), 1).alias("pct"),
    )


def likes_by_sentiment(labelled: DataFrame) -> DataFrame:
    """Likes per stored label on the app's labelled comments (a null label is a group)."""
    return (
        labelled.where(F.col("platform") == "tiktok")
        .groupBy("predicted_sentiment")
        .agg(
            F.count(F.lit(1)).alias("comments"),
            F.coalesce(F.sum("comment_likes"), F.lit(0)).cast("bigint").alias("total_likes"),
            F.avg("comment_likes").alias("mean_likes"),
        )
    )


def platform_score_gap(merged: DataFrame) -> DataFrame:
    """Creators present on both platforms and how differently the two audiences score them.

    ``gap`` is the app score minus the video-site score (2 places, exact halves to
    even); ``warmer_on`` names the platform with the higher score, or 'equal'.
    """
    both = merged.where((F.col("youtube_total_comments") > 0) & (F.col("tiktok_total_comments") > 0))
    gap = round_exact(F.col("tiktok_sentiment_score") - F.col("youtube_sentiment_score"), 2)
    return both.select(
        "user_name",
        "youtube_sentiment_score",
        "tiktok_sentiment_score",
        gap.alias("gap"),
        F.when(gap > 0, F.lit("tiktok")).when(gap < 0, F.lit("youtube")).otherwise(F.lit("equal")).alias("warmer_on"),
    )
