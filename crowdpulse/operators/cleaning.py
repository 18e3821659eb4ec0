"""Cleaning a comment export: drop incomplete rows, drop small creators, cap big ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crowdpulse.functions.text import is_missing
from crowdpulse.operators.identity import OCCURRENCE, with_occurrence

CREATOR = ["platform", "user_name"]
MIN_COMMENTS = 10
CAP = 300
SEED = 42
# Sub-groups a creator is split into before its sample is cut, so that no task
# ranks more than SALT_BUCKETS * n rows of one creator.
SALT_BUCKETS = 32


def is_complete() -> Column:
    """Whether a raw comment row has a value in every column that its export really has.

    The video-site export has no likes column, so only the app's rows are tested for
    missing likes.
    """
    missing = (
        is_missing(F.col("user_name"))
        | is_missing(F.col("comment"))
        | ((F.col("platform") == "tiktok") & F.col("comment_likes").isNull())
    )
    return ~missing


def drop_null_rows(comments: DataFrame) -> DataFrame:
    """Drop incomplete rows of the raw comment table (values as stored)."""
    return comments.where(is_complete())


def creator_counts(df: DataFrame) -> DataFrame:
    return df.groupBy(*CREATOR).agg(F.count(F.lit(1)).alias("comment_count"))


def keep_active_creators(df: DataFrame, min_comments: int = MIN_COMMENTS) -> DataFrame:
    """Keep the rows of creators with at least ``min_comments`` rows (repeats count).

    The per-creator counts are a partial aggregate; the semi-join against them is
    broadcast by adaptive execution when they turn out small, and shuffled otherwise.
    """
    active = creator_counts(df).where(F.col("comment_count") >= min_comments).select(*CREATOR)
    return df.join(active, CREATOR, "left_semi")


def cap_per_creator(df: DataFrame, n: int = CAP, seed: int = SEED, salt_buckets: int = SALT_BUCKETS) -> DataFrame:
    """Exactly ``min(m, n)`` rows of each creator, drawn without replacement.

    Each row (repeats told apart by occurrence number) gets a seeded 64-bit hash;
    the rows with the n smallest hashes form the sample, which is uniform over
    n-subsets and repeatable for a seed whatever the partitioning. The cut is made
    in two rounds — first per (creator, salt), then per creator — so a hot creator
    is ranked by many tasks and its final round sees at most ``salt_buckets * n`` rows.
    """
    cols = df.columns
    numbered = with_occurrence(df)
    draw = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols], F.col(OCCURRENCE))
    keyed = numbered.withColumn("_draw", draw).withColumn(
        "_tie", F.sha2(F.to_json(F.struct(*[F.col(c) for c in cols], F.col(OCCURRENCE))), 256)
    )
    keyed = keyed.withColumn("_salt", F.pmod(F.col("_draw"), F.lit(salt_buckets)))
    first = Window.partitionBy(*CREATOR, "_salt").orderBy("_draw", "_tie")
    second = Window.partitionBy(*CREATOR).orderBy("_draw", "_tie")
    return (
        keyed.withColumn("_r", F.row_number().over(first))
        .where(F.col("_r") <= n)
        .withColumn("_r", F.row_number().over(second))
        .where(F.col("_r") <= n)
        .select(*cols)
    )


def clean_comment_export(comments: DataFrame, min_comments: int = MIN_COMMENTS, n: int = CAP, seed: int = SEED) -> DataFrame:
    """Drop incomplete rows, keep creators with enough rows, then cap each creator."""
    return (
        comments.transform(drop_null_rows)
        .transform(lambda d: keep_active_creators(d, min_comments))
        .transform(lambda d: cap_per_creator(d, n, seed))
    )


def low_volume_audit(comments: DataFrame, below: int = 9) -> DataFrame:
    """Creators with fewer than ``below`` complete rows, and the rows they hold per platform."""
    counts = creator_counts(drop_null_rows(comments)).where(F.col("comment_count") < below)
    totals = counts.groupBy("platform").agg(F.sum("comment_count").alias("group_total"))
    return counts.join(totals, "platform").select(
        "platform", "user_name", "comment_count", F.col("group_total").cast("bigint")
    )


# Columns each export really has, in export order.
EXPORT_COLUMNS = {"youtube": ["username", "comment"], "tiktok": ["user_name", "comment", "comment_likes"]}


def cleaning_funnel(comments: DataFrame, min_comments: int = MIN_COMMENTS, n: int = CAP) -> DataFrame:
    """Rows, columns and creators at each cleaning stage, with the rows each stage removed.

    One pass counts each creator's rows and complete rows; every stage follows from these
    counts. The capped stage holds exactly ``min(m, n)`` rows of each active creator, so
    no sample is drawn for it.
    """
    complete, active = F.col("complete"), F.col("complete") >= min_comments
    stages = {
        "raw": (F.col("rows"), F.lit(True)), "no_nulls": (complete, complete > 0),
        "active": (complete, active), "capped": (F.least(complete, F.lit(n)), active),
    }
    counts = comments.groupBy(*CREATOR).agg(F.count(F.lit(1)).alias("rows"), F.count_if(is_complete()).alias("complete"))
    totals = counts.groupBy("platform").agg(*[
        F.struct(F.lit(stage).alias("stage"), F.sum(F.when(kept, rows)).alias("rows"), F.count_if(kept).alias("creators")).alias(stage)
        for stage, (rows, kept) in stages.items()
    ])
    profiles = totals.select("platform", F.inline(F.array(*stages)))
    # Every stage gets a row for both exports even when it holds nothing.
    grid = comments.sparkSession.createDataFrame(
        [(p, s, i) for p in ("youtube", "tiktok") for i, s in enumerate(stages)],
        "platform string, stage string, _order int",
    )
    full = grid.join(profiles, ["platform", "stage"], "left").select(
        "platform",
        "stage",
        "_order",
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce("creators", F.lit(0)).cast("bigint").alias("creators"),
    )
    prev = Window.partitionBy("platform").orderBy("_order")
    return full.select(
        "platform",
        "stage",
        "rows",
        F.when(F.col("platform") == "youtube", F.lit(2)).otherwise(F.lit(3)).cast("int").alias("columns"),
        "creators",
        F.coalesce(F.lag("rows").over(prev) - F.col("rows"), F.lit(0)).cast("bigint").alias("rows_removed"),
    )


def null_profile(comments: DataFrame) -> DataFrame:
    """Missing values per column of each export, with the export's row count."""
    agg = comments.groupBy("platform").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(is_missing(F.col("user_name"))).alias("m_user"),
        F.count_if(is_missing(F.col("comment"))).alias("m_comment"),
        F.count_if(F.col("comment_likes").isNull()).alias("m_likes"),
    )
    per_column = agg.select(
        "platform",
        "row_count",
        F.explode(
            F.array(
                F.struct(
                    F.when(F.col("platform") == "youtube", F.lit("username")).otherwise(F.lit("user_name")).alias("c"),
                    F.col("m_user").alias("m"),
                ),
                F.struct(F.lit("comment").alias("c"), F.col("m_comment").alias("m")),
                F.struct(F.lit("comment_likes").alias("c"), F.col("m_likes").alias("m")),
            )
        ).alias("x"),
    )
    return per_column.where(
        (F.col("platform") == "tiktok") | (F.col("x.c") != "comment_likes")
    ).select(
        "platform",
        F.col("x.c").alias("column_name"),
        F.col("x.m").cast("bigint").alias("null_count"),
        F.col("row_count").cast("bigint"),
    )


def distinct_creators(comments: DataFrame) -> DataFrame:
    """Distinct creator names per export (a null is one value) and how many there are."""
    names = comments.select("platform", "user_name").distinct()
    counts = names.groupBy("platform").agg(F.count(F.lit(1)).alias("n_creators"))
    return names.join(counts, "platform").select("platform", "user_name", "n_creators")


def comments_per_creator(comments: DataFrame) -> DataFrame:
    """Rows per non-null creator name, most first."""
    return (
        comments.where(F.col("user_name").isNotNull())
        .groupBy("platform", "user_name")
        .agg(F.count(F.lit(1)).alias("comment_count"))
        .orderBy(F.desc("comment_count"), "user_name")
    )


def duplicate_row_count(labelled: DataFrame) -> DataFrame:
    """Rows equal in every column to an earlier row, per platform; nothing is removed."""
    cols = labelled.columns
    groups = labelled.groupBy(*cols).agg(F.count(F.lit(1)).alias("_k"))
    return groups.groupBy("platform").agg(
        F.sum(F.col("_k") - 1).cast("bigint").alias("duplicate_rows"),
        F.sum("_k").cast("bigint").alias("total_rows"),
    )
