"""Comment exports of both platforms read into one typed comment table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdpulse.functions.text import MISSING_TOKENS, null_if_missing
from crowdpulse.schemas import TIKTOK_COMMENTS, YOUTUBE_COMMENTS
from crowdpulse.sources.quoted_csv import read_quoted_csv

YOUTUBE, TIKTOK = "youtube", "tiktok"


def comment_table(youtube: DataFrame, tiktok: DataFrame) -> DataFrame:
    """Both exports as (platform, user_name, comment, comment_likes), values as stored.

    The video-site export has no likes column, so its likes are null.
    """
    yt = youtube.select(
        F.lit(YOUTUBE).alias("platform"),
        F.col("username").alias("user_name"),
        F.col("comment"),
        F.lit(None).cast("bigint").alias("comment_likes"),
    )
    tt = tiktok.select(
        F.lit(TIKTOK).alias("platform"),
        F.col("user_name"),
        F.col("comment"),
        F.col("comment_likes").cast("bigint"),
    )
    return yt.unionByName(tt)


def read_comment_exports(youtube: DataFrame, tiktok: DataFrame) -> DataFrame:
    """The typed comment table with missing-value tokens in ``comment`` turned into null."""
    return comment_table(youtube, tiktok).withColumn("comment", null_if_missing(F.col("comment")))


def read_roster(roster: DataFrame) -> DataFrame:
    """Creator names exactly as stored, one row per roster row."""
    return roster.select("username")


def read_labelled(labelled: DataFrame) -> DataFrame:
    """Labelled comments with missing-value tokens nulled in the comment and label."""
    return labelled.select(
        "user_name",
        "platform",
        null_if_missing(F.col("comment")).alias("comment"),
        F.col("comment_likes").cast("bigint"),
        null_if_missing(F.col("predicted_sentiment")).alias("predicted_sentiment"),
        F.col("confidence").cast("double"),
        "prediction_source",
    )


def read_comment_csv(spark: SparkSession, path: str, platform: str) -> DataFrame:
    """Read a comment export written as CSV (header, quoted, possibly multi-line, BOM).

    Values are read as text with the declared schema; missing-value tokens become
    null through ``read_comment_exports`` rather than through the CSV reader, so
    the rule is the same for CSV and Parquet input. A large file is read by many tasks.
    """
    schema = YOUTUBE_COMMENTS if platform == YOUTUBE else TIKTOK_COMMENTS
    return read_quoted_csv(
        spark, path, schema, ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false", nullValue="\u0000", emptyValue=""
    )


def write_comment_csv(df: DataFrame, path: str) -> None:
    """Write comment rows as CSV with a header, keeping surrounding whitespace."""
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


__all__ = [
    "MISSING_TOKENS",
    "comment_table",
    "read_comment_exports",
    "read_roster",
    "read_labelled",
    "read_comment_csv",
    "write_comment_csv",
    "append_comments",
    "preview_rows",
]


def append_comments(df: DataFrame, path: str) -> None:
    """Append comment rows to a CSV export folder (each part file carries the header)."""
    (
        df.write.mode("append")
        .option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def preview_rows(df: DataFrame, order: list[str], n: int = 5) -> DataFrame:
    """The first ``n`` rows in a stable order (a per-task top-n, then one small merge)."""
    return df.orderBy(*order).limit(n)


SUMMARY_CSV_SCHEMA = (
    "user_name string, total_comments bigint, positive_count bigint, positive_pct double, "
    "negative_count bigint, negative_pct double, neutral_count bigint, neutral_pct double, "
    "sentiment_score double"
)


def read_summary_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored per-platform summary (CSV with a header) with its typed schema.

    Older summaries name the creator column ``username``; it is read as ``user_name``
    so that the two platforms join by the same key.
    """
    header = spark.read.option("header", True).csv(path).columns
    key = "username" if "username" in header and "user_name" not in header else "user_name"
    schema = SUMMARY_CSV_SCHEMA.replace("user_name string", f"{key} string", 1)
    df = spark.read.schema(schema).option("header", True).option("enforceSchema", False).csv(path)
    return df.withColumnRenamed(key, "user_name")
