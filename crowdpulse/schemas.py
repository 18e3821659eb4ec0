"""Declared schemas of the stored tables and of the shared comment table."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


ROSTER = _schema(
    ("username", StringType()),
    ("category", StringType()),
    ("followers", LongType()),
    ("added_at", TimestampType()),
)

YOUTUBE_COMMENTS = _schema(("username", StringType()), ("comment", StringType()))

TIKTOK_COMMENTS = _schema(
    ("user_name", StringType()),
    ("comment", StringType()),
    ("comment_likes", LongType()),
)

LABELLED_COMMENTS = _schema(
    ("user_name", StringType()),
    ("platform", StringType()),
    ("comment", StringType()),
    ("comment_likes", LongType()),
    ("predicted_sentiment", StringType()),
    ("confidence", DoubleType()),
    ("prediction_source", StringType()),
)

MODEL_REPLIES = _schema(
    ("reply_id", LongType()),
    ("batch_id", StringType()),
    ("n", IntegerType()),
    ("response", StringType()),
    ("generated_at", TimestampType()),
)

EMOJI_LEXICON = _schema(
    ("emoji", StringType()),
    ("pos", DoubleType()),
    ("neg", DoubleType()),
    ("neu", DoubleType()),
)

GLOSSARY = _schema(("term", StringType()), ("polarity", IntegerType()))

LANDED_PAGES = _schema(
    ("page_id", LongType()),
    ("platform", StringType()),
    ("kind", StringType()),
    ("user_name", StringType()),
    ("video_id", StringType()),
    ("page_no", IntegerType()),
    ("status", IntegerType()),
    ("body", StringType()),
    ("fetched_at", TimestampType()),
)

CRAWL_LEDGER = _schema(
    ("snapshot_id", LongType()),
    ("platform", StringType()),
    ("completed_creators", ArrayType(StringType())),
    ("completed_videos", ArrayType(StringType())),
    ("saved_at", TimestampType()),
)

SENT_COMMENTS = _schema(
    ("sent_id", LongType()),
    ("batch_id", StringType()),
    ("slot", IntegerType()),
    ("platform", StringType()),
    ("user_name", StringType()),
    ("comment", StringType()),
)

# The shared comment table both platforms are read into.
COMMENTS = _schema(
    ("platform", StringType()),
    ("user_name", StringType()),
    ("comment", StringType()),
    ("comment_likes", LongType()),
)

COMMENTS_WITH_ID = StructType([StructField("comment_id", StringType(), False)] + COMMENTS.fields)

LEDGER_KEYS = _schema(("platform", StringType()), ("kind", StringType()), ("key", StringType()))

SUMMARY_MEASURES = [
    ("total_comments", LongType()),
    ("positive_count", LongType()),
    ("positive_pct", DoubleType()),
    ("negative_count", LongType()),
    ("negative_pct", DoubleType()),
    ("neutral_count", LongType()),
    ("neutral_pct", DoubleType()),
    ("sentiment_score", DoubleType()),
]

TABLES = {
    "roster": ROSTER,
    "youtube_comments": YOUTUBE_COMMENTS,
    "tiktok_comments": TIKTOK_COMMENTS,
    "labelled_comments": LABELLED_COMMENTS,
    "model_replies": MODEL_REPLIES,
    "emoji_lexicon": EMOJI_LEXICON,
    "glossary": GLOSSARY,
    "landed_pages": LANDED_PAGES,
    "crawl_ledger": CRAWL_LEDGER,
    "stopped_crawl_ledger": CRAWL_LEDGER,
    "sent_comments": SENT_COMMENTS,
}

BOOLEAN = BooleanType()
