"""Audience reports that bring several tables together: requests and replies of the model host, videos, months, and roster scores."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crowdpulse.functions.numeric import round_exact
from crowdpulse.functions.replies import with_parsed_reply
from crowdpulse.operators import collection as K
from crowdpulse.operators import labelling as L
from crowdpulse.operators.scoring import sentiment_sums

PENDING = "pending"
POLARITY_NAMES = {1: "Positive", -1: "Negative", 0: "Neutral", -2: "Negation"}


def latest_replies(replies: DataFrame) -> DataFrame:
    """The newest reply of each prompt, parsed: ``batch_id, n, labels, parse_status``."""
    newest = replies.groupBy("batch_id").agg(F.max(F.struct("generated_at", "reply_id", "n", "response")).alias("r"))
    rows = newest.select("batch_id", "r.n", "r.response")
    return with_parsed_reply(rows, F.col("response"), F.col("n")).drop("response")


def apply_model_replies(sent: DataFrame, replies: DataFrame, lexicon: Column) -> DataFrame:
    """Final label of every sent comment; one without an answer has no label and is ``pending``."""
    answer = F.when((F.col("slot") >= 0) & (F.col("slot") < F.col("n")), F.get("labels", F.col("slot")))
    rows = sent.join(latest_replies(replies), "batch_id", "left").withColumn("predicted_sentiment", answer)
    answered = F.col("predicted_sentiment").isNotNull()
    rows = rows.select(
        "sent_id", "platform", "user_name", "comment", "predicted_sentiment",
        F.when(answered, F.lit(1.0)).alias("confidence"),
        F.when(answered, F.lit(L.MODEL_SOURCE)).alias("prediction_source"),
        F.when(answered, F.col("parse_status")).otherwise(F.lit(PENDING)).alias("parse_status"),
    )
    columns = rows.columns
    waiting = rows.where(F.col("parse_status") == PENDING)
    return L.emoji_boost(rows.where(F.col("parse_status") != PENDING), lexicon).select(*columns).unionByName(waiting)


def system_message(glossary: DataFrame) -> str:
    """Instructions for the model: the task, the dialect's terms by polarity, and worked examples."""
    terms: dict[int, list[str]] = {}
    for row in glossary.select("term", "polarity").orderBy("term").collect():
        terms.setdefault(row["polarity"], []).append(row["term"])
    lines = [
        "You label the sentiment of numbered social-media comments. They are written in Tunisian Arabic, in Arabic or Latin script, in French or in English, often mixed.",
        'Answer with a JSON array only, with one object per comment: {"id": <its number>, "sentiment": "Positive", "Negative" or "Neutral"}.',
        "Terms of the dialect and what they express:",
        *(f"{name}: {', '.join(terms[p])}" for p, name in POLARITY_NAMES.items() if p in terms),
        "A negation turns the term after it around. Judge the comment as a whole: questions, greetings and plain facts are Neutral.",
    ]
    good, bad, negation = (next(iter(terms.get(p, [])), None) for p in (1, -1, -2))
    if good and bad:
        said = [(good, "Positive"), (bad, "Negative")] + ([(f"{negation} {good}", "Negative")] if negation else [])
        lines.append("Example comments: " + "; ".join(f'{i}: "{text}"' for i, (text, _) in enumerate(said)))
        lines.append("Example answer: [" + ", ".join(f'{{"id": {i}, "sentiment": "{label}"}}' for i, (_, label) in enumerate(said)) + "]")
    return "\n".join(lines)


def model_requests(prompts: DataFrame, glossary: DataFrame) -> DataFrame:
    """The complete chat request of each prompt."""
    message = lambda role, content: F.struct(F.lit(role).alias("role"), content.alias("content"))
    messages = F.array(message("system", F.lit(system_message(glossary))), message("user", F.col("prompt")))
    return prompts.select("batch_id", "n", messages.alias("messages"))


def _score(weighted: str, comments: str) -> Column:
    return F.when(F.col(comments) > 0, F.col(weighted).cast("double") * 100 / F.col(comments))


def monthly_sentiment_trend(labelled: DataFrame) -> DataFrame:
    """Comments and score per creator and UTC month, beside the score of the month before.

    ``labelled`` has ``timestamp`` in seconds since 1970. Rows whose time is missing or lies
    outside the years 1 to 9999, such as one given in smaller units, belong to no month and
    are left out.
    """
    days = F.floor(F.col("timestamp") / 86400)
    dated = labelled.where(days.between(-719162, 2932896))
    day = F.date_add(F.lit("1970-01-01").cast("date"), days.try_cast("int"))
    monthly = sentiment_sums(dated.withColumn("month", F.trunc(day, "month")), "user_name", "month")
    scored = monthly.select(
        "user_name", "month", F.col("total_comments").alias("comments"), _score("_weighted", "total_comments").alias("sentiment_score")
    )
    earlier = Window.partitionBy("user_name").orderBy("month")
    follows = F.lag("month").over(earlier) == F.add_months("month", -1)
    return scored.withColumn("previous_score", F.when(follows, F.lag("sentiment_score").over(earlier)))


def video_reception(pages: DataFrame, labelled: DataFrame, store: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Label counts and score of every listed video, beside the score over all videos of its creator.

    Videos are read once for themselves and once for their creators. ``store`` receives their
    sums, one row a video, and returns them stored, so that comments are not labelled twice.
    """
    sums = sentiment_sums(labelled.drop("user_name"), "platform", "video_id")
    counts = ["total_comments", "positive_count", "negative_count", "neutral_count", "_weighted"]
    videos = K.listed_videos(pages).join(sums, ["platform", "video_id"], "left").fillna(0, counts[:-1])
    videos = store(videos) if store else videos
    creators = videos.groupBy("platform", "user_name").agg(F.sum("total_comments").alias("_n"), F.sum("_weighted").alias("_all"))
    return videos.join(creators, ["platform", "user_name"]).select(
        "platform", "user_name", "video_id", "title", F.col("total_comments").alias("comments"), *counts[1:-1],
        _score("_weighted", "total_comments").alias("sentiment_score"), _score("_all", "_n").alias("creator_score"),
    )


def roster_scorecard(roster: DataFrame, channels: DataFrame, summary: DataFrame) -> DataFrame:
    """Scores of every roster creator on both platforms and overall, and the rank within the category.

    Ranks come from the number of creators at each score: scores have two decimals, so a
    category of any size has a bounded number of them. A creator listed several times has the
    category of the latest dated row.
    """
    newest = F.struct(F.col("added_at").isNull().alias("undated"), (-F.unix_micros("added_at")).alias("age"), F.col("category").isNull().alias("none"), "category")
    names = roster.groupBy("username").agg(F.min(newest)["category"].alias("category"))
    titles = channels.select(F.col("user_name").alias("username"), "channel_title")
    names = names.join(titles, "username", "left").withColumn("channel", F.coalesce("channel_title", "username"))
    for platform, key in (("youtube", "channel"), ("tiktok", "username")):
        side = summary.where(F.col("platform") == platform).select(
            F.col("user_name").alias(key), F.col("sentiment_score").alias(f"{platform}_score"), F.col("total_comments").alias(f"{platform}_n")
        )
        names = names.join(side, key, "left")
    youtube, tiktok = F.col("youtube_score"), F.col("tiktok_score")
    mean = F.when(youtube.isNotNull() & tiktok.isNotNull(), (youtube + tiktok) / 2).otherwise(F.coalesce(youtube, tiktok))
    scored = names.select(
        "username", "category", (F.coalesce("youtube_n", F.lit(0)) + F.coalesce("tiktok_n", F.lit(0))).cast("bigint").alias("comments"),
        "youtube_score", "tiktok_score", round_exact(mean, 2).alias("global_score"),
        F.coalesce(F.concat(F.lit("="), "category"), F.lit("")).alias("_group"),
    )
    higher = Window.partitionBy("_group").orderBy(F.desc("global_score")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = scored.where("global_score is not null").groupBy("_group", "global_score").agg(F.count(F.lit(1)).alias("n"))
    ranks = ranks.select("_group", "global_score", (F.coalesce(F.sum("n").over(higher), F.lit(0)) + 1).alias("category_rank"))
    return scored.join(ranks, ["_group", "global_score"], "left").select(
        "username", "category", "comments", "youtube_score", "tiktok_score", "global_score", "category_rank"
    )
