"""Labelling steps: routing, emoji labels, batches, prompts, reply parsing and boost.

Every comment goes down one of three routes, tested in this order:

* ``emoji``: the text is made only of emoji (and blanks, marks, symbols); the
  emoji lexicon labels it without the model;
* ``blank``: null or whitespace-only text is Neutral at confidence 0;
* ``model``: everything else is sent to the language model in prompts of at most
  20 comments, and the model's answer is then adjusted by the comment's emoji.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crowdpulse.functions import emoji as E
from crowdpulse.functions.glossary import with_glossary_label
from crowdpulse.functions.replies import keyword_label, with_parsed_reply
from crowdpulse.functions.text import is_blank
from crowdpulse.operators.ranking import row_number_by_digest

EMOJI_SOURCE = "emoji_lexicon"
BLANK_SOURCE = "empty"
MODEL_SOURCE = "hf_llm_batch"
BOOST_SOURCE = "hf_llm_batch+emoji_override"
GLOSSARY_SOURCE = "glossary"
PROMPT_SIZE = 20
# Hash buckets that model-route comments are spread over before being cut into
# prompts; at most one prompt per bucket is short.
BUCKETS = 64


def route(text: Column) -> Column:
    return (
        F.when(E.is_emoji_only(text), F.lit("emoji"))
        .when(is_blank(text), F.lit("blank"))
        .otherwise(F.lit("model"))
    )


def route_comments(comments: DataFrame, text_col: str = "comment") -> DataFrame:
    """Add the route; blank rows get (Neutral, 0.0, empty), other rows null labels."""
    routed = comments.withColumn("route", route(F.col(text_col)))
    blank = F.col("route") == "blank"
    return routed.select(
        *comments.columns,
        "route",
        F.when(blank, F.lit("Neutral")).alias("predicted_sentiment"),
        F.when(blank, F.lit(0.0)).alias("confidence"),
        F.when(blank, F.lit(BLANK_SOURCE)).alias("prediction_source"),
    )


def flag_emoji_only(comments: DataFrame, text_col: str = "comment") -> DataFrame:
    return comments.withColumn("is_emoji_only", E.is_emoji_only(F.col(text_col)))


def emoji_clusters(comments: DataFrame, text_col: str = "comment") -> DataFrame:
    return comments.withColumn("clusters", E.clusters(F.col(text_col)))


def classify_emoji(comments: DataFrame, lexicon: Column, text_col: str = "comment") -> DataFrame:
    """Lexicon labels of the emoji-only rows."""
    rows = comments.where(E.is_emoji_only(F.col(text_col)))
    labelled = E.with_lexicon_class(rows, F.col(text_col), lexicon, "predicted_sentiment", "confidence")
    return labelled.withColumn("prediction_source", F.lit(EMOJI_SOURCE))


def emoji_scores(df: DataFrame, lexicon: Column, text_col: str = "comment") -> DataFrame:
    """Mean weights over the known emoji clusters of any text, and the class they favour."""
    return E.with_known_scores(df, F.col(text_col), lexicon)


def emoji_boost(model_rows: DataFrame, lexicon: Column, text_col: str = "comment") -> DataFrame:
    """Adjust model labels (predicted_sentiment, confidence, prediction_source) by emoji."""
    scored = E.with_known_scores(model_rows, F.col(text_col), lexicon, prefix="_e_")
    b = E.boost(
        F.col("predicted_sentiment"),
        F.col("confidence"),
        F.col("prediction_source"),
        F.col("_e_emoji_label"),
        F.col("_e_emoji_conf"),
        override_source=BOOST_SOURCE,
    )
    others = [c for c in model_rows.columns if c not in ("predicted_sentiment", "confidence", "prediction_source")]
    boosted = scored.withColumn("_b", b)
    return boosted.select(
        *others,
        F.col("_b.label").alias("predicted_sentiment"),
        F.col("_b.confidence").alias("confidence"),
        F.col("_b.source").alias("prediction_source"),
    )


def assign_batches(model_rows: DataFrame, buckets: int = BUCKETS, size: int = PROMPT_SIZE) -> DataFrame:
    """Cut model-route rows (with ``comment_id``) into prompts of at most ``size``.

    Rows are spread over ``buckets`` hash buckets of their id per platform and
    numbered by id inside a bucket, so batches and slots depend only on the ids
    and the bucket count: a rerun builds the same prompts whatever the layout.
    The numbering is distributed (see ``ranking.row_number_by_digest``), so a
    bucket may hold any number of rows; the bucket count only bounds the short prompts.
    """
    bucketed = model_rows.withColumn("_bucket", F.pmod(F.xxhash64("comment_id"), F.lit(buckets)))
    numbered = row_number_by_digest(bucketed, ["platform", "_bucket"], "comment_id", "_r")
    numbered = numbered.withColumn("_r", F.col("_r") - 1)
    batch_no = F.floor(F.col("_r") / size)
    return numbered.select(
        *model_rows.columns,
        F.concat_ws(
            "-", F.col("platform"), F.lpad(F.col("_bucket").cast("string"), 5, "0"), F.lpad(batch_no.cast("string"), 9, "0")
        ).alias("batch_id"),
        F.pmod(F.col("_r"), F.lit(size)).cast("int").alias("slot"),
    )


def prompt_batches(batched: DataFrame, text_col: str = "comment") -> DataFrame:
    """One row per batch: batch_id, n, the user message, the texts in slot order and the rows.

    The message is ``Comments:`` then one ``<slot>: "<text>"`` line per slot; texts
    go in as stored, without escaping. ``rows`` holds each slot's full row, so the
    answers can be attached by slot later without a join. A batch holds at most 20
    rows, so gathering it is bounded.
    """
    fields = [c for c in batched.columns if c not in ("batch_id", "slot")]
    grouped = batched.groupBy("batch_id").agg(
        F.count(F.lit(1)).cast("int").alias("n"),
        F.sort_array(F.collect_list(F.struct("slot", *fields))).alias("rows"),
    )
    lines = F.transform(
        "rows",
        lambda x: F.concat(F.lit("\n"), x["slot"].cast("string"), F.lit(': "'), x[text_col], F.lit('"')),
    )
    return grouped.select(
        "batch_id",
        "n",
        F.concat(F.lit("Comments:"), F.array_join(lines, "")).alias("prompt"),
        F.transform("rows", lambda x: x[text_col]).alias("texts"),
        "rows",
    )


def labels_from_replies(replies: DataFrame, lexicon: Column) -> DataFrame:
    """Label the rows carried with each reply: parse it, attach labels by slot, apply the boost.

    Every model answer starts at confidence 1.0 with source ``hf_llm_batch``; a slot
    the reply does not label stays Neutral.
    """
    parsed = with_parsed_reply(replies.select("n", "response", "rows"), F.col("response"), F.col("n"), "_labels", "_status")
    rows = parsed.select(
        F.inline(F.transform("rows", lambda r: r.withField("_label", F.get(F.col("_labels"), r["slot"]))))
    )
    fields = [c for c in rows.columns if c not in ("slot", "_label")]
    answered = rows.select(
        *fields,
        F.coalesce(F.col("_label"), F.lit("Neutral")).alias("predicted_sentiment"),
        F.lit(1.0).alias("confidence"),
        F.lit(MODEL_SOURCE).alias("prediction_source"),
    )
    return emoji_boost(answered, lexicon)


def build_prompts(batched: DataFrame, text_col: str = "comment") -> DataFrame:
    return prompt_batches(batched, text_col).select("batch_id", "n", "prompt")


def parse_responses(replies: DataFrame) -> DataFrame:
    """One row per (reply, slot) with the slot's label and how the reply was read."""
    keep = [c for c in ("reply_id", "batch_id") if c in replies.columns]
    parsed = with_parsed_reply(replies.select(*keep, "n", "response"), F.col("response"), F.col("n"), "_labels", "parse_status")
    return parsed.select(
        *keep,
        F.posexplode("_labels").alias("slot", "label"),
        "parse_status",
    ).withColumn("slot", F.col("slot").cast("int"))


def keyword_fallback(replies: DataFrame) -> DataFrame:
    return replies.select("reply_id", "batch_id", "n", keyword_label(F.col("response")).alias("batch_label"))


def reply_parse_summary(replies: DataFrame) -> DataFrame:
    status = with_parsed_reply(replies.select("n", "response"), F.col("response"), F.col("n"), "_labels", "parse_status")
    return status.groupBy("parse_status").agg(
        F.count(F.lit(1)).alias("replies"), F.sum("n").cast("bigint").alias("slots")
    )


def reply_disagreement(replies: DataFrame) -> DataFrame:
    """Slots whose labels differ between the answers of a prompt answered twice or more.

    A reply that has no such slot counts as disagreeing there.
    """
    repeated = (
        replies.groupBy("batch_id").agg(F.count(F.lit(1)).alias("n_replies")).where(F.col("n_replies") >= 2)
    )
    labels = parse_responses(replies.join(repeated.select("batch_id"), "batch_id", "left_semi"))
    per_slot = labels.groupBy("batch_id", "slot").agg(
        F.count(F.lit(1)).alias("_answers"), F.count_distinct("label").alias("_labels")
    )
    flagged = per_slot.join(repeated, "batch_id").withColumn(
        "_differs", (F.col("_answers") < F.col("n_replies")) | (F.col("_labels") > 1)
    )
    return flagged.groupBy("batch_id").agg(
        F.first("n_replies").cast("bigint").alias("n_replies"),
        F.count_if("_differs").cast("bigint").alias("disagreeing_slots"),
    )


def glossary_sentiment(rows: DataFrame, glossary: DataFrame, text_col: str = "comment") -> DataFrame:
    """Label text from the dialect glossary (an offline stand-in for the model)."""
    labelled = with_glossary_label(rows, F.col(text_col), glossary, "predicted_sentiment", "confidence")
    return labelled.withColumn("prediction_source", F.lit(GLOSSARY_SOURCE))


def route_volume(active: DataFrame, size: int = PROMPT_SIZE) -> DataFrame:
    """Rows per route and the prompts the model route needs, all routes listed."""
    counts = active.groupBy("platform").agg(
        *[F.count_if(route(F.col("comment")) == r).alias(r) for r in ("emoji", "blank", "model")]
    )
    long = counts.select(
        "platform",
        F.explode(
            F.array(*[F.struct(F.lit(r).alias("route"), F.col(r).alias("rows")) for r in ("emoji", "blank", "model")])
        ).alias("x"),
    )
    return long.select(
        "platform",
        F.col("x.route").alias("route"),
        F.col("x.rows").cast("bigint").alias("rows"),
        F.when(F.col("x.route") == "model", F.ceil(F.col("x.rows") / size)).otherwise(F.lit(0)).cast("bigint").alias("prompts"),
    )
