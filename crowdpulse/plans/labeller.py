"""The hybrid labeller: emoji lexicon, blank rule, batched language model, emoji boost."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crowdpulse.operators import labelling as L
from crowdpulse.operators.inference import infer_batches, small_batches

LABEL_COLUMNS = ["predicted_sentiment", "confidence", "prediction_source"]


def label_routed(
    routed: DataFrame,
    lexicon: Column,
    backend,
    buckets: int = L.BUCKETS,
    partitions: int | None = None,
    store_replies=None,
) -> DataFrame:
    """Label rows that carry ``comment_id`` and ``route`` (from ``route_comments``).

    ``store_replies`` receives a table and returns it stored (for example
    ``DataFrame.checkpoint``). It is applied to the prompts and to the replies, so
    the rows are numbered once and the model is never called twice for a prompt.
    Each reply carries the rows of its prompt, so labels attach by slot without a join.
    Returns the input columns (without ``route``) plus the three label columns,
    one row per input row.
    """
    base = [c for c in routed.columns if c not in ["route", *LABEL_COLUMNS]]
    emoji = L.classify_emoji(routed.where(F.col("route") == "emoji").select(*base), lexicon)
    blank = routed.where(F.col("route") == "blank").select(*base, *LABEL_COLUMNS)

    model_rows = routed.where(F.col("route") == "model").select(*base)
    batched = L.assign_batches(model_rows, buckets)
    prompts = L.prompt_batches(batched)
    if store_replies is not None:
        prompts = store_replies(prompts)
    replies = infer_batches(prompts, backend, partitions, carry=("rows",))
    if store_replies is not None:
        with small_batches(routed.sparkSession):
            replies = store_replies(replies)
    model = L.labels_from_replies(replies, lexicon)
    return emoji.unionByName(blank).unionByName(model)


def label_comments(
    comments: DataFrame,
    lexicon: Column,
    backend,
    buckets: int = L.BUCKETS,
    partitions: int | None = None,
    store_replies=None,
    store_rows=None,
) -> DataFrame:
    """Label every comment row (with ``comment_id``) Positive, Negative or Neutral.

    Each route reads the comments again. ``store_rows`` receives them with their route and
    returns them stored, so that neither they nor their routes are worked out anew.
    """
    routed = L.route_comments(comments)
    if store_rows is not None:
        routed = store_rows(routed)
    return label_routed(routed, lexicon, backend, buckets, partitions, store_replies)
