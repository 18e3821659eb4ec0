"""Words and phrases that the dialect glossary lacks, and the sentiment they go with."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdpulse.functions.glossary import tokens

LABELS = {"Positive": "positive_count", "Negative": "negative_count", "Neutral": "neutral_count"}


def suggest_glossary_terms(labelled: DataFrame, glossary: DataFrame) -> DataFrame:
    """Every word and every two neighbouring words of labelled comments that ``glossary`` lacks.

    A comment counts once for each term it holds. ``lean`` is the share of praise less the
    share of criticism among a term's comments, minus the same difference over all comments.
    Terms without a letter are left out; so are comments without a text or a known label.
    """
    label = F.col("predicted_sentiment")
    used = labelled.where(F.col("comment").isNotNull() & label.isin(*LABELS))
    bare = F.transform(tokens(F.col("comment")), lambda t: F.regexp_replace(t, r"^\p{M}+", ""))
    words = used.select(label, F.filter(bare, lambda t: t != "").alias("words"))
    pairs = F.zip_with("words", F.slice("words", 2, F.size("words")), lambda a, b: F.concat(a, F.lit(" "), b))
    held = F.array_distinct(F.filter(F.concat("words", pairs), lambda t: t.rlike(r"\p{L}")))
    counts = words.select(label, F.explode(held).alias("term")).groupBy("term").agg(
        F.count(F.lit(1)).alias("comments"), *[F.count_if(label == name).alias(column) for name, column in LABELS.items()]
    )
    overall = used.agg((F.count_if(label == "Positive") - F.count_if(label == "Negative")) / F.count(F.lit(1))).scalar()
    lean = (F.col("positive_count") - F.col("negative_count")) / F.col("comments") - overall
    return counts.join(glossary.select("term"), "term", "left_anti").select("term", "comments", *LABELS.values(), lean.alias("lean"))
