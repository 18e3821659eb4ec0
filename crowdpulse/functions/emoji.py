"""Emoji detection, clustering and lexicon scoring as native column expressions.

An emoji *base* is a code point in one of the ranges below; a *joiner* is U+200D,
U+FE0E or U+FE0F. A cluster is one base or joiner, at most one regional indicator,
then any run of joiners, U+20E3 (keycap) and skin tones. A zero-width joiner is
absorbed by the cluster before it, so a joined sequence splits into several
clusters that are each scored; this is deliberately not a Unicode grapheme.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crowdpulse.functions.numeric import round_exact

# Emoji base code points (Java regex class body).
EMOJI_BASE = (
    r"\x{231A}\x{231B}\x{23E9}-\x{23F3}\x{23F8}-\x{23FA}\x{25AA}\x{25AB}\x{25B6}\x{25C0}"
    r"\x{25FB}-\x{25FE}\x{2600}-\x{27BF}\x{2934}\x{2935}\x{2B05}-\x{2B07}\x{2B1B}\x{2B1C}"
    r"\x{2B50}\x{2B55}\x{3030}\x{303D}\x{3297}\x{3299}\x{FE00}-\x{FE0D}"
    r"\x{1F1E0}-\x{1F1FF}\x{1F300}-\x{1F64F}\x{1F680}-\x{1FAFF}"
)
# Zero-width joiner and the two variation selectors.
EMOJI_JOIN = r"\x{200D}\x{FE0E}\x{FE0F}"
REGIONAL_INDICATOR = r"\x{1F1E0}-\x{1F1FF}"
KEYCAP = r"\x{20E3}"
SKIN_TONE = r"\x{1F3FB}-\x{1F3FF}"

CLUSTER_PATTERN = (
    f"[{EMOJI_BASE}{EMOJI_JOIN}][{REGIONAL_INDICATOR}]?[{EMOJI_JOIN}{KEYCAP}{SKIN_TONE}]*"
)
HAS_BASE_PATTERN = f"[{EMOJI_BASE}]"
# Anything that is not an emoji part, blank (space, tab, LF, CR), mark, format or symbol.
NOT_EMOJI_PATTERN = rf"[^{EMOJI_BASE}{EMOJI_JOIN}{KEYCAP} \t\n\r\p{{Mn}}\p{{Cf}}\p{{So}}]"

LEXICON_TYPE = "map<string,struct<pos:double,neg:double,neu:double>>"
# Weights of a cluster the lexicon does not know, when every cluster must count.
UNKNOWN_WEIGHTS = (0.33, 0.33, 0.34)
# Smallest emoji mean that may override a Neutral model answer.
BOOST_THRESHOLD = 0.65
# Largest lexicon compiled into a map literal that every task carries.
MAX_LEXICON_ENTRIES = 20_000

POSITIVE, NEGATIVE, NEUTRAL = "Positive", "Negative", "Neutral"


def is_emoji_only(text: Column) -> Column:
    """At least one base, and nothing but emoji parts, blanks, marks, format and symbols."""
    # The disqualifying test runs first: it stops at the first letter, so ordinary
    # text never pays for a scan of its whole length.
    return F.coalesce(
        ~text.rlike(NOT_EMOJI_PATTERN) & text.rlike(HAS_BASE_PATTERN), F.lit(False)
    )


def clusters(text: Column) -> Column:
    """Emoji clusters in text order, repeats kept; empty for null text."""
    return F.coalesce(
        F.regexp_extract_all(text, F.lit(CLUSTER_PATTERN), 0),
        F.array().cast("array<string>"),
    )


def lexicon_map(lexicon: DataFrame, max_entries: int = MAX_LEXICON_ENTRIES) -> Column:
    """Compile the lexicon table into one literal ``map<string, struct<pos,neg,neu>>``.

    The lexicon is a small reference table; its size is checked before it is
    pulled to the driver so that a wrong input fails loudly instead of shipping a
    huge literal to every task. The map is written as a single JSON text literal
    that Catalyst folds once, which keeps plans small and planning fast.
    """
    rows = lexicon.select("emoji", "pos", "neg", "neu").limit(max_entries + 1).collect()
    if len(rows) > max_entries:
        raise ValueError(f"emoji lexicon holds more than {max_entries} entries")
    entries = {r["emoji"]: {"pos": float(r["pos"]), "neg": float(r["neg"]), "neu": float(r["neu"])} for r in rows}
    return F.from_json(F.lit(json.dumps(entries, ensure_ascii=False)), LEXICON_TYPE)


def _lookup(lex: Column, cluster: Column) -> Column:
    """Weights of the whole cluster, else of its first code point, else null."""
    return F.coalesce(F.try_element_at(lex, cluster), F.try_element_at(lex, F.substring(cluster, 1, 1)))


def _sum_in_order(weights: Column) -> Column:
    zero = F.struct(F.lit(0.0).alias("pos"), F.lit(0.0).alias("neg"), F.lit(0.0).alias("neu"))
    return F.aggregate(
        weights,
        zero,
        lambda acc, w: F.struct(
            (acc["pos"] + w["pos"]).alias("pos"),
            (acc["neg"] + w["neg"]).alias("neg"),
            (acc["neu"] + w["neu"]).alias("neu"),
        ),
    )


def _winner(pos: Column, neg: Column, neu: Column) -> tuple[Column, Column]:
    """Largest class and its mean; ties go to Positive, then Negative, then Neutral."""
    label = (
        F.when((pos >= neg) & (pos >= neu), F.lit(POSITIVE))
        .when(neg >= neu, F.lit(NEGATIVE))
        .otherwise(F.lit(NEUTRAL))
    )
    value = (
        F.when((pos >= neg) & (pos >= neu), pos)
        .when(neg >= neu, neg)
        .otherwise(neu)
    )
    return label, value


# The functions below add columns step by step: each costly intermediate (the
# clusters, the looked-up weights, their sums) is its own projection, so Catalyst
# evaluates it once per row instead of inlining it into every later reference.


def with_lexicon_class(df: DataFrame, text: Column, lex: Column, label: str, confidence: str) -> DataFrame:
    """Lexicon label of emoji-only text, with every cluster counted.

    Unknown clusters weigh the fixed fallback; the sums run in text order and are
    divided by the cluster count. No cluster gives Neutral at confidence 0.
    """
    fallback = F.struct(
        F.lit(UNKNOWN_WEIGHTS[0]).alias("pos"),
        F.lit(UNKNOWN_WEIGHTS[1]).alias("neg"),
        F.lit(UNKNOWN_WEIGHTS[2]).alias("neu"),
    )
    cols = df.columns
    step = df.withColumn("_cl", clusters(text))
    step = step.withColumn("_w", F.transform("_cl", lambda c: F.coalesce(_lookup(lex, c), fallback)))
    step = step.select(*cols, F.size("_w").alias("_n"), _sum_in_order(F.col("_w")).alias("_s"))
    n = F.col("_n").cast("double")
    some = F.col("_n") > 0
    step = step.select(
        *cols,
        "_n",
        F.when(some, F.col("_s.pos") / n).alias("_pos"),
        F.when(some, F.col("_s.neg") / n).alias("_neg"),
        F.when(some, F.col("_s.neu") / n).alias("_neu"),
    )
    lab, value = _winner(F.col("_pos"), F.col("_neg"), F.col("_neu"))
    return step.select(
        *cols,
        F.when(F.col("_n") == 0, F.lit(NEUTRAL)).otherwise(lab).alias(label),
        F.when(F.col("_n") == 0, F.lit(0.0)).otherwise(round_exact(value, 4)).alias(confidence),
    )


def with_known_scores(df: DataFrame, text: Column, lex: Column, prefix: str = "") -> DataFrame:
    """Mean weights over the known clusters only, and the class they favour.

    Adds ``n_known, pos, neg, neu, emoji_label, emoji_conf`` (with ``prefix``); the
    means, label and conf are null when no cluster is known, and conf is unrounded.
    """
    cols = df.columns
    step = df.withColumn("_cl", clusters(text))
    step = step.withColumn("_w", F.filter(F.transform("_cl", lambda c: _lookup(lex, c)), lambda w: w.isNotNull()))
    step = step.select(*cols, F.size("_w").alias("_n"), _sum_in_order(F.col("_w")).alias("_s"))
    known = F.col("_n") > 0
    step = step.select(
        *cols,
        "_n",
        F.when(known, F.col("_s.pos") / F.col("_n")).alias("_pos"),
        F.when(known, F.col("_s.neg") / F.col("_n")).alias("_neg"),
        F.when(known, F.col("_s.neu") / F.col("_n")).alias("_neu"),
    )
    lab, value = _winner(F.col("_pos"), F.col("_neg"), F.col("_neu"))
    return step.select(
        *cols,
        F.col("_n").cast("int").alias(prefix + "n_known"),
        F.col("_pos").alias(prefix + "pos"),
        F.col("_neg").alias(prefix + "neg"),
        F.col("_neu").alias(prefix + "neu"),
        F.when(known, lab).alias(prefix + "emoji_label"),
        F.when(known, value).alias(prefix + "emoji_conf"),
    )


def boost(
    label: Column,
    confidence: Column,
    source: Column,
    emoji_label: Column,
    emoji_conf: Column,
    threshold: float = BOOST_THRESHOLD,
    override_source: str = "hf_llm_batch+emoji_override",
) -> Column:
    """Adjust a model label with the comment's emoji: struct(label, confidence, source).

    The first rule that applies: no known emoji keeps the answer; a Neutral model
    answer is overridden by a non-Neutral emoji mean of at least ``threshold``; an
    agreeing answer blends its confidence with the emoji mean; anything else is kept.
    """
    keep = F.struct(label.alias("label"), confidence.alias("confidence"), source.alias("source"))
    override = F.struct(
        emoji_label.alias("label"),
        round_exact(emoji_conf, 4).alias("confidence"),
        F.lit(override_source).alias("source"),
    )
    blended = F.struct(
        label.alias("label"),
        # least() skips nulls, so a null confidence has to be kept by hand
        F.when(
            confidence.isNotNull(),
            round_exact(F.least(F.lit(1.0), F.lit(0.5) * confidence + F.lit(0.5) * emoji_conf), 4),
        ).alias("confidence"),
        source.alias("source"),
    )
    return (
        F.when(emoji_label.isNull(), keep)
        .when(
            (label == F.lit(NEUTRAL)) & (emoji_label != F.lit(NEUTRAL)) & (emoji_conf >= F.lit(threshold)),
            override,
        )
        .when(label == emoji_label, blended)
        .otherwise(keep)
    )
