"""Glossary labeller: a table-driven stand-in for the language model.

The dialect glossary maps lower-case terms (one or two words) to a polarity:
1 positive, -1 negative, 0 neutral and -2 for a negator. Text is lower-cased and
cut into tokens (maximal runs of letters, marks and digits). Tokens are scanned
left to right; a two-word term is tried before a one-word term and matched tokens
are consumed. A negator flips the sign of a term matched at the very next token
and adds nothing itself. The label is the sign of the summed polarities and the
confidence is the share of matched terms whose sign agrees with the label.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TOKEN_PATTERN = r"[\p{L}\p{M}\p{Nd}]+"
NEGATOR = -2
MAX_BACKEND_TERMS = 200_000


def glossary_map(glossary: DataFrame, max_entries: int = MAX_BACKEND_TERMS) -> dict[str, int]:
    """The glossary as a dictionary for a model backend, which holds it in every worker, after a size check."""
    rows = glossary.select("term", "polarity").limit(max_entries + 1).collect()
    if len(rows) > max_entries:
        raise ValueError(f"glossary holds more than {max_entries} terms")
    return {r["term"]: int(r["polarity"]) for r in rows}


def tokens(text: Column) -> Column:
    return F.coalesce(F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), 0), F.array().cast("array<string>"))


def _terms_found(texts: DataFrame, glossary: DataFrame) -> DataFrame:
    """``_text, _found``: the glossary terms in each text of ``texts`` (``_text``, ``_tok``) with their polarity.

    Words and pairs of neighbouring words are joined with the glossary. Spark sends a small
    glossary to every task; a large one is joined by a shuffle of the distinct candidates.
    """
    pairs = F.zip_with("_tok", F.slice("_tok", 2, F.size("_tok")), lambda a, b: F.concat(a, F.lit(" "), b))
    candidates = F.array_distinct(F.concat("_tok", F.filter(pairs, lambda p: p.isNotNull())))
    terms = glossary.where(F.col("term").isNotNull() & F.col("polarity").isNotNull())
    terms = terms.groupBy("term").agg(F.max("polarity").cast("int").alias("polarity"))
    hits = texts.select("_text", F.explode(candidates).alias("term")).join(terms, "term")
    return hits.groupBy("_text").agg(F.map_from_entries(F.collect_set(F.struct("term", "polarity"))).alias("_found"))


def with_glossary_label(df: DataFrame, text: Column, glossary: DataFrame, label: str, confidence: str) -> DataFrame:
    """Add the label and confidence of ``text`` under ``glossary`` (``term, polarity``).

    A join finds the terms that each text holds, so the glossary may have any size. The
    scan then looks each word up in the few terms of its own text. Of a term listed
    several times, the highest polarity counts.
    """
    cols = df.columns
    step = df.withColumn("_tok", tokens(text)).withColumn("_text", F.sha2(F.array_join("_tok", " "), 256))
    step = step.join(_terms_found(step.select("_text", "_tok"), glossary), "_text", "left")
    known = F.col("_found").isNotNull()
    positions = F.sequence(F.lit(0), F.size("_tok") - 1)
    step = step.withColumn("_idx", F.when(known, positions).otherwise(F.array().cast("array<int>")))
    polarity_of = lambda term: F.try_element_at("_found", term)
    following = F.slice("_tok", 2, F.size("_tok"))
    step = step.select(
        *cols,
        "_idx",
        F.when(known, F.transform("_tok", polarity_of)).alias("_one"),
        F.when(known, F.zip_with("_tok", following, lambda a, b: polarity_of(F.concat(a, F.lit(" "), b)))).alias("_two"),
    )
    init = F.struct(
        F.lit(0).alias("next"),
        F.lit(-1).alias("neg_at"),
        F.lit(0).alias("score"),
        F.lit(0).alias("matched"),
        F.lit(0).alias("n_pos"),
        F.lit(0).alias("n_neg"),
        F.lit(0).alias("n_zero"),
    )

    def step_fn(acc, i):
        pair = F.get(F.col("_two"), i)
        polarity = F.coalesce(pair, F.get(F.col("_one"), i))
        width = F.when(pair.isNotNull(), F.lit(2)).otherwise(F.lit(1))
        effective = F.when(acc["neg_at"] == i, -polarity).otherwise(polarity)
        negator = F.struct(
            (i + width).alias("next"),
            (i + width).alias("neg_at"),
            acc["score"].alias("score"),
            acc["matched"].alias("matched"),
            acc["n_pos"].alias("n_pos"),
            acc["n_neg"].alias("n_neg"),
            acc["n_zero"].alias("n_zero"),
        )
        term = F.struct(
            (i + width).alias("next"),
            acc["neg_at"].alias("neg_at"),
            (acc["score"] + effective).alias("score"),
            (acc["matched"] + 1).alias("matched"),
            (acc["n_pos"] + F.when(effective > 0, 1).otherwise(0)).alias("n_pos"),
            (acc["n_neg"] + F.when(effective < 0, 1).otherwise(0)).alias("n_neg"),
            (acc["n_zero"] + F.when(effective == 0, 1).otherwise(0)).alias("n_zero"),
        )
        return (
            F.when(i < acc["next"], acc)
            .when(polarity.isNull(), acc)
            .when(polarity == NEGATOR, negator)
            .otherwise(term)
        )

    step = step.select(*cols, F.aggregate("_idx", init, step_fn).alias("_st"))
    st = F.col("_st")
    lab = (
        F.when(st["score"] > 0, F.lit("Positive"))
        .when(st["score"] < 0, F.lit("Negative"))
        .otherwise(F.lit("Neutral"))
    )
    agreeing = (
        F.when(st["score"] > 0, st["n_pos"])
        .when(st["score"] < 0, st["n_neg"])
        .otherwise(st["n_zero"])
    )
    conf = F.when(st["matched"] > 0, agreeing / st["matched"]).otherwise(F.lit(0.0))
    return step.select(*cols, lab.alias(label), conf.cast("double").alias(confidence))
