"""Reading labels out of stored language-model replies.

A reply is expected to be a JSON array of ``{"id": slot, "sentiment": label}``
objects. Real replies come fenced, wrapped in prose, cut off or single-quoted, so
the parse is tolerant but strict about what it accepts:

1. every slot starts Neutral; code fences are removed and the text from the first
   ``[`` to the last ``]`` is parsed as strict JSON (trailing text fails);
2. items are read in order and a non-object item is a failure; an object's id
   counts when it is a JSON integer (``true`` is 1, ``false`` 0) in ``[0, n)``;
   its sentiment, capitalised, replaces the slot's label when it is a valid label;
   a missing sentiment means Neutral, a null one is ignored; later items win;
3. on failure, a reply that mentions exactly one of ``positive`` and ``negative``
   gives that label to every slot; otherwise the labels read before the failure stay.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crowdpulse.functions.text import strict_json

LABELS = ("Positive", "Negative", "Neutral")


def keyword_label(response: Column) -> Column:
    """Whole-batch label from keywords, or null when neither or both appear."""
    low = F.lower(response)
    has_pos = low.contains("positive")
    has_neg = low.contains("negative")
    return F.when(has_pos & ~has_neg, F.lit("Positive")).when(has_neg & ~has_pos, F.lit("Negative"))


def _capitalize(s: Column) -> Column:
    return F.concat(F.upper(F.substring(s, 1, 1)), F.lower(F.substring(s, 2, 1 << 30)))


def _item_slot(item: Column) -> Column:
    raw = F.variant_get(item, "$.id", "variant")
    kind = F.schema_of_variant(raw)
    return (
        F.when(kind == "BIGINT", F.try_variant_get(item, "$.id", "bigint"))
        .when(kind == "BOOLEAN", F.when(F.try_variant_get(item, "$.id", "boolean"), F.lit(1)).otherwise(F.lit(0)))
        .cast("bigint")
    )


def _item_label(item: Column) -> Column:
    raw = F.variant_get(item, "$.sentiment", "variant")
    text = F.when(
        F.schema_of_variant(raw) == "STRING", _capitalize(F.try_variant_get(item, "$.sentiment", "string"))
    )
    label = F.when(raw.isNull(), F.lit("Neutral")).when(F.is_variant_null(raw), F.lit(None)).otherwise(text)
    return F.when(label.isin(*LABELS), label)


def with_parsed_reply(df: DataFrame, response: Column, n: Column, labels: str = "labels", status: str = "parse_status") -> DataFrame:
    """Add ``labels`` (array of n labels) and ``parse_status`` ('parsed', 'keyword', 'default')."""
    cols = df.columns
    stripped = F.regexp_replace(response, "```(json)?", "")
    body = F.regexp_extract(stripped, r"(?s)\[.*\]", 0)
    parsed = F.when(body != "", strict_json(body))
    step = df.select(*cols, F.try_variant_get(parsed, "$", "array<variant>").alias("_items"), n.cast("int").alias("_n"))
    step = step.select(
        *cols,
        "_items",
        "_n",
        F.array_position(
            F.transform("_items", lambda x: F.startswith(F.schema_of_variant(x), F.lit("OBJECT"))), False
        ).alias("_fail"),
    )
    usable = (
        F.when(F.col("_items").isNull(), F.array().cast("array<variant>"))
        .when(F.col("_fail") == 0, F.col("_items"))
        .otherwise(F.slice("_items", F.lit(1), (F.col("_fail") - 1).cast("int")))
    )
    step = step.select(
        *cols,
        "_n",
        (F.col("_items").isNotNull() & (F.col("_fail") == 0)).alias("_clean"),
        F.transform(usable, lambda x: F.struct(_item_slot(x).alias("slot"), _item_label(x).alias("label"))).alias("_pairs"),
    )

    def apply(acc, item):
        slot, label = item["slot"], item["label"]
        valid = slot.isNotNull() & (slot >= 0) & (slot < F.col("_n")) & label.isNotNull()
        return F.when(valid, F.transform(acc, lambda cur, i: F.when(i == slot, label).otherwise(cur))).otherwise(acc)

    step = step.select(
        *cols,
        "_n",
        "_clean",
        F.aggregate("_pairs", F.array_repeat(F.lit("Neutral"), F.col("_n")), apply).alias("_assigned"),
        keyword_label(response).alias("_kw"),
    )
    clean, kw = F.col("_clean"), F.col("_kw")
    return step.select(
        *cols,
        F.when(clean, F.col("_assigned"))
        .when(kw.isNotNull(), F.array_repeat(kw, F.col("_n")))
        .otherwise(F.col("_assigned"))
        .alias(labels),
        F.when(clean, F.lit("parsed")).when(kw.isNotNull(), F.lit("keyword")).otherwise(F.lit("default")).alias(status),
    )
