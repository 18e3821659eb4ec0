"""Mixing sources to target weights by capped water-filling.

Every source is to give words in proportion to its weight, but never more than a
number of epochs over its own text. Sources whose share exceeds that cap are clamped
to it, and what they cannot give is shared by the others in proportion to their
weights, until no share exceeds its cap.

A source that has to give 1.3 times its size repeats every document once and draws
further documents, in a seeded random order, until the remaining 0.3 is met. The order
is a hash of the identifier, so the drawn documents are those with a hash below one
bound for each source, and the same documents are drawn on every run. The bound is
found from sums over 256 slices of the hash, then inside one slice; no source is ever
gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crowdpulse.llm.common import stored, word_count

SLICE_BITS = 8


def _source_key(source: Column) -> Column:
    """A key that is never null, so that a null source can be joined like any other."""
    return F.coalesce(F.concat(F.lit("="), source), F.lit(""))


def source_targets(sources: DataFrame, share: float, max_epochs: float) -> DataFrame:
    """Add ``target`` to ``sources`` (``source_size``, ``weight``): words that each source is to give.

    The targets sum to ``share`` times all words, as far as the caps allow. The driver
    only sees sums, one pair for each round of clamping.
    """
    weight, cap = F.col("weight"), F.col("source_size") * F.lit(float(max_epochs))
    total = (sources.agg(F.sum("source_size")).first()[0] or 0) * share
    level = 0.0
    while True:
        full = weight * F.lit(level) >= cap
        clamped, free = sources.agg(
            F.sum(F.when(full, cap).otherwise(0.0)), F.sum(F.when(full, 0.0).otherwise(weight))
        ).first()
        higher = (total - clamped) / free if free else level
        if higher <= level * (1 + 1e-12):
            return sources.withColumn("target", F.least(cap, weight * F.lit(level)) if free else cap)
        level = higher


def mix(
    docs: DataFrame, weights: DataFrame, share: float = 1.5, max_epochs: float = 2.0, seed: int = 42,
    id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
) -> tuple[DataFrame, DataFrame]:
    """Decide how often each document is repeated.

    ``weights`` has one row ``source, weight`` for each source (a null source is one of
    them); sources without a row, or with a weight of 0, give nothing. Returns two tables:

    - documents: ``doc_id, source_key, size, place``, one for each row of ``docs``;
    - sources: ``source_key, source_size, target, whole, bound``. A document is taken
      ``whole`` times, and once more if its ``place`` is below ``bound``.

    Null texts have size 0. Repeated rows share their place and are drawn together.
    """
    place = F.xxhash64(F.lit(seed), F.col(id_col))
    sized = stored(
        docs.select(
            F.col(id_col).cast("bigint").alias("doc_id"), _source_key(F.col(source_col).cast("string")).alias("source_key"),
            word_count(F.col(text_col)).alias("size"), place.alias("place"),
        ),
        "document-sizes",
    ).withColumn("slice", F.shiftright("place", 64 - SLICE_BITS))
    by_slice = stored(sized.groupBy("source_key", "slice").agg(F.sum("size").alias("words")), "slice-sizes")
    sizes = by_slice.groupBy("source_key").agg(F.sum("words").alias("source_size"))
    weighed = weights.select(_source_key(F.col("source")).alias("source_key"), F.col("weight").cast("double").alias("weight"))
    sources = stored(sizes.join(weighed, "source_key", "left").fillna(0.0, ["weight"]), "source-sizes")
    targets = source_targets(sources, share, max_epochs).withColumn(
        "epochs", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    ).withColumn("whole", F.floor("epochs")).withColumn("extra", (F.col("epochs") - F.col("whole")) * F.col("source_size"))

    # The slice in which the running sum of words passes what is still wanted, then the place inside it.
    earlier = Window.partitionBy("source_key").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    crossed = (
        by_slice.withColumn("before", F.coalesce(F.sum("words").over(earlier), F.lit(0)))
        .join(targets.select("source_key", "extra"), "source_key")
        .where("extra > before and extra <= before + words")
        .select("source_key", "slice", (F.col("extra") - F.col("before")).alias("rest"))
    )
    upto = Window.partitionBy("source_key").orderBy("place").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    inside = (
        sized.join(crossed, ["source_key", "slice"])
        .withColumn("reached", F.sum("size").over(upto))
        .groupBy("source_key", "slice")
        .agg(F.max(F.when(F.col("reached") - F.col("size") / 2 <= F.col("rest"), F.col("place"))).alias("last"))
        .select("source_key", F.coalesce(F.col("last") + 1, F.shiftleft("slice", 64 - SLICE_BITS)).alias("bound"))
    )
    lowest = F.lit(-(2**63))
    plan = targets.join(inside, "source_key", "left").select(
        "source_key", "source_size", "target", "whole", F.coalesce("bound", lowest).alias("bound")
    )
    return sized.drop("slice"), stored(plan, "mixing-plan")


def times_taken() -> Column:
    """How often a document is taken, given its ``place`` and its source's ``whole`` and ``bound``."""
    return F.col("whole") + F.when(F.col("place") < F.col("bound"), 1).otherwise(0)


def repeat_documents(
    docs: DataFrame, weights: DataFrame, share: float = 1.5, max_epochs: float = 2.0, seed: int = 42,
    id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
) -> DataFrame:
    """The mixed corpus: each row of ``docs`` as often as the mix takes it, all columns as they are."""
    _, plan = mix(docs, weights, share, max_epochs, seed, id_col, text_col, source_col)
    rows = docs.select(
        F.struct("*").alias("row"), _source_key(F.col(source_col).cast("string")).alias("source_key"),
        F.xxhash64(F.lit(seed), F.col(id_col)).alias("place"),
    )
    taken = rows.join(plan, "source_key").withColumn("times", times_taken().cast("int"))
    return taken.select("row", F.explode(F.array_repeat(F.lit(1), F.col("times")))).select("row.*")


def cycling_weights(docs: DataFrame, cycle: tuple[float, ...] = (5.0, 2.0, 1.0), source_col: str = "source") -> DataFrame:
    """One row ``source, weight`` for each source: the weights of ``cycle``, repeated over the sources by code point, null last.

    Sources are numbered inside slices that share their first two characters, and each
    slice is shifted by the sizes of those before it.
    """
    names = stored(docs.select(F.col(source_col).cast("string").alias("source")).distinct(), "source-names")
    names = names.withColumn("slice", F.coalesce(F.concat(F.lit("="), F.substring("source", 1, 2)), F.lit("~")))
    before = Window.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    shifts = names.groupBy("slice").count().select("slice", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("shift"))
    place = F.row_number().over(Window.partitionBy("slice").orderBy("source")) - 1
    numbered = names.withColumn("place", place).join(shifts, "slice")
    weight = F.element_at(F.array(*[F.lit(w) for w in cycle]), ((F.col("place") + F.col("shift")) % len(cycle) + 1).cast("int"))
    return numbered.select("source", weight.alias("weight"))
