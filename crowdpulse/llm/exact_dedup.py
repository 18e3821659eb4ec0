"""Exact deduplication by a tree merge of sorted digest runs.

Every document becomes one small record: a 64-bit digest to sort by, the SHA-256 of
the text to verify equality with, and its identifier. Records are dealt into 256 runs
by their identifier. In each round, 16 neighbouring runs are merged into one: each
task sorts its records by digest, the exchange brings the sorted runs of 16 neighbours
together, and the merge keeps one record for every verified text, with the best
identifier and the number of copies. After two rounds one run is left, spread over
all tasks by digest.

A text that fills a third of the table is therefore 256 separate groups at first and
at most 16 records for each group afterwards; no task ever holds all its copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crowdpulse.llm.common import keep_documents, stored, text_or_empty

FAN_IN = 16
ROUNDS = 2
KEY = ["digest", "proof"]


def _merge(runs: DataFrame) -> DataFrame:
    """One round: records of the same run and text become one.

    The least rank is taken of a struct, which a hash table of sums can't hold. So Spark
    sorts the records of each task and merges neighbours, before the exchange and after it.
    """
    least = F.min(F.struct(F.col("rank").isNull(), "rank"))["rank"]
    return runs.groupBy("run", *KEY).agg(least.alias("rank"), F.sum("copies").alias("copies"))


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest") -> DataFrame:
    """For every row of ``docs``: which document of its group of equal texts stays.

    ``id_col`` must be an integer column. ``keep`` says whether the ``smallest`` or the
    ``largest`` identifier stays. Columns: ``doc_id, keep_id, group_size, kept,
    text_sha256, digest``.

    A null text equals the empty text. A null identifier stays only if its group has no
    other. Of rows that repeat both identifier and text, exactly one is ``kept``, and
    each counts in ``group_size``. An empty table gives an empty result.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError("keep must be 'smallest' or 'largest'")
    sign = 1 if keep == "smallest" else -1
    text = text_or_empty(text_col)
    records = stored(
        docs.select(
            F.col(id_col).cast("bigint").alias("doc_id"),
            F.xxhash64(text).alias("digest"),
            F.unhex(F.sha2(text, 256)).alias("proof"),
        ),
        "digests",
    ).withColumn("run", F.pmod(F.xxhash64("doc_id"), F.lit(FAN_IN**ROUNDS)))

    first = _merge(records.withColumn("rank", F.col("doc_id") * sign).withColumn("copies", F.lit(1).cast("bigint")))
    merged = first
    for _ in range(ROUNDS):
        merged = _merge(merged.withColumn("run", F.floor(F.col("run") / FAN_IN)))

    # Back down: only texts with copies need an answer, and it reaches each first run once.
    answers = merged.where("copies > 1").select(*KEY, F.col("rank").alias("best"), F.col("copies").alias("group_size"))
    by_run = first.select("run", *KEY).join(answers, KEY)
    same_row = Window.partitionBy("run", *KEY, "doc_id").orderBy("doc_id")
    return (
        records.join(by_run, ["run", *KEY], "left")
        .withColumn("keep_id", F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("best") * sign))
        .withColumn("row", F.row_number().over(same_row))
        .select(
            "doc_id",
            "keep_id",
            F.coalesce("group_size", F.lit(1)).cast("bigint").alias("group_size"),
            (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("row") == 1)).alias("kept"),
            F.lower(F.hex("proof")).alias("text_sha256"),
            "digest",
        )
    )


def drop_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest") -> DataFrame:
    """``docs`` with one row for each distinct text; all columns stay as they are."""
    groups = duplicate_groups(docs, id_col, text_col, keep)
    return keep_documents(docs, groups.where("kept").select(F.col("doc_id").alias("id"), "digest"), id_col, text_col)
