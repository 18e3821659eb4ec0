"""Stable row identity for tables whose rows carry no key.

Identical rows are told apart by their occurrence number (1..k among the k rows
equal in every column). Because identical rows are indistinguishable, *which*
physical row gets which number does not matter: the result, as a bag of
(values, occurrence) pairs, is the same on every run and partitioning.

The numbers are produced without gathering a group of identical rows in one
task: rows are counted with a partial aggregate, and each (values, count) row is
expanded back with ``explode(sequence(...))``. A very large group is first cut
into chunks that are spread over tasks before its rows are generated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OCCURRENCE = "occurrence"
# Rows of one group generated by a single task at most.
CHUNK_ROWS = 1_000_000


def expand_counts(
    counted: DataFrame,
    cols: list[str],
    count_col: str = "_k",
    offset_col: str | None = None,
    chunk_rows: int = CHUNK_ROWS,
    spread_partitions: int | None = None,
) -> DataFrame:
    """Turn (values, count k[, offset o]) rows back into k rows numbered o+1 .. o+k."""
    one = F.lit(1).cast("bigint")
    k = F.col(count_col).cast("bigint")
    off = F.col(offset_col).cast("bigint") if offset_col else F.lit(0).cast("bigint")
    small = counted.where(k <= chunk_rows).select(
        *cols, F.explode(F.sequence(off + one, off + k)).alias(OCCURRENCE)
    )
    chunk = F.lit(chunk_rows).cast("bigint")
    big = counted.where(k > chunk_rows).select(
        *cols,
        k.alias("_k_"),
        off.alias("_o_"),
        F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((k - one) / chunk).cast("bigint"))).alias("_c"),
    )
    parts = spread_partitions or counted.sparkSession.sparkContext.defaultParallelism
    big = big.repartition(parts, *cols, "_c").select(
        *cols,
        F.explode(
            F.sequence(
                F.col("_o_") + F.col("_c") * chunk + one,
                F.col("_o_") + F.least(F.col("_k_"), (F.col("_c") + one) * chunk),
            )
        ).alias(OCCURRENCE),
    )
    return small.unionByName(big)


def with_occurrence(df: DataFrame, chunk_rows: int = CHUNK_ROWS, spread_partitions: int | None = None) -> DataFrame:
    """Every row of ``df`` (repeats kept) with its occurrence number among identical rows."""
    cols = df.columns
    counted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_k"))
    return expand_counts(counted, cols, "_k", None, chunk_rows, spread_partitions)


def row_key(*cols: Column) -> Column:
    """A text key of a row: SHA-256 of its JSON form (null fields omitted)."""
    return F.sha2(F.to_json(F.struct(*cols)), 256)


def assign_ids(df: DataFrame, name: str = "comment_id") -> DataFrame:
    """``df`` with a stable, unique text id per row; identical rows get different ids."""
    cols = df.columns
    numbered = with_occurrence(df)
    return numbered.select(row_key(*[F.col(c) for c in cols], F.col(OCCURRENCE)).alias(name), *cols)
