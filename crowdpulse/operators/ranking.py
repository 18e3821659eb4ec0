"""Row numbers over large ordered groups without gathering a group in one task.

``row_number()`` over a window moves each whole group (or, without a partition,
the whole table) to one task. Instead a group is cut into ordered slices by a
deterministic expression of the order key, such as its range between sampled rows, each slice is numbered by a window
partitioned by (group, slice), and every slice is shifted by the sizes of the
group's earlier slices. The slice sizes are one small aggregate that is
broadcast back. The slicing is a pure function of the row, so the two uses of
the input (sizes and numbering) always agree on it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Slices per group for keys that are uniform hex digests: the first two hex digits.
HEX_SLICES = 256


def _number_slices(
    df: DataFrame, group: list[str], slice_col: str, order: list[Column], name: str, broadcast: bool = True
) -> DataFrame:
    local = df.withColumn(
        "_local", F.row_number().over(Window.partitionBy(*group, slice_col).orderBy(*order))
    )
    sizes = local.groupBy(*group, slice_col).agg(F.count(F.lit(1)).alias("_size"))
    earlier = Window.partitionBy(*group).orderBy(slice_col).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*group, slice_col, F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_offset"))
    offsets = F.broadcast(offsets) if broadcast else offsets
    return (
        local.join(offsets, [*group, slice_col])
        .withColumn(name, (F.col("_offset") + F.col("_local")).cast("bigint"))
        .drop("_local", "_offset", slice_col)
    )


def row_number_by_digest(df: DataFrame, group: list[str], digest: str, name: str) -> DataFrame:
    """1-based position of each row in its group ordered by ``digest`` (a unique hex string).

    Hex digests are uniform, so slicing by their first two digits splits every
    group into up to 256 ordered slices of similar size. The size table has at most
    256 rows per group.
    """
    sliced = df.withColumn("_slice", F.substring(F.col(digest), 1, 2))
    return _number_slices(sliced, group, "_slice", [F.col(digest)], name)


def _range_of(row: Column, bounds: list[Column]) -> Column:
    """How many of the ascending ``bounds`` are not above ``row``, found in steps of falling powers of two."""
    if not bounds:
        return F.lit(0)
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(len(bounds).bit_length()))])
    table = F.array(*bounds)
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.get(table, at + step - 1) <= row, at + step).otherwise(at))


def global_rank(
    df: DataFrame, score: str, tie: str, name: str = "rank", descending: bool = True, ranges: int = 128, sample: int = 4096
) -> DataFrame:
    """``df`` with the 1-based position of each row ordered by ``score`` (descending by default), then ``tie``.

    The rows are cut into ``ranges`` ranges of (score, tie) of about equal size, each range
    is numbered by its own task, and shifted by the sizes of the ranges before it. The
    boundaries come from ``sample`` rows picked by the hash of ``tie``, so they follow the
    data however scores and names are spread, and are the same in every run. They only
    decide how evenly the work is spread: any boundaries give the same ranks. Null scores
    come last, and a null ``tie`` comes first among equal scores.
    """
    key = F.coalesce(-F.col(score) if descending else F.col(score), F.lit(float("nan")))  # NaN sorts last
    place = lambda k, known, t: F.struct(k.alias("key"), known.alias("known"), t.alias("tie"))
    keyed = df.withColumn("_place", place(key.cast("double") + 0.0, F.col(tie).isNotNull(), F.coalesce(F.col(tie).cast("string"), F.lit(""))))
    picked = keyed.orderBy(F.xxhash64("_place.tie"), "_place").limit(sample).select("_place.*").distinct().orderBy("key", "known", "tie").collect()
    chosen = picked[:: max(1, -(-len(picked) // ranges))][1:]
    bounds = [place(F.lit(r["key"]), F.lit(r["known"]), F.lit(r["tie"])) for r in chosen]
    return _number_slices(keyed.withColumn("_range", _range_of(F.col("_place"), bounds)), [], "_range", [F.col("_place")], name).select(*df.columns, name)


def row_number_in_slices(df: DataFrame, group: list[str], slice_col: str, order: list[Column], name: str) -> DataFrame:
    """1-based position in ``group`` by ``order``, where ``slice_col`` is the leading order key.

    Each slice is numbered on its own; the slice-size table (one row per group and
    slice) is joined back without forcing a broadcast, as its size follows the data.
    """
    return _number_slices(df, group, slice_col, order, name, broadcast=False)


def top_k(df: DataFrame, order: list[Column], k: int, name: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with their 1-based position.

    ``orderBy().limit()`` plans a per-task top-k before a single small merge.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))
