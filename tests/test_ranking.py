"""Distributed row numbering equals a plain window, whatever the group sizes."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from crowdpulse.operators import ranking
from crowdpulse.operators.ranking import global_rank, row_number_by_digest


def test_digest_numbering_matches_window(spark):
    df = spark.range(5000).select(
        (F.when(F.col("id") < 4000, 0).otherwise(F.col("id") % 3)).alias("g"),
        F.sha2(F.col("id").cast("string"), 256).alias("k"),
    )
    got = row_number_by_digest(df, ["g"], "k", "r")
    want = df.withColumn("r", F.row_number().over(Window.partitionBy("g").orderBy("k")).cast("bigint"))
    assert sorted(map(tuple, got.select("g", "k", "r").collect())) == sorted(map(tuple, want.collect()))


def test_global_rank_matches_window_with_ties(spark):
    df = spark.range(3000).select(
        F.sha2(F.col("id").cast("string"), 256).alias("name"),
        F.when(F.col("id") % 5 == 0, F.lit(0.0)).otherwise((F.col("id") % 37) / 3.0).alias("score"),
    )
    got = global_rank(df, "score", "name")
    want = df.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("score"), "name")).cast("bigint"))
    assert sorted(map(tuple, got.select("name", "score", "rank").collect())) == sorted(map(tuple, want.collect()))


def test_common_scores_are_numbered_in_several_slices(spark):
    """Nine tenths of the rows share one score, some scores are null, and further columns stay."""
    score = F.when(F.col("id") % 10 > 0, F.lit(100.0)).when(F.col("id") % 100 > 0, F.col("id") / 7)
    df = spark.range(2000).select(F.sha2(F.col("id").cast("string"), 256).alias("name"), score.alias("score"), "id")
    got = global_rank(df, "score", "name")
    want = df.withColumn("rank", F.row_number().over(Window.orderBy(F.desc_nulls_last("score"), "name")).cast("bigint"))
    assert got.columns == want.columns
    assert {r["id"]: r["rank"] for r in got.collect()} == {r["id"]: r["rank"] for r in want.collect()}


def test_equal_scores_and_like_names_are_spread(spark):
    """All scores are equal and all names start alike, and still no range holds a large share of the rows."""
    df = spark.range(20_000).select(F.concat(F.lit("user"), "id").alias("name"), F.lit(0.0).alias("score"))
    sizes = []

    def numbered(rows, group, slice_col, *rest, **options):
        sizes.extend(r["count"] for r in rows.groupBy(slice_col).count().collect())
        return plain(rows, group, slice_col, *rest, **options)

    plain, ranking._number_slices = ranking._number_slices, numbered
    try:
        ranks = global_rank(df, "score", "name").collect()
    finally:
        ranking._number_slices = plain
    assert len(sizes) > 100 and max(sizes) < 600
    assert [r["name"] for r in sorted(ranks, key=lambda r: r["rank"])] == sorted(f"user{i}" for i in range(20_000))
    assert global_rank(df.where("false"), "score", "name").count() == 0
