"""Cleaning boundaries, the per-creator cap and row identity."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from crowdpulse.operators import cleaning as C
from crowdpulse.operators.identity import assign_ids
from crowdpulse.sources.exports import comment_table

YT = "username string, comment string"
TT = "user_name string, comment string, comment_likes bigint"


def _comments(spark, yt_rows, tt_rows=()):
    return comment_table(spark.createDataFrame(list(yt_rows), YT), spark.createDataFrame(list(tt_rows), TT))


BOUNDARY_CASES = [
    ([f"c{i}" for i in range(8)], True, 0),
    ([f"c{i}" for i in range(9)], False, 0),
    ([f"c{i}" for i in range(10)], False, 10),
    ([f"c{i}" for i in range(9)] + ["NA"], False, 0),
    (["same"] * 10, False, 10),
    ([f"c{i}" for i in range(300)], False, 300),
    ([f"c{i}" for i in range(301)], False, 300),
]


@pytest.mark.parametrize("texts,audited,kept", BOUNDARY_CASES)
def test_boundaries(spark, texts, audited, kept):
    df = _comments(spark, [("creator", t) for t in texts])
    assert (C.low_volume_audit(df).count() == 1) is audited
    assert C.clean_comment_export(df).count() == kept


def test_cap_is_exact_repeatable_and_a_sub_bag(spark):
    rows = [("hot", f"t{i % 500}") for i in range(2000)] + [("small", f"s{i}") for i in range(12)]
    df = _comments(spark, rows)
    first = C.cap_per_creator(df).collect()
    again = C.cap_per_creator(df.repartition(7)).collect()
    assert Counter(r["user_name"] for r in first) == {"hot": 300, "small": 12}
    assert Counter(map(tuple, first)) == Counter(map(tuple, again))
    source = Counter(map(tuple, df.collect()))
    sample = Counter(map(tuple, first))
    assert all(sample[k] <= source[k] for k in sample)
    other_seed = C.cap_per_creator(df, seed=7).collect()
    assert Counter(map(tuple, other_seed)) != Counter(map(tuple, first))


def test_drop_null_rows_tests_only_real_columns(spark):
    df = _comments(spark, [("a", "x"), ("a", "null"), ("N/A", "x"), ("a", "   ")], [("b", "y", None), ("b", "y", 3)])
    kept = sorted(tuple(r) for r in C.drop_null_rows(df).collect())
    assert kept == [("tiktok", "b", "y", 3), ("youtube", "a", "   ", None), ("youtube", "a", "x", None)]


def test_funnel(spark):
    df = _comments(spark, [("a", f"x{i}") for i in range(12)] + [("b", "y")] + [(None, "z")])
    got = {(r["platform"], r["stage"]): (r["rows"], r["creators"], r["rows_removed"]) for r in C.cleaning_funnel(df).collect()}
    assert got[("youtube", "raw")] == (14, 3, 0)
    assert got[("youtube", "no_nulls")] == (13, 2, 1)
    assert got[("youtube", "active")] == (12, 1, 1)
    assert got[("youtube", "capped")] == (12, 1, 0)
    assert got[("tiktok", "raw")] == (0, 0, 0)


def test_ids_are_unique_and_stable(spark):
    rows = [("a", "dup")] * 5 + [("a", "one"), ("b", None), ("b", None)]
    df = _comments(spark, rows)
    ids = assign_ids(df)
    first = sorted(tuple(r) for r in ids.collect())
    again = sorted(tuple(r) for r in assign_ids(df.repartition(5).orderBy(F.rand(3))).collect())
    assert first == again
    assert len({r[0] for r in first}) == len(rows)


def test_ids_split_huge_groups(spark):
    from crowdpulse.operators.identity import with_occurrence

    df = spark.range(2500).select(F.lit("same").alias("v"))
    got = sorted(r["occurrence"] for r in with_occurrence(df, chunk_rows=1000).collect())
    assert got == list(range(1, 2501))


def test_cap_is_uniform_over_subsets(spark):
    # 1200 creators with the same four texts: each creator's draw is independent,
    # so each of the six 2-subsets should be picked by about 200 creators.
    rows = [(f"creator{c}", t) for c in range(1200) for t in ("a", "b", "c", "d")]
    df = _comments(spark, rows)
    picks = C.cap_per_creator(df, n=2).groupBy("user_name").agg(F.sort_array(F.collect_list("comment")).alias("s"))
    counts = Counter(tuple(r["s"]) for r in picks.collect())
    assert len(counts) == 6
    assert all(140 <= v <= 260 for v in counts.values()), counts
