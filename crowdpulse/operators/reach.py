"""Choosing creators who together reach the most different people."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdpulse.session import scratch_dir

REACH_COLUMNS = "step int, user_name string, audience bigint, new_commenters bigint, total_reach bigint, reach_share double"


def audiences(comments: DataFrame) -> DataFrame:
    """Each creator's distinct named commenters, from app comments with ``user_name`` and ``author_username``."""
    named = comments.where(F.col("user_name").isNotNull() & (F.col("author_username") != ""))
    return named.select("user_name", "author_username").distinct()


def campaign_reach(audience: DataFrame, k: int = 10) -> DataFrame:
    """Up to ``k`` creators, each adding the most commenters whom no creator before reaches.

    ``audience`` holds distinct (``user_name``, ``author_username``) pairs. Each step counts
    what every creator would still add, takes the best (ties by name), and stores the pairs
    whose commenter is still unreached; so steps get cheaper, and only the names chosen so
    far are held outside the cluster. It ends early when nobody adds a commenter.
    """
    spark = audience.sparkSession
    folder = scratch_dir(spark, "campaign-reach")

    def stored(pairs: DataFrame, step: int) -> DataFrame:
        pairs.write.parquet(f"{folder}/step={step}")
        return spark.read.schema(pairs.schema).parquet(f"{folder}/step={step}")

    everyone = unreached = stored(audience, 0)
    people = everyone.select("author_username").distinct().count()
    chosen: list[tuple] = []
    total = 0
    for step in range(1, k + 1):
        added = unreached.groupBy("user_name").agg(F.count(F.lit(1)).alias("added"))
        best = added.orderBy(F.desc("added"), "user_name").first()
        if best is None:
            break
        total += best["added"]
        reached = everyone.where(F.col("user_name") == best["user_name"]).select("author_username")
        chosen.append((step, best["user_name"], best["added"], total, total / people))
        if step < k:
            unreached = stored(unreached.join(reached, "author_username", "left_anti").select("user_name", "author_username"), step)
    sizes = everyone.where(F.col("user_name").isin([c[1] for c in chosen])).groupBy("user_name").count()
    size = {r["user_name"]: r["count"] for r in sizes.collect()} if chosen else {}
    return spark.createDataFrame([(step, name, size[name], *rest) for step, name, *rest in chosen], REACH_COLUMNS)
