"""Arriving comment exports taken into the shared comment table, each row once with a stable id.

Ids continue the occurrence numbering of identical rows across micro-batches:
each batch stores, next to its rows, how many rows of each distinct value it
added; the next batch starts each value's numbering after the counts of all
earlier committed batches. Every ``compact_every`` batches the counts so far are
folded into one cumulative table, so a batch reads that table plus at most
``compact_every`` recent count tables. Rows, counts and cumulative tables are
written under the batch id with overwrite, so a retried batch rewrites exactly
its own output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crowdpulse.functions.text import null_if_missing
from crowdpulse.operators.identity import OCCURRENCE, expand_counts, row_key
from crowdpulse.schemas import TIKTOK_COMMENTS, YOUTUBE_COMMENTS

COLUMNS = ["platform", "user_name", "comment", "comment_likes"]


def _stream(spark, source_dir, glob, schema, max_files):
    """Rows of the files, and of the folders of files, that ``glob`` chooses in ``source_dir``."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(f"{source_dir.rstrip('/')}/{glob}")


def start_intake_stream(
    spark: SparkSession,
    source_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    youtube_glob: str = "youtube_comments*.parquet",
    tiktok_glob: str = "tiktok_comments*.parquet",
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    compact_every: int = 16,
) -> StreamingQuery:
    yt = _stream(spark, source_dir, youtube_glob, YOUTUBE_COMMENTS, max_files_per_trigger).select(
        F.lit("youtube").alias("platform"),
        F.col("username").alias("user_name"),
        null_if_missing(F.col("comment")).alias("comment"),
        F.lit(None).cast("bigint").alias("comment_likes"),
    )
    tt = _stream(spark, source_dir, tiktok_glob, TIKTOK_COMMENTS, max_files_per_trigger).select(
        F.lit("tiktok").alias("platform"),
        "user_name",
        null_if_missing(F.col("comment")).alias("comment"),
        F.col("comment_likes").cast("bigint"),
    )
    rows_dir, counts_dir, totals_dir = f"{table_dir}/rows", f"{table_dir}/counts", f"{table_dir}/totals"

    def write(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        keyed = batch.withColumn("_value", row_key(*[F.col(c) for c in COLUMNS]))
        counted = keyed.groupBy(*COLUMNS, "_value").agg(F.count(F.lit(1)).alias("_k"))
        prior = _prior_counts(s, counts_dir, totals_dir, batch_id)
        if prior is not None:
            counted = counted.join(prior, "_value", "left")
        else:
            counted = counted.withColumn("_o", F.lit(0).cast("bigint"))
        counted = counted.withColumn("_o", F.coalesce("_o", F.lit(0)).cast("bigint"))
        rows = expand_counts(counted, COLUMNS, "_k", "_o").select(
            row_key(*[F.col(c) for c in COLUMNS], F.col(OCCURRENCE)).alias("comment_id"), *COLUMNS
        )
        rows.write.mode("overwrite").parquet(f"{rows_dir}/batch_id={batch_id}")
        counted.select("_value", "_k").write.mode("overwrite").parquet(f"{counts_dir}/batch_id={batch_id}")
        if (batch_id + 1) % compact_every == 0:
            upto = _prior_counts(s, counts_dir, totals_dir, batch_id + 1)
            upto.write.mode("overwrite").parquet(f"{totals_dir}/batch_id={batch_id}")

    writer = yt.unionByName(tt).writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def _prior_counts(spark: SparkSession, counts_dir: str, totals_dir: str, batch_id: int) -> DataFrame | None:
    """Rows per distinct value added by all committed batches before ``batch_id``.

    Reads the newest cumulative table before the batch and the count tables after it.
    """
    from crowdpulse.streaming.common import batch_folders

    compacted = [b for b in batch_folders(spark, totals_dir) if b < batch_id]
    start = compacted[-1] if compacted else -1
    recent = [b for b in batch_folders(spark, counts_dir) if start < b < batch_id]
    parts = [spark.read.parquet(f"{counts_dir}/batch_id={b}").select("_value", F.col("_k").alias("_o")) for b in recent]
    if compacted:
        parts.append(spark.read.parquet(f"{totals_dir}/batch_id={start}").select("_value", "_o"))
    if not parts:
        return None
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.groupBy("_value").agg(F.sum("_o").alias("_o"))


def read_intake(spark: SparkSession, table_dir: str) -> DataFrame:
    from crowdpulse.streaming.common import batch_folders

    ids = batch_folders(spark, f"{table_dir}/rows")
    paths = [f"{table_dir}/rows/batch_id={b}" for b in ids]
    if not paths:
        return spark.createDataFrame([], "comment_id string, platform string, user_name string, comment string, comment_likes bigint")
    return spark.read.parquet(*paths)
