"""The saved collection progress: finished creators and videos per platform."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdpulse.schemas import LEDGER_KEYS
from crowdpulse.session import scratch_dir


def read_ledger(snapshots: DataFrame) -> DataFrame:
    """All snapshots as one set of (platform, kind, key); corrupt snapshots add nothing."""
    creators = snapshots.select(
        "platform", F.lit("creator").alias("kind"), F.explode("completed_creators").alias("key")
    )
    videos = snapshots.select("platform", F.lit("video").alias("kind"), F.explode("completed_videos").alias("key"))
    return creators.unionByName(videos).where(F.col("key").isNotNull()).distinct()


def append_new_keys(spark: SparkSession, finished: DataFrame, path: str) -> None:
    """Append to the ledger table at ``path`` only the keys it does not hold yet.

    Each append is one committed Parquet write: the files already saved are listed
    when the job is planned and never rewritten, so a stop leaves a readable ledger
    holding a subset of the finished work, and a rerun appends only the rest.

    The finished keys are stored first, so that their size is known when the join is
    planned: a small addition is sent to the tasks that scan the saved ledger, which is
    then not shuffled, and a large one is joined by a shuffle of both.
    """
    keys = ["platform", "kind", "key"]
    finished = finished.select(*keys).distinct()
    if _exists(spark, path):
        added = f"{scratch_dir(spark, 'finished-keys')}/keys"
        finished.write.parquet(added)
        finished = spark.read.schema(LEDGER_KEYS).parquet(added)
        finished = finished.join(already_saved(spark, finished, path), keys, "left_anti")
    finished.write.mode("append").parquet(path)


def already_saved(spark: SparkSession, finished: DataFrame, path: str) -> DataFrame:
    """The keys of the ledger at ``path`` that are among ``finished``."""
    return spark.read.schema(LEDGER_KEYS).parquet(path).join(finished, ["platform", "kind", "key"], "left_semi")


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def read_saved_ledger(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(LEDGER_KEYS).parquet(path).distinct()


# Key names of the saved progress files written by the collectors: creators are
# channel ids on the video site and handles on the app.
LEDGER_FILE_KEYS = {
    "youtube": ("completed_channels", "completed_videos"),
    "tiktok": ("completed_users", "completed_videos"),
}


def read_ledger_files(spark: SparkSession, path: str, platform: str) -> DataFrame:
    """Read saved progress files (one JSON object per file, or JSON Lines) as snapshots.

    A missing folder or an unreadable (corrupt) file contributes nothing; the rows
    have the snapshot layout that ``read_ledger`` turns into keys.
    """
    creators_key, videos_key = LEDGER_FILE_KEYS[platform]
    schema = f"{creators_key} array<string>, {videos_key} array<string>, _corrupt_record string"
    if not _exists(spark, path):
        return spark.createDataFrame([], "platform string, completed_creators array<string>, completed_videos array<string>")
    raw = (
        spark.read.schema(schema)
        .option("multiLine", True)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", "_corrupt_record")
        .json(path)
    )
    return raw.where(F.col("_corrupt_record").isNull()).select(
        F.lit(platform).alias("platform"),
        F.col(creators_key).alias("completed_creators"),
        F.col(videos_key).alias("completed_videos"),
    )
