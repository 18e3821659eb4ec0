"""Per-platform creator summaries kept up to date while labelled comments arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from crowdpulse.operators.scoring import sentiment_sums, summary_from_sums
from crowdpulse.schemas import LABELLED_COMMENTS
from crowdpulse.streaming.common import batch_folders


def start_summary_stream(
    spark: SparkSession,
    source_dir: str,
    summary_dir: str,
    checkpoint_dir: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Stream labelled comments from ``source_dir`` into per-batch summary snapshots.

    ``file_glob`` chooses entries of ``source_dir``: single files, or folders that hold a table's files.
    The running counts live in the streaming state store (checkpointed). Each
    micro-batch writes the complete summary to ``summary_dir/batch_id=<id>`` with
    overwrite, so a retried batch is idempotent; ``read_summary`` returns the newest.
    """
    reader = spark.readStream.schema(LABELLED_COMMENTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    arriving = reader.parquet(f"{source_dir.rstrip('/')}/{file_glob}" if file_glob else source_dir)
    sums = sentiment_sums(arriving.where("user_name is not null"), "platform", "user_name")

    def write(batch: DataFrame, batch_id: int) -> None:
        summary_from_sums(batch).write.mode("overwrite").parquet(f"{summary_dir}/batch_id={batch_id}")

    writer = sums.writeStream.outputMode("complete").foreachBatch(write).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_summary(spark: SparkSession, summary_dir: str) -> DataFrame:
    """The newest committed summary snapshot."""
    ids = batch_folders(spark, summary_dir)
    if not ids:
        raise FileNotFoundError(f"no committed summary under {summary_dir}")
    return spark.read.parquet(f"{summary_dir}/batch_id={ids[-1]}")
