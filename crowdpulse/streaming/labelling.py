"""Resumable labelling: model prompts flow through a file stream that commits every few prompts.

Each run stages the comments that no earlier run has staged, told apart by their id:
they are routed and cut into prompts. The lexicon and blank routes need no model and are
labelled while staging. The prompts are then read as a stream. A micro-batch takes one file
for each task slot, so all slots call the model at the same time; it stores the raw replies,
and writes the labels of exactly its rows under its batch id.

Each task commits the replies of every ``commit_rows`` comments to a journal. The checkpoint
records which prompt files are done, and a micro-batch that was stopped takes its replies
from the journal when it is repeated. So a rerun repeats at most ``commit_rows`` comments for
each slot, while files grow with the run and the number of micro-batches does not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crowdpulse.operators import labelling as L
from crowdpulse.operators.inference import REPLY_COLUMNS, ReplyJournal, infer_batches, small_batches
from crowdpulse.plans.labeller import LABEL_COLUMNS
from crowdpulse.streaming.common import batch_folders, exists

COMMIT_ROWS = 100
MICRO_BATCHES = 8  # of a long run, about
RUN = "run="


def stage(
    comments: DataFrame,
    lexicon: Column,
    work_dir: str,
    commit_rows: int = COMMIT_ROWS,
    buckets: int = L.BUCKETS,
) -> None:
    """Route, batch and stage the comments (with ``comment_id``) that are not staged yet.

    Each staged prompt carries its own rows, so a micro-batch reads nothing but
    its prompts. A file of prompts holds ``commit_rows`` comments, or a multiple in a long run.
    """
    spark = comments.sparkSession
    base = list(comments.columns)
    runs = batch_folders(spark, f"{work_dir}/stage/ids", RUN)
    if runs:
        staged = spark.read.parquet(*[f"{work_dir}/stage/ids/{RUN}{r}" for r in runs])
        comments = comments.join(staged, "comment_id", "left_anti")
    run = len(runs)
    rows_path = f"{work_dir}/stage/rows/{run}"
    L.route_comments(comments).select(*base, "route", *LABEL_COLUMNS).write.mode("overwrite").parquet(rows_path)
    routed = spark.read.parquet(rows_path)
    n_rows = routed.count()
    if runs and not n_rows:
        return
    direct = L.classify_emoji(routed.where(F.col("route") == "emoji").select(*base), lexicon).unionByName(
        routed.where(F.col("route") == "blank").select(*base, *LABEL_COLUMNS)
    )
    direct.write.mode("overwrite").parquet(f"{work_dir}/labels/batch_id={-1 - run}")
    batched = L.assign_batches(routed.where(F.col("route") == "model").select(*base), buckets)
    prompts = L.prompt_batches(batched)
    files = MICRO_BATCHES * spark.sparkContext.defaultParallelism
    commits_per_file = max(1, n_rows // (commit_rows * files))
    (
        prompts.repartitionByRange("batch_id")
        .sortWithinPartitions("batch_id")
        .write.mode("overwrite")
        .option("maxRecordsPerFile", prompts_per_commit(commit_rows) * commits_per_file)
        .parquet(f"{work_dir}/stage/prompts/{run}")
    )
    # Written last: only now does the run count as staged.
    routed.select("comment_id").write.mode("overwrite").parquet(f"{work_dir}/stage/ids/{RUN}{run}")


def prompts_per_commit(commit_rows: int) -> int:
    return max(1, commit_rows // L.PROMPT_SIZE)


def start_labelling_stream(
    spark: SparkSession,
    work_dir: str,
    lexicon: Column,
    backend,
    available_now: bool = True,
    files_per_commit: int | None = None,
    commit_rows: int = COMMIT_ROWS,
) -> StreamingQuery:
    """Label the staged prompts, ``files_per_commit`` files per micro-batch: by default one for each task slot."""
    slots = files_per_commit or spark.sparkContext.defaultParallelism
    # The staged prompts carry the input's own row layout; their schema is read from the stage.
    schema = spark.read.parquet(f"{work_dir}/stage/prompts/0").schema
    prompts = (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", slots)
        .parquet(f"{work_dir}/stage/prompts/*")
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        replies_path = f"{work_dir}/replies/batch_id={batch_id}"
        journal = ReplyJournal(f"{work_dir}/journal/batch_id={batch_id}", prompts_per_commit(commit_rows))
        answered = None
        if exists(s, journal.folder):  # the batch was stopped before
            kept = journal.read(s)
            answered = batch.join(kept, "batch_id").select(*REPLY_COLUMNS, "rows")
            batch = batch.join(kept, "batch_id", "left_anti")
        replies = infer_batches(batch, backend, carry=("rows",), journal=journal)
        replies = replies.unionByName(answered) if answered is not None else replies
        with small_batches(s):
            replies.write.mode("overwrite").parquet(replies_path)
        labels = L.labels_from_replies(s.read.parquet(replies_path), lexicon)
        labels.write.mode("overwrite").parquet(f"{work_dir}/labels/batch_id={batch_id}")

    writer = prompts.writeStream.foreachBatch(write).option("checkpointLocation", f"{work_dir}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_labels(spark: SparkSession, work_dir: str) -> DataFrame:
    """All committed labels: the direct routes and every finished micro-batch."""
    ids = batch_folders(spark, f"{work_dir}/labels")
    return spark.read.parquet(*[f"{work_dir}/labels/batch_id={b}" for b in ids])


def label_incrementally(
    comments: DataFrame,
    lexicon: Column,
    backend,
    work_dir: str,
    commit_rows: int = COMMIT_ROWS,
    buckets: int = L.BUCKETS,
) -> DataFrame:
    """Stage (once), run the stream to the end, and return every committed label."""
    spark = comments.sparkSession
    stage(comments, lexicon, work_dir, commit_rows, buckets)
    query = start_labelling_stream(spark, work_dir, lexicon, backend, commit_rows=commit_rows)
    query.awaitTermination()
    return read_labels(spark, work_dir)
