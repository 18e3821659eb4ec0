"""Named streaming jobs over the stored tables: each takes ``(spark, base)``.

Each run streams the stored tables to the end (``availableNow``) and returns what it
committed. It works in ``work_dir``, where a later run continues; without one, it works
in a new folder under the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crowdpulse.operators.identity import assign_ids
from crowdpulse.operators.inference import GlossaryBackend
from crowdpulse.plans import jobs
from crowdpulse.session import scratch_dir
from crowdpulse.streaming import ingest, intake, labelling, summaries


def stream_platform_sentiment(spark: SparkSession, base: str, work_dir: str | None = None) -> DataFrame:
    work = work_dir or scratch_dir(spark, "summary-stream")
    query = summaries.start_summary_stream(
        spark, base, f"{work}/summary", f"{work}/checkpoint", file_glob="labelled_comments*.parquet"
    )
    query.awaitTermination()
    return summaries.read_summary(spark, f"{work}/summary")


def stream_comment_intake(spark: SparkSession, base: str, work_dir: str | None = None) -> DataFrame:
    work = work_dir or scratch_dir(spark, "comment-intake")
    intake.start_intake_stream(spark, base, f"{work}/table", f"{work}/checkpoint").awaitTermination()
    return intake.read_intake(spark, f"{work}/table")


def label_comments_resumable(spark: SparkSession, base: str, work_dir: str | None = None) -> DataFrame:
    work = work_dir or scratch_dir(spark, "labelling")
    with_ids = assign_ids(jobs.comments(spark, base))
    backend = GlossaryBackend(jobs.glossary_terms(spark, base))
    return labelling.label_incrementally(with_ids, jobs.lexicon(spark, base), backend, work)


def ingest_incrementally(spark: SparkSession, base: str, work_dir: str | None = None) -> DataFrame:
    work = work_dir or scratch_dir(spark, "ingest")
    return ingest.ingest_incrementally(
        jobs.roster(spark, base), jobs.pages(spark, base), jobs.ledger(spark, base), work
    )
