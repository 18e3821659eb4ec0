"""Restartable collection: a creator is committed once all pages that its budget needs have landed.

Every run stages the pages that have landed since the last one, and a few facts about each
in a narrow table of their own. A stream takes the new facts only. Spark's state store keeps
those of every unfinished creator: which pages were seen, and so how much of the budget the
videos before the first gap would use. When nothing is missing any more, the creator is
handed on. Only then are the comments of its pages read, from the runs that staged them,
and written under the batch id together with that batch's additions to the ledger.

The ledger is read as of earlier batches, so a retried batch sees the same progress,
computes the same rows and overwrites its own output. A page that lands late, even the
second one of a video whose first came long ago, is neither lost nor taken twice.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from crowdpulse.operators import collection as K
from crowdpulse.schemas import LEDGER_KEYS
from crowdpulse.session import ship_package
from crowdpulse.sources import landed
from crowdpulse.streaming.common import batch_folders, committed

RUN = "run="
FACTS = (
    "page_id bigint, kind string, video_id string, page_no int, n_items int, is_last boolean, is_error boolean, "
    "videos array<string>, run int"
)
FACT_NAMES = [f.split()[0] for f in FACTS.split(", ")]
STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def page_facts(pages: DataFrame, ledger: DataFrame) -> DataFrame:
    """``platform``, ``user_name`` and ``FACTS`` without ``run``; a video finished in ``ledger`` offers no items.

    Of listing pages, ``n_items`` counts the videos named in ``videos``. A channel search is an
    error while it finds no channel.
    """
    comments = landed.comment_page_copies(pages).withColumn("kind", F.lit("comments")).withColumn("videos", F.lit(None).cast("array<string>"))
    done = ledger.where("kind = 'video'").select("platform", F.col("key").alias("video_id"), F.lit(0).alias("none"))
    comments = comments.join(done.distinct(), ["platform", "video_id"], "left").withColumn("n_items", F.coalesce("none", "n_items"))

    v = F.col("_v")
    ids = lambda path, field: F.transform(landed.records(v, path, [("id", field, "string")]), lambda e: e["id"])
    listed = landed.with_body(pages.where(F.col("kind").isin(landed.LISTING_KINDS)))
    is_list = F.col("kind") == "video_list"
    videos = F.when(is_list, ids("$.items", "$.id.videoId")).when(F.col("kind") == "profile", ids("$.entries", "$.id"))
    found = F.coalesce(F.size(landed.field(v, "$.items", "array<variant>")) > 0, F.lit(False))
    more = F.coalesce(landed.field(v, "$.nextPageToken", "string"), F.lit("")) != ""
    listings = listed.select(
        "page_id", "platform", "user_name", "video_id", "page_no", "kind", videos.alias("videos"),
        ((F.col("status") != landed.OK) | v.isNull() | ((F.col("kind") == "channel_search") & ~found)).alias("is_error"),
        (~is_list | ~more | ~found).alias("is_last"), F.coalesce(F.size("videos"), F.lit(0)).alias("n_items"),
    )
    columns = ["platform", "user_name", *FACT_NAMES[:-1]]
    return comments.select(*columns).unionByName(listings.select(*columns))


def closed_size(pages: Iterable[tuple]) -> int | None:
    """Items on a video's pages, up to its last page or an error; None while a page before that is missing.

    ``pages`` are ``(page_no, page_id, n_items, is_last, is_error)``.
    """
    size = 0
    for expected, (page_no, _, n_items, is_last, is_error) in enumerate(sorted(pages)):
        if is_error:
            return size
        if page_no != expected:
            return None
        size += n_items
        if is_last:
            return size
    return None


def budget_met(platform: str, sizes: list[int]) -> bool:
    """Whether collection stops after the first ``len(sizes)`` videos, which offer that many comments."""
    if platform == "youtube":
        total = sum(min(n, K.PER_VIDEO) for n in sizes)
        return total >= K.MAXIMUM or (total >= K.MINIMUM and len(sizes) % K.VIDEOS_PER_PAGE == 0)
    return sum(sizes) >= K.MAXIMUM or (sum(sizes) >= K.MINIMUM and len(sizes) >= K.TIKTOK_TARGET_VIDEOS)


def is_complete(platform: str, facts: list[tuple]) -> bool:
    """Whether ``facts`` (rows of ``FACTS``) hold every page that the creator's budget needs."""
    videos, listings, channel = defaultdict(set), set(), platform != "youtube"
    for page_id, kind, video_id, page_no, n_items, is_last, is_error, listed, _ in facts:
        if kind == "comments":
            videos[video_id].add((page_no, page_id, n_items, is_last, is_error))
        elif kind == "channel_search":
            channel = channel or not is_error
        elif not is_error:
            listings.add((page_no if platform == "youtube" else 0, page_id, is_last, tuple(listed if listed is not None else ())))
    if not channel or not listings:
        return False
    sizes: list[int] = []
    seen = set()
    known = {page_no for page_no, *_ in listings}
    for page_no, _, _, listed in sorted(listings, key=lambda page: page[:2]):
        if page_no and page_no - 1 not in known:
            return False
        for video in listed:
            if not video or video in seen:
                continue
            seen.add(video)
            size = closed_size(videos.get(video, ()))
            if size is None:
                return False
            sizes.append(size)
            if budget_met(platform, sizes):
                return True
    return any(is_last for _, _, is_last, _ in listings)


def plain_row(row: tuple) -> tuple:
    """A row of ``FACTS`` as the state store takes it: pandas reads integers beside nulls as floats, and lists as arrays."""
    kinds = {"bigint": int, "int": int, "boolean": bool, "string": str, "array<string>": list}
    types = [f.split()[1] for f in FACTS.split(", ")]
    absent = lambda value: value is None or isinstance(value, float) and value != value
    return tuple(None if absent(value) else kinds[kind](value) for kind, value in zip(types, row, strict=True))


class CreatorProgress(StatefulProcessor):
    """Keeps the facts of one creator's pages until all needed ones are there, then emits the creator once."""

    OUTPUT = "platform string, user_name string, runs array<int>"

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.facts = handle.getListState("facts", FACTS)
        self.finished = handle.getValueState("finished", "at int")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        new = [plain_row(row) for part in rows for row in part[FACT_NAMES].itertuples(index=False, name=None)]
        if self.finished.exists():
            return
        facts = [*self.facts.get(), *new]
        if not is_complete(key[0], facts):
            self.facts.appendList(new)
            return
        self.facts.clear()
        runs = sorted({int(fact[-1]) for fact in facts})
        self.finished.update((runs[-1],))
        yield pd.DataFrame({"platform": [key[0]], "user_name": [key[1]], "runs": [runs]})

    def close(self) -> None:
        pass


def stage_work(pages: DataFrame, saved_ledger: DataFrame, work_dir: str) -> None:
    """Stage pages that no earlier run has staged: first the parsed pages, then their facts."""
    spark = pages.sparkSession
    if not committed(spark, f"{work_dir}/ledger/batch_id=-1"):
        saved_ledger.select("platform", "kind", "key").distinct().write.mode("overwrite").parquet(f"{work_dir}/ledger/batch_id=-1")
    saved = spark.read.schema(LEDGER_KEYS).parquet(f"{work_dir}/ledger/batch_id=-1")
    runs = batch_folders(spark, f"{work_dir}/facts", RUN)
    if runs:
        seen = spark.read.parquet(*[f"{work_dir}/facts/{RUN}{r}" for r in runs]).select("page_id")
        pages = pages.join(seen, "page_id", "left_anti")
    run = runs[-1] + 1 if runs else 0
    pages = pages.where(F.col("kind") != "video_page")
    if pages.isEmpty():
        return
    target = f"{work_dir}/pages/{RUN}{run}"
    landed.parsed_pages(pages).write.mode("overwrite").parquet(target)
    page_facts(spark.read.parquet(target), saved).write.mode("overwrite").parquet(f"{work_dir}/facts/{RUN}{run}")


def start_ingest_stream(
    spark: SparkSession, roster: DataFrame, work_dir: str, available_now: bool = True, files_at_once: int = 1000
) -> StreamingQuery:
    """Collect creators as they become complete; ``stage_work`` must have run before."""
    ship_package(spark)
    source = spark.readStream.schema(f"platform string, user_name string, {FACTS}").option("maxFilesPerTrigger", files_at_once)
    creators = (
        source.parquet(f"{work_dir}/facts").where("platform is not null and user_name is not null")
        .groupBy("platform", "user_name")
        .transformWithStateInPandas(CreatorProgress(), CreatorProgress.OUTPUT, "Append", "None")
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        complete = batch.persist()
        runs = [r["run"] for r in complete.select(F.explode("runs").alias("run")).distinct().collect()]
        if runs:
            ledger = ledger_before(s, f"{work_dir}/ledger", batch_id)
            staged = s.read.parquet(*[f"{work_dir}/pages/{RUN}{r}" for r in sorted(runs)])
            pages = staged.join(complete.select("platform", "user_name"), ["platform", "user_name"], "left_semi")
            names = roster.select("username").distinct()
            parts = [K.collected_comments(names, pages, ledger, platform) for platform in ("youtube", "tiktok")]
            parts[0].unionByName(parts[1]).write.mode("overwrite").parquet(f"{work_dir}/comments/batch_id={batch_id}")
            of_roster = pages.join(names.select(F.col("username").alias("user_name")), "user_name", "left_semi")
            added = K.finished_keys(of_roster, ledger).join(ledger, ["platform", "kind", "key"], "left_anti")
            added.write.mode("overwrite").parquet(f"{work_dir}/ledger/batch_id={batch_id}")
        complete.unpersist()

    writer = creators.writeStream.foreachBatch(write).option("checkpointLocation", f"{work_dir}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer
    before = spark.conf.get(STATE_PROVIDER)
    spark.conf.set(STATE_PROVIDER, ROCKSDB)  # a query keeps the provider that it started with
    try:
        return writer.start()
    finally:
        spark.conf.set(STATE_PROVIDER, before)


def ledger_before(spark: SparkSession, ledger_dir: str, batch_id: int) -> DataFrame:
    """Saved progress plus the additions of every committed batch before ``batch_id``."""
    ids = [b for b in batch_folders(spark, ledger_dir) if b < batch_id]
    paths = [f"{ledger_dir}/batch_id={b}" for b in ids]
    return spark.read.schema(LEDGER_KEYS).parquet(*paths).distinct()


def read_ledger_keys(spark: SparkSession, work_dir: str) -> DataFrame:
    """The ledger after every committed batch."""
    return ledger_before(spark, f"{work_dir}/ledger", 1 << 62)


def read_collected(spark: SparkSession, work_dir: str) -> DataFrame:
    schema = "platform string, user_name string, channel_title string, video_id string, comment string, comment_likes bigint, source_id string"
    ids = batch_folders(spark, f"{work_dir}/comments")
    if not ids:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{work_dir}/comments/batch_id={b}" for b in ids])


def ingest_incrementally(roster: DataFrame, pages: DataFrame, saved_ledger: DataFrame, work_dir: str) -> DataFrame:
    """Collect what has become complete since the last run in ``work_dir``; returns all comments collected there."""
    spark = roster.sparkSession
    stage_work(pages, saved_ledger, work_dir)
    start_ingest_stream(spark, roster, work_dir).awaitTermination()
    return read_collected(spark, work_dir)
