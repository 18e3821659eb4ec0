"""Named jobs over the stored tables: each takes ``(spark, base)`` and returns a DataFrame.

``base`` is the folder holding the tables (``<base>/<table>.parquet``). Jobs that
must persist a result write it under a new folder in the shared checkpoint
folder (``spark.checkpoint.dir``) and return the table read back.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdpulse.functions.emoji import lexicon_map
from crowdpulse.functions.glossary import glossary_map
from crowdpulse.functions.text import null_if_missing, one_line, preview, tiktok_profile_url, video_id_from_url
from crowdpulse.operators import audience as A
from crowdpulse.operators import cleaning as C
from crowdpulse.operators import collection as K
from crowdpulse.operators import labelling as L
from crowdpulse.operators import profiling as P
from crowdpulse.operators import reach
from crowdpulse.operators import scoring as S
from crowdpulse.operators import vocabulary
from crowdpulse.operators.identity import assign_ids
from crowdpulse.operators.inference import GlossaryBackend, infer_batches, small_batches
from crowdpulse.plans.labeller import label_comments as hybrid_labels
from crowdpulse.session import scratch_dir
from crowdpulse.sources import exports, landed
from crowdpulse.schemas import TABLES
from crowdpulse.sources.ledger import append_new_keys, read_saved_ledger
from crowdpulse.sources.quoted_csv import read_quoted_csv
from crowdpulse.sources.ledger import read_ledger as ledger_keys
from crowdpulse.sources.tables import read_table, table_path


# ---------------------------------------------------------------- inputs


def raw_comments(spark: SparkSession, base: str) -> DataFrame:
    """Both exports as one table, values exactly as stored."""
    return exports.comment_table(read_table(spark, base, "youtube_comments"), read_table(spark, base, "tiktok_comments"))


def comments(spark: SparkSession, base: str) -> DataFrame:
    """Both exports with missing-value tokens nulled in the comment."""
    return exports.read_comment_exports(
        read_table(spark, base, "youtube_comments"), read_table(spark, base, "tiktok_comments")
    )


def labelled(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "labelled_comments")


def pages(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "landed_pages")


def page_index(spark: SparkSession, base: str, platform: str | None = None) -> landed.PageIndex:
    """Landed pages of one platform or both with stored page states and listings, for jobs about pages and videos."""
    chosen = pages(spark, base)
    if platform:
        chosen = chosen.where(F.col("platform") == platform)
    return store_page_index(spark, chosen)


def store_page_index(spark: SparkSession, chosen: DataFrame) -> landed.PageIndex:
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    states = landed.comment_page_copies(chosen).repartition(buckets, "video_id").dropDuplicates(["video_id", "page_id"])
    folder = scratch_dir(spark, "page-states")
    name = "page_states_" + os.path.basename(folder).rpartition("-")[2]
    states.write.bucketBy(buckets, "video_id").sortBy("video_id").option("path", f"{folder}/table").saveAsTable(name)
    bucketed = spark.table(name)
    spark.sql(f"DROP TABLE {name}")  # only its name in the catalogue: the files stay
    return landed.PageIndex(chosen, bucketed, store_listings(spark, chosen))


def store_listings(spark: SparkSession, chosen: DataFrame) -> DataFrame:
    """The channel, listing and profile pages, parsed and stored once."""
    return _stored(spark, landed.parsed_pages(chosen.where(F.col("kind").isin(landed.LISTING_KINDS))), "listings")


def ledger(spark: SparkSession, base: str) -> DataFrame:
    return ledger_keys(read_table(spark, base, "crawl_ledger"))


def roster(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "roster")


def lexicon(spark: SparkSession, base: str):
    return lexicon_map(read_table(spark, base, "emoji_lexicon"))


def glossary_terms(spark: SparkSession, base: str) -> dict[str, int]:
    return glossary_map(read_table(spark, base, "glossary"))


def _stored(spark: SparkSession, df: DataFrame, purpose: str) -> DataFrame:
    path = scratch_dir(spark, purpose)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------- cleaning


def drop_null_rows(spark, base):
    return C.drop_null_rows(raw_comments(spark, base))


def keep_active_creators(spark, base):
    return C.keep_active_creators(C.drop_null_rows(raw_comments(spark, base)))


def cap_per_creator(spark, base):
    return C.cap_per_creator(C.keep_active_creators(C.drop_null_rows(raw_comments(spark, base))))


def clean_comment_export(spark, base):
    """Clean both exports: store the active table, the capped sample, and a report of rows and creators at each stage."""
    raw = raw_comments(spark, base)
    active = _stored(spark, C.keep_active_creators(C.drop_null_rows(raw)), "active-comments")
    _stored(spark, C.cleaning_funnel(raw), "cleaning-report")
    return _stored(spark, C.cap_per_creator(active), "capped-comments")


def low_volume_audit(spark, base):
    return C.low_volume_audit(raw_comments(spark, base))


def cleaning_funnel(spark, base):
    return C.cleaning_funnel(raw_comments(spark, base))


def null_profile(spark, base):
    return C.null_profile(raw_comments(spark, base))


def distinct_creators(spark, base):
    return C.distinct_creators(raw_comments(spark, base))


def comments_per_creator(spark, base):
    return C.comments_per_creator(raw_comments(spark, base))


def duplicate_row_count(spark, base):
    return C.duplicate_row_count(labelled(spark, base))


# ---------------------------------------------------------------- readers


def read_roster(spark, base):
    return exports.read_roster(roster(spark, base))


def read_comment_exports(spark, base):
    return _stored(spark, comments(spark, base), "comment-table")


def read_labelled(spark, base):
    return exports.read_labelled(labelled(spark, base))


def read_ledger(spark, base):
    return ledger(spark, base)


# ---------------------------------------------------------------- landed pages


def resolve_channels(spark, base):
    return landed.resolve_channels(pages(spark, base))


def youtube_videos(spark, base):
    return landed.youtube_videos(pages(spark, base))


def youtube_page_comments(spark, base):
    return landed.youtube_page_comments(pages(spark, base))


def tiktok_videos(spark, base):
    return landed.tiktok_videos(pages(spark, base))


def tiktok_comment_details(spark, base):
    return landed.tiktok_comment_details(pages(spark, base))


def extract_page_fields(spark, base):
    return landed.extract_page_fields(pages(spark, base))


def classify_fetch_errors(spark, base):
    return landed.classify_fetch_errors(pages(spark, base))


def normalize_text(spark, base):
    return landed.youtube_page_comments(pages(spark, base)).select(
        "page_id", "pos", "text", one_line(F.col("text")).alias("normalized")
    )


def extract_video_id(spark, base):
    return landed.tiktok_videos(pages(spark, base)).select(
        "page_id", "pos", "url", video_id_from_url(F.col("url")).alias("url_video_id")
    )


def build_urls(spark, base):
    return (
        roster(spark, base)
        .select("username")
        .distinct()
        .select("username", tiktok_profile_url(F.col("username")).alias("profile_url"), F.col("username").alias("search_query"))
    )


def export_comment_details(spark, base):
    """Write the app's full comment records as JSON Lines and read them back."""
    records = landed.tiktok_comment_details(pages(spark, base)).select(
        "video_id", "text", "author_username", "author_nickname", "likes", "replies", "timestamp", "comment_id"
    )
    path = scratch_dir(spark, "comment-details-json")
    records.write.mode("overwrite").option("ignoreNullFields", False).json(path)
    return spark.read.schema(records.schema).json(path)


def valid_pages(spark, base):
    return K.valid_pages(pages(spark, base))


def order_videos(spark, base):
    return K.order_videos(store_listings(spark, pages(spark, base)))


def cap_per_video(spark, base):
    return K.cap_per_video(pages(spark, base))


def youtube_budget(spark, base):
    return K.youtube_budget(page_index(spark, base, "youtube"), ledger(spark, base))


def tiktok_budget(spark, base):
    return K.tiktok_budget(page_index(spark, base, "tiktok"), ledger(spark, base))


def collection_totals(spark, base):
    return K.collection_totals(page_index(spark, base), ledger(spark, base))


def shortfall_creators(spark, base):
    return K.shortfall_creators(roster(spark, base), page_index(spark, base), ledger(spark, base))


def pending_creators(spark, base):
    return K.pending_creators(roster(spark, base), store_listings(spark, pages(spark, base)), ledger(spark, base))


def pending_videos(spark, base):
    return K.pending_videos(store_listings(spark, pages(spark, base)), ledger(spark, base))


def update_ledger(spark, base):
    """Save the stored snapshots' keys, append this run's finished keys, read the ledger back."""
    path = scratch_dir(spark, "ledger") + "/keys"
    saved = ledger(spark, base)
    append_new_keys(spark, saved, path)
    append_new_keys(spark, K.finished_keys(page_index(spark, base), saved), path)
    return spark.read.parquet(path).distinct()


def expand_roster(spark, base):
    return K.expand_roster(roster(spark, base), page_index(spark, base))


def comment_rows(spark, base):
    return K.comment_rows(pages(spark, base))


def unresolved_creators(spark, base):
    return _stored(spark, K.unresolved_creators(roster(spark, base), store_listings(spark, pages(spark, base))), "rejects")


def crawl_error_rates(spark, base):
    return K.crawl_error_rates(pages(spark, base))


def title_handle_mismatch(spark, base):
    return K.title_handle_mismatch(pages(spark, base))


def collect(
    spark: SparkSession, base: str, platform: str, snapshots: str, ledger_path: str | None = None,
    landed_pages: landed.PageIndex | None = None,
) -> DataFrame:
    """Collect one platform's comments, store them, then record the finished work.

    Progress is read from the ``snapshots`` table and from ``ledger_path``, where this
    run's finished creators and videos are appended: a second run with the same
    ``ledger_path`` collects nothing again. The comments are stored first, so a run that
    stops between the two steps repeats work instead of losing it.
    """
    landed_pages = landed_pages or page_index(spark, base, platform)
    path = ledger_path or scratch_dir(spark, "ledger") + "/keys"
    append_new_keys(spark, ledger_keys(read_table(spark, base, snapshots)), path)
    saved = _stored(spark, read_saved_ledger(spark, path), "ledger-before")
    # Both the comments to take and the creators they finish follow from the budget.
    budget = _stored(spark, K.budgets(landed_pages, saved).where(F.col("platform") == platform), f"{platform}-budget")
    rows = K.collected_comments(roster(spark, base), landed_pages, saved, platform, budget=budget)
    rows = _stored(spark, rows, f"{platform}-collected")
    append_new_keys(spark, K.finished_keys(landed_pages, saved, budget).where(F.col("platform") == platform), path)
    return rows


def collect_youtube_comments(spark, base):
    return collect(spark, base, "youtube", "crawl_ledger")


def collect_tiktok_comments(spark, base):
    return collect(spark, base, "tiktok", "crawl_ledger")


def append_comments(spark: SparkSession, base: str, ledger_path: str | None = None) -> DataFrame:
    """Both comment exports after this run's new comments were appended.

    New comments are written as further files of an export, beside the stored ones,
    which are not touched; an export is then read from both folders.
    """
    path = ledger_path or scratch_dir(spark, "ledger") + "/keys"
    landed_pages = page_index(spark, base)
    new = {p: collect(spark, base, p, "stopped_crawl_ledger", path, landed_pages) for p in ("youtube", "tiktok")}
    added = {
        "youtube_comments": new["youtube"].select(F.col("channel_title").alias("username"), "comment"),
        "tiktok_comments": new["tiktok"].select("user_name", "comment", "comment_likes"),
    }
    whole = {}
    for name, rows in added.items():
        folder = scratch_dir(spark, f"{name}-appended") + "/rows"
        rows.write.parquet(folder)
        whole[name] = spark.read.schema(TABLES[name]).parquet(table_path(base, name), folder)
    return exports.comment_table(whole["youtube_comments"], whole["tiktok_comments"])


def _json_lines(spark: SparkSession, df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as JSON Lines, with nulls and non-ASCII characters as they are, and read it back."""
    path = f"{scratch_dir(spark, purpose)}/lines"
    df.write.option("ignoreNullFields", False).json(path)
    return spark.read.schema(df.schema).json(path)


def export_video_details(spark, base):
    """Write the app's video records as JSON Lines and read them back."""
    records = landed.tiktok_videos(pages(spark, base)).select("video_id", "url", "title", "likes", "views", "date")
    return _json_lines(spark, records, "video-details-json")


def preview_comments(spark: SparkSession, base: str, n: int = 5) -> DataFrame:
    """The first ``n`` comments of each export, in a fixed order."""
    table = comments(spark, base)
    order = ["user_name", "comment", "comment_likes"]
    shown = [exports.preview_rows(table.where(F.col("platform") == p), order, n) for p in ("youtube", "tiktok")]
    return shown[0].unionByName(shown[1])


def top_commenters(spark, base):
    return P.top_commenters(K.valid_app_comments(pages(spark, base)))


def campaign_reach(spark, base):
    return reach.campaign_reach(reach.audiences(K.valid_app_comments(pages(spark, base))))


def suggest_glossary_terms(spark, base):
    return vocabulary.suggest_glossary_terms(read_labelled(spark, base), read_table(spark, base, "glossary"))


def approx_distinct_commenters(spark, base):
    return P.approx_distinct_commenters(K.valid_app_comments(pages(spark, base)))


# ---------------------------------------------------------------- emoji and routing


def flag_emoji_only(spark, base):
    return L.flag_emoji_only(raw_comments(spark, base)).select("platform", "user_name", "comment", "is_emoji_only")


def emoji_clusters(spark, base):
    return L.emoji_clusters(raw_comments(spark, base)).select("platform", "user_name", "comment", "clusters")


def classify_emoji(spark, base):
    rows = comments(spark, base).select("platform", "user_name", "comment")
    return L.classify_emoji(rows, lexicon(spark, base))


def emoji_scores(spark, base):
    rows = labelled(spark, base).select("user_name", "platform", "comment")
    return L.emoji_scores(rows, lexicon(spark, base))


def emoji_boost(spark, base):
    rows = labelled(spark, base).where(F.col("prediction_source") == L.MODEL_SOURCE).select(
        "user_name", "platform", "comment", "predicted_sentiment", "confidence", "prediction_source"
    )
    return L.emoji_boost(rows, lexicon(spark, base))


def route_comments(spark, base):
    return L.route_comments(comments(spark, base).select("platform", "user_name", "comment"))


def route_volume(spark, base):
    return L.route_volume(C.keep_active_creators(C.drop_null_rows(raw_comments(spark, base))))


def glossary_sentiment(spark, base):
    routed = L.route_comments(comments(spark, base).select("platform", "user_name", "comment"))
    model_rows = routed.where(F.col("route") == "model").select("platform", "user_name", "comment")
    return L.glossary_sentiment(model_rows, read_table(spark, base, "glossary"))


def top_emoji_per_creator(spark, base):
    return P.top_emoji_per_creator(comments(spark, base))


# ---------------------------------------------------------------- identity, batches, prompts


def assign_comment_ids(spark, base):
    return assign_ids(comments(spark, base))


def _model_route_with_ids(spark, base) -> tuple[DataFrame, DataFrame]:
    with_ids = assign_ids(comments(spark, base))
    routed = L.route_comments(with_ids)
    return with_ids, routed


def unlabelled_comments(spark, base):
    """Rows still to label when the emoji and blank routes are already done."""
    with_ids, routed = _model_route_with_ids(spark, base)
    done = routed.where(F.col("route") != "model").select("comment_id")
    return with_ids.join(done, "comment_id", "left_anti")


def assign_batches(spark, base):
    _, routed = _model_route_with_ids(spark, base)
    model_rows = routed.where(F.col("route") == "model").select("comment_id", "platform", "comment")
    return L.assign_batches(model_rows).select("comment_id", "platform", "batch_id", "slot")


def build_prompts(spark, base):
    _, routed = _model_route_with_ids(spark, base)
    model_rows = routed.where(F.col("route") == "model").select("comment_id", "platform", "comment")
    return L.build_prompts(L.assign_batches(model_rows))


def infer_batches_job(spark, base):
    """Prompts answered by the offline glossary backend, replies stored once."""
    _, routed = _model_route_with_ids(spark, base)
    model_rows = routed.where(F.col("route") == "model").select("comment_id", "platform", "comment")
    prompts = L.prompt_batches(L.assign_batches(model_rows))
    replies = infer_batches(prompts, GlossaryBackend(glossary_terms(spark, base)))
    with small_batches(spark):
        return _stored(spark, replies, "replies")


# ---------------------------------------------------------------- replies


def parse_responses(spark, base):
    return L.parse_responses(read_table(spark, base, "model_replies"))


def keyword_fallback(spark, base):
    return L.keyword_fallback(read_table(spark, base, "model_replies"))


def reply_parse_summary(spark, base):
    return L.reply_parse_summary(read_table(spark, base, "model_replies"))


def reply_disagreement(spark, base):
    return L.reply_disagreement(read_table(spark, base, "model_replies"))


# ---------------------------------------------------------------- labelled data


def sentiment_value(spark, base):
    df = labelled(spark, base)
    return df.withColumn("sentiment_value", S.sentiment_value(F.col("predicted_sentiment")))


def label_distribution(spark, base):
    return S.label_distribution(labelled(spark, base))


def source_breakdown(spark, base):
    return S.source_breakdown(labelled(spark, base))


def likes_by_sentiment(spark, base):
    return S.likes_by_sentiment(labelled(spark, base))


def text_preview(spark, base):
    return labelled(spark, base).select(
        "user_name", "predicted_sentiment", "prediction_source", preview(F.col("comment")).alias("preview")
    )


def summarise_platform_sentiment(spark, base):
    """Per-platform summaries, stored as one table per platform (a folder per platform)."""
    summary = S.summarise_platform_sentiment(labelled(spark, base))
    path = scratch_dir(spark, "platform-summaries")
    summary.write.mode("overwrite").partitionBy("platform").parquet(path)
    return spark.read.parquet(path).select(*summary.columns)


def merge_global_sentiment(spark, base):
    merged = S.merge_global_sentiment(S.summarise_platform_sentiment(labelled(spark, base)))
    return _stored(spark, merged, "global-summary")


def rank_creators(spark, base):
    merged = S.merge_global_sentiment(S.summarise_platform_sentiment(labelled(spark, base)))
    return S.rank_creators(_stored(spark, merged.select("user_name", "global_score"), "global-scores"))


def platform_score_gap(spark, base):
    return S.platform_score_gap(S.merge_global_sentiment(S.summarise_platform_sentiment(labelled(spark, base))))


def most_frequent_comments(spark, base):
    return P.most_frequent_comments(comments(spark, base))


def creator_platform_overlap(spark, base):
    return P.creator_platform_overlap(C.keep_active_creators(C.drop_null_rows(raw_comments(spark, base))))


def approx_creator_volume_quantiles(spark, base):
    return P.approx_creator_volume_quantiles(raw_comments(spark, base))


# ---------------------------------------------------------------- end to end


def label_comments(spark, base):
    """Label every comment of both exports with the hybrid labeller (offline backend)."""
    with_ids = assign_ids(comments(spark, base))
    backend = GlossaryBackend(glossary_terms(spark, base))
    return hybrid_labels(with_ids, lexicon(spark, base), backend, store_replies=lambda r: _stored(spark, r, "replies"))


def score_csv_exports(
    spark: SparkSession, youtube_csv: str, tiktok_csv: str, emoji_lexicon: DataFrame, backend, out_dir: str
) -> DataFrame:
    """Take the collectors' CSV files to global creator scores, which are stored as CSV.

    ``out_dir`` receives the complete comments of active creators as ``youtube`` and
    ``tiktok``, in the layout of the exports, and the scores as ``summary``. Labelling starts
    from the stored comments, so it can be repeated without cleaning again.
    """
    read = lambda youtube, tiktok: exports.comment_table(
        exports.read_comment_csv(spark, youtube, exports.YOUTUBE), exports.read_comment_csv(spark, tiktok, exports.TIKTOK)
    )
    # Stored as read: creators are counted before their rows are kept, and each pass would parse the files again.
    active = C.keep_active_creators(C.drop_null_rows(_stored(spark, read(youtube_csv, tiktok_csv), "csv-comments")))
    of = lambda platform: active.where(F.col("platform") == platform)
    cleaned = [f"{out_dir}/{platform}" for platform in (exports.YOUTUBE, exports.TIKTOK)]
    exports.write_comment_csv(of(exports.YOUTUBE).select(F.col("user_name").alias("username"), "comment"), cleaned[0])
    exports.write_comment_csv(of(exports.TIKTOK).select("user_name", "comment", "comment_likes"), cleaned[1])
    labels = hybrid_labels(
        assign_ids(read(*cleaned)), lexicon_map(emoji_lexicon), backend,
        store_replies=lambda r: _stored(spark, r, "replies"), store_rows=lambda r: _stored(spark, r, "cleaned-comments"),
    )
    summary = S.merge_global_sentiment(_stored(spark, S.summarise_platform_sentiment(labels), "platform-summary"))
    exports.write_comment_csv(summary, f"{out_dir}/summary")
    return read_quoted_csv(
        spark, f"{out_dir}/summary", summary.schema, ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false"
    )


def audience_leaderboard(spark, base):
    """Clean both exports, label them, summarise per platform, merge and rank creators."""
    cleaned = _stored(spark, C.clean_comment_export(raw_comments(spark, base)), "cleaned")
    cleaned = cleaned.withColumn("comment", null_if_missing(F.col("comment")))
    with_ids = assign_ids(cleaned)
    backend = GlossaryBackend(glossary_terms(spark, base))
    labels = hybrid_labels(with_ids, lexicon(spark, base), backend, store_replies=lambda r: _stored(spark, r, "replies"))
    labels = _stored(spark, labels, "labels")
    merged = _stored(spark, S.merge_global_sentiment(S.summarise_platform_sentiment(labels)), "global-summary")
    return S.rank_creators(merged).select(
        "rank",
        "user_name",
        "global_score",
        "youtube_sentiment_score",
        "tiktok_sentiment_score",
        "youtube_total_comments",
        "tiktok_total_comments",
    )


def _label_landed(spark: SparkSession, base: str, rows: DataFrame) -> DataFrame:
    """Label landed comments (``page_id``, ``pos``, ``comment``) as exported comments of the same text are."""
    comment_id = F.sha2(F.concat_ws("-", "platform", "page_id", "pos"), 256)
    typed = rows.withColumn("comment", null_if_missing(F.col("comment"))).withColumn("comment_id", comment_id)
    backend = GlossaryBackend(glossary_terms(spark, base))
    return hybrid_labels(
        typed, lexicon(spark, base), backend,
        store_replies=lambda r: _stored(spark, r, "replies"), store_rows=lambda r: _stored(spark, r, "landed-comments"),
    )


def monthly_sentiment_trend(spark, base):
    """Comments and score of each app creator per month, beside the month before."""
    records = K.valid_app_comments(pages(spark, base)).where("timestamp is not null")
    rows = records.select(F.lit("tiktok").alias("platform"), "page_id", "pos", "user_name", "timestamp", F.col("text").alias("comment"))
    return A.monthly_sentiment_trend(_label_landed(spark, base, rows))


def video_reception(spark, base):
    """How the audience received each listed video, beside its creator's overall score."""
    landed_pages = page_index(spark, base)
    rows = K.comment_records(landed_pages).select("platform", "page_id", "pos", "user_name", "video_id", "comment")
    return A.video_reception(landed_pages, _label_landed(spark, base, rows), lambda videos: _stored(spark, videos, "video-sums"))


def roster_scorecard(spark, base):
    """Every roster creator's scores and rank within the category."""
    summary = _stored(spark, S.summarise_platform_sentiment(labelled(spark, base)), "platform-summary")
    return A.roster_scorecard(roster(spark, base), landed.resolve_channels(pages(spark, base)), summary)


def apply_model_replies(spark, base):
    """Final labels of the comments sent to the model host; those still without an answer are also stored for the next run."""
    sent, replies = read_table(spark, base, "sent_comments"), read_table(spark, base, "model_replies")
    labels = _stored(spark, A.apply_model_replies(sent, replies, lexicon(spark, base)), "reply-labels")
    pending = sent.join(labels.where(F.col("parse_status") == A.PENDING).select("sent_id"), "sent_id", "left_semi")
    pending.write.parquet(scratch_dir(spark, "pending-comments") + "/rows")
    return labels


def export_model_requests(spark, base):
    """Write the complete request of each prompt as JSON Lines for the model host and read them back."""
    return _json_lines(spark, A.model_requests(build_prompts(spark, base), read_table(spark, base, "glossary")), "model-requests")
