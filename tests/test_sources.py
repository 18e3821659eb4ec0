"""Readers and writers: awkward CSV text survives a round trip; saved progress files."""

import csv
import json
import os
import random
import tempfile
from collections import Counter

from pyspark.sql import functions as F

from crowdpulse.sources import exports
from crowdpulse.sources.ledger import already_saved, append_new_keys, read_ledger, read_ledger_files

# Made-up comments that stress a CSV round trip.
AWKWARD = [
    ("a", "line one\nline two"),
    ("a", 'he said "wow"'),
    ("a", "ends with a backslash \\"),
    ("a", "  padded  "),
    ("a", "   "),
    ("a", "مرحبا بيك 😍"),
    ("a", "NA"),
    ("a", "crlf\r\ninside"),
    ("b", ""),
    ("b", None),
]


def test_csv_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="crowdpulse-csv-")
    df = spark.createDataFrame(AWKWARD, "username string, comment string")
    exports.write_comment_csv(df, folder)
    back = exports.read_comment_csv(spark, folder, "youtube")
    def key(row):
        return tuple((v is None, v or "") for v in row)

    got = sorted(((r["username"], r["comment"]) for r in back.collect()), key=key)
    want = sorted(AWKWARD, key=key)
    assert got == want
    typed = exports.read_comment_exports(back, spark.createDataFrame([], "user_name string, comment string, comment_likes long"))
    assert typed.where(F.col("comment").isNull()).count() == 3


def test_append_keeps_earlier_rows(spark):
    folder = tempfile.mkdtemp(prefix="crowdpulse-append-")
    df = spark.createDataFrame(AWKWARD[:3], "username string, comment string")
    exports.append_comments(df, folder)
    exports.append_comments(df, folder)
    assert exports.read_comment_csv(spark, folder, "youtube").count() == 6


def test_preview_rows(spark):
    df = spark.range(100).withColumnRenamed("id", "k")
    assert [r["k"] for r in exports.preview_rows(df, ["k"]).collect()] == [0, 1, 2, 3, 4]


def test_ledger_files(spark):
    folder = tempfile.mkdtemp(prefix="crowdpulse-ledger-")
    with open(os.path.join(folder, "a.json"), "w") as f:
        json.dump({"completed_channels": ["UC1", "UC2"], "completed_videos": ["v1", "v1"]}, f, indent=2)
    with open(os.path.join(folder, "b.json"), "w") as f:
        f.write('{"completed_channels": ["UC3"')
    snapshots = read_ledger_files(spark, folder, "youtube")
    keys = sorted(tuple(r) for r in read_ledger(snapshots).collect())
    assert keys == [("youtube", "creator", "UC1"), ("youtube", "creator", "UC2"), ("youtube", "video", "v1")]
    assert read_ledger_files(spark, os.path.join(folder, "missing"), "tiktok").count() == 0


def test_json_export_keeps_non_ascii(spark):
    from crowdpulse.plans import jobs
    from tests.conftest import data_dir

    base = data_dir("sf0.001")
    back = jobs.export_comment_details(spark, base)
    assert back.count() == jobs.tiktok_comment_details(spark, base).count()
    root = spark.conf.get("spark.checkpoint.dir")
    folders = [os.path.join(root, d) for d in os.listdir(root) if d.startswith("comment-details-json-")]
    newest = max(folders, key=os.path.getmtime)
    text = "".join(open(os.path.join(newest, f), encoding="utf-8").read() for f in os.listdir(newest) if f.endswith(".json"))
    assert "\\u" not in text
    assert any(ord(ch) > 0x7F for ch in text)


def test_summary_csv_with_old_key(spark):
    folder = tempfile.mkdtemp(prefix="crowdpulse-summary-")
    # A made-up summary row for the test.
    with open(os.path.join(folder, "part.csv"), "w", encoding="utf-8") as f:
        f.write("username,total_comments,positive_count,positive_pct,negative_count,negative_pct,"
                "neutral_count,neutral_pct,sentiment_score\n")
        f.write("karim,4,2,50.0,1,25.0,1,25.0,28.75\n")
    row = exports.read_summary_csv(spark, folder).first()
    assert row["user_name"] == "karim" and row["total_comments"] == 4 and row["sentiment_score"] == 28.75


def test_one_csv_file_is_read_by_many_tasks(spark, tmp_path):
    """Same rows as Spark's own multi-line reader, which gives the file to one task."""
    from crowdpulse.sources.quoted_csv import csv_records

    rng = random.Random(6)
    parts = ["a", ",", '"', '""', "\n", "\r\n", "\\", "é ", "مزيان", " ", "\n\n", "😂"]
    rows = [(rng.choice("ab,\"") * rng.randint(1, 3), "".join(rng.choices(parts, k=rng.randint(0, 30)))) for _ in range(3000)]
    rows[1500] = ("long", "line\n" * 4000)  # one value over many blocks
    path = tmp_path / "export.csv"
    with open(path, "w", encoding="utf-8-sig", newline="") as f:
        writer = csv.writer(f, lineterminator="\n")
        writer.writerow(["username", "comment"])
        writer.writerows(rows)
    whole = spark.read.schema("username string, comment string").options(
        header=True, multiLine=True, escape='"', nullValue="\u0000", emptyValue="", lineSep="\n",
        ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False,
    ).csv(str(path))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    try:
        assert spark.read.text(str(path)).rdd.getNumPartitions() > 10
        found = exports.read_comment_csv(spark, str(path), "youtube").collect()
        assert csv_records(spark, str(path)).count() == len(rows) + 1
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    assert sorted((r["username"], r["comment"] or "") for r in found) == sorted(rows)
    assert Counter(map(tuple, found)) == Counter(map(tuple, whole.collect()))


def test_csv_exports_are_scored(spark, tmp_path):
    """Made-up exports: names with commas and quotes, texts over several lines, and creators just below and at ten comments."""
    from crowdpulse.operators.inference import GlossaryBackend
    from crowdpulse.plans import jobs

    name = 'a, "b"'
    youtube = [(name, "good\n, \"one\"")] * 6 + [(name, "bad \\")] * 2 + [(name, "what?\r\n,")] * 2 + [("few", "good")] * 9 + [("few", None), (name, "NA")]
    tiktok = [(name, "good", i) for i in range(10)] + [(name, "bad", None), (" pad ", "bad", 1)] + [(" pad ", "bad", 2)] * 9
    exports.write_comment_csv(spark.createDataFrame(youtube, "username string, comment string"), str(tmp_path / "yt"))
    exports.write_comment_csv(spark.createDataFrame(tiktok, "user_name string, comment string, comment_likes long"), str(tmp_path / "tt"))
    lexicon = spark.createDataFrame([("😂", 0.8, 0.1, 0.1)], "emoji string, pos double, neg double, neu double")
    found = jobs.score_csv_exports(
        spark, str(tmp_path / "yt"), str(tmp_path / "tt"), lexicon, GlossaryBackend({"good": 1, "bad": -1}), str(tmp_path / "out")
    )
    columns = ["user_name", "youtube_total_comments", "youtube_positive_count", "youtube_sentiment_score", "tiktok_total_comments", "tiktok_sentiment_score", "global_score"]
    assert sorted(map(tuple, found.select(columns).collect())) == [(" pad ", 0, 0, 0.0, 10, -100.0, -100.0), (name, 10, 6, 40.0, 10, 100.0, 70.0)]
    assert exports.read_comment_csv(spark, str(tmp_path / "out" / "youtube"), "youtube").count() == 10


def test_csv_scores_parse_and_label_each_comment_once(spark, tmp_path, monkeypatch):
    """Made-up exports: rows without a name, repeats, emoji and blank texts on one platform, no rows on the other."""
    from crowdpulse.operators.inference import GlossaryBackend
    from crowdpulse.plans import jobs

    plans = []
    seen = lambda df: plans.append(df._jdf.queryExecution().optimizedPlan().toString())
    stored, written = jobs._stored, exports.write_comment_csv
    youtube = [("r", "😂")] * 4 + [("r", "  ")] * 3 + [("r", "good"), ("r", "bad"), ("r", "bad")] + [(None, "good")] * 12
    written(spark.createDataFrame(youtube, "username string, comment string"), str(tmp_path / "yt"))
    written(spark.createDataFrame([], "user_name string, comment string, comment_likes long"), str(tmp_path / "tt"))
    monkeypatch.setattr(jobs, "_stored", lambda session, df, purpose: seen(df) or stored(session, df, purpose))
    monkeypatch.setattr(exports, "write_comment_csv", lambda df, path: seen(df) or written(df, path))
    lexicon = spark.createDataFrame([("😂", 0.8, 0.1, 0.1)], "emoji string, pos double, neg double, neu double")
    found = jobs.score_csv_exports(
        spark, str(tmp_path / "yt"), str(tmp_path / "tt"), lexicon, GlossaryBackend({"good": 1, "bad": -1}), str(tmp_path / "out")
    )
    columns = ["user_name", "youtube_total_comments", "youtube_positive_count", "youtube_neutral_count", "youtube_sentiment_score", "tiktok_total_comments", "global_score"]
    assert [tuple(r) for r in found.select(columns).collect()] == [("r", 10, 5, 3, 22.0, 0, 22.0)]
    # Both exports are parsed into the first table, from which the cleaned ones are written; replies are read by one query.
    assert [plan.count("from_csv(") for plan in plans[:3]] == [2, 0, 0]
    assert sum(line.count("response#") for plan in plans for line in plan.splitlines() if "Relation [" in line) == 1


def test_ledger_grows_without_a_shuffle_of_the_saved_keys(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="crowdpulse-ledger-"), "keys")
    keys = lambda first, last: spark.range(first, last).selectExpr("'youtube' platform", "'video' kind", "cast(id as string) key")
    append_new_keys(spark, keys(0, 5000), path)
    append_new_keys(spark, keys(4990, 5010).unionByName(keys(5000, 5010)), path)
    saved = spark.read.parquet(path)
    assert (saved.count(), saved.distinct().count()) == (5010, 5010)
    added = os.path.join(os.path.dirname(path), "added")
    keys(0, 3).write.parquet(added)
    plan = already_saved(spark, spark.read.parquet(added), path)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
