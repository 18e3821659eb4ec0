import math
import os
from collections import Counter

import pytest
from pyspark.sql import SparkSession

DATA_DIR = os.environ["TEST_DATA_DIR"]
TABLES = [
    "roster", "youtube_comments", "tiktok_comments", "labelled_comments", "model_replies",
    "emoji_lexicon", "glossary", "landed_pages", "crawl_ledger",
]


def data_dir(name: str) -> str:
    return os.path.join(DATA_DIR, name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[4]")
        .appName("crowdpulse-tests")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def normalise(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value + 0.0, 9)
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    if hasattr(value, "asDict"):
        return tuple(normalise(v) for v in value)
    if hasattr(value, "as_integer_ratio") and not isinstance(value, int):
        return round(float(value), 9)
    return value


def bag(rows):
    return Counter(tuple(normalise(v) for v in row) for row in rows)


def duck(base: str, sql: str):
    import duckdb

    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    con.execute("SET TimeZone = 'UTC'")
    return con.execute(sql).fetchall()
