"""Reading large CSV files whose quoted values hold line breaks, many tasks a file.

Whether a line break ends a record depends on all quotes before it, so Spark's multi-line
reader gives a whole file to one task. Only the parity of those quotes matters, though, and
parities add up: every task counts the quotes in its block of lines, a running sum over the
blocks (one short row each) tells in which state each block starts, and so where records do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """``file, record, text``: the records of the CSV files under ``path``, numbered from 1 in each file.

    Quotes inside values must be doubled and values with quotes or line breaks quoted, as
    common writers do. Empty lines between records are left out, and a carriage return at a
    record's end is taken off.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("at"), "value", F.pmod(F.length(F.regexp_replace("value", '[^"]', "")), F.lit(2)).alias("odd"),
    )
    # Inside a block, a line starts a record if it lies outside quotes, seen from the block's own start.
    order = Window.partitionBy("file", "block").orderBy("at")
    earlier = F.coalesce(F.sum("odd").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    lines = lines.withColumn("inside", F.pmod(earlier, F.lit(2)))
    starts = [F.col("inside") == parity for parity in (0, 1)]
    blocks = lines.groupBy("file", "block").agg(
        F.sum("odd").alias("odds"), F.count_if(starts[0]).alias("even_starts"), F.count_if(starts[1]).alias("odd_starts")
    )
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("entered", F.pmod(F.coalesce(F.sum("odds").over(before), F.lit(0)), F.lit(2)))
    begun = F.when(F.col("entered") == 0, F.col("even_starts")).otherwise(F.col("odd_starts"))
    blocks = blocks.withColumn("begun", begun).select(
        "file", "block", "entered", F.coalesce(F.sum("begun").over(before), F.lit(0)).alias("records_before")
    )
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = lines.join(blocks, ["file", "block"]).withColumn(
        "record", F.col("records_before") + F.count_if(F.col("inside") == F.col("entered")).over(upto)
    )
    joined = numbered.groupBy("file", "record").agg(F.sort_array(F.collect_list(F.struct("block", "at", "value"))).alias("lines"))
    text = F.regexp_replace(F.array_join(F.col("lines.value"), "\n"), r"\r\z", "")
    return joined.select("file", "record", text.alias("text")).where("text <> ''")


def read_quoted_csv(spark: SparkSession, path: str, schema: str | T.StructType, **options) -> DataFrame:
    """Rows of CSV files with a header line; ``options`` are those of ``from_csv``.

    Columns are taken by position, and values that don't fit their type are null.
    """
    fields = spark.createDataFrame([], schema).schema
    row = F.from_csv("text", F.lit(fields.simpleString()[7:-1].replace(":", " ")), {"escape": '"', **options})
    records = csv_records(spark, path).where("record > 1")
    return records.select(row.alias("row")).select("row.*")
