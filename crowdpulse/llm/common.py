"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crowdpulse.session import scratch_dir

# ASCII white space: space, and tab to carriage return.
WHITE_SPACE = " \t\n\x0b\f\r"
WHITE_SPACE_RUN = r"[\x20\x09-\x0D]+"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` into the shared folder and read it back, which cuts its lineage.

    Unlike ``checkpoint()``, which computes its input once to count it and again to
    write it, this computes it once, in columnar form.
    """
    spark = df.sparkSession
    path = f"{scratch_dir(spark, purpose)}/table"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def text_or_empty(column: str) -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    trimmed = F.btrim(text, F.lit(WHITE_SPACE))
    return F.when(text.isNull() | (trimmed == ""), 0).otherwise(F.size(F.split(trimmed, WHITE_SPACE_RUN))).cast("bigint")


def keep_documents(docs: DataFrame, winners: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose identifier and text are in ``winners`` (``id``, ``digest``), each once.

    ``digest`` is ``xxhash64`` of the text. All columns of ``docs`` stay as they are,
    whatever their names, because the row travels as one struct.
    """
    key = lambda c: F.coalesce(c.cast("string"), F.lit("null"))  # integers, so no identifier reads "null"
    rows = docs.select(
        F.struct("*").alias("row"), key(F.col(id_col)).alias("id"), F.xxhash64(text_or_empty(text_col)).alias("digest")
    )
    found = rows.join(winners.select(key(F.col("id")).alias("id"), "digest"), ["id", "digest"], "left_semi")
    first = F.row_number().over(Window.partitionBy("id", "digest").orderBy("id"))
    return found.withColumn("copy", first).where("copy = 1").select("row.*")
