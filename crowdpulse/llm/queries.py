"""The corpus operators over stored tables, with production parameters.

Each function takes ``(spark, base)``, where ``base`` holds ``<table>.parquet``, covers
the whole table, and returns identifiers, counts and digests of the operator's results.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdpulse.llm import class_ngrams, exact_dedup, language_id, main_text, mixing, packing, piece_codec, simhash, token_alignment
from crowdpulse.llm import personal_data as pii
from crowdpulse.llm.common import table


def fold(folds: int, id_col: str = "doc_id") -> Column:
    """The fold of a document: CRC-32 of its identifier's digits, modulo ``folds``."""
    return F.crc32(F.col(id_col).cast("string")) % folds


def exact_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """For each document, the latest document with exactly the same text."""
    return exact_dedup.duplicate_groups(table(spark, base, "documents"), keep="largest").drop("digest")


def near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """SimHash fingerprint of each document and the group of near copies that it belongs to."""
    groups = simhash.near_duplicate_groups(table(spark, base, "documents"), shingle_words=4, max_distance=4)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def mixed_sources(spark: SparkSession, base: str) -> DataFrame:
    """Words that each document gives to a mix of 1.5 times the corpus, no source above two epochs."""
    docs = table(spark, base, "documents")
    sized, plan = mixing.mix(docs, mixing.cycling_weights(docs))
    taken = (F.col("size") * mixing.times_taken()).cast("bigint")
    return sized.join(plan, "source_key").select("doc_id", "size", "source_size", "target", taken.alias("taken"))


def languages(spark: SparkSession, base: str) -> DataFrame:
    """Language of each document, learnt from three quarters of them."""
    docs = table(spark, base, "documents")
    held_out = fold(4) == 2
    found = language_id.identify(docs, language_id.train(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def tokenizer_file() -> str:
    """The word-level BPE file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_sequences(spark: SparkSession, base: str) -> DataFrame:
    """Place of every piece of every document in training sequences of 2048 tokens."""
    pieces = packing.pack(table(spark, base, "documents"), tokenizer_file())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def piece_file() -> str:
    """The SentencePiece model in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def piece_codes(spark: SparkSession, base: str) -> DataFrame:
    """Number and digest of each document's SentencePiece ids, and digest of the text decoded from them."""
    encoded = piece_codec.encode_documents(table(spark, base, "documents"), piece_file()).select(
        "doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), "ids"
    )
    decoded = piece_codec.decode_documents(encoded, piece_file())
    return decoded.select("doc_id", "n_tokens", "ids_sha256", F.sha2("text", 256).alias("decoded_sha256"))


def aligned_tokens(spark: SparkSession, base: str) -> DataFrame:
    """How byte-level BPE tokens and SentencePiece tokens of each document line up, and how common their links are."""
    byte_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    groups = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    aligned = token_alignment.align(table(spark, base, "documents"), byte_file, piece_file())
    return token_alignment.weigh_links(aligned.withColumn("groups_sha256", groups).drop("groups"))


def main_texts(spark: SparkSession, base: str) -> DataFrame:
    """Main text of every page."""
    pages = main_text.extract_main_text(table(spark, base, "pages").select("page_id", "url", "html"))
    return pages.withColumn("n_chars", F.length("text").cast("bigint"))


def personal_data(spark: SparkSession, base: str) -> DataFrame:
    """Spans of personal data in each document: those of the strict patterns, and all."""
    found = pii.find_personal_data(table(spark, base, "documents"), pii.train(spark))
    counts = [pii.count_of(F.col("strict"), kind).alias(f"n_{kind}") for kind in pii.KINDS]
    return found.select(
        "doc_id", *counts, F.sha2(pii.spans_text(F.col("strict")), 256).alias("base_sha256"),
        pii.spans_text(F.array_sort(F.concat("strict", "added"))).alias("spans"),
    )


def text_scores(spark: SparkSession, base: str) -> DataFrame:
    """Log10 probability of each document under class bigrams and under unigrams, learnt from four fifths of them."""
    docs = table(spark, base, "documents")
    held_out = fold(5) == 1
    model = class_ngrams.train(docs.where(~held_out))
    return class_ngrams.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("bigint").alias("train_tokens"),
        "base_score", "score",
    )
