"""SentencePiece encoding and decoding against the sentencepiece library."""

import hashlib
import os
import random

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from crowdpulse.llm import piece_codec, queries

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
# Made up: control strings, spaces of all kinds, scripts with and without tokens, and runs.
PARTS = [
    "a", "the", "ing", " ", "  ", "\t", "\n", "\r\n", "▁", "é", "中", "国", "한", "😀", "\u0301", "\u00a0", "0", "12", ".", "--",
    "<s>", "</s>", "<0x0A>", "<unk>", "\x00", "\ufffd", "\U0010ffff", "=" * 9, " " * 15, " " * 31,
]


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=MODEL)


@pytest.fixture(scope="module")
def codec():
    return piece_codec.PieceCodec(MODEL)


def packed(ids):
    return np.array(ids, "<u4").tobytes()


def texts():
    rng = random.Random(3)
    made = ["".join(rng.choices(PARTS, k=rng.randint(0, 12))) for _ in range(4000)]
    return [*made, "", " ", "x" * 5000, "中国" * 3000, " " * 4001, "ab " * 3000]


def test_encodes_and_decodes_like_the_library(codec, library):
    for text in texts():
        ids = library.encode(text)
        assert codec.encode(text) == packed(ids), text[:80]
        assert codec.decode(packed(ids)) == library.decode(ids), text[:80]


def test_pairs_of_any_two_tokens(codec, library):
    rng = random.Random(4)
    pieces = [library.id_to_piece(i).replace("▁", " ") for i in range(259, len(library))]
    for _ in range(20_000):
        text = rng.choice(pieces) + rng.choice(pieces)
        assert codec.encode(text) == packed(library.encode(text)), text


def test_decodes_any_ids(codec, library):
    rng = random.Random(5)
    for _ in range(5000):
        ids = [rng.choice([0, 1, 2, rng.randrange(3, 259), 28705, rng.randrange(259, len(library))]) for _ in range(rng.randint(0, 8))]
        assert codec.decode(packed(ids)) == library.decode(ids), ids


def test_memory_limits_change_nothing(monkeypatch, library):
    monkeypatch.setattr(piece_codec, "PARTS_KEPT", 3)
    monkeypatch.setattr(piece_codec, "PAIRS_KEPT", 3)
    small = piece_codec.PieceCodec(MODEL)
    assert [small.encode(t) for t in texts()[:300]] == [packed(library.encode(t)) for t in texts()[:300]]


def test_documents_keep_their_rows(spark, library):
    rows = [(1, "a b", "x"), (1, "a b", "x"), (None, "▁é", "y"), (2, None, None), (3, "", "z")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, ids string")
    encoded = piece_codec.encode_documents(docs, MODEL)
    decoded = piece_codec.decode_documents(encoded.withColumn("copy", encoded["ids"]), MODEL)
    expected = [(i, packed([1, *library.encode(t or ""), 2]), library.decode(library.encode(t or ""))) for i, t, _ in rows]
    key = lambda row: str(row)
    assert sorted([(r["doc_id"], bytes(r["copy"]), r["text"]) for r in decoded.collect()], key=key) == sorted(expected, key=key)
    assert piece_codec.encode_documents(docs.limit(0), MODEL).count() == 0
    assert encoded.where("doc_id = 2").first()["ids"] == packed([1, 2])


def test_query(spark, tmp_path):
    docs = spark.createDataFrame([(7, "Hello there"), (8, None)], "doc_id bigint, text string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    found = {r["doc_id"]: r for r in queries.piece_codes(spark, str(tmp_path)).collect()}
    assert found[7]["decoded_sha256"] == hashlib.sha256(b"Hello there").hexdigest()
    assert (found[8]["n_tokens"], found[8]["ids_sha256"]) == (2, hashlib.sha256(packed([1, 2])).hexdigest())
