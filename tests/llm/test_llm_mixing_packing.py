"""Mixing and packing on small, odd tables."""

import os
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from crowdpulse.llm import mixing, packing

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
SCHEMA = "doc_id bigint, text string, source string, size int, whole string"


def frame(spark, rows):
    return spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA).repartition(3)


def water_level(sizes, weights, share, cap):
    """Targets found by bisection on the common level."""
    total, low, high = share * sum(sizes.values()), 0.0, 1e12
    for _ in range(200):
        mid = (low + high) / 2
        low, high = (mid, high) if sum(min(cap * sizes[s], mid * weights[s]) for s in sizes) < total else (low, mid)
    return {s: min(cap * sizes[s], low * weights[s]) for s in sizes}


def corpus():
    rows = [(i, "w " * (i % 90 + 1), "big") for i in range(900)]
    rows += [(1000 + i, " one\ttwo\n", "abc") for i in range(40)]
    rows += [(2000 + i, "some words here", None) for i in range(300)]
    return rows + [(3000, None, "ünknown"), (3001, "", "ünknown"), (3002, " \n", "ab"), (3003, "a b", "ab"), (3003, "a b", "ab")]


def test_mix_meets_targets(spark):
    docs = frame(spark, corpus())
    weights = {r["source"]: r["weight"] for r in mixing.cycling_weights(docs).collect()}
    assert weights == {"ab": 5.0, "abc": 2.0, "big": 1.0, "ünknown": 5.0, None: 2.0}
    sized, plan = mixing.mix(docs, mixing.cycling_weights(docs))
    rows = sized.join(plan, "source_key").withColumn("times", mixing.times_taken()).collect()
    assert len(rows) == docs.count()
    sizes, taken, largest = defaultdict(int), defaultdict(int), defaultdict(int)
    key = {f"={s}" if s is not None else "": s for s in weights}
    plain = {i: len((t or "").split()) for i, t, _ in corpus()}
    for r in rows:
        source = key[r["source_key"]]
        assert r["size"] == plain[r["doc_id"]] and 0 <= r["times"] <= 2
        sizes[source] += r["size"]
        taken[source] += r["size"] * r["times"]
        largest[source] = max(largest[source], r["size"])
    targets = water_level(sizes, weights, 1.5, 2)
    for r in rows:
        assert r["target"] == pytest.approx(targets[key[r["source_key"]]], rel=1e-9, abs=1e-6)
    for source, target in targets.items():
        assert abs(taken[source] - target) <= 2 * largest[source]
    again = mixing.repeat_documents(docs.repartition(5), mixing.cycling_weights(docs))
    assert again.schema == docs.schema
    assert again.count() == sum(r["times"] for r in rows)


def test_mix_of_nothing(spark):
    empty = frame(spark, corpus()).where("false")
    assert mixing.repeat_documents(empty, mixing.cycling_weights(empty)).count() == 0
    blank = frame(spark, [(1, None, "a"), (2, "", None)])
    assert mixing.repeat_documents(blank, mixing.cycling_weights(blank)).count() == 0


def test_words_are_tokenised_as_whole_texts_are():
    plain = Tokenizer.from_file(TOKENIZER)
    texts = [
        "It's  a TEST, with\tÉtés, é and ́ marks...\n\nΟΔΟΣ ΣΑΣ 12345   x\x1cy", "", " ", None,
        "end<|endoftext|>start <|startoftext|> don't", "日本語 テキスト 🙂🙂 zero​width", "a" * 5000,
        "Straße, ÀÉÎÕÜ ÿ. Éa. Word word, WORD. words.. a,b c., İ. ŒUVRE, × ÷. 's don.",
    ]
    found = packing.WordTokenizer(TOKENIZER).encode(pa.array(texts))
    for text, ids in zip(texts, found, strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == plain.encode(text or "", add_special_tokens=False).ids


def test_best_fit_takes_the_tightest_sequence():
    lengths = [6, 5, 4, 3, 2, 10, 1, 9]
    places = packing.best_fit_decreasing(lengths, 10)
    # 10 and 9 fill one each; 6+4, 5+3+2; the last 1 tops up the 9.
    by_sequence = defaultdict(list)
    for length, (sequence, offset) in zip(lengths, places, strict=True):
        by_sequence[sequence].append((offset, length))
    assert sorted(sorted(n for _, n in s) for s in by_sequence.values()) == [[1, 9], [2, 3, 5], [4, 6], [10]]


def test_packed_pieces_give_the_documents_back(spark, monkeypatch):
    rows = [(i, "word " * (i * 37 % 400), "s") for i in range(120)]
    rows += [(500, None, "s"), (501, "", None), (502, "long text " * 3000, "s"), (503, "same", "s"), (503, "same", "s")]
    pieces = packing.pack(frame(spark, rows), TOKENIZER, capacity=256).collect()
    plain = Tokenizer.from_file(TOKENIZER)
    texts, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        ids = np.frombuffer(p["ids"], "<u4").tolist()
        assert len(ids) == p["length"]
        texts[p["doc_id"]].append((p["start"], ids, p["doc_tokens"]))
        sequences[p["sequence_id"]].append((p["offset"], p["length"]))
    for doc_id, text, _ in rows:
        whole = plain.encode(text or "", add_special_tokens=False).ids + [1]
        copies = 2 if doc_id == 503 else 1
        parts = sorted(texts[doc_id])
        assert all(n == len(whole) for _, _, n in parts)
        assert sum((ids for _, ids, _ in parts), []) == whole * copies
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 256
    tokens = sum(n for s in sequences.values() for _, n in s)
    assert tokens > 0.95 * 256 * len(sequences)
    assert packing.pack(frame(spark, rows).where("false"), TOKENIZER).count() == 0
