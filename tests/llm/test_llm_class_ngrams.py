"""The class model: clustering, unigram scores against plain counting, and held-out gain."""

import math
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from crowdpulse.llm import class_ngrams
from tests.conftest import data_dir


def likelihood(pairs, of, classes):
    member = np.eye(classes)[of]
    table = member.T @ pairs @ member
    x = class_ngrams._x_log_x
    return x(table).sum() - x(table.sum(axis=0)).sum() - x(table.sum(axis=1)).sum()


def test_no_single_exchange_improves_the_clusters():
    rng = np.random.default_rng(2)
    kind = np.arange(40) % 3
    pairs = rng.poisson(1 + 20 * (kind[:, None] == (kind[None, :] + 1) % 3)).astype(float)
    of = class_ngrams.exchange_clusters(pairs, 4)
    best = likelihood(pairs, of, 4)
    for unit in range(1, 40):
        for other in range(1, 4):
            moved = of.copy()
            moved[unit] = other
            assert likelihood(pairs, moved, 4) <= best + 1e-6
    assert all(len({of[u] for u in range(1, 40) if kind[u] == k}) == 1 for k in range(3))
    assert of[0] == 0 and 0 not in of[1:]


def lower(text):
    return "".join(c.lower() if c.isascii() else c for c in text or "")


@pytest.mark.parametrize("head", [8, 1 << 17])
def test_base_scores_match_plain_counting(spark, monkeypatch, head):
    monkeypatch.setattr(class_ngrams, "HEAD_WORDS", head)
    monkeypatch.setattr(class_ngrams, "FREQUENT_WORDS", 5)
    rng = random.Random(6)
    words = ["The", "the", "of", "É", "é", "x\x85y", "a\xa0b", "ßß", *(f"rare{i}" for i in range(40))]
    texts = [" \t".join(rng.choices(words, k=rng.randrange(30))) for _ in range(60)] + [None, "", "\n", "w " * 30_000]
    test = [*texts[:10], "never seen words", None, "", "the", "the"]
    schema = "doc_id bigint, text string, word string, n int"
    frame = lambda ts: spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(ts)], schema).repartition(3)
    model = class_ngrams.train(frame(texts), classes=4)
    rows = {r["doc_id"]: r for r in class_ngrams.score(frame(test), model).collect()}
    split = lambda t: [w for w in "".join(" " if c in "\t\n\x0b\f\r" else c for c in lower(t)).split(" ") if w]
    count = Counter(w for t in texts for w in split(t)) + Counter({None: len(texts)})
    total, distinct = sum(count.values()), len(count)
    assert (model.tokens, model.distinct) == (total, distinct)
    for i, text in enumerate(test):
        tokens = [*split(text), None]
        base = sum(math.log10((count[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in tokens)
        assert (rows[i]["n_tokens"], rows[i]["n_known"]) == (len(tokens), sum(count[w] > 0 for w in tokens))
        assert rows[i]["base_score"] == pytest.approx(base)
        assert rows[i]["score"] < 0


def test_next_word_probabilities_sum_to_one(spark):
    texts = ["a b a b c", "b a d", "a a e f"] * 3 + ["g h"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id bigint, text string")
    model = class_ngrams.train(docs, classes=4)
    count = {bytes(r["word"]): r["n"] for r in model.words.collect()}
    of = {w: model.unit_class[model.vocabulary.read([w])[1][0]] for w in count}
    within = [sum(10 ** (math.log10(n) + model.known[c]) for w, n in count.items() if of[w] == c) + 10 ** model.unseen[c] for c in range(4)]
    for before in range(4):
        total = sum(10 ** model.follows[before, c] * (1 if c == 0 else within[c] if any(v == c for v in of.values()) else 1) for c in range(4))
        assert total == pytest.approx(1)


def test_held_out_text_is_likelier_than_under_unigrams(spark):
    docs = spark.read.parquet(os.path.join(data_dir("sf0.01"), "documents.parquet"))
    model = class_ngrams.train(docs.where("doc_id % 5 <> 1"))
    found = class_ngrams.score(docs.where("doc_id % 5 = 1"), model).toPandas()
    assert found["score"].sum() > 0.9 * found["base_score"].sum()
    assert (found["score"] > found["base_score"]).mean() > 0.95


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id bigint, text string")
    model = class_ngrams.train(docs.where("false"))
    (row,) = class_ngrams.score(docs, model).collect()
    assert (row["n_tokens"], row["n_known"], row["base_score"]) == (3, 0, 0.0)
    assert math.isfinite(row["score"])
    assert class_ngrams.score(docs.where("false"), class_ngrams.train(docs)).count() == 0


def test_gains_match_the_likelihood_of_each_placement():
    rng = np.random.default_rng(5)
    pairs = rng.poisson(1.5, (12, 12)).astype(float)
    of = np.append(0, 1 + np.arange(11) % 4)
    member = np.eye(5)[of]
    own = np.diag(pairs)
    after, before = (pairs - np.diag(own)) @ member, (pairs - np.diag(own)).T @ member
    gain = class_ngrams.exchange_gains(member.T @ pairs @ member, after, before, own, of)
    for word in range(1, 12):
        moved = [likelihood(pairs, np.where(np.arange(12) == word, c, of), 5) for c in range(1, 5)]
        assert gain[word, 1:] - gain[word, 1] == pytest.approx(np.array(moved) - moved[0])


@pytest.mark.parametrize("head", [8, 1 << 17])
def test_rare_words_are_placed_by_their_own_neighbours(spark, monkeypatch, head):
    monkeypatch.setattr(class_ngrams, "HEAD_WORDS", head)
    monkeypatch.setattr(class_ngrams, "FREQUENT_WORDS", 6)
    texts = ["the dog can run", "the cat can eat"] * 40 + [f"the thing{i}ing can make{i}ing" for i in range(30)] * 3
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(3)
    of = {bytes(r["word"]).decode(): r["class"] for r in class_ngrams.train(docs, classes=5).words.collect()}
    things, actions = ({of[f"{word}{i}ing"] for i in range(30)} for word in ("thing", "make"))
    assert len(things) == len(actions) == 1 and things != actions


@pytest.mark.parametrize("head", [3, 1 << 17])
def test_scores_match_the_formula_word_by_word(spark, monkeypatch, head):
    monkeypatch.setattr(class_ngrams, "HEAD_WORDS", head)
    monkeypatch.setattr(class_ngrams, "FREQUENT_WORDS", 5)
    rng = random.Random(8)
    words = [f"w{i}" for i in range(30)]
    texts = [" ".join(rng.choices(words, range(30, 0, -1), k=rng.randrange(12))) for _ in range(50)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(3)
    model = class_ngrams.train(docs, classes=5)
    known = {bytes(r["word"]): (r["n"], r["class"]) for r in model.words.collect()}
    assert {w: n for w, (n, _) in known.items()} == Counter(w for t in texts for w in t.encode().split())
    pairs = np.zeros((5, 5))
    for text in texts:
        of = [0, *(known[w][1] for w in text.encode().split()), 0]
        np.add.at(pairs, (of[:-1], of[1:]), 1)
    size = pairs.sum(axis=0)
    follows = (pairs + (size + 1) / (size.sum() + 5)) / (pairs.sum(axis=1, keepdims=True) + 1)
    assert model.follows == pytest.approx(np.log10(follows))
    test = [*texts[:9], "w1 new w2 w29 new new w28", "", None]
    found = {r["doc_id"]: r["score"] for r in class_ngrams.score(spark.createDataFrame(list(enumerate(test)), docs.schema), model).collect()}
    for i, text in enumerate(test):
        before, score = 0, 0.0
        for word in (text or "").encode().split():
            n, c = known.get(word, (0, model.unit_class[model.vocabulary.endings.get(word[-3:], 1)]))
            score += model.follows[before, c] + (math.log10(n) + model.known[c] if n else model.unseen[c])
            before = c
        assert found[i] == pytest.approx(score + model.follows[before, 0])


def test_a_task_passes_on_all_neighbours_of_a_word_in_one_row(spark):
    docs = spark.createDataFrame([(1, "a b a c a a d"), (2, "b a"), (3, " "), (4, None)], "doc_id bigint, text string").coalesce(1)
    model = class_ngrams.train(docs, classes=4)
    texts = docs.selectExpr("cast(coalesce(text, '') as binary) text")
    found = class_ngrams._neighbours(texts, model.vocabulary, model.unit_class, 4).collect()
    assert Counter(bytes(r["word"]) for r in found) == Counter([b"a", b"b", b"c", b"d"])
    a = next(dict(zip(r["beside"], r["n"], strict=True)) for r in found if r["word"] == b"a")
    assert a[0] == 1 and a[4] == 1 and a[8] == 1 and sum(a.values()) == 9  # begins a text, ends one, follows itself


def test_long_texts_are_read_in_portions(monkeypatch):
    monkeypatch.setattr(class_ngrams, "TEXT_AT_ONCE", 5)
    texts = [b"", b"ab", b"abc", b"a long text", b"", b"a"]
    batch = pa.RecordBatch.from_arrays([pa.array(texts, pa.binary())], names=["text"])
    parts = [part["text"].to_pylist() for part in class_ngrams._portions([batch, batch.slice(0, 0)])]
    assert parts == [[b"", b"ab", b"abc"], [b"a long text"], [b"", b"a"]]
