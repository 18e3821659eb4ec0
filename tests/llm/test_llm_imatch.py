"""I-Match fingerprints: the lexicon against plain counting, and what fingerprints promise."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from crowdpulse.llm import imatch

SCHEMA = "doc_id bigint, text string, terms string, row int, kept int"


def frame(spark, texts):
    return spark.createDataFrame([(i, t, "x", 1, 2) for i, t in enumerate(texts)], SCHEMA).repartition(3)


def corpus():
    rng = random.Random(8)
    words = [f"Wörd{i}" for i in range(300)]
    weights = [1 / (i + 1) for i in range(300)]
    return [", ".join(rng.choices(words, weights, k=rng.choice([3, 40, 200]))) for _ in range(120)]


def test_lexicon_matches_plain_counting(spark):
    texts = corpus() + [None, "", "...", "once"]
    count = Counter(w for t in texts for w in set(re.findall(r"[^\W_]+", (t or "").lower())))
    expected = sorted(w for w, n in count.items() if 0.05 * len(texts) <= n <= 0.3 * len(texts))
    assert expected
    hashes = spark.createDataFrame([(w,) for w in expected], "w string").select(F.xxhash64("w")).collect()
    assert imatch.lexicon(frame(spark, texts), least_share=0.05, most_share=0.3) == sorted(h[0] for h in hashes)


def test_fingerprints(spark):
    base = corpus()
    texts = [t for t in base if len(t) > 250][:20]
    edited = [t.rsplit(", ", len(t.split()) // 10)[0] for t in texts]
    odd = [None, "", "?!", "word", "word", "other", "long text " * 50_000]
    docs = frame(spark, texts + edited + odd)
    lexicon = imatch.lexicon(frame(spark, base), least_share=0.01, most_share=0.5)
    marked = imatch.with_fingerprints(docs, lexicon, {"mark": "text"})
    assert marked.columns == [*docs.columns, "mark"]
    marks = {r["doc_id"]: r["mark"] for r in marked.collect()}
    pairs = [(i, j) for i in range(len(marks)) for j in range(len(marks))]
    compared = spark.createDataFrame([(i, j, marks[i], marks[j]) for i, j in pairs], "i int, j int, a string, b string")
    near = {(r["i"], r["j"]): r["near"] for r in compared.select("i", "j", imatch.likeness(F.col("a"), F.col("b")).alias("near")).collect()}
    assert all(0 <= v <= 1 and v == near[j, i] for (i, j), v in near.items())
    assert all(near[i, i] == 1 for i in range(len(marks)))
    n = len(texts)
    mean = lambda values: sum(values) / len(values)
    assert mean([near[i, n + i] for i in range(n)]) > 0.2 > 2 * mean([near[i, n + j] for i in range(n) for j in range(n) if i != j])
    none, empty, signs, word, again, other, _ = range(2 * n, 2 * n + 7)
    assert marks[none] == marks[empty] == marks[signs] and marks[word] == marks[again]
    assert near[word, other] == near[word, empty] == 0


def test_half_edited_texts_still_agree_somewhere(spark):
    """Every text that keeps half of its terms is told from an unrelated one."""
    text = lambda i, a, b: " ".join(f"t{i}x{n}" for n in range(a, b))
    docs = spark.createDataFrame([(text(i, 0, 100), text(i, 50, 150), text(i + 1000, 0, 100)) for i in range(60)], "a string, b string, c string")
    marked = imatch.with_fingerprints(docs, [], {"x": "a", "y": "b", "z": "c"})
    near = marked.select(imatch.likeness(F.col("x"), F.col("y")).alias("near"), imatch.likeness(F.col("x"), F.col("z")).alias("far")).collect()
    assert all(r["near"] > 0.05 > r["far"] for r in near)


def test_copies_do_not_push_terms_out_of_the_lexicon(spark):
    texts = corpus()
    assert imatch.lexicon(frame(spark, texts + texts[5:6] * 80), "text", 0.01, 0.3) == imatch.lexicon(frame(spark, texts), "text", 0.01, 0.3) != []


def test_texts_without_lexicon_terms_are_compared_by_all_terms(spark):
    text = " ".join(f"rare{i}" for i in range(300))
    docs = spark.createDataFrame([(text, text + " more")], "a string, b string")
    marked = imatch.with_fingerprints(docs, [1], {"x": "a", "y": "b"})
    assert marked.select(imatch.likeness(F.col("x"), F.col("y"))).first()[0] > 0.5


def test_empty_lexicon_and_table(spark):
    docs = frame(spark, ["a b", "c"])
    assert imatch.lexicon(docs) == []
    assert len({r["mark"] for r in imatch.with_fingerprints(docs, [], {"mark": "text"}).collect()}) == 2
    assert imatch.lexicon(docs.where("false")) == []
    assert imatch.with_fingerprints(docs.where("false"), [1, -5], {"mark": "text"}).count() == 0
