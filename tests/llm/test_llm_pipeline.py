"""The corpus pipeline on a small, odd table: every stage keeps the columns and does its part."""

import random

import corpus_pipeline

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, row int, id string, weight double"


def corpus(spark):
    rng = random.Random(9)
    words = {"en": "the of and that with from which there".split(), "de": "der und nicht eine durch über schon auch".split()}
    text = lambda lang, n: " ".join(rng.choice(words[lang]) + rng.choice("abcdefgh") for _ in range(n))
    rows = [(i, text(("en", "de")[i % 2], rng.randint(30, 90)), ("en", "de")[i % 2], f"s{i % 3}" if i % 5 else None) for i in range(60)]
    long = text("en", 400)
    rows += [(100, None, "en", "s0"), (101, "", None, None), (102, "123 !?", "de", "s1"), (103, "Wort", None, "s1")]
    rows += [(200, long, "en", "s0"), (201, long, "en", "s1"), (201, long, "en", "s1"), (202, long + " end", "en", "s2")]
    return spark.createDataFrame([(*r, len(r[1] or ""), 1, "x", 0.5) for r in rows], SCHEMA).repartition(4)


def test_stages(spark):
    docs = corpus(spark)
    ids = lambda df: sorted(r["doc_id"] for r in df.select("doc_id").collect())
    stages = dict(corpus_pipeline.STAGES)
    assert list(stages) == ["language_id", "exact_dedup", "near_dedup", "mixing", "packing"]
    before, results = docs, {}
    for name, stage in stages.items():
        results[name] = stage(spark, before, "").cache()
        if name != "packing":
            assert results[name].schema.simpleString() == docs.schema.simpleString()
            before = results[name]
    clean = [*range(60), 103]
    assert ids(results["language_id"]) == [*clean, 200, 201, 201, 202]  # repeated rows are left to the next stage
    filled = {r["doc_id"]: r["lang"] for r in results["language_id"].collect()}
    assert filled[103] in ("de", "en") and all(filled[r["doc_id"]] == r["lang"] for r in docs.where("lang is not null").collect() if r["doc_id"] in filled)
    assert ids(results["exact_dedup"]) == [*clean, 201, 202]
    assert ids(results["near_dedup"]) == [*clean, 201]
    mixed = ids(results["mixing"])
    assert set(mixed) <= {*clean, 201} and max(mixed.count(i) for i in mixed) <= 2
    assert set(ids(results["packing"])) == set(mixed)


def test_empty_table_passes_all_stages(spark):
    docs = corpus(spark).where("false")
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, "")
        assert docs.count() == 0
