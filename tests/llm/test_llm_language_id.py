"""Language identification: the automaton, phrase counts, and accuracy on held-out text."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest

from crowdpulse.llm import language_id
from tests.conftest import data_dir


def runs(moves, word):
    state = 0
    for symbol in word:
        state = moves[state].get(symbol)
        if state is None:
            return False
    return True


def test_automaton_accepts_exactly_the_substrings():
    rng = random.Random(2)
    text = [rng.randrange(3) for _ in range(60)]
    moves = language_id.suffix_automaton(np.array(text))
    known = {tuple(text[i:j]) for i in range(60) for j in range(i + 1, min(60, i + 6) + 1)}
    for length in range(1, 6):
        for n in range(3**length):
            word = tuple(n // 3**k % 3 for k in range(length))
            assert runs(moves, word) == (word in known)


def test_phrases_are_longest_matches(spark, monkeypatch):
    monkeypatch.setattr(language_id, "BLOCK", 16)
    rows = [(1, "banana bandana", "b"), (2, "cat catalogue", "c")]
    model = language_id.train(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"))
    codes = language_id._letter_codes(model.letters)
    texts = ["Banana, cat!", "anan  ban 123 dana logue", "", None, "ж", "zz" * 20]
    symbols, sizes = model.symbols(texts, codes)
    found = model.phrases(symbols, sizes)
    at = 0
    for row, size in enumerate(sizes):
        text = symbols[at : at + size].tolist()
        at += size
        for column, (_, source, _) in enumerate(rows):
            reference = bytes(model.symbols([source], codes)[0].tolist())
            count = 0
            for block in range(0, len(text), 16):
                part = bytes(text[block : block + 16])
                i = 0
                while i < len(part):
                    n = 1
                    while i + n < len(part) and part[i : i + n + 1] in reference and part[i : i + n] in reference:
                        n += 1
                    i += n
                    count += 1
            assert found[row, column] == count


@pytest.mark.parametrize("first", [0x4E00, 0xAC00, 0x20000])
def test_languages_that_share_a_large_script(spark, first):
    """Made-up languages with the same 1500 letters and word lengths, in which different letters follow each other."""
    rng = random.Random(4)

    def text(step, words):
        letters = [rng.randrange(1500)]
        while len(letters) < 2 * words:
            letters.append((letters[-1] * step + rng.randrange(3)) % 1500)
        return " ".join(chr(first + a) + chr(first + b) for a, b in zip(letters[::2], letters[1::2], strict=True))

    steps = {"a": 7, "b": 11, "c": 13}
    rows = [(100 * i + n, text(step, 200), lang) for i, (lang, step) in enumerate(steps.items()) for n in range(60)]
    rows.append((999, "".join(map(chr, [*range(0x61, 0x7B), *range(0x3B1, 0x3CA), *range(0x430, 0x450), *range(0x561, 0x587), *range(0x10D0, 0x10F1), *range(0x5D0, 0x5EB), *range(0x905, 0x93A)])), "z"))
    model = language_id.train(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"))
    asked = [(i, text(step, 100), lang) for lang, step in steps.items() for i in range(20)]
    found = language_id.identify(spark.createDataFrame(asked, "doc_id bigint, text string, lang string").coalesce(1), model).collect()
    assert [r["lang_pred"] for r in found] == [lang for _, _, lang in asked]


def test_held_out_accuracy_and_odd_texts(spark):
    docs = spark.read.parquet(os.path.join(data_dir("sf0.01"), "documents.parquet"))
    model = language_id.train(docs.where("doc_id % 4 <> 2"))
    rest = docs.where("doc_id % 4 = 2")
    found = rest.join(language_id.identify(rest, model), "doc_id").select("lang", "lang_pred", "score").collect()
    assert sum(r["lang"] == r["lang_pred"] for r in found) >= 0.97 * len(found)
    assert all(0 <= r["score"] <= 1 for r in found)
    odd = spark.createDataFrame(
        [(1, None), (2, ""), (3, "123 !?"), (4, "\U00020000"), (None, "the of and " * 40_000), (6, "the"), (6, "the")],
        "doc_id bigint, text string",
    )
    by_id = {r["doc_id"]: r for r in language_id.identify(odd, model).collect()}
    assert [by_id[i]["lang_pred"] for i in (1, 2, 3)] == ["und"] * 3
    assert by_id[4]["lang_pred"] in model.languages
    assert by_id[None]["lang_pred"] == "en"
    assert language_id.identify(odd.where("false"), model).count() == 0
    with pytest.raises(ValueError):
        language_id.train(docs.where("false"))


def test_few_texts_are_parsed_together_if_they_are_long():
    """Memory follows the texts parsed at once, so long texts must not go in by the thousand."""
    lengths = [0, 200_000, 200_000, 200_000, 900_000, *[1000] * 1200, None]
    rows = [(i, None if n is None else "a" * n) for i, n in enumerate(lengths)]
    batch = pa.RecordBatch.from_pylist([{"doc_id": i, "text": text} for i, text in rows])
    portions = [p.to_pylist() for p in language_id._portions(iter([batch, batch.slice(0, 0), batch.slice(3)]), text_at=1)]
    assert [(r["doc_id"], r["text"]) for p in portions for r in p] == rows + rows[3:]
    sizes = [sum(len(r["text"] or "") for r in p) for p in portions if len(p) > 1]
    assert max(sizes) <= language_id.TEXT_AT_ONCE and len(portions) < 12
