"""Campaign reach against a plain greedy choice, and glossary suggestions by hand-written rows."""

import random

import pytest

from crowdpulse.operators import reach, vocabulary


def greedy(fans, k):
    seen, left, out = set(), dict(fans), []
    people = len(set().union(*fans.values()))
    while left and len(out) < k:
        name = min(left, key=lambda n: (-len(left[n] - seen), n))
        new = len(left.pop(name) - seen)
        if not new:
            break
        seen |= fans[name]
        out.append((len(out) + 1, name, len(fans[name]), new, len(seen), len(seen) / people))
    return out


def test_campaign_reach(spark):
    """Made-up comments, with repeats, ties, and comments without a named author."""
    rng = random.Random(8)
    fans = {f"c{i}": {f"p{rng.randrange(60)}" for _ in range(rng.randrange(1, 25))} for i in range(12)}
    fans["copy"] = set(fans["c3"])
    rows = [(c, p) for c, people in fans.items() for p in people] * 2 + [("c1", None), ("c1", ""), ("nobody", ""), (None, "p1")]
    pairs = reach.audiences(spark.createDataFrame(rows, "user_name string, author_username string"))
    assert [tuple(r) for r in reach.campaign_reach(pairs, 4).orderBy("step").collect()] == greedy(fans, 4)
    few = {"a": {"x", "y"}, "b": {"y"}}
    pairs = spark.createDataFrame([(c, p) for c, people in few.items() for p in people], "user_name string, author_username string")
    assert [tuple(r) for r in reach.campaign_reach(pairs).collect()] == [(1, "a", 2, 2, 2, 1.0)]
    assert reach.campaign_reach(pairs.where("false")).count() == 0


def test_suggested_terms(spark):
    rows = [("Good GOOD day", "Positive"), ("good, 10!", "Positive"), ("bad day", "Negative"), ("10 20", "Neutral"), (None, "Positive"), ("good", "other"), ("good", None)]
    labelled = spark.createDataFrame(rows, "comment string, predicted_sentiment string")
    glossary = spark.createDataFrame([("bad", -1), ("good day", 1)], "term string, polarity int")
    found = {r["term"]: tuple(r)[1:] for r in vocabulary.suggest_glossary_terms(labelled, glossary).collect()}
    share = 1 / 4
    assert found == {
        "good": (2, 2, 0, 0, pytest.approx(1 - share)), "good good": (1, 1, 0, 0, pytest.approx(1 - share)),
        "day": (2, 1, 1, 0, pytest.approx(-share)), "good 10": (1, 1, 0, 0, pytest.approx(1 - share)),
        "bad day": (1, 0, 1, 0, pytest.approx(-1 - share)),
    }
