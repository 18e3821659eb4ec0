"""Replies written together with the labels they must give."""

import json
import random

from crowdpulse.operators import labelling as L


def reply(rng, n):
    """A made-up reply to ``n`` comments: its text, the labels it states, and how it reads."""
    labels = [rng.choice(["Positive", "Negative", "Neutral"]) for _ in range(n)]
    items = [{"id": i, "sentiment": rng.choice([label, label.upper(), label.lower()])} for i, label in enumerate(labels)]
    rng.shuffle(items)
    form = rng.choice(["plain", "fenced", "introduced", "missing", "extra", "trailing", "quotes", "cut"])
    if form == "missing" and n > 1:  # a comment that is left out stays Neutral
        labels[items.pop()["id"]] = "Neutral"
    if form == "extra":  # numbers that no comment has change nothing
        items += [{"id": n, "sentiment": "Positive"}, {"id": -1, "sentiment": "Negative"}, {"id": "0", "sentiment": "Negative"}]
    text = json.dumps(items)
    text = {"fenced": f"```json\n{text}\n```", "introduced": f"Here are the labels: {text}"}.get(form, text)
    broken = {"trailing": f'{text[:-1]}], "notes": ["x"]', "quotes": text.replace('"', "'"), "cut": text[:-1]}
    if form in broken:
        said = {w for w in ("Positive", "Negative") if w.lower() in text.lower()}
        only = said.pop() if len(said) == 1 else None
        return broken[form], [only or "Neutral"] * n, "keyword" if only else "default"
    return text, labels, "parsed"


def test_generated_replies(spark):
    rng = random.Random(12)
    cases = [reply(rng, rng.randint(1, 6)) for _ in range(400)]
    assert {c[2] for c in cases} == {"parsed", "keyword", "default"}
    rows = [(i, "b", len(labels), text) for i, (text, labels, _) in enumerate(cases)]
    found = {}
    df = spark.createDataFrame(rows, "reply_id long, batch_id string, n int, response string")
    for r in L.parse_responses(df).collect():
        found.setdefault(r["reply_id"], {})[r["slot"]] = (r["label"], r["parse_status"])
    for i, (text, labels, status) in enumerate(cases):
        assert [found[i][slot] for slot in range(len(labels))] == [(label, status) for label in labels], text
