"""Personal data: strict spans against a plain matcher, and what the trees add."""

import re

import pytest
from pyspark.sql import functions as F

from crowdpulse.llm import personal_data as pii
from crowdpulse.llm.labelled_spans import card_number, labelled_spans

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid_card(number):
    digits = [int(c) for c in reversed(number)]
    return sum(digits[::2]) % 10 == -sum(sum(divmod(2 * d, 10)) for d in digits[1::2]) % 10


def strict_spans(text):
    found = []
    for order, (kind, pattern) in enumerate(PATTERNS.items()):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            ok = {
                "email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in m[0].split(".")),
                "card": 14 <= len(digits) <= 19 and valid_card(digits), "phone": 10 <= len(digits) <= 15,
            }[kind]
            if ok:
                found.append((m.start(), order, f"{kind}:{m.start()}:{m.end()}"))
    return ",".join(s for _, _, s in sorted(found))


# Made-up texts; no address or number belongs to anyone.
TEXTS = [
    None, "", "nothing here", "mail a.b@c.de_x@y-z.org, a@b@c.d.e and 🙂é x@y", "@.@ a@b. c@d.e.",
    "ip 1.2.3.4.5.6.7.8 and 256.1.1.1 or 000255.0.0.09 1.2.3", f"card {card_number('4' * 15)}-{'1' * 30} 5-5",
    f"{card_number('123456789012345')} {card_number('99' * 7, False)}", "+1 (132) 555-1352, +12, +49-30-1234567., ++1 2345678901 +1-------",
    "\n".join(f"{i}.{i}.{i}.{i} p{i}@mail.example" for i in range(700)), "9" * 50_000, "a" * 50_000 + "@", "+" * 1000 + "1" * 1000,
]


@pytest.fixture(scope="module")
def model(spark):
    return pii.train(spark)


def found(spark, model, texts):
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id int, text string, strict string, numbers int")
    rows = pii.find_personal_data(docs, model).select("doc_id", pii.spans_text(F.col("strict")).alias("s"), pii.spans_text(F.col("added")).alias("a"))
    return {r["doc_id"]: (r["s"], r["a"]) for r in rows.collect()}


def test_strict_spans_match_a_plain_matcher(spark, model):
    rows = found(spark, model, TEXTS)
    for i, text in enumerate(TEXTS):
        assert rows[i][0] == strict_spans(text or ""), text


def test_added_spans(spark, model):
    card = card_number("412345678901234")
    dotted = ".".join(card[i : i + 4] for i in range(0, 16, 4))
    wrong = card_number("412345678901234", right=False)
    texts = [f"paid with card {dotted} and left", "please call (555) 123-4567 for more", "write to jo.doe(at)example(dot)com now", f"row {wrong} of it", "order 20240315123045 was sent", "look @ the.end of it"]
    added = [a for _, (_, a) in sorted(found(spark, model, texts).items())]
    assert added[0] == f"card:15:{15 + len(dotted)}"
    assert added[1] == "phone:12:26"
    assert added[2].startswith("email:9:")
    assert added[3:] == ["", "", ""]


def test_added_addresses_and_local_numbers(spark, model):
    """Made-up texts with one value each that the strict patterns miss, and some that only look like one."""
    values = {
        "ip": ["2001:db8::8a2e:370:7334", "fe80::1ff:fe23:4567:890a", "2001:db8:0:1:1:1:1:1", "10.0.0[.]1", "192[.]168[.]0[.]17", "10[dot]1[dot]2[dot]3"],
        "phone": ["555-0134", "555 0134", "5550-0134"],
    }
    cases = [(kind, v, "login from " if kind == "ip" else "please call ") for kind, vs in values.items() for v in vs]
    none = ["at 12:34:56 it was", "host aa:bb:cc:dd:ee:ff is", "std::vector and Foo::bar", "in 1998-2004 it was", "on 2024-03-15 there", "order 5550134 was", "on 15.03.2024 there"]
    added = [a for _, (_, a) in sorted(found(spark, model, [f"{before}{v} then" for _, v, before in cases] + none).items())]
    assert added == [f"{kind}:{len(before)}:{len(before) + len(v)}" for kind, v, before in cases] + [""] * len(none)


def test_held_out_examples(spark, model):
    """Other examples than those learnt from: few false alarms, most found."""
    rows = [r for r in labelled_spans(800, seed=5) if r[2] != "phone" or r[3]]
    spans = found(spark, model, [t for _, t, _, _ in rows])
    hits = [(kind in ",".join(spans[i]), label) for i, (_, _, kind, label) in enumerate(rows)]
    assert sum(h and not y for h, y in hits) <= 0.05 * sum(h for h, _ in hits)
    assert sum(h and bool(y) for h, y in hits) >= 0.8 * sum(y for _, y in hits)


def test_redaction(spark):
    spans = F.array(*[F.struct(F.lit(a).alias("start"), F.lit(k).alias("kind"), F.lit(b).alias("end")) for a, k, b in [(1, 0, 3), (2, 1, 5), (5, 3, 6)]])
    assert spark.range(1).select(pii.redact(F.lit("é🙂bcdef"), spans)).first()[0] == "é[email]cd[phone]f"
