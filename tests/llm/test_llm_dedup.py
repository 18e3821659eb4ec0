"""Exact and near deduplication against brute force on small, odd tables."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
import xxhash

from crowdpulse.llm import exact_dedup, simhash
from crowdpulse.llm.components import components

SCHEMA = "doc_id bigint, text string, lang string, source string, row string, digest int, id double, copy int"
EXTRA = (None, "kept", 1, 0.5, 2)


def frame(spark, rows):
    """Documents with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "en", *EXTRA) for i, t in rows], SCHEMA).repartition(3)


ODD = [
    (5, "same text"), (9, "same text"), (2, "same text"), (7, "Same text"), (1, ""), (3, None), (4, " "),
    (8, "alone"), (8, "alone"), (None, "alone"), (None, "no identifier"), (11, "x" * 300_000), (12, "x" * 300_000),
]


@pytest.mark.parametrize("keep", ["smallest", "largest"])
def test_exact_groups_match_brute_force(spark, keep):
    rows = ODD + [(100 + i, f"text {i % 7}") for i in range(60)]
    groups = defaultdict(list)
    for i, t in rows:
        groups[t or ""].append(i)
    pick = min if keep == "smallest" else max
    best = {t: pick((i for i in ids if i is not None), default=None) for t, ids in groups.items()}
    found = exact_dedup.duplicate_groups(frame(spark, rows), keep=keep).collect()
    sha = {hashlib.sha256(t.encode()).hexdigest(): t for t in groups}
    assert len(found) == len(rows)
    kept = defaultdict(int)
    for r in found:
        text = sha[r["text_sha256"]]
        assert (r["keep_id"], r["group_size"]) == (best[text], len(groups[text]))
        kept[text] += r["kept"]
        assert not r["kept"] or r["doc_id"] == best[text]
    assert set(kept.values()) == {1} and set(kept) == set(groups)


def test_exact_dedup_keeps_whole_rows_once(spark):
    left = exact_dedup.drop_duplicates(frame(spark, ODD), keep="largest")
    assert left.schema == frame(spark, ODD).schema
    rows = left.collect()
    assert sorted((r["text"] or "") for r in rows) == sorted({t or "" for _, t in ODD})
    assert all(tuple(r)[3:] == EXTRA for r in rows)


def test_exact_groups_are_merged_in_sorted_order(spark):
    records = spark.range(9).selectExpr("id % 2 run", "id % 3 digest", "binary('x') proof", "id rank", "1L copies")
    plan = exact_dedup._merge(records)._jdf.queryExecution().executedPlan().toString()
    assert "SortAggregate" in plan and "HashAggregate" not in plan


def test_empty_tables(spark):
    empty = frame(spark, ODD).where("false")
    assert exact_dedup.duplicate_groups(empty).count() == 0
    assert exact_dedup.drop_duplicates(empty).count() == 0
    assert simhash.near_duplicate_groups(empty).count() == 0
    assert simhash.drop_near_duplicates(empty).count() == 0


def plain_fingerprint(text, k=4):
    lowered = "".join(c.lower() if c.isascii() else c for c in text)
    words = [w for w in "".join(" " if c in "\t\n\x0b\f\r" else c for c in lowered).split(" ") if w]
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + k]), seed=42) for i in range(max(1, len(words) - k + 1))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(bits, ids, limit):
    names = list(range(len(bits)))

    def top(i):
        while names[i] != i:
            i = names[i]
        return i

    for i in range(len(bits)):
        for j in range(i):
            if (bits[i] ^ bits[j]).bit_count() <= limit:
                names[top(i)] = top(j)
    least = defaultdict(lambda: 1 << 62)
    for i, d in enumerate(ids):
        least[top(i)] = min(least[top(i)], d)
    return {d: least[top(i)] for i, d in enumerate(ids)}


def test_near_groups_match_brute_force(spark):
    rng = random.Random(3)
    words = [f"w{i}É" for i in range(400)]
    rows = [(1, None), (2, ""), (3, "One"), (4, "one"), (5, "a b\x85c d\n e"), (6, " \t")]
    for base in range(12):
        text = [rng.choice(words) for _ in range(rng.choice([5, 60, 300]))]
        for copy in range(rng.choice([1, 4, 12])):
            edited = list(text)
            for _ in range(copy % 4):
                edited[rng.randrange(len(edited))] = rng.choice(words)
            rows.append((1000 - 20 * base - copy, " ".join(edited)))
    found = {r["doc_id"]: r for r in simhash.near_duplicate_groups(frame(spark, rows)).collect()}
    bits = [plain_fingerprint(t or "") for _, t in rows]
    assert [found[i]["bits"] % 2**64 for i, _ in rows] == bits
    expected = plain_components(bits, [i for i, _ in rows], 4)
    assert {i: r["component_id"] for i, r in found.items()} == expected
    left = simhash.drop_near_duplicates(frame(spark, rows)).collect()
    assert sorted(r["doc_id"] for r in left) == sorted(set(expected.values()))


def test_near_dedup_keeps_one_document_of_each_group_whatever_the_identifiers(spark):
    text = lambda name: " ".join(f"{name}{i}" for i in range(40))
    rows = [(None, text("a")), (None, text("b")), (None, text("c")), (None, text("c")), (7, text("d")), (7, text("e")), (9, text("e")), (None, text("e"))]
    left = simhash.drop_near_duplicates(frame(spark, rows)).collect()
    assert sorted((r["text"], r["doc_id"]) for r in left) == [(text("a"), None), (text("b"), None), (text("c"), None), (text("d"), 7), (text("e"), 7)]


def test_votes_of_long_texts_are_added_up(monkeypatch):
    text = " ".join(str(i * i) for i in range(500))
    monkeypatch.setattr(simhash, "VOTES_AT_ONCE", 64)
    assert simhash.fingerprint(text.encode(), 4) == plain_fingerprint(text)


def test_links_connect_dense_and_sparse_fingerprints(spark):
    """Chains, a dense ball of near copies and random values give the components that comparing all pairs gives."""
    rng = np.random.default_rng(5)
    values = list(rng.integers(0, 2**64, 150, dtype=np.uint64))
    for start, size in ((values[0], 150), (values[1], 12)):
        for _ in range(size):
            flipped = start
            for bit in rng.integers(0, 64, 2):
                flipped ^= np.uint64(1) << np.uint64(bit)
            values.append(flipped)
    for step in range(12):
        values.append(values[-1] ^ (np.uint64(15) << np.uint64(4 * step)))
    bits = sorted({int(v) for v in values})
    distinct = spark.createDataFrame([(int(np.uint64(b).astype(np.int64)),) for b in bits], "bits bigint")
    links = simhash.near_links(distinct, 4)
    assert all(((r["a"] ^ r["b"]) % 2**64).bit_count() <= 4 for r in links.collect())
    roots = {r["node"] % 2**64: r["root"] for r in components(links).collect()}
    expected = plain_components(bits, list(range(len(bits))), 4)
    groups, wanted = defaultdict(set), defaultdict(set)
    for i, b in enumerate(bits):
        groups[roots.get(b, f"alone {b}")].add(b)
        wanted[expected[i]].add(b)
    assert sorted(map(sorted, groups.values())) == sorted(map(sorted, wanted.values()))


def test_components_of_a_long_chain(spark):
    order = list(range(40))
    random.Random(1).shuffle(order)
    links = spark.createDataFrame([*zip(order, order[1:], strict=False), (100, 101), (7, 7)], "a bigint, b bigint")
    roots = {r["node"]: r["root"] for r in components(links).collect()}
    assert roots == {i: 0 for i in range(40)} | {100: 100, 101: 100}
