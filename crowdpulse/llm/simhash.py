"""Near-duplicate detection with SimHash fingerprints and pivot distance tables.

A text's fingerprint has 64 bits; each is the majority vote of that bit over the
hashes of the text's word shingles. Two texts are linked when their fingerprints
differ in at most ``max_distance`` bits, and linked texts form groups.

Links are searched between distinct fingerprints only, so copies cost nothing. A
fingerprint is cut into blocks, and for every choice of blocks that ``max_distance``
changed bits can leave untouched, fingerprints that agree on those blocks meet in one
bucket: no link can be missed. Inside a bucket every fingerprint has a row of Hamming
distances to many reference fingerprints. Two fingerprints whose distances to any one
reference differ by more than ``max_distance`` cannot be linked (triangle inequality);
the pairs that survive this test are verified on all 64 bits.

A bucket full of near copies is linked by walking it: each step links one fingerprint
to all unvisited ones in reach and marks these as visited. That gives at most one link
for each fingerprint, not one for each pair, and still connects whatever is connected.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdpulse.llm.common import keep_documents, stored
from crowdpulse.llm.components import components
from crowdpulse.session import ship_package

SEED = 42
REFERENCES = np.random.default_rng(7).integers(0, 2**64, size=24, dtype=np.uint64)
VOTES_AT_ONCE = 1 << 16
PAIRWISE_UP_TO = 8


def fingerprint(text: bytes, shingle_words: int) -> int:
    """SimHash of UTF-8 ``text`` over shingles of lower-cased words; 0 if it has no word."""
    words = text.lower().split()  # bytes: only A-Z change, only ASCII white space separates
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(words) - shingle_words + 1)
    last = ends[-n:].tolist()
    starts = starts[:n].tolist()
    votes = np.zeros(64, np.int64)
    for at in range(0, n, VOTES_AT_ONCE):
        span = zip(starts[at : at + VOTES_AT_ONCE], last[at : at + VOTES_AT_ONCE], strict=True)
        digests = b"".join([xxhash.xxh64_digest(joined[a:b], SEED) for a, b in span])
        bits = np.unpackbits(np.frombuffer(digests, np.uint8).reshape(-1, 8), axis=1)
        votes += bits.sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(votes * 2 > n).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, digest, bits``: the fingerprint of each row as a signed 64-bit integer.

    A null text counts as empty. ``digest`` is ``xxhash64`` of the text.
    """
    ship_package(docs.sparkSession)
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.col(id_col).cast("bigint").alias("doc_id"), F.xxhash64(text).alias("digest"), text.cast("binary").alias("text")
    )

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([fingerprint(t.as_py(), shingle_words) for t in batch["text"]], np.uint64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["digest"], pa.array(bits.view(np.int64))], names=["doc_id", "digest", "bits"])

    return rows.mapInArrow(work, "doc_id bigint, digest bigint, bits bigint")


def _block_masks(max_distance: int, count: int) -> list[int]:
    """Masks such that two values that differ in ``max_distance`` bits agree under at least one.

    The more fingerprints there are, the more bits a mask keeps, so that buckets of
    unrelated fingerprints stay small.
    """
    wanted = max(count, 2).bit_length()
    blocks = max_distance + 1
    while blocks < 16 and 64 * (blocks - max_distance) // blocks < wanted:
        blocks += 1
    edges = [64 * i // blocks for i in range(blocks + 1)]
    parts = [((1 << (b - a)) - 1) << a for a, b in zip(edges, edges[1:], strict=False)]
    return [sum(chosen) for chosen in combinations(parts, blocks - max_distance)]


def _near(table: np.ndarray, bits: np.ndarray, i: np.ndarray, j: np.ndarray, limit: int) -> np.ndarray:
    """Which of the pairs (i, j) are at most ``limit`` bits apart: first by pivot table, then for certain."""
    possible = np.abs(table[i] - table[j]).max(axis=-1) <= limit
    possible[possible] = np.bitwise_count((bits[i] ^ bits[j])[possible]) <= limit
    return possible


def bucket_links(keys: np.ndarray, bits: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect, within each run of equal ``keys``, what chains of near fingerprints connect."""
    table = np.bitwise_count(bits[:, None] ^ REFERENCES[None, :]).astype(np.int8)
    edges = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1], [True])))
    sizes = np.diff(edges)
    left, right = [], []
    small = np.repeat((sizes > 1) & (sizes <= PAIRWISE_UP_TO), sizes)
    for step in range(1, PAIRWISE_UP_TO):
        i = np.flatnonzero(small[:-step] & (keys[:-step] == keys[step:])) if len(keys) > step else np.empty(0, int)
        near = i[_near(table, bits, i, i + step, limit)] if len(i) else i
        left.append(bits[near])
        right.append(bits[near + step])
    for k in np.flatnonzero(sizes > PAIRWISE_UP_TO):
        waiting, reached = np.arange(edges[k], edges[k + 1]), []
        while len(waiting):
            at = reached.pop() if reached else waiting[0]
            waiting = waiting[waiting != at]
            near = _near(table, bits, np.full(len(waiting), at), waiting, limit)
            found, waiting = waiting[near], waiting[~near]
            left.append(np.full(len(found), bits[at]))
            right.append(bits[found])
            reached.extend(found)
    return np.concatenate([np.empty(0, np.uint64), *left]), np.concatenate([np.empty(0, np.uint64), *right])


def near_links(distinct: DataFrame, max_distance: int) -> DataFrame:
    """Links ``a, b`` between distinct fingerprints (column ``bits``) that connect all within reach of each other."""
    masks = _block_masks(max_distance, distinct.count())
    keys = F.array(*[F.xxhash64(F.lit(i), F.col("bits").bitwiseAND(F.lit(m - 2**64 if m >= 2**63 else m))) for i, m in enumerate(masks)])
    bucketed = distinct.select(F.explode(keys).alias("key"), "bits")

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, bits = np.empty(0, np.int64), np.empty(0, np.uint64)  # the bucket that the next batch may continue
        for batch in batches:
            keys = np.concatenate([keys, batch["key"].to_numpy()])
            bits = np.concatenate([bits, batch["bits"].to_numpy().view(np.uint64)])
            cut = np.searchsorted(keys, keys[-1]) if len(keys) else 0
            yield links(keys[:cut], bits[:cut])
            keys, bits = keys[cut:], bits[cut:]
        yield links(keys, bits)

    def links(keys: np.ndarray, bits: np.ndarray) -> pa.RecordBatch:
        a, b = bucket_links(keys, bits, max_distance)
        return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], names=["a", "b"])

    return bucketed.repartition("key").sortWithinPartitions("key").mapInArrow(work, "a bigint, b bigint")


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id, digest, bits, root, component_id`` for each row of ``docs``.

    ``root`` is one fingerprint of the group. It is never null and tells groups apart, also
    where identifiers are missing or stand for several texts.
    ``component_id`` is the smallest identifier that chains of links reach from the row,
    itself included. Texts without words have fingerprint 0 and are linked like others.
    A null text counts as empty; a null identifier never names a group unless the group
    has no other. Repeated rows get the same group. An empty table gives an empty result.
    """
    rows = stored(fingerprints(docs, shingle_words, id_col, text_col), "fingerprints")
    distinct = stored(rows.groupBy("bits").agg(F.min("doc_id").alias("least")), "distinct-fingerprints")
    roots = components(near_links(distinct, max_distance))
    placed = distinct.join(roots.withColumnRenamed("node", "bits"), "bits", "left").withColumn("root", F.coalesce("root", "bits"))
    named = placed.groupBy("root").agg(F.min("least").alias("component_id"))
    groups = placed.select("bits", "root").join(named, "root").select("bits", "root", "component_id")
    return rows.join(groups, "bits").select("doc_id", "digest", "bits", "root", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``docs`` with one document of each group, the one with the smallest identifier; its columns stay as they are.

    A document without an identifier stays only if its group has no other.
    """
    groups = near_duplicate_groups(docs, shingle_words, max_distance, id_col, text_col)
    first = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id")))
    winners = first.groupBy("root", F.col("doc_id").alias("id")).agg(F.min("digest").alias("digest"))
    return keep_documents(docs, winners, id_col, text_col)
