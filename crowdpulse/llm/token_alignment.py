"""Aligning the tokens of two tokenizers over the same texts.

Tokens of both kinds cover the same bytes. Wherever a token of each kind ends at the same
byte, the text is cut; the tokens between two cuts form a group and are linked with each
other. Documents are merged in lockstep: one NumPy vector holds a pointer into the A tokens
and one into the B tokens of every document of a batch, and each step moves all of them.

How often two ids are linked over the whole corpus then tells which B ids stand for an A id.
Those counts are joined by blocks of documents, each of which lists its distinct id pairs
once, so a pair found in every document is one row a block and not one a document.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdpulse.llm.common import stored
from crowdpulse.llm.piece_codec import piece_codec
from crowdpulse.session import ship_package

ID_BITS = 20  # a pair of ids is a << ID_BITS | b
TOKENS_AT_ONCE = 1_000_000
PAIRS_IN_BLOCK = 1_000_000
BLOCKS_PER_TASK = 1 << 33
LANE = 1000
WIDE_GROUP = 4096
SCHEMA = (
    "block bigint, doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, "
    "groups string, pairs array<bigint>, times array<int>"
)

# Splits a text into the words that byte-level BPE encodes one by one.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def byte_of_character() -> dict[str, int]:
    """The characters that byte-level vocabularies write for bytes: printable ones as they are, others from 256 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteTokenizer:
    """Token ids of a byte-level BPE in a ``tokenizers`` file whose ids follow the order of merges."""

    # From half a million characters of white space on, the fast encoder's word pattern gives up.
    LONG_BLANK = re.compile(r"\s{100000}")

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        import tiktoken
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        special = set(self.tokenizer.get_added_tokens_decoder())
        byte = byte_of_character()
        ranks = {
            bytes(byte[c] for c in token): i for token, i in self.tokenizer.get_vocab().items() if i not in special
        }
        self.length = np.zeros(max(ranks.values()) + 1, np.int64)
        self.length[list(ranks.values())] = [len(token) for token in ranks]
        self.encoding = tiktoken.Encoding("words", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> np.ndarray:
        if self.LONG_BLANK.search(text):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.int64)
        return np.array(self.encoding.encode_ordinary(text), np.int64)


@lru_cache(maxsize=1)
def byte_tokenizer(path: str) -> ByteTokenizer:
    """One tokenizer for all tasks of a worker process."""
    return ByteTokenizer(path)


def lane_starts(a_ends: np.ndarray, b_ends: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Document starts, and common ends inside long documents after which another pointer can start.

    All are positions among the A tokens. Without the latter, one long document would keep
    the lockstep going for as many steps as it has tokens.
    """
    tries = (np.arange(LANE, len(a_ends), LANE)[:, None] + np.arange(32)).clip(max=len(a_ends) - 1)
    found = b_ends[np.searchsorted(b_ends, a_ends[tries]).clip(max=len(b_ends) - 1)] == a_ends[tries]
    further = tries[np.arange(len(tries)), found.argmax(axis=1)][found.any(axis=1)] + 1
    lanes = np.unique(np.concatenate((starts, further)))
    return lanes[lanes < len(a_ends)]


def merge_in_lockstep(a_ends: np.ndarray, b_ends: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Groups of tokens between common ends, in order: first and last A token, first and last B token (exclusive).

    ``a_ends`` and ``b_ends`` are the bytes at which tokens end, counted over all documents
    one after another, and ``starts`` the first A token of each document. Every step compares
    the ends under all pointers, moves the pointer that is behind, or both where they meet,
    hands out the groups that are closed there, and drops documents that are through.
    """
    lanes = lane_starts(a_ends, b_ends, starts)
    a = lanes.copy()
    stop = np.append(lanes[1:], len(a_ends))
    before = np.where(a > 0, a_ends[a - 1], 0)
    b = np.searchsorted(b_ends, before, side="right")
    a_first, b_first = a.copy(), b.copy()
    groups = [np.empty((4, 0), np.int64)]
    while a.size:
        a_end, b_end = a_ends[a], b_ends[b]
        a = a + (a_end <= b_end)
        b = b + (b_end <= a_end)
        cut = np.flatnonzero(a_end == b_end)
        if cut.size:
            groups.append(np.stack((a_first[cut], a[cut], b_first[cut], b[cut])))
            a_first[cut], b_first[cut] = a[cut], b[cut]
            going = a < stop
            if not going.all():
                a, b, stop, a_first, b_first = a[going], b[going], stop[going], a_first[going], b_first[going]
    found = np.concatenate(groups, axis=1)
    return found[:, np.argsort(found[0])]


def count_links(groups: np.ndarray, a_ids: np.ndarray, b_ids: np.ndarray, doc_of_group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``doc << 2 * ID_BITS | a << ID_BITS | b`` of all links, in order, and how often each occurs."""
    a_first, a_last, b_first, b_last = groups
    width = b_last - b_first
    wide = (a_last - a_first) * width > WIDE_GROUP
    doc = doc_of_group << 2 * ID_BITS

    # Every A token of a narrow group once for each of its B tokens.
    members = np.where(wide, 0, a_last - a_first)
    group = np.repeat(np.arange(len(width)), members)
    a = a_first[group] + np.arange(len(group)) - np.repeat(np.cumsum(members) - members, members)
    copies = width[group]
    place = np.arange(copies.sum()) - np.repeat(np.cumsum(copies) - copies, copies)
    b = np.repeat(b_first[group], copies) + place
    keys = [np.repeat(doc[group] | a_ids[a] << ID_BITS, copies) | b_ids[b]]
    times = [np.ones(len(keys[0]), np.int64)]

    # A long stretch without a common end repeats few ids, so those are paired, not their places.
    for g in np.flatnonzero(wide):
        a_id, a_times = np.unique(a_ids[a_first[g] : a_last[g]], return_counts=True)
        b_id, b_times = np.unique(b_ids[b_first[g] : b_last[g]], return_counts=True)
        keys.append((doc[g] | a_id[:, None] << ID_BITS | b_id).ravel())
        times.append(np.outer(a_times, b_times).ravel())
    if len(keys) == 1:
        return np.unique(keys[0], return_counts=True)
    found, place = np.unique(np.concatenate(keys), return_inverse=True)
    total = np.zeros(len(found), np.int64)
    np.add.at(total, place, np.concatenate(times))
    return found, total


@lru_cache(maxsize=1)
def _written_ids() -> pa.Array:
    """Every id followed by each of four marks: between ids, after A ids, after a group, and none."""
    return pa.array([f"{i}{mark}" for mark in (",", "|", ";", "") for i in range(1 << 16)])


def write_groups(groups: np.ndarray, a_ids: np.ndarray, b_ids: np.ndarray, last_groups: np.ndarray, docs: np.ndarray) -> list[str]:
    """Groups of each document as ``a1,a2|b1;a3|b2,b3``; ``docs`` are the places where documents start among all tokens."""
    a_first, a_last, b_first, b_last = groups
    ids = np.empty(len(a_ids) + len(b_ids), np.int64)
    marks = np.zeros(len(ids), np.int64)
    ids[np.arange(len(a_ids)) + np.repeat(b_first, a_last - a_first)] = a_ids
    ids[np.arange(len(b_ids)) + np.repeat(a_last, b_last - b_first)] = b_ids
    marks[a_last + b_first - 1] = 1
    marks[a_last + b_last - 1] = 2
    marks[(a_last + b_last - 1)[last_groups]] = 3
    written = _written_ids()
    if ids.max(initial=0) < 1 << 16:
        parts = written.take(pa.array(marks << 16 | ids))
    else:
        parts = pa.array([f"{i}{',|;'[m:m + 1]}" for i, m in zip(ids.tolist(), marks.tolist(), strict=True)])
    offsets = pa.array(np.append(docs, len(ids)), pa.int32())
    return pc.binary_join(pa.ListArray.from_arrays(offsets, parts), "").to_pylist()


def align_batch(a_rows: list[np.ndarray], b_rows: list[np.ndarray], a_length: np.ndarray, b_length: np.ndarray) -> list[tuple]:
    """``n_a, n_b, n_groups, n_links, groups, pairs, times`` of documents, each with at least one token of both kinds."""
    a_ids, b_ids = np.concatenate(a_rows), np.concatenate(b_rows)
    a_sizes, b_sizes = np.array([len(r) for r in a_rows]), np.array([len(r) for r in b_rows])
    a_starts, b_starts = np.cumsum(a_sizes) - a_sizes, np.cumsum(b_sizes) - b_sizes
    groups = merge_in_lockstep(np.cumsum(a_length[a_ids]), np.cumsum(b_length[b_ids]), a_starts)
    doc_of_group = np.searchsorted(a_starts, groups[0], side="right") - 1
    n_groups = np.bincount(doc_of_group, minlength=len(a_rows))
    links = np.zeros(len(a_rows), np.int64)
    np.add.at(links, doc_of_group, (groups[1] - groups[0]) * (groups[3] - groups[2]))
    written = write_groups(groups, a_ids, b_ids, np.cumsum(n_groups) - 1, a_starts + b_starts)
    keys, times = count_links(groups, a_ids, b_ids, doc_of_group)
    cuts = np.searchsorted(keys, np.arange(1, len(a_rows)) << 2 * ID_BITS)
    pairs = np.split(keys & (1 << 2 * ID_BITS) - 1, cuts)
    return list(zip(
        a_sizes.tolist(), b_sizes.tolist(), n_groups.tolist(), links.tolist(), written, pairs, np.split(times, cuts), strict=True
    ))


NO_TOKENS = (0, 0, 0, 0, "", np.empty(0, np.int64), np.empty(0, np.int64))


def align(docs: DataFrame, byte_file: str, piece_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Align each document's byte-level BPE tokens (A) with its SentencePiece tokens (B).

    Both files lie at their paths on every machine. A reads a space and the text; B puts that
    space there itself. Returns a row for each row of ``docs``: ``doc_id``; ``n_a``, ``n_b``,
    ``n_groups`` and ``n_links``; ``groups``, the ids as ``a1,a2|b1;a3|b2,b3``; ``pairs``, the
    distinct linked ids as ``a << 20 | b``, and ``times``, how often each is linked; and
    ``block``, a number shared by the documents of one bounded batch.

    Null and empty texts have no tokens, and neither have texts that the tokens do not spell
    byte for byte (the piece tokenizer reads U+2581 as a space): their counts are 0 and their
    groups empty. Repeated rows are aligned each.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("string").alias("text"))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        byte, piece = byte_tokenizer(byte_file), piece_codec(piece_file)
        piece_length = np.array([len(s) for s in piece.surface], np.int64)
        block = TaskContext.get().partitionId() * BLOCKS_PER_TASK
        in_block = waiting = 0
        ids: list[int | None] = []
        tokens: list[tuple[np.ndarray, np.ndarray] | None] = []

        def aligned() -> pa.RecordBatch:
            told = [t for t in tokens if t is not None]
            found = iter(align_batch([a for a, _ in told], [b for _, b in told], byte.length, piece_length) if told else [])
            out = [NO_TOKENS if t is None else next(found) for t in tokens]
            numbers = [pa.array([row[i] for row in out], pa.int64()) for i in range(4)]
            sizes = pa.array(np.cumsum([0, *(len(row[5]) for row in out)]), pa.int32())
            lists = [
                pa.ListArray.from_arrays(sizes, pa.array(np.concatenate([row[i] for row in out]), kind))
                for i, kind in ((5, pa.int64()), (6, pa.int32()))
            ]
            columns = [pa.array([block] * len(out), pa.int64()), pa.array(ids, pa.int64()), *numbers]
            names = [field.split()[0] for field in SCHEMA.split(", ")]
            return pa.RecordBatch.from_arrays([*columns, pa.array([row[4] for row in out], pa.string()), *lists], names=names)

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                text = text.as_py() or ""
                pieces = np.frombuffer(piece.encode(text), "<u4").astype(np.int64)
                whole = " " + text
                same = bool(text) and b"".join([piece.surface[t] for t in pieces.tolist()]) == whole.encode()
                found = (byte.encode(whole), pieces) if same else None
                ids.append(doc_id)
                tokens.append(found)
                waiting += 1 + (len(found[0]) if found else 0)
                if waiting >= TOKENS_AT_ONCE:
                    out = aligned()
                    yield out
                    in_block += out.num_rows + len(out["pairs"].flatten())
                    if in_block >= PAIRS_IN_BLOCK:
                        block, in_block = block + 1, 0
                    ids, tokens, waiting = [], [], 0
        if ids:
            yield aligned()

    return rows.mapInArrow(work, SCHEMA)


def weigh_links(aligned: DataFrame) -> DataFrame:
    """Add how common each document's links are over all documents.

    ``aligned`` has the columns ``block``, ``pairs`` and ``times`` of ``align``; they give way
    to ``n_best``, the links whose B id is the one most often linked with their A id, or one
    of several such, and ``count_sum``, the sum over links. The count of two ids is the number
    of rows in which they are linked. Other columns stay.
    """
    aligned = stored(aligned, "aligned-documents")
    in_block = stored(
        aligned.select("block", F.explode("pairs").alias("pair")).groupBy("block", "pair").agg(F.count("*").alias("docs")),
        "linked-pairs",
    )
    counts = in_block.groupBy("pair").agg(F.sum("docs").alias("docs"))
    a_id = F.shiftright("pair", ID_BITS)
    best = counts.groupBy(a_id.alias("a_id")).agg(F.max("docs").alias("most"))  # a row for each id of the vocabulary
    rated = counts.join(F.broadcast(best), a_id == F.col("a_id")).select("pair", "docs", (F.col("docs") == F.col("most")).alias("best"))
    dictionary = in_block.select("block", "pair").join(rated, "pair").select("block", "pair", "docs", "best")

    kept = [f for f in aligned.schema.fields if f.name not in ("block", "pairs", "times")]
    names = [*(f.name for f in kept), "n_best", "count_sum"]
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept), "n_best bigint", "count_sum bigint"])

    def weighed(docs: pa.Table, known: pa.Table) -> pa.Table:
        pairs = known["pair"].to_numpy()
        order = np.argsort(pairs)
        count, is_best = known["docs"].to_numpy()[order], known["best"].to_numpy()[order].astype(np.int64)
        columns = [docs[f.name] for f in kept]
        lists = docs["pairs"].combine_chunks()
        place = np.searchsorted(pairs[order], lists.flatten().to_numpy())
        times = docs["times"].combine_chunks().flatten().to_numpy().astype(np.int64)
        ends = np.cumsum(pc.list_value_length(lists).to_numpy())
        for value in (is_best, count):
            sums = np.concatenate(([0], np.cumsum(times * value[place])))
            columns.append(pa.array(np.diff(sums[np.concatenate(([0], ends))]), pa.int64()))
        return pa.Table.from_arrays(columns, names=names)

    return aligned.groupBy("block").cogroup(dictionary.groupBy("block")).applyInArrow(weighed, schema)
