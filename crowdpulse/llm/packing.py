"""Packing tokenised documents into training sequences by best-fit decreasing.

Each task packs the documents of its own partition, a few thousand at a time, so
nothing is shuffled and memory stays bounded. Documents longer than a window are first
cut into full windows, which are sequences by themselves. What is left is placed longest
first: a segment tree over remaining capacities finds the open sequence with the tightest
room for each piece.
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

from crowdpulse.session import ship_package

DOCUMENT_END = 1
WORDS_KEPT = 700_000
TOKENS_AT_ONCE = 2_000_000
ROWS_AT_ONCE = 1000
SEQUENCES_PER_TASK = 1 << 33
SCHEMA = "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"


class WordTokenizer:
    """Token ids of texts, for a word-level BPE: lower case, tokens never cross white space, ``</w>`` ends a word.

    Words repeat, so the first ``WORDS_KEPT`` distinct words are tokenised once and
    remembered. New words are tokenised together. Most are Latin letters with at most a
    comma or full stop after them; their letters in lower case are one word to the
    tokenizer, so its word ends tell them apart. Between others stands a mark that is
    always a token of its own.
    """

    MARK = "|"
    LATIN = re.compile("([A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff]+)([.,]?)")

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        (self.mark,) = self._ids([self.MARK])[0]
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.known: dict[str, bytes] = {}
        self.stop = {c: self._ids([c])[0].tobytes() for c in ("", ",", ".")}

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, "<u4") for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: list[str]) -> None:
        latin = {w: (m[1].lower(), m[2]) for w in words if (m := self.LATIN.fullmatch(w))}
        letters = {w: self.known.get(w) for w, _ in latin.values()}
        new = [w for w, ids in letters.items() if ids is None]
        for at in range(0, len(new), 1000):
            some = new[at : at + 1000]
            ids = self._ids([" ".join(some)])[0]
            ends = (4 * np.flatnonzero(self.ends_word[ids]) + 4).tolist()
            packed = ids.tobytes()
            letters.update((w, packed[a:b]) for w, a, b in zip(some, [0, *ends], ends, strict=False))
        self.known.update((w, letters[word] + self.stop[stop]) for w, (word, stop) in latin.items())

        others = [w for w in words if w not in latin]
        marked = [w for w in others if self.MARK in w]
        self.known.update(zip(marked, (ids.tobytes() for ids in self._ids(marked)), strict=True))
        plain = [w for w in others if self.MARK not in w]
        for at in range(0, len(plain), 1000):
            some = plain[at : at + 1000]
            ids = self._ids([f" {self.MARK} ".join([*some, ""])])[0]
            ends = (np.flatnonzero(ids == self.mark) * 4).tolist()
            starts = [0, *(e + 4 for e in ends)]
            packed = ids.tobytes()
            self.known.update((w, packed[a:b]) for w, a, b in zip(some, starts, ends, strict=False))

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers; a null text has none.

        Only distinct words are looked up one by one; their ids are then copied to every
        place at which they occur.
        """
        words = pc.split_pattern(pc.replace_substring(texts.fill_null(""), "\n", " "), " ")
        coded = words.flatten().dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        new = [w for w in distinct if w not in self.known]
        self._learn(new)
        found = [self.known[w] for w in distinct]
        if len(self.known) > WORDS_KEPT:
            for word in new:
                del self.known[word]

        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        starts = np.cumsum(sizes) - sizes
        place = coded.indices.to_numpy()
        ends = np.concatenate(([0], np.cumsum(sizes[place])))
        copied = np.repeat(starts[place] - ends[:-1], sizes[place]) + np.arange(ends[-1])
        ids = np.frombuffer(b"".join(found), "<u4")[copied].tobytes()
        cuts = (4 * ends[np.concatenate(([0], np.cumsum(pc.list_value_length(words).to_numpy())))]).tolist()
        return [ids[a:b] for a, b in zip(cuts, cuts[1:], strict=False)]


@lru_cache(maxsize=1)
def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer for all tasks of a worker process."""
    return WordTokenizer(path)


class OpenSequences:
    """Open sequences by remaining capacity, with a segment tree over the capacities that occur."""

    def __init__(self, capacity: int):
        self.size = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.size)
        self.by_room: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _add(self, room: int, change: int) -> None:
        node = room + self.size
        while node:
            self.count[node] += change
            node >>= 1

    def put(self, sequence: int, room: int) -> None:
        if room:
            self.by_room[room].append(sequence)
            self._add(room, 1)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Remove and return the open sequence with the least room of at least ``length``, and that room."""
        node, count = length + self.size, self.count
        if not count[node]:
            while node > 1 and (node & 1 or not count[node + 1]):  # up, until there is a right neighbour with entries
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.size:  # down, to its leftmost entry
                node = 2 * node if count[2 * node] else 2 * node + 1
        room = node - self.size
        self._add(room, -1)
        return self.by_room[room].pop(), room


def best_fit_decreasing(lengths: list[int], capacity: int) -> list[tuple[int, int]]:
    """The sequence and offset of each piece; no piece is longer than ``capacity``."""
    places = [(0, 0)] * len(lengths)
    open_sequences, used = OpenSequences(capacity), 0
    for piece in sorted(range(len(lengths)), key=lambda i: (-lengths[i], i)):
        found = open_sequences.take_tightest(lengths[piece])
        if found is None:
            found = used, capacity
            used += 1
        sequence, room = found
        places[piece] = sequence, capacity - room
        open_sequences.put(sequence, room - lengths[piece])
    return places


def pack(
    docs: DataFrame, tokenizer_file: str, capacity: int = 2048, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Pieces of documents with their place in sequences of at most ``capacity`` tokens.

    ``tokenizer_file`` is a ``tokenizers`` file, found at that path on every machine, whose
    tokens do not cross white space. Each document is its tokens and a closing id 1; it is
    one piece, or several if it is longer than ``capacity``. Columns: ``doc_id``; ``start``
    and ``length`` of the piece in its document; ``ids``, the piece's tokens as little-endian
    unsigned 32-bit integers; ``doc_tokens``, the document's length; ``sequence_id`` and
    ``offset``, the piece's place. Sequences have no gaps between pieces.

    A null or empty text is the closing id alone. Repeated rows are packed as often as
    they occur. An empty table gives no sequence.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("string").alias("text"))

    def packed(ids: list[int | None], tokens: list[bytes], first: int) -> tuple[pa.RecordBatch, int]:
        doc, start, length = [], [], []
        for i, t in enumerate(tokens):
            n = len(t) // 4
            for at in range(0, n, capacity):
                doc.append(i)
                start.append(at)
                length.append(min(capacity, n - at))
        places = best_fit_decreasing(length, capacity)
        columns = [
            pa.array([ids[i] for i in doc], pa.int64()),
            pa.array(start, pa.int64()),
            pa.array(length, pa.int64()),
            pa.array([tokens[i][4 * a : 4 * (a + n)] for i, a, n in zip(doc, start, length, strict=True)], pa.binary()),
            pa.array([len(tokens[i]) // 4 for i in doc], pa.int64()),
            pa.array([first + s for s, _ in places], pa.int64()),
            pa.array([o for _, o in places], pa.int64()),
        ]
        names = [field.split()[0] for field in SCHEMA.split(", ")]
        return pa.RecordBatch.from_arrays(columns, names=names), first + max((s for s, _ in places), default=-1) + 1

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(tokenizer_file)
        end = np.array([DOCUMENT_END], "<u4").tobytes()
        sequence = TaskContext.get().partitionId() * SEQUENCES_PER_TASK
        ids: list[int | None] = []
        tokens: list[bytes] = []
        waiting = 0
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                found = [t + end for t in tokenizer.encode(part["text"])]
                ids += part["doc_id"].to_pylist()
                tokens += found
                waiting += sum(map(len, found)) // 4
                if waiting >= TOKENS_AT_ONCE:
                    out, sequence = packed(ids, tokens, sequence)
                    yield out
                    ids, tokens, waiting = [], [], 0
        if ids:
            yield packed(ids, tokens, sequence)[0]

    return rows.mapInArrow(work, SCHEMA)
