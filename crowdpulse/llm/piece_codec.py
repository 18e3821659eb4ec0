"""SentencePiece BPE encoding through a table of last tokens, and decoding.

BPE has a local test: a row of tokens is the encoding of its text exactly if every two
neighbours are the encoding of theirs. So each prefix of a text has one last token, the only
token ending there that fits the last token of the prefix before it. An automaton over all
tokens finds the candidates, the table keeps each prefix's last token, and the ids are read
from the end of the text backwards. The work grows with the length of the text, also for
texts without spaces.

Texts repeat their words. No token holds a space after another character, and some
characters are in no longer token, so texts are cut there without changing the result, and
the first distinct parts that a worker meets are encoded once and remembered.
"""

from __future__ import annotations

import codecs
import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crowdpulse.session import ship_package

SPACE = "\u2581"
PARTS_KEPT = 400_000
PAIRS_KEPT = 1_000_000
ROWS_AT_ONCE = 1000

# Bytes that are no UTF-8 become one replacement character each.
codecs.register_error("each-byte", lambda e: ("\ufffd" * (e.end - e.start), e.end))


class PieceCodec:
    """Encoder and decoder for a SentencePiece BPE model with byte fallback and without text normalisation."""

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        pieces = [model.id_to_piece(i) for i in range(len(model))]
        self.begin, self.end = model.bos_id(), model.eos_id()
        self.surface: list[bytes] = []  # what each id reads as
        self.byte_ids = [0] * 256
        self.score: dict[str, float] = {}
        self.id_of: dict[str, int] = {}
        for i, piece in enumerate(pieces):
            if model.is_byte(i):
                value = int(piece[1:-1], 16)
                self.byte_ids[value] = i
                self.surface.append(bytes([value]))
            elif model.is_control(i):
                self.surface.append(b"")
            elif model.is_unknown(i):
                self.surface.append(" \u2047 ".encode())
            else:
                self.surface.append(piece.replace(SPACE, " ").encode())
                self.score[piece], self.id_of[piece] = model.get_score(i), i
        self.control = np.array([model.is_control(i) for i in range(len(model))])
        self.opens_word = [piece.startswith(SPACE) and piece in self.id_of for piece in pieces]

        self.length = [len(piece) for piece in pieces]
        self.pieces = pieces
        self.automaton = ahocorasick.Automaton()
        for piece, i in self.id_of.items():
            if self.merged(piece) == [piece]:  # some tokens can't come out of any text
                self.automaton.add_word(piece, i)
        self.automaton.make_automaton()

        joined = {c for piece in self.id_of if len(piece) > 1 for c in piece}
        if any(SPACE in piece.lstrip(SPACE) for piece in self.id_of):
            raise ValueError("tokens that cross words are not supported")
        alone = "".join(re.escape(chr(c)) for c in range(128) if chr(c) not in joined)
        self.parts = re.compile(f"{SPACE}*[^{SPACE}{alone}]+|{SPACE}+|[{alone}]").findall
        self.known: dict[str, bytes] = {}
        self.fits: dict[int, bool] = {}

    def merged(self, text: str) -> list[str]:
        """The BPE pieces of a short text by definition: merge the best pair, the leftmost of equals, until none is left."""
        parts = list(text)
        while True:
            scores = [self.score.get(a + b) for a, b in zip(parts, parts[1:])]
            best = max((s for s in scores if s is not None), default=None)
            if best is None:
                return parts
            at = scores.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]

    def compatible(self, left: int, right: int) -> bool:
        """Whether two tokens stay as they are when one follows the other; pairs are remembered while there is room."""
        a, b = self.pieces[left], self.pieces[right]
        found = self.merged(a + b) == [a, b]
        if len(self.fits) < PAIRS_KEPT:
            self.fits[left << 32 | right] = found
        return found

    def encode_part(self, text: str) -> list[int]:
        """Ids of a text whose spaces are written as ``SPACE``."""
        last: list[int | None] = [None] * (len(text) + 1)  # None: the start, or a character without a token
        length, fits = self.length, self.fits
        for end, token in self.automaton.iter(text):  # by end, the longest first
            if last[end + 1] is None:
                before = last[end + 1 - length[token]]
                fit = before is None or fits.get(before << 32 | token)
                if fit or fit is None and self.compatible(before, token):
                    last[end + 1] = token
        ids: list[int] = []
        at = len(text)
        while at:
            token = last[at]
            if token is None:
                ids += [self.byte_ids[b] for b in reversed(text[at - 1].encode())]
                at -= 1
            else:
                ids.append(token)
                at -= length[token]
        return ids[::-1]

    def encode(self, text: str) -> bytes:
        """Ids of a text as little-endian unsigned 32-bit integers, without begin and end."""
        if not text:
            return b""
        known = self.known
        parts = self.parts(SPACE + text.replace(" ", SPACE))
        try:
            return b"".join([known[part] for part in parts])
        except KeyError:
            pass
        ids = []
        for part in parts:
            found = known.get(part)
            if found is None:
                found = np.array(self.encode_part(part), "<u4").tobytes()
                if len(known) < PARTS_KEPT and len(part) <= 64:
                    known[part] = found
            ids.append(found)
        return b"".join(ids)

    def decode(self, ids: bytes) -> str:
        """The text that ids stand for; the space that encoding puts before a text is taken off."""
        tokens, surface = np.frombuffer(ids, "<u4"), self.surface
        cuts = np.flatnonzero(self.control[tokens])  # bytes on both sides of a control id are no common character
        runs = [run.tolist() for run in np.split(tokens, cuts)]
        text = [b"".join([surface[t] for t in run]) for run in runs]
        first = next((t for run in runs for t in run if surface[t]), None)
        if first is not None and self.opens_word[first]:
            at = next(i for i, part in enumerate(text) if part)
            text[at] = text[at][1:]
        return "".join([part.decode("utf-8", "each-byte") for part in text])


@lru_cache(maxsize=1)
def piece_codec(model_file: str) -> PieceCodec:
    """One codec for all tasks of a worker process."""
    return PieceCodec(model_file)


def _map_column(rows: DataFrame, source: str, target: str, kind: T.DataType, arrow_type: pa.DataType, work) -> DataFrame:
    """Replace column ``source`` by ``target``, which ``work`` computes from a list of its values."""
    ship_package(rows.sparkSession)
    at = rows.columns.index(source)
    schema = T.StructType([T.StructField(target, kind) if i == at else f for i, f in enumerate(rows.schema.fields)])

    def batches(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in found:
            for first in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(first, ROWS_AT_ONCE)
                columns = list(part.columns)
                columns[at] = pa.array(work(part.column(at).to_pylist()), arrow_type)
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return rows.mapInArrow(batches, schema)


def encode_documents(
    docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text", ends: bool = True
) -> DataFrame:
    """``doc_id, ids`` for each document: its tokens as little-endian unsigned 32-bit integers.

    ``model_file`` is a SentencePiece BPE model found at that path on every machine. ``ends``
    puts the model's begin and end ids around each text; the strings of such ids inside a text
    are plain text. A null text counts as empty and has only those two. Rows are encoded one
    by one: repeated rows and null identifiers stay as they are.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))

    def encoded(texts: list[str | None]) -> list[bytes]:
        codec = piece_codec(model_file)
        begin, end = (np.array([i], "<u4").tobytes() if ends else b"" for i in (codec.begin, codec.end))
        return [begin + codec.encode(text or "") + end for text in texts]

    return _map_column(rows, "text", "ids", T.BinaryType(), pa.binary(), encoded)


def decode_documents(rows: DataFrame, model_file: str, ids_col: str = "ids") -> DataFrame:
    """Turn the column ``ids_col``, as ``encode_documents`` returns it, into ``text``; null ids give an empty text."""

    def decoded(ids: list[bytes | None]) -> list[str]:
        codec = piece_codec(model_file)
        return [codec.decode(i or b"") for i in ids]

    return _map_column(rows, ids_col, "text", T.StringType(), pa.string(), decoded)
