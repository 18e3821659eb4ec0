"""Language identification by cross-parsing entropy.

For each language, a suffix automaton holds every substring of a reference text. A new
text is parsed against it from left to right into phrases, each the longest match that
the reference contains. A text in the reference's own language falls into few, long
phrases; phrases times the bits that name a place in the reference, per letter, estimate
the cross entropy. The language with the lowest estimate wins.

The symbols are the bytes of letters in UTF-8. So every letter of every script stays
apart from all others, and the alphabet has at most 256 symbols, however many letters
a script has.

The automata are turned into one transition table, in which a missing transition starts
a new phrase. Texts are cut into blocks of 512 symbols, and numpy advances all blocks of
a batch and all languages together, one symbol at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crowdpulse.session import ship_package

UNDETERMINED = "und"
BLOCK = 512
TEXT_AT_ONCE = 500_000  # bytes; parsing takes about 50 times as much memory for a moment
NEW_PHRASE = 1 << 30
GAP = 0  # whatever is not a letter; runs of it count once
NONE = 255  # fills up the symbols of letters that have fewer than four bytes
LETTERS_END = 1 << 18  # no code point from here on is a letter


def _letter_bytes(char: str) -> bytes:
    return char.lower()[0].encode()


@lru_cache(maxsize=4)
def _letter_codes(known: bytes) -> np.ndarray:
    """Up to four symbols of each code point: 0 for a non-letter, else for each byte its place in ``known`` from 1, or one more for other bytes."""
    number = np.full(256, len(known) + 1, np.uint8)
    number[list(known)] = np.arange(1, len(known) + 1)
    codes = np.full((LETTERS_END, 4), NONE, np.uint8)
    codes[:, 0] = GAP
    for point in range(LETTERS_END):
        char = chr(point)
        if char.isalpha():
            encoded = _letter_bytes(char)
            codes[point, : len(encoded)] = number[list(encoded)]
    return codes


def suffix_automaton(symbols: np.ndarray) -> list[dict[int, int]]:
    """Transitions of the suffix automaton of ``symbols``; state 0 is its start."""
    moves: list[dict[int, int]] = [{}]
    length, link = [0], [-1]
    last = 0
    for symbol in symbols.tolist():
        state = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and symbol not in moves[at]:
            moves[at][symbol] = state
            at = link[at]
        if at >= 0:
            target = moves[at][symbol]
            if length[target] == length[at] + 1:
                link[state] = target
            else:
                clone = len(moves)
                moves.append(dict(moves[target]))
                length.append(length[at] + 1)
                link.append(link[target])
                link[target] = link[state] = clone
                while at >= 0 and moves[at].get(symbol) == target:
                    moves[at][symbol] = clone
                    at = link[at]
        last = state
    return moves


@dataclass
class Model:
    """Transition table over the states of all languages, and what is needed to use it."""

    languages: list[str]
    letters: bytes  # all that occur in letters of the references
    starts: np.ndarray
    phrase_bits: np.ndarray
    table: np.ndarray

    def symbols(self, texts: list[str | None], codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Symbols of all texts in a row with gaps merged, and how many belong to each text."""
        points = np.frombuffer("".join(f" {t or ''}" for t in texts).encode("utf-32-le", "replace"), np.uint32)
        sizes = np.fromiter((len(t or "") + 1 for t in texts), np.int64, len(texts))
        found = codes[np.minimum(points, LETTERS_END - 1)]
        ends = np.cumsum(sizes)
        letter = found[:, 0] != GAP
        keep = letter.copy()
        keep[1:] |= letter[:-1]
        keep[ends[:-1]] = False  # the blank put before each text
        keep[:1] = False
        used = (found != NONE) & keep[:, None]
        kept = np.concatenate(([0], np.cumsum(used.sum(axis=1))))
        return found[used], np.diff(kept[np.concatenate(([0], ends))])

    def phrases(self, symbols: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Number of phrases of each text (row) against each language (column)."""
        blocks = -(-sizes // BLOCK)
        first = np.concatenate(([0], np.cumsum(blocks)))
        at = np.arange(len(symbols)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + np.repeat(first[:-1] * BLOCK, sizes)
        pad = self.table.shape[1] - 1
        grid = np.full(first[-1] * BLOCK, pad, np.uint8)
        grid[at] = symbols
        grid = np.ascontiguousarray(grid.reshape(-1, BLOCK).T)
        flat, width = self.table.ravel(), self.table.shape[1]
        state = np.repeat(self.starts[:, None], first[-1], axis=1)
        count = np.zeros(state.shape, np.int32)
        for column in grid:
            state = flat[state * width + column]
            count += state >> 30
            state &= NEW_PHRASE - 1
        summed = np.concatenate([np.zeros((len(self.starts), 1), np.int64), np.cumsum(count, axis=1)], axis=1)
        return np.diff(summed[:, first], axis=1).T

    def predict(self, texts: list[str | None], codes: np.ndarray) -> tuple[list[str], np.ndarray]:
        symbols, sizes = self.symbols(texts, codes)
        ends = np.concatenate(([0], np.cumsum(sizes)))
        lettered = np.diff(np.concatenate(([0], np.cumsum(symbols != GAP)))[ends]) > 0
        cost = self.phrases(symbols, sizes) * self.phrase_bits
        best = cost.argmin(axis=1)
        apart = cost - cost.min(axis=1, keepdims=True)
        score = np.where(lettered, 1 / np.exp2(-np.minimum(apart, 1000)).sum(axis=1), 0.0)
        return [self.languages[b] if ok else UNDETERMINED for b, ok in zip(best, lettered, strict=True)], score


def train(
    labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
    passages: int = 64, passage_chars: int = 700,
) -> Model:
    """Build the model from rows with a text and a language.

    For each language, ``passages`` rows with the lowest hash of their identifier each
    give one passage of at most ``passage_chars`` characters, from a place in the text that
    another hash picks, so that openings don't stand for whole texts. This bounds the sample, the
    automata and the table, however large ``labelled`` is. Raises ``ValueError`` if no row
    has both a text with a letter and a language.
    """
    start = F.pmod(F.xxhash64(id_col, F.lit("start")), F.greatest(F.length(text_col) - passage_chars, F.lit(0)) + 1) + 1
    rows = labelled.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull()).select(
        F.col(lang_col).alias("lang"), F.xxhash64(id_col).alias("place"), F.substring(F.col(text_col), start.cast("int"), F.lit(passage_chars)).alias("passage")
    )
    place = F.row_number().over(Window.partitionBy("lang").orderBy("place", "passage"))
    sample = rows.withColumn("n", place).where(F.col("n") <= passages).collect()
    by_lang: dict[str, list[str]] = {}
    for row in sorted(sample, key=lambda r: (r["lang"], r["n"])):
        if any(c.isalpha() for c in row["passage"]):
            by_lang.setdefault(row["lang"], []).append(row["passage"])
    if not by_lang:
        raise ValueError("no labelled text to learn from")
    letters = bytes(sorted({b for c in {c for ps in by_lang.values() for p in ps for c in p} if c.isalpha() for b in _letter_bytes(c)}))
    model = Model(list(by_lang), letters, np.zeros(0, np.int64), np.ones(0), np.zeros((0, 0), np.int32))
    codes, other = _letter_codes(letters), len(letters) + 1
    tables, starts, bits = [], [], []
    offset = 0
    for passages_of in by_lang.values():
        reference, _ = model.symbols(["\n".join(passages_of)], codes)
        moves = suffix_automaton(reference)
        restart = np.full(other + 2, offset | NEW_PHRASE, np.int32)
        for symbol, to in moves[0].items():
            restart[symbol] = (to + offset) | NEW_PHRASE
        rows_of = np.tile(restart, (len(moves), 1))
        for state, out in enumerate(moves[1:], 1):
            for symbol, to in out.items():
                rows_of[state, symbol] = to + offset
        rows_of[:, other + 1] = np.arange(offset, offset + len(moves))  # padding changes nothing
        tables.append(rows_of)
        starts.append(offset)
        bits.append(np.log2(len(reference) + 1))
        offset += len(moves)
    return Model(list(by_lang), letters, np.array(starts), np.array(bits), np.concatenate(tables))


def _portions(batches: Iterator[pa.RecordBatch], text_at: int) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in portions of at most ``TEXT_AT_ONCE`` bytes of text, or of a single longer text."""
    for whole in batches:
        ends = np.cumsum(pc.binary_length(whole.column(text_at)).fill_null(0).to_numpy(zero_copy_only=False) + 1)
        first = 0
        while first < whole.num_rows:
            room = TEXT_AT_ONCE + (ends[first - 1] if first else 0)
            last = max(first + 1, int(np.searchsorted(ends, room, "right")))
            yield whole.slice(first, last - first)
            first = last


def identify(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, digest, lang_pred, score`` for each row of ``docs``, from its whole text alone.

    ``score`` is the winner's probability if each language's estimate is taken as a code
    length. A null text, or one without any letter, gives ``und`` with score 0. Equal
    estimates go to the language that sorts first. ``digest`` is ``xxhash64`` of the text.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)
    rows = docs.select(
        F.col(id_col).cast("bigint").alias("doc_id"), F.xxhash64(F.coalesce(F.col(text_col), F.lit(""))).alias("digest"),
        F.col(text_col).alias("text"),
    )

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = _letter_codes(shared.value.letters)
        for batch in _portions(batches, text_at=2):
            langs, score = shared.value.predict(batch["text"].to_pylist(), codes)
            columns = [batch["doc_id"], batch["digest"], pa.array(langs, pa.string()), pa.array(score)]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "digest", "lang_pred", "score"])

    return rows.mapInArrow(work, "doc_id bigint, digest bigint, lang_pred string, score double")


def keep_identified(docs: DataFrame, model: Model, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The rows of ``docs`` whose language can be told, with that language where they name none.

    Rows pass through as they are, so nothing is shuffled. A null text, or one without any
    letter, is dropped; a null or empty ``lang_col`` is filled with the language of the whole
    text; all other columns and values stay.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)
    text_at, lang_at = docs.columns.index(text_col), docs.columns.index(lang_col)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = _letter_codes(shared.value.letters)
        for batch in _portions(batches, text_at):
            found, _ = shared.value.predict(batch.column(text_at).to_pylist(), codes)
            named = batch.column(lang_at).to_pylist()
            columns = list(batch.columns)
            columns[lang_at] = pa.array([name or lang for name, lang in zip(named, found, strict=True)], columns[lang_at].type)
            kept = pa.array([lang != UNDETERMINED for lang in found])
            yield pa.RecordBatch.from_arrays(columns, names=batch.schema.names).filter(kept)

    return docs.mapInArrow(work, docs.schema)
