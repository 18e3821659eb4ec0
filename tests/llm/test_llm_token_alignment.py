"""Token alignment against a plain merge of the tokenizers' own output."""

import os
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from crowdpulse.llm import token_alignment

FOLDER = os.environ["TOKENIZER_DIR"]
BYTE_FILE, PIECE_FILE = (os.path.join(FOLDER, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
# Made up: repeated and empty texts, control strings, scripts without tokens, long runs.
TEXTS = [
    "The quick brown fox, the quick dog.", "The quick brown fox, the quick dog.", "", None, "▁ is a space to one of them",
    "</s> <|endoftext|> <s>", "中国 naïve 😀 한국어 \u0301\n\n\t x", " " * 500 + "x", "a" * 3000, "Donaudampfschifffahrt" * 40,
    "l'été 1234567 -- ==== \\ {x}", "\x00\r\n  ", " \n" * 60_000 + "x", "ab c " * 2000,
]


@pytest.fixture(scope="module")
def tokenizers():
    byte = Tokenizer.from_file(BYTE_FILE)
    byte.encode_special_tokens = True
    return byte, SentencePieceProcessor(model_file=PIECE_FILE)


def token_bytes(piece, library):
    i = library.piece_to_id(piece)
    return bytes([int(piece[1:-1], 16)]) if library.is_byte(i) else piece.replace("▁", " ").encode()


def groups_of(text, byte, library):
    """Token ids between common ends, found with sets of ends."""
    if not text or "▁" in text:
        return []
    tables = []
    characters = token_alignment.byte_of_character()
    found = byte.encode(" " + text, add_special_tokens=False)
    for ids, sizes in (
        (found.ids, [len(bytes(characters[c] for c in token)) for token in found.tokens]),
        (library.encode(text), [len(token_bytes(library.id_to_piece(i), library)) for i in library.encode(text)]),
    ):
        tables.append((ids, np.cumsum(sizes).tolist()))
    (a_ids, a_ends), (b_ids, b_ends) = tables
    assert a_ends[-1] == b_ends[-1] == len(text.encode()) + 1
    common = sorted(set(a_ends) & set(b_ends))
    place = {end: i for i, end in enumerate(common)}
    groups = [([], []) for _ in common]
    for side, (ids, ends) in enumerate(((a_ids, a_ends), (b_ids, b_ends))):
        at = 0
        for i, end in zip(ids, ends, strict=True):
            groups[at][side].append(i)
            if end in place:
                at += 1
    return groups


def expected_rows(texts, byte, library):
    told = [groups_of(t, byte, library) for t in texts]
    links = [Counter((a, b) for g in groups for a in g[0] for b in g[1]) for groups in told]
    count = Counter(pair for found in links for pair in found)
    most = Counter()
    for (a, _), n in count.items():
        most[a] = max(most[a], n)
    rows = []
    for i, (groups, found) in enumerate(zip(told, links, strict=True)):
        written = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        rows.append((
            i, sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), found.total(), written,
            sum(n for (a, b), n in found.items() if count[a, b] == most[a]), sum(n * count[pair] for pair, n in found.items()),
        ))
    return rows


@pytest.mark.parametrize("limits", [{}, {"TOKENS_AT_ONCE": 50, "PAIRS_IN_BLOCK": 20}])
def test_documents_and_counts(spark, monkeypatch, tokenizers, limits):
    for name, value in limits.items():
        monkeypatch.setattr(token_alignment, name, value)
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(TEXTS)], "doc_id bigint, text string, block string, pairs int")
    found = token_alignment.weigh_links(token_alignment.align(docs.repartition(3), BYTE_FILE, PIECE_FILE))
    assert found.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "n_best", "count_sum"]
    assert sorted(map(tuple, found.collect())) == expected_rows(TEXTS, *tokenizers)


def test_many_lanes_and_wide_groups_change_nothing(monkeypatch):
    texts = [t for t in TEXTS if t and "▁" not in t]
    byte, piece = token_alignment.ByteTokenizer(BYTE_FILE), token_alignment.piece_codec(PIECE_FILE)
    a = [byte.encode(" " + t) for t in texts]
    b = [np.frombuffer(piece.encode(t), "<u4").astype(np.int64) for t in texts]
    aligned = lambda: [
        (*row[:5], row[5].tolist(), row[6].tolist())
        for row in token_alignment.align_batch(a, b, byte.length, np.array([len(s) for s in piece.surface]))
    ]
    plain = aligned()
    monkeypatch.setattr(token_alignment, "LANE", 7)
    monkeypatch.setattr(token_alignment, "WIDE_GROUP", 2)
    assert aligned() == plain


def test_long_blank_text(tokenizers):
    text = " a" + " \n" * 400_000 + "x"
    assert token_alignment.ByteTokenizer(BYTE_FILE).encode(text).tolist() == tokenizers[0].encode(text, add_special_tokens=False).ids


def test_lockstep_without_common_ends():
    """Two rows of tokens that are out of step until the last byte form one group."""
    a = np.array([1, *[2] * 999, 1])
    b = np.full(1000, 2)
    groups = token_alignment.merge_in_lockstep(np.cumsum(a), np.cumsum(b), np.array([0]))
    assert groups.T.tolist() == [[0, 1001, 0, 1000]]
    keys, times = token_alignment.count_links(groups, a, b, np.array([0]))
    assert [(int(k) >> 20, int(k) & 0xFFFFF, int(n)) for k, n in zip(keys, times)] == [(1, 2, 2000), (2, 2, 999_000)]


def test_empty_table_and_missing_identifiers(spark):
    docs = spark.createDataFrame([(None, "a b"), (None, None)], "doc_id bigint, text string")
    weighed = lambda rows: token_alignment.weigh_links(token_alignment.align(rows, BYTE_FILE, PIECE_FILE))
    assert sorted(r["n_links"] for r in weighed(docs).collect()) == [0, 2]
    assert weighed(docs.limit(0)).count() == 0
