"""Byte-level BPE: text to token ids and back.

Texts are split into pre-tokens without a regular expression. Each character gets a
class (letter, number, white space, other) and a symbol that also tells what follows
it. A small automaton over these symbols marks where pre-tokens begin. Its transition
functions compose associatively, so stretches of text are folded side by side, a scan
over their functions gives the state at the start of each, and a last sweep marks the
boundaries. The slices between them go through pair merging, cached by content.

The split is that of
``'s|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+``.
"""

from __future__ import annotations

import base64
import heapq
import os
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peerlab.llm.arrays import by_size, text_buffer
from peerlab.llm.sketches import let

#: Code points with the Unicode property White_Space.
WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
LETTER, NUMBER, OTHER, SPACE = range(4)
#: Bytes of text split at a time, and characters in a stretch that is folded on its own.
SLICE = 1 << 18
STRETCH = 128
#: Pre-tokens whose results a worker remembers.
CACHED = 200_000

# States after a character: in letters, numbers or others; a blank that joins what follows; in white
# space; next character begins a pre-token; one or two characters of a contraction to come.
S_LETTER, S_NUMBER, S_OTHER, S_BLANK, S_WHITE, S_END, S_ONE, S_TWO = range(8)
# Symbols: the classes, an apostrophe that can open a contraction of one or two letters, the last blank
# or other white space before text, and other white space. The first character of a text adds FIRST.
Y_SHORT, Y_LONG, Y_BLANK, Y_BREAK, Y_WHITE = 3, 4, 5, 6, 7
FIRST, IDENTITY = 8, 16


def _automaton() -> tuple[np.ndarray, np.ndarray]:
    """Next state, and whether a pre-token begins, by symbol and state."""
    state, begins = np.zeros((17, 8), np.uint8), np.zeros((17, 8), bool)
    joins = {LETTER: (S_LETTER, S_BLANK), NUMBER: (S_NUMBER, S_BLANK), OTHER: (S_OTHER, S_BLANK),
             Y_SHORT: (S_OTHER, S_BLANK), Y_LONG: (S_OTHER, S_BLANK), Y_BLANK: (), Y_BREAK: (), Y_WHITE: (S_WHITE,)}
    leads = {LETTER: S_LETTER, NUMBER: S_NUMBER, OTHER: S_OTHER, Y_SHORT: S_ONE, Y_LONG: S_TWO,
             Y_BLANK: S_BLANK, Y_BREAK: S_END, Y_WHITE: S_WHITE}
    for symbol, lead in leads.items():
        for s in range(8):
            joined = s in joins[symbol]
            begins[symbol, s] = not joined
            state[symbol, s] = S_OTHER if joined and symbol in (Y_SHORT, Y_LONG) else lead
        state[symbol, [S_ONE, S_TWO]] = S_END, S_ONE
        begins[symbol, [S_ONE, S_TWO]] = False
        state[symbol + FIRST], begins[symbol + FIRST] = lead, True
    state[IDENTITY] = np.arange(8)
    return state, begins


_STATE, _BEGINS = _automaton()


@lru_cache(1)
def character_classes() -> np.ndarray:
    """Class of every code point."""
    first = {"L": LETTER, "N": NUMBER}
    table = np.array([first.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)], np.uint8)
    table[WHITE_SPACE] = SPACE
    return table


def _symbols(points: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    n = len(points)
    kind = character_classes()[points]
    opens = np.zeros(n + 2, bool)  # also true where the text has ended
    opens[firsts], opens[n:] = True, True
    after = np.full(n + 2, SPACE, np.uint8)
    after[:n] = kind
    followed = (after[1: n + 1] != SPACE) & ~opens[1: n + 1]
    out = kind.copy()
    white = kind == SPACE
    out[white] = np.where(followed[white], np.where(points[white] == 0x20, Y_BLANK, Y_BREAK), Y_WHITE)
    marks = np.flatnonzero((points == ord("'")) & followed)
    if len(marks):
        one = points[marks + 1]
        two = np.where(opens[marks + 2], 0, points[np.minimum(marks + 2, n - 1)])
        out[marks[np.isin(one, [ord(c) for c in "stmd"])]] = Y_SHORT
        pairs = [(one == ord(a)) & (two == ord(b)) for a, b in ("re", "ve", "ll")]
        out[marks[np.logical_or.reduce(pairs)]] = Y_LONG
    out[firsts] += FIRST
    return out


def pre_token_starts(points: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Where pre-tokens begin in a run of texts; ``firsts`` are the texts' first characters."""
    if not len(points):
        return np.zeros(0, np.int64)
    rows = -(-len(points) // STRETCH)
    symbols = np.full(rows * STRETCH, IDENTITY, np.uint8)
    symbols[: len(points)] = _symbols(points, firsts)
    columns = np.ascontiguousarray(symbols.reshape(rows, STRETCH).T)
    folded = np.tile(np.arange(8, dtype=np.uint8), (rows, 1))
    for column in columns:
        folded = _STATE[column[:, None], folded]
    step = 1  # inclusive scan: each row takes in the composed functions before it
    while step < rows:
        folded[step:] = np.take_along_axis(folded[step:], folded[:-step], axis=1)
        step *= 2
    state = np.concatenate(([S_END], folded[:-1, S_END])).astype(np.uint8)
    begins = np.empty((STRETCH, rows), bool)
    for i, column in enumerate(columns):
        begins[i] = _BEGINS[column, state]
        state = _STATE[column, state]
    return np.flatnonzero(begins.T.ravel()[: len(points)])


def pre_tokens(text: pa.Array) -> Iterator[tuple[list[bytes], np.ndarray]]:
    """Pre-tokens of a column of texts, slice by slice, with the index of each text's first one and the end."""
    data, offsets = text_buffer(text)
    i = 0
    while i < len(offsets) - 1:
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + SLICE, "right")) - 1)
        part, at = data[offsets[i]: offsets[j]], offsets[i: j + 1] - offsets[i]
        raw = part.tobytes()
        points = np.frombuffer(raw.decode().encode("utf-32-le"), "<u4")
        letters = np.flatnonzero((part & 0xC0) != 0x80)
        cuts = np.searchsorted(letters, at)
        starts = pre_token_starts(points, np.unique(cuts[:-1][cuts[:-1] < cuts[1:]]))
        spots = [*letters[starts].tolist(), len(raw)]
        yield [raw[a:b] for a, b in zip(spots, spots[1:])], np.searchsorted(starts, cuts)
        i = j


def read_ranks(path: str) -> bytes:
    """Content of a rank file: a line per token with its bytes in base64 and its id. ``path`` may be its folder."""
    if os.path.isdir(path):
        path = os.path.join(path, "byte_bpe_50k.tiktoken")
    with open(path, "rb") as file:
        return file.read()


@lru_cache(2)
def parse_ranks(content: bytes) -> dict[bytes, int]:
    return {base64.b64decode(a): int(b) for a, b in (line.split() for line in content.splitlines() if line)}


def merge_pairs(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of a pre-token: the adjacent pair of lowest rank, leftmost first, merges until none has a rank."""
    if piece in ranks:
        return [ranks[piece]]
    end = len(piece)
    after, before = list(range(1, end + 1)), list(range(-1, end - 1))
    heap = [(r, i, i + 2) for i in range(end - 1) if (r := ranks.get(piece[i: i + 2])) is not None]
    heapq.heapify(heap)
    while heap:
        _, i, stop = heapq.heappop(heap)
        middle = after[i]
        if middle < 0 or middle >= end or after[middle] != stop:
            continue  # one of the two parts has merged since
        after[i], after[middle] = stop, -1
        if stop < end:
            before[stop] = i
            if (r := ranks.get(piece[i: after[stop]])) is not None:
                heapq.heappush(heap, (r, i, after[stop]))
        if before[i] >= 0 and (r := ranks.get(piece[before[i]: stop])) is not None:
            heapq.heappush(heap, (r, before[i], stop))
    out, i = [], 0
    while i < end:
        out.append(ranks[piece[i: after[i]]])
        i = after[i]
    return out


class _Merged(dict):
    """Packed token ids by pre-token."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks

    def __missing__(self, piece: bytes) -> bytes:
        ids = np.array(merge_pairs(piece, self.ranks), "<u4").tobytes()
        if len(self) >= CACHED:
            self.clear()
        if len(piece) <= 64:
            self[piece] = ids
        return ids


@lru_cache(1)
def _merged(content: bytes) -> _Merged:
    return _Merged(parse_ranks(content))


@lru_cache(1)
def _vocabulary(content: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all tokens in one run, and where each id's begin."""
    tokens = {i: t for t, i in parse_ranks(content).items()}
    ordered = [tokens.get(i, b"") for i in range(max(tokens) + 1)]
    return np.frombuffer(b"".join(ordered), np.uint8), np.cumsum([0, *map(len, ordered)])


def _encoded(batches: Iterator[pa.RecordBatch], ranks: bytes) -> Iterator[pa.RecordBatch]:
    merged = _merged(ranks)
    for batch in by_size(batches, "text"):
        packed = []
        for pieces, first in pre_tokens(batch.column("text")):
            ids = list(map(merged.__getitem__, pieces))
            packed += [b"".join(ids[a:b]) for a, b in zip(first, first[1:])]
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array([len(p) // 4 for p in packed], pa.int64()), pa.array(packed, pa.binary())],
            names=["id", "n_tokens", "tokens"])


def _decoded(batches: Iterator[pa.RecordBatch], ranks: bytes) -> Iterator[pa.RecordBatch]:
    vocabulary, offsets = _vocabulary(ranks)
    for batch in by_size(batches, "tokens"):
        texts = []
        for tokens in batch.column("tokens"):
            ids = np.frombuffer(tokens.as_py() or b"", "<u4")
            sizes = offsets[ids + 1] - offsets[ids]
            shift = offsets[ids] - np.cumsum(sizes) + sizes
            texts.append(vocabulary[np.repeat(shift, sizes) + np.arange(sizes.sum())].tobytes())
        yield batch.append_column("decoded", pa.array(texts, pa.binary()))


_ENCODED = "id long, n_tokens long, tokens binary"


def _texts(documents: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))


def encode(documents: DataFrame, ranks: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every text: ``(<id_col>, n_tokens, tokens)``.

    ``tokens`` has each id in four bytes, the lowest first; ``token_ids`` makes an array
    of it and ``decode`` the text. ``ranks`` is the content of a rank file. Strings that look
    like special tokens are ordinary text. Null and empty texts have no tokens. Repeated
    rows are encoded each; other columns of the input are not read.
    """
    return (_texts(documents, id_col, text_col).mapInArrow(lambda batches: _encoded(batches, ranks), _ENCODED)
            .withColumnRenamed("id", id_col))


def decode(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """Add ``decoded``, the bytes behind ``tokens``: each id is looked up by its offset in the vocabulary."""
    schema = encoded.withColumn("decoded", F.lit(b"")).schema
    return encoded.mapInArrow(lambda batches: _decoded(batches, ranks), schema)


def encode_and_decode(documents: DataFrame, ranks: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``decode`` of ``encode``, both in the same Python worker, which halves the workers that a task needs."""
    return (_texts(documents, id_col, text_col)
            .mapInArrow(lambda batches: _decoded(_encoded(batches, ranks), ranks), f"{_ENCODED}, decoded binary")
            .withColumnRenamed("id", id_col))


def token_ids(tokens: Column) -> Column:
    """Packed tokens as an array of ids."""
    def ids(digits: Column) -> Column:
        def one(i: Column) -> Column:
            return F.conv(F.concat(*(F.substring(digits, i * 8 + 7 - 2 * k, F.lit(2)) for k in range(4))), 16, 10).cast("int")

        return F.when(F.length(digits) > 0, F.transform(F.sequence(F.lit(0), (F.length(digits) / 8 - 1).cast("int")), one)
                      ).otherwise(F.array().cast("array<int>"))

    return let(F.hex(tokens), ids)
