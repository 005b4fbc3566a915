"""Byte strings repeated across documents, found in run-length Burrows-Wheeler indexes.

Every window of ``window`` bytes has an anchor: the piece of a third of its length with
the smallest hash. Equal windows have equal anchors. Anchors that only one document
has are dropped, and with them nearly all text that occurs once. Runs of windows under
the other anchors are sent, as stretches of text, to the part that holds their anchor.
So every part is a small, very repetitive corpus, in which all equal windows meet.

There, the distinct stretches are indexed. The Burrows-Wheeler transform, sorted by
contexts of ``window`` bytes, is kept as runs of equal letters. Where the context
changes, a sample names the earliest document of the new one. All stretches are then
streamed through the index backwards: the interval of rows that match the last bytes
read is narrowed until it covers a whole window, and moves on by one byte a step. The
sample at its start tells whether an earlier document has the window.

A shard of documents sends each distinct stretch once. Whole copies of earlier texts lose all
their bytes, so they are told apart by their digests and send nothing.
"""

from __future__ import annotations

from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from peerlab.llm.arrays import _BYTE, text_buffer, whole_keys, window_hashes

#: Bytes of text in a shard, and of stretches indexed together.
SHARD_BYTES = 12 << 20
INDEX_BYTES = 1 << 20
#: Occurrences of an anchor above which its windows are dealt by their own hash, each on its own.
COMMON = 100_000
#: Most windows in a stretch; longer runs are sent as several.
STRETCH = 1 << 10
_STEP = 1 << 16
#: Bits of an anchor's hash that are not sent; anchors alike in the others count as one.
SHORTENED = np.uint64(16)
_LAST = np.iinfo(np.int64).max


def _stretches(data: np.ndarray, offsets: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, number of windows and anchor of each run of windows with one anchor, within one document."""
    piece = max(1, window // 3)
    reach = window - piece + 1
    starts, anchors = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    total = len(data) - window + 1
    for lo in range(0, max(total, 0), _STEP):
        hi = min(lo + _STEP, total)
        low, _ = window_hashes(_BYTE[data[lo: hi + window - 1]], np.zeros(1, np.int64), piece)
        covered = 1
        while covered < reach:  # the least hash of ever longer runs of pieces
            shift = min(covered, reach - covered)
            low = np.minimum(low[:-shift], low[shift:])
            covered += shift
        new = np.flatnonzero(np.concatenate(([True], low[1:] != low[:-1])))
        starts.append(new + lo)
        anchors.append(low[new])
    start, anchor = np.concatenate(starts), np.concatenate(anchors)
    # Windows may not cross the end of their document: cut there, and leave out those that do.
    ends = offsets[1:]
    cut = np.zeros(max(total, 0), bool)
    for places in (start, offsets[:-1], np.maximum(ends - window + 1, offsets[:-1])):
        cut[places[places < total]] = True
    cut[::STRETCH] = True
    at = np.flatnonzero(cut)
    if not len(at):
        return at, at, anchor
    anchor = anchor[np.searchsorted(start, at, "right") - 1]
    count = np.diff(np.append(at, total))
    inside = at + window <= ends[np.searchsorted(ends, at, "right")]
    return at[inside], count[inside], anchor[inside]


def _in_order(table: pa.Table) -> tuple[pa.Table, np.ndarray, np.ndarray, np.ndarray]:
    """The shard's rows by id, with their ids, bytes and offsets; the order is the same each time."""
    table = table.sort_by([("id", "ascending"), ("text", "ascending")])
    ids = table.column("id").combine_chunks().fill_null(_LAST).to_numpy(zero_copy_only=False)
    return table, ids, *text_buffer(table.column("text"))


def _owner(ids: np.ndarray, offsets: np.ndarray, at: np.ndarray) -> np.ndarray:
    return ids[np.searchsorted(offsets, at, "right") - 1]


def _digests(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Two 64-bit numbers for each text; the second is never 0."""
    raw = memoryview(np.ascontiguousarray(data))
    found = np.frombuffer(b"".join(blake2b(raw[lo:hi], digest_size=16).digest() for lo, hi in zip(offsets, offsets[1:])), "<i8")
    return found.reshape(-1, 2) | np.array([0, 1])


def _anchors(window: int):
    """Each anchor of a shard once: how often it occurs, and whether in several documents.

    Then each text once, under its digest: ``second`` is 0 for anchors, ``first`` the smallest id with the text.
    """

    def run(table: pa.Table) -> pa.Table:
        shard = table.column("shard")[0].as_py()
        _, ids, data, offsets = _in_order(table)
        at, _, anchor = _stretches(data, offsets, window)
        anchor >>= SHORTENED
        order = np.argsort(anchor, kind="stable")
        ranked, owner = anchor[order], _owner(ids, offsets, at[order])
        begin = np.flatnonzero(np.concatenate(([True], ranked[1:] != ranked[:-1]))) if len(at) else np.zeros(0, np.int64)
        end = np.append(begin, len(at))[1:]
        texts, where = np.unique(_digests(data, offsets), axis=0, return_index=True)
        none = np.zeros(len(begin), np.int64)
        return pa.table({"anchor": np.append(ranked[begin].view(np.int64), texts[:, 0]), "second": np.append(none, texts[:, 1]),
                         "shard": np.full(len(begin) + len(texts), shard), "n": np.append(end - begin, np.zeros(len(texts), np.int64)),
                         "several": np.append(owner[begin] != owner[end - 1], np.ones(len(texts), bool)), "first": np.append(none, ids[where])})

    return run


def _shared(anchors: DataFrame) -> DataFrame:
    """Anchors that several documents have, and texts with the smallest id that has them, for each shard with them."""
    same = Window.partitionBy("anchor", "second")
    return (anchors.withColumn("shared", F.max("several").over(same) | (F.min("shard").over(same) != F.max("shard").over(same)))
            .withColumn("common", F.sum("n").over(same) > COMMON).withColumn("first", F.min("first").over(same))
            .where("shared").select("shard", "anchor", "second", "common", "first"))


def _earliest_with(texts: pa.Table, digests: np.ndarray) -> np.ndarray:
    """The smallest id that has each text."""
    first = dict(zip(zip(texts.column("anchor").to_pylist(), texts.column("second").to_pylist()), texts.column("first").to_pylist()))
    return np.array([first[one, two] for one, two in digests.tolist()], np.int64)


def _sent(window: int):
    """Distinct stretches under shared anchors, with their places in the shard and the ids that have them.

    ``first`` is the smallest of these ids, and ``more`` what the largest has above it. A copy of an
    earlier text is sent as an empty stretch, with ``more`` as its number of windows.
    """

    def run(table: pa.Table, shared: pa.Table) -> pa.Table:
        if not table.num_rows:
            return _SENT.empty_table()
        shard = table.column("shard")[0].as_py()
        _, ids, data, offsets = _in_order(table)
        is_text = pc.not_equal(shared.column("second"), 0)
        earliest, size = _earliest_with(shared.filter(is_text), _digests(data, offsets)), np.diff(offsets)
        copies = (earliest < ids) & (size >= window)
        whole = pa.table([offsets[:-1][copies], np.full(copies.sum(), shard), [b""] * copies.sum(),
                          [p.tobytes() for p in offsets[:-1][copies].astype("<u4")], earliest[copies], size[copies] - window + 1], schema=_SENT)
        shared = shared.filter(pc.invert(is_text))
        at, count, anchor = _stretches(data, offsets, window)
        own = ~_owner(copies, offsets, at)
        at, count, anchor = at[own], count[own], anchor[own]
        if not len(at) or not shared.num_rows:
            return whole
        wanted = shared.column("anchor").to_numpy().view(np.uint64)
        order = np.argsort(wanted)
        wanted, common = wanted[order], shared.column("common").to_numpy(zero_copy_only=False)[order]
        found = np.minimum(np.searchsorted(wanted, anchor >> SHORTENED), len(wanted) - 1)
        chosen = wanted[found] == anchor >> SHORTENED
        at, count, key, single = at[chosen], count[chosen], anchor[chosen], common[found[chosen]]
        if single.any():
            _, each = _spread(at[single], count[single])
            hashes = np.concatenate([window_hashes(_BYTE[data[a: a + n + window - 1]], np.zeros(1, np.int64), window)[0]
                                     for a, n in zip(at[single], count[single])])
            at, count = np.append(at[~single], each), np.append(count[~single], np.ones(len(each), np.int64))
            key = np.append(key[~single], hashes)
            order = np.argsort(at)
            at, count, key = at[order], count[order], key[order]
        raw, places = data.tobytes(), {}
        for a, n, k in zip(at.tolist(), count.tolist(), (key >> np.uint64(32)).astype(np.int64).tolist()):
            places.setdefault((k, raw[a: a + n + window - 1]), []).append(a)
        first = _owner(ids, offsets, np.array([p[0] for p in places.values()], np.int64))
        last = _owner(ids, offsets, np.array([p[-1] for p in places.values()], np.int64))
        parts = pa.table([[k for k, _ in places], np.full(len(places), shard), [t for _, t in places],
                          [np.array(p, "<u4").tobytes() for p in places.values()], first, last - first], schema=_SENT)
        return pa.concat_tables([whole, parts])

    return run


_SENT = pa.schema([("key", pa.int64()), ("shard", pa.int64()), ("stretch", pa.binary()), ("places", pa.binary()),
                   ("first", pa.int64()), ("more", pa.int64())])


def _order(high: np.ndarray, low: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions sorted by two small numbers each, and where in that order the numbers change."""
    both = (high << int(low.max()).bit_length()) | low
    place = len(both).bit_length()
    if int(both.max()).bit_length() + place < 64:  # sorting numbers that end in their position is several times faster
        ranked = np.sort(both << place | np.arange(len(both)))
        order = ranked & ((1 << place) - 1)
        ranked >>= place
    else:
        order = np.argsort(both)
        ranked = both[order]
    return order, np.flatnonzero(np.concatenate(([True], ranked[1:] != ranked[:-1])))


def _contexts(text: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions sorted by the ``window`` letters that follow, and where in that order these letters change."""
    size, rank = 1, text
    while True:
        step = min(size, window - size)
        following = np.zeros_like(rank)
        following[:-step or None] = rank[step:]
        order, begin = _order(rank, following)
        size += step
        if size == window:
            return order, begin
        rank = np.empty_like(rank)
        rank[order] = np.repeat(np.arange(1, len(begin) + 1), np.diff(np.append(begin, len(rank))))


class RunIndex:
    """Burrows-Wheeler transform of stretches of text, as runs, with the earliest document of each context.

    ``stretches`` are distinct and at least ``window`` bytes long; ``owners`` has a document for each.
    """

    def __init__(self, stretches: list[bytes], owners: np.ndarray, window: int) -> None:
        self.window = window
        self.sizes = np.array([len(s) for s in stretches])
        self.ends = np.cumsum(self.sizes + 1) - 1  # a separator follows each stretch
        self.text = np.frombuffer(b"\0".join(stretches) + b"\0", np.uint8).astype(np.int64) + 1
        self.text[self.ends] = 0
        self.n = len(self.text)
        order, self.first = _contexts(self.text, window)
        self.context = np.repeat(np.arange(len(self.first)), np.diff(np.append(self.first, self.n)))
        self.earliest = np.minimum.reduceat(np.repeat(owners, self.sizes + 1)[order], self.first)
        row = np.empty(self.n, np.int64)
        row[order] = np.arange(self.n)
        self.entries = row[self.ends - window]  # row of each stretch's last window
        before = self.text[order - 1]
        run = np.flatnonzero(np.concatenate(([True], before[1:] != before[:-1])))
        letter, length = before[run], np.diff(np.append(run, self.n))
        by_letter = np.argsort(letter, kind="stable")
        self.letter, self.run, self.length = letter[by_letter], run[by_letter], length[by_letter]
        self.keys = self.letter * (self.n + 1) + self.run
        self.rows = np.concatenate(([0], np.cumsum(self.length)[:-1]))
        self.letters = np.concatenate(([0], np.cumsum(np.bincount(self.text, minlength=257))))

    def _step(self, letter: np.ndarray, row: np.ndarray) -> np.ndarray:
        """Rows that start with ``letter`` and go on as one of the rows before ``row``, as a row number."""
        at = np.searchsorted(self.keys, letter * (self.n + 1) + row) - 1
        inside = (at >= 0) & (self.letter[at] == letter)
        return np.where(inside, self.rows[at] + np.minimum(row - self.run[at], self.length[at]), self.letters[letter])

    def earliest_owners(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Stretch, window number in it and earliest document, for every window of every stretch."""
        order = np.argsort(-self.sizes, kind="stable")
        last = self.sizes[order] - self.window
        ends, row = self.ends[order], self.entries[order]
        found = np.zeros(self.n, np.int64)
        for back in range(int(last[0]) + 1):
            going = int(np.searchsorted(-last, -back, "right"))
            at = ends[:going] - self.window - back
            if back:
                # One byte more matches somewhere among the rows of one context: go on from its first row.
                row = self._step(self.text[at], self.first[self.context[row[:going]]])
            found[at] = self.earliest[self.context[row[:going]]]
        count = self.sizes - self.window + 1
        stretch, at = _spread(self.ends - self.sizes, count)
        return stretch, at - np.repeat(self.ends - self.sizes, count), found[at]


def _repeats(rows: pa.Table, window: int) -> pa.RecordBatch:
    """Runs of windows in each shard's stretches that an earlier document than the shard's last one has."""
    stretches: dict[bytes, int] = {}
    which = np.array([stretches.setdefault(s, len(stretches)) for s in rows.column("stretch").to_pylist()])
    owners = np.full(len(stretches), _LAST)
    np.minimum.at(owners, which, rows.column("first").to_numpy())
    stretch, start, earliest = RunIndex(list(stretches), owners, window).earliest_owners()
    begin = np.flatnonzero(np.concatenate(([True], (stretch[1:] != stretch[:-1]) | (earliest[1:] != earliest[:-1]))))
    count = np.diff(np.append(begin, len(start)))
    stretch, start, earliest = stretch[begin], start[begin], earliest[begin]
    first = np.searchsorted(stretch, np.arange(len(stretches) + 1))
    row, run = _spread(first[which], np.diff(first)[which])
    later = earliest[run] < (rows.column("first").to_numpy() + rows.column("more").to_numpy())[row]
    row, run = row[later], run[later]
    sent = rows.select(["shard", "places"]).take(row).combine_chunks()
    return pa.RecordBatch.from_arrays([*(pa.concat_arrays(c.chunks) if c.num_chunks else pa.array([], c.type) for c in sent.columns),
                                       pa.array(start[run]), pa.array(count[run]), pa.array(earliest[run])], names=_MARKS)


_MARKS = ["shard", "places", "start", "count", "first"]


def _spread(begin: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For ranges of ``count`` numbers from ``begin``: the range each number belongs to, and the number."""
    owner = np.repeat(np.arange(len(count)), count)
    return owner, np.arange(len(owner)) + np.repeat(begin - np.concatenate(([0], np.cumsum(count)[:-1])), count)


def _indexed(window: int):
    def run(batches):
        for rows in whole_keys(batches, "key", "stretch", INDEX_BYTES):
            whole = pc.equal(pc.binary_length(rows.column("stretch")), 0)
            copies, parts = rows.filter(whole), rows.filter(pc.invert(whole))
            yield from (copies.select(["shard", "places", "first", "more"]).rename_columns(["shard", "places", "first", "count"])
                        .append_column("start", pa.array(np.zeros(len(copies), np.int64))).select(_MARKS).to_batches())
            if len(parts):
                yield _repeats(parts, window)

    return run


def _remove(window: int):
    """Rows with the bytes that stay once all marked windows are taken out."""

    def run(table: pa.Table, marks: pa.Table) -> pa.Table:
        if not table.num_rows:
            return _RESULT.empty_table()
        table, ids, data, offsets = _in_order(table)
        places = marks.column("places").to_pylist()
        mark = np.repeat(np.arange(len(places)), [len(p) // 4 for p in places])
        at = np.frombuffer(b"".join(places), "<u4").astype(np.int64)
        later = _owner(ids, offsets, at) > marks.column("first").to_numpy()[mark]
        at, mark = at[later] + marks.column("start").to_numpy()[mark[later]], mark[later]
        edge = np.zeros(len(data) + 1, np.int32)
        np.add.at(edge, at, 1)
        end = at + marks.column("count").to_numpy()[mark] + window - 1
        np.add.at(edge, end[~np.isin(end, offsets)], -1)  # at the end of a document nothing is left to close
        removed, spans, kept = [], [], []
        for lo, hi in zip(offsets, offsets[1:]):
            own = np.cumsum(edge[lo:hi]) > 0  # no marked window crosses documents
            removed.append(int(own.sum()))
            spans.append(int(own[:1].sum() + (own[1:] & ~own[:-1]).sum()))
            kept.append(data[lo:hi][~own].tobytes())
        return pa.table([table.column("id"), np.diff(offsets), removed, spans, kept], schema=_RESULT)

    return run


_RESULT = pa.schema([("id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())])


def remove_repeated_bytes(documents: DataFrame, window: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Take byte strings out of every document that has them from a document with a smaller id.

    Texts are compared as UTF-8 bytes. A byte goes if some string of ``window`` bytes that covers it
    also occurs in a document with a smaller id. All strings are judged on the input, and none crosses
    documents. Returns ``(<id_col>, n_bytes, n_removed, n_spans, kept)`` per row; ``n_spans`` counts the
    maximal runs of removed bytes, and ``kept`` is binary, as a cut may fall inside a character.

    Null and empty texts have no bytes. Rows without an id come after all others and lose nothing to each
    other, nor do rows that repeat an id. Other columns are not read.
    """
    docs = documents.select(F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    size = docs.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    dealt = docs.withColumn("shard", F.pmod(F.xxhash64("id", "text"), F.lit(size // SHARD_BYTES + 1)))
    shards = dealt.groupBy("shard")
    shared = _shared(shards.applyInArrow(_anchors(window), "anchor long, second long, shard long, n long, several boolean, first long"))
    sent = shards.cogroup(shared.groupBy("shard")).applyInArrow(
        _sent(window), "key long, shard long, stretch binary, places binary, first long, more long")
    marks = (sent.repartition("key").sortWithinPartitions("key")
             .mapInArrow(_indexed(window), "shard long, places binary, start long, count long, first long"))
    return (shards.cogroup(marks.groupBy("shard"))
            .applyInArrow(_remove(window), "id long, n_bytes long, n_removed long, n_spans long, kept binary")
            .withColumnRenamed("id", id_col))
