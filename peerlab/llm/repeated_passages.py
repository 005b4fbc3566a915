"""Repeated passages: fixed-block anchors, probed by every rolling window.

Of a passage of ``window`` words, at least one block of ``window // 2`` words lies on
the block grid of its document. So the grid blocks of all documents are the index,
and every rolling window of that length, in every document, is a probe. Where a
probe meets a block of another place, the passage windows around it are extended:
their full hashes are compared, and each run of matching windows is a maximal repeat.

Documents are dealt into shards. A shard sends each distinct hash once, sorted and
packed, however many of its documents share a passage. So a passage that very many
documents have costs one entry per shard, and the exchange is a few bytes per word.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerlab.llm.arrays import pack, text_buffer, unpack, window_hashes, word_hashes, word_spans

#: Bytes of text in a shard, and bytes of text whose hashes meet in one task.
SHARD_BYTES = 8 << 20
PART_BYTES = 24 << 20
#: Bits kept of a block's hash; the extension compares 64 bits.
ANCHOR_SHIFT = np.uint64(16)
_LAST = np.iinfo(np.int64).max


class _Shard:
    """Words of the documents of one shard, as hashes."""

    def __init__(self, table: pa.Table, window: int) -> None:
        ids = table.column("id").combine_chunks()
        self.ids = ids.fill_null(_LAST).to_numpy(zero_copy_only=False)
        self.data, offsets = text_buffer(table.column("text"))
        self.starts, self.ends, self.first = word_spans(self.data, offsets)
        self.words = word_hashes(self.data, self.starts, self.ends)
        self.window, self.block = window, window // 2

    def blocks(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Shortened hash of each rolling block, whether it lies in one document, and on that document's grid."""
        hashes, inside = window_hashes(self.words, self.first, self.block)
        at = np.arange(len(self.words)) - np.repeat(self.first[:-1], np.diff(self.first))
        return hashes >> ANCHOR_SHIFT, inside, inside & (at[: len(inside)] % self.block == 0)

    def passages(self, anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, hash and document of each passage window that contains an anchor."""
        hashes, inside = window_hashes(self.words, self.first, self.window)
        blocks, _, _ = self.blocks()
        hits = np.concatenate(([0], np.cumsum(np.isin(blocks, anchors))))
        n = len(hashes)
        reach = self.window - self.block + 1
        at = np.flatnonzero(inside & (hits[reach: reach + n] > hits[:n]))
        owner = self.ids[np.searchsorted(self.first, at, "right") - 1]
        return at, hashes[at], owner


def _parts(hashes: np.ndarray, count: int) -> np.ndarray:
    """Position where each of ``count`` equal ranges of sorted 64-bit hashes begins, and the end."""
    bounds = [i * ((1 << 64) // count) for i in range(1, count)]
    return np.concatenate(([0], np.searchsorted(hashes, np.array(bounds, np.uint64)), [len(hashes)])).astype(np.int64)


def _send(shard: int, hashes: np.ndarray, values: np.ndarray, parts: int, schema: pa.Schema) -> pa.Table:
    """Sorted distinct hashes and a value for each, packed by the part of the hash range that gets them."""
    cuts = _parts(hashes, parts)
    rows = [(p, shard, int(hi - lo), pack(np.diff(hashes[lo:hi], prepend=np.uint64(0))), pack(values[lo:hi]))
            for p, (lo, hi) in enumerate(zip(cuts, cuts[1:])) if hi > lo]
    return pa.table([list(c) for c in zip(*rows)] if rows else [[]] * 5, schema=schema)


def _received(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, value and sending shard of all packed entries, sorted by hash."""
    rows = list(zip(*(table.column(c).to_pylist() for c in ("shard", "n", "hashes", "extra"))))
    hashes = np.concatenate([np.cumsum(unpack(h, n), dtype=np.uint64) for _, n, h, _ in rows])
    values = np.concatenate([unpack(v, n) for _, n, _, v in rows])
    shards = np.repeat([r[0] for r in rows], [r[1] for r in rows])
    order = np.argsort(hashes, kind="stable")
    return hashes[order], values[order], shards[order]


PACKED = "part int, shard long, n long, hashes binary, extra binary"
_PACKED = pa.schema([("part", pa.int32()), ("shard", pa.int64()), ("n", pa.int64()),
                     ("hashes", pa.binary()), ("extra", pa.binary())])


def _answers(hashes: np.ndarray, shards: np.ndarray, kind: int) -> pa.Table:
    """Hashes to send back to their shards, as packed rows with ``kind`` in the place of the part."""
    order = np.argsort(shards, kind="stable")
    hashes, shards = hashes[order], shards[order]
    cuts = np.flatnonzero(np.concatenate(([True], shards[1:] != shards[:-1], [True]))) if len(shards) else [0]
    rows = [(kind, int(shards[lo]), int(hi - lo), pack(np.diff(hashes[lo:hi], prepend=np.uint64(0))), b"")
            for lo, hi in zip(cuts, cuts[1:])]
    return pa.table([list(c) for c in zip(*rows)] if rows else [[]] * 5, schema=_PACKED)


def _answered(table: pa.Table, kind: int) -> np.ndarray:
    """Hashes of the answers of one kind."""
    rows = zip(*(table.column(c).to_pylist() for c in ("part", "n", "hashes")))
    found = [np.cumsum(unpack(h, n), dtype=np.uint64) for k, n, h in rows if k == kind]
    return np.sort(np.concatenate(found)) if found else np.zeros(0, np.uint64)


ANCHOR, EARLIER = 0, 1


def _probe(window: int, parts: int) -> Callable[[pa.Table], pa.Table]:
    """Every rolling block of a shard once, with 1 if on a grid plus 2 if it occurs again in the shard."""

    def run(table: pa.Table) -> pa.Table:
        blocks, inside, grid = _Shard(table, window).blocks()
        order = np.argsort(blocks[inside], kind="stable")
        ranked, on_grid = blocks[inside][order], grid[inside][order]
        begin = np.flatnonzero(np.concatenate(([True], ranked[1:] != ranked[:-1]))) if len(ranked) else np.zeros(0, int)
        flags = np.zeros(0, np.uint64)
        if len(begin):
            flags = np.logical_or.reduceat(on_grid, begin) + 2 * (np.diff(np.append(begin, len(ranked))) > 1)
        # Hashes are spread over 64 bits again, so that equal ranges hold equal shares.
        return _send(table.column("shard")[0].as_py(), ranked[begin] << ANCHOR_SHIFT, flags, parts, _PACKED)

    return run


def _runs(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    begin = np.flatnonzero(np.concatenate(([True], hashes[1:] != hashes[:-1])))
    return begin, np.diff(np.append(begin, len(hashes)))


def _meet(table: pa.Table) -> pa.Table:
    """Blocks that are in the index and occur more than once, for every shard that has them."""
    hashes, flags, shards = _received(table)
    begin, count = _runs(hashes)
    indexed = np.bitwise_or.reduceat(flags, begin)
    alive = np.repeat(((indexed & 1) > 0) & ((count > 1) | (indexed > 1)), count)
    return _answers(hashes[alive], shards[alive], ANCHOR)


def _extend(window: int, parts: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Passage windows around the anchors of a shard, each with the smallest document id that has it."""

    def run(table: pa.Table, answers: pa.Table) -> pa.Table:
        if not table.num_rows:
            return _PACKED.empty_table()
        _, hashes, owner = _Shard(table, window).passages(_answered(answers, ANCHOR) >> ANCHOR_SHIFT)
        order = np.lexsort((owner, hashes))
        hashes, owner = hashes[order], owner[order]
        first = _runs(hashes)[0] if len(hashes) else np.zeros(0, int)
        return _send(table.column("shard")[0].as_py(), hashes[first], owner[first].view(np.uint64), parts, _PACKED)

    return run


def _earliest(table: pa.Table) -> pa.Table:
    """For every shard the passage windows that another shard has in a document with a smaller id."""
    hashes, owners, shards = _received(table)
    owners = owners.view(np.int64)
    begin, count = _runs(hashes)
    later = owners > np.repeat(np.minimum.reduceat(owners, begin), count)
    return _answers(hashes[later], shards[later], EARLIER)


def _remove(window: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Rows with the words that stay once all windows found in earlier documents are taken out."""

    def run(table: pa.Table, answers: pa.Table) -> pa.Table:
        if not table.num_rows:
            return _RESULT.empty_table()
        shard = _Shard(table, window)
        at, hashes, owner = shard.passages(_answered(answers, ANCHOR) >> ANCHOR_SHIFT)
        drop = np.isin(hashes, _answered(answers, EARLIER))
        if len(at):
            order = np.lexsort((owner, hashes))
            begin, count = _runs(hashes[order])
            drop[order] |= owner[order] > np.repeat(owner[order][begin], count)
        edge = np.zeros(len(shard.words) + window + 1, np.int64)
        np.add.at(edge, at[drop], 1)
        np.add.at(edge, at[drop] + window, -1)
        gone = np.cumsum(edge)[: len(shard.words)] > 0
        raw, texts, spans, removed = shard.data.tobytes(), [], [], []
        for lo, hi in zip(shard.first, shard.first[1:]):
            own = gone[lo:hi]
            turns = np.flatnonzero(np.diff(np.concatenate(([False], own, [False])).astype(np.int8)))
            spans.append([{"start": int(a), "length": int(b - a)} for a, b in zip(turns[::2], turns[1::2])])
            removed.append(int(own.sum()))
            kept = np.flatnonzero(~own) + lo
            texts.append(b" ".join([raw[s:e] for s, e in zip(shard.starts[kept], shard.ends[kept])]).decode())
        return pa.table([table.column("id"), pa.array(np.diff(shard.first)), removed, texts, spans], schema=_RESULT)

    return run


_RESULT = pa.schema([("id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept_text", pa.string()),
                     ("removed", pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())])))])


def remove_repeated_passages(documents: DataFrame, window: int = 50, id_col: str = "doc_id",
                             text_col: str = "text") -> DataFrame:
    """Take passages out of every document that has them from a document with a smaller id.

    Words are runs outside ``[\\x20\\x09-\\x0D]``, compared unchanged. A word goes if
    some run of ``window`` words that covers it also occurs in a document with a smaller
    id. All runs are judged on the input. Returns ``(<id_col>, n_words, n_removed, kept_text,
    removed)`` per row: the words that stay, joined by one space, and the removed spans
    as ``(start, length)`` in words.

    Null and empty texts have no words. Rows without an id come after all others and
    lose nothing to each other, nor do rows that repeat an id. Other columns are not read.
    """
    docs = documents.select(F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    size = docs.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    shards, parts = size // SHARD_BYTES + 1, size // PART_BYTES + 1
    dealt = docs.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)))
    anchors = (dealt.groupBy("shard").applyInArrow(_probe(window, parts), PACKED)
               .groupBy("part").applyInArrow(_meet, PACKED))
    earlier = (dealt.groupBy("shard").cogroup(anchors.groupBy("shard")).applyInArrow(_extend(window, parts), PACKED)
               .groupBy("part").applyInArrow(_earliest, PACKED))
    schema = "id long, n_words long, n_removed long, kept_text string, removed array<struct<start: long, length: long>>"
    return (dealt.groupBy("shard").cogroup(anchors.unionByName(earlier).groupBy("shard"))
            .applyInArrow(_remove(window), schema).withColumnRenamed("id", id_col))
