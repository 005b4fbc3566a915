"""Vectors as short codes: product quantization with exact, pruned nearest-entry search.

Vectors become whole numbers and are cut into parts. Each part position has a codebook
of up to 256 entries, refined in rounds. Distances from every part to a few fixed pivots
are computed once and stored. In each round, the distances from the pivots to the
entries bound every part-to-entry distance from below: ``|d(part, pivot) - d(pivot, entry)|``.
Entries are tried in the order of that bound, in exact integers, until the bound
exceeds the best distance found.

Tasks add up their parts by entry before anything is shuffled. Only codebooks, whose
size does not depend on the data, pass through the driver.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerlab.functions.iteration import cut_lineage

ENTRIES = 256
PARTS = 4
PIVOTS = 8
#: Components are whole 1/SCALE steps, kept within LARGEST so that squared distances are exact in 64 bits.
SCALE = 1024
LARGEST = 1 << 25
#: Entries tried at a time, and vectors worked on at a time.
WAVE = 8
ROWS = 4096


def _matrix(column: pa.Array, dtype: str) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype).reshape(len(column), -1)


def _whole_numbers(length: int):
    """Rows with usable vectors, as 32-bit whole numbers; parts are padded with zeros to equal length."""

    def run(batches):
        for batch in batches:
            for lo in range(0, batch.num_rows, ROWS):
                piece = batch.slice(lo, ROWS)
                values = pc.list_flatten(piece.column("vector")).to_numpy(zero_copy_only=False).reshape(-1, length)
                whole = np.clip(np.floor(values.astype(np.float64) * SCALE), -LARGEST, LARGEST).astype("<i4")
                whole = np.pad(whole, ((0, 0), (0, -length % PARTS)))
                yield pa.RecordBatch.from_arrays([piece.column("id"), piece.column("label"), pa.array([v.tobytes() for v in whole], pa.binary())],
                                                 names=["id", "label", "vector"])

    return run


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Euclidean distance of every row of ``a`` to every row of ``b``."""
    return np.sqrt(np.stack([np.square(a - row).sum(axis=1) for row in b], axis=1).astype(np.float64))


def choose_pivots(entries: np.ndarray, count: int = PIVOTS) -> np.ndarray:
    """Entries far from one another: each next pivot is the one farthest from those before it."""
    chosen = [0]
    near = _distances(entries, entries[:1])[:, 0]
    while len(chosen) < min(count, len(entries)):
        chosen.append(int(near.argmax()))
        near = np.minimum(near, _distances(entries, entries[chosen[-1:]])[:, 0])
    return entries[chosen]


def nearest(parts: np.ndarray, to_pivots: np.ndarray, entries: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of each part's nearest entry (the lowest of equally near ones) and the squared distance to it."""
    from_pivots = _distances(pivots, entries)
    bound = np.zeros((len(parts), len(entries)))
    for p in range(len(pivots)):
        np.maximum(bound, np.abs(to_pivots[:, p, None] - from_pivots[None, p]), out=bound)
    order = np.argsort(bound, axis=1)
    best = np.full(len(parts), np.iinfo(np.int64).max)
    index = np.zeros(len(parts), np.int64)
    active = np.arange(len(parts))
    for at in range(0, len(entries), WAVE):
        tried = order[active, at: at + WAVE]
        # Bounds come from rounded square roots; the margin keeps entries that may still be as near.
        open_ = bound[active, tried[:, 0]] * (1 - 1e-9) - 1e-6 <= np.sqrt(best[active])
        active, tried = active[open_], tried[open_]
        if not len(active):
            break
        found = np.square(parts[active, None] - entries[tried]).sum(axis=2)
        low = found.min(axis=1)
        first = np.where(found == low[:, None], tried, len(entries)).min(axis=1)
        better = (low < best[active]) | ((low == best[active]) & (first < index[active]))
        best[active[better]], index[active[better]] = low[better], first[better]
    return index, best


def _measured(pivots: np.ndarray):
    """Adds the distance of each part to the pivots of its position."""

    def run(batches):
        for batch in batches:
            for lo in range(0, batch.num_rows, ROWS):
                piece = batch.slice(lo, ROWS)
                parts = _matrix(piece.column("vector"), "<i4").astype(np.int64).reshape(piece.num_rows, PARTS, -1)
                far = np.stack([_distances(parts[:, p], pivots[p]) for p in range(PARTS)], axis=1)
                yield pa.RecordBatch.from_arrays([*piece.columns, pa.array([row.tobytes() for row in far], pa.binary())],
                                                 names=[*piece.schema.names, "pivots"])

    return run


def _assigned(batches, books: np.ndarray, pivots: np.ndarray):
    """Per slice of rows: the rows, their parts, and the index and squared distance of each part's nearest entry."""
    for batch in batches:
        for lo in range(0, batch.num_rows, ROWS):
            piece = batch.slice(lo, ROWS)
            parts = _matrix(piece.column("vector"), "<i4").astype(np.int64).reshape(piece.num_rows, PARTS, -1)
            far = _matrix(piece.column("pivots"), "<f8").reshape(piece.num_rows, PARTS, -1)
            found = [nearest(parts[:, p], far[:, p], books[p], pivots[p]) for p in range(PARTS)]
            yield piece, parts, np.stack([i for i, _ in found], axis=1), np.stack([d for _, d in found], axis=1)


def _sums(books: np.ndarray, pivots: np.ndarray):
    """One row per part position and entry used in this task: parts assigned and their sum."""

    def run(batches):
        count = np.zeros(books.shape[:2], np.int64)
        total = np.zeros(books.shape, np.int64)
        for _, parts, index, _ in _assigned(batches, books, pivots):
            for p in range(PARTS):
                count[p] += np.bincount(index[:, p], minlength=books.shape[1])
                np.add.at(total[p], index[:, p], parts[:, p])
        part, entry = np.nonzero(count)
        if len(part):
            yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(entry), pa.array(count[part, entry]), pa.array(list(total[part, entry]))],
                                             names=["part", "entry", "count", "total"])

    return run


def _refined(rows: DataFrame, books: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Codebooks whose entries are the means, rounded down, of the parts assigned to them; unused ones stay."""
    sums = rows.mapInArrow(_sums(books, pivots), "part long, entry long, count long, total array<long>")
    width = books.shape[2]
    added = sums.groupBy("part", "entry").agg(F.sum("count").alias("count"), *(F.sum(F.col("total")[d]).alias(f"s{d}") for d in range(width)))
    books = books.copy()
    for part, entry, count, *total in added.collect():  # at most PARTS * ENTRIES rows
        books[part, entry] = [s // count for s in total]
    return books


def _coded(books: np.ndarray, pivots: np.ndarray) -> Callable:
    def run(batches):
        for piece, _, index, far in _assigned(batches, books, pivots):
            codes = [row.tobytes().hex() for row in index.astype(np.uint8)]
            yield pa.RecordBatch.from_arrays([piece.column("id"), piece.column("label"), pa.array(codes, pa.string()), pa.array(far.sum(axis=1))],
                                             names=["id", "label", "code", "error"])

    return run


def quantize(embeddings: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
             rounds: int = 4) -> tuple[DataFrame, np.ndarray]:
    """Codes of all usable vectors, and the codebooks ``[part, entry, component]`` they refer to.

    Components become ``floor(1024 * x)``. The codebooks start as the parts of the 256 vectors with
    the smallest ids (fewer if there are fewer) and are refined ``rounds`` times. Returns rows
    ``(id, label, code, error)``: two hex digits per part, and the squared distance to the entries.

    Rows whose vector is null or holds null, infinite or NaN components are left out. So are vectors of
    another length than most have (the longer on a tie). A length that four does not divide is filled up with
    zeros. Numbers beyond 32,768 count as that. Rows without an id come last, rows that repeat an id are
    ordered by their components. An empty table gives no rows and codebooks without entries.
    """
    spark = embeddings.sparkSession
    schema = "id long, label long, vector binary"
    usable = (embeddings.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
                                F.col(vector_col).cast("array<double>").alias("vector"))
              .where(F.col("vector").isNotNull() & F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))))
    lengths = usable.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    if lengths is None or not lengths["length"]:
        none = usable.select("id", "label", F.lit("00" * PARTS).alias("code"), F.lit(0).cast("long").alias("error"))
        return none, np.zeros((PARTS, 0, 0), np.int64)
    usable, to_whole = usable.where(F.size("vector") == lengths["length"]), _whole_numbers(lengths["length"])
    first = usable.orderBy(F.col("id").asc_nulls_last(), "vector").limit(ENTRIES).mapInArrow(to_whole, schema).collect()
    start = np.frombuffer(b"".join(bytes(r.vector) for r in first), "<i4").astype(np.int64).reshape(len(first), PARTS, -1)
    books = np.ascontiguousarray(start.transpose(1, 0, 2))
    pivots = np.stack([choose_pivots(b) for b in books])
    rows = cut_lineage(usable.mapInArrow(to_whole, schema).mapInArrow(_measured(pivots), f"{schema}, pivots binary"))
    for _ in range(rounds):
        books = _refined(rows, books, pivots)
    return rows.mapInArrow(_coded(books, pivots), "id long, label long, code string, error long"), books
