"""Near-duplicate documents: a multi-index Hamming join over MinHash signatures.

Every distinct shingle set gets a signature of ``positions`` MinHash values. The
distance of two signatures is the number of positions in which they differ. The
signature is split into chunks of five positions. If two signatures differ in at
most ``2 * chunks - 1`` positions, some chunk differs in at most one (pigeonhole).
So each chunk is indexed five times, each time leaving one position out, and all
pairs within that distance meet under a common key. ``chunks`` is chosen so that a
pair at the similarity threshold stays within the distance but for one in 100,000.

Pairs that meet under a key are compared by a two-bit summary of the signature and
joined to loose groups. A few chunks are indexed first. The others then link only
documents of different groups, so a large group is not linked anew under each key.

Documents of one loose group are compared on their full shingle sets. A large group is
dealt over many tasks, and its first document goes to each of them. Only documents
that this leaves unlinked are compared with those of other tasks. Copies of one shingle
set take part once, through their smallest id. Links are kept as spanning trees, never
as all pairs of a group.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peerlab.functions.components import connected_components
from peerlab.functions.iteration import cut_lineage, release
from peerlab.llm.arrays import (by_size, groups, mix, sequence_hash, text_buffer, window_hashes,
                                whole_keys, word_hashes, word_spans)

CHUNK = 5
#: Chunks indexed before the others.
FIRST_CHUNKS = 2
#: Bytes of signatures' summaries searched at a time.
KEYS_BYTES = 8 << 20
#: Members of a key compared pair by pair; a fuller key joins all its members to its first one.
FULL_KEY = 1000
#: Members of a key within one batch beyond which they are tied to the batch's first one right away.
BATCH_KEY = 100
#: Shingles (and 100 for each document) compared in one task.
TASK_WEIGHT = 400_000


def _tail(n: int, p: float, most: int) -> float:
    """Probability of more than ``most`` successes in ``n`` trials."""
    return sum(math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(most + 1, n + 1))


def chunks_for(percent: int) -> int:
    """Fewest chunks whose guaranteed distance covers pairs at the threshold."""
    return next(m for m in range(4, 200) if _tail(CHUNK * m, 1 - percent / 100, 2 * m - 1) < 1e-5)


def summary_distance(percent: int, positions: int) -> int:
    """Positions in which two-bit summaries of a pair at the threshold differ at most."""
    differ = 0.75 * (1 - percent / 100)
    return next(t for t in range(positions) if _tail(positions, differ, t) < 1e-7)


def shingle_sets(text: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Per row the sorted distinct hashes of its lower-cased ``size``-word shingles.

    A text with fewer words has one shingle, its whole sequence; one without words has none.
    """
    data, offsets = text_buffer(text)
    starts, ends, first = word_spans(data, offsets)
    words = word_hashes(data, starts, ends, fold_case=True)
    runs, _ = window_hashes(words, first[:1], size)
    for lo, hi in zip(first, first[1:]):
        if hi - lo >= size:
            yield np.unique(runs[lo: hi - size + 1])
        elif hi > lo:
            yield np.array([sequence_hash(words[lo:hi])], np.uint64)
        else:
            yield np.zeros(0, np.uint64)


def _signatures(size: int, positions: int):
    salts = mix(np.arange(1, positions + 1, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93))
    factors = mix(salts) | np.uint64(1)

    def sign(values: np.ndarray) -> np.ndarray:
        low = np.full(positions, np.iinfo(np.uint64).max, np.uint64)
        for lo in range(0, len(values), 1024):
            part = values[None, lo: lo + 1024] ^ salts[:, None]
            part *= factors[:, None]
            np.minimum(low, part.min(axis=1), out=low)
        return (mix(low) >> np.uint64(48)).astype("<u2")

    def run(batches):
        for batch in by_size(batches, "text"):
            counts, one, two, signed = [], [], [], []
            for values in shingle_sets(batch.column("text"), size):
                counts.append(len(values))
                spread = mix(values + np.uint64(1))
                one.append(int(np.sum(spread, dtype=np.uint64).astype(np.int64)))
                two.append(int(np.sum(spread * spread, dtype=np.uint64).astype(np.int64)))
                signed.append(sign(values).tobytes() if len(values) else b"")
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(counts, pa.int64()), pa.array(one, pa.int64()),
                 pa.array(two, pa.int64()), pa.array(signed, pa.binary())],
                names=["id", "n_shingles", "set_1", "set_2", "signature"])

    return run


def _keys(positions: int, chosen: slice):
    """Index entries of each signature: a key for each position left out of each chosen chunk, with group and summary."""
    chunks = positions // CHUNK
    weights = mix(np.arange(1, positions + 1, dtype=np.uint64)) | np.uint64(1)
    names = mix(np.arange(1, positions + 1, dtype=np.uint64) + np.uint64(1 << 32)).reshape(chunks, CHUNK)
    shifts = (2 * np.arange(32, dtype=np.uint64))[None, :]

    def run(batches):
        for batch in batches:
            n = batch.num_rows
            if not n:
                continue
            signed = np.frombuffer(b"".join(batch.column("signature").to_pylist()), "<u2").reshape(n, positions)
            signed = signed.astype(np.uint64)
            terms = (mix(signed + np.uint64(1)) * weights).reshape(n, chunks, CHUNK)[:, chosen]
            keys = mix(terms.sum(axis=2, dtype=np.uint64)[:, :, None] - terms + names[None, chosen]).reshape(n, -1)
            bits = np.zeros((n, -(-positions // 32) * 32), np.uint64)
            bits[:, :positions] = signed & np.uint64(3)
            summary = (bits.reshape(n, -1, 32) << shifts).sum(axis=2, dtype=np.uint64)
            keys, row, hub = _thinned(keys.ravel(), np.repeat(np.arange(n), keys.shape[1]))
            texts = pa.array([v.tobytes() for v in summary], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys.view(np.int64)), batch.column("group").take(pa.array(row)), texts.take(pa.array(row)), pa.array(hub)],
                names=["key", "group", "summary", "hub"])

    return run


def _thinned(keys: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Index entries ``(key, row, hub)`` in which no key has very many members from this batch.

    Of a crowded key only the first member stays, as a hub: it is linked to all others it meets there.
    Every other member gets a key of its own, under which it meets the hub.
    """
    order = np.argsort(keys, kind="stable")
    ranked = keys[order]
    new = np.concatenate(([True], ranked[1:] != ranked[:-1]))
    begin = np.flatnonzero(new)
    count = np.diff(np.append(begin, len(keys)))
    crowded = np.repeat(count > BATCH_KEY, count)
    hub = np.zeros(len(keys), bool)
    hub[order[crowded & new]] = True
    moved = order[crowded & ~new]
    first = order[np.repeat(begin, count)[crowded & ~new]]
    keys = keys.copy()
    keys[moved] = mix(keys[moved] ^ mix(rows[moved].astype(np.uint64) + np.uint64(1)))
    return np.append(keys, keys[moved]), np.append(rows, rows[first]), np.append(hub, np.ones(len(moved), bool))


def _differing(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Positions in which two-bit summaries differ; the last axis holds the words of a summary."""
    x = a ^ b
    return np.bitwise_count((x | (x >> np.uint64(1))) & np.uint64(0x5555555555555555)).sum(axis=-1, dtype=np.int64)


def _spanning(alike: np.ndarray) -> list[tuple[int, int]]:
    """Tree edges (member, earlier root) of a symmetric link matrix."""
    label = np.full(len(alike), -1)
    edges = []
    for root in range(len(alike)):
        if label[root] >= 0:
            continue
        label[root] = root
        front = [root]
        while len(front):
            front = np.flatnonzero(alike[front].any(axis=0) & (label < 0))
            label[front] = root
            edges += [(int(x), root) for x in front]
    return edges


def _loose_links(most: int):
    """Spanning links between the groups under each key whose signatures differ in at most ``most`` summary positions."""

    def run(batches):
        for table in whole_keys(batches, "key", "summary", KEYS_BYTES):
            key, group, hub = (table.column(c).to_numpy() for c in ("key", "group", "hub"))
            bits = np.frombuffer(text_buffer(table.column("summary"))[0].tobytes(), np.uint64).reshape(len(key), -1)
            cuts = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1], [True])))
            sizes = np.diff(cuts)
            pairs = cuts[:-1][sizes == 2]
            near = (_differing(bits[pairs], bits[pairs + 1]) <= most) | hub[pairs] | hub[pairs + 1]
            left, right = [group[pairs + 1][near]], [group[pairs][near]]
            for lo, n in zip(cuts[:-1][sizes > 2], sizes[sizes > 2]):
                own, own_bits = group[lo: lo + n], bits[lo: lo + n]
                if (own == own[0]).all():
                    continue
                if n > FULL_KEY or hub[lo: lo + n].any():
                    left.append(own[1:])
                    right.append(np.full(n - 1, own[0]))
                    continue
                alike = (_differing(own_bits[:, None], own_bits[None]) <= most) | (own[:, None] == own[None])
                edges = np.array(_spanning(alike), np.int64).reshape(-1, 2)
                left.append(own[edges[:, 0]])
                right.append(own[edges[:, 1]])
            a, b = np.concatenate(left), np.concatenate(right)
            both = np.unique(np.stack([a, b], axis=1)[a != b], axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(both[:, 0]), pa.array(both[:, 1])], names=["a", "b"])

    return run


def _linked(sets: DataFrame, positions: int, percent: int, chosen: slice) -> DataFrame:
    """Links ``(a, b)`` between the groups of ``(group, signature)`` that meet under keys of the chosen chunks."""
    return (sets.mapInArrow(_keys(positions, chosen), "key long, group long, summary binary, hub boolean")
            .repartition("key").sortWithinPartitions("key")
            .mapInArrow(_loose_links(summary_distance(percent, positions)), "a long, b long"))


def _regrouped(members: DataFrame, links: DataFrame) -> DataFrame:
    """``members`` with their groups joined along ``links``."""
    joined = connected_components(links, "a", "b")
    return members.join(joined.withColumnRenamed("node", "group"), "group", "left").withColumn(
        "group", F.coalesce("component", "group")).drop("component")


def _similar(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Spanning links of the sets whose intersection is at least ``percent`` % of their union."""
    sizes = np.array([len(s) for s in sets])
    if len(sets) == 2:
        both = len(np.intersect1d(*sets, assume_unique=True))
        return [(1, 0)] if 100 * both >= percent * (sizes.sum() - both) else []
    values = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(values, kind="stable")
    ranked = values[order]
    new = np.concatenate(([True], ranked[1:] != ranked[:-1]))
    begin = np.flatnonzero(new)
    count = np.diff(np.append(begin, len(ranked)))
    token = np.empty(len(values), np.int64)
    token[order] = np.cumsum(new) - 1
    posted = owner[order]
    label = np.arange(len(sets))
    at = np.concatenate(([0], np.cumsum(sizes)))
    for i in range(1, len(sets)):
        own = token[at[i]: at[i + 1]]
        own = own[count[own] > 1]
        if not len(own):
            continue
        n = count[own]
        reach = np.repeat(begin[own] - np.concatenate(([0], np.cumsum(n)[:-1])), n) + np.arange(n.sum())
        shared = np.bincount(posted[reach], minlength=len(sets))[:i]
        linked = np.flatnonzero(100 * shared >= percent * (sizes[i] + sizes[:i] - shared))
        if len(linked):
            joined = np.unique(np.append(label[linked], label[i]))
            label[np.isin(label, joined)] = joined[0]
    return [(i, int(r)) for i, r in enumerate(label) if r != i]


def _confirmed(size: int, percent: int):
    def run(batches):
        for group in groups(batches, "task"):
            group = group.sort_by("id")
            ids = group.column("id").to_numpy()
            sets = list(shingle_sets(group.column("text"), size))
            links = _similar(sets, percent) if len(sets) > 1 else []
            if links:
                a, b = np.array(links).T
                yield pa.RecordBatch.from_arrays([pa.array(ids[a]), pa.array(ids[b])], names=["a", "b"])

    return run


def _blocks(weight: Column) -> Column:
    return F.ceil(weight / TASK_WEIGHT)


def _tasks(members: DataFrame) -> DataFrame:
    """``(id, task)``: each group of several documents in tasks of bounded weight, its first document in all of them."""
    groups = (members.groupBy("group").agg(F.sum("weight").alias("w"), F.count(F.lit(1)).alias("c")).where("c > 1")
              .select("group", _blocks(F.col("w")).alias("n")))
    blocks = F.when(F.col("id") == F.col("group"), F.sequence(F.lit(0).cast("long"), F.col("n") - 1)).otherwise(
        F.array(F.pmod(F.xxhash64("id"), F.col("n"))))
    return (members.join(groups, "group").withColumn("block", F.explode(blocks))
            .select("id", F.xxhash64("group", "block").alias("task")))


def _remaining_tasks(members: DataFrame, confirmed: DataFrame) -> DataFrame:
    """``(id, task)`` in which every pair of a divided group meets that ``confirmed`` links leave apart.

    The part of a group that is linked already need not be compared in itself. Each of its
    blocks meets every block of the other documents, and these meet one another.
    """
    linked = (members.join(confirmed.withColumnRenamed("node", "id"), "id", "left")
              .withColumn("part", F.coalesce("component", "id")).drop("component"))
    parts = linked.groupBy("group", "part").agg(F.sum("weight").alias("w"))
    groups = (parts.groupBy("group").agg(F.sum("w").alias("w"), F.max(F.struct("w", "part")).alias("main"))
              .where((F.col("w") > TASK_WEIGHT) & (F.col("main.w") < F.col("w")))
              .select("group", F.col("main.part").alias("main"), _blocks(F.col("main.w")).alias("inner"),
                      _blocks(F.col("w") - F.col("main.w")).alias("outer")))
    return linked.join(groups, "group").select("id", F.explode(F.expr("""
        CASE WHEN part = main
             THEN transform(sequence(1L, outer), x -> xxhash64(group, 'inner', pmod(xxhash64(id), inner), x - 1))
             ELSE concat(transform(sequence(1L, inner), x -> xxhash64(group, 'inner', x - 1, pmod(xxhash64(id), outer))),
                         transform(sequence(1L, outer), x -> xxhash64(group, 'outer', least(x - 1, pmod(xxhash64(id), outer)),
                                                                      greatest(x - 1, pmod(xxhash64(id), outer))))) END""")).alias("task"))


def near_duplicates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents linked by similar shingle sets.

    Two documents are linked if their sets of lower-cased ``shingle``-word
    shingles have an intersection of at least ``percent`` % of their union.
    Returns ``(<id_col>, n_shingles, component_id, kept)`` per row: the set's
    size, the smallest id that links reach, and whether that is the row's own.

    Null and empty texts, and texts of white space, are linked with nothing. A
    text with fewer words than a shingle has its whole sequence as its only one.
    Rows without an id are returned with a null component and kept. Repeated ids
    belong to one document. Other columns of the input are not read.
    """
    positions = CHUNK * chunks_for(percent)
    docs = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    signed = cut_lineage(docs.mapInArrow(_signatures(shingle, positions),
                                         "id long, n_shingles long, set_1 long, set_2 long, signature binary"))
    same_set = ["set_1", "set_2", "n_shingles"]
    sets = (signed.where("n_shingles > 0 AND id IS NOT NULL").groupBy(*same_set)
            .agg(F.min(F.struct("id", "signature")).alias("first")).select(*same_set, "first.*"))
    members = sets.select("id", F.col("id").alias("group"), (F.col("n_shingles") + 100).alias("weight"), "signature")
    members = cut_lineage(_regrouped(members, _linked(members, positions, percent, slice(0, FIRST_CHUNKS))))
    grouped = cut_lineage(_regrouped(members, _linked(members, positions, percent, slice(FIRST_CHUNKS, None))).drop("signature"))
    release(members)

    def compared(tasks: DataFrame) -> DataFrame:
        return (docs.join(tasks, "id").repartition("task").sortWithinPartitions("task")
                .mapInArrow(_confirmed(shingle, percent), "a long, b long"))

    # Rows that repeat an id with another text tie the sets of both texts together.
    repeated = (signed.where("n_shingles > 0 AND id IS NOT NULL").join(sets.select(*same_set, F.col("id").alias("b")), same_set)
                .where("id != b").select(F.col("id").alias("a"), "b"))
    links = cut_lineage(compared(_tasks(grouped)).unionByName(repeated))
    components = connected_components(links, "a", "b")
    rest = cut_lineage(_remaining_tasks(grouped, components))
    if not rest.isEmpty():
        components = connected_components(links.unionByName(compared(rest)), "a", "b")
    release(links, rest, grouped)
    components = components.select(F.col("node").alias("id"), "component")
    return (signed.join(components, "id", "left")
            .select(F.col("id").alias(id_col), "n_shingles",
                    F.coalesce("component", "id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True))))
