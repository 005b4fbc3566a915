"""Exact duplicates by composable polynomial fingerprints, confirmed on the texts.

A text is a polynomial in its bytes, taken modulo two primes. A piece that starts
at byte ``o`` contributes its own polynomial times ``base ** o``, so pieces are
hashed apart and their contributions are simply added. Long texts are cut into
pieces that many tasks hash. Texts with equal fingerprints and lengths are then
compared piece by piece: in each group the smallest and largest content of every
piece must be the same. That is an aggregate that combines before the shuffle, so
a group of any size is compared without bringing it together.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peerlab.functions.iteration import cut_lineage
from peerlab.llm.arrays import text_buffer

#: Primes below 2**31 and the bases used with them.
MODULI = ((2_147_483_647, 1_000_003), (2_147_483_629, 914_481_919))
FINGERPRINT = ["h1", "h2", "size"]
#: Bytes hashed, or characters compared, at a time.
PIECE = 1 << 18
_STEP = 1 << 14


def single_spaced(text: Column) -> Column:
    """The text with each run of white space ``[\\x20\\x09-\\x0D]`` as one space; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def contribution(data: np.ndarray, offset: int, modulus: int, base: int, powers: np.ndarray) -> int:
    """What the bytes at ``offset`` of a text add to its fingerprint modulo ``modulus``."""
    total, shift, step = 0, pow(base, offset, modulus), pow(base, _STEP, modulus)
    for lo in range(0, len(data), _STEP):
        part = data[lo: lo + _STEP].astype(np.int64) + 1
        total = (total + shift * (int(part @ powers[: len(part)]) % modulus)) % modulus
        shift = shift * step % modulus
    return total


def _powers(modulus: int, base: int) -> np.ndarray:
    out = [1]
    while len(out) < _STEP:
        out.append(out[-1] * base % modulus)
    return np.array(out, np.int64)


def _hashed(moduli: tuple):
    """Replaces the column ``text`` by its contributions ``h1`` and ``h2`` at byte ``start``."""

    def run(batches):
        tables = [_powers(*m) for m in moduli]
        for batch in batches:
            data, at = text_buffer(batch.column("text"))
            starts = batch.column("start").to_pylist()
            sums = [pa.array([contribution(data[lo:hi], o, *m, t) for lo, hi, o in zip(at, at[1:], starts)], pa.int64())
                    for m, t in zip(moduli, tables)]
            rest = [c for c in batch.schema.names if c not in ("text", "start")]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in rest), *sums], names=[*rest, "h1", "h2"])

    return run


def _fingerprints(docs: DataFrame) -> DataFrame:
    """``(row, id, text_sha256, size, h1, h2)`` from ``(row, id, text)`` with normalised texts."""
    own = ["row", "id", "text_sha256", "size"]
    schema = "row long, id long, text_sha256 string, size long, h1 long, h2 long"
    raw = (docs.withColumn("text", F.col("text").cast("binary"))
           .select("row", "id", F.sha2("text", 256).alias("text_sha256"),
                   F.octet_length("text").cast("long").alias("size"), "text"))
    short = raw.where(F.col("size") <= PIECE).withColumn("start", F.lit(0).cast("long"))
    pieces = (raw.where(F.col("size") > PIECE)
              .withColumn("start", F.explode(F.sequence(F.lit(0).cast("long"), F.col("size") - 1, F.lit(PIECE).cast("long"))))
              .withColumn("text", F.substring("text", (F.col("start") + 1).cast("int"), F.lit(PIECE)))
              .repartition("row", "start"))
    total = [F.pmod(F.sum(h), F.lit(m)).alias(h) for h, (m, _) in zip(("h1", "h2"), MODULI)]
    return (short.mapInArrow(_hashed(MODULI), schema)
            .unionByName(pieces.mapInArrow(_hashed(MODULI), schema).groupBy(*own).agg(*total)))


def _differing(texts: DataFrame, prints: DataFrame, repeated: DataFrame) -> DataFrame:
    """Fingerprints that stand for more than one text, found by comparing the texts piece by piece."""
    suspects = prints.join(repeated, FINGERPRINT, "left_semi").select("id", *FINGERPRINT).distinct()
    sized = texts.select(F.col("id").alias("own_id"), "text", F.octet_length("text").cast("long").alias("own_size"))
    pieces = (sized.join(suspects, F.col("own_id").eqNullSafe(F.col("id")) & (F.col("own_size") == F.col("size")))
              .withColumn("piece", F.explode(F.sequence(F.lit(0), F.floor(F.length("text") / PIECE).cast("int"))))
              .select(*FINGERPRINT, "piece",
                      F.substring("text", F.col("piece") * PIECE + 1, F.lit(PIECE)).alias("content")))
    return (pieces.groupBy(*FINGERPRINT, "piece").agg(F.min("content").alias("low"), F.max("content").alias("high"))
            .where("low != high").select(*FINGERPRINT).distinct())


def exact_duplicates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Groups of texts that are identical once each run of white space is one space.

    Returns per row ``(<id_col>, keep_id, group_size, kept, text_sha256)``: the id of the
    row that stays, the rows in the group, whether this row stays, and the SHA-256 of the
    normalised text. The smallest id stays; rows without an id come after all others. Of
    rows that repeat both id and text, one stays. Null texts count as empty ones and form
    a group with them. Other columns of the input are not read.
    """
    # A row's number has to hold within this run only: it is stored with the fingerprints.
    texts = documents.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).cast("long").alias("id"),
                             single_spaced(F.col(text_col)).alias("text"))
    prints = cut_lineage(_fingerprints(texts))
    repeated = prints.groupBy(*FINGERPRINT).count().where("count > 1")
    differing = cut_lineage(_differing(texts, prints, repeated))
    if differing.isEmpty():
        classed = prints.withColumn("class", F.lit(""))
    else:  # texts that share a fingerprint by chance are told apart by their digests
        classed = (prints.join(differing.withColumn("shared", F.lit(True)), FINGERPRINT, "left")
                   .withColumn("class", F.when(F.col("shared"), F.col("text_sha256")).otherwise("")))
    keys = [*FINGERPRINT, "class"]
    found = classed.groupBy(*keys).agg(
        F.min(F.struct(F.col("id").isNull().alias("missing"), "id", "row")).alias("first"),
        F.count(F.lit(1)).alias("group_size"))
    return (classed.join(found, keys)
            .select(F.col("id").alias(id_col), F.col("first.id").alias("keep_id"), "group_size",
                    (F.col("row") == F.col("first.row")).alias("kept"), "text_sha256"))


def drop_exact_duplicates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``documents`` that ``exact_duplicates`` keeps, with all their columns, whatever their names."""
    found = cut_lineage(exact_duplicates(documents, id_col, text_col))
    kept = found.where("kept").select(F.col(id_col).alias("keep_id"), F.col("text_sha256").alias("keep_text"))
    rows = documents.select(F.struct("*").alias("doc"), F.col(id_col).alias("id"),
                            F.sha2(single_spaced(F.col(text_col)).cast("binary"), 256).alias("digest"))
    out = rows.join(kept, F.col("id").eqNullSafe(F.col("keep_id")) & (F.col("digest") == F.col("keep_text")), "left_semi")
    again = found.where(~F.col("kept") & F.col(id_col).eqNullSafe(F.col("keep_id")))
    return (out if again.isEmpty() else out.dropDuplicates(["id", "digest"])).select("doc.*")
