"""Document fingerprints: bottom-k sketches of word-shingle hashes, as column expressions.

A sketch holds the ``size`` smallest distinct shingle hashes of a text in ascending
order. Sketches of parts merge into the sketch of the whole. Two sketches give
estimates of resemblance (intersection over union), containment and the number of
distinct shingles, which are exact while the sets are smaller than the sketch.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

SIZE = 256
SHINGLE = 5


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once, also where the body uses it in functions over arrays."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words(text: Column) -> Column:
    """Words of a text: runs of characters outside ``[\\x20\\x09-\\x0D]``; none if null."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), lambda w: w != "")


def sketch(tokens: Column, shingle: int = SHINGLE, size: int = SIZE) -> Column:
    """Sketch of an array of words. Fewer words than a shingle make one shingle; no words, an empty sketch."""
    def hashes(t: Column) -> Column:
        last = F.greatest(F.size(t) - shingle, F.lit(0))
        every = F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(*(F.get(t, i + k) for k in range(shingle))))
        return F.when(F.size(t) > 0, every).otherwise(F.array().cast("array<bigint>"))

    return F.slice(F.sort_array(F.array_distinct(let(tokens, hashes))), 1, size)


def merge(*sketches: Column, size: int = SIZE) -> Column:
    """Sketch of the union of the texts behind the sketches."""
    return F.slice(F.sort_array(reduce(F.array_union, sketches)), 1, size)


def merge_rows(rows: DataFrame, keys: list[str], column: str, size: int = SIZE) -> DataFrame:
    """One merged sketch per key. Only the smallest hashes of a key leave each task, whatever its rows."""
    ranked = Window.partitionBy(*keys).orderBy("_hash")
    return (rows.select(*keys, F.explode_outer(column).alias("_hash")).distinct()
            .withColumn("_rank", F.row_number().over(ranked)).where(F.col("_rank") <= size + 1)
            .groupBy(*keys).agg(F.slice(F.sort_array(F.collect_list("_hash")), 1, size).alias(column)))


def resemblance(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of the two texts' shingles that both have; two empty texts are alike."""
    def share(union: Column) -> Column:
        both = F.size(F.array_intersect(union, F.array_intersect(a, b)))
        return F.when(F.size(union) == 0, F.lit(1.0)).otherwise(both / F.size(union))

    return let(merge(a, b, size=size), share)


def containment(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of the first text's shingles that the second has; 1 for an empty first text."""
    top = F.lit((1 << 63) - 1)

    def limit(x: Column) -> Column:
        return F.when(F.size(x) >= size, F.array_max(x)).otherwise(top)

    known = F.filter(a, lambda h: h <= F.least(limit(a), limit(b)))
    return F.when(F.size(a) == 0, F.lit(1.0)).when(F.size(known) == 0, F.lit(0.0)).otherwise(
        F.size(F.array_intersect(known, b)) / F.size(known))


def distinct_shingles(a: Column, size: int = SIZE) -> Column:
    """Estimated number of distinct shingles, exact below ``size``."""
    reach = (F.array_max(a).cast("double") + 2.0**63) / 2.0**64
    return F.when(F.size(a) < size, F.size(a).cast("double")).otherwise((size - 1) / reach)


def as_text(a: Column) -> Column:
    """A sketch as a string: base64 of its hashes, eight bytes each."""
    packed = F.unhex(F.array_join(F.transform(a, lambda h: F.lpad(F.hex(h), 16, "0")), ""))
    return F.translate(F.base64(packed), "\r\n", "")


def in_order(documents: DataFrame, id_col: str, rows_per_block: int = 2000) -> tuple[DataFrame, WindowSpec]:
    """Rows in blocks of neighbouring ids, and a window in which ``lead`` gives the next document.

    The first row of each block also stands at the end of the block before, marked by
    ``_guest``; that of the first block at the end of the last. So no window spans
    the table. Rows without an id come last. Blocks hold about ``rows_per_block`` rows
    as long as 10,000 of them suffice.
    """
    placed = documents.withColumn("_at", F.coalesce(F.col(id_col).cast("long"), F.lit((1 << 63) - 1)))
    count = min(10_000, placed.count() // rows_per_block + 1)
    shares = [i / count for i in range(1, count)] or [0.5]
    bounds = placed.agg(F.percentile_approx("_at", shares)).first()[0] or []
    bounds = sorted(set(bounds)) if count > 1 else []
    block = F.size(F.filter(F.lit(bounds).cast("array<bigint>"), lambda b: b < F.col("_at")))
    placed = placed.withColumn("_block", block)
    firsts = placed.groupBy("_block").agg(F.min("_at").alias("at")).orderBy("_block").collect()
    before = {row["at"]: firsts[i - 1]["_block"] for i, row in enumerate(firsts)}
    ahead = F.get(F.lit(list(before.values())).cast("array<int>"),
                  F.array_position(F.lit(list(before)).cast("array<bigint>"), F.col("_at")).cast("int") - 1)
    places = F.array_compact(F.array(F.struct(F.col("_block").alias("block"), F.lit(False).alias("guest")),
                                     F.when(ahead.isNotNull(), F.struct(ahead.alias("block"), F.lit(True).alias("guest")))))
    spread = (placed.withColumn("_place", F.explode(places)).withColumn("_block", F.col("_place.block"))
              .withColumn("_guest", F.col("_place.guest")).drop("_place"))
    return spread, Window.partitionBy("_block").orderBy("_guest", "_at", "text")


def compare_versions(rows: DataFrame, following: WindowSpec, id_col: str = "doc_id") -> DataFrame:
    """Fingerprints of ``text`` and ``edited`` for rows from ``in_order``, and how alike they are.

    Returns ``(<id_col>, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited,
    near_next)``: estimated resemblance to the edited text and to the next document.
    Null texts are empty. Equal texts have equal fingerprints.
    """
    sketched = rows.withColumn("own", sketch(words(F.col("text")))).withColumn("_next", F.lead("own").over(following))
    changed = (sketched.where("NOT _guest").withColumn("changed", sketch(words(F.col("edited")))))
    return changed.select(
        id_col, F.length(F.coalesce("text", F.lit(""))).cast("long").alias("n_chars"),
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"), as_text(F.col("own")).alias("fingerprint"),
        as_text(F.col("changed")).alias("edited_fingerprint"),
        resemblance(F.col("own"), F.col("changed")).alias("near_edited"),
        resemblance(F.col("own"), F.col("_next")).alias("near_next"))
