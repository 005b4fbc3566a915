"""Positions and running values over one global order, without a one-partition window.

A window with no partitioning moves every row to a single task. These helpers cut
the order into blocks of about ``block_size`` rows instead, at quantiles of the
sequence numbers, so dense, sparse and clustered numbers all give even blocks. Each
block is ranked in its own task, and only one summary row per block goes through
the small global window that turns block totals into offsets.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows in a block, and the most blocks; with more rows than both allow, blocks hold more.
DEFAULT_BLOCK = 1 << 20
MOST_BLOCKS = 4096
#: Values that keys are hashed to when busy ones are looked for.
HASHES = 1 << 16
#: Rows that one task sorts or groups where the number of tasks follows the input.
TASK_ROWS = 200_000


def tasks_for(rows: int, task_rows: int = TASK_ROWS) -> int:
    """How many tasks share ``rows`` rows so that each needs the same memory at any size of the input."""
    return max(1, math.ceil(rows / task_rows))


def _blocked(df: DataFrame, seq: str, block_size: int, places: DataFrame | None = None) -> DataFrame | None:
    """Add ``_block``, ascending with ``seq``; None if all rows fit one block.

    ``places`` may give the values of ``seq`` more cheaply than ``df``.
    """
    places = (df if places is None else places).select(F.col(seq).cast("double").alias("at"))
    blocks = min(MOST_BLOCKS, math.ceil(places.count() / block_size))
    if blocks < 2:
        return None
    limits = places.approxQuantile("at", [i / blocks for i in range(1, blocks)], 1 / (4 * blocks))
    splits = [-math.inf, *sorted(set(limits)), math.inf]
    cut = Bucketizer(splits=splits, inputCol="_at", outputCol="_block", handleInvalid="keep")
    return (cut.transform(df.withColumn("_at", F.col(seq).cast("double"))).drop("_at")
            .withColumn("_block", F.col("_block").cast("int")))


def running_sum(df: DataFrame, seq: str, value: str, name: str,
                block_size: int = DEFAULT_BLOCK, order: list[str] | None = None,
                places: DataFrame | None = None) -> DataFrame:
    """Add ``name``: the sum of ``value`` over all rows up to this one in ``seq`` order.

    Rows are summed inside blocks of about ``block_size`` rows, and a
    prefix sum over one total per block gives each block its offset. ``order``
    (default ``[seq]``) orders rows inside a block; it must start with ``seq``
    and make the order total. ``places`` may hold the column ``seq`` alone, where
    that is cheaper to compute than ``df``.
    """
    b = _blocked(df, seq, block_size, places)
    if b is None:
        within = Window.orderBy(*(order or [seq])).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return df.withColumn(name, F.sum(value).over(within).cast("long"))
    offsets = (b.groupBy("_block").agg(F.sum(value).alias("_n"))
               .withColumn("_offset", F.coalesce(
                   F.sum("_n").over(Window.orderBy("_block")
                                    .rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)))
               .select("_block", "_offset"))
    within = (Window.partitionBy("_block").orderBy(*(order or [seq]))
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (b.join(offsets, "_block")
            .withColumn(name, (F.col("_offset") + F.sum(value).over(within)).cast("long"))
            .drop("_block", "_offset"))


def rank_by_sequence(df: DataFrame, seq: str, name: str = "position",
                     block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """Add ``name``: the 1-based position of each row in ascending ``seq`` order.

    ``seq`` must be a unique integer column.
    """
    return (running_sum(df.withColumn("_one", F.lit(1)), seq, "_one", name, block_size)
            .drop("_one"))


def previous_max(df: DataFrame, seq: str, value: str, name: str,
                 block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """Add ``name``: the largest ``value`` among rows with a smaller ``seq``.

    Null for the first row. ``seq`` should be unique; rows sharing a ``seq`` see
    each other only if they are in different positions of the block sort.
    """
    b = _blocked(df, seq, block_size)
    if b is None:
        return df.withColumn(name, F.max(value).over(Window.orderBy(seq).rowsBetween(Window.unboundedPreceding, -1)))
    before = (b.groupBy("_block").agg(F.max(value).alias("_bmax"))
              .withColumn("_before", F.max("_bmax").over(
                  Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)))
              .select("_block", "_before"))
    within = Window.partitionBy("_block").orderBy(seq).rowsBetween(Window.unboundedPreceding, -1)
    return (b.join(before, "_block")
            .withColumn(name, F.greatest(F.col("_before"), F.max(value).over(within)))
            .drop("_block", "_before"))


def split_busy_keys(df: DataFrame, keys: list[str], seq: str, block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """Add ``_block``, ascending with ``seq``, if some key may have more than ``block_size`` rows; else return ``df`` as it is.

    Rows are counted per hash of their key, which moves a few small rows however many keys
    there are. Only rows that share the hash of a busy key are cut into blocks; all others are in block 0.
    Rows with a null in their key are left out.
    """
    df = df.dropna(subset=keys)
    place = F.pmod(F.hash(*keys), F.lit(HASHES))
    busy = [r[0] for r in df.groupBy(place.alias("at")).count().where(F.col("count") > block_size).select("at").collect()]
    b = _blocked(df, seq, block_size) if busy else None
    return df if b is None else b.withColumn("_block", F.when(place.isin(busy), F.col("_block") + 1).otherwise(0))


def prior_per_key(df: DataFrame, keys: list[str], seq: str, specs: dict[str, tuple[Column, str]],
                  block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """Add, per spec ``name: (value, how)``, the ``how`` ("sum" or "max") of ``value``
    over the earlier rows (smaller ``seq``) of the same key.

    A key with more than about ``block_size`` rows spreads over many tasks. ``max`` over
    ``struct(seq, x)`` gives the last earlier ``x``. "sum" is 0 and "max" null
    when there is no earlier row. Rows with a null in their key are left out.
    """
    return prior_in_blocks(split_busy_keys(df, keys, seq, block_size), keys, seq, specs).drop("_block")


def prior_in_blocks(df: DataFrame, keys: list[str], seq: str, specs: dict[str, tuple[Column, str]]) -> DataFrame:
    """:func:`prior_per_key` of rows from :func:`split_busy_keys`, for several steps over the same keys.

    Without busy keys, each key is one window partition, and further steps by key need no other exchange.
    Else each (key, block) is one, and a window over one summary row per busy (key, block) carries
    the earlier blocks' totals.
    """
    agg = {"sum": F.sum, "max": F.max}
    split = ["_block"] if "_block" in df.columns else []
    inner = Window.partitionBy(*keys, *split).orderBy(seq).rowsBetween(Window.unboundedPreceding, -1)
    within = df.select("*", *(agg[how](value).over(inner).alias(name) for name, (value, how) in specs.items()))
    if not split:
        return within.withColumns({name: F.coalesce(name, F.lit(0)) for name, (_, how) in specs.items() if how == "sum"})
    outer = Window.partitionBy(*keys).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    summary = (df.where("_block > 0").groupBy(*keys, "_block").agg(*(agg[how](value).alias(f"_blk_{name}") for name, (value, how) in specs.items()))
               .select(*keys, "_block", *(agg[how](f"_blk_{name}").over(outer).alias(f"_before_{name}") for name, (_, how) in specs.items())))
    out = within.join(summary, [*keys, "_block"], "left")
    for name, (_, how) in specs.items():
        inn, bef = F.col(name), F.col(f"_before_{name}")
        combined = (F.coalesce(inn, F.lit(0)) + F.coalesce(bef, F.lit(0))) if how == "sum" else F.greatest(inn, bef)
        out = out.withColumn(name, combined)
    return out.select(*df.columns, *specs)
