"""Mixing sources to target weights: capped water-filling and seeded repetition.

Each source should supply a share of the mix in proportion to its weight, but no
more than ``max_epochs`` times its own size. What a capped source cannot supply
goes to the others by weight, until no target is above its cap. That end state has
one water level ``t`` with target ``min(cap, t * weight)``. Sources fill up in the
order of ``cap / weight``, so running sums over the sources in that order find it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from peerlab.functions.iteration import cut_lineage

#: Slots into which the documents of each source are dealt to find the cut of a partial repetition.
SLOTS = 4096


def word_count(text: Column) -> Column:
    """Words ``[^\\x20\\x09-\\x0D]+`` of a text; 0 if null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def targets(sources: DataFrame, total: Column, max_epochs: float = 2.0) -> DataFrame:
    """Add ``target`` to one row per source with ``size`` and ``weight``.

    ``total`` is the size of the mix. If all caps together are below it, every
    source gets its cap. Sources of size 0 or weight 0 get 0. The table has a row
    per source, not per document, and is worked on in one window.
    """
    filling = Window.orderBy("_level", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    cap = F.when(F.col("weight") > 0, F.col("size") * F.lit(float(max_epochs))).otherwise(0.0)
    share = F.when(F.col("size") > 0, F.col("weight").cast("double")).otherwise(0.0)
    ranked = (sources.withColumn("_cap", cap).withColumn("_share", share)
              .withColumn("_level", F.when(F.col("_share") > 0, F.col("_cap") / F.col("_share")).otherwise(0.0))
              .withColumn("_rest", F.sum("_share").over(everything) - F.coalesce(F.sum("_share").over(filling), F.lit(0.0)))
              .withColumn("_left", total - F.coalesce(F.sum("_cap").over(filling), F.lit(0.0)))
              .withColumn("_t", F.when(F.col("_rest") > 0, F.col("_left") / F.col("_rest"))))
    # The first source whose cap lies above the level reached so far sets the level for all that follow.
    level = F.max(F.when((F.col("_share") > 0) & (F.col("_t") <= F.col("_level")), F.col("_t"))).over(everything)
    return (ranked.withColumn("_water", level)
            .withColumn("target", F.least("_cap", F.coalesce(F.col("_water") * F.col("_share"), F.col("_cap"))))
            .drop("_cap", "_share", "_level", "_rest", "_left", "_t", "_water"))


def repetitions(sized: DataFrame, planned: DataFrame, seed: int = 0) -> DataFrame:
    """How often the mix takes each row: ``(source, id, size, ...)`` plus ``target``, ``source_size``, ``copies``.

    ``planned`` has ``(source, size, target)``. Every row is taken as many whole
    times as its source's target holds its size. For the fraction that is left, a
    seeded order of the source's rows is followed until their sizes reach it; the
    row at the cut is taken if more than half of it lies before the cut. Sizes are first
    summed over slots of that order, so only the slot with the cut is put in sequence.
    """
    plan = planned.select("source", F.col("size").alias("source_size"), "target",
                          F.when(F.col("size") > 0, F.floor(F.col("target") / F.col("size"))).otherwise(0).alias("_whole"))
    plan = plan.withColumn("_part", F.col("target") - F.col("_whole") * F.col("source_size"))
    dealt = (sized.withColumn("_order", F.xxhash64(F.lit(seed), "id", "size"))
             .withColumn("_slot", F.pmod("_order", F.lit(SLOTS))))
    before = Window.partitionBy("source").orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1)
    slots = (dealt.groupBy("source", "_slot").agg(F.sum("size").alias("_n"))
             .withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
             .join(plan.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
             .select("source", "_slot", "_before", "_n", "source_size", "target", "_whole", "_part"))
    joined = (dealt.withColumnRenamed("source", "_source").withColumnRenamed("_slot", "_own")
              .join(slots, F.col("_source").eqNullSafe(F.col("source")) & (F.col("_own") == F.col("_slot")))
              .drop("_source", "_own"))
    cut = (F.col("_before") < F.col("_part")) & (F.col("_before") + F.col("_n") > F.col("_part"))
    sequence = (Window.partitionBy("source").orderBy("_order", "id", "size")
                .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    own = joined.where(cut).withColumn("_reached", F.col("_before") + F.sum("size").over(sequence) - F.col("size") / 2)
    rest = joined.where(~cut).withColumn("_reached", F.col("_before") + F.col("_n") / 2)
    return (own.unionByName(rest)
            .withColumn("copies", (F.col("_whole") + (F.col("_reached") < F.col("_part")).cast("int")).cast("int"))
            .drop("_order", "_slot", "_before", "_n", "_whole", "_part", "_reached"))


def mix(documents: DataFrame, weights: tuple[float, ...] = (3.0, 1.0, 2.0), share: float = 1.5,
        max_epochs: float = 2.0, seed: int = 0, id_col: str = "doc_id", text_col: str = "text",
        source_col: str = "source") -> DataFrame:
    """Plan a mix of ``share`` times the words of all documents.

    Sources in ascending order, a null source last, take ``weights`` in turn,
    repeated as needed. Returns ``(<id_col>, source, size, source_size, target, copies, taken)``
    per row: words of the text, words of its source, words wanted of the source, times the
    document is taken, and ``copies * size``. Null and empty texts have size 0. Repeated
    rows are documents of their own. Other columns of the input are not read.
    """
    sized = cut_lineage(documents.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                                         word_count(F.col(text_col)).alias("size")))
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(order) - 1, F.lit(len(weights)))
    weighted = (sized.groupBy("source").agg(F.sum("size").alias("size"))
                .withColumn("weight", F.get(F.array(*(F.lit(float(w)) for w in weights)), turn)))
    all_sources = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    total = F.sum("size").over(all_sources) * F.lit(float(share))
    planned = cut_lineage(targets(weighted.withColumn("_total", total), F.col("_total"), max_epochs).drop("_total"))
    return (repetitions(sized, planned, seed)
            .select(F.col("id").alias(id_col), "source", "size", "source_size", "target", "copies",
                    (F.col("copies") * F.col("size")).alias("taken")))


def draw(documents: DataFrame, planned: DataFrame, id_col: str = "doc_id", text_col: str = "text",
         source_col: str = "source") -> DataFrame:
    """The rows of ``documents`` as often as the result of ``mix`` takes them, with all their columns.

    Rows that repeat id, source and size are taken equally often. Columns may have any names.
    """
    plan = (planned.groupBy(F.col(id_col).alias("id"), "source", "size").agg(F.min("copies").alias("copies"))
            .where("copies > 0"))
    doc = F.col("doc")
    same = (doc[id_col].eqNullSafe(F.col("id")) & doc[source_col].eqNullSafe(F.col("source"))
            & (word_count(doc[text_col]) == F.col("size")))
    taken = documents.select(F.struct("*").alias("doc")).join(plan, same)
    return taken.select("doc", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("doc.*")
