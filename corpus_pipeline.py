"""From raw documents to token ids: quality, exact and near duplicates, source mix, encoding.

Documents have the columns ``doc_id``, ``text`` and ``source``. All others, whatever their names, pass through
unchanged up to encoding. Every stage takes an empty table and gives one back. Null texts count as empty ones.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerlab.functions.columns import unused_name
from peerlab.functions.iteration import cut_lineage, release
from peerlab.llm import byte_pairs, quality
from peerlab.llm.exact_duplicates import drop_exact_duplicates
from peerlab.llm.mixing import draw, mix
from peerlab.llm.near_duplicates import near_duplicates


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents at least as likely good as bad to the classifier, which learns from the table of labels.

    Empty texts are scored like any other, and repeated rows alike. Without usable labels all documents stay.
    """
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(quality.for_training(F.col("doc_id")))
    model = quality.train(docs, labels)
    score = unused_name(docs, "score")
    return quality.score(docs, model, name=score).where(F.col(score) >= quality.even_score(model)).drop(score)


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts, the one of smallest id; one of all empty texts."""
    return drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group linked by sharing 80 % of their five-word shingles: the one of smallest id.

    Rows are told apart by a stored number that rises with the id, as different texts can share an id.
    Rows without an id come after all others. Texts without words are linked with nothing and stay.
    """
    row = unused_name(docs, "row")
    order = (F.col("doc_id").asc_nulls_last(), F.xxhash64("text").asc())
    rows = cut_lineage(docs.repartitionByRange(*order).sortWithinPartitions(*order)
                       .withColumn(row, F.monotonically_increasing_id()))
    dropped = near_duplicates(rows, id_col=row, shingle=5, percent=80).where("NOT kept").select(row)
    return rows.join(dropped, row, "left_anti").drop(row)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as a mix of 1.5 times their words takes them, sources weighing 3, 1 and 2 in turn.

    Rows without a source form a source of their own, the last.
    """
    return draw(docs, mix(docs))


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, and the digest of the text that they decode to; empty texts have no tokens."""
    ranks = byte_pairs.read_ranks(os.environ["TOKENIZER_DIR"])
    decoded = byte_pairs.encode_and_decode(docs, ranks)
    return decoded.select("doc_id", "n_tokens", "tokens", F.sha2("decoded", 256).alias("decoded_sha256"))


STAGES = [
    ("quality classifier", good_quality),
    ("exact dedup", without_copies),
    ("near dedup", without_near_copies),
    ("source mix", mixed_sources),
    ("encoding", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each but the last is written before the next one reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        following = cut_lineage(stage(spark, docs, sf_dir))
        release(docs)
        docs = following
    return STAGES[-1][1](spark, docs, sf_dir)
