"""One job per operator over a folder of tables: ``(spark, root)`` to a DataFrame.

Tables are read as ``<root>/<name>.parquet``. Jobs on tokens read the vocabulary from
the folder in the environment variable ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerlab.functions.iteration import cut_lineage
from peerlab.llm import byte_pairs, quality, token_counts, url_rules, vector_codes
from peerlab.llm.byte_repeats import remove_repeated_bytes
from peerlab.llm.exact_duplicates import exact_duplicates
from peerlab.llm.mixing import mix
from peerlab.llm.near_duplicates import near_duplicates
from peerlab.llm.repeated_passages import remove_repeated_passages

#: Host, start of the path, verdict.
URL_RULES = (("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow"))


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Documents linked by sharing 85 % of their three-word shingles."""
    return near_duplicates(table(spark, root, "documents"), shingle=3, percent=85)


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How often each document is taken in a mix of 1.5 times the corpus, sources weighing 3, 1 and 2 in turn."""
    return mix(table(spark, root, "documents"), weights=(3.0, 1.0, 2.0), share=1.5, max_epochs=2.0)


def exact_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Documents whose texts differ at most in white space, and which of them stays."""
    return exact_duplicates(table(spark, root, "documents"))


def without_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Words left in each document once passages of 50 words known from earlier documents are taken out."""
    left = remove_repeated_passages(table(spark, root, "documents"), window=50)
    return left.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))


def without_repeated_bytes(spark: SparkSession, root: str) -> DataFrame:
    """Bytes left in each document once strings of 50 bytes known from earlier documents are taken out."""
    left = remove_repeated_bytes(table(spark, root, "documents"), window=50)
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def unigram_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of each document under a unigram model of the vocabulary."""
    return token_counts.count_tokens(table(spark, root, "documents"), byte_pairs.read_ranks(os.environ["TOKENIZER_DIR"]))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Pages allowed and blocked by ``URL_RULES``; pages that no rule fits are allowed."""
    rules = F.array(*(F.struct(*(F.lit(v).alias(n) for n, v in zip(("host", "path", "verdict"), rule))) for rule in URL_RULES))
    judged = url_rules.judge_urls(table(spark, root, "pages").select("page_id", "url"), spark.range(1).select(F.inline(rules)))
    return judged.select("page_id", "host", "path", "rule", "verdict")


def encoded_texts(spark: SparkSession, root: str) -> DataFrame:
    """Digests of each document's BPE token ids and of the text decoded from them."""
    ranks = byte_pairs.read_ranks(os.environ["TOKENIZER_DIR"])
    encoded = byte_pairs.encode_and_decode(table(spark, root, "documents"), ranks)
    return encoded.select("doc_id", "n_tokens", F.sha2("tokens", 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of each document by a model that has not seen the labels of a third of the ids."""
    documents = table(spark, root, "documents").select("doc_id", "text")
    labels = table(spark, root, "labels").where(quality.for_training(F.col("doc_id")))
    scored = quality.score(documents, quality.train(documents, labels))
    return scored.select("doc_id", (~quality.for_training(F.col("doc_id"))).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def vector_code_errors(spark: SparkSession, root: str) -> DataFrame:
    """Codes of all vectors, with their errors and those of all vectors of the same label."""
    coded, books = vector_codes.quantize(table(spark, root, "embeddings"))
    coded = cut_lineage(coded)
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    by_label = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return (coded.join(by_label, F.col("label").eqNullSafe(F.col("of")))
            .select(F.col("id").alias("vec_id"), "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")))
