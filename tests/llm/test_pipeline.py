"""Stages of the corpus pipeline: what they keep."""

import hashlib

import corpus_pipeline


def test_keeps_texts_more_likely_good_than_bad(spark, tmp_path):
    """Two of three copies of one text are good: a smaller share than of all texts, but most of them."""
    kinds = [("plain words", 1)] * 20 + [("JUNK!!", 0)] * 2 + [("12 34", 1)] * 2 + [("12 34", 0)]  # invented texts and labels
    docs = [(i, *kinds[i % len(kinds)]) for i in range(2500)]
    spark.createDataFrame([(i, q) for i, _, q in docs], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    df = spark.createDataFrame([(i, t) for i, t, _ in docs], "doc_id long, text string")
    kept = corpus_pipeline.good_quality(spark, df, str(tmp_path)).groupBy("text").count().collect()
    assert {tuple(r) for r in kept} == {("plain words", 2000), ("12 34", 300)}


def test_near_copies_leave_other_texts_of_their_id(spark):
    words = [f"w{i}" for i in range(200)]
    copy, other = " ".join([*words[:-1], "end"]), " ".join(reversed(words))
    rows = [(7, copy), (7, other), (3, " ".join(words)), (None, copy + " too"), (9, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    kept = {tuple(r) for r in corpus_pipeline.without_near_copies(spark, df, "").collect()}
    assert kept == {(7, other), (3, " ".join(words)), (9, None)}


CLASHING = ["row", "Score", "doc", "id", "copies", "size", "_row", "_score", "_id", "_copy"]


def small_corpus(spark, folder, n):
    """Invented documents: ten of 60 own words each, a near copy and a respaced copy of the first, one null and one empty."""
    texts = [" ".join(f"w{d}x{i}" for i in range(60)) for d in range(10)]
    texts += [texts[0] + " more", texts[0].replace(" ", "  "), None, ""]
    data = [(i, t, "web" if i % 2 else None, *(f"{c}{i}" for c in CLASHING)) for i, t in enumerate(texts)][:n]
    schema = "doc_id long, text string, source string, " + ", ".join(f"{c} string" for c in CLASHING)
    spark.createDataFrame(data, schema).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    return data


def test_stages_pass_all_columns_through(spark, tmp_path):
    data = small_corpus(spark, tmp_path, 14)
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == columns
    assert sorted(tuple(r) for r in docs.collect()) == [*data[:10], data[12]]
    mixed = corpus_pipeline.mixed_sources(spark, docs, str(tmp_path))
    assert mixed.columns == columns
    # Five documents of 60 words a source; 900 words are wanted, and no source gives more than twice its own.
    taken = [tuple(r) for r in mixed.collect()]
    assert set(taken) <= {*data[:10], data[12]}
    assert sum(r[2] is None and r[1] is not None for r in taken) == 5
    assert sum(r[2] == "web" for r in taken) == 10


def test_whole_run_encodes_what_stays(spark, tmp_path):
    data = small_corpus(spark, tmp_path, 14)
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    digests = {i: hashlib.sha256((text or "").encode()).hexdigest() for i, text, *_ in data}
    assert {r.doc_id for r in found} <= {*range(10), 12} and {1, 3, 5, 7, 9} <= {r.doc_id for r in found}
    assert all(r.decoded_sha256 == digests[r.doc_id] and len(r.tokens) == 4 * r.n_tokens for r in found)


def test_run_on_empty_tables(spark, tmp_path):
    small_corpus(spark, tmp_path, 0)
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
