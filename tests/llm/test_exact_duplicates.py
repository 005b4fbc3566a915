"""Exact duplicates against a plain grouping, also with long texts and forced collisions."""

import hashlib
import re

import pytest

from peerlab.llm import exact_duplicates as ed

SCHEMA = "doc_id long, text string, row int, size string"


def plain(docs):
    norm = [(d, re.sub(r"[\x20\x09-\x0d]+", " ", t or "")) for d, t in docs]
    out = []
    for d, t in norm:
        same = [x for x, u in norm if u == t]
        out.append((d, min(same), len(same), d == min(same), hashlib.sha256(t.encode()).hexdigest()))
    return sorted(out)


DOCS = list(enumerate(["a  b", "a\tb", "a b ", " a b", "ab", "", None, " ", "\n\n", "é ü", "é\x0bü", "x\xa0y", "x y",
                       "word " * 9000, "word  " * 9000, "word " * 8999 + "wore ", "word " * 8999 + "wor d"]))


@pytest.mark.parametrize("piece, moduli", [(1 << 18, ed.MODULI), (1000, ed.MODULI), (1000, ((3, 2), (5, 2)))])
def test_matches_plain_grouping(spark, monkeypatch, piece, moduli):
    monkeypatch.setattr(ed, "PIECE", piece)
    monkeypatch.setattr(ed, "MODULI", moduli)
    df = spark.createDataFrame([(d, t, 0, "") for d, t in DOCS], SCHEMA)
    assert sorted(tuple(r) for r in ed.exact_duplicates(df).collect()) == plain(DOCS)


def test_repeated_rows_missing_ids_and_other_columns(spark):
    rows = [(1, "a", 1, "p"), (1, "a", 1, "p"), (None, "a", 2, "q"), (None, "b", 3, None), (None, "b", 3, None), (1, "c", 4, "r")]
    df = spark.createDataFrame(rows, SCHEMA)
    kept = sorted((tuple(r) for r in ed.drop_exact_duplicates(df).collect()), key=repr)
    assert kept == sorted([(1, "a", 1, "p"), (None, "b", 3, None), (1, "c", 4, "r")], key=repr)
    assert sorted(r.group_size for r in ed.exact_duplicates(df).collect()) == [1, 2, 2, 3, 3, 3]


def test_empty_table(spark):
    df = spark.createDataFrame([], SCHEMA)
    assert ed.exact_duplicates(df).count() == 0 and ed.drop_exact_duplicates(df).columns == df.columns
