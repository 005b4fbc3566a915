"""Delimited-text round trips, failing imports, and streams that stop and resume."""

import datetime as dt
import pathlib

import pytest

from peerlab import schemas as S
from peerlab.operators.ledger import started_ledger
from peerlab.sources import csv_io
from peerlab.sources.store import VersionedStore
from peerlab.streaming import jobs
from peerlab.streaming.io import KeyedChangelog, table_stream
from tests.conftest import rows

D = dt.date


def test_csv_round_trip_keeps_text_exactly(spark, scratch):
    # Made-up rows with the awkward text a real export meets.
    data = [(1, " lead", "a,b", D(2024, 2, 29)), (2, "", 'q"uote', None), (3, None, "line\nbreak", D(2023, 1, 1)),
            (4, "tráil ", "x\r\ny", None), (5, "CASE", "semi;colon", D(2024, 1, 1))]
    df = spark.createDataFrame(data, S.CHECKS)
    for sep in (",", ";"):
        target = f"{scratch}/checks{ord(sep)}"
        csv_io.export_csv_table(df, target, sep)
        assert rows(csv_io.read_csv_table(spark, "checks", target, sep)) == rows(df)


def test_compressed_export_reads_back_the_same(spark, scratch):
    # Made-up rows, one with a line break in a field.
    df = spark.createDataFrame([(i, "ann", "line\nbreak" if i == 3 else "C1", None) for i in range(2000)], S.CHECKS)
    sizes = {}
    for how in ("none", "gzip"):
        csv_io.export_csv_table(df, f"{scratch}/{how}", compression=how)
        assert rows(csv_io.read_csv_table(spark, "checks", f"{scratch}/{how}")) == rows(df)
        sizes[how] = sum(f.stat().st_size for f in pathlib.Path(f"{scratch}/{how}").glob("part-*"))
    assert sizes["gzip"] * 2 < sizes["none"]


def test_export_never_overwrites(spark, scratch):
    df = spark.createDataFrame([(1, "a", "b", None)], S.CHECKS)
    csv_io.export_csv_table(df, f"{scratch}/t")
    with pytest.raises(Exception):
        csv_io.export_csv_table(df, f"{scratch}/t")


@pytest.mark.parametrize("line", ["1,ann,2024-01-01,08:00:00", "1,ann,2024-01-01,08:00:00,1,9",
                                  "1,ann,2024-02-30,08:00:00,1", "x,ann,2024-01-01,08:00:00,1"])
def test_import_with_one_bad_row_appends_nothing(spark, scratch, line):
    path = f"{scratch}/in.csv"
    with open(path, "w") as f:
        f.write("id,peer,date,time,state\n2,bob,2024-01-01,09:00:00,1\n" + line + "\n")
    store = VersionedStore(spark, f"{scratch}/store")
    with pytest.raises(Exception):
        csv_io.import_csv_table(spark, store, "time_tracking", path, 1)
    assert not store.exists("time_tracking") or store.log("time_tracking").count() == 0


def test_import_reads_quoted_empty_as_empty_and_unquoted_as_null(spark, scratch):
    path = f"{scratch}/in.csv"
    with open(path, "w") as f:
        f.write('id,peer,date,time,state\n1,"",2024-01-01,,1\n2,ann ,2024-01-01,"08:00:00",2\n')
    got = rows(csv_io.import_csv_table(spark, VersionedStore(spark, f"{scratch}/s"), "time_tracking", path, 1))
    assert got == [(1, "", D(2024, 1, 1), None, 1), (2, "ann ", D(2024, 1, 1), "08:00:00", 2)]


def test_stream_ledger_resumes_without_double_counting(spark, scratch, data_dir):
    p2p = spark.read.parquet(f"{data_dir}/sf0.001/p2p.parquet")
    checks = spark.read.parquet(f"{data_dir}/sf0.001/checks.parquet")
    feed = f"{scratch}/feed"
    p2p.where("id <= 1500").coalesce(1).write.parquet(f"{feed}/a")
    sink = jobs.ledger_changelog(VersionedStore(spark, f"{scratch}/out"))
    jobs.start_ledger(table_stream(spark, f"{feed}/*", "p2p"), checks, sink, f"{scratch}/ck").awaitTermination()
    # Second delivery: the rest, plus the first half again (a re-sent feed).
    p2p.coalesce(1).write.parquet(f"{feed}/b")
    jobs.start_ledger(table_stream(spark, f"{feed}/*", "p2p"), checks, sink, f"{scratch}/ck").awaitTermination()
    assert rows(sink.current()) == rows(started_ledger(p2p, checks))


def test_daily_visitors_accept_late_rows(spark, scratch):
    tt = [(1, "ann", D(2024, 1, 20), "09:00:00", 1), (2, "bob", D(2024, 1, 20), "09:00:00", 1)]
    late = [(3, "cat", D(2024, 1, 10), "23:00:00", 1), (4, "ann", D(2024, 1, 20), "10:00:00", 1),
            (1, "ann", D(2024, 1, 20), "09:00:00", 1)]
    feed = f"{scratch}/feed"
    spark.createDataFrame(tt, S.TIME_TRACKING).coalesce(1).write.parquet(f"{feed}/a")
    store = VersionedStore(spark, f"{scratch}/out")
    v, e = KeyedChangelog(store, "v", ["day"]), KeyedChangelog(store, "e", ["day"])
    for q in jobs.start_daily_visitors(table_stream(spark, f"{feed}/*", "time_tracking"), v, e, f"{scratch}/ck"):
        q.awaitTermination()
    spark.createDataFrame(late, S.TIME_TRACKING).coalesce(1).write.parquet(f"{feed}/b")
    for q in jobs.start_daily_visitors(table_stream(spark, f"{feed}/*", "time_tracking"), v, e, f"{scratch}/ck"):
        q.awaitTermination()
    assert rows(jobs.daily_visitors(v, e)) == [(D(2024, 1, 10), 1, 1), (D(2024, 1, 20), 2, 3)]


def test_one_file_with_line_breaks_is_read_in_many_ranges(spark, scratch):
    """Made-up rows: fields span lines, and file ranges begin inside them."""
    texts = ["plain", "two\nlines", "\n\nblank lines, and ends\n", 'a "quoted"\n"word"', "x\r\ny", "", None, '"', "1,2,3\n4,5,6"]
    data = [(i, texts[i % 9], texts[i // 9 % 9], None if i % 7 else D(2024, 1, 1)) for i in range(2000)]
    df = spark.createDataFrame(data, S.CHECKS)
    csv_io.export_csv_table(df.coalesce(1), f"{scratch}/t")
    known = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        assert spark.read.text(f"{scratch}/t").select("_metadata.file_block_start").distinct().count() > 20
        assert rows(csv_io.read_csv_table(spark, "checks", f"{scratch}/t")) == rows(df)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", known)


@pytest.mark.parametrize("text,want", [
    ("id,peer_1,peer_2\r\n1,ann,bob\r\n\r\n2,\"a\r\nb\",cat\r\n", [(1, "ann", "bob"), (2, "a\r\nb", "cat")]),
    ("id,peer_1,peer_2\n1,ann,bob", [(1, "ann", "bob")]),
    ("id,peer_1,peer_2\n", []),
    ("", []),
    ("id,peer_1,peer_2\n1,ann,\"bob\n2,cat,dan\n", None),
    ("id,peer_1,peer_2\n1,an\"n,bob\n2,c\"at,dan\n", None),
    ("id,peer_1,peer_2\n1,\"ann\"x,bob\n", None)])
def test_record_ends_and_stray_quotes(spark, scratch, text, want):
    with open(f"{scratch}/in.csv", "w", newline="") as f:
        f.write(text)
    got = csv_io.read_csv_table(spark, "friends", f"{scratch}/in.csv")
    if want is None:
        with pytest.raises(Exception, match="quote"):
            got.collect()
    else:
        assert rows(got) == want
