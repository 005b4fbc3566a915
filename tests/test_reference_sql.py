"""Every job with reference SQL returns exactly the rows DuckDB computes from that SQL."""

import decimal

import duckdb
import pytest

from peerlab.plans import jobs
from peerlab.plans.reference_sql import REFERENCE_SQL
from peerlab.schemas import TABLES


def _norm(row):
    return tuple(round(v, 9) if isinstance(v, float) else int(v) if isinstance(v, decimal.Decimal) else v
                 for v in row)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_dir):
    root = f"{data_dir}/{request.param}"
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return root, con


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_job_matches_reference_sql(spark, tables, name):
    root, con = tables
    got = sorted((_norm(r) for r in getattr(jobs, name)(spark, root).collect()), key=repr)
    want = sorted((_norm(r) for r in con.execute(REFERENCE_SQL[name]).fetchall()), key=repr)
    assert got == want
