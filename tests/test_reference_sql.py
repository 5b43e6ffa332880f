"""The jobs against their SQL statements, run on DuckDB over the same tables."""

from decimal import Decimal

import duckdb
import pytest

from martforge import queries as q
from martforge.plans import reference_sql as R

TABLES = ["online_staged", "offline_staged", "online_feed", "offline_feed"]


def _norm(v):
    if v is None:
        return ("",)
    if isinstance(v, float):
        return ("f", round(v, 9))
    if isinstance(v, Decimal):
        return ("d", str(v.normalize()))
    if hasattr(v, "isoformat"):
        return ("t", v.isoformat())
    return ("v", str(v))


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def duck(request, data_root):
    import os
    folder = os.path.join(data_root, request.param)
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return folder, con


@pytest.mark.parametrize("name", R.names())
def test_job_equals_statement(spark, duck, name):
    folder, con = duck
    expected = sorted(tuple(_norm(v) for v in row) for row in con.execute(R.statement(name)).fetchall())
    df = getattr(q, name)(spark, folder)
    got = sorted(tuple(_norm(v) for v in row) for row in df.collect())
    assert got == expected
