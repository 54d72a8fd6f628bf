"""Jobs over raw tables against their plain-SQL statements, run by DuckDB."""

import os

import duckdb
import pytest

from rota import entrypoints as E
from rota.operators import availability, quality

CASES = [
    ("late_replies", availability.LATE_REPLIES_SQL),
    ("availability_upsert", availability.CURRENT_AVAILABILITY_SQL),
    ("duplicate_deliveries", quality.REPEATED_DELIVERIES_SQL),
]


def _plain(v):
    return v.replace(tzinfo=None) if getattr(v, "tzinfo", None) is not None else v


def _duckdb(root, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in os.listdir(root):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(root, f)}')")
    return {tuple(_plain(v) for v in r) for r in con.execute(sql).fetchall()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name, sql", CASES)
def test_job_matches_sql(spark, data_root, folder, name, sql):
    root = os.path.join(data_root, folder)
    if not os.path.isdir(root):
        pytest.skip(f"no {folder} folder")
    got = {tuple(_plain(v) for v in r) for r in getattr(E, name)(spark, root).collect()}
    assert got == _duckdb(root, sql)
