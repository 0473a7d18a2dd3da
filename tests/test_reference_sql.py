"""Every query that has reference SQL returns the same rows as DuckDB over the same tables."""

import datetime
import decimal
import math
import os
from collections import Counter

import duckdb
import pytest

from brickyard.plans import catalog_jobs, graph_jobs, ledger_jobs, snapshot_jobs
from brickyard.plans.reference_sql import reference_sql

MODULES = [catalog_jobs, graph_jobs, ledger_jobs, snapshot_jobs]


def job(name):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise KeyError(name)


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, datetime.datetime):
        if v.tzinfo:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    return v


def duck(data_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in os.listdir(data_dir):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(data_dir, f)}')")
    return con


@pytest.mark.parametrize("name", sorted(reference_sql()))
@pytest.mark.parametrize("which", ["odd", "sf0.01"])
def test_query_equals_reference_sql(spark, data_root, name, which):
    data_dir = os.path.join(data_root, which)
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {which} tables")
    got = Counter(tuple(norm(x) for x in r) for r in job(name)(spark, data_dir).collect())
    want = Counter(tuple(norm(x) for x in r) for r in duck(data_dir).execute(reference_sql()[name]).fetchall())
    assert got == want
