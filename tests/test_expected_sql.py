"""Jobs over the sf0.01 tables against DuckDB SQL stating their results."""

import datetime as dt
import math
import os
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewire.plans import jobs
from tidewire.plans.expected_sql import EXPECTED_SQL

TABLES = ["decoded_reports", "code_rules", "gold_positions", "vessel_registry", "dead_letter_log", "ais_lines"]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    """The sf0.01 tables, and the small copy with nulls and repeated rows and keys."""
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        return int(v.timestamp() * 1_000_000)
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _spark_rows(df):
    cols = [F.unix_micros(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.TimestampType) else F.col(f.name)
            for f in df.schema.fields]
    return [tuple(_norm(x) for x in r) for r in df.select(*cols).collect()]


def _duck_rows(con, sql, columns):
    rel = con.sql(sql)
    out = []
    for r in rel.fetchall():
        row = dict(zip(rel.columns, r))
        out.append(tuple(_norm(row[c]) for c in columns))
    return out


@pytest.mark.parametrize("name", sorted(EXPECTED_SQL))
def test_job_matches_expected_sql(spark, duck, folder, name):
    df = getattr(jobs, name)(spark, folder)
    got = _spark_rows(df)
    want = _duck_rows(duck, EXPECTED_SQL[name], df.columns)
    assert len(got) == len(want)
    diff = Counter(got) - Counter(want)
    assert not diff, list(diff.items())[:5]
