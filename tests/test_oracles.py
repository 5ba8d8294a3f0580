"""Every Spark job that has a DuckDB statement must return exactly its rows."""

import os

import pytest

from docmill.plans import sql
from tests.oracle_support import duckdb_rows, job, spark_rows

SCALES = ["sf0.001", "odd"]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sql.names())
def test_matches_duckdb(spark, data_dir, name, scale):
    root = os.path.join(data_dir, scale)
    if not os.path.isdir(root):
        pytest.skip(f"no {scale} tables next to the scale folders")
    want_cols, want = duckdb_rows(root, sql.load(name))
    got_cols, got = spark_rows(job(name)(spark, root))
    assert got_cols == want_cols
    assert len(got) == len(want)
    assert got == want
