"""Every job on empty tables: it runs, and matches DuckDB where a statement exists."""

import inspect
import tempfile

import pyarrow.parquet as pq
import pytest
from compare import duckdb_rows, multiset_diff, spark_rows

from wardline import jobs
from wardline.duckdb_sql import statements

JOBS = sorted(
    name
    for name, fn in vars(jobs).items()
    if inspect.isfunction(fn) and not name.startswith("_") and fn.__module__ == jobs.__name__
)


@pytest.fixture(scope="module")
def empty_tables(data_root):
    folder = tempfile.mkdtemp(prefix="wardline-empty-")
    for name in ("patient_docs", "admission_extract", "run_log"):
        table = pq.read_table(f"{data_root}/sf0.001/{name}.parquet")
        pq.write_table(table.slice(0, 0), f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("name", JOBS)
def test_job_on_empty_tables(spark, empty_tables, name):
    scols, srows = spark_rows(getattr(jobs, name)(spark, empty_tables))
    sql = statements().get(name)
    if sql is None:
        return
    dcols, drows = duckdb_rows(empty_tables, sql)
    assert scols == dcols
    extra, missing = multiset_diff(srows, drows)
    assert not extra and not missing, (srows, drows)
