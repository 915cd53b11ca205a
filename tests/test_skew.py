"""A document id holding a third of all rows: the results stay exact."""

import datetime as dt
import tempfile

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from compare import duckdb_rows, multiset_diff, spark_rows

from wardline import jobs
from wardline.duckdb_sql import statements

CHECKED = [
    "dedup_latest",
    "document_audit_trail",
    "incremental_merge",
    "bronze_profile",
    "bronze_quality",
    "duplicate_key_surplus",
    "duplicate_row_groups",
    "hospital_analysis",
    "schema_drift",
    "hourly_sync_volume_stream",
    "silver_upsert_stream",
    "hospital_counts_stream",
    "silver_quality",
    "check_duplicate_keys",
    "check_duplicate_rows",
    "reject_corrupt",
    "volume_alerts",
    "admission_anomalies",
]


@pytest.fixture(scope="module")
def skewed(data_root):
    """The sf0.01 tables with the busiest document id copied until it holds a third of the rows."""
    src = f"{data_root}/sf0.01"
    docs = pq.read_table(f"{src}/patient_docs.parquet")
    counts = pc.value_counts(docs["_id"]).to_pylist()
    hot = max(counts, key=lambda c: c["counts"])["values"]
    hot_rows = docs.filter(pc.equal(docs["_id"], hot))
    need = (docs.num_rows - 3 * hot_rows.num_rows) // 2 + 1
    copies = []
    step = 0
    while sum(t.num_rows for t in copies) < need:
        step += 1
        shifted = pc.add(hot_rows["_synced_at"], pa.scalar(dt.timedelta(seconds=step), pa.duration("us")))
        copies.append(hot_rows.set_column(3, "_synced_at", shifted.cast(docs.schema.field("_synced_at").type)))
    out = pa.concat_tables([docs] + copies)
    folder = tempfile.mkdtemp(prefix="wardline-skew-")
    pq.write_table(out, f"{folder}/patient_docs.parquet")
    for name in ("admission_extract", "run_log"):
        pq.write_table(pq.read_table(f"{src}/{name}.parquet"), f"{folder}/{name}.parquet")
    share = pc.sum(pc.equal(out["_id"], hot)).as_py() / out.num_rows
    assert share >= 1 / 3
    return folder


@pytest.mark.parametrize("name", CHECKED)
def test_hot_document_id(spark, skewed, name):
    scols, srows = spark_rows(getattr(jobs, name)(spark, skewed))
    dcols, drows = duckdb_rows(skewed, statements()[name])
    assert scols == dcols
    extra, missing = multiset_diff(srows, drows)
    assert not extra and not missing
