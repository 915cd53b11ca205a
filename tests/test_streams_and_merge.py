"""Streaming and incremental jobs against the batch answer, in any batches and across restarts."""

import datetime as dt
import tempfile

import pyarrow.parquet as pq
import pytest
from compare import duckdb_rows, multiset_diff, spark_rows
from pyspark.sql import functions as F

from wardline.duckdb_sql import DASHBOARD_STREAM, HOURLY_SYNC_VOLUME_STREAM, HOSPITAL_COUNTS_STREAM, INCREMENTAL_MERGE
from wardline.plans import state
from wardline.plans.merge import MergeStore, merge_changes
from wardline.sources import read_envelope
from wardline.streaming.dashboard import DashboardSink, current_widgets, run_dashboard_stream
from wardline.streaming.upsert import HospitalSink, run_document_stream
from wardline.streaming.volume import hourly_volume, run_hourly_volume_stream

UTC = dt.timezone.utc


@pytest.fixture(scope="module")
def small(data_root):
    return f"{data_root}/sf0.001"


def split_files(src, parts, reverse=True):
    """Writes the envelope as ``parts`` files, later syncs in earlier files, so late rows abound."""
    table = pq.read_table(f"{src}/patient_docs.parquet")
    folder = tempfile.mkdtemp(prefix="wardline-stream-src-")
    order = table.sort_by([("_synced_at", "descending" if reverse else "ascending")])
    n = order.num_rows
    paths = []
    for i in range(parts):
        chunk = order.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        path = f"{folder}/part-{i:03d}.parquet"
        paths.append((path, chunk))
    return folder, paths


def write(paths, which):
    for i in which:
        pq.write_table(paths[i][1], paths[i][0])


def same(spark_df, tables_dir, sql):
    scols, srows = spark_rows(spark_df)
    dcols, drows = duckdb_rows(tables_dir, sql)
    assert scols == dcols
    extra, missing = multiset_diff(srows, drows)
    assert not extra and not missing, (list(extra.items())[:2], list(missing.items())[:2])


def test_upsert_stream_in_reverse_batches_with_restart(spark, small):
    folder, paths = split_files(small, 4)
    work = tempfile.mkdtemp(prefix="wardline-stream-work-")
    write(paths, [0, 1])
    run_document_stream(HospitalSink(spark, work), folder, max_files_per_trigger=1)
    write(paths, [2, 3])
    sink = HospitalSink(spark, work)
    run_document_stream(sink, folder, max_files_per_trigger=1)
    same(sink.current(), small, INCREMENTAL_MERGE)
    same(sink.hospitals(), small, HOSPITAL_COUNTS_STREAM)
    # Rerunning with nothing new changes nothing.
    run_document_stream(sink, folder, max_files_per_trigger=1)
    same(sink.current(), small, INCREMENTAL_MERGE)


@pytest.mark.parametrize("reverse", [True, False])
def test_dashboard_in_batches_with_restart(spark, small, reverse):
    folder, paths = split_files(small, 3, reverse)
    work = tempfile.mkdtemp(prefix="wardline-dashboard-work-")
    write(paths, [0])
    run_dashboard_stream(spark, folder, work, max_files_per_trigger=1)
    write(paths, [1, 2])
    run_dashboard_stream(spark, folder, work, max_files_per_trigger=1)
    same(run_dashboard_stream(spark, folder, work, max_files_per_trigger=1), small, DASHBOARD_STREAM)


def test_repeated_batch_and_last_document_of_a_category(spark, tmp_path):
    schema = "_id string, data string, _deleted boolean, _synced_at timestamp"
    at = lambda day: dt.datetime(2026, 1, day, tzinfo=UTC)
    batches = [
        [("a", '{"disease": "flu", "city": "x"}', False, at(2)), ("b", '{"disease": "cold", "city": "x"}', False, at(2)), ("c", '{"disease": "cold"}', False, at(2))],
        [("b", None, True, at(3)), ("c", '{"disease": "flu"}', False, at(3)), ("a", '{"disease": "cold"}', False, at(1))],
    ]
    sink = DashboardSink(spark, str(tmp_path))
    for number, rows in [(0, batches[0]), (1, batches[1]), (1, batches[1])]:
        sink(spark.createDataFrame(rows, schema), number)
    found = {(r.widget, r.dimension, r.value) for r in current_widgets(sink.totals.read()).collect() if r.widget in ("diseases", "top_disease", "cities")}
    assert found == {("diseases", "Flu", 2.0), ("top_disease", "Flu", None), ("cities", "X", 1.0), ("cities", None, 1.0)}


def test_hourly_stream_with_restart(spark, small):
    folder, paths = split_files(small, 3)
    work = tempfile.mkdtemp(prefix="wardline-hourly-work-")
    write(paths, [0])
    run_hourly_volume_stream(spark, folder, work, max_files_per_trigger=1)
    write(paths, [1, 2])
    run_hourly_volume_stream(spark, folder, work, max_files_per_trigger=1)
    run_hourly_volume_stream(spark, folder, work, max_files_per_trigger=1)
    same(hourly_volume(spark, work), small, HOURLY_SYNC_VOLUME_STREAM)


@pytest.mark.parametrize(
    "mark",
    [dt.datetime(2020, 1, 1, tzinfo=UTC), dt.datetime(2026, 3, 1, tzinfo=UTC), dt.datetime(2030, 1, 1, tzinfo=UTC)],
)
def test_merge_same_for_every_mark_and_idempotent(spark, small, mark):
    raw = read_envelope(spark, small)
    store = MergeStore(spark, tempfile.mkdtemp(prefix="wardline-merge-") + "/state")
    merge_changes(store, raw, until=mark)
    merge_changes(store, raw)
    same(store.current(), small, INCREMENTAL_MERGE)
    merge_changes(store, raw)
    same(store.current(), small, INCREMENTAL_MERGE)
    assert store.committed_version() == 3


def test_small_change_rewrites_one_bucket(spark, small):
    raw = read_envelope(spark, small)
    store = MergeStore(spark, tempfile.mkdtemp(prefix="wardline-merge-") + "/state", buckets=16)
    merge_changes(store, raw)
    before = store.state.latest_versions()
    assert set(before.values()) == {1}
    one = raw.where("_deleted = false").orderBy("_synced_at").limit(1).collect()[0]
    later = spark.createDataFrame(
        [(one._id, None, True, dt.datetime(2031, 1, 1, tzinfo=UTC))], "_id string, data string, _deleted boolean, _synced_at timestamp"
    )
    merge_changes(store, later)
    after = store.state.latest_versions()
    assert sum(1 for b in after if after[b] == 2) == 1
    assert store.current().where(f"_id = '{one._id}'").count() == 0
    assert store.high_water_mark() == dt.datetime(2031, 1, 1)


def test_bucket_emptied_by_deletes_stays_empty(spark):
    schema = "_id string, data string, _deleted boolean, _synced_at timestamp"
    t1, t2 = dt.datetime(2026, 1, 1, tzinfo=UTC), dt.datetime(2026, 1, 2, tzinfo=UTC)
    docs = [(f"doc{i}", f'{{"patient_id": {i}}}', False, t1) for i in range(3)]
    store = MergeStore(spark, tempfile.mkdtemp(prefix="wardline-merge-") + "/state", buckets=512)
    merge_changes(store, spark.createDataFrame(docs, schema))
    buckets = store.state.latest_versions()
    assert len(buckets) == 3
    # Deleting every document empties every bucket; none may fall back to version 1.
    deletes = spark.createDataFrame([(d[0], None, True, t2) for d in docs], schema)
    merge_changes(store, deletes)
    assert store.current().count() == 0
    assert set(store.state.latest_versions().values()) == {2}


def test_small_merge_leaves_most_of_a_large_state_alone(spark, monkeypatch):
    monkeypatch.setattr(state, "BUCKET_ROWS", 10)  # stands for a large table
    schema = "_id string, data string, _deleted boolean, _synced_at timestamp"
    at = lambda day: F.lit(dt.datetime(2026, 1, day, tzinfo=UTC))
    docs = spark.range(5000).select(F.col("id").cast("string").alias("_id"), F.lit('{"patient_id": 1}').alias("data"), F.lit(False).alias("_deleted"), at(1).alias("_synced_at"))
    path = tempfile.mkdtemp(prefix="wardline-merge-") + "/state"
    merge_changes(MergeStore(spark, path), docs)
    store = MergeStore(spark, path)  # a later session finds the number of buckets with the state
    merge_changes(store, spark.createDataFrame([(str(k), None, True, dt.datetime(2026, 1, 2, tzinfo=UTC)) for k in range(40)], schema))
    rewritten = [v for v in store.state.latest_versions().values() if v == 2]
    assert store.state.buckets == 500 and 0 < len(rewritten) <= 40 and store.current().count() == 4960
