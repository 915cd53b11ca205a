"""Layer refreshes: reruns, failures, the run log, rejects, history and the document loader."""

import datetime as dt
import tempfile

import pytest
from compare import multiset_diff
from pyspark.sql import functions as F

from wardline import jobs
from wardline.domain import GOLD_TABLE_NAMES, PAYLOAD_KEYS, SILVER_COLUMNS
from wardline.operators.refine import to_silver
from wardline.plans.layers import Refresh
from wardline.plans.merge import MergeStore, merge_changes
from wardline.sources import Layout, read_admission_extract, read_envelope
from wardline.sources.documents import csv_scan, documents_replace, rows_to_documents


@pytest.fixture(scope="module")
def small(data_root):
    return f"{data_root}/sf0.001"


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_refresh_twice_gives_same_tables_and_logs_runs(spark, small):
    layout = Layout(tempfile.mkdtemp(prefix="wardline-layout-"))
    refresh = Refresh(spark, layout)
    raw = read_envelope(spark, small)
    first = rows(refresh.run_all(raw))
    silver_1 = rows(refresh.silver_table())
    gold_1 = {t: rows(refresh.gold_table(t)) for t in GOLD_TABLE_NAMES}
    second = rows(refresh.run_all(raw))
    assert sorted(first) == sorted(second)
    assert len(first) == 10
    extra, missing = multiset_diff(silver_1, rows(refresh.silver_table()))
    assert not extra and not missing
    for t in GOLD_TABLE_NAMES:
        extra, missing = multiset_diff(gold_1[t], rows(refresh.gold_table(t)))
        assert not extra and not missing
    log = refresh.run_log()
    assert log.count() == 6
    assert log.where(~F.col("succeeded")).count() == 0
    counts = dict((r.table_name, r.row_count) for r in refresh.run_all(raw).collect())
    assert counts["patients_raw"] == raw.count()
    assert counts["patients_clean"] == to_silver(raw).count()


def test_failed_layer_stops_the_run(spark, small):
    layout = Layout(tempfile.mkdtemp(prefix="wardline-layout-"))
    refresh = Refresh(spark, layout)
    broken = read_envelope(spark, small).drop("data")
    with pytest.raises(Exception):
        refresh.run_all(broken)
    log = refresh.run_log().collect()
    assert [(r.task, r.succeeded) for r in log] == [("bronze", False)]


def test_rejects_and_silver_split(spark, small):
    refresh = Refresh(spark, Layout(tempfile.mkdtemp(prefix="wardline-layout-")))
    raw = read_envelope(spark, small)
    refresh.bronze(raw)
    silver, rejects = refresh.silver_with_rejects()
    live = raw.where(~F.col("_deleted")).count()
    assert silver.count() + rejects.count() == live
    assert silver.where(F.col("patient_id").isNull()).count() == 0
    assert set(r.reason for r in rejects.select("reason").distinct().collect()) <= {
        "missing_payload",
        "corrupt_payload",
        "missing_key",
    }


def test_restore_then_refresh(spark, small):
    refresh = Refresh(spark, Layout(tempfile.mkdtemp(prefix="wardline-layout-")))
    raw = read_envelope(spark, small)
    cutoff = dt.datetime(2026, 3, 15, tzinfo=dt.timezone.utc)
    latest = raw.agg(F.max("_synced_at")).first()[0]
    refresh.silver_for_run(raw, cutoff)
    refresh.silver_for_run(raw, latest)
    restored = rows(refresh.restore(cutoff))
    expected = rows(to_silver(raw.where(F.col("_synced_at") <= F.lit(cutoff))))
    extra, missing = multiset_diff(restored, expected)
    assert not extra and not missing
    again = rows(refresh.restore(latest))
    extra, missing = multiset_diff(again, rows(to_silver(raw)))
    assert not extra and not missing
    early = refresh.silver_for_run(raw, dt.datetime(2000, 1, 1, tzinfo=dt.timezone.utc))
    assert early.count() == 0


def test_merge_rerun_after_partial_write(spark, small):
    raw = read_envelope(spark, small)
    store = MergeStore(spark, tempfile.mkdtemp(prefix="wardline-merge-") + "/state")
    merge_changes(store, raw, until=dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc))
    # A stopped merge leaves folders of the next version without its commit row.
    partial = store.current().limit(5)
    store.state.write_buckets(partial, list(range(store.state.buckets)), 2)
    assert store.committed_version() == 1
    assert store.current().count() > 5
    merge_changes(store, raw)
    full = MergeStore(spark, tempfile.mkdtemp(prefix="wardline-merge-") + "/state")
    merge_changes(full, raw)
    extra, missing = multiset_diff(rows(store.current()), rows(full.current()))
    assert not extra and not missing


def test_documents_round_trip(spark, small):
    extract = read_admission_extract(spark, small)
    docs = rows_to_documents(extract, dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc))
    path = tempfile.mkdtemp(prefix="wardline-landing-") + "/docs"
    assert documents_replace(docs, path) == extract.count()
    assert documents_replace(docs, path) == extract.count()
    landed = spark.read.parquet(path)
    assert landed.select("_id").distinct().count() == extract.count()
    assert landed.where(F.col("_id").isNull() | F.col("_deleted") | F.col("data").isNull()).count() == 0
    inner = landed.select("_id", F.get_json_object("data", "$._id").alias("inner")).where(F.col("_id") != F.col("inner"))
    assert inner.count() == 0
    parsed = to_silver(landed, standardize=False).select(*[k for k in PAYLOAD_KEYS if k != "_id"])
    original = extract.select(F.col("patient_id").cast("int").alias("patient_id"), *[k for k in PAYLOAD_KEYS if k not in ("_id", "patient_id")])
    extra, missing = multiset_diff(rows(parsed), rows(original))
    assert not extra and not missing


def test_csv_scan_keeps_integer_types(spark, small):
    extract = read_admission_extract(spark, small)
    path = tempfile.mkdtemp(prefix="wardline-csv-") + "/extract"
    extract.write.option("header", True).csv(path)
    back = csv_scan(spark, path)
    assert dict(back.dtypes)["age"] == "int" and dict(back.dtypes)["bill_amount"] == "int"
    assert back.count() == extract.count()
    assert back.agg(F.sum("bill_amount")).first()[0] == extract.agg(F.sum("bill_amount")).first()[0]


def test_silver_schema(spark, small):
    silver = to_silver(read_envelope(spark, small))
    assert silver.columns == SILVER_COLUMNS
    assert [f.dataType.simpleString() for f in silver.schema.fields] == [
        "int", "string", "int", "string", "string", "string", "string", "string", "string", "string", "int", "string",
        "timestamp", "string",
    ]


def test_validation_recomputes_reports_of_rewritten_layers(spark, small):
    refresh = Refresh(spark, Layout(tempfile.mkdtemp(prefix="wardline-layout-")))
    raw = read_envelope(spark, small)
    refresh.run_all(raw)
    stored = {r.check_name + str(r.column_name): r.observed for r in refresh.layer_validation().where("layer = 'silver'").collect()}
    # Rewriting silver from fewer rows must not reuse the stored silver report.
    refresh.silver(bronze=raw.where(F.col("_synced_at") <= F.lit(dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc))))
    fresh = {r.check_name + str(r.column_name): r.observed for r in refresh.layer_validation().where("layer = 'silver'").collect()}
    assert fresh["min_recordsNone"] == refresh.silver_table().count()
    assert fresh["min_recordsNone"] < stored["min_recordsNone"]


def test_gold_refresh_stores_its_quality_report(spark, small, monkeypatch):
    layout = Layout(tempfile.mkdtemp(prefix="wardline-layout-"))
    monkeypatch.setattr(jobs.Layout, "fresh", lambda *_: layout)
    counts = {r.table_name: r.row_count for r in jobs.gold_refresh(spark, small).collect()}
    report = layout.read(spark, "quality", "quality_report_gold").where("check_name = 'min_records'").collect()
    assert {r.table_name: r.observed for r in report} == counts and set(counts) == set(GOLD_TABLE_NAMES)
