"""The audit trail on made-up changes worked out by hand, and its spread of a busy document."""

import datetime as dt

from pyspark.sql import functions as F

from wardline import jobs
from wardline.domain import ENVELOPE_SCHEMA
from wardline.operators import audit
from wardline.operators.audit import document_changes, with_previous
from wardline.sources import read_envelope


def _at(day):
    return dt.datetime(2026, 1, day)


def test_changes_of_two_documents(spark, tmp_path):
    rows = [
        ("a", '{"patient_id": 1, "city": "X"}', False, _at(1)),
        ("a", '{"patient_id": 1, "city": "X"}', False, _at(1)),  # a replay
        ("a", '{"patient_id": 2, "city": null, "ward": "new"}', False, _at(2)),
        ("a", '{"patient_id": 2}', False, _at(3)),  # nothing differs
        ("a", '{"patient_id": 2}', True, _at(3)),
        ("a", None, None, _at(4)),  # nothing there before or after
        ("a", None, False, _at(5)),
        ("b", "", True, _at(1)),
        ("b", '{"age": 4}', False, _at(2)),
    ]
    found = document_changes(spark.createDataFrame(rows[::-1], ENVELOPE_SCHEMA).repartition(3), f"{tmp_path}/versions")
    assert sorted((tuple(r) for r in found.collect()), key=str) == sorted([
        ("a", _at(1), "created", None, None, None),
        ("a", _at(2), "updated", "patient_id", "1", "2"),
        ("a", _at(2), "updated", "city", "X", None),
        ("a", _at(3), "deleted", None, None, None),
        ("a", _at(5), "created", None, None, None),
        ("b", _at(2), "created", None, None, None),
    ], key=str)


def test_created_minus_deleted_tells_current_documents(spark, data_root):
    small = f"{data_root}/sf0.001"
    sign = F.when(F.col("change") == "created", 1).when(F.col("change") == "deleted", -1).otherwise(0)
    left = jobs.document_audit_trail(spark, small).groupBy("_id").agg(F.sum(sign).alias("n")).where("n <> 0").collect()
    current = {r._id for r in jobs.incremental_merge(spark, small).select("_id").collect()}
    assert {r._id for r in left} == current and all(r.n == 1 for r in left)


def test_busy_document_spreads_over_ranges(spark, data_root, tmp_path):
    rows = read_envelope(spark, f"{data_root}/sf0.001").select("_id", "_synced_at").distinct().withColumn("_id", F.lit("same"))
    merging = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(merging, "false")  # small ranges would be joined
    try:
        found = with_previous(rows, ["_id", "_synced_at"], ["_synced_at"], f"{tmp_path}/ranges")
    finally:
        spark.conf.unset(merging)
    sizes = [r["count"] for r in spark.read.parquet(f"{tmp_path}/ranges").groupBy("_range").count().collect()]
    assert len(sizes) > 4 and max(sizes) < sum(sizes) / 3
    times = sorted(r[0] for r in rows.select("_synced_at").collect())
    pairs = sorted((r._synced_at, r.previous and r.previous._synced_at) for r in found.collect())
    assert pairs == list(zip(times, [None, *times[:-1]]))


def test_ranges_grow_with_the_texts(spark, data_root, tmp_path, monkeypatch):
    raw = read_envelope(spark, f"{data_root}/sf0.001")
    whole = sorted(map(str, document_changes(raw, f"{tmp_path}/few").collect()))
    monkeypatch.setattr(audit, "TASK_BYTES", 8000, raising=False)
    assert sorted(map(str, document_changes(raw, f"{tmp_path}/many").collect())) == whole
    assert spark.read.parquet(f"{tmp_path}/many").select("_range").distinct().count() > 2 * spark.sparkContext.defaultParallelism


def test_costly_columns_are_made_once_and_ranges_dealt_once(spark, data_root, tmp_path):
    raw = read_envelope(spark, f"{data_root}/sf0.001")
    made = spark.sparkContext.accumulator(0)

    def measured(text):
        made.add(1)
        return len(text or "")

    size = F.udf(measured, "int")
    rows = raw.select("_id", "_synced_at", "data").distinct()
    found = with_previous(rows, ["_id", "_synced_at", "data"], ["size"], f"{tmp_path}/sizes", 5, lambda dealt: dealt.select("_id", size("data").alias("size")))
    assert found.columns == ["_id", "size", "previous"] and found.count() == made.value == rows.count()

    changes = document_changes(raw, f"{tmp_path}/versions")
    changes.collect()
    assert "ReusedExchange" in changes._jdf.queryExecution().executedPlan().toString()
    assert "data" not in spark.read.parquet(f"{tmp_path}/versions").columns


def test_versions_of_one_moment_follow_their_rank_and_text(spark, tmp_path):
    texts = [None, "", '{"age": 1}', '{"age": 2}', "not json"]  # made up, some on purpose no documents
    rows = [("a", text, flag, _at(1)) for text in texts for flag in (None, False, True)] * 2
    found = document_changes(spark.createDataFrame(rows, ENVELOPE_SCHEMA), f"{tmp_path}/versions").collect()
    assert sorted((r.change, r.old_value, r.new_value) for r in found if r.change != "updated") == [("created", None, None), ("deleted", None, None)]
    assert sorted((r.old_value or "", r.new_value or "") for r in found if r.change == "updated") == [("", "1"), ("1", "2")]
