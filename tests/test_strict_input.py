"""Texts that look nearly right: worked out by hand, not by another parser."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from wardline import jobs
from wardline.domain import ENVELOPE_SCHEMA, PAYLOAD_KEYS
from wardline.functions import strict_date, title_case
from wardline.operators import analytics as A
from wardline.operators.monitor import schema_drift
from wardline.operators.refine import reject_corrupt, to_silver
from wardline.plans.layers import Refresh
from wardline.plans.state import VersionedState
from wardline.sources import Layout
from wardline.sources.documents import csv_scan

WHEN = dt.datetime(2026, 1, 5, 12)
# Deliberately malformed documents, made up for the test.
MALFORMED = ["{'patient_id': 1}", '{"city": NaN}', '{"patient_id": 4}] {"b":2}', '{"patient_id": 3}],[{"b":2}', '{"patient_id": 5}{"b":2}']


def _envelope(spark, texts):
    return spark.createDataFrame([(f"{k:024x}", t, False, WHEN) for k, t in enumerate(texts)], ENVELOPE_SCHEMA)


def test_malformed_texts_have_no_fields_and_are_rejected(spark):
    raw = _envelope(spark, MALFORMED)
    assert all(r.patient_id is None and r.city is None for r in to_silver(raw).collect())
    assert [r.reason for r in reject_corrupt(raw).collect()] == ["corrupt_payload"] * len(MALFORMED)
    assert not [r for r in schema_drift(raw, PAYLOAD_KEYS).collect() if "b" in r]


def test_last_occurrence_of_a_key_decides_even_if_quoted(spark):
    texts = ['{"patient_id": 1, "age": 45, "age": "45"}', '{"patient_id": 1, "age": "45", "age": 45}', '{"patient_id": 1, "notes": "{}", "age": 7}']
    assert [r.age for r in to_silver(_envelope(spark, texts)).collect()] == [None, 45, 7]


def test_nested_keys_and_failed_earlier_values_leave_the_last_value(spark):
    nested = '"extra": {"patient_id": "7"}'
    texts = [f'{{"patient_id": 7, "age": "x", {nested}}}', f'{{"patient_id": 7, "age": "x", "age": 30, {nested}}}', '{"patient_id": 7, "age": 7.0}', '{"patient_id": "7", "age": 99999999999}']
    raw = _envelope(spark, texts)
    assert [(r.patient_id, r.age) for r in to_silver(raw).collect()] == [(7, None), (7, 30), (7, None), (None, None)]
    assert [int(r._id, 16) for r in reject_corrupt(raw).collect()] == [0, 2, 3]


def test_dates_and_titles(spark):
    dates = spark.createDataFrame([("2025-01-01\n",), ("0000-01-01",), ("2025-01-01",), ("0001-01-01",)], "d string")
    assert [r[0] for r in dates.select(strict_date(F.col("d"))).collect()] == [None, None, dt.date(2025, 1, 1), dt.date(1, 1, 1)]
    cities = spark.createDataFrame([("new\tDELHI",), ("new\ndelhi x",), (" pune-east",)], "c string")
    assert [r[0] for r in cities.select(title_case(F.col("c"))).collect()] == ["New\tDelhi", "New\nDelhi X", " Pune-east"]


@pytest.mark.parametrize("job", [jobs.silver_upsert_stream, jobs.hospital_counts_stream, jobs.hourly_sync_volume_stream])
def test_streams_read_a_table_of_several_files(spark, data_root, tmp_path, job):
    whole = f"{data_root}/sf0.001"
    spark.read.parquet(f"{whole}/patient_docs.parquet").repartition(3).write.parquet(f"{tmp_path}/patient_docs.parquet")
    rows = lambda d: sorted(map(str, job(spark, str(d)).collect()))
    found = rows(tmp_path)
    assert found and found == rows(whole)


def test_unreadable_state_is_an_error_not_an_empty_state(spark, tmp_path):
    state = VersionedState(spark, str(tmp_path), ENVELOPE_SCHEMA, "_id")
    assert state.commits() == []
    state.fmt = "no such format"
    with pytest.raises(Exception, match="no such format"):
        state.commits()


def test_layout_tells_its_own_tables(spark, tmp_path):
    layout = Layout(str(tmp_path), register=False)
    layout.overwrite(spark.range(1), "gold", "city")
    assert layout.exists(spark, "gold", "city") and not layout.exists(spark, "gold", "other")


def test_rerun_of_a_run_without_rows_replaces_it(spark, tmp_path):
    refresh = Refresh(spark, Layout(str(tmp_path), register=False))
    assert refresh.silver_for_run(_envelope(spark, ['{"patient_id": 1}']), WHEN).count() == 1
    assert refresh.silver_for_run(_envelope(spark, []), WHEN).count() == 0


def test_census_counts_days(spark):
    stays = spark.createDataFrame([("A", "2026-01-01", "2026-01-03"), ("A", "2026-01-03", None), ("A", "2026-01-04", "2026-01-02"), ("A", "2026-01-09", None), (None, "2026-01-02", "2027-01-01")], "hospital_name string, admission_date string, discharge_date string")
    found = {(r.hospital_name, r.day.day): r.in_house for r in A.daily_census(stays, dt.date(2026, 1, 5)).collect()}
    assert found == {("A", 1): 1, ("A", 2): 1, ("A", 3): 2, ("A", 4): 1, ("A", 5): 1, (None, 2): 1, (None, 3): 1, (None, 4): 1, (None, 5): 1}


def test_row_count_diff(spark):
    ids = lambda *x: spark.createDataFrame([(i,) for i in x], "patient_id bigint")
    found = {tuple(r) for r in A.row_count_diff(ids(1, 1, 2, None), ids(1, 2, 3, None, None)).collect()}
    assert found == {(1, 2, 1), (3, 0, 1), (None, 1, 2)}


def test_csv_columns_go_by_name(spark, tmp_path):
    (tmp_path / "x.csv").write_text('city,patient_id,patient_name,age\n NA ,7,"A, ""B""\nC",\n')
    row = csv_scan(spark, str(tmp_path)).first()
    assert (row.city, row.patient_id, row.patient_name, row.age, row.disease) == (" NA ", 7, 'A, "B"\nC', None, None)


def test_bill_model_learns_a_planted_signal(spark):
    rows = [(p, "A" if p % 2 else "B", None, None, None, None, 40 if p else None, "2020-01-01", "2026-01-01", 9000 if p % 2 else 1000) for p in range(300)]
    silver = spark.createDataFrame(rows, "patient_id bigint, hospital_name string, disease string, city string, gender string, payment_method string, age int, admission_date string, discharge_date string, bill_amount int")
    found = A.bill_prediction_model(silver).first()
    assert found.rmse < 0.1 * found.baseline_rmse and found.n_left_out == 1 and found.n_train + found.n_test == 299
