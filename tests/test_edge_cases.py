"""Edge cases on small rows built here; the expected values are worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from wardline.domain import ENVELOPE_SCHEMA, SILVER_COLUMNS
from wardline.functions import age_band, life_stage, month_number, strict_date, title_case, utc_date
from wardline.operators import envelope as E
from wardline.operators import quality as Q
from wardline.operators import reports as R
from wardline.operators import summaries as S
from wardline.operators.refine import reject_corrupt, to_silver

T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def envelope(spark, rows):
    return spark.createDataFrame(rows, ENVELOPE_SCHEMA)


def live(spark, payloads):
    return envelope(spark, [(f"d{i}", p, False, T0) for i, p in enumerate(payloads)])


PARSE_CASES = [
    ('{"patient_id":1,"age":45}', 1, 45),
    ('{"patient_id":1,"age":"45"}', 1, None),
    ('{"patient_id":1,"age":45.0}', 1, None),
    ('{"patient_id":1,"age":3000000000}', 1, None),
    ('{"patient_id":1,"Age":45}', 1, None),
    ('{"patient_id":1,"age":45,"age":46}', 1, 46),
    ('{"patient_id":1,"age":45,"city":"Pu', None, None),
    ('[{"patient_id":1}]', None, None),
    ("null", None, None),
    ("{}", None, None),
    ("", None, None),
    ("   ", None, None),
    (None, None, None),
    ("not json", None, None),
    ('{"patient_id":1} trailing text', None, None),
    ('{"patient_id":-0,"age":2147483647}', 0, 2147483647),
    ('{"patient_id":"12","age":7}', None, 7),
    ('{"patient_id":1,"age":45,"age":"x"}', 1, None),
    ('{"patient_id":1,"age":"x","age":45}', 1, 45),
    ('{"patient_id":1,"age":45,"age":null}', 1, None),
    ('{"patient_id":1}{"age":2}', None, None),
    ('{"patient_id":1} {"age":2}', None, None),
    ('{"patient_id":1},{"age":2}', None, None),
    ('{"patient_id":1}}', None, None),
    ('{"patient_id":1,"notes":"a } { b }}","age":3}', 1, 3),
    ('{"patient_id":1,"x":{"y":{"z":[{"a":1},{"b":2}]}},"age":4}', 1, 4),
]


@pytest.mark.parametrize("payload,pid,age", PARSE_CASES)
def test_payload_parse(spark, payload, pid, age):
    row = to_silver(live(spark, [payload])).first()
    assert (row.patient_id, row.age) == (pid, age)


def test_text_values_keep_json_text(spark):
    row = to_silver(live(spark, ['{"city": {"a": [1, 2]}, "gender": 12, "doctor_name": "Dr. X "}'])).first()
    assert row.city == '{"a":[1,2]}'
    assert row.gender == "12"
    assert row.doctor_name == "Dr. X "


def test_standardising(spark):
    p = '{"gender": " male", "city": "new DELHI", "disease": "COVID-19", "payment_method": "cash "}'
    row = to_silver(live(spark, [p])).first()
    assert (row.gender, row.city, row.disease, row.payment_method) == (" MALE", "New Delhi", "Covid-19", "cash ")


def test_title_case_cases(spark):
    df = spark.createDataFrame([("COVID-19",), ("navi-mumbai",), ("new DELHI",), (" talu ghat",)], "x string")
    assert [r[0] for r in df.select(title_case(F.col("x"))).collect()] == ["Covid-19", "Navi-mumbai", "New Delhi", " Talu Ghat"]


def test_delete_flag_filter(spark):
    rows = [("a", "{}", False, T0), ("b", "{}", True, T0), ("c", "{}", None, T0)]
    assert to_silver(envelope(spark, rows)).count() == 1


def test_life_stage_and_age_band(spark):
    ages = [-1, 17, 18, 29, 30, 44, 45, 59, 60, None]
    df = spark.createDataFrame([(a,) for a in ages], "age int")
    out = df.select(life_stage(F.col("age")).alias("s"), age_band(F.col("age")).alias("b")).collect()
    assert [r.s for r in out] == ["Child", "Child", "Adult", "Adult", "Adult", "Adult", "Adult", "Adult", "Senior Citizen", "Senior Citizen"]
    assert [r.b for r in out] == ["0-17", "0-17", "18-29", "18-29", "30-44", "30-44", "45-59", "45-59", "60+", "60+"]


def test_strict_dates(spark):
    texts = ["2023-06-24", "2024-06-01", "2023-02-30", "24-06-2023", "2023-6-5", "2023-06-24 ", None]
    df = spark.createDataFrame([(t,) for t in texts], "d string")
    months = [r[0] for r in df.select(month_number(F.col("d"))).collect()]
    assert months == [6, 6, None, None, None, None, None]
    assert df.select(strict_date(F.col("d"))).first()[0] == dt.date(2023, 6, 24)


def test_utc_date_ignores_session_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 1, 1, 23, 30, tzinfo=dt.timezone.utc),)], "t timestamp")
    assert df.select(utc_date(F.col("t"))).first()[0] == dt.date(2026, 1, 1)


def test_duplicate_counts_tell_keys_from_rows(spark):
    rows = [("a", 1), ("a", 1), ("a", 1), ("b", 1), ("b", 2), (None, 1), (None, 2)]
    df = spark.createDataFrame(rows, "k string, v int")
    assert Q.check_duplicate_keys(df, ["k"]).first().duplicate_keys == 3
    assert Q.check_duplicate_rows(df).first().duplicate_rows == 2
    assert E.duplicate_key_surplus(df, ["k"]).first().duplicate_records == 4


def test_dedup_latest_then_filter(spark):
    t1, t2 = T0, T0 + dt.timedelta(days=1)
    rows = [
        ("d1", '{"patient_id": 1, "bill_amount": 10}', False, t1),
        ("d1", '{"patient_id": 1, "bill_amount": 20}', False, t2),
        ("d2", '{"patient_id": 2}', False, t1),
        ("d2", '{"patient_id": 2}', True, t2),
    ]
    latest = E.dedup_latest(envelope(spark, rows))
    out = to_silver(latest).collect()
    assert [(r.patient_id, r.bill_amount) for r in out] == [(1, 20)]


def test_dedup_latest_ties(spark):
    rows = [
        ("d1", '{"a": 1}', False, T0),
        ("d1", '{"a": 2}', None, T0),
        ("d1", '{"a": 0}', True, T0),
        ("d2", "b", False, T0),
        ("d2", "a", False, T0),
        ("d2", None, False, T0),
        ("d3", "x", False, T0),
        ("d3", "x", False, T0),
    ]
    out = {r._id: (r.data, r._deleted) for r in E.dedup_latest(envelope(spark, rows)).collect()}
    assert out == {"d1": ('{"a": 0}', True), "d2": ("b", False), "d3": ("x", False)}


def test_empty_strings_and_ranges(spark):
    df = spark.createDataFrame([("",), (" ",), (None,)], "t string")
    assert Q.check_empty_strings(df, ["t"]).first().empty_count == 1
    nums = spark.createDataFrame([(-1.0,), (0.0,), (120.0,), (121.0,), (None,), (float("nan"),)], "x double")
    assert Q.check_range(nums, [("x", 0, 120)]).first().out_of_range == 3


def test_top_bills_ties_take_lowest_ids(spark):
    payloads = [f'{{"patient_id": {i}, "bill_amount": 500}}' for i in range(11, 0, -1)]
    out = S.top_bills(to_silver(live(spark, payloads))).collect()
    assert [r.patient_id for r in out] == list(range(1, 11))


def test_empty_silver(spark):
    silver = to_silver(envelope(spark, []))
    assert silver.columns == SILVER_COLUMNS
    assert S.summary(silver, "hospital_analysis").count() == 0
    kpis = R.dash_kpis(silver).first()
    assert (kpis.total_patients, kpis.average_age, kpis.total_revenue) == (0, None, None)
    assert Q.check_min_records(silver).first().passed is False
    assert R.dash_top_disease(S.summary(silver, "disease_analysis")).count() == 0
    c = Q.completeness(silver).first()
    assert (c.completeness_pct, c.passed) == (None, False)


def test_reject_reasons(spark):
    payloads = [
        None,
        "  ",
        "not json",
        '{"patient_id": 1, "age": "45"}',
        '{"age": 45}',
        '{"patient_id": 7, "ward": "A"}',
        '{"patient_id": 1} tail',
        '{"patient_id": 1, "age": 45, "age": "x"}',
        '{"patient_id": 1, "age": "x", "age": 45}',
        '{"patient_id": 1}{"age": 2}',
        '{"patient_id": 1, "notes": "} {"}',
    ]
    out = {r._id: r.reason for r in reject_corrupt(live(spark, payloads)).collect()}
    assert out == {
        "d0": "missing_payload",
        "d1": "missing_payload",
        "d2": "corrupt_payload",
        "d3": "corrupt_payload",
        "d4": "missing_key",
        "d6": "corrupt_payload",
        "d7": "corrupt_payload",
        "d9": "corrupt_payload",
    }


def test_quarantine_parses_each_text_once(spark, sf001):
    from wardline.operators.refine import classify_live
    from wardline.sources import read_envelope

    raw = read_envelope(spark, sf001)
    parses = lambda df: df._jdf.queryExecution().executedPlan().toString().count("from_json")
    assert parses(reject_corrupt(raw)) == parses(classify_live(raw)) > 0
    reasons = classify_live(raw).select("_id", "data", "_synced_at", "reason").collect()
    assert sorted(map(str, reject_corrupt(raw).collect())) == sorted(str(r) for r in reasons if r.reason is not None)


def test_rejects_plus_accepted_equal_live(spark, sf001):
    from wardline.operators.refine import accepted_of, classify_live
    from wardline.sources import read_envelope

    raw = read_envelope(spark, sf001)
    classified = classify_live(raw)
    live_rows = E.filter_live(raw).count()
    assert accepted_of(classified).count() + classified.where("reason IS NOT NULL").count() == live_rows


def test_average_age_rounds_halves_away_from_zero(spark):
    silver = spark.createDataFrame([(0, 1), (0, 1), (0, 1), (1, 1)], "age int, bill_amount int")
    assert R.dash_kpis(silver).first().average_age == 0.3


def test_null_label_and_unstandardised_silver(spark):
    df = spark.createDataFrame([(None,), (5,)], "age int")
    assert [r[0] for r in df.select(age_band(F.col("age"), "unknown")).collect()] == ["unknown", "0-17"]
    p = '{"patient_id": 1, "gender": " male", "city": "new DELHI"}'
    raw = to_silver(live(spark, [p]), standardize=False)
    assert raw.columns == SILVER_COLUMNS[:-1]
    row = raw.first()
    assert (row.gender, row.city) == (" male", "new DELHI")


def test_row_counts_and_schema_profile(spark):
    df = spark.createDataFrame([("a", 1), ("a", 1), (None, None)], "k string, v int")
    assert Q.row_count(df).first().total_records == 3
    assert Q.distinct_row_count(df).first().distinct_records == 2
    assert [tuple(r) for r in Q.schema_profile(df).collect()] == [(1, "k", "string"), (2, "v", "int")]


def test_preview_is_a_sub_multiset(spark, sf001):
    from collections import Counter

    from wardline import jobs
    from wardline.sources import read_envelope

    preview = [tuple(r) for r in jobs.preview_limit(spark, sf001).collect()]
    assert len(preview) == 10
    everything = Counter(tuple(r) for r in read_envelope(spark, sf001).collect())
    assert not Counter(preview) - everything
    few = envelope(spark, [("a", "{}", False, T0), ("a", "{}", False, T0), ("b", None, None, T0)])
    assert sorted(map(tuple, E.preview_limit(few, 10).collect()), key=str) == sorted(map(tuple, few.collect()), key=str)
