"""Approximate jobs against brute force, the bill model on held-out rows, and the shape of the plans."""

import math
import re

import pytest

from wardline import jobs
from wardline.operators import analytics as A
from wardline.operators import summaries as S
from wardline.operators.refine import to_silver
from wardline.sources import read_envelope


@pytest.fixture(scope="module")
def silver_rows(spark, sf001):
    return to_silver(read_envelope(spark, sf001)).select("hospital_name", "bill_amount", "patient_id").collect()


def test_bill_percentiles_within_rank_tolerance(spark, sf001, silver_rows):
    out = {r.hospital_name: r for r in jobs.bill_percentiles(spark, sf001).collect()}
    groups = {}
    for r in silver_rows:
        groups.setdefault(r.hospital_name, []).append(r.bill_amount)
    assert set(out) == set(groups)
    for h, bills in groups.items():
        values = sorted(b for b in bills if b is not None)
        n = len(values)
        assert out[h].n == n
        for p, got in ((0.5, out[h].p50_bill), (0.9, out[h].p90_bill)):
            if n == 0:
                assert got is None
                continue
            target = math.ceil(p * n)
            slack = max(1, 0.01 * n)
            positions = [i + 1 for i, v in enumerate(values) if v == got]
            assert positions and min(abs(i - target) for i in positions) <= slack


def test_distinct_patients_within_five_percent(spark, sf001, silver_rows):
    out = {r.hospital_name: r for r in jobs.distinct_patients_estimate(spark, sf001).collect()}
    ids, rows = {}, {}
    for r in silver_rows:
        rows[r.hospital_name] = rows.get(r.hospital_name, 0) + 1
        if r.patient_id is not None:
            ids.setdefault(r.hospital_name, set()).add(r.patient_id)
    for h, n in rows.items():
        exact = len(ids.get(h, ()))
        assert out[h].admission_rows == n
        assert abs(out[h].distinct_patients - exact) <= max(1, 0.05 * exact)


def test_bill_model_held_out(spark, sf001):
    row = jobs.bill_prediction_model(spark, sf001).first()
    assert row.n_train > 0 and row.n_test > 0
    assert row.rmse <= row.baseline_rmse * 1.02
    assert not math.isnan(row.r2)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _parses_once(plan):
    # The typed parse runs on every row; the others, inside a CASE, only on the rows
    # that it flagged or whose text may hold a second value.
    guarded = re.findall(r"THEN [^,]*?from_json\((StructField\(patient_id,VariantType|ArrayType\(StringType)", plan)
    return plan.count("from_json(StructField(patient_id,IntegerType") == 1 and plan.count("from_json") == 1 + len(guarded)


def test_silver_parses_once_and_prunes(spark, sf001):
    silver = to_silver(read_envelope(spark, sf001))
    plan = _plan(S.summary(silver, "hospital_analysis"))
    assert _parses_once(plan)
    assert "PushedFilters: [IsNotNull(_deleted), Not(EqualTo(_deleted,true))]" in plan
    assert "ReadSchema: struct<data:string,_deleted:boolean>" in plan
    assert "PythonEval" not in plan and "ArrowEval" not in plan


@pytest.mark.parametrize(
    "name", ["admission_anomalies", "admission_trend", "monthly_admissions", "payment_method_trend", "silver_quality"]
)
def test_derived_jobs_parse_once(spark, sf001, name):
    assert _parses_once(_plan(getattr(jobs, name)(spark, sf001)))


def test_dedup_is_one_aggregation_with_partial_merge(spark, sf001):
    plan = _plan(jobs.dedup_latest(spark, sf001))
    assert plan.count("Exchange hashpartitioning(_id") == 1
    assert "partial_max" in plan


def test_trend_matches_brute_force(spark):
    from datetime import date

    rows = [("h", f"2024-{m:02d}-10") for m in (1, 1, 1, 3, 4, 4)] + [("g", "2024-05-01"), ("g", "bad")]
    silver = spark.createDataFrame(rows, "hospital_name string, admission_date string")
    out = {r.hospital_name: r for r in A.admission_trend(silver).collect()}
    xs, ys = [0, 1, 2, 3], [3, 0, 1, 2]
    mx, my = sum(xs) / 4, sum(ys) / 4
    b = sum((x - mx) * (y - my) for x, y in zip(xs, ys)) / sum((x - mx) ** 2 for x in xs)
    a = my - b * mx
    assert out["h"].first_month == date(2024, 1, 1) and out["h"].months == 4
    assert out["h"].slope == pytest.approx(b) and out["h"].next_month_forecast == pytest.approx(a + b * 4)
    assert out["g"].months == 1 and out["g"].slope is None and out["g"].next_month_forecast is None
