"""Erasing patients from layers of a few made-up documents."""

import datetime as dt

from pyspark.sql import functions as F

from wardline.domain import ENVELOPE_SCHEMA
from wardline.plans.erasure import erase_patients, naming_documents
from wardline.plans.layers import Refresh
from wardline.sources import Layout


def test_requests_are_worked_out_once(spark):
    at = dt.datetime(2026, 1, 1)
    rows = [
        ("a", '{"patient_id": 1}', False, at),
        ("a", '{"patient_id": 1}', False, at),  # a replay
        ("a", None, True, at),
        ("b", '{"patient_id": 2}', False, at),
        ("b", '{"patient_id": "1" broken', None, at),  # names a patient all the same
        ("c", '{"patient_id": 11}', False, at),
        ("c", None, False, at),
    ]
    refresh = Refresh(spark, Layout.fresh(spark, "erasing"))
    refresh.bronze(spark.createDataFrame(rows, ENVELOPE_SCHEMA))
    refresh.silver()
    refresh.gold()
    asked = spark.sparkContext.accumulator(0)

    def number(k):
        asked.add(1)
        return [1, 1, 2, 7, None][k]

    requests = spark.range(5).select(F.udf(number, "long")("id").alias("patient_id"))
    found = {tuple(r) for r in erase_patients(refresh, requests).collect()}
    assert found == {(1, 2, 5, 3, 0), (2, 1, 2, 1, 0), (7, 0, 0, 0, 0), (0, 0, 0, 0, 0)}
    assert asked.value == 5
    assert {r._id for r in refresh.bronze_table().collect()} == {"c"}
    assert refresh.silver_table().count() == 2


def test_numbers_are_matched_as_written(spark):
    texts = [("a", '{"patient_id": 7, "patient_id": "07"}'), ("a", '{"patient_id": 7}'), ("b", '{"patient_id": 70}'), ("c", None)]
    requests = spark.createDataFrame([("7",), ("07",), ("7",), (None,)], "patient_id string")
    found = naming_documents(spark.createDataFrame(texts * 2, "_id string, data string"), requests)
    assert [tuple(r) for r in found.collect()] == [(7, "a"), (7, "a")]  # once for each way to write it
