"""Dashboard datasets and the values their widgets plot.

Datasets read the small gold tables (or, for the headline numbers and the
monthly series, silver). A widget is a second aggregation over its dataset:
plain fields are group keys and the rest are measures, named after the
input column they aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.operators.summaries import ranked, top_k


def dash_kpis(silver: DataFrame) -> DataFrame:
    """Row count, mean age rounded to one decimal (halves away from zero), sum of bills."""
    return silver.agg(
        F.count(F.lit(1)).alias("total_patients"),
        F.round(F.avg("age"), 1).cast("double").alias("average_age"),
        F.sum(F.col("bill_amount").cast("bigint")).alias("total_revenue"),
    )


def dash_age_groups(age_groups: DataFrame) -> DataFrame:
    """Age-band table ordered by band as text, then gender with NULL first."""
    return age_groups.select("age_group", "gender", "patient_count").orderBy(
        F.col("age_group").asc_nulls_first(), F.col("gender").asc_nulls_first()
    )


def dash_payments(payments: DataFrame) -> DataFrame:
    """Transactions per payment method."""
    return payments.select("payment_method", "total_transactions")


def dash_cities(cities: DataFrame) -> DataFrame:
    """Cities by admissions, most first, ties by city with NULL last."""
    return ranked(cities, "patient_count", "city", ["city", "patient_count"])


def dash_diseases(diseases: DataFrame) -> DataFrame:
    """Diseases by admissions, most first, ties by disease with NULL last."""
    return ranked(diseases, "patient_count", "disease", ["disease", "patient_count"])


def dash_top_disease(diseases: DataFrame) -> DataFrame:
    """The most frequent disease; ties go to the smallest name, a NULL name losing."""
    return top_k(diseases, "patient_count", "disease", 1, ["disease", "patient_count"])


def dash_monthly(monthly: DataFrame) -> DataFrame:
    """Admissions per month of year in month order, the NULL month first."""
    return monthly.select("admission_month", "patient_count").orderBy(F.col("admission_month").asc_nulls_first())


def dash_city_bills(city_bills: DataFrame) -> DataFrame:
    """Cities by mean bill, highest first (NULL last), ties by city with NULL last."""
    return ranked(city_bills, "average_bill", "city", ["city", "average_bill"])


def dash_genders(demographics: DataFrame) -> DataFrame:
    """Admissions per gender."""
    return demographics.select("gender", "total_patients")


def dash_hospitals(hospitals: DataFrame) -> DataFrame:
    """Hospitals by admissions with mean bill, most first, ties by name with NULL last."""
    return ranked(hospitals, "patient_count", "hospital_name", ["hospital_name", "patient_count", "avg_bill"])


WIDGET_COLUMNS = ["widget", "dimension", "series", "measure", "value"]


def _points(
    widget: str,
    dataset: DataFrame,
    measures: list[tuple[str, str]],
    dimension: str | None = None,
    series: str | None = None,
) -> DataFrame:
    """Aggregates ``dataset`` per dimension (and series) into one row per plotted value."""
    keys = [k for k in (dimension, series) if k]
    aggs = {"sum": F.sum, "avg": F.avg}
    grouped = dataset.groupBy(*keys) if keys else dataset.groupBy()
    values = grouped.agg(*[aggs[how](F.col(col)).cast("double").alias(col) for col, how in measures])
    dim: Column = F.col(dimension).cast("string") if dimension else F.lit(None).cast("string")
    ser: Column = F.col(series).cast("string") if series else F.lit(None).cast("string")
    points = F.array(*[F.struct(F.lit(col).alias("measure"), F.col(col).alias("value")) for col, _ in measures])
    return values.select(
        F.lit(widget).alias("widget"), dim.alias("dimension"), ser.alias("series"), F.inline(points)
    ).select(*WIDGET_COLUMNS)


def dashboard_widgets(datasets: dict[str, DataFrame]) -> DataFrame:
    """All twelve widgets as one table of plotted values.

    ``datasets`` maps dataset names (``kpis``, ``cities``, ``diseases``,
    ``genders``, ``payments``, ``top_disease``, ``age_groups``, ``hospitals``,
    ``city_bills``, ``monthly``) to their DataFrames.
    """
    d = datasets
    monthly = d["monthly"].withColumn("admission_month", F.col("admission_month").cast("string"))
    top = d["top_disease"].select(
        F.lit("top_disease").alias("widget"),
        F.col("disease").alias("dimension"),
        F.lit(None).cast("string").alias("series"),
        F.lit("disease").alias("measure"),
        F.lit(None).cast("double").alias("value"),
    )
    parts = [
        _points("total_patients", d["kpis"], [("total_patients", "sum")]),
        _points("average_age", d["kpis"], [("average_age", "avg")]),
        _points("total_revenue", d["kpis"], [("total_revenue", "sum")]),
        _points("cities", d["cities"], [("patient_count", "sum")], "city"),
        _points("diseases", d["diseases"], [("patient_count", "sum")], "disease"),
        _points("genders", d["genders"], [("total_patients", "sum")], "gender"),
        _points("payments", d["payments"], [("total_transactions", "sum")], "payment_method"),
        top,
        _points("age_groups", d["age_groups"], [("patient_count", "sum")], "gender", "age_group"),
        _points("hospitals", d["hospitals"], [("patient_count", "sum"), ("avg_bill", "avg")], "hospital_name"),
        _points("city_bills", d["city_bills"], [("average_bill", "avg")], "city"),
        _points("monthly", monthly, [("patient_count", "sum")], "admission_month"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
