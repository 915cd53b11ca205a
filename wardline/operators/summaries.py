"""Grouped summaries of silver and the rankings built on them.

Every summary is one ``groupBy().agg()``: Spark aggregates each partition
first and shuffles one row per group and task, so a hospital or city holding
a third of all rows costs no more than any other. NULL is a group like any
other; ``count`` counts rows, the other measures skip NULLs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.domain import SUMMARY_BY_NAME, Measure, Summary
from wardline.functions import age_band, month_number, month_start


def _measure(m: Measure) -> Column:
    if m.kind == "count":
        return F.count(F.lit(1)).alias(m.name)
    c = F.col(m.column)
    if m.kind == "sum":
        return F.sum(c.cast("bigint")).alias(m.name)
    if m.kind == "avg":
        return F.avg(c).cast("double").alias(m.name)
    if m.kind == "min":
        return F.min(c).alias(m.name)
    if m.kind == "max":
        return F.max(c).alias(m.name)
    raise ValueError(f"unknown measure kind {m.kind!r}")


def summarize(silver: DataFrame, summary: Summary) -> DataFrame:
    """Applies one :class:`Summary` to silver: one row per key combination present."""
    df = silver
    if "age_group" in summary.keys:
        # The gold age table bands ages afresh instead of using silver's life stage.
        df = df.withColumn("age_group", age_band(F.col("age")))
    return df.groupBy(*summary.keys).agg(*[_measure(m) for m in summary.measures])


def summary(silver: DataFrame, name: str) -> DataFrame:
    """The summary registered under ``name`` in the domain declarations."""
    return summarize(silver, SUMMARY_BY_NAME[name])


def monthly_admissions(silver: DataFrame) -> DataFrame:
    """Rows per month of year (1-12) of the admission date, years pooled; NULL for bad dates."""
    return (
        silver.groupBy(month_number(F.col("admission_date")).alias("admission_month"))
        .agg(F.count(F.lit(1)).alias("patient_count"))
    )


def payment_method_trend(silver: DataFrame) -> DataFrame:
    """Transactions and amount per admission month (first day) and payment method."""
    return silver.groupBy(
        month_start(F.col("admission_date")).alias("month_start"), "payment_method"
    ).agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.sum(F.col("bill_amount").cast("bigint")).alias("total_amount"),
    )


def average_bill_kpi(silver: DataFrame) -> DataFrame:
    """One row: the mean of all non-NULL bills; NULL when there are none."""
    return silver.agg(F.avg("bill_amount").cast("double").alias("avg_bill"))


def ranked(df: DataFrame, measure: str, key: str, columns: list[str] | None = None) -> DataFrame:
    """Rows by ``measure`` descending (NULL last), ties by ``key`` ascending (NULL last)."""
    out = df.orderBy(F.col(measure).desc_nulls_last(), F.col(key).asc_nulls_last())
    return out.select(*columns) if columns else out


def top_k(df: DataFrame, measure: str, key: str, k: int, columns: list[str] | None = None) -> DataFrame:
    """The first ``k`` rows of :func:`ranked`; planned as a per-partition top-k and one merge."""
    return ranked(df, measure, key, columns).limit(k)


def top_bills(silver: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` rows with the highest bills (NULL last), ties by patient id ascending (NULL last)."""
    return silver.orderBy(
        F.col("bill_amount").desc_nulls_last(), F.col("patient_id").asc_nulls_last()
    ).limit(k)
