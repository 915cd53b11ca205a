"""Monitoring: NULL-rate and volume alerts, payload drift and refresh-run health."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardline.functions import first_line_normalised, utc_date, well_formed_object


def null_rate_alerts(df: DataFrame, threshold_pct: float = 5.0) -> DataFrame:
    """NULL percentage of every column and whether it exceeds the threshold."""
    cols = df.columns
    stats = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.try_divide(F.col(c) * 100.0, F.col("_rows").cast("double")).alias("null_pct"),
            )
            for c in cols
        ]
    )
    return stats.select(F.inline(rows)).select(
        "column_name", "null_pct", F.coalesce(F.col("null_pct") > threshold_pct, F.lit(False)).alias("alert")
    )


def volume_alerts(raw: DataFrame, threshold_pct: float = 20.0, ts: str = "_synced_at") -> DataFrame:
    """Rows per UTC sync date and the change against the nearest earlier date present.

    The per-date counts are a partial aggregation; the ``lag`` then runs over
    one row per calendar date, a result whose size is bounded by the date span.
    """
    daily = raw.groupBy(utc_date(F.col(ts)).alias("batch_date")).agg(F.count(F.lit(1)).alias("row_count"))
    previous = F.lag("row_count").over(Window.orderBy("batch_date"))
    change = F.try_divide((F.col("row_count") - previous) * 100.0, previous.cast("double"))
    return daily.select("batch_date", "row_count", change.alias("change_pct")).select(
        "batch_date",
        "row_count",
        "change_pct",
        F.coalesce(F.abs(F.col("change_pct")) > threshold_pct, F.lit(False)).alias("alert"),
    )


def schema_drift(raw: DataFrame, declared: Sequence[str], data: str = "data") -> DataFrame:
    """Top-level payload keys outside ``declared`` and declared keys missing from documents.

    Only rows whose text is one well-formed JSON object count. A key repeated
    in one object counts once for that row; a key present with a null value is
    present. One ``(field, drift_kind)`` row per finding with its row count.
    """
    keys = F.json_object_keys(F.col(data))
    objects = raw.select(keys.alias("k"), well_formed_object(F.col(data)).alias("ok")).where(
        F.col("k").isNotNull() & F.col("ok")
    )
    declared_arr = F.array(*[F.lit(k) for k in declared])
    unexpected = F.transform(
        F.array_except(F.col("k"), declared_arr), lambda k: F.struct(k.alias("field"), F.lit("unexpected").alias("drift_kind"))
    )
    missing = F.transform(
        F.array_except(declared_arr, F.col("k")), lambda k: F.struct(k.alias("field"), F.lit("missing").alias("drift_kind"))
    )
    findings = objects.select(F.inline(F.concat(unexpected, missing)))
    return findings.groupBy("field", "drift_kind").agg(F.count(F.lit(1)).alias("row_count"))


def run_health(log: DataFrame) -> DataFrame:
    """Per task: attempts, finished and successful attempts, success rate, mean duration.

    Identical log rows are one attempt.
    """
    runs = log.distinct()
    finished = F.col("succeeded").isNotNull()
    out = runs.groupBy("task").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(finished).cast("bigint").alias("finished"),
        F.count_if(F.col("succeeded")).cast("bigint").alias("succeeded_attempts"),
        F.count_if(~F.col("succeeded")).cast("bigint").alias("failed_attempts"),
        F.avg(F.when(finished, F.col("duration_s"))).cast("double").alias("avg_duration_s"),
    )
    rate = F.try_divide(F.col("succeeded_attempts").cast("double"), F.col("finished").cast("double"))
    return out.select(
        "task", "attempts", "finished", "succeeded_attempts", "failed_attempts", rate.alias("success_rate"), "avg_duration_s"
    )


def failure_reasons(log: DataFrame) -> DataFrame:
    """Failed attempts per task and normalised reason (first line, trimmed, lower-cased)."""
    failed = log.distinct().where(~F.col("succeeded"))
    return failed.groupBy("task", first_line_normalised(F.col("failure_reason")).alias("reason")).agg(
        F.count(F.lit(1)).alias("failures")
    )


def slow_refresh_runs(log: DataFrame, threshold_s: float = 900.0) -> DataFrame:
    """Runs whose first start to last finish took longer than ``threshold_s`` seconds."""
    runs = log.distinct()
    end_us = F.when(
        F.col("duration_s").isNotNull(), F.unix_micros("started_at").cast("double") + F.col("duration_s") * 1e6
    )
    per_run = runs.groupBy("run_id").agg(
        F.min("started_at").alias("first_start"),
        F.max(end_us).alias("_end_us"),
        F.count(F.lit(1)).alias("attempts"),
        F.coalesce(F.max((F.col("task") == "gold") & F.col("succeeded")), F.lit(False)).alias("completed"),
    )
    elapsed = (F.col("_end_us") - F.unix_micros("first_start").cast("double")) / 1e6
    return per_run.select("run_id", "first_start", elapsed.alias("elapsed_s"), "attempts", "completed").where(
        F.col("elapsed_s") > threshold_s
    )
