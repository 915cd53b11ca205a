"""Readers for the input tables, stored as Parquet files named after the table."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from wardline.domain import ENVELOPE_COLUMNS

EXTRACT_COLUMNS = [
    "patient_id",
    "patient_name",
    "age",
    "gender",
    "city",
    "disease",
    "doctor_name",
    "hospital_name",
    "admission_date",
    "discharge_date",
    "bill_amount",
    "payment_method",
]
RUN_LOG_COLUMNS = [
    "task_run_id",
    "run_id",
    "task",
    "attempt",
    "started_at",
    "duration_s",
    "succeeded",
    "failure_reason",
]


def read_if_present(spark: SparkSession, path: str, schema, fmt: str = "parquet") -> DataFrame | None:
    """The table at ``path``, or None when nothing was ever written there.

    Any other failure is raised: a table that can't be read now isn't an empty one.
    """
    try:
        return spark.read.format(fmt).schema(schema).load(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Reads the Parquet table ``name`` from ``tables_dir``."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_envelope(spark: SparkSession, tables_dir: str, name: str = "patient_docs") -> DataFrame:
    """The change envelope: ``_id``, ``data``, ``_deleted``, ``_synced_at``."""
    return read_table(spark, tables_dir, name).select(*ENVELOPE_COLUMNS)


def read_admission_extract(spark: SparkSession, tables_dir: str, name: str = "admission_extract") -> DataFrame:
    """The flat admission extract of the operational system."""
    return read_table(spark, tables_dir, name)


def read_run_log(spark: SparkSession, tables_dir: str, name: str = "run_log") -> DataFrame:
    """One row per attempt of one task of one refresh run."""
    return read_table(spark, tables_dir, name).select(*RUN_LOG_COLUMNS)


def temp_view_sql(df: DataFrame, sql: str, name: str | None = None) -> DataFrame:
    """Registers ``df`` as a temporary view and runs ``sql`` over it.

    ``sql`` names the view as ``{view}``; without ``name`` the view gets a
    unique name, so concurrent jobs in one session do not overwrite each other.
    """
    view = name or f"view_{uuid.uuid4().hex[:12]}"
    df.createOrReplaceTempView(view)
    return df.sparkSession.sql(sql.format(view=view))
