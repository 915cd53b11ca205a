"""Declarations of the admissions domain: fields, layers, bands and presets.

Everything that knows about patients lives here as data. The operators in
``wardline.operators`` are generic ``DataFrame -> DataFrame`` functions that
receive these declarations as arguments.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# Change envelope as the connector delivers it (the bronze table has the same shape).
ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField("_id", T.StringType()),
        T.StructField("data", T.StringType()),
        T.StructField("_deleted", T.BooleanType()),
        T.StructField("_synced_at", T.TimestampType()),
    ]
)
ENVELOPE_COLUMNS = [f.name for f in ENVELOPE_SCHEMA.fields]

# Keys of one admission document, in the order the source writes them.
PAYLOAD_FIELDS = [
    ("patient_id", T.IntegerType()),
    ("patient_name", T.StringType()),
    ("age", T.IntegerType()),
    ("gender", T.StringType()),
    ("city", T.StringType()),
    ("_id", T.StringType()),
    ("disease", T.StringType()),
    ("doctor_name", T.StringType()),
    ("hospital_name", T.StringType()),
    ("admission_date", T.StringType()),
    ("discharge_date", T.StringType()),
    ("bill_amount", T.IntegerType()),
    ("payment_method", T.StringType()),
]
PAYLOAD_KEYS = [name for name, _ in PAYLOAD_FIELDS]
PAYLOAD_SCHEMA = T.StructType([T.StructField(n, t) for n, t in PAYLOAD_FIELDS])
INTEGER_KEYS = [n for n, t in PAYLOAD_FIELDS if isinstance(t, T.IntegerType)]

# Column that receives the raw text of a payload Spark could not convert.
CORRUPT_COLUMN = "_corrupt_record"

# Silver table: the payload without the document id, the sync time and the life stage.
SILVER_FIELDS = [(n, t) for n, t in PAYLOAD_FIELDS if n != "_id"] + [
    ("loaded_at", T.TimestampType()),
    ("age_group", T.StringType()),
]
SILVER_COLUMNS = [n for n, _ in SILVER_FIELDS]
SILVER_SCHEMA = T.StructType([T.StructField(n, t) for n, t in SILVER_FIELDS])
SILVER_TEXT_COLUMNS = [
    "patient_name",
    "gender",
    "city",
    "disease",
    "doctor_name",
    "hospital_name",
    "admission_date",
    "discharge_date",
    "payment_method",
]

# Life stage stored in silver: upper edges and labels; the last label takes the rest (NULL too).
LIFE_STAGE_EDGES = [18, 60]
LIFE_STAGE_LABELS = ["Child", "Adult", "Senior Citizen"]

# Age bands of the gold age table: an edge belongs to the higher band; NULL lands in the last.
AGE_BAND_EDGES = [18, 30, 45, 60]
AGE_BAND_LABELS = ["0-17", "18-29", "30-44", "45-59", "60+"]

# Valid inclusive ranges of the numeric fields.
AGE_RANGE = (0, 120)
BILL_RANGE = (0, 1_000_000)

# Table and namespace names of the three layers.
BRONZE_SCHEMA_NAME = "bronze"
SILVER_SCHEMA_NAME = "silver"
GOLD_SCHEMA_NAME = "gold"
BRONZE_TABLE = "patients_raw"
SILVER_TABLE = "patients_clean"
REJECT_TABLE = "patients_rejected"
QUALITY_TABLE = "quality_report"
RUN_LOG_TABLE = "run_log"


@dataclass(frozen=True)
class Measure:
    """One aggregate of a summary: ``kind`` is count, sum, avg, min or max."""

    name: str
    kind: str
    column: str | None = None


@dataclass(frozen=True)
class Summary:
    """A grouped summary over silver: group keys, measures, and the measure that counts rows."""

    name: str
    keys: tuple[str, ...]
    measures: tuple[Measure, ...]
    count_column: str | None = None


def _count(name: str) -> Measure:
    return Measure(name, "count")


def _avg(name: str, column: str) -> Measure:
    return Measure(name, "avg", column)


def _sum(name: str, column: str) -> Measure:
    return Measure(name, "sum", column)


# The eight stored gold tables, in the order the refresh writes them.
GOLD_TABLES = [
    Summary(
        "patient_demographics",
        ("gender",),
        (
            _count("total_patients"),
            _avg("avg_age", "age"),
            Measure("min_age", "min", "age"),
            Measure("max_age", "max", "age"),
        ),
        count_column="total_patients",
    ),
    Summary(
        "city_patient_distribution",
        ("city",),
        (_count("patient_count"), _avg("avg_age", "age")),
        count_column="patient_count",
    ),
    Summary(
        "age_group_analysis",
        ("age_group", "gender"),
        (_count("patient_count"),),
        count_column="patient_count",
    ),
    Summary("disease_analysis", ("disease",), (_count("patient_count"),), count_column="patient_count"),
    Summary(
        "hospital_analysis",
        ("hospital_name",),
        (_count("patient_count"), _avg("avg_bill", "bill_amount")),
        count_column="patient_count",
    ),
    Summary("doctor_analysis", ("doctor_name",), (_count("patient_count"),), count_column="patient_count"),
    Summary(
        "payment_analysis",
        ("payment_method",),
        (_count("total_transactions"), _avg("avg_bill", "bill_amount")),
        count_column="total_transactions",
    ),
    Summary("city_bill_analysis", ("city",), (_avg("average_bill", "bill_amount"),)),
]
GOLD_TABLE_NAMES = [s.name for s in GOLD_TABLES]
GOLD_BY_NAME = {s.name: s for s in GOLD_TABLES}

# Summaries described for analysts but not stored by the refresh.
EXTRA_SUMMARIES = [
    Summary("silver_city_counts", ("city",), (_count("total_patients"),)),
    Summary(
        "disease_billing",
        ("disease",),
        (_count("patient_count"), _avg("avg_bill", "bill_amount")),
    ),
    Summary(
        "hospital_performance",
        ("hospital_name",),
        (
            _count("total_patients"),
            _sum("total_revenue", "bill_amount"),
            _avg("avg_revenue_per_patient", "bill_amount"),
        ),
    ),
    Summary(
        "doctor_billing",
        ("doctor_name",),
        (_count("patient_count"), _avg("avg_bill", "bill_amount")),
    ),
    Summary(
        "payment_totals",
        ("payment_method",),
        (
            _count("transaction_count"),
            _sum("total_amount", "bill_amount"),
            _avg("avg_amount", "bill_amount"),
        ),
    ),
    Summary(
        "city_revenue_analysis",
        ("city",),
        (
            _count("patient_count"),
            _sum("total_revenue", "bill_amount"),
            _avg("avg_bill", "bill_amount"),
        ),
    ),
    Summary(
        "payment_city_analysis",
        ("city", "payment_method"),
        (_count("transaction_count"), _sum("total_amount", "bill_amount")),
    ),
]
SUMMARY_BY_NAME = {s.name: s for s in GOLD_TABLES + EXTRA_SUMMARIES}


@dataclass(frozen=True)
class Rules:
    """A rule list for the quality suite; an empty list skips that kind of check."""

    min_records: int | None = 1
    null_columns: tuple[str, ...] = ()
    duplicate_keys: tuple[str, ...] = ()
    ranges: tuple[tuple[str, int, int], ...] = ()


BRONZE_RULES = Rules(min_records=1, null_columns=("_id", "data"), duplicate_keys=("_id",))
SILVER_RULES = Rules(
    min_records=1,
    null_columns=("patient_id", "patient_name", "age", "gender", "city", "disease"),
    duplicate_keys=("patient_id",),
    ranges=(("age", *AGE_RANGE), ("bill_amount", *BILL_RANGE)),
)
GOLD_RULES = Rules(min_records=1)
EXTRACT_RULES = Rules(
    min_records=1,
    null_columns=("patient_id", "age", "gender", "city"),
    duplicate_keys=("patient_id",),
    ranges=(("age", *AGE_RANGE), ("bill_amount", *BILL_RANGE)),
)

# Alert thresholds used by the monitoring jobs.
NULL_RATE_ALERT_PCT = 5.0
VOLUME_CHANGE_ALERT_PCT = 20.0
COMPLETENESS_MIN_PCT = 95.0
SLOW_RUN_SECONDS = 900.0
ANOMALY_Z = 3.0
