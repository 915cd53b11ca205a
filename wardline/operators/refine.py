"""From the change envelope to typed, standardised admission rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.domain import CORRUPT_COLUMN, INTEGER_KEYS, PAYLOAD_SCHEMA, SILVER_COLUMNS
from wardline.functions import is_blank, life_stage, title_case, upper_text, with_parsed_payload
from wardline.operators.envelope import filter_live

PARSED = "_payload"

MISSING_PAYLOAD = "missing_payload"
CORRUPT_PAYLOAD = "corrupt_payload"
MISSING_KEY = "missing_key"


def with_payload(df: DataFrame, data: str = "data") -> DataFrame:
    """Adds the parsed payload struct as column ``_payload``.

    The parse is its own projection; Spark keeps it apart from the field
    extractions that follow, so the document is parsed once per row.
    """
    return with_parsed_payload(df, data, PARSED)


def payload_fields(standardize: bool = True) -> list[Column]:
    """The twelve payload columns of silver, standardised or as parsed."""
    out = []
    for f in PAYLOAD_SCHEMA.fields:
        if f.name == "_id":
            continue
        c = F.col(f"{PARSED}.{f.name}")
        if standardize and f.name == "gender":
            c = upper_text(c)
        elif standardize and f.name in ("city", "disease"):
            c = title_case(c)
        out.append(c.alias(f.name))
    return out


def silver_columns(standardize: bool = True, synced: str = "_synced_at") -> list[Column]:
    """All silver columns from a frame holding ``_payload`` and the sync time.

    With ``standardize`` gender is upper-cased, city and disease title-cased and
    the life stage added; without it the thirteen parsed columns come unchanged.
    """
    cols = payload_fields(standardize) + [F.col(synced).alias("loaded_at")]
    if standardize:
        cols.append(life_stage(F.col(f"{PARSED}.age")).alias("age_group"))
    return cols


def to_silver(raw: DataFrame, standardize: bool = True) -> DataFrame:
    """Live envelope rows parsed into silver, one row per live row, no de-duplication.

    Rows whose payload is NULL, blank or not a JSON object are kept with NULL
    fields. The delete-flag filter runs before the parse and reaches the
    Parquet scan.
    """
    live = filter_live(raw).select("data", "_synced_at")
    return with_payload(live).select(*silver_columns(standardize))


def reject_reason(data: str = "data", payload: str = PARSED) -> Column:
    """Why a live row cannot feed silver, or NULL when it can.

    ``missing_payload`` for NULL or blank text, ``corrupt_payload`` when the text
    is not one JSON object or an integer field holds another kind of value,
    ``missing_key`` when no patient id was parsed.
    """
    text, parsed = F.col(data), F.col(payload)
    corrupt = parsed[CORRUPT_COLUMN].isNotNull()
    return (
        F.when(is_blank(text), F.lit(MISSING_PAYLOAD))
        .when(corrupt, F.lit(CORRUPT_PAYLOAD))
        .when(parsed["patient_id"].isNull(), F.lit(MISSING_KEY))
    )


def classify_live(raw: DataFrame) -> DataFrame:
    """Live rows with their parsed payload and reject reason (NULL for good rows)."""
    live = filter_live(raw).select("_id", "data", "_synced_at")
    return with_payload(live).withColumn("reason", reject_reason())


def rejects_of(classified: DataFrame) -> DataFrame:
    """Rejected rows of :func:`classify_live`: ``_id``, ``data``, ``_synced_at``, ``reason``."""
    return classified.where(F.col("reason").isNotNull()).select("_id", "data", "_synced_at", "reason")


def accepted_of(classified: DataFrame, standardize: bool = True) -> DataFrame:
    """Silver rows built from the rows of :func:`classify_live` that were not rejected."""
    return classified.where(F.col("reason").isNull()).select(*silver_columns(standardize))


def reject_corrupt(raw: DataFrame) -> DataFrame:
    """Live rows whose payload is missing, corrupt or lacks a patient id, with the reason."""
    # A row for each reason there is: a filter on the reason alone would move below the parse and repeat it.
    reasons = F.explode(F.array_compact(F.array("reason")))
    return rejects_of(classify_live(raw).withColumn("reason", reasons))


def reject_summary(raw: DataFrame) -> DataFrame:
    """Rejected live rows per reason: rows and distinct document ids."""
    # A filter on the reason itself would move below the parse and repeat it; one on a count can't.
    counted = classify_live(raw).groupBy("reason").agg(
        F.count("reason").alias("rejected_rows"),
        F.count_distinct("_id").alias("documents"),
    )
    return counted.where(F.col("rejected_rows") > 0)


def silver_with_id(versions: DataFrame) -> DataFrame:
    """Document id plus the silver columns, for live versions of documents."""
    live = filter_live(versions).select("_id", "data", "_synced_at")
    return with_payload(live).select("_id", *silver_columns(True))


__all__ = [
    "CORRUPT_PAYLOAD",
    "INTEGER_KEYS",
    "MISSING_KEY",
    "MISSING_PAYLOAD",
    "SILVER_COLUMNS",
    "accepted_of",
    "classify_live",
    "reject_corrupt",
    "reject_reason",
    "reject_summary",
    "rejects_of",
    "silver_columns",
    "silver_with_id",
    "to_silver",
    "with_payload",
]
