"""Flat extracts in, JSON documents in the change envelope out."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardline.domain import ENVELOPE_COLUMNS, PAYLOAD_KEYS

EXTRACT_SCHEMA = T.StructType(
    [
        T.StructField("patient_id", T.LongType()),
        T.StructField("patient_name", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("gender", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("disease", T.StringType()),
        T.StructField("doctor_name", T.StringType()),
        T.StructField("hospital_name", T.StringType()),
        T.StructField("admission_date", T.StringType()),
        T.StructField("discharge_date", T.StringType()),
        T.StructField("bill_amount", T.IntegerType()),
        T.StructField("payment_method", T.StringType()),
    ]
)


def csv_scan(spark: SparkSession, path: str, schema: T.StructType = EXTRACT_SCHEMA) -> DataFrame:
    """Reads a headed CSV extract by its header's names, in any column order, with declared types.

    Quoted fields may hold commas, line breaks and doubled quotes; text keeps
    its outer white space, and an empty field is NULL. A column that the header
    lacks is NULL. Files whose header differs from the others' raise an error.
    """
    text = spark.read.csv(path, header=True, multiLine=True, escape='"', enforceSchema=False, emptyValue="", nullValue="")
    typed = lambda f: F.col(f"`{f.name}`").try_cast(f.dataType) if f.name in text.columns else F.lit(None).cast(f.dataType)
    return text.select(*[typed(f).alias(f.name) for f in schema.fields])


def rows_to_documents(extract: DataFrame, load_time: dt.datetime) -> DataFrame:
    """One envelope row per extract row: a fresh id, the row as a JSON document, live, synced at ``load_time``.

    The id is 24 lower-case hex characters: the load time in seconds, then a
    64-bit id unique across the output (partition id and row position), so
    repeated rows stay separate documents. NULL values are left out of the
    document. Integer columns are written as JSON integers.
    """
    seconds = int(load_time.replace(tzinfo=load_time.tzinfo or dt.timezone.utc).timestamp())
    doc_id = F.lower(
        F.concat(F.lpad(F.hex(F.lit(seconds).cast("bigint")), 8, "0"), F.lpad(F.hex(F.monotonically_increasing_id()), 16, "0"))
    )
    with_id = extract.withColumn("_id", doc_id)
    fields = [F.col(k) for k in PAYLOAD_KEYS]
    return with_id.select(
        "_id",
        F.to_json(F.struct(*fields)).alias("data"),
        F.lit(False).alias("_deleted"),
        F.lit(load_time).cast("timestamp").alias("_synced_at"),
    )


def documents_replace(envelope: DataFrame, path: str, fmt: str = "parquet") -> int:
    """Replaces everything in the landing folder with ``envelope``; returns the documents written."""
    envelope.select(*ENVELOPE_COLUMNS).write.format(fmt).mode("overwrite").save(path)
    return envelope.sparkSession.read.format(fmt).load(path).count()
