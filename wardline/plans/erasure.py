"""Erasing patients from every layer and stored run, for good.

A document names a patient if any of its rows does, well-formed or not. All rows of
such a document go: silver rows carry no document id, so silver and the kept runs are
built again from the bronze rows that remain, by the rules that made them. The
ids of erased documents are kept beside the layers, and later refreshes leave
those documents out.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.domain import BRONZE_SCHEMA_NAME, BRONZE_TABLE, REJECT_TABLE, SILVER_SCHEMA_NAME
from wardline.plans.layers import ERASED_TABLE, Refresh

#: A patient's number as a document text names it; the digits must end before the text does.
NAMED = r'"patient_id"\s*:\s*"?([0-9]+)[^0-9]'


def naming_documents(bronze: DataFrame, patients: DataFrame) -> DataFrame:
    """Pairs of a requested ``patient_id`` and the ``_id`` of a document that names it."""
    named = bronze.select("_id", F.explode(F.array_distinct(F.regexp_extract_all("data", F.lit(NAMED), F.lit(1)))).alias("number"))
    wanted = patients.select(F.col("patient_id").cast("long").alias("patient_id"), F.col("patient_id").cast("string").alias("number")).distinct()
    # Joined first: only what was asked for is left to be made distinct.
    return named.join(wanted, "number").distinct().select("patient_id", "_id")


def erase_patients(refresh: Refresh, patients: DataFrame) -> DataFrame:
    """Erases the documents of ``patients`` and tells what was removed for each of them.

    Result: ``patient_id``, ``documents`` and the rows removed from bronze, silver and
    quarantine. A document that names two patients counts for both; a patient who
    isn't found gets zeros, as after erasing twice.
    """
    spark, layout = refresh.spark, refresh.layout
    number = dt.datetime.now().strftime("%Y%m%d%H%M%S%f")

    def aside(df: DataFrame, name: str) -> DataFrame:
        """Stored under a name of its own: a table can't be replaced while it is being read, and what several steps need is made once."""
        path = layout.path("erasures", f"{number}/{name}")
        df.write.format(layout.fmt).save(path)
        return spark.read.format(layout.fmt).schema(df.schema).load(path)

    bronze = refresh.bronze_table()
    patients = aside(patients.select("patient_id").distinct(), "patients")
    pairs = aside(naming_documents(bronze, patients), "pairs")
    ids = aside(pairs.select("_id").distinct(), "documents")
    quarantine = refresh.table(SILVER_SCHEMA_NAME, REJECT_TABLE) if layout.exists(spark, SILVER_SCHEMA_NAME, REJECT_TABLE) else None

    removed = bronze.join(ids, "_id", "left_semi").groupBy("_id").agg(
        F.count(F.lit(1)).alias("bronze_rows"), F.count_if(~F.col("_deleted")).alias("silver_rows"), F.lit(0).cast("long").alias("quarantine_rows")
    )
    if quarantine is not None:
        rejected = quarantine.join(ids, "_id", "left_semi").groupBy("_id").agg(F.count(F.lit(1)).alias("quarantine_rows"))
        removed = removed.drop("quarantine_rows").join(rejected, "_id", "left")
    counts = ["bronze_rows", "silver_rows", "quarantine_rows"]
    wanted = patients.select(F.col("patient_id").cast("long").alias("patient_id")).distinct()
    per_patient = pairs.join(removed, "_id").groupBy("patient_id").agg(F.count("_id").alias("documents"), *[F.sum(c).alias(c) for c in counts])
    report = aside(wanted.join(per_patient, "patient_id", "left").na.fill(0), "report")

    # Noted first: if the rest stops halfway, the next refresh still leaves these documents out.
    ids.write.format(layout.fmt).mode("append").save(layout.path("ops", ERASED_TABLE))
    kept = aside(bronze.join(ids, "_id", "left_anti").select(*bronze.columns), "bronze")
    layout.overwrite(kept, BRONZE_SCHEMA_NAME, BRONZE_TABLE)
    if quarantine is not None:
        layout.overwrite(aside(quarantine.join(ids, "_id", "left_anti").select(*quarantine.columns), "quarantine"), SILVER_SCHEMA_NAME, REJECT_TABLE)
    for cutoff in refresh.history_cutoffs():
        refresh.silver_for_run(kept, cutoff)
    refresh.silver()
    refresh.gold()
    return report
