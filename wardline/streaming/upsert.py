"""Streaming upsert of live documents and streaming per-hospital counts with retractions.

The stream itself keeps no state. Each micro-batch is reduced to the latest version
of its documents, by the same rule as the batch de-duplication, and compared with
the versions stored so far. These lie in buckets by document id, each version with
its envelope row and its parsed columns, and only the buckets that a batch touches
are rewritten. Rows may arrive in any order and any batches: an older late version
never wins, and deleted documents stay known so that it can't revive them.

A batch that is repeated after a stop starts again from the versions committed
before it, so nothing is lost or applied twice.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardline.domain import ENVELOPE_COLUMNS, ENVELOPE_SCHEMA, SILVER_COLUMNS, SILVER_SCHEMA
from wardline.operators.envelope import dedup_latest, version_rank
from wardline.operators.refine import silver_columns, with_payload
from wardline.plans.state import VersionedState

VERSIONS_SCHEMA = T.StructType(ENVELOPE_SCHEMA.fields + SILVER_SCHEMA.fields)
_TOTALS = ["patient_count", "bill_sum", "bill_n"]
COUNTS_SCHEMA = T.StructType([T.StructField("hospital_name", T.StringType())] + [T.StructField(c, T.LongType()) for c in _TOTALS])


def envelope_stream(
    spark: SparkSession, folder: str, file_glob: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Reads a Parquet envelope table, one file or a folder of files (those matching ``file_glob``), as a stream."""
    reader = spark.readStream.schema(ENVELOPE_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # As a pattern the path may name a table's single file too; a plain path must be a folder.
    path = folder.rstrip("/")
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


@dataclass
class DocumentSink:
    """``foreachBatch`` target: keeps the latest version of every document under ``path``.

    Subclasses learn in :meth:`changed` which silver rows a batch replaced and which
    it brought, and may keep figures of their own up to date with them.
    """

    spark: SparkSession
    path: str
    buckets: int | None = None

    def __post_init__(self) -> None:
        self.versions = VersionedState(self.spark, f"{self.path}/versions", VERSIONS_SCHEMA, "_id", self.buckets)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        staged = f"{self.path}/staging/batch_id={batch_id}"
        parsed = with_payload(dedup_latest(batch).withColumn("_live", F.when(~F.col("_deleted"), F.col("data"))), "_live")
        parsed.select(*ENVELOPE_COLUMNS, *silver_columns()).write.mode("overwrite").parquet(staged)
        arrived = self.spark.read.schema(VERSIONS_SCHEMA).parquet(staged)
        touched = self.versions.touched_buckets(arrived)
        stored = self.versions.read(before=version, only=touched).select(*VERSIONS_SCHEMA.fieldNames())
        row = F.struct(*VERSIONS_SCHEMA.fieldNames())
        pairs = arrived.select("_id", row.alias("new")).join(stored.select("_id", row.alias("old")), "_id", "left")
        order = lambda r: F.struct(F.col(f"{r}._synced_at"), version_rank(F.col(f"{r}._deleted")), F.col(f"{r}.data"))
        latest = F.when(F.col("old").isNotNull() & (order("old") > order("new")), F.col("old")).otherwise(F.col("new"))
        before, after = pairs.where("old is not null").select("old.*"), pairs.select(latest.alias("latest")).select("latest.*")
        live = lambda rows: rows.where(~F.col("_deleted")).select(*SILVER_COLUMNS)
        self.changed(live(before), live(after), version)
        kept = stored.join(arrived.select("_id"), "_id", "left_anti")
        self.versions.write_buckets(kept.unionByName(after), touched, version)
        self.versions.commit(touched, version)

    def changed(self, before: DataFrame, after: DataFrame, version: int) -> None:
        """Called for each batch with the live silver rows of its documents before and after."""

    def current(self) -> DataFrame:
        """Live documents: ``_id`` and the silver columns."""
        return self.versions.read().where(~F.col("_deleted")).select("_id", *SILVER_COLUMNS)


class HospitalSink(DocumentSink):
    """Also keeps live documents, bill sum and number of bills per hospital."""

    def __post_init__(self) -> None:
        super().__post_init__()
        self.counts = VersionedState(self.spark, f"{self.path}/hospital_counts", COUNTS_SCHEMA, "hospital_name", 1)

    def changed(self, before: DataFrame, after: DataFrame, version: int) -> None:
        bill = F.col("bill_amount").cast("long")
        parts = lambda rows, sign: rows.groupBy("hospital_name").agg(
            (F.count(F.lit(1)) * sign).alias("patient_count"), (F.sum(bill) * sign).alias("bill_sum"), (F.count(bill) * sign).alias("bill_n")
        )
        counts = self.counts.read(before=version).drop("bucket").unionByName(parts(before, -1)).unionByName(parts(after, 1))
        totals = counts.groupBy("hospital_name").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in _TOTALS]).where("patient_count <> 0")
        self.counts.write_buckets(totals.withColumn("bucket", F.lit(0)), [0], version)
        self.counts.commit([0], version)

    def hospitals(self) -> DataFrame:
        """Per hospital: current live documents and their mean bill."""
        mean = F.try_divide(F.col("bill_sum").cast("double"), F.col("bill_n").cast("double"))
        return self.counts.read().select("hospital_name", "patient_count", mean.alias("avg_bill"))


def run_document_stream(sink: DocumentSink, source: str, file_glob: str | None = None, max_files_per_trigger: int | None = None) -> None:
    """Feeds a sink with everything that has arrived in ``source`` and stops.

    Progress lies in ``<path>/checkpoint`` of the sink; running again after a stop
    goes on from there.
    """
    query = (
        envelope_stream(sink.spark, source, file_glob, max_files_per_trigger)
        .writeStream.foreachBatch(sink)
        .option("checkpointLocation", f"{sink.path}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
