"""Streaming change volume per UTC hour of sync time.

One stateless streaming query reads the envelope files; each micro-batch, in
``foreachBatch``:

* adds its rows and deletes per hour to an increments table;
* takes its distinct ``(hour, _id)`` pairs, keeps those not seen in an
  earlier batch (a left anti join against the stored pairs of the days the
  batch touches only, found by partition pruning), and appends them.

Both steps aggregate map-side before shuffling, so a document holding a third
of a batch's rows still sends one row per task. The pairs table is
partitioned by UTC day and batch id, and written through a rebalance on the
day so each folder gets files of a sensible size; increments are partitioned
by batch id. A replayed batch
overwrites its own partitions and reads only earlier batches, so restarts
never double count. No watermark is set: a late row counts in the hour of its
sync time however late it arrives. Documents per hour is the number of stored
pairs of that hour.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.sources.tables import read_if_present
from wardline.streaming.upsert import envelope_stream

_MICROS_PER_HOUR = 3_600_000_000
_CHANGES_SCHEMA = "hour_id bigint, changes bigint, deletes bigint, batch_id bigint"
_BATCH_SCHEMA = "_id string, _deleted boolean, _synced_at timestamp"
_PAIRS_SCHEMA = "_id string, hour_id bigint, day_id bigint, batch_id bigint"


def _hour_id(ts: str) -> F.Column:
    return F.floor(F.unix_micros(F.col(ts)) / _MICROS_PER_HOUR).cast("bigint")


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    # Batches without rows write no files; the schema is given so nothing reads as empty.
    found = read_if_present(spark, path, schema)
    return spark.createDataFrame([], schema) if found is None else found


def _write(df: DataFrame, path: str, partitions: list[str]) -> None:
    (
        df.hint("rebalance", partitions[0])
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partitions)
        .parquet(path)
    )


@dataclass
class HourlyVolumeSink:
    """``foreachBatch`` target adding one micro-batch to the hourly increments and seen pairs."""

    spark: SparkSession
    work_path: str

    @property
    def changes_path(self) -> str:
        return f"{self.work_path}/hourly_changes"

    @property
    def pairs_path(self) -> str:
        return f"{self.work_path}/hourly_pairs"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        # The stream writes the batch once; the three steps below read that copy.
        staged = f"{self.work_path}/hourly_batches/batch_id={batch_id}"
        batch.select("_id", "_deleted", "_synced_at").write.mode("overwrite").parquet(staged)
        batch = self.spark.read.schema(_BATCH_SCHEMA).parquet(staged)
        rows = batch.select(_hour_id("_synced_at").alias("hour_id"), "_id", "_deleted")
        per_hour = rows.groupBy("hour_id").agg(
            F.count(F.lit(1)).alias("changes"), F.count_if(F.col("_deleted")).cast("bigint").alias("deletes")
        )
        _write(per_hour.withColumn("batch_id", F.lit(batch_id).cast("bigint")), self.changes_path, ["batch_id"])

        pairs = rows.select("hour_id", "_id").distinct().withColumn("day_id", F.floor(F.col("hour_id") / 24).cast("bigint"))
        days = [r.day_id for r in pairs.select("day_id").distinct().collect()]
        if not days:
            return
        seen = _read(self.spark, self.pairs_path, _PAIRS_SCHEMA).where(
            F.col("day_id").isin(days) & (F.col("batch_id") < batch_id)
        )
        new = pairs.join(seen.select("hour_id", "_id"), on=["hour_id", "_id"], how="left_anti")
        _write(new.withColumn("batch_id", F.lit(batch_id).cast("bigint")), self.pairs_path, ["day_id", "batch_id"])


def run_hourly_volume_stream(
    spark: SparkSession,
    source_folder: str,
    work_path: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> None:
    """Processes everything available in ``source_folder`` and stops; progress lives under ``work_path``."""
    query = (
        envelope_stream(spark, source_folder, file_glob, max_files_per_trigger)
        .writeStream.foreachBatch(HourlyVolumeSink(spark, work_path))
        .option("checkpointLocation", f"{work_path}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def hourly_volume(spark: SparkSession, work_path: str) -> DataFrame:
    """Per hour: changes, deletes and distinct documents so far."""
    sink = HourlyVolumeSink(spark, work_path)
    changes = _read(spark, sink.changes_path, _CHANGES_SCHEMA).select(
        "hour_id", "changes", "deletes", F.lit(0).cast("bigint").alias("documents")
    )
    documents = _read(spark, sink.pairs_path, _PAIRS_SCHEMA).select(
        "hour_id",
        F.lit(0).cast("bigint").alias("changes"),
        F.lit(0).cast("bigint").alias("deletes"),
        F.lit(1).cast("bigint").alias("documents"),
    )
    totals = changes.unionByName(documents).groupBy("hour_id").agg(
        F.sum("changes").alias("changes"), F.sum("deletes").alias("deletes"), F.sum("documents").alias("documents")
    )
    return totals.select(
        F.timestamp_micros(F.col("hour_id") * _MICROS_PER_HOUR).alias("window_start"), "changes", "deletes", "documents"
    )
