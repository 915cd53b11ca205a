"""Versioned, bucketed Parquet state with a commit table.

Rows are spread over ``buckets`` folders by a hash of their key. Without a given
number it follows from the rows that the state starts with, and is kept with the
commits: small states get few buckets, large ones many of a size that is cheap to
rewrite. A change
rewrites only the buckets its keys fall in, each as a new version folder
``data/bucket=<b>/version=<v>``; untouched buckets keep their older versions.
After the data, one row is written to ``commits/version=<v>`` naming the
touched buckets and any metadata of the change (such as a high-water mark).
Readers pick, per bucket, the newest version whose commit row lists it, so an
interrupted write is invisible and a rerun of the same version replaces it
(dynamic partition overwrite). Every touched bucket gets a marker row
(``_marker`` true), so a bucket emptied by deletes still has a folder.

The commit rows are small driver-side metadata (one per version); the data
is never listed or collected.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardline.sources.tables import read_if_present

COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("buckets", T.ArrayType(T.IntegerType())),
        T.StructField("hwm", T.TimestampType()),
        T.StructField("spread", T.IntegerType()),
        T.StructField("version", T.LongType()),
    ]
)
#: Rows that a new state puts in one bucket, and the fewest buckets it has.
BUCKET_ROWS, FEWEST_BUCKETS = 100_000, 8


def bucket_of(key: Column, buckets: int) -> Column:
    """Bucket number of a key: a 64-bit hash modulo the bucket count."""
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


@dataclass
class VersionedState:
    """One bucketed, versioned table under ``path`` with rows of ``schema`` keyed by ``key``."""

    spark: SparkSession
    path: str
    schema: T.StructType
    key: str
    buckets: int | None = None
    fmt: str = "parquet"

    def settle(self, rows: DataFrame) -> int:
        """The number of buckets: the given or stored one, or one that suits a state starting with ``rows``."""
        if self.buckets is None:
            commits = read_if_present(self.spark, self.commits_path, COMMIT_SCHEMA, self.fmt)
            stored = commits.agg(F.max("spread")).first()[0] if commits is not None else None
            self.buckets = stored or max(FEWEST_BUCKETS, -(-rows.count() // BUCKET_ROWS))
        return self.buckets

    @property
    def data_path(self) -> str:
        return f"{self.path}/data"

    @property
    def commits_path(self) -> str:
        return f"{self.path}/commits"

    def commits(self, before: int | None = None) -> list[tuple[int, list[int], object]]:
        """Committed versions as ``(version, buckets, hwm)``, oldest first."""
        df = read_if_present(self.spark, self.commits_path, COMMIT_SCHEMA, self.fmt)
        if df is None:
            return []
        if before is not None:
            df = df.where(F.col("version") < before)
        rows = df.select("version", "buckets", "hwm").collect()
        return sorted((r.version, list(r.buckets or []), r.hwm) for r in rows)

    def committed_version(self, before: int | None = None) -> int | None:
        commits = self.commits(before)
        return commits[-1][0] if commits else None

    def high_water_mark(self, before: int | None = None):
        commits = self.commits(before)
        return commits[-1][2] if commits else None

    def latest_versions(self, before: int | None = None, only: list[int] | None = None) -> dict[int, int]:
        """Per bucket, the newest committed version that rewrote it."""
        latest: dict[int, int] = {}
        for version, buckets, _hwm in self.commits(before):
            for b in buckets:
                latest[b] = version
        if only is not None:
            wanted = set(only)
            latest = {b: v for b, v in latest.items() if b in wanted}
        return latest

    def read(self, before: int | None = None, only: list[int] | None = None) -> DataFrame:
        """Current rows of all buckets, or of the buckets in ``only``, with their ``bucket`` column."""
        latest = self.latest_versions(before, only)
        if not latest:
            empty = T.StructType(self.schema.fields + [T.StructField("bucket", T.IntegerType())])
            return self.spark.createDataFrame([], empty)
        paths = [f"{self.data_path}/bucket={b}/version={v}" for b, v in sorted(latest.items())]
        full = T.StructType(
            self.schema.fields
            + [
                T.StructField("_marker", T.BooleanType()),
                T.StructField("bucket", T.IntegerType()),
                T.StructField("version", T.LongType()),
            ]
        )
        df = self.spark.read.format(self.fmt).schema(full).option("basePath", self.data_path).load(paths)
        return df.where(~F.col("_marker")).select(*self.schema.fieldNames(), "bucket")

    def touched_buckets(self, keys: DataFrame) -> list[int]:
        """Distinct buckets of the keys in ``keys`` (at most ``buckets`` small integers)."""
        rows = keys.select(bucket_of(F.col(self.key), self.settle(keys)).alias("b")).distinct().collect()
        return sorted(r.b for r in rows)

    def write_buckets(self, rows: DataFrame, touched: list[int], version: int) -> None:
        """Writes the full new content of the touched buckets as ``version`` (not yet committed).

        ``rows`` may carry its own ``bucket`` column; otherwise it is the key's bucket.
        """
        bucket = F.col("bucket") if "bucket" in rows.columns else bucket_of(F.col(self.key), self.buckets)
        data = rows.select(*self.schema.fieldNames(), bucket.alias("bucket"), F.lit(False).alias("_marker"))
        markers = self.spark.createDataFrame([(b,) for b in touched], "bucket int").select(
            *[F.lit(None).cast(f.dataType).alias(f.name) for f in self.schema.fields],
            "bucket",
            F.lit(True).alias("_marker"),
        )
        # Rebalancing on the bucket lets adaptive execution size the files:
        # one per small bucket, several for a large one, instead of one per
        # task and bucket.
        (
            data.unionByName(markers)
            .withColumn("version", F.lit(version).cast("bigint"))
            .hint("rebalance", "bucket")
            .write.format(self.fmt)
            .mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("bucket", "version")
            .save(self.data_path)
        )

    def commit(self, touched: list[int], version: int, hwm=None) -> None:
        """Makes ``version`` visible: one commit row naming its buckets and mark."""
        row = self.spark.createDataFrame([(touched, hwm, self.buckets, version)], COMMIT_SCHEMA)
        (
            row.write.format(self.fmt)
            .mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("version")
            .save(self.commits_path)
        )
