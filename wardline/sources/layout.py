"""Where the layer tables live and how they are written.

A :class:`Layout` names a root folder on shared storage and a file format. Each
table is a folder ``<root>/<namespace>/<table>`` registered in the session
catalog as ``<namespace>.<table>``. Writes are full overwrites through Spark's
commit protocol, so a rerun after a failure replaces whatever a partial run
left behind.
"""

from __future__ import annotations

import tempfile
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from wardline.sources.tables import read_if_present


def workspace_root(spark: SparkSession) -> str:
    """Shared folder for tables and checkpoints: the session's checkpoint directory.

    On a cluster ``spark.checkpoint.dir`` must name shared storage. Only a
    local-mode session without one gets a fresh private folder, which is then
    also set as its checkpoint directory.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running refresh jobs")
    folder = tempfile.mkdtemp(prefix="wardline-")
    sc.setCheckpointDir(folder)
    return (sc.getCheckpointDir() or folder).rstrip("/")


@dataclass(frozen=True)
class Layout:
    """Storage of the layer tables: a root folder, a format and the namespaces."""

    root: str
    fmt: str = "parquet"
    register: bool = True

    @staticmethod
    def fresh(spark: SparkSession, label: str = "run") -> Layout:
        """A new, empty layout under the workspace root, one per job run."""
        return Layout(f"{workspace_root(spark)}/wardline/{label}-{uuid.uuid4().hex[:12]}")

    def path(self, namespace: str, table: str) -> str:
        return f"{self.root}/{namespace}/{table}"

    def create_schemas(self, spark: SparkSession, namespaces: list[str]) -> None:
        """Creates each namespace in the session catalog if it is absent.

        A new namespace is located under the layout's root, never in a local
        default warehouse folder; its tables all have their own paths.
        """
        if not self.register:
            return
        for ns in namespaces:
            location = f"{self.root}/{ns}".replace("'", "\\'")
            spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{ns}` LOCATION '{location}'")

    def overwrite(self, df: DataFrame, namespace: str, table: str) -> None:
        """Replaces a table's rows and schema with ``df``."""
        writer = df.write.format(self.fmt).mode("overwrite").option("path", self.path(namespace, table))
        if self.register:
            spark = df.sparkSession
            self.create_schemas(spark, [namespace])
            spark.sql(f"DROP TABLE IF EXISTS `{namespace}`.`{table}`")
            writer.saveAsTable(f"`{namespace}`.`{table}`")
        else:
            writer.save()

    def read(self, spark: SparkSession, namespace: str, table: str) -> DataFrame:
        return spark.read.format(self.fmt).load(self.path(namespace, table))

    def exists(self, spark: SparkSession, namespace: str, table: str) -> bool:
        """True when this layout has written the table, registered or not."""
        return read_if_present(spark, self.path(namespace, table), "_any int", self.fmt) is not None
