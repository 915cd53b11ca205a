"""One job per operator over the tables of a folder; each is a function of ``(spark, tables_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm import decontaminate, licenses, mixing, quality_rules
from wardline.llm import near_duplicates as near
from wardline.llm import repeated_text as repeats
from wardline.llm.line_dedup import LineIndex
from wardline.llm.shared import shared_folder
from wardline.llm.token_files import read_tokens, write_tokens
from wardline.llm.toxicity import toxicity_report
from wardline.llm.whitening import fit, whiten


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def mixing_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each document should be seen for the target domain weights."""
    return mixing.mixing_rates(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels")).drop("text_hash")


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License notices found in each document."""
    return licenses.license_report(_table(spark, tables_dir, "documents"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages found in each document."""
    return decontaminate.leak_report(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts of each document and whether it is kept."""
    return quality_rules.quality_report(_table(spark, tables_dir, "documents"))


def token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes all documents as token files and reads back where each lies."""
    path = shared_folder(spark, "token-files")
    write_tokens(_table(spark, tables_dir, "documents"), f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json", path)
    return read_tokens(spark, path)


def toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity categories of each document."""
    return toxicity_report(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classes of documents whose sets of three-word shingles overlap by at least 85 percent."""
    return near.near_duplicates(_table(spark, tables_dir, "documents"), width=3, percent=85)


def repeated_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without the passages of 200 bytes that occur more than once."""
    return repeats.repeated_report(_table(spark, tables_dir, "documents"))


def common_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without the lines that at least ten of them share."""
    docs, index = _table(spark, tables_dir, "documents"), LineIndex(spark, shared_folder(spark, "line-index"))
    index.add(docs)
    return index.clean(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Embeddings on their first 16 principal components, scaled to unit variance."""
    vectors = _table(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    model = fit(vectors)
    shares = F.array(*[F.lit(float(s)) for s in model.explained]).cast("array<double>")
    rows = whiten(vectors, model).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "value"))
    return rows.select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation",
        F.col("value").alias("whitened"), F.get(shares, F.col("at")).alias("explained"), F.lit(model.identity_error).cast("double").alias("identity_error"),
    )
