"""A training corpus from raw documents: five stages, each written before the next reads it.

Quality rules drop junk, near-duplicate groups keep one document, documents with
benchmark passages go, the rest is mixed to target domain weights, and the
result becomes token files. Stages pass on the columns of ``documents``; the
last returns where each document lies in the files.
"""

import os

from pyspark.sql import DataFrame, SparkSession

from wardline.llm.decontaminate import drop_leaks
from wardline.llm.mixing import mix
from wardline.llm.near_duplicates import drop_near_duplicates
from wardline.llm.quality_rules import keep_good
from wardline.llm.shared import shared_folder, stored
from wardline.llm.token_files import read_tokens, write_tokens


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules of their language and source."""
    return keep_good(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares 80 percent of its five-word shingles."""
    return drop_near_duplicates(docs, width=5, percent=80)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return drop_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the target domain weights ask; a repeated document keeps its id.

    Earlier stages leave few poor documents, so none is seen more than four times.
    """
    return mix(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"), most_seen=4)


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token files of the documents, and the place of each in them."""
    path = shared_folder(spark, "token-files")
    write_tokens(docs, f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json", path)
    return read_tokens(spark, path)


STAGES = [("quality", quality), ("near_duplicates", near_duplicates), ("decontamination", decontamination), ("mixing", mixing), ("tokens", tokens)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name)
    return stored(STAGES[-1][1](spark, docs, sf_dir), STAGES[-1][0])
