"""The command-line runner writes a job's whole result."""

import tempfile

from compare import multiset_diff

from wardline import jobs
from wardline.__main__ import available_jobs, main


def test_cli_writes_result(spark, data_root):
    tables = f"{data_root}/sf0.001"
    out = tempfile.mkdtemp(prefix="wardline-cli-") + "/result"
    main(["hospital_analysis", tables, "--out", out])
    written = [tuple(r) for r in spark.read.parquet(out).collect()]
    direct = [tuple(r) for r in jobs.hospital_analysis(spark, tables).collect()]
    extra, missing = multiset_diff(written, direct)
    assert not extra and not missing


def test_cli_offers_every_job():
    names = set(available_jobs())
    assert {"refresh_all_layers", "hospital_analysis", "silver_upsert_stream", "length_of_stay"} <= names
    assert not any(n.startswith("_") for n in names)
