"""The corpus pipeline, stage by stage and as a whole, over small made-up tables with odd rows."""

import random

import pytest

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long, n_words string, component_id string"


def _prose(seed, n):
    pick = random.Random(seed)
    return " ".join(f"w{pick.randrange(3000)}" for _ in range(n))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """A folder of tables: clean prose, junk, copies, a benchmark passage, null and long texts, clashing columns."""
    folder = tmp_path_factory.mktemp("tables")
    texts = {k: _prose(k, 80 + k % 40) for k in range(300)}
    texts |= {300: texts[5], 301: texts[6] + " more", 302: f"{_prose(302, 40)} {_prose(900, 30)} {_prose(303, 40)}", 303: None, 304: "", 305: "word " * 200, 306: _prose(306, 400_000)}
    rows = [(k, t, "en" if k % 7 else None, f"s{k % 3}", None, "mine", "mine") for k, t in texts.items()]
    write = lambda rows, schema, name: spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    write([*rows, rows[9]], DOCS, "documents")
    write([(1, _prose(900, 30)), (2, None)], "item_id long, text string", "benchmark")
    write([(k, int(k % 9 > 0), int(k % 50 == 0)) for k in range(200)], "doc_id long, quality int, toxic int", "labels")
    return str(folder)


def test_each_stage_does_its_work(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    stages = dict(corpus_pipeline.STAGES)
    gone = {"quality": {303, 304, 305}, "near_duplicates": {300, 301}, "decontamination": {302}}
    ids = lambda df: [r.doc_id for r in df.select("doc_id").collect()]
    for name, dropped in gone.items():
        kept = stages[name](spark, docs, tables)
        assert kept.columns == docs.columns
        assert set(ids(docs)) - set(ids(kept)) == dropped, name
    assert sorted(ids(stages["near_duplicates"](spark, docs, tables))).count(9) == 1  # the repeated row
    assert stages["mixing"](spark, docs, tables).columns == docs.columns
    assert len(ids(stages["tokens"](spark, docs, tables))) == docs.count()


def test_whole_run(spark, tables):
    placed = sorted(corpus_pipeline.run(spark, tables).collect(), key=lambda r: r.start)
    assert {r.doc_id for r in placed} <= set(range(300)) | {306} and len({r.doc_id for r in placed}) > 250
    ends = [r.start + r.n_tokens for r in placed]
    assert [r.start for r in placed] == [0, *ends[:-1]] and [r.doc_id for r in placed] == sorted(r.doc_id for r in placed)


def test_empty_documents(spark, tables, tmp_path):
    for name in ("documents", "benchmark", "labels"):
        spark.read.parquet(f"{tables}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
