"""Table sets of runs: visible together, repeated, rolled back; and what a stopped refresh leaves behind."""

import datetime as dt

import pytest

from wardline.domain import GOLD_TABLE_NAMES, GOLD_TABLES, SILVER_TABLE
from wardline.operators.refine import to_silver
from wardline.operators.summaries import summarize
from wardline.plans.layers import LAYER_TABLES, Refresh
from wardline.plans.releases import Releases, publish_if_filled
from wardline.sources import Layout, read_envelope


def _rows(df):
    return sorted(map(str, df.collect()))


def test_runs_are_kept_replaced_and_rolled_back_as_one(spark, data_root, tmp_path):
    silver = to_silver(read_envelope(spark, f"{data_root}/sf0.001"))
    early = silver.where("loaded_at < timestamp'2026-03-01'")
    releases = Releases(spark, str(tmp_path))
    assert releases.current(SILVER_TABLE) is None and releases.gold_history() is None
    releases.store(2, silver)
    releases.publish(2)
    assert _rows(releases.current(SILVER_TABLE)) == _rows(silver)
    second = _rows(releases.gold_history())
    releases.store(1, early)
    assert _rows(releases.gold_history().where("run = 2")) == second
    assert releases.current_run() == 2
    releases.publish(1)
    assert _rows(releases.current(SILVER_TABLE)) == _rows(early)
    for summary in GOLD_TABLES:
        assert _rows(releases.current(summary.name)) == _rows(summarize(early, summary))
    releases.store(1, silver.limit(0))
    assert _rows(releases.gold_history()) == second  # the repeated run has no rows now
    with pytest.raises(ValueError, match="never stored"):
        releases.publish(3)


def test_table_states_after_stopped_and_complete_runs(spark, data_root, tmp_path):
    raw = read_envelope(spark, f"{data_root}/sf0.001")
    refresh = Refresh(spark, Layout(str(tmp_path), register=False))
    states = lambda: {r.table_name: (r.state, r.row_count) for r in refresh.table_states().collect()}
    assert states() == {t: ("absent", None) for _, t in LAYER_TABLES}
    counts = {r.table_name: r.row_count for r in refresh.run_all(raw).collect()}
    assert states() == {t: ("current", n) for t, n in counts.items()}
    again = Refresh(spark, Layout(str(tmp_path), register=False))
    again.start_run()
    again.bronze(raw.limit(0))
    found = states()
    assert found.pop("patients_raw") == ("current", 0)
    assert found == {t: ("stale", n) for t, n in counts.items() if t != "patients_raw"}


def test_an_unreadable_table_is_not_absent(spark, tmp_path):
    refresh = Refresh(spark, Layout(str(tmp_path), register=False))
    folder = tmp_path / "gold" / GOLD_TABLE_NAMES[0]
    folder.mkdir(parents=True)
    (folder / "part-0.parquet").write_text("made up: not a Parquet file")
    with pytest.raises(Exception, match="part-0.parquet"):
        refresh.table_states().collect()


def test_a_run_with_gaps_is_not_published(spark, data_root, tmp_path):
    silver, releases = to_silver(read_envelope(spark, f"{data_root}/sf0.001")).where("city is not null and disease is not null and age is not null and patient_id is not null and gender is not null and patient_name is not null"), Releases(spark, str(tmp_path))
    releases.store(1, silver)
    assert not [r for r in publish_if_filled(releases, 1).collect() if r.held_back]
    before = _rows(releases.current(SILVER_TABLE))
    releases.store(1, silver.withColumn("city", silver.city.substr(1, 0)).replace("", None, ["city"]))
    held = [(r.column_name, r.null_share) for r in publish_if_filled(releases, 1).collect() if r.held_back]
    assert held == [("city", 1.0)] and _rows(releases.current(SILVER_TABLE)) == before
    releases.store(2, silver.limit(0))
    assert all(r.held_back for r in publish_if_filled(releases, 2).collect()) and releases.current_run() == 1
