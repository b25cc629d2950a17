"""Runs over arriving files leave the log lines where they are."""

from __future__ import annotations

from playstar.entrypoints import _arrival_waves
from playstar.operators.snapshots import Snapshots
from playstar.plans.incremental import IncrementalEventLoad
from playstar.plans.model import STAGING_EVENTS
from playstar.sources.landing import read_landing_tables


def _plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_waves_are_ranked_once(spark, sf001):
    assert "Window" not in _plan(_arrival_waves(read_landing_tables(spark, sf001), 3))


def test_first_load_joins_no_ledger(spark, sf001, tmp_path):
    lines = read_landing_tables(spark, sf001).log_lines
    assert "Join" not in _plan(lines.join(IncrementalEventLoad(spark, f"{tmp_path}/a").loaded_files(), "file_path", "left_anti"))


def test_empty_table_joins_nothing(spark, tmp_path):
    users = Snapshots(spark, f"{tmp_path}/b", [STAGING_EVENTS]).read(STAGING_EVENTS.name).select("userId")
    assert "Join" not in _plan(spark.range(9).toDF("userId").join(users, "userId", "left_anti"))
