"""A commit log is read from few files, however long it is."""

from __future__ import annotations

from playstar.operators import commits
from playstar.operators.commits import CommitLog
from playstar.session import new_run_dir


def test_short_and_whole(spark, monkeypatch):
    monkeypatch.setattr(commits, "MOST_FILES", 3)
    log = CommitLog(spark, new_run_dir(spark, "log"), "k int, name string")
    assert log.read().count() == 0
    for k in range(11):
        before = log.read()
        log.commit(k, f"n{k}")
        assert before.count() == k  # a reader that began earlier isn't disturbed
        assert len(log.read().inputFiles()) <= 3
        assert sorted(tuple(r) for r in CommitLog(spark, log.path, log.schema).read().collect()) == [(j, f"n{j}") for j in range(k + 1)]
