"""Whole jobs on the smallest stored tables: capture reruns publish nothing new, the
analysis writes its chart datasets, and replay resumes from commits."""

import pytest

from barflow import queries as Q
from barflow.plans import replay
from barflow.sources.tables import read_table
from tests.conftest import data_dir
from tests.helpers import latest_bars


def test_replay_resumes_from_last_commit(spark):
    recs = Q.records(spark, data_dir("sf0.001"))
    commits = read_table(spark, data_dir("sf0.001"), "offset_commits")
    group = Q.default_group(commits)
    consumed = replay.consume(recs, commits, group)
    points = {r["partition"]: r["resume_at"] for r in replay.resume_points(commits, recs, group).collect()}
    for r in consumed.select("partition", "offset").collect():
        assert r["offset"] >= points[r["partition"]]
    nxt = replay.progress(consumed, group, "m").collect()
    assert all(c["committed_offset"] > points[c["partition"]] for c in nxt)


def test_replay_goes_on_where_the_last_run_committed(spark, scratch, monkeypatch):
    folder, log = data_dir("sf0.001"), f"{scratch}/commits"
    positions = lambda df: {(r["partition"], r["offset"]) for r in df.collect()}
    with monkeypatch.context() as m:  # a run that stops before its commit is repeated
        m.setattr(replay, "commit", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            Q.topic_replay_consumer(spark, folder, commit_log=log)
    first = positions(Q.topic_replay_consumer(spark, folder, commit_log=log))
    assert first and positions(Q.topic_replay_consumer(spark, folder, commit_log=log)) == set()
    topics = {r["topic"] for r in read_table(spark, folder, "market_topic").select("topic").distinct().collect()}
    assert {r["topic"] for r in spark.read.parquet(log).collect()} == topics
