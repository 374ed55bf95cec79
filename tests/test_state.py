"""State tables give the latest change of every key, with and without snapshots."""

from __future__ import annotations

from fleetlake.streaming import state


def _rows(df):
    return {tuple(r) for r in df.collect()}


def test_snapshots_stand_for_the_batches_before_them(spark, tmp_path):
    path = str(tmp_path / "state")
    upsert = state.upsert_sink(path, ["k"], snapshot_every=2)
    changes = [[("a", 1), (None, 5)], [("a", 2), ("b", 1)], [("b", None)], [("c", 7)], [("a", 9)]]
    for n, rows in enumerate(changes):
        upsert(spark.createDataFrame(rows, "k string, v int"), n)
    assert sorted(p.name for p in (tmp_path / "state" / "_snapshots").iterdir()) == ["batch=1", "batch=3"]
    # Made wrong on purpose: a covered batch is not read again.
    spark.createDataFrame([("a", -1), ("z", -1)], "k string, v int").write.mode("overwrite").parquet(f"{path}/batch=0")
    assert _rows(state.current_state(spark, path, ["k"])) == {("a", 9), (None, 5), ("b", None), ("c", 7)}
    assert _rows(state.current_state(spark, path, ["k"], before_batch=3)) == {("a", 2), (None, 5), ("b", None)}
    assert _rows(state.last_changes(spark, path, before_batch=3)) == {("b", None)}
    assert state.last_changes(spark, path, before_batch=0) is None
    assert state.next_batch_id(spark, path) == 5


def test_a_replayed_batch_changes_nothing(spark, tmp_path):
    path = str(tmp_path / "state")
    upsert = state.upsert_sink(path, ["k"], snapshot_every=1)
    for n in (0, 1, 1):
        upsert(spark.createDataFrame([("a", n)], "k string, v int"), n)
    assert _rows(state.current_state(spark, path, ["k"])) == {("a", 1)}
