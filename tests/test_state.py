"""Tests that tables and streaming state remain correct when a step is retried."""

import random
from types import SimpleNamespace

import pytest

from reviewtally import folders
from reviewtally.operators.ranking import sum_counts
from reviewtally.sinks.tables import PartitionedTable, TriggerLog, save
from reviewtally.streaming import restating, state
from reviewtally.streaming.restating import RestatedTable, Revision
from reviewtally.streaming.state import TriggerState, RunningTable
from tests.support import to_multiset, make_df_from_columns, collect_tuples

COUNTS_SCHEMA = "batch_id BIGINT, n BIGINT"


def counts(spark, counts_by_batch: dict[int, int]):
    return make_df_from_columns(
        spark, batch_id=counts_by_batch.keys(), n=counts_by_batch.values()
    )


def test_save_overwrites_table_and_preserves_sibling_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    save(counts(spark, {1: 1}), str(tmp_path), "counts")
    assert collect_tuples(save(counts(spark, {2: 2}), str(tmp_path), "counts")) == [
        (2, 2)
    ]
    assert (tmp_path / "notes.txt").exists()


def test_trigger_log_write_is_idempotent(spark, tmp_path):
    log = TriggerLog(spark, str(tmp_path), "log", COUNTS_SCHEMA)
    assert collect_tuples(log.read()) == []
    for trigger_id in (0, 1, 1):
        log.write(counts(spark, {trigger_id: 5}), trigger_id)
    assert to_multiset(log.read()) == to_multiset([(0, 5), (1, 5)])


def test_retried_update_reads_pre_update_partition_snapshot(spark, tmp_path):
    table = PartitionedTable(spark, str(tmp_path), "counts", COUNTS_SCHEMA)
    table.replace(counts(spark, {-1: 1, 2: 2}))
    assert collect_tuples(table.rows_before(7, [-1, 3])) == [(-1, 1)]
    table.replace(counts(spark, {-1: 10, 3: 30}))

    reopened_table = PartitionedTable(spark, str(tmp_path), "counts", COUNTS_SCHEMA)
    assert collect_tuples(reopened_table.rows_before(7, [-1, 3])) == [(-1, 1)]
    assert to_multiset(reopened_table.rows_before(8, [-1, 3])) == to_multiset(
        [(-1, 10), (3, 30)]
    )
    assert to_multiset(reopened_table.rows_before(9, range(1_000))) == to_multiset(
        [(2, 2), (3, 30)]
    )
    assert to_multiset(reopened_table.read()) == to_multiset(
        [(-1, 10), (2, 2), (3, 30)]
    )


def test_restated_table_returns_latest_committed_revision_of_each_batch(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(restating, "_RECENT_PARTS", 2)
    table, rng, expected = (
        RestatedTable(spark, str(tmp_path), "counts", COUNTS_SCHEMA),
        random.Random(4),
        {},
    )
    for trigger_id in range(10):
        first_batch_id = 2 * trigger_id - rng.choice([3, 3, 12])
        revision = Revision(
            trigger_id, first_batch_id, first_batch_id + rng.randrange(5)
        )
        batch_ids = range(revision.first, revision.last + 1)
        expected_before = to_multiset(
            (batch_id, expected.pop(batch_id))
            for batch_id in batch_ids
            if batch_id in expected
        )
        new_counts = {
            batch_id: trigger_id for batch_id in batch_ids if rng.random() < 0.8
        }
        assert to_multiset(table.before(revision)) == expected_before
        table.restate(counts(spark, {**new_counts, 99: 0}), revision)
        assert (
            to_multiset(
                RestatedTable(spark, str(tmp_path), "counts", COUNTS_SCHEMA).before(
                    revision
                )
            )
            == expected_before
        )
        expected |= new_counts
    save(counts(spark, {0: 100}), str(tmp_path), "counts/part=10_0_0")
    assert to_multiset(table.read()) == to_multiset(expected.items())


def test_restated_table_deletes_fully_superseded_parts(spark, tmp_path):
    table = RestatedTable(spark, str(tmp_path), "counts", COUNTS_SCHEMA)
    for trigger_id in range(4):
        table.restate(
            counts(spark, {0: trigger_id}), Revision(trigger_id, 0, trigger_id)
        )
    assert len(list((tmp_path / "counts").iterdir())) == 2 and collect_tuples(
        table.read()
    ) == [(0, 3)]


def test_intermediate_tables_are_deleted_on_replace_or_context_exit(spark):
    def table_exists(df) -> bool:
        return folders.exists(spark, df.inputFiles()[0])

    with folders.Steps(spark) as steps:
        original_df = steps.save(spark.range(3))
        replacement_df = steps.replace(original_df, original_df.filter("id > 0"))
        assert not table_exists(original_df) and replacement_df.count() == 2
    assert not table_exists(replacement_df)


def test_trigger_state_supports_retries_and_deletes_old_versions(spark, tmp_path):
    trigger_state = TriggerState(spark, str(tmp_path), "held", COUNTS_SCHEMA)
    assert collect_tuples(trigger_state.received(0)) == []
    for trigger_id in range(4):
        trigger_state.pass_on(counts(spark, {trigger_id: 1}), trigger_id)
    assert collect_tuples(trigger_state.received(3)) == [(2, 1)]
    assert sorted(path.name for path in (tmp_path / "progress" / "held").iterdir()) == [
        "2",
        "3",
    ]


def test_running_table_counts_each_trigger_once_across_compactions_and_retries(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(state, "_FAN_IN", 3)
    table = RunningTable(
        spark,
        str(tmp_path),
        "totals",
        COUNTS_SCHEMA,
        lambda df: sum_counts(df, "batch_id"),
    )
    for trigger_id in sorted([*range(13), 2, 8, 9]):
        table.add(counts(spark, {0: 2**trigger_id}), trigger_id)
        assert collect_tuples(table.read()) == [(0, 2 ** (trigger_id + 1) - 1)]
    assert len(list((tmp_path / "totals").iterdir())) == 5


def test_running_table_ignores_uncommitted_part(spark, tmp_path):
    table = RunningTable(
        spark,
        str(tmp_path),
        "totals",
        COUNTS_SCHEMA,
        lambda df: sum_counts(df, "batch_id"),
    )
    table.add(counts(spark, {0: 1}), 0)
    save(counts(spark, {0: 100}), str(tmp_path), "totals/1")
    assert collect_tuples(table.read()) == [(0, 1)]


def test_state_dir_manager_deletes_only_dirs_created_in_current_run(spark, tmp_path):
    (tmp_path / "earlier").mkdir()
    manager = folders.StateDirManager(spark)
    for name in ("earlier", "old", "current"):
        manager.create(str(tmp_path / name))
    manager.keep_only(str(tmp_path / "current"))
    assert sorted(path.name for path in tmp_path.iterdir()) == ["current", "earlier"]


def test_work_dir_is_under_shared_checkpoint_dir(spark):
    assert folders.new_work_dir(spark, "job").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_get_shared_dir_raises_on_cluster_without_checkpoint_dir():
    mock_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        folders.get_shared_dir(mock_spark)
