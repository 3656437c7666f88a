"""Tests for table storage: atomic, idempotent writes and partition pruning."""

from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, timestamp_seconds

from logpulse import filesystem
from logpulse.functions.clock import DAY
from logpulse.periods import Period
from logpulse.sinks import tables
from logpulse.sinks.tables import WriteId, AppendOnlyTable, Table
from logpulse.workspace import advance, materialize, new_folder
from tests.comparison import sorted_rows
from tests.samples import create_df

SCHEMA = "name string, total bigint"
TIMESTAMP_SCHEMA = "id bigint, time timestamp"


def timed(spark, *timestamps):
    return create_df(spark, "id bigint", [(ts,) for ts in timestamps]).withColumn(
        "time", timestamp_seconds("id")
    )


def get_input_directories(df) -> set[Path]:
    return {Path(file.removeprefix("file:")).parent for file in df.inputFiles()}


def test_append_is_idempotent_per_write_id(spark, tmp_path):
    table = AppendOnlyTable(spark, f"{tmp_path}/with space", SCHEMA)
    assert sorted_rows(table.read()) == []
    for writer in ("day_1/a: 100%", "day_1/a: 100%", "day_2"):
        table.append(create_df(spark, SCHEMA, [("a", 1)]), WriteId(writer))
    assert sorted_rows(table.read()) == [("a", 1), ("a", 1)]


def test_retry_completes_append_interrupted_between_day_partitions(
    spark, tmp_path, monkeypatch
):
    table = AppendOnlyTable(spark, str(tmp_path), TIMESTAMP_SCHEMA, "time")
    df = timed(spark, 0, DAY)
    rename_fns = iter([filesystem.rename, Mock(side_effect=InterruptedError)])
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(filesystem, "rename", lambda *args: next(rename_fns)(*args))
        table.append(df, WriteId("stream"))
    table.append(df, WriteId("stream"))
    assert sorted_rows(table.read().select("id")) == [(0,), (DAY,)]


def test_uncommitted_write_is_invisible_and_can_be_retried(
    spark, tmp_path, monkeypatch
):
    df = create_df(spark, SCHEMA, [("a", 1)])
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(
            filesystem, "create_text_file", Mock(side_effect=InterruptedError)
        )
        Table(spark, str(tmp_path), SCHEMA).replace(df, WriteId("stream"))
    table = Table(spark, str(tmp_path), SCHEMA)
    assert sorted_rows(table.read()) == []
    table.replace(df, WriteId("stream"))
    assert sorted_rows(table.read()) == [("a", 1)]
    assert [Path(directory).exists() for directory in table.free_storage()] == [True]


def test_replace_keeps_recent_snapshots_readable_and_deletes_only_own_directories(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "KEPT_VERSIONS", 1)
    Table(spark, str(tmp_path), SCHEMA).replace(create_df(spark, SCHEMA, [("a", 0)]))
    table = Table(spark, str(tmp_path), SCHEMA)
    for total in range(4):
        previous_df = table.read()
        table.replace(previous_df.withColumn("total", col("total") + 1))
        assert (sorted_rows(previous_df), sorted_rows(table.read())) == (
            [("a", total)],
            [("a", total + 1)],
        )
    assert (
        len(list(tmp_path.glob("0/*")))
        == len(list(tmp_path.glob("_versions/*.json")))
        == 3
    )
    [previous_run_dir] = table.free_storage()
    assert (
        sorted_rows(spark.read.parquet(previous_run_dir)) == [("a", 0)]
        and len(list(tmp_path.glob("0/*"))) == 2
    )


def test_free_storage_keeps_own_directories_referenced_by_later_writer(spark, tmp_path):
    first_writer, second_writer = (
        Table(spark, str(tmp_path), TIMESTAMP_SCHEMA, ["time"], time_column="time")
        for _ in range(2)
    )
    first_writer.upsert(timed(spark, 0))
    second_writer.upsert(timed(spark, DAY))
    assert first_writer.free_storage() == [] and sorted_rows(
        second_writer.read().select("id")
    ) == [(0,), (DAY,)]


def test_upserts_insert_update_and_delete(spark, tmp_path):
    table = Table(spark, str(tmp_path), SCHEMA, ["name"])
    table.upsert(create_df(spark, SCHEMA, [("kept", 1), ("changed", 2), ("gone", 3)]))
    table.upsert(
        create_df(spark, SCHEMA, [("changed", 20), ("new", 4)]),
        instead_of=table.read().filter("total > 1"),
    )
    assert sorted_rows(table.read()) == [("changed", 20), ("kept", 1), ("new", 4)]


def test_table_stays_compact_and_retains_write_ids_after_versions_expire(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "KEPT_VERSIONS", 1)
    table = Table(spark, str(tmp_path), SCHEMA, ["name"])
    for name, batch_id in zip("abcdeab", [0, 1, 2, 3, 4, 0, 1]):
        changes_df = create_df(spark, SCHEMA, [("all", 1), (name, 1)])
        table.accumulate(
            changes_df,
            [F.sum("total").alias("total")],
            WriteId("stream" if batch_id else name, batch_id),
        )
    reopened_table = Table(spark, str(tmp_path), SCHEMA, ["name"])
    assert dict(sorted_rows(reopened_table.read())) == {
        "all": 5,
        **dict.fromkeys("abcde", 1),
    }
    assert len(get_input_directories(reopened_table.read())) == 1


def test_updates_rewrite_only_affected_day_partitions(spark, tmp_path):
    table = Table(spark, str(tmp_path), TIMESTAMP_SCHEMA, ["time"], time_column="time")
    timestamps = {day * DAY + second for day in range(-2, 28) for second in (0, 60)}
    table.upsert(timed(spark, *timestamps).coalesce(1))
    dirs_before = get_input_directories(table.read())
    table.upsert(timed(spark, -2 * DAY + 120, 20 * DAY))
    table.replace_during(
        [Period(5 * DAY + 60, 6 * DAY + 60)], timed(spark, 5 * DAY + 180)
    )
    assert (
        len(dirs_before),
        len(dirs_before - get_input_directories(table.read())),
        len(get_input_directories(table.read()) - dirs_before),
    ) == (30, 4, 3)
    assert len(get_input_directories(table.read([Period(0, 60)]))) == 1
    expected = timestamps - {5 * DAY + 60, 6 * DAY, 6 * DAY + 60} | {
        -2 * DAY + 120,
        5 * DAY + 180,
    }
    assert sorted_rows(table.read().select("id")) == [(ts,) for ts in sorted(expected)]


def test_read_prunes_files_outside_requested_period(spark, tmp_path):
    table = AppendOnlyTable(spark, str(tmp_path), TIMESTAMP_SCHEMA, "time")
    for start_ts in (0, 600):
        df = timed(spark, start_ts, start_ts + 60, start_ts + 120, -999 * DAY).coalesce(
            1
        )
        table.append(
            df,
            WriteId("stream", start_ts),
            [Period(-999 * DAY, -999 * DAY), Period(start_ts, start_ts + 120)],
        )
    result_df = table.read([Period(300, 660)])
    assert sorted_rows(result_df.select("id")) == [(600,), (660,)]
    assert len(result_df.inputFiles()) == 1


def test_advance_deletes_intermediate_results_but_preserves_input(spark, tmp_path):
    spark.range(3).write.parquet(f"{tmp_path}/input")
    input_df = spark.read.parquet(f"{tmp_path}/input")
    seen_dirs = set()

    def double_rows(df):
        doubled_df = materialize(df.union(df))
        seen_dirs.update(get_input_directories(df), get_input_directories(doubled_df))
        return doubled_df

    assert advance(advance(input_df, double_rows), double_rows).count() == 12
    assert len(seen_dirs) == 4 and {
        directory for directory in seen_dirs if directory.exists()
    } == {tmp_path / "input"}


def test_new_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_folder(cluster_session, "report")
    cluster_session.conf.get.return_value = "hdfs:///shared/"
    assert new_folder(cluster_session, "report").startswith(
        "hdfs:///shared/logpulse/report-"
    )
