"""Tests for input readers and output tables."""

from __future__ import annotations

import os
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from barsmith.sources.folders import (
    Folder,
    materialize,
    create_scratch_folder,
    scratch_scope,
)
from barsmith.sources.inputs import read_input, read_table
from barsmith.sources.schemas import DELIVERIES, TRADE_LOG
from barsmith.sources.tables import (
    GroupedTable,
    AppendOnlyTable,
    UpsertTable,
    VersionedTable,
    merge_action_since,
)
from tests.compare import assert_rows
from tests.made_up import NAN, make_dirty_tables, day, make_df, make_timestamp

KEY_VALUE_SCHEMA = {"key": "string", "value": "int"}


def make_key_value_df(spark, *rows):
    return make_df(spark, KEY_VALUE_SCHEMA, rows)


def test_csv_columns_are_matched_by_header_and_malformed_values_are_counted(
    spark, tmp_path, caplog
):
    (tmp_path / "bars.csv").write_text(
        "Volume,Close,note,Ticker,Date,Open,High,Low,fetched_at\n"
        "5000000000,2.5,x, a,2024-01-01,1,3,NaN,2024-01-02T03:30:00\n"
        ",2.5,,B,2024-01-01,1,oops,1,2024-01-02 03:30:00\n"
    )
    actual_df = read_input(spark, str(tmp_path / "bars.csv"), DELIVERIES, "csv")
    assert actual_df.dtypes == list(DELIVERIES.items())
    expected = [
        (" a", day(0), 1.0, 3.0, NAN, 2.5, 5_000_000_000, make_timestamp(1, 210)),
        ("B", day(0), 1.0, None, 1.0, 2.5, None, make_timestamp(1, 210)),
    ]
    assert_rows(actual_df, expected)
    assert "malformed values, which read as null: {'high': 1}" in caplog.text


def test_trade_log_csv_round_trip(spark, data_dir, tmp_path):
    trade_log_df = read_table(spark, data_dir, "trade_log")
    whitespace_options = {
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    trade_log_df.write.csv(
        str(tmp_path / "trade_log.csv"), header=True, escape='"', **whitespace_options
    )
    assert not trade_log_df.filter(F.col("note").contains("\n")).isEmpty()
    assert_rows(read_table(spark, tmp_path, "trade_log", "csv"), trade_log_df.collect())


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_error_lists_missing_columns(spark, tmp_path, file_format):
    path = str(tmp_path / "bars")
    make_df(spark, DELIVERIES, []).drop("high", "volume").write.save(
        path, file_format, header=True
    )
    with pytest.raises(ValueError, match="missing columns: high, volume"):
        read_input(spark, path, DELIVERIES, file_format)


def test_missing_table_reads_as_empty_with_schema(spark, tmp_path):
    df = AppendOnlyTable(spark, tmp_path / "absent", TRADE_LOG).read()
    assert df.collect() == [] and df.dtypes == [*TRADE_LOG.items(), ("batch", "bigint")]
    assert not (tmp_path / "absent").exists()


def test_round_trip_preserves_dirty_rows(spark, tmp_path):
    rows = make_dirty_tables()["trade_log"]
    table = AppendOnlyTable(spark, tmp_path / "a log", TRADE_LOG)
    table.append(make_df(spark, TRADE_LOG, rows), 1)
    assert_rows(table.read().drop("batch"), rows)


def test_append_keeps_duplicates_ignores_retries_and_matches_columns_by_name(
    spark, tmp_path
):
    table = AppendOnlyTable(spark, tmp_path / "log", KEY_VALUE_SCHEMA)
    table.append(make_key_value_df(spark, ("a", 1), ("a", 1)), 1)
    table.append(make_key_value_df(spark, ("retried", 0)), 1)
    table.append(
        make_key_value_df(spark, ("a", 1)).select("value", "key"), 20_000_000_000
    )
    table.append(make_key_value_df(spark, ("b", 2)).drop("value"), 3)
    table.append(make_key_value_df(spark), 4)
    table.append(make_key_value_df(spark), 5, even_if_empty=False)
    assert_rows(
        table.read(),
        [("a", 1, 1), ("a", 1, 1), ("a", 1, 20_000_000_000), ("b", None, 3)],
    )
    assert_rows(table.read([3, 99]), [("b", None, 3)])
    assert sorted(os.listdir(tmp_path / "log")) == [
        "batch=1",
        "batch=20000000000",
        "batch=3",
        "batch=4",
    ]


def test_failed_or_interrupted_writes_are_not_visible(spark, tmp_path):
    table = AppendOnlyTable(spark, tmp_path, KEY_VALUE_SCHEMA)
    make_key_value_df(spark, ("half written", 0)).write.parquet(
        str(tmp_path / "_staged-killed" / "rows")
    )
    with pytest.raises(PySparkException):
        table.append(
            spark.range(8).selectExpr(
                "'a' AS key", "if(id < 7, id, raise_error('lost')) AS value"
            ),
            1,
        )
    assert table.batches() == [] and table.read().collect() == []
    table.append(make_key_value_df(spark, ("a", 1)), 1)
    assert_rows(table.read(), [("a", 1, 1)])


def test_upsert_keeps_latest_row_per_key_and_reports_merge_action(spark, tmp_path):
    table = UpsertTable(spark, tmp_path, KEY_VALUE_SCHEMA, key=["key"])
    table.merge(make_key_value_df(spark, ("a", 1), ("b", 2)), 0)
    table.merge(make_key_value_df(spark, ("b", None), ("c", 3)), 1)
    table.merge(make_key_value_df(spark, ("a", 9)), 1)
    expected = [("a", 1, "kept"), ("b", None, "updated"), ("c", 3, "inserted")]
    assert_rows(table.read().select(*KEY_VALUE_SCHEMA, merge_action_since(0)), expected)
    table.compact()
    assert_rows(table.read().select(*KEY_VALUE_SCHEMA, merge_action_since(0)), expected)


def test_upsert_rejects_out_of_order_batch(spark, tmp_path):
    table = UpsertTable(spark, tmp_path, KEY_VALUE_SCHEMA, key=["key"])
    table.merge(make_key_value_df(spark, ("a", 1)), 5)
    with pytest.raises(ValueError, match="batch 3 comes too late"):
        table.merge(make_key_value_df(spark, ("b", 2)), 3)


def test_version_takes_precedence_over_batch_order_after_compaction(spark, tmp_path):
    schema = {"key": "string", "version": "int", "value": "int"}
    table = VersionedTable(
        spark, tmp_path, schema, key=["key"], version="version", buckets=1
    )
    for batch in range(10):
        rows = [("tied", 0, batch), ("older", -batch, batch), ("newer", batch, batch)]
        table.merge(make_df(spark, schema, rows))
    assert_rows(
        table.read().select("key", "value"), [("tied", 0), ("older", 0), ("newer", 9)]
    )
    assert table.snapshots.batches() == [7]
    assert not any("changes/batch=7" in path for path in table.read().inputFiles())


def test_deletes_apply_only_when_their_batch_is_committed(spark, tmp_path):
    table = GroupedTable(spark, tmp_path, KEY_VALUE_SCHEMA, key=["key"])
    table.add(
        make_key_value_df(spark, ("grows", 1), ("replaced", 1), ("emptied", 1)), 0
    )
    table.add(make_key_value_df(spark, ("replaced", 2)), 1)
    table.discard(make_key_value_df(spark, ("replaced", None), ("emptied", None)), 2)
    assert table.read().count() == 4
    table.add(make_key_value_df(spark, ("grows", 3), ("replaced", 3)), 2)
    assert_rows(
        table.read().select(*KEY_VALUE_SCHEMA),
        [("grows", 1), ("grows", 3), ("replaced", 3)],
    )
    table.compact()
    table.discard(make_key_value_df(spark, ("grows", None)), 3)
    table.add(make_key_value_df(spark), 3)
    assert_rows(table.read().select(*KEY_VALUE_SCHEMA), [("replaced", 3)])


def test_folder_creation_fails_when_path_is_a_file(spark, tmp_path):
    (tmp_path / "file").write_text("kept")
    with pytest.raises(OSError, match="cannot write"):
        Folder(spark, tmp_path / "file").create()
    assert (tmp_path / "file").read_text() == "kept"


def test_materialize_writes_under_checkpoint_dir(spark):
    df = materialize(spark.range(3).withColumn("noise", F.rand()), "noise")
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None) or ""
    assert df.count() == 3 and all(
        f"{checkpoint_dir}/noise-" in path for path in df.inputFiles()
    )


def test_scratch_scope_removes_only_its_own_folders(spark):
    unscoped_folder = Folder(spark, create_scratch_folder(spark, "outside"))
    with scratch_scope(spark):
        scoped_folder = Folder(spark, create_scratch_folder(spark, "inside"))
        assert scoped_folder.exists()
    assert unscoped_folder.exists() and not scoped_folder.exists()


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    fake_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        create_scratch_folder(fake_spark, "anything")
