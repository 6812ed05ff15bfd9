"""Tests for output tables: merges, failed writes, file replacement and single-file lookups."""

import pytest

from tests.builders import make_df, make_stored_row, make_raw_row
from tillgate.jobs.load import compact, load_files
from tillgate.operators.summary import compute_quality_counts
from tillgate.operators.validation import validate
from tillgate.sources.file_table import FileTable
from tillgate.sources.keyed_table import KeyedTable
from tillgate.sources.objects import ObjectStore
from tillgate.sources.transactions import TransactionTable

SCHEMA = "key string, value int"


def collect_sorted(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.mark.parametrize("fan_in", [2, 100])
def test_merge_inserts_updates_and_deletes(spark, tmp_path, fan_in):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], fan_in)
    batches = [
        ({"a": 1, "b": 1, None: 1}, []),
        ({"b": 2, None: 2}, ["a", "b"]),
        ({"c": 3}, ["x"]),
        ({"a": 4}, ["c", None]),
        ({"d": 5}, []),
        ({}, ["b"]),
        ({"c": 7}, []),
    ]
    expected = {}
    assert collect_sorted(table.read()) == []
    for batch_no, (upserts, deleted_keys) in enumerate(batches):
        deletes_df = spark.createDataFrame(
            [(key,) for key in deleted_keys], "key string"
        )
        table.merge(spark.createDataFrame(list(upserts.items()), SCHEMA), deletes_df)
        expected = {
            key: value for key, value in expected.items() if key not in deleted_keys
        } | upserts
        assert collect_sorted(table.read()) == sorted(expected.items(), key=repr)
        assert collect_sorted(table.last_batch()) == sorted(upserts.items(), key=repr)
    assert table.history().count() == sum(len(upserts) for upserts, _ in batches)


def test_replayed_merge_overwrites_previous_attempt(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "id bigint", ["id"])
    for batch_no, row_id in [(0, 0), (1, 10), (1, 20), (2, 30)]:
        table.merge(spark.range(row_id, row_id + 1), number=batch_no)
    assert (
        collect_sorted(table.read())
        == collect_sorted(table.history().select("id"))
        == [(0,), (20,), (30,)]
    )
    with pytest.raises(ValueError, match="past batch 1"):
        table.merge(spark.range(1), number=1)


def test_object_store_calls_do_not_grow_with_merge_history(
    spark, tmp_path, monkeypatch
):
    table = KeyedTable(spark, str(tmp_path), "id bigint", ["id"], fan_in=3)
    calls = []
    call_counts = []
    original_relative_path = ObjectStore.relative_path
    monkeypatch.setattr(
        ObjectStore,
        "relative_path",
        lambda store, key: calls.append(key) or original_relative_path(store, key),
    )
    for batch_no in range(20):
        calls.clear()
        table.merge(spark.range(batch_no, batch_no + 1, numPartitions=1))
        table.history()
        assert len(table.read().inputFiles()) <= 6
        call_counts.append(len(calls))
    assert call_counts[1:] == call_counts[1:2] * 19
    assert table.read().count() == 20


def test_failed_merge_leaves_table_unchanged(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    table.merge(spark.createDataFrame([("a", 1)], SCHEMA))
    partial_failure_expr = "if(id = 0, 2, raise_error('stopped')) AS value"
    with pytest.raises(Exception, match="stopped"):
        table.merge(
            spark.range(0, 2, numPartitions=2).selectExpr(
                "'a' AS key", partial_failure_expr
            )
        )
    assert collect_sorted(table.read()) == [("a", 1)]
    assert not table.has_batch(1)


def test_load_replaces_file_atomically(spark, tmp_path):
    table = TransactionTable(spark, str(tmp_path))

    def load_rows(*rows):
        validated_df = validate(make_df(spark, "raw_transactions", rows))
        load_files(table, validated_df, compute_quality_counts(validated_df))
        rejected_file_ids = [row.file_id for row in table.refused_files().collect()]
        return sorted(row.id for row in table.read().collect()), rejected_file_ids

    assert table.read().count() == 0
    table.import_history(make_df(spark, "stored_transactions", [make_stored_row(id=0)]))
    assert load_rows(
        make_raw_row("a", 1, id="1"),
        make_raw_row("a", 2, id="1"),
        make_raw_row("b", id="2"),
    ) == ([0, 1, 1, 2], [])
    assert load_rows(make_raw_row("a", 1, id="3"), make_raw_row("a", 2, id="TX-4")) == (
        [0, 1, 1, 2],
        ["a"],
    )
    table.merge_loads()
    assert (
        len(
            {
                path.rsplit("/", 1)[0]
                for path in table.read().inputFiles()
                if "load_id=" in path
            }
        )
        == 1
    )
    assert load_rows() == ([0, 1, 1, 2], ["a"])
    assert load_rows(
        make_raw_row("a", 1, id="3"), make_raw_row("a", 2, id="TX-4", amount=None)
    ) == ([0, 2, 3], [])
    assert load_rows(make_raw_row("b", amount=None)) == ([0, 3], [])


def test_fetch_prunes_to_one_shard(spark, tmp_path, capsys):
    schema = "file_id string, line_no bigint"
    table = FileTable(spark, str(tmp_path / "rows"), schema, shards=4)
    table.write(
        spark.createDataFrame(
            [(file_id, 1) for file_id in ("007", "7", "007.csv", "a", "b")], schema
        )
    )
    assert collect_sorted(table.fetch("007")) == [("007", 1)]
    table.fetch("007").explain("formatted")
    plan = capsys.readouterr().out
    assert "PartitionFilters: [isnotnull(shard" in plan
    assert "EqualTo(file_id,007)" in plan


def test_compacted_table_is_partitioned_by_month(spark, tmp_path):
    compact(
        make_df(spark, "stored_transactions", [make_stored_row(), make_stored_row()]),
        str(tmp_path / "table"),
    )
    assert [
        row.copies
        for row in spark.read.parquet(
            str(tmp_path / "table" / "month=2024-01-01")
        ).collect()
    ] == [2]
