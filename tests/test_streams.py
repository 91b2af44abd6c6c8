"""Streams: late files are picked up after a restart without loss or double counting."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows
from tillroll.operators import engagement
from tillroll.plans.storage import KeyedTable
from tillroll.streaming import streams


def split_sessions(spark, data_dir, folder, parts=3, table="user_sessions"):
    """Write a table as ``parts`` files in stored order (test input)."""
    src = spark.read.parquet(f"{data_dir}/odd/{table}.parquet").withColumn(
        "_i", F.col("_metadata.row_index"))
    n = src.count()
    paths = []
    for i in range(parts):
        piece = src.where((F.col("_i") >= i * n // parts) & (F.col("_i") < (i + 1) * n // parts)).drop("_i")
        path = f"{folder}/part{i}"
        piece.coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def stage(path, table_dir, i):
    for f in os.listdir(path):
        if f.endswith(".parquet"):
            shutil.copy(f"{path}/{f}", f"{table_dir}/batch{i}-{f}")


def test_stream_restart_counts_every_row_once(spark, data_dir, tmp_path):
    pieces = split_sessions(spark, data_dir, tmp_path / "pieces")
    source = tmp_path / "source"
    table_dir = source / "user_sessions.parquet"
    table_dir.mkdir(parents=True)
    out = str(tmp_path / "out")

    stage(pieces[0], table_dir, 0)
    stage(pieces[1], table_dir, 1)
    partial = streams.stream_daily_active_users(spark, str(source), out).collect()
    assert_same_rows(partial, engagement.daily_active_users(spark, str(source)).collect())

    stage(pieces[2], table_dir, 2)
    full = streams.stream_daily_active_users(spark, str(source), out).collect()
    assert_same_rows(full, engagement.daily_active_users(spark, f"{data_dir}/odd").collect())

    batches = KeyedTable(spark, f"{out}/table", ["day"]).committed_batches()
    again = streams.stream_daily_active_users(spark, str(source), out).collect()
    assert_same_rows(again, full)
    assert KeyedTable(spark, f"{out}/table", ["day"]).committed_batches() == batches


@pytest.mark.parametrize("name", sorted(streams.STREAMS))
def test_every_stream_goes_on_after_a_restart(spark, data_dir, tmp_path, name):
    table = streams.STREAMS[name][0]
    pieces = split_sessions(spark, data_dir, tmp_path / "pieces", 2, table)
    table_dir = tmp_path / "source" / f"{table}.parquet"
    table_dir.mkdir(parents=True)
    query = getattr(streams, name)
    for i, piece in enumerate(pieces):
        stage(piece, table_dir, i)
        rows = query(spark, str(tmp_path / "source"), str(tmp_path / "out")).collect()
    assert rows and len(os.listdir(tmp_path / "out" / "checkpoint" / "commits")) >= 2
    assert_same_rows(rows, query(spark, f"{data_dir}/odd", str(tmp_path / "whole")).collect())


def test_replayed_batch_is_not_written_twice(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["k"])
    first = spark.createDataFrame([(1, 10)], "k int, v int")
    assert table.write_batch(first, 0)
    assert not table.write_batch(spark.createDataFrame([(1, 99)], "k int, v int"), 0)
    table.write_batch(spark.createDataFrame([(1, 11), (2, 5)], "k int, v int"), 1)
    assert sorted(tuple(r) for r in table.read("k int, v int").collect()) == [(1, 11), (2, 5)]


def test_compaction_keeps_the_current_rows(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["k"], partition_by=["p"])
    schema = "k int, v int, p int"
    table.write_batch(spark.createDataFrame([(1, 10, 0), (2, 20, 1)], schema), 0)
    table.write_batch(spark.createDataFrame([(1, 11, 0)], schema), 1)
    assert table.compact(schema) == 1
    table.write_batch(spark.createDataFrame([(2, 21, 1), (3, 30, 0)], schema), 2)
    got = sorted(tuple(r) for r in table.read(schema).select("k", "v", "p").collect())
    assert got == [(1, 11, 0), (2, 21, 1), (3, 30, 0)]
    assert sorted(table.batch_partitions(2)) == ["0", "1"]
    pruned = sorted(tuple(r) for r in table.read(schema, partitions=["0"]).select("k", "v").collect())
    assert pruned == [(1, 11), (3, 30)]
    assert table.read(schema, partitions=["7"]).count() == 0


def test_cached_listings_still_see_batches_committed_elsewhere(spark, tmp_path):
    log_reader = KeyedTable(spark, f"{tmp_path}/log", ["k"])
    log_writer = KeyedTable(spark, f"{tmp_path}/log", ["k"])
    log_writer.write_batch(spark.createDataFrame([(1, 10)], "k int, v int"), 0)
    assert log_reader.committed_batches() == [0]
    log_writer.write_batch(spark.createDataFrame([(1, 12)], "k int, v int"), 1)
    assert [tuple(r) for r in log_reader.read("k int, v int").collect()] == [(1, 12)]
