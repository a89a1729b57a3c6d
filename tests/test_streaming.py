"""Incremental jobs over delivered files equal the batch jobs, across a restart."""

import datetime
import os

import pytest
from pyspark.sql import functions as F

from clientflow.operators import gold as gold_ops
from clientflow.operators.silver import build_silver
from clientflow.schemas import BRONZE, SILVER_COLUMNS
from clientflow.streaming import deliveries
from clientflow.streaming.deliveries import StreamPaths, append_silver, ingest_bronze, read_deliveries, upsert_gold

from helpers import as_set

DAY = datetime.datetime(2026, 2, 1, 4, 0, 0)

# Made-up deliveries. The second holds a late row for month 1 of client 2 that
# moves its first month and so its repaired registration in month 3; the third
# repeats the tail of the second (same file, lines and load time).
DELIVERIES = [
    [("1", "1", "1", "PIX_SALE", "IN", "true", "true", "10"), ("2", "3", "0", "PIX_SALE", "IN", "true", "true", "5")],
    [("2", "1", "0", "TARIFA", "OUT", "false", "true", "1"), ("1", "2", "1", "PIX_SALE", "IN", "true", "true", "7"),
     ("x", "1", "1", "PIX_SALE", "IN", "true", "true", "1")],
]


def _rows():
    out = []
    for d, rows in enumerate(DELIVERIES):
        at = DAY + datetime.timedelta(days=31 * d)
        out += [r + (f"f{d}.csv", i + 2, at) for i, r in enumerate(rows)]
    tail = [r for r in out if r[8] == "f1.csv" and r[9] >= 3]
    return out, tail


def _land(spark, root, batches):
    for i, rows in enumerate(batches):
        folder = os.path.join(root, f"delivery-{i:05d}")
        spark.createDataFrame(rows, BRONZE).coalesce(1).write.parquet(folder)
        for f in os.listdir(folder):
            os.utime(os.path.join(folder, f), (1_000_000 + i, 1_000_000 + i))
    return os.path.join(root, "delivery-*", "*.parquet")


@pytest.fixture
def landed(spark, scratch):
    rows, tail = _rows()
    first = [r for r in rows if r[8] == "f0.csv"]
    second = [r for r in rows if r[8] == "f1.csv"]
    return rows, [first, second, tail], scratch


@pytest.mark.parametrize("every", [1, 2, 8])
def test_gold_upsert_equals_batch_gold_after_restart(spark, landed, every):
    rows, batches, scratch = landed
    paths = StreamPaths(os.path.join(scratch, "tables"))
    landing = os.path.join(scratch, "landing")
    glob_path = _land(spark, landing, batches[:1])
    # Stop after the first delivery, then resume from the checkpoint with two more.
    upsert_gold(spark, read_deliveries(spark, glob_path, files_per_batch=1), paths, snapshot_every=every)
    for i, b in enumerate(batches[1:], start=1):
        folder = os.path.join(landing, f"delivery-{i:05d}")
        spark.createDataFrame(b, BRONZE).coalesce(1).write.parquet(folder)
        for f in os.listdir(folder):
            os.utime(os.path.join(folder, f), (1_000_000 + i, 1_000_000 + i))
    gold = upsert_gold(spark, read_deliveries(spark, glob_path, files_per_batch=1), paths, snapshot_every=every)
    all_rows = spark.createDataFrame(rows + batches[2], BRONZE)
    assert as_set(gold) == as_set(gold_ops.build_gold(build_silver(all_rows)))
    snapshots = sorted(os.listdir(paths.table("gold_snapshot"))) if every <= 2 else []
    assert [s for s in snapshots if s.startswith("batch_id=")] == {1: ["batch_id=0", "batch_id=1", "batch_id=2"], 2: ["batch_id=1"], 8: []}[every]
    # Every delivered row was typed once and stored, for all steps to read.
    assert spark.read.parquet(paths.table("gold_stream_typed")).count() == sum(map(len, batches))
    reg = gold.where("client_id = 2 and month_date_transaction = 3").first()["registration_month_date"]
    assert reg == 1


def test_bronze_ingest_keeps_each_line_once(spark, landed):
    rows, batches, scratch = landed
    paths = StreamPaths(os.path.join(scratch, "tables"))
    glob_path = _land(spark, os.path.join(scratch, "landing"), batches)
    bronze = ingest_bronze(spark, read_deliveries(spark, glob_path), paths)
    assert sorted(map(tuple, bronze.collect()), key=repr) == sorted(rows, key=repr)


@pytest.mark.parametrize("broadcast", [0, 10])
def test_only_repeated_lines_are_moved_to_keep_one_of_each(spark, monkeypatch, broadcast):
    """Made-up lines, one twice, one thrice and without a file name."""
    monkeypatch.setattr(deliveries, "BROADCAST_LINES", broadcast)
    text = ("1", "1", "1", "PIX_SALE", "IN", "true", "true", "10")
    lines = [("a", 2), ("a", 3), ("a", 3), ("b", 3), (None, 4), (None, 4), (None, 4), (None, 5)]
    once = deliveries._each_line_once(spark.createDataFrame([(*text, *line, DAY) for line in lines], BRONZE))
    assert sorted(((r["source_file"] or "", r["line_no"]) for r in once.collect())) == [("", 4), ("", 5), ("a", 2), ("a", 3), ("b", 3)]
    if broadcast:
        assert once._jdf.queryExecution().sparkPlan().toString().count("BroadcastHashJoin") == 2


@pytest.mark.parametrize("files_per_batch", [1, None])
def test_silver_append_repairs_with_what_is_known(spark, landed, files_per_batch):
    rows, batches, scratch = landed
    paths = StreamPaths(os.path.join(scratch, "tables"))
    glob_path = _land(spark, os.path.join(scratch, "landing"), batches)
    silver = append_silver(spark, read_deliveries(spark, glob_path, files_per_batch), paths)
    got = as_set(silver.drop("id"), *[c for c in SILVER_COLUMNS if c != "id"])
    by_client_month = {(r[0], r[1]): r[2] for r in got}
    # Client 2's month-3 row arrived before its month-1 row: repaired to 3, kept.
    assert by_client_month[(2, 3)] == 3
    assert by_client_month[(2, 1)] == 1
    # Two valid rows per delivery plus the repeated tail's valid row.
    assert silver.count() == 5
    assert silver.select("id").distinct().count() == 5
    assert spark.read.parquet(paths.table("silver_appended_quarantine")).where(F.col("client_id") == "x").count() == 2
    # Every delivered row was typed once and stored, for all steps to read.
    assert spark.read.parquet(paths.table("silver_appended_typed")).count() == sum(map(len, batches))


def test_a_batch_is_stored_as_it_comes_and_replaced_on_replay(spark, scratch):
    """Each task writes its own rows: none are moved to another task first."""
    path = os.path.join(scratch, "table")
    rows = spark.range(0, 90, 1, 3)
    for batch_id, below in ((4, 90), (5, 90), (4, 60)):
        deliveries._write_batch(rows.where(F.col("id") < below), path, batch_id)
    stored = spark.read.parquet(path)
    assert {tuple(r) for r in stored.groupBy("batch_id").count().collect()} == {(4, 60), (5, 90)}
    assert len(stored.inputFiles()) == 5


def test_silver_append_goes_on_after_a_batch_without_valid_rows(spark, scratch):
    """Made-up deliveries: the first has nulls and a wrong client only, the second repeats a row."""
    good = ("7", "2", "0", "PIX_SALE", "IN", "true", "true", "1")
    bad = [(None,) * 8 + ("a.csv", 2, None), ("x", *good[1:], "a.csv", 3, DAY)]
    paths = StreamPaths(os.path.join(scratch, "tables"))
    files = _land(spark, os.path.join(scratch, "landing"), [bad, [(*good, "b.csv", 2, DAY)] * 2])
    silver = append_silver(spark, read_deliveries(spark, files, files_per_batch=1), paths)
    assert [tuple(r)[1:4] for r in silver.collect()] == [(7, 2, 2)] * 2
    assert silver.where("id > 0").select("id").distinct().count() == 2
    assert spark.read.parquet(paths.table("silver_appended_quarantine")).count() == 2
