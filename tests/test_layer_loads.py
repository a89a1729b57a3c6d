"""Declared tables, appended loads and folders of CSV files."""

import os
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from clientflow.operators.silver import type_rows, valid_rows
from clientflow.plans import jobs, pipeline
from clientflow.plans.pipeline import LayerPaths, declare_layers, load_csv_folder, refill_layers, write_gold, write_silver
from clientflow.schemas import SILVER_COLUMNS
from clientflow.sources.catalog import data_dictionary, declare_table, refill_table
from clientflow.sources import tables as stored_tables
from clientflow.sources.csv_files import export_csv, parse_csv_lines, read_csv_files, read_csv_lines
from helpers import bronze_rows


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_append_knows_both_loads_and_keeps_the_first(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    first = valid_rows(type_rows(jobs.raw(spark, path))).collect()
    later = valid_rows(type_rows(parse_csv_lines(jobs.csv_lines(spark, path))[0])).collect()
    months = defaultdict(lambda: 99)
    expected = []
    for load in (first, later):  # the first load is repaired with its own months, the second with those of both
        for r in load:
            months[r["client_id"]] = min(months[r["client_id"]], r["month_date_transaction"])
        for r in load:
            row = [r[c] for c in SILVER_COLUMNS[1:]]
            row[2] = row[2] or months[r["client_id"]]
            expected.append(tuple(row))
    found = jobs.insert_select(spark, path).collect()
    assert Counter(tuple(r[1:]) for r in found) == Counter(expected)
    ids = {r["id"] for r in found}
    assert len(ids) == len(found) and min(ids) > 0


def test_append_leaves_stored_rows_alone(spark, scratch):
    """Made-up loads: the second brings an earlier month of client 7."""
    paths = LayerPaths(scratch)
    pix = ("PIX_SALE", "IN", "true", "true", "1")
    before = write_silver(spark, bronze_rows(spark, [("7", "3", "0", *pix)]), paths).collect()
    both = write_silver(spark, bronze_rows(spark, [("7", "2", "0", *pix), ("7", "5", "0", *pix)], "b.csv"), paths, mode="append").collect()
    assert [r for r in both if r["id"] == before[0]["id"]] == before and before[0]["registration_month_date"] == 3
    assert sorted(r["registration_month_date"] for r in both) == [2, 2, 3]


def test_declared_tables_keep_comments_and_rows(spark, small_dir, scratch):
    tables = declare_layers(spark, "declared_test", scratch)
    raw = jobs.raw(spark, small_dir)
    for _ in range(2):
        refill_layers(spark, raw, tables, LayerPaths(scratch))
    about = {(r["layer"], r["column_name"]): r for r in data_dictionary(spark, tables).collect()}
    assert len(about) == 26
    assert about["bronze", "client_id"]["rows"] == raw.count() and about["bronze", "client_id"]["column_comment"] is None
    assert about["bronze", "client_id"]["null_rows"] == raw.where("client_id IS NULL").count()
    silver = about["silver", "total_value"]
    assert silver["column_comment"] == "Valor movimentado pela transação (em reais)" and silver["data_type"] == "decimal(18,2)"
    assert silver["table_comment"] == "Tabela Silver: transações de Banking PJ padronizadas e tratadas"
    assert silver["rows"] == jobs.silver_row_count(spark, small_dir).first()[0]
    assert all(r["null_rows"] == 0 for r in about.values() if r["layer"] == "silver")
    gold = {tuple(r) for r in spark.table(tables["gold"]).select(*jobs.gold_client_month(spark, small_dir).columns).collect()}
    assert gold == {tuple(r) for r in jobs.gold_client_month(spark, small_dir).collect()}
    assert about["gold", "is_active_banking"]["table_comment"] is None


def test_comment_with_quotes(spark, scratch):
    made = spark.createDataFrame([(1, "x")], "a int, b string")
    declare_table(spark, "quoted_comment", made.schema, f"{scratch}/t", "it's a \\ \"test\"")
    refill_table(made.select("b", "a"), "quoted_comment")
    assert [tuple(r) for r in spark.table("quoted_comment").collect()] == [(1, "x")]
    assert data_dictionary(spark, {"t": "quoted_comment"}).first()["table_comment"] == "it's a \\ \"test\""


def test_large_tables_are_written_without_regrouping(spark, small_dir, scratch, monkeypatch):
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    raw, before = jobs.raw(spark, small_dir), spark.conf.get(setting)
    found = []
    for name, rows in (("regrouped", 10**9), ("direct", 1)):
        monkeypatch.setattr(stored_tables, "ROWS_PER_FILE", rows)
        silver = write_silver(spark, raw, LayerPaths(f"{scratch}/{name}"))
        tables = declare_layers(spark, f"{name}_test", f"{scratch}/{name}")
        refill_layers(spark, raw, tables, LayerPaths(f"{scratch}/{name}"))
        found.append([Counter(tuple(r) for r in t.select(*SILVER_COLUMNS).collect()) for t in (silver, spark.table(tables["silver"]))])
        assert stored_tables.files_per_task(silver, "month_date_transaction") == (6 if name == "direct" else 0)
    assert found[0] == found[1] and found[0][0] == found[0][1]
    assert spark.conf.get(setting) == before
    with stored_tables.grouped(silver, ("month_date_transaction",), 6) as rows:
        assert rows is silver


def test_refill_counts_its_rows_once(spark, scratch, monkeypatch):
    """Made-up rows: one comes twice, one is all null, one has a wrong client."""
    good, counted = ("7", "2", "0", "PIX_SALE", "IN", "true", "true", "1"), []
    count = pipeline.files_per_task
    monkeypatch.setattr(pipeline, "files_per_task", lambda *asked: counted.append(asked) or count(*asked))
    tables = declare_layers(spark, "counted_once", scratch)
    refill_layers(spark, bronze_rows(spark, [good, good, (None,) * 8, ("x", *good[1:])]), tables, LayerPaths(scratch))
    assert len(counted) == 1
    assert [tuple(r)[1:4] for r in spark.table(tables["silver"]).select(*SILVER_COLUMNS).collect()] == [(7, 2, 2)] * 2
    assert [r["total_tpv_in_banking"] for r in spark.table(tables["gold"]).collect()] == [2]


def test_gold_of_large_tables_is_written_without_regrouping(spark, small_dir, scratch, monkeypatch):
    silver = write_silver(spark, jobs.raw(spark, small_dir), LayerPaths(scratch))
    setting, found = "spark.sql.adaptive.coalescePartitions.enabled", []
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")  # keeps this small table in several tasks
    try:
        for rows in (10**9, 1):
            monkeypatch.setattr(stored_tables, "ROWS_PER_FILE", rows)
            gold = write_gold(spark, silver, LayerPaths(scratch))
            found.append((len(gold.inputFiles()), Counter(tuple(r) for r in gold.collect())))
    finally:
        spark.conf.set(setting, before)
    (regrouped, same), (direct, rows) = found
    months = len({r[1] for r in rows})
    assert regrouped == months < direct and same == rows


def test_ids_take_little_space(spark, scratch):
    stored_tables.write_layer(spark.range(0, 400_000, 1, 1), f"{scratch}/ids")
    assert sum(os.path.getsize(f"{scratch}/ids/{f}") for f in os.listdir(f"{scratch}/ids")) < 400_000


HEADER = "client_id,month_date_transaction,registration_month_date,product_type,direction,client_action,is_approved,total_value"


@pytest.fixture
def files(scratch):
    """Made-up files: many short lines, Windows line ends, a lone return inside a line, no final feed, headers alone, nothing."""
    made = {
        "long.csv": "\n".join([HEADER, *[f"{k},1,1,PIX_SALE,IN,true,true,{k}" for k in range(1, 900)], "", "bad,line"]) + "\n",
        "windows.csv": f"{HEADER}\r\n\r\n5,2,0,TARIFA,OUT,false,true,\"1,50\"\r\nx,2,0,TARIFA,OUT,false,true,1\r\n",
        "return in+side %41.csv": f'{HEADER}\n6,1,1,"PIX\rSALE",IN,true,false,2\n7,1,1,"open,IN,true,true,2\n8,1,1,ação,IN,true,true,0.25',
        "header.csv": HEADER + "\n",
        "blank-header.csv": "\n\n",
        "nothing.csv": "",
    }
    folder = os.path.join(scratch, "files")
    os.mkdir(folder)
    for name, text in made.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as out:
            out.write(text)
    return folder, made


def test_lines_are_numbered_across_cuts(spark, files):
    folder, made = files
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "997")
    try:
        lines, counted = read_csv_lines(spark, folder)
        assert lines.rdd.getNumPartitions() > 1
        found = {(r["source_file"], r["line_no"]): r["line"] for r in lines.collect()}
        files_found = {r["source_file"]: (r["lines"], r["empty_lines"]) for r in counted.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    expected = {}
    for name, text in made.items():
        own = text.removesuffix("\n").split("\n") if text else []
        expected |= {(name, k): line for k, line in enumerate(own, 1)}
        assert files_found[name] == (len(own), sum(line.removesuffix("\r") == "" for line in own[1:]))
    assert found == expected


def test_folder_load_reports_every_file(spark, files, scratch):
    folder, _ = files
    report = {r[0]: tuple(r[1:]) for r in load_csv_folder(spark, folder, LayerPaths(f"{scratch}/layers")).collect()}
    assert report == {
        "long.csv": (902, 1, 1, 899, 899, 0, Decimal(899 * 900 // 2)),
        "windows.csv": (4, 1, 0, 2, 1, 1, Decimal("1.50")),
        "return in+side %41.csv": (4, 0, 1, 2, 2, 0, Decimal("2.25")),
        "header.csv": (1, 0, 0, 0, 0, 0, 0),
        "blank-header.csv": (2, 1, 0, 0, 0, 0, 0),
        "nothing.csv": (0, 0, 0, 0, 0, 0, 0),
    }


def test_large_export_is_cut_into_files(spark, scratch):
    rows = spark.range(0, 1000, 1, 1).selectExpr("cast(id as string) as a", "'x\ny' as b")
    export_csv(rows, f"{scratch}/out", rows_per_file=300)
    back = read_csv_files(spark, f"{scratch}/out", ["a", "b"])
    assert len(back.inputFiles()) == 4
    assert {tuple(r) for r in back.collect()} == {(str(k), "x\ny") for k in range(1000)}
