"""CSV line parsing against a character-by-character parser, and the CSV round trip."""

import csv
import io
import os

import pytest
from pyspark.sql import functions as F

from clientflow.schemas import RAW_COLUMNS
from clientflow.sources.csv_files import export_csv, parse_csv_lines, read_csv_files


def brute_parse(line):
    """Plain state machine: returns (reason, fields); an unquoted empty field is None."""
    text = line[:-1] if line.endswith("\r") else line
    if text.count('"') % 2:
        return "unbalanced_quote", None
    fields, cur, quoted_field, in_q, i = [], [], False, False, 0
    while i < len(text):
        ch = text[i]
        if in_q:
            if ch == '"' and i + 1 < len(text) and text[i + 1] == '"':
                cur.append('"')
                i += 1
            elif ch == '"':
                in_q = False
            else:
                cur.append(ch)
        elif ch == '"' and not cur:
            in_q, quoted_field = True, True
        elif ch == ",":
            fields.append("".join(cur) if (cur or quoted_field) else None)
            cur, quoted_field = [], False
        else:
            cur.append(ch)
        i += 1
    fields.append("".join(cur) if (cur or quoted_field) else None)
    if len(fields) != 8:
        return "field_count", None
    return None, fields


# Made-up lines for the test, including malformed and oddly quoted ones.
LINES = [
    "﻿CLIENT_ID,MONTH_DATE_TRANSACTION,a,b,c,d,e,f",
    '1,2,3," PIX_SALE ",IN,true,"","15,06"\r',
    "",
    "\r",
    '1,2,3,"a""b",IN,true,,7',
    '1,2,3,"a,IN,true,,7',
    "1,2,3,4,5,6,7",
    "1,2,3,4,5,6,7,8,9",
    '"","","","","","","",""',
    "CARTÃO,ção,,,,,,",
]


def test_parse_matches_state_machine(spark):
    lines = spark.createDataFrame([("f.csv", i + 1, s) for i, s in enumerate(LINES)], "source_file string, line_no long, line string")
    rows, bad = parse_csv_lines(lines)
    got_rows = {r["line_no"]: [r[c] for c in RAW_COLUMNS] for r in rows.collect()}
    got_bad = {r["line_no"]: r["reason"] for r in bad.collect()}
    for no, line in enumerate(LINES, start=1):
        if no == 1 or line.rstrip("\r") == "":
            assert no not in got_rows and no not in got_bad
            continue
        reason, fields = brute_parse(line)
        if reason:
            assert got_bad.get(no) == reason, line
        else:
            assert got_rows.get(no) == fields, line
    assert [r["line"] for r in bad.collect() if r["line_no"] == 6] == [LINES[5]]


def test_parse_whole_table_matches_state_machine(spark, small_dir):
    lines = spark.read.parquet(os.path.join(small_dir, "txn_csv_lines.parquet"))
    rows, bad = parse_csv_lines(lines)
    got_rows = {(r["source_file"], r["line_no"]): tuple(r[c] for c in RAW_COLUMNS) for r in rows.collect()}
    got_bad = {(r["source_file"], r["line_no"]): r["reason"] for r in bad.collect()}
    exp_rows, exp_bad = {}, {}
    for r in lines.collect():
        key = (r["source_file"], r["line_no"])
        if r["line_no"] == 1 or r["line"].rstrip("\r") == "" and r["line"] in ("", "\r"):
            continue
        reason, fields = brute_parse(r["line"])
        if reason:
            exp_bad[key] = reason
        else:
            exp_rows[key] = tuple(fields)
    assert got_rows == exp_rows
    assert got_bad == exp_bad


def test_round_trip_keeps_every_value(spark, scratch):
    # Made-up values with blanks, quotes, commas, line breaks and non-ASCII text.
    values = [
        (" 42 ", None, "", 'say "hi"', "a,b", "linha\nnova", "ção", "  "),
        ("", "\\N", "#", "\r", '""', None, "x", ","),
    ]
    cols = [f"c{i}" for i in range(8)]
    df = spark.createDataFrame(values, ", ".join(f"{c} string" for c in cols))
    export_csv(df, os.path.join(scratch, "out"))
    export_csv(df, os.path.join(scratch, "out"))
    back = read_csv_files(spark, os.path.join(scratch, "out"), cols)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(values, key=repr)


def test_exported_files_are_plain_csv(spark, scratch):
    df = spark.createDataFrame([("a,b", "1")], "x string, y string")
    export_csv(df, os.path.join(scratch, "plain"))
    folder = os.path.join(scratch, "plain")
    data = []
    for f in sorted(os.listdir(folder)):
        if f.endswith(".csv"):
            rows = list(csv.reader(io.StringIO(open(os.path.join(folder, f), encoding="utf-8").read())))
            assert rows[0] == ["x", "y"]
            data += rows[1:]
    assert data == [["a,b", "1"]]
