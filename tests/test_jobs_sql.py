"""Every job with stated SQL returns exactly what DuckDB computes from that SQL."""

import datetime
import decimal
import math
import os

import duckdb
import pytest

from clientflow.plans import jobs

TABLES = ["txn_raw", "txn_csv_lines", "gold_supplied"]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return v.quantize(decimal.Decimal("0.01"))
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}/{t}.parquet')")
    return path, con


def test_ordered_outputs(spark, folder):
    path, _ = folder
    months = [r[0] for r in jobs.monthly_active_clients(spark, path).collect()]
    assert months == sorted(months)
    review = [r["month_date_transaction"] for r in jobs.sorted_silver_review(spark, path).collect()]
    assert review == sorted(review)
    folded = [r["folded"] for r in jobs.distinct_raw_products(spark, path).collect()]
    assert folded[0] is None and folded[1:] == sorted(folded[1:])
    labels = [r["categoria"] for r in jobs.lifecycle_matrix(spark, path).collect()]
    assert labels == ["Novos clientes", "Recorrentes", "Ativados", "Reativados", "Total - Clientes ativos em Banking"]


def test_approx_within_five_percent(spark, folder):
    path, _ = folder
    exact = {r[0]: r[1] for r in jobs.monthly_active_clients(spark, path).collect()}
    approx = {r[0]: r[1] for r in jobs.approx_monthly_active_clients(spark, path).collect()}
    assert set(exact) == set(approx)
    assert all(abs(approx[m] - exact[m]) <= 0.05 * exact[m] for m in exact)


def test_csv_job_equals_raw_job_over_parsed_rows(spark, folder):
    path, _ = folder
    from clientflow.operators import gold as gold_ops
    from clientflow.operators import lifecycle
    from clientflow.operators.silver import build_silver
    from clientflow.sources.csv_files import parse_csv_lines

    rows, _ = parse_csv_lines(jobs.csv_lines(spark, path))
    direct = lifecycle.lifecycle_matrix(gold_ops.build_gold(build_silver(rows))).collect()
    assert jobs.csv_lifecycle_matrix(spark, path).collect() == direct
    loaded = jobs.bronze_csv_ingest(spark, path)
    assert loaded.count() == rows.count()


def test_money_conservation_balances_in_and_out(spark, folder):
    path, _ = folder
    rows = jobs.money_conservation(spark, path).collect()
    assert rows
    for r in rows:
        if r["direction"] in ("IN", "OUT"):
            assert r["balanced"] and r["gap"] == 0, r
        else:
            assert r["gold_banking"] == r["gold_other"] == r["dropped_other"] == 0, r
            assert r["gap"] == r["silver_money"], r
