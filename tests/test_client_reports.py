"""Money by decile, entry products, change feeds, forecasts and deliveries against plain Python."""

import os
from collections import defaultdict
from decimal import Decimal

import pytest

from clientflow.operators.gold import tpv_concentration
from clientflow.operators.silver import type_rows, valid_rows
from clientflow.operators.forecast import client_activity_forecast
from clientflow.operators.revisions import gold_change_feed
from clientflow.plans import jobs
from clientflow.schemas import GOLD, RAW_COLUMNS
from clientflow.sources.delivery import deliver
from helpers import bronze_rows, gold_rows

ACCENTS = str.maketrans("ÁÀÂÃÉÊÍÓÔÕÚÜÇ", "AAAAEEIOOOUUC")
BANKING = {
    "EMISSAO_BOLETO", "PAGAMENTO_BOLETO", "CARTAO_CREDITO", "CARTAO_DEBITO", "COFRINHO_APORTE_MANUAL",
    "COFRINHO_RESGATE_AUTO", "PIX_SALE", "PIX_TRANSFER_KEY", "PIX_TRANSFER_KEY_RECEIVEMENT",
}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request, spark, data_root):
    path = os.path.join(data_root, request.param)
    return path, jobs.gold_client_month(spark, path).collect()


def test_money_by_decile(spark, case):
    path, gold = case
    months = defaultdict(list)
    for r in gold:
        months[r["month_date_transaction"]].append((-(r["total_tpv_in_banking"] + r["total_tpv_out_banking"]), r["client_id"]))
    expected = {}
    for month, clients in months.items():
        whole = sum(-money for money, _ in clients)
        for rank, (money, _) in enumerate(sorted(clients)):
            own = expected.setdefault((month, 1 + 10 * rank // len(clients)), [0, Decimal(0), None, None])
            own[:] = [own[0] + 1, own[1] - money, -money, pytest.approx(float((own[1] - money) / whole)) if whole else None]
    assert {tuple(r[:2]): list(r[2:]) for r in jobs.tpv_concentration(spark, path).collect()} == expected


def test_month_without_money_has_no_shares(spark):
    found = [tuple(r) for r in tpv_concentration(gold_rows(spark, [(5, 1, 1, True), (4, 1, 1, None)])).collect()]
    assert found == [(1, 1, 1, 0, 0, None), (1, 6, 1, 0, 0, None)]
    assert tpv_concentration(gold_rows(spark, [])).count() == 0


def test_entry_products(spark, case):
    path, gold = case
    active = {(r["client_id"], r["month_date_transaction"]) for r in gold if r["is_active_banking"]}
    latest = max(r["month_date_transaction"] for r in gold)
    first = {}
    for client, month in active:
        first[client] = min(month, first.get(client, month))
    entries = defaultdict(set)
    for r in valid_rows(type_rows(jobs.raw(spark, path))).collect():
        product = r["product_type"].upper().translate(ACCENTS)
        if r["is_activity_transaction_banking"] and product in BANKING and first[r["client_id"]] == r["month_date_transaction"]:
            entries[r["client_id"]].add(product)
    expected = defaultdict(lambda: [0, 0, 0])
    for client, products in entries.items():
        for product in products:
            own = expected[first[client], product]
            own[:] = [own[0] + 1, own[1] + (len(products) == 1), own[2] + ((client, first[client] + 1) in active)]
    expected = {k: (n, one, *((kept, pytest.approx(kept / n)) if k[0] < latest else (None, None))) for k, (n, one, kept) in expected.items()}
    assert {tuple(r[:2]): tuple(r[2:]) for r in jobs.entry_product_retention(spark, path).collect()} == expected


def test_changes_add_up_to_gold_at_every_close(spark, case, scratch):
    """Gold rebuilt from the rows of each close equals the feed's latest rows up to it."""
    from clientflow.operators.gold import build_gold
    from clientflow.operators.silver import repair_registration

    path, gold = case
    feed = jobs.gold_change_feed(spark, path).collect()
    raw = jobs.raw(spark, path)
    months = sorted(r[0] for r in raw.selectExpr("substring(cast(received_at as string), 1, 7)").distinct().collect())
    state = {}
    for close in months:
        for r in feed:
            if r["close_month"] == close:
                key, values = (r["client_id"], r["month_date_transaction"]), tuple(r[4:])
                assert r["change"] == ("update" if key in state else "insert") and state.get(key) != values
                state[key] = values
        known = valid_rows(type_rows(raw.where(raw["received_at"].cast("string").substr(1, 7) <= close)))
        rebuilt = {tuple(r[:2]): tuple(r[2:]) for r in build_gold(repair_registration(known)).collect()}
        assert state == rebuilt
    assert state == {tuple(r[:2]): tuple(r[2:]) for r in gold}


def test_change_without_own_arrivals(spark):
    """Made-up rows: month 1 of client 7 arrives last and moves the registration of month 3."""
    import datetime as dt

    pix = ("PIX_SALE", "IN", "true", "true", "1")
    late = bronze_rows(spark, [("7", "1", "0", "TARIFA", *pix[1:])], "b.csv", dt.datetime(2026, 4, 2))
    rows = bronze_rows(spark, [("7", "3", "0", *pix)]).unionByName(late)
    found = [tuple(r[:5]) for r in gold_change_feed(type_rows(rows)).orderBy("close_month").collect()]
    assert found == [("2026-02", "insert", 7, 3, 3), ("2026-04", "update", 7, 3, 1)]


def test_forecast(spark, case):
    path, gold = case
    latest = max(r["month_date_transaction"] for r in gold)
    found = {(r["client_id"], r["target_month"]): r for r in jobs.client_activity_forecast(spark, path).collect()}
    active = {(r["client_id"], r["month_date_transaction"]) for r in gold if r["is_active_banking"]}
    assert set(found) == {(r["client_id"], t) for r in gold for t in (latest, latest + 1) if r["month_date_transaction"] < t}
    for key, r in found.items():
        assert 0 <= r["probability"] <= 1 and r["was_active"] == ((key in active) if key[1] == latest else None)


def test_forecast_beats_the_overall_share(spark, data_root):
    rows = jobs.client_activity_forecast(spark, os.path.join(data_root, "sf0.1")).where("was_active IS NOT NULL").collect()
    share = sum(r["was_active"] for r in rows) / len(rows)
    error = sum((r["probability"] - r["was_active"]) ** 2 for r in rows) / len(rows)
    assert len(rows) > 3000 and error < 0.98 * share * (1 - share)


def test_forecast_does_not_look_at_the_target_month(spark):
    """Made-up clients whose last month is all active in one table and all inactive in the other."""
    past = [(c, m, 1, c % 3 > 0 or m == 2) for c in range(30) for m in (1, 2, 3)]
    chances = []
    for on in (True, False):
        found = client_activity_forecast(gold_rows(spark, past + [(c, 4, 1, on) for c in range(30)])).where("target_month = 4")
        chances.append({r["client_id"]: r["probability"] for r in found.collect()})
    assert chances[0] == chances[1] and len(chances[0]) == 30
    assert client_activity_forecast(gold_rows(spark, [])).count() == 0


def test_delivery(spark, case):
    path, gold = case
    found = {(r["table_name"], r["column_name"]): r for r in jobs.delivery_package(spark, path).collect()}
    raw = jobs.raw(spark, path).select(*RAW_COLUMNS).collect()
    for place, column in enumerate(RAW_COLUMNS, 1):
        values = [r[column] for r in raw]
        expected = (place, len(raw), values.count(None), sum(len(v) for v in values if v is not None))
        assert tuple(found["bronze", column][2:]) == expected
    assert found["silver", "id"]["control_total"] is None and found["silver", "client_id"]["rows"] > 0
    for place, column in enumerate(GOLD.fieldNames(), 1):
        assert tuple(found["gold", column][2:]) == (place, len(gold), 0, sum(r[column] for r in gold))
    assert found["matrix", "categoria"]["rows"] == 5


def test_delivered_matrix_is_computed_once(spark, small_dir, monkeypatch):
    given = {}
    monkeypatch.setattr(jobs, "deliver", lambda spark, tables, folder: given.update(tables))
    jobs.delivery_package(spark, small_dir)
    assert "Window" not in given["matrix"]._jdf.queryExecution().executedPlan().toString()
    assert given["matrix"].collect() == jobs.lifecycle_matrix(spark, small_dir).collect()


def test_delivery_replaces_and_checks(spark, scratch):
    """Made-up texts that a CSV file can easily lose; the second delivery is smaller."""
    rows = [("", None, None), (None, "", True), (' "a",\n', "\r", False), ("é", "x\\", True), ("é", "x\\", True)]
    table = spark.createDataFrame(rows, "a string, b string, c boolean")
    found = [tuple(r) for r in deliver(spark, {"t": table}, scratch).collect()]
    assert found == [("t", "a", 1, 5, 1, 8), ("t", "b", 2, 5, 1, 5), ("t", "c", 3, 5, 1, 3)]
    assert {r["rows"] for r in deliver(spark, {"t": table.limit(0)}, scratch).collect()} == {0}
    with pytest.raises(ValueError):  # a lone NUL stands for null in these files
        deliver(spark, {"t": spark.createDataFrame([("\0",)], "a string")}, scratch)


def test_delivery_reads_each_table_once(spark, scratch):
    """Nulls, empty texts and a repeated row, spread over tasks that count the rows they read."""
    rows = [("", None), (None, ""), ("twice", "x"), ("twice", "x")]
    read = spark.sparkContext.accumulator(0)
    counted = spark.sparkContext.parallelize(rows, 3).map(lambda row: (read.add(1), row)[1])
    found = deliver(spark, {"t": spark.createDataFrame(counted, "a string, b string")}, scratch).collect()
    assert [tuple(r) for r in found] == [("t", "a", 1, 4, 1, 10), ("t", "b", 2, 4, 1, 2)]
    assert read.value == len(rows)
