"""Gold and the lifecycle reports against a plain Python reading of the silver rows."""

import os
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from clientflow.operators.silver import type_rows, valid_rows
from clientflow.operators.revisions import late_revision_window
from clientflow.plans import jobs

BANKING = {
    "EMISSAO_BOLETO", "PAGAMENTO_BOLETO", "CARTAO_CREDITO", "CARTAO_DEBITO", "COFRINHO_APORTE_MANUAL",
    "COFRINHO_RESGATE_AUTO", "PIX_SALE", "PIX_TRANSFER_KEY", "PIX_TRANSFER_KEY_RECEIVEMENT",
}
ACCENTS = str.maketrans("ÁÀÂÃÉÊÍÓÔÕÚÜÇ", "AAAAEEIOOOUUC")


def _gold(silver):
    """Gold, and the money and row counts of client-months that gold leaves out."""
    money = defaultdict(lambda: [Decimal(0)] * 4)
    registered, active, banking = {}, defaultdict(bool), set()
    others = Counter()
    for row in silver:
        if not row["is_approved"]:
            continue
        key = row["client_id"], row["month_date_transaction"]
        own = row["product_type"].upper().translate(ACCENTS) in BANKING
        totals = list(money[key])
        if row["direction"] in ("IN", "OUT"):
            totals[2 * (not own) + (row["direction"] == "OUT")] += row["total_value"]
        money[key] = totals
        if own:
            banking.add(key)
            registered[key] = min(registered.get(key, 99), row["registration_month_date"])
            active[key] |= row["is_activity_transaction_banking"]
        else:
            others[key] += 1
    gold = {k: (registered[k], *money[k], active[k]) for k in banking}
    return gold, {k: (*money[k][2:], others[k]) for k in others}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def built(request, spark, data_root):
    path = os.path.join(data_root, request.param)
    return path, *_gold(jobs.silver_transactions(spark, path).collect())


@pytest.fixture
def case(built):
    return built[:2]


def _flags(gold, calendar=False):
    """Each gold row's classes: new, recurring, activated, reactivated, active."""
    rows = defaultdict(list)
    for (client, month), values in gold.items():
        rows[client].append((month, values[0], values[-1]))
    found = {}
    for client, own in rows.items():
        own.sort()
        before = []
        for month, registration, is_active in own:
            last = bool(before) and before[-1][1] and (not calendar or before[-1][0] == month - 1)
            ever = any(a for _, a in before)
            found[client, month] = [
                is_active and x for x in (registration == month, last, registration < month and not ever, ever and not last, True)
            ]
            before.append((month, is_active))
    return found


def _classes(gold, calendar=False):
    """Per month: new, recurring, activated, reactivated and all active clients."""
    months = defaultdict(lambda: [0] * 5)
    for (_, month), flags in _flags(gold, calendar).items():
        months[month] = [a + b for a, b in zip(months[month], flags, strict=True)]
    return months


def test_gold_rows(spark, case):
    path, gold = case
    found = {tuple(r[:2]): tuple(r[2:]) for r in jobs.gold_client_month(spark, path).collect()}
    assert found == gold


def test_lifecycle_reports(spark, case):
    path, gold = case
    months = _classes(gold)
    assert {r[0]: list(r[1:]) for r in jobs.lifecycle_summary(spark, path).collect()} == dict(months)
    assert {r[0]: r[1] for r in jobs.monthly_active_clients(spark, path).collect()} == {m: t[4] for m, t in months.items()}
    matrix = [list(r[1:]) for r in jobs.lifecycle_matrix(spark, path).collect()]
    assert matrix == [[months[m][k] for m in (1, 2, 3)] for k in range(5)]


def test_gold_sides_and_dropped_rows(spark, built):
    path, gold, others = built
    banking = {tuple(r[:2]): tuple(r[2:]) for r in jobs.tpv_banking(spark, path).collect()}
    assert banking == {k: (*v[:3], v[5]) for k, v in gold.items()}
    assert {tuple(r[:2]): tuple(r[2:]) for r in jobs.tpv_other(spark, path).collect()} == {k: v[:2] for k, v in others.items()}
    dropped = {tuple(r[:2]): tuple(r[2:]) for r in jobs.dropped_client_months(spark, path).collect()}
    assert dropped == {k: v for k, v in others.items() if k not in gold}
    assert {tuple(r[:2]): tuple(r[2:]) for r in jobs.layer_rebuild(spark, path).collect()} == gold
    months = defaultdict(lambda: [0] * 6)
    for (_, month), v in gold.items():
        months[month] = [a + b for a, b in zip(months[month], (1, v[5], *v[1:5]), strict=True)]
    assert {r[0]: list(r[1:]) for r in jobs.tpv_by_month(spark, path).collect()} == months


def test_other_readings_of_the_classes(spark, case):
    path, gold = case
    rows, calendar = _classes(gold), _classes(gold, calendar=True)
    matrix = [list(r[1:]) for r in jobs.lifecycle_matrix_calendar(spark, path).collect()]
    assert matrix == [[calendar[m][k] for m in (1, 2, 3)] for k in range(5)]
    matrix = [list(r[1:]) for r in jobs.lifecycle_matrix_all_months(spark, path).collect()]
    assert matrix == [[rows[m][k] for m in range(1, 7)] for k in range(5)]
    both = {r[0]: tuple(r[1:]) for r in jobs.adjacency_comparison(spark, path).collect()}
    assert both == {m: (rows[m][1], rows[m][3], calendar[m][1], calendar[m][3]) for m in rows}


def test_churn_and_cohorts(spark, case):
    path, gold = case
    active = defaultdict(set)
    for (client, month), values in gold.items():
        if values[-1]:
            active[month].add(client)
    months = sorted({m for _, m in gold})
    churn = {}
    for month in range(min(months) + 1, max(months) + 1):
        base = active[month - 1]
        lost = base - active[month]
        if base:
            back = sum(any(c in active[m] for m in months if m > month) for c in lost)
            churn[month] = (len(base), len(lost), back, pytest.approx(len(lost) / len(base)))
    assert {r[0]: tuple(r[1:]) for r in jobs.client_churn(spark, path).collect()} == churn
    first = {}
    for month in months:
        for client in active[month]:
            first.setdefault(client, month)
    cohorts = {}
    for cohort in set(first.values()):
        own = {c for c, m in first.items() if m == cohort}
        for month in months:
            if month >= cohort:
                kept = len(own & active[month])
                cohorts[cohort, month] = (len(own), kept, pytest.approx(kept / len(own)))
    assert {tuple(r[:2]): tuple(r[2:]) for r in jobs.cohort_retention(spark, path).collect()} == cohorts


def test_cohort_without_activity_in_a_month(spark):
    """Made-up gold: nobody is active in month 2, and client 3 never is."""
    from clientflow.operators.retention import client_churn, cohort_retention
    from helpers import gold_rows

    gold = gold_rows(spark, [(1, 1, 1, True), (1, 2, 1, False), (1, 3, 1, True), (2, 1, 1, True), (3, 4, 1, None)])
    assert [tuple(r) for r in cohort_retention(gold).collect()] == [(1, 1, 2, 2, 1.0), (1, 2, 2, 0, 0.0), (1, 3, 2, 1, 0.5), (1, 4, 2, 0, 0.0)]
    assert [tuple(r) for r in client_churn(gold).collect()] == [(2, 2, 2, 1, 1.0), (4, 1, 1, 0, 1.0)]
    assert client_churn(gold.limit(0)).count() == cohort_retention(gold.limit(0)).count() == 0


def test_paths_and_money_by_class(spark, case):
    path, gold = case
    labels = ["Novos clientes", "Recorrentes", "Ativados", "Reativados", "Total - Clientes ativos em Banking"]
    flags = _flags(gold)
    paths, months = defaultdict(list), defaultdict(lambda: [[0] * 5 for _ in labels])
    for (client, month), values in sorted(gold.items()):
        own = flags[client, month]
        paths[client].append((month, values[-1], [name for name, on in zip(labels[:4], own, strict=False) if on]))
        for total, on in zip(months[month], own, strict=True):
            if on:
                total[:] = [a + b for a, b in zip(total, (1, *values[1:5]), strict=True)]
    found = {r["client_id"]: (r["first_active_month"], [tuple(x) for x in r["path"]]) for r in jobs.client_lifecycle_path(spark, path).collect()}
    assert found == {c: (min((m for m, on, _ in p if on), default=None), p) for c, p in paths.items()}
    money = {(r[0], r[1]): list(r[2:]) for r in jobs.tpv_by_lifecycle_class(spark, path).collect()}
    assert money == {(m, name): t for m, totals in months.items() for name, t in zip(labels, totals, strict=True)}


def test_closes_show_gold_as_it_was(spark, case):
    path, gold = case
    typed = type_rows(jobs.raw(spark, path))
    valid = valid_rows(typed.withColumn("source_file", typed["received_at"].cast("string"))).collect()
    closes = sorted({r[0] for r in jobs.raw(spark, path).selectExpr("substring(cast(received_at as string), 1, 7)").distinct().collect()})
    expected = {}
    for close in closes:
        known, _ = _gold([r for r in valid if r["source_file"][:7] <= close])
        for (_, month), v in known.items():
            total = expected.setdefault((close, month), [0, Decimal(0), Decimal(0)])
            total[:] = [total[0] + v[5], total[1] + v[1], total[2] + v[2]]
    assert {tuple(r[:2]): list(r[2:]) for r in jobs.monthly_close_history(spark, path).collect()} == expected


def test_late_revision_by_hand(spark):
    """One made-up January row that arrives in January and one that arrives in February."""
    import datetime as dt

    text = ["7", "1", "1", "PIX_SALE", "IN", "true", "true"]
    names = ["client_id", "month_date_transaction", "registration_month_date", "product_type", "direction", "client_action", "is_approved", "total_value", "source_file", "line_no", "received_at"]
    rows = [(*text, "10.00", "a.csv", 2, dt.datetime(2026, 1, 31, 12)), (*text, "5.50", "b.csv", 2, dt.datetime(2026, 2, 10, 12))]
    found = [tuple(r) for r in late_revision_window(type_rows(spark.createDataFrame(rows, names))).collect()]
    zero = Decimal("0.00")
    assert found == [
        ("2026-01", 1, 0, 1, 1, Decimal("10.00"), zero, 0, 1),
        ("2026-02", 1, 1, 1, 1, Decimal("5.50"), zero, 1, 1),
    ]


def test_line_with_many_quotes_loads(spark):
    """A made-up line whose product holds 100,000 quotes."""
    from clientflow.sources.csv_files import parse_csv_lines

    line = '1,1,1,"' + '""' * 50_000 + ',x",IN,true,true,"1,50"'
    rows, bad = parse_csv_lines(spark.createDataFrame([("a.csv", 2, line)], ["source_file", "line_no", "line"]))
    assert bad.count() == 0
    assert rows.first()["product_type"] == '"' * 50_000 + ",x" and rows.first()["total_value"] == "1,50"
