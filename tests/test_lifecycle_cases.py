"""Lifecycle classes for one client at a time, given directly as gold."""

import pytest

from clientflow.operators import lifecycle

from helpers import gold_rows

# (registration, months from 1 as A active / i inactive / - no row,
#  classes of the last month by previous row, by calendar month)
CASES = [
    (1, "A", {"new"}, {"new"}),
    (1, "AA", {"recurring"}, {"recurring"}),
    (1, "-A", {"activated"}, {"activated"}),
    (1, "iiA", {"activated"}, {"activated"}),
    (1, "AiA", {"reactivated"}, {"reactivated"}),
    (1, "A-A", {"recurring"}, {"reactivated"}),
    (1, "Ai", set(), set()),
    (2, "A", set(), set()),
    (2, "AA", {"new", "recurring"}, {"new", "recurring"}),
    (3, "AiA", {"new", "reactivated"}, {"new", "reactivated"}),
]
FLAGS = {"new": "is_new", "recurring": "is_recurring", "activated": "is_activated", "reactivated": "is_reactivated"}


def _gold(spark, reg, pattern):
    rows = [(1, m + 1, reg, ch == "A") for m, ch in enumerate(pattern) if ch != "-"]
    return gold_rows(spark, rows)


@pytest.mark.parametrize("reg, pattern, by_row, by_calendar", CASES)
def test_classes(spark, reg, pattern, by_row, by_calendar):
    gold = _gold(spark, reg, pattern)
    last = len(pattern)
    for adjacency, expected in (("row", by_row), ("calendar", by_calendar)):
        classes = lifecycle.with_classes(lifecycle.with_history(gold), adjacency)
        row = classes.where(f"month_date_transaction = {last}").first()
        got = {name for name, col in FLAGS.items() if row[col]}
        assert got == expected, (pattern, adjacency)


def test_inactive_month_is_zero_in_summary_and_absent_from_actives(spark):
    gold = gold_rows(spark, [(1, 1, 1, True), (2, 2, 1, False), (3, 2, 1, None)])
    summary = {r["month_date_transaction"]: r for r in lifecycle.lifecycle_summary(gold).collect()}
    assert summary[2]["total_clientes_ativos_mes"] == 0
    assert [r[0] for r in lifecycle.monthly_active_clients(gold).collect()] == [1]


def test_month_four_feeds_windows_but_gets_no_column(spark):
    gold = gold_rows(spark, [(1, 4, 1, True), (1, 5, 1, True)])
    matrix = lifecycle.lifecycle_matrix(gold)
    assert matrix.columns == ["categoria", "mes_1", "mes_2", "mes_3"]
    assert all(r["mes_1"] == r["mes_2"] == r["mes_3"] == 0 for r in matrix.collect())
    summary = lifecycle.lifecycle_summary(gold).collect()
    assert [r["month_date_transaction"] for r in summary] == [4, 5]


def test_empty_gold_gives_five_zero_rows(spark):
    matrix = lifecycle.lifecycle_matrix(gold_rows(spark, []).limit(0)).collect()
    assert [r["categoria"] for r in matrix] == [label for label, _ in lifecycle.CATEGORIES]
    assert all(r["mes_1"] == 0 and r["mes_2"] == 0 and r["mes_3"] == 0 for r in matrix)


def test_repeated_key_fails_the_check(spark):
    from decimal import Decimal

    from clientflow.schemas import GOLD

    z = Decimal("0.00")
    gold = spark.createDataFrame([(1, 1, 1, z, z, z, z, True), (1, 1, 1, z, z, z, z, False)], GOLD)
    with pytest.raises(Exception, match="repeats"):
        lifecycle.lifecycle_matrix(gold, check_key=True).collect()


def test_whole_copies_collapse(spark):
    gold = gold_rows(spark, [(1, 1, 1, True), (1, 1, 1, True), (1, 2, 1, True)])
    rows = lifecycle.lifecycle_summary(lifecycle.collapse_copies(gold), check_key=True).collect()
    assert [(r["month_date_transaction"], r["clientes_recorrentes"]) for r in rows] == [(1, 0), (2, 1)]
