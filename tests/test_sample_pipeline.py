"""The 23-row sample end to end: silver, gold, monthly actives, both matrices."""

from decimal import Decimal as D

import pytest

from clientflow.operators import gold as gold_ops
from clientflow.operators import lifecycle
from clientflow.operators.silver import build_silver
from clientflow.plans.pipeline import LayerPaths, run_layers, run_lifecycle_matrix

from helpers import as_set, bronze_rows

SAMPLE = [
    ("1", "1", "1", "PIX_TRANSFER_KEY", "OUT", "true", "true", "100,50"),
    ("1", "1", "1", "PIX_TRANSFER_KEY_RECEIVEMENT", "IN", "false", "true", "1 200,00"),
    ("1", "1", "1", "POS_SALE", "IN", "true", "true", "40"),
    ("1", "2", "1", "CARTAO_DEBITO", " out ", " TRUE ", "True", "10.005"),
    ("1", "3", "1", "PAGAMENTO_BOLETO", "OUT", "true", "true", "30"),
    ("1", "3", "1", "TARIFA", "OUT", "false", "true", "2.5"),
    ("2", "1", "1", "COFRINHO_RESGATE_AUTO", "IN", "true", "true", "5"),
    ("2", "2", "1", "EMISSAO_BOLETO", "IN", "true", "true", "60"),
    ("3", "1", "1", "PIX_SALE", "IN", "true", "true", "70"),
    ("3", "2", "1", "PIX_SALE", "IN", "false", "true", "8"),
    ("3", "3", "1", "CARTAO_CREDITO", "OUT", "true", "true", "90"),
    ("4", "1", "1", "COFRINHO_APORTE_MANUAL", "OUT", "true", "true", "11"),
    ("4", "2", "1", "LINK_PAGAMENTO", "IN", "true", "true", "500"),
    ("4", "3", "1", "PIX_SALE", "IN", "true", "true", "12"),
    ("5", "1", "0", "PIX_SALE", "IN", "true", "false", "13"),
    ("5", "2", "0", "PIX_SALE", "IN", "true", "true", "14"),
    ("6", "3", "0", "PIX_SALE", "IN", "true", "true", "15"),
    ("6", "3", "0", "PIX_SALE", "IN", "true", "true", "15"),
    ("7", "1", "2", "PIX_SALE", "IN", "true", "true", "16"),
    ("7", "2", "2", "PIX_SALE", "IN", "true", "true", "17"),
    ("8", "1", "1", " PIX_SALE", "IN", "true", "true", "18"),
    ("9", "1", "1", "PIXEL", "OUT", "true", "true", "19"),
    ("10", "2", "2", "PIX_SALE", "N/A", "true", "true", "20"),
]

GOLD_EXPECTED = {
    (1, 1, 1, D("1200.00"), D("100.50"), D("40.00"), D("0.00"), True),
    (1, 2, 1, D("0.00"), D("10.01"), D("0.00"), D("0.00"), True),
    (1, 3, 1, D("0.00"), D("30.00"), D("0.00"), D("2.50"), True),
    (2, 1, 1, D("5.00"), D("0.00"), D("0.00"), D("0.00"), False),
    (2, 2, 1, D("60.00"), D("0.00"), D("0.00"), D("0.00"), True),
    (3, 1, 1, D("70.00"), D("0.00"), D("0.00"), D("0.00"), True),
    (3, 2, 1, D("8.00"), D("0.00"), D("0.00"), D("0.00"), False),
    (3, 3, 1, D("0.00"), D("90.00"), D("0.00"), D("0.00"), True),
    (4, 1, 1, D("0.00"), D("11.00"), D("0.00"), D("0.00"), True),
    (4, 3, 1, D("12.00"), D("0.00"), D("0.00"), D("0.00"), True),
    (5, 2, 1, D("14.00"), D("0.00"), D("0.00"), D("0.00"), True),
    (6, 3, 3, D("30.00"), D("0.00"), D("0.00"), D("0.00"), True),
    (7, 1, 2, D("16.00"), D("0.00"), D("0.00"), D("0.00"), True),
    (7, 2, 2, D("17.00"), D("0.00"), D("0.00"), D("0.00"), True),
    (8, 1, 1, D("18.00"), D("0.00"), D("0.00"), D("0.00"), False),
    (10, 2, 2, D("0.00"), D("0.00"), D("0.00"), D("0.00"), True),
}

MATRIX_ROW = [
    ("Novos clientes", 3, 2, 1),
    ("Recorrentes", 0, 2, 2),
    ("Ativados", 0, 2, 0),
    ("Reativados", 0, 0, 1),
    ("Total - Clientes ativos em Banking", 4, 5, 4),
]


@pytest.fixture(scope="module")
def sample(spark):
    return bronze_rows(spark, SAMPLE)


@pytest.fixture(scope="module")
def gold(sample):
    return gold_ops.build_gold(build_silver(sample))


def test_silver_counts(sample):
    silver = build_silver(sample)
    assert silver.count() == 23
    assert silver.where("is_activity_transaction_banking").count() == 15
    repaired = silver.where("client_id in (5, 6)").select("client_id", "registration_month_date").collect()
    assert sorted(tuple(r) for r in repaired) == [(5, 1), (5, 1), (6, 3), (6, 3)]
    assert silver.select("id").distinct().count() == 23


def test_gold_rows(gold):
    assert as_set(gold) == GOLD_EXPECTED


def test_monthly_active(gold):
    rows = lifecycle.monthly_active_clients(gold).collect()
    assert [tuple(r) for r in rows] == [(1, 4), (2, 5), (3, 4)]


def test_matrix_by_row(gold):
    assert [tuple(r) for r in lifecycle.lifecycle_matrix(gold).collect()] == MATRIX_ROW


def test_matrix_by_calendar(gold):
    rows = [tuple(r) for r in lifecycle.lifecycle_matrix(gold, adjacency="calendar").collect()]
    expected = list(MATRIX_ROW)
    expected[1] = ("Recorrentes", 0, 2, 1)
    expected[3] = ("Reativados", 0, 0, 2)
    assert rows == expected


def test_reconcile(gold):
    rows = {r["month_date_transaction"]: r for r in lifecycle.reconcile_metrics(gold).collect()}
    assert [rows[m]["class_sum"] for m in (1, 2, 3)] == [3, 6, 4]
    assert [rows[m]["unclassified"] for m in (1, 2, 3)] == [1, 0, 0]
    assert [rows[m]["multi_class"] for m in (1, 2, 3)] == [0, 1, 0]
    assert all(r["total_clientes_ativos_mes"] == r["clientes_ativos_mes"] for r in rows.values())


def test_written_layers_and_rerun(spark, sample, scratch):
    paths = LayerPaths(scratch)
    matrix = run_lifecycle_matrix(spark, sample, paths)
    assert [tuple(r) for r in matrix.collect()] == MATRIX_ROW
    again = run_layers(spark, sample, paths)
    assert as_set(again) == GOLD_EXPECTED
    assert spark.read.parquet(paths.silver).count() == 23


def test_keep_other_only_conserves_money(sample):
    silver = build_silver(sample)
    kept = gold_ops.build_gold(silver, keep_other_only=True)
    extra = as_set(kept) - GOLD_EXPECTED
    assert extra == {
        (4, 2, 1, D("0.00"), D("0.00"), D("500.00"), D("0.00"), False),
        (9, 1, 1, D("0.00"), D("0.00"), D("0.00"), D("19.00"), False),
    }
    totals = kept.selectExpr(
        "sum(total_tpv_in_banking + total_tpv_in_outros) as i", "sum(total_tpv_out_banking + total_tpv_out_outros) as o"
    ).first()
    approved = silver.where("is_approved").selectExpr(
        "sum(case when direction = 'IN' then total_value end) as i",
        "sum(case when direction = 'OUT' then total_value end) as o",
    ).first()
    assert (totals["i"], totals["o"]) == (approved["i"], approved["o"])


def test_repartitioning_changes_nothing(sample):
    a = as_set(gold_ops.build_gold(build_silver(sample)))
    b = as_set(gold_ops.build_gold(build_silver(sample.repartition(7))))
    assert a == b == GOLD_EXPECTED
