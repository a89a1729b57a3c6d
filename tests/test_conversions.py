"""Text conversions and product rules on hand-made raw values, odd ones included."""

from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from clientflow.functions.conversions import to_amount, to_boolean, to_client_id, to_month
from clientflow.rules import DEFAULT_RULES


def _apply(spark, fn, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


@pytest.mark.parametrize(
    "text, expected",
    [
        (" 1 200,50 ", D("1200.50")),
        ("10.005", D("10.01")),
        ("-10,005", D("-10.01")),
        ("1,234", D("1.23")),
        ("1.234,56", None),
        ("R$10", None),
        ("99999999999999999", None),
        ("9999999999999999.994", D("9999999999999999.99")),
        ("9999999999999999.995", None),
        ("1e5", None),
        ("NaN", None),
        ("--10", None),
        ("", None),
        (".5", D("0.50")),
        ("7.", D("7.00")),
        ("007,1", D("7.10")),
        (None, None),
    ],
)
def test_amount(spark, text, expected):
    assert _apply(spark, to_amount, [text]) == [expected]


def test_booleans(spark):
    got = _apply(spark, to_boolean, [" TRUE ", "true", "True", "1", "yes", "T", "", "false", None, "\ttrue"])
    assert got == [True, True, True, False, False, False, False, False, None, False]


def test_client_ids(spark):
    got = _apply(spark, to_client_id, [" 42 ", "4294967295", "4294967296", "-1", "12a", "", "CL-", "007", None])
    assert got == [42, 4294967295, None, None, None, None, None, 7, None]


def test_months(spark):
    got = _apply(spark, to_month, ["03", " 5", "0", "1.5", "1.0", "12abc", "5º", "-", "", "+2", "-1", "99999999999"])
    assert got == [3, 5, 0, None, None, None, None, None, None, 2, -1, None]


def test_numbers_among_other_characters(spark):
    """Made-up texts that a cast takes for numbers and the rules do not."""
    around = [a + "1" + b for a, b in [("\t", ""), ("", "\n"), ("\x00", ""), ("", "\x7f"), ("", "\xa0"), ("\x1f", "\x1f")]]
    inside = ["1e2", "1E2", "1٣", "٣1", "1٣1", "1-", "/1", ",", "+-1", "+"]
    for convert in (to_client_id, to_month, to_amount):
        assert _apply(spark, convert, around + inside) == [None] * 16, convert
    assert _apply(spark, to_amount, ["+1.", "-.5"]) == [D("1.00"), D("-0.50")]


def test_numbers_need_no_regular_expression(spark):
    texts = spark.createDataFrame([("1",)], "v string")
    plan = texts.select(*[f(F.col("v")) for f in (to_client_id, to_month, to_amount)])._jdf.queryExecution().optimizedPlan()
    assert "RLIKE" not in plan.toString()


PRODUCTS = [
    ("PIX_SALE", True, True),
    ("COFRINHO_APORTE_MANUAL", True, True),
    ("COFRINHO_RESGATE_AUTO", False, True),
    ("PIX_TRANSFER_KEY_RECEIVEMENT", False, True),
    ("PIX_LINK", False, False),
    ("PIX_AUTO", False, False),
    ("PIX_DEPOSITO", False, False),
    ("PIX", False, False),
    ("PIXEL", True, False),
    (" PIX_SALE", False, True),
    ("PIX_SALE ", True, True),
    ("pix_sale", True, True),
    ("CARTÃO_CREDITO", True, True),
]


def test_product_rules(spark):
    df = spark.createDataFrame([(p,) for p, _, _ in PRODUCTS], "p string")
    got = df.select(
        "p",
        DEFAULT_RULES.activity(F.col("p"), F.lit(True), F.lit(True)).alias("flag"),
        DEFAULT_RULES.in_banking_list(F.trim(F.col("p"), F.lit(" "))).alias("bank"),
    ).collect()
    assert [(r["p"], r["flag"], r["bank"]) for r in got] == PRODUCTS


def test_activity_needs_approval_and_client_action(spark):
    df = spark.createDataFrame([(True, False), (False, True), (True, True)], "a boolean, c boolean")
    got = [r[0] for r in df.select(DEFAULT_RULES.activity(F.lit("PIX_SALE"), F.col("a"), F.col("c"))).collect()]
    assert got == [False, False, True]
