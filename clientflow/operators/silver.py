"""Bronze to silver: type, validate, flag, number and repair every raw row.

No row is filtered or de-duplicated except invalid rows, which go to a
quarantine with the first rule they break. Rows repeated in the input stay
repeated: each is a real transaction.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clientflow.functions.conversions import (
    MAX_DIRECTION_CHARS,
    MAX_PRODUCT_CHARS,
    normalize_direction,
    stored_product,
    to_amount,
    to_boolean,
    to_client_id,
    to_month,
)
from clientflow.operators.numbering import with_surrogate_id
from clientflow.rules import DEFAULT_RULES, ProductRules, fold
from clientflow.schemas import RAW_COLUMNS, SILVER_COLUMNS

# Column rules in the order a quarantined row reports its first failure.
RULE_ORDER = list(RAW_COLUMNS)


def rule_checks(typed: DataFrame) -> dict[str, Column]:
    """Per column, a never-null boolean that is true when the row breaks the rule."""
    return {
        "client_id": F.col("client_id_v").isNull(),
        "month_date_transaction": F.col("month_v").isNull(),
        "registration_month_date": F.col("registration_v").isNull(),
        "product_type": F.col("product_v").isNull()
        | (F.char_length("product_v") > MAX_PRODUCT_CHARS),
        "direction": F.col("direction_v").isNull()
        | (F.char_length("direction_v") > MAX_DIRECTION_CHARS),
        "client_action": F.col("client_action_v").isNull(),
        "is_approved": F.col("is_approved_v").isNull(),
        "total_value": F.col("total_value_v").isNull(),
    }


def type_rows(bronze: DataFrame, rules: ProductRules = DEFAULT_RULES) -> DataFrame:
    """Add typed ``*_v`` columns, the activity flag and ``reason`` (null when valid).

    The activity flag reads the raw, untrimmed product, so a leading blank
    defeats the prefix patterns. The folded raw product is computed once in
    its own projection; being used by several tests, the optimizer keeps it
    there instead of repeating it inside each test.
    """
    staged = bronze.select("*", fold(F.col("product_type")).alias("_raw_folded"))
    typed = staged.select(
        "*",
        to_client_id(F.col("client_id")).alias("client_id_v"),
        to_month(F.col("month_date_transaction")).alias("month_v"),
        to_month(F.col("registration_month_date")).alias("registration_v"),
        stored_product(F.col("product_type")).alias("product_v"),
        normalize_direction(F.col("direction")).alias("direction_v"),
        to_boolean(F.col("client_action")).alias("client_action_v"),
        to_boolean(F.col("is_approved")).alias("is_approved_v"),
        to_amount(F.col("total_value")).alias("total_value_v"),
    )
    checks = rule_checks(typed)
    reason = reduce(
        lambda acc, name: acc.when(checks[name], F.lit(name)),
        RULE_ORDER[1:],
        F.when(checks[RULE_ORDER[0]], F.lit(RULE_ORDER[0])),
    )
    flag = rules.activity(
        F.col("product_type"), F.col("is_approved_v"), F.col("client_action_v"), F.col("_raw_folded")
    )
    return typed.withColumn("reason", reason).withColumn("flag_v", flag).drop("_raw_folded")


def valid_rows(typed: DataFrame, carry: tuple[str, ...] = ("id", "source_file", "line_no")) -> DataFrame:
    """Valid rows of :func:`type_rows`, projected to silver names (before repair).

    Columns named in ``carry`` are carried along when present: by default the
    ``id``, and ``source_file`` and ``line_no`` for lineage.
    """
    carried = [c for c in carry if c in typed.columns]
    return typed.where(F.col("reason").isNull()).select(
        *carried,
        F.col("client_id_v").alias("client_id"),
        F.col("month_v").alias("month_date_transaction"),
        F.col("registration_v").alias("registration_month_date"),
        F.col("product_v").alias("product_type"),
        F.col("direction_v").alias("direction"),
        F.col("client_action_v").alias("client_action"),
        F.col("is_approved_v").alias("is_approved"),
        F.col("total_value_v").alias("total_value"),
        F.col("flag_v").alias("is_activity_transaction_banking"),
    )


def quarantine_rows(typed: DataFrame) -> DataFrame:
    """Invalid rows with the first rule they break and their raw text unchanged."""
    return typed.where(F.col("reason").isNotNull()).select(
        "source_file", "line_no", "reason", *RAW_COLUMNS
    )


def first_month_per_client(valid: DataFrame) -> DataFrame:
    """Earliest month of each client over all its valid rows (map-side combined)."""
    return valid.groupBy("client_id").agg(F.min("month_date_transaction").alias("first_month"))


def repair_registration(valid: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Rows with registration 0 take the client's first month; others are untouched.

    ``stored`` holds the silver rows of earlier loads, if any: their months
    count for a client's first month, and they are not returned.

    Only the zero-registration rows meet the per-client minimum in a join;
    every other row passes through without a shuffle. The minimum is reduced
    map-side to one row per client and task before its exchange, and is
    checkpointed: adaptive execution splits the rows of a hot client over
    tasks only when neither side of the join is an aggregate. Output columns
    keep ``valid``'s order.
    """
    reg = F.col("registration_month_date")
    months = valid.select("client_id", "month_date_transaction")
    if stored is not None:
        months = months.unionByName(stored.select(*months.columns))
    first = first_month_per_client(months).checkpoint()
    zero = (
        valid.where(reg == 0)
        .join(first, "client_id", "inner")
        .withColumn("registration_month_date", F.col("first_month"))
        .select(*valid.columns)
    )
    return valid.where(reg != 0).unionByName(zero)


def backfill_registration(valid: DataFrame) -> DataFrame:
    """Valid rows with registration 0 and the month each is repaired to."""
    first = first_month_per_client(valid).checkpoint()
    return (
        valid.where(F.col("registration_month_date") == 0)
        .join(first, "client_id", "inner")
        .select(
            "source_file",
            "line_no",
            "client_id",
            "month_date_transaction",
            F.col("first_month").alias("repaired_registration"),
        )
    )


def build_silver(
    bronze: DataFrame,
    rules: ProductRules = DEFAULT_RULES,
    keep_lineage: bool = False,
) -> DataFrame:
    """Silver rows of every valid bronze row, registration repaired, with an id.

    No row is dropped or de-duplicated besides invalid ones. The id is given
    right above the scan, so a retried task gives its rows the same ids.
    ``keep_lineage`` keeps ``source_file`` and ``line_no`` after the silver
    columns.
    """
    valid = valid_rows(type_rows(with_surrogate_id(bronze), rules))
    repaired = repair_registration(valid)
    extra = ["source_file", "line_no"] if keep_lineage else []
    return repaired.select(*SILVER_COLUMNS, *extra)


def build_quarantine(bronze: DataFrame, rules: ProductRules = DEFAULT_RULES) -> DataFrame:
    """Invalid raw rows once per file line, with the first rule each breaks."""
    return quarantine_rows(type_rows(bronze, rules)).dropDuplicates(["source_file", "line_no"])
