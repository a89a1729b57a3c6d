"""Profiling, validation and reconciliation of the layers.

These are the checks a data team runs while designing the product rules and
before trusting a load: value domains, conversion tables, constraint counts,
key checks, duplicate and late-arrival profiles. Each is one distributed
aggregate; none collects rows to the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clientflow.functions.conversions import (
    MAX_DIRECTION_CHARS,
    normalize_direction,
    stored_product,
    to_amount,
    to_boolean,
    to_client_id,
    to_month,
)
from clientflow.operators.silver import RULE_ORDER, rule_checks, type_rows
from clientflow.rules import DEFAULT_RULES, ProductRules, fold
from clientflow.schemas import GOLD_KEY

# File lines that one task counts when it looks for repeated ones.
LINES_PER_TASK = 500_000


def _distinct_texts(bronze: DataFrame, *columns: str) -> DataFrame:
    """Distinct non-null texts of one or more raw columns as ``raw_text``."""
    parts = [bronze.select(F.col(c).alias("raw_text")) for c in columns]
    stacked = reduce(DataFrame.unionAll, parts)
    return stacked.where(F.col("raw_text").isNotNull()).distinct()


def amount_conversion(bronze: DataFrame) -> DataFrame:
    """Every distinct amount text with its exact money value and validity."""
    texts = bronze.select(F.col("total_value").alias("raw_value")).where(
        F.col("raw_value").isNotNull()
    ).distinct()
    amount = to_amount(F.col("raw_value"))
    return texts.select("raw_value", amount.alias("amount"), amount.isNotNull().alias("valid"))


def boolean_conversion(bronze: DataFrame) -> DataFrame:
    """Every distinct flag text of client_action and is_approved with its boolean."""
    texts = _distinct_texts(bronze, "client_action", "is_approved")
    return texts.select("raw_text", to_boolean(F.col("raw_text")).alias("value"))


def client_id_conversion(bronze: DataFrame) -> DataFrame:
    texts = _distinct_texts(bronze, "client_id")
    return texts.select("raw_text", to_client_id(F.col("raw_text")).alias("client_id"))


def month_conversion(bronze: DataFrame) -> DataFrame:
    texts = _distinct_texts(bronze, "month_date_transaction", "registration_month_date")
    return texts.select("raw_text", to_month(F.col("raw_text")).alias("month"))


def direction_normalization(bronze: DataFrame) -> DataFrame:
    texts = _distinct_texts(bronze, "direction")
    d = normalize_direction(F.col("raw_text"))
    return texts.select(
        "raw_text",
        d.alias("direction"),
        (F.char_length(d) <= MAX_DIRECTION_CHARS).alias("fits"),
        d.isin("IN", "OUT").alias("counts_in_totals"),
    )


def product_fold(bronze: DataFrame, rules: ProductRules = DEFAULT_RULES) -> DataFrame:
    """Each distinct raw product with its stored and folded forms and both banking tests."""
    texts = _distinct_texts(bronze, "product_type")
    stored = stored_product(F.col("raw_text"))
    return texts.select(
        "raw_text",
        stored.alias("stored"),
        fold(stored).alias("folded"),
        rules.in_banking_list(stored).alias("in_banking_list"),
        rules.matches_patterns(F.col("raw_text")).alias("matches_patterns"),
    )


def distinct_raw_products(bronze: DataFrame) -> DataFrame:
    """Raw products grouped case- and accent-blind (blanks kept), sorted, null first.

    The smallest spelling by code point represents each group; UTF-8 byte
    order, which Spark compares, is code point order.
    """
    folded = fold(F.col("product_type"))
    return (
        bronze.groupBy(folded.alias("folded"))
        .agg(F.min("product_type").alias("product_type"))
        .select("product_type", "folded")
        .orderBy(F.col("folded").asc_nulls_first())
    )


def distinct_directions(silver: DataFrame) -> DataFrame:
    return silver.select("direction").distinct()


def product_profile(silver: DataFrame, rules: ProductRules = DEFAULT_RULES) -> DataFrame:
    """Volume, approvals, activity and approved money per folded stored product."""
    folded = fold(F.col("product_type"))
    return silver.groupBy(folded.alias("folded")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if("is_approved").alias("approved_rows"),
        F.count_if("is_activity_transaction_banking").alias("flagged_rows"),
        F.coalesce(
            F.sum(F.when(F.col("is_approved"), F.col("total_value"))), F.lit(0)
        ).cast("decimal(38,2)").alias("approved_value"),
    ).withColumn("in_banking_list", F.col("folded").isin(list(rules.banking_codes)))


def sorted_silver_review(silver: DataFrame) -> DataFrame:
    """All silver rows without the registration month, in ascending month order.

    Rows of a month are ordered by ``id``. A month alone has too few values
    for the range partitioning of a global sort: each month would land in one
    task. The unique id lets the sort split a month over many tasks.
    """
    return silver.select(
        "id",
        "client_id",
        "month_date_transaction",
        "product_type",
        "direction",
        "client_action",
        "is_approved",
        "total_value",
        "is_activity_transaction_banking",
    ).orderBy("month_date_transaction", "id")


def silver_row_count(silver: DataFrame) -> DataFrame:
    return silver.agg(F.count(F.lit(1)).alias("linhas_silver"))


def count_by_flag(silver: DataFrame) -> DataFrame:
    return silver.groupBy("is_activity_transaction_banking").agg(F.count(F.lit(1)).alias("qtd"))


def column_constraints(bronze: DataFrame) -> DataFrame:
    """Per silver column rule: rows breaking it and rows whose raw text is null.

    One pass with one conditional count per rule; always eight rows.
    """
    return constraint_counts(type_rows(bronze))


def constraint_counts(typed: DataFrame) -> DataFrame:
    """Violation and raw-null counts per rule over rows typed by ``type_rows``."""
    checks = rule_checks(typed)
    aggs: list[Column] = []
    for name in RULE_ORDER:
        aggs.append(F.count_if(checks[name]).alias(f"{name}__v"))
        aggs.append(F.count_if(F.col(name).isNull()).alias(f"{name}__n"))
    wide = typed.agg(*aggs)
    stack = ", ".join(f"'{n}', `{n}__v`, `{n}__n`" for n in RULE_ORDER)
    return wide.selectExpr(f"stack({len(RULE_ORDER)}, {stack}) as (rule, violations, null_rows)")


def assert_no_violations(constraints: DataFrame) -> None:
    """Raise when any rule has violations (the strict load gate)."""
    bad = constraints.where(F.col("violations") > 0).collect()
    if bad:
        detail = ", ".join(f"{r['rule']}={r['violations']}" for r in bad)
        raise ValueError(f"silver load refused, rule violations: {detail}")


def key_check(df: DataFrame, keys: list[str] = GOLD_KEY) -> DataFrame:
    """Keys held by two or more rows, with their row count as ``copies``."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)


def duplicate_rows_report(bronze: DataFrame) -> DataFrame:
    """File lines held by two or more rows, as left by a loader restart.

    Nearly every line is a group of its own, so a task's memory follows the
    lines it counts. Rows are counted first and dealt to as many tasks as keep
    that number bounded.
    """
    tasks = bronze.count() // LINES_PER_TASK + 1
    return (
        bronze.select("source_file", "line_no", "received_at")
        .repartition(tasks, "source_file", "line_no")
        .groupBy("source_file", "line_no")
        .agg(F.count(F.lit(1)).alias("copies"), F.min("received_at").alias("received_at"))
        .where(F.col("copies") > 1)
    )


def arrival_lag_profile(bronze: DataFrame) -> DataFrame:
    """Rows and files per transaction month and calendar month of arrival (UTC)."""
    month = to_month(F.col("month_date_transaction"))
    # Shift the instant so the session time zone shows UTC wall-clock time.
    utc_wall = F.to_utc_timestamp(F.col("received_at"), F.current_timezone())
    arrival = F.date_format(utc_wall, "yyyy-MM")
    return (
        bronze.select(month.alias("month_date_transaction"), arrival.alias("arrival_month"), "source_file")
        .where(F.col("month_date_transaction").isNotNull())
        .groupBy("month_date_transaction", "arrival_month")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("source_file").alias("files"))
    )


def registration_consistency(valid: DataFrame) -> DataFrame:
    """Clients whose rows carry several registration values before or after repair.

    ``valid`` holds silver rows before the repair. One aggregate per client
    keeps only the set of its non-zero registration values (a handful of
    months, whatever the row count), whether it has a zero, and its first
    month; the repaired values follow from those, as the repair maps 0 to the
    first month. No join and no second pass over the rows.
    """
    reg = F.col("registration_month_date")
    per_client = valid.groupBy("client_id").agg(
        F.collect_set(F.when(reg != 0, reg)).alias("_nonzero"),
        F.bool_or(reg == 0).alias("has_zero"),
        F.min("month_date_transaction").alias("first_month"),
    )
    raw_values = F.size("_nonzero") + F.when(F.col("has_zero"), 1).otherwise(0)
    repaired = F.array_distinct(
        F.concat(
            F.col("_nonzero"),
            F.when(F.col("has_zero"), F.array(F.col("first_month"))).otherwise(
                F.array().cast("array<int>")
            ),
        )
    )
    return (
        per_client.select(
            "client_id",
            raw_values.cast("bigint").alias("raw_values"),
            F.size(repaired).cast("bigint").alias("repaired_values"),
            "has_zero",
            "first_month",
        )
        .where((F.col("raw_values") > 1) | (F.col("repaired_values") > 1))
    )


def totals_by_direction(silver: DataFrame) -> DataFrame:
    """Approved money in and out of silver, for money-conservation checks."""
    return silver.where(F.col("is_approved")).agg(
        F.sum(F.when(F.col("direction") == "IN", F.col("total_value"))).alias("approved_in"),
        F.sum(F.when(F.col("direction") == "OUT", F.col("total_value"))).alias("approved_out"),
    )
