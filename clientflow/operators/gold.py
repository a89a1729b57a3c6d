"""Silver to gold: one row per client and month with approved money and activity.

Banking and non-banking money are not aggregated apart and joined: both come
from one conditional aggregate over approved rows, grouped once on
(client, month) with map-side partial aggregation, which also absorbs a client
holding a large share of all rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clientflow.operators.numbering import number_rows
from clientflow.rules import DEFAULT_RULES, ProductRules
from clientflow.schemas import GOLD_COLUMNS, GOLD_KEY, MONEY


def _money_sum(condition: Column) -> Column:
    """Exact sum of total_value where condition holds, 0 when none, as decimal(18,2)."""
    return F.coalesce(F.sum(F.when(condition, F.col("total_value"))), F.lit(0)).cast(MONEY)


def classify_tpv(silver: DataFrame, rules: ProductRules = DEFAULT_RULES) -> DataFrame:
    """Add ``tpv_class``: 'banking', 'other' (approved) or null (declined)."""
    banking = rules.in_banking_list(F.col("product_type"))
    return silver.withColumn(
        "tpv_class",
        F.when(F.col("is_approved"), F.when(banking, F.lit("banking")).otherwise(F.lit("other"))),
    )


def client_month_totals(silver: DataFrame, rules: ProductRules = DEFAULT_RULES) -> DataFrame:
    """All per-client-month measures of approved rows in one aggregate.

    Columns: key, banking registration/totals/activity, other registration/totals,
    ``banking_rows`` and ``other_rows``. Declined rows are filtered before the shuffle.
    """
    approved = classify_tpv(silver.where(F.col("is_approved")), rules)
    is_bank = F.col("tpv_class") == "banking"
    is_other = F.col("tpv_class") == "other"
    d = F.col("direction")
    return approved.groupBy(*GOLD_KEY).agg(
        F.count_if(is_bank).alias("banking_rows"),
        F.count_if(is_other).alias("other_rows"),
        F.min(F.when(is_bank, F.col("registration_month_date"))).alias("registration_banking"),
        F.min(F.col("registration_month_date")).alias("registration_any"),
        _money_sum(is_bank & (d == "IN")).alias("total_tpv_in_banking"),
        _money_sum(is_bank & (d == "OUT")).alias("total_tpv_out_banking"),
        _money_sum(is_other & (d == "IN")).alias("total_tpv_in_outros"),
        _money_sum(is_other & (d == "OUT")).alias("total_tpv_out_outros"),
        F.coalesce(F.max(is_bank & F.col("is_activity_transaction_banking")), F.lit(False)).alias(
            "is_active_banking"
        ),
    )


def build_gold(
    silver: DataFrame,
    rules: ProductRules = DEFAULT_RULES,
    keep_other_only: bool = False,
) -> DataFrame:
    """Gold rows: client-months with a banking row, or with any approved row when
    ``keep_other_only`` (such rows are inactive, registration from their own rows)."""
    return gold_from_totals(client_month_totals(silver, rules), keep_other_only)


def active_banking_rows(silver: DataFrame, rules: ProductRules = DEFAULT_RULES) -> DataFrame:
    """Client and month of each row that makes its client-month active in gold."""
    return silver.where(
        F.col("is_approved") & F.col("is_activity_transaction_banking") & rules.in_banking_list(F.col("product_type"))
    ).select(*GOLD_KEY)


def kept_in_gold() -> Column:
    """Over client-month totals: the client-month has a banking row, so gold keeps it."""
    return F.col("banking_rows") > 0


def dropped_from_gold() -> Column:
    """Over client-month totals: approved non-banking rows but no banking row."""
    return (F.col("banking_rows") == 0) & (F.col("other_rows") > 0)


def gold_from_totals(totals: DataFrame, keep_other_only: bool = False) -> DataFrame:
    """Gold rows from the per-client-month measures of :func:`client_month_totals`."""
    has_banking = kept_in_gold()
    if keep_other_only:
        totals = totals.where(has_banking | (F.col("other_rows") > 0))
        registration = F.when(has_banking, F.col("registration_banking")).otherwise(
            F.col("registration_any")
        )
    else:
        totals = totals.where(has_banking)
        registration = F.col("registration_banking")
    return totals.withColumn("registration_month_date", registration).select(*GOLD_COLUMNS)


def tpv_banking(silver: DataFrame, rules: ProductRules = DEFAULT_RULES) -> DataFrame:
    """Banking side alone: client-months with a banking row."""
    return build_gold(silver, rules).select(
        *GOLD_KEY,
        "registration_month_date",
        "total_tpv_in_banking",
        "total_tpv_out_banking",
        "is_active_banking",
    )


def tpv_other(silver: DataFrame, rules: ProductRules = DEFAULT_RULES) -> DataFrame:
    """Non-banking side alone: client-months with an approved non-banking row."""
    return (
        client_month_totals(silver, rules)
        .where(F.col("other_rows") > 0)
        .select(*GOLD_KEY, "total_tpv_in_outros", "total_tpv_out_outros")
    )


def dropped_client_months(silver: DataFrame, rules: ProductRules = DEFAULT_RULES) -> DataFrame:
    """Client-months gold drops: approved non-banking rows but no banking row."""
    return dropped_from_totals(client_month_totals(silver, rules))


def dropped_from_totals(totals: DataFrame) -> DataFrame:
    """Dropped client-months from the measures of :func:`client_month_totals`."""
    return (
        totals.where(dropped_from_gold())
        .select(
            *GOLD_KEY,
            F.col("total_tpv_in_outros").alias("lost_in"),
            F.col("total_tpv_out_outros").alias("lost_out"),
            F.col("other_rows").alias("rows"),
        )
    )


def tpv_by_month(gold: DataFrame) -> DataFrame:
    """Monthly money report over gold."""
    wide = "decimal(38,2)"
    return (
        gold.groupBy("month_date_transaction")
        .agg(
            F.count(F.lit(1)).alias("client_months"),
            F.count_if(F.col("is_active_banking")).alias("active_clients"),
            F.sum("total_tpv_in_banking").cast(wide).alias("in_banking"),
            F.sum("total_tpv_out_banking").cast(wide).alias("out_banking"),
            F.sum("total_tpv_in_outros").cast(wide).alias("in_outros"),
            F.sum("total_tpv_out_outros").cast(wide).alias("out_outros"),
        )
        .orderBy("month_date_transaction")
    )


def tpv_concentration(gold: DataFrame, parts: int = 10) -> DataFrame:
    """Banking money per month and decile of clients, those with the most money first.

    Clients of a month are ranked by the money they moved in and out, equal
    money by client. The client at rank r of N is in decile 1 plus the whole
    part of 10 (r - 1) / N, so a month with few clients lacks some deciles.
    ``share`` is null when the month moved no money. ``parts`` sets another
    number of groups.

    A month can hold most of gold, so it is not ranked in a window of its own:
    one sort over all months spreads it over tasks, rows are numbered from the
    stored result, and a month's first number gives the ranks within it.
    """
    wide = "decimal(38,2)"
    month = "month_date_transaction"
    money = F.col("total_tpv_in_banking") + F.col("total_tpv_out_banking")
    ordered = gold.select(month, "client_id", money.cast(wide).alias("money")).orderBy(month, F.desc("money"), "client_id")
    numbered = number_rows(ordered.checkpoint(), "place")
    months = numbered.groupBy(month).agg(
        F.min("place").alias("first"), F.count(F.lit(1)).alias("all_clients"), F.sum("money").alias("all_money")
    )
    decile = F.expr(f"cast({parts} * (place - first) div all_clients + 1 as int)")
    return (
        numbered.join(F.broadcast(months), month)  # one row a month
        .groupBy(month, decile.alias("decile"))
        .agg(
            F.count(F.lit(1)).alias("clients"),
            F.sum("money").cast(wide).alias("money"),
            F.min("money").alias("smallest_money"),
            F.first("all_money").cast("double").alias("all_money"),
        )
        .withColumn("share", F.when(F.col("all_money") != 0, F.col("money").cast("double") / F.col("all_money")))
        .drop("all_money")
        .orderBy(month, "decile")
    )


def money_conservation(silver: DataFrame, rules: ProductRules = DEFAULT_RULES) -> DataFrame:
    """Per month and direction, approved silver money against where gold puts it.

    The money of each approved silver row reaches exactly one place: a gold
    banking total, a gold non-banking total, or a client-month that gold
    drops (approved non-banking rows but no banking row). A direction other
    than IN or OUT reaches none. ``gap`` is the silver money not found in any
    of them, and ``balanced`` is true when it is zero; a sound load balances
    on every row.

    The gold and dropped sides come from one pass over the (client, month)
    totals that gold is built from, split by the same predicates as the gold
    and dropped jobs. Each side is reduced to a few rows per month by partial
    aggregation before its shuffle, and the sides meet in a union and one
    final aggregate, not a join.
    """
    wide = "decimal(38,2)"
    month = "month_date_transaction"
    silver_side = (
        silver.where(F.col("is_approved"))
        .groupBy(month, "direction")
        .agg(F.sum("total_value").alias("silver_money"))
    )
    kept, dropped = kept_in_gold(), dropped_from_gold()
    gold_sides = (
        client_month_totals(silver, rules)
        .groupBy(month)
        .agg(
            F.sum(F.when(kept, F.col("total_tpv_in_banking"))).alias("in_banking"),
            F.sum(F.when(kept, F.col("total_tpv_in_outros"))).alias("in_other"),
            F.sum(F.when(dropped, F.col("total_tpv_in_outros"))).alias("lost_in"),
            F.sum(F.when(kept, F.col("total_tpv_out_banking"))).alias("out_banking"),
            F.sum(F.when(kept, F.col("total_tpv_out_outros"))).alias("out_other"),
            F.sum(F.when(dropped, F.col("total_tpv_out_outros"))).alias("lost_out"),
        )
        .selectExpr(
            month,
            "stack(2, 'IN', in_banking, in_other, lost_in, 'OUT', out_banking, out_other, lost_out)"
            " as (direction, gold_banking, gold_other, dropped_other)",
        )
    )
    measures = ["silver_money", "gold_banking", "gold_other", "dropped_other"]
    sides = silver_side.unionByName(gold_sides, allowMissingColumns=True)
    merged = sides.groupBy(month, "direction").agg(
        *[F.coalesce(F.sum(m), F.lit(0)).cast(wide).alias(m) for m in measures]
    )
    gap = (
        F.col("silver_money") - F.col("gold_banking") - F.col("gold_other") - F.col("dropped_other")
    ).cast(wide)
    return (
        merged.withColumn("gap", gap)
        .withColumn("balanced", F.col("gap") == 0)
        .orderBy(month, "direction")
    )
