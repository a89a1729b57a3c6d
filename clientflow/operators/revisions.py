"""How far back each month of arrivals reaches into gold, and what gold showed at each close.

Gold holds one row per client and transaction month, summed over every
approved row whenever it arrived. A row that arrives in a later calendar
month than its transaction month rewrites an older gold row, so an
incremental rebuild that recomputes only recent months would miss it. This
report measures, per month of arrival, which transaction months were
changed and how far back they lie, which sizes the rebuild window. A second
report gives the published figures as they stood at each month-end close, and
a feed gives the gold rows that each close added or changed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clientflow.rules import DEFAULT_RULES, ProductRules
from clientflow.schemas import GOLD_COLUMNS, GOLD_KEY, MONEY

WIDE_MONEY = "decimal(38,2)"


def _utc_wall(time: str) -> Column:
    """An instant shifted so that the session time zone shows UTC wall-clock time."""
    return F.to_utc_timestamp(F.col(time), F.current_timezone())


def monthly_close_history(typed: DataFrame, rules: ProductRules = DEFAULT_RULES) -> DataFrame:
    """Active clients and banking money per transaction month, as gold showed them at each month-end close.

    ``typed`` is the output of :func:`clientflow.operators.silver.type_rows`
    (it keeps ``received_at``). A close is a calendar month (UTC) in which any
    row arrived. Gold as of a close knows the rows received in that month or
    earlier; the result has a row for each close and each transaction month
    with a banking row known by then, also when nothing new arrived for it.
    Rows without an arrival time belong to no close.

    Gold is not rebuilt for each close. Money adds up over arrivals, and a
    client-month turns active once and stays so; what each arrival month adds
    is therefore enough. Rows shrink to one per client, month and arrival month
    before the first shuffle, then to one per month and arrival month, and only
    those few rows are summed up over the closes.
    """
    key = ["client_id", "month_date_transaction"]
    close = F.date_format(_utc_wall("received_at"), "yyyy-MM")
    d = F.col("direction_v")
    banking = typed.where(
        F.col("reason").isNull() & F.col("is_approved_v") & rules.in_banking_list(F.col("product_v"))
    ).select(
        F.col("client_id_v").alias("client_id"),
        F.col("month_v").alias("month_date_transaction"),
        close.alias("arrival_month"),
        F.col("flag_v").alias("active"),
        F.when(d == "IN", F.col("total_value_v")).alias("value_in"),
        F.when(d == "OUT", F.col("total_value_v")).alias("value_out"),
    )
    arrivals = banking.groupBy(*key, "arrival_month").agg(
        F.max("active").alias("active"), F.sum("value_in").alias("value_in"), F.sum("value_out").alias("value_out")
    )
    before = Window.partitionBy(*key).orderBy("arrival_month").rowsBetween(Window.unboundedPreceding, -1)
    known = F.coalesce(F.max("active").over(before), F.lit(False))
    added = (
        arrivals.withColumn("turned_active", F.col("active") & ~known)
        .groupBy("arrival_month", "month_date_transaction")
        .agg(
            F.count_if("turned_active").alias("active_clients"),
            F.sum("value_in").alias("value_in"),
            F.sum("value_out").alias("value_out"),
        )
    )
    closes = typed.select(close.alias("close_month")).where("close_month IS NOT NULL").distinct()
    # One row per calendar month: small however much arrived.
    return (
        added.join(F.broadcast(closes), F.col("arrival_month") <= F.col("close_month"))
        .groupBy("close_month", "month_date_transaction")
        .agg(
            F.sum("active_clients").alias("active_clients"),
            F.coalesce(F.sum("value_in"), F.lit(0)).cast(WIDE_MONEY).alias("in_banking"),
            F.coalesce(F.sum("value_out"), F.lit(0)).cast(WIDE_MONEY).alias("out_banking"),
        )
        .orderBy("close_month", "month_date_transaction")
    )


def gold_change_feed(typed: DataFrame, rules: ProductRules = DEFAULT_RULES) -> DataFrame:
    """Gold rows that are new or changed at each month-end close, with their values as of that close.

    ``typed`` is the output of :func:`clientflow.operators.silver.type_rows`
    (it keeps ``received_at``). Closes are those of
    :func:`monthly_close_history`. ``change`` is ``insert`` for a client-month's
    first row and ``update`` for later ones; a close that leaves a gold row as
    it was has no row for it.

    Gold is not rebuilt for each close. Rows shrink to one per client, month
    and arrival month, and running totals over the arrivals give each gold row
    as it stood. One value can change without own arrivals: the registration of
    rows delivered without one is the client's first month, which an earlier
    month arriving late moves. Such client-months get a row without money for
    each of those arrivals.
    """
    d, reg, value = F.col("direction_v"), F.col("registration_v"), F.col("total_value_v")
    banking = F.col("is_approved_v") & rules.in_banking_list(F.col("product_v"))
    other = F.col("is_approved_v") & ~rules.in_banking_list(F.col("product_v"))
    money = {
        "total_tpv_in_banking": banking & (d == "IN"),
        "total_tpv_out_banking": banking & (d == "OUT"),
        "total_tpv_in_outros": other & (d == "IN"),
        "total_tpv_out_outros": other & (d == "OUT"),
    }
    arrived = (
        typed.where(F.col("reason").isNull() & F.col("received_at").isNotNull())
        .groupBy(
            F.col("client_id_v").alias("client_id"),
            F.col("month_v").alias("month_date_transaction"),
            F.date_format(_utc_wall("received_at"), "yyyy-MM").alias("close_month"),
        )
        .agg(
            F.max(banking).alias("banking"),
            F.max(banking & (reg == 0)).alias("unregistered"),
            F.min(F.when(banking & (reg != 0), reg)).alias("registered"),
            F.max(banking & F.col("flag_v")).alias("active"),
            *[F.sum(F.when(condition, value)).alias(name) for name, condition in money.items()],
        )
        .checkpoint()
    )
    client = Window.partitionBy("client_id").orderBy("close_month")
    first = F.min("month_date_transaction").over(client.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    # At most one row per client and month on either side.
    moved = (
        arrived.select("client_id", "close_month", first.alias("first"))
        .groupBy("client_id", "first")
        .agg(F.min("close_month").alias("close_month"))
    )
    waiting = arrived.where("unregistered").groupBy(*GOLD_KEY).agg(F.min("close_month").alias("since"))
    touched = waiting.join(moved, "client_id").where(F.col("close_month") > F.col("since")).select(*GOLD_KEY, "close_month")
    merged = (
        arrived.unionByName(touched, allowMissingColumns=True)
        .groupBy(*GOLD_KEY, "close_month")
        .agg(
            *[F.max(c).alias(c) for c in ("banking", "unregistered", "active")],
            F.min("registered").alias("registered"),
            *[F.sum(c).alias(c) for c in money],
        )
        .withColumn("first", first)
    )
    row = Window.partitionBy(*GOLD_KEY).orderBy("close_month")
    so_far = row.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    registration = F.least(F.min("registered").over(so_far), F.when(F.max("unregistered").over(so_far), F.col("first")))
    gold = merged.select(
        "close_month",
        *GOLD_KEY,
        registration.alias("registration_month_date"),
        *[F.coalesce(F.sum(c).over(so_far), F.lit(0)).cast(MONEY).alias(c) for c in money],
        F.coalesce(F.max("active").over(so_far), F.lit(False)).alias("is_active_banking"),
        F.max("banking").over(so_far).alias("kept"),
    ).where("kept")
    values = F.struct(*GOLD_COLUMNS[2:])
    before = F.lag(values).over(row)
    return (
        gold.withColumn("before", before)
        .where(~F.col("before").eqNullSafe(values))
        .select("close_month", F.when(F.col("before").isNull(), "insert").otherwise("update").alias("change"), *GOLD_COLUMNS)
    )


def late_revision_window(
    typed: DataFrame,
    rules: ProductRules = DEFAULT_RULES,
    first_month: tuple[int, int] = (2026, 1),
) -> DataFrame:
    """Per arrival month (UTC) and transaction month: gold rows changed and how far back.

    ``typed`` is the output of :func:`clientflow.operators.silver.type_rows`
    (it keeps ``received_at``). A gold row (client, month) changes in an
    arrival month when an approved valid row of that client-month arrives
    then and gold keeps the client-month, that is, the client-month has a
    banking row among all its arrivals. Approved rows of client-months that
    gold drops change nothing and are not counted. Rows without an arrival
    time form their own group with a null arrival month.

    Transaction months are ordinals; ``first_month`` is the year and calendar
    month that ordinal 1 stands for.

    Columns: ``arrival_month`` (yyyy-MM), ``month_date_transaction``,
    ``months_back`` (calendar months from the transaction month to the
    arrival month), ``gold_rows_changed``, ``approved_rows``, ``tpv_in`` and
    ``tpv_out`` (the IN and OUT money that arrived, as gold sums it),
    ``reach_months`` (the largest ``months_back`` of the arrival month) and
    ``oldest_month``. Recomputing ``reach_months`` months before the arrival
    month rebuilds every gold row the arrivals changed.

    Not counted: a late row whose month is earlier than its client's first
    month so far also moves the repaired registration of the client's rows
    registered as 0, in whatever months they lie.

    Plan: rows are reduced to one per (client, month, arrival month) by
    partial aggregation before the first shuffle, so a client holding a third
    of all rows becomes a handful of rows per task; whether gold keeps a
    client-month is a window over its few arrival rows; the result is then
    grouped on (arrival month, month), again partially before its shuffle.
    """
    month = F.col("month_v")
    utc_wall = _utc_wall("received_at")
    d = F.col("direction_v")
    approved = typed.where(F.col("reason").isNull() & F.col("is_approved_v")).select(
        F.col("client_id_v").alias("client_id"),
        month.alias("month_date_transaction"),
        F.date_format(utc_wall, "yyyy-MM").alias("arrival_month"),
        (F.year(utc_wall) * 12 + F.month(utc_wall)).alias("arrival_index"),
        rules.in_banking_list(F.col("product_v")).alias("banking"),
        F.when(d == "IN", F.col("total_value_v")).alias("value_in"),
        F.when(d == "OUT", F.col("total_value_v")).alias("value_out"),
    )
    key = ["client_id", "month_date_transaction"]
    arrivals = approved.groupBy(*key, "arrival_month", "arrival_index").agg(
        F.count(F.lit(1)).alias("approved_rows"),
        F.max("banking").alias("has_banking"),
        F.sum("value_in").alias("value_in"),
        F.sum("value_out").alias("value_out"),
    )
    in_gold = F.max("has_banking").over(Window.partitionBy(*key))
    kept = arrivals.withColumn("in_gold", in_gold).where("in_gold")
    month_index = F.col("month_date_transaction") + (first_month[0] * 12 + first_month[1] - 1)
    changed = (
        kept.groupBy("arrival_month", "arrival_index", "month_date_transaction")
        .agg(
            F.count(F.lit(1)).alias("gold_rows_changed"),
            F.sum("approved_rows").alias("approved_rows"),
            F.coalesce(F.sum("value_in"), F.lit(0)).cast(WIDE_MONEY).alias("tpv_in"),
            F.coalesce(F.sum("value_out"), F.lit(0)).cast(WIDE_MONEY).alias("tpv_out"),
        )
        .withColumn("months_back", (F.col("arrival_index") - month_index).cast("int"))
    )
    per_arrival = Window.partitionBy("arrival_month")
    return (
        changed.select(
            "arrival_month",
            "month_date_transaction",
            "months_back",
            "gold_rows_changed",
            "approved_rows",
            "tpv_in",
            "tpv_out",
            F.max("months_back").over(per_arrival).alias("reach_months"),
            F.min("month_date_transaction").over(per_arrival).alias("oldest_month"),
        )
        .orderBy("arrival_month", "month_date_transaction")
    )
