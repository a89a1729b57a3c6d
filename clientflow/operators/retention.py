"""Gold to client reports beside the lifecycle counts: losses, cohorts, paths and money by class.

Each report reads gold once. Windows over a client see at most one row per
month; what leaves them is aggregated to a few rows per month before any grid
is built, so only those small tables meet in joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clientflow.operators.lifecycle import CATEGORIES, CLIENT, MONTH, with_classes, with_history
from clientflow.rules import DEFAULT_RULES, ProductRules, fold

WIDE_MONEY = "decimal(38,2)"

# Lifecycle class flags with their report labels, in report order; the last category is all active clients.
CLASS_LABELS = list(
    zip(("is_new", "is_recurring", "is_activated", "is_reactivated"), (label for label, _ in CATEGORIES), strict=False)
)
ALL_ACTIVE = CATEGORIES[-1][0]

# Gold totals and the names reports give their sums.
MONEY_SUMS = {
    "in_banking": "total_tpv_in_banking",
    "out_banking": "total_tpv_out_banking",
    "in_outros": "total_tpv_in_outros",
    "out_outros": "total_tpv_out_outros",
}


def _with_activity(gold: DataFrame) -> DataFrame:
    """Gold with ``active``: is_active_banking is true; null counts as not active."""
    return gold.withColumn("active", F.coalesce(F.col("is_active_banking"), F.lit(False)))


def client_churn(gold: DataFrame) -> DataFrame:
    """Per month, clients active in the month before, those lost since, and those of them who return later.

    A client is lost in a month when it was active the calendar month before
    and is not active now, whether its gold row is inactive or missing. An
    absence leaves no row to count, so each active row looks ahead to the
    client's next active month instead. Months after gold's latest one, and
    months whose preceding month has no active clients, have no row.
    """
    later = Window.partitionBy(CLIENT).orderBy(MONTH).rowsBetween(1, Window.unboundedFollowing)
    ahead = _with_activity(gold).select(
        MONTH, "active", F.min(F.when(F.col("active"), F.col(MONTH))).over(later).alias("next_active")
    )
    lost = F.col("active") & ~F.col("next_active").eqNullSafe(F.col(MONTH) + 1)
    months = ahead.groupBy(MONTH).agg(
        F.count_if("active").alias("base_clients"),
        F.count_if(lost).alias("lost_clients"),
        F.count_if(lost & F.col("next_active").isNotNull()).alias("returned_later"),
    )
    latest = F.max(MONTH).over(Window.partitionBy())  # one row a month: a window over all of them is small
    return (
        months.withColumn("latest", latest)
        .where((F.col(MONTH) < F.col("latest")) & (F.col("base_clients") > 0))
        .select(
            (F.col(MONTH) + 1).alias(MONTH),
            "base_clients",
            "lost_clients",
            "returned_later",
            (F.col("lost_clients") / F.col("base_clients")).alias("churn_rate"),
        )
        .orderBy(MONTH)
    )


def cohort_retention(gold: DataFrame) -> DataFrame:
    """Clients by first active month, and how many of them are active in each later month of gold.

    Every cohort has a row for every month of gold from its own on, zeros
    included. The counts by cohort and month are stored first: the grid is
    made from them, not from gold again.
    """
    cohort = F.min(F.when(F.col("active"), F.col(MONTH))).over(Window.partitionBy(CLIENT))
    counts = (
        _with_activity(gold)
        .select(MONTH, "active", cohort.alias("cohort_month"))
        .groupBy("cohort_month", MONTH)
        .agg(F.count_if("active").alias("active_clients"))
        .checkpoint()
    )
    cohorts = counts.where(F.col("cohort_month") == F.col(MONTH)).select(
        "cohort_month", F.col("active_clients").alias("cohort_clients")
    )
    months = counts.select(MONTH).distinct()
    # One row a month on either side, whatever the number of clients.
    grid = cohorts.join(F.broadcast(months), F.col(MONTH) >= F.col("cohort_month"))
    active = F.coalesce("active_clients", F.lit(0).cast("bigint"))
    return (
        grid.join(counts, ["cohort_month", MONTH], "left")
        .select(
            "cohort_month",
            MONTH,
            "cohort_clients",
            active.alias("active_clients"),
            (active / F.col("cohort_clients")).alias("retention"),
        )
        .orderBy("cohort_month", MONTH)
    )


def entry_product_retention(silver: DataFrame, rules: ProductRules = DEFAULT_RULES) -> DataFrame:
    """Banking products through which clients first became active, and how many were active a month later.

    A client's entry products are those of the rows that made it active in its
    first active month; a client with several counts under each, and under
    ``only_product_clients`` when it has one. Products differing in case or
    accents are one. What happened a month later is null for the latest month
    of gold.

    Silver shrinks to one row per client, month and banking product before its
    shuffle; the windows over a client see no more than those.
    """
    banking = silver.where(F.col("is_approved") & rules.in_banking_list(F.col("product_type")))
    used = banking.groupBy(CLIENT, MONTH, fold(F.col("product_type")).alias("product")).agg(
        F.max("is_activity_transaction_banking").alias("active")
    )
    own = Window.partitionBy(CLIENT)
    first = F.min(F.when(F.col("active"), F.col(MONTH))).over(own)
    began = used.withColumn("first", first).withColumn("entry", F.col("active") & (F.col(MONTH) == F.col("first")))
    known = began.select(
        MONTH,
        "product",
        "entry",
        F.count_if("entry").over(own).alias("entries"),
        F.max(F.col("active") & (F.col(MONTH) == F.col("first") + 1)).over(own).alias("stayed"),
    )
    counts = known.groupBy(MONTH, "product").agg(
        F.count_if("entry").alias("clients"),
        F.count_if(F.col("entry") & (F.col("entries") == 1)).alias("only_product_clients"),
        F.count_if(F.col("entry") & F.col("stayed")).alias("stayed"),
    )
    latest = F.max(MONTH).over(Window.partitionBy())  # a few rows a month
    stayed = F.when(F.col(MONTH) < F.col("latest"), F.col("stayed"))
    return (
        counts.withColumn("latest", latest)
        .where("clients > 0")
        .select(
            F.col(MONTH).alias("first_active_month"),
            "product",
            "clients",
            "only_product_clients",
            stayed.alias("active_next_month"),
            (stayed / F.col("clients")).alias("retention"),
        )
        .orderBy("first_active_month", "product")
    )


def client_lifecycle_path(gold: DataFrame, adjacency: str = "row") -> DataFrame:
    """One row per client: its first active month and its gold months in order, with their lifecycle classes.

    ``path`` has an entry for each gold row: the month, its activity and the
    labels of all classes it belongs to (an empty list when none). The history
    windows and this grouping share one exchange on the client.
    """
    classes = with_classes(with_history(gold), adjacency)
    labels = F.array_compact(F.array(*[F.when(F.col(flag), F.lit(label)) for flag, label in CLASS_LABELS]))
    entry = F.struct(MONTH, "is_active_banking", labels.alias("classes"))
    return classes.groupBy(CLIENT).agg(
        F.min("active_first_month").alias("first_active_month"),
        F.array_sort(F.collect_list(entry)).alias("path"),
    )


def tpv_by_lifecycle_class(gold: DataFrame, adjacency: str = "row") -> DataFrame:
    """Clients and gold money per month and lifecycle category, zeros included.

    Classes overlap: a gold row counts in full under each of its classes and
    under all active clients. All categories are conditional sums of one
    aggregate per month, unfolded to rows afterwards, so no gold row is copied.
    """
    classes = with_classes(with_history(gold), adjacency)
    flags = [F.col(flag) for flag, _ in CLASS_LABELS] + [F.coalesce(F.col("is_active_banking"), F.lit(False))]
    labels = [label for _, label in CLASS_LABELS] + [ALL_ACTIVE]

    def money(flag, total):
        return F.coalesce(F.sum(F.when(flag, F.col(total))), F.lit(0)).cast(WIDE_MONEY)

    rows = [
        F.struct(
            F.lit(label).alias("categoria"),
            F.count_if(flag).alias("clients"),
            *[money(flag, total).alias(name) for name, total in MONEY_SUMS.items()],
        )
        for label, flag in zip(labels, flags, strict=True)
    ]
    return classes.groupBy(MONTH).agg(F.array(*rows).alias("rows")).select(MONTH, F.inline("rows")).orderBy(MONTH)
