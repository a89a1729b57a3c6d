"""Gold to lifecycle reports: history windows, class flags, counts and matrix.

History needs every gold row of a client, inactive ones included, so nothing is
filtered before the windows. Gold holds at most one row per client and month,
so a client's partition is small whatever the client's transaction volume, and
all windows share one exchange on ``client_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clientflow.schemas import GOLD_KEY

CLIENT = "client_id"
MONTH = "month_date_transaction"

# Matrix row labels, in report order, with the summary column each one shows.
CATEGORIES = [
    ("Novos clientes", "clientes_novos"),
    ("Recorrentes", "clientes_recorrentes"),
    ("Ativados", "clientes_ativados"),
    ("Reativados", "clientes_reativados"),
    ("Total - Clientes ativos em Banking", "total_clientes_ativos_mes"),
]
DEFAULT_MONTHS = (1, 2, 3)
ADJACENCIES = ("row", "calendar")


def collapse_copies(gold: DataFrame) -> DataFrame:
    """Keep one of each group of whole-row copies of a supplied gold table.

    Copies are first collapsed inside each input task (a partial aggregate
    before the exchange), so even a group of copies holding a large share of
    the table reaches the shuffle as at most one row per task. The history
    windows that follow shuffle the collapsed rows again by ``client_id``;
    that second exchange moves at most one row per distinct gold row.
    """
    return gold.dropDuplicates()


def _active() -> Column:
    """Active means is_active_banking is true; null counts as not active."""
    return F.coalesce(F.col("is_active_banking"), F.lit(False))


def with_history(gold: DataFrame, check_key: bool = False) -> DataFrame:
    """Add previous_month, active_first_month, active_before_current, identify_period.

    ``previous_month`` is the stored activity of the client's previous row by
    month, whatever the gap. ``check_key`` fails the job when a client and month
    repeat, reusing the same exchange as the history windows.
    """
    by_month = Window.partitionBy(CLIENT).orderBy(MONTH)
    whole = Window.partitionBy(CLIENT)
    earlier = by_month.rowsBetween(Window.unboundedPreceding, -1)
    active = _active()
    out = gold.select(
        *gold.columns,
        F.lag("is_active_banking").over(by_month).alias("previous_month"),
        F.lag(MONTH).over(by_month).alias("previous_row_month"),
        F.min(F.when(active, F.col(MONTH))).over(whole).alias("active_first_month"),
        F.sum(F.when(active, F.lit(1)).otherwise(F.lit(0)))
        .over(earlier)
        .cast("bigint")
        .alias("active_before_current"),
        F.when(active & (F.col("registration_month_date") == F.col(MONTH)), F.lit("New"))
        .otherwise(F.lit("Old"))
        .alias("identify_period"),
    )
    if check_key:
        # Rows sorted by month within a client: a repeated key sits next to its twin.
        repeated = F.lag(MONTH).over(by_month) == F.col(MONTH)
        guard = F.when(repeated, F.raise_error(F.lit("gold key (client_id, month) repeats"))).otherwise(
            F.lit(True)
        )
        out = out.withColumn("_key_ok", guard).where(F.col("_key_ok")).drop("_key_ok")
    return out


def with_classes(history: DataFrame, adjacency: str = "row") -> DataFrame:
    """Add is_new, is_recurring, is_activated, is_reactivated as independent flags.

    ``adjacency="row"`` treats the previous gold row as the previous month;
    ``"calendar"`` counts it only when it is for month minus one.
    """
    if adjacency not in ADJACENCIES:
        raise ValueError(f"adjacency must be one of {ADJACENCIES}")
    active = _active()
    prev_true = F.col("previous_month").eqNullSafe(True)
    if adjacency == "calendar":
        prev_true = prev_true & (F.col("previous_row_month") == F.col(MONTH) - 1)
    reg = F.col("registration_month_date")
    month = F.col(MONTH)
    return history.select(
        *history.columns,
        (active & (F.col("identify_period") == "New")).alias("is_new"),
        (active & prev_true).alias("is_recurring"),
        (active & (reg < month) & (month == F.col("active_first_month")))
        .eqNullSafe(True)
        .alias("is_activated"),
        (active & ~prev_true & (F.col("active_before_current") >= 1)).eqNullSafe(True).alias(
            "is_reactivated"
        ),
    )


def _class_counts() -> list[Column]:
    # Gold is unique on (client, month), so a conditional row count is the
    # distinct client count without an extra Expand and exchange.
    return [
        F.count_if(F.col("is_new")).alias("clientes_novos"),
        F.count_if(F.col("is_recurring")).alias("clientes_recorrentes"),
        F.count_if(F.col("is_activated")).alias("clientes_ativados"),
        F.count_if(F.col("is_reactivated")).alias("clientes_reativados"),
        F.count_if(_active()).alias("total_clientes_ativos_mes"),
    ]


def lifecycle_summary(gold: DataFrame, adjacency: str = "row", check_key: bool = False) -> DataFrame:
    """One row per month present in gold with the five lifecycle counts."""
    classes = with_classes(with_history(gold, check_key), adjacency)
    return classes.groupBy(MONTH).agg(*_class_counts()).orderBy(MONTH)


def lifecycle_matrix(
    gold: DataFrame,
    months: tuple[int, ...] = DEFAULT_MONTHS,
    adjacency: str = "row",
    check_key: bool = False,
) -> DataFrame:
    """Five labelled category rows by ``mes_<m>`` columns for the given months.

    Counts come from the full history; months outside ``months`` feed the
    windows but get no column. One global aggregate yields exactly one row even
    on empty gold, so every category and month is present, 0 when empty.
    """
    classes = with_classes(with_history(gold, check_key), adjacency)
    flags = {
        "clientes_novos": F.col("is_new"),
        "clientes_recorrentes": F.col("is_recurring"),
        "clientes_ativados": F.col("is_activated"),
        "clientes_reativados": F.col("is_reactivated"),
        "total_clientes_ativos_mes": _active(),
    }
    aggs = [
        F.count_if(flags[measure] & (F.col(MONTH) == m)).alias(f"{measure}__{m}")
        for _, measure in CATEGORIES
        for m in months
    ]
    wide = classes.agg(*aggs)
    stack_args = ", ".join(
        f"{i}, '{label}', " + ", ".join(f"`{measure}__{m}`" for m in months)
        for i, (label, measure) in enumerate(CATEGORIES)
    )
    names = ", ".join(f"mes_{m}" for m in months)
    return (
        wide.selectExpr(f"stack({len(CATEGORIES)}, {stack_args}) as (_order, categoria, {names})")
        .coalesce(1)
        .sortWithinPartitions("_order")
        .drop("_order")
    )


def monthly_active_clients(gold: DataFrame, distinct: bool = True) -> DataFrame:
    """Distinct clients active in banking per month; months with none have no row."""
    count = F.count_distinct(CLIENT) if distinct else F.count(F.lit(1))
    return (
        gold.where(F.col("is_active_banking"))
        .groupBy(MONTH)
        .agg(count.alias("clientes_ativos_mes"))
        .orderBy(MONTH)
    )


def approx_monthly_active_clients(active: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of monthly active clients, for dashboards.

    ``active`` has client and month of every active row, repeats allowed, so
    no gold table is needed.
    """
    return (
        active.groupBy(MONTH)
        .agg(F.approx_count_distinct(CLIENT, rsd).cast("double").alias("approx_active_clients"))
        .orderBy(MONTH)
    )


def adjacency_comparison(gold: DataFrame) -> DataFrame:
    """Recurring and reactivated counts by previous row and by calendar month."""
    history = with_history(gold)
    row = with_classes(history, "row")
    prev_true = F.col("previous_month").eqNullSafe(True)
    cal_prev = prev_true & (F.col("previous_row_month") == F.col(MONTH) - 1)
    active = _active()
    earlier_active = F.col("active_before_current") >= 1
    return (
        row.groupBy(MONTH)
        .agg(
            F.count_if(F.col("is_recurring")).alias("recurring_by_row"),
            F.count_if(F.col("is_reactivated")).alias("reactivated_by_row"),
            F.count_if(active & cal_prev).alias("recurring_by_calendar"),
            F.count_if((active & ~cal_prev & earlier_active).eqNullSafe(True)).alias(
                "reactivated_by_calendar"
            ),
        )
        .orderBy(MONTH)
    )


def reconcile_metrics(gold: DataFrame) -> DataFrame:
    """Per month: lifecycle total, monthly active clients, class sum, unclassified, multi-class."""
    classes = with_classes(with_history(gold), "row")
    n_classes = sum(
        F.col(c).cast("int") for c in ("is_new", "is_recurring", "is_activated", "is_reactivated")
    )
    active = _active()
    summary = classes.groupBy(MONTH).agg(
        F.count_if(active).alias("total_clientes_ativos_mes"),
        F.count_distinct(F.when(F.col("is_active_banking"), F.col(CLIENT))).alias(
            "clientes_ativos_mes"
        ),
        F.sum(n_classes).cast("bigint").alias("class_sum"),
        F.count_if(active & (n_classes == 0)).alias("unclassified"),
        F.count_if(active & (n_classes >= 2)).alias("multi_class"),
    )
    return summary.orderBy(MONTH)
