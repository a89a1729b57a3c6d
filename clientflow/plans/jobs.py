"""Runnable jobs: each takes a Spark session and the folder holding the tables.

Every job reads whole tables from ``source_dir`` (``txn_raw``,
``txn_csv_lines`` or ``gold_supplied``, one Parquet file or folder each) and
returns a DataFrame. Jobs that own layers write them under the shared folder
named by ``spark.checkpoint.dir``, one sub-folder per job, replacing what an
earlier run left there.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientflow.operators import gold as gold_ops
from clientflow.operators import lifecycle, quality, retention, revisions
from clientflow.operators.forecast import client_activity_forecast as forecast_activity
from clientflow.operators.numbering import number_rows, with_surrogate_id
from clientflow.operators.silver import (
    backfill_registration as backfill_rows,
    build_quarantine,
    first_month_per_client as first_months,
    repair_registration,
    type_rows,
    valid_rows,
)
from clientflow.plans.pipeline import (
    LayerPaths,
    declare_layers,
    ingest_csv_lines,
    refill_layers,
    run_csv_lifecycle_matrix,
    run_layers,
    run_lifecycle_matrix,
    stage_typed,
    write_gold,
    write_silver,
)
from clientflow.schemas import GOLD, RAW_COLUMNS, SILVER_COLUMNS
from clientflow.sources.catalog import data_dictionary
from clientflow.sources.csv_files import export_csv, parse_csv_lines, read_csv_files
from clientflow.sources.delivery import deliver
from clientflow.sources.tables import layer_root, read_bronze, read_table, write_layer


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def raw(spark: SparkSession, source_dir: str) -> DataFrame:
    """The raw transaction rows (bronze layout), read with an all-text schema."""
    return read_bronze(spark, table_path(source_dir, "txn_raw"))


def csv_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    lines = spark.read.parquet(table_path(source_dir, "txn_csv_lines"))
    return lines.select("source_file", "line_no", "line")


def supplied_gold(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, table_path(source_dir, "gold_supplied"), GOLD)


def _paths(spark: SparkSession, job: str) -> LayerPaths:
    return LayerPaths(layer_root(spark, job))


def _valid(spark: SparkSession, source_dir: str) -> DataFrame:
    return valid_rows(type_rows(raw(spark, source_dir)))


def _silver(spark: SparkSession, source_dir: str, job: str) -> DataFrame:
    """Silver rows for a report: raw rows typed once and stored, the rest in the plan."""
    folder = f"{_paths(spark, job).typed}_{uuid.uuid4().hex}"  # a call's rows stay readable while others run
    staged = stage_typed(spark, raw(spark, source_dir), folder)
    return repair_registration(valid_rows(staged)).select(*SILVER_COLUMNS)


def _gold(spark: SparkSession, source_dir: str, job: str) -> DataFrame:
    """Gold for a report, from the staged silver rows, without storing it."""
    return gold_ops.build_gold(_silver(spark, source_dir, job))


def _unrepaired_gold(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gold for reports that do not look at the registration month: nothing is repaired or stored."""
    return gold_ops.build_gold(_valid(spark, source_dir))


# Conversions and product rules -------------------------------------------


def amount_conversion(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct raw amount text with its money value or invalid."""
    return quality.amount_conversion(raw(spark, source_dir))


def boolean_conversion(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct raw flag text with the boolean it stands for."""
    return quality.boolean_conversion(raw(spark, source_dir))


def client_id_conversion(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct raw client number with its id or invalid."""
    return quality.client_id_conversion(raw(spark, source_dir))


def month_conversion(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct raw month text of both month columns with its integer or invalid."""
    return quality.month_conversion(raw(spark, source_dir))


def direction_normalization(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct raw direction with its stored form and whether it fits and counts."""
    return quality.direction_normalization(raw(spark, source_dir))


def product_fold(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct raw product with stored and folded forms and both banking tests."""
    return quality.product_fold(raw(spark, source_dir))


def distinct_raw_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw products once each, case- and accent-blind, sorted, to design product rules."""
    return quality.distinct_raw_products(raw(spark, source_dir))


def activity_flag(spark: SparkSession, source_dir: str) -> DataFrame:
    """Banking-activity decision of each valid raw row, from the untrimmed product."""
    typed = type_rows(raw(spark, source_dir))
    return (
        typed.where(F.col("reason").isNull())
        .select("source_file", "line_no", "product_type", F.col("flag_v").alias("is_activity_transaction_banking"))
        .dropDuplicates(["source_file", "line_no"])
    )


def tpv_row_class(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each valid raw row adds banking money, other money or neither."""
    valid = _valid(spark, source_dir)
    return (
        gold_ops.classify_tpv(valid)
        .select("source_file", "line_no", "tpv_class")
        .dropDuplicates(["source_file", "line_no"])
    )


# Silver ------------------------------------------------------------------


def silver_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and store silver (and its quarantine) from the raw rows; return stored silver."""
    return write_silver(spark, raw(spark, source_dir), _paths(spark, "silver_transactions"))


def silver_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw rows failing the silver rules, once per file line, with the first rule failed."""
    return build_quarantine(raw(spark, source_dir))


def column_constraints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rule-by-rule violation counts of the raw rows: the silver load gate."""
    return quality.column_constraints(raw(spark, source_dir))


def surrogate_id(spark: SparkSession, source_dir: str) -> DataFrame:
    """The unique positive id given to each silver row, with its file line."""
    valid = valid_rows(type_rows(with_surrogate_id(raw(spark, source_dir))))
    return valid.select("id", "source_file", "line_no")


def backfill_registration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Zero-registration rows with the first month they are repaired to."""
    return backfill_rows(_valid(spark, source_dir)).dropDuplicates(["source_file", "line_no"])


def first_month_per_client(spark: SparkSession, source_dir: str) -> DataFrame:
    """Earliest month of each client over its valid rows."""
    return first_months(_valid(spark, source_dir))


def registration_consistency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clients whose rows disagree on registration before or after the repair."""
    return quality.registration_consistency(_valid(spark, source_dir))


def silver_row_count(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.silver_row_count(_valid(spark, source_dir))


def count_by_flag(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.count_by_flag(_valid(spark, source_dir))


def distinct_directions(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.distinct_directions(_valid(spark, source_dir))


def product_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.product_profile(_valid(spark, source_dir))


def sorted_silver_review(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.sorted_silver_review(valid_rows(type_rows(with_surrogate_id(raw(spark, source_dir)))))


def number_activity_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flagged silver rows numbered 1..N, numbered from the stored silver table."""
    silver = write_silver(spark, raw(spark, source_dir), _paths(spark, "number_activity_rows"))
    flagged = silver.where(F.col("is_activity_transaction_banking"))
    return number_rows(flagged, "contagem_de_linha")


def insert_select(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver from the raw rows, then the re-sent CSV files appended to it; return all stored rows."""
    paths = _paths(spark, "insert_select")
    write_silver(spark, raw(spark, source_dir), paths)
    later = ingest_csv_lines(spark, csv_lines(spark, source_dir), paths)
    return write_silver(spark, later, paths, mode="append")


def create_layer_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Declare commented layer tables, fill them twice, and return their data dictionary."""
    paths = _paths(spark, "create_layer_table")
    tables = declare_layers(spark, "clientflow", paths.root)
    for _ in range(2):
        refill_layers(spark, raw(spark, source_dir), tables, paths)
    return data_dictionary(spark, tables)


# Gold --------------------------------------------------------------------


def gold_client_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and store silver then gold; return gold as stored."""
    return run_layers(spark, raw(spark, source_dir), _paths(spark, "gold_client_month"))


def gold_keep_other_only(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gold that also keeps client-months with only non-banking money, as inactive rows."""
    return gold_ops.build_gold(_silver(spark, source_dir, "gold_keep_other_only"), keep_other_only=True)


def tpv_banking(spark: SparkSession, source_dir: str) -> DataFrame:
    return gold_ops.tpv_banking(_silver(spark, source_dir, "tpv_banking"))


def tpv_other(spark: SparkSession, source_dir: str) -> DataFrame:
    return gold_ops.tpv_other(_valid(spark, source_dir))


def dropped_client_months(spark: SparkSession, source_dir: str) -> DataFrame:
    return gold_ops.dropped_client_months(_valid(spark, source_dir))


def money_conservation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load gate for gold: silver money per month and direction against gold and dropped money."""
    return gold_ops.money_conservation(_valid(spark, source_dir))


def tpv_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return gold_ops.tpv_by_month(_unrepaired_gold(spark, source_dir))


def tpv_concentration(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of each month's banking money the largest clients move, by decile."""
    return gold_ops.tpv_concentration(_unrepaired_gold(spark, source_dir))


def layer_rebuild(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the silver and gold builds twice over the same input; return the final gold."""
    paths = _paths(spark, "layer_rebuild")
    bronze = raw(spark, source_dir)
    run_layers(spark, bronze, paths)
    return run_layers(spark, bronze, paths)


# Reports over gold built from the raw rows --------------------------------


def monthly_active_clients(spark: SparkSession, source_dir: str) -> DataFrame:
    # Built gold has one row per client and month, so a row count is the distinct count.
    return lifecycle.monthly_active_clients(_unrepaired_gold(spark, source_dir), distinct=False)


def approx_monthly_active_clients(spark: SparkSession, source_dir: str) -> DataFrame:
    return lifecycle.approx_monthly_active_clients(gold_ops.active_banking_rows(_valid(spark, source_dir)))


def lifecycle_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return lifecycle.lifecycle_summary(_gold(spark, source_dir, "lifecycle_summary"))


def lifecycle_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flagship: raw rows to stored silver and gold to the lifecycle matrix."""
    return run_lifecycle_matrix(spark, raw(spark, source_dir), _paths(spark, "lifecycle_matrix"))


def lifecycle_matrix_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    return lifecycle.lifecycle_matrix(_gold(spark, source_dir, "lifecycle_matrix_calendar"), adjacency="calendar")


def lifecycle_matrix_all_months(spark: SparkSession, source_dir: str) -> DataFrame:
    return lifecycle.lifecycle_matrix(_gold(spark, source_dir, "lifecycle_matrix_all_months"), months=(1, 2, 3, 4, 5, 6))


def reconcile_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    return lifecycle.reconcile_metrics(_gold(spark, source_dir, "reconcile_metrics"))


def adjacency_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    return lifecycle.adjacency_comparison(_unrepaired_gold(spark, source_dir))


def client_churn(spark: SparkSession, source_dir: str) -> DataFrame:
    """Active clients lost each month, and how many of them return later."""
    return retention.client_churn(_unrepaired_gold(spark, source_dir))


def cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clients by first active month, followed over every later month."""
    return retention.cohort_retention(_unrepaired_gold(spark, source_dir))


def entry_product_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Banking products through which clients start, and how many of them stay."""
    return retention.entry_product_retention(_valid(spark, source_dir))


def client_activity_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each client's chance of being active next month, and the same for the latest month as a test."""
    return forecast_activity(_unrepaired_gold(spark, source_dir))


def client_lifecycle_path(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each client's months in order with their lifecycle classes."""
    return retention.client_lifecycle_path(_gold(spark, source_dir, "client_lifecycle_path"))


def tpv_by_lifecycle_class(spark: SparkSession, source_dir: str) -> DataFrame:
    """Money moved each month by new, recurring, activated, reactivated and all active clients."""
    return retention.tpv_by_lifecycle_class(_gold(spark, source_dir, "tpv_by_lifecycle_class"))


# Raw-layer operations -----------------------------------------------------


def monthly_close_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Active clients and banking money of each month as every month-end close showed them."""
    return revisions.monthly_close_history(type_rows(raw(spark, source_dir)))


def gold_change_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gold rows that each month-end close added or changed, stored by close so that one can be read alone."""
    feed = revisions.gold_change_feed(type_rows(raw(spark, source_dir)))
    path = f"{layer_root(spark, 'gold_change_feed')}/feed"
    write_layer(feed, path, ("close_month",))
    return read_table(spark, path, feed.schema)


def duplicate_rows_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.duplicate_rows_report(raw(spark, source_dir))


def arrival_lag_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.arrival_lag_profile(raw(spark, source_dir))


def late_revision_window(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per arrival month, the gold months its rows changed and how far back they reach."""
    return revisions.late_revision_window(type_rows(raw(spark, source_dir)))


def csv_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the raw layer as CSV files and return what reading them back gives."""
    columns = RAW_COLUMNS + ["source_file", "line_no"]
    path = f"{layer_root(spark, 'csv_export')}/txn_csv"
    export_csv(raw(spark, source_dir).select(*columns), path)
    return read_csv_files(spark, path, columns)


def delivery_package(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bronze, silver, gold and the lifecycle matrix delivered as CSV files, with their control totals."""
    paths = _paths(spark, "delivery_package")
    bronze = raw(spark, source_dir)
    silver = write_silver(spark, bronze, paths)
    gold = write_gold(spark, silver, paths)
    matrix = lifecycle.lifecycle_matrix(gold).checkpoint()  # stored before it is delivered, like the other tables
    tables = {"bronze": bronze.select(*RAW_COLUMNS), "silver": silver, "gold": gold, "matrix": matrix}
    return deliver(spark, tables, f"{paths.root}/delivery")


def bronze_csv_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load CSV lines into a stored bronze table; malformed lines are set aside."""
    return ingest_csv_lines(spark, csv_lines(spark, source_dir), _paths(spark, "bronze_csv_ingest"))


def csv_malformed_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """CSV lines that cannot be loaded into bronze, with the reason."""
    return parse_csv_lines(csv_lines(spark, source_dir))[1]


def csv_lifecycle_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """CSV lines through bronze, silver and gold (all stored) to the lifecycle matrix."""
    return run_csv_lifecycle_matrix(spark, csv_lines(spark, source_dir), _paths(spark, "csv_lifecycle_matrix"))


# Supplied gold ------------------------------------------------------------


def _supplied_history(spark: SparkSession, source_dir: str) -> DataFrame:
    gold = lifecycle.collapse_copies(supplied_gold(spark, source_dir))
    return lifecycle.with_history(gold, check_key=True)


def _supplied_classes(spark: SparkSession, source_dir: str, adjacency: str = "row") -> DataFrame:
    return lifecycle.with_classes(_supplied_history(spark, source_dir), adjacency)


def table_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """A supplied gold table exactly as stored."""
    return supplied_gold(spark, source_dir)


def gold_primary_key_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Client-months held by more than one row of a supplied gold table."""
    return quality.key_check(supplied_gold(spark, source_dir))


def client_month_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return _supplied_history(spark, source_dir).select(
        "client_id",
        "month_date_transaction",
        "registration_month_date",
        "is_active_banking",
        "previous_month",
        "active_first_month",
        "active_before_current",
        "identify_period",
    )


def previous_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    return _supplied_history(spark, source_dir).select("client_id", "month_date_transaction", "previous_month")


def first_active_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return _supplied_history(spark, source_dir).select(
        "client_id", "month_date_transaction", "active_first_month"
    )


def prior_active_months(spark: SparkSession, source_dir: str) -> DataFrame:
    return _supplied_history(spark, source_dir).select(
        "client_id", "month_date_transaction", "active_before_current"
    )


def new_old_label(spark: SparkSession, source_dir: str) -> DataFrame:
    return _supplied_history(spark, source_dir).select("client_id", "month_date_transaction", "identify_period")


def client_month_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    return _supplied_classes(spark, source_dir).select(
        "client_id", "month_date_transaction", "is_new", "is_recurring", "is_activated", "is_reactivated"
    )


def lifecycle_summary_supplied(spark: SparkSession, source_dir: str) -> DataFrame:
    gold = lifecycle.collapse_copies(supplied_gold(spark, source_dir))
    return lifecycle.lifecycle_summary(gold, check_key=True)


def _summary_column(spark: SparkSession, source_dir: str, column: str) -> DataFrame:
    return lifecycle_summary_supplied(spark, source_dir).select("month_date_transaction", column)


def new_clients(spark: SparkSession, source_dir: str) -> DataFrame:
    return _summary_column(spark, source_dir, "clientes_novos")


def recurring_clients(spark: SparkSession, source_dir: str) -> DataFrame:
    return _summary_column(spark, source_dir, "clientes_recorrentes")


def activated_clients(spark: SparkSession, source_dir: str) -> DataFrame:
    return _summary_column(spark, source_dir, "clientes_ativados")


def reactivated_clients(spark: SparkSession, source_dir: str) -> DataFrame:
    return _summary_column(spark, source_dir, "clientes_reativados")


def total_active_clients(spark: SparkSession, source_dir: str) -> DataFrame:
    return _summary_column(spark, source_dir, "total_clientes_ativos_mes")


def monthly_active_supplied(spark: SparkSession, source_dir: str) -> DataFrame:
    return lifecycle.monthly_active_clients(supplied_gold(spark, source_dir), distinct=True)


def lifecycle_matrix_supplied(spark: SparkSession, source_dir: str, strict: bool = False) -> DataFrame:
    """Lifecycle matrix of a supplied gold table, after its key check.

    ``strict`` refuses the run when any client-month repeats; otherwise whole
    copies are collapsed and a repeated key with differing content fails.
    """
    gold = supplied_gold(spark, source_dir)
    if strict and quality.key_check(gold).limit(1).count() > 0:
        raise ValueError("supplied gold repeats a (client_id, month) key")
    return lifecycle.lifecycle_matrix(lifecycle.collapse_copies(gold), check_key=True)


def lifecycle_matrix_supplied_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    gold = lifecycle.collapse_copies(supplied_gold(spark, source_dir))
    return lifecycle.lifecycle_matrix(gold, adjacency="calendar", check_key=True)
