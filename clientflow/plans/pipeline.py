"""The layer jobs: bronze to silver to gold to reports, with their writes.

Each build validates before it writes, replaces the layer it owns by default
(``mode="append"`` only on request) and returns the table read back from
storage, so later steps start from a short lineage that survives a lost
executor. Silver and gold are partitioned by month: monthly reports and
incremental rewrites touch only the months they need.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientflow.operators import gold as gold_ops
from clientflow.operators import lifecycle
from clientflow.operators import quality
from clientflow.operators.numbering import with_surrogate_id
from clientflow.operators.silver import quarantine_rows, repair_registration, type_rows, valid_rows
from clientflow.rules import DEFAULT_RULES, ProductRules
from clientflow.schemas import BRONZE_TEXT, GOLD, RAW_COLUMNS, SILVER, SILVER_COLUMNS, SILVER_COMMENT
from clientflow.sources.catalog import declare_table, refill_table
from clientflow.sources.csv_files import parse_csv_lines, read_csv_lines
from clientflow.sources.tables import files_per_task, read_table, table_exists, write_layer

MONTH = "month_date_transaction"
ON_INVALID = ("quarantine", "fail")


@dataclass(frozen=True)
class LayerPaths:
    """Where one pipeline keeps its tables, all under one root folder."""

    root: str

    @property
    def bronze(self) -> str:
        return f"{self.root}/bronze"

    @property
    def malformed(self) -> str:
        return f"{self.root}/bronze_malformed"

    @property
    def typed(self) -> str:
        return f"{self.root}/_typed_raw"

    @property
    def silver(self) -> str:
        return f"{self.root}/silver"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/silver_quarantine"

    @property
    def gold(self) -> str:
        return f"{self.root}/gold"


def stage_typed(
    spark: SparkSession,
    bronze: DataFrame,
    path: str,
    rules: ProductRules = DEFAULT_RULES,
    carry: tuple[str, ...] = ("source_file", "line_no"),
) -> DataFrame:
    """Type and check every raw row once, store the result, and return it as stored.

    Quarantine, constraint counts, the registration repair and silver all read
    this table, so the raw text is parsed once; filters on the typed columns
    (validity, zero registration) reach the Parquet scan. Raw text is kept
    only for rows that break a rule, the ones the quarantine reports. The
    stored table also cuts the lineage: a lost executor recomputes from here,
    not from the raw files. Columns named in ``carry`` are kept when present.
    """
    typed = type_rows(with_surrogate_id(bronze), rules)
    invalid = F.col("reason").isNotNull()
    lineage = [c for c in carry if c in typed.columns]
    kept = typed.select(
        *lineage,
        *[F.when(invalid, F.col(c)).alias(c) for c in RAW_COLUMNS],
        *[c for c in typed.columns if c.endswith("_v") or c in ("id", "reason")],
    )
    write_layer(kept, path)
    return spark.read.parquet(path)


def write_silver(
    spark: SparkSession,
    bronze: DataFrame,
    paths: LayerPaths,
    rules: ProductRules = DEFAULT_RULES,
    on_invalid: str = "quarantine",
    mode: str = "overwrite",
) -> DataFrame:
    """Validate, quarantine, repair and write silver; return silver as stored.

    ``on_invalid="fail"`` counts rule violations first and refuses the load
    when there are any; ``"quarantine"`` writes invalid rows, once per file
    line, with the first rule they break. The registration repair happens
    before the one silver write.

    ``mode="append"`` adds a later load to the stored table. Stored rows stay
    as they are; their months count for the registrations of the new rows,
    whose ids follow the largest stored one.
    """
    if on_invalid not in ON_INVALID:
        raise ValueError(f"on_invalid must be one of {ON_INVALID}")
    staged = stage_typed(spark, bronze, paths.typed, rules)
    if on_invalid == "fail":
        quality.assert_no_violations(quality.constraint_counts(staged))
    if "source_file" in staged.columns:
        quarantine = quarantine_rows(staged).dropDuplicates(["source_file", "line_no"])
        write_layer(quarantine, paths.quarantine, mode=mode)
    stored = read_table(spark, paths.silver, SILVER) if mode == "append" and table_exists(spark, paths.silver) else None
    valid = valid_rows(staged)
    silver = repair_registration(valid, stored).select(*SILVER_COLUMNS)
    if stored is not None:
        last = stored.agg(F.max("id")).first()[0] or 0
        silver = silver.withColumn("id", F.col("id") + F.lit(last))
    write_layer(silver, paths.silver, (MONTH,), mode=mode, task_files=files_per_task(valid, MONTH))
    return read_table(spark, paths.silver, SILVER)


def write_gold(
    spark: SparkSession,
    silver: DataFrame,
    paths: LayerPaths,
    rules: ProductRules = DEFAULT_RULES,
    keep_other_only: bool = False,
) -> DataFrame:
    """Aggregate silver into gold and replace the gold table; return gold as stored.

    The stored table is checked: client and month must identify each row.
    Gold made from a large silver table is written without regrouping it, too.
    """
    gold = gold_ops.build_gold(silver, rules, keep_other_only)
    write_layer(gold, paths.gold, (MONTH,), task_files=files_per_task(silver, MONTH))
    stored = read_table(spark, paths.gold, GOLD)
    if not quality.key_check(stored).isEmpty():
        raise ValueError(f"client and month repeat in {paths.gold}")
    return stored


def run_layers(
    spark: SparkSession,
    bronze: DataFrame,
    paths: LayerPaths,
    rules: ProductRules = DEFAULT_RULES,
    keep_other_only: bool = False,
    on_invalid: str = "quarantine",
) -> DataFrame:
    """Bronze to stored silver to stored gold; returns gold as stored."""
    silver = write_silver(spark, bronze, paths, rules, on_invalid)
    return write_gold(spark, silver, paths, rules, keep_other_only)


def run_lifecycle_matrix(
    spark: SparkSession,
    bronze: DataFrame,
    paths: LayerPaths,
    months: tuple[int, ...] = lifecycle.DEFAULT_MONTHS,
    adjacency: str = "row",
    rules: ProductRules = DEFAULT_RULES,
) -> DataFrame:
    """The whole job: write silver and gold, then report the lifecycle matrix."""
    gold = run_layers(spark, bronze, paths, rules)
    return lifecycle.lifecycle_matrix(gold, months, adjacency)


def ingest_csv_lines(
    spark: SparkSession,
    lines: DataFrame,
    paths: LayerPaths,
) -> DataFrame:
    """Parse CSV lines into bronze, quarantine malformed lines, return bronze as stored."""
    rows, malformed = parse_csv_lines(lines)
    write_layer(malformed, paths.malformed)
    write_layer(rows, paths.bronze)
    return spark.read.parquet(paths.bronze).select(*rows.columns)


def declare_layers(spark: SparkSession, database: str, root: str) -> dict[str, str]:
    """Declare the bronze, silver and gold tables in a database; return their names by layer."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    tables = {layer: f"{database}.transactions_{layer}" for layer in ("bronze", "silver", "gold")}
    declare_table(spark, tables["bronze"], BRONZE_TEXT, f"{root}/tables/bronze")
    declare_table(spark, tables["silver"], SILVER, f"{root}/tables/silver", SILVER_COMMENT, (MONTH,))
    declare_table(spark, tables["gold"], GOLD, f"{root}/tables/gold", partition_by=(MONTH,))
    return tables


def refill_layers(
    spark: SparkSession,
    bronze: DataFrame,
    tables: dict[str, str],
    paths: LayerPaths,
    rules: ProductRules = DEFAULT_RULES,
) -> None:
    """Fill declared tables from raw rows, replacing their contents; invalid rows go to the quarantine."""
    refill_table(bronze, tables["bronze"])
    staged = stage_typed(spark, bronze, paths.typed, rules)
    write_layer(quarantine_rows(staged).dropDuplicates(["source_file", "line_no"]), paths.quarantine)
    valid = valid_rows(staged)
    files = files_per_task(valid, MONTH)  # silver holds the same rows and months, so this serves gold too
    silver = refill_table(repair_registration(valid), tables["silver"], (MONTH,), files)
    refill_table(gold_ops.build_gold(silver, rules), tables["gold"], (MONTH,), files)


def load_csv_folder(
    spark: SparkSession,
    folder: str,
    paths: LayerPaths,
    rules: ProductRules = DEFAULT_RULES,
) -> DataFrame:
    """Load a folder of CSV files through bronze into silver; return a control row for each file.

    Malformed lines and invalid rows are set aside with their reasons. Columns:
    ``source_file``; ``lines``, header included; ``empty_lines`` after the
    header; ``malformed_lines``; ``loaded_rows``, of which ``silver_rows`` are
    valid and ``invalid_rows`` are not; ``total_value``, the money of the valid
    ones. A file without lines has a row of zeros.
    """
    lines, files = read_csv_lines(spark, folder)
    bronze = ingest_csv_lines(spark, lines, paths)
    write_silver(spark, bronze, paths, rules)
    valid = F.col("reason").isNull()
    loaded = (
        spark.read.parquet(paths.typed)
        .groupBy("source_file")
        .agg(
            F.count(F.lit(1)).alias("loaded_rows"),
            F.count_if(valid).alias("silver_rows"),
            F.count_if(~valid).alias("invalid_rows"),
            F.sum(F.when(valid, F.col("total_value_v"))).alias("total_value"),
        )
    )
    malformed = spark.read.parquet(paths.malformed).groupBy("source_file").agg(F.count(F.lit(1)).alias("malformed_lines"))
    counts = ["lines", "empty_lines", "malformed_lines", "loaded_rows", "silver_rows", "invalid_rows"]
    zero = F.lit(0)
    return (
        files.join(malformed, "source_file", "left")
        .join(loaded, "source_file", "left")
        .select(
            "source_file",
            *[F.coalesce(c, zero).cast("bigint").alias(c) for c in counts],
            F.coalesce("total_value", zero).cast("decimal(38,2)").alias("total_value"),
        )
        .orderBy("source_file")
    )


def run_csv_lifecycle_matrix(
    spark: SparkSession,
    lines: DataFrame,
    paths: LayerPaths,
    months: tuple[int, ...] = lifecycle.DEFAULT_MONTHS,
) -> DataFrame:
    """CSV lines to bronze, silver, gold and the lifecycle matrix, every layer written."""
    bronze = ingest_csv_lines(spark, lines, paths)
    return run_lifecycle_matrix(spark, bronze, paths, months)
