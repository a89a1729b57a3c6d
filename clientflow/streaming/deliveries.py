"""Incremental loads over a stream of delivered transaction files.

Deliveries land as Parquet files in the bronze layout. Each micro-batch is
handled in ``foreachBatch`` and written to partitions keyed by the batch id
with dynamic partition overwrite: a batch replayed after a failure rewrites
exactly its own partitions, and the stream checkpoint makes a restart resume
after the last committed batch. Nothing is lost and nothing is counted twice.

Gold is kept current from mergeable per-(client, month) partial aggregates:
sums, counts, minima and flags that combine across batches. A late row or a
row that moves a client's first month only changes that client's partials, so
each batch rewrites the gold rows of the clients it touched and nothing else.
Every few batches the merged partials and the current gold are stored as a
snapshot; later batches read the newest snapshot plus the batches after it,
naming those partitions, so a batch's work does not grow with the stream's age.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import IntegerType, StructType

from clientflow.operators.quality import duplicate_rows_report
from clientflow.operators.silver import quarantine_rows, valid_rows
from clientflow.plans.pipeline import stage_typed
from clientflow.rules import DEFAULT_RULES, ProductRules
from clientflow.schemas import BRONZE, GOLD, GOLD_COLUMNS, MONEY, SILVER_COLUMNS
from clientflow.sources.tables import write_layer

BATCH = "batch_id"
CLIENT = "client_id"
MONTH = "month_date_transaction"
# Batches between two snapshots of the gold stream's partials and gold.
SNAPSHOT_EVERY = 8
# Repeated file lines up to which they are sent to every task; more are joined by a shuffle.
BROADCAST_LINES = 1_000_000


@dataclass(frozen=True)
class StreamPaths:
    """Tables and checkpoints of the incremental jobs, under one root folder."""

    root: str

    def table(self, name: str) -> str:
        return f"{self.root}/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/_checkpoints/{name}"


def read_deliveries(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream delivered files; a micro-batch takes all that have landed, or a bounded number, oldest first."""
    reader: DataStreamReader = spark.readStream.schema(BRONZE)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing).select(*BRONZE.fieldNames())


def _run(stream: DataFrame, handler, checkpoint: str) -> None:
    """Process everything available now, batch by batch, then stop."""
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Replace this batch's partition of a batch-keyed table (idempotent on replay).

    All rows belong to one partition, so they are written to its folder as they
    come, without being regrouped and sorted by it.
    """
    write_layer(df, f"{path}/{BATCH}={batch_id}")


def _write_quarantine(typed: DataFrame, path: str, batch_id: int) -> None:
    """Replace this batch's invalid rows; being few of each task's rows, they are gathered into few files."""
    _write_batch(quarantine_rows(typed).hint("rebalance"), path, batch_id)


def _last_snapshot_before(batch_id: int, every: int) -> int | None:
    """The newest batch before ``batch_id`` that stores a snapshot (batches every-1, 2*every-1, ...)."""
    last = (batch_id // every) * every - 1
    return last if last >= 0 else None


def _read_snapshot(spark: SparkSession, path: str, batch_id: int | None) -> DataFrame | None:
    """The snapshot a batch stored, or None when there is none to use."""
    if batch_id is None:
        return None
    try:
        return spark.read.parquet(f"{path}/{BATCH}={batch_id}")
    except AnalysisException:  # not stored (no rows, or snapshots were taken on another schedule)
        return None


def _read_batches(spark: SparkSession, path: str, first: int, last: int, schema: StructType) -> DataFrame:
    """Rows that batches ``first``..``last`` wrote to a batch-keyed table.

    Only those partitions are named and listed, however many batches the
    table holds. A batch that wrote no rows has no partition.
    """
    ids = ",".join(str(i) for i in range(first, last + 1))
    try:
        return spark.read.option("basePath", path).parquet(f"{path}/{BATCH}={{{ids}}}")
    except AnalysisException:  # none of these batches wrote a row
        return spark.createDataFrame([], StructType(schema.fields).add(BATCH, IntegerType()))


def _before(spark: SparkSession, path: str, batch_id: int, schema_ddl: str) -> DataFrame:
    """Rows that earlier batches wrote to a batch-keyed table (empty on the first)."""
    try:
        df = spark.read.parquet(path)
    except AnalysisException:  # the table does not exist before its first batch
        return spark.createDataFrame([], schema_ddl + f", {BATCH} bigint")
    return df.where(F.col(BATCH) < batch_id)


# Bronze ---------------------------------------------------------------------


def _each_line_once(rows: DataFrame) -> DataFrame:
    """One row of each file line; only rows of repeated lines are moved to find it."""
    repeated = duplicate_rows_report(rows).select(F.col("source_file").alias("_file"), F.col("line_no").alias("_line")).checkpoint()
    if repeated.count() <= BROADCAST_LINES:
        repeated = F.broadcast(repeated)
    same = F.col("source_file").eqNullSafe(F.col("_file")) & F.col("line_no").eqNullSafe(F.col("_line"))
    copies = rows.join(repeated, same, "left_semi").dropDuplicates(["source_file", "line_no"])
    return rows.join(repeated, same, "left_anti").unionByName(copies)


def ingest_bronze(spark: SparkSession, stream: DataFrame, paths: StreamPaths) -> DataFrame:
    """Append each file line to bronze once; return bronze as stored.

    Lines already in bronze (a re-appended file tail, or a replayed batch) are
    removed with an anti-join against bronze rows of the same load dates, so
    only those date partitions are read; equal content on other lines stays.
    """
    bronze_path = paths.table("bronze")

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = _each_line_once(batch).withColumn("received_date", F.to_date("received_at"))
        try:
            stored = spark.read.parquet(bronze_path)
            dates = rows.select("received_date").distinct()
            # Semi-join on the load date lets Spark prune bronze to those partitions.
            known = stored.join(F.broadcast(dates), "received_date", "left_semi").select(
                "received_date", "source_file", "line_no"
            )
            rows = rows.join(known, ["received_date", "source_file", "line_no"], "left_anti")
        except AnalysisException:  # no bronze yet: every line is new
            pass
        write_layer(rows, bronze_path, ("received_date",), mode="append")

    _run(stream, handle, paths.checkpoint("bronze"))
    return spark.read.schema(BRONZE).parquet(bronze_path).select(*BRONZE.fieldNames())


# Silver appended one delivery at a time -----------------------------------


def append_silver(
    spark: SparkSession,
    stream: DataFrame,
    paths: StreamPaths,
    rules: ProductRules = DEFAULT_RULES,
) -> DataFrame:
    """Append deliveries to silver, repairing registrations with what was known when each arrived.

    Rows that share a load time are one delivery, whatever files hold them and
    however many deliveries a micro-batch takes. A zero registration takes the
    smallest month of its client over all deliveries up to its own, those of
    earlier batches included; rows appended earlier are never rewritten.
    Invalid rows go to the quarantine, per batch. A batch is typed once and
    stored; all of its steps read that.
    """
    silver_path = paths.table("silver_appended")
    months_path = paths.table("client_months")
    ids_path = paths.table("silver_last_ids")
    quarantine_path = paths.table("silver_appended_quarantine")
    typed_path = paths.table("silver_appended_typed")
    up_to_load = Window.partitionBy(CLIENT).orderBy("load")

    def handle(batch: DataFrame, batch_id: int) -> None:
        load = F.coalesce("received_at", F.lit(0).cast("timestamp"))
        folder = f"{typed_path}/{BATCH}={batch_id}"
        typed = stage_typed(spark, batch.withColumn("load", load), folder, rules, ("source_file", "line_no", "load"))
        _write_quarantine(typed, quarantine_path, batch_id)
        valid = valid_rows(typed, ("id", "load"))
        batch_months = valid.groupBy(CLIENT, "load").agg(F.min(MONTH).alias("first_month"))
        earlier = _before(spark, months_path, batch_id, "client_id bigint, load timestamp, first_month int").drop(BATCH)
        # A client has one row per load here, however many transactions it has.
        known = earlier.unionByName(batch_months).withColumn("first_month", F.min("first_month").over(up_to_load))
        known = known.dropDuplicates([CLIENT, "load"])
        zero = valid.where(F.col("registration_month_date") == 0)
        repaired = (
            zero.join(known, [CLIENT, "load"], "inner")
            .withColumn("registration_month_date", F.col("first_month"))
            .select(*valid.columns)
        )
        rows = valid.where(F.col("registration_month_date") != 0).unionByName(repaired)
        last = _before(spark, ids_path, batch_id, "last_id bigint").agg(F.max("last_id")).first()[0] or 0
        _write_batch(rows.withColumn("id", F.col("id") + F.lit(last)).select(*SILVER_COLUMNS), silver_path, batch_id)
        _write_batch(batch_months, months_path, batch_id)
        written = _read_snapshot(spark, silver_path, batch_id)
        if written is not None:
            _write_batch(written.agg(F.max("id").alias("last_id")), ids_path, batch_id)

    _run(stream, handle, paths.checkpoint("silver_appended"))
    return spark.read.parquet(silver_path).select(*SILVER_COLUMNS)


# Gold kept current from mergeable partial aggregates -----------------------


def _partials(valid: DataFrame, rules: ProductRules) -> DataFrame:
    """Per client and month, partial aggregates that merge across batches."""
    bank = F.col("is_approved") & rules.in_banking_list(F.col("product_type"))
    other = F.col("is_approved") & ~rules.in_banking_list(F.col("product_type"))
    d = F.col("direction")
    reg = F.col("registration_month_date")

    def money(cond: Column) -> Column:
        return F.coalesce(F.sum(F.when(cond, F.col("total_value"))), F.lit(0)).cast("decimal(38,2)")

    return valid.groupBy(CLIENT, MONTH).agg(
        F.count_if(bank).alias("banking_rows"),
        money(bank & (d == "IN")).alias("in_banking"),
        money(bank & (d == "OUT")).alias("out_banking"),
        money(other & (d == "IN")).alias("in_outros"),
        money(other & (d == "OUT")).alias("out_outros"),
        F.min(F.when(bank & (reg != 0), reg)).alias("min_nonzero_reg"),
        F.coalesce(F.bool_or(bank & (reg == 0)), F.lit(False)).alias("zero_reg"),
        F.coalesce(F.bool_or(bank & F.col("is_activity_transaction_banking")), F.lit(False)).alias("active"),
    )


def merge_partials(partials: DataFrame) -> DataFrame:
    """Combine partials into one row per client and month, with the same columns."""
    return partials.groupBy(CLIENT, MONTH).agg(
        F.sum("banking_rows").alias("banking_rows"),
        F.sum("in_banking").alias("in_banking"),
        F.sum("out_banking").alias("out_banking"),
        F.sum("in_outros").alias("in_outros"),
        F.sum("out_outros").alias("out_outros"),
        F.min("min_nonzero_reg").alias("min_nonzero_reg"),
        F.bool_or("zero_reg").alias("zero_reg"),
        F.bool_or("active").alias("active"),
    )


def gold_from_partials(partials: DataFrame) -> DataFrame:
    """Merge partials into gold rows: one per client-month with a banking row."""
    merged = merge_partials(partials)
    # Every valid row leaves a partial row, so the smallest month is the first month.
    first = partials.groupBy(CLIENT).agg(F.min(MONTH).alias("first_month"))
    reg = F.least(
        F.col("min_nonzero_reg"), F.when(F.col("zero_reg"), F.col("first_month"))
    )
    return (
        merged.where(F.col("banking_rows") > 0)
        .join(first, CLIENT)
        .select(
            CLIENT,
            MONTH,
            reg.alias("registration_month_date"),
            F.col("in_banking").cast(MONEY).alias("total_tpv_in_banking"),
            F.col("out_banking").cast(MONEY).alias("total_tpv_out_banking"),
            F.col("in_outros").cast(MONEY).alias("total_tpv_in_outros"),
            F.col("out_outros").cast(MONEY).alias("total_tpv_out_outros"),
            F.col("active").alias("is_active_banking"),
        )
    )


def current_gold(spark: SparkSession, gold_log: str) -> DataFrame:
    """Gold as of the last batch: each client's rows from the latest batch that touched it."""
    return _latest_rows(spark.read.parquet(gold_log))


def _latest_rows(log: DataFrame) -> DataFrame:
    latest = log.groupBy(CLIENT).agg(F.max(BATCH).alias(BATCH))
    return log.join(latest, [CLIENT, BATCH], "left_semi").select(*GOLD_COLUMNS)


def _partials_through(
    spark: SparkSession, path: str, snapshots: str, batch_id: int, every: int, schema: StructType
) -> DataFrame:
    """All partials up to ``batch_id``: the newest snapshot before it plus the batches after that."""
    base = _last_snapshot_before(batch_id, every)
    snapshot = _read_snapshot(spark, snapshots, base)
    if snapshot is None:
        return spark.read.parquet(path).where(F.col(BATCH) <= batch_id).drop(BATCH)
    return snapshot.unionByName(_read_batches(spark, path, base + 1, batch_id, schema).drop(BATCH))


def _gold_through(spark: SparkSession, gold_log: str, snapshots: str, batch_id: int, every: int) -> DataFrame:
    """Gold as of ``batch_id``: the newest gold snapshot before it, updated by later batches."""
    base = _last_snapshot_before(batch_id, every)
    snapshot = _read_snapshot(spark, snapshots, base)
    if snapshot is None:
        return _latest_rows(spark.read.parquet(gold_log).where(F.col(BATCH) <= batch_id))
    later = _read_batches(spark, gold_log, base + 1, batch_id, GOLD)
    return _latest_rows(snapshot.withColumn(BATCH, F.lit(base)).unionByName(later))


def upsert_gold(
    spark: SparkSession,
    stream: DataFrame,
    paths: StreamPaths,
    rules: ProductRules = DEFAULT_RULES,
    snapshot_every: int = SNAPSHOT_EVERY,
) -> DataFrame:
    """Keep gold current over a stream of deliveries; return gold after the last batch.

    Per batch: type and store its rows; quarantine invalid ones; append the batch's partial aggregates;
    for every client in the batch, merge all of its partials into fresh gold
    rows and append them to the gold log under the batch id. A client whose
    later row makes a month lose all banking rows is impossible (rows are only
    added), so a client's latest gold rows are complete. Every
    ``snapshot_every`` batches, the merged partials and the current gold are
    stored under that batch id too; a replayed batch rewrites them.
    """
    partials_path = paths.table("gold_partials")
    partials_snapshots = paths.table("gold_partials_snapshot")
    gold_log = paths.table("gold_log")
    gold_snapshots = paths.table("gold_snapshot")
    quarantine_path = paths.table("gold_stream_quarantine")
    typed_path = paths.table("gold_stream_typed")
    handled: list[int] = []

    def handle(batch: DataFrame, batch_id: int) -> None:
        typed = stage_typed(spark, batch, f"{typed_path}/{BATCH}={batch_id}", rules)
        _write_quarantine(typed, quarantine_path, batch_id)
        batch_partials = _partials(valid_rows(typed), rules)
        _write_batch(batch_partials, partials_path, batch_id)
        partials = _partials_through(
            spark, partials_path, partials_snapshots, batch_id, snapshot_every, batch_partials.schema
        )
        touched = batch_partials.select(CLIENT).distinct()
        affected = partials.join(touched, CLIENT, "left_semi")
        _write_batch(gold_from_partials(affected), gold_log, batch_id)
        if (batch_id + 1) % snapshot_every == 0:
            _write_batch(merge_partials(partials), partials_snapshots, batch_id)
            gold = _gold_through(spark, gold_log, gold_snapshots, batch_id, snapshot_every)
            _write_batch(gold, gold_snapshots, batch_id)
        handled.append(batch_id)

    _run(stream, handle, paths.checkpoint("gold"))
    if not handled:  # nothing new: the last batch id is not known here
        return current_gold(spark, gold_log)
    return _gold_through(spark, gold_log, gold_snapshots, handled[-1], snapshot_every)
