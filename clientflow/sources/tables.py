"""Reading and writing the bronze, silver and gold layers as Parquet tables.

Every read names its schema, so nothing is inferred and a schema drift in the
files fails loudly instead of silently retyping a column. Writes replace a
layer by default (Spark's overwrite of that table path) and append only when
asked, so rerunning a build never duplicates rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clientflow.schemas import BRONZE

WRITE_MODES = ("overwrite", "append")

# Stores ids, line numbers and other steadily growing numbers by their differences, in half the space.
PARQUET_OPTIONS = {"parquet.writer.version": "v2", "compression": "zstd"}

# Tasks with so many rows of each partition, on average, write files of their own instead of passing rows on.
ROWS_PER_FILE = 250_000


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet table with an explicit schema, columns in schema order.

    Partition columns written by :func:`write_layer` come back by name, so the
    declared column order is restored whatever the folder layout.
    """
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def read_bronze(spark: SparkSession, path: str) -> DataFrame:
    """Raw transaction rows: eight text columns plus file, line and load time."""
    return read_table(spark, path, BRONZE)


def files_per_task(stored: DataFrame, column: str) -> int:
    """How many files each task can write when a stored table is partitioned by ``column``; 0 to regroup it first.

    Regrouping moves every row to another task. It keeps files from being
    many and small, which those of a large table with few partitions are not.
    """
    found = stored.agg(F.count(column).alias("rows"), F.count_distinct(column).alias("partitions")).first()
    files = found["partitions"] * stored.rdd.getNumPartitions()
    return found["partitions"] if found["rows"] >= ROWS_PER_FILE * files else 0


@contextmanager
def grouped(df: DataFrame, partition_by: tuple[str, ...], task_files: int = 0) -> Iterator[DataFrame]:
    """Rows as a write partitioned by these columns takes them, for the time of the write.

    They are regrouped by partition, large partitions split, unless
    ``task_files`` is given: tasks then keep so many files open at once and
    need not sort their rows.
    """
    if not (partition_by and task_files):
        yield df.hint("rebalance", *partition_by) if partition_by else df
        return
    conf, setting = df.sparkSession.conf, "spark.sql.maxConcurrentOutputFileWriters"
    before = conf.get(setting)
    conf.set(setting, str(task_files))
    try:
        yield df
    finally:
        conf.set(setting, before)


def write_layer(
    df: DataFrame,
    path: str,
    partition_by: tuple[str, ...] = (),
    mode: str = "overwrite",
    dynamic_partitions: bool = False,
    task_files: int = 0,
) -> None:
    """Write a layer as Parquet; replace it unless ``mode="append"``.

    ``dynamic_partitions`` replaces only the partitions present in ``df``
    (used by incremental upserts that rewrite the months they touched).
    Rows of a partitioned layer are regrouped by partition before the write,
    so that a partition gets few files, not one from every task; a partition
    that holds much of the data is split over several tasks. ``task_files``,
    from :func:`files_per_task`, spares large tables that step.
    Never point ``path`` at a table that ``df`` itself reads.
    """
    if mode not in WRITE_MODES:
        raise ValueError(f"mode must be one of {WRITE_MODES}")
    with grouped(df, partition_by, task_files) as rows:
        writer = rows.write.mode(mode).options(**PARQUET_OPTIONS)
        if dynamic_partitions:
            writer = writer.option("partitionOverwriteMode", "dynamic")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for lineage cuts and layer tables.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint folder),
    which on a cluster names storage every executor can reach; when neither is
    set, Spark's table warehouse folder.
    """
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
        or spark.conf.get("spark.sql.warehouse.dir")
    )
    return root.rstrip("/")


def layer_root(spark: SparkSession, job: str) -> str:
    """Folder holding the layers of one named job under the shared root."""
    return f"{shared_root(spark)}/clientflow/{job}"


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether something is stored at a path, on whatever file system it names."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)
