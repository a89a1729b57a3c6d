"""Layers as declared tables: typed, commented, refilled in place.

A declaration (columns, types, comments, partitioning) outlives the rows: a
refill replaces the contents of the stored table and leaves the declaration as
it is. Names go through Spark's own catalog, so any session that shares it can
query the layers with SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from clientflow.sources.tables import PARQUET_OPTIONS, grouped


def _text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _column(field: StructField) -> str:
    comment = field.metadata.get("comment")
    return (
        f"`{field.name}` {field.dataType.simpleString()}"
        + ("" if field.nullable else " NOT NULL")
        + (f" COMMENT {_text(comment)}" if comment else "")
    )


def declare_table(
    spark: SparkSession,
    name: str,
    schema: StructType,
    path: str,
    comment: str | None = None,
    partition_by: tuple[str, ...] = (),
) -> None:
    """Declare a Parquet table with the comments of its schema; keep it if it is declared already."""
    options = ", ".join(f"{_text(key)} = {_text(value)}" for key, value in PARQUET_OPTIONS.items())
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({', '.join(map(_column, schema.fields))}) USING parquet OPTIONS ({options})"
        + (f" PARTITIONED BY ({', '.join(partition_by)})" if partition_by else "")
        + (f" COMMENT {_text(comment)}" if comment else "")
        + f" LOCATION {_text(path)}"
    )


def refill_table(df: DataFrame, name: str, partition_by: tuple[str, ...] = (), task_files: int = 0) -> DataFrame:
    """Replace the rows of a declared table, columns matched by name; return the table.

    Rows are regrouped by the partition columns first, large partitions split,
    unless each task can write ``task_files`` files of its own.
    """
    spark = df.sparkSession
    with grouped(df.select(*spark.table(name).columns), partition_by, task_files) as rows:
        rows.write.insertInto(name, overwrite=True)
    return spark.table(name)


def data_dictionary(spark: SparkSession, tables: dict[str, str]) -> DataFrame:
    """One row per column of each table: type, comments, row count and null count.

    ``tables`` maps the layer name to report to the table's name. Comments are
    read from the catalog, counts from the stored rows, in one pass a table.
    """
    parts = []
    for layer, name in tables.items():
        stored = spark.table(name)
        about = spark.catalog.getTable(name).description or None
        counts = stored.agg(
            F.count(F.lit(1)).alias("rows"), *[F.count_if(F.col(f.name).isNull()).alias(f"null_{f.name}") for f in stored.schema]
        )
        columns = [
            F.struct(
                F.lit(layer).alias("layer"),
                F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                F.lit(f.metadata.get("comment")).cast("string").alias("column_comment"),
                F.lit(about).cast("string").alias("table_comment"),
                F.col("rows"),
                F.col(f"null_{f.name}").alias("null_rows"),
            )
            for f in stored.schema
        ]
        parts.append(counts.select(F.inline(F.array(*columns))))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
