"""Tables delivered as CSV files, with control totals by which a receiver can check them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, StringType

from clientflow.sources.csv_files import export_csv, read_csv_files

TOTAL = "decimal(38,2)"


def _control_total(column: str, kind: DataType) -> Column:
    """The sum of numbers, the characters of texts, or how many booleans are true."""
    if isinstance(kind, StringType):
        counted = F.char_length(column)
    else:
        counted = F.col(column).cast("int") if isinstance(kind, BooleanType) else F.col(column)
    return F.coalesce(F.sum(counted.cast("decimal(28,2)")), F.lit(0)).cast(TOTAL)


def _content(table: DataFrame) -> Column:
    """A digest of all rows, whatever their order: repeated rows, nulls and empty texts all count."""
    # A hash passes over nulls, so where they stand is hashed too.
    values = [*[F.col(c) for c in table.columns], *[F.isnull(c) for c in table.columns]]
    sums = [F.sum(F.xxhash64(F.lit(seed), *values).cast("decimal(28,0)")) for seed in (1, 2)]
    return F.concat_ws(":", F.count(F.lit(1)), *sums)


def deliver(spark: SparkSession, tables: dict[str, DataFrame], folder: str, no_total: tuple[str, ...] = ("id",)) -> DataFrame:
    """Write tables as CSV, a folder each, and return the control totals of the files as read back.

    An earlier delivery in ``folder`` is replaced. Files that do not read back
    as the rows written to them raise a ValueError; those are digested while
    they are written, so each table is read once. One row per table and column:
    ``position`` from 1, ``rows``, ``null_values``, and ``control_total``: the
    sum of numbers, the characters of texts, or the number of true values, 0
    without any. Columns named in ``no_total``, whose values carry no meaning,
    have none.
    """
    reports = []
    for name, table in tables.items():
        path = f"{folder}/{name}"
        written = Observation()
        export_csv(table.observe(written, _content(table).alias("content")), path)
        fields = table.schema.fields
        back = read_csv_files(spark, path, table.columns).select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in fields])
        columns = [
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.lit(position).alias("position"),
                F.count(F.lit(1)).alias("rows"),
                F.count_if(F.isnull(f.name)).alias("null_values"),
                (F.lit(None).cast(TOTAL) if f.name in no_total else _control_total(f.name, f.dataType)).alias("control_total"),
            )
            for position, f in enumerate(fields, 1)
        ]
        read = back.agg(F.array(*columns).alias("columns"), _content(back).alias("content")).checkpoint()
        if read.first()["content"] != written.get["content"]:
            raise ValueError(f"{path} does not read back as the table {name}")
        reports.append(read.select(F.lit(name).alias("table_name"), F.inline("columns")))
    return reduce(DataFrame.unionByName, reports)
