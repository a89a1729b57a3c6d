"""Numbering rows 1..N and giving them surrogate ids, without a global sort.

An unpartitioned window (``row_number().over(Window.orderBy(...))``) moves
every row into one task. Here each row keeps its place in its partition:
``monotonically_increasing_id`` encodes the partition in its upper bits and
the position inside the partition in its lower 33 bits. Rows per partition are
counted (one small row per partition), turned into running offsets, and the
offset of a row's partition plus its position gives its number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# monotonically_increasing_id: partition index above bit 33, record index below.
RECORD_BITS = 33


def with_surrogate_id(df: DataFrame) -> DataFrame:
    """Distinct positive 64-bit ``id`` per row.

    Applied right above a file scan the ids are repeatable on task retry, as
    the scan returns the same rows in the same order.
    """
    return df.withColumn("id", F.monotonically_increasing_id() + F.lit(1))


def number_rows(df: DataFrame, column: str = "row_number") -> DataFrame:
    """Add ``column`` taking each value 1..N exactly once, N being the row count.

    ``df`` must be deterministic (a table scan and row-wise work), since it is
    evaluated twice: once to count rows per partition, once to number them.
    The offsets table has one row per input partition and is broadcast.
    """
    mid = F.monotonically_increasing_id()
    tagged = df.select("*", mid.alias("_mid"))
    tagged = tagged.select(
        "*",
        F.shiftright(F.col("_mid"), RECORD_BITS).alias("_part"),
        F.col("_mid").bitwiseAND(F.lit((1 << RECORD_BITS) - 1)).alias("_pos"),
    )
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: this window is tiny whatever the data size.
    running = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_offset"))
    numbered = tagged.join(F.broadcast(offsets), "_part")
    return numbered.select(
        (F.col("_offset") + F.col("_pos") + F.lit(1)).alias(column), *df.columns
    )
