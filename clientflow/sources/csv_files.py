"""CSV sources and sinks of the raw transaction layer.

Three ways in:

* :func:`parse_csv_lines` takes files already split into lines (one row per
  physical line with its file name and number) and parses them with JVM-side
  string and array functions, so every line is checked on its own and a bad
  line is quarantined with a reason instead of failing or shifting the load;
* :func:`read_csv_lines` takes a folder of files and gives their numbered
  lines, as :func:`parse_csv_lines` wants them; a large file is read by several
  tasks;
* :func:`read_csv_files` reads CSV files from storage with Spark's CSV reader
  and an explicit all-text schema.

One way out: :func:`export_csv` writes a layer as CSV that
:func:`read_csv_files` reads back value for value, blanks, quotes, commas,
non-ASCII text, null and the empty string included.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from clientflow.schemas import RAW_COLUMNS

# Stands for a comma between fields while a line is parsed; no line holds a line feed.
FIELD_END = "\n"

# Null marker for reading: a lone NUL character, never a whole field of text data.
NULL_MARKER = "\u0000"

CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


# Rows in one exported file. A field may hold line breaks, so a file is read back by one task.
ROWS_PER_FILE = 1_000_000


def _without_return(line: Column) -> Column:
    """A line's text without one closing carriage return, which is not data."""
    return F.regexp_replace(line, r"\r\z", "")


def read_csv_lines(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """The numbered lines of a folder of UTF-8 text files, and how many lines each file has.

    Only a line feed ends a line. Returns ``(lines, files)``: lines have
    ``source_file`` (the file's name), ``line_no`` from 1 and ``line``; files
    have ``source_file``, ``lines`` and ``empty_lines`` (after line 1), with a
    row for files without any line too. Spark passes over files whose names
    begin with a dot or an underscore. File names must differ.

    A file that several tasks read is cut at byte offsets, and a task knows
    only the place of a line in its own cut. Lines are counted per cut first,
    and each cut's first number follows from the cuts before it; the counts
    are one small row a cut, and are stored.
    """
    row = F.monotonically_increasing_id()
    text = spark.read.option("lineSep", "\n").text(folder)
    placed = text.select(
        # Spark writes names as in a URL; a plus sign is one there too.
        F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B"))).alias("source_file"),
        F.col("_metadata.file_block_start").alias("cut"),
        row.alias("row"),
        F.col("value").alias("line"),
    )
    empty = _without_return(F.col("line")) == ""
    in_file = Window.partitionBy("source_file").orderBy("cut")
    cuts = (
        placed.groupBy("source_file", "cut")
        .agg(
            F.min("row").alias("first_row"),
            F.count(F.lit(1)).alias("lines"),
            F.count_if(empty).alias("empty_lines"),
            F.min_by(empty, F.col("row")).alias("starts_empty"),
        )
        .withColumn("before", F.coalesce(F.sum("lines").over(in_file.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
        .checkpoint()
    )
    lines = placed.join(cuts.select("source_file", "cut", "first_row", "before"), ["source_file", "cut"]).select(
        "source_file", (F.col("before") + F.col("row") - F.col("first_row") + 1).alias("line_no"), "line"
    )
    header = F.when((F.col("before") == 0) & F.col("starts_empty"), 1).otherwise(0)
    counted = cuts.groupBy("source_file").agg(
        F.sum("lines").alias("lines"), F.sum(F.col("empty_lines") - header).alias("empty_lines")
    )
    # The listing that the scan is planned from; only it knows files without lines.
    listed = [(unquote(path.rsplit("/", 1)[-1]),) for path in text.inputFiles()]
    names = spark.createDataFrame(listed, "source_file string")
    files = names.join(counted, "source_file", "left").select(
        "source_file", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("lines", "empty_lines")]
    )
    return lines, files


def _split_fields(line: Column) -> Column:
    """Fields of a line with balanced quotes: commas split only outside quotes.

    Cut at its quotes, the line alternates between text outside and inside
    them, so one pass over the pieces finds the commas that count.
    """
    pieces = F.transform(
        F.split(line, '"', -1),
        lambda piece, i: F.when(i % 2 == 0, F.replace(piece, F.lit(","), F.lit(FIELD_END))).otherwise(piece),
    )
    return F.split(F.array_join(pieces, '"'), FIELD_END, -1)


def _unquote(field: Column) -> Column:
    """Field text: enclosing quotes removed and doubled quotes undone; empty is null."""
    n = F.length(field)
    quoted = (n >= 2) & field.startswith('"') & field.endswith('"')
    inner = F.replace(F.substring(field, F.lit(2), n - F.lit(2)), F.lit('""'), F.lit('"'))
    return F.when(field == "", F.lit(None).cast("string")).when(quoted, inner).otherwise(field)


def parse_csv_lines(
    lines: DataFrame,
    columns: list[str] = RAW_COLUMNS,
    header_lines: int = 1,
) -> tuple[DataFrame, DataFrame]:
    """Split CSV lines into loaded rows and malformed lines.

    ``lines`` has ``source_file``, ``line_no`` (from 1) and ``line``. The first
    ``header_lines`` lines of each file and empty lines are skipped; one
    closing carriage return is not data. A line loads when its quotes balance
    and it has exactly ``len(columns)`` fields; otherwise it goes to the
    malformed output with reason ``unbalanced_quote`` or ``field_count`` and
    its text unchanged.

    Returns ``(rows, malformed)``: rows carry ``columns`` plus ``source_file``
    and ``line_no``. Pure projections and filters: no shuffle.
    """
    text = _without_return(F.col("line"))
    staged = lines.where(F.col("line_no") > header_lines).select(
        "source_file", "line_no", "line", text.alias("_text")
    ).where(F.col("_text") != "")
    quotes = F.length("_text") - F.length(F.replace(F.col("_text"), F.lit('"'), F.lit("")))
    fields = _split_fields(F.col("_text"))
    staged = staged.select(
        "*",
        F.when(quotes % 2 == 1, F.lit("unbalanced_quote"))
        .when(F.size(fields) != len(columns), F.lit("field_count"))
        .alias("_reason"),
        fields.alias("_fields"),
    )
    rows = staged.where(F.col("_reason").isNull()).select(
        # ``get`` yields null out of range: the optimizer may evaluate field
        # extraction on malformed lines before the reason filter.
        *[_unquote(F.get(F.col("_fields"), i)).alias(c) for i, c in enumerate(columns)],
        "source_file",
        "line_no",
    )
    malformed = staged.where(F.col("_reason").isNotNull()).select(
        "source_file", "line_no", F.col("_reason").alias("reason"), "line"
    )
    return rows, malformed


def text_schema(columns: list[str]) -> StructType:
    return StructType([StructField(c, StringType(), True) for c in columns])


def read_csv_files(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read CSV files with a header as text columns, never inferring types.

    An unquoted empty field reads as null and a quoted empty field as the empty
    string; outer blanks are kept. Spark's null marker is set to a NUL
    character, which never stands alone in a field of these files, so that an
    empty quoted field is not mistaken for null.
    """
    return (
        spark.read.schema(text_schema(columns))
        .options(**CSV_OPTIONS)
        .option("nullValue", NULL_MARKER)
        .csv(path)
    )


def export_csv(df: DataFrame, path: str, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Write every column as text to CSV files with a header, replacing the folder.

    Fields with a comma, quote or line break are quoted with inner quotes
    doubled; outer blanks are written as they are (Spark's writer would trim
    them by default). Null is an unquoted empty field and the empty string is
    ``""``, which :func:`read_csv_files` tells apart. No file holds more than
    ``rows_per_file`` rows, so that several tasks can read a large export back.
    """
    as_text = df.select(*[F.col(c).cast("string").alias(c) for c in df.columns])
    as_text.write.mode("overwrite").options(**CSV_OPTIONS).option("maxRecordsPerFile", rows_per_file).csv(path)
