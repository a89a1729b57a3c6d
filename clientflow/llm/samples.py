"""Take bounded samples of texts to fit models on, and score every text with a model."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from clientflow.llm.words import text_slices


def sample_texts(documents: DataFrame, ids: DataFrame, rows: int) -> pa.Table:
    """Up to ``rows`` documents whose ``doc_id`` is in ``ids``, chosen by a hash of the id.

    The choice is made on ids alone; texts travel only for the documents
    chosen. Columns of ``ids`` come along.
    """
    chosen = ids.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id", F.lit(7)), "doc_id").limit(rows)
    texts = documents.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    return texts.join(F.broadcast(chosen), "doc_id").orderBy("doc_id", "text").toArrow()


def fold(doc_id: str, folds: int) -> Column:
    """The fold of a document: the CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def score_texts(documents: DataFrame, keep: list[str], score: Callable[[pa.Array], np.ndarray]) -> DataFrame:
    """The named columns and a ``score`` for each row; ``score`` gets the texts of some rows at a time.

    A column of the input that is itself named ``score`` is replaced.
    """
    keep = [c for c in keep if c != "score"]
    rows = documents.select(*keep, F.coalesce(F.col("text").cast("string"), F.lit("")).alias("_scored_text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for part in text_slices(whole, "_scored_text"):
                found = np.asarray(score(part.column(len(keep))), np.float64)
                yield pa.RecordBatch.from_arrays([*part.columns[: len(keep)], pa.array(found)], [*keep, "score"])

    return rows.mapInArrow(run, StructType([*documents.select(*keep).schema.fields, StructField("score", DoubleType())]))
