"""Prepare the documents table for training: five steps, each stored before the next begins."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientflow.llm.decontaminate import find_benchmark_text
from clientflow.llm.jaccard_join import jaccard_components
from clientflow.llm.jobs import LANGUAGE_SHARES, language_labels, toxicity_model
from clientflow.llm.mixing import domain_posteriors, fit_domains, fit_rates, rate
from clientflow.llm.secret_scan import mask_secrets
from clientflow.llm.toxicity import score_toxicity
from clientflow.sources.tables import shared_root

#: Score from which a document is dropped as toxic. A lower one finds no more toxic texts and loses clean ones.
TOXIC = 0.5
#: Words of a benchmark item that must stand together for a document to be dropped: shorter runs are common speech.
PASSAGE = 5


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir.rstrip('/')}/{name}.parquet")


def with_row_key(docs: DataFrame) -> DataFrame:
    """Add ``_key``, a number that each row of a stored table has to itself: its file's, then its place there."""
    paths = docs.select(F.col("_metadata.file_path").alias("_path"))
    files = sorted(r["_path"] for r in paths.distinct().collect())
    numbers = docs.sparkSession.createDataFrame(list(enumerate(files)), "_file long, _path string")
    placed = docs.select("*", F.col("_metadata.file_path").alias("_path"), F.col("_metadata.row_index").alias("_place"))
    keyed = placed.join(F.broadcast(numbers), "_path")
    return keyed.select(*docs.columns, (F.shiftleft("_file", 40) + F.col("_place")).alias("_key"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that score as clean."""
    model = toxicity_model(docs, _table(spark, sf_dir, "labels"))
    own = docs.withColumn("_row", F.struct(*docs.columns))
    return score_toxicity(own.select("_row", "text"), model, ["_row"]).where(F.col("score") < TOXIC).select("_row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, the one with the smallest id; one without an id comes last."""
    keyed = with_row_key(docs)
    groups = jaccard_components(keyed.select(F.col("_key").alias("doc_id"), "text")).select(F.col("doc_id").alias("_key"), "component_id")
    order = F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "_key")
    first = groups.join(keyed.select("_key", "doc_id"), "_key").groupBy("component_id").agg(F.min(order).alias("first"))
    return keyed.join(first.select("first._key"), "_key", "left_semi").select(*docs.columns)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that share no passage of ``PASSAGE`` words or more with a benchmark item."""
    keyed = with_row_key(docs)
    found = find_benchmark_text(keyed.select(F.col("_key").alias("doc_id"), "text"), _table(spark, sf_dir, "benchmark"))
    copied = F.exists("spans", lambda s: s["end"] - s["start"] >= PASSAGE)
    return keyed.join(found.where(copied).select(F.col("doc_id").alias("_key")), "_key", "left_anti").select(*docs.columns)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep all documents, with their secrets masked."""
    return mask_secrets(docs).withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def set_rates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``rate``, how often to show each document for languages to reach their target shares."""
    model = fit_domains(docs, language_labels(docs, _table(spark, sf_dir, "labels")))
    scored = domain_posteriors(docs.select("text"), model).select("n_words", "posteriors").checkpoint()
    steps = fit_rates(scored, model, LANGUAGE_SHARES)
    return domain_posteriors(docs, model).select(*docs.columns, rate(steps).alias("rate"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_text),
    ("secrets", hide_secrets),
    ("mixing", set_rates),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is stored in the cluster's shared folder."""
    docs = _table(spark, sf_dir, "documents")
    folder = f"{shared_root(spark)}/corpus/{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
