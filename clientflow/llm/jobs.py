"""Corpus jobs: each takes a Spark session and the folder of the tables, and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clientflow.llm.chat_format import conversation_digests, format_examples
from clientflow.llm.compression_quality import score_quality, train_quality
from clientflow.llm.conversation_repair import repair_conversations
from clientflow.llm.decontaminate import find_benchmark_text
from clientflow.llm.jaccard_join import jaccard_components
from clientflow.llm.license_scan import find_licenses
from clientflow.llm.mixing import domain_posteriors, fit_domains, fit_rates, rate
from clientflow.llm.repeated_passages import remove_repeats
from clientflow.llm.samples import fold
from clientflow.llm.secret_scan import by_start, find_secrets, spans_text
from clientflow.llm.simhash import simhash_components
from clientflow.llm.token_alignment import align_tokens, weigh_links
from clientflow.llm.toxicity import TextModel, score_toxicity, train_toxicity
from clientflow.llm.vector_search import nearest_vectors

#: Score from which a text counts as of the asked kind.
DECISION = 0.3
#: Shares of all tokens that each language should have in training.
LANGUAGE_SHARES = {"en": 0.4, "de": 0.2, "es": 0.2, "fr": 0.2}


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words of each document that lie in 35-word passages found elsewhere too, and a digest of the rest."""
    found = remove_repeats(_table(spark, source_dir, "documents"), window=35)
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's shingle count and its component of documents at least 75% alike."""
    return jaccard_components(_table(spark, source_dir, "documents"), words=5, percent=75)


def benchmark_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words of each document that benchmark items hold too, in runs of ten, and the items they come from."""
    found = find_benchmark_text(_table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"), window=10)
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return found.select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"),
    )


def _decided(scored: DataFrame, folds: int, held: int) -> DataFrame:
    return scored.select(
        "doc_id",
        (fold("doc_id", folds) == held).alias("held_out"),
        "score",
        (F.col("score") >= DECISION).cast("int").alias("predicted"),
    )


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """A quality score of each document; labels of every fifth document stay unseen, to test it."""
    documents = _table(spark, source_dir, "documents")
    labels = _table(spark, source_dir, "labels").where(fold("doc_id", 5) != 0)
    return _decided(score_quality(documents, train_quality(documents, labels), ["doc_id"]), 5, 0)


def toxicity_model(documents: DataFrame, labels: DataFrame) -> TextModel:
    """Train on labelled toxic texts and on text taken as unlabelled; every fourth document stays unseen."""
    seen = labels.where(fold("doc_id", 4) != 2)
    prior = seen.select(F.avg(F.col("toxic").cast("double"))).first()[0] or 0.0
    return train_toxicity(documents, seen.where("toxic = 1"), documents.where(fold("doc_id", 4) != 2), prior)


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """A toxicity score of each document, with every fourth document unseen in training."""
    documents = _table(spark, source_dir, "documents")
    model = toxicity_model(documents, _table(spark, source_dir, "labels"))
    return _decided(score_toxicity(documents, model, ["doc_id"]), 4, 2)


def nearest_neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding, among all embeddings."""
    vectors = _table(spark, source_dir, "embeddings")
    return nearest_vectors(vectors, vectors.where("vec_id % 50 = 0"), k=5, scale=256)


def license_notices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact places of license phrases in each document, and labels that include misspelt notices."""
    found = find_licenses(_table(spark, source_dir, "documents"))

    def labels(*columns: str) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(F.concat(*columns), lambda m: m["label"]))), ",")

    starts = F.transform("exact", lambda m: m["start"])
    return found.select(
        "doc_id",
        "n_words",
        F.size("exact").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        labels("exact").alias("base_labels"),
        labels("exact", "fuzzy").alias("labels"),
        "score",
    )


def chat_examples(conversations: DataFrame) -> DataFrame:
    """Digests of all conversations, read back from their training examples."""
    return conversation_digests(format_examples(conversations))


def secret_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets of each document: counts by kind, and where they stand."""
    found = find_secrets(_table(spark, source_dir, "documents").select("doc_id", "text"))

    def count(kind: str) -> Column:
        return F.size(F.filter("strong", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        count("assign"),
        count("access"),
        count("hex"),
        F.sha2(spans_text(F.col("strong")), 256).alias("base_sha256"),
        spans_text(by_start(F.concat("strong", "weak"))).alias("spans"),
    )


def language_labels(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The language of those documents that were labelled by hand."""
    return documents.select("doc_id", F.col("lang").alias("domain")).join(labels.select("doc_id").distinct(), "doc_id", "left_semi")


def mixing_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often to show each document so that languages reach their target shares of all tokens."""
    documents = _table(spark, source_dir, "documents")
    model = fit_domains(documents, language_labels(documents, _table(spark, source_dir, "labels")))
    scored = domain_posteriors(documents.select("doc_id", "text"), model).drop("text").checkpoint()
    steps = fit_rates(scored, model, LANGUAGE_SHARES)
    named = F.map_from_arrays(F.array(*[F.lit(d) for d in model.domains]), F.col("posteriors"))
    return scored.select("doc_id", "n_words", named.alias("domains"), rate(steps).alias("rate"))


def token_links(spark: SparkSession, source_dir: str, tokenizers: str | None = None) -> DataFrame:
    """How two tokenizers' tokens of each document line up, and how usual their links are in the corpus.

    ``tokenizers`` is the folder of the vocabulary files; TOKENIZER_DIR, if not given.
    """
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    documents = _table(spark, source_dir, "documents").withColumn("doc_id", F.col("doc_id").cast("long"))
    aligned = align_tokens(documents, f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    found = weigh_links(aligned.withColumn("groups", digest))
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", F.col("groups").alias("groups_sha256"))


def fingerprint_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and its group of documents at most four bits apart."""
    return simhash_components(_table(spark, source_dir, "documents"), words=4, most=4)


def repaired_conversations(turns: DataFrame, ids: DataFrame) -> DataFrame:
    """Faults, cheapest edits and a digest of the repaired turns for every id; one without turns has none."""
    lines = F.transform("repaired", lambda t: F.concat(t["role"], F.lit(":"), t["text"]))
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    found = repair_conversations(turns).select(F.col("conv_id").alias("id"), *counts, "audit", F.array_join(lines, "\n").alias("said"))
    said = F.sha2(F.coalesce("said", F.lit("")), 256)
    return ids.join(found, F.col("conv_id").eqNullSafe(F.col("id")), "left").select(
        "conv_id", *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in counts], F.coalesce("audit", F.lit("")).alias("audit"), said.alias("repaired_sha256")
    )
