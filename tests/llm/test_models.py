"""Classifiers by their held-out accuracy, mixing by the shares it reaches."""

import tracemalloc
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from clientflow.llm import jobs, mixing, toxicity
from clientflow.llm.compression_quality import score_quality, train_quality
from clientflow.llm.mixing import domain_posteriors, fit_domains, fit_rates, rate
from clientflow.llm.toxicity import score_toxicity, train_toxicity
from clientflow.llm.words import SLICE_BYTES, hash_words


def _accuracy(scored, labels, column):
    held = scored.where("held_out").join(labels, "doc_id").where(f"{column} IS NOT NULL")
    return held.agg(F.avg((F.col("predicted") == F.col(column)).cast("int"))).first()[0]


def test_held_out_accuracy(spark, small):
    labels = spark.read.parquet(f"{small}/labels.parquet")
    assert _accuracy(jobs.quality_scores(spark, small), labels, "quality") > 0.9
    # Most texts are clean, so toxic and clean ones are counted apart.
    told = jobs.toxicity_scores(spark, small).where("held_out").join(labels, "doc_id")
    caught, alarms = (told.where(f"toxic = {t}").agg(F.avg("predicted")).first()[0] for t in (1, 0))
    assert caught > 0.8 and alarms < 0.2


def test_models_without_examples(documents, spark):
    rows = documents([(1, None), (2, ""), (3, "a few words"), (3, "a few words")])
    none = spark.createDataFrame([], "doc_id long, quality int")
    for scored in (
        score_quality(rows, train_quality(rows, none), ["doc_id", "score"]),
        score_toxicity(rows, train_toxicity(rows, none, none, 0.0), ["doc_id", "score"]),
    ):
        found = scored.collect()
        assert len(found) == 4 and all(0 <= r["score"] <= 1 for r in found)


def test_rates_reach_targets(documents, prose):
    rows = [(i, prose(i, 40) if i % 4 else " ".join("zz" + w for w in prose(i, 40).split())) for i in range(200)]
    table = documents([*rows, (500, None), (501, "")])
    labelled = table.select("doc_id", F.when(F.col("text").startswith("zz"), "z").otherwise("plain").alias("domain"))
    model = fit_domains(table, labelled)
    scored = domain_posteriors(table, model)
    rated = scored.withColumn("rate", rate(fit_rates(scored, model, {"z": 0.5, "plain": 0.5})))
    z = F.col("rate") * F.col("n_words") * F.col("posteriors")[model.domains.index("z")]
    share, least, count = rated.agg(F.sum(z) / F.sum(F.col("rate") * F.col("n_words")), F.min("rate"), F.count("*")).first()
    assert abs(share - 0.5) < 0.01 and least >= 0 and count == 202


def test_soft_domains_reach_targets_or_say_so(spark):
    """Made-up posteriors of 0.55 and 0.45: no rates can lift a domain above 0.55."""
    rows = [(5 + 7 * k % 90, [0.55, 0.45] if k % 2 else [0.45, 0.55]) for k in range(100)]
    scored = spark.createDataFrame(rows, "n_words long, posteriors array<double>").coalesce(1)
    model = SimpleNamespace(domains=["a", "b"])
    a = F.col("rate") * F.col("n_words")
    rated = scored.withColumn("rate", rate(fit_rates(scored, model, {"a": 0.54, "b": 0.46})))
    assert abs(rated.agg(F.sum(a * F.col("posteriors")[0]) / F.sum(a)).first()[0] - 0.54) < 0.002
    with pytest.warns(UserWarning, match="miss their targets"):
        fit_rates(scored, model, {"a": 0.9, "b": 0.1})


def test_domains_are_learnt_a_few_megabytes_at_a_time(documents, monkeypatch):
    table = documents([(i, f"word{i} " * 60_000) for i in range(16)])
    sizes = []
    monkeypatch.setattr(mixing, "hash_words", lambda texts, words: sizes.append(texts.nbytes) or hash_words(texts, words))
    fit_domains(table, table.select("doc_id", F.lit("x").alias("domain")))
    assert sum(sizes) > 2 * SLICE_BYTES and max(sizes) < 1.5 * SLICE_BYTES


def _peak_mb(run):
    """Megabytes that Python and numpy take at most while ``run`` runs, besides what they held before."""
    tracemalloc.start()
    try:
        run()
        return tracemalloc.get_traced_memory()[1] / 1e6
    finally:
        tracemalloc.stop()


def test_fitting_takes_little_memory(documents, prose):
    """Models are fitted next to all that Spark's driver holds."""
    texts = [prose(i, 40) * 5 for i in range(2000)]
    assert _peak_mb(lambda: toxicity.fit(pa.array(texts[:500]), pa.array(texts[500:]), 0.2)) < 70
    table = documents(enumerate(texts))
    labelled = table.select("doc_id", F.when(F.col("doc_id") % 2 == 0, "a").otherwise("b").alias("domain"))
    assert _peak_mb(lambda: fit_domains(table, labelled)) < 25


def test_rates_without_labels_stay_one(documents):
    table = documents([(1, "some words")])
    model = fit_domains(table, table.select("doc_id", F.lit(None).cast("string").alias("domain")))
    scored = domain_posteriors(table, model)
    assert scored.select(rate(fit_rates(scored, model, {"x": 1.0}))).first()[0] == 1.0
