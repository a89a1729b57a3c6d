"""Stages of the corpus pipeline on rows without an id, and on different texts that share one."""

from corpus_pipeline import drop_benchmark_text, drop_near_duplicates


def test_stages_drop_only_what_they_look_for(spark, documents, prose, scratch):
    copied, item = prose(1, 80), prose(2, 30)
    rows = [
        (None, prose(3, 50)), (None, prose(4, 50)), (None, copied), (None, None),
        (7, prose(5, 50)), (7, prose(6, 50)), (8, copied), (9, f"{copied} more"),
        (None, f"{prose(10, 9)} {item}"), (7, item),
    ]
    documents(rows).repartition(3).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    stored = spark.read.parquet(f"{scratch}/documents.parquet")

    def left(stage):
        found = stage(spark, stored, scratch)
        assert found.columns == stored.columns
        return sorted(((r["doc_id"], r["text"]) for r in found.collect()), key=repr)

    assert left(drop_near_duplicates) == sorted((r for r in rows if r not in [(None, copied), (9, f"{copied} more")]), key=repr)
    assert left(drop_benchmark_text) == sorted(rows[:8], key=repr)


def test_short_benchmark_items_drop_nothing(spark, documents, scratch):
    """Made-up benchmark items: one common word, and a passage of six words."""
    rows = [(1, "the cat sat"), (2, "He said: one two three four five six!"), (3, None)]
    documents(rows).write.parquet(f"{scratch}/documents")
    items = [("a", "the"), ("b", "one two three four five six")]
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    kept = drop_benchmark_text(spark, spark.read.parquet(f"{scratch}/documents"), scratch)
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 3]
