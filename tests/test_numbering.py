"""Row numbering and surrogate ids: laws over many partitions."""

from pyspark.sql import functions as F

from clientflow.operators.numbering import number_rows, with_surrogate_id


def test_numbers_are_one_to_n(spark, scratch):
    path = scratch + "/rows"
    spark.range(0, 5000, numPartitions=7).write.parquet(path)
    numbered = number_rows(spark.read.parquet(path), "n")
    stats = numbered.agg(F.min("n"), F.max("n"), F.count_distinct("n"), F.count("*")).first()
    assert tuple(stats) == (1, 5000, 5000, 5000)


def test_numbering_empty_input(spark):
    assert number_rows(spark.range(0).where("id < 0"), "n").count() == 0


def test_surrogate_ids_distinct_and_positive(spark):
    df = with_surrogate_id(spark.range(0, 3000, numPartitions=5).withColumnRenamed("id", "x"))
    stats = df.agg(F.min("id"), F.count_distinct("id"), F.count("*")).first()
    assert stats[0] >= 1 and stats[1] == stats[2] == 3000
