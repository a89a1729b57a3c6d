"""How likely each client is to be active next month, from what clients with the same recent months did."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientflow.operators.lifecycle import CLIENT, MONTH

#: Months before the target month that make up a client's pattern.
LOOK_BACK = 3
#: Clients that a pattern's own share must outweigh: rare patterns stay close to the share of all clients.
PRIOR_CLIENTS = 20


def client_activity_forecast(gold: DataFrame, look_back: int = LOOK_BACK) -> DataFrame:
    """Each client's chance of being active in gold's latest month, as a back-test, and in the month after it.

    A client's pattern is what its last ``look_back`` months were: active,
    inactive, without a row, or before its first row. Its chance for a month
    is the share of clients that were active after the same pattern, over all
    earlier months. Nothing that gold holds for the target month or later
    enters the chance. ``was_active`` is what came about, null for the month
    after the latest. Clients whose first row is not before the target month
    have none. Without any earlier month to learn from the chance is 0.5. An
    empty gold gives an empty result.

    Each client is one row with its months; only counts by month and pattern
    are joined to it.
    """
    active = F.coalesce("is_active_banking", F.lit(False))
    clients = (
        gold.groupBy(CLIENT)
        .agg(F.collect_set(MONTH).alias("seen"), F.collect_set(F.when(active, F.col(MONTH))).alias("on"))
        .withColumn("first", F.array_min("seen"))
        .checkpoint()
    )
    latest = clients.agg(F.max(F.array_max("seen"))).first()[0] or 0

    def state(back: int):
        month = F.col("target_month") - back
        return (
            F.when(month < F.col("first"), "before")
            .when(F.array_contains("on", month), "active")
            .when(F.array_contains("seen", month), "inactive")
            .otherwise("absent")
        )

    after_first = F.when(F.col("first") <= latest, F.sequence(F.col("first") + 1, F.lit(latest + 1)))
    cases = clients.select("*", F.explode(after_first).alias("target_month")).select(
        CLIENT,
        "target_month",
        F.concat_ws(",", *[state(back) for back in range(1, look_back + 1)]).alias("pattern"),
        F.array_contains("on", F.col("target_month")).alias("was_active"),
    )
    counts = cases.groupBy("target_month", "pattern").agg(
        F.count(F.lit(1)).alias("clients"), F.count_if("was_active").alias("stayed")
    ).checkpoint()

    def chances(target: int) -> DataFrame:
        """The chance after each pattern, from the months before a target month."""
        earlier = counts.where(F.col("target_month") < target)
        total = earlier.agg(F.sum("clients"), F.sum("stayed")).first()
        share = total[1] / total[0] if total[0] else 0.5
        learnt = earlier.groupBy("pattern").agg(F.sum("clients").alias("clients"), F.sum("stayed").alias("stayed"))
        chance = (F.col("stayed") + PRIOR_CLIENTS * share) / (F.col("clients") + PRIOR_CLIENTS)
        patterns = counts.select("pattern").distinct().join(learnt, "pattern", "left")
        return patterns.select(F.lit(target).alias("target_month"), "pattern", F.coalesce(chance, F.lit(share)).alias("probability"))

    learnt = reduce(DataFrame.unionByName, [chances(target) for target in (latest, latest + 1)])
    return (
        cases.where(F.col("target_month") >= latest)
        .join(F.broadcast(learnt), ["target_month", "pattern"])  # at most 4 ** look_back rows a month
        .select(CLIENT, "target_month", "probability", F.when(F.col("target_month") <= latest, F.col("was_active")).alias("was_active"))
    )
