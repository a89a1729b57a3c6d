"""Connected components against a plain search, with links merged in one task and in many."""

import random

import pytest

from clientflow.llm import components


@pytest.mark.parametrize("per_task", [1_000_000, 40])
def test_components(spark, monkeypatch, per_task):
    monkeypatch.setattr(components, "LINKS_PER_TASK", per_task)
    own = random.Random(3)
    links = [(own.randrange(-400, 400), own.randrange(-400, 400)) for _ in range(300)]
    links += [(1000 + k, 1001 + k) for k in range(150)] + links[:20] + [(None, 5), (7, None)]  # a long chain, repeats, nulls
    own.shuffle(links)
    top = {x: x for a, b in links if None not in (a, b) for x in (a, b)}
    for _ in top:
        for a, b in links:
            if None not in (a, b):
                top[a] = top[b] = min(top[a], top[b])
    table = spark.createDataFrame(links, "a long, b long").repartition(7)
    found = {r["node"]: r["component"] for r in components.connected_components(table).collect()}
    assert {x: found.get(x, x) for x in top} == top and set(found) <= set(top)
    assert components.connected_components(table.limit(0)).count() == 0
