"""Repeated passages, near copies and benchmark passages, against brute force on made-up texts."""

from collections import Counter
from itertools import combinations

from clientflow.llm import decontaminate
from clientflow.llm.decontaminate import find_benchmark_text
from clientflow.llm.jaccard_join import jaccard_components
from clientflow.llm.repeated_passages import remove_repeats


def _odd_rows(prose):
    shared = prose(1, 60)
    long_text = prose(2, 4000)
    near = long_text.split()
    near[100] = near[2000] = "changed"
    return [
        (1, f"{prose(3, 30)} {shared} {prose(4, 20)}"),
        (2, f"{shared} {prose(5, 50)}"),
        (3, None), (4, ""), (5, "  \n "), (6, "two words"), (7, "Two  WORDS"),
        (8, long_text), (9, " ".join(near)), (10, long_text),
        (11, f"{prose(6, 40)} {prose(6, 40)}"),
        (12, "é ü\x00 ß " * 30),
    ]


def test_repeats_match_brute_force(documents, prose):
    passage = prose(40, 45)
    rows = [
        *_odd_rows(prose),
        # Texts of different lengths without an id, and under one id; some are copies.
        (None, f"{prose(41, 900)} {passage}"), (None, prose(42, 70)), (None, f"{passage} {prose(43, 300)}"), (None, None),
        (20, prose(44, 60)), (20, f"{prose(45, 700)} {passage}"), (20, prose(46, 200)),
        *[(None, prose(47, 50))] * 4, *[(21, prose(48, 50))] * 2,
    ]
    split = [(i, (t or "").encode().split()) for i, t in rows]
    seen = Counter(tuple(w[k : k + 35]) for _, w in split for k in range(len(w) - 34))
    expected = []
    for i, words in split:
        out = set()
        for k in range(len(words) - 34):
            if seen[tuple(words[k : k + 35])] > 1:
                out |= set(range(k, k + 35))
        kept = b" ".join(w for k, w in enumerate(words) if k not in out).decode()
        expected.append((i, len(words), len(out), kept))
    found = remove_repeats(documents(rows)).select("doc_id", "n_words", "n_removed", "kept_text").collect()
    assert sorted(map(tuple, found), key=repr) == sorted(expected, key=repr)


def test_near_copies_match_brute_force(documents, prose):
    rows = _odd_rows(prose)
    base = prose(9, 120).split()
    for k in range(12):  # a chain in which neighbours are alike and the ends are not
        base = [*base[8:], *prose(100 + k, 8).split()]
        rows.append((50 + k, " ".join(base)))
    sets = {}
    for i, text in rows:
        words = (text or "").lower().split()
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    top = {i: i for i in sets}
    for _ in sets:
        for a, b in combinations(sets, 2):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                top[a] = top[b] = min(top[a], top[b])
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jaccard_components(documents(rows)).collect()}
    assert found == {i: (len(sets[i]), top[i]) for i in sets}


def test_benchmark_passages(spark, documents, prose):
    item, short = prose(20, 30), "only four words here"
    tests = spark.createDataFrame([(1, item), (2, short), (3, None), (4, ""), (None, prose(21, 12)), (1, item)], "item_id long, text string")
    shared = " ".join(item.split()[5:17]).upper()
    rows = [(1, f"{prose(22, 9)} {shared} {prose(23, 9)}"), (2, f"so: ONLY four, words-here!"), (3, " ".join(item.split()[:9])), (4, None), (5, prose(21, 12))]
    found = {r["doc_id"]: ([tuple(s) for s in r["spans"]], r["items"]) for r in find_benchmark_text(documents(rows), tests).collect()}
    assert found == {1: ([(9, 21)], ["1"]), 2: ([(1, 5)], ["2"]), 3: ([], []), 4: ([], []), 5: ([(0, 12)], [])}


def test_benchmark_in_parts_gives_the_same_rows(spark, documents, prose, monkeypatch):
    words = prose(30, 60).split()
    items = [(k, " ".join(words[k : k + 15])) for k in range(0, 45, 5)]
    tests = spark.createDataFrame([*items, (None, prose(31, 12))], "item_id long, text string")
    whole = " ".join(words)
    rows = documents([(1, whole), (1, whole), (1, prose(31, 12)), (None, " ".join(words[:20])), (None, prose(32, 20)), (None, None), (2, ""), (3, None)])

    def found():
        return sorted(repr(r) for r in find_benchmark_text(rows, tests).collect())

    one = found()
    monkeypatch.setattr(decontaminate, "PART_BYTES", 300)
    assert len(one) == 8 and found() == one


def test_empty_tables(documents, spark):
    none = documents([])
    assert remove_repeats(none).count() == jaccard_components(none).count() == 0
    assert find_benchmark_text(none, spark.createDataFrame([], "item_id long, text string")).count() == 0
