"""Token alignment, fingerprints and conversation repair, against brute force on made-up texts and turns."""

import heapq
import os
import random
import re
from collections import Counter, defaultdict

import pytest
import xxhash
from pyspark.sql import functions as F

from clientflow.llm.conversation_repair import faults, repair, repair_conversations
from clientflow.llm.jobs import repaired_conversations
from clientflow.llm.simhash import simhash_components
from clientflow.llm.token_alignment import align_tokens, weigh_links


@pytest.fixture(scope="module")
def vocabularies():
    folder = os.environ["TOKENIZER_DIR"]
    return f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model"


def _spans(ids, pieces):
    start, out = 0, []
    for k in ids:
        out.append((start, start + len(pieces[k]), k))
        start = out[-1][1]
    return out


def test_links_match_brute_force(documents, prose, vocabularies):
    import sentencepiece
    import tokenizers

    from clientflow.llm.token_alignment import load_sides

    one = tokenizers.Tokenizer.from_file(vocabularies[0])
    one.encode_special_tokens = True
    two = sentencepiece.SentencePieceProcessor(model_file=vocabularies[1])
    with open(vocabularies[0], "rb") as a, open(vocabularies[1], "rb") as b:
        sides = load_sides(a.read(), b.read())
    rows = [(1, "Hello, world"), (2, "Hello, world"), (3, None), (4, ""), (5, "a  b\n\n é 中文 <|endoftext|> it's </s>"), (None, prose(1, 150)), (5, " "), (6, "x" * 700)]
    expected, held = [], Counter()
    for i, text in rows:
        ids = (one.encode(" " + text, add_special_tokens=False).ids, two.encode(text)) if text else ([], [])
        if not text or any(b"".join(s.pieces[k] for k in x) != (" " + text).encode() for s, x in zip(sides, ids, strict=True)):
            expected.append((i, 0, 0, 0, "", []))
            continue
        a, b = (_spans(x, s.pieces) for s, x in zip(sides, ids, strict=True))
        links = [(p, q) for s, e, p in a for s2, e2, q in b if s < e2 and s2 < e]
        groups, start = [], 0
        for end in sorted({e for _, e, _ in a} & {e for _, e, _ in b}):
            groups.append("|".join(",".join(str(k) for s, e, k in x if start <= s and e <= end) for x in (a, b)))
            start = end
        held.update(set(links))
        expected.append((i, len(a), len(b), len(groups), ";".join(groups), links))
    best = defaultdict(int)
    for (a, _), count in held.items():
        best[a] = max(best[a], count)
    expected = [(*r[:4], len(r[5]), r[4], sum(held[x] == best[x[0]] for x in r[5]), sum(held[x] for x in r[5])) for r in expected]
    found = weigh_links(align_tokens(documents(rows), *vocabularies)).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "n_best", "count_sum")
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(expected, key=repr)


@pytest.mark.parametrize("node_size", [30, 4096])
def test_fingerprint_groups_match_brute_force(documents, prose, node_size):
    base = prose(7, 200).split()
    rows = [(1, None), (2, ""), (3, "one"), (4, "One"), (None, "one"), (5, "\x0b\t "), (6, "a b c d"), (7, "a  B c\nd"), (None, prose(8, 40))]
    for k in range(60):  # near copies of one text
        words = list(base)
        for at in range(k % 7):
            words[(37 * k + 11 * at) % 200] = f"changed{k}"
        rows.append((100 - k, " ".join(words)))
    prints = []
    for _, text in rows:
        words = re.sub("[A-Z]", lambda m: m[0].lower(), text or "").split()
        hashes = [xxhash.xxh64_intdigest(" ".join(words[k : k + 4]), 42) for k in range(max(1, len(words) - 3))] if words else []
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    top = list(range(len(rows)))
    for _ in rows:
        for a in range(len(rows)):
            for b in range(len(rows)):
                if (prints[a] ^ prints[b]).bit_count() <= 4:
                    top[a] = top[b] = min(top[a], top[b])
    least = {t: min((i for (i, _), own in zip(rows, top, strict=True) if own == t and i is not None), default=None) for t in top}
    expected = [(i, f"{p:016x}", least[t]) for (i, _), p, t in zip(rows, prints, top, strict=True)]
    found = simhash_components(documents(rows), node_size=node_size).collect()
    assert sorted(map(tuple, found), key=repr) == sorted(expected, key=repr)


def _cheapest(turns):
    """The cheapest edits by a shortest-path search over turns and grammar states."""
    found = faults(turns)
    waiting, seen = [(0, "", 0, "")], set()
    while True:
        cost, audit, i, last = heapq.heappop(waiting)
        if (i, last) in seen:
            continue
        seen.add((i, last))
        if i == len(turns) and last in ("", "a"):
            return cost, audit
        then = "a" if last == "u" else "u"
        heapq.heappush(waiting, (cost + 5, audit + "I", i, then))
        if i < len(turns):
            heapq.heappush(waiting, (cost + 2, audit + "D", i + 1, last))
            if found[i] in ("", "truncated"):
                cost += 5 * (found[i] == "truncated")
                if turns[i][0][0] == then or (turns[i][0][0] == "s" and not last):
                    heapq.heappush(waiting, (cost, audit + "K", i + 1, turns[i][0][0]))
                heapq.heappush(waiting, (cost + 1, audit + "R", i + 1, then))


def test_repairs_are_the_cheapest():
    made = random.Random(3)
    for _ in range(1500):  # made-up turns, most of them in turn, with every kind of fault
        turns = [
            (made.choice(["user", "assistant", "system", " ", "tool"]) if made.random() < 0.3 else ("user", "assistant")[k % 2], made.choice(["a.", "b!", "c?", "cut", "", " ", "x.", "y. ", "z."]))
            for k in range(made.randrange(10))
        ]
        _, cost, audit, repaired = repair(turns)
        assert (cost, audit) == _cheapest(turns), turns
        assert re.fullmatch("(s?(ua)+)?", "".join(role[0] for role, _ in repaired))


def test_conversations_keep_every_id(spark):
    """Made-up turns: a gap, a copy, a null turn, nulls as text, and an id without turns."""
    rows = [(1, 0, "user", "Hi."), (1, 0, "user", "Hi."), (1, 3, "assistant", "Yes."), (2, None, None, None), (2, 5, "assistant", "So"), (None, 1, "user", "Well?")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("cost", F.lit("clash"))
    found = {r["conv_id"]: tuple(r)[1:-1] + ([tuple(t) for t in r["repaired"]],) for r in repair_conversations(turns).collect()}
    assert found == {
        1: (2, 0, 1, 0, 1, 2, "KDK", [("user", "Hi."), ("assistant", "Yes.")]),
        2: (0, 1, 0, 1, 1, 4, "DD", []),
        None: (0, 0, 0, 0, 0, 2, "D", []),
    }
    every = repaired_conversations(turns, spark.createDataFrame([(1,), (9,), (None,)], "conv_id long"))
    digests = {r["conv_id"]: r for r in every.collect()}
    assert digests.keys() == {1, 9, None} and digests[9]["audit"] == "" and digests[9]["cost"] == 0
    assert digests[9]["repaired_sha256"] == "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"


def test_empty_tables_give_no_rows(spark, documents, vocabularies):
    none = documents([])
    assert simhash_components(none).count() == weigh_links(align_tokens(none, *vocabularies)).count() == 0
    assert repair_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
