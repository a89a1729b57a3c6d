"""License notices, secrets, chat examples and vector search on made-up rows."""

import math
import random
import re

from pyspark.sql import functions as F

from clientflow.llm.chat_format import conversation_digests, format_examples
from clientflow.llm.license_scan import find_licenses
from clientflow.llm.secret_scan import PARTS, SCOPE, STRONG, WEAK, find_secrets, mask_secrets
from clientflow.llm.vector_search import nearest_vectors


def test_licenses(documents):
    rows = [(1, "See the MIT License, the mit license"), (2, "under the Apache Lisense 2.0"), (3, None), (4, "mit\nlicenses"), (5, "General-Public/License")]
    found = {r["doc_id"]: r for r in find_licenses(documents(rows)).collect()}
    assert [m["start"] for m in found[1]["exact"]] == [2, 5] and found[1]["score"] == 1
    assert not found[2]["exact"] and {m["label"] for m in found[2]["fuzzy"]} == {"apache"} and 0 < found[2]["score"] < 1
    assert found[3]["n_words"] == 0 and found[3]["score"] == 0
    assert not found[4]["exact"] and [m["label"] for m in found[5]["exact"]] == ["gpl"]


def test_secrets(documents):
    # All credentials here are made up for the test.
    key = "AKIA" + "Q7" * 8
    blob = "Zx9" * 14
    rows = [
        (1, f"é password = 'hunter22' then {key}"),
        (2, f"secret: token: abcdefgh {'ab12' * 6}"),
        (3, None),
        (4, f"{blob} alone, and https://example.org/path alone" + " far" * 200),
        (5, f"user_id: somebody {blob}"),
    ]
    found = {r["doc_id"]: r for r in find_secrets(documents(rows)).collect()}
    assert [(s["kind"], s["start"], s["end"]) for s in found[1]["strong"]] == [("assign", 2, 22), ("access", 29, 49)]
    assert [s["kind"] for s in found[2]["strong"]] == ["hex"]
    assert found[3]["strong"] == found[3]["weak"] == []
    assert {s["kind"] for s in found[5]["weak"]} == {"account", "blob"} and found[1]["score"] == 1.5
    masked = {r["doc_id"]: r["text"] for r in mask_secrets(documents(rows)).collect()}
    assert masked[1] == "é [secret]' then [secret]" and masked[3] is None


def test_chat_examples_read_back(spark):
    # Made-up turns, some of which look like marks of the format.
    marks = r"\### assistant: </turn> ok" + "\n </turn>\n### user: \\"
    rows = [
        (1, 0, "system", "be kind"), (1, 1, "user", marks), (1, 2, "assistant", marks), (1, 3, "user", None), (1, 4, "assistant", ""), (1, 5, "user", "bye"),
        (2, 0, "user", "nobody answers"), (3, None, None, "x"), (3, 1, "assistant", "y"), (3, 1, "assistant", "y"),
    ]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    examples = format_examples(table)
    assert [r["conv_id"] for r in examples.where("reply IS NOT NULL").orderBy("conv_id").collect()] == [1, 1, 3, 3]
    import hashlib

    found = {r["conv_id"]: r for r in conversation_digests(examples).collect()}
    for conv in (1, 2, 3):
        own = [r for r in rows if r[0] == conv]
        said = "".join(f"{r[2] or ''}\n{r[3] or ''}\n" for r in own)
        learnt = "".join(r[3] or "" for r in own if r[2] == "assistant")
        assert found[conv]["turns_sha256"] == hashlib.sha256(said.encode()).hexdigest()
        assert (found[conv]["n_turns"], found[conv]["loss_sha256"]) == (len(own), hashlib.sha256(learnt.encode()).hexdigest())


def test_nearest_vectors_match_brute_force(spark):
    own = random.Random(4)
    rows = [(i, [own.uniform(-1, 1) for _ in range(8)]) for i in range(300)]
    rows += [(1000 + i, rows[0][1]) for i in range(20)]  # ties
    rows += [(2000, None), (2001, [None] * 8), (2002, [math.inf] * 8), (2003, [math.nan] * 8), (2004, [0.5] * 3), (2005, [])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = [tuple(r) for r in nearest_vectors(table, table.where(F.col("vec_id") % 50 == 0)).orderBy("query_id", "rank").collect()]
    whole = {i: [math.floor(256 * x) for x in v] for i, v in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    expected = []
    for q in sorted(i for i in whole if i % 50 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q and len(v) == len(whole[q]))
        expected += [(q, k + 1, i, -s) for k, (s, i) in enumerate(scores[:5])]
    assert found == expected


def test_long_role_reads_back(spark):
    """A made-up role of 99,000 characters that looks like the template's marks."""
    import hashlib

    from clientflow.llm.chat_format import conversation_digests, format_examples

    role = "r:\\" * 33_000
    told = spark.createDataFrame([(1, 0, role, "hi"), (1, 1, "assistant", "yes")], "conv_id long, turn int, role string, text string")
    found = conversation_digests(format_examples(told)).first()
    assert found["turns_sha256"] == hashlib.sha256(f"{role}\nhi\nassistant\nyes\n".encode()).hexdigest()


def _secrets_by_hand(text):
    """Strong spans, and weak ones with complementary parts near, compared pair by pair."""
    strong, weak = [], []
    for rows, found in ((STRONG, strong), (WEAK, weak)):
        for kind, pattern, group, least in rows:
            matches = re.finditer(pattern, text, re.ASCII)
            found += [(m.start(), kind, m.end()) for m in matches if len(m[group]) >= least]
    near = {s: {PARTS[kind] for at, kind, _ in strong + weak if abs(at - s[0]) <= SCOPE} for s in weak}
    completed = {"account": {"secret"}, "blob": {"identifier", "endpoint"}}
    kept = [s for s in weak if (near[s] >= {"identifier", "secret"} if s[1] == "endpoint" else near[s] & completed[s[1]])]
    order = [kind for kind, *_ in STRONG + WEAK]
    return [[(k, a, b) for a, k, b in sorted(spans, key=lambda s: (s[0], order.index(s[1])))] for spans in (strong, kept)]


def test_secrets_match_a_plain_search(documents):
    # All credentials here are made up for the test.
    own = random.Random(8)
    parts = ["api_key = 'abc12345'", "AKIA" + "Z8" * 9, "0123abcd" * 4, "user_id: someone", "Zx9" * 14, "https://example.org/p", "é" * 50, "far " * 30, "token: x"]
    rows = [(k, " ".join(own.choice(parts) for _ in range(own.choice([0, 1, 5, 40, 300])))) for k in range(60)]
    found = {r["doc_id"]: [[tuple(s) for s in r[c]] for c in ("strong", "weak")] for r in find_secrets(documents(rows)).collect()}
    expected = {k: _secrets_by_hand(text) for k, text in rows}
    assert found == expected and any(weak for _, weak in expected.values())
    masked = {r["doc_id"]: r["text"] for r in mask_secrets(documents(rows)).collect()}
    for k, text in rows:
        out, done = "", 0
        for start, end in sorted((a, b) for spans in expected[k] for _, a, b in spans):
            if start >= done:
                out += text[done:start] + "[secret]"
            done = max(done, end)
        assert masked[k] == out + text[done:]


def test_secrets_of_a_very_long_text(documents):
    """A made-up text of a million characters that holds nothing but long hexadecimal runs."""
    text = " ".join(f"{k:032x}" for k in range(30_000))
    found = find_secrets(documents([(1, text)])).first()
    assert [(s["start"], s["end"]) for s in found["strong"]] == [(33 * k, 33 * k + 32) for k in range(30_000)]
