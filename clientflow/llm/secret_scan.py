"""Find credentials in texts, and link the parts of multipart ones.

Assignments, access keys and long hexadecimal runs are reported as they are.
Other strings are too common to report alone: account names, random-looking
runs, service addresses. They count as parts of a credential only where
complementary parts stand near, which an interval join within each text
decides. Everything is done by Spark's own functions.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters within which parts of one credential stand.
SCOPE = 200

_ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Kind, pattern, the group whose length counts, and the least length.
STRONG = (("assign", _ASSIGN, 2, 6), ("access", "AKIA[A-Z0-9]{16,}", 0, 20), ("hex", "[0-9a-f]{24,}", 0, 24))
#: The same for weak candidates, with the kinds that complete each: one kind of every group must be near.
WEAK = (
    ("account", r"(?i)\b(?:user|login|account|client)(?:_?name|_?id)?\x20*[:=]\x20*[A-Za-z0-9_.@-]+", 0, 6),
    ("blob", r"(?<![A-Za-z0-9/+])[A-Za-z0-9/+]{32,}(?![A-Za-z0-9/+])", 0, 32),
    ("endpoint", r"""https?://[^\s"'<>]+""", 0, 12),
)
#: The part of a credential that each kind can be, and the parts that complete a weak candidate: one of every group.
PARTS = {"access": "identifier", "account": "identifier", "assign": "secret", "hex": "secret", "blob": "secret", "endpoint": "endpoint"}
_COMPLETE = {"account": (("secret",),), "blob": (("identifier", "endpoint"),), "endpoint": (("identifier",), ("secret",))}

_SPAN = "struct<kind:string,start:int,end:int>"
#: Places that are merged at once; see ``_running``.
_BLOCK = 64


def _running(values: Column, kind: str, merge: Callable[[Column, Column], Column], depth: int = 2) -> Column:
    """Each place of an array merged with all places before it, as in a running total.

    A list that grows by one place is copied each time. So running totals are
    made within blocks, and then, in the same way, over the blocks' own totals:
    the time grows with the length of the array, not with its square.
    """

    def along(block: Column) -> Column:
        start = F.struct(F.lit(None).cast(kind).alias("last"), F.array().cast(f"array<{kind}>").alias("all"))

        def step(done: Column, value: Column) -> Column:
            added = F.when(done["last"].isNull(), value).otherwise(merge(done["last"], value))
            return F.transform(F.array(added), lambda x: F.struct(x.alias("last"), F.concat(done["all"], F.array(x)).alias("all")))[0]

        return F.aggregate(block, start, step, lambda done: done["all"])

    if depth == 0:
        return along(values)

    def in_blocks(whole: Column) -> Column:
        starts = F.when(F.size(whole) > 0, F.sequence(F.lit(1), F.size(whole), F.lit(_BLOCK))).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda first: along(F.slice(whole, first, _BLOCK)))

    def joined(blocks: Column) -> Column:
        totals = _running(F.transform(blocks, lambda b: F.element_at(b, -1)), kind, merge, depth - 1)
        before = F.concat(F.array(F.lit(None).cast(kind)), totals)
        later = F.zip_with(blocks, before, lambda b, t: F.when(t.isNull(), b).otherwise(F.transform(b, lambda x: merge(t, x))))
        return F.flatten(F.filter(later, lambda b: b.isNotNull()))

    return _with(_with(values, in_blocks), joined)


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _spans(kind: str, matches: Column, counted: Column, between: Column, least: int) -> Column:
    """Where matches stand, from their own lengths and those of the text between them."""
    steps = F.zip_with(F.slice(between, F.lit(1), F.size(matches)), matches, lambda b, m: F.char_length(b) + F.char_length(m))
    ends = _running(steps, "int", lambda a, b: a + b)
    sizes = F.zip_with(matches, counted, lambda m, c: F.struct(F.char_length(m).alias("size"), F.char_length(c).alias("counted")))
    spans = F.zip_with(sizes, ends, lambda s, end: F.when(s["counted"] >= least, F.struct(F.lit(kind).alias("kind"), (end - s["size"]).alias("start"), end.alias("end"))))
    return F.filter(spans, lambda s: s.isNotNull()).cast(f"array<{_SPAN}>")


def _linked(spans: Column) -> Column:
    """Weak candidates with complementary parts in scope, from all spans by start.

    An interval join along the text: the nearest start of each part on either
    side of a span decides whether one lies within its scope.
    """
    names = sorted(set(PARTS.values()))
    kind = "struct<" + ",".join(f"{n}:int" for n in names) + ">"

    def starts(s: Column) -> Column:
        part = F.element_at(F.create_map(*[F.lit(x) for pair in PARTS.items() for x in pair]), s["kind"])
        return F.struct(*[F.when(part == n, s["start"]).alias(n) for n in names])

    def nearest(choose: Callable[..., Column]) -> Callable[[Column, Column], Column]:
        return lambda a, b: F.struct(*[choose(a[n], b[n]).alias(n) for n in names])

    def link(ordered: Column) -> Column:
        own = F.transform(ordered, starts)
        before = _running(own, kind, nearest(F.greatest))
        after = F.reverse(_running(F.reverse(own), kind, nearest(F.least)))
        placed = F.zip_with(F.zip_with(ordered, before, lambda s, b: F.struct(s.alias("span"), b.alias("before"))), after, lambda s, a: F.struct(s["span"].alias("span"), s["before"].alias("before"), a.alias("after")))

        def near(p: Column, part: str) -> Column:
            close = (p["span"]["start"] - p["before"][part] <= SCOPE, p["after"][part] - p["span"]["start"] <= SCOPE)
            return F.coalesce(close[0], F.lit(False)) | F.coalesce(close[1], F.lit(False))

        def complete(p: Column) -> Column:
            wanted = {k: reduce(and_, [reduce(or_, [near(p, part) for part in group]) for group in groups]) for k, groups in _COMPLETE.items()}
            return reduce(or_, [(p["span"]["kind"] == k) & found for k, found in wanted.items()])

        return F.transform(F.filter(placed, complete), lambda p: p["span"])

    return _with(spans, link)


def find_secrets(documents: DataFrame, text: str = "text") -> DataFrame:
    """Add ``strong`` and ``weak``: arrays of kind, start and end (in characters, end exclusive) by start.

    Each kind of ``STRONG`` is matched from left to right without overlaps, and
    matches that are too short are dropped. A candidate of ``WEAK`` is reported
    only if parts that complete it begin within ``SCOPE`` characters. All other
    columns stay; columns already named ``strong`` or ``weak`` are replaced. A
    null text counts as empty. Rows are independent of each other.
    """
    body = F.coalesce(F.col(text).cast("string"), F.lit(""))
    none = F.array().cast("array<string>")
    matched = documents.withColumn("strong", F.lit(None)).withColumn("weak", F.lit(None))
    names = {kind: f"_{kind}" for kind, *_ in STRONG + WEAK}
    found = matched.withColumns({names[kind]: F.regexp_extract_all(body, F.lit(pattern), F.lit(0)) for kind, pattern, _, _ in STRONG + WEAK})
    long_enough = {
        kind: F.col(names[kind]) if not group else F.when(F.size(names[kind]) > 0, F.regexp_extract_all(body, F.lit(pattern), F.lit(group))).otherwise(none)
        for kind, pattern, group, _ in STRONG + WEAK
    }
    spans = found.withColumns(
        {
            names[kind]: F.when(
                F.array_max(F.transform(names[kind], F.char_length)) >= least,
                _spans(kind, F.col(names[kind]), long_enough[kind], F.split(body, pattern, -1), least),
            ).otherwise(F.array().cast(f"array<{_SPAN}>"))
            for kind, pattern, _, least in STRONG + WEAK
        }
    )
    everything = by_start(F.concat(*names.values()))
    weak = F.when(F.size(F.concat(*[names[kind] for kind, *_ in WEAK])) > 0, _linked(everything)).otherwise(F.array().cast(f"array<{_SPAN}>"))
    return spans.withColumns({"strong": by_start(F.concat(*[names[k] for k, *_ in STRONG])), "weak": weak}).drop(*names.values())


def by_start(spans: Column) -> Column:
    """Spans by start, then in the order in which the kinds are listed."""
    rank = F.create_map(*[F.lit(x) for k, (kind, *_) in enumerate(STRONG + WEAK) for x in (kind, k)])
    keyed = F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.element_at(rank, s["kind"]).alias("rank"), s["end"].alias("end"), s["kind"].alias("kind")))
    return F.transform(F.array_sort(keyed), lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def mask_secrets(documents: DataFrame) -> DataFrame:
    """Replace every secret that is found in ``text`` by ``[secret]``; texts without one stay as they are."""
    found = find_secrets(documents)
    spans = by_start(F.concat("strong", "weak"))

    def mask(wide: Column) -> Column:
        """``wide`` holds four bytes a character, so that a part is cut out without reading what precedes it."""

        def part(start: Column, length: Column) -> Column:
            return F.decode(F.substring(wide, start * 4 + 1, length * 4), "UTF-32")

        def parts(ordered: Column) -> Column:
            ends = F.concat(F.array(F.lit(0)), _running(F.transform(ordered, lambda s: s["end"]), "int", F.greatest))
            placed = F.zip_with(ordered, ends, lambda s, done: F.struct(s["start"].alias("start"), done.alias("done")))
            # A span that overlaps the one before only makes it longer; the last place is the text after all spans.
            pieces = F.transform(
                placed,
                lambda p: F.when(p["start"].isNull(), part(p["done"], F.char_length("text") - p["done"]))
                .when((p["start"] >= p["done"]), F.concat(part(p["done"], p["start"] - p["done"]), F.lit("[secret]")))
                .otherwise(""),
            )
            return F.array_join(pieces, "")

        return _with(spans, parts)

    masked = _with(F.encode("text", "UTF-32"), mask)
    return found.withColumn("text", F.when(F.size(spans) > 0, masked).otherwise(F.col("text"))).drop("strong", "weak")
