"""Join documents whose word shingles overlap, and name the groups they form.

Two documents link when the Jaccard similarity of their shingle sets reaches a
threshold. The join is exact. It follows the token-group matrix: similar
documents form groups, each group stores the union of its tokens, and a
document is compared with a group's members only if the union covers enough of
the document's tokens to allow a link.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientflow.llm.components import connected_components
from clientflow.llm.packing import ABOUT, ROWS, among, answered, ask, batch, bucket_count, by_document, home, pack, spread, unpack
from clientflow.llm.words import SPACED_LOWER, hash_words, inside, mix, text_slices, windows

#: Bits by which tokens are told apart, besides their bucket.
TOKEN_BITS = 48
#: Entries that a task gathers before it sends them on.
GATHER = 3_000_000
#: Sets that a set is compared with in each ordering; more of them once few sets are left.
LEADERS, LATE_LEADERS = 8, 32
#: Tokens, in bytes, from which a group of sets takes no more.
GROUP_BYTES = 64 << 20

_SETS = "doc_id long, n long, one long, two long, tokens binary"


def shingle_sets(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text as sorted hashes, and where each text's begin.

    A text with fewer words than a shingle has one shingle, all its words; a
    text without words has none.
    """
    hashes, offsets = hash_words(texts, SPACED_LOWER)
    counts = np.diff(offsets)
    at, sizes = inside(offsets, words)
    found = windows(hashes, words)[at]
    short = np.flatnonzero((counts > 0) & (counts < words))
    if len(short):
        alone = np.array([windows(hashes[offsets[i] : offsets[i + 1]], counts[i])[0] for i in short], np.uint64)
        found = np.insert(found, (np.cumsum(sizes) - sizes)[short], mix(alone + counts[short].astype(np.uint64)))
        sizes[short] = 1
    starts = np.r_[0, np.cumsum(sizes)]
    for a, b in zip(starts[:-1], starts[1:], strict=True):
        found[a:b].sort()
    new = np.ones(len(found), bool)
    new[1:] = found[1:] != found[:-1]
    new[starts[:-1][sizes > 0]] = True
    return found[new], np.r_[0, np.cumsum(new)][starts]


def _digests(found: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """128 bits that only equal sets share."""
    total = [np.r_[np.uint64(0), np.cumsum(x, dtype=np.uint64)] for x in (mix(found + np.uint64(1)), mix(found ^ np.uint64(0xA5A5A5A5A5A5A5A5)))]
    return tuple(x[starts[1:]] - x[starts[:-1]] for x in total)


def _similar(a: np.ndarray, b: np.ndarray, n_a: int, n_b: int, percent: int) -> bool:
    if min(n_a, n_b) * 100 < percent * max(n_a, n_b):
        return False
    both = np.concatenate([a, b])
    both.sort()
    common = int(np.count_nonzero(both[1:] == both[:-1]))
    return 100 * common >= percent * (n_a + n_b - common)


def shared_sets(documents: DataFrame, words: int, percent: int) -> DataFrame:
    """Per document its set's size and digest, and its tokens if enough of them are held by others too.

    A document can link only if other documents hold ``percent`` of its
    tokens; of those that can, only the tokens that others hold are kept.
    """
    buckets = bucket_count(documents.sparkSession)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: list[tuple] = []

        def flush() -> Iterator[pa.RecordBatch]:
            ids, sizes, one, two, tokens = (np.concatenate(x) for x in zip(*kept, strict=True))
            kept.clear()
            rows = list(ask(np.repeat(ids, sizes), tokens, None, buckets, TOKEN_BITS))
            to = home(ids, buckets)
            for bucket in np.unique(to):
                x = to == bucket
                rows.append((int(bucket), ABOUT, pack(ids[x].view(np.uint64)), pack(sizes[x].astype(np.uint64)), pack(one[x]), pack(two[x])))
            for k in range(0, len(rows), 256):
                yield batch(rows[k : k + 256])

        for whole in batches:
            for part in text_slices(whole):
                found, starts = shingle_sets(part.column("text"), words)
                kept.append((part.column("doc_id").to_numpy(), np.diff(starts), *_digests(found, starts), found))
                if sum(len(x[-1]) for x in kept) >= GATHER:
                    yield from flush()
        if kept:
            yield from flush()

    def collect(table: pa.Table) -> pa.Table:
        own, starts, values = by_document(table)
        about = [r for r in table.to_pylist() if r["kind"] == ABOUT]
        ids, n, one, two = (np.concatenate([unpack(r[k]) for r in about] or [np.zeros(0, np.uint64)]).view(np.int64) for k in ("ids", "counts", "hashes", "values"))
        order = np.lexsort((two, one, n, ids))
        order = order[np.r_[True, np.diff(ids[order]) != 0][: len(order)]]  # an id counts once
        ids, n, one, two = ids[order], n[order], one[order], two[order]
        at = np.searchsorted(own, ids)
        tokens: list[bytes | None] = []
        for i, k in enumerate(at):
            held = np.unique(values[starts[k] : starts[k + 1]]) if k < len(own) and own[k] == ids[i] else ()
            tokens.append(held.tobytes() if len(held) and 100 * len(held) >= percent * n[i] else None)
        return pa.table({"doc_id": ids, "n": n, "one": one, "two": two, "tokens": pa.array(tokens, pa.binary())})

    sent = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).where("doc_id IS NOT NULL")
    return answered(sent.mapInArrow(send, ROWS), buckets).groupBy("bucket").applyInArrow(collect, _SETS)


def near_links(sets: DataFrame, percent: int, order: int, leaders: int = LEADERS) -> DataFrame:
    """Links between components, found by comparing each set with a few before it in one of several orderings.

    Sets are ordered by their smallest token under a random order, which
    similar sets mostly share. Each is compared with the latest sets that
    linked to none before them, except those of its own component. A smallest
    token that very many sets share spans several tasks.
    """
    salts = [np.uint64(0x2545F4914F6CDD1D * (order + k + 1) % (1 << 64)) for k in range(2)]

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            tokens = [np.frombuffer(x, np.uint64) for x in part.column("tokens").to_pylist()]
            least = [pa.array([mix(x ^ salt).min() for x in tokens], pa.uint64()).view(pa.int64()) for salt in salts]
            yield pa.RecordBatch.from_arrays([*least, *part.columns], ["first", "second", *part.schema.names])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        latest: deque = deque(maxlen=leaders)
        least = None
        for part in batches:
            found = []
            for first, component, n, blob in zip(*(part.column(c).to_pylist() for c in ("first", "component", "n", "tokens")), strict=True):
                tokens = np.frombuffer(blob, np.uint64)
                if first != least:
                    latest.clear()
                    least = first
                for other, m, held in reversed(latest):
                    if other != component and _similar(tokens, held, n, m, percent):
                        found.append((component, other))
                        break
                else:
                    latest.append((component, n, tokens))
            yield _links(found)

    keyed = sets.select("doc_id", "component", "n", "tokens").mapInArrow(keys, "first long, second long, doc_id long, component long, n long, tokens binary")
    return spread(keyed, "first", "second", "doc_id").mapInArrow(compare, "a long, b long")


def _links(found: list[tuple[int, int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([x[i] for x in found], pa.int64()) for i in (0, 1)], ["a", "b"])


_GROUPS = "grp long, ids binary, components binary, n binary, counts binary, tokens binary"


def token_groups(sets: DataFrame, size: int) -> DataFrame:
    """Store sets in groups of up to ``size`` neighbours by component, one row a group; very large sets close theirs early."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[dict] = []
        held = 0

        def group() -> pa.RecordBatch:
            values = [np.array([r[k] for r in rows], np.int64) for k in ("doc_id", "component", "n")]
            counts = np.array([len(r["tokens"]) // 8 for r in rows], np.int64)
            made = [[rows[0]["doc_id"]], *[[x.tobytes()] for x in (*values, counts)], [b"".join(r["tokens"] for r in rows)]]
            rows.clear()
            return pa.RecordBatch.from_arrays([pa.array(made[0], pa.int64()), *[pa.array(x, pa.binary()) for x in made[1:]]], ["grp", "ids", "components", "n", "counts", "tokens"])

        for part in batches:
            for row in part.to_pylist():
                rows.append(row)
                held += len(row["tokens"])
                if len(rows) == size or held >= GROUP_BYTES:
                    held = 0
                    yield group()
        if rows:
            yield group()

    return spread(sets.select("component", "doc_id", "n", "tokens"), "component", "doc_id").mapInArrow(gather, _GROUPS)


def open_to_others(groups: DataFrame, percent: int) -> DataFrame:
    """Sets that other components' token unions cover by ``percent`` or more: only these can link further.

    Their tokens come in one order for all sets, those that few groups hold first.
    """
    buckets = bucket_count(groups.sparkSession)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            for row in part.to_pylist():
                counts = np.frombuffer(row["counts"], np.int64)
                tokens = np.frombuffer(row["tokens"], np.uint64)
                owners = np.repeat(np.frombuffer(row["components"], np.int64), counts)
                order = np.lexsort((owners, tokens))
                tokens, owners = tokens[order], owners[order]
                new = np.r_[True, (tokens[1:] != tokens[:-1]) | (owners[1:] != owners[:-1])]
                tokens, owners = tokens[new], owners[new]
                to = (tokens & np.uint64(0xFFFF)) * np.uint64(buckets) >> np.uint64(16)
                order = np.argsort(to.astype(np.uint16), kind="stable")
                cuts = np.searchsorted(to[order], np.arange(buckets + 1))
                made = [(int(b), row["grp"], owners[x].tobytes(), tokens[x].tobytes()) for b in np.unique(to) for x in [order[cuts[int(b)] : cuts[int(b) + 1]]]]
                yield pa.RecordBatch.from_arrays([pa.array([m[i] for m in made], t) for i, t in enumerate((pa.int32(), pa.int64(), pa.binary(), pa.binary()))], ["bucket", "grp", "owners", "tokens"])

    def meet(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        tokens = np.frombuffer(b"".join(r["tokens"] for r in rows), np.uint64)
        owners = np.frombuffer(b"".join(r["owners"] for r in rows), np.int64)
        order = np.argsort(tokens)
        heads = np.flatnonzero(np.r_[True, np.diff(tokens[order]) != 0])
        several = np.minimum.reduceat(owners[order], heads) != np.maximum.reduceat(owners[order], heads)
        known, holders = tokens[order][heads][several], np.diff(np.r_[heads, len(tokens)])[several].astype(np.uint64)
        out = []
        for row in rows:
            held = np.frombuffer(row["tokens"], np.uint64)
            held = np.unique(held[among(held, known)])
            if len(held):
                out.append((row["grp"], held.tobytes(), holders[np.searchsorted(known, held)].tobytes()))
        return pa.table({name: pa.array([x[i] for x in out], t) for i, (name, t) in enumerate((("grp", pa.int64()), ("shared", pa.binary()), ("holders", pa.binary())))})

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            for row in part.to_pylist():
                shared, holders = (np.concatenate([np.frombuffer(x[k], np.uint64) for x in row["found"]]) for k in ("shared", "holders"))
                order = np.argsort(shared)
                shared, holders = shared[order], holders[order]
                counts = np.frombuffer(row["counts"], np.int64)
                tokens = np.frombuffer(row["tokens"], np.uint64)
                hit = among(tokens, shared)
                held = np.r_[0, np.cumsum(hit)]
                groups_of = np.zeros(len(tokens), np.uint64)
                groups_of[hit] = holders[np.searchsorted(shared, tokens[hit])]
                ends = np.cumsum(counts)
                n = np.frombuffer(row["n"], np.int64)
                some = np.flatnonzero(100 * (held[ends] - held[ends - counts]) >= percent * n)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.frombuffer(row["ids"], np.int64)[some]),
                        pa.array(np.frombuffer(row["components"], np.int64)[some]),
                        pa.array(n[some]),
                        pa.array([rare_first(tokens[e - c : e], groups_of[e - c : e]).tobytes() for e, c in zip(ends[some], counts[some], strict=True)], pa.binary()),
                    ],
                    ["doc_id", "component", "n", "tokens"],
                )

    shared = groups.mapInArrow(send, "bucket int, grp long, owners binary, tokens binary").groupBy("bucket").applyInArrow(meet, "grp long, shared binary, holders binary")
    lists = shared.groupBy("grp").agg(F.collect_list(F.struct("shared", "holders")).alias("found"))
    return groups.join(lists, "grp").mapInArrow(choose, "doc_id long, component long, n long, tokens binary")


def rare_first(tokens: np.ndarray, holders: np.ndarray) -> np.ndarray:
    return tokens[np.lexsort((tokens, holders))]


def remaining_links(sets: DataFrame, percent: int, size: int = 32, queries: int = 2048) -> DataFrame:
    """Every link between sets of different components.

    Similar sets form groups; a component with many sets has groups to itself.
    The tokens of all sets must come in one order. The first token that two
    linked sets have in common leads one of them to the other's group: the set
    of the smaller component asks. What follows that token in either set bounds
    their overlap, and so the size that a partner may have; a passage that many
    texts hold comes late in all of them and leads nowhere. Of a group that is
    asked, the token union is counted first, and members are compared only if it
    covers the set well enough. A group that very many sets ask for is opened
    in several tasks.
    """

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["grp", "doc_id", "component", "members", "n"]
        for part in batches:
            counts, first, reach = [], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for n, blob in zip(part.column("n").to_pylist(), part.column("tokens").to_pylist(), strict=True):
                tokens = np.frombuffer(blob, np.int64)
                counts.append(len(tokens) - (percent * n + 99) // 100 + 1)
                first.append(tokens[: counts[-1]])
                reach.append((len(tokens) - np.arange(counts[-1])) * (100 + percent) // percent - n)
            own = part.select(names).take(pa.array(np.repeat(np.arange(len(counts)), counts)))
            yield pa.RecordBatch.from_arrays([*own.columns, pa.array(np.concatenate(first)), pa.array(np.concatenate(reach))], [*names, "token", "reach"])

    def least(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            keys = pa.array([int(np.frombuffer(x, np.int64).min()) for x in part.column("tokens").to_pylist()], pa.int64())
            yield pa.RecordBatch.from_arrays([keys, *part.columns], ["least", *part.schema.names])

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, held, home, grp = 0, 0, None, 0
        for part in batches:
            own = []
            for doc_id, room, blob in zip(*(part.column(c).to_pylist() for c in ("doc_id", "home", "tokens")), strict=True):
                if seen in (0, size) or held >= GROUP_BYTES or room != home:
                    seen, held, home, grp = 0, 0, room, doc_id
                seen += 1
                held += len(blob)
                own.append(grp)
            yield pa.RecordBatch.from_arrays([pa.array(own, pa.int64()), *part.columns[2:]], ["grp", *part.schema.names[2:]])

    columns = "doc_id long, component long, members long, n long, tokens binary"
    counted = sets.join(sets.groupBy(F.col("component").alias("own")).agg(F.count("*").alias("members")), F.col("component") == F.col("own"))
    keyed = counted.select(F.when(F.col("members") >= size, F.col("component")).alias("home"), "doc_id", "component", "members", "n", "tokens")
    keyed = keyed.mapInArrow(least, f"least long, home long, {columns}")
    members = spread(keyed, "home", "least", "doc_id").mapInArrow(number, f"grp long, {columns}").checkpoint()
    first = members.mapInArrow(prefixes, "grp long, doc_id long, component long, members long, n long, token long, reach long")
    rank = F.struct("members", "component")
    unions = first.groupBy("token", "grp").agg(F.max(rank).alias("top"), F.max("reach").alias("their_reach"), F.min("n").alias("least_n"))
    asking = first.select("token", "doc_id", "n", "reach", rank.alias("rank")).join(unions, "token").where("rank < top AND n <= their_reach AND least_n <= reach")
    pairs = asking.select("doc_id", "grp").distinct().checkpoint()
    parts = pairs.groupBy("grp").agg(F.ceil(F.count("*") / queries).cast("int").alias("parts")).checkpoint()
    asked = pairs.join(parts, "grp").select("doc_id", "grp", F.pmod(F.xxhash64("doc_id"), "parts").cast("int").alias("part"))
    asked = asked.join(members.drop("grp", "members"), "doc_id")
    copy = members.select(*[F.col(c).alias(c) for c in members.columns])  # new column ids: both sides come from one table
    opened = copy.join(parts, "grp").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).drop("parts")

    def compare(queries: pa.Table, group: pa.Table) -> pa.Table:
        held = [(r["doc_id"], r["component"], r["n"], np.frombuffer(r["tokens"], np.uint64)) for r in group.to_pylist()]
        union = np.unique(np.concatenate([np.zeros(0, np.uint64), *[x[3] for x in held]]))
        found = []
        for row in queries.to_pylist():
            tokens = np.frombuffer(row["tokens"], np.uint64)
            if len(union) and 100 * int(among_few(tokens, union)) >= percent * row["n"]:
                linked = set()
                for other, component, m, theirs in held:
                    if component != row["component"] and component not in linked and _similar(tokens, theirs, row["n"], m, percent):
                        linked.add(component)
                        found.append((row["component"], component))
        return pa.Table.from_batches([_links(found)])

    return asked.groupBy("grp", "part").cogroup(opened.groupBy("grp", "part")).applyInArrow(compare, "a long, b long")


def among_few(tokens: np.ndarray, union: np.ndarray) -> int:
    """How many of the tokens a sorted union holds."""
    near = np.minimum(np.searchsorted(union, tokens), len(union) - 1)
    return int(np.count_nonzero(union[near] == tokens))


def joined(sets: DataFrame, links: DataFrame) -> DataFrame:
    """The sets with their components merged as links between components say."""
    tops = connected_components(links).select(F.col("node").alias("component"), F.col("component").alias("top"))
    return sets.join(tops, "component", "left").withColumn("component", F.coalesce("top", "component")).drop("top")


def jaccard_components(documents: DataFrame, words: int = 5, percent: int = 75) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    ``documents`` has ``doc_id`` and ``text``; other columns are ignored. A
    document's set holds its distinct runs of ``words`` words, A-Z as a-z; a
    shorter text counts as one run. Returns one row for each ``doc_id``:

    - ``n_shingles``: the size of its set
    - ``component_id``: the smallest ``doc_id`` that links lead to, itself included

    A null or empty text has an empty set and links with nothing. Rows without
    a ``doc_id`` are left out. Of several rows with one ``doc_id`` the smallest
    set counts. An empty table gives an empty result.

    Copies count once from the start, so a text that a third of all documents
    hold costs no more than any other. Links inside a component that is already
    known are not looked for again.
    """
    sets = shared_sets(documents, words, percent).checkpoint()
    linkable = sets.where("tokens IS NOT NULL")
    distinct = linkable.groupBy("n", "one", "two").agg(F.min("doc_id").alias("doc_id"), F.first("tokens").alias("tokens")).checkpoint()
    alone = distinct.withColumn("component", F.col("doc_id"))
    grouped = joined(alone, near_links(alone, percent, 0).union(near_links(alone, percent, 2)).union(near_links(alone, percent, 4))).checkpoint()
    open_sets = open_to_others(token_groups(grouped, 256).checkpoint(), percent).checkpoint()
    late = near_links(open_sets, percent, 6, LATE_LEADERS).union(near_links(open_sets, percent, 8, LATE_LEADERS)).checkpoint()
    links = late.union(remaining_links(joined(open_sets, late), percent))
    final = joined(grouped, links).select("n", "one", "two", F.col("component").alias("component_id")).checkpoint()
    unlike = sets.where("tokens IS NULL").select("doc_id", F.col("n").alias("n_shingles"), F.col("doc_id").alias("component_id"))
    return unlike.union(linkable.join(final, ["n", "one", "two"]).select("doc_id", F.col("n").alias("n_shingles"), "component_id"))
