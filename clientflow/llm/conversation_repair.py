"""Repair the turn structure of conversations at the least cost.

A sound conversation is empty, or an optional system turn followed by pairs of
a user and an assistant turn. Turns are aligned to that grammar string at every
length it could take, as in Wagner and Fischer's edit distance. All lengths end
alike, so one table over the longest string holds them all. Cells that cannot
lie on a path as cheap as a known repair are left out, after Ukkonen.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: What edits cost: a new role, a deletion, an inserted turn, and keeping a turn that was cut off.
REROLE, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5

_NEVER = 1 << 40
_ROLES = {"u": "user", "a": "assistant"}
_SAID = re.compile(r"[^\x20\x09-\x0D]")
_LAST = re.compile(r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\Z")


def faults(turns: list[tuple[str, str]]) -> list[str]:
    """The first fault of each turn: blank, duplicate (said before in the same role), truncated, or none."""
    seen: set[tuple[str, str]] = set()
    found = []
    for turn in turns:
        if not _SAID.search(turn[1]):
            found.append("blank")
        elif turn in seen:
            found.append("duplicate")
        else:
            found.append("" if _LAST.search(turn[1])[1] in ".!?" else "truncated")
        seen.add(turn)
    return found


def _simple_repair(initials: str, gone: np.ndarray, cut_off: np.ndarray) -> int:
    """The cost of a repair found in one pass: delete every turn that does not fit the next place."""
    cost, last = 0, ""
    for initial, drop, cut in zip(initials, gone, cut_off, strict=True):
        if not drop and not cut and last + initial in ("s", "u", "su", "ua", "au"):
            last = initial
        else:
            cost += DELETE
    return cost + {"s": DELETE, "u": INSERT}.get(last, 0)


class _Alignment:
    """Costs of aligning the turns from each one on to the last ``r`` places of the grammar string."""

    def __init__(self, initials: str, found: list[str]):
        self.initials, self.n = initials, len(initials)
        self.gone = np.array([f in ("blank", "duplicate") for f in found], bool)
        self.extra = np.where([f == "truncated" for f in found], CUT_OFF, 0)
        cut = self.extra > 0
        # A turn that is cut off or must go costs DELETE at least; a path may exceed that by what is left of the known cost.
        spare = _simple_repair(initials, self.gone, cut) - DELETE * int(np.sum(self.gone | cut))
        left = np.r_[np.cumsum(~self.gone[::-1])[::-1], 0]
        sound = np.r_[np.cumsum(~(self.gone | cut)[::-1])[::-1], 0]
        self.low = np.maximum(sound - spare // DELETE - 1, 0)
        self.high = left + spare // INSERT
        self.plain: list[np.ndarray] = [np.zeros(0)] * (self.n + 1)
        self.system: list[np.ndarray] = [np.zeros(0)] * (self.n + 1)
        for i in range(self.n, -1, -1):
            self._row(i)

    def _cells(self, rows: list[np.ndarray], i: int, first: int, count: int) -> np.ndarray:
        """Row ``i`` from place ``first`` on; cells outside the band are never reached."""
        cells = np.full(count, _NEVER)
        start, end = max(first, self.low[i]), min(first + count, self.high[i] + 1)
        if start < end:
            cells[start - first : end - first] = rows[i][start - self.low[i] : end - self.low[i]]
        return cells

    def _row(self, i: int) -> None:
        first, count = int(self.low[i]), int(self.high[i] - self.low[i]) + 1
        places = np.arange(first, first + count)
        system = np.full(count, _NEVER)
        if i == self.n:
            best = INSERT * places
        else:
            best = DELETE + self._cells(self.plain, i + 1, first, count)
            system = DELETE + self._cells(self.system, i + 1, first, count)
            if not self.gone[i]:
                fits = (self.initials[i] in ("u", "a")) & (places % 2 == (self.initials[i] == "a"))  # the last place is an assistant's
                kept = self._cells(self.plain, i + 1, first - 1, count) + np.where(fits, 0, REROLE) + self.extra[i]
                best = np.minimum(best, np.where(places > 0, kept, _NEVER))
                if self.initials[i] == "s":
                    system = np.minimum(system, self.extra[i] + self._cells(self.plain, i + 1, first, count))
            best = np.minimum.accumulate(best - INSERT * places) + INSERT * places  # any number of insertions before it
        self.plain[i], self.system[i] = np.minimum(best, _NEVER), np.minimum(system, _NEVER)

    def cell(self, system: bool, i: int, r: int) -> int:
        inside = self.low[i] <= r <= self.high[i]
        return int((self.system if system else self.plain)[i][r - self.low[i]]) if inside else _NEVER

    def audit(self, system: bool, r: int) -> str:
        """The first in ASCII order of the cheapest edits that lead to a string of given length."""
        edits, i = [], 0
        while i < self.n or r:
            cost = self.cell(system, i, r)
            if i < self.n and cost == DELETE + self.cell(system, i + 1, r):
                edits.append("D")
                i += 1
            elif system:  # only a system turn can take this place
                edits.append("K")
                system, i = False, i + 1
            elif r and cost == INSERT + self.cell(False, i, r - 1):
                edits.append("I")
                r -= 1
            else:
                edits.append("K" if self.initials[i] == "au"[(r + 1) % 2] else "R")
                i, r = i + 1, r - 1
        return "".join(edits)

    def best(self) -> tuple[int, str]:
        """The least cost over all lengths, and the first audit in ASCII order that has it."""
        ends = [(self.cell(system, 0, r), system, r) for system in (False, True) for r in range(2 * system, int(self.high[0]) + 1, 2)]
        cost = min(e[0] for e in ends)
        return cost, min(self.audit(system, r) for c, system, r in ends if c == cost)


def repair(turns: list[tuple[str, str]]) -> tuple[dict[str, int], int, str, list[tuple[str, str]]]:
    """Faults by kind, the cost of the cheapest repair, its edits and the repaired turns."""
    found = faults(turns)
    initials = "".join((role or " ")[0] for role, _ in turns)
    counts = {kind: found.count(kind) for kind in ("blank", "duplicate", "truncated")}
    counts["illegal"] = sum(initials[k : k + 2] not in ("su", "ua", "au") for k in range(len(turns) - 1))
    cost, audit = _Alignment(initials, found).best()
    repaired, i, last = [], 0, ""
    for edit in audit:
        role, text = turns[i] if edit != "I" else ("", "")
        i += edit != "I"
        if edit != "D":
            role = role if edit == "K" else _ROLES["a" if last == "u" else "u"]
            repaired.append((role, text))
            last = role[0]
    return counts, cost, audit, repaired


_RESULT = (
    "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
    "repaired array<struct<role:string,text:string>>"
)


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """Find the faults of each conversation and repair it with the cheapest edits.

    ``conversations`` has a row for each turn: ``conv_id``, ``turn``, ``role`` and
    ``text``; other columns are ignored. Turns come in the order of ``turn``, nulls
    first; rows of one turn by role and text. Returns a row for each ``conv_id``,
    null included:

    - ``gaps``: turn numbers missing between the smallest and the largest
    - ``blank``, ``duplicate``, ``truncated``: turns by their first fault
    - ``illegal``: neighbours that are not system-user, user-assistant or assistant-user
    - ``cost`` and ``audit``: the cheapest edits, a letter each: Keep, Rerole,
      Delete, Insert; of equally cheap ones the first in ASCII order
    - ``repaired``: the turns after these edits

    A null role or text counts as one space. An empty table gives an empty
    result. Rows of a conversation are sorted by Spark and read one
    conversation at a time; only its own turns are held.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def about(conv_id: int | None, rows: list[dict]) -> dict:
            counts, cost, audit, repaired = repair([(r["role"], r["text"]) for r in rows])
            numbers = {r["turn"] for r in rows} - {None}
            gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
            turns = [{"role": role, "text": text} for role, text in repaired]
            return {"conv_id": conv_id, "gaps": gaps, **counts, "cost": cost, "audit": audit, "repaired": turns}

        schema = pa.schema(
            [("conv_id", pa.int64()), *[(c, pa.int64()) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]]
            + [("audit", pa.string()), ("repaired", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))]
        )
        rows: list[dict] = []
        for part in batches:
            done = []
            for row in part.to_pylist():
                if rows and rows[0]["conv_id"] != row["conv_id"]:
                    done.append(about(rows[0]["conv_id"], rows))
                    rows = []
                rows.append(row)
            yield pa.RecordBatch.from_pylist(done, schema)
        if rows:
            yield pa.RecordBatch.from_pylist([about(rows[0]["conv_id"], rows)], schema)

    def text(column: str):
        return F.coalesce(F.col(column).cast("string"), F.lit(" ")).alias(column)

    turns = conversations.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), text("role"), text("text"))
    return turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(run, _RESULT)
