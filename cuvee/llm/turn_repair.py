"""Repair of conversations whose turns are missing, repeated, blank or under a wrong role.

A sound conversation is empty or has an optional system turn, then user and assistant turns in
pairs. Each turn is kept (K), deleted (D) or given another role (R), and empty turns can be
inserted (I) anywhere; every edit has a cost. The cheapest edits are found by iterative
deepening A*: a depth-first search tries edits in ASCII order within a cost bound, which
rises to the next possible cost until a sound end is reached. The first path found is thus
the cheapest one, and the least in ASCII order among equals.

What a failed search shows, that a state needs more than the cost left, stays in a table
for all later ones. Long conversations are searched from their end, a stretch at a time, so
that work grows with their length and not with its square.

Defined cases: turns are ordered by number, nulls first, then by role and text. A null role
or text is a single space. Blank turns and repeats of an earlier turn (same role and text)
must go; a turn that stops without ``.``, ``!`` or ``?`` may stay at a cost. One conversation
is repaired in one task.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuvee.llm.storage import bound_batches
from cuvee.llm.text import SPACES

DELETE, INSERT, RENAME, UNFINISHED = 3, 2, 2, 1
STRETCH = 64            # turns searched at a time, from the end of a conversation

# States of a sound conversation: nothing yet, after system, after user, after assistant.
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = {EMPTY: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT},
           ASSISTANT: {"u": USER}}
EXPECTED = {EMPTY: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLES = {USER: "user", ASSISTANT: "assistant"}
AT_END = (0, 2 * INSERT, INSERT, 0)         # cost of reaching a sound end from each state
SOUND_PAIRS = ("su", "ua", "au")

Node = tuple[int, int]      # turns behind, state


def faults(turns: Sequence[tuple[str, str]]) -> list[str]:
    """The first fault of each (role, text): blank, duplicate, truncated or none ("")."""
    seen, found = set(), []
    for role, text in turns:
        words = text.strip(SPACES)
        found.append("blank" if not words else "duplicate" if (role, text) in seen
                     else "" if words[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return found


class EditSearch:
    """Cheapest edits of one conversation, from its role initials and faults."""

    def __init__(self, initials: Sequence[str], found: Sequence[str]):
        self.initials = initials
        self.goes = [f in ("blank", "duplicate") for f in found]
        self.extra = [UNFINISHED if f == "truncated" else 0 for f in found]
        self.end = len(initials)
        # A lower bound of the cost still to come, for each turn and state.
        self.least: list[list[int]] = [[0] * 4 for _ in initials] + [list(AT_END)]

    def _estimate(self, start: int, known: int) -> None:
        """First bounds for a stretch, on top of the exact costs at its end.

        Each edit costs two at least and mends at most two unsound pairs.
        """
        cost = min(self.least[known])
        for i in reversed(range(start, known)):
            cost += DELETE if self.goes[i] else self.extra[i]
            if i + 1 < known and not self.goes[i] and not self.goes[i + 1]:
                cost += self.initials[i] + self.initials[i + 1] not in SOUND_PAIRS
            self.least[i] = [cost] * 4

    def edits(self, node: Node) -> Iterator[tuple[str, int, Node]]:
        """Possible edits in ASCII order, with their cost and where they lead."""
        i, state = node
        if i < self.end:
            yield "D", DELETE, (i + 1, state)
        yield "I", INSERT, (i, EXPECTED[state])
        if i < self.end and not self.goes[i]:
            if self.initials[i] in FOLLOWS[state]:
                yield "K", self.extra[i], (i + 1, FOLLOWS[state][self.initials[i]])
            yield "R", RENAME + self.extra[i], (i + 1, EXPECTED[state])

    def _first_path(self, start: Node, known: int | None) -> str | None:
        """The first path within the least cost of ``start``, or None after raising that cost.

        It leads to a sound end, or only to turn ``known``, from where all costs are exact.
        """
        least, bound = self.least, self.least[start[0]][start[1]]
        path, stack = [], [(start, 0, self.edits(start))]
        while stack:
            (i, state), spent, options = stack[-1]
            if i == known or (i == self.end and state in (EMPTY, ASSISTANT)):
                return "".join(path)
            for letter, cost, child in options:
                if spent + cost + least[child[0]][child[1]] <= bound:
                    path.append(letter)
                    stack.append((child, spent + cost, self.edits(child)))
                    break
            else:
                least[i][state] = max(least[i][state], min(
                    cost + least[child[0]][child[1]] for _, cost, child in self.edits((i, state))))
                stack.pop()
                if path:
                    path.pop()
        return None

    def cheapest(self) -> tuple[int, str]:
        """The least cost, and the edits in order as one letter each."""
        known = self.end
        for i in range(self.end - STRETCH, 0, -STRETCH):
            self._estimate(i, known)
            for state in range(4):
                while self._first_path((i, state), known) is None:
                    pass
            known = i
        self._estimate(0, known)
        while (path := self._first_path((0, EMPTY), None)) is None:
            pass
        return self.least[0][EMPTY], path


def apply_edits(turns: Sequence[tuple[str, str]], edits: str) -> list[tuple[str, str]]:
    """The repaired (role, text) turns."""
    state, rest, out = EMPTY, iter(turns), []
    for edit in edits:
        role, text = ("", "") if edit == "I" else next(rest)
        if edit == "D":
            continue
        state = FOLLOWS[state][role[0]] if edit == "K" else EXPECTED[state]
        out.append((role if edit == "K" else ROLES[state], text))
    return out


def repair(turns: Sequence[dict]) -> dict:
    """Faults, cheapest edits and repaired turns of one conversation in order."""
    numbers = {t["turn"] for t in turns} - {None}
    said = [(t["role"] or " ", " " if t["text"] is None else t["text"]) for t in turns]
    initials, found = [role[0] for role, _ in said], faults(said)
    cost, audit = EditSearch(initials, found).cheapest()
    return {
        "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
        **{fault: found.count(fault) for fault in ("blank", "duplicate", "truncated")},
        "illegal": sum(a + b not in SOUND_PAIRS for a, b in zip(initials, initials[1:])),
        "cost": cost, "audit": audit,
        "repaired": [{"role": role, "text": text} for role, text in apply_edits(said, audit)]}


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row for each conv_id: its faults, the edits' cost and letters, and ``repaired`` turns."""
    turn = F.struct(F.col("turn").cast("long").alias("turn"), "role", "text")
    grouped = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    schema = grouped.select(
        "conv_id", *[F.lit(None).cast("long").alias(c) for c in counts],
        F.lit(None).cast("string").alias("audit"),
        F.lit(None).cast("array<struct<role:string,text:string>>").alias("repaired")).schema
    said = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
    types = {**dict.fromkeys(counts, pa.int64()), "audit": pa.string(), "repaired": said}

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = [repair(t.as_py()) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *[pa.array([d[c] for d in done], t) for c, t in types.items()]],
                ["conv_id", *types])

    return bound_batches(grouped).mapInArrow(run, schema)
