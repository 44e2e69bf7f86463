"""Repairing the order of roles in conversations at the least cost.

A grammar states which orders of roles a chat template accepts. Its parser keeps
several stacks at once and lets each turn be kept, deleted or given another role, and
lets missing turns be inserted. Stacks are linked nodes that share what lies
below them; stacks with the same top are merged, and the one with the smaller
cost stays, or the first list of edits by ASCII if costs are equal. What may follow
depends on the top alone in a grammar of role orders, so merging loses nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from heapq import heappop, heappush
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taskscope.llm.ascii import SPACES
from taskscope.llm.python_code import ship

# Roles by their initials: an optional system turn, then pairs of user and assistant.
CHAT = {"Chat": ("", "P", "sP"), "P": ("ua", "Pua")}
ROLES = {"u": "user", "a": "assistant"}
LEGAL = ("su", "ua", "au")
COST = {"K": 0, "R": 2, "D": 3, "I": 2}
TRUNCATED = 1  # added for a cut-off turn that stays
# Whatever another stack accepts next, the cheapest one can follow by deleting a
# system turn and inserting one turn, so stacks that cost more than this beyond it can't win.
BEHIND = COST["D"] + COST["I"]


class Parser:
    """Shifts and reductions of a grammar whose first rule is the start.

    A state stands for the set of rules under way, each with how much of it has been read.
    A stack is a pair of its top state and the stack below.
    """

    def __init__(self, grammar: dict[str, tuple[str, ...]]) -> None:
        self.grammar, self.start = grammar, next(iter(grammar))
        self.states: list[frozenset] = []
        self.bottom = (self._state({(self.start, right, 0) for right in grammar[self.start]}), None)

    def _state(self, items: set[tuple[str, str, int]]) -> int:
        items, new = set(items), list(items)
        while new:
            _, right, at = new.pop()
            for more in self.grammar.get(right[at:at + 1], ()):
                item = (right[at], more, 0)
                if item not in items:
                    items.add(item)
                    new.append(item)
        if items not in self.states:
            self.states.append(frozenset(items))
        return self.states.index(items)

    def push(self, stack: tuple, symbol: str) -> list[tuple]:
        """The stacks after one more symbol, with each rule that it completes reduced."""
        after = {(left, right, at + 1) for left, right, at in self.states[stack[0]] if symbol and right[at:at + 1] == symbol}
        if not after:
            return []
        pushed = (self._state(after), stack)
        stacks = [pushed] if any(at < len(right) or left == self.start for left, right, at in after) else []
        for left, right, at in after:
            if at == len(right) and left != self.start:
                below = pushed
                for _ in right:
                    below = below[1]
                stacks += self.push(below, left)
        return stacks

    def accepts(self, stack: tuple) -> bool:
        return any(left == self.start and at == len(right) for left, right, at in self.states[stack[0]])


PARSER = Parser(CHAT)
# A live stack: (stack, cost, rank of its edits among all by ASCII).
START = ((PARSER.bottom, 0, 0),)


def _after_inserts(live: tuple) -> list[tuple]:
    """The cheapest stack for each top after any number of inserted turns.

    Entries are (cost, rank, edits, stack, its source, symbols that the edits push).
    Edits of different sources never begin alike, as each ends with a turn
    of the conversation, so the rank decides between them.
    """
    order, queue, best = count(), [], {}
    for source, (stack, cost, rank) in enumerate(live):
        heappush(queue, (cost, rank, "", next(order), stack, source, ""))
    while queue:
        cost, rank, edits, _, stack, source, symbols = heappop(queue)
        if stack[0] not in best:
            best[stack[0]] = (cost, rank, edits, stack, source, symbols)
            for role in ROLES:
                for more in PARSER.push(stack, role):
                    heappush(queue, (cost + COST["I"], rank, edits + "I", next(order), more, source, symbols + role))
    return list(best.values())


def advance(live: tuple, initial: str, must_go: bool, truncated: bool) -> tuple[tuple, tuple, int]:
    """Live stacks after the next turn, the (source, edits, symbols) of each, and their common cost.

    Costs are kept relative to the cheapest stack, so few cases occur and callers can remember them.
    """
    best: dict = {}

    def offer(cost: int, rank: int, edits: str, stack: tuple, source: int, symbols: str) -> None:
        entry = (cost, rank, edits, stack, source, symbols)
        if stack[0] not in best or entry[:3] < best[stack[0]][:3]:
            best[stack[0]] = entry

    for cost, rank, edits, stack, source, symbols in _after_inserts(live):
        offer(cost + COST["D"], rank, edits + "D", stack, source, symbols + "-")
        if not must_go:
            for edit, role in [("K", initial), *(("R", role) for role in ROLES)]:
                for more in PARSER.push(stack, role):
                    offer(cost + COST[edit] + TRUNCATED * truncated, rank, edits + edit, more, source, symbols + role)
    least = min(e[0] for e in best.values())
    ordered = sorted((e for e in best.values() if e[0] <= least + BEHIND), key=lambda e: e[1:3])
    return (tuple((e[3], e[0] - least, rank) for rank, e in enumerate(ordered)),
            tuple((e[4], e[2], e[5]) for e in ordered), least)


def repair(turns: list[tuple[str, str]], advance: Callable = advance) -> dict:
    """Faults, cheapest edits and repaired turns of one conversation, given as (role, text) in order.

    ``advance`` may be a version that remembers its results.
    """
    faults, seen, illegal = {"blank": 0, "duplicate": 0, "truncated": 0}, set(), 0
    live, trails, total = START, [None], 0
    for place, (role, text) in enumerate(turns):
        said = text.rstrip(SPACES)
        fault = "blank" if not said else "duplicate" if (role, text) in seen else "truncated" if said[-1] not in ".!?" else None
        seen.add((role, text))
        if fault:
            faults[fault] += 1
        illegal += place > 0 and turns[place - 1][0][:1] + role[:1] not in LEGAL
        live, steps, least = advance(live, role[:1], fault in ("blank", "duplicate"), fault == "truncated")
        trails = [(trails[source], edits, symbols) for source, edits, symbols in steps]
        total += least
    cost, _, edits, _, source, symbols = min(e for e in _after_inserts(live) if PARSER.accepts(e[3]))
    steps, trail = [(edits, symbols)], trails[source]
    while trail:
        steps.append(trail[1:])
        trail = trail[0]
    audit, repaired, rest = [], [], iter(turns)
    for edits, symbols in reversed(steps):
        audit.append(edits)
        for edit, symbol in zip(edits, symbols, strict=True):
            role, text = ("", "") if edit == "I" else next(rest)
            if edit != "D":
                repaired.append({"role": role if edit == "K" else ROLES[symbol], "text": text})
    return faults | {"illegal": illegal, "cost": total + cost, "audit": "".join(audit), "turns": repaired}


FAULTS = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
_COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
_TURNS = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """(id, turn numbers, turns) of each conversation of sorted rows; it may span batches."""
    current, numbers, turns, begun = None, [], [], False
    for batch in batches:
        for conv, number, role, text, listed in zip(*(batch.column(i).to_pylist() for i in range(5)), strict=True):
            if not begun or conv != current:
                if begun:
                    yield current, numbers, turns
                current, numbers, turns, begun = conv, [], [], True
            if not listed:
                numbers.append(number)
                turns.append((role, text))
    if begun:
        yield current, numbers, turns


def _repair_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema, rows, size = None, [], 0
    remembered = lru_cache(maxsize=1 << 16)(advance)

    def packed() -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist(rows, schema)

    def seen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nonlocal schema
        for batch in batches:
            schema = schema or pa.schema([("conv_id", batch.schema.field(0).type), *((c, pa.int64()) for c in _COUNTS),
                                          ("audit", pa.string()), ("turns", _TURNS)])
            yield batch

    for conv, numbers, turns in _conversations(seen(batches)):
        known = {n for n in numbers if n is not None}
        gaps = max(known) - min(known) + 1 - len(known) if known else 0
        rows.append({"conv_id": conv, "gaps": gaps} | repair(turns, remembered))
        size += sum(len(text) for _, text in turns) + 100
        if size > 1 << 22:
            yield packed()
            rows, size = [], 0
    if rows:
        yield packed()


def repair_conversations(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """One row per conversation with its faults, the cheapest edits and its repaired ``turns``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.
    Turns come by number (null first), then role and text; null roles and texts count as
    empty, and null ids form one conversation. ``ids`` may list conversations (``conv_id``)
    that must be returned even if they have no turns.

    Each turn's first fault counts: ``blank`` without any character but white space,
    ``duplicate`` if role and text came before, ``truncated`` if it does not end in ``.``, ``!``
    or ``?``. ``gaps`` counts numbers missing between the least and the greatest turn,
    ``illegal`` neighbours whose roles may not follow each other. ``audit`` has a letter
    for each edit in order: K keeps a turn, D deletes it, R gives it another role, I inserts an
    empty one. Blank and duplicate turns are always deleted.

    A conversation is one result row, so its turns meet in one task, which holds
    one conversation at a time.
    """
    ship("taskscope.llm.ascii", __name__)
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text"), F.lit(False).alias("listed"))
    if ids is not None:
        nothing = [F.lit(None).cast(kind).alias(name) for name, kind in rows.dtypes[1:4]]
        rows = rows.unionByName(ids.select("conv_id").distinct().select("conv_id", *nothing, F.lit(True).alias("listed")))
    kind = dict(rows.dtypes)["conv_id"]
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(
        _repair_all, f"conv_id {kind}, {FAULTS}, turns array<struct<role: string, text: string>>")


def repair_digest(repaired: DataFrame) -> DataFrame:
    """The repaired conversations with a digest in place of their turns."""
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit(":"), t["text"]))
    return repaired.withColumn("repaired_sha256", F.sha2(F.array_join(lines, "\n"), 256)).drop("turns")
