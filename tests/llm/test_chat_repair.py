"""Chat repair against an exhaustive search. All turns are made up for the tests."""

import heapq
import random

from pyspark.sql import functions as F

from taskscope.llm.chat_repair import repair, repair_conversations

NEXT = {("start", "s"): "system", ("start", "u"): "user", ("system", "u"): "user", ("user", "a"): "pair", ("pair", "u"): "user"}
SPACES = " \t\n\x0b\f\r"


def faults(turns):
    seen, found = set(), []
    for role, text in turns:
        bare = text.strip(SPACES)
        found.append("blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else "")
        seen.add((role, text))
    return found


def cheapest(turns):
    """Tries all edits in the order of (cost, audit)."""
    fault, queue, done = faults(turns), [(0, "", 0, "start", ())], set()
    while True:
        cost, audit, at, state, out = heapq.heappop(queue)
        if at == len(turns) and state in ("start", "pair"):
            return cost, audit, out
        if (at, state) in done:
            continue
        done.add((at, state))
        options = [("I", 2, role, (role, ""), at) for role in ("user", "assistant")]
        if at < len(turns):
            role, text = turns[at]
            options.append(("D", 3, None, None, at + 1))
            if fault[at] not in ("blank", "duplicate"):
                cut = fault[at] == "truncated"
                options.append(("K", cut, role, (role, text), at + 1))
                options += [("R", 2 + cut, other, (other, text), at + 1) for other in ("user", "assistant")]
        for edit, more, role, turn, to in options:
            after = state if role is None else NEXT.get((state, role[:1]))
            if after:
                heapq.heappush(queue, (cost + more, audit + edit, to, after, out + (turn,) * (turn is not None)))


def test_repair_equals_exhaustive_search():
    draw = random.Random(3)
    for _ in range(2000):
        turns = [(draw.choice(["system", "user", "user", "assistant", "assistant", "tool", ""]),
                  draw.choice(["One.", "Two!", "cut off", "", " \n", f"{draw.random()}?"])) for _ in range(draw.randint(0, 8))]
        got = repair(turns)
        assert (got["cost"], got["audit"], tuple((t["role"], t["text"]) for t in got["turns"])) == cheapest(turns), turns
        assert [got[f] for f in ("blank", "duplicate", "truncated")] == [faults(turns).count(f) for f in ("blank", "duplicate", "truncated")]


def test_a_very_long_conversation_takes_linear_time():
    got = repair([("user", f"{i}.") for i in range(100_000)])
    assert got["cost"] == 2 * 50_000 and len(got["turns"]) == 100_000


def test_rows_with_nulls_ties_and_foreign_columns(spark):
    rows = [(1, 2, "assistant", "Yes.", 0), (1, 0, "user", "Is it?", 0), (1, None, None, "x", 0), (1, 5, "user", None, 0),
            (None, 1, "user", "Hi.", 0), (2, 1, "user", "Go on.", 0), (2, 1, "user", "Go on.", 0)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, cost int")
    got = {r.conv_id: r for r in repair_conversations(turns, spark.createDataFrame([(1,), (7,), (7,)], "conv_id long")).collect()}
    assert set(got) == {None, 1, 2, 7}
    assert (got[1].audit, got[1].gaps, got[1].blank, got[1].truncated) == ("DKKD", 3, 1, 1)
    assert (got[2].audit, got[2].duplicate, got[2].gaps) == ("KDI", 1, 0)
    assert [(t.role, t.text) for t in got[None].turns] == [("user", "Hi."), ("assistant", "")]
    assert (got[7].audit, got[7].turns, got[7].cost) == ("", [], 0)
    assert repair_conversations(turns.where(F.lit(False))).count() == 0
