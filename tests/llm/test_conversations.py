"""Conversation repair against a plain dynamic program, and on odd rows. All turns are made up for the tests."""

import random
import re

from tessera.llm.conversations import cheapest_edits, repaired_conversations

NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}  # role due after the last one


def by_table(turns):
    """The least cost, then the least edits, over all roles a repaired start can end in."""
    def with_inserts(states):
        for _ in range(3):
            for last, (cost, edits) in list(states.items()):
                new = NEXT[last], (cost + 2, edits + "I")
                states[new[0]] = min(states.get(new[0], new[1]), new[1])
        return states

    states = with_inserts({"": (0, "")})
    for role, fault in turns:
        after = {}
        for last, (cost, edits) in states.items():
            options = [(last, cost + 3, "D")]
            if fault != "x":
                options.append((NEXT[last], cost + 2 + (fault == "t"), "R"))
                if role == NEXT[last] or (role, last) == ("s", ""):
                    options.append((role, cost + (fault == "t"), "K"))
            for role_after, total, edit in options:
                after[role_after] = min(after.get(role_after, (9e9, "")), (total, edits + edit))
        states = with_inserts(after)
    return min(states[s] for s in ("", "a") if s in states)


def test_cheapest_edits_equal_a_full_table():
    draw = random.Random(4)
    for _ in range(5000):
        turns = [draw.choice("suauaua?") + draw.choice("---tx") for _ in range(draw.randint(0, 10))]
        assert cheapest_edits(turns) == by_table(turns), turns


def test_long_conversations_need_memory_in_proportion():
    cost, audit = cheapest_edits(["u-", "a-"] * 20000 + ["u-"])
    assert (cost, len(audit)) == (2, 40002) and audit.count("I") == 1


def test_faults_and_repaired_turns(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi?"), (1, 1, "user", "Hi?"), (1, 3, "assistant", "No end"),
        (2, None, "user", " \t"), (2, 5, None, "Who am I."),
        (3, 0, "assistant", None), (3, 1, "user", "é!"), (3, 2, "assistant", "x" * 200_000 + "."),
        (None, 0, "user", "Lost."),
    ]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").selectExpr("*", "1 as cost", "2 as rows")
    got = {r.conv_id: r for r in repaired_conversations(table).collect()}
    one = got[1]
    assert (one.gaps, one.blank, one.duplicate, one.truncated, one.illegal, one.cost, one.audit) == (1, 0, 1, 1, 1, 4, "KKDK")
    assert [tuple(t) for t in one.turns] == [("system", "Be kind."), ("user", "Hi?"), ("assistant", "No end")]
    two = got[2]
    assert (two.gaps, two.blank, two.illegal, two.cost, two.audit) == (0, 1, 1, 6, "DD") and two.turns == []
    assert got[3].audit == "DKK" and len(got[3].turns[1].text) == 200_001
    assert [tuple(t) for t in got[None].turns] == [("user", "Lost."), ("assistant", "")]
    for r in got.values():
        assert re.fullmatch("(s?(ua)+)?", "".join(t.role[0] for t in r.turns))


def test_no_rows_give_no_rows(spark):
    assert repaired_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
