"""Repair of conversations whose turns are missing, empty, repeated, cut short or given to the wrong role.

A sound conversation may open with a system turn; after it user and assistant take turns, and the
assistant has the last word. The cheapest edits that make a conversation sound are a shortest path
through a lattice of places in the conversation and roles due next. It is searched from both ends at
once. Tasks search over two letters per turn; the texts stay in the JVM.

Definitions for odd input: a null or missing role or text counts as one space, and a role is known by
its first letter. Turns are ordered by number, nulls first; turns with equal numbers by role, then text.
Rows with a null conversation id form one conversation. Other input columns are ignored. The repaired
turns of a conversation are one value, so they must fit into one row.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = " \t\n\x0b\x0c\r"
ROLES = {"u": "user", "a": "assistant"}
DELETE, INSERT, REROLE, CUT = 3, 2, 2, 1  # what edits cost, and a turn that stays cut short

START, OPENED, ASKED, ANSWERED = range(4)  # nothing yet, after system, after user, after assistant
SOUND = (START, ANSWERED)
DUE = {START: "u", OPENED: "u", ASKED: "a", ANSWERED: "u"}
AFTER = {"u": ASKED, "a": ANSWERED}


def _steps(turn: str, state: int) -> Iterator[tuple[str, int, int]]:
    """Edits of one turn in a state: ``(edit, next state, cost)``, in the order of their letters."""
    role, fault = turn
    yield "D", state, DELETE
    if fault != "x":
        cut = CUT if fault == "t" else 0
        if role == DUE[state]:
            yield "K", AFTER[role], cut
        elif role == "s" and state == START:
            yield "K", OPENED, cut
        yield "R", AFTER[DUE[state]], REROLE + cut


_TURNS = [role + fault for role in "sua?" for fault in "-tx"]
_FORTH = {(turn, state): list(_steps(turn, state)) for turn in _TURNS for state in DUE}
_BACK = {(turn, state): [(edit, s, cost) for s in DUE for edit, t, cost in _FORTH[turn, s] if t == state]
         for turn in _TURNS for state in DUE}


def _ahead(turns: list[str], node: tuple[int, int]) -> Iterator[tuple[str, tuple[int, int], int]]:
    """Every edit possible at a node ``(turns done, state)``: ``(edit, next node, cost)``."""
    i, state = node
    yield "I", (i, AFTER[DUE[state]]), INSERT
    if i < len(turns):
        for edit, s, cost in _FORTH[turns[i], state]:
            yield edit, (i + 1, s), cost


def _behind(turns: list[str], node: tuple[int, int]) -> Iterator[tuple[str, tuple[int, int], int]]:
    """Every edit that leads to a node: ``(edit, node before, cost)``."""
    i, state = node
    for s in DUE:
        if AFTER[DUE[s]] == state:
            yield "I", (i, s), INSERT
    if i:
        for edit, s, cost in _BACK[turns[i - 1], state]:
            yield edit, (i - 1, s), cost


def cheapest_edits(turns: list[str]) -> tuple[int, str]:
    """The cost and the letters of the cheapest edits; of equally cheap ones the least in ASCII order.

    Each turn is its role's first letter (``s``, ``u``, ``a`` or ``?``) and ``-`` for sound, ``t`` for cut
    short or ``x`` for one that must go. Edits are ``K`` keep, ``R`` change the role, ``D`` delete and
    ``I`` insert.
    """
    n, goals = len(turns), [(len(turns), s) for s in SOUND]
    reached = ({(0, START): 0}, dict.fromkeys(goals, 0))
    heaps = ([(0, (0, START))], [(0, g) for g in goals])
    done, moves, best = (set(), set()), (_ahead, _behind), float("inf")
    top = lambda side: heaps[side][0][0] if heaps[side] else float("inf")
    while top(0) + top(1) <= best:  # beyond the best cost so far no further crossing can be as cheap
        side = int(top(1) < top(0))
        cost, node = heappop(heaps[side])
        if node in done[side]:
            continue
        done[side].add(node)
        best = min(best, cost + reached[1 - side].get(node, float("inf")))
        for _, other, step in moves[side](turns, node):
            if cost + step < reached[side].get(other, float("inf")):
                reached[side][other] = cost + step
                heappush(heaps[side], (cost + step, other))
                best = min(best, cost + step + reached[1 - side].get(other, float("inf")))
    # Costs below the tops are final. Every cheapest path passes from a node final from the start to one
    # final from the end; from these crossings the remaining cost spreads back to the start.
    to_go = {v: c for v, c in reached[1].items() if c < top(1) or v in goals}
    crossings = [v for v, c in reached[0].items() if c < top(0) and v not in to_go
                 and any(c + step + to_go.get(w, float("inf")) == best for _, w, step in _ahead(turns, v))]
    to_go.update((v, best - reached[0][v]) for v in crossings)
    while crossings:
        v = crossings.pop()
        for _, u, step in _behind(turns, v):
            if u not in to_go and reached[0].get(u, float("inf")) + step == reached[0][v]:
                to_go[u] = best - reached[0][u]
                crossings.append(u)
    node, audit = (0, START), []
    while node[0] < n or to_go[node]:  # the least letter at every step gives the least joined audit
        edit, node = min((edit, w) for edit, w, step in _ahead(turns, node) if to_go.get(w) == to_go[node] - step)
        audit.append(edit)
    return best, "".join(audit)


@lru_cache(1 << 16)
def _repair(code: str) -> tuple[int, int, str, list[int], list[str | None]]:
    """Illegal neighbours, cost, edits, and per repaired turn its source (0 for none) and new role."""
    turns = [code[i : i + 2] for i in range(0, len(code), 2)]
    illegal = sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    cost, audit = cheapest_edits(turns)
    source, roles, i, state = [], [], 0, START
    for edit in audit:
        i += edit != "I"
        if edit == "D":
            continue
        role = turns[i - 1][0] if edit == "K" else DUE[state]
        state = AFTER.get(role, OPENED)
        source.append(0 if edit == "I" else i)
        roles.append(None if edit == "K" else ROLES[role])
    return illegal, cost, audit, source, roles


def _repairs(codes: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([_repair(c) for c in codes], columns=["illegal", "cost", "audit", "source", "roles"])


REPAIRS = "illegal long, cost long, audit string, source array<int>, roles array<string>"


def repaired_conversations(turns: DataFrame) -> DataFrame:
    """``(conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit, turns)``: one row per conversation.

    Takes ``turns(conv_id, turn, role, text)``. ``gaps`` counts missing turn numbers; ``blank``,
    ``duplicate`` and ``truncated`` the turns by their first fault; ``illegal`` the neighbours whose
    roles may not follow each other. ``audit`` names the edits in order, and ``turns`` holds the role and
    text of every repaired turn.
    """
    text, role = F.coalesce("text", F.lit(" ")), F.coalesce("role", F.lit(" "))
    rows = turns.select("conv_id", "turn", role.alias("role"), text.alias("text")).repartition("conv_id")
    solid = F.rtrim("text", F.lit(SPACE))
    fault = (F.when(solid == "", "blank").when(F.col("nth") > 1, "duplicate")
             .when(~F.substring(solid, -1, 1).isin(*".!?"), "truncated"))
    known = F.when(F.substring("role", 1, 1).isin(*"sua"), F.substring("role", 1, 1)).otherwise("?")
    mark = F.when(F.col("fault").isin("blank", "duplicate"), "x").when(F.col("fault") == "truncated", "t").otherwise("-")
    judged = rows.selectExpr("*", "row_number() over (partition by conv_id, role, text order by turn) as nth").withColumn(
        "fault", fault)
    place = F.struct(F.col("turn").isNotNull(), "turn", "role", "text", "nth", F.concat(known, mark).alias("code"))
    count = lambda kind: F.count_if(F.coalesce(F.col("fault") == kind, F.lit(False))).alias(kind)
    gaps = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.size(F.collect_set("turn")), F.lit(0)).cast("long")
    grouped = judged.groupBy("conv_id").agg(gaps.alias("gaps"), count("blank"), count("duplicate"), count("truncated"),
                                            F.sort_array(F.collect_list(place)).alias("rows"))
    found = grouped.withColumn("found", F.pandas_udf(_repairs, REPAIRS)(F.array_join("rows.code", "")))
    repaired = F.transform("found.source", lambda i, k: F.struct(
        F.coalesce(F.get("found.roles", k), F.get("rows", i - 1)["role"]).alias("role"),
        F.when(i > 0, F.get("rows", i - 1)["text"]).otherwise("").alias("text")))
    return found.select("conv_id", "gaps", "blank", "duplicate", "truncated", "found.illegal", "found.cost", "found.audit",
                        repaired.alias("turns"))
