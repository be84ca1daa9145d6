"""Repair the turns of damaged conversations at the least cost, with an audit of every edit.

A sound conversation is empty or has an optional system turn and then pairs of a
user and an assistant turn.  Turns are kept (K), given another role (R), deleted
(D) or inserted (I).  A dynamic program walks over the turns and holds the
cheapest edits for each state of that pattern.

Histories of edits share their beginnings: each is a node that links to the one
before.  When two cost the same, the one whose letters come first wins.  Rolling
hashes and links to the 1st, 2nd, 4th, ... ancestor find the first letter that
differs without reading either history.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 2, 3, 2, 1
LAST_SIGN = re.compile(r"[^ \t-\r](?=[ \t-\r]*\Z)")
LEGAL_NEIGHBOURS = {"su", "ua", "au"}

START, SYSTEM, USER, ASSISTANT = range(4)
AFTER = {START: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
"""What may follow each state, by the first letter of the role."""
SPOKEN = {USER: "user", ASSISTANT: "assistant"}

HASH_BASE, HASH_MODULUS = 1_000_003, (1 << 61) - 1


class EditHistories:
    """Strings of letters that share their beginnings; node 0 is the empty one."""

    def __init__(self, base: int = HASH_BASE, modulus: int = HASH_MODULUS) -> None:
        self.base, self.modulus = base, modulus
        self.letter, self.depth, self.hash = [""], [0], [0]
        self.ancestors: list[list[int]] = [[]]  # the 1st, 2nd, 4th, ... node before

    def add(self, before: int, letter: str) -> int:
        """The history ``before`` with one more letter."""
        above = [before]
        while len(further := self.ancestors[above[-1]]) >= len(above):
            above.append(further[len(above) - 1])
        self.letter.append(letter)
        self.depth.append(self.depth[before] + 1)
        self.hash.append((self.hash[before] * self.base + ord(letter)) % self.modulus)
        self.ancestors.append(above)
        return len(self.letter) - 1

    def at_depth(self, node: int, depth: int) -> int:
        while (rest := self.depth[node] - depth) > 0:
            node = self.ancestors[node][rest.bit_length() - 1]
        return node

    def precedes(self, a: int, b: int) -> bool:
        """Whether the string of ``a`` comes before that of ``b``."""
        shared = min(self.depth[a], self.depth[b])
        x, y = self.at_depth(a, shared), self.at_depth(b, shared)
        differ = None
        if self.hash[x] != self.hash[y]:
            for level in reversed(range(len(self.ancestors[x]))):
                if level < len(self.ancestors[x]):
                    above, other = self.ancestors[x][level], self.ancestors[y][level]
                    if self.hash[above] != self.hash[other]:
                        x, y = above, other
            differ = x, y
            x, y = self.ancestors[x][0], self.ancestors[y][0]
        while x != y:  # equal hashes of different nodes may be a collision: compare the letters themselves
            if self.letter[x] != self.letter[y]:
                differ = x, y
            x, y = (self.ancestors[n][0] if n else 0 for n in (x, y))
        if differ is None:
            return self.depth[a] < self.depth[b]
        return self.letter[differ[0]] < self.letter[differ[1]]

    def text(self, node: int) -> str:
        letters = []
        while node:
            letters.append(self.letter[node])
            node = self.ancestors[node][0]
        return "".join(reversed(letters))


def faults(turns: list[tuple[str, str]]) -> list[str]:
    """The first fault of each turn: blank, duplicate, truncated or none (empty)."""
    out, seen = [], set()
    for turn in turns:
        last = LAST_SIGN.search(turn[1])
        out.append("blank" if not last else "duplicate" if turn in seen else "" if last[0] in ".!?" else "truncated")
        seen.add(turn)
    return out


def cheapest_edits(roles: list[str], found: list[str]) -> tuple[int, str]:
    """Cost and letters of the cheapest edits for turns with these roles and faults."""
    histories = EditHistories()
    best: dict[int, tuple[int, int]] = {START: (0, 0)}

    def offer(states: dict[int, tuple[int, int]], state: int, cost: int, before: int, letter: str) -> bool:
        if state in states and states[state][0] < cost:
            return False
        node = histories.add(before, letter)
        if state in states and states[state][0] == cost and not histories.precedes(node, states[state][1]):
            return False
        states[state] = cost, node
        return True

    def insert_turns() -> None:
        waiting = list(best)
        while waiting:
            state = waiting.pop(0)
            cost, node = best[state]
            for following in AFTER[state].values():
                if following in SPOKEN and offer(best, following, cost + INSERT_COST, node, INSERT):
                    waiting.append(following)

    for role, fault in zip(roles, found):
        insert_turns()
        now: dict[int, tuple[int, int]] = {}
        for state, (cost, node) in best.items():
            offer(now, state, cost + DELETE_COST, node, DELETE)
            if fault in ("blank", "duplicate"):
                continue
            cost += TRUNCATED_COST * (fault == "truncated")
            for initial, following in AFTER[state].items():
                if role[:1] == initial:
                    offer(now, following, cost, node, KEEP)
                if following in SPOKEN:
                    offer(now, following, cost + REROLE_COST, node, REROLE)
        best = now
    insert_turns()
    ends = [best[state] for state in (START, ASSISTANT) if state in best]
    cost, node = ends[0]
    for other_cost, other in ends[1:]:
        if other_cost < cost or other_cost == cost and histories.precedes(other, node):
            cost, node = other_cost, other
    return cost, histories.text(node)


def apply_edits(turns: list[tuple[str, str]], audit: str) -> list[tuple[str, str]]:
    """The turns after the edits that ``audit`` lists; inserted ones have empty texts."""
    out, rest, state = [], iter(turns), START
    for letter in audit:
        role, text = next(rest) if letter != INSERT else ("", "")
        if letter == DELETE:
            continue
        state = AFTER[state][role[0]] if letter == KEEP else ASSISTANT if state == USER else USER
        out.append((role if letter == KEEP else SPOKEN[state], text))
    return out


REPAIR = pa.struct([(name, pa.int64()) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
                   + [("audit", pa.string()), ("turns", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))])


def repair(rows: list[dict]) -> dict:
    """Faults, edits and repaired turns of one conversation, whose rows are in order."""
    numbers = {r["turn"] for r in rows} - {None}
    turns = [(r["role"], r["text"]) for r in rows]
    found = faults(turns)
    cost, audit = cheapest_edits([role for role, _ in turns], found)
    neighbours = [a[:1] + b[:1] for (a, _), (b, _) in zip(turns, turns[1:])]
    return {"gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
            **{kind: found.count(kind) for kind in ("blank", "duplicate", "truncated")},
            "illegal": sum(pair not in LEGAL_NEIGHBOURS for pair in neighbours), "cost": cost, "audit": audit,
            "turns": [{"role": role, "text": text} for role, text in apply_edits(turns, audit)]}


def repair_conversations(rows: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """(conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit, turns) per conversation.

    ``rows`` holds (conv_id, turn, role, text) and goes by turn, nulls first, then
    role and text; a null role or text counts as one space.  ``gaps`` is the number of
    turn numbers that are missing between the least and the greatest, the next three
    count the turns by their first fault, ``illegal`` the neighbours whose roles can't
    follow each other.  ``turns`` are the repaired ones.  Ids of ``conversations`` that have
    no rows give a conversation without turns.  Each conversation is held by one task.
    """
    @arrow_udf("gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
               "turns array<struct<role:string,text:string>>")
    def repaired(all_rows: pa.Array) -> pa.Array:
        return pa.array((repair(one.as_py() or []) for one in all_rows), REPAIR)

    turn = F.struct("turn", *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    grouped = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("rows"))
    if conversations is not None:
        grouped = conversations.select("conv_id").distinct().join(grouped, "conv_id", "left")
    return grouped.select("conv_id", repaired("rows").alias("r")).select("conv_id", "r.*")

