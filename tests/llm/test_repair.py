"""Repaired conversations against trying all edits; all turns here are made up."""

import random

import pytest

from procurisk.llm import repair


def all_repairs(roles, faults):
    """(cost, letters) of the best of all sequences of edits, by exhaustive search."""
    found, most = [], [repair.DELETE_COST * len(roles)]

    def go(i, output, cost, letters):
        if cost > most[0]:
            return
        if i == len(roles) and (not output or output[-1] == "a"):
            found.append((cost, letters))
            most[0] = cost
        nexts = {"": "su", "s": "u", "u": "a", "a": "u"}[output[-1:]]
        for role in nexts.replace("s", ""):
            go(i, output + role, cost + 2, letters + "I")
        if i < len(roles):
            go(i + 1, output, cost + 3, letters + "D")
            if faults[i] not in ("blank", "duplicate"):
                cost += faults[i] == "truncated"
                for role in nexts:
                    if roles[i][:1] == role:
                        go(i + 1, output + role, cost, letters + "K")
                    if role != "s":
                        go(i + 1, output + role, cost + 2, letters + "R")

    go(0, "", 0, "")
    return min(found)


def test_cheapest_edits_are_the_least_of_all():
    draw = random.Random(1)
    for _ in range(400):
        n = draw.randrange(6)
        roles = draw.choices(["user", "assistant", "system", " ", ""], k=n)
        faults = draw.choices(["", "", "truncated", "blank", "duplicate"], k=n)
        assert repair.cheapest_edits(roles, faults) == all_repairs(roles, faults)


@pytest.mark.parametrize("modulus", [repair.HASH_MODULUS, 3, 1])
def test_histories_compare_as_strings_even_when_hashes_collide(modulus):
    histories, draw = repair.EditHistories(modulus=modulus), random.Random(2)
    texts = [""]
    for _ in range(300):
        before, letter = draw.randrange(len(texts)), draw.choice("DK")
        assert histories.add(before, letter) == len(texts)
        texts.append(texts[before] + letter)
    for _ in range(3000):
        a, b = draw.randrange(len(texts)), draw.randrange(len(texts))
        assert histories.precedes(a, b) == (texts[a] < texts[b])
        assert histories.text(a) == texts[a]


def test_repaired_conversations(spark):
    rows = [(1, 0, "system", "Be brief."), (1, 1, "user", "Hi!"), (1, 1, "user", "Hi!"), (1, 4, "assistant", "Hello. "),
            (2, None, "user", "Why?"), (2, 5, "user", "No end"), (3, None, None, None), (5, 1, "assistant", "Oh?")]
    table = spark.createDataFrame([(*r, 0) for r in rows], "conv_id long, turn long, role string, text string, cost int")
    ids = spark.createDataFrame([(i,) for i in (1, 2, 3, 4, 4, 5)], "conv_id long")
    found = {r.conv_id: r for r in repair.repair_conversations(table, ids).collect()}
    assert len(found) == 5
    assert tuple(found[1])[1:8] == (2, 0, 1, 0, 1, 3, "KKDK")
    assert [tuple(t) for t in found[1].turns] == [("system", "Be brief."), ("user", "Hi!"), ("assistant", "Hello. ")]
    assert tuple(found[2])[1:8] == (0, 0, 0, 1, 1, 3, "KR")
    assert [tuple(t) for t in found[2].turns] == [("user", "Why?"), ("assistant", "No end")]
    assert tuple(found[3])[1:] == (0, 1, 0, 0, 0, 3, "D", [])
    assert tuple(found[4])[1:] == (0, 0, 0, 0, 0, 0, "", [])
    assert tuple(found[5])[1:8] == (0, 0, 0, 0, 0, 2, "IK")
    assert repair.repair_conversations(table.limit(0)).count() == 0


def test_a_long_conversation():
    turns = [{"turn": i, "role": role, "text": f"{i}."} for i, role in enumerate(["user", "user", "assistant"] * 2000)]
    found = repair.repair(turns)
    assert found["cost"] == 4000 and len(found["turns"]) == 8000
