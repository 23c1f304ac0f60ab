"""Repair of conversations against a plain search over all repairs. All chat turns are made up."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from roadpulse.llm import conversation_repair, queries
from roadpulse.llm.role_parser import repair_roles

LEGAL = re.compile("(s?(ua)+)?")


def cheapest_repair(turns):
    """Every repair of up to a few turns, one by one."""
    def with_inserts(found):
        todo = list(found.items())
        while todo:
            (roles, audit), cost = todo.pop()
            for role in "ua" if cost + 5 <= 2 * len(turns) else "":
                key = roles + role, audit + "I"
                if found.get(key, 999) > cost + 5:
                    found[key] = cost + 5
                    todo.append((key, cost + 5))
        return found

    found = with_inserts({("", ""): 0})
    for role, state in zip(turns[::2], turns[1::2]):
        after = {}
        stay = 5 if state == "+" else 0
        for (roles, audit), cost in found.items():
            options = [("D", "", 2)]
            if state != "-":
                options += [("K", role, stay), ("R", "u", 1 + stay), ("R", "a", 1 + stay)]
            for letter, more, price in options:
                key = roles + more, audit + letter
                after[key] = min(after.get(key, 999), cost + price)
        found = with_inserts({k: c for k, c in after.items() if c <= 2 * len(turns)})
    return min((cost, audit) for (roles, audit), cost in found.items() if LEGAL.fullmatch(roles))


def test_repairs_are_cheapest_and_least_in_order():
    r = random.Random(1)
    for _ in range(150):
        turns = "".join(r.choice("uuuaaas?") + r.choice("....+-") for _ in range(r.randint(0, 5)))
        cost, edits = repair_roles(turns)
        assert (cost, "".join(edits)) == cheapest_repair(turns)


@pytest.fixture(scope="module")
def turns(spark):
    rows = [(1, 0, "user", "Hi."), (1, 1, "assistant", "Yes."), (1, 1, "assistant", "Yes."), (1, 4, "user", "And?"),
            (2, None, None, None), (2, None, "user", "So."), (3, 0, "system", "Be kind."), (3, 1, "user", "Why"),
            (3, 2, "assistant", "Because. \n"), (4, 5, "assistant", "A."), (4, 6, "tool", "B."), (None, 0, "user", "x.")]
    rows += [(5, i, "user" if i % 2 == 0 else "assistant", f"{i}.") for i in range(9000)]
    # Extra columns carry names that the repair uses inside.
    return spark.createDataFrame([(*row, 1, "p") for row in rows], "conv_id long, turn long, role string, text string, place int, mark string")


def test_reports_and_repaired_turns(turns):
    report = {x.conv_id: tuple(x)[1:] for x in queries.conversation_reports(turns).drop("repaired_sha256").collect()}
    assert report == {1: (2, 0, 1, 0, 1, 4, "KKDD"), 2: (0, 1, 0, 0, 1, 4, "DD"), 3: (0, 0, 0, 1, 0, 3, "RDK"),
                      4: (0, 0, 0, 0, 1, 2, "RR"), 5: (0, 0, 0, 0, 0, 0, "K" * 9000), None: (0, 0, 0, 0, 0, 2, "D")}
    repaired = conversation_repair.repair(turns)[1].orderBy("place", "step")
    assert [tuple(x) for x in repaired.where("conv_id = 4").select("edit", "role", "text").collect()] == [
        ("R", "user", "A."), ("R", "assistant", "B.")]


def test_digest_of_the_repaired_text(spark):
    rows = [(1, i, role, f"{i}.") for i, role in enumerate(["system", "user", "assistant", "system", "user"])]
    row = queries.conversation_reports(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).first()
    lines = ["system:0.", "user:1.", "assistant:2.", "user:3.", "assistant:4."]
    assert (row.audit, row.cost) == ("KKKRR", 2)
    assert row.repaired_sha256 == hashlib.sha256("\n".join(lines).encode()).hexdigest()


def test_no_turns_give_no_reports(turns):
    assert queries.conversation_reports(turns.limit(0)).isEmpty()
