"""Cheapest repair of a conversation's role order, by generalised LR parsing.

A well-formed conversation is empty, or an optional system turn and then pairs
of a user and an assistant turn. Turns are read from the last to the first, so
the grammar is written backwards::

    S -> (empty) | T | T s        T -> a u | T a u

Every turn may be kept, given another role or deleted, and missing turns may be
inserted. Each choice leads to a parse stack; stacks share their lower parts,
and where two choices lead to the same stack only the cheaper one lives on.
Because an audit grows at its front, audits of equal cost compare by their new
letters and then by the order of their older parts, never letter by letter.
"""

from __future__ import annotations

from functools import lru_cache

KEEP, REROLE, DELETE, INSERT = "KRDI"
PRICE = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
TRUNCATED_PRICE = 5  # for a truncated turn that stays

# States a turn is written in for the parser, after the first letter of its role.
SOUND, TRUNCATED, MUST_GO = ".+-"

# The automaton: the state after a symbol, the rule that ends in a state (its
# left side and length), and the states that end a whole conversation.
_GOTO = {(0, "a"): 1, (1, "u"): 2, (0, "T"): 3, (3, "a"): 4, (4, "u"): 5, (3, "s"): 6, (0, "S"): 7}
_RULES = {2: ("T", 2), 5: ("T", 3), 6: ("S", 2)}
_ENDS = {0, 3, 7}
_BOTTOM = (0, None)  # a stack is its top state and the stack below
# Two inserted turns lead from any stack to one that allows whatever another allows,
# so a stack dearer than the cheapest by more than that can never win.
_MARGIN = 2 * PRICE[INSERT]


@lru_cache(maxsize=None)
def _shift(stack: tuple, role: str) -> tuple | None:
    """The stack after a turn of this role, all finished rules applied; None if it can't follow."""
    symbol = role
    while True:
        state = _GOTO.get((stack[0], symbol))
        if state is None:
            return None
        stack = (state, stack)
        if state not in _RULES:
            return stack
        symbol, length = _RULES[state]
        for _ in range(length):
            stack = stack[1]


def _settle(found: dict) -> tuple[tuple, tuple, int]:
    """Add inserted turns, then list the stacks in the order of their audits.

    Returns the stacks with their costs above the least one, where each came
    from (its letters, and the place of the stack before), and the least cost.
    """
    open_stacks = list(found)
    while open_stacks:
        stack = open_stacks.pop()
        cost, letters, before = found[stack]
        for role in "ua":
            after = _shift(stack, role)
            offer = (cost + PRICE[INSERT], INSERT + letters, before)
            if after is not None and (after not in found or offer < found[after]):
                found[after] = offer
                open_stacks.append(after)
    least = min(cost for cost, _, _ in found.values())
    ordered = sorted(((stack, way) for stack, way in found.items() if way[0] <= least + _MARGIN),
                     key=lambda item: item[1][1:])
    return (tuple((stack, way[0] - least) for stack, way in ordered),
            tuple(way[1:] for _, way in ordered), least)


@lru_cache(maxsize=200_000)
def _read(stacks: tuple, turn: str) -> tuple[tuple, tuple, int]:
    """All live stacks after one more turn; repeated situations are looked up."""
    role, state = turn
    stay = TRUNCATED_PRICE if state == TRUNCATED else 0
    edits = [(DELETE, None, PRICE[DELETE])]
    if state != MUST_GO:
        edits += [(KEEP, role, stay), *((REROLE, r, PRICE[REROLE] + stay) for r in "ua")]
    found = {}
    for place, (stack, cost) in enumerate(stacks):
        for letter, as_role, price in edits:
            after = stack if as_role is None else _shift(stack, as_role)
            offer = (cost + price, letter, place)
            if after is not None and (after not in found or offer < found[after]):
                found[after] = offer
    return _settle(found)


def repair_roles(turns: str) -> tuple[int, list[str]]:
    """Least cost of a repair and its edits; of equally cheap audits, the least in ASCII order.

    ``turns`` has two characters for each turn, the first letter of its role and
    its state. The result has one entry for each turn, such as ``K`` or ``IK``
    (a turn is inserted before it); the last entry also has what follows the last turn.
    """
    stacks, ways, cost = _settle({_BOTTOM: (0, "", 0)})
    history = [ways]
    for i in range(len(turns) - 2, -1, -2):
        stacks, ways, more = _read(stacks, turns[i:i + 2])
        history.append(ways)
        cost += more
    above, place = min((above, place) for place, (stack, above) in enumerate(stacks) if stack[0] in _ENDS)
    edits = []
    for ways in reversed(history):
        letters, place = ways[place]
        edits.append(letters)
    last = edits.pop()
    return cost + above, edits[:-1] + [edits[-1] + last] if edits else []


def with_roles(turns: str, edits: list[str]) -> list[str]:
    """The edits with the role that each reroled or inserted turn gets: ``IuK``, ``Ra``."""
    out, before = [], ""
    for role, letters in zip(turns[::2], edits):
        written = ""
        for letter in letters:
            written += letter
            if letter == KEEP:
                before = role
            elif letter != DELETE:
                before = "a" if before == "u" else "u"
                written += before
        out.append(written)
    return out


def illegal_neighbours(turns: str) -> int:
    """How many turns follow one that they may not follow."""
    roles = turns[::2]
    return sum(pair not in ("su", "ua", "au") for pair in map("".join, zip(roles, roles[1:])))
