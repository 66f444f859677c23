"""The cheapest edits that make a sequence of turns a regular dialogue, as min-plus matrices.

A regular dialogue is empty, or one optional system turn and then user and
assistant in turns, from a user to an assistant.  A matrix says for each state of
the dialogue before some turns, and each state after them, what the cheapest
edits cost and which they are; the matrix of a longer sequence is the min-plus
product of those of its parts.

Edits are letters: (D)elete, (I)nsert, (K)eep, (R)ename the role.  Among equally cheap
ones the first in alphabetical order win.  That order holds for parts, too: no
such string of letters begins another one of the same cost, as only insertions could follow.
"""

from __future__ import annotations

from os.path import commonprefix

#: Letters of edits: one string, or two ropes in a row, which other ropes may share.
Rope = str | tuple["Rope", "Rope"]
#: For a pair of states: the cost and the edits.
Matrix = dict[tuple[int, int], tuple[int, Rope]]

BEGIN, SYSTEM, USER, ASSISTANT = range(4)
#: The states that each role may follow; the role is then the state.
FOLLOWS = {SYSTEM: (BEGIN,), USER: (BEGIN, SYSTEM, ASSISTANT), ASSISTANT: (USER,)}

RENAME, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5

#: A turn is one sign: the initial of its role (the last stands for all others), and its first fault.
INITIALS, FAULTS = "sua?", ("none", "blank", "duplicate", "truncated")
FIRST_SIGN = ord("A")


def letters(rope: Rope) -> str:
    """The letters of a rope in a row."""
    found, open_ = [], [rope]
    while open_:
        top = open_.pop()
        if isinstance(top, str):
            found.append(top)
        else:
            open_ += [top[1], top[0]]
    return "".join(found)


def comes_first(a: Rope, b: Rope) -> bool:
    """Whether the letters of ``a`` come before those of ``b`` in alphabetical order; a shared beginning is skipped."""
    while not isinstance(a, str) and not isinstance(b, str) and a[0] is b[0]:
        a, b = a[1], b[1]
    return letters(a) < letters(b)


def product(a: Matrix, b: Matrix) -> Matrix:
    """The cheapest edits for the turns of ``a`` and then those of ``b``."""
    best: Matrix = {}
    for (i, k), (cost, edits) in a.items():
        for (k2, j), (more, then) in b.items():
            if k == k2:
                new = cost + more, (edits, then) if edits and then else edits or then
                old = best.get((i, j))
                if old is None or new[0] < old[0] or new[0] == old[0] and comes_first(new[1], old[1]):
                    best[i, j] = new
    return best


#: What insertions alone can do.
INSERTIONS: Matrix = {(i, i): (0, "") for i in range(4)} | {(i, j): (INSERT, "I") for j in (USER, ASSISTANT) for i in FOLLOWS[j]}
INSERTIONS = product(INSERTIONS, INSERTIONS)


def of_turn(sign: str) -> Matrix:
    """The matrix of one turn, with insertions before it."""
    role, fault = divmod(ord(sign) - FIRST_SIGN, len(FAULTS))
    turn: Matrix = {(i, i): (DELETE, "D") for i in range(4)}
    if FAULTS[fault] in ("none", "truncated"):
        extra = TRUNCATED if FAULTS[fault] == "truncated" else 0
        for to, before in FOLLOWS.items():
            kept = INITIALS[role] == "?sua"[to]
            if kept or to != SYSTEM:
                turn |= {(i, to): (extra, "K") if kept else (extra + RENAME, "R") for i in before}
    return product(INSERTIONS, turn)


def of_rules(rules: list[tuple[str, str]]) -> dict[str, Matrix]:
    """The matrix of every sign and of every rule (a name and the two symbols it stands for), from the bottom up."""
    known = {chr(FIRST_SIGN + i): of_turn(chr(FIRST_SIGN + i)) for i in range(len(INITIALS) * len(FAULTS))}
    for name, (left, right) in rules:
        known[name] = product(known[left], known[right])
    return known


class Repair:
    """The cheapest edits of a dialogue, whose parts are added in order.

    Once all ways to go on share their first edits, these are settled, so only
    the last few letters are ever compared.
    """

    def __init__(self) -> None:
        self.settled: list[str] = []
        self.open: Matrix = {(BEGIN, BEGIN): (0, "")}

    def add(self, part: Matrix) -> None:
        ways = {key: (cost, letters(edits)) for key, (cost, edits) in product(self.open, part).items()}
        sure = len(commonprefix([edits for _, edits in ways.values()]))
        self.settled.append(next(iter(ways.values()))[1][:sure])
        self.open = {key: (cost, edits[sure:]) for key, (cost, edits) in ways.items()}

    def cheapest(self) -> tuple[int, str]:
        """The cost and the letters of the cheapest edits that leave a regular dialogue."""
        ends = product(self.open, INSERTIONS)
        cost, edits = min((cost, letters(edits)) for (_, state), (cost, edits) in ends.items() if state in (BEGIN, ASSISTANT))
        return cost, "".join(self.settled) + edits
