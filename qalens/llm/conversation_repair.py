"""Repair the structure of conversations with the fewest edits: who speaks after whom.

A sound conversation is empty, or an optional system turn followed by pairs of a user's and an
assistant's turn. The repair is a generalised LR parse that may also edit: each turn can be kept, given
another role or deleted, and empty turns can be inserted, at a cost each. All parses that are still
possible are followed at once on a graph-structured stack. Parses with the same top of stack have the
same future, so only the one with the smallest (cost, edits) goes on; there are never more parses than
states of the grammar, and memory doesn't grow with the length of the texts.

Spark sorts the turns of each conversation, spilling if need be, and a task streams them through the
parser turn by turn. One conversation stays in one task, since its checksum is taken from start to end.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b, sha256
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qalens.llm.quality_rules import WHITE
from qalens.llm.words import slices

REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
ROLES = {b"u": b"user", b"a": b"assistant"}

# Rules of the grammar: Talk -> u a | s u a | Talk u a. A conversation is empty or a Talk.
START, AFTER_SYSTEM, FIRST_ASKED, SYSTEM_ASKED, TALK, ASKED, FIRST_DONE, SYSTEM_DONE, DONE = range(9)
SHIFT = {
    (START, b"s"): AFTER_SYSTEM,
    (START, b"u"): FIRST_ASKED,
    (AFTER_SYSTEM, b"u"): SYSTEM_ASKED,
    (TALK, b"u"): ASKED,
    (FIRST_ASKED, b"a"): FIRST_DONE,
    (SYSTEM_ASKED, b"a"): SYSTEM_DONE,
    (ASKED, b"a"): DONE,
}
#: Length of the rule that is complete in a state.
REDUCE = {FIRST_DONE: 2, SYSTEM_DONE: 3, DONE: 3}
GOTO = {START: TALK}
ACCEPT = (START, TALK)
#: Roles that may follow each other.
LEGAL = (b"su", b"ua", b"au")


class Node(NamedTuple):
    """Top of a stack, with the cheapest way to reach it."""

    cost: int
    #: Initial of each edit so far: Keep, Rerole, Delete, Insert.
    edits: str
    state: int
    below: Node | None
    #: Running checksum of the repaired turns; None before the first.
    digest: object


def shift(node: Node, initial: bytes, cost: int, edit: str, said: bytes) -> Node | None:
    """``node`` after a turn by the role ``initial``, or None if the grammar has none there."""
    state = SHIFT.get((node.state, initial))
    if state is None:
        return None
    below = node
    if state in REDUCE:
        for _ in range(REDUCE[state] - 1):
            below = below.below
        state = GOTO[below.state]
    return Node(node.cost + cost, node.edits + edit, state, below, (node.digest, initial, said))


def better(tops: dict[int, Node], node: Node | None) -> bool:
    """Put ``node`` on its top of stack if it is the best there."""
    if node is None or node.state in tops and tops[node.state][:2] <= node[:2]:
        return False
    tops[node.state] = node
    return True


def with_inserts(tops: dict[int, Node]) -> dict[int, Node]:
    """Also the tops that inserted turns lead to."""
    waiting = list(tops.values())
    while waiting:
        node = waiting.pop()
        if tops[node.state] is node:
            for initial, role in ROLES.items():
                if better(tops, new := shift(node, initial, INSERT, "I", role + b":")):
                    waiting.append(new)
    return tops


def checksum(digest):
    """The running checksum that ``shift`` left open, worked out once the best parses are known."""
    if not isinstance(digest, tuple):
        return digest
    before, _, said = digest
    before = checksum(before)
    if before is None:
        return sha256(said)
    after = before.copy()
    after.update(b"\n" + said)
    return after


class Conversation:
    """Counts the faults of one conversation's turns, given in order, and repairs them."""

    def __init__(self):
        self.turns: list[int] = []  # first, latest and number of different turn numbers
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0, "illegal": 0}
        self.seen: set[bytes] = set()
        self.last: bytes | None = None
        self.tops = with_inserts({START: Node(0, "", START, None, None)})

    def add(self, turn: int | None, role: bytes, text: bytes) -> None:
        if turn is not None:
            first, latest, n = self.turns or (turn, None, 0)
            self.turns = [first, turn, n + (turn != latest)]
        key = blake2b(len(role).to_bytes(8) + role + text, digest_size=16).digest()
        end = text.rstrip(WHITE)[-1:]
        fault = "blank" if not end else "duplicate" if key in self.seen else "truncated" if end not in b".!?" else None
        self.seen.add(key)
        if fault:
            self.faults[fault] += 1
        initial = role.decode()[:1].encode()
        if self.last is not None:
            self.faults["illegal"] += self.last + initial not in LEGAL
        self.last = initial

        tops: dict[int, Node] = {}
        extra = TRUNCATED if fault == "truncated" else 0
        for node in self.tops.values():
            better(tops, node._replace(cost=node.cost + DELETE, edits=node.edits + "D"))
            if fault not in ("blank", "duplicate"):
                better(tops, shift(node, initial, extra, "K", role + b":" + text))
                for other, name in ROLES.items():
                    better(tops, shift(node, other, extra + REROLE, "R", name + b":" + text))
        self.tops = {state: node._replace(digest=checksum(node.digest)) for state, node in with_inserts(tops).items()}

    def result(self) -> dict:
        best = min((self.tops[state] for state in ACCEPT if state in self.tops), key=lambda node: node[:2])
        first, latest, n = self.turns or (0, -1, 0)
        digest = checksum(best.digest) or sha256()
        return {"gaps": latest - first + 1 - n, **self.faults, "cost": best.cost, "audit": best.edits, "repaired_sha256": digest.hexdigest()}


RESULT = {"gaps": "long", "blank": "long", "duplicate": "long", "truncated": "long", "illegal": "long", "cost": "long", "audit": "string", "repaired_sha256": "string"}


def repair_conversations(turns: DataFrame, conv_ids: DataFrame | None = None) -> DataFrame:
    """Faults and cheapest repair of each conversation of ``turns`` (conv_id, turn, role, text).

    Turns go by number, NULLs first, then by role and text. ``gaps`` are missing turn numbers; ``blank``,
    ``duplicate`` (role and text seen earlier) and ``truncated`` (no full stop) count turns by their first
    fault, ``illegal`` pairs of roles that can't follow each other. Blank and duplicate turns must go.
    ``audit`` has the initial of each edit, ``repaired_sha256`` the checksum of the repaired ``role:text``
    lines. NULL role and text count as empty, a NULL conv_id is one conversation. Each of ``conv_ids``
    gets a row, also without turns: no faults and an empty repair. Other columns are not read.
    """

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: dict[str, list] = {name: [] for name in ("conv_id", *RESULT)}
        current = None

        def close() -> None:
            for name, value in ({"conv_id": conv_id} | current.result()).items():
                done[name].append(value)

        def rows() -> pa.RecordBatch:
            kinds = {"long": pa.int64(), "string": pa.string()}
            batch = pa.RecordBatch.from_arrays([pa.array(done[n], kinds[k]) for n, k in columns.items()], list(columns))
            for values in done.values():
                values.clear()
            return batch

        columns = {"conv_id": "long"} | RESULT
        for batch in slices(batches):
            texts = (batch[name].cast(pa.binary()).to_pylist() for name in ("role", "text"))
            for this, turn, role, text in zip(batch["conv_id"].to_pylist(), batch["turn"].to_pylist(), *texts):
                if current is None or this != conv_id:
                    if current:
                        close()
                    conv_id, current = this, Conversation()
                current.add(turn, role, text)
            if done["conv_id"]:
                yield rows()
        if current:
            close()
            yield rows()

    turns = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    in_order = turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    repaired = in_order.mapInArrow(repair, "conv_id long, " + ", ".join(f"{name} {kind}" for name, kind in RESULT.items()))
    if conv_ids is None:
        return repaired
    every = conv_ids.select(F.col("conv_id").alias("_id")).distinct()
    found = every.join(repaired, F.col("_id").eqNullSafe(F.col("conv_id")), "left")
    nothing = {"long": F.lit(0), "string": F.lit("")}
    values = [F.coalesce(name, F.sha2(F.lit(""), 256) if name == "repaired_sha256" else nothing[kind]).alias(name) for name, kind in RESULT.items()]
    return found.select(F.col("_id").alias("conv_id"), *values)
