"""Repairs of small made-up conversations, against trying all edits."""

import itertools
import random
import re
from hashlib import sha256

from qalens.llm.conversation_repair import Conversation, repair_conversations

NAMES = {"s": "system", "u": "user", "a": "assistant"}


def all_edits(turns: list[tuple[str, str]]) -> tuple[int, str, str]:
    """Cheapest edits among all with up to two inserts, tried one by one."""
    seen, faults = set(), []
    for role, text in turns:
        end = text.rstrip(" \t\n\v\f\r")[-1:]
        faults.append("must go" if not end or (role, text) in seen else "" if end in ".!?" else "truncated")
        seen.add((role, text))
    best = None
    for inserts in range(3):
        for edits in set(itertools.permutations("K" * len(turns) + "I" * inserts)):
            places = [i for i, e in enumerate(edits) if e == "K"]
            for kinds in itertools.product("KRD", repeat=len(turns)):
                audit = list(edits)
                for place, kind in zip(places, kinds):
                    audit[place] = kind
                for names in itertools.product("ua", repeat=inserts + kinds.count("R")):
                    cost, lines, name, row = 0, [], iter(names), 0
                    for edit in audit:
                        if edit == "I":
                            cost, lines = cost + 5, [*lines, (NAMES[next(name)], "")]
                            continue
                        (role, text), fault, row = turns[row], faults[row], row + 1
                        if edit == "D":
                            cost += 2
                            continue
                        cost += (edit == "R") + 5 * (fault == "truncated") + 1000 * (fault == "must go")
                        lines = [*lines, (NAMES[next(name)] if edit == "R" else role, text)]
                    if cost < 1000 and re.fullmatch("(s?(ua)+)?", "".join(role[:1] or "?" for role, _ in lines)):
                        found = (cost, "".join(audit), "\n".join(map(":".join, lines)))
                        best = min(best or found, found)
    return best


def test_equals_trying_all_edits():
    rng = random.Random(11)
    for _ in range(60):
        turns = [(rng.choice(["system", "user", "user", "assistant", "", "tool"]), rng.choice(["Hi.", "No!", "cut off", " ", "Ja?\n"])) for _ in range(rng.randrange(5))]
        conversation = Conversation()
        for n, (role, text) in enumerate(turns):
            conversation.add(n, role.encode(), text.encode())
        got = conversation.result()
        cost, audit, text = all_edits(turns)
        assert (got["cost"], got["audit"], got["repaired_sha256"]) == (cost, audit, sha256(text.encode()).hexdigest()), turns


def test_counts_faults_of_odd_rows(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 3, "user", "Why?"), (1, 3, "user", "Why?"), (1, 5, "assistant", "Beca"),
        (2, None, "user", "A."), (2, None, None, None), (3, 1, "assistant", "x" * 3_000_000 + "."), (None, 1, "user", "Hi."),
    ]
    turns = spark.createDataFrame([(*r, "clash") for r in rows], "conv_id long, turn int, role string, text string, cost string")
    ids = spark.createDataFrame([(1,), (1,), (2,), (3,), (4,), (None,)], "conv_id long")
    got = {r.conv_id: r for r in repair_conversations(turns, ids).collect()}
    assert len(got) == 5
    figures = {i: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) for i, r in got.items()}
    assert figures == {
        1: (3, 0, 1, 1, 1, 6, "RRDD"), 2: (0, 1, 0, 0, 1, 4, "DD"), 3: (0, 0, 0, 0, 0, 2, "D"),
        4: (0, 0, 0, 0, 0, 0, ""), None: (0, 0, 0, 0, 0, 2, "D"),
    }
    assert got[4].repaired_sha256 == sha256(b"").hexdigest()
    assert repair_conversations(turns.limit(0)).count() == 0


def test_long_conversation():
    conversation = Conversation()
    for n in range(20_000):
        conversation.add(n, b"user", b"%d." % n)
    assert conversation.result()["cost"] == 10_000
