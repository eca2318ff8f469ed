"""Conversation repair against a plain search over all edits."""

import hashlib
import random
import re
from functools import lru_cache

from boardlens.llm.conversations import cheapest_repair, repair_summary

SPACE = " \t\n\x0b\f\r"


def best_edits(turns):
    """(cost, edits) of the cheapest repair, by trying every edit at every turn."""

    @lru_cache(None)
    def best(at, initials, inserted):
        found = [(0, "")] if at == len(turns) and initials in ("", "a") else []
        following = {"": "u", "s": "u", "u": "a", "a": "u"}[initials]
        if inserted < 3:
            found += [add(3, "I", best(at, following, inserted + 1))]
        if at < len(turns):
            initial, fault = turns[at]
            found += [add(4, "D", best(at + 1, initials, 0))]
            if fault not in "bd":
                extra = 3 if fault == "t" else 0
                found += [add(3 + extra, "R", best(at + 1, following, 0))]
                if initial == following or (initial == "s" and initials == ""):
                    found += [add(extra, "K", best(at + 1, initial, 0))]
        return min((f for f in found if f), default=None)

    def add(cost, letter, rest):
        return rest and (cost + rest[0], letter + rest[1])

    return best(0, "", 0)


def plain_summary(rows):
    """All columns of one conversation, rows already in order."""
    seen, turns = set(), []
    for _, role, text in rows:
        shown = text.rstrip(SPACE)
        fault = "b" if not shown else "d" if (role, text) in seen else " " if shown[-1] in ".!?" else "t"
        seen.add((role, text))
        turns.append((role[:1] or " ") + fault)
    numbers = [turn for turn, *_ in rows if turn is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    illegal = sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    cost, edits = best_edits(tuple(turns))
    lines, last, left = [], "", list(rows)
    for edit in edits:
        following = "assistant" if last == "u" else "user"
        role, text = (following, "") if edit == "I" else left.pop(0)[1:]
        if edit != "D":
            role = following if edit == "R" else role
            lines.append(f"{role}:{text}")
            last = role[0]
    assert re.fullmatch("(s?(ua)+)?", "".join(line[0] for line in lines))
    counts = [sum(turn[1] == fault for turn in turns) for fault in "bdt"]
    return (gaps, *counts, illegal, cost, edits, hashlib.sha256("\n".join(lines).encode()).hexdigest())


def test_repairs_are_the_first_of_the_cheapest():
    pick = random.Random(1)
    for length in [*range(11)] * 60:
        turns = [pick.choice("suuuaaax") + pick.choice("    tbd") for _ in range(length)]
        assert cheapest_repair(turns) == best_edits(tuple(turns)), turns


def test_summaries_equal_a_plain_version(spark):
    # Made-up chat turns with faults of every kind.
    pick = random.Random(2)
    texts = ["Yes.", "No!", "Why?", "cut off", "", " \t\n", "Fine. \x0b", "é.", " "]
    conversations = {i: [] for i in [*range(80), None]}
    for i, rows in conversations.items():
        for turn in sorted(pick.sample(range(12), pick.randint(1, 9))):
            role = pick.choice(["system", "user", "user", "assistant", "assistant", "tool", " "])
            rows += [(turn, role, pick.choice(texts) + pick.choice(["", "x."]) * (turn % 2))] * pick.choice([1, 1, 1, 2])
    conversations[3] = [(None, "user", "a."), (None, "user", "a."), (5, "user", "b.")]
    conversations[500] = [(n, "user" if n % 3 else "assistant", f"{n}.") for n in range(3000)]
    rows = [(i, *row, "x", 1) for i, conversation in conversations.items() for row in conversation]
    pick.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, place string, audit int")
    got = {row.conv_id: tuple(row)[1:] for row in repair_summary(turns).collect()}
    long_one = got.pop(500)
    assert long_one[:5] == (0, 0, 0, 0, 1000) and len(long_one[6]) >= 3000
    assert got == {i: plain_summary(rows) for i, rows in conversations.items() if i != 500}
    assert repair_summary(turns.limit(0)).count() == 0


def test_null_roles_and_texts_are_read_as_a_space(spark):
    turns = spark.createDataFrame([(1, 1, None, "Hi."), (1, 2, "assistant", None)], "conv_id long, turn long, role string, text string")
    row = repair_summary(turns).first()
    assert (row.blank, row.illegal, row.cost, row.audit) == (1, 1, *best_edits((("  ", "ab"))))
