"""Repair the structure of conversations with as few changes as possible.

A sound conversation is empty, or a system turn or none and then pairs of a user
and an assistant turn. Blank and repeated turns have to go; turns that break off
may stay at a price. Every turn can be kept, given the other role or deleted, and
an empty turn can be inserted anywhere. The cheapest repair is a shortest path
over the nodes (turns done, role of the last turn kept).

The path is found by auction: every node has a price, at most the cost of the
rest of the way. The path grows along the arc that is cheapest with the price at
its end; where that costs more than the node's own price, the price rises and the
path shrinks by a node. At the end every arc of every cheapest path is tight: it
costs exactly the difference of its prices. Following tight arcs in alphabetical
order of their edits gives the first of all cheapest repairs.

Conversations are solved from their end in blocks of a few turns, each ending in
the prices of the next. That keeps the work in proportion to the length, and
equal blocks are solved once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from boardlens.session import stored

BLOCK_TURNS = 4
KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 3, 4, 3, 3
#: By the role of the last turn so far: nothing, system, user, assistant.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
#: The role, user or assistant, that may come next, and the cost of the turns missing at the end.
NEXT = (USER, USER, ASSISTANT, USER)
END_COSTS = (0, 2 * INSERT, INSERT, 0)
ROLE_NAMES = {USER: "user", ASSISTANT: "assistant"}
PLAN_COLUMNS = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
LEGAL_PAIRS = {"su", "ua", "au"}


def kept_role(last: int, initial: str) -> int | None:
    """The role that a turn with this initial has after ``last``, None where it may not stand."""
    if initial == "s" and last == NOTHING:
        return SYSTEM
    return NEXT[last] if initial == {USER: "u", ASSISTANT: "a"}[NEXT[last]] else None


def _arcs(turns: tuple[str, ...], ends: tuple[int, ...]) -> dict:
    """The edits possible at each node of a block: (letter, cost, next node), in alphabetical order.

    A turn is its initial and its fault: b(lank), d(uplicate), t(runcated) or a space.
    """
    arcs = {}
    for at, (initial, fault) in enumerate(turns):
        price = TRUNCATED if fault == "t" else 0
        for last in range(4):
            steps = [("D", DELETE, (at + 1, last)), ("I", INSERT, (at, NEXT[last]))]
            if fault not in "bd":
                role = kept_role(last, initial)
                steps += [] if role is None else [("K", KEEP + price, (at + 1, role))]
                steps += [("R", REROLE + price, (at + 1, NEXT[last]))]
            arcs[at, last] = steps
    arcs |= {(len(turns), last): [("", ends[last], None)] for last in range(4)}
    return arcs


def auction_prices(arcs: dict, origins: list) -> dict:
    """Prices under which every arc of every cheapest path from an origin to None is tight."""
    prices = dict.fromkeys([*arcs, None], 0)
    for origin in origins:
        path = [origin]
        while path[-1] is not None:
            node = path[-1]
            cost, onward = min(((cost + prices[to], to) for _, cost, to in arcs[node]), key=lambda step: step[0])
            if prices[node] < cost:
                prices[node] = cost
                if len(path) > 1:
                    path.pop()
            else:
                path.append(onward)
    return prices


def _first_tight_path(arcs: dict, prices: dict, origin: tuple) -> tuple[str, int]:
    """The alphabetically first edits along tight arcs, and the last role they lead to."""
    path, letters, dead = [(origin, iter(arcs[origin]))], [], set()
    while True:
        node, steps = path[-1]
        for letter, cost, to in steps:
            if prices[node] == cost + prices[to] and to not in dead:
                if to is None:
                    return "".join(letters), node[1]
                path.append((to, iter(arcs[to])))
                letters.append(letter)
                break
        else:
            # Tight, but no part of a cheapest path.
            dead.add(node)
            path.pop()
            letters.pop()


@lru_cache(maxsize=1 << 16)
def solve_block(turns: tuple[str, ...], ends: tuple[int, ...]) -> tuple[tuple[int, ...], tuple[tuple[str, int], ...]]:
    """For each last role before a block: the cost from there, and its edits with the last role after it."""
    arcs = _arcs(turns, ends)
    origins = [(0, last) for last in range(4)]
    prices = auction_prices(arcs, origins)
    return tuple(prices[o] for o in origins), tuple(_first_tight_path(arcs, prices, o) for o in origins)


def cheapest_repair(turns: list[str]) -> tuple[int, str]:
    """The cost and the edits of the cheapest repair: K(eep), R(erole), D(elete), I(nsert)."""
    ends, base, blocks = END_COSTS, 0, []
    for start in reversed(range(0, len(turns), BLOCK_TURNS)):
        costs, edits = solve_block(tuple(turns[start : start + BLOCK_TURNS]), ends)
        blocks.append(edits)
        base += min(costs)
        ends = tuple(cost - min(costs) for cost in costs)
    audit, last = [], NOTHING
    for edits in reversed(blocks):
        letters, last = edits[last]
        audit.append(letters)
    return base + ends[NOTHING], "".join(audit) + "I" * (END_COSTS[last] // INSERT)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[bool, tuple]]:
    """Whether a row is the first of its conversation, and the row; of rows sorted by conversation."""
    current = object()
    for batch in batches:
        for row in zip(*(column.to_pylist() for column in batch.columns)):
            yield row[0] != current, row
            current = row[0]


def _in_batches(rows: Iterator[tuple], schema: pa.Schema, max_characters: int = 1 << 24) -> Iterator[pa.RecordBatch]:
    """Rows, the last value a text, as record batches of bounded size."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 64 + len(row[-1])
        if size > max_characters:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def _map_rows(rows: DataFrame, convert, columns: str) -> DataFrame:
    """Apply ``convert``, from one iterator of rows to another, to every partition; conv_id comes first."""
    schema = T.StructType([rows.schema["conv_id"], *T.StructType.fromDDL(columns)])
    arrow = to_arrow_schema(schema)
    return rows.mapInArrow(lambda batches: _in_batches(convert(_rows(batches)), arrow), schema)


def _ordered(turns: DataFrame) -> DataFrame:
    """The turns with the digest of their text, which orders turns of equal number and role."""
    role, text = (F.coalesce(name, F.lit(" ")).alias(name) for name in ("role", "text"))
    return turns.select("conv_id", F.col("turn").cast("long").alias("turn"), role, text).withColumn("digest", F.unhex(F.md5("text")))


def _plans(rows: Iterator[tuple[bool, tuple]]) -> Iterator[tuple]:
    """The plan of each conversation from its rows (conv_id, turn, initial, fault)."""
    turns, current, first, last, distinct = [], None, 0, 0, 0

    def plan() -> tuple:
        faults = [turn[1] for turn in turns]
        illegal = sum(a[0] + b[0] not in LEGAL_PAIRS for a, b in zip(turns, turns[1:]))
        gaps = last - first + 1 - distinct if distinct else 0
        return current, gaps, *(faults.count(fault) for fault in "bdt"), illegal, *cheapest_repair(turns)

    for new, (conv_id, turn, initial, fault) in rows:
        if new and turns:
            yield plan()
        if new:
            turns, current, distinct = [], conv_id, 0
        turns.append((initial or " ") + fault)
        if turn is not None and (not distinct or turn != last):
            first, last, distinct = first if distinct else turn, turn, distinct + 1
    if turns:
        yield plan()


def plan_repairs(turns: DataFrame) -> DataFrame:
    """The faults of each conversation and its cheapest repair, one row per conv_id.

    ``turns`` has conv_id, turn, role and text; other columns are ignored. Turns go by
    number, NULL first, equal numbers by role; NULL roles and texts are read as one
    space. Each turn counts for its first fault only: blank, duplicate (role and text
    had before) or truncated (no final ``.``, ``!`` or ``?``). gaps are the numbers
    missing between the first and the last turn, illegal the neighbouring turns
    whose roles may not follow each other. audit has the initials of the edits in
    order: K(eep), R(erole), D(elete), I(nsert). A NULL conv_id is a conversation like
    any other; no rows give no rows.

    The result has a letter for each turn in one row, so one task reads the turns of a
    conversation: in order, one after the other, and without their texts.
    """
    ending = F.substring(F.rtrim("text", F.lit(" \t\n\x0b\f\r")), -1, 1)
    again = F.row_number().over(Window.partitionBy("conv_id", "role", "digest").orderBy("turn")) > 1
    fault = F.when(F.col("ending") == "", "b").when(F.col("again"), "d").when(F.col("ending").isin(*".!?"), " ").otherwise("t")
    short = _ordered(turns).select("conv_id", "turn", "role", "digest", ending.alias("ending")).repartition("conv_id")
    ordered = short.withColumn("again", again).sortWithinPartitions("conv_id", "turn", "role", "digest", "again")
    rows = ordered.select("conv_id", "turn", F.substring("role", 1, 1).alias("initial"), fault.alias("fault"))
    return _map_rows(rows, _plans, PLAN_COLUMNS)


def _repaired(rows: Iterator[tuple[bool, tuple]]) -> Iterator[tuple]:
    """Apply the edits in the first row of each conversation to the turns in the others."""
    edits, last, place, current = iter(""), NOTHING, 0, None
    for new, (conv_id, role, text) in rows:
        if new:
            # Turns missing at the end of the conversation before.
            for _ in edits:
                last, place = NEXT[last], place + 1
                yield current, place, ROLE_NAMES[last], ""
            edits, last, place, current = iter(text), NOTHING, 0, conv_id
            continue
        while (edit := next(edits)) == "I":
            last, place = NEXT[last], place + 1
            yield conv_id, place, ROLE_NAMES[last], ""
        if edit != "D":
            last, place = kept_role(last, role[:1]) if edit == "K" else NEXT[last], place + 1
            yield conv_id, place, role if edit == "K" else ROLE_NAMES[last], text
    for _ in edits:
        last, place = NEXT[last], place + 1
        yield current, place, ROLE_NAMES[last], ""


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns after the repairs of :func:`plan_repairs`: conv_id, place (from 1), role and text.

    Each conversation lies in one partition, in order; its texts stream through.
    """
    nothing = (F.lit(None).alias(name) for name in ("turn", "role", "digest"))
    edits = plans.select("conv_id", F.lit(0).alias("part"), *nothing, F.col("audit").alias("text"))
    rows = _ordered(turns).withColumn("part", F.lit(1)).unionByName(edits).repartition("conv_id")
    ordered = rows.sortWithinPartitions("conv_id", "part", "turn", "role", "digest")
    return _map_rows(ordered.select("conv_id", "role", "text"), _repaired, "place long, role string, text string")


def _digests(rows: Iterator[tuple[bool, tuple]]) -> Iterator[tuple]:
    digest, current = None, None
    for new, (conv_id, role, text) in rows:
        if new and digest:
            yield current, digest.hexdigest()
        digest, current = (hashlib.sha256(), conv_id) if new else (digest, current)
        digest.update(f"{'' if new else chr(10)}{role}:{text}".encode())
    if digest:
        yield current, digest.hexdigest()


def text_digests(repaired: DataFrame) -> DataFrame:
    """The SHA-256 of each conversation of :func:`repaired_turns`, written as lines of role:text."""
    return _map_rows(repaired.select("conv_id", "role", "text"), _digests, "sha256 string")


def repair_summary(turns: DataFrame) -> DataFrame:
    """The plan of each conversation with the digest of its repaired text, that of no text where nothing stays."""
    plans = stored(plan_repairs(turns), "repairs")
    digests = text_digests(repaired_turns(turns, plans)).withColumnRenamed("conv_id", "repaired_id")
    joined = plans.join(digests, F.col("conv_id").eqNullSafe(F.col("repaired_id")), "left")
    return joined.select(*plans.columns, F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
