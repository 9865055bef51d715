"""Cheapest repair of conversations whose turns were lost, repeated, emptied or mislabelled.

A sound conversation begins with at most one system turn and then alternates between
user and assistant, in whole pairs. Dynamic programming over the turns, from the last
to the first, finds the edits that can be part of a cheapest repair. Of all cheapest
ones the first in alphabetical order is taken: edits are ranked by the letters that
follow them, one, two, four and so on at a time, and pointers doubled along the way
lead through the repair.

Texts take no part in the search. A task keeps a few bytes for each turn of one
conversation, so long conversations need little more than their list of edits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kassenwerk.llm.storage import stored

# Edits in alphabetical order: delete, insert, keep, change the role.
EDITS = "DIKR"
DELETE, INSERT, KEEP, REROLE = range(4)
COSTS = {DELETE: 3, INSERT: 2, KEEP: 0, REROLE: 2}
TRUNCATED_COST = 1

WHITE_SPACE = " \t\n\v\f\r"
SENTENCE_ENDS = (".", "!", "?")
LEGAL_PAIRS = {"su", "ua", "au"}

# What a conversation may stop at or go on from: nothing yet, a system turn, a user turn, a whole pair.
START, SYSTEM, USER, PAIR = range(4)
# The turn that may be inserted, or given to a turn, after each of them.
NEXT_ROLE = {START: "user", SYSTEM: "user", USER: "assistant", PAIR: "user"}
NEXT_STATE = {START: USER, SYSTEM: USER, USER: PAIR, PAIR: USER}
# Costs of what is missing at the end.
AT_END = (0, 4, 2, 0)

# A turn in one byte: the initial of its role, and marks for truncated ones and those that must go.
INITIALS = "sua"
TRUNCATED, MUST_GO = 4, 8

# Turns whose edits are ranked together.
SEGMENT = 4096


@lru_cache(maxsize=None)
def _options(turn: int, after: tuple[int, ...]) -> tuple[tuple[int, ...], int, np.ndarray]:
    """Costs before a turn, given those after it, and the edits that reach them.

    Costs are those of the four states less the smallest, which is returned too. Edits
    are a table of states and letters: the state an edit leads to, 4 more if it takes
    the turn, or -1. Costs differ by a few units at most, so that few cases exist.
    """
    found = {}
    for state in range(4):
        found[state, DELETE] = COSTS[DELETE] + after[state], 4 + state
        if turn < MUST_GO:
            extra = TRUNCATED_COST if turn & TRUNCATED else 0
            initial = (INITIALS + " ")[turn & 3]
            found[state, REROLE] = COSTS[REROLE] + extra + after[NEXT_STATE[state]], 4 + NEXT_STATE[state]
            if initial == NEXT_ROLE[state][0]:
                found[state, KEEP] = extra + after[NEXT_STATE[state]], 4 + NEXT_STATE[state]
            elif initial == "s" and state == START:
                found[state, KEEP] = extra + after[SYSTEM], 4 + SYSTEM
    costs = [min(cost for (s, _), (cost, _) in found.items() if s == state) for state in range(4)]
    for _ in range(3):
        costs = [min(costs[s], COSTS[INSERT] + costs[NEXT_STATE[s]]) for s in range(4)]
    edits = np.full((4, 4), -1, np.int64)
    for state in range(4):
        found[state, INSERT] = COSTS[INSERT] + costs[NEXT_STATE[state]], NEXT_STATE[state]
    for (state, letter), (cost, target) in found.items():
        if cost == costs[state]:
            edits[state, letter] = target
    return tuple(c - min(costs) for c in costs), min(costs), edits


def _least_path(tables: list[np.ndarray], state: int) -> tuple[str, int]:
    """Letters of the first cheapest path through a row of turns, and the state it ends in.

    Every possible edit is a place of its own; places of the states behind the last turn
    come last. No state has two edits of one letter.
    """
    turns = len(tables)
    target = np.concatenate([*tables, np.full((4, 4), -1)]).reshape(-1, 4, 4)
    target[target >= 0] += np.broadcast_to(4 * np.arange(turns + 1)[:, None, None], target.shape)[target >= 0]
    target = target.reshape(-1, 4)
    target[4 * turns :, 0] = np.arange(4 * turns, 4 * turns + 4)
    first = 4 * np.arange(len(target)) + (target >= 0).argmax(axis=1)

    target = target.ravel()
    follower = np.where(target >= 0, first[target], 0)
    rank = np.tile(np.arange(1, 5), len(first))
    rank[16 * turns :] = 0
    followers = [follower]
    while (follower[target >= 0] < 16 * turns).any():
        rank = np.unique(rank * (rank.max() + 1) + rank[follower], return_inverse=True)[1]
        follower = follower[follower]
        followers.append(follower)

    own = 4 * state + np.flatnonzero(target[4 * state : 4 * state + 4] >= 0)
    place = np.full(1 << len(followers), own[rank[own].argmin()])
    for bit, follower in enumerate(followers):
        onward = np.arange(len(place)) >> bit & 1 == 1
        place[onward] = follower[place[onward]]
    end = np.flatnonzero(np.append(place, 16 * turns) >= 16 * turns)[0]
    last = place[end] if end < len(place) else followers[0][place[-1]]
    return "".join(map(EDITS.__getitem__, place[:end] % 4)), int(last - 16 * turns) // 4


def cheapest_edits(turns: bytes) -> tuple[int, str]:
    """Cost of the cheapest repair, and the first of all cheapest lists of edits."""
    after, cost, tables = AT_END, 0, []
    for turn in reversed(turns):
        after, least, edits = _options(turn, after)
        cost += least
        tables.append(edits)
    tables.reverse()
    cost, state, letters = cost + after[START], START, []
    for begin in range(0, len(tables), SEGMENT):
        part, state = _least_path(tables[begin : begin + SEGMENT], state)
        letters.append(part)
    return cost, "".join(letters) + EDITS[INSERT] * (AT_END[state] // COSTS[INSERT])


@lru_cache(maxsize=100_000)
def _common_edits(turns: bytes) -> tuple[int, str]:
    """Many short conversations have the same roles and faults."""
    return cheapest_edits(turns)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*[column.to_pylist() for column in batch.columns])


def _plan(schema: pa.Schema):
    """Yields faults, cost and edits of each conversation, whose turns follow each other."""

    def run(batches):
        out = []
        for key, rows in groupby(_rows(batches), lambda row: row[0]):
            packed, before = bytearray(), ""
            numbers, low, high = 0, None, None
            faults = {"blank": 0, "duplicate": 0, "truncated": 0, "illegal": 0}
            for _, number, initial, blank, truncated, repeated, copies in rows:
                if number is not None and number != high:
                    numbers, low, high = numbers + 1, number if low is None else low, number
                faults["illegal"] += copies - 1 + (len(packed) > 0 and before + initial not in LEGAL_PAIRS)
                before = initial
                if blank or repeated:
                    faults["blank" if blank else "duplicate"] += copies
                    packed += bytes([MUST_GO]) * copies
                else:
                    faults["truncated"] += truncated
                    faults["duplicate"] += copies - 1
                    code = INITIALS.index(initial) if initial and initial in INITIALS else 3
                    packed += bytes([code + TRUNCATED * truncated]) + bytes([MUST_GO]) * (copies - 1)
            cost, audit = (_common_edits if len(packed) <= 64 else cheapest_edits)(bytes(packed))
            gaps = high - low + 1 - numbers if numbers else 0
            out.append((key, gaps, *faults.values(), cost, audit))
            if len(out) == 1000 or len(packed) > 100_000:
                yield _batch(out, schema)
                out = []
        yield _batch(out, schema)

    return run


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[]] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(list(c), f.type) for c, f in zip(columns, schema)], schema=schema)


def _columns(turns: DataFrame, key: str, order: str, role: str, text: str) -> DataFrame:
    body = F.coalesce(turns[text].cast("string"), F.lit(""))
    return turns.select(
        turns[key].alias("key"),
        turns[order].cast("long").alias("number"),
        F.coalesce(turns[role].cast("string"), F.lit("")).alias("role"),
        F.unhex(F.sha2(body, 256)).alias("digest"),
        body.alias("text"),
    )


def _arrow_type(kind: T.DataType) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type

    return to_arrow_type(kind)


def plan_repairs(
    turns: DataFrame, key: str = "conv_id", order: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """Faults of every conversation, and the cheapest edits that make it sound.

    Turns stand in the order of their numbers, those without one first; equal numbers
    are ordered by role and digest of the text. The first fault of a turn counts: ``blank`` (no text but
    white space), ``duplicate`` (role and text occurred earlier) or ``truncated`` (the text
    does not end a sentence). ``gaps`` counts missing numbers, ``illegal`` neighbours whose
    roles must not follow each other.

    ``audit`` lists the edits: ``K`` keeps a turn, ``R`` makes it a user's or assistant's
    (cost 2), ``D`` deletes it (3; blank and duplicate ones must go) and ``I`` inserts an empty
    one (2). A truncated turn that stays adds 1. Of equally cheap lists the first in
    alphabetical order is taken.

    Returns one row per value of ``key``, null included; a table without turns gives none.
    A null role fits nowhere, a null text is blank. Repeated rows are duplicates.
    """
    rows = _columns(turns, key, order, role, text)
    solid = F.rtrim(F.col("text"), F.lit(WHITE_SPACE))
    blank = solid == ""
    truncated = ~blank & ~F.right(solid, F.lit(1)).isin(*SENTENCE_ENDS)
    # Equal turns are combined before they are shuffled.
    distinct = rows.groupBy("key", "number", "role", "digest", blank.alias("blank"), truncated.alias("truncated")).agg(
        F.count(F.lit(1)).alias("copies")
    )
    place = F.struct(F.col("number").isNotNull(), "number")
    firsts = rows.groupBy(F.col("key").alias("k"), F.col("role").alias("r"), F.col("digest").alias("d")).agg(
        F.min(place).alias("first")
    )
    same = F.col("key").eqNullSafe(F.col("k")) & (F.col("role") == F.col("r")) & (F.col("digest") == F.col("d"))
    marked = distinct.join(firsts, same).withColumn("repeated", place > F.col("first"))
    ordered = marked.repartition("key").sortWithinPartitions("key", F.asc_nulls_first("number"), "role", "digest")

    kind = turns.schema[key].dataType
    numbers = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    fields = [T.StructField("key", kind), *(T.StructField(n, T.LongType()) for n in numbers)]
    schema = T.StructType([*fields, T.StructField("audit", T.StringType())])
    arrow = pa.schema([(f.name, _arrow_type(f.dataType)) for f in schema])
    initial = F.left("role", F.lit(1)).alias("initial")
    slim = ordered.select("key", "number", initial, "blank", "truncated", "repeated", "copies")
    return stored(slim.mapInArrow(_plan(arrow), schema), "conversation-repairs").withColumnRenamed("key", key)


def _edit(schema: pa.Schema):
    """Yields the turns that remain or come in; the list of edits precedes the turns of a conversation."""

    def run(batches):
        out, size = [], 0
        for key, rows in groupby(_rows(batches), lambda row: row[0]):
            edits, place, state = iter(next(rows)[-1]), 0, START

            def until_turn():
                """The next edit of a turn, after the turns inserted before it."""
                nonlocal place, state
                for edit in edits:
                    if edit != "I":
                        return edit
                    place += 1
                    out.append((key, place, edit, NEXT_ROLE[state], ""))
                    state = NEXT_STATE[state]

            for _, role, text in rows:
                edit = until_turn()
                if edit == "D":
                    continue
                role = NEXT_ROLE[state] if edit == "R" else role
                state = SYSTEM if role[0] == "s" else NEXT_STATE[state]
                place += 1
                out.append((key, place, edit, role, text))
                size += len(text)
                if len(out) >= 10_000 or size > 1 << 23:
                    yield _batch(out, schema)
                    out, size = [], 0
            until_turn()
        yield _batch(out, schema)

    return run


def repaired_turns(
    turns: DataFrame,
    repairs: DataFrame,
    key: str = "conv_id",
    order: str = "turn",
    role: str = "role",
    text: str = "text",
) -> DataFrame:
    """The turns of all conversations after the edits that ``plan_repairs`` found for them.

    Returns ``key``, ``place`` (from 1), ``edit``, ``role`` and ``text``. The turns of a
    conversation follow each other in one partition, in order; one that lost all turns
    has no rows.
    """
    rows = _columns(turns, key, order, role, text).withColumn("planned", F.lit(False))
    plans = repairs.select(
        repairs[key].alias("key"),
        F.lit(None).cast("long").alias("number"),
        F.lit("").alias("role"),
        F.lit(None).cast("binary").alias("digest"),
        F.col("audit").alias("text"),
        F.lit(True).alias("planned"),
    )
    ordered = (
        rows.unionByName(plans)
        .repartition("key")
        .sortWithinPartitions("key", F.desc("planned"), F.asc_nulls_first("number"), "role", "digest")
    )
    fields = [("key", turns.schema[key].dataType), ("place", T.LongType())]
    fields += [(name, T.StringType()) for name in ("edit", "role", "text")]
    schema = T.StructType([T.StructField(*f) for f in fields])
    arrow = pa.schema([(f.name, _arrow_type(f.dataType)) for f in schema])
    return ordered.select("key", "role", "text").mapInArrow(_edit(arrow), schema).withColumnRenamed("key", key)


def conversation_digests(repaired: DataFrame, key: str = "conv_id") -> DataFrame:
    """SHA-256 of each conversation's lines ``role:text``, read turn by turn from ``repaired_turns``.

    Returns ``key`` and ``sha256`` in lower-case hex.
    """
    schema = T.StructType([T.StructField("key", repaired.schema[key].dataType), T.StructField("sha256", T.StringType())])
    arrow = pa.schema([(f.name, _arrow_type(f.dataType)) for f in schema])

    def run(batches):
        out = []
        for value, rows in groupby(_rows(batches), lambda row: row[0]):
            digest, between = hashlib.sha256(), ""
            for _, role, text in rows:
                digest.update(f"{between}{role}:{text}".encode())
                between = "\n"
            out.append((value, digest.hexdigest()))
            if len(out) == 10_000:
                yield _batch(out, arrow)
                out = []
        yield _batch(out, arrow)

    return repaired.select(key, "role", "text").mapInArrow(run, schema).withColumnRenamed("key", key)
