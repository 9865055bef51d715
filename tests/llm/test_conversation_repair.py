"""Repairs of conversations against a search through all edits; every turn is made up for the test."""

import hashlib
import heapq
import random
import re

from kassenwerk.llm import conversation_repair
from kassenwerk.llm.conversation_repair import conversation_digests, plan_repairs, repaired_turns

SOUND, BEGUN = re.compile(r"(s?(ua)+)?\Z"), re.compile(r"(s?(ua)*u?)?\Z")
NAMES = {"u": "user", "a": "assistant"}


def cheapest(turns):
    """Cost, edits and repaired turns of ``(role, text, truncated, must_go)``, by trying every edit."""
    heap, seen, best = [(0, "", 0, "", ())], {}, None
    while heap:
        cost, audit, at, roles, lines = heapq.heappop(heap)
        if best and cost > best[0]:
            break
        if at == len(turns) and SOUND.match(roles):
            best = min(best or (cost, audit, lines), (cost, audit, lines))
        if seen.setdefault((at, roles if len(roles) < 2 else roles[-1]), (cost, audit)) < (cost, audit):
            continue
        steps = [(2, "I", 0, x, "") for x in "ua"]
        if at < len(turns):
            role, text, truncated, must_go = turns[at]
            heapq.heappush(heap, (cost + 3, audit + "D", at + 1, roles, lines))
            if not must_go:
                steps += [(2 + truncated, "R", 1, x, text) for x in "ua"] + [(truncated, "K", 1, role, text)]
        for price, edit, taken, role, text in steps:
            if role and BEGUN.match(roles + role[0]):
                line = f"{NAMES.get(role, role)}:{text}"
                heapq.heappush(heap, (cost + price, audit + edit, at + taken, roles + role[0], (*lines, line)))
    return best


def expected(rows):
    conversations = {}
    for conv, turn, role, text in rows:
        conversations.setdefault(conv, []).append((turn is not None, turn or 0, role or "", hashlib.sha256((text or "").encode()).digest(), text or ""))
    out = {}
    for conv, turns in conversations.items():
        turns.sort()
        seen, marked, counts = set(), [], {"blank": 0, "duplicate": 0, "truncated": 0}
        for _, _, role, _, text in turns:
            solid = text.strip(" \t\n\v\f\r")
            fault = "blank" if not solid else "duplicate" if (role, text) in seen else "truncated" if solid[-1] not in ".!?" else None
            if fault:
                counts[fault] += 1
            seen.add((role, text))
            marked.append((role, text, fault == "truncated", fault in ("blank", "duplicate")))
        numbers = {n for known, n, *_ in turns if known}
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        illegal = sum(a[2][:1] + b[2][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
        cost, audit, lines = cheapest(marked)
        out[conv] = (gaps, *counts.values(), illegal, cost, audit, lines)
    return out


def made_up(conversations):
    draw = random.Random(7)
    for conv in range(conversations):
        for turn in range(draw.randrange(9)):
            for _ in range(draw.choice([0, 1, 1, 1, 1, 2])):
                role = draw.choice(["user", "assistant"] * 4 + ["system", "tool", None, ""])
                text = draw.choice(["Why?", "So it is.", "Well", " \n", "", None, "A b. ", f"No {turn}!", "é"])
                yield (conv or None, draw.choice([turn] * 8 + [None, turn + 2]), role, text)


def test_repairs_are_the_first_cheapest_ones(spark):
    rows = list(made_up(300))
    turns = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, audit string")
    turns = turns.repartition(5)
    repairs = plan_repairs(turns)
    want = expected(rows)
    assert {r[0]: tuple(r)[1:] for r in repairs.collect()} == {k: v[:-1] for k, v in want.items()}

    repaired = repaired_turns(turns, repairs)
    lines = {}
    for r in sorted(repaired.collect(), key=lambda r: r.place):
        lines.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    assert lines == {k: list(v[-1]) for k, v in want.items() if v[-1]}
    digests = {r.conv_id: r.sha256 for r in conversation_digests(repaired).collect()}
    assert digests == {k: hashlib.sha256("\n".join(v).encode()).hexdigest() for k, v in lines.items()}


def test_long_conversations_are_ranked_in_parts(monkeypatch):
    draw = random.Random(8)
    monkeypatch.setattr(conversation_repair, "SEGMENT", 3)
    for _ in range(1000):
        turns = [(draw.choice("suuaat"), "", draw.random() < 0.2, draw.random() < 0.2) for _ in range(draw.randrange(10))]
        packed = bytes(8 if gone else "suat".index(role) + 4 * cut for role, _, cut, gone in turns)
        assert conversation_repair.cheapest_edits(packed) == cheapest(turns)[:2]


def test_a_table_without_turns_needs_no_repair(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    repairs = plan_repairs(turns)
    assert repairs.collect() == [] and repaired_turns(turns, repairs).collect() == []
