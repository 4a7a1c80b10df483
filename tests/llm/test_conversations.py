"""Repairs against a search over all edits, on made-up conversations."""

from __future__ import annotations

import heapq
import random
import re
from collections import defaultdict

from marklake.llm.conversations import repair_conversations

LINKS = {"": "su", "s": "u", "u": "a", "a": "u"}


def faults_of(turns):
    seen, found = set(), []
    for role, text in turns:
        solid = re.sub("[\x20\x09-\x0d]", "", text)
        found.append("blank" if not solid else "duplicate" if (role, text) in seen else "truncated" if solid[-1] not in ".!?" else "")
        seen.add((role, text))
    return found


def cheapest(turns):
    """(cost, edits, lines) by Dijkstra's search over single edits, in the order of cost and initials."""
    faults = faults_of(turns)
    queue, done = [(0, "", 0, "", ())], set()
    while True:
        cost, edits, i, last, lines = heapq.heappop(queue)
        if i == len(turns) and last in ("", "a"):
            return cost, edits, list(lines)
        if (i, last) in done:
            continue
        done.add((i, last))
        options = [(2, "I", i, r, f"{r}:") for r in ("user", "assistant")]
        if i < len(turns):
            role, text = turns[i]
            options.append((3, "D", i + 1, None, None))
            if faults[i] not in ("blank", "duplicate"):
                cut = faults[i] == "truncated"
                options.append((cut, "K", i + 1, role, f"{role}:{text}"))
                options += [(2 + cut, "R", i + 1, r, f"{r}:{text}") for r in ("user", "assistant")]
        for price, letter, at, role, line in options:
            if role is None:
                heapq.heappush(queue, (cost + price, edits + letter, at, last, lines))
            elif role[:1] and role[0] in LINKS[last]:
                heapq.heappush(queue, (cost + price, edits + letter, at, role[0], (*lines, line)))


def expected(rows):
    """Everything that is reported on each conversation of (conv_id, turn, role, text)."""
    grouped = defaultdict(list)
    for conversation, turn, role, text in rows:
        grouped[conversation].append((turn is not None, turn or 0, role or " " if role is None else role, " " if text is None else text))
    out = {}
    for conversation, turns in grouped.items():
        turns.sort()
        numbers = {n for known, n, _, _ in turns if known}
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        own = [(r, t) for _, _, r, t in turns]
        faults, initials = faults_of(own), [r[:1] for r, _ in own]
        illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        cost, edits, lines = cheapest(own)
        out[conversation] = (gaps, *map(faults.count, ("blank", "duplicate", "truncated")), illegal, cost, edits, lines)
    return out


def found(frame, **options):
    edited, faults = repair_conversations(frame, **options)
    edits, lines = defaultdict(str), defaultdict(list)
    for r in sorted(edited.collect(), key=lambda r: (r.position, r.step)):
        edits[r.conv_id] += r.edit
        if r.edit != "D":
            lines[r.conv_id].append(f"{r.role}:{r.text}")
    return {r.conv_id: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, edits[r.conv_id], lines[r.conv_id]) for r in faults.collect()}


SCHEMA = "conv_id long, turn long, role string, text string, position string"


def made_up(rng, conversations, most):
    roles = ["user", "assistant", "user", "assistant", "system", "tool", "", None]
    texts = ["Yes.", "No!", "Why?", "cut off", "cut off ", "a.", "b.", "c.", " \n", "", None, "d. e", "f。"]
    for conversation in range(conversations):
        for i in range(rng.randint(1, most)):
            turn = rng.choice([None, i, i, i, i + 3])
            yield conversation if conversation else None, turn, rng.choice(roles), rng.choice(texts) if rng.random() < 0.5 else f"{i}.", "x"


def test_against_a_search_over_all_edits(spark):
    rows = list(made_up(random.Random(7), 300, 9))
    frame = spark.createDataFrame(rows, SCHEMA)
    assert found(frame) == expected([r[:4] for r in rows])
    assert found(frame.limit(0)) == {}


def test_long_conversations_in_blocks(spark):
    rows = list(made_up(random.Random(8), 6, 150))
    rows += [(99, 5, "user", "Again.", "x")] * 40
    assert found(spark.createDataFrame(rows, SCHEMA), block=8) == expected([r[:4] for r in rows])
