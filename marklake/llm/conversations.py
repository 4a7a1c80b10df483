"""Repairs the structure of conversations at the least cost.

A conversation is well formed if its roles read: at most one system turn, then user and
assistant in turn, ending with the assistant; or nothing at all. Blank and repeated turns
must go. The other turns may be kept, given the role user or assistant, or deleted, and
empty turns may be inserted. Edits are written by their initials, and of several cheapest
repairs the one whose initials come first in the alphabet is taken.

What may follow depends on one of four states only: nothing yet, or the role of the last
turn. So a repair is a path through states, found by Hirschberg's divide and conquer: cost
vectors over the states run forward through the first half of the turns and backward
through the second, the best state in the middle is fixed, and both halves are solved
alike. Memory stays linear in the number of turns.

Turns are ordered over the whole table at once and each conversation is cut into blocks. The
same search first runs over blocks, each summed up by its costs between states, and then
within all blocks in parallel. So a conversation of any length is spread over tasks.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marklake.workspace import stored

JOB = "conversations"
BLOCK = 1 << 13

#: What may be wrong with a turn, the first that holds, and the roles by their initials.
FINE, TRUNCATED, BLANK, DUPLICATE = range(4)
INITIALS = " sua"

#: States: nothing yet, or after a turn of system, user or assistant. The next role, and its state.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLES = {USER: "user", ASSISTANT: "assistant"}

KEEP, REROLE, DELETE, INSERT, LEAVE_TRUNCATED = 0, 2, 3, 2, 1
NEVER = 1 << 60


class Step(NamedTuple):
    """One turn, or a block of them, between every state before it and every state after.

    ``costs[p][q]`` is the least cost from p to q; ``order[p]`` ranks the edits that lead
    from p to each state; ``edits[p][q]`` are their initials (for single turns).
    """

    costs: tuple
    order: tuple
    edits: tuple = ()


def _step(options: dict[tuple[int, int], list[tuple[int, str]]]) -> Step:
    best = [[min(options.get((p, q), [(NEVER, "~")])) for q in range(4)] for p in range(4)]
    ranks = [[sorted(e for _, e in row).index(row[q][1]) for q in range(4)] for row in best]
    costs, edits = ([[x[i] for x in row] for row in best] for i in (0, 1))
    return Step(*(tuple(map(tuple, table)) for table in (costs, ranks, edits)))


@functools.cache
def turn_step(code: int) -> Step:
    """The edits of one turn: ``code`` is its fault plus four times its role's place in INITIALS."""
    fault, role = code % 4, code // 4
    options: dict[tuple[int, int], list[tuple[int, str]]] = {(p, p): [(DELETE, "D")] for p in range(4)}
    if fault in (FINE, TRUNCATED):
        left = LEAVE_TRUNCATED if fault == TRUNCATED else 0
        for p in range(4):
            # Two turns inserted at once lead back to where they began.
            for at, cost, before in ((p, 0, ""), (NEXT[p], INSERT, "I")):
                options.setdefault((p, NEXT[at]), []).append((cost + REROLE + left, before + "R"))
                if role == NEXT[at] or (role, at) == (SYSTEM, START):
                    options.setdefault((p, role), []).append((cost + KEEP + left, before + "K"))
    return _step(options)


#: After the last turn a conversation is completed; all ways end in one state.
END = _step({(START, 0): [(0, "")], (SYSTEM, 0): [(2 * INSERT, "II")], (USER, 0): [(INSERT, "I")], (ASSISTANT, 0): [(0, "")]})


def _forward(steps: Sequence[Step], start: int) -> tuple[list[int], list[int]]:
    """Per state after the steps: the least cost, and the rank of the edits that cause it."""
    costs, ranks = [NEVER] * 4, [0] * 4
    costs[start] = 0
    for step in steps:
        came = [min((costs[p] + step.costs[p][q], ranks[p], p) for p in range(4)) for q in range(4)]
        keys = [(rank, step.order[p][q]) for q, (_, rank, p) in enumerate(came)]
        ordered = sorted(keys)
        costs, ranks = [min(c, NEVER) for c, _, _ in came], [ordered.index(k) for k in keys]
    return costs, ranks


def _backward(steps: Sequence[Step], end: int) -> list[int]:
    costs = [NEVER] * 4
    costs[end] = 0
    for step in reversed(steps):
        costs = [min(step.costs[p][q] + costs[q] for q in range(4)) for p in range(4)]
    return costs


def best_states(steps: Sequence[Step], start: int, end: int) -> list[int]:
    """The state after each step on the cheapest path from ``start`` to ``end``, ties by edits.

    Edits up to the middle end with that of a turn and are as many turns in every state, so
    none continues another: the first difference decides, and it lies in this half.
    """
    if len(steps) < 2:
        return [end] * len(steps)
    middle = len(steps) // 2
    first, second = steps[:middle], steps[middle:]
    costs, ranks = _forward(first, start)
    left = _backward(second, end)
    cross = min(range(4), key=lambda s: (costs[s] + left[s], ranks[s]))
    return best_states(first, start, cross) + best_states(second, cross, end)


@functools.lru_cache(1 << 14)
def _repair(codes: bytes, start: int, end: int | None) -> tuple[int, list[str], list[list[str | None]]]:
    """Cost, edits and roles for each turn of a block; the last one also gets what completes it."""
    steps = [turn_step(code) for code in codes]
    if end is None:
        steps.append(END)
    cost, edits, roles, at = 0, [], [], start
    for step, after in zip(steps, best_states(steps, start, end or 0)):
        cost += step.costs[at][after]
        letters, given = step.edits[at][after], []
        for letter in letters:
            if letter in "IR":
                at = NEXT[at]
            given.append(ROLES[at] if letter in "IR" else None)
        if step is END:
            edits[-1] += letters
            roles[-1] = roles[-1] + given
        else:
            edits.append(letters)
            roles.append(given)
        at = after
    return cost, edits, roles


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each block as one step, and the code of its last turn."""
    for batch in batches:
        costs, order, last = [], [], []
        for codes in batch.column("codes").to_pylist():
            steps = [turn_step(code) for code in codes]
            ways = [_forward(steps, start) for start in range(4)]
            costs.append([c for way in ways for c in way[0]])
            order.append([r for way in ways for r in way[1]])
            last.append(codes[-1])
        columns = [batch.column("conv_id"), batch.column("block"), *(pa.array(c, pa.list_(pa.int64())) for c in (costs, order))]
        yield pa.RecordBatch.from_arrays([*columns, pa.array(last, pa.int64())], ["conv_id", "block", "costs", "order", "last"])


def _borders(blocks: pd.DataFrame) -> pd.DataFrame:
    """The states between the blocks of one long conversation."""
    blocks = blocks.sort_values("block")

    def table(values) -> tuple:
        return tuple(tuple(values[4 * p : 4 * p + 4]) for p in range(4))

    steps = [Step(table(list(map(int, c))), table(list(map(int, o)))) for c, o in zip(blocks["costs"], blocks["order"])]
    states = best_states([*steps, END], START, 0)[:-1]
    before = [-1, *blocks["last"][:-1]]
    return pd.DataFrame(
        {"conv_id": blocks["conv_id"], "block": blocks["block"], "start": [START, *states[:-1]], "end": [*states[:-1], None], "before": before}
    ).astype({"end": "Int64"})


def _illegal(codes: list[int]) -> int:
    roles = [INITIALS[code // 4] for code in codes]
    return sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))


_REPAIRED = (
    "conv_id {id}, cost bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, "
    "turns array<struct<position: bigint, edits: string, roles: array<string>>>"
)


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts, turns = [], []
        for row in batch.drop_columns(["conv_id"]).to_pylist():
            codes, before = row["codes"], row["before"]
            cost, edits, roles = _repair(bytes(codes), row["start"], row["end"])
            faults = [code % 4 for code in codes]
            pairs = codes if before < 0 else [before, *codes]
            counts.append((cost, faults.count(BLANK), faults.count(DUPLICATE), faults.count(TRUNCATED), _illegal(pairs)))
            turns.append([{"position": p, "edits": e, "roles": r} for p, e, r in zip(row["positions"], edits, roles)])
        item = pa.struct([("position", pa.int64()), ("edits", pa.string()), ("roles", pa.list_(pa.string()))])
        columns = [batch.column("conv_id"), *(pa.array(c, pa.int64()) for c in zip(*counts)), pa.array(turns, pa.list_(item))]
        yield pa.RecordBatch.from_arrays(columns, ["conv_id", "cost", "blank", "duplicate", "truncated", "illegal", "turns"])


def _fault(text: Column, first: Column) -> Column:
    """What is wrong with a turn; ``first`` is the position of the first turn like it."""
    ends = F.regexp_extract(text, r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    return (
        F.when(~text.rlike(r"[^\x20\x09-\x0D]"), BLANK)
        .when(first != F.col("position"), DUPLICATE)
        .when(~ends.isin(".", "!", "?"), TRUNCATED)
        .otherwise(FINE)
    )


def ordered_turns(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``turn``, ``role`` and ``text`` with ``position``, ascending in each conversation.

    Turns go by number, NULL first, then by role and text. Tasks sort ranges of the whole
    table, so a conversation may take many of them, also if all its turns are alike.
    """
    rows = turns.select("conv_id", "turn", "role", "text", F.monotonically_increasing_id().alias("read"))
    order = ["conv_id", "turn", "role", "text", "read"]
    ranged = rows.repartitionByRange(*order).sortWithinPartitions(*order).drop("read")
    return stored(ranged.withColumn("position", F.monotonically_increasing_id()), JOB)


def repair_conversations(turns: DataFrame, block: int = BLOCK) -> tuple[DataFrame, DataFrame]:
    """The edited turns of all conversations, and a row on each conversation.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. A
    NULL role or text counts as one space, turns of a NULL ``conv_id`` are a conversation.

    The first result has ``conv_id``, ``position``, ``step``, ``edit`` (the initial of keep,
    rerole, delete or insert), ``turn``, ``role`` and ``text``, in the order of the last two
    numbers. The repaired conversation is its rows without the deleted ones. The second has
    ``conv_id``, ``gaps`` in the turn numbers, the turns that are ``blank``, ``duplicate`` or
    ``truncated``, the ``illegal`` pairs of neighbouring roles, and ``cost``.
    """
    space = F.lit(" ")
    filled = turns.withColumn("role", F.coalesce("role", space)).withColumn("text", F.coalesce("text", space))
    rows = ordered_turns(filled)
    id_type = rows.schema["conv_id"].dataType.simpleString()

    same = F.md5(F.concat_ws("\0", "role", "text"))
    firsts = rows.groupBy("conv_id", same.alias("same")).agg(F.min("position").alias("first"), F.count(F.lit(1)).alias("n"))
    firsts = stored(firsts.where("n > 1").drop("n"), JOB)
    initial = F.substring("role", 1, 1)
    role = F.when(initial == "s", SYSTEM).when(initial == "u", USER).when(initial == "a", ASSISTANT).otherwise(0)
    # Texts stay where they are: only what is wrong with them travels.
    own = rows.select("conv_id", "position", "turn", same.alias("same"), role.alias("role"), _fault(F.col("text"), F.col("position")).alias("fault"))
    twin = own["conv_id"].eqNullSafe(firsts["conv_id"]) & (own["same"] == firsts["same"])
    repeated = (F.col("first") != F.col("position")) & (F.col("fault") != BLANK)
    code = F.when(repeated, DUPLICATE).otherwise(F.col("fault")) + 4 * F.col("role")
    marked = stored(own.join(firsts, twin, "left").select(own["conv_id"], "position", "turn", code.cast("int").alias("code")), JOB)

    listed = F.array_sort(F.collect_list(F.struct("position", "code")))
    blocks = marked.groupBy("conv_id", F.expr(f"position div {block}").alias("block")).agg(listed.alias("listed"))
    blocks = stored(blocks.select("conv_id", "block", F.col("listed.position").alias("positions"), F.col("listed.code").alias("codes")), JOB)
    long = stored(blocks.groupBy("conv_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("conv_id"), JOB)
    long_blocks = blocks.join(long, blocks["conv_id"].eqNullSafe(long["conv_id"]), "left_semi")
    summaries = long_blocks.mapInArrow(_summaries, f"conv_id {id_type}, block bigint, costs array<bigint>, order array<bigint>, last bigint")
    borders = summaries.groupBy("conv_id").applyInPandas(_borders, f"conv_id {id_type}, block bigint, start bigint, end bigint, before bigint")
    borders = stored(borders, JOB)
    there = blocks["conv_id"].eqNullSafe(borders["conv_id"]) & (blocks["block"] == borders["block"])
    bounded = blocks.join(borders, there, "left").select(
        blocks["conv_id"], "positions", "codes", F.coalesce("start", F.lit(START)).alias("start"), "end", F.coalesce("before", F.lit(-1)).alias("before")
    )
    repaired = stored(bounded.mapInArrow(_repaired, _REPAIRED.format(id=id_type)), JOB)

    edits = repaired.select(F.inline("turns"))
    letters = F.transform(F.col("roles"), lambda r, i: F.struct(F.substring("edits", i + 1, F.lit(1)).alias("edit"), r.alias("role")))
    edited = rows.join(edits, "position").select("*", F.posexplode(letters).alias("step", "given"))
    own_turn = F.col("given.edit") != "I"
    edited = edited.select(
        "conv_id",
        "position",
        "step",
        F.col("given.edit").alias("edit"),
        F.when(own_turn, F.col("turn")).alias("turn"),
        F.coalesce("given.role", "role").alias("role"),
        F.when(own_turn, F.col("text")).otherwise("").alias("text"),
    )

    numbers = marked.groupBy("conv_id", "turn").agg(F.lit(1).alias("here")).where("turn is not null")
    gaps = numbers.groupBy("conv_id").agg((F.max("turn") - F.min("turn") + 1 - F.count(F.lit(1))).alias("gaps"))
    sums = repaired.groupBy("conv_id").agg(*[F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated", "illegal", "cost")])
    found = sums.join(gaps, sums["conv_id"].eqNullSafe(gaps["conv_id"]), "left")
    faults = found.select(sums["conv_id"], F.coalesce("gaps", F.lit(0)).alias("gaps"), "blank", "duplicate", "truncated", "illegal", "cost")
    return edited, faults
