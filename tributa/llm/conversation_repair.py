"""Repair of conversations by generalised LR parsing over the grammar of roles.

A conversation is a system turn or none, then pairs of a user turn and an assistant turn. The parser
reads the turns in order and tries all edits at once: it keeps or drops a turn, gives it the role that
the grammar expects, or inserts a missing turn. Its stacks share their lower parts, and of the
stacks with the same top only the cheapest stays (the one with the least edit letters on a tie), as
equal tops accept the same further turns. So at most four stacks are open after any turn.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

BLANK = " \t\n\v\f\r"
RETYPE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
"""What it costs to change a turn's role, to drop a turn, to insert one, and to keep one that breaks off."""
ROLES = {"u": "user", "a": "assistant"}

START, SYSTEM, USER, PAIRS = range(4)
"""The tops of a stack: nothing yet, a system turn, a user turn without an answer, pairs."""
SHIFT = {START: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": PAIRS}, PAIRS: {"u": USER}}
"""The top after a turn of each role; an answer is reduced with its question, and with the pairs before them, to pairs."""
DONE = (START, PAIRS)


def _inserted() -> dict[int, list[tuple[int, str]]]:
    """The tops that inserted turns lead to, with the initials of those turns; a third one never pays."""
    out = {}
    for top in SHIFT:
        out[top], at, roles = [(top, "")], top, ""
        for _ in range(2):
            role = next(r for r in SHIFT[at] if r in ROLES)
            at, roles = SHIFT[at][role], roles + role
            out[top].append((at, roles))
    return out


INSERTED = _inserted()


def fault_of(role: str, text: str, seen: set) -> str | None:
    """blank, duplicate (an earlier turn has the same role and text), truncated (no final sentence mark), or None."""
    said = text.rstrip(BLANK)
    fault = "blank" if not said else "duplicate" if (role, text) in seen else None if said[-1] in ".!?" else "truncated"
    seen.add((role, text))
    return fault


def cheapest_edits(turns: Iterable[tuple[str, str | None]]) -> tuple[int, list[tuple[str, str | None]]]:
    """The least cost and its edits, each a letter and the role of the turn that results.

    turns: each turn's initial and fault. D drops the turn, I inserts one, K keeps it, R changes its role.
    """
    # by top: cost, place of the edit letters among those of all stacks, and the stack as (edits, rest)
    stacks = {START: (0, 0, None)}
    for initial, fault in turns:
        found: dict[int, tuple] = {}

        def offer(top: int, cost: int, order: int, letters: str, roles: str, below: tuple | None, found: dict = found) -> None:
            if top not in found or (cost, order, letters) < found[top][:3]:
                found[top] = (cost, order, letters, (letters, roles, below))

        extra = TRUNCATED if fault == "truncated" else 0
        for start, (cost, order, below) in stacks.items():
            for top, roles in INSERTED[start]:
                price, letters = cost + INSERT * len(roles), "I" * len(roles)
                offer(top, price + DELETE, order, letters + "D", roles + " ", below)
                if fault in ("blank", "duplicate"):
                    continue
                for role, after in SHIFT[top].items():
                    if role == initial:
                        offer(after, price + extra, order, letters + "K", roles + role, below)
                    elif role in ROLES:
                        offer(after, price + extra + RETYPE, order, letters + "R", roles + role, below)
        ranks = {key: n for n, key in enumerate(sorted({x[1:3] for x in found.values()}))}
        stacks = {top: (x[0], ranks[x[1:3]], x[3]) for top, x in found.items()}

    ends = [
        (cost + INSERT * len(roles), order, "I" * len(roles), roles, below)
        for start, (cost, order, below) in stacks.items() for top, roles in INSERTED[start] if top in DONE
    ]
    cost, _, letters, roles, below = min(ends, key=lambda x: x[:3])
    edits = [list(zip(letters, roles, strict=True))]
    while below:
        letters, roles, below = below
        edits.append(list(zip(letters, roles, strict=True)))
    return cost, [x for part in reversed(edits) for x in part]


def repaired(turns: list[tuple]) -> tuple:
    """What repair_conversations returns for the turns (turn, role, text) of a conversation in order."""
    numbers = {t for t, _, _ in turns if t is not None}
    seen: set = set()
    faults = [fault_of(role, text, seen) for _, role, text in turns]
    initials = [role[:1] for _, role, _ in turns]
    cost, edits = cheapest_edits(zip(initials, faults, strict=True))
    out, rest = [], iter(turns)
    for letter, role in edits:
        _, own, text = next(rest) if letter != "I" else (None, "", "")
        if letter != "D":
            out.append({"role": own if letter == "K" else ROLES[role], "text": text})
    return (
        max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *[faults.count(f) for f in ("blank", "duplicate", "truncated")],
        sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:], strict=False)), cost, "".join(x for x, _ in edits), out,
    )


COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation of turns (conv_id, turn, role, text): its faults and its cheapest repair.

    gaps: turn numbers missing between the first and the last; blank, duplicate, truncated: turns by
    their first fault; illegal: neighbouring turns whose roles can't follow each other; cost; audit: a
    letter for each edit (D, I, K, R, see cheapest_edits); turns: the repaired conversation, as role
    and text. Blank and duplicate turns are always dropped.

    Turns are taken by number, those without one first, then by role and text. A role or text that is
    null is empty. Rows without conv_id are one conversation. A conversation is returned as one row, so
    it has to fit in a task's memory; each task holds one at a time, however many it has.
    """
    kind = turns.schema["conv_id"].dataType.simpleString()
    text = [F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")]
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), *text)
    dealt = rows.repartition("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text")

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        each = (r for b in batches for r in zip(*(b.column(c).to_pylist() for c in ("conv_id", "turn", "role", "text")), strict=True))
        done: list[tuple] = []
        size = 0
        for conv_id, own in groupby(each, key=lambda r: r[0]):
            done.append((conv_id, *repaired([r[1:] for r in own])))
            size += len(done[-1][-1]) + 1
            if size > 4096:
                yield _batch(done)
                done, size = [], 0
        if done:
            yield _batch(done)

    ids = to_arrow_type(turns.schema["conv_id"].dataType)

    def _batch(done: list[tuple]) -> pa.RecordBatch:
        types = [ids, *[pa.int64()] * len(COUNTS), pa.string(), pa.list_(pa.struct({"role": pa.string(), "text": pa.string()}))]
        return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*done, strict=True), types, strict=True)], ["conv_id", *COUNTS, "audit", "turns"])

    return dealt.mapInArrow(repair, f"conv_id {kind}, {', '.join(f'{c} long' for c in COUNTS)}, audit string, turns array<struct<role: string, text: string>>")
