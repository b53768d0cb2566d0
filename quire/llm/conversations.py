"""Mend conversations whose turns are missing, repeated, blank, cut short or out of turn.

A sound conversation may open with a system message and then goes user,
assistant, user, assistant.  The cheapest edits that make one sound are found
as a lightest derivation: "the turns from here on are sound after this" follows
from the same statement one turn later, or from one with a turn put in, at the
cost of an edit.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator, Sequence
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quire.llm.scratch import Scratch
from quire.llm.texts import map_batches

KEEP, REROLE, DELETE, INSERT = "KRDI"
COSTS = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
# An unfinished turn that stays costs this much more.
UNFINISHED_COST = 3

# What has been said so far: nothing, a system message, a user's turn, or a whole exchange.
START, SYSTEM, USER, ANSWERED = range(4)
_ENDS = (START, ANSWERED)
_AFTER = {
    START: {"s": SYSTEM, "u": USER},
    SYSTEM: {"u": USER},
    USER: {"a": ANSWERED},
    ANSWERED: {"u": USER},
}
# The turn that must follow each state, if it is not a system message.
_DUE = {START: "u", SYSTEM: "u", USER: "a", ANSWERED: "u"}
ROLES = {"u": "user", "a": "assistant"}

# Faults of a turn; only its first one counts.
SOUND, BLANK, DUPLICATE, UNFINISHED = range(4)
_SPACE = r"\x20\x09-\x0D"


def lightest_repair(initials: Sequence[str], faults: bytes) -> tuple[int, str]:
    """``(cost, edits)`` of the cheapest repair of a conversation, by the initials of its roles and its faults.

    Edits are letters in the order of the turns: K(eep), R(erole), D(elete),
    I(nsert).  Of equally cheap repairs the first in alphabetical order is
    taken.  Blank and duplicate turns can only be deleted.

    Statements are taken from an agenda by cost, then by the number of turns
    they cover, then by their first edit.  Every derivation ranks behind what
    it derives from, so a statement is final when it is first taken, and the
    search ends with the one that covers all turns.  Statements about the same
    turns never share a first edit and differ later: each edit leads to one
    statement, so comparing first edits compares whole repairs.
    """
    n = len(initials)
    taken = array("B", bytes(4 * n + 4))  # the first edit of each final statement
    agenda = [(0, 0, "", state) for state in _ENDS]
    while agenda:
        cost, covered, edit, state = heappop(agenda)
        at = n - covered
        if taken[4 * at + state]:
            continue
        taken[4 * at + state] = ord(edit or "-")
        if covered == n and state == START:
            break
        # What follows by putting in the turn that leads here.
        for before, due in _DUE.items():
            if _AFTER[before][due] == state:
                heappush(agenda, (cost + COSTS[INSERT], covered, INSERT, before))
        if not at:
            continue
        fault, initial = faults[at - 1], initials[at - 1]
        heappush(agenda, (cost + COSTS[DELETE], covered + 1, DELETE, state))
        if fault in (BLANK, DUPLICATE):
            continue
        more = cost + UNFINISHED_COST * (fault == UNFINISHED)
        for before, after in _AFTER.items():
            if after.get(initial) == state:
                heappush(agenda, (more + COSTS[KEEP], covered + 1, KEEP, before))
            if after[_DUE[before]] == state:
                heappush(agenda, (more + COSTS[REROLE], covered + 1, REROLE, before))

    at, state, edits = 0, START, []
    while (edit := chr(taken[4 * at + state])) != "-":
        edits.append(edit)
        if edit == KEEP:
            state = _AFTER[state][initials[at]]
        elif edit != DELETE:
            state = _AFTER[state][_DUE[state]]
        at += edit != INSERT
    return cost, "".join(edits)


def _ordered(turns: DataFrame, *first: str) -> DataFrame:
    """Whole conversations per partition, sorted by conversation and turn."""
    order = ["conv_id", *first, F.col("turn").asc_nulls_first(), "role", "text"]
    return turns.repartition("conv_id").sortWithinPartitions(*order)


def find_repairs(turns: DataFrame) -> DataFrame:
    """Per conversation, its faults and the cheapest edits that make it sound; see ``repair_conversations``."""
    has_text, whole = F.col("text").rlike(f"[^{_SPACE}]"), F.col("text").rlike(f"[.!?][{_SPACE}]*\\z")
    seen = F.md5(F.concat_ws(":", F.length("role"), "role", "text"))
    # Only sums of the texts take part in the search for repeats.
    rows = turns.withColumn("blank", ~has_text).withColumn("open", has_text & ~whole).withColumn("seen", seen)
    rows = _ordered(rows).select("conv_id", "turn", F.substring("role", 1, 1).alias("initial"), "blank", "open", "seen")
    rows = rows.withColumn("place", F.monotonically_increasing_id())
    rows = Scratch(turns.sparkSession, "repairs").table(rows, "turns")
    earlier = Window.partitionBy("conv_id", "seen").orderBy("place")
    fault = (
        F.when(F.col("blank"), BLANK)
        .when(F.row_number().over(earlier) > 1, DUPLICATE)
        .when(F.col("open"), UNFINISHED)
        .otherwise(SOUND)
    )
    judged = rows.select("conv_id", "turn", "initial", "place", fault.alias("fault"))
    judged = judged.repartition("conv_id").sortWithinPartitions("conv_id", "place")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        def close() -> dict:
            cost, edits = lightest_repair(initials, bytes(faults))
            return {
                "conv_id": pa.array([current], pa.int64()),
                "gaps": [last - first + 1 - numbers if numbers else 0],
                "blank": [faults.count(BLANK)],
                "duplicate": [faults.count(DUPLICATE)],
                "truncated": [faults.count(UNFINISHED)],
                "illegal": [sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))],
                "cost": [cost],
                "audit": [edits],
            }

        current, initials, faults, first, last, numbers = None, [], bytearray(), None, None, 0
        for batch in batches:
            columns = (batch[c].to_pylist() for c in ("conv_id", "turn", "initial", "fault"))
            for conversation, turn, initial, fault in zip(*columns):
                if conversation != current and initials:
                    yield close()
                    initials, faults, first, last, numbers = [], bytearray(), None, None, 0
                current = conversation
                initials.append(initial)
                faults.append(fault)
                if turn != last:
                    first, last, numbers = turn if first is None else first, turn, numbers + 1
        if initials:
            yield close()

    counts = ", ".join(f"{c} bigint" for c in ("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost"))
    return map_batches(judged, run, f"{counts}, audit string")


def repair_turns(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """Apply the edits of ``repairs (conv_id, audit)``: ``(conv_id, place, role, text)``.

    Whole conversations lie in one partition, in order of ``conv_id`` and
    ``place``, which counts from 0.  Turns stream past their edits, so long
    conversations need no more memory than short ones.
    """
    # The edits of a conversation come as its first row.
    empty = F.lit(None).cast("string")
    edits = repairs.select(
        "conv_id", F.lit(0).alias("part"), F.lit(None).cast("bigint").alias("turn"), empty.alias("role"), F.col("audit").alias("text")
    )
    rows = edits.unionByName(turns.select("conv_id", F.lit(1).alias("part"), "turn", "role", "text"))
    rows = _ordered(rows, "part").select("conv_id", "part", "role", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        edits, at, place, state = "", 0, 0, START
        for batch in batches:
            out: list[tuple[int | None, int, str, str]] = []
            for conversation, part, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if part == 0:
                    edits, at, place, state = text, 0, 0, START
                else:
                    edit, at = edits[at], at + 1
                    if edit == DELETE:
                        role = None
                    elif edit == REROLE:
                        role = ROLES[_DUE[state]]
                    if role is not None:
                        out.append((conversation, place, role, text))
                        place, state = place + 1, _AFTER[state][role[:1]]
                while edits[at : at + 1] == INSERT:
                    out.append((conversation, place, ROLES[_DUE[state]], ""))
                    place, state, at = place + 1, _AFTER[state][_DUE[state]], at + 1
            if out:
                ids, *others = zip(*out)
                yield {"conv_id": pa.array(ids, pa.int64()), **dict(zip(("place", "role", "text"), map(list, others)))}

    return map_batches(rows, run, "conv_id bigint, place bigint, role string, text string")


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Mend the conversations of ``turns (conv_id, turn, role, text)`` at the least cost.

    The first result has a row per conversation: ``conv_id``, ``gaps`` (turn
    numbers missing between the first and the last), ``blank``, ``duplicate``
    and ``truncated`` turns (each counted by its first fault), ``illegal``
    changes of speaker, and the ``cost`` and ``audit`` of its repair, as
    ``lightest_repair`` gives them.  The second has the mended turns:
    ``conv_id``, ``place``, ``role`` and ``text``.

    Turns come in order of their numbers, null first; those with one number by
    role and text.  A null role or text counts as one space, so such a text is
    blank.  A null ``conv_id`` is a conversation of its own.  An empty table
    gives two empty ones.
    """
    numbers = [F.col(c).cast("bigint").alias(c) for c in ("conv_id", "turn")]
    turns = turns.select(*numbers, *(F.coalesce(F.col(c), F.lit(" ")).alias(c) for c in ("role", "text")))
    repairs = Scratch(turns.sparkSession, "repairs").table(find_repairs(turns), "repairs")
    return repairs, repair_turns(turns, repairs)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """``(conv_id, sha256)`` of the ``role:text`` lines of repaired turns, to compare two versions of a corpus.

    ``turns`` must be ordered as ``repair_turns`` leaves them.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        from hashlib import sha256

        current, digest = None, None
        for batch in batches:
            for conversation, place, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if place == 0:
                    if digest:
                        yield {"conv_id": pa.array([current], pa.int64()), "sha256": [digest.hexdigest()]}
                    current, digest = conversation, sha256()
                digest.update(f"{chr(10) if place else ''}{role}:{text}".encode())
        if digest:
            yield {"conv_id": pa.array([current], pa.int64()), "sha256": [digest.hexdigest()]}

    return map_batches(turns.select("conv_id", "place", "role", "text"), run, "conv_id bigint, sha256 string")
