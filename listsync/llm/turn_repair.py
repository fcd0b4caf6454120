"""Repair conversations whose messages were lost, emptied, cut, repeated or given to the wrong speaker.

A conversation to learn from opens with at most one system message, then user
and assistant take turns, and the assistant has the last word.  Messages are
kept, given to the other speaker, deleted, or inserted without a text, each at
a price, and the cheapest such edits are sought.

They are found by branch and bound, depth first with a stack of its own.  A
bound says what the remaining messages cost at least; edits that can't beat the
best ones found so far are left.  Of the ways to the same message and state only
a cheaper one is followed again.  Branches are tried in the order of their
letters, so among equally cheap edits the first in that order is found first.

Only a letter per message is gathered for this, never the texts.  Conversations
are sorted on disk where they are long, and digests are taken as the messages
pass by.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from listsync.llm.corpus import WORD

DELETE, INSERT, KEEP, REROLE = "DIKR"  # in the order in which equal costs are decided
COSTS = {DELETE: 3, INSERT: 2, KEEP: 0, REROLE: 2}
CUT_COST = 1  # for each message kept that breaks off
ROLES = {"u": "user", "a": "assistant"}

# What was written last: nothing, a system message, the user or the assistant.  One may end after _NOTHING and _ASSISTANT.
_NOTHING, _SYSTEM, _USER, _ASSISTANT = range(4)
_AFTER = {(_NOTHING, "s"): _SYSTEM, (_NOTHING, "u"): _USER, (_SYSTEM, "u"): _USER, (_ASSISTANT, "u"): _USER,
          (_USER, "a"): _ASSISTANT}
_TURN = ("u", "u", "a", "u")  # who speaks next in each state
_GONE = "x"  # stands for a message that must be deleted; others by their role's initial, in upper case if cut


def _bounds(messages: str) -> list[list[int]]:
    """Least cost of the messages from each place on, by state.  It lets a conversation end after a system message."""
    insert, delete, rerole = COSTS[INSERT], COSTS[DELETE], COSTS[REROLE]
    least = [[0, 0, insert, 0]]
    for m in reversed(messages):
        after, now = least[-1], []
        for state in range(4):
            costs = [delete + after[state]]
            if m != _GONE:
                cut = CUT_COST * m.isupper()
                costs.append(rerole + cut + after[_AFTER[state, _TURN[state]]])
                if kept := _AFTER.get((state, m.lower())):
                    costs.append(cut + after[kept])
            now.append(min(costs))
        least.append([min(now[state], insert + now[_AFTER[state, _TURN[state]]]) for state in range(4)])
    return least[::-1]


def _branches(messages: str, place: int, state: int) -> Iterator[tuple[str, int, int, int]]:
    """Edits possible at a place: letter, cost, next place and next state, in the order of letters."""
    spoken = _AFTER[state, _TURN[state]]
    m = messages[place] if place < len(messages) else None
    if m:
        yield DELETE, COSTS[DELETE], place + 1, state
    yield INSERT, COSTS[INSERT], place, spoken
    if m and m != _GONE:
        cut = CUT_COST * m.isupper()
        if kept := _AFTER.get((state, m.lower())):
            yield KEEP, cut, place + 1, kept
        yield REROLE, COSTS[REROLE] + cut, place + 1, spoken


def cheapest_edits(messages: str) -> tuple[int, str]:
    """Cost and letters of the cheapest edits; of equally cheap ones the first in the order of letters.

    ``messages`` has a letter per message: the initial of its role, in upper
    case if the message breaks off, or x if it must be deleted.
    """
    bounds, end = _bounds(messages), len(messages)
    done = lambda place, state: place == end and state in (_NOTHING, _ASSISTANT)

    # Following the best bound gives edits whose cost the search must reach.
    place, state, cost = 0, _NOTHING, 0
    while not done(place, state):
        _, price, place, state = min(_branches(messages, place, state), key=lambda b: b[1] + bounds[b[2]][b[3]])
        cost += price
    best_cost, best = cost + 1, ""

    reached: dict[tuple[int, int], int] = {}
    edits: list[str] = []
    stack = [(0, "", 0, 0, _NOTHING)]
    while stack:
        depth, letter, cost, place, state = stack.pop()
        edits[depth:] = letter
        if cost + bounds[place][state] >= best_cost or reached.get((place, state), best_cost) <= cost:
            continue
        reached[place, state] = cost
        if done(place, state):
            best_cost, best = cost, "".join(edits)
            continue
        branches = [(len(edits), letter, cost + price, *to) for letter, price, *to in _branches(messages, place, state)]
        stack.extend(reversed(branches))
    return best_cost, best


def _written(messages: str, edits: str) -> tuple[list[int | None], list[str | None]]:
    """Per edit: the place of the message it edits, and the speaker it gives a message to."""
    place, state, places, speakers = 0, _NOTHING, [], []
    for e in edits:
        places.append(None if e == INSERT else place)
        speakers.append(ROLES[_TURN[state]] if e in (INSERT, REROLE) else None)
        if e != DELETE:
            state = _AFTER[state, messages[place].lower() if e == KEEP else _TURN[state]]
        place += e != INSERT
    return places, speakers


def _repair(letters: Column) -> Column:
    """Cost and audit of the cheapest edits, and the places and speakers of each edit."""
    @F.pandas_udf("cost long, audit string, places array<int>, speakers array<string>")
    def repair(messages: pd.Series) -> pd.DataFrame:
        found = [cheapest_edits(m) for m in messages]
        written = [_written(m, edits) for m, (_, edits) in zip(messages, found)]
        return pd.DataFrame({"cost": [c for c, _ in found], "audit": [e for _, e in found],
                             "places": [p for p, _ in written], "speakers": [s for _, s in written]})

    return repair(letters)


def _count(condition: Column) -> Column:
    return F.count(F.when(condition, 1))


def message_faults(turns: DataFrame) -> DataFrame:
    """``turns`` in order: conv_id, place (from 0), turn, role, text, the message's first fault and two marks.

    A message is blank without a word, a duplicate if role and text came before,
    truncated if it doesn't end with a full stop, exclamation or question mark.
    ``illegal`` marks speakers who can't follow the one before, ``new_turn`` the
    first message of each turn number.
    """
    ordered = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    same = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    word, stop = F.col("text").rlike(WORD), F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*+\z")
    initial = F.coalesce(F.substring("role", 1, 1), F.lit(""))
    fault = (F.when(~F.coalesce(word, F.lit(False)), "blank").when(F.col("copy") > 1, "duplicate").when(~stop, "truncated"))
    pair = F.concat(F.lag(initial).over(ordered), initial)
    return (turns.select("conv_id", "turn", "role", "text").withColumn("copy", F.row_number().over(same))
                 .select("conv_id", (F.row_number().over(ordered) - 1).alias("place"), "turn", "role", "text", fault.alias("fault"),
                         F.coalesce(~pair.isin("su", "ua", "au"), F.lit(False)).alias("illegal"),
                         (F.col("turn").isNotNull() & ~F.lag("turn").over(ordered).eqNullSafe(F.col("turn"))).alias("new_turn")))


def conversation_repairs(faults: DataFrame) -> DataFrame:
    """A row per conversation of ``message_faults``: what is wrong with it and the cheapest edits.

    conv_id, gaps (turn numbers missing between the first and the last), the
    counts blank, duplicate, truncated and illegal, cost, audit (a letter per
    edit: delete, insert, keep, rerole) and, for each edit, places and speakers.
    """
    gone = F.col("fault").isin("blank", "duplicate")
    initial = F.when(F.substring("role", 1, 1).isin("s", "u", "a"), F.substring("role", 1, 1)).otherwise("o")
    letter = F.when(gone, _GONE).when(F.col("fault") == "truncated", F.upper(initial)).otherwise(initial)
    gaps = F.max("turn") - F.min("turn") + 1 - _count(F.col("new_turn"))
    return (faults.withColumn("letter", letter).groupBy("conv_id")
                  .agg(F.coalesce(gaps, F.lit(0)).cast("long").alias("gaps"),
                       *[_count(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")],
                       _count(F.col("illegal")).alias("illegal"),
                       F.expr("listagg(letter, '') WITHIN GROUP (ORDER BY place)").alias("letters"))
                  .withColumn("repair", _repair(F.col("letters"))).select("*", "repair.*").drop("letters", "repair"))


def repaired_conversations(faults: DataFrame, repairs: DataFrame) -> DataFrame:
    """The messages of the repaired conversations: conv_id, step (their order), edit, role and text.

    Inserted messages have an empty text.
    """
    steps = repairs.select("conv_id", F.posexplode(F.arrays_zip(F.split("audit", "").alias("edit"), "places", "speakers")))
    steps = steps.select(F.col("conv_id").alias("conversation"), F.col("pos").alias("step"), "col.*").where(F.col("edit") != DELETE)
    here = F.col("conversation").eqNullSafe(F.col("conv_id")) & (F.col("places") == F.col("place"))
    return steps.join(faults.select("conv_id", "place", "role", "text"), here, "left").select(
        F.col("conversation").alias("conv_id"), "step", "edit", F.coalesce("speakers", "role").alias("role"),
        F.coalesce("text", F.lit("")).alias("text"))


def conversation_digests(messages: DataFrame) -> DataFrame:
    """conv_id and the SHA-256 of its messages in order, as ``role:text`` joined by line feeds."""
    def digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, sha = None, None
        for batch in batches:
            ended = []
            for conv, line in zip(batch.conv_id, batch.line):
                if sha is None or conv != current:
                    if sha:
                        ended.append((current, sha.hexdigest()))
                    current, sha = conv, hashlib.sha256(line.encode())
                else:
                    sha.update(b"\n" + line.encode())
            yield pd.DataFrame(ended, columns=["conv_id", "sha256"])
        if sha:
            yield pd.DataFrame([(current, sha.hexdigest())], columns=["conv_id", "sha256"])

    kind = messages.schema["conv_id"].dataType
    return (messages.repartition("conv_id").sortWithinPartitions("conv_id", "step")
                    .select(F.col("conv_id").cast("string"), F.concat("role", F.lit(":"), "text").alias("line"))
                    .mapInPandas(digests, "conv_id string, sha256 string")
                    .select(F.col("conv_id").cast(kind), "sha256"))
