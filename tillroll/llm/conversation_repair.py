"""Repairing conversations whose turns are missing, repeated, cut off or out of role.

A sound conversation has at most one system turn, first, and then pairs of a user and an
assistant turn. The cheapest way to make one is found by a generalised LR parser: it
keeps a stack for each way to read the turns so far, and for each turn tries to keep it,
give it another role, delete it or insert turns before it. Stacks with the same top have the
same future, so of those only the one with the least (cost, edits) stays.

How the few stacks differ in cost and order repeats from turn to turn. Each such situation
is worked out once for each kind of turn and then looked up, so a long conversation costs a
lookup for each turn.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.tables import stored

BLANKS = " \t\n\x0b\f\r"
KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COST = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
CUT_OFF = 1  # what a turn costs that stays though its end is missing

# The parser of  conversation -> nothing | pairs | s pairs ;  pairs -> u a | pairs u a.
# In state 4 the stack ends with whole pairs.
SHIFT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (4, "u"): 5, (5, "a"): 6}
REDUCE = {3: 2, 6: 3}  # state -> states that its pair replaces
PAIRS = 4
SOUND = {0, 4}
# Any stack can follow any other's edits for at most this much more: it deletes the system
# turn that the other keeps, and inserts a turn to end a pair and two for a pair.
SLACK = 9

Stack = tuple[int, ...]
# The stacks in the order of their edits, each with its cost beyond the cheapest one's.
Situation = tuple[tuple[Stack, int], ...]
START: Situation = (((0,), 0),)


def push(stack: Stack, role: str) -> Stack | None:
    """The stack after a turn of this role, whole pairs reduced; None if the role can't follow."""
    state = SHIFT.get((stack[-1], role))
    if state is None:
        return None
    stack += (state,)
    return stack[:-REDUCE[state]] + (PAIRS,) if state in REDUCE else stack


def with_inserts(stack: Stack) -> Iterator[tuple[Stack, str]]:
    """The stack after 0, 1, 2 ... inserted turns, with their roles, until a top comes again."""
    roles, tops = "", set()
    while stack[-1] not in tops:
        yield stack, roles
        tops.add(stack[-1])
        stack, role = next((after, role) for role in "ua" if (after := push(stack, role)))
        roles += role


def edits_of_turn(stack: Stack, role: str, fault: str) -> Iterator[tuple[str, Stack, int, str]]:
    """Each edit of a turn that this stack allows: edit, stack, cost, resulting role."""
    yield DELETE, stack, COST[DELETE], "-"
    if fault != "must go":
        extra = CUT_OFF * (fault == "cut off")
        for edit, new in [(KEEP, role), (REROLE, "u"), (REROLE, "a")]:
            after = push(stack, new)
            if after:
                yield edit, after, COST[edit] + extra, new


class RepairParser(dict):
    """What each kind of turn does to each situation, worked out when first asked for.

    A turn is one character: its place in ``KINDS``. The value is the new situation, the
    rise of the least cost and, for each new stack, its earlier stack, edits and roles.
    """

    KINDS = [(role, fault) for fault in ("", "cut off", "must go") for role in "sua?"]

    def __missing__(self, key: tuple[Situation, str]):
        situation, turn = key
        best: dict[int, tuple] = {}
        for rank, (stack, cost) in enumerate(situation):
            for ready, inserted in with_inserts(stack):
                for edit, after, price, role in edits_of_turn(ready, *self.KINDS[ord(turn) - 65]):
                    # No stack's edits begin with all of another's, so earlier order decides.
                    way = (cost + COST[INSERT] * len(inserted) + price, rank,
                           INSERT * len(inserted) + edit, inserted + role, after)
                    if after[-1] not in best or way < best[after[-1]]:
                        best[after[-1]] = way
        least = min(way[0] for way in best.values())
        ways = sorted((way for way in best.values() if way[0] <= least + SLACK),
                      key=lambda way: way[1:3])
        self[key] = (tuple((way[4], way[0] - least) for way in ways), least,
                     tuple(way[1:4] for way in ways))
        return self[key]

    def repair(self, turns: str) -> tuple[int, list[str], list[str]]:
        """The least cost, and for each turn the edits made there and the roles they lead to.

        Turns inserted at the end belong to the last one. Of equally cheap edits, the
        first in character order are taken.
        """
        situation, total, history = START, 0, []
        for turn in turns:
            situation, rise, ways = self[situation, turn]
            total += rise
            history.append(ways)
        cost, at, roles = min((cost + COST[INSERT] * len(roles), rank, roles)
                              for rank, (stack, cost) in enumerate(situation)
                              for ready, roles in with_inserts(stack) if ready[-1] in SOUND)
        edits, results = [INSERT * len(roles)], [roles]
        for ways in reversed(history):
            at, edit, role = ways[at]
            edits.append(edit)
            results.append(role)
        edits, results = edits[::-1], results[::-1]
        if history:
            edits[-2:], results[-2:] = [edits[-2] + edits[-1]], [results[-2] + results[-1]]
        return total + cost, edits, results


def ordered_turns(turns: DataFrame) -> DataFrame:
    """The turns with ``place``, which numbers them by conversation and turn, and their faults.

    Sorting by ranges spreads a long conversation over several tasks. Turns with the same
    number go by role and text, so copies lie side by side.
    """
    keys = ["conv_id", "turn", "role"]
    words = F.rtrim("text", F.lit(BLANKS))
    placed = stored(
        turns.select(*keys, "text").repartitionByRange(*keys).sortWithinPartitions(*keys, "text")
        .select(*keys, "text", F.monotonically_increasing_id().alias("place"),
                F.coalesce(words == "", F.lit(True)).alias("blank"),
                (~F.right(words, F.lit(1)).isin(".", "!", "?")).alias("cut_off")), "turns")
    first = (placed.groupBy("conv_id", "role", F.sha2("text", 256)).agg(F.min("place").alias("place"))
             .select("place", F.lit(True).alias("first")))
    fault = (F.when(F.col("blank"), "blank").when(F.col("first").isNull(), "duplicate")
             .when(F.col("cut_off"), "truncated").otherwise(""))
    return placed, stored(placed.drop("text").join(first, "place", "left")
                          .select("place", *keys, fault.alias("fault")), "faults")


def find_edits(faults: DataFrame) -> DataFrame:
    """Each conversation's least ``cost``, its edits and how many neighbours' roles can't follow.

    A turn travels as one character. A sorted part of a conversation is put together first, so a
    conversation of any length arrives here as a few strings.
    """
    role = F.coalesce(F.substring("role", 1, 1), F.lit("?"))
    kind = (F.when(role == "s", 0).when(role == "u", 1).when(role == "a", 2).otherwise(3)
            + F.when(F.col("fault") == "", 0).when(F.col("fault") == "truncated", 4).otherwise(8))
    part = F.shiftright("place", 33).alias("part")
    parts = (faults.select("conv_id", part, F.struct("place", F.char(kind + 65).alias("kind")).alias("turn"))
             .groupBy("conv_id", "part").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
             .select("conv_id", F.struct("part", F.col("turns")[0]["place"].alias("place"),
                                         F.array_join("turns.kind", "").alias("turns")).alias("part")))
    whole = parts.groupBy("conv_id").agg(F.sort_array(F.collect_list("part")).alias("parts"))
    id_type = faults.schema["conv_id"].dataType.simpleString()

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parser = RepairParser()
        can_follow = {"su", "ua", "au"}
        for batch in batches:
            rows = []
            for parts in batch.column("parts").to_pylist():
                turns = "".join(part["turns"] for part in parts)
                cost, edits, roles = parser.repair(turns)
                initials = "".join(parser.KINDS[ord(turn) - 65][0] for turn in turns)
                illegal = sum(a + b not in can_follow for a, b in zip(initials, initials[1:]))
                cuts, start = [], 0
                for part in parts:
                    end = start + len(part["turns"])
                    cuts.append({"place": part["place"], "edits": edits[start:end],
                                 "roles": roles[start:end]})
                    start = end
                rows.append((illegal, cost, "".join(edits), cuts))
            illegal, cost, audit, cuts = zip(*rows) if rows else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), pa.array(illegal, pa.int64()), pa.array(cost, pa.int64()),
                 pa.array(audit, pa.string()), pa.array(cuts, pa.list_(pa.struct(
                     [("place", pa.int64()), ("edits", pa.list_(pa.string())),
                      ("roles", pa.list_(pa.string()))])))],
                ["conv_id", "illegal", "cost", "audit", "parts"])

    return whole.mapInArrow(parse, f"conv_id {id_type}, illegal long, cost long, audit string, parts "
                                   "array<struct<place: long, edits: array<string>, roles: array<string>>>")


def apply_edits(turns: DataFrame, edits: DataFrame) -> DataFrame:
    """The repaired turns: ``conv_id``, ``place`` and ``step`` for their order, ``edit``, role and text."""
    by_part = edits.select(F.explode("parts").alias("part"))
    by_turn = (by_part.select("part.place", F.posexplode(F.arrays_zip("part.edits", "part.roles")))
               .select((F.col("place") + F.col("pos")).alias("place"), F.col("col.edits").alias("edits"),
                       F.col("col.roles").alias("roles")))
    steps = turns.join(by_turn, "place").select(
        "conv_id", "place", "role", "text", "roles", "edits",
        F.explode(F.sequence(F.lit(1), F.length("edits"))).alias("step"))
    edit, new = (F.substring(F.col(name), F.col("step"), F.lit(1)) for name in ("edits", "roles"))
    return (steps.where(edit != DELETE).select(
        "conv_id", "place", "step", edit.alias("edit"),
        F.when(edit == KEEP, F.col("role")).when(new == "u", "user").otherwise("assistant").alias("role"),
        F.when(edit == INSERT, "").otherwise(F.col("text")).alias("text")))


def text_digests(repaired: DataFrame) -> DataFrame:
    """The SHA-256 of each conversation's lines ``role:text``.

    A digest needs a conversation's lines one after the other. They stream through, and only the
    digest's state is held.
    """
    id_type = repaired.schema["conv_id"].dataType.simpleString()
    lines = (repaired.select("conv_id", "place", "step",
                             F.concat(F.coalesce("role", F.lit("")), F.lit(":"),
                                      F.coalesce("text", F.lit(""))).alias("line"))
             .repartition("conv_id").sortWithinPartitions("conv_id", "place", "step"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None

        def found(conversations: list) -> pa.RecordBatch:
            ids, digests = zip(*conversations)
            return pa.RecordBatch.from_arrays([pa.array(ids, id_arrow), pa.array(digests, pa.string())],
                                              ["conv_id", "repaired_sha256"])

        for batch in batches:
            done, id_arrow = [], batch.schema.field("conv_id").type
            for conv_id, line in zip(batch.column("conv_id").to_pylist(), batch.column("line").to_pylist()):
                if state is None or conv_id != current:
                    if state:
                        done.append((current, state.hexdigest()))
                    current, state = conv_id, hashlib.sha256(line.encode())
                else:
                    state.update(b"\n" + line.encode())
            if done:
                yield found(done)
        if state:
            yield found([(current, state.hexdigest())])

    return lines.mapInArrow(digest, f"conv_id {id_type}, repaired_sha256 string")


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Repair all conversations at the least cost: a report on each, and the repaired turns.

    ``turns`` has conv_id, turn, role and text; other columns are ignored. Turns go by ``turn``,
    nulls first. The report has the missing turn numbers (``gaps``), the turns by their first fault
    (``blank``, ``duplicate``: role and text were there before, ``truncated``: no closing mark), the
    neighbours whose roles can't follow each other (``illegal``), and the ``cost`` and the initials
    (``audit``) of the edits: keep, rerole, delete, insert. Blank and duplicate turns are always
    deleted. A null text is blank, a null role none of the known ones, and turns with a null conv_id are
    a conversation of their own. A conversation without a turn left has a report but no repaired turns.
    """
    placed, faults = ordered_turns(turns)
    edits = stored(find_edits(faults), "edits")
    counts = faults.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.countDistinct("turn"), F.lit(0))
        .cast("long").alias("gaps"),
        *[F.count_if(F.col("fault") == fault).alias(fault) for fault in ("blank", "duplicate", "truncated")])
    report = counts.join(edits.withColumnRenamed("conv_id", "_id"), F.col("conv_id").eqNullSafe(F.col("_id")))
    return (report.select(*counts.columns, "illegal", "cost", "audit"), apply_edits(placed, edits))


def repair_report(turns: DataFrame) -> DataFrame:
    """The report of :func:`repair_conversations` with a digest of each repaired conversation."""
    report, repaired = repair_conversations(turns)
    digests = text_digests(repaired).withColumnRenamed("conv_id", "_id")
    return (report.join(digests, F.col("conv_id").eqNullSafe(F.col("_id")), "left")
            .select(*report.columns, F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256))
                    .alias("repaired_sha256")))
