"""Repair of conversations: the cheapest edits that make turns alternate.

A repaired conversation is empty, or an optional system turn followed by pairs of a
user and an assistant turn. A dynamic program over four states (nothing yet, after a
system, a user, an assistant turn) finds the edits. It stores the costs of finishing
from each state only at checkpoints, every square root of the longest conversation's
rows, and recomputes the costs between two checkpoints while it walks forward. Spark
treats each stretch between checkpoints as a row of its own, so a conversation of any
length is spread over the cluster."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.storage import stored

DELETE, INSERT, REROLE, TRUNCATED = 2, 5, 1, 5
#: Shortest stretch between two checkpoints.
MIN_STRETCH = 256
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
#: The state that a turn of the expected role leads to, and that role.
_EXPECTED = (_USER, _USER, _ASSISTANT, _USER)
_ROLES = ("", "", "user", "assistant")
#: Cost of finishing from each state after the last row, by insertions alone.
_FINAL = (0, 2 * INSERT, INSERT, 0)
_INFINITE = 1 << 60
_NON_SPACE = r"[^\x20\x09-\x0D]"
_KEYS = "conv_id", "timed", "turn", "role", "text"
_STRETCHES = ("conv_id long, stretch long, entry int, exit int, audit string, cost long, illegal long, "
              "head string, tail string, stays array<struct<at:long,role:string>>")


def _kept_state(initial: str, state: int) -> int | None:
    """The state after keeping a turn whose role has this initial; None if it may not stand here."""
    if initial == "s":
        return _SYSTEM if state == _START else None
    expected = _EXPECTED[state]
    return expected if initial == _ROLES[expected][0] else None


_LEGAL = {("s", "u"), ("u", "a"), ("a", "u")}
_KEPT = {initial: tuple(_kept_state(initial, state) for state in range(4)) for initial in "sua-"}


def _costs_before(row: str, after: tuple) -> tuple:
    """Cost of finishing from each state before a row, given the costs after it. A row
    is its role's initial and its fault: b(lank), d(uplicate), t(runcated) or none."""
    costs = [cost + DELETE for cost in after]
    if row[1] not in "bd":
        extra = TRUNCATED if row[1] == "t" else 0
        for state, kept in enumerate(_KEPT[row[0]]):
            costs[state] = min(costs[state], after[_EXPECTED[state]] + REROLE + extra,
                               _INFINITE if kept is None else after[kept] + extra)
    for state in (_USER, _ASSISTANT, _START, _SYSTEM):
        costs[state] = min(costs[state], costs[_EXPECTED[state]] + INSERT)
    return tuple(costs)


def walk(rows: list[str], state: int, after: tuple, last: bool) -> tuple[list[tuple[str, str | None]], int]:
    """The cheapest edits of `rows` from `state` whose initials come first in ASCII
    order, given the costs of finishing after them, and the state they lead to. An edit
    is its initial and the role it gives. `last` tells that no rows follow."""
    costs = [after]
    for row in reversed(rows):
        costs.append(_costs_before(row, costs[-1]))
    edits = []
    for row in rows:
        here, then = costs.pop(), costs[-1]
        extra = TRUNCATED if row[1] == "t" else 0
        while here[state] != then[state] + DELETE and here[state] == here[_EXPECTED[state]] + INSERT:
            state = _EXPECTED[state]
            edits.append(("I", _ROLES[state]))
        kept = _KEPT[row[0]][state]
        if here[state] == then[state] + DELETE:
            edits.append(("D", None))
        elif kept is not None and here[state] == then[kept] + extra:
            edits.append(("K", None))
            state = kept
        else:
            state = _EXPECTED[state]
            edits.append(("R", _ROLES[state]))
    while last and _FINAL[state]:
        state = _EXPECTED[state]
        edits.append(("I", _ROLES[state]))
    return edits, state


def _turn_faults(conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct turns with their number of copies, the last character of their text, and
    `at`, which grows in the order of conversation, turn (null first), role and text;
    and the same without the texts, but with each turn's fault."""
    space = F.lit(" ")
    end = F.regexp_extract("text", rf"(?s)({_NON_SPACE})[\x20\x09-\x0D]*\z", 1)
    turns = stored(
        conversations.where("conv_id is not null")
        .select("conv_id", F.col("turn").isNotNull().alias("timed"), F.col("turn").cast("long"),
                F.coalesce("role", space).alias("role"), F.coalesce("text", space).alias("text"))
        .groupBy(*_KEYS).agg(F.count(F.lit(1)).alias("copies"))
        .repartitionByRange(*_KEYS).sortWithinPartitions(*_KEYS)
        .withColumns({"at": F.monotonically_increasing_id(), "end": end}), "turns")
    firsts = (turns.groupBy("conv_id", "role", F.md5("text")).agg(F.min("at").alias("at"))
              .select("at", F.lit(True).alias("first")))
    fault = (F.when(F.col("end") == "", "b").when(F.col("first").isNull(), "d")
             .when(~F.col("end").isin(".", "!", "?"), "t").otherwise("-"))
    faults = (turns.join(firsts, "at", "left")
              .select("conv_id", "at", "timed", "turn", F.substring("role", 1, 1).alias("initial"), "copies",
                      fault.alias("fault")))
    return turns, stored(faults, "turn-faults")


def _walked(stretches: DataFrame) -> DataFrame:
    """Edits of each stretch (rows, after, last) from each of its `entries`."""
    schema = pa.schema([
        ("conv_id", pa.int64()), ("stretch", pa.int64()), ("entry", pa.int32()), ("exit", pa.int32()),
        ("audit", pa.string()), ("cost", pa.int64()), ("illegal", pa.int64()), ("head", pa.string()),
        ("tail", pa.string()), ("stays", pa.list_(pa.struct([("at", pa.int64()), ("role", pa.string())])))])
    prices = {"K": 0, "D": DELETE, "R": REROLE, "I": INSERT}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for conv_id, stretch, rows, entries, after, last in zip(*(column.to_pylist() for column in batch.columns)):
                initials = "".join(row["code"][0] * min(row["copies"], 2) for row in rows)
                illegal = (sum(pair not in _LEGAL for pair in zip(initials, initials[1:]))
                           + sum(max(row["copies"] - 2, 0) for row in rows))
                for entry in entries:
                    edits, state = walk([row["code"] for row in rows], entry, tuple(after), last)
                    audit, stays, cost, waiting = [], [], 0, iter(rows)
                    for letter, role in edits:
                        audit.append(letter)
                        cost += prices[letter]
                        row = {"at": None, "code": "--", "copies": 1} if letter == "I" else next(waiting)
                        if letter != "D":
                            stays.append({"at": row["at"], "role": role})
                            cost += TRUNCATED if row["code"][1] == "t" else 0
                        # all further copies of a row are duplicates or blank
                        audit.append("D" * (row["copies"] - 1))
                        cost += DELETE * (row["copies"] - 1)
                    out.append({"conv_id": conv_id, "stretch": stretch, "entry": entry, "exit": state,
                                "audit": "".join(audit), "cost": cost, "illegal": illegal, "head": initials[0],
                                "tail": initials[-1], "stays": stays})
            yield pa.RecordBatch.from_pylist(out, schema)

    return stretches.select("conv_id", "stretch", "rows", "entries", "after", "last").mapInArrow(run, _STRETCHES)


def _checkpoints(stretches: DataFrame) -> DataFrame:
    """Per stretch of a divided conversation the costs of finishing after it (`after`)
    and whether it is the last one.

    Each stretch first finds, on its own, the cost from every state before it to every
    state after it; only these sixteen numbers meet per conversation."""
    def cross(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tables = []
            for rows in batch.column(2).to_pylist():
                table = []
                for state in range(4):
                    costs = tuple(0 if other == state else _INFINITE for other in range(4))
                    for row in reversed(rows):
                        costs = _costs_before(row["code"], costs)
                    table += costs
                tables.append(table)
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(tables, pa.list_(pa.int64()))],
                                  names=["conv_id", "stretch", "costs"])

    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("conv_id", pa.int64()), ("stretch", pa.int64()), ("after", pa.list_(pa.int64())),
                            ("last", pa.bool_())])
        for batch in batches:
            out = []
            for conv_id, parts in zip(*(column.to_pylist() for column in batch.columns)):
                after, last = list(_FINAL), True
                for part in reversed(parts):
                    out.append({"conv_id": conv_id, "stretch": part["stretch"], "after": after, "last": last})
                    after = [min(part["costs"][4 * end + state] + after[end] for end in range(4)) for state in range(4)]
                    last = False
            yield pa.RecordBatch.from_pylist(out, schema)

    return (stretches.select("conv_id", "stretch", "rows")
            .mapInArrow(cross, "conv_id long, stretch long, costs array<long>")
            .groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("stretch", "costs"))).alias("parts"))
            .mapInArrow(chain, "conv_id long, stretch long, after array<long>, last boolean"))


def _entered(walks: DataFrame) -> DataFrame:
    """Of each stretch's walks from all four states, the one that the stretches before it lead to."""
    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for conv_id, parts in zip(*(column.to_pylist() for column in batch.columns)):
                exits = {(part["stretch"], part["entry"]): part["exit"] for part in parts}
                state = _START
                for stretch in sorted({part["stretch"] for part in parts}):
                    out.append({"conv_id": conv_id, "stretch": stretch, "entry": state})
                    state = exits[stretch, state]
            yield pa.RecordBatch.from_pylist(out, pa.schema(
                [("conv_id", pa.int64()), ("stretch", pa.int64()), ("entry", pa.int32())]))

    chosen = (walks.groupBy("conv_id").agg(F.collect_list(F.struct("stretch", "entry", "exit")).alias("parts"))
              .mapInArrow(follow, "conv_id long, stretch long, entry int"))
    return walks.join(chosen, ["conv_id", "stretch", "entry"]).select(*walks.columns)


@dataclass
class Repair:
    """turns: distinct input turns with `at`. faults: their copies and faults.
    stretches: per conversation and stretch the audit, its cost and the turns that stay."""
    turns: DataFrame
    faults: DataFrame
    stretches: DataFrame


def plan_repair(conversations: DataFrame, min_stretch: int = MIN_STRETCH) -> Repair:
    """Find the cheapest edits of every conversation of `conversations` (conv_id, turn,
    role, text; other columns are ignored).

    Rows are taken by turn, null turns first, rows of one turn by role and text. A null
    role or text is one space; rows without conv_id belong to no conversation and are
    left out. A row's fault is the first that holds: blank, duplicate (its role and text
    stand earlier in the conversation), truncated (it doesn't end in a full stop, an
    exclamation or a question mark). Edits: Keep costs 0, Rerole to user or assistant 1,
    Delete 2 (blank and duplicate rows must go), Insert an empty user or assistant turn
    5; a truncated row that stays adds 5. Of equally cheap edits those are taken whose
    initials come first in ASCII order."""
    turns, faults = _turn_faults(conversations)
    longest = faults.groupBy("conv_id").count().agg(F.max("count")).first()[0] or 0
    length = max(min_stretch, math.isqrt(longest))
    initial = F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("-")
    code = F.concat(initial, "fault").alias("code")
    stretches = stored(
        faults.groupBy("conv_id", F.floor(F.col("at") / length).alias("stretch"))
        .agg(F.sort_array(F.collect_list(F.struct("at", code, "copies"))).alias("rows")), "stretches")
    divided = stretches.groupBy("conv_id").count().where("count > 1").select("conv_id")
    final = F.array(*[F.lit(cost).cast("long") for cost in _FINAL])
    whole = _walked(stretches.join(divided, "conv_id", "left_anti")
                    .withColumns({"entries": F.array(F.lit(_START)), "after": final, "last": F.lit(True)}))
    parts = stretches.join(divided, "conv_id", "left_semi")
    walks = stored(_walked(parts.join(_checkpoints(parts), ["conv_id", "stretch"])
                           .withColumn("entries", F.array(*map(F.lit, range(4))))), "walks")
    return Repair(turns, faults, stored(whole.unionByName(_entered(walks)), "repairs"))


def repaired_turns(repair: Repair) -> DataFrame:
    """The repaired conversations, one row per turn: conv_id, stretch, step (together
    the order of the turns), role and text. Inserted turns have an empty text."""
    stays = repair.stretches.select("conv_id", "stretch", F.posexplode("stays").alias("step", "stay"))
    own = repair.turns.select("at", F.col("role").alias("own_role"), "text")
    return (stays.select("conv_id", "stretch", "step", "stay.*").join(own, "at", "left")
            .select("conv_id", "stretch", "step", F.coalesce("role", "own_role").alias("role"),
                    F.coalesce("text", F.lit("")).alias("text")))


def _digests(turns: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's `role:text` lines. A digest needs its lines in
    order, so they stream through one task, which never holds more than a batch."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state, found = None, hashlib.sha256(), []
        for batch in batches:
            for conv_id, line in zip(*(column.to_pylist() for column in batch.columns)):
                if conv_id == current:
                    state.update(b"\n")
                else:
                    found.append((current, state.hexdigest()))
                    current, state = conv_id, hashlib.sha256()
                state.update(line.encode())
            yield rows(found)
            found = []
        yield rows([(current, state.hexdigest())])

    def rows(found: list[tuple[int | None, str]]) -> pa.RecordBatch:
        known = [pair for pair in found if pair[0] is not None]
        return pa.record_batch([pa.array([conv_id for conv_id, _ in known], pa.int64()),
                                pa.array([value for _, value in known], pa.string())],
                               names=["conv_id", "repaired_sha256"])

    return (turns.repartition("conv_id").sortWithinPartitions("conv_id", "stretch", "step")
            .select("conv_id", F.concat("role", F.lit(":"), "text"))
            .mapInArrow(digest, "conv_id long, repaired_sha256 string"))


def repair_report(conversations: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """Per conversation: gaps (turn numbers missing between the first and the last),
    blank, duplicate and truncated rows, illegal (neighbours whose roles don't follow
    each other), cost, audit (initials of the edits in order) and repaired_sha256 (of
    the repaired `role:text` lines). See `plan_repair` for faults and edits.

    `ids` (conv_id) adds conversations to report even without any row; they get zeros,
    an empty audit and the digest of an empty text."""
    repair = plan_repair(conversations)
    fault, copies = F.col("fault"), F.col("copies")
    faults = repair.faults.groupBy("conv_id").agg(
        F.sum(F.when(fault == "b", copies).otherwise(0)).alias("blank"),
        F.sum(F.when(fault == "b", 0).when(fault == "d", copies).otherwise(copies - 1)).alias("duplicate"),
        F.count_if(fault == "t").alias("truncated"))
    gaps = (repair.faults.where("timed").select("conv_id", "turn").distinct().groupBy("conv_id")
            .agg((F.max("turn") - F.min("turn") + 1 - F.count(F.lit(1))).alias("gaps")))
    # neighbours on both sides of a checkpoint are compared here
    edges = F.expr("size(filter(parts, (part, i) -> i > 0 and "
                   "concat(parts[greatest(i - 1, 0)].tail, part.head) not in ('su', 'ua', 'au')))")
    audits = (repair.stretches.groupBy("conv_id")
              .agg(F.sort_array(F.collect_list(F.struct("stretch", "head", "tail", "audit"))).alias("parts"),
                   F.sum("illegal").alias("inner"), F.sum("cost").alias("cost"))
              .select("conv_id", (F.col("inner") + edges).alias("illegal"), "cost",
                      F.concat_ws("", "parts.audit").alias("audit")))
    found = (faults.join(audits, "conv_id", "left").join(gaps, "conv_id", "left")
             .join(_digests(repaired_turns(repair)), "conv_id", "left"))
    if ids is not None:
        found = ids.where("conv_id is not null").select("conv_id").distinct().join(found, "conv_id", "left")
    counts = [F.coalesce(name, F.lit(0)).cast("long").alias(name)
              for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    return found.select("conv_id", *counts, F.coalesce("audit", F.lit("")).alias("audit"),
                        F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
