"""Conversation repair against a plain search over whole edit strings, on made-up turns."""

from __future__ import annotations

import hashlib
import random
import re
from functools import cache

import pytest

from ledgerlens.llm.conversations import plan_repair, repair_report, repaired_turns

SCHEMA = "conv_id long, turn long, role string, text string, cost string, at int"


def _blank(text):
    return not re.search(r"[^\x20\x09-\x0D]", text)


def expected_report(rows):
    """The report of one conversation by definition, from (turn, role, text) rows."""
    rows = sorted(((turn is not None, turn or 0, role if role is not None else " ", text if text is not None else " ")
                   for turn, role, text in rows))
    seen, faults = set(), []
    for _, _, role, text in rows:
        faults.append("blank" if _blank(text) else "duplicate" if (role, text) in seen
                      else "truncated" if text.rstrip("\x20\t\n\x0b\x0c\r")[-1] not in ".!?" else "")
        seen.add((role, text))

    @cache
    def best(i, state):
        """Least (cost, audit, roles) from row i on, after the output roles end in `state`."""
        found = []
        following = {"": "su", "s": "u", "u": "a", "a": "u"}[state]
        if i == len(rows):
            if state in ("", "a"):
                return 0, "", ()
        else:
            cost, audit, kept = best(i + 1, state)
            found.append((cost + 2, "D" + audit, kept))
            if faults[i] not in ("blank", "duplicate"):
                extra = 5 if faults[i] == "truncated" else 0
                initial = rows[i][2][:1]
                if initial and initial in following:
                    cost, audit, kept = best(i + 1, initial)
                    found.append((cost + extra, "K" + audit, (f"{rows[i][2]}:{rows[i][3]}", *kept)))
                for role in ("user", "assistant"):
                    if role[0] in following:
                        cost, audit, kept = best(i + 1, role[0])
                        found.append((cost + extra + 1, "R" + audit, (f"{role}:{rows[i][3]}", *kept)))
        if inserted[0] < 4:
            for role in ("user", "assistant"):
                if role[0] in following:
                    inserted[0] += 1
                    cost, audit, kept = best.__wrapped__(i, role[0])
                    inserted[0] -= 1
                    found.append((cost + 5, "I" + audit, (f"{role}:", *kept)))
        return min(found) if found else (10 ** 9, "", ())

    inserted = [0]
    cost, audit, kept = best(0, "")
    turns = [turn for timed, turn, _, _ in rows if timed]
    initials = [role[:1] for _, _, role, _ in rows]
    return (max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0,
            *(faults.count(fault) for fault in ("blank", "duplicate", "truncated")),
            sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
            cost, audit, hashlib.sha256("\n".join(kept).encode()).hexdigest())


@pytest.fixture(scope="module")
def conversations():
    """Short conversations with every fault, null and repeated rows, and clashing columns."""
    rng = random.Random(3)
    texts = ["Yes.", "No!", "Why?", "cut off", " ", "", None, "ends late. \n", "Ünd?", "three\nlines\nhere"]
    roles = ["user", "assistant", "user", "assistant", "system", "tool", None]
    found = {}
    for conv_id in range(250):
        rows = [(rng.choice([None, *range(9)]), rng.choice(roles), rng.choice(texts)) for _ in range(rng.randint(1, 7))]
        found[conv_id] = rows + rows[:1] * rng.choice([0, 0, 1, 3])
    return found


def test_repairs_equal_a_search_over_all_edits(spark, conversations):
    rows = [(conv_id, *row, "x", 1) for conv_id, turns in conversations.items() for row in turns]
    ids = spark.createDataFrame([(conv_id,) for conv_id in [*conversations, 999, None]], "conv_id long")
    report = repair_report(spark.createDataFrame([*rows, (None, 1, "user", "Lost.", "x", 1)], SCHEMA), ids)
    found = {row[0]: tuple(row)[1:] for row in report.collect()}
    expected = {conv_id: expected_report(turns) for conv_id, turns in conversations.items()}
    assert found == expected | {999: (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())}


def test_checkpoints_change_nothing(spark, conversations):
    """One long conversation, cut into stretches of different lengths."""
    rows = [(1, 10 * conv_id + i, role, f"{conv_id} {text}", "x", 1)
            for conv_id, turns in conversations.items() for i, (_, role, text) in enumerate(turns[:9])]
    table = spark.createDataFrame(rows, SCHEMA)

    def repaired(stretch):
        repair = plan_repair(table, stretch)
        audits = [row.audit for row in repair.stretches.orderBy("stretch").collect()]
        turns = repaired_turns(repair).orderBy("conv_id", "stretch", "step").select("role", "text").collect()
        return len(audits), "".join(audits), turns

    parts, audit, turns = repaired(32)
    assert parts > 10
    assert [len(rows), audit, turns] == [sum(letter != "I" for letter in audit), *repaired(100_000)[1:]]
    assert re.fullmatch("s?(ua)+", "".join(role[0] for role, _ in turns))


def test_no_conversations(spark):
    assert repair_report(spark.createDataFrame([], SCHEMA)).count() == 0
