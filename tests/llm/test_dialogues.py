"""Repaired conversations against all possible edits of short ones."""

import hashlib
import random
import re
from itertools import product

import pytest

from tierline.llm import dialogues

SHAPE = re.compile(r"(s?(ua)+)?")
ROLES = {"u": "user", "a": "assistant"}


def all_edits(rows):
    """(cost, letters, repaired lines) of the best edits, by trying every one."""
    seen, turns = set(), []
    for role, text in rows:
        shown = text.strip(" \t\n\v\f\r")
        turns.append((role, text, not shown or (role, text) in seen, shown[-1:] not in list(".!?")))
        seen.add((role, text))
    ways = {(0, "", "", ())}
    for role, text, must_go, cut in turns:
        new = set()
        for cost, letters, shape, lines in ways:
            for ins in ("", "u", "a", "ua", "au"):
                at = (cost + 5 * len(ins), letters + "I" * len(ins), shape + ins, lines + tuple(ROLES[i] + ":" for i in ins))
                new.add((at[0] + 2, at[1] + "D", *at[2:]))
                if not must_go:
                    for edit, price, to in (("K", 0, role), ("R", 1, "user"), ("R", 1, "assistant")):
                        new.add((at[0] + price + 5 * cut, at[1] + edit, at[2] + (to[:1] or " "), (*at[3], f"{to}:{text}")))
        ways = {w for w in new if re.fullmatch(r"s?(ua)*u?", w[2])}
    ends = [(c + 5 * len(ins), letters + "I" * len(ins), shape + ins, lines + tuple(ROLES[i] + ":" for i in ins))
            for c, letters, shape, lines in ways for ins in ("", "a", "ua")]
    cost, letters, _, lines = min(e for e in ends if SHAPE.fullmatch(e[2]))
    return cost, letters, hashlib.sha256("\n".join(lines).encode()).hexdigest()


@pytest.mark.parametrize("held", [None, 200])
def test_all_short_conversations(spark, monkeypatch, held):
    """Made-up turns of all roles, whole, cut off, blank and repeated."""
    if held:
        monkeypatch.setattr(dialogues, "HELD_CHARS", held)
    rng = random.Random(7)
    roles, texts = ["system", "user", "assistant", "tool", ""], ["Yes.", "Is it?", "cut off", " \t", "No! \n"]
    talks = [[(r, f"{r} {i}.") for i, r in enumerate(p)] for n in range(1, 5) for p in product(roles[:4], repeat=n)]
    talks += [[(rng.choice(roles), rng.choice(texts)) for _ in range(rng.randrange(1, 6))] for _ in range(150)]
    rows = [(c, t, role, text, "x") for c, talk in enumerate(talks) for t, (role, text) in enumerate(talk)]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, edit string")
    got = {r.conv_id: (r.cost, r.audit, r.repaired_sha256)
           for r in dialogues.describe_repairs(dialogues.repair(turns)).collect()}
    assert got == {c: all_edits(talk) for c, talk in enumerate(talks)}


def test_odd_rows(spark):
    """Made-up turns with nulls, repeated numbers and rows."""
    turns = spark.createDataFrame([
        (1, None, "user", "Hi."), (1, 4, "assistant", "Yes."), (1, 4, "assistant", "Yes."), (1, 7, None, None),
        (None, 2, "user", "Who?"), (None, None, None, "It is me."), (2, None, "tool", "x")],
        "conv_id long, turn long, role string, text string")
    out = dialogues.repair(turns)
    got = {r.conv_id: r for r in dialogues.describe_repairs(out).collect()}
    assert got[1][1:8] == (2, 1, 1, 0, 2, 4, "KKDD")
    assert got[None][1:8] == (0, 0, 0, 0, 1, 2, "RR")
    assert got[2][1:8] == (0, 0, 0, 1, 0, 2, "D") and got[2][8] == hashlib.sha256(b"").hexdigest()
    kept = [(r.turn, r.role, r.text) for r in out.where("conv_id = 1 and edit <> 'D'").collect()]
    assert kept == [(None, "user", "Hi."), (4, "assistant", "Yes.")]
    assert not dialogues.describe_repairs(dialogues.repair(turns.limit(0))).count()


def test_one_exchange(spark):
    turns = spark.createDataFrame([(1, 1, "user", "Hi.")], "conv_id long, turn long, role string, text string")
    plan = dialogues.describe_repairs(dialogues.repair(turns))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def test_very_long_conversation(spark):
    """Made-up users who talk past each other 200,000 times."""
    turns = spark.range(200_000).selectExpr("1L conv_id", "id turn", "'user' role", "concat('Word ', id, '.') text")
    row = dialogues.describe_repairs(dialogues.repair(turns)).first()
    assert row.audit == "KR" * 100_000 and row.cost == 100_000
