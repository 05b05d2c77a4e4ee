"""Conversations brought into the shape: maybe a system turn, then user and assistant by turns.

The cheapest edits of a conversation are found while its turns stream by in
order.  A turn is kept, given another role or deleted, and turns without text
can be put in; after each turn only the cheapest way to each of four states
is remembered, as a number for each turn that says where every way came from.
Turns wait until their conversation ends, since a later turn can decide an
earlier one.
"""

from __future__ import annotations

import hashlib
import pickle
import tempfile
from array import array
from collections.abc import Iterator
from functools import cache

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierline.session import ship_package

WHITE_SPACE = " \t\n\x0b\x0c\r"
ENDS = ".!?"
KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 1, 2, 5, 5

#: Characters of a conversation held in memory; more wait in a file of the task's own.
HELD_CHARS = 32_000_000
_OUT_ROWS = 5000

# What was kept so far: nothing, a system turn, or turns ending in a user's or an assistant's.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_ROLES = {_USER: "user", _ASSISTANT: "assistant"}
_KEPT = {(_START, "s"): _SYSTEM, (_START, "u"): _USER, (_SYSTEM, "u"): _USER,
         (_USER, "a"): _ASSISTANT, (_ASSISTANT, "u"): _USER}
_NEXT = {_START: _USER, _SYSTEM: _USER, _USER: _ASSISTANT, _ASSISTANT: _USER}
#: Any state can take over the later edits of another for less than this, so a way that costs
#: more than another by it is never the cheapest.
_HOPELESS = 20


@cache
def _step(ways: tuple, initial: str, must_go: bool, truncated: bool) -> tuple[tuple, dict]:
    """The cheapest ways after one more turn, and for each state (state before, edits).

    ``ways`` holds (state, cost above the least) in the order of the edits'
    letters.  That order decides between equal costs, and it stays known
    without the letters: every way has one letter a turn besides its
    insertions, so no way is the beginning of another.
    """
    found = {}
    for order, (state, cost) in enumerate(ways):
        offers = [("D", state, cost + DELETE)]
        if not must_go:
            for before, start, paid in (("", state, cost), ("I", _NEXT[state], cost + INSERT)):
                paid += TRUNCATED * truncated
                if (start, initial) in _KEPT:
                    offers.append((before + "K", _KEPT[start, initial], paid + KEEP))
                offers.append((before + "R", _NEXT[start], paid + REROLE))
        for edits, after, paid in offers:
            found[after] = min(found.get(after, (paid, order, edits, state)), (paid, order, edits, state))
    least = min(found.values())[0]
    good = sorted((order, edits, state, paid - least) for state, (paid, order, edits, _) in found.items()
                  if paid - least <= _HOPELESS)
    return (tuple((state, cost) for _, _, state, cost in good),
            {state: (found[state][3], found[state][2]) for _, _, state, _ in good})


_BEGIN = ((_START, 0),)
_steps: dict[int, dict] = {}
_numbers: dict[tuple, tuple[tuple, int]] = {}


def _advance(ways: tuple, initial: str, must_go: bool, truncated: bool) -> tuple[tuple, int]:
    """``_step`` with its second result as a number, the key of ``_steps``."""
    key = ways, initial, must_go, truncated
    if key not in _numbers:
        after, back = _step(*key)
        _steps[len(_numbers)] = back
        _numbers[key] = after, len(_numbers)
    return _numbers[key]


class _Waiting:
    """The turns of one conversation until it ends, in pieces of bounded size."""

    def __init__(self, conversation: str | None):
        self.conversation, self.ways = conversation, _BEGIN
        self.rows, self.backs, self.chars = [], array("I"), 0
        self.file, self.pieces = None, []

    def add(self, turn, role: str, text: str, seen: bool) -> None:
        shown = text.rstrip(WHITE_SPACE)
        fault = ("blank" if not shown else "duplicate" if seen
                 else None if shown[-1] in ENDS else "truncated")
        initial = role[:1] if role[:1] in ("s", "u", "a") else ""
        self.ways, back = _advance(self.ways, initial, fault in ("blank", "duplicate"), fault == "truncated")
        self.backs.append(back)
        self.rows.append((turn, role, text, fault))
        self.chars += len(role) + len(text) + 50
        if self.chars > HELD_CHARS:
            self.file = self.file or tempfile.TemporaryFile()
            self.pieces.append(self.file.tell())
            pickle.dump(self.backs, self.file)
            pickle.dump(self.rows, self.file)
            self.rows, self.backs, self.chars = [], array("I"), 0

    def _piece(self, at: int) -> array:
        self.file.seek(at)
        return pickle.load(self.file)

    def repaired(self) -> Iterator[tuple]:
        """(turn, role before, fault, edit, role, text) for each edit in order."""
        ends = [(cost + INSERT * (state == _USER) + 2 * INSERT * (state == _SYSTEM), order, state)
                for order, (state, cost) in enumerate(self.ways)]
        state = min(ends)[2]
        last = {_USER: 1, _SYSTEM: 2}.get(state, 0)
        edits = []  # one short string a turn, last turn first; equal strings are one object
        for backs in [self.backs, *map(self._piece, reversed(self.pieces))]:
            for back in reversed(backs):
                state, letters = _steps[back][state]
                edits.append(letters)
        state = _START
        for turn, role, text, fault in self._rows():
            for edit in edits.pop():
                if edit == "D":
                    yield turn, role, fault, edit, None, None
                elif edit == "K":
                    state = _KEPT[state, role[:1]]
                    yield turn, role, fault, edit, role, text
                else:
                    state = _NEXT[state]
                    yield (turn, role, fault, edit, _ROLES[state], text) if edit == "R" else (
                        None, None, None, edit, _ROLES[state], "")
        for _ in range(last):
            state = _NEXT[state]
            yield None, None, None, "I", _ROLES[state], ""

    def _rows(self) -> Iterator[tuple]:
        for at in self.pieces:
            self._piece(at)
            yield from pickle.load(self.file)
        yield from self.rows


_REPAIRED = ["conv_id", "turn", "role_before", "fault", "edit", "role", "text"]


def _repair(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    waiting, out, chars = None, [], 0

    def finished():
        nonlocal out, chars
        for row in waiting.repaired() if waiting else ():
            out.append((waiting.conversation, *row))
            chars += len(row[-1] or "")
            if len(out) >= _OUT_ROWS or chars > HELD_CHARS:
                yield pd.DataFrame(out, columns=_REPAIRED)
                out, chars = [], 0

    for batch in batches:
        for conversation, *turn in batch.itertuples(index=False, name=None):
            if waiting is None or conversation != waiting.conversation:
                yield from finished()
                waiting = _Waiting(conversation)
            waiting.add(*turn)
    yield from finished()
    if out:
        yield pd.DataFrame(out, columns=_REPAIRED)


def repair(turns: DataFrame) -> DataFrame:
    """Every edit of the cheapest repair of each conversation, in order.

    ``turns`` has conv_id, turn, role and text; a conversation's rows are
    taken by turn (nulls first), then role and text.  Its roles must begin with
    the letters of an optional s and then u and a by turns, ending in a, or it
    must be empty.  Keeping a turn (K) is free, giving it the role user or
    assistant (R) costs 1, deleting it (D) 2 and putting in a user or
    assistant turn without text (I) 5.  Blank turns and those whose role and
    text stood earlier must go; a turn that stays although its text does not
    end in one of ``.!?`` costs 5 more.  Of equally cheap repairs, the one
    whose letters sort first is taken.

    Returns conv_id, turn, role_before, fault (blank, duplicate or truncated,
    the first that holds), edit, role and text; deleted turns have no role and
    text, inserted ones nothing else.  Null roles and texts count as one
    blank, rows without conv_id as one conversation; other columns are left
    out.  A conversation's rows come out together and in order.

    Only one turn's work is done at a time: a very long conversation is sorted
    by Spark, and its waiting turns go to the task's own scratch file, which a
    repeated task writes anew.
    """
    ship_package(turns.sparkSession)
    kind = {c: turns.schema[c].dataType.simpleString() for c in ("conv_id", "turn")}
    rows = turns.select("conv_id", "turn", *(F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")))
    # Rows are dealt by conversation once; the window only sorts within that.
    alike = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    ordered = (rows.repartition("conv_id").withColumn("seen", F.row_number().over(alike) > 1)
               .sortWithinPartitions("conv_id", "turn", "role", "text", "seen"))
    repaired = ordered.select(F.col("conv_id").cast("string"), F.col("turn").cast("string"), "role", "text", "seen"
                              ).mapInPandas(_repair, ", ".join(f"{c} string" for c in _REPAIRED))
    return repaired.withColumns({c: F.col(c).cast(k) for c, k in kind.items()})


def _describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row a conversation from the rows of ``repair``, which lie together and in order."""
    now, out = None, []

    def close():
        turns = [now["first"], now["turn"]]
        gaps = 0 if now["turn"] is None else turns[1] - turns[0] + 1 - now["turns"]
        out.append((now["id"], gaps, *now["faults"].values(), now["illegal"], now["cost"],
                    now["audit"].decode(), now["digest"].hexdigest()))

    for batch in batches:
        for conv, turn, before, fault, edit, role, text in batch.itertuples(index=False, name=None):
            if now is None or conv != now["id"]:
                if now:
                    close()
                now = {"id": conv, "first": None, "turn": None, "turns": 0, "illegal": 0, "cost": 0,
                       "faults": dict.fromkeys(("blank", "duplicate", "truncated"), 0), "before": None,
                       "audit": bytearray(), "digest": hashlib.sha256(), "kept": 0}
            now["audit"] += edit.encode()
            now["cost"] += {"K": KEEP, "R": REROLE, "D": DELETE, "I": INSERT}[edit]
            if edit != "I":
                if fault:
                    now["faults"][fault] += 1
                    now["cost"] += TRUNCATED * (fault == "truncated" and edit != "D")
                if now["before"] is not None:
                    now["illegal"] += now["before"][:1] + before[:1] not in ("su", "ua", "au")
                now["before"] = before
                if turn is not None and int(turn) != now["turn"]:
                    now["turn"], now["turns"] = int(turn), now["turns"] + 1
                    now["first"] = now["turn"] if now["first"] is None else now["first"]
            if edit != "D":
                now["digest"].update(f"{chr(10) if now['kept'] else ''}{role}:{text}".encode())
                now["kept"] += 1
        if out:
            yield pd.DataFrame(out)
            out = []
    if now:
        close()
        yield pd.DataFrame(out)


def describe_repairs(repaired: DataFrame) -> DataFrame:
    """One row for each conversation with rows in ``repaired``, the result of :func:`repair`.

    Counts of turn numbers missing inside the conversation (gaps), of faults
    and of neighbouring roles that may not follow each other before the repair
    (illegal); the repair's cost and letters (audit), and the SHA-256 of its
    lines ``role:text``.  Needs the rows as ``repair`` returns them, not shuffled.
    """
    kind = repaired.schema["conv_id"].dataType.simpleString()
    text = repaired.select(F.col("conv_id").cast("string"), F.col("turn").cast("string"), *_REPAIRED[2:])
    return text.mapInPandas(_describe, (
        "conv_id string, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
        "audit string, repaired_sha256 string")).withColumn("conv_id", F.col("conv_id").cast(kind))
