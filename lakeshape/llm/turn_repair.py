"""Repairs conversations whose turns got lost, cut or mixed up.

Training wants conversations of an optional system turn followed by pairs of a
user's and an assistant's turn. ``find_faults`` marks turns that are blank,
repeated or cut off; ``repair`` finds the cheapest edits that give a conversation
this form: keep a turn, delete it, give it another role, or insert an empty one.

Repair is a Viterbi search. Its states are how a conversation can end so far
(with nothing, a system, a user's or an assistant's turn), each with the cheapest
edits that lead there. These form a tree of back pointers. An edit of the past is
certain once every surviving state descends from it, so it is passed on then and
forgotten; edits that no survivor needs any more go by their reference counts.
Only the turns in between are held, however long the conversation is. A state
goes once another one leads anywhere it can for less.

Among equally cheap repairs the one whose edits, as letters, come first in ASCII
order is taken. All letters since two paths parted are compared for that.

A conversation's turns pass through one task in order, as each edit depends on
those before. They are sorted by Spark, which spills, and not gathered there.
"""

from __future__ import annotations

import itertools
import sys
from collections import deque
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
#: What edits cost; keeping a turn is free. Whatever keeps a cut-off turn costs ``CUT_OFF`` more.
REROLE_COST, DELETE_COST, INSERT_COST, CUT_OFF = 3, 4, 3, 3
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
ROLES = {"u": "user", "a": "assistant"}
#: For a turn of one role: the ends of a conversation that it can follow, and which empty turns must come between.
FOLLOWS = {"s": {"": ""}, "u": {"": "", "s": "", "a": "", "u": "a"}, "a": {"u": "", "": "u", "s": "u", "a": "u"}}
#: Empty turns that complete a conversation.
ENDINGS = {"": "", "a": "", "u": "a", "s": "ua"}
#: How much less another end must have cost to make one useless, as it can be followed by the same turns after an edit at most.
USELESS = {"s": (0, "a"), "": (DELETE_COST, "a")}
EDITS = "conv_id long, step long, edit string, role string, text string, cost int"
ROWS_AT_ONCE = 1_000


def find_faults(turns: DataFrame) -> DataFrame:
    """``conv_id, place, turn, role, text, fault, illegal, gap`` for each turn; ``place`` counts a conversation's turns from 1.

    Needs ``conv_id`` and ``turn`` as bigints, ``role`` and ``text``; other columns
    are ignored. Turns are in order of ``turn``, nulls first, then role and text. Null
    roles and texts are empty ones, a null ``conv_id`` is a conversation of its own.

    ``fault`` is the first that applies: ``blank``, ``duplicate`` (role and text came
    before) or ``truncated`` (no full stop, question or exclamation mark at the end).
    ``illegal`` says that the role may not follow the one before, ``gap`` how many
    turn numbers are missing before this one.
    """
    rows = turns.select("conv_id", "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text"))).repartition("conv_id")
    in_turn = F.col("turn").asc_nulls_first()
    again = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy(in_turn)) > 1
    along = Window.partitionBy("conv_id").orderBy(in_turn, "role", "text", "again")
    pair = F.concat(F.left(F.lag("role").over(along), F.lit(1)), F.left("role", F.lit(1)))
    fault = (
        F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), BLANK)
        .when(F.col("again"), DUPLICATE)
        .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), TRUNCATED)
    )
    return rows.withColumn("again", again).select(
        "conv_id",
        F.row_number().over(along).alias("place"),
        "turn", "role", "text",
        fault.alias("fault"),
        F.coalesce(~pair.isin("su", "ua", "au"), F.lit(False)).alias("illegal"),
        F.greatest(F.coalesce(F.col("turn") - F.lag("turn").over(along) - 1, F.lit(0)), F.lit(0)).cast("long").alias("gap"),
    )


class _Edit:
    """What was done with one turn: the letters of the edits, the role it has now, and the edit before."""

    __slots__ = ("letters", "role", "before", "users")

    def __init__(self, letters: str, role: str, before: _Edit | None) -> None:
        self.letters, self.role, self.before, self.users = letters, role, before, 0


def _earlier(one: tuple[str, _Edit | None], other: tuple[str, _Edit | None]) -> bool:
    """Whether the first path's letters come first; a path is its last letters and the edit before them."""
    (a, before_a), (b, before_b) = one, other
    first = a < b
    while before_a is not before_b:
        if before_a.letters != before_b.letters:
            first = before_a.letters < before_b.letters
        before_a, before_b = before_a.before, before_b.before
    return first


class Repair:
    """Repairs one conversation, turn by turn. ``add`` and ``finish`` give the edits that are certain by then."""

    def __init__(self) -> None:
        self.ends: dict[str, tuple[int, _Edit | None]] = {"": (0, None)}
        #: Turns whose edits are open, with the edits that survivors have for them; None if the turn had to go.
        self.open: deque[tuple[str, str, str | None, list[_Edit] | None]] = deque()

    def _release(self, edit: _Edit | None) -> None:
        """An edit loses a user; without any it goes, and so on backwards."""
        while edit is not None:
            edit.users -= 1
            if edit.users:
                break
            edit = edit.before

    def add(self, role: str, text: str, fault: str | None) -> Iterator[tuple]:
        if fault in (BLANK, DUPLICATE):
            self.open.append(("", "", fault, None))
            return self._certain()
        extra = CUT_OFF if fault == TRUNCATED else 0
        best: dict[str, tuple[int, str, str, _Edit | None]] = {}

        def offer(end: str, cost: int, letters: str, new_role: str, before: _Edit | None) -> None:
            old = best.get(end)
            if old is None or cost < old[0] or cost == old[0] and _earlier((letters, before), (old[1], old[3])):
                best[end] = cost, letters, new_role, before

        for end, (cost, edit) in self.ends.items():
            offer(end, cost + DELETE_COST, DELETE, "", edit)
            for initial in dict.fromkeys([role[:1], *ROLES]):
                between = FOLLOWS.get(initial, {}).get(end)
                if between is not None:
                    letter, price, new_role = (KEEP, 0, role) if initial == role[:1] else (REROLE, REROLE_COST, ROLES[initial])
                    offer(initial, cost + extra + price + INSERT_COST * len(between), INSERT * len(between) + letter, new_role, edit)

        for end, (less, other) in USELESS.items():
            if end in best and other in best and best[end][0] > best[other][0] + less:
                del best[end]
        old_edits, self.ends, edits = [edit for _, edit in self.ends.values()], {}, []
        for end, (cost, letters, new_role, before) in best.items():
            edit = _Edit(letters, new_role, before)
            edit.users = 1
            if before is not None:
                before.users += 1
            self.ends[end] = cost, edit
            edits.append(edit)
        self.open.append((role, text, fault, edits))
        for edit in old_edits:
            self._release(edit)
        return self._certain()

    def _certain(self) -> Iterator[tuple]:
        """The edits that all survivors share, oldest first, each with its role, text and cost."""
        while self.open:
            role, text, fault, edits = self.open[0]
            if edits is None:
                yield DELETE, None, None, DELETE_COST
            else:
                alive = [edit for edit in edits if edit.users]
                if len(alive) > 1:
                    break
                yield from self._written(alive[0], text, fault)
                alive[0].before = None  # nothing goes back beyond a certain edit
            self.open.popleft()

    def _written(self, edit: _Edit, text: str, fault: str | None) -> Iterator[tuple]:
        inserted = len(edit.letters) - 1
        follows = "assistant" if edit.role.startswith("u") else "user"
        yield from [(INSERT, follows, "", INSERT_COST)] * inserted
        letter = edit.letters[-1]
        if letter == DELETE:
            yield DELETE, None, None, DELETE_COST
        else:
            yield letter, edit.role, text, (REROLE_COST if letter == REROLE else 0) + (CUT_OFF if fault == TRUNCATED else 0)

    def finish(self) -> Iterator[tuple]:
        """The remaining edits, when no turn follows."""
        best = None
        for end, (cost, edit) in self.ends.items():
            path = INSERT * len(ENDINGS[end]), edit
            total = cost + INSERT_COST * len(ENDINGS[end])
            if best is None or total < best[0] or total == best[0] and _earlier(path, best[1]):
                best = total, path, end
        _, (_, chosen), last = best
        for _, edit in self.ends.values():
            if edit is not chosen:
                self._release(edit)
        yield from self._certain()
        yield from ((INSERT, ROLES[initial], "", INSERT_COST) for initial in ENDINGS[last])


def _repair_turns(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repairs conversations whose turns follow each other in order."""

    def rows() -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(batch[name].to_pylist() for name in ("conv_id", "role", "text", "fault")))

    def edits() -> Iterator[tuple]:
        for conv_id, turns in itertools.groupby(rows(), key=lambda row: row[0]):
            repair = Repair()
            found = itertools.chain(itertools.chain.from_iterable(repair.add(*turn[1:]) for turn in turns), repair.finish())
            for step, edit in enumerate(found, 1):
                yield conv_id, step, *edit

    found = edits()
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.int32()]
    names = ["conv_id", "step", "edit", "role", "text", "cost"]
    while some := list(itertools.islice(found, ROWS_AT_ONCE)):
        yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*some), kinds)], names)


def repair(faults: DataFrame) -> DataFrame:
    """The cheapest repair of each conversation: ``conv_id, step, edit, role, text, cost`` from what ``find_faults`` gives.

    ``edit`` is K for a turn kept, R for one with a new role, I for an empty one
    inserted and D for one deleted; deleted turns have no role and text. The others,
    in order of ``step``, are the repaired conversation, which may be empty.
    """
    turns = faults.select("conv_id", "place", "role", "text", "fault").repartition("conv_id")
    return turns.sortWithinPartitions("conv_id", "place").drop("place").mapInArrow(_repair_turns, EDITS)


def describe_repairs(turns: DataFrame) -> DataFrame:
    """One row per conversation: missing turn numbers, faults by kind, and its repair's cost, letters and hash.

    ``repaired_sha256`` covers ``role:text`` of the repaired turns, joined by line breaks.
    """
    faults = find_faults(turns)
    kinds = [F.count_if(F.col("fault") == kind).alias(kind) for kind in (BLANK, DUPLICATE, TRUNCATED)]
    counted = faults.groupBy("conv_id").agg(F.sum("gap").alias("gaps"), *kinds, F.count_if("illegal").alias("illegal"))
    steps = F.array_sort(F.collect_list(F.struct("step", "edit", F.concat("role", F.lit(":"), "text").alias("line"))))
    repaired = repair(faults).groupBy(F.col("conv_id").alias("id")).agg(F.sum("cost").alias("cost"), steps.alias("steps"))
    return counted.join(repaired, F.col("conv_id").eqNullSafe(F.col("id"))).select(
        "conv_id", "gaps", BLANK, DUPLICATE, TRUNCATED, "illegal", "cost",
        F.array_join("steps.edit", "").alias("audit"),
        F.sha2(F.array_join("steps.line", "\n"), 256).alias("repaired_sha256"),
    )


# Ship the worker-side functions by value, so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
