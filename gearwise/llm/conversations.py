"""Repair of damaged conversations by the cheapest edits that give a sound order of roles.

Turns are read in order, each once.  For every role order that the text so far may end in,
a Viterbi search keeps the cheapest edits, as a leaf of a tree of backpointers.  Branches
without a leaf are dropped by their reference counts; as soon as all leaves share an
ancestor, the edits up to it are certain and are sent on.  So memory holds the undecided
edits only.  Edits of equal cost are compared as whole undecided sequences: leaves stay
sorted by them, so one more edit settles the order of the longer ones.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gearwise.llm.words import columns_of

#: Costs of the edits keep, rerole, delete and insert, and of leaving a truncated turn in.
COSTS = {"K": 0, "R": 1, "D": 2, "I": 5}
TRUNCATED = 5
#: What a kept conversation's roles may end in: nothing, system, user, assistant.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
_NAMES = {USER: "user", ASSISTANT: "assistant"}
#: The place after a turn, by the place before it and the turn's initial.
_NEXT = {(NOTHING, "s"): SYSTEM, (NOTHING, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
#: At most this much more is paid when going on from the first place instead of from the second.
_DETOUR = {(ASSISTANT, NOTHING): 2, (ASSISTANT, SYSTEM): 0, (ASSISTANT, USER): 5, (NOTHING, SYSTEM): 0,
           (NOTHING, USER): 5, (NOTHING, ASSISTANT): 0, (USER, NOTHING): 7, (USER, SYSTEM): 5, (USER, ASSISTANT): 5,
           (SYSTEM, NOTHING): 10, (SYSTEM, USER): 5, (SYSTEM, ASSISTANT): 10}
_SPACE = " \t\n\r\x0b\x0c"

EDITS = ("conv_id {id}, edit string, turn long, fault string, given_role string, role string, text string")
REPORT = ("conv_id {id}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
          "audit string, repaired_sha256 string")


def _next_role(place: int) -> int:
    return ASSISTANT if place == USER else USER


def _moves(initial: str) -> list[list[tuple[int, int, str]]]:
    """For each place, the (place, cost, edits) that a turn with this initial can lead to."""
    found = []
    for place in range(4):
        moves = [(place, COSTS["D"], "D")]
        for before, inserted in ((place, ""), (_next_role(place), "I")):
            extra = COSTS["I"] * len(inserted)
            if (before, initial) in _NEXT:
                moves.append((_NEXT[before, initial], extra + COSTS["K"], inserted + "K"))
            moves.append((_next_role(before), extra + COSTS["R"], inserted + "R"))
        found.append(moves)
    return found


_MOVES = {initial: _moves(initial) for initial in "sua-"}


class Node:
    """One step in the tree: the edits since its parent, and how many branches still need it."""

    __slots__ = ("parent", "edits", "children")

    def __init__(self, parent: Node | None, edits: str):
        self.parent, self.edits, self.children = parent, edits, set()
        if parent is not None:
            parent.children.add(self)

    def release(self) -> None:
        """Drop a leaf, and each ancestor that no other branch needs."""
        node = self
        while node.parent is not None and not node.children:
            node.parent.children.discard(node)
            node = node.parent


class CheapestEdits:
    """The search over one conversation; ``read`` and ``finish`` return edits once they are certain."""

    def __init__(self):
        self.root = Node(None, "")
        #: (place, cost, leaf), in the order of the leaves' whole edits
        self.leaves = [(NOTHING, 0, self.root)]
        self.deleted = 0

    def read(self, initial: str, fault: str | None) -> str:
        """Take one turn: its role's initial, and what is wrong with it."""
        if fault in ("blank", "duplicate"):
            # certain for every leaf, so it is only counted until the next choice
            self.deleted += 1
            return self._certain()
        moves = _MOVES.get(initial, _MOVES["-"])
        kept = TRUNCATED if fault == "truncated" else 0
        best: dict[int, tuple[int, int, str]] = {}
        for rank, (place, cost, _) in enumerate(self.leaves):
            for after, extra, edits in moves[place]:
                option = cost + extra + (kept if edits != "D" else 0), rank, edits
                if after not in best or option < best[after]:
                    best[after] = option
        needed = [(rank, edits, place, cost) for place, (cost, rank, edits) in best.items()
                  if all(cost <= other[0] + _DETOUR[at, place] for at, other in best.items() if at != place)]
        before, self.deleted = "D" * self.deleted, 0
        old = self.leaves
        self.leaves = [(place, cost, Node(old[rank][2], before + edits)) for rank, edits, place, cost in sorted(needed)]
        for _, _, leaf in old:
            leaf.release()
        return self._certain()

    def _certain(self) -> str:
        """Edits that all leaves share; the tree then starts after them."""
        out = []
        while len(self.root.children) == 1:
            self.root, = self.root.children
            self.root.parent = None
            out.append(self.root.edits)
        if not self.root.children and self.deleted:
            out.append("D" * self.deleted)
            self.deleted = 0
        return "".join(out)

    def finish(self) -> str:
        """The rest of the edits, with inserted turns where the last roles lack an answer."""
        endings = {NOTHING: "", ASSISTANT: "", USER: "I", SYSTEM: "II"}
        _, _, place, node = min((cost + COSTS["I"] * len(endings[place]), rank, place, leaf)
                                for rank, (place, cost, leaf) in enumerate(self.leaves))
        out = ["D" * self.deleted + endings[place]]
        while node is not self.root:
            out.append(node.edits)
            node = node.parent
        return "".join(reversed(out))


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Edit each conversation into an optional system turn and then user and assistant in turn.

    ``turns`` has conv_id, turn, role and text; other columns are ignored.  Turns are read by
    ``turn`` (nulls first), then role and text.  A null role or text is empty, and turns without a
    conv_id are one conversation.  The first fault of a turn counts: ``blank`` (nothing but white
    space), ``duplicate`` (role and text as in an earlier turn), ``truncated`` (doesn't end in one of
    ``.!?``).  Blank and duplicate turns are deleted.  Among the cheapest edits (see ``COSTS``), the
    first in alphabetical order are taken.

    Returns one row for each edit, in order within each conversation, which lies in one partition: the edit
    (K, R, D, I), the turn with its fault and role as given, and the role and text in the repaired
    conversation (null for deleted turns).
    """
    key = turns.schema["conv_id"].dataType.simpleString()
    rows = turns.select("conv_id", F.col("turn").cast("long"), *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    earlier = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    ordered = (rows.repartition("conv_id").withColumn("again", F.row_number().over(earlier) > 1)
               .sortWithinPartitions("conv_id", "turn", "role", "text"))
    return ordered.mapInArrow(_edits, EDITS.format(id=key))


def _fault(text: str, again: bool) -> str | None:
    body = text.rstrip(_SPACE)
    return "blank" if not body else "duplicate" if again else None if body[-1] in ".!?" else "truncated"


def _edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Search through each conversation of a partition; turns wait until their edit is certain."""
    search, current, waiting, out = None, None, deque(), []
    place = NOTHING

    def apply(edits: str) -> None:
        nonlocal place
        for edit in edits:
            if edit == "I":
                place = _next_role(place)
                out.append((current, edit, None, None, None, _NAMES[place], ""))
                continue
            turn, role, text, fault = waiting.popleft()
            if edit == "D":
                out.append((current, edit, turn, fault, role, None, None))
                continue
            place = _NEXT[place, role[:1]] if edit == "K" else _next_role(place)
            out.append((current, edit, turn, fault, role, role if edit == "K" else _NAMES[place], text))

    schema = None
    for batch in batches:
        schema = schema or pa.schema([("conv_id", batch.schema.field("conv_id").type), ("edit", pa.string()), ("turn", pa.int64())]
                                     + [(name, pa.string()) for name in ("fault", "given_role", "role", "text")])
        for columns in columns_of([batch]):
            for key, turn, role, text, again in zip(*columns):
                if search is None or key != current:
                    if search is not None:
                        apply(search.finish())
                    search, current, place = CheapestEdits(), key, NOTHING
                fault = _fault(text, again)
                waiting.append((turn, role, None if fault in ("blank", "duplicate") else text, fault))
                apply(search.read(role[:1], fault))
            if out:
                yield _batch(out, schema)
                out.clear()
    if search is not None:
        apply(search.finish())
        if out:
            yield _batch(out, schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*rows), schema)], schema=schema)


def repair_report(edits: DataFrame) -> DataFrame:
    """One row for each conversation of ``repair_conversations``, whose rows it must get as they come.

    Returns the missing numbers between the first and last turn (``gaps``), the turns with each fault, the
    pairs of adjacent turns whose roles don't follow each other (``illegal``), the cost and
    initials of the edits, and the SHA-256 of the repaired ``role:text`` lines.
    """
    return edits.mapInArrow(_reports, REPORT.format(id=edits.schema["conv_id"].dataType.simpleString()))


class _Report:
    def __init__(self, key):
        self.key, self.digest, self.audit = key, hashlib.sha256(), []
        self.first = self.last = self.before = None
        self.numbers = self.illegal = self.cost = self.lines = 0
        self.faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)

    def add(self, edit, turn, fault, given_role, role, text) -> None:
        self.audit.append(edit)
        self.cost += COSTS[edit] + (TRUNCATED if fault == "truncated" and edit != "D" else 0)
        if role is not None:
            self.digest.update(("\n" * (self.lines > 0) + f"{role}:{text}").encode("utf-8", "surrogatepass"))
            self.lines += 1
        if edit == "I":
            return
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last = turn
            self.numbers += 1
        if fault:
            self.faults[fault] += 1
        initial = given_role[:1]
        self.illegal += self.before is not None and self.before + initial not in ("su", "ua", "au")
        self.before = initial

    def row(self) -> tuple:
        gaps = self.last - self.first + 1 - self.numbers if self.numbers else 0
        return (self.key, gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.digest.hexdigest())


def _reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    report, done, schema = None, [], None
    for batch in batches:
        schema = schema or pa.schema([("conv_id", batch.schema.field("conv_id").type)]
                                     + [(name, pa.int64()) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
                                     + [("audit", pa.string()), ("repaired_sha256", pa.string())])
        for columns in columns_of([batch]):
            for key, *edit in zip(*columns):
                if report is None or key != report.key:
                    if report is not None:
                        done.append(report.row())
                    report = _Report(key)
                report.add(*edit)
            if done:
                yield _batch(done, schema)
                done.clear()
    if report is not None:
        yield _batch([*done, report.row()], schema)
