"""Repair of conversations that lost, repeated or mislabelled turns.

A conversation should read as an optional system turn and then user and assistant in turn.
The cheapest edits that make it so are found over a graph: a node is a place in the
conversation and the role before it, an arc is an edit with its cost. Among equally cheap
repairs the one whose edits spell the least audit text counts. It is found by prefix doubling:
the nodes are ranked by the first 1, 2, 4, ... letters that follow them on optimal arcs, and
pointers doubled along with the ranks lead through the least path.

Rows are put in order over all tasks, so a conversation of any length is spread out. A task
solves each stretch of a conversation for every role it may begin after and end on; the
stretches are then joined by those few numbers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackwise.llm.store import land

# Roles by their first letter; 0 is any other role. A state is the role before a place, 0 at the start.
SYSTEM, USER, ASSISTANT = 1, 2, 3
# Whether a turn of a role (column) may follow a state (row).
MAY_FOLLOW = np.array([[0, 1, 1, 0], [0, 0, 1, 0], [0, 0, 0, 1], [0, 0, 1, 0]], dtype=bool)
# The role that a new or relabelled turn takes after each state.
NEXT = np.array([USER, USER, ASSISTANT, USER])
DELETE, INSERT, KEEP, REROLE = 1, 2, 3, 4
COST_DELETE, COST_INSERT, COST_REROLE, COST_TRUNCATED = 3, 2, 2, 1
# Letters of the edits; lower case where the turn becomes the assistant's.
LETTERS = np.array([b" DIKR", b" DiKr"], dtype="S5").view("S1").reshape(2, 5)
# What must be inserted after the last turn, by the state there.
ENDING = ["", "Ii", "i", ""]
NEVER = 1 << 40

PLANNED = "conversation {}, id long, piece long, at int, last boolean, edits array<string>, costs array<long>, ranks array<long>"


def _arc_costs(after: np.ndarray, role: np.ndarray, fault: np.ndarray) -> list[np.ndarray]:
    """Cost of the way to the end by deleting, keeping and relabelling a turn, for every end
    state (axis 1) and state before the turn (axis 2); ``after`` holds the costs behind it."""
    kept = np.take_along_axis(after, np.broadcast_to(role[:, None, None], (*after.shape[:2], 1)), axis=2)
    barred = (fault == 2)[:, None, None]
    extra = COST_TRUNCATED * (fault == 1)[:, None, None]
    keep = np.where(MAY_FOLLOW.T[role][:, None, :] & ~barred, kept + extra, NEVER)
    return [after + COST_DELETE, keep, np.where(barred, NEVER, after[:, :, NEXT] + COST_REROLE + extra)]


def least_edits(bounds: np.ndarray, role: np.ndarray, fault: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Cheapest edits of several stretches of turns at once.

    Stretch ``i`` has the turns ``bounds[i]:bounds[i + 1]``; ``fault`` is 1 for a truncated turn
    and 2 for one that must go. Gives ``costs`` and ``ranks`` as ``[stretch, end state, begin
    state]``, ranks ordering the least audits of all stretches, and for every letter of those
    audits ``(turn, begin state, end state, letter)``.
    """
    pieces, length = len(bounds) - 1, np.diff(bounds)
    # One layer of nodes for each turn and one for each stretch's end.
    layer = np.arange(bounds[-1]) + np.repeat(np.arange(pieces), length)
    ends = bounds[1:] + np.arange(pieces)
    cost = np.full((bounds[-1] + pieces, 4, 4), NEVER, dtype=np.int64)
    cost[ends] = np.where(np.eye(4, dtype=bool), 0, NEVER)
    longest = np.argsort(-length, kind="stable")
    active = np.searchsorted(-length[longest], -np.arange(length.max(initial=0)), side="left")
    for back, n in enumerate(active):
        at, turn = ends[longest[:n]] - 1 - back, bounds[1:][longest[:n]] - 1 - back
        best = np.minimum.reduce(_arc_costs(cost[at + 1], role[turn], fault[turn]))
        for _ in range(2):
            best = np.minimum(best, best[:, :, NEXT] + COST_INSERT)
        cost[at] = np.minimum(best, NEVER)

    # The least letter among each node's optimal arcs, and where it leads.
    own = cost[layer]
    delete, keep, _ = _arc_costs(cost[layer + 1], role, fault)
    letter = np.select([own == delete, own == own[:, :, NEXT] + COST_INSERT, own == keep], [DELETE, INSERT, KEEP], REROLE)
    state = np.select([letter == DELETE, letter == KEEP], [np.arange(4), role[:, None, None]], NEXT)
    to = (layer[:, None, None] + (letter != INSERT)) * 16 + np.arange(4)[:, None] * 4 + state
    rank, jump = np.zeros(cost.size, dtype=np.int64), np.arange(cost.size)
    alive = (own < NEVER).ravel()
    nodes = (layer[:, None] * 16 + np.arange(16)).ravel()[alive]
    rank[nodes], jump[nodes] = letter.ravel()[alive], to.ravel()[alive]
    letters, turn_of, jumps, steps = rank, np.repeat(np.arange(len(cost)), 16), [jump], (rank > 0).astype(np.int64)
    while (rank[jump] > 0).any():
        steps = steps + steps[jump]
        rank = np.unique(rank * (rank.max() + 1) + rank[jump], return_inverse=True)[1]
        jump = jump[jump]
        jumps.append(jump)

    first = bounds[:-1] + np.arange(pieces)
    starts = first[:, None] * 16 + np.arange(16)
    # Only a batch's first stretch can continue a conversation; the others begin at the start.
    starts = np.concatenate([starts[:1].ravel(), starts[1:, ::4].ravel()])
    audit = np.repeat(starts, steps[starts])
    number = np.arange(len(audit)) - np.repeat(np.cumsum(steps[starts]) - steps[starts], steps[starts])
    for power, doubled in enumerate(jumps):
        far = (number >> power & 1).astype(bool)
        audit[far] = doubled[audit[far]]
    turn = turn_of[audit] - np.searchsorted(ends, turn_of[audit])
    begin = np.repeat(starts % 4, steps[starts])
    spelled = LETTERS[(audit % 4 == USER).astype(int), letters[audit]]
    return cost[first], rank.reshape(-1, 4, 4)[first], [turn, begin, audit // 4 % 4, spelled]


def _planned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every turn with its edits for each way through its stretch: a conversation's turns in one
    batch. A stretch's first turn carries the costs and ranks of the ways."""
    piece = TaskContext.get().partitionId() << 33
    for batch in batches:
        n = len(batch)
        if not n:
            continue
        conversation, role, fault = batch.column(1), batch.column(2).to_numpy(), batch.column(3).to_numpy()
        one, other = conversation.slice(0, n - 1), conversation.slice(1)
        changed = pc.coalesce(pc.not_equal(one, other), pc.xor(one.is_null(), other.is_null()))
        opens = np.concatenate([[True], changed.to_numpy(zero_copy_only=False).astype(bool)])
        bounds = np.append(np.flatnonzero(opens), n)
        costs, ranks, (turn, begin, end, letter) = least_edits(bounds, role, fault)
        order = np.lexsort([np.arange(len(turn)), end, begin, turn])
        # Ways of a turn: begin state * 4 + end state; after a batch's first stretch only state 0 begins.
        ways = np.where(np.arange(n) < bounds[1], 16, 4)
        slot = np.concatenate([[0], np.cumsum(ways)])
        sizes = np.bincount(slot[turn] + begin * 4 + end, minlength=slot[-1])
        offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
        texts = pa.StringArray.from_buffers(int(slot[-1]), pa.py_buffer(offsets), pa.py_buffer(letter[order].tobytes()))
        number = np.cumsum(opens) - 1
        at = np.arange(n) - bounds[number]
        table = [None] * n, [None] * n
        for values, column in zip((costs, ranks), table):
            for i, row in enumerate(bounds[:-1]):
                column[row] = values[i].T.ravel()[: ways[row]]
        yield pa.RecordBatch.from_arrays(
            [
                conversation,
                batch.column(0),
                pa.array(piece + number),
                pa.array(at.astype(np.int32)),
                pa.array(np.append(opens[1:], True)),
                pa.ListArray.from_arrays(pa.array(slot.astype(np.int32)), texts),
                *[pa.array(column, pa.list_(pa.int64())) for column in table],
            ],
            ["conversation", "id", "piece", "at", "last", "edits", "costs", "ranks"],
        )
        piece += len(bounds) - 1


def joined(pieces: list[dict]) -> Iterator[tuple[int, int, int, str]]:
    """``(piece, number, way, ending)`` for a conversation's stretches in order."""
    after = [[COST_INSERT * len(text) for text in ENDING]]
    for piece in reversed(pieces):
        costs = piece["costs"]
        after.append([min(c + a for c, a in zip(costs[s : s + 4], after[-1])) for s in range(0, len(costs), 4)])
    state = 0
    for number, piece in enumerate(pieces):
        left = after[len(pieces) - 1 - number]
        ways = range(4 * state, 4 * state + 4)
        way = min(ways, key=lambda w: (piece["costs"][w] + left[w % 4], piece["ranks"][w]))
        state = way % 4
        yield piece["piece"], number, way, ENDING[state] if number == len(pieces) - 1 else ""


def _chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [row for pieces in batch.column(0) for row in joined(pieces.as_py())]
        columns = [pa.array(column, kind) for column, kind in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int32(), pa.string()))]
        if rows:
            yield pa.RecordBatch.from_arrays(columns, ["piece", "number", "way", "ending"])


def repair_conversations(
    turns: DataFrame, conversation_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """The cheapest repair of every conversation, one row for each edit.

    Columns: ``conversation, place, edit, role, text, turn, given_role, fault``. ``edit`` is K
    (kept), R (given another role), D (deleted) or I (inserted, with an empty text); rows other
    than D, by ``place``, are the repaired conversation, an optional system turn and then user
    and assistant in turn. Keeping is free, a new role or turn costs 2, a deletion 3, and a
    truncated turn that stays costs 1. Of equally cheap repairs the one whose edits in order
    spell the least text is taken.

    ``fault`` is ``blank`` (nothing but white space; null counts as empty), ``duplicate`` (role
    and text equal an earlier turn's) or ``truncated`` (the last character is none of ``.!?``);
    blank and duplicate turns are always deleted. Turns are ordered by their number, nulls
    first, and those of equal number as they stand in the table. Roles go by their first
    letter; a null role is none of the three. Rows without a conversation form one. An empty
    table gives no rows.
    """
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    rows = turns.select(
        F.monotonically_increasing_id().alias("id"),
        F.col(f"`{conversation_col}`").alias("conversation"),
        F.col(f"`{turn_col}`").alias("turn"),
        F.col(f"`{role_col}`").alias("given_role"),
        text.alias("text"),
        F.sha2(text, 256).alias("hash"),
        F.rtrim(text, F.lit(" \t\n\x0b\x0c\r")).alias("cut"),
    )
    ending = F.when(F.col("cut") == "", "blank").when(~F.right("cut", F.lit(1)).isin(".", "!", "?"), "truncated")
    rows = land(rows.withColumn("ending", ending).drop("cut"), "conversations")
    # The first of equal turns stays: one row for each, found before anything is put in order.
    first = rows.groupBy("conversation", "given_role", "hash").agg(F.min(F.struct("turn", "id")).alias("first")).select("first.id", F.lit(True).alias("is_first"))
    fault = F.when(F.col("ending") == "blank", "blank").when(F.col("is_first").isNull(), "duplicate").otherwise(F.col("ending"))
    faults = land(rows.drop("text", "hash").join(first, "id", "left").withColumn("fault", fault).drop("is_first", "ending"), "conversations")

    initial = F.left("given_role", F.lit(1))
    role = F.when(initial == "s", SYSTEM).when(initial == "u", USER).when(initial == "a", ASSISTANT).otherwise(0).cast("long")
    kind = F.when(F.col("fault").isin("blank", "duplicate"), 2).when(F.col("fault") == "truncated", 1).otherwise(0).cast("long")
    order = ["conversation", "turn", "id"]
    spread = faults.repartitionByRange(*order).sortWithinPartitions(*order).select("id", "conversation", role.alias("role"), kind.alias("kind"))
    planned = land(spread.mapInArrow(_planned, PLANNED.format(faults.schema["conversation"].dataType.simpleString())), "conversations")
    # Stretches of a conversation follow each other in the order of their numbers.
    ways = planned.where("costs is not null").groupBy("conversation").agg(F.sort_array(F.collect_list(F.struct("piece", "costs", "ranks"))).alias("pieces"))
    ways = ways.select("pieces").mapInArrow(_chosen, "piece long, number long, way int, ending string")

    letters = F.concat(F.get("edits", F.col("way")), F.when(F.col("last"), F.col("ending")).otherwise(""))
    edits = planned.join(ways, "piece").select("id", (F.col("number") * (1 << 32) + F.col("at") * 8).alias("row_place"), F.split(letters, "").alias("letters"))
    full = rows.select("id", "text").join(edits, "id").join(faults, "id")
    each = full.select("*", F.posexplode("letters").alias("step", "letter"))
    new = F.lower("letter").isin("i", "r")
    inserted = F.lower("letter") == "i"
    return each.select(
        "conversation",
        (F.col("row_place") + F.col("step")).alias("place"),
        F.upper("letter").alias("edit"),
        F.when(~new, F.col("given_role")).when(F.col("letter").isin("i", "r"), "assistant").otherwise("user").alias("role"),
        F.when(inserted, "").otherwise(F.col("text")).alias("text"),
        *[F.when(~inserted, F.col(name)).alias(name) for name in ("turn", "given_role", "fault")],
    )


class _Report:
    """What the edits of one conversation add up to, taken in one by one."""

    FIELDS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]

    def __init__(self):
        self.count = dict.fromkeys(self.FIELDS[:6], 0)
        self.audit, self.hash, self.joint = [], hashlib.sha256(), b""
        self.role, self.turn = None, None

    def add(self, edit: str, role: str | None, text: str, turn: int | None, given: str | None, fault: str | None) -> None:
        self.audit.append(edit)
        self.count["cost"] += {"K": 0, "R": COST_REROLE, "D": COST_DELETE, "I": COST_INSERT}[edit]
        if edit != "D":
            self.hash.update(self.joint + f"{role or ''}:{text}".encode())
            self.joint = b"\n"
        if edit == "I":
            return
        if fault:
            self.count[fault] += 1
            self.count["cost"] += fault == "truncated" and edit != "D"
        initial = (given or "")[:1]
        self.count["illegal"] += self.role is not None and self.role + initial not in ("su", "ua", "au")
        self.role = initial
        if turn is not None:
            self.count["gaps"] += 0 if self.turn in (None, turn) else turn - self.turn - 1
            self.turn = turn

    def row(self) -> tuple:
        return (*self.count.values(), "".join(self.audit), self.hash.hexdigest())


def repair_report(edits: DataFrame) -> DataFrame:
    """One row for each conversation of :func:`repair_conversations`.

    ``conversation, gaps`` (turn numbers missing between the first and the last), ``blank,
    duplicate, truncated`` (turns by fault), ``illegal`` (neighbours whose roles may not follow
    each other), ``cost, audit`` (the edits in order) and ``repaired_sha256`` (of the repaired
    turns as ``role:text``, joined by line ends). Texts are hashed as they stream by.
    """
    kind = edits.schema["conversation"].dataType.simpleString()
    columns = ["edit", "role", "text", "turn", "given_role", "fault"]

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, found = None, None
        names = ["conversation", *_Report.FIELDS]
        types = [*[pa.int64()] * 6, pa.string(), pa.string()]

        def rows(done: list[tuple]) -> pa.RecordBatch:
            keys, values = zip(*done)
            return pa.RecordBatch.from_arrays([pa.array(keys, key_type), *map(pa.array, zip(*values), types)], names)

        for batch in batches:
            key_type, done = batch.column(0).type, []
            for key, *edit in zip(*[column.to_pylist() for column in batch.columns]):
                if found is None or key != current:
                    if found is not None:
                        done.append((current, found.row()))
                    current, found = key, _Report()
                found.add(*edit)
            if done:
                yield rows(done)
        if found is not None:
            yield rows([(current, found.row())])

    ordered = edits.repartition("conversation").sortWithinPartitions("conversation", "place")
    longs = ", ".join(f"{name} long" for name in _Report.FIELDS[:6])
    return ordered.select("conversation", *columns).mapInArrow(report, f"conversation {kind}, {longs}, audit string, repaired_sha256 string")
