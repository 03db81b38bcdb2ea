"""Repair the turn structure of conversations with the cheapest edits.

A repaired conversation is empty, or an optional system turn followed by pairs of a user and an
assistant turn.  The edits form a lattice: a node is how many turns have been read and whose turn was
written last, an edge keeps, rewrites, deletes or inserts a turn.  Dijkstra's search runs from both ends
at once, and of all cheapest paths the one whose letters sort first is taken.

Conversations are read as sorted streams.  A long one is cut into pieces that are searched apart, for
every role a piece may start and end on; the pieces are then joined in order.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exchflow.session import stage

KEEP, REROLE, DELETE, INSERT = "KRDI"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 2, 3, 2, 1
STATES = ("", "s", "u", "a")  # initial of the role written last; empty before the first turn
NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}
NAMES = {"u": "user", "a": "assistant"}
CLOSING = {"": "", "s": "II", "u": "I", "a": ""}  # inserts that complete the last pair
LEGAL_PAIRS = {"su", "ua", "au"}
BLANK, DUPLICATE, TRUNCATED, SOUND = "blank", "duplicate", "truncated", ""
PIECE_TURNS, PIECE_CHARS = 128, 1 << 22  # at most so many turns, and about so much text, are searched together

TURN = "role: string, text: string, fault: string, copies: long"
COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
REPORT = ", ".join(f"{name} long" for name in COUNTS) + ", audit string, repaired_sha256 string"
TURN_TYPE = pa.struct({"role": pa.string(), "text": pa.string(), "fault": pa.string(), "copies": pa.int64()})
REPORT_TYPES = [*[pa.int64()] * len(COUNTS), pa.string(), pa.string()]
WAY_TYPE = pa.struct({"start": pa.string(), "end": pa.string(), "cost": pa.int64(), "audit": pa.string()})


class Turn(NamedTuple):
    """Equal turns at one place of a conversation; all ``copies`` after the first are duplicates."""

    role: str
    text: str
    fault: str
    copies: int


class Way(NamedTuple):
    start: str
    end: str
    cost: int
    audit: str


def edges(turn: Turn) -> list[Way]:
    """The edits that read ``turn``, from every state."""
    if turn.fault in (BLANK, DUPLICATE):
        return [Way(state, state, DELETE_COST * turn.copies, DELETE * turn.copies) for state in STATES]
    found, extra = [], TRUNCATED_COST * (turn.fault == TRUNCATED)
    copies, copies_cost = DELETE * (turn.copies - 1), DELETE_COST * (turn.copies - 1)
    for state in STATES:
        role = turn.role[:1]
        if role == NEXT[state] or (role == "s" and not state):
            found.append(Way(state, role, extra + copies_cost, KEEP + copies))
        found.append(Way(state, NEXT[state], REROLE_COST + extra + copies_cost, REROLE + copies))
        found.append(Way(state, state, DELETE_COST + copies_cost, DELETE + copies))
    return found


def cheapest_edits(levels: list[list[Way]], start: str, end: str) -> Way | None:
    """The cheapest edits that read every turn and lead from ``start`` to ``end``; of those, the first by letters.

    ``levels`` holds the edges of each turn.  Inserts come before a turn, never after the last one.
    Both searches settle nodes by cost, then by how far they are, so that edges without cost come in
    order.  They go on until no path as cheap as the best one can be left.
    """
    inserts = [Way(state, NEXT[state], INSERT_COST, INSERT) for state in STATES]
    last = len(levels)
    ahead, back = [(0, 0, "", start)], [(0, -last, "", end)]
    reached: tuple[dict, dict] = {}, {}
    best: tuple[float, str] = (float("inf"), "")
    forward = True
    while ahead and back and ahead[0][0] + back[0][0] <= best[0]:
        heap, settled, others = (ahead, *reached) if forward else (back, *reversed(reached))
        cost, at, audit, state = heapq.heappop(heap)
        at = abs(at)
        if (at, state) not in settled:
            settled[at, state] = cost, audit
            if forward:
                steps = [(at + 1, w) for w in levels[at]] + [(at, w) for w in inserts] if at < last else []
                steps = [(to, w.end, cost + w.cost, audit + w.audit) for to, w in steps if w.start == state]
            else:
                steps = [(at - 1, w) for w in levels[at - 1]] if at else []
                steps += [(at, w) for w in inserts] if at < last else []
                steps = [(to, w.start, cost + w.cost, w.audit + audit) for to, w in steps if w.end == state]
            for to, role, total, letters in steps:
                if (to, role) in others:
                    rest, more = others[to, role]
                    best = min(best, (total + rest, letters + more if forward else more + letters))
                if (to, role) not in settled:
                    heapq.heappush(heap, (total, to if forward else -to, letters, role))
        forward = not forward
    return Way(start, end, int(best[0]), best[1]) if best[1] else None


def ways_through(turns: list[Turn], starts: Iterable[str] = STATES) -> list[Way]:
    levels = [edges(turn) for turn in turns]
    return [way for start in starts for end in STATES if (way := cheapest_edits(levels, start, end))]


def apply_edits(turns: Iterable[Turn], state: str, audit: str) -> Iterator[str]:
    """The turns that ``audit`` leaves or adds, as ``role:text``."""
    at = 0
    for turn in turns:
        while audit[at] == INSERT:
            state, at = NEXT[state], at + 1
            yield f"{NAMES[state]}:"
        if audit[at] == KEEP:
            state = turn.role[:1]
            yield f"{turn.role}:{turn.text}"
        elif audit[at] == REROLE:
            state = NEXT[state]
            yield f"{NAMES[state]}:{turn.text}"
        at += turn.copies


class Path(NamedTuple):
    """The best edits so far that end on one role; a smaller ``rank`` means letters that sort first."""

    cost: int
    rank: int
    audits: tuple | None
    digest: object


class Repair:
    """One conversation, put together from its pieces in order."""

    def __init__(self) -> None:
        self.paths = {"": Path(0, 0, None, hashlib.sha256())}
        self.counts = dict.fromkeys(COUNTS, 0)
        self.first_turn = self.last_turn = None
        self.distinct_turns, self.last_role = 0, None

    def add(self, turns: list[Turn], numbers: list[int | None], ways: list[Way]) -> None:
        for turn, number in zip(turns, numbers, strict=True):
            if number is not None and (self.first_turn is None or number != self.last_turn):
                self.first_turn = number if self.first_turn is None else self.first_turn
                self.last_turn, self.distinct_turns = number, self.distinct_turns + 1
            if turn.fault in (BLANK, DUPLICATE):
                self.counts[turn.fault] += turn.copies
            else:
                self.counts[DUPLICATE] += turn.copies - 1
                self.counts[TRUNCATED] += turn.fault == TRUNCATED
            role = turn.role[:1]
            self.counts["illegal"] += (self.last_role is not None and self.last_role + role not in LEGAL_PAIRS) + turn.copies - 1
            self.last_role = role

        found: dict[str, tuple] = {}
        for way in ways:
            if path := self.paths.get(way.start):
                new = path.cost + way.cost, path.rank, way.audit, way.start
                found[way.end] = min(found.get(way.end, new), new)
        ranks = {key: rank for rank, key in enumerate(sorted((rank, audit) for _, rank, audit, _ in found.values()))}
        paths = {}
        for end, (cost, rank, audit, start) in found.items():
            digest, before = self.paths[start].digest.copy(), "\n" if start else ""
            for line in apply_edits(turns, start, audit):
                digest.update((before + line).encode("utf-8", "surrogatepass"))
                before = "\n"
            paths[end] = Path(cost, ranks[rank, audit], (self.paths[start].audits, audit), digest)
        self.paths = paths

    def report(self) -> tuple:
        state, path = min(self.paths.items(), key=lambda p: (p[1].cost + INSERT_COST * len(CLOSING[p[0]]), p[1].rank))
        audits, part = [CLOSING[state]], path.audits
        while part:
            part, audit = part
            audits.append(audit)
        for _ in CLOSING[state]:
            path.digest.update(f"\n{NAMES[NEXT[state]]}:".encode())
            state = NEXT[state]
        if self.distinct_turns:
            self.counts["gaps"] = self.last_turn - self.first_turn + 1 - self.distinct_turns
        self.counts["cost"] = path.cost + INSERT_COST * len(audits[0])
        return *self.counts.values(), "".join(reversed(audits)), path.digest.hexdigest()


def marked_turns(turns: DataFrame) -> DataFrame:
    """Distinct turns with their first fault and number of copies."""
    space = F.lit(" ")
    rows = stage(
        turns.select("conv_id", "turn", F.coalesce("role", space).alias("role"), F.coalesce("text", space).alias("text"))
        .groupBy("conv_id", "turn", "role", "text").agg(F.count("*").alias("copies"))
        .withColumn("content", F.sha2(F.concat_ws("\n", "role", "text").cast("binary"), 256))
        .withColumn("place", F.coalesce("turn", F.lit(-(2**63)))), "turns",
    )
    seen = rows.groupBy(F.col("conv_id").alias("seen_in"), F.col("content").alias("seen")).agg(F.min("place").alias("first_place"))
    fault = (
        F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), BLANK).when(F.col("place") > F.col("first_place"), DUPLICATE)
        .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), TRUNCATED).otherwise(SOUND)
    )
    same = F.col("conv_id").eqNullSafe(F.col("seen_in")) & (F.col("content") == F.col("seen"))
    return rows.join(seen, same).select("conv_id", "turn", "place", "role", "text", fault.alias("fault"), "copies")


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reports of the conversations that lie whole in this sorted stream, and searched pieces of all others."""
    names = ["conv_id", "numbers", "turns", "ways", "report"]
    report_type = pa.struct(list(zip([*COUNTS, "audit", "repaired_sha256"], REPORT_TYPES, strict=True)))
    types = [pa.int64(), pa.list_(pa.int64()), pa.list_(TURN_TYPE), pa.list_(WAY_TYPE), report_type]

    def close(conv_id, numbers, turns, whole):
        ways = ways_through(turns, STATES[:1] if whole else STATES)
        if not whole:
            return conv_id, numbers, [t._asdict() for t in turns], [w._asdict() for w in ways], None
        repair = Repair()
        repair.add(turns, numbers, ways)
        return conv_id, None, None, None, dict(zip(report_type.names, repair.report(), strict=True))

    def batch(rows):
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)

    conv_id, numbers, turns, chars = None, [], [], 0
    entire = False  # the stream may start and end inside a conversation
    for part in batches:
        rows = []
        for row_id, number, *turn in zip(*(column.to_pylist() for column in part.columns), strict=True):
            new = row_id != conv_id
            if turns and (new or len(turns) == PIECE_TURNS or chars > PIECE_CHARS):
                rows.append(close(conv_id, numbers, turns, entire and new))
                entire, numbers, turns, chars = new, [], [], 0
            conv_id = row_id
            numbers.append(number)
            turns.append(Turn(*turn))
            chars += len(turns[-1].text)
        if rows:
            yield batch(rows)
    if turns:
        yield batch([close(conv_id, numbers, turns, False)])


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reports of conversations whose pieces come in order."""
    names, types = ["conv_id", *COUNTS, "audit", "repaired_sha256"], [pa.int64(), *REPORT_TYPES]

    def batch(conv_id, repair):
        return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip((conv_id, *repair.report()), types, strict=True)], names)

    conv_id, repair = None, None
    for part in batches:
        for at in range(part.num_rows):
            row_id, numbers, turns, ways = (column[at].as_py() for column in part.columns)
            if repair and row_id != conv_id:
                yield batch(conv_id, repair)
            if not repair or row_id != conv_id:
                conv_id, repair = row_id, Repair()
            repair.add([Turn(**t) for t in turns], numbers, [Way(**w) for w in ways])
    if repair:
        yield batch(conv_id, repair)


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Faults and cheapest repair of every conversation in ``turns`` (conv_id, turn, role, text).

    Turns are read by number, those without one first; turns of one number by role and text.  A turn's
    first fault counts: blank (only white space), duplicate (role and text seen earlier), truncated (no
    sentence end).  Keeping a turn is free, giving it the role of user or assistant costs 2, deleting it 3,
    inserting an empty one 2; truncated turns that stay cost 1 more; blank and duplicate ones must go.

    Returns ``conv_id, gaps`` (numbers missing between the first and last turn), ``blank, duplicate,
    truncated, illegal`` (neighbours whose roles may not follow each other), ``cost, audit`` (K, R, D or I
    per edit) and ``repaired_sha256`` of the repaired ``role:text`` lines.  A null role or text counts as
    one space, a null ``conv_id`` as a conversation.  Conversations that only ``conversations`` (conv_id)
    names have no turns and need no edits.  Other columns are ignored.
    """
    piece = f"numbers array<long>, turns array<struct<{TURN}>>, ways array<struct<start: string, end: string, cost: long, audit: string>>"
    searched = stage(
        marked_turns(turns.withColumn("conv_id", F.col("conv_id").cast("long")).withColumn("turn", F.col("turn").cast("long")))
        .repartitionByRange("conv_id", "place").sortWithinPartitions("conv_id", "place", "role", "text").drop("place")
        .mapInArrow(_pieces, f"conv_id long, {piece}, report struct<{REPORT.replace(' long', ': long').replace(' string', ': string')}>")
        .withColumn("piece_id", F.monotonically_increasing_id()), "searched_turns",
    )
    cut = (
        searched.where("report is null").repartition("conv_id").sortWithinPartitions("conv_id", "piece_id")
        .select("conv_id", "numbers", "turns", "ways").mapInArrow(_joined, f"conv_id long, {REPORT}")
    )
    reports = searched.where("report is not null").select("conv_id", "report.*").unionByName(cut)
    if conversations is None:
        return reports
    known = turns.select(F.col("conv_id").alias("known")).distinct()
    silent = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
    silent = silent.join(known, F.col("conv_id").eqNullSafe(F.col("known")), "left_anti")
    nothing = Repair().report()
    return reports.unionByName(silent.select("conv_id", *(F.lit(v).cast(t).alias(n) for v, (n, t) in zip(nothing, map(str.split, REPORT.split(", ")), strict=True))))
