"""Find and repair damaged conversations at the least cost.

A sound conversation is empty, or turns of user and assistant in pairs, with at most one system turn
before them. Every turn is kept, given another role, or deleted. Deleting costs 2 and is the only
way with blank and repeated turns; a new role costs 1; keeping a truncated turn costs 5 more. Adding
an empty turn would cost 5. That is never cheapest: to delete the turn that it completes, and a
system turn left alone by this, costs 4 at most. So an audit has one letter for each turn.

Where several repairs cost the same, the one whose audit comes first in the alphabet is taken. The
nodes of the search are a turn and what has been kept before it. A pass from the last turn to the
first finds the least cost from each node on, and with it the arcs that keep to this cost. Nodes are
ranked by the audits that begin there. No two arcs of a node have the same letter, so the ranks of
audits of one letter already select the least arc of every node, and longer audits confirm it. The
pointers along these arcs are then doubled: each round knows the node twice as many turns ahead, and
twice as many nodes of the least path, for all conversations of a batch at once.

Turns are read in the order of ``turn`` (NULL first), then role and text. Only one letter for each
turn meets in one task, as in the audit itself; texts pass through as a stream.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyarrow import compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.llm.shipping import ship_library
from ridelake.llm.tables import staged

DELETE, NEW_ROLE, KEEP_TRUNCATED = 2, 1, 5
#: After which kept turns (none, system, user, assistant) which initial may follow, and what then
#: stands last.
MAY_FOLLOW = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
SOUND_ENDS = (0, 3)
SOUND_PAIRS = ("su", "ua", "au")
BLANKS = " \t\n\x0b\f\r"
#: What a turn is to the search: its initial and its first fault.
INITIALS = "sua?"
FAULTS = ("none", "truncated", "blank", "duplicate")
_NEVER = 1 << 40
_SPAN = 1 << 18
_moves: list[tuple[tuple[int, ...], str]] = []

REPORT_COLUMNS = (
    "blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string"
)


@cache
def _before(ahead: tuple[int, ...], symbol: int) -> tuple[tuple[int, ...], int, int]:
    """From the costs after a turn to those before it, by what stands last: their distance from
    the least one, the least one, and the place of the least arcs in ``_moves``.

    Edits: K keeps, D deletes, U and A make it a user's or an assistant's turn.
    """
    initial, fault = INITIALS[symbol % 4], FAULTS[symbol // 4]
    costs, targets, edits = [], [], ""
    for state, follows in enumerate(MAY_FOLLOW):
        arcs = [(DELETE + ahead[state], "D", "D", state)]
        if fault in ("none", "truncated"):
            kept = KEEP_TRUNCATED if fault == "truncated" else 0
            if initial in follows:
                arcs.append((kept + ahead[follows[initial]], "K", "K", follows[initial]))
            role = "a" if "a" in follows else "u"
            arcs.append((kept + NEW_ROLE + ahead[follows[role]], "R", role.upper(), follows[role]))
        cost, _, edit, target = min(arcs)
        costs.append(min(cost, _NEVER))
        targets.append(target)
        edits += edit
    least = min(costs)
    move = (tuple(targets), edits)
    if move not in _moves:
        _moves.append(move)
    relative = tuple(c - least if c < _NEVER else _NEVER for c in costs)
    return relative, least, _moves.index(move)


def _least_costs(symbols: bytes) -> tuple[int, bytearray]:
    """The cost of the cheapest repair, and the least arcs of each turn."""
    ahead = tuple(0 if state in SOUND_ENDS else _NEVER for state in range(4))
    total, moves = 0, bytearray(len(symbols))
    for at in range(len(symbols) - 1, -1, -1):
        ahead, least, moves[at] = _before(ahead, symbols[at])
        total += least
    return total + ahead[0], moves


def _least_paths(moves: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """What stands last before each turn on the least paths. ``begins`` marks first turns."""
    targets = np.array([m[0] for m in _moves], dtype=np.int32)
    path = np.empty(len(moves), dtype=np.int32)
    state = 0
    for low in range(0, len(moves), _SPAN):
        part = moves[low : low + _SPAN]
        size = len(part)
        last = np.append(begins[low + 1 : low + size], False)
        ahead = 4 * np.arange(1, size + 1, dtype=np.int32)[:, None] + targets[part]
        stop = 4 * size + 4
        ahead[last] = stop
        ahead = np.append(ahead.ravel(), [stop] * 5).astype(np.int32)
        nodes = 4 * np.flatnonzero(begins[low : low + size])
        if not begins[low]:
            nodes = np.append(nodes, state)
        reached = nodes
        while True:
            new = ahead[nodes]
            new = new[new < stop]
            if not len(new):
                break
            nodes = np.append(nodes, new)
            ahead = ahead[ahead]
        inside = nodes[nodes < 4 * size]
        path[low + inside // 4] = inside % 4
        beyond = nodes[nodes >= 4 * size]
        state = int(beyond[0] % 4) if len(beyond) else 0
    return path


def cheapest_edits(conversations: list[bytes]) -> tuple[list[int], list[str]]:
    """Cost and edits, one letter for each turn, of the repair of each conversation."""
    found = [_least_costs(symbols) for symbols in conversations]
    moves = np.frombuffer(b"".join([m for _, m in found]), np.uint8)
    begins = np.zeros(len(moves), dtype=bool)
    sizes = np.array([len(symbols) for symbols in conversations])
    starts = np.cumsum(sizes) - sizes
    begins[starts[sizes > 0]] = True
    letters = np.array([[ord(c) for c in m[1]] for m in _moves] or [[0] * 4], dtype=np.uint8)
    edits = letters[moves, _least_paths(moves, begins)].tobytes().decode()
    return [cost for cost, _ in found], [
        edits[at : at + n] for at, n in zip(starts.tolist(), sizes.tolist(), strict=True)
    ]


def _ordered_turns(turns: DataFrame) -> DataFrame:
    """The turns with ``place``, which numbers them in order; NULL role or text is one blank."""
    rows = turns.select(
        "conv_id",
        F.col("turn").cast("bigint").alias("turn"),
        *(F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")),
    )
    order = ["conv_id", "turn", "role", "text"]
    ranged = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    return staged(ranged.withColumn("place", F.monotonically_increasing_id()), "ordered-turns")


def _symbols(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``place`` and ``symbol``: what each turn is to the search."""
    rest = F.rtrim("text", F.lit(BLANKS))
    facts = turns.select(
        "conv_id",
        "place",
        "role",
        F.xxhash64("text").alias("mark"),
        F.unhex(F.sha2("text", 256)).alias("digest"),
        (rest == "").alias("blank"),
        F.right(rest, F.lit(1)).isin(".", "!", "?").alias("ended"),
    )
    first = facts.groupBy("conv_id", "role", "mark", "digest").agg(F.min("place").alias("place"))
    fault = (
        F.when(F.col("blank"), FAULTS.index("blank"))
        .when(F.col("first").isNull(), FAULTS.index("duplicate"))
        .when(~F.col("ended"), FAULTS.index("truncated"))
        .otherwise(FAULTS.index("none"))
    )
    initial = F.coalesce(
        *(F.when(F.left("role", F.lit(1)) == c, i) for i, c in enumerate(INITIALS[:3])), F.lit(3)
    )
    return facts.join(first.select("place", F.lit(1).alias("first")), "place", "left").select(
        "conv_id", "place", (4 * fault + initial).cast("int").alias("symbol")
    )


def _by_conversation(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, list, list]]:
    """Whole conversations from sorted rows, as many at a time as end in a batch: their ids, and
    the places and symbols of each."""
    done: list[tuple] = []
    kind, current = None, None
    for batch in batches:
        ids = batch.column("conv_id")
        kind, at = ids.type, 0
        places, symbols = (batch.column(c).to_numpy() for c in ("place", "symbol"))
        runs = compute.run_end_encode(ids)
        for conv, end in zip(runs.values.to_pylist(), runs.run_ends.to_pylist(), strict=True):
            if current is None or current[0] != conv:
                done += [current] if current else []
                current = (conv, [], [])
            current[1].append(places[at:end])
            current[2].append(symbols[at:end].astype(np.uint8))
            at = end
        if done:
            yield _whole(done, kind)
            done = []
    if current:
        yield _whole([current], kind)


def _whole(found: list[tuple], kind: pa.DataType) -> tuple[pa.Array, list, list]:
    ids, places, symbols = zip(*found, strict=True)
    joined = [[np.concatenate(parts) for parts in column] for column in (places, symbols)]
    return pa.array(ids, kind), joined[0], [s.tobytes() for s in joined[1]]


def _illegal_pairs(symbols: bytes) -> int:
    initials = np.frombuffer(symbols, np.uint8) % 4
    sound = np.zeros((4, 4), dtype=bool)
    for a, b in SOUND_PAIRS:
        sound[INITIALS.index(a), INITIALS.index(b)] = True
    return int(np.count_nonzero(~sound[initials[:-1], initials[1:]]))


def _plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for ids, places, symbols in _by_conversation(batches):
        costs, edits = cheapest_edits(symbols)
        faults = [np.bincount(np.frombuffer(s, np.uint8) // 4, minlength=4) for s in symbols]
        steps = pa.StructArray.from_arrays(
            [pa.array(np.concatenate(places)), pa.array(list("".join(edits)), pa.string())],
            ["place", "edit"],
        )
        edges = np.concatenate([[0], np.cumsum([len(s) for s in symbols])]).astype(np.int32)
        audits = [e.replace("U", "R").replace("A", "R") for e in edits]
        counts = [
            pa.array([int(f[FAULTS.index(k)]) for f in faults], pa.int64())
            for k in ("blank", "duplicate", "truncated")
        ]
        yield pa.RecordBatch.from_arrays(
            [
                ids,
                *counts,
                pa.array([_illegal_pairs(s) for s in symbols], pa.int64()),
                pa.array(costs, pa.int64()),
                pa.array(audits, pa.string()),
                pa.ListArray.from_arrays(edges, steps),
            ],
            ["conv_id", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "edits"],
        )


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The digest of each conversation's lines, from sorted rows."""
    digest, current = None, None
    for batch in batches:
        ids, found = [], []
        rows = zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text")), strict=True)
        for conv, role, text in rows:
            if digest is None or conv != current:
                if digest is not None:
                    ids.append(current)
                    found.append(digest.hexdigest())
                digest, current = sha256(), conv
            else:
                digest.update(b"\n")
            digest.update(f"{role}:{text}".encode())
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids, batch.schema.field("conv_id").type), pa.array(found, pa.string())],
            ["conv_id", "sha256"],
        )
    if digest is not None:
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([current], batch.schema.field("conv_id").type),
                pa.array([digest.hexdigest()]),
            ],
            ["conv_id", "sha256"],
        )


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What is wrong with each conversation, and the repaired turns.

    The report has one row for each ``conv_id`` of ``turns``: ``gaps`` (missing turn numbers),
    ``blank``, ``duplicate`` and ``truncated`` turns (each turn counts for its first fault),
    ``illegal`` neighbours, ``cost`` and ``audit`` (K, D or R for each turn in order). The turns
    have ``conv_id``, ``place``, ``turn``, ``role`` and ``text``; ``place`` orders them. A turn
    without a number comes first and leaves no gap; rows that are equal repeat each other.
    """
    ship_library(turns.sparkSession)
    ordered = _ordered_turns(turns)
    kind = ordered.schema["conv_id"].dataType.simpleString()
    plans = staged(
        _symbols(ordered)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "place")
        .mapInArrow(
            _plan,
            f"conv_id {kind}, {REPORT_COLUMNS}, edits array<struct<place: bigint, edit: string>>",
        ),
        "repair-plans",
    )
    missing = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    numbers = ordered.groupBy("conv_id").agg(F.coalesce(missing, F.lit(0)).alias("gaps"))
    same = plans["conv_id"].eqNullSafe(numbers["conv_id"])
    report = plans.join(numbers, same).select(
        plans["conv_id"], "gaps", *(c.split()[0] for c in REPORT_COLUMNS.split(", "))
    )
    edits = plans.select(F.inline("edits")).where("edit <> 'D'")
    role = (
        F.when(F.col("edit") == "U", "user")
        .when(F.col("edit") == "A", "assistant")
        .otherwise(F.col("role"))
    )
    repaired = ordered.join(edits, "place").select(
        "conv_id", "place", "turn", role.alias("role"), "text"
    )
    return report, repaired


def conversation_digests(turns: DataFrame) -> DataFrame:
    """``conv_id`` and ``sha256`` of the conversation's lines ``role:text`` in order of ``place``."""
    ship_library(turns.sparkSession)
    kind = turns.schema["conv_id"].dataType.simpleString()
    return (
        turns.select("conv_id", "place", "role", "text")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "place")
        .mapInArrow(_digests, f"conv_id {kind}, sha256 string")
    )
