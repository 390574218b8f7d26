"""Find faults in conversations and repair them with the cheapest edits.

A sound conversation is empty or alternates from user to assistant, ending with the
assistant, with at most one system message in front. Every turn is kept, given another
role or deleted, and empty turns may be put in. The ways to do so are the paths through a
lattice of nodes (turns done, last speaker); an edit is an arc with a whole-number cost.

The cheapest path is found by an auction. Every node has a price, at most the cost of any
arc from it plus the price of that arc's end. A path grows from its start along arcs that
cost just the difference of the prices. Where there is none, the price of the last node is
raised to its best offer and the path gives that node up. A long conversation is worked
from its end in stretches: the prices where a stretch ends are final when it is begun, so
the work grows with the number of turns.

All cheapest paths run along arcs whose cost is the difference of the final prices. The
audit is the first of them in the alphabet.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from .text import PART_BYTES

SPACE = " \t\n\x0b\x0c\r"
CLOSING = (".", "!", "?")

#: Last speaker: nobody yet, the system, the user, the assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
SPEAKERS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
#: Who may speak next, apart from the system at the start.
NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLES = {USER: "user", ASSISTANT: "assistant"}

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 2, 3, 2, 1

#: What is left to pay at the end: nothing if the assistant spoke last or nobody did.
AT_THE_END = [0, 2 * INSERT_COST, INSERT_COST, 0]

#: Turns that are worked on together.
STRETCH = 32

FAULTS = ["", "blank", "duplicate", "truncated"]


def arcs_of_turn(initial: str, fault: str) -> list[list[tuple[str, int, int, int]]]:
    """For each last speaker the edits (letter, turns done, next speaker, cost), by letter."""
    deleted = fault in ("blank", "duplicate")
    extra = TRUNCATED_COST if fault == "truncated" else 0
    found = []
    for last in range(4):
        arcs = [(DELETE, 1, last, DELETE_COST), (INSERT, 0, NEXT[last], INSERT_COST)]
        speaker = SPEAKERS.get(initial)
        if not deleted:
            if speaker == NEXT[last] or (last == START and speaker == SYSTEM):
                arcs.append((KEEP, 1, speaker, extra))
            arcs.append((REROLE, 1, NEXT[last], REROLE_COST + extra))
        found.append(arcs)
    return found


#: A turn's code is 4 times its fault's place in FAULTS plus that of its initial here.
INITIALS = ["s", "u", "a", ""]
ARCS = [arcs_of_turn(initial, fault) for fault in FAULTS for initial in INITIALS]


def price_stretch(codes: bytes, final: list[int]) -> list[list[int]]:
    """Prices of all nodes of a stretch, given the final prices where it ends.

    The prices of the first turn's nodes, and of all nodes on cheapest paths from there,
    are the true costs up to the end of the conversation.
    """
    least = min(final)
    prices = [[least] * 4 for _ in codes] + [final]
    for origin in range(4):
        path = [(0, origin)]
        while path[-1][0] < len(codes):
            turn, last = path[-1]
            offer, node = min((cost + prices[turn + done][speaker], (turn + done, speaker)) for _, done, speaker, cost in ARCS[codes[turn]][last])
            if prices[turn][last] < offer:
                prices[turn][last] = offer
                if len(path) > 1:
                    path.pop()
            else:
                path.append(node)
    return prices


def trace_stretch(codes: bytes, prices: list[list[int]], last: int) -> tuple[str, int]:
    """The first edits in the alphabet among the cheapest, and the last speaker after them."""

    def tight(turn: int, speaker: int) -> list[tuple[str, int, int]]:
        arcs = ARCS[codes[turn]][speaker]
        return [(edit, turn + done, after) for edit, done, after, cost in arcs if prices[turn][speaker] == cost + prices[turn + done][after]]

    # Nodes from which tight arcs lead to the end; insertions stay within a turn.
    open_nodes = {(len(codes), speaker) for speaker in range(4)}
    for turn in reversed(range(len(codes))):
        for _ in range(3):
            open_nodes |= {(turn, s) for s in range(4) if any((t, after) in open_nodes for _, t, after in tight(turn, s))}
    turn, edits = 0, []
    while turn < len(codes):
        edit, turn, last = min(arc for arc in tight(turn, last) if arc[1:] in open_nodes)
        edits.append(edit)
    return "".join(edits), last


def cheapest_edits(codes: bytes) -> tuple[int, str]:
    """Cost and letters of the cheapest edits that make a conversation sound.

    Between stretches only four prices are kept, so memory is little more than two bytes
    a turn.
    """
    starts = range(0, len(codes), STRETCH)
    finals = [AT_THE_END]
    for start in reversed(starts):
        finals.append(price_stretch(codes[start : start + STRETCH], finals[-1])[0])
    cost, last, edits = finals[-1][START], START, []
    for start, final in zip(starts, finals[-2::-1]):
        part = codes[start : start + STRETCH]
        found, last = trace_stretch(part, price_stretch(part, final), last)
        edits.append(found)
    return cost, "".join(edits) + INSERT * (AT_THE_END[last] // INSERT_COST)


class Conversation:
    """Faults and order of one conversation, told turn by turn."""

    def __init__(self, conv_id):
        self.conv_id = conv_id
        self.codes = bytearray()
        self.faults = dict.fromkeys(FAULTS, 0)
        self.illegal = self.different = 0
        self.first = self.turn = self.initial = None

    def add(self, turn: int | None, initial: str, fault: str) -> None:
        if turn is not None and turn != self.turn:
            self.first = turn if self.first is None else self.first
            self.turn, self.different = turn, self.different + 1
        if self.initial is not None and self.initial + initial not in ("su", "ua", "au"):
            self.illegal += 1
        self.initial = initial
        self.faults[fault] += 1
        self.codes.append(4 * FAULTS.index(fault) + INITIALS.index(initial if initial in SPEAKERS else ""))

    def audit(self) -> dict:
        gaps = 0 if self.first is None else self.turn - self.first + 1 - self.different
        cost, edits = cheapest_edits(bytes(self.codes))
        counts = {name: self.faults[name] for name in FAULTS if name}
        return {"conv_id": self.conv_id, "gaps": gaps, **counts, "illegal": self.illegal, "cost": cost, "audit": edits}


def marked_turns(rows: DataFrame) -> DataFrame:
    """Turns with a digest of role and text, which also orders turns of one number."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.unhex(F.sha2(F.concat_ws("\n", role, text), 256))
    turn = F.col("turn").cast("long").alias("turn")
    return rows.select("conv_id", turn, digest.alias("digest"), role.alias("role"), text.alias("text"))


def by_conversation(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, Iterator[dict]]]:
    """The rows of each conversation, read on demand, from batches sorted by ``conv_id``."""
    rows = (row for batch in batches for row in batch.to_pylist())
    return groupby(rows, key=lambda row: row["conv_id"])


def audit_conversations(rows: DataFrame) -> DataFrame:
    """Faults and cheapest repair of every conversation.

    ``rows`` has ``conv_id``, ``turn`` (whole numbers), ``role`` and ``text``; other columns
    are ignored. Returns ``conv_id``, ``gaps`` (missing turn numbers), the turns that are
    ``blank``, ``duplicate`` (role and text came before) or ``truncated`` (no end of a
    sentence), each turn counted for its first fault, ``illegal`` (neighbours that may not
    follow each other), ``cost`` and ``audit``, the edits' letters: K keeps a turn (0),
    R makes it the user's or the assistant's (2), D deletes it (3), I puts in an empty one (2).
    Blank and duplicate turns have to go; a truncated one that stays costs 1.

    Null roles and texts are empty, turns without a number come first, turns of one number
    are ordered by a digest of role and text. Rows without a ``conv_id`` are one
    conversation. An empty table gives an empty table.

    Texts stay where they are: only numbers, digests, initials and faults are sorted by
    conversation, and a task holds about two bytes for each turn of one conversation.
    """
    trimmed = F.btrim("text", F.lit(SPACE))
    fault = F.when(trimmed == "", "blank").when(~F.right(trimmed, F.lit(1)).isin(*CLOSING), "truncated").otherwise("")
    narrow = marked_turns(rows).select("conv_id", "turn", "digest", F.left("role", F.lit(1)).alias("initial"), fault.alias("fault"))
    copies = Window.partitionBy("conv_id", "digest").orderBy(F.asc_nulls_first("turn"))
    repeated = (F.row_number().over(copies) > 1) & (F.col("fault") != "blank")
    ordered = (
        narrow.repartition("conv_id")
        .withColumn("fault", F.when(repeated, "duplicate").otherwise(F.col("fault")))
        .sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "digest", F.col("fault") == "duplicate")
        .select("conv_id", "turn", "initial", "fault")
    )
    id_type = ordered.schema["conv_id"].dataType
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    schema = pa.schema([("conv_id", to_arrow_type(id_type)), *[(c, pa.int64()) for c in counts], ("audit", pa.string())])

    def audited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = []
        for conv_id, turns in by_conversation(batches):
            conversation = Conversation(conv_id)
            for row in turns:
                conversation.add(row["turn"], row["initial"], row["fault"])
            found.append(conversation.audit())
            if len(found) == 1000:
                yield pa.RecordBatch.from_pylist(found, schema)
                found = []
        yield pa.RecordBatch.from_pylist(found, schema)

    return ordered.mapInArrow(audited, f"conv_id {id_type.simpleString()}, {', '.join(f'{c} long' for c in counts)}, audit string")


def repaired_turns(turns: Iterator[dict], audit: str) -> Iterator[tuple[int | None, str, str]]:
    """Carry out the edits of an audit: number, role and text of every turn that results."""
    last = START
    for edit in audit:
        row = None if edit == INSERT else next(turns)
        if edit == DELETE:
            continue
        last = SPEAKERS[row["role"][:1]] if edit == KEEP else NEXT[last]
        if edit == INSERT:
            yield None, ROLES[last], ""
        else:
            yield row["turn"], row["role"] if edit == KEEP else ROLES[last], row["text"]


def repair_conversations(rows: DataFrame, audits: DataFrame) -> DataFrame:
    """The conversations after the edits that ``audit_conversations`` chose for them.

    Returns ``conv_id``, ``place`` (from 0), ``turn`` (null for turns put in), ``role`` and
    ``text``. A conversation of which nothing is left has no row. Each conversation lies in
    one partition, in order, so that steps that work row by row can follow directly.

    Every conversation passes through its task as a stream behind its audit, so its texts
    are never gathered, however long it is.
    """
    turns = marked_turns(rows).withColumn("kind", F.lit(1))
    edits = audits.select("conv_id", F.col("audit").alias("text"), F.lit(0).alias("kind"))
    ordered = (
        turns.unionByName(edits, allowMissingColumns=True)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "kind", F.asc_nulls_first("turn"), "digest")
        .select("conv_id", "turn", "role", "text")
    )
    id_type = ordered.schema["conv_id"].dataType
    schema = pa.schema(
        [("conv_id", to_arrow_type(id_type)), ("place", pa.int64()), ("turn", pa.int64()), ("role", pa.string()), ("text", pa.string())]
    )

    def repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, size = [], 0
        for conv_id, stream in by_conversation(batches):
            audit = next(stream)["text"]
            for place, (turn, role, text) in enumerate(repaired_turns(stream, audit)):
                found.append({"conv_id": conv_id, "place": place, "turn": turn, "role": role, "text": text})
                size += len(text)
                if len(found) == 1000 or size > PART_BYTES:
                    yield pa.RecordBatch.from_pylist(found, schema)
                    found, size = [], 0
        yield pa.RecordBatch.from_pylist(found, schema)

    return ordered.mapInArrow(repaired, f"conv_id {id_type.simpleString()}, place long, turn long, role string, text string")


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each repaired conversation written as lines of ``role:text``.

    ``repaired`` has to come straight from ``repair_conversations``, which keeps
    conversations together and in order; each is hashed as it passes.
    """
    id_type = repaired.schema["conv_id"].dataType
    schema = pa.schema([("conv_id", to_arrow_type(id_type)), ("sha256", pa.string())])

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = []
        for conv_id, turns in by_conversation(batches):
            digest = sha256()
            for row in turns:
                digest.update(("\n" if row["place"] else "").encode() + f"{row['role']}:{row['text']}".encode())
            found.append({"conv_id": conv_id, "sha256": digest.hexdigest()})
        yield pa.RecordBatch.from_pylist(found, schema)

    return repaired.mapInArrow(hashed, f"conv_id {id_type.simpleString()}, sha256 string")
