"""Repair of damaged conversations by the cheapest edits, found with block tables.

A repaired conversation is empty, or alternates user and assistant turns, each user turn answered,
behind at most one system turn. The cheapest edits are a walk through four states. Seen from the
end, what remains to be paid in each state forms a cost vector; less its minimum it takes few
distinct values, so they are numbered and the step over every possible block of rows is worked out
once. A conversation is then read block by block from its end by lookup, and each block is opened
again only to trace its edits from the front.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SPACE = " \t\n\v\f\r"
#: Costs of the edits, and what an unfinished text adds while its row stays.
DELETE, INSERT, KEEP, REROLE, UNFINISHED = 2, 5, 0, 1, 5
#: Kinds of row: none (filler), to be deleted, then system, user, assistant and other roles, whole and unfinished.
KINDS = "-dsuaxSUAX"
BLOCK = 4
#: States: nothing yet, after the system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = {START: "u", SYSTEM: "u", USER: "a", ASSISTANT: "u"}
REACHES = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
AT_END = (0, 2 * INSERT, INSERT, 0)


def moves(state: int, kind: str) -> list[tuple[str, int, int]]:
    """Edits that use up a row of this kind: letter, cost and next state, in the order of letters."""
    if kind == "-":
        return [("", 0, state)]
    found = [("D", DELETE, state)]
    if kind != "d":
        extra = UNFINISHED if kind.isupper() else 0
        role = kind.lower()
        if role == FOLLOWS[state] or (role == "s" and state == START):
            found.append(("K", KEEP + extra, REACHES[role]))
        found.append(("R", REROLE + extra, REACHES[FOLLOWS[state]]))
    return found


def cost_before(after: tuple[int, ...], kind: str) -> tuple[int, ...]:
    """Cheapest cost from each state in front of a row, given the costs behind it."""
    costs = [min(cost + after[to] for _, cost, to in moves(state, kind)) for state in range(4)]
    for _ in range(3):
        costs = [min(c, INSERT + costs[REACHES[FOLLOWS[state]]]) for state, c in enumerate(costs)]
    return tuple(costs)


@cache
def block_tables() -> tuple[list[tuple[int, ...]], np.ndarray, np.ndarray]:
    """All cost vectors that occur (each less its minimum), and the step of each over every block.

    The steps are two tables by block and vector: the vector in front of the block, and the cost
    taken out of it.
    """
    vectors, numbers, steps = [AT_END], {AT_END: 0}, []
    for vector in vectors:
        row = []
        for kind in KINDS:
            costs = cost_before(vector, kind)
            low = min(costs)
            plain = tuple(c - low for c in costs)
            if plain not in numbers:
                numbers[plain] = len(vectors)
                vectors.append(plain)
            row.append((numbers[plain], low))
        steps.append(row)
    step = np.array(steps)
    blocks = np.arange(len(KINDS) ** BLOCK)
    to = np.tile(np.arange(len(vectors)), (len(blocks), 1))
    paid = np.zeros_like(to)
    for place in range(BLOCK):
        # The last row of a block is its lowest digit and comes first when read from the end.
        kind = (blocks // len(KINDS) ** place % len(KINDS))[:, None]
        paid += step[to, kind, 1]
        to = step[to, kind, 0]
    return vectors, to, paid


@cache
def edits_of_block(block: int, behind: int, state: int) -> tuple[str, int]:
    """Edits of a block that starts in ``state``, with cost vector ``behind`` after it; and the next state.

    Of equally cheap edits the smallest letters win, place by place.
    """
    kinds = [KINDS[block // len(KINDS) ** place % len(KINDS)] for place in range(BLOCK)]
    costs = [block_tables()[0][behind]]
    for kind in kinds:
        costs.append(cost_before(costs[-1], kind))
    letters = ""
    for place in range(BLOCK - 1, -1, -1):
        before, after = costs[place + 1], costs[place]
        while True:
            cheapest = [(letter, to) for letter, cost, to in moves(state, kinds[place]) if cost + after[to] == before[state]]
            inserted = REACHES[FOLLOWS[state]]
            insert = INSERT + before[inserted] == before[state]
            if cheapest and not (insert and cheapest[0][0] > "I"):
                letters, state = letters + cheapest[0][0], cheapest[0][1]
                break
            letters, state = letters + "I", inserted
    return letters, state


def cheapest_edits(kinds: bytes) -> tuple[str, int]:
    """Edits of a whole conversation, one letter each, and their cost. ``kinds`` has a code for each row.

    D deletes a row, I inserts an empty turn, K keeps a row and R gives it the role that is due.
    """
    _, to, paid = block_tables()
    codes = np.frombuffer(kinds + b"\0" * (-len(kinds) % BLOCK), np.uint8).reshape(-1, BLOCK)
    blocks = (codes @ len(KINDS) ** np.arange(BLOCK - 1, -1, -1)).tolist()
    behind, vector, cost = [], 0, 0
    for block in reversed(blocks):
        behind.append(vector)
        cost += int(paid[block, vector])
        vector = int(to[block, vector])
    cost += block_tables()[0][vector][START]
    letters, state = [], START
    for block in blocks:
        found, state = edits_of_block(block, behind.pop(), state)
        letters.append(found)
    letters.append("I" * (AT_END[state] // INSERT))
    return "".join(letters), cost


EDITS = ("conv_id {id}, edit string, turn {turn}, fault string, role string, text string, illegal boolean, cost long")


def repair_conversations(rows: DataFrame) -> DataFrame:
    """Edit every conversation of ``rows`` (``conv_id, turn, role, text``) into a legal one, as cheaply as possible.

    Rows are taken by turn, null first, rows of one turn by role and text. A row is ``blank`` (no text),
    ``duplicate`` (role and text seen earlier in the conversation) or ``truncated`` (no final ``.``,
    ``!`` or ``?``); the first that holds counts. Blank and duplicate rows go. Returns one row for
    each edit: its letter (see ``cheapest_edits``), the turn and fault of the row it edits, the role
    and text that stand there afterwards (null for a deleted row), whether the roles of this row and the
    one before are out of order as received, and, on the first edit, the cost of all. The
    edits of a conversation lie together and in order in one partition; ``conversation_report`` relies
    on it.

    Null roles and texts count as one space, a null ``conv_id`` is a conversation of its own, other
    columns are left out, an empty table gives an empty result. A conversation passes through one
    task, sorted by Spark: first the kinds of its rows, one byte each, then its texts one at a time, so
    its length in memory is that of its edits only.
    """
    types = {f.name: f.dataType.simpleString() for f in rows.schema}
    one = rows.select("conv_id", "turn", *[F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")])
    same = Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn"))
    line = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text", "copy")
    ending = F.substring(F.rtrim("text", F.lit(SPACE)), -1, 1)
    initial = F.substring("role", 1, 1)
    fault = (F.when(ending == "", "blank").when(F.col("copy") > 1, "duplicate")
             .when(~ending.isin(".", "!", "?"), "truncated"))
    placed = (one.repartition("conv_id").withColumn("copy", F.row_number().over(same))
              .select("*", F.row_number().over(line).alias("at"), fault.alias("fault"), initial.alias("initial")))
    # Every row comes twice: its kind in the first reading of the conversation, its text in the second.
    twice = (placed.select("conv_id", "at", "turn", "fault", "initial", F.explode(F.array(
        F.struct(F.lit(0).alias("reading"), F.lit(None).cast("string").alias("role"), F.lit(None).cast("string").alias("text")),
        F.struct(F.lit(1).alias("reading"), "role", "text"))).alias("part"))
        .select("conv_id", "at", "turn", "fault", "initial", "part.*").sortWithinPartitions("conv_id", "reading", "at"))
    schema = EDITS.format(id=types["conv_id"], turn=types["turn"])
    return twice.mapInArrow(_edited, schema)


def _kind(fault: str | None, initial: str) -> int:
    if fault in ("blank", "duplicate"):
        return KINDS.index("d")
    kind = initial if initial in ("s", "u", "a") else "x"
    return KINDS.index(kind.upper() if fault == "truncated" else kind)


def _rows(batches: Iterator[pa.RecordBatch], names: list[str], size: int = 1024) -> Iterator[tuple]:
    for batch in batches:
        for i in range(0, batch.num_rows, size):
            yield from zip(*[batch.slice(i, size)[n].to_pylist() for n in names], strict=True)


def _batches(rows: Iterator[tuple], names: list[str], types: list[pa.DataType], most: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """Record batches of at most 1024 rows, or fewer once their texts reach ``most`` characters."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += sum(len(v) for v in row if isinstance(v, str))
        if len(held) == 1024 or size > most:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types, strict=True)], names)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types, strict=True)], names)


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    first = next(batches, None)
    if first is None:
        return
    kinds_of = {n: first.schema.field(n).type for n in ("conv_id", "turn")}
    text = pa.string()

    def edits() -> Iterator[tuple]:
        names = ["conv_id", "reading", "turn", "fault", "initial", "role", "text"]

        def everything():
            yield first
            yield from batches
        for conv, rows in groupby(_rows(everything(), names), key=lambda row: row[0]):
            kinds, letters, state, before = bytearray(), None, START, None
            for _, reading, turn, fault, initial, role, said in rows:
                if not reading:
                    kinds.append(_kind(fault, initial))
                    continue
                if letters is None:
                    found, cost = cheapest_edits(bytes(kinds))
                    letters = iter(found)
                illegal = before is not None and before + initial not in ("su", "ua", "au")
                before = initial
                for letter in letters:
                    due = FOLLOWS[state]
                    named = "user" if due == "u" else "assistant"
                    if letter == "I":
                        yield conv, "I", None, None, named, "", False, cost
                    elif letter == "D":
                        yield conv, "D", turn, fault, None, None, illegal, cost
                    else:
                        due = initial if letter == "K" else due
                        yield conv, letter, turn, fault, role if letter == "K" else named, said, illegal, cost
                    state = state if letter == "D" else REACHES[due]
                    cost = None
                    if letter != "I":
                        break
            for _ in letters:
                yield conv, "I", None, None, "user" if FOLLOWS[state] == "u" else "assistant", "", False, None
                state = REACHES[FOLLOWS[state]]

    yield from _batches(edits(), ["conv_id", "edit", "turn", "fault", "role", "text", "illegal", "cost"],
                        [kinds_of["conv_id"], text, kinds_of["turn"], text, text, text, pa.bool_(), pa.int64()])


def conversation_report(edits: DataFrame) -> DataFrame:
    """Faults, edits and digest of each conversation, straight from the result of ``repair_conversations``.

    ``gaps`` counts turn numbers missing between the first and the last. ``audit`` has the letters of all edits; ``repaired_sha256``
    is taken over the repaired ``role:text`` lines.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return

        def everything():
            yield first
            yield from batches

        def reports() -> Iterator[tuple]:
            names = ["conv_id", "edit", "turn", "fault", "role", "text", "illegal", "cost"]
            for conv, rows in groupby(_rows(everything(), names), key=lambda row: row[0]):
                digest, lines, audit, total = hashlib.sha256(), 0, bytearray(), 0
                count = dict.fromkeys(("blank", "duplicate", "truncated", "illegal"), 0)
                low = last = None
                turns = 0
                for _, edit, turn, fault, role, text, illegal, cost in rows:
                    audit += edit.encode()
                    total += cost or 0
                    count["illegal"] += illegal
                    if fault:
                        count[fault] += 1
                    if turn is not None and turn != last:
                        low, last, turns = turn if low is None else low, turn, turns + 1
                    if edit != "D":
                        digest.update(("\n" if lines else "").encode() + f"{role}:{text}".encode())
                        lines += 1
                yield (conv, last - low + 1 - turns if turns else 0, *count.values(), total, audit.decode(), digest.hexdigest())

        yield from _batches(reports(), ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"],
                            [first.schema.field("conv_id").type, *[pa.int64()] * 6, pa.string(), pa.string()])

    kind = edits.schema["conv_id"].dataType.simpleString()
    return edits.mapInArrow(run, f"conv_id {kind}, gaps long, blank long, duplicate long, truncated long, illegal long, "
                                 "cost long, audit string, repaired_sha256 string")
