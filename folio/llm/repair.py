"""Repair of conversations whose turns do not alternate.

Repaired turns follow one grammar: nothing, or pairs of a user and an assistant turn, with at most one
system turn before them. Turns are aligned to the roles of this grammar by Wagner and Fischer's method.
A turn may be kept (0), given the role due (3) or deleted (4), and an empty turn inserted (3). Blank
and repeated turns must go; a turn that stays though its text is cut short costs 3 more. A shorter
sequence of roles begins every longer one, so one table holds the alignments to all lengths. Ukkonen's band
leaves out the cells that cost more than a repair already known, and of equally cheap repairs the one whose
audit (the edits' initials) comes first is taken.

Long conversations are aligned part by part, for every role the part before may have ended with.
Alignment sees one letter a turn. Texts stay in Spark and join their edits afterwards.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from hashlib import sha256
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

ROLES = {"u": "user", "a": "assistant"}
EDIT_COST = {"K": 0, "R": 3, "D": 4, "I": 3}
TRUNCATED_COST = 3
LEGAL = ("su", "ua", "au")
# Turns aligned at once; the table's size grows with the square of it.
PART = 32
GONE = "-"

INK, BLANKS = r"[^\x20\x09-\x0D]", r"[\x20\x09-\x0D]*"


def _known_cost(codes: str, last: str) -> int:
    """The cost of a simple repair that ends with an assistant turn: insert whatever is missing."""
    due, cost = ("a" if last == "u" else "u"), 0
    for code in codes:
        if code == GONE:
            cost += EDIT_COST["D"]
            continue
        role = code.lower()
        cost += TRUNCATED_COST * code.isupper() + (EDIT_COST["I"] if role in ROLES and role != due else 0 if role == due else EDIT_COST["R"])
        due = "a" if (role if role in ROLES else due) == "u" else "u"
        last = "u" if due == "a" else "a"
    return cost + EDIT_COST["I"] * (0 if last == "a" else 1 if last == "u" else 2)


@lru_cache(1 << 15)
def alignments(codes: str, last: str) -> dict[str, tuple[int, str]]:
    """The cheapest repair of some turns, as (cost, audit), for each role that they may end with.

    ``codes`` has the initial of each turn's role, in upper case where the text is cut short, or ``-``
    for a turn that must go. ``last`` is the role before them, or nothing at the start."""
    # A dearer way to any role is never best: another role is two edits away at most.
    limit = _known_cost(codes, last) + EDIT_COST["D"]
    shorter, longer = limit // EDIT_COST["D"], limit // EDIT_COST["I"]
    pairs = "ua" * (len(codes) + longer)
    found: dict[str, tuple[int, str]] = {}
    for roles in {"": (pairs, "s" + pairs), "u": (pairs[1:],)}.get(last, (pairs,)):
        row: dict[int, tuple[int, str]] = {0: (0, "")}
        for i in range(len(codes) + 1):
            code = codes[i - 1] if i else GONE
            role, cut = code.lower(), TRUNCATED_COST * code.isupper()
            cells: dict[int, tuple[int, str]] = {}
            for j in range(max(0, i - shorter), i + longer + 1):
                due, ways = roles[j - 1] if j else "", []
                if not i and not j:
                    ways.append(row[0])
                if i and j in row:
                    ways.append((row[j][0] + EDIT_COST["D"], row[j][1] + "D"))
                if code != GONE and j - 1 in row and (role == due or due in ROLES):
                    edit = "K" if role == due else "R"
                    ways.append((row[j - 1][0] + EDIT_COST[edit] + cut, row[j - 1][1] + edit))
                if j - 1 in cells and due in ROLES:
                    ways.append((cells[j - 1][0] + EDIT_COST["I"], cells[j - 1][1] + "I"))
                if ways and min(ways)[0] <= limit:
                    cells[j] = min(ways)
            row = cells
        for j, way in row.items():
            end = roles[j - 1] if j else last
            found[end] = min(found.get(end, way), way)
    return found


def repair_audit(codes: str) -> str:
    """The initials of the edits that repair a whole conversation."""
    ways, settled = {"": (0, "")}, []
    for start in range(0, len(codes), PART):
        longer: dict[str, tuple[int, str]] = {}
        for last, (cost, audit) in ways.items():
            for end, (more, edits) in alignments(codes[start : start + PART], last).items():
                way = (cost + more, audit + edits)
                longer[end] = min(longer.get(end, way), way)
        # What all ways begin with is settled.
        shared = commonprefix([audit for _, audit in longer.values()])
        settled.append(shared)
        ways = {end: (cost, audit[len(shared) :]) for end, (cost, audit) in longer.items()}
    return "".join(settled) + min(way for end, way in ways.items() if end in ("", "a"))[1]


def _edits(codes: str) -> Iterator[tuple[int | None, str, str | None]]:
    """(number of the turn, edit, new role) for each edit of a conversation."""
    n, last = 0, ""
    for edit in repair_audit(codes):
        n += edit != "I"
        if edit == "K":
            last = codes[n - 1].lower()
        elif edit != "D":
            last = "a" if last == "u" else "u"
        yield (None if edit == "I" else n), edit, ROLES[last] if edit in "RI" else None


def _align(conv_type: pa.DataType) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, str]]:
        conv, parts = None, []
        for batch in batches:
            for at, code in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if parts and at != conv:
                    yield conv, "".join(parts)
                    parts = []
                conv = at
                parts.append(code)
        if parts:
            yield conv, "".join(parts)

    def packed(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (conv_type, pa.int64(), pa.int64(), pa.string(), pa.string()))],
                                          names=["conv_id", "place", "n", "edit", "new_role"])

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        for conv, codes in conversations(batches):
            for place, edit in enumerate(_edits(codes)):
                rows.append((conv, place, *edit))
                if len(rows) == 20_000:
                    yield packed(rows)
                    rows = []
        if rows:
            yield packed(rows)

    return align


def mark_faults(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """(conv_id, n, turn, role, text, fault): the turns of each conversation, numbered from 1, with the first fault of each.

    Faults are ``blank`` (only white space), ``duplicate`` (role and text were there before) and
    ``truncated`` (the text does not end with ``.``, ``!`` or ``?``). A NULL role or text counts as one blank. Turns
    with the same number are taken by role and text, and those without a number first."""
    rows = turns.select(F.col(conv_id).alias("conv_id"), F.col(turn).alias("turn"), *[F.coalesce(F.col(c), F.lit(" ")).alias(n) for c, n in ((role, "role"), (text, "text"))])
    again = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn")) > 1
    fault = (
        F.when(~F.col("text").rlike(INK), "blank").when(F.col("again"), "duplicate")
        .when(~F.col("text").rlike(rf"[.!?]{BLANKS}\z"), "truncated")
    )
    return (
        rows.repartition("conv_id").withColumn("again", again)
        .withColumn("n", F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text")).cast("long"))
        .select("conv_id", "n", "turn", "role", "text", fault.alias("fault"))
    )


def repair_conversations(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """Every conversation with the fewest and cheapest edits that make its turns alternate.

    One row per edit: conv_id, place (the order), edit (K: keep, R: give another role, D: delete, I: insert), fault, turn,
    given_role, role and text. Without the deleted rows these are the repaired conversations. Inserted turns have an empty
    text and no turn number. Rows without a conversation id form one conversation; an empty table stays empty."""
    marked = mark_faults(turns, conv_id, turn, role, text)
    initial = F.substring("role", 1, 1)
    letter = F.when(initial.isin("s", *ROLES), initial).otherwise("x")
    code = F.when(F.col("fault").isin("blank", "duplicate"), GONE).when(F.col("fault") == "truncated", F.upper(letter)).otherwise(letter)
    conv_type = marked.schema["conv_id"].dataType
    edits = (
        marked.select("conv_id", "n", code.alias("code")).sortWithinPartitions("conv_id", "n").select("conv_id", "code")
        .mapInArrow(_align(to_arrow_type(conv_type)), f"conv_id {conv_type.simpleString()}, place long, n long, edit string, new_role string")
    )
    given = marked.withColumnRenamed("conv_id", "__conv").withColumnRenamed("n", "__n")
    return edits.join(given, F.col("conv_id").eqNullSafe(F.col("__conv")) & (F.col("n") == F.col("__n")), "left").select(
        "conv_id", "place", "edit", "fault", "turn", F.col("role").alias("given_role"), F.coalesce("new_role", "role").alias("role"),
        F.coalesce("text", F.lit("")).alias("text"))


SUMMARY = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


class _Summary:
    """What one conversation's edits add up to, taken one by one so that no conversation is held."""

    def __init__(self, conv: object):
        self.conv, self.faults, self.illegal, self.cost = conv, {"blank": 0, "duplicate": 0, "truncated": 0}, 0, 0
        self.first, self.turn, self.turns, self.role = None, None, 0, None
        self.audit, self.digest, self.empty = [], sha256(), True

    def add(self, edit: str, fault: str | None, turn: int | None, given: str | None, role: str, text: str) -> None:
        self.audit.append(edit)
        self.cost += EDIT_COST[edit] + TRUNCATED_COST * (fault == "truncated" and edit != "D")
        if fault:
            self.faults[fault] += 1
        if edit != "I":
            self.illegal += self.role is not None and self.role[:1] + given[:1] not in LEGAL
            self.role = given
            if turn is not None and turn != self.turn:
                self.first, self.turn, self.turns = (turn if self.first is None else self.first), turn, self.turns + 1
        if edit != "D":
            self.digest.update(f"{'' if self.empty else chr(10)}{role}:{text}".encode())
            self.empty = False

    def row(self) -> tuple:
        gaps = self.turn - self.first + 1 - self.turns if self.turns else 0
        return (self.conv, gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.digest.hexdigest())


def summarise_repairs(repaired: DataFrame) -> DataFrame:
    """One row per conversation of ``repair_conversations``: conv_id, gaps (missing turn numbers), blank, duplicate and truncated
    turns, illegal (neighbouring roles that may not follow each other), cost, audit and the digest of the repaired turns.

    A digest needs a conversation's turns one after the other; they stream through a task that holds one at a time."""
    conv_type = repaired.schema["conv_id"].dataType
    arrow = [to_arrow_type(conv_type), *[pa.int64()] * 6, pa.string(), pa.string()]

    def packed(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), arrow)], names=["conv_id", *[c.split()[0] for c in SUMMARY.split(", ")]])

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = None, []
        for batch in batches:
            for conv, *edit in zip(*[c.to_pylist() for c in batch.columns]):
                if held is None or held.conv != conv:
                    rows += [held.row()] if held else []
                    held = _Summary(conv)
                held.add(*edit)
            if rows:
                yield packed(rows)
                rows = []
        if held:
            yield packed([held.row()])

    return (
        repaired.repartition("conv_id").sortWithinPartitions("conv_id", "place")
        .select("conv_id", "edit", "fault", F.col("turn").cast("long"), "given_role", "role", "text")
        .mapInArrow(summarise, f"conv_id {conv_type.simpleString()}, {SUMMARY}")
    )
