"""Repair the turn structure of conversations with the cheapest edits.

A conversation is well formed when its roles read system (optional), then user
and assistant in turn, ending with the assistant; an empty one is too.
"""

from __future__ import annotations

import hashlib
import itertools
import tempfile
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 3, 4, 3, 3
# Where a conversation stands: nothing yet, after system, after user, after assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
INSERTED = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLE = {USER: "user", ASSISTANT: "assistant"}
# Inserts that end a conversation well.
ENDING = {START: "", SYSTEM: "II", USER: "I", ASSISTANT: ""}
WHITE = " \t\n\x0b\x0c\r"
# Back pointers beyond this many bytes go to the task's own temporary file.
MEMORY = 1 << 20

REPAIRS = (
    "conv_id string, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
    "audit string, repaired_sha256 string"
)


def _steps() -> dict[tuple[str, bool, bool], list[tuple]]:
    """For each kind of row, the ways from one state to another: ``from, to, cost, edits``.

    The edits are some inserts and one edit of the row itself. Of several ways
    between two states the cheapest stays, and of those the least as a string.
    """
    out = {}
    for initial, gone, cut in itertools.product("sua?", (False, True), (False, True)):
        best = {}
        for start in range(4):
            state = start
            for inserts in range(4):
                ways = [(state, DELETE, "D")]
                if not gone:
                    ways += [(NEXT.get((state, initial)), KEEP + TRUNCATED * cut, "K"), (INSERTED[state], REROLE + TRUNCATED * cut, "R")]
                for end, cost, edit in ways:
                    if end is not None:
                        way = (cost + INSERT * inserts, "I" * inserts + edit)
                        best[start, end] = min(best.get((start, end), way), way)
                state = INSERTED[state]
        out[initial, gone, cut] = [(a, b, cost, edits) for (a, b), (cost, edits) in best.items()]
    return out


STEPS = _steps()
CODES = sorted({edits for steps in STEPS.values() for *_, edits in steps})
CODE = {edits: k for k, edits in enumerate(CODES)}


class _Repair:
    """The search for the cheapest edits of one conversation, row by row.

    For each state there is one best way so far: its cost, its place among the
    ways in string order, and a running digest of the repaired rows. Where each
    way came from takes one byte for a row and state.
    """

    def __init__(self, conv_id: str | None) -> None:
        self.conv_id = conv_id
        self.counts = dict.fromkeys(("gaps", "blank", "duplicate", "truncated", "illegal"), 0)
        self.last = None
        self.ways = {START: (0, 0, hashlib.sha256(), False)}
        self.back = tempfile.SpooledTemporaryFile(max_size=MEMORY)

    @staticmethod
    def _written(digest, begun: bool, state: int, edits: str, role: str, text: str):
        """The digest after ``edits``, which start from ``state``."""
        if edits == "D":
            return digest, begun
        digest = digest.copy()
        for edit in edits:
            if edit == "D":
                continue
            if edit != "K":
                state = INSERTED[state]
            line = f"{role if edit == 'K' else ROLE[state]}:{'' if edit == 'I' else text}"
            digest.update(("\n" * begun + line).encode("utf-8", "surrogatepass"))
            begun = True
        return digest, begun

    def add(self, role: str, text: str, missing: int, repeated: bool) -> None:
        end = text.rstrip(WHITE)[-1:]
        fault = "blank" if not end else "duplicate" if repeated else "truncated" if end not in ".!?" else None
        if fault:
            self.counts[fault] += 1
        self.counts["gaps"] += missing
        initial = role[:1]
        if self.last is not None and self.last + initial not in ("su", "ua", "au"):
            self.counts["illegal"] += 1
        self.last = initial
        best = {}
        steps = STEPS[initial if initial and initial in "sua" else "?", fault in ("blank", "duplicate"), fault == "truncated"]
        for start, to, cost, edits in steps:
            if start in self.ways:
                way = (self.ways[start][0] + cost, self.ways[start][1], edits, start)
                if to not in best or way < best[to]:
                    best[to] = way
        # All ways hold the same number of rows, and no row's edits begin another's: this is string order.
        order = sorted(best, key=lambda to: best[to][1:3])
        ways, back = {}, bytearray(4)
        for to, (cost, _, edits, start) in best.items():
            ways[to] = (cost, order.index(to), *self._written(*self.ways[start][2:], start, edits, role, text))
            back[to] = 4 * CODE[edits] + start
        self.ways = ways
        self.back.write(back)

    def result(self) -> tuple:
        cost, _, state = min((way[0] + INSERT * len(ENDING[s]), way[1], s) for s, way in self.ways.items())
        digest, _ = self._written(*self.ways[state][2:], state, ENDING[state], "", "")
        edits, at = [ENDING[state]], self.back.tell()
        while at:
            size = min(at, MEMORY)
            at -= size
            self.back.seek(at)
            block = self.back.read(size)
            for k in range(size - 4, -1, -4):
                code, state = divmod(block[k + state], 4)
                edits.append(CODES[code])
        self.back.close()
        return (self.conv_id, *self.counts.values(), cost, "".join(reversed(edits)), digest.hexdigest())


def _repaired(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row per conversation; a conversation may go on in the next batch."""
    names = [c.split()[0] for c in REPAIRS.split(", ")]
    now = None
    for batch in batches:
        done = []
        for conv_id, role, text, missing, repeated in batch.itertuples(index=False, name=None):
            if now is None or conv_id != now.conv_id:
                if now:
                    done.append(now.result())
                now = _Repair(conv_id)
            now.add(role, text, missing, repeated)
        if done:
            yield pd.DataFrame(done, columns=names)
    if now:
        yield pd.DataFrame([now.result()], columns=names)


def _ordered() -> Window:
    """The rows of a conversation: by turn, NULL first; rows of one turn by role and text."""
    return Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")


def _plain(turns: DataFrame) -> DataFrame:
    spaced = [F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")]
    return turns.select("conv_id", "turn", *spaced)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The faults of each conversation and its cheapest repair.

    ``turns`` has ``conv_id, turn, role, text``. A row has at most one fault:
    blank, a duplicate (the same role and text came earlier), or truncated (it
    doesn't end with ``.``, ``!`` or ``?``). Edits are Keep (free), Rerole to
    user or assistant (3), Delete (4; blank rows and duplicates must go) and
    Insert an empty user or assistant row (3); a truncated row that stays costs
    3. ``audit`` spells the cheapest edits in order, the least string if several
    cost the same, and ``repaired_sha256`` is the digest of the repaired
    ``role:text`` lines. ``gaps`` counts missing turn numbers and ``illegal``
    neighbours whose roles can't follow each other.

    Conversations are dealt over the partitions and each is read once, in order
    and in batches, so a long one needs no more memory than a short one. A NULL
    role or text is one space, a NULL turn comes first, and rows with a NULL
    ``conv_id`` are one conversation. An empty table gives no rows.
    """
    rows = _plain(turns).repartition("conv_id")
    copies = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn")))
    before = F.lag("turn").over(_ordered())
    rows = rows.select(
        "turn",
        F.col("conv_id").cast("string").alias("conv_id"),
        "role",
        "text",
        F.greatest(F.coalesce(F.col("turn") - before - 1, F.lit(0)), F.lit(0)).cast("long").alias("missing"),
        (copies > 1).alias("repeated"),
    )
    rows = rows.sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text", "repeated").drop("turn")
    found = rows.mapInPandas(_repaired, REPAIRS)
    return found.withColumn("conv_id", F.col("conv_id").cast(turns.schema["conv_id"].dataType))


def repaired_turns(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """The repaired conversations themselves: ``conv_id, line, role, text``, lines from 1.

    ``repairs`` comes from ``repair_conversations`` over the same ``turns``.
    """
    by_edit = Window.partitionBy("conv_id").orderBy("at")
    edits = repairs.select("conv_id", F.posexplode(F.split("audit", "")).alias("at", "edit")).filter("edit <> ''")
    edits = edits.select(
        F.col("conv_id").alias("_conv"),
        "edit",
        F.count_if(F.col("edit") != "I").over(by_edit).alias("_row"),
        F.count_if(F.col("edit") != "D").over(by_edit).alias("line"),
    ).filter("edit <> 'D'")
    rows = _plain(turns).select("conv_id", "role", "text", F.row_number().over(_ordered()).alias("row"))
    same = F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("row") == F.col("_row")) & (F.col("edit") != "I")
    lines = edits.join(rows, same, "left")
    opens = F.max((F.col("line") == 1) & (F.col("edit") == "K") & F.col("role").startswith("s")).over(Window.partitionBy("_conv"))
    due = F.when((F.col("line") - opens.cast("int")) % 2 == 1, F.lit("user")).otherwise(F.lit("assistant"))
    return lines.select(
        F.col("_conv").alias("conv_id"),
        "line",
        F.when(F.col("edit") == "K", F.col("role")).otherwise(due).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
