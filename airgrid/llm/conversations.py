"""Repair the structure of conversations at least cost: an optional system turn, then user and assistant in turns.

Every row of a conversation is kept, given another role or deleted, and empty
turns may be inserted.  Depth-first branch and bound finds the cheapest edits:
an explicit stack holds the open choices, lower bounds on what the rest of the
conversation costs tell which of them can still win, and a table of the states
reached so far drops edits that lead to a known state at no lower cost.

Spark sends one short code per row to that search, never the texts.  A second
pass streams the texts in order and applies the edits, so that a conversation
of any length needs little memory.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DELETE, INSERT, KEEP, REROLE = "DIKR"  # in the order in which equally cheap edits are preferred
DELETE_COST, INSERT_COST, REROLE_COST, TRUNCATED_COST = 2, 5, 1, 5
START, SYSTEM, USER, ASSISTANT = range(4)  # what was written last
NEXT = (USER, USER, ASSISTANT, USER)  # what may follow it, apart from a system turn at the start
ROLES = {USER: "user", ASSISTANT: "assistant"}
UNFINISHED = INSERT_COST * 100  # more than any ending costs
TURNS_PER_GROUP = 1_024
FAULTS = ["blank", "duplicate", "truncated"]


def written(role: str, last: int) -> int | None:
    """The state after keeping a row whose role starts with ``role``; None where it may not stand."""
    if role == "s" and last == START:
        return SYSTEM
    return NEXT[last] if role == "ua"[NEXT[last] - USER] else None


def choices(role: str, fault: str, last: int) -> list[tuple[int, str, int]]:
    """What can be done with a row after ``last``: cost, edit and the state it leads to."""
    found = [(DELETE_COST, DELETE, last)]
    if fault not in "bd":
        extra = TRUNCATED_COST if fault == "t" else 0
        if (kept := written(role, last)) is not None:
            found.append((extra, KEEP, kept))
        found.append((REROLE_COST + extra, REROLE, NEXT[last]))
    return found


def least_costs(codes: str) -> array:
    """Per row and state, the least cost of all that follows: a bound for every open choice."""
    n = len(codes) // 2
    bounds = array("q", [0]) * (4 * (n + 1))
    after = [0, UNFINISHED, UNFINISHED, 0]
    for row in range(n, -1, -1):
        if row < n:
            role, fault = codes[2 * row], codes[2 * row + 1]
            after = [min(cost + after[to] for cost, _, to in choices(role, fault, last)) for last in range(4)]
        for _ in range(3):  # empty turns may come before the row
            after = [min(after[last], INSERT_COST + after[NEXT[last]]) for last in range(4)]
        bounds[4 * row : 4 * row + 4] = array("q", after)
    return bounds


def cheapest_edits(codes: str) -> tuple[int, str]:
    """The least cost of a repair and its edits; of equally cheap ones the first in alphabetical order.

    ``codes`` has two characters per row: the first letter of its role, and its
    fault (b blank, d duplicate, t truncated, k none).
    """
    n = len(codes) // 2
    bounds = least_costs(codes)
    best, best_edits = DELETE_COST * n + 1, ""
    reached = array("q", [best]) * (4 * (n + 1))
    edits: list[str] = []
    open_choices = [(0, "", 0, START, 0)]  # edits before it, edit, row, state, cost so far
    while open_choices:
        depth, edit, row, last, cost = open_choices.pop()
        if cost + bounds[4 * row + last] >= best or cost >= reached[4 * row + last]:
            continue
        reached[4 * row + last] = cost
        del edits[depth:]
        edits.append(edit)
        if row == n and last in (START, ASSISTANT):
            best, best_edits = cost, "".join(edits)
            continue
        found = [(INSERT_COST, INSERT, NEXT[last], row)]
        if row < n:
            found += [(*choice, row + 1) for choice in choices(codes[2 * row], codes[2 * row + 1], last)]
        promising = [(cost + more + bounds[4 * at + to], letter, at, to, cost + more) for more, letter, to, at in found]
        for _, letter, at, to, total in sorted(promising, reverse=True):  # the last one is tried first
            open_choices.append((len(edits), letter, at, to, total))
    return best, best_edits


def _lines(turns: DataFrame) -> DataFrame:
    """The rows of ``turns`` with one space for a missing role or text, and what orders equal turns."""
    text, role = (F.coalesce(F.col(c).cast("string"), F.lit(" ")) for c in ("text", "role"))
    return turns.select("conv_id", "turn", role.alias("role"), text.alias("text"))


def _fault(text: Column) -> Column:
    last = F.regexp_extract(text, r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    return F.when(last == "", "b").when(last.isin(".", "!", "?"), "k").otherwise("t")


def find_edits(turns: DataFrame) -> DataFrame:
    """Per conversation of ``turns`` (conv_id, turn, role, text): its faults, and the cheapest edits that repair it.

    Rows count in the order of turn (NULL first), role and text.  Each has at
    most one fault: blank, a duplicate of an earlier row, or truncated (not
    ending in ``.``, ``!`` or ``?``).  ``gaps`` counts missing turn numbers and
    ``illegal`` neighbours whose roles may not follow each other.  A NULL role
    or text stands for one space; rows without conv_id form one conversation.
    """
    lines = _lines(turns)
    same = ["conv_id", "role", "_digest"]
    narrow = lines.select(
        "conv_id", "turn", "role", F.md5("text").alias("_digest"), F.substring("text", 1, 64).alias("_start"), _fault(F.col("text")).alias("_fault")
    )
    unique = narrow.groupBy(*same, "turn").agg(F.first("_start").alias("_start"), F.first("_fault").alias("_fault"), F.count("*").alias("_rows"))
    earliest = unique.groupBy(*same).agg(F.min(F.struct("turn")).alias("_earliest"))
    both = unique.alias("a").join(
        earliest.alias("b"), [F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in same]
    ).select("a.*", "b._earliest")
    again = ~F.struct("turn").eqNullSafe(F.col("_earliest"))
    initial = F.rpad(F.substring("role", 1, 1), 1, " ")
    repeated = F.when(F.col("_fault") == "b", "b").otherwise("d")
    code = F.concat(
        initial, F.when(again, repeated).otherwise(F.col("_fault")),
        F.expr("repeat(concat(rpad(substring(role, 1, 1), 1, ' '), if(_fault = 'b', 'b', 'd')), cast(_rows - 1 as int))"),
    )
    # Long conversations are put in order by groups of turns, then joined from these.
    groups = both.withColumn("_code", code).groupBy("conv_id", F.floor(F.col("turn") / TURNS_PER_GROUP).alias("_group")).agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("turn", "role", "_start", "_digest", "_code"))), lambda r: r["_code"]), "").alias("_codes"),
        F.min("turn").alias("_low"), F.max("turn").alias("_high"), F.count_distinct("turn").alias("_turns"),
    )
    whole = groups.groupBy("conv_id").agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("_group", "_codes"))), lambda g: g["_codes"]), "").alias("_codes"),
        F.coalesce(F.max("_high") - F.min("_low") + 1 - F.sum("_turns"), F.lit(0)).alias("gaps"),
    )

    @F.pandas_udf("blank long, duplicate long, truncated long, illegal long, cost long, audit string")
    def search(codes: pd.Series) -> pd.DataFrame:
        rows = []
        for code in codes:
            roles, faults = code[::2], code[1::2]
            illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
            rows.append((*(faults.count(f[0]) for f in FAULTS), illegal, *cheapest_edits(code)))
        return pd.DataFrame(rows, columns=[*FAULTS, "illegal", "cost", "audit"])

    return whole.withColumn("_found", search("_codes")).select("conv_id", "gaps", "_found.*")


def apply_edits(turns: DataFrame, edits: DataFrame) -> DataFrame:
    """The repaired rows of ``turns`` under ``edits`` (conv_id, audit): conv_id, position, role, text, edit.

    A conversation's rows lie in one partition, one after the other in their order.
    """
    id_type = turns.schema["conv_id"].dataType.simpleString()
    rows = _lines(turns).unionByName(edits.select("conv_id", "audit"), allowMissingColumns=True)
    ordered = rows.repartition("conv_id").sortWithinPartitions(
        "conv_id", F.col("audit").isNull(), "turn", "role", F.substring("text", 1, 64), F.md5("text")
    )

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        audit, at, position, last = "", 0, 0, START
        for batch in batches:
            out: list[tuple] = []

            def write(conv, role: str, text: str, edit: str) -> None:
                nonlocal position
                position += 1
                out.append((conv, position, role, text, edit))

            def insert(conv) -> None:
                nonlocal at, last
                while at < len(audit) and audit[at] == INSERT:
                    at, last = at + 1, NEXT[last]
                    write(conv, ROLES[last], "", INSERT)

            columns = (batch.column(i).to_pylist() for i in (0, 2, 3, 4))
            for conv, role, text, edits_of_next in zip(*columns):
                if edits_of_next is not None:
                    audit, at, position, last = edits_of_next, 0, 0, START
                else:
                    edit, at = audit[at], at + 1
                    if edit == KEEP:
                        last = written(role[:1], last)
                        write(conv, role, text, edit)
                    elif edit == REROLE:
                        last = NEXT[last]
                        write(conv, ROLES[last], text, edit)
                insert(conv)
            names = ["conv_id", "position", "role", "text", "edit"]
            types = [batch.schema.field(0).type, pa.int64(), pa.string(), pa.string(), pa.string()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out) if out else [[]] * 5, types)], names)

    return ordered.select("conv_id", "turn", "role", "text", "audit").mapInArrow(
        task, f"conv_id {id_type}, position long, role string, text string, edit string"
    )


def digest_lines(repaired: DataFrame) -> DataFrame:
    """Per conversation, the SHA-256 of its ``role:text`` lines, from rows as ``apply_edits`` leaves them."""
    id_type = repaired.schema["conv_id"].dataType.simpleString()

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest, id_field = None, None, None
        for batch in batches:
            id_field, done = batch.schema.field(0).type, []
            for conv, position, role, text in zip(*(batch.column(i).to_pylist() for i in range(4))):
                if position == 1:
                    if digest is not None:
                        done.append((current, digest.hexdigest()))
                    current, digest = conv, hashlib.sha256()
                else:
                    digest.update(b"\n")
                digest.update(f"{role}:{text}".encode())
            ids, sums = zip(*done) if done else ([], [])
            yield pa.RecordBatch.from_arrays([pa.array(ids, id_field), pa.array(sums, pa.string())], ["conv_id", "sha256"])
        if digest is not None:
            yield pa.RecordBatch.from_arrays([pa.array([current], id_field), pa.array([digest.hexdigest()])], ["conv_id", "sha256"])

    return repaired.select("conv_id", "position", "role", "text").mapInArrow(task, f"conv_id {id_type}, sha256 string")


def report_repairs(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, edits and the digest of the repaired text of all ``conversations`` (conv_id), also of those without rows."""
    edits = find_edits(turns)
    digests = digest_lines(apply_edits(turns, edits))
    found = conversations.select("conv_id").distinct()
    for part in (edits, digests):
        part = part.withColumnRenamed("conv_id", "_id")
        found = found.join(part, F.col("conv_id").eqNullSafe(F.col("_id")), "left").drop("_id")
    counts = ["gaps", *FAULTS, "illegal", "cost"]
    return found.select(
        "conv_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts], F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256"),
    )
