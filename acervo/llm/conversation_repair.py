"""Repair the structure of conversations at the least cost.

A sound conversation is an optional system turn and then one or more pairs of a user and
an assistant turn. Rows may be kept (K), given another role (R) or deleted (D), and empty
user or assistant turns may be inserted (I).

What a repair costs from some row on depends only on the roles and faults from there to
the end. So each conversation becomes a signature, one letter for each row, and all
signatures are laid into an automaton that shares equal endings. A node of it is an
ending; its least cost and best next edit are worked out once for each state of the
grammar, whatever number of conversations end that way. Sorted from the end, signatures
with a common ending are neighbours: a task keeps only the nodes below the latest one,
and equal conversations can still be dealt to several tasks.

Rows are read in order as a stream, so a conversation's texts never have to fit in memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from acervo.session import cut_lineage

DELETE, REROLE, INSERT, LEFT_TRUNCATED = 2, 1, 5, 5
SPACES = " \t\n\x0b\x0c\r"
#: Grammar states by the initials read so far: nothing, a system turn, a user turn last, an assistant turn last.
BEGUN, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {(BEGUN, "s"): SYSTEM, (BEGUN, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
#: The state that a user or assistant turn leads to, where only one of them may follow.
TURN = (USER, USER, ASSISTANT, USER)
ROLES = {USER: "user", ASSISTANT: "assistant"}
MARKED = "x"  #: in signatures: a row that has to go


@dataclass
class Ending:
    """A node: for each grammar state, the least cost up to the end, the best next edit and the state after it."""

    costs: list[float]
    edits: list[str]
    states: list[int]


def _before(rest: Ending, letter: str) -> Ending:
    """The node of a row in front of an ending. A capital letter is a truncated row; ties go to the first edit in ASCII."""
    kept = LEFT_TRUNCATED if letter.isupper() else 0
    options = []
    for state in range(4):
        ways = [(rest.costs[state] + DELETE, "D", state)]
        if letter != MARKED:
            ways.append((rest.costs[TURN[state]] + REROLE + kept, "R", TURN[state]))
            if (after := NEXT.get((state, letter.lower()))) is not None:
                ways.append((rest.costs[after] + kept, "K", after))
        options.append(min(ways))
    return _with_inserts(options)


def _with_inserts(options: list[tuple[float, str, int]]) -> Ending:
    """Inserted turns stay at the same ending; two in a row never pay, except before the end."""
    for _ in range(3):
        options = [min(way, (options[TURN[state]][0] + INSERT, "I", TURN[state])) for state, way in enumerate(options)]
    return Ending(*map(list, zip(*options)))


#: Nothing is left: only an empty conversation or one that ends with an assistant turn is sound.
END = _with_inserts([(0, "", BEGUN), (float("inf"), "", SYSTEM), (float("inf"), "", USER), (0, "", ASSISTANT)])


@dataclass
class SharedEndings:
    """The nodes on the way from the end to the latest signature."""

    signature: str = ""  #: last row first
    nodes: list[Ending] = field(default_factory=lambda: [END])

    def reach(self, signature: str) -> tuple[int, str]:
        """Least cost and best edits of a signature, given last row first; only nodes that the last one lacks are made."""
        shared = len(commonprefix((self.signature, signature)))
        del self.nodes[shared + 1 :]
        for letter in signature[shared:]:
            self.nodes.append(_before(self.nodes[-1], letter))
        self.signature = signature
        state, at, edits = BEGUN, len(signature), []
        while edit := self.nodes[at].edits[state]:
            edits.append(edit)
            state = self.nodes[at].states[state]
            at -= edit != "I"
        return int(self.nodes[-1].costs[BEGUN]), "".join(edits)


FAULTS = ("blank", "duplicate", "truncated")


def _rows(turns: DataFrame) -> DataFrame:
    """Each conversation's rows in one task; null roles and texts count as empty."""
    text = F.coalesce("text", F.lit(""))
    role = F.coalesce("role", F.lit(""))
    return turns.select("conv_id", "turn", role.alias("role"), F.unhex(F.md5(text)).alias("content"), text.alias("text"))


def _fault(text: Column, copy: Column) -> Column:
    """The first fault of a row."""
    ending = F.rtrim(text, F.lit(SPACES))
    whole = ending.endswith(".") | ending.endswith("!") | ending.endswith("?")
    return F.when(ending == "", "blank").when(copy, "duplicate").when(~whole, "truncated")


def _signatures(turns: DataFrame) -> DataFrame:
    """``conv_id, blank, duplicate, truncated, illegal, gaps, ending``: counts, and the signature with its last row first."""
    rows = _rows(turns).withColumn("fault", _fault(F.col("text"), F.lit(False))).drop("text").repartition("conv_id")
    earlier = F.row_number().over(Window.partitionBy("conv_id", "role", "content").orderBy(F.col("turn").asc_nulls_first())) > 1
    rows = rows.withColumn("fault", F.when(earlier & (F.coalesce("fault", F.lit("")) != "blank"), "duplicate").otherwise(F.col("fault")))
    rows = rows.sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "content", F.col("fault") == "duplicate")
    rows = rows.select("conv_id", "turn", F.substring("role", 1, 1).alias("initial"), "fault")
    names = (*FAULTS, "illegal", "gaps", "ending")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters, counts, found = None, {}, []
        key = before = first = last = kind = None

        def finish() -> None:
            gaps = last - first + 1 - counts["turns"] if counts["turns"] else 0
            found.append((key, *(counts[name] for name in (*FAULTS, "illegal")), gaps, "".join(reversed(letters))))

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            ids, *columns = zip(*rows)
            return pa.RecordBatch.from_arrays([pa.array(ids, kind), *map(pa.array, columns)], ["conv_id", *names])

        for batch in batches:
            kind = batch["conv_id"].type
            for now, turn, initial, fault in zip(*(column.to_pylist() for column in batch.columns)):
                if letters is None or now != key:
                    if letters is not None:
                        finish()
                    key, letters, counts = now, [], dict.fromkeys((*FAULTS, "illegal", "turns"), 0)
                    before = first = last = None
                counts["illegal"] += before is not None and before + initial not in ("su", "ua", "au")
                counts["turns"] += turn is not None and turn != last
                before, first, last = initial, turn if first is None else first, turn
                letter = initial if initial in ("s", "u", "a") else "o"
                if fault:
                    counts[fault] += 1
                    letter = letter.upper() if fault == "truncated" else MARKED
                letters.append(letter)
            if found:
                yield batch_of(found)
                found = []
        if letters is not None:
            finish()
            yield batch_of(found)

    numbers = (F.lit(0).cast("long").alias(name) for name in names[:-1])
    return rows.mapInArrow(read, turns.select("conv_id", *numbers, F.lit("").alias("ending")).schema)


def plan_repairs(turns: DataFrame) -> DataFrame:
    """``conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit`` for ``conv_id, turn, role, text``.

    Rows are taken by turn, null turns first. ``gaps`` counts the numbers missing between
    the first and last turn; the next three count rows by their first fault; ``illegal``
    counts neighbours whose roles don't follow each other. ``audit`` has one letter for
    each edit. Blank and duplicate rows have to go; leaving a truncated one costs extra.
    Null texts are blank, a null or unknown role fits nowhere, and rows without a
    ``conv_id`` are one conversation. An empty table gives no rows.
    """
    signatures = cut_lineage(_signatures(turns))  # written, as sorting by range reads its input twice
    ordered = signatures.repartitionByRange("ending", "conv_id").sortWithinPartitions("ending")

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        endings = SharedEndings()
        for batch in batches:
            solved = [endings.reach(ending) for ending in batch["ending"].to_pylist()]
            costs, audits = zip(*solved) if solved else ((), ())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(costs, pa.int64()), pa.array(audits, pa.string())], [*batch.schema.names[:-1], "cost", "audit"]
            )

    schema = signatures.drop("ending").withColumns({"cost": F.lit(0).cast("long"), "audit": F.lit("")}).schema
    return ordered.mapInArrow(solve, schema).select("conv_id", "gaps", *FAULTS, "illegal", "cost", "audit")


def apply_repairs(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """``conv_id, place, role, text``: the repaired conversations, each in one partition and in order.

    ``plans`` is what ``plan_repairs`` gave for the same rows. A conversation of which
    nothing is left has no rows.
    """
    rows = _rows(turns).select("conv_id", F.lit(None).cast("string").alias("audit"), "turn", "role", "content", "text")
    heads = plans.select("conv_id", "audit", *(F.lit(None).cast(kind).alias(name) for name, kind in rows.dtypes[2:]))
    ordered = heads.union(rows).repartition("conv_id").sortWithinPartitions(
        "conv_id", F.col("audit").isNull(), F.col("turn").asc_nulls_first(), "role", "content"
    )

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = kind = None
        audit, at, state, place, made = "", 0, BEGUN, 0, []

        def add(role: str, text: str) -> None:
            nonlocal state, place
            state = NEXT[state, role[0]]
            made.append((key, place, role, text))
            place += 1

        def insert() -> None:
            nonlocal at
            while audit[at : at + 1] == "I":
                add(ROLES[TURN[state]], "")
                at += 1

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            ids, places, roles, texts = zip(*rows)
            return pa.RecordBatch.from_arrays(
                [pa.array(ids, kind), pa.array(places, pa.int64()), pa.array(roles), pa.array(texts)], ["conv_id", "place", "role", "text"]
            )

        for batch in batches:
            kind = batch["conv_id"].type
            for now, edits, role, text in zip(*(batch[name].to_pylist() for name in ("conv_id", "audit", "role", "text"))):
                if edits is not None:  # the plan comes before the rows it is for
                    key, audit, at, state, place = now, edits, 0, BEGUN, 0
                else:
                    letter, at = audit[at], at + 1
                    if letter != "D":
                        add(role if letter == "K" else ROLES[TURN[state]], text)
                insert()
            if made:
                yield batch_of(made)
                made = []

    return ordered.select("conv_id", "audit", "role", "text").mapInArrow(
        edit, turns.select("conv_id", F.lit(0).cast("long").alias("place"), F.lit("").alias("role"), F.lit("").alias("text")).schema
    )


def digest_repairs(repaired: DataFrame) -> DataFrame:
    """``conv_id, repaired_sha256`` of each conversation's ``role:text`` lines, straight from ``apply_repairs``."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = kind = sha = None

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            ids, hashes = zip(*rows)
            return pa.RecordBatch.from_arrays([pa.array(ids, kind), pa.array(hashes)], ["conv_id", "repaired_sha256"])

        for batch in batches:
            kind, done = batch["conv_id"].type, []
            for now, place, role, text in zip(*(column.to_pylist() for column in batch.columns)):
                if not place:
                    if sha:
                        done.append((key, sha.hexdigest()))
                    key, sha = now, hashlib.sha256()
                sha.update(f"{chr(10) if place else ''}{role}:{text}".encode())
            if done:
                yield batch_of(done)
        if sha:
            yield batch_of([(key, sha.hexdigest())])

    return repaired.mapInArrow(digest, repaired.select("conv_id", F.lit("").alias("repaired_sha256")).schema)


def repair_report(turns: DataFrame) -> DataFrame:
    """The repair plan of each conversation, with a hash of what it leaves."""
    plans = cut_lineage(plan_repairs(turns))
    left = digest_repairs(apply_repairs(turns, plans)).withColumnRenamed("conv_id", "_conv")
    return (
        plans.join(left, plans["conv_id"].eqNullSafe(left["_conv"]), "left")
        .withColumn("repaired_sha256", F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)))
        .drop("_conv")
    )
