"""Finding and repairing structural faults in chat conversations.

A well-formed conversation may open with a system turn and then alternates
between user and assistant, who has the last word. Each turn can be kept, given
the other role or deleted, and empty turns can be inserted; the cheapest edits
that make a conversation well-formed are its audit.

The search keeps, for each role a repaired conversation may have reached, the
cheapest edits so far. Their sequences share beginnings: each is a node that
adds a letter to an earlier node. Nodes also point at far ancestors and hold a
rolling hash of their sequence, so that of two equally cheap sequences the
first in the alphabet is found by a search for their longest common beginning,
not by comparing them letter by letter.
"""

from __future__ import annotations

import functools
import hashlib
from array import array
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window, functions as F

from marketlens.session import cut_lineage, new_work_dir

#: Costs of edits. A turn that stays though its text breaks off costs extra.
DELETE, REROLE, INSERT, BROKEN_OFF = 4, 3, 3, 3
#: No unfinished repair can catch up with one that is this much cheaper: deleting
#: a system turn and inserting an answer leads from any role to any other.
BEHIND = DELETE + INSERT

# A turn's code: four times its role (system, user, assistant, other), plus its fault.
ROLES = "sua?"
SOUND, TRUNCATED, BLANK, DUPLICATE = range(4)
WHITE_SPACE = " \t\n\x0b\f\r"

_PRIME, _BASE = (1 << 61) - 1, 1_000_003


class EditTree:
    """Edit sequences with shared beginnings; node 0 is the empty one."""

    def __init__(self) -> None:
        self.parent, self.far, self.depth, self.hash, self.letter = array("q", [0]), array("q", [0]), array("q", [0]), array("q", [0]), bytearray(1)

    def add(self, node: int, letter: int) -> int:
        """The sequence of ``node`` and one more letter."""
        # Far ancestors lie a binary number of steps up, the same for all nodes of one depth.
        far = self.far[node]
        even = self.depth[node] - self.depth[far] == self.depth[far] - self.depth[self.far[far]]
        self.far.append(self.far[far] if even else node)
        self.parent.append(node)
        self.depth.append(self.depth[node] + 1)
        self.hash.append((self.hash[node] * _BASE + letter) % _PRIME)
        self.letter.append(letter)
        return len(self.letter) - 1

    def _beginning(self, node: int, depth: int) -> int:
        while self.depth[node] > depth:
            node = self.far[node] if self.depth[self.far[node]] >= depth else self.parent[node]
        return node

    def _difference(self, x: int, y: int) -> tuple[int, int] | None:
        """The first difference of two sequences with equal hashes, which is none unless the hashes collide."""
        found = None
        while x != y:
            if self.letter[x] != self.letter[y]:
                found = x, y
            x, y = self.parent[x], self.parent[y]
        return found

    def before(self, x: int, y: int) -> bool:
        """Whether the sequence of ``x`` comes first in the alphabet."""
        common = min(self.depth[x], self.depth[y])
        a, b = self._beginning(x, common), self._beginning(y, common)
        if self.hash[a] == self.hash[b]:
            found = self._difference(a, b)
            if found is None:
                return self.depth[x] < self.depth[y]
        else:
            while self.hash[self.parent[a]] != self.hash[self.parent[b]]:
                far = self.hash[self.far[a]] != self.hash[self.far[b]]
                a, b = (self.far[a], self.far[b]) if far else (self.parent[a], self.parent[b])
            found = self._difference(self.parent[a], self.parent[b]) or (a, b)
        return self.letter[found[0]] < self.letter[found[1]]

    def text(self, node: int) -> str:
        out = bytearray()
        while node:
            out.append(self.letter[node])
            node = self.parent[node]
        return out[::-1].decode()


# What a repaired conversation has reached: nothing, its system turn, a question, an answer; and the role that comes next.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_NEXT = (_USER, _USER, _ASSISTANT, _USER)
D, I, K, R = b"DIKR"


def cheapest_edits(codes: bytes) -> tuple[int, str]:
    """Least cost and edits (D, I, K, R) of a conversation's turns; of equally cheap edits, the first in the alphabet."""
    tree, reached = EditTree(), {_START: (0, 0)}

    def best(options: list[tuple[int, int, int, int]]) -> dict[int, tuple[int, int]]:
        """For each role, the best of (role, cost, node, letter to add to it, or 0)."""
        least: dict[int, int] = {}
        for role, cost, _, _ in options:
            least[role] = min(cost, least.get(role, cost))
        limit, out = min(least.values()) + BEHIND, {}
        for role, cost, node, letter in options:
            if cost == least[role] <= limit:
                node = tree.add(node, letter) if letter else node
                if role not in out or tree.before(node, out[role][1]):
                    out[role] = cost, node
        return out

    def with_inserts(reached: dict[int, tuple[int, int]]) -> dict[int, tuple[int, int]]:
        # Two inserts in one place never pay: they lead back, or a deletion does as well.
        return best([(role, *path, 0) for role, path in reached.items()] + [(_NEXT[role], cost + INSERT, node, I) for role, (cost, node) in reached.items()])

    for code in codes:
        own, fault = code >> 2, code & 3
        options = []
        for role, (cost, node) in with_inserts(reached).items():
            options.append((role, cost + DELETE, node, D))
            if fault in (SOUND, TRUNCATED):
                cost += BROKEN_OFF if fault == TRUNCATED else 0
                kept = own + 1 == _NEXT[role]
                options.append((_NEXT[role], cost if kept else cost + REROLE, node, K if kept else R))
                if role == _START and own + 1 == _SYSTEM:
                    options.append((_SYSTEM, cost, node, K))
        reached = best(options)
    done = best([(_START, *path, 0) for role, path in with_inserts(reached).items() if role in (_START, _ASSISTANT)])
    cost, node = done[_START]
    return cost, tree.text(node)


@functools.lru_cache(1 << 16)
def _summary(codes: bytes) -> tuple[int, int, int, int, int, str]:
    """Counts of blank, duplicate, truncated and illegal turns, and the cheapest edits."""
    faults, roles = bytes(code & 3 for code in codes), "".join(ROLES[code >> 2] for code in codes)
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
    return faults.count(BLANK), faults.count(DUPLICATE), faults.count(TRUNCATED), illegal, *cheapest_edits(codes)


def _coded(turns: DataFrame) -> DataFrame:
    """Turns without their texts: a digest that stands for the text, and the turn's code."""
    trimmed, initial = F.rtrim(F.coalesce("text", F.lit("")), F.lit(WHITE_SPACE)), F.substring("role", 1, 1)
    rows = turns.select(
        "conv_id", "turn", "role", _digest(),
        F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3).alias("own"),
        F.when(trimmed == "", BLANK).when(F.substring(trimmed, -1, 1).isin(".", "!", "?"), SOUND).otherwise(TRUNCATED).alias("fault"))
    earlier = F.row_number().over(Window.partitionBy("conv_id", "role", "digest").orderBy(F.col("turn").asc_nulls_first())) > 1
    fault = F.when((F.col("fault") != BLANK) & earlier, DUPLICATE).otherwise(F.col("fault"))
    return rows.select("conv_id", "turn", "role", "digest", (F.col("own") * 4 + fault).cast("int").alias("code"))


def _digest():
    return F.unhex(F.md5(F.coalesce("text", F.lit("")))).alias("digest")


def _in_order(rows: DataFrame, *first: str) -> DataFrame:
    """Whole conversations per partition, each in the order of its turns; rows of one turn by role and text."""
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", *first, F.col("turn").asc_nulls_first(), "role", "digest")


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, bool, pa.RecordBatch]]:
    """(conversation, whether it starts here, rows) in order; a conversation over several batches comes in parts."""
    last: tuple | None = None
    for batch in batches:
        runs, start = pc.run_end_encode(batch.column(0)), 0
        for conversation, end in zip(runs.values.to_pylist(), runs.run_ends.to_pylist()):
            yield conversation, last != (conversation,), batch.slice(start, end - start)
            last, start = (conversation,), end


def audit_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``), with its faults and its audit.

    ``gaps`` counts missing turn numbers. A turn's first fault counts: ``blank``
    (no text but white space), ``duplicate`` (an earlier turn has its role and
    text) or ``truncated`` (no full stop, exclamation or question mark at the
    end). ``illegal`` counts neighbours whose roles can't follow each other.
    ``audit`` has one letter per edit, in order: K keeps a turn, R gives it the
    role due there, D deletes it and I inserts an empty turn; ``cost`` is their
    price. Blank and duplicate turns are always deleted.

    Null texts are blank, null and unknown roles can't be kept, turns without a
    number come first, turns of one number go by role and text, and a null
    ``conv_id`` is a conversation of its own. Other columns have no effect.
    """

    def audit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("conv_id", pa.int64()), *((name, pa.int64()) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")), ("audit", pa.string())])
        out: list[tuple] = []
        codes, low, high, numbers, current = bytearray(), None, None, 0, None

        def close() -> None:
            if codes:
                summary = (_summary if len(codes) <= 16 else _summary.__wrapped__)(bytes(codes))  # only short ones come again
                out.append((current, 0 if low is None else high - low + 1 - numbers, *summary))

        for conversation, starts, rows in _stretches(batches):
            if starts:
                close()
                codes, low, high, numbers, current = bytearray(), None, None, 0, conversation
                if len(out) >= 10_000:
                    yield pa.RecordBatch.from_arrays([pa.array(x, field.type) for x, field in zip(zip(*out), schema)], schema=schema)
                    out.clear()
            found = {number for number in rows.column(1).to_pylist() if number is not None}
            if found:
                numbers += len(found - {high})
                low, high = min(found) if low is None else low, max(found)
            codes += bytes(rows.column(2).to_pylist())
        close()
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(x, field.type) for x, field in zip(zip(*out), schema)], schema=schema)

    rows = _in_order(_coded(_typed(turns))).select("conv_id", "turn", "code")
    return rows.mapInArrow(audit, "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string")


def _typed(turns: DataFrame) -> DataFrame:
    return turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.col("role").cast("string"), F.col("text").cast("string"))


def repaired_turns(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """The turns that are left when each conversation's audit is applied: ``conv_id``, ``place`` from 0, ``role`` and ``text``.

    Conversations lie whole in a partition, in order. An audit comes right
    before its conversation's turns, so no conversation is held in memory.
    """

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edits, at, place, due = "", 0, 0, "user"
        for conversation, starts, rows in _stretches(batches):
            out: list[tuple[int, str, str]] = []

            def insert() -> None:
                nonlocal at, place, due
                while edits[at : at + 1] == "I":
                    out.append((place, due, ""))
                    at, place, due = at + 1, place + 1, "assistant" if due == "user" else "user"

            for audit, role, text in zip(*(column.to_pylist() for column in rows.columns[1:])):
                if audit is not None:
                    edits, at, place, due = audit, 0, 0, "user"
                else:
                    if edits[at] != "D":
                        role = role if edits[at] == "K" else due
                        out.append((place, role, text))
                        place, due = place + 1, "assistant" if role[0] == "u" else "user"
                    at += 1
                insert()
            if out:
                places, roles, texts = zip(*out)
                yield pa.RecordBatch.from_arrays([pa.array([conversation] * len(out), pa.int64()), pa.array(places, pa.int64()), pa.array(roles), pa.array(texts)],
                                                 ["conv_id", "place", "role", "text"])

    heads = audits.select("conv_id", F.lit(0).alias("kind"), F.lit(None).cast("long").alias("turn"), F.lit(None).cast("string").alias("role"),
                          F.lit(None).cast("binary").alias("digest"), "audit", F.lit(None).cast("string").alias("text"))
    rows = _typed(turns).select("conv_id", F.lit(1).alias("kind"), "turn", "role", _digest(), F.lit(None).cast("string").alias("audit"), "text")
    rows = _in_order(heads.unionAll(rows), "kind").select("conv_id", "audit", "role", "text")
    return rows.mapInArrow(repair, "conv_id long, place long, role string, text string")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """``conv_id`` and the SHA-256 (``sha256``) of each conversation's ``role:text`` lines, for turns in the order of :func:`repaired_turns`."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids: list[int | None] = []
        digests: list[str] = []
        state = None
        for conversation, starts, rows in _stretches(batches):
            lines = "\n".join(f"{role}:{text}" for role, text in zip(rows.column(1).to_pylist(), rows.column(2).to_pylist())).encode()
            if starts:
                if state:
                    digests.append(state.hexdigest())
                if len(ids) >= 10_000:
                    yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(digests)], ["conv_id", "sha256"])
                    ids, digests = [], []
                ids.append(conversation)
                state = hashlib.sha256(lines)
            else:
                state.update(b"\n" + lines)
        if state:
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array([*digests, state.hexdigest()])], ["conv_id", "sha256"])

    return turns.select("conv_id", "role", "text").mapInArrow(digest, "conv_id long, sha256 string")


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The stored audits of all conversations, and their repaired turns."""
    audits = cut_lineage(audit_conversations(turns), new_work_dir(turns.sparkSession, "conversation-audits"))
    return audits, repaired_turns(turns, audits)
