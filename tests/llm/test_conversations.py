"""Conversation repair against a plain search over whole edit strings."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

from marketlens.llm.conversations import EditTree, cheapest_edits, conversation_digests, repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, kind string, code string"


def plain_edits(codes):
    """The same result from edit strings that are copied and compared whole."""
    best = {"": (0, "")}  # by the last role's initial
    due = {"": "u", "s": "u", "u": "a", "a": "u"}

    def offer(to, role, path):
        to[role] = min(path, to.get(role, path))

    for code in [*codes, None]:
        for _ in range(3):
            for role, (cost, edits) in list(best.items()):
                offer(best, due[role], (cost + 3, edits + "I"))
        if code is None:
            break
        now, own, fault = {}, "sua?"[code >> 2], code & 3
        for role, (cost, edits) in best.items():
            offer(now, role, (cost + 4, edits + "D"))
            if fault < 2:
                if own == due[role] or (own, role) == ("s", ""):
                    offer(now, own, (cost + 3 * fault, edits + "K"))
                offer(now, due[role], (cost + 3 * fault + 3, edits + "R"))
        best = now
    return min(path for role, path in best.items() if role in ("", "a"))


def test_edits_equal_those_of_a_plain_search():
    pick = random.Random(5)
    short = [bytes(codes) for n in range(3) for codes in itertools.product(range(16), repeat=n)]
    long = [bytes(pick.choice([0, 4, 8, 4, 8, 5, 9, 12, pick.randrange(16)]) for _ in range(pick.randint(3, 60))) for _ in range(2_000)]
    for codes in short + long + [bytes([4]) * 3_000, bytes([12, 4, 4]) * 1_000]:
        assert cheapest_edits(codes) == plain_edits(codes)


def test_order_of_sequences_survives_hash_collisions():
    tree, pick = EditTree(), random.Random(2)
    nodes = [0]
    for _ in range(400):
        nodes.append(tree.add(pick.choice(nodes[-20:]), pick.choice(b"DIKR")))
    for _ in range(2):
        for x, y in itertools.product(nodes[::7], repeat=2):
            assert tree.before(x, y) == (tree.text(x) < tree.text(y))
        tree.hash = type(tree.hash)("q", [h % 3 for h in tree.hash])  # nearly all hashes collide


def expected(rows):
    """Faults, audit and repaired turns of one conversation, by the rules as they are written."""
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or "", hashlib.md5((r[2] or "").encode()).digest()))
    seen, codes = set(), []
    for _, role, text in rows:
        ends = re.findall(r"[^\x20\x09-\x0D]", text or "")
        fault = 2 if not ends else 3 if (role, text) in seen else 0 if ends[-1] in ".!?" else 1
        seen.add((role, text))
        codes.append("sua".find((role or "?")[:1] or "?") % 4 * 4 + fault)
    numbers = {turn for turn, _, _ in rows if turn is not None}
    roles = ["sua?"[code >> 2] for code in codes]
    cost, edits = plain_edits(codes)
    out, left = [], iter(rows)
    for edit in edits:
        due = "assistant" if out and out[-1][0][0] == "u" else "user"
        if edit == "I":
            out.append((due, ""))
        else:
            _, role, text = next(left)
            if edit != "D":
                out.append((role if edit == "K" else due, text))
    faults = [code & 3 for code in codes]
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, faults.count(2), faults.count(3), faults.count(1),
            sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:])), cost, edits), out


def test_conversations_with_every_fault(spark):
    pick = random.Random(8)
    # Made-up turns, some without a number, role or text, some repeated.
    texts = ["Is it late?", "No.", "no end", "Well!", " \t", "", None, "Fine. \n", "\xa0", "é"]
    rows = [(conv if conv else None, pick.choice([None, *range(size)]), pick.choice(["system", "user", "assistant", "user", "assistant", "tool", None, ""]), pick.choice(texts))
            for conv, size in enumerate([9, 1, 2, 3, 4, 5, 6, 8, 12, 40, 300]) for _ in range(size)]
    rows += [(50, 0, "user", "A long one. " * 20_000), (50, 1, "assistant", "Yes."), (51, 7, "system", "Only rules.")]
    turns = spark.createDataFrame([(*row, "x", "y") for row in rows], SCHEMA).repartition(5)
    audits, repaired = repair_conversations(turns)
    found = {row[0]: tuple(row[1:]) for row in audits.collect()}
    kept, digests = {}, dict(map(tuple, conversation_digests(repaired).collect()))
    for row in sorted(repaired.collect(), key=lambda row: row.place):
        kept.setdefault(row.conv_id, []).append((row.role, row.text))
    conversations = {conv: [row[1:] for row in rows if row[0] == conv] for conv, *_ in rows}
    assert found.keys() == conversations.keys()
    for conv, turns_of in conversations.items():
        summary, out = expected(turns_of)
        assert (conv, found[conv], kept.get(conv, [])) == (conv, summary, out)
        if out:
            assert digests[conv] == hashlib.sha256("\n".join(f"{role}:{text}" for role, text in out).encode()).hexdigest()


def test_no_conversations(spark):
    audits, repaired = repair_conversations(spark.createDataFrame([], SCHEMA))
    assert audits.count() == repaired.count() == conversation_digests(repaired).count() == 0
