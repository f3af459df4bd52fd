import hashlib
import heapq
import random
import re

import pytest

from acervo.llm import conversation_repair

FORM = re.compile("(s?(ua)+)?")


def brute_force(rows):
    """The least cost, first edits in ASCII and what they leave, by trying edits in order of their cost."""
    seen, faults = set(), []
    for role, text in rows:
        solid = re.sub(r"[\x20\x09-\x0D]", "", text or "")
        fault = "blank" if not solid else "duplicate" if (role, text) in seen else None if solid[-1] in ".!?" else "truncated"
        seen.add((role, text))
        faults.append(fault)
    heap = [(0, "", 0, "", ())]
    while heap:
        cost, audit, at, initials, left = heapq.heappop(heap)
        if at == len(rows) and FORM.fullmatch(initials):
            return cost, audit, faults, "\n".join(f"{role}:{text}" for role, text in left)
        ways = [(5, "I", 0, (role, "")) for role in ("user", "assistant")]
        if at < len(rows):
            ways.append((2, "D", 1, None))
            if faults[at] not in ("blank", "duplicate"):
                more, (role, text) = 5 * (faults[at] == "truncated"), rows[at]
                ways += [(more, "K", 1, (role, text)), *((1 + more, "R", 1, (new, text)) for new in ("user", "assistant"))]
        for price, edit, step, row in ways:
            now = initials + ((row[0] or "-")[0] if row else "")
            if any(FORM.fullmatch(now + rest) for rest in ("", "a", "ua")):
                heapq.heappush(heap, (cost + price, audit + edit, at + step, now, left + ((row,) if row else ())))


def test_repairs_equal_brute_force(spark):
    # Made-up conversations with every fault.
    draw, rows, want = random.Random(6), [], {}
    for key in range(250):
        talk = [(draw.choice(["system", "user", "user", "assistant", "assistant", "tool", ""]), draw.choice(["Yes.", "No!", "so", " \t", "", "What? ", "Go.", "Well?\n", "Oh."])) for _ in range(draw.randint(1, 6))]
        rows += [(key, turn, role, text) for turn, (role, text) in enumerate(talk)]
        want[key] = brute_force(talk), talk
    draw.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(5)
    got = conversation_repair.repair_report(turns).collect()
    assert len(got) == len(want)
    for row in got:
        (cost, audit, faults, left), talk = want[row.conv_id]
        assert (row.cost, row.audit) == (cost, audit), talk
        assert [row.blank, row.duplicate, row.truncated] == [faults.count(name) for name in ("blank", "duplicate", "truncated")]
        assert row.illegal == sum(a[:1] + b[:1] not in ("su", "ua", "au") for (a, _), (b, _) in zip(talk, talk[1:]))
        assert row.gaps == 0 and row.repaired_sha256 == hashlib.sha256(left.encode()).hexdigest()


def test_odd_rows(spark):
    # Made up: null ids, turns, roles and texts, gaps, repeated rows, a very long text, and a column that clashes.
    long = "word " * 200_000 + "."
    rows = [
        (None, 1, "user", "Hi."), (None, 5, "assistant", "Yes."), (None, 5, "assistant", "Yes."), (1, None, None, None),
        (2, None, "user", long), (2, 3, "assistant", long), (2, 3, None, "No."),
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").selectExpr("*", "1 audit")
    got = {r.conv_id: r for r in conversation_repair.repair_report(turns).collect()}
    assert (got[None].gaps, got[None].duplicate, got[None].audit) == (3, 1, "KKD")
    assert (got[1].gaps, got[1].blank, got[1].audit, got[1].repaired_sha256) == (0, 1, "D", hashlib.sha256(b"").hexdigest())
    assert got[2].cost == 2 and sorted(got[2].audit) == ["D", "K", "K"]
    assert got[2].repaired_sha256 == hashlib.sha256(f"user:{long}\nassistant:{long}".encode()).hexdigest()
    assert conversation_repair.repair_report(turns.limit(0)).count() == 0


def test_equal_endings_share_their_nodes():
    endings = conversation_repair.SharedEndings()
    assert endings.reach("au") == (0, "KK")
    below = endings.nodes[1:3]
    assert endings.reach("auau") == (0, "KKKK") and all(a is b for a, b in zip(below, endings.nodes[1:3]))


@pytest.mark.parametrize("signature,audit", [("", ""), ("u", "D"), ("s", "D"), ("x", "D"), ("a", "D"), ("aus", "KKK"), ("aa", "RK")])
def test_short_signatures(signature, audit):
    assert conversation_repair.SharedEndings().reach(signature)[1] == audit
