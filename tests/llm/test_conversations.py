"""Conversation repair against a search through all edits, on invented chat turns."""

import hashlib
import itertools
import random
import re

import pytest

from airgrid.llm import conversations as c

SCHEMA = "conv_id long, turn long, role string, text string, audit string"
LEGAL = re.compile(r"(s?(ua)+)?")
COSTS = {"D": 2, "K": 0, "R": 1}


def every_repair(codes):
    """The cheapest edits among all with at most three inserted turns in a row."""
    rows = [codes[i : i + 2] for i in range(0, len(codes), 2)]
    gaps = ["", "I", "II", "III"]
    best = None
    for edits in itertools.product("DKR", repeat=len(rows)):
        if any(e != "D" and fault in "bd" for e, (_, fault) in zip(edits, rows)):
            continue
        fixed = sum(COSTS[e] + (5 if e != "D" and fault == "t" else 0) for e, (_, fault) in zip(edits, rows))
        for inserts in itertools.product(gaps, repeat=len(rows) + 1):
            cost = fixed + 5 * sum(map(len, inserts))
            if best and cost > best[0]:
                continue
            audit = inserts[0] + "".join(e + i for e, i in zip(edits, inserts[1:]))
            for roles in itertools.product("ua", repeat=len(re.sub("[DK]", "", audit))):
                free, kept = iter(roles), iter(rows)
                result = ""
                for edit in audit:
                    role = next(kept)[0] if edit != "I" else ""
                    result += role if edit == "K" else next(free) if edit in "IR" else ""
                if LEGAL.fullmatch(result):
                    best = min(best, (cost, audit)) if best else (cost, audit)
                    break
    return best


def test_search_finds_the_cheapest_edits():
    made = random.Random(8)
    assert c.cheapest_edits("") == (0, "")
    for n in (1, 2, 3):
        for _ in range(40):
            codes = "".join(made.choice("suax ") + made.choice("kkktbd") for _ in range(n))
            assert c.cheapest_edits(codes) == every_repair(codes), codes


def test_long_conversations_take_one_pass():
    cost, audit = c.cheapest_edits("skukak" + "ukat" * 50_000)
    assert len(audit) == 100_003 and cost == 5 * 25_000  # of two pairs, one question becomes the answer of the other


@pytest.fixture(scope="module")
def turns(spark):
    rows = [  # made-up chats
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hello!"), (1, 5, "user", "Hello?"),
        (2, 1, "user", "Why?"), (2, 2, "user", "Because."), (2, 3, None, None), (2, None, "assistant", "So"),
        (3, 1, "tool", " \t"), (3, 1, "tool", " \t"),
        (None, 7, "user", "One. "), (None, 7, "user", "One. "), (None, 8, "bot", "Two é!"),
        *((4, t, "ua"[t % 2] + "x", f"Line {t}.") for t in range(3_000)),
    ]
    return spark.createDataFrame([(*r, "other") for r in rows], SCHEMA)


def test_reports_faults_and_repaired_text(spark, turns):
    listed = spark.createDataFrame([(i,) for i in (1, 2, 3, 4, 9, None)], "conv_id long")
    got = {r[0]: r[1:] for r in c.report_repairs(turns, listed).collect()}

    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    assert got[1] == (2, 0, 1, 0, 0, 2, "KKKD", digest("system:Be kind.\nuser:Hello?\nassistant:Hello!"))
    assert got[2] == (0, 1, 0, 1, 2, 5, "DKRD", digest("user:Why?\nassistant:Because."))
    assert got[3] == (0, 2, 0, 0, 1, 4, "DD", digest(""))
    assert got[None] == (0, 0, 1, 0, 2, 3, "KDR", digest("user:One. \nassistant:Two é!"))
    assert got[9] == (0, 0, 0, 0, 0, 0, "", digest(""))
    assert got[4][:6] == (0, 0, 0, 0, 0, 0) and got[4][6] == "K" * 3_000
    assert got[4][7] == digest("\n".join(f"{'ua'[t % 2]}x:Line {t}." for t in range(3_000)))
    assert c.report_repairs(turns.limit(0), listed.limit(0)).count() == 0


def test_inserted_turns_are_written(spark):
    turns = spark.createDataFrame([(1, 1, "user", "Only a question?")], "conv_id long, turn long, role string, text string")
    edits = spark.createDataFrame([(1, "IIKI")], "conv_id long, audit string")
    rows = c.apply_edits(turns, edits).collect()
    assert [(r.position, r.role, r.text, r.edit) for r in rows] == [
        (1, "user", "", "I"), (2, "assistant", "", "I"), (3, "user", "Only a question?", "K"), (4, "assistant", "", "I")
    ]
