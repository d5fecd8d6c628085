"""Repairs of conversations against a search through all edits, and whole repairs on odd rows."""

import heapq
import random

import pytest

pytest.importorskip("folio.llm")
from folio.llm import repair
from folio.llm.repair import repair_audit, repair_conversations, summarise_repairs

SCHEMA = "conv_id long, turn long, role string, text string, edit string"


def cheapest(codes: str) -> str:
    """The first of the cheapest audits, by trying edits in order of their cost."""
    ways, seen = [(0, "", 0, "")], set()
    while True:
        cost, audit, at, last = heapq.heappop(ways)
        if at == len(codes) and last in ("", "a"):
            return audit
        if (at, last) in seen:
            continue
        seen.add((at, last))
        due = "a" if last == "u" else "u"
        heapq.heappush(ways, (cost + 3, audit + "I", at, due))
        if at < len(codes):
            role, cut = codes[at].lower(), 3 * codes[at].isupper()
            heapq.heappush(ways, (cost + 4, audit + "D", at + 1, last))
            if role != "-":
                heapq.heappush(ways, (cost + 3 + cut, audit + "R", at + 1, due))
                if role == due or (role == "s" and not last):
                    heapq.heappush(ways, (cost + cut, audit + "K", at + 1, role))


@pytest.mark.parametrize("part", [1, 3, 32])
def test_audits_are_the_cheapest(monkeypatch, part):
    monkeypatch.setattr(repair, "PART", part)
    draw = random.Random(part)
    for length in [*range(10)] * 150 + [90] * 10:
        codes = "".join(draw.choice("uauauaUA-sSx") for _ in range(length))
        assert repair_audit(codes) == cheapest(codes), codes


def test_odd_conversations(spark):
    # Made-up chat turns: a repeated question, a missing answer, cut and blank texts, NULLs and a lone system turn.
    rows = [(1, 0, "user", "Hi.", ""), (1, 1, "user", "Hi.", ""), (1, 2, "assistant", "Hello!", ""), (2, 0, "system", "Be brief.", ""), (2, 3, "user", "Why?\n", ""),
            (3, 0, "user", "Is it", ""), (3, 1, "assistant", " \t", ""), (3, None, None, None, ""), (None, 5, "assistant", "Yes.", ""), (4, 0, "system", "Be kind.", "")]
    turns = spark.createDataFrame(rows, SCHEMA)
    repaired = repair_conversations(turns)
    kept = {}
    for r in repaired.filter("edit != 'D'").orderBy("conv_id", "place").collect():
        kept.setdefault(r.conv_id, []).append((r.role, r.text))
    assert kept == {1: [("user", "Hi."), ("assistant", "Hello!")], 2: [("system", "Be brief."), ("user", "Why?\n"), ("assistant", "")], None: [("user", ""), ("assistant", "Yes.")]}
    got = {r.conv_id: tuple(r)[1:8] for r in summarise_repairs(repaired).collect()}
    assert got == {1: (0, 0, 1, 0, 1, 4, "KDK"), 2: (2, 0, 0, 0, 0, 3, "KKI"), 3: (0, 2, 0, 1, 1, 12, "DDD"), 4: (0, 0, 0, 0, 0, 4, "D"), None: (0, 0, 0, 0, 0, 3, "IK")}
    assert summarise_repairs(repair_conversations(turns.limit(0))).count() == 0


def test_long_conversation_of_repeats(spark):
    # Made-up: two turns that come again and again, so that only the first of each stays.
    turns = spark.range(20_000).selectExpr("'c' conv_id", "id turn", "if(id % 2 = 0, 'user', 'assistant') role", "'The same.' text")
    row = summarise_repairs(repair_conversations(turns)).first()
    assert (row.conv_id, row.duplicate, row.cost, row.audit) == ("c", 19_998, 4 * 19_998, "KK" + "D" * 19_998)
