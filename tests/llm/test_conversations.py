"""Repair of conversations against a plain search. All chat turns are made up for the tests."""

import hashlib
import heapq
import random
import re

from eventide.llm.conversations import KINDS, cheapest_edits, conversation_report, repair_conversations

SPACES = " \t\n\v\f\r"


def search(kinds):
    """Cheapest edits by trying them in the order of cost and letters."""
    heap, seen = [(0, "", 0, "")], set()
    while heap:
        cost, audit, i, roles = heapq.heappop(heap)
        if i == len(kinds) and re.fullmatch("(s?(ua)+)?", roles):
            return audit, cost, roles
        if (i, roles[-1:]) in seen or not re.fullmatch("s?(ua)*u?", roles):
            continue
        seen.add((i, roles[-1:]))
        for role in "ua":
            heapq.heappush(heap, (cost + 5, audit + "I", i, roles + role))
        if i < len(kinds):
            heapq.heappush(heap, (cost + 2, audit + "D", i + 1, roles))
            if kinds[i] != "d":
                extra = 5 if kinds[i].isupper() else 0
                heapq.heappush(heap, (cost + extra, audit + "K", i + 1, roles + kinds[i].lower()))
                for role in "ua":
                    heapq.heappush(heap, (cost + extra + 1, audit + "R", i + 1, roles + role))


def brute_report(rows):
    rows = sorted(((turn is not None, turn or 0, " " if role is None else role, " " if text is None else text) for turn, role, text in rows))
    kinds, count, seen = "", dict(blank=0, duplicate=0, truncated=0), set()
    for _, _, role, text in rows:
        kind = role[:1] if role[:1] in ("s", "u", "a") else "x"
        fault = ("blank" if not text.strip(SPACES) else "duplicate" if (role, text) in seen
                 else "truncated" if text.strip(SPACES)[-1] not in ".!?" else None)
        seen.add((role, text))
        if fault:
            count[fault] += 1
        kinds += kind.upper() if fault == "truncated" else "d" if fault else kind
    audit, cost, roles = search(kinds)
    illegal = sum(a[2][:1] + b[2][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    lines, source, place = [], iter(rows), 0
    for letter in audit:
        row = next(source) if letter != "I" else None
        if letter == "D":
            continue
        due = {"u": "user", "a": "assistant"}.get(roles[place])
        lines.append(f"{row[2] if letter == 'K' else due}:{row[3] if row else ''}")
        place += 1
    turns = {t for known, t, *_ in rows if known}
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    return (gaps, *count.values(), illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())


def test_edits_equal_a_search():
    rng = random.Random(4)
    for _ in range(3000):
        kinds = "".join(rng.choice("dsuuaaxSUAX") for _ in range(rng.randrange(12)))
        assert cheapest_edits(bytes(KINDS.index(k) for k in kinds)) == search(kinds)[:2], kinds


def test_reports_equal_a_search(spark):
    rng = random.Random(5)
    texts = ["Yes.", "Yes.", "No!", "Really?  \n", "cut of", "", " \t", None, "é…", "Ünd so.", "x" * 3000 + "."]
    conversations = {conv: [(rng.choice([None, *range(8)]), rng.choice(["user", "assistant", "system", "user", "assistant", "tool", "", None]),
                             rng.choice(texts)) for _ in range(rng.randrange(1, 14))] for conv in range(150)}
    conversations[None] = [(0, "user", "Hello."), (1, "assistant", "Hello.")]
    conversations[-1] = [(i, "user" if i % 2 == 0 else "assistant", f"Line {i}.") for i in range(5001)]
    rows = [(conv, turn, role, text, "x", 1) for conv, own in conversations.items() for turn, role, text in own]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, fault string, at int")
    got = {r[0]: tuple(r[1:]) for r in conversation_report(repair_conversations(df)).collect()}
    assert got.keys() == conversations.keys()
    for conv, own in conversations.items():
        if conv == -1:
            assert got[conv][:6] == (0, 0, 0, 0, 0, 2) and got[conv][6] == "K" * 5000 + "D"
        else:
            assert got[conv] == brute_report(own), own


def test_no_rows(spark):
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conversation_report(repair_conversations(empty)).collect() == []
