"""Conversation repair against a shortest-path search over all edits. All turns here are made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import random

from webreach.llm import conversations

SCHEMA = "conv_id bigint, turn bigint, role string, text string, cost int, audit string"
#: Places in the grammar and where a turn of each role leads.
AFTER = {"s": {0: 1}, "u": {0: 2, 1: 2, 3: 2}, "a": {2: 3}}


def faults(turns):
    seen, found = set(), []
    for role, text in turns:
        trimmed = text.rstrip(" \t\n\v\f\r")
        found.append("b" if not trimmed else "d" if (role, text) in seen else "t" if trimmed[-1] not in ".!?" else "-")
        seen.add((role, text))
    return found


def searched(turns, found):
    """The cheapest edits and the turns they give, by Dijkstra's algorithm on (turn, place in the grammar)."""
    heap, settled = [(0, "", 0, 0, ())], set()
    while True:
        cost, edits, k, state, out = heapq.heappop(heap)
        if (k, state) in settled:
            continue
        settled.add((k, state))
        if k == len(turns) and state in (0, 3):
            return cost, edits, out
        forced = [(name, AFTER[name[0]][state]) for name in ("user", "assistant") if state in AFTER[name[0]]]
        for name, after in forced:
            heapq.heappush(heap, (cost + 3, edits + "I", k, after, (*out, (name, ""))))
        if k == len(turns):
            continue
        (role, text), extra = turns[k], 3 * (found[k] == "t")
        heapq.heappush(heap, (cost + 4, edits + "D", k + 1, state, out))
        if found[k] in "bd":
            continue
        if state in AFTER.get(role[0], {}):
            heapq.heappush(heap, (cost + extra, edits + "K", k + 1, AFTER[role[0]][state], (*out, (role, text))))
        for name, after in forced:
            heapq.heappush(heap, (cost + 3 + extra, edits + "R", k + 1, after, (*out, (name, text))))


def test_repair_matches_search(spark):
    draw = random.Random(8)
    given = {}
    for conv_id in range(400):
        texts = ["Yes.", "No!", "Why?", "cut off", " ", "", *(f"Line {k}.  " for k in range(9))]
        given[conv_id] = [(draw.choice(["system", "user", "user", "assistant", "assistant", "tool"]), draw.choice(texts)) for _ in range(draw.randrange(1, 9))]
    given[400] = [("user", f"Question {k}?") if k % 2 == 0 else ("assistant", f"Answer {k}.") for k in range(6000)]
    rows = [(c, 2 * k, role, text, 1, "x") for c, turns in given.items() for k, (role, text) in enumerate(turns)]
    draw.shuffle(rows)
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = {r.conv_id: r for r in conversations.repair_report(table).collect()}
    repaired = {}
    for row in sorted(conversations.repair_conversations(table).collect(), key=lambda r: (r.conv_id, r.place)):
        repaired.setdefault(row.conv_id, []).append((row.role, row.text))
    assert set(found) == set(given)
    for conv_id, turns in given.items():
        kinds = faults(turns)
        cost, edits, out = searched(turns, kinds)
        row, initials = found[conv_id], "".join(role[0] for role, _ in turns)
        assert (row.cost, row.audit) == (cost, edits)
        assert repaired.get(conv_id, []) == list(out)
        assert (row.blank, row.duplicate, row.truncated) == tuple(map(kinds.count, "bdt"))
        assert row.illegal == sum(initials[k : k + 2] not in ("su", "ua", "au") for k in range(len(turns) - 1))
        assert row.gaps == len(turns) - 1
        assert row.repaired_sha256 == hashlib.sha256("\n".join(f"{role}:{text}" for role, text in out).encode()).hexdigest()


def test_odd_rows(spark):
    rows = [(1, None, "user", "Hi?"), (1, None, "user", "Hi?"), (1, 3, "assistant", "Hello."), (2, 1, None, None), (None, 5, "user", "Me."), (None, 4, "system", "x" * 100_000 + ".")]
    table = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    found = {r.conv_id: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) for r in conversations.repair_report(table).collect()}
    assert found == {1: (0, 0, 1, 0, 1, 4, "KDK"), 2: (0, 1, 0, 0, 0, 4, "D"), None: (0, 0, 0, 0, 0, 3, "KKI")}
    assert conversations.repair_report(table.limit(0)).count() == 0


def test_signatures_that_end_alike_share_nodes(monkeypatch):
    made = []
    before = conversations.node_before
    monkeypatch.setattr(conversations, "node_before", lambda letter, after: made.append(letter) or before(letter, after))
    signatures = sorted(["auauau", "auaus", "auauo", "auauau", "aua"])
    assert len(list(conversations.repair_signatures(iter(signatures)))) == 5
    assert len(made) == len({s[:k] for s in signatures for k in range(1, len(s) + 1)})
