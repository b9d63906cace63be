"""Repair and tree of conversations, and exact copies, against brute-force versions on invented rows."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import pytest

from flowcast.llm.conversation_tree import conversation_tree, conversation_tree_digests
from flowcast.llm.exact_duplicates import exact_duplicates
from flowcast.llm.turn_repair import repair_conversations, repaired_conversation_digests

TURNS = "conv_id long, turn long, role string, text string, place string, node string, letters string"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def in_order(turns):
    """Turns of each conversation by number, null first, then by role and text."""
    by_conv = {}
    for conv, turn, role, text in turns:
        by_conv.setdefault(conv, []).append((turn is not None, turn or 0, role, text))
    return {c: [(t if known else None, r, x) for known, t, r, x in sorted(rows)] for c, rows in by_conv.items()}


def brute_repair(rows) -> tuple:
    """Faults, cost, audit and repaired text of one conversation, by trying all edits state by state."""
    seen, faults = set(), []
    for _, role, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]", text)
        faults.append("blank" if not words else "duplicate" if (role, text) in seen else "truncated" if words[-1] not in ".!?" else "")
        seen.add((role, text))
    expected = {"": "su", "s": "u", "u": "a", "a": "u"}

    def inserting(ways):
        for _ in range(2):
            for state, (cost, audit, out) in list(ways.items()):
                for role in expected[state].replace("s", ""):
                    new = (cost + 5, audit + "I", (*out, ({"u": "user", "a": "assistant"}[role], "")))
                    ways[role] = min(ways.get(role, new), new)
        return ways

    ways = {"": (0, "", ())}
    for (_, role, text), fault in zip(rows, faults):
        after = {}
        for state, (cost, audit, out) in inserting(ways).items():
            edits = [(2, "D", state, ())]
            if fault in ("", "truncated"):
                late = 5 if fault else 0
                edits += [(late, "K", role[:1], ((role, text),))] if role and role[0] in expected[state] else []
                edits += [(1 + late, "R", r[0], ((r, text),)) for r in ("user", "assistant") if r[0] in expected[state]]
            for more, edit, to, added in edits:
                new = (cost + more, audit + edit, out + added)
                after[to] = min(after.get(to, new), new)
        ways = after
    cost, audit, out = min(way for state, way in inserting(ways).items() if state in ("", "a"))
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    known = [t for t, _, _ in rows if t is not None]
    gaps = max(known) - min(known) + 1 - len(set(known)) if known else 0
    return (gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit, sha("\n".join(f"{r}:{x}" for r, x in out)))


def invented_turns(n: int, seed: int) -> list[tuple]:
    """Made-up chat turns with missing, empty, cut, repeated and misplaced ones."""
    draw = random.Random(seed)
    texts = ["Yes.", "No!", "And then", "why?", "", " \t", "Ends here. ", "é", "x.\n"]
    roles = ["user", "assistant", "user", "assistant", "system", "tool", None, ""]
    rows = [(c, draw.choice([None, *range(9)]), draw.choice(roles), draw.choice([*texts, None])) for c in range(n) for _ in range(draw.randint(1, 9))]
    rows += [(n, k, ("user", "assistant")[k % 2], f"Turn {k}.") for k in range(300)] + [(n + 1, None, "user", "same")] * 50
    return rows


@pytest.fixture(scope="module")
def turns(spark):
    rows = invented_turns(120, 3)
    return rows, spark.createDataFrame([(*r, "clash", "clash", "clash") for r in [*rows, (None, 1, "user", "No id.")]], TURNS).repartition(5)


def test_cheapest_repairs(spark, turns):
    rows, given = turns
    spaced = [(c, t, " " if r is None else r, " " if x is None else x) for c, t, r, x in rows]
    expected = {c: brute_repair(own) for c, own in in_order(spaced).items()}
    expected[999] = (0, 0, 0, 0, 0, 0, "", sha(""))
    ids = given.select("conv_id").where("conv_id is not null").union(spark.createDataFrame([(999,)], "conv_id long"))
    assert {r[0]: tuple(r)[1:] for r in repaired_conversation_digests(given, ids).collect()} == expected


def test_repair_of_no_conversations(spark):
    found = repair_conversations(spark.createDataFrame([], TURNS))
    assert found.conversations.collect() == found.turns.collect() == []


def brute_tree(conversations: dict) -> dict:
    members = {(): sorted(conversations)}
    for conv, rows in conversations.items():
        for d in range(len(rows)):
            members.setdefault(tuple(rows[: d + 1]), []).append(conv)
    children = Counter(node[:-1] for node in members if node)
    leaves, saved = Counter(), Counter()
    for node, convs in members.items():
        for d in range(len(node) + 1):
            leaves[node[:d]] += node not in children
            saved[node[:d]] += (len(convs) - 1) * len(node[-1][1].encode()) if node else 0
    ends = {node: ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node)) for node, convs in members.items()}
    parent = lambda node: min(members[node[:-1]]) if node else None
    return {
        (min(convs), len(node)): (parent(node), len(convs), children[node], leaves[node], saved[node], sha(ends[node]))
        for node, convs in members.items()
    }


def test_tree_of_beginnings(spark):
    draw = random.Random(8)
    # Made-up chat turns; a long chain, a branch near its end, equal conversations and turnless ones.
    chain = [("user", f"step {k}") for k in range(70)]
    talks = {0: chain, 1: [*chain[:61], ("user", "é")], 2: chain[:9], 40: [], 41: [("", "")]}
    for c in range(3, 40):
        talks[c] = [(draw.choice(["user", "assistant"]), draw.choice(["a", "bb", ""])) for _ in range(draw.randint(1, 7))]
    rows = [(c, k, r or None, x or None, "clash", "clash", "clash") for c, talk in talks.items() for k, (r, x) in enumerate(talk)]
    ids = spark.createDataFrame([(c,) for c in talks], "conv_id long")
    found = conversation_tree_digests(spark.createDataFrame(rows, TURNS).repartition(4), ids)
    assert {(r.conv_id, r.depth): tuple(r)[2:] for r in found.collect()} == brute_tree(talks)


def test_tree_of_turns_without_numbers(spark, turns):
    rows, given = turns
    talks = {c: [(r, x) for _, r, x in own] for c, own in in_order([(c, t, r or "", x or "") for c, t, r, x in rows]).items()}
    assert {(r.conv_id, r.depth): tuple(r)[2:] for r in conversation_tree_digests(given).collect()} == brute_tree(talks)


def test_tree_of_no_conversations(spark):
    found = conversation_tree(spark.createDataFrame([], TURNS))
    assert found.nodes.collect() == found.ends.collect() == []


def test_exact_duplicates(spark):
    draw = random.Random(2)
    texts = ["a b", "a  b", "a\t\nb", "A b", " a b", None, "", " ", " ", "word " * 9000, "word  " * 9000]
    rows = [(k, draw.choice(texts)) for k in range(400)] + [(1000 + k, f"only {k}") for k in range(50)]
    norm = {k: re.sub(r"[\x20\x09-\x0D]+", " ", x or "") for k, x in rows}
    groups = {}
    for k, x in norm.items():
        groups.setdefault(x, []).append(k)
    expected = {k: (min(groups[x]), len(groups[x]), k == min(groups[x]), sha(x)) for k, x in norm.items()}
    docs = spark.createDataFrame([(k, x, "clash", "clash") for k, x in rows], "doc_id long, text string, digest string, keep_id string").repartition(9)
    assert {r.doc_id: tuple(r)[1:] for r in exact_duplicates(docs).collect()} == expected


def test_exact_duplicates_of_repeated_and_null_ids(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (1, "b"), (2, "a"), (None, "a"), (None, "c"), (None, "c")], "doc_id long, text string")
    found = Counter(tuple(r)[:4] for r in exact_duplicates(docs).collect())
    assert found == Counter(
        {(1, 1, 4, True): 1, (1, 1, 4, False): 1, (1, 1, 1, True): 1, (2, 1, 4, False): 1, (None, 1, 4, False): 1, (None, None, 2, True): 1, (None, None, 2, False): 1}
    )
    assert exact_duplicates(docs.where("false")).collect() == []
