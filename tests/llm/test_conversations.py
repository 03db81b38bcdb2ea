"""Conversation repair and the prefix trie, against plain searches over every edit and every beginning.

All chat turns are made up for these tests.
"""

from __future__ import annotations

import hashlib
import itertools
import random
from collections import defaultdict

import pytest

from exchflow.llm import repair, trie

SCHEMA = "conv_id long, turn long, role string, text string, part int, id string, copies int"
NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(7)
    out = []
    for conv in range(70):
        for turn in range(rng.randint(0, 7)):
            role = rng.choice(["user", "assistant", "user", "assistant", "system", "tool", "", None])
            text = rng.choice(["Hi.", "How so?", "Yes!  ", "No", "cut off here", " \n", "", None])
            out += [(conv, rng.choice([turn, turn + 3, None]), role, text)] * rng.choice([1, 1, 1, 3])
    out += [(90, k, ["user", "assistant", "assistant"][k % 3], f"Turn {k % 350}.") for k in range(600)]
    return out


def in_order(rows):
    found = defaultdict(list)
    for conv, turn, role, text in rows:
        found[conv].append((turn is not None, turn or 0, role, text))
    return found


def repair_all(rows):
    """Every edit of every turn, kept per last role as (cost, letters, lines)."""
    out = {}
    for conv, turns in in_order([(c, t, " " if r is None else r, " " if x is None else x) for c, t, r, x in rows]).items():
        turns.sort()
        best, seen, counts = {"": (0, "", ())}, set(), dict.fromkeys(("blank", "duplicate", "truncated", ""), 0)

        def insert(best):
            for _, (state, (cost, letters, lines)) in itertools.product(range(3), list(best.items())):
                role = {"u": "user:", "a": "assistant:"}[NEXT[state]]
                new = (cost + 2, letters + "I", (*lines, role))
                best[NEXT[state]] = min(best.get(NEXT[state], new), new)
            return best

        for *_, role, text in turns:
            fault = "blank" if not text.strip() else "duplicate" if (role, text) in seen else "" if text.strip()[-1] in ".!?" else "truncated"
            counts[fault] += 1
            seen.add((role, text))
            edits = []
            for state, (cost, letters, lines) in insert(insert(best)).items():
                edits.append((state, (cost + 3, letters + "D", lines)))
                if fault not in ("blank", "duplicate"):
                    cost += fault == "truncated"
                    name = {"u": "user", "a": "assistant"}[NEXT[state]]
                    edits.append((NEXT[state], (cost + 2, letters + "R", (*lines, f"{name}:{text}"))))
                    if role[:1] == NEXT[state] or (role[:1] == "s" and not state):
                        edits.append((role[:1], (cost, letters + "K", (*lines, f"{role}:{text}"))))
            best = {}
            for state, new in edits:
                best[state] = min(best.get(state, new), new)
        cost, letters, lines = min(path for state, path in insert(insert(best)).items() if state in ("", "a"))
        numbers = [t for known, t, *_ in turns if known]
        gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
        illegal = sum(a[2][:1] + b[2][:1] not in ("su", "ua", "au") for a, b in itertools.pairwise(turns))
        digest = hashlib.sha256("\n".join(lines).encode()).hexdigest()
        out[conv] = (gaps, counts["blank"], counts["duplicate"], counts["truncated"], illegal, cost, letters, digest)
    return out


def test_repairs_equal_a_search_of_every_edit(spark, rows):
    turns = spark.createDataFrame([(*r, 1, "x", 2) for r in rows], SCHEMA)
    names = spark.createDataFrame([(k,) for k in (1, 1, 200)], "conv_id long")
    found = repair.repair_conversations(turns, names).collect()
    wanted = repair_all(rows) | {200: (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())}
    assert len(found) == len(wanted)
    assert {r["conv_id"]: tuple(r)[1:] for r in found} == wanted


def test_pieces_join_to_the_same_repair():
    rng = random.Random(5)
    for _ in range(60):
        turns = [
            repair.Turn(rng.choice(["system", "user", "assistant", "tool"]), f"t{k}", rng.choice(["", "", "truncated", "blank"]), rng.choice([1, 1, 2]))
            for k in range(rng.randint(2, 9))
        ]
        reports = []
        for size in (1, 3, 9):
            whole = repair.Repair()
            for at in range(0, len(turns), size):
                part = turns[at : at + size]
                whole.add(part, list(range(at, at + len(part))), repair.ways_through(part))
            reports.append(whole.report())
        assert reports[0] == reports[1] == reports[2]


def count_beginnings(rows, silent):
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(list)
    turns = in_order([(c, t, r or "", x or "") for c, t, r, x in rows])
    for conv in [*turns, *silent]:
        path = tuple((role, text) for *_, role, text in sorted(turns.get(conv, [])))
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv)
        ends[path].append(conv)
    leaves, saved, out = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = sum(saved[c] for c in children[node]) + ((len(members[node]) - 1) * len(node[-1][1].split()) if node else 0)
        if node:
            children[node[:-1]].append(node)
        ids = ",".join(map(str, sorted(ends[node])))
        parent = min(members[node[:-1]]) if node else None
        out.append((min(members[node]), len(node), parent, len(members[node]), len(children[node]), leaves[node], saved[node], hashlib.sha256(ids.encode()).hexdigest()))
    return sorted(out, key=str)


@pytest.mark.parametrize("block_arcs", [25, 20_000])
def test_trie_counts_every_beginning(spark, monkeypatch, rows, block_arcs):
    monkeypatch.setattr(trie, "BLOCK_ARCS", block_arcs)
    copies = [(conv + 5000 * k, *rest) for k in (1, 2) for conv, *rest in rows if conv < 30]
    turns = spark.createDataFrame([(*r, 1, "x", 2) for r in rows + copies] + [(None, 1, "user", "No conversation.", 1, "x", 2)], SCHEMA)
    silent = spark.createDataFrame([(300,), (-7,), (None,)], "conv_id long")
    found = trie.prefix_trie(turns, silent).collect()
    assert sorted(map(tuple, found), key=str) == count_beginnings(rows + copies, [300, -7])


def test_no_conversations(spark, rows):
    turns = spark.createDataFrame([(*r, 1, "x", 2) for r in rows], SCHEMA).limit(0)
    assert repair.repair_conversations(turns).count() == 0
    assert trie.prefix_trie(turns).count() == 0
