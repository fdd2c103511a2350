"""Prefix trie, periodic runs and copied passages against brute-force versions."""

from __future__ import annotations

import hashlib
import itertools
import random

import numpy as np
import pytest

from candleworks.llm import contamination, periodic, prefix_trie


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


# Periodic runs -----------------------------------------------------------


def runs_by_trial(words, least: int) -> list[tuple[int, int, int]]:
    """Every stretch tried for every period."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end - start >= period and end + period - start >= least:
                found.setdefault((start, end + period - start), period)
            start = max(end, start + 1)
    return sorted((s, n, p) for (s, n), p in found.items())


def found_runs(texts, least: int) -> list[list[tuple[int, int, int]]]:
    codes = np.array([ord(c) for t in texts for c in t], dtype=np.int64)
    text = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    starts = np.cumsum([0] + [len(t) for t in texts])
    out = [[] for _ in texts]
    for start, length, period in periodic.find_runs(codes, text, least).tolist():
        own = text[start]
        out[own].append((start - int(starts[own]), length, period))
    return [sorted(rows) for rows in out]


def test_runs_equal_those_found_by_trial():
    texts = ["".join(t) for n in range(13) for t in itertools.product("ab", repeat=n)]
    rng = random.Random(3)
    for _ in range(3000):
        unit = "".join(rng.choice("aab") for _ in range(rng.randint(1, 16)))
        other = rng.choice(["ab", "aab", "abb"]) * 5
        cut = [other[: rng.randint(1, 10)] for _ in range(2)] * 2
        texts.append("".join(rng.choice("ab") for _ in range(rng.randint(0, 6))) + unit * 2 + unit[:5] + "".join(cut))
    for least in (2, 12):
        assert found_runs(texts, least) == [runs_by_trial(t, least) for t in texts]


def test_documents_with_runs_collapse(spark):
    loop = " ".join(["x"] + ["one two three"] * 5 + ["End"])
    texts = [None, "", " \n ", "word " * 5000, loop, loop, "a b c"]
    rows = [(None if i == 5 else i, t, "clash") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    found = {r["doc_id"]: r for r in periodic.periodic_runs(docs).collect()}
    assert [found[i]["collapsed"] for i in (0, 1, 2, 3, 4, 6)] == ["", "", "", "word", "x one two three End", "a b c"]
    assert found[None]["collapsed"] == found[4]["collapsed"]
    summary = {r["doc_id"]: r for r in periodic.run_summary(docs).collect()}
    assert summary[4][1:6] == (1, 1, 15, 3, 5000) and summary[4]["runs_sha256"] == sha("1,15,3\n")
    assert summary[6][1:6] == (0, None, None, None, None) and summary[6]["runs_sha256"] == sha("")
    assert periodic.run_summary(docs.limit(0)).count() == 0


# Copied passages ---------------------------------------------------------


def passages_by_trial(words: list[bytes], items: dict[int, list[bytes]], window: int):
    hit, names = set(), set()
    for item, own in items.items():
        size = min(window, len(own))
        parts = {tuple(own[i : i + size]) for i in range(len(own) - size + 1)} if own else set()
        for at in range(len(words) - size + 1):
            if tuple(words[at : at + size]) in parts:
                hit |= set(range(at, at + size))
                names.add(item)
    return hit, names


def test_passages_equal_those_found_by_trial():
    rng = random.Random(5)
    for _ in range(300):
        letters = [b"a", b"b", b"c", b"d"][: rng.randint(1, 4)]
        draw = lambda most: [rng.choice(letters) for _ in range(rng.randint(0, most))]
        items = {i: draw(14) for i in range(rng.randint(0, 5))}
        window = rng.randint(1, 6)
        automaton = contamination.Automaton(list(items.items()), window)
        for _ in range(6):
            words = draw(20) + [b"unknown"] + draw(20)
            spans, names = automaton.matches(words)
            assert ({w for a, b in spans for w in range(a, b)}, names) == passages_by_trial(words, items, window)
            assert all(a[1] < b[0] for a, b in zip(spans, spans[1:]))


@pytest.mark.parametrize("block_bytes", [1 << 20, 40])
def test_copied_passages_are_cut_out(spark, block_bytes):
    items = [(1, "Alpha beta gamma delta, epsilon zeta."), (2, "short one"), (3, None), (None, "kept words"), (2, "short one")]
    texts = [None, "", "?!", "So: ALPHA beta; gamma delta epsilon - zeta, he said with many other words after it.", "short ONE", "kept words é"]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = contamination.copied_passages(docs, benchmark, window=4, block_bytes=block_bytes).collect()
    found = {r["doc_id"]: (r["n_words"], [tuple(s) for s in r["spans"]], r["items"]) for r in found}
    assert found == {
        0: (0, [], []), 1: (0, [], []), 2: (0, [], []), 3: (15, [(1, 6)], [1]), 4: (2, [(0, 2)], [2]), 5: (3, [], []),
    }
    clean = {r["doc_id"]: r["text"] for r in contamination.decontaminated(docs, benchmark, window=4).collect()}
    assert clean == {0: None, 1: "", 2: "?!", 3: "So: , he said with many other words after it.", 5: "kept words é"}
    assert contamination.copied_passages(docs, benchmark.limit(0)).where("size(spans) > 0").count() == 0
    assert contamination.copied_passages(docs.limit(0), benchmark).count() == 0


# Prefix trie -------------------------------------------------------------


def nodes_by_trial(convs: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members: dict[tuple, list[int]] = {}
    for conv_id, turns in convs.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    rows = set()
    for node, ids in members.items():
        below = [n for n in members if n[: len(node)] == node]
        inner = {n[:-1] for n in below if n}
        ends = ",".join(str(c) for c in sorted(ids) if len(convs[c]) == len(node))
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n)
        children = sum(len(n) == len(node) + 1 for n in below)
        leaves = sum(n not in inner for n in below)
        parent = min(members[node[:-1]]) if node else None
        rows.add((min(ids), len(node), parent, len(ids), children, leaves, saved, sha(ends)))
    return rows


def test_trie_equals_all_prefixes(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "IDS_IN_PIECE", 16)
    rng = random.Random(7)
    convs = {}
    for conv_id in range(300):
        base = convs[rng.randrange(conv_id)] if conv_id and rng.random() < 0.8 else []
        own = [(rng.choice("us"), rng.choice(["", "é", "yes", "no"])) for _ in range(rng.choice([0, 0, 1, 2, 12]))]
        convs[conv_id] = base[: rng.randint(0, len(base) + 2)] + own
    rows = [(c, None if i == 0 else i, r, t or None, 1) for c, turns in convs.items() for i, (r, t) in enumerate(turns)]
    rng.shuffle(rows)
    schema = "conv_id long, turn long, role string, text string, depth long"
    turns = spark.createDataFrame([*rows, (None, 0, "u", "lost", 1)], schema)
    turnless = spark.createDataFrame([(c,) for c in convs], "conv_id long")
    found = [tuple(r) for r in prefix_trie.prefix_nodes(turns, turnless).collect()]
    assert len(found) == len(set(found)) and set(found) == nodes_by_trial(convs)
    assert prefix_trie.prefix_nodes(turns.limit(0)).count() == 0


def test_trie_finds_exit_nodes_by_few_look_ups():
    trie = prefix_trie.ZFastTrie()
    path = [i.to_bytes(16) for i in range(1000)]
    trie.insert(1, path, [1] * 1000)
    trie.insert(2, path[:700] + [b"other"], [1] * 701)
    assert trie.exit_node(path[:900]).high == 999 and trie.exit_node(path[:650]).high == 699
    assert len(trie.nodes) == 4 and len(list(trie.expanded())) == 1001
