"""Copies, near copies, repeated lines and passages against brute force over small invented documents."""

import hashlib
import re
from collections import Counter, defaultdict

import numpy as np

from hexsite.operators.components import connected_components
from hexsite.llm.exact_copies import mark_exact_copies
from hexsite.llm.near_copies import group_near_copies, neighbourhoods, similar_rows, size_band
from hexsite.llm.passages import COVERS, remove_repeated_passages
from hexsite.llm.repeated_lines import drop_repeated_lines

BLANKS = " \t\n\x0b\x0c\r"
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def collected(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_exact_copies(odd_docs, odd_rows, no_docs):
    groups = defaultdict(list)
    for doc_id, text in odd_rows:
        groups[text].append(doc_id)
    expected = []
    for doc_id, text in odd_rows:
        keep = max((d for d in groups[text] if d is not None), default=None)
        expected.append((doc_id, keep, len(groups[text]), doc_id == keep, hashlib.sha256(text.encode()).hexdigest()))
    assert collected(mark_exact_copies(odd_docs)) == sorted(expected, key=str)
    assert collected(mark_exact_copies(odd_docs, frequent_share=0.5)) == sorted(expected, key=str)
    assert collected(mark_exact_copies(no_docs)) == []


def test_repeated_lines(odd_docs, odd_rows, no_docs):
    def key(line):
        return line.strip(BLANKS).translate(LOWER)

    holders = defaultdict(set)
    for doc_id, text in odd_rows:
        for line in text.split("\n"):
            if len(key(line)) >= 10 and doc_id is not None:
                holders[key(line)].add(doc_id)
    expected = []
    for doc_id, text in odd_rows:
        lines = text.split("\n")
        kept = [x for x in lines if len(holders.get(key(x), ())) < 2 or min(holders[key(x)]) == doc_id]
        expected.append((doc_id, "\n".join(kept), len(lines), len(lines) - len(kept)))
    found = drop_repeated_lines(odd_docs)
    assert collected(found.select("row.doc_id", "kept_text", "n_lines", "n_dropped")) == sorted(expected, key=str)
    assert sum(x[3] for x in expected) > 70
    assert collected(drop_repeated_lines(no_docs)) == []


def test_repeated_passages(odd_docs, odd_rows, no_docs):
    for width in (35, 6, 1):
        words = [(d, t.encode().split()) for d, t in odd_rows]
        seen = Counter(tuple(w[i:i + width]) for _, w in words for i in range(len(w) - width + 1))
        expected = []
        for doc_id, w in words:
            gone = {j for i in range(len(w) - width + 1) if seen[tuple(w[i:i + width])] > 1 for j in range(i, i + width)}
            expected.append((doc_id, len(w), len(gone), b" ".join(x for i, x in enumerate(w) if i not in gone).decode()))
        assert collected(remove_repeated_passages(odd_docs, width)) == sorted(expected, key=str)
    assert collected(remove_repeated_passages(no_docs)) == []


def test_covers_align_any_two_places():
    for period, members in COVERS.items():
        assert {(a - b) % period for a in members for b in members} == set(range(period))


def similar_groups(rows, percent):
    """Smallest id that links of similar documents lead to, comparing every pair."""
    sets = []
    for _, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", text.translate(LOWER))
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= percent * len(a | sets[j]) and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    least = {g: min((rows[i][0] for i in range(len(rows)) if group[i] == g and rows[i][0] is not None), default=None)
             for g in set(group)}
    return [(doc_id, len(s), least[g]) for (doc_id, _), s, g in zip(rows, sets, group)]


def test_near_copies(odd_docs, odd_rows, no_docs, monkeypatch):
    expected = sorted(similar_groups(odd_rows, 80), key=str)
    assert collected(group_near_copies(odd_docs)) == expected
    assert max(Counter(x[2] for x in expected).values()) > 30
    # Blocks so small that neighbourhoods are cut into parts.
    monkeypatch.setattr("hexsite.llm.near_copies.BLOCK_BYTES", 5000)
    assert collected(group_near_copies(odd_docs)) == expected
    assert collected(group_near_copies(no_docs)) == []


def test_similar_rows_tie_what_every_pair_would():
    rng = np.random.default_rng(1)
    base = rng.integers(0, 10**9, 60)
    sets = [np.unique(np.where(rng.random(60) < 0.1, rng.integers(0, 10**9, 60), base)) for _ in range(80)]
    group = list(range(80))
    for a, b in similar_rows(sets, 80):
        group = [group[a] if g == group[b] else g for g in group]
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if 100 * len(np.intersect1d(a, b)) >= 80 * len(np.union1d(a, b)):
                assert group[i] == group[j]


def test_components_of_a_long_chain_and_a_hub(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(1000, 1100)] + [(5, 5)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 100 for i in range(100, 161)} | {i: 7 for i in (7, *range(1000, 1100))}


def test_neighbourhoods_stay_small_along_a_chain(spark):
    """Each set shares one n-gram with the next, so the chain links all of them, but no two are similar."""
    sets = [np.arange(9 * i, 9 * i + 10, dtype=np.int64) for i in range(200)]
    nodes = spark.createDataFrame([(i, s.tobytes(), 80, size_band(10, 80)) for i, s in enumerate(sets)],
                                  "node long, ngrams binary, size int, band int")
    held = defaultdict(set)
    for root, node in neighbourhoods(nodes, 1).collect():
        held[root].add(node)
    assert {(i, i + 1) for i in range(199)} <= {(a, a + 1) for nodes in held.values() for a in nodes if a + 1 in nodes}
    assert max(map(len, held.values())) <= 3
