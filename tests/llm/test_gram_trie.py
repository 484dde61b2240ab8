from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from atrium.llm import gram_trie as G


@pytest.mark.parametrize("steps", [[0], [0, 0, 0], [0, 1, 0, 7], [0, 100_000, 3], [0] + [0, 1, 900] * 200])
def test_pointers_come_back(steps):
    values = np.cumsum(steps)
    pointers = G.Pointers(**G.coded_pointers(values))
    assert pointers[np.arange(len(values))].tolist() == values.tolist()


def test_pointers_take_few_bits():
    values = np.cumsum(np.random.default_rng(1).integers(0, 40, 10_000))
    coded = G.coded_pointers(values)
    assert (coded["high"].nbytes + coded["low"].nbytes) * 8 < 7 * len(values)


def test_codes_stay_close():
    p = np.array([0, 1, 0.3, 1e-5, 1e-12])
    assert G.restored(G.quantised(p)) == pytest.approx(p, rel=2.5e-4)


def test_successor_search_matches_plain_lookup(tmp_path):
    rng = np.random.default_rng(2)
    grams = Counter(map(tuple, rng.zipf(1.3, (4000, 3)).clip(0, 60).tolist()))
    pairs = Counter()
    for (a, b, _), n in grams.items():
        pairs[a, b] += n
    after = Counter(a for a, _ in pairs)
    count = Counter()
    for (a, _), n in pairs.items():
        count[a] += n
    listed = sorted(pairs)
    words = np.unique([a for a, _ in listed]).astype(np.uint64)
    levels = G.build(words, (np.array([a for a, _ in listed], np.uint64), np.array([b for _, b in listed], np.uint32), np.array([pairs[p] for p in listed])),
                     (np.array([listed.index(g[:2]) for g in grams]), np.array([g[2] for g in grams], np.uint32), np.array(list(grams.values()))), (words[:0], np.zeros(0)))
    asked = [(a, b, c) for a in range(0, 64, 3) for b in range(0, 64, 5) for c in range(0, 64, 7)]
    first, both = sorted({a for a, _, _ in asked}), sorted({g[:2] for g in asked})
    with G.mapped(levels, str(tmp_path)) as trie:
        total, followers, p2, backoff, p3 = trie.look_up(
            np.array(first, np.uint64), np.full(len(first), len(both) // len(first)), np.array([b for _, b in both], np.uint32),
            np.full(len(both), len(asked) // len(both)), np.array([c for *_, c in asked], np.uint32))
    assert total.tolist() == [count[a] for a in first] and followers.tolist() == [after[a] for a in first]
    assert G.restored(p2) == pytest.approx([max(pairs[p] - 0.75, 0) / max(count[p[0]], 1) for p in both], rel=3e-4)
    assert G.restored(p3) == pytest.approx([max(grams[g] - 0.75, 0) / max(pairs[g[:2]], 1) for g in asked], rel=3e-4)
    different = Counter(g[:2] for g in grams)
    assert G.restored(backoff) == pytest.approx([0.75 * different[p] / max(pairs[p], 1) for p in both], rel=3e-4)
    assert list(tmp_path.iterdir()) == []
