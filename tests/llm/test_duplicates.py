import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import xxhash

from quire.llm.components import connected_components
from quire.llm.simhash import find_links, group_near_duplicates, link_sorted, plan_search
from quire.llm.vectors import group_near_vectors, grow_tree, leaves_of, place_vectors


def components(nodes, links):
    root = {n: n for n in nodes}

    def top(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = sorted((top(a), top(b)))
        root[b] = a
    return {n: top(n) for n in nodes}


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), seed=42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_components_of_paths_stars_and_loops(spark):
    path = [(i, i + 1) for i in range(40)]
    edges = [*path, (100, 50), (100, 60), (100, 50), (7, 7), (None, 3)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    assert got == {**{i: 0 for i in range(41)}, 50: 50, 60: 50, 100: 50}
    assert connected_components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0


def test_near_duplicate_texts_equal_brute_force(spark):
    # Invented texts: copies, edited copies, and rows without words.
    draw = random.Random(4)
    base = [" ".join(draw.choice("Alpha beta gamma delta épsilon zeta eta".split()) + str(draw.randint(0, 50)) for _ in range(300)) for _ in range(8)]
    near = [re.sub(r"\w+$", f"end{i}", b) for i in range(4) for b in base]
    texts = [*base, *near, base[0].upper(), base[0], None, "", " \n", "one", "One", "one two"]
    rows = [(i + 10, t, "x") for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, component_id string")
    prints = {i: plain_fingerprint(t) for i, t, _ in rows}
    near = [(a, b) for a, b in combinations(prints, 2) if (prints[a] ^ prints[b]).bit_count() <= 2]
    got = {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in group_near_duplicates(df).collect()}
    assert got == {i: (prints[i], c) for i, c in components(prints, near).items()}
    assert group_near_duplicates(df.limit(0)).count() == 0


def test_links_connect_all_near_fingerprints(spark):
    draw = np.random.default_rng(5)
    centre = draw.integers(-(2**63), 2**63 - 1, 30)
    values = {int(c) for c in centre}
    for c in centre.tolist():
        for _ in range(20):
            change = sum(1 << int(b) for b in draw.integers(0, 62, 2))
            values.add(c ^ change)
    links = [(a, b) for a, b in combinations(values, 2) if ((a ^ b) % 2**64).bit_count() <= 2]
    df = spark.createDataFrame([(v,) for v in values], "bits bigint")
    found = [(r.a, r.b) for r in find_links(df, 2).collect()]
    assert components(values, found) == components(values, links)
    assert len(found) <= 3 * len(values)


def test_tolerances_add_up_to_a_complete_search():
    both = np.full((64, 64), 250.0)
    np.fill_diagonal(both, 500.0)
    for total in (1000, 10**9):
        plan = plan_search(both * total / 1000, total, 2)
        assert plan and all(tolerance >= 0 for _, tolerance in plan)
    a, b = link_sorted(np.array([1, 1, 1, 2]), np.array([0, 1, 3, 0]), 1)
    assert sorted(zip(a.tolist(), b.tolist())) == [(0, 1), (0, 3)]


def test_near_vectors_equal_brute_force(spark):
    draw = np.random.default_rng(6)
    base = draw.standard_normal((1500, 16))
    group = base[0] + 0.05 * draw.standard_normal((900, 16))  # one large group of near copies
    x = np.vstack([base, base[:40] + 0.08 * draw.standard_normal((40, 16)), group]).astype(np.float32)
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0, 2.0], x[3].tolist(), x[3].tolist()]
    vectors = [*x.tolist(), *odd]
    rows = [(i + 5, v, 1) for i, v in enumerate(vectors)]
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, n_links int")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in group_near_vectors(df).collect()}
    y = np.vstack([x, np.zeros((6, 16)), x[[3, 3]]]).astype(float)
    size = np.linalg.norm(y, axis=1, keepdims=True)
    y = y / np.where(size > 0, size, 1)
    near = y @ y.T >= 0.95
    np.fill_diagonal(near, False)
    named = components(range(5, len(y) + 5), (np.argwhere(np.triu(near)) + 5).tolist())
    links = np.array([got[i + 5][0] for i in range(len(y))])
    assert (links <= near.sum(1)).all() and links.sum() >= 0.99 * near.sum()
    assert np.mean([got[i][1] == c for i, c in named.items()]) >= 0.995
    assert all(kept == (i == c) for i, (_, c, kept) in got.items())
    assert group_near_vectors(df.limit(0)).count() == 0


def test_loose_groups_do_not_multiply_in_a_tree():
    draw = np.random.default_rng(7)
    for cosine in (0.96, 0.97):
        x = draw.standard_normal((9000, 64))
        x[:3000] = x[0] / np.linalg.norm(x[0]) + np.sqrt((1 / cosine - 1) / 64) * x[:3000]
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        reached = list(leaves_of(grow_tree(x, 1.0, 0.95, 3), x, 0.95, 3))
        assert len(reached) > 1 and sum(map(len, reached)) < 4 * len(x)


def test_large_leaves_are_split_again(spark):
    draw = np.random.default_rng(8)
    x = draw.standard_normal((6000, 64))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    change = draw.standard_normal((1000, 64))
    change -= (change * x[:1000]).sum(1, keepdims=True) * x[:1000]
    change /= np.linalg.norm(change, axis=1, keepdims=True)
    near = 0.952 * x[:1000] + np.sqrt(1 - 0.952**2) * change  # pairs only just similar enough
    group = x[0] + 0.01 * draw.standard_normal((900, 64))
    rows = [(i, v) for i, v in enumerate(np.vstack([x, near, group]).tolist())]
    nodes = spark.createDataFrame(rows, "node bigint, v array<float>")
    placed = {r.node: set(r.leaves) for r in place_vectors(nodes, 0.95, leaf=50, sample=200).collect()}
    assert len(placed) == len(rows)
    assert np.mean([bool(placed[i] & placed[6000 + i]) for i in range(1000)]) >= 0.99
    held = Counter(leaf for i, leaves in placed.items() if 0 < i < 6000 for leaf in leaves)
    assert max(held.values()) <= 600 and np.mean(list(held.values())) < 100
    assert all(placed[7000] & placed[i] for i in range(7001, 7900))
