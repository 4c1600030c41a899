"""Near duplicates: the trie join against comparing every pair."""

import numpy as np
import xxhash

from popcover.llm import simhash
from popcover.llm.components import connected_components


def close_fingerprints(seed: int, centers: int, copies: int) -> np.ndarray:
    """Made-up fingerprints: random ones and others a few bits away from them."""
    r = np.random.default_rng(seed)
    base = r.integers(0, 1 << 63, centers, dtype=np.uint64)
    flips = np.uint64(1) << r.integers(0, 64, (centers, copies, 2), dtype=np.uint64)
    return np.unique(np.concatenate([base, (base[:, None] ^ np.bitwise_xor.reduce(flips, axis=2)).ravel()]))


def test_trie_links_equal_all_pairs():
    a = close_fingerprints(1, 40, 12)
    near = np.bitwise_count(a[:, None] ^ a[None]) <= 2
    want = {(i, j) for i, j in zip(*np.nonzero(near)) if i < j}
    got = [(i, j) for x, y in simhash.trie_links(a, None, 2) for i, j in zip(x, y)]
    assert len(got) == len(set(got)) and set(got) == want
    b = close_fingerprints(1, 25, 20)
    want = set(zip(*np.nonzero(np.bitwise_count(a[:, None] ^ b[None]) <= 2)))
    assert {(i, j) for x, y in simhash.trie_links(a, b, 2) for i, j in zip(x, y)} == want


def test_links_join_the_same_classes_however_the_trie_is_cut(spark):
    values = close_fingerprints(3, 30, 10)
    root = list(range(len(values)))
    for i in range(len(values)):
        for j in np.flatnonzero(np.bitwise_count(values[:i] ^ values[i]) <= 2):
            old, new = root[i], root[j]
            root = [new if x == old else x for x in root]
    want = {frozenset(int(values[k]) for k in range(len(values)) if root[k] == c) for c in set(root)}
    want = {c for c in want if len(c) > 1}
    prints = spark.createDataFrame([(int(v.astype(np.int64)),) for v in values], "fingerprint long")
    for subtree_rows in (1, 50_000):
        links = simhash.fingerprint_links(prints, subtree_rows=subtree_rows)
        classes: dict[int, set[int]] = {}
        for node, component in connected_components(links, "a", "b").collect():
            classes.setdefault(component, set()).add(node % (1 << 64))
        assert {frozenset(c) for c in classes.values()} == want


def test_fingerprint_is_the_majority_of_the_shingles():
    text = "One two\tTHREE\nfour One two three"
    shingles = ["one two three", "two three four", "three four one", "four one two", "one two three"]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.simhash(text) == want
    assert simhash.simhash("Hi") == xxhash.xxh64_intdigest("hi", 42)
    assert simhash.simhash(None) == simhash.simhash(" \n") == 0


def test_odd_rows(spark):
    docs = spark.createDataFrame(
        [(5, "a b c d", "x"), (3, "A b  c D", "y"), (9, None, "z"), (7, "", "z"), (5, "a b c d", "x"), (None, "a b c d", "x"), (8, "w " * 70_000, "z")],
        "doc_id long, text string, fingerprint string")
    got = {(r["doc_id"], r["component_id"]) for r in simhash.near_duplicates(docs).collect()}
    assert got == {(5, 3), (3, 3), (9, 7), (7, 7), (None, 3), (8, 8)}
    kept = simhash.keep_one_per_class(docs)
    assert kept.columns == docs.columns and {r[0] for r in kept.collect()} == {3, 7, 8}
    assert simhash.near_duplicates(docs.limit(0)).collect() == []


def test_components_of_a_path_a_hub_and_a_loop(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, k) for k in range(101, 160)] + [(7, 7), (200, 200), (None, 3)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long"), "a", "b").collect()
    assert sorted(map(tuple, found)) == [(i, 0) for i in range(41)] + [(k, 100) for k in range(100, 160)]
