"""Near-duplicate texts by SimHash and a binary trie self-join.

A text's fingerprint has a bit set where more than half of its word
shingles' hashes have it set.  Equal fingerprints are collapsed to one row
before anything is joined.  The distinct fingerprints form a binary trie;
two nodes of equal depth are visited together with the number of bits in
which their paths differ, and a pair is dropped once that number exceeds the
allowed distance.  The top of the trie is walked on table counts (at most
``2 ** DEEPEST`` rows), which gives pairs of subtrees; Spark sends each
fingerprint to the pairs its subtree takes part in, and every pair is walked
to the leaves in a task of its own.  A task returns a spanning forest of the
links it found, so the output stays linear in the input however dense a
group of near copies is.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from popcover.llm.components import connected_components
from popcover.session import cut_lineage

SEED = 42
#: Shingles hashed at a time, so that memory does not grow with a text.
BLOCK = 1 << 16
#: Every subtree root lies between these depths; one with more than
#: SUBTREE_ROWS fingerprints is split further until DEEPEST.
SHALLOWEST, DEEPEST, SUBTREE_ROWS = 6, 12, 50_000
#: Node pairs expanded at a time, and the pair size below which fingerprints
#: are compared one by one.
PAIRS_AT_ONCE, LEAF_PAIRS = 1 << 17, 16


def simhash(text: str | None, shingle_words: int = 3) -> int:
    """The 64-bit fingerprint of one text (0 if it has no word).

    Words are runs of characters other than ASCII white space, with A-Z
    lower-cased; a text shorter than a shingle is one shingle.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    rows = [words] if len(words) < shingle_words else zip(*(words[i:] for i in range(shingle_words)))
    hashes = map(xxhash.xxh64_intdigest, map(b" ".join, rows), repeat(SEED))
    total, ones = 0, np.zeros(64, dtype=np.int64)
    while len(block := np.fromiter(islice(hashes, BLOCK), dtype="<u8")):
        total += len(block)
        ones += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def with_fingerprint(docs: DataFrame, text_col: str = "text", shingle_words: int = 3,
                     fingerprint_col: str = "fingerprint") -> DataFrame:
    """``docs`` plus the fingerprint of each whole text, as a signed long."""

    @F.pandas_udf("long")
    def prints(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle_words) for t in texts], dtype="uint64").astype("int64")

    return docs.withColumn(fingerprint_col, prints(F.col(text_col)))


def subtree_pairs(counts: dict[int, int], max_bits: int, subtree_rows: int = SUBTREE_ROWS) -> list[tuple[int, list[int]]]:
    """For each prefix of ``DEEPEST`` bits, the subtree pairs it takes part in.

    A pair number is twice the pair's index, plus 1 for its second subtree.
    """
    leaves: list[tuple[int, int]] = []
    todo = [(0, 0, sorted(counts))]
    while todo:
        depth, path, held = todo.pop()
        if depth == DEEPEST or depth >= SHALLOWEST and sum(counts[p] for p in held) <= subtree_rows:
            leaves.append((depth, path))
            continue
        for bit in (0, 1):
            if child := [p for p in held if p >> (DEEPEST - depth - 1) & 1 == bit]:
                todo.append((depth + 1, 2 * path + bit, child))
    pairs: dict[tuple[int, int], list[int]] = {leaf: [] for leaf in leaves}
    found = 0
    for i, (d, p) in enumerate(leaves):
        for e, q in leaves[i:]:
            shared = min(d, e)
            if ((p >> (d - shared)) ^ (q >> (e - shared))).bit_count() <= max_bits:
                pairs[d, p].append(2 * found)
                if (d, p) != (e, q):
                    pairs[e, q].append(2 * found + 1)
                found += 1
    return [(p, pairs[leaf]) for p in sorted(counts) for leaf in leaves if p >> (DEEPEST - leaf[0]) == leaf[1]]


def trie_links(a: np.ndarray, b: np.ndarray | None, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions ``(i, j)`` of the fingerprints of ``a`` and ``b`` that differ
    in at most ``max_bits`` bits; with ``b`` None, of ``a`` and itself, i < j.

    ``a`` and ``b`` are sorted and hold no value twice, so that a trie node
    is a range of positions.
    """
    own = b is None
    b = a if own else b
    if not len(a) or not len(b):
        return
    # Columns: first and end position in a, in b, next bit, bits that differ.
    todo = [np.array([[0, len(a), 0, len(b), 63, 0]], dtype=np.int64)]
    while todo:
        at = todo.pop()
        if len(at) > PAIRS_AT_ONCE:
            todo += np.array_split(at, 2)
            continue
        sizes = (at[:, 1] - at[:, 0]) * (at[:, 3] - at[:, 2])
        near = (sizes <= LEAF_PAIRS) | (at[:, 4] < 0)
        if near.any():
            n, leaf = sizes[near], at[near]
            row = np.repeat(np.arange(len(n)), n)
            k = np.arange(n.sum()) - np.repeat(n.cumsum() - n, n)
            width = (leaf[:, 3] - leaf[:, 2])[row]
            i, j = leaf[row, 0] + k // width, leaf[row, 2] + k % width
            hit = np.bitwise_count(a[i] ^ b[j]) <= max_bits
            if own:
                hit &= i < j
            if hit.any():
                yield i[hit], j[hit]
        at = at[~near]
        if not len(at):
            continue
        bit = at[:, 4].astype(np.uint64)
        one = np.uint64(1)

        def middle(x: np.ndarray, start: np.ndarray) -> np.ndarray:
            return np.searchsorted(x, (x[start] >> bit | one) << bit)

        am, bm = middle(a, at[:, 0]), middle(b, at[:, 2])
        am, bm = np.minimum(am, at[:, 1]), np.minimum(bm, at[:, 3])
        below = []
        for x, y in ((0, 0), (1, 1), (0, 1), (1, 0)):
            child = np.column_stack([(at[:, 0], am)[x], (am, at[:, 1])[x], (at[:, 2], bm)[y], (bm, at[:, 3])[y],
                                     at[:, 4] - 1, at[:, 5] + (x != y)])
            keep = (child[:, 0] < child[:, 1]) & (child[:, 2] < child[:, 3]) & (child[:, 5] <= max_bits)
            if own and (x, y) == (1, 0):
                keep &= at[:, 0] != at[:, 2]
            below.append(child[keep])
        if len(below := np.concatenate(below)):
            todo.append(below)


def _join_roots(root: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """``root`` with the trees of every ``i`` and ``j`` made one."""
    while True:
        x, y = root[i], root[j]
        apart = x != y
        if not apart.any():
            return root
        np.minimum.at(root, np.maximum(x, y)[apart], np.minimum(x, y)[apart])
        while (root[root] != root).any():
            root = root[root]


def fingerprint_links(prints: DataFrame, fingerprint_col: str = "fingerprint", max_bits: int = 2,
                      subtree_rows: int = SUBTREE_ROWS) -> DataFrame:
    """Links ``(a, b)`` that connect all fingerprints within ``max_bits`` bits.

    ``prints`` holds distinct, non-null fingerprints.  Two fingerprints are
    connected by the result exactly when a chain of close ones joins them.
    """
    spark = prints.sparkSession
    prefix = F.shiftrightunsigned(F.col(fingerprint_col), 64 - DEEPEST).cast("int")
    counts = {r[0]: r[1] for r in prints.groupBy(prefix).count().collect()}  # at most 2 ** DEEPEST rows
    plan = spark.createDataFrame(subtree_pairs(counts, max_bits, subtree_rows), "prefix int, pairs array<int>")
    sent = (prints.select(F.col(fingerprint_col).alias("value"), prefix.alias("prefix"))
            .join(F.broadcast(plan), "prefix")
            .select("value", F.explode("pairs").alias("side"))
            .select("value", F.shiftright("side", 1).alias("pair"), (F.col("side") % 2 == 1).alias("second")))

    def links(rows: pd.DataFrame) -> pd.DataFrame:
        values, second = rows["value"].to_numpy().astype(np.uint64), rows["second"].to_numpy()
        a, b = np.sort(values[~second]), np.sort(values[second])
        both, root = np.concatenate([a, b]), np.arange(len(values))
        for i, j in trie_links(a, b if second.any() else None, max_bits):
            root = _join_roots(root, i, j + len(a) if second.any() else j)
        child = np.flatnonzero(root != np.arange(len(root)))
        return pd.DataFrame({"a": both[child].astype(np.int64), "b": both[root[child]].astype(np.int64)})

    # A subtree pair whose second subtree is empty cannot occur: empty subtrees are not in the plan.
    return sent.groupBy("pair").applyInPandas(links, "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3,
                    max_bits: int = 2) -> DataFrame:
    """``(id_col, fingerprint, component_id)`` for every row of ``docs``.

    ``component_id`` is the smallest id reachable over fingerprints that
    differ in at most ``max_bits`` bits, the row's own included.  A null or
    wordless text has fingerprint 0 and links like any other.  A row with a
    null id keeps its place and takes the class's smallest non-null id.
    Other columns are not read; an empty table gives an empty result.
    """
    rows = cut_lineage(with_fingerprint(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")),
                                        "text", shingle_words).select("id", "fingerprint"))
    prints = rows.groupBy("fingerprint").agg(F.min("id").alias("first"))
    classes = connected_components(fingerprint_links(prints, max_bits=max_bits), "a", "b")
    named = (prints.join(classes, prints["fingerprint"] == classes["node"], "left")
             .select("fingerprint", "first", F.coalesce("component", "fingerprint").alias("class")))
    smallest = named.groupBy("class").agg(F.min("first").alias("component_id"))
    labels = named.join(smallest, "class").select("fingerprint", "component_id")
    return rows.join(labels, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")


def keep_one_per_class(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3,
                       max_bits: int = 2) -> DataFrame:
    """The rows of ``docs`` whose id is the smallest of their near-duplicate class.

    Rows with one id count as one document and stay together; rows with a
    null id are dropped when their class holds a row with an id, else kept.
    """
    classes = near_duplicates(docs, id_col, text_col, shingle_words, max_bits)
    kept = classes.where(F.col(id_col).eqNullSafe(F.col("component_id"))).select(F.col(id_col).alias("_kept")).distinct()
    return docs.join(kept, docs[id_col].eqNullSafe(kept["_kept"]), "left_semi")
