"""Importance resampling against a plain version, on made-up texts."""

import re
from collections import Counter
from hashlib import sha256
from math import floor, log
from random import Random
from zlib import crc32

import numpy as np

from popcover.llm import resample


def features(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
    return len(words), Counter(crc32(" ".join(words[i:i + n]).encode()) % 10_000 for n in (1, 2, 3) for i in range(len(words) - n + 1))


def naive(docs, target, percent):
    found = [(i, *features(t)) for i, t in docs]
    s, t = (sum((f for *_, f in rows), Counter()) for rows in (found, [features(x) for x in target]))
    s_all, t_all = sum(s.values()), sum(t.values())
    gain = {b: floor(1000 * log((t[b] + 1) * (s_all + 10_000) / ((s[b] + 1) * (t_all + 10_000)))) for b in s}
    rows = []
    for i, n, f in found:
        weight = sum(gain[b] * k for b, k in f.items())
        h = int(sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        rows.append((i, n, sum(f.values()), weight, weight + floor(-1000 * log(-log((h + 0.5) / 4294967296)))))
    order = sorted((r for r in rows if r[1] >= 20), key=lambda r: (-r[4], r[0]))
    rank = {r[0]: k for k, r in enumerate(order[:percent * len(order) // 100], start=1)}
    return sorted((i, n, w, sc, rank.get(i)) for i, _, n, w, sc in rows)


def made_up_texts(r: Random, n: int) -> list[str]:
    vocabulary = ["Alpha", "beta", "γάμμα", "x1", "the", "OF", "é", "n\x00m", "it's", "\U0001f642", "_"]
    return [r.choice(["", ".", " - "]) + "".join(r.choice(vocabulary) + r.choice([" ", "  ", "\n", ", "]) for _ in range(r.randrange(60))) for _ in range(n)]


def test_equals_the_plain_version(spark, monkeypatch):
    r = Random(2)
    rows = [*enumerate(made_up_texts(r, 200)), (900, None), (901, ""), (902, "w " * 30), (903, "Word, " * 25)]
    target = made_up_texts(r, 10) + [None]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' AS weight", "2 AS rank", "3 AS id").repartition(5)
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    for percent in (5, 50, 100):
        got = resample.resample(docs, wanted, percent)
        assert got.columns == ["doc_id", "n_features", "weight", "score", "rank"]
        assert sorted(map(tuple, got.collect())) == naive(rows, target, percent)


def test_long_texts_are_scanned_in_blocks(monkeypatch):
    text = " ".join(made_up_texts(Random(4), 40))
    monkeypatch.setattr(resample, "_BLOCK", 7)
    n, buckets = resample.feature_buckets(text.encode())
    assert (n, Counter(np.frombuffer(buckets, dtype="<u2").tolist())) == features(text)


def test_texts_like_the_target_are_drawn(spark):
    # Made-up corpus: every tenth text uses the words of the target.
    r = Random(6)
    text = lambda like: " ".join(r.choice("abcdefgh" if like else "klmnopqrstuv") * 2 for _ in range(40))
    docs = spark.createDataFrame([(i, text(i % 10 == 0)) for i in range(400)], "doc_id long, text string")
    got = resample.resample(docs, spark.createDataFrame([(text(True),)], "text string"), 10).where("rank is not null").collect()
    assert len(got) == 40 and all(row["doc_id"] % 10 == 0 for row in got)


def test_repeated_and_empty_rows(spark):
    docs = spark.createDataFrame([(1, "a b " * 12)] * 3 + [(None, None)], "doc_id long, text string")
    none = docs.limit(0)
    got = resample.resample(docs, none, 70).collect()
    assert sorted(r["rank"] or 0 for r in got) == [0, 0, 1, 2] and len(got) == 4
    assert resample.resample(none, docs).collect() == []
