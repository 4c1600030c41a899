"""Phrases against plain counting, and the guarantee of the summaries."""

import re
from collections import Counter
from random import Random

import numpy as np

from popcover.llm import phrases


def naive(rows, min_count=10, top=2000, cover=50):
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts.update((lang, *words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1))
    found = {}
    for gram, a in counts.items():
        lang, *words = gram
        if len(words) < 2 or a < min_count:
            continue
        if any(100 * counts[g] >= cover * a for g in counts if len(g) == 4 > len(gram) and g[0] == lang and gram[1:] in (g[1:3], g[2:4])):
            continue
        cuts = [(1_000_000 * a * a // (counts[(lang, *words[:k])] * counts[(lang, *words[k:])]), k) for k in range(1, len(words))]
        score, k = min(cuts)
        found.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), counts[(lang, *words[:k])], counts[(lang, *words[k:])]))
    return {(lang, i, p.decode(), -a, left, right, totals[lang], -s)
            for lang, all_ in found.items() for i, (s, a, p, left, right) in enumerate(sorted(all_)[:top], start=1)}


def made_up_rows(r: Random, n: int) -> list[tuple[str | None, str | None]]:
    """Made-up texts of few words, so that phrases recur, with odd separators."""
    vocabulary = ["Alpha", "beta", "γάμμα", "Ünder", "x", "the", "of", "\x00z", "a\xa0b", "\U0001f642"]
    gaps = [" "] * 8 + ["  ", "\t", ", ", ".", "\n", " \r\n", "\x0b", "?! "]
    rows = [(r.choice(["en", "en", "de", None, "und"]), "".join(r.choice(vocabulary) + r.choice(gaps) for _ in range(r.randrange(40)))) for _ in range(n)]
    return [*rows, ("en", None), (None, ""), ("fr", "too few"), *rows[:20]]


def test_equals_plain_counting(spark):
    rows = made_up_rows(Random(5), 300)
    docs = spark.createDataFrame(rows, "lang string, text string").selectExpr("*", "1 AS phrase", "2 AS n", "3 AS size").repartition(5)
    for settings in ({}, {"min_count": 3, "top": 7, "cover_percent": 30}):
        got = {tuple(r) for r in phrases.find_phrases(docs, part_mass=500, **settings).collect()}
        assert got == naive(rows, settings.get("min_count", 10), settings.get("top", 2000), settings.get("cover_percent", 50)) and got


def test_blocks_that_end_inside_a_text(spark, monkeypatch):
    monkeypatch.setattr(phrases, "_BLOCK_WORDS", 7)
    monkeypatch.setattr(phrases, "_SPLIT_BYTES", 11)
    monkeypatch.setattr(phrases, "_MAX_NUMBERS", 9)
    import pandas as pd
    text = b"a b c d e f g h i j k, l m n a b c a b c o p q r s t u v w x y z a b c"
    counts = Counter()
    for codes, n, known in phrases._blocks(iter([pd.DataFrame({"lang": ["en", "de"], "text": [text, b"a b c"]})])):
        for code, k in zip(codes.tolist(), n.tolist()):
            ids = [code >> 42, code >> 21 & 0x1FFFFF, code & 0x1FFFFF]
            counts[known.langs[ids[0]], b" ".join(known.words[i] for i in ids if i)] += k
    want = Counter()
    for lang, whole in (("en", text), ("de", b"a b c")):
        for piece in whole.split(b","):
            w = piece.split()
            want.update((lang, b" ".join(w[i:i + k])) for k in (1, 2, 3) for i in range(len(w) - k + 1))
    assert counts == want


def test_summaries_keep_every_frequent_key():
    r = np.random.default_rng(1)
    keys = np.concatenate([np.repeat(np.arange(40), 10), r.integers(100, 1 << 32, 4000), np.full(900, 7)]).astype(np.uint32)
    r.shuffle(keys)
    summary = phrases.Summary(len(keys) // 10 + 1)
    for part in np.array_split(keys, 37):
        summary.add(*np.unique(part, return_counts=True))
    kept = summary.frequent(10)
    assert set(range(40)) <= set(kept.tolist()) and len(kept) <= summary.capacity


def test_rare_ngrams_do_not_fill_the_bitmap(spark, monkeypatch):
    # One common pair among made-up words that occur once each.
    monkeypatch.setattr(phrases, "_MIN_PARTS", 3)
    rows = [("en", " ".join(f"w{i}x{j}" for j in range(500)) + ", the end") for i in range(40)]
    texts = spark.createDataFrame(rows, "lang string, text string").selectExpr("lang", "CAST(text AS BINARY) AS text")
    bits, _ = phrases._frequent_bitmap(texts, 10, 1 << 22)
    assert 0 < np.unpackbits(bits).sum() <= 2 * 3  # two each for "the", "end" and both


def test_empty_table(spark):
    docs = spark.createDataFrame([], "lang string, text string")
    assert phrases.find_phrases(docs).columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert phrases.find_phrases(docs).collect() == []
