"""Quality rules: text statistics against plain Python, and the likelihood ratio."""

import re
from collections import defaultdict
from random import Random

from popcover.llm import quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def statistics(text: str) -> tuple[int, int, int, int, int]:
    words, seen, covered = WORD.findall(text), defaultdict(list), set()
    for i in range(len(words) - 7):
        seen[tuple(words[i:i + 8])].append(i)
    for starts in seen.values():
        if len(starts) > 1:
            covered.update(i + k for i in starts for k in range(8))
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


# Made-up texts with repeated words, lines and passages.
TEXTS = ["", " \n\t", "one", "a b c d e f g h", "a b c d e f g h " * 2, "a " * 30, "x\ny\nx\n\n\n x\nx", "é ü 🙂 | # <b> & 50% $ *\x0bz\xa0q",
         "p q r s t u v w x " * 3 + "other words here", " ".join(map(str, range(60))) + " 5 6 7 8 9 10 11 12 13", "k l " * 9000]


def test_statistics(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)) + [(99, None)], "doc_id long, text string").selectExpr("*", "'old' AS n_words", "1 AS score")
    no_labels = spark.createDataFrame([], "doc_id long, good boolean")
    rows = quality.judge(docs, quality.learn_ratio(docs, no_labels)).collect()
    assert len(rows) == len(TEXTS) + 1
    for r in rows:
        want = statistics(TEXTS[r["doc_id"]] if r["doc_id"] < 99 else "")
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == want
        assert r["base_failed"] == (want[0] < 20 or 100 * want[4] > 30 * want[0]) and r["kept"] == (not r["base_failed"])


def test_text_unlike_the_trusted_documents_is_rejected(spark):
    # Made-up corpus: plain sentences, a fifth of them with symbols stuck to the words.
    plain = ["the river runs past quiet fields while people walk along its banks and talk about the weather of the day " + w for w in "abcdefghij" * 4]
    noisy = [" ".join(w + "%%%" for w in t.split()) for t in plain[:10]]
    docs = spark.createDataFrame(list(enumerate(plain + noisy)), "doc_id long, text string")
    labels = docs.where("doc_id < 20").selectExpr("doc_id", "true AS good")
    judged = quality.judge(docs, quality.learn_ratio(docs, labels))
    assert {r["doc_id"] for r in quality.only_kept(judged).collect()} == set(range(40))
    assert quality.only_kept(judged).columns == judged.columns


def test_text_of_unknown_words_is_rejected_in_a_large_vocabulary(spark):
    # Made-up corpus: half of every good text, and all of a bad one, are words that no other text has.
    r = Random(3)
    common = [f"common{i}" for i in range(50)]

    def text(i: int) -> str:
        return " ".join(f"w{r.getrandbits(60)}" if i % 20 == 0 or r.random() < 0.5 else r.choice(common) for _ in range(100))

    docs = spark.createDataFrame([(i, text(i)) for i in range(1000)], "doc_id long, text string").repartition(4).cache()
    labels = docs.where("doc_id % 2 = 0").selectExpr("doc_id", "doc_id % 20 != 0 AS good")
    kept = {r["doc_id"] for r in quality.only_kept(quality.judge(docs, quality.learn_ratio(docs, labels))).collect()}
    assert not any(i % 20 == 0 for i in kept) and len(kept) > 0.95 * 950


def test_best_cut():
    assert quality.best_cut([0.5, 0.1, 0.4], [0.2, 0.0, 0.3]) == 0.4
    assert quality.best_cut([0.5, 0.1], []) == 0.1 and quality.best_cut([], [0.3]) == float("-inf")


def test_without_trusted_documents_or_rows(spark):
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    labels = docs.selectExpr("doc_id", "true AS good")
    for ratio in (quality.learn_ratio(docs, labels.limit(0)), quality.learn_ratio(docs.limit(0), labels)):
        assert ratio.weights.collect() == [] and {r["score"] for r in quality.judge(docs, ratio).collect()} == {0.0}
        assert quality.judge(docs.limit(0), ratio).collect() == []
