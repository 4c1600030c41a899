"""Language identification on made-up languages, and odd texts."""

from random import Random

import numpy as np
import pytest

from popcover.llm import language

# Made-up languages: each builds its words from syllables of its own and a few shared ones.
SYLLABLES = {"aa": "ba lo mi ren tos", "bb": "sch ei tung ren lo", "cc": "é oi ment aux tos", "dd": "ñ cion dor mi lo",
             "ee": "ψ αλ ον ren mi", "ff": "kä nen lla tos lo", "gg": "wy cz ski ba ren"}


def texts(r: Random, langs: list[str], each: int) -> list[tuple[str, str]]:
    def word(lang: str) -> str:
        return "".join(r.choice(SYLLABLES[lang].split()) for _ in range(r.randrange(1, 4)))

    return [(lang, " ".join(word(lang) for _ in range(r.randrange(5, 60))).capitalize() + ".") for lang in langs for _ in range(each)]


@pytest.mark.parametrize("n", [1, 2, 4, 7])
def test_held_out_accuracy(spark, n):
    rows = texts(Random(n), sorted(SYLLABLES)[:n], 60)
    docs = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "id long, lang string, text string").repartition(4)
    model = language.train(docs.where("id % 3 != 1"))
    got = language.identify(docs.where("id % 3 = 1"), model).collect()
    assert len(got) == 20 * n and np.mean([r["lang"] == r["lang_pred"] for r in got]) > 0.97
    assert all(0 <= r["score"] <= 1 for r in got)


@pytest.mark.parametrize("n", [0, 1, 2, 3, 5, 6, 30])
def test_codewords_differ(n):
    code = language.codewords(n)
    assert len(code) == n
    apart = (code[:, None] != code[None]).sum(axis=2)[~np.eye(n, dtype=bool)]
    assert not len(apart) or apart.min() >= {2: 1, 3: 2, 5: 8}.get(n, 3)
    assert all(abs(column.sum()) < n for column in code.T)


def test_slices_change_nothing(monkeypatch):
    text = "  Ab, c!\n\nÄöx ψαλ 12 3d \U0001f642 Z"
    whole = np.concatenate(list(language.ngram_buckets(text)))
    for size in (1, 2, 3, 7):
        monkeypatch.setattr(language, "_SLICE", size)
        assert np.concatenate(list(language.ngram_buckets(text))).tolist() == whole.tolist()


def test_a_mixed_text_is_ambiguous(spark):
    r = Random(9)
    model = language.train(spark.createDataFrame(texts(r, ["aa", "bb", "cc"], 40), "lang string, text string"))
    one, other = (" ".join(t for _, t in texts(r, [lang], 20)) for lang in ("aa", "bb"))
    assert language.identify_text(one, model)[0] == "aa" and language.identify_text(one, model)[1] > language.CLEAR
    assert language.identify_text(one + " " + other[:len(one)], model)[1] < language.identify_text(one, model)[1]


def test_odd_rows(spark):
    rows = [(1, "aa", None), (2, "aa", ""), (3, None, "12 34 ?!"), (4, None, "balo"), (4, None, "balo"), (5, "aa", "balo " * 70_000)]
    docs = spark.createDataFrame(rows, "id long, lang string, text string").selectExpr("*", "'old' AS score", "1 AS ambiguous")
    got = language.identify(docs, language.train(docs))
    assert got.columns == ["id", "lang", "text", "lang_pred", "score", "ambiguous"]
    assert sorted((r["id"], r["lang_pred"]) for r in got.collect()) == [(1, "und"), (2, "und"), (3, "und"), (4, "aa"), (4, "aa"), (5, "aa")]
    nothing = language.train(docs.limit(0))
    assert {r["lang_pred"] for r in language.identify(docs, nothing).collect()} == {"und"}
    assert language.identify(docs.limit(0), nothing).collect() == []
