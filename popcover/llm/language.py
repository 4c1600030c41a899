"""Language identification with error-correcting output codes.

Every language has a codeword.  For each of its bits, a binary classifier on
character n-grams tells the languages with a 1 from those with a 0.  A text
gets the language whose codeword fits the classifiers' answers with the least
loss, so a few wrong bits do no harm; where a second codeword fits nearly as
well, the text is flagged as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from random import Random
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
#: Buckets that n-grams are hashed into, as a power of two.
BUCKET_BITS = 14
#: Counted for every bucket beside the real ones.
SMOOTHING = 0.5
#: N-grams without evidence that every text is taken to hold besides its own.
FEW = 4
#: A text is ambiguous when its language gets less than this share of the belief.
CLEAR = 0.9
#: Characters taken at a time, so that memory does not grow with a text.
_SLICE = 1 << 18
_LETTERS = np.array([chr(c).isalpha() for c in range(0x3000)] + [True], dtype=np.uint32)
_FACTOR = np.uint32(0x9E3779B1)


class Model(NamedTuple):
    languages: list[str]
    code: np.ndarray  #: one row of +1 and -1 for each language
    weights: np.ndarray  #: log odds of a 1, by bucket and bit
    trust: np.ndarray  #: weight of each bit's loss


def ngram_buckets(text: str) -> Iterator[np.ndarray]:
    """Buckets of all runs of three letters or spaces of a text, in slices.

    Letters are lower-cased, every run of other characters is one space, and
    the text has a space before and after it; a lone letter is one n-gram.
    """
    last = np.full(1, 32, dtype=np.uint32)
    for at in range(0, len(text), _SLICE):
        end = " " * (at + _SLICE >= len(text))
        chars = np.frombuffer((text[at:at + _SLICE].lower() + end).encode("utf-32-le", "surrogatepass"), dtype="<u4")
        chars = np.concatenate([last, chars * _LETTERS.take(chars, mode="clip") | 32])
        chars = chars[np.concatenate([[True], chars[1:] + chars[:-1] != 64])]
        yield (((chars[:-2] * _FACTOR + chars[1:-1]) * _FACTOR + chars[2:]) * _FACTOR) >> np.uint32(32 - BUCKET_BITS)
        last = chars[-2:]


def codewords(n: int) -> np.ndarray:
    """A codeword of +1 and -1 for each of ``n`` languages.

    With up to five languages there is a bit for every way to part them in
    two; with more, balanced partings are drawn by a fixed seed.
    """
    if n <= 5:
        columns = [[1] + [1 if part >> i & 1 else -1 for i in range(n - 1)] for part in range((1 << max(0, n - 1)) - 1)]
    else:
        r, columns = Random(n), []
        while len(columns) < 6 * n.bit_length():
            column = [1] * (n // 2) + [-1] * (n - n // 2)
            r.shuffle(column)
            columns.append(column)
    return np.array(columns, dtype=np.float64).reshape(len(columns), n).T


def train(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> Model:
    """Classifiers from all rows of ``docs`` with a language.

    Spark counts the n-grams of every language; one row of bucket counts per
    language reaches the driver, however many texts there are.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                total = totals.setdefault(lang, np.zeros(1 << BUCKET_BITS, dtype=np.int64))
                for buckets in ngram_buckets(text):
                    total += np.bincount(buckets, minlength=len(total))
        for lang, total in totals.items():
            yield pd.DataFrame({"lang": lang, "bucket": np.flatnonzero(total), "n": total[total > 0]})

    known = docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).dropna()
    counted = known.mapInPandas(count, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    rows = counted.groupBy("lang").agg(F.collect_list("bucket"), F.collect_list("n")).orderBy("lang").collect()
    shares = np.full((len(rows), 1 << BUCKET_BITS), SMOOTHING)
    for share, (_, buckets, counts) in zip(shares, rows):
        share[buckets] += counts
        share /= share.sum()
    code = codewords(len(rows))
    ones, zeros = (((code == side) / np.maximum(1, (code == side).sum(axis=0))).T @ shares for side in (1, -1))
    weights = np.log(ones / zeros).T if code.size else np.zeros((1 << BUCKET_BITS, 0))
    # Bits whose sides differ more tell more; the mean trust is 1.
    apart = ((ones - zeros) * weights.T).sum(axis=1)
    return Model([r[0] for r in rows], code, weights, apart / apart.mean() if len(apart) else apart)


def identify_text(text: str, model: Model) -> tuple[str, float]:
    """The language of one text and the share of the belief it gets."""
    if not model.languages or not any(map(str.isalpha, text)):
        return UNKNOWN, 0.0
    odds, n = np.zeros(model.code.shape[1]), 0
    for buckets in ngram_buckets(text):
        odds += model.weights[buckets].sum(axis=0)
        n += len(buckets)
    # The mean over a text, and less than it for a few n-grams, which prove little.
    loss = np.logaddexp(0, -model.code * odds / (n + FEW)) @ model.trust
    belief = np.exp(loss.min() - loss)
    return model.languages[int(loss.argmin())], float(1 / belief.sum())


def identify(docs: DataFrame, model: Model, text_col: str = "text") -> DataFrame:
    """``docs`` plus ``lang_pred``, ``score`` (0 to 1) and ``ambiguous``.

    The whole text is read.  A null text, one without a letter, and any text
    under a model without languages is ``und`` with score 0.  Columns of these
    names are replaced, others pass through, and repeated rows stay repeated.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def guess(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([identify_text(t or "", shared.value) for t in texts], columns=["lang", "score"])

    names = [c for c in docs.columns if c not in ("lang_pred", "score", "ambiguous")]
    guessed = docs.select("*", guess(F.col(text_col)).alias("_guess"))
    return guessed.select(*names, F.col("_guess.lang").alias("lang_pred"), F.col("_guess.score").alias("score"),
                          (F.col("_guess.score") < CLEAR).alias("ambiguous"))
