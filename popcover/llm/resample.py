"""Importance resampling: draws the documents that most resemble a target set.

Every run of one to three words is a feature, and features share a fixed
number of buckets by their CRC-32.  A text's separators are collapsed to
single spaces; one overlapped regular expression then finds, at the start of
every word, the spans of the one to three words that begin there.  A bucket's
gain is the log ratio of its shares in the target and in all documents, and a
document weighs the sum of its gains.  Gumbel noise on the weights turns
taking the highest scores into sampling without replacement.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice
from math import floor, log
from zlib import crc32

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from popcover.operators.indexing import with_row_index
from popcover.session import scratch_path

BUCKETS, SEED, MIN_WORDS = 10_000, 42, 20
#: Digits, a-z and all that is not ASCII make words; A-Z count as a-z, and the rest separates.
_BYTES = bytes((b + 32 if 65 <= b <= 90 else b) if chr(b).isalnum() or b > 127 else 32 for b in range(256))
#: Matches before every word, and takes the one to three words that begin there.
_NGRAMS = regex.compile(rb" ([^ ]++)( [^ ]++|)( [^ ]++|)(?![^ ])")
#: Words scanned at a time, so that memory does not grow with a text.
_BLOCK = 1 << 16


def _checksums(words: list[bytes]) -> Iterator[int]:
    """CRC-32 of every run of one to three words, joined by single spaces."""
    for at in range(0, len(words), _BLOCK):
        text = b" ".join([b"", *words[at:at + _BLOCK + 2]])
        for one, two, three in _NGRAMS.findall(text, overlapped=True)[:_BLOCK]:
            yield (crc := crc32(one))
            if two:
                yield (crc := crc32(two, crc))
                if three:
                    yield crc32(three, crc)


def feature_buckets(text: bytes, buckets: int = BUCKETS) -> tuple[int, bytes]:
    """Number of words of a UTF-8 text, and the buckets of its features, two bytes each."""
    words = text.translate(_BYTES).split()
    checksums, found = _checksums(words), []
    while len(block := np.fromiter(islice(checksums, _BLOCK), dtype=np.int64)):
        found.append((block % buckets).astype("<u2").tobytes())
    return len(words), b"".join(found)


def _with_buckets(texts: DataFrame, buckets: int) -> DataFrame:
    """``(id, n_words, buckets)`` of ``(id, text)``, stored under the checkpoint
    folder, where a text's buckets take about as much room as the text."""

    @F.pandas_udf("n_words long, buckets binary")
    def features(column: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([feature_buckets(text, buckets) for text in column], columns=["n_words", "buckets"])

    path = scratch_path(texts.sparkSession, "features")
    texts.select("id", features(F.coalesce("text", F.lit("")).cast("binary")).alias("f")).select("id", "f.*").write.parquet(path)
    return texts.sparkSession.read.parquet(path)


def _totals(features: DataFrame, buckets: int) -> np.ndarray:
    """Features per bucket over all rows; only these totals reach the driver."""

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for held in batch["buckets"]:
                total += np.bincount(np.frombuffer(held, dtype="<u2"), minlength=buckets)
        yield pd.DataFrame({"bucket": np.flatnonzero(total), "n": total[total > 0]})

    total = np.zeros(buckets, dtype=np.int64)
    for bucket, n in features.select("buckets").mapInPandas(add, "bucket int, n long").groupBy("bucket").agg(F.sum("n")).collect():
        total[bucket] = n
    return total


def gains(target: np.ndarray, corpus: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed shares, rounded down."""
    buckets, t_all, s_all = len(corpus), float(target.sum()), float(corpus.sum())
    return np.array([floor(1000 * log((t + 1.0) * (s_all + buckets) / ((s + 1.0) * (t_all + buckets))))
                     for t, s in zip(target.tolist(), corpus.tolist())], dtype=np.int64)


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, id_col: str = "doc_id", text_col: str = "text",
             target_text_col: str = "text", min_words: int = MIN_WORDS, buckets: int = BUCKETS, seed: int = SEED) -> DataFrame:
    """``(id_col, n_features, weight, score, rank)`` for every row of ``docs``.

    Of the rows with ``min_words`` words or more, ``percent`` in a hundred
    (rounded down) are drawn: those with the highest scores, ties to the
    smaller id.  ``rank`` is their order from 1, null for rows not drawn.
    The noise depends on ``seed`` and the id only, so a rerun draws the same.

    A null text has no words, and a null id counts as an empty one.  Repeated
    rows are drawn one by one; other columns are not read.  Without target
    texts the draw prefers rare features; an empty table gives no rows.
    """
    if not 1 <= buckets <= 1 << 16:
        raise ValueError("buckets must be between 1 and 65,536")
    found = _with_buckets(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), buckets)
    wanted = _with_buckets(target.select(F.lit(0).alias("id"), F.col(target_text_col).alias("text")), buckets)
    gain = gains(_totals(wanted, buckets), _totals(found, buckets))

    @F.pandas_udf("long")
    def weigh(column: pd.Series) -> pd.Series:
        return pd.Series([gain[np.frombuffer(held, dtype="<u2")].sum() for held in column], dtype="int64")

    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    n_features = (F.octet_length("buckets") / 2).cast("long")
    scored = (found.select("id", "n_words", n_features.alias("n_features"), weigh("buckets").alias("weight"))
              .withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform)))))
    # One stored, sorted table holds all rows: those that may be drawn come first.
    short = F.col("n_words") < min_words
    order = [short.cast("int"), F.desc("score"), F.col("id"), F.col("n_features"), F.col("weight"), F.col("n_words")]
    placed = with_row_index(scored, order, "place")
    drawn = percent * placed.where(~short).count() // 100
    return placed.select(F.col("id").alias(id_col), "n_features", "weight", "score",
                         F.when(F.col("place") < drawn, F.col("place") + 1).alias("rank"))
