"""Phrases: runs of two or three words that belong together, per language.

The corpus is read twice.  The first reading counts hashed n-grams with
Misra-Gries summaries, one for each part of the hash range.  A summary that
holds more counters than the part's mass divided by the least count loses
none of the frequent n-grams, so all of them survive and most others do not.
The survivors become a bitmap of bounded size.  The second reading counts the
n-grams that the bitmap lets through by their text, which is exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from popcover.session import cut_lineage

#: Number of words in the longest phrase.
LONGEST = 3
#: Language of rows without one.
NO_LANGUAGE = "und"
#: Lower case, and one byte each for the ends of pieces and for other white space.
_BYTES = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\x0b\x0c\r\t", b"abcdefghijklmnopqrstuvwxyz\n\n\n\n\n\n\n\n\n ")
#: Bytes split at a time, words held and the most numbers given out in a block.
_SPLIT_BYTES, _BLOCK_WORDS, _MAX_NUMBERS = 1 << 19, 1 << 19, 1 << 20
#: Counted n-grams handed to Spark at a time.
_ROWS = 1 << 16
#: A word's number takes this many bits of an n-gram's code; 0 is no word and 1 the end of a piece.
_BITS = 21
#: About how many n-grams one summary counts at most, the fewest summaries and the
#: largest bitmap (64 MB) as powers of two.  Many parts keep the rows sent to them small.
_PART_MASS, _MIN_PARTS, _MAX_BITMAP = 1 << 22, 12, 29
#: Counters that every summary may hold.  A part with fewer different n-grams is counted exactly.
_COUNTERS = 1 << 20
#: Parts in which a language's phrases are ranked at first.
RANK_PARTS = 64
_MIX = np.uint64(0x9E3779B97F4A7C15)


class _Vocabulary:
    """The words of a block with their languages and hashes; a word's number is its place."""

    def __init__(self) -> None:
        self.langs, self.words, self.hashes = ["", ""], [b"", b"\n"], [0, 0]

    def numbers(self, lang: str, pieces: list[bytes]) -> np.ndarray:
        """The words of ``pieces``, all in a language not met before, as numbers."""
        # What goes ahead makes no word and the end of a piece the first two entries.
        tokens = pc.split_pattern(pa.array([b" \n ", *pieces], pa.binary()), b" ").flatten().dictionary_encode()
        words = tokens.dictionary.to_pylist()[2:]
        ids = tokens.indices.to_numpy().astype(np.int64)
        ids = ids[ids > 0]
        ids[ids > 1] += len(self.words) - 2
        self.langs += [lang] * len(words)
        self.words += words
        self.hashes += map(xxhash.xxh64_intdigest, words, repeat(xxhash.xxh32_intdigest(lang.encode())))
        return ids


def _split(text: bytes) -> Iterator[bytes]:
    text = text.translate(_BYTES).replace(b"\n", b" \n ")
    at = 0
    while at < len(text):
        end = text.find(b" ", at + _SPLIT_BYTES)
        end = len(text) if end < 0 else end
        yield text[at:end]
        at = end + 1


def _blocks(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[np.ndarray, np.ndarray, _Vocabulary]]:
    """The n-grams of ``(lang, text)`` rows in blocks: codes of the different
    ones, how often each occurs, and the words behind the numbers."""
    held: dict[str, list[bytes]] = {}
    size = 0

    def count(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        a, b, c = ids[:-2], ids[1:-1], ids[2:]
        one, two = a > 1, (a > 1) & (b > 1)
        three = two & (c > 1)
        pairs = a << 2 * _BITS | b << _BITS
        return np.unique(np.concatenate([a[one] << 2 * _BITS, pairs[two], pairs[three] | c[three]]), return_counts=True)

    ends = np.ones(LONGEST - 1, dtype=np.int64)
    for batch in batches:
        for lang, text in zip(batch["lang"], batch["text"]):
            for piece in _split(text + b"\n"):
                held.setdefault(lang, []).append(piece)
                size += piece.count(b" ") + 1
                if size >= min(_BLOCK_WORDS, _MAX_NUMBERS):
                    vocabulary, last = _Vocabulary(), held.pop(lang)
                    whole = [part for other, pieces in held.items() for part in (vocabulary.numbers(other, pieces), ends)]
                    ids = np.concatenate([*whole, vocabulary.numbers(lang, last)])
                    yield *count(ids), vocabulary
                    # The next n-grams of this text may begin with these.
                    held, size = {lang: [b" ".join(vocabulary.words[i] for i in ids[1 - LONGEST:])]}, LONGEST - 1
    if held:
        vocabulary = _Vocabulary()
        yield *count(np.concatenate([part for lang, pieces in held.items() for part in (vocabulary.numbers(lang, pieces), ends)])), vocabulary


def _hashes(codes: np.ndarray, vocabulary: _Vocabulary) -> np.ndarray:
    """A 64-bit hash of every n-gram and its language."""
    word = np.array(vocabulary.hashes, dtype=np.uint64)
    mask = (1 << _BITS) - 1
    mixed = np.zeros(len(codes), dtype=np.uint64)
    for place in (2, 1, 0):
        mixed = (mixed ^ mixed >> np.uint64(29)) * _MIX + word[codes >> place * _BITS & mask]
    mixed = (mixed ^ mixed >> np.uint64(32)) * _MIX
    return mixed ^ mixed >> np.uint64(32)


class Summary:
    """A Misra-Gries summary of 32-bit keys with at most ``capacity`` counters.

    With a capacity above ``mass / least``, where ``mass`` is the sum of all
    counts added, every key counted ``least`` times or more is in
    ``frequent(least)``.  Summaries merge by adding one's counters to another.
    """

    def __init__(self, capacity: int):
        self.capacity, self.lost, self._added = capacity, 0, 0
        self.keys, self.counts = np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.uint64)
        self._waiting: list[np.ndarray] = []

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self._waiting.append(keys.astype(np.uint64) << np.uint64(32) | counts.astype(np.uint64))
        self._added += len(keys)
        if self._added >= self.capacity:
            self._merge()

    def _merge(self) -> None:
        packed = np.sort(np.concatenate([self.keys << np.uint64(32) | self.counts, *self._waiting]))
        self._waiting, self._added = [], 0
        keys = packed >> np.uint64(32)
        starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, dtype=np.int64)
        # A count far above any least count may stop growing.
        counts = np.minimum(np.add.reduceat(packed & np.uint64(0xFFFFFFFF), starts), np.uint64(1 << 31)) if len(keys) else packed
        keys = keys[starts]
        if len(keys) > self.capacity:
            at = len(keys) - self.capacity - 1
            cut = np.partition(counts, at)[at]
            left = counts > cut
            keys, counts, self.lost = keys[left], counts[left] - cut, self.lost + int(cut)
        self.keys, self.counts = keys, counts

    def frequent(self, least: int) -> np.ndarray:
        """Keys that may have been counted ``least`` times, in order."""
        self._merge()
        return self.keys[self.counts + np.uint64(self.lost) >= least]


def _slots(keys: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The two places of a 32-bit key among ``2 ** bits``."""
    return keys >> np.uint64(32 - bits), keys & np.uint64((1 << bits) - 1)


def _frequent_bitmap(texts: DataFrame, min_count: int, part_mass: int) -> tuple[np.ndarray, int]:
    """Bits of which each frequent n-gram has set two, and the bits of a hash that name its part."""
    chars = texts.agg(F.sum(F.length("text"))).first()[0] or 0  # bytes; a word takes two with its end
    mass = LONGEST * (chars // 2 + 1)
    part_bits = max(_MIN_PARTS, (mass // part_mass).bit_length())
    map_bits = max(part_bits + 3, min(_MAX_BITMAP, (8 * mass // min_count).bit_length()))

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        masses = np.zeros(1 << part_bits, dtype=np.int64)
        for codes, counts, vocabulary in _blocks(batch.to_pandas() for batch in batches):
            hashes = _hashes(codes, vocabulary)
            order = np.argsort(hashes)
            hashes, counts = hashes[order], np.minimum(counts[order], (1 << 32) - 1)
            part = (hashes >> np.uint64(64 - part_bits)).astype(np.int64)
            masses += np.bincount(part, counts, len(masses)).astype(np.int64)
            first = np.flatnonzero(np.diff(part, prepend=-1))
            ends = pa.py_buffer(np.append(first, len(part)).astype(np.int32) * 4)
            keys, counts = (pa.Array.from_buffers(pa.binary(), len(first), [None, ends, pa.py_buffer(a.astype("<u4"))])
                            for a in (hashes >> np.uint64(32 - part_bits) & np.uint64(0xFFFFFFFF), counts))
            yield pa.RecordBatch.from_arrays([pa.array(part[first]), pa.array(np.zeros(len(first), dtype=np.int64)), keys, counts],
                                             ["part", "mass", "keys", "counts"])
        # The mass of a part is sorted ahead of its counters, since it sets the capacity.
        held = np.flatnonzero(masses)
        none = pa.nulls(len(held), pa.binary())
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(masses[held]), none, none], ["part", "mass", "keys", "counts"])

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, mass, summary = None, 0, None

        def bits() -> pd.DataFrame:
            slots = np.zeros(1 << (map_bits - part_bits), dtype=bool)
            if summary is not None:
                for places in _slots(summary.frequent(min_count), map_bits - part_bits):
                    slots[places] = True
            return pd.DataFrame({"part": [part], "bits": [np.packbits(slots, bitorder="little").tobytes()]})

        for batch in batches:
            for p, m, keys, counts in batch.itertuples(index=False):
                if p != part:
                    if part is not None:
                        yield bits()
                    part, mass, summary = p, 0, None
                mass += m
                if keys is not None:
                    summary = summary or Summary(max(mass // min_count + 1, _COUNTERS))
                    summary.add(np.frombuffer(keys, dtype="<u4"), np.frombuffer(counts, dtype="<u4"))
        if part is not None:
            yield bits()

    summaries = texts.mapInArrow(summarise, "part long, mass long, keys binary, counts binary")
    merged = summaries.repartition("part").sortWithinPartitions("part", F.desc("mass")).mapInPandas(merge, "part long, bits binary")
    size = 1 << (map_bits - part_bits - 3)
    bitmap = np.zeros(size << part_bits, dtype=np.uint8)
    for part, bits in merged.collect():  # as large as the bitmap
        bitmap[part * size:(part + 1) * size] = np.frombuffer(bits, dtype=np.uint8)
    return bitmap, part_bits


def count_ngrams(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", min_count: int = 10,
                 part_mass: int = _PART_MASS) -> DataFrame:
    """``(lang, phrase, size, n)``: all runs of one to three words that occur
    ``min_count`` times or more in a language, with their exact counts.

    A row with size 0 and a null phrase holds the language's number of words.
    """
    texts = docs.select(F.coalesce(F.col(lang_col), F.lit(NO_LANGUAGE)).alias("lang"),
                        F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    bits, part_bits = _frequent_bitmap(texts, min_count, part_mass)
    bitmap = docs.sparkSession.sparkContext.broadcast(bits)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = bitmap.value
        slot_bits = len(known).bit_length() + 2 - part_bits
        mask = (1 << _BITS) - 1
        names = ["lang", "phrase", "size", "n"]
        for codes, counts, vocabulary in _blocks(batch.to_pandas() for batch in batches):
            single = codes & ((1 << 2 * _BITS) - 1) == 0
            total = pd.Series(counts[single]).groupby(np.array(vocabulary.langs, dtype=object)[codes[single] >> 2 * _BITS]).sum()
            yield pa.RecordBatch.from_arrays([pa.array(total.index, pa.string()), pa.nulls(len(total), pa.binary()),
                                              pa.array(np.zeros(len(total), dtype=np.int32)), pa.array(total.to_numpy(np.int64))], names)
            hashes = _hashes(codes, vocabulary)
            part = hashes >> np.uint64(64 - part_bits) << np.uint64(slot_bits)
            frequent = np.ones(len(codes), dtype=bool)
            for places in _slots(hashes >> np.uint64(32 - part_bits) & np.uint64(0xFFFFFFFF), slot_bits):
                places |= part
                frequent &= known[places >> np.uint64(3)] >> (places & np.uint64(7)).astype(np.uint8) & 1 > 0
            codes, counts = codes[frequent], counts[frequent]
            langs, words = pa.array(vocabulary.langs, pa.string()), pa.array([None, *vocabulary.words[1:]], pa.binary())
            for at in range(0, len(codes), _ROWS):
                numbers = [codes[at:at + _ROWS] >> place * _BITS & mask for place in (2, 1, 0)]
                phrase = pc.binary_join_element_wise(*[words.take(pa.array(i)) for i in numbers], pa.scalar(b" ", pa.binary()), null_handling="skip")
                size = sum((i > 0).astype(np.int32) for i in numbers)
                yield pa.RecordBatch.from_arrays([langs.take(pa.array(numbers[0])), phrase, pa.array(size), pa.array(counts[at:at + _ROWS])], names)

    counted = texts.mapInArrow(count, "lang string, phrase binary, size int, n long")
    return (counted.groupBy("lang", F.col("phrase").cast("string").alias("phrase"), "size").agg(F.sum("n").alias("n"))
            .where((F.col("n") >= min_count) | (F.col("size") == 0)))


def find_phrases(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", min_count: int = 10, top: int = 2000,
                 cover_percent: int = 50, part_mass: int = _PART_MASS) -> DataFrame:
    """The ``top`` phrases of every language: ``(lang, rank, phrase, a, l, r, n, score)``.

    Texts are lower-cased (A-Z) and cut into pieces at ``.,;:!?`` and line
    ends; a phrase is two or three words inside a piece that occur ``a`` times,
    at least ``min_count``.  Cut in two, with ``l`` and ``r`` occurrences of its
    parts, it scores ``a * a / (l * r)`` in millionths, at its worst cut.
    A phrase is left out when a longer one holds it and occurs in
    ``cover_percent`` or more of its places.  ``n`` counts the language's words.

    A null text is empty, and a null language is ``und``.  Repeated rows count
    each time, ties go to the more frequent and then to the first phrase in
    byte order, other columns are not read, and an empty table gives no rows.
    """
    counted = cut_lineage(count_ngrams(docs, text_col, lang_col, min_count, part_mass))
    grams = counted.where("size > 0")
    words = F.split("phrase", " ")
    phrases = grams.where("size > 1").select("lang", "phrase", "size", F.col("n").alias("a"), words.alias("words"))
    part = grams.select("lang", "phrase", "n")
    cuts = (phrases.select("*", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
            .withColumn("left", F.array_join(F.slice("words", 1, F.col("k")), " "))
            .withColumn("right", F.array_join(F.slice("words", F.col("k") + 1, F.col("size") - F.col("k")), " "))
            .join(part.toDF("lang", "left", "l"), ["lang", "left"]).join(part.toDF("lang", "right", "r"), ["lang", "right"]))
    score = F.expr("CAST(a AS DECIMAL(19)) * CAST(a AS DECIMAL(19)) * 1000000 DIV (CAST(l AS DECIMAL(19)) * CAST(r AS DECIMAL(19)))")
    scored = (cuts.withColumn("score", score).groupBy("lang", "phrase", "size", "a")
              .agg(F.min(F.struct("score", "k", "l", "r")).alias("worst")).select("lang", "phrase", "size", "a", "worst.*"))
    inner = F.array(*[F.array_join(F.slice("words", i, LONGEST - 1), " ") for i in (1, 2)])
    longer = (phrases.where(F.col("size") == LONGEST).select("lang", F.explode(inner).alias("phrase"), "a")
              .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    free = scored.join(longer, ["lang", "phrase"], "left").where(
        F.coalesce(100 * F.col("longer") < cover_percent * F.col("a"), F.lit(True)))
    # The best of each part of a language first, so that no task ranks all phrases of one.
    order, best = [F.desc("score"), F.desc("a"), F.col("phrase")], free
    for by in (["lang", F.pmod(F.xxhash64("phrase"), F.lit(RANK_PARTS))], ["lang"]):
        best = best.withColumn("rank", F.row_number().over(Window.partitionBy(*by).orderBy(*order))).where(F.col("rank") <= top)
    total = counted.where("size = 0").select("lang", "n")
    return best.join(total, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
