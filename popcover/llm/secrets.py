"""Secret scans: key formats, and credentials that would be hard to guess.

Fixed patterns find assigned keys, access keys and long hexadecimal strings.
Elsewhere, a value after a word like ``pwd`` or ``passphrase`` counts as a
secret when guessing it would take long.  The cost is that of the cheapest
way to write the value as words, dates, repeats, keyboard walks and single
characters, found by dynamic programming, so a placeholder such as
``changeme2024`` costs little and a random string of the same length a lot.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from math import log10

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from popcover.llm.spans import Span, add_free, in_order, with_spans
from popcover.llm.words import words

KINDS = ("assign", "access", "hex", "credential")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")

#: Words before a credential, and what may stand between them.
_CONTEXT = re.compile(
    r"""(?<![a-z])(?:pass(?:word|wd|phrase|code)?|pwd|secret|token|credentials?|api[_ -]?key|(?:access|private|secret)[_ -]?key|auth|bearer)"""
    r"""["']?\x20*(?:[:=]+>?|(\x20is\x20))\x20*["'`]?([^\s"'`<>]+)""", re.I | re.A)
_CUES = ("pass", "pwd", "secret", "token", "credential", "key", "auth", "bearer")
#: A credential counts from this many guesses on, as a power of ten.
MIN_GUESSES = 10.0
#: Most frequent words that are taken as known to a guesser.
KNOWN_WORDS = 10_000
#: Passwords that guessers try first, most used first.
COMMON = ("password", "qwerty", "admin", "welcome", "letmein", "changeme", "secret", "login", "master", "dragon", "monkey", "sunshine",
          "princess", "football", "shadow", "example", "test", "user", "guest", "default", "root", "pass", "your", "token", "key", "here",
          "placeholder", "insert", "replace", "hunter", "iloveyou", "superman", "batman", "trustno", "access", "hello", "love")
_KEY_ROWS = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm", "abcdefghijklmnopqrstuvwxyz")
_NEXT_KEYS = frozenset(pair for row in _KEY_ROWS for a, b in zip(row, row[1:]) for pair in (a + b, b + a))
_LEET = str.maketrans("0134578@$!", "oleastbasi")
_DATE = re.compile(r"(?:19|20)\d\d(?:[-/._]?(?:0[1-9]|1[0-2])[-/._]?(?:0[1-9]|[12]\d|3[01]))?|(?:0[1-9]|[12]\d|3[01])[-/._]?(?:0[1-9]|1[0-2])[-/._]?(?:19|20)\d\d")
_LONGEST_WORD, _LONGEST_UNIT = 24, 8


def common_words(docs: DataFrame, text_col: str = "text", limit: int = KNOWN_WORDS) -> dict[str, int]:
    """Ranks of the words a guesser knows: common passwords, then the ``limit``
    most frequent words of all texts (letters only, in lower case).

    What follows a colon or an equals sign is not counted, since a credential
    that many texts repeat would pass for a word.
    """
    prose = F.regexp_replace(text_col, r"[:=]+>?\x20*\S+", " ")
    word = F.lower(F.regexp_replace("word", r"[.,;:!?]+$", ""))
    counted = (docs.select(F.explode(words(prose)).alias("word")).groupBy("word").agg(F.count("*").alias("n"))
               .select(word.alias("word"), "n").where(F.col("word").rlike(r"^\p{L}{3,24}$")).groupBy("word").agg(F.sum("n").alias("n")))
    frequent = [r[0] for r in counted.orderBy(F.col("n").desc(), "word").limit(limit).collect()]
    return {w: i + 1 for i, w in reversed(list(enumerate([*COMMON, *frequent])))}


def _segments(value: str, at: int, known: Mapping[str, int]) -> Iterator[tuple[int, float]]:
    """Ends and costs of the pieces that can start at ``at``."""
    c = value[at]
    yield at + 1, 1.0 if c.isdigit() else log10(26) if c.isalpha() else log10(33)
    low = value[at:at + _LONGEST_WORD].lower()
    plain = low.translate(_LEET)
    for n in range(3, len(low) + 1):
        rank = known.get(low[:n]) or known.get(plain[:n])
        if rank:
            written = value[at:at + n]
            changed = (written[:n] != low[:n]) + (plain[:n] != low[:n])
            yield at + n, log10(rank + 1) + changed * log10(2 * n)
    if date := _DATE.match(value, at):
        yield date.end(), log10(366 * 100) if date.end() - at > 4 else log10(100)
    walk = at + 1
    while walk < len(value) and walk - at < _LONGEST_WORD and value[walk - 1:walk + 1].lower() in _NEXT_KEYS:
        walk += 1
    if walk - at >= 3:
        yield walk, log10(40 * (walk - at))


def guess_cost(value: str, known: Mapping[str, int]) -> float:
    """Log10 of the guesses that the cheapest segmentation of ``value`` takes."""
    cost = [0.0] + [float("inf")] * len(value)
    for at in range(len(value)):
        for end, price in _segments(value, at, known):
            cost[end] = min(cost[end], cost[at] + price)
        for unit in range(1, min(_LONGEST_UNIT, at) + 1):  # a unit that ends here, said again
            if value[at - unit:at] == value[at:at + unit]:
                cost[at + unit] = min(cost[at + unit], cost[at] + log10(2))
    return cost[-1]


def base_secrets(text: str) -> list[Span]:
    """Spans of the fixed patterns, leftmost first within each kind."""
    low = text.lower()
    found: list[Span] = []
    if any(cue in low for cue in ("passw", "secret", "token", "api")):
        found += [("assign", m.start(), m.end(), True) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [("access", m.start(), m.end(), True) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 20]
    return found + [("hex", m.start(), m.end(), True) for m in _HEX.finditer(text)]


def secret_spans(text: str, known: Mapping[str, int], min_guesses: float = MIN_GUESSES) -> list[Span]:
    """All secrets of one text: the fixed patterns' and hard-to-guess credentials."""
    spans = base_secrets(text)
    low = text.lower()
    if any(cue in low for cue in _CUES):
        for m in _CONTEXT.finditer(text):
            value = m[2].rstrip(".,;:)]}")
            # In prose ("the secret is patience") a rare word is no credential.
            told = not m[1] or (any(c.isalpha() for c in value) and any(not c.isalpha() for c in value))
            if told and len(value) >= 6 and guess_cost(value, known) >= min_guesses:
                spans = add_free(spans, [("credential", m.start(2), m.start(2) + len(value), False)])
    return in_order(spans, KINDS)


def find_secrets(docs: DataFrame, known: Mapping[str, int], text_col: str = "text", spans_col: str = "secrets",
                 min_guesses: float = MIN_GUESSES) -> DataFrame:
    """``docs`` plus ``spans_col``, the secrets of each whole text, by start.

    ``known`` ranks the words a guesser tries (see ``common_words``).  A null
    text has no secrets.  A column named ``spans_col`` is replaced, others
    pass through, and repeated rows stay repeated.
    """
    known = dict(known)
    return with_spans(docs, lambda text: secret_spans(text, known, min_guesses), text_col, spans_col)
