"""Personal data: wide generators, boosted trees, calibrated thresholds.

Fixed patterns find e-mail addresses, IP addresses, card and phone numbers.
Beyond them, generators with high recall propose spans of many written forms
(national phone numbers, ``name [at] host``, IPv6, grouped account and social
security numbers); several may claim the same characters.  Boosted trees
score each proposal by its format and the words around it, the scores are
calibrated to probabilities on held-out rows, and each kind is accepted from
the lowest probability that keeps its precision there.

The trees are trained on made-up values and look-alikes (order numbers,
versions, prices, dates), written into neutral words with and without cues.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass
from random import Random

import numpy as np
from pyspark.sql import DataFrame

from popcover.llm.boosting import BoostedTrees, platt, probability
from popcover.llm.spans import Span, add_free, in_order, with_spans

KINDS = ("email", "ip", "card", "phone", "ssn", "iban")
#: Precision that a kind's threshold must keep on held-out rows.
PRECISION = 0.98
TRAINING_ROWS, SEED = 6_000, 7
CONTEXT = 40

_AT = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")

#: Wide patterns per kind: what they propose is judged by the trees.
GENERATORS = (
    ("email", re.compile(r"[A-Za-z0-9._%+-]{1,64}\x20?[\[({]\x20?(?:at|AT|@)\x20?[\])}]\x20?[A-Za-z0-9-]+(?:\x20?(?:\.|[\[({]\x20?(?:dot|DOT|\.)\x20?[\])}])\x20?[A-Za-z0-9-]+)+")),
    ("ip", re.compile(r"(?<![0-9A-Fa-f:.])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}(?![0-9A-Za-z:])")),
    ("card", re.compile(r"(?<![0-9])[0-9]{4}(?:[\x20./-]?[0-9]{2,6}){2,4}(?![0-9])")),
    ("phone", re.compile(r"(?<![0-9A-Za-z])(?:\+?[0-9]{1,3}[\x20.-])?(?:\([0-9]{2,4}\)|[0-9]{2,4})[\x20./-]?[0-9]{3,4}[\x20.-]?[0-9]{3,4}(?![0-9A-Za-z])")),
    ("ssn", re.compile(r"(?<![0-9-])[0-9]{3}[\x20-][0-9]{2}[\x20-][0-9]{4}(?![0-9-])")),
    ("iban", re.compile(r"(?<![0-9A-Za-z])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![0-9A-Za-z])")),
)
#: Words that speak for a kind, and words before numbers that are no personal data.
CUES = {
    "email": ("mail", "contact", "write", "reach"), "ip": ("ip", "address", "host", "login", "client"),
    "card": ("card", "visa", "mastercard", "amex", "payment", "credit"), "phone": ("phone", "call", "tel", "mobile", "fax", "cell", "whatsapp"),
    "ssn": ("ssn", "social", "security"), "iban": ("iban", "bank", "account", "transfer"),
}
AGAINST = ("order", "invoice", "version", "isbn", "issn", "price", "page", "ref", "serial", "model", "part", "no.", "#", "$", "id", "doi", "ratio", "score", "date")


def luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _octet(digits: str) -> bool:
    short = digits.lstrip("0")
    return len(short) <= 3 and int(short or 0) <= 255


def _emails(text: str) -> list[Span]:
    """Addresses, found from their ``@``: the name reaches back to the last
    character it cannot hold, or to the address before."""
    found: list[Span] = []
    free = 0
    for m in _AT.finditer(text):
        start = m.start()
        while start > free and (c := text[start - 1]) < "\x7f" and (c.isalnum() or c in "._%+-"):
            start -= 1
        if start < m.start():
            found.append(("email", start, m.end(), True))
            free = m.end()
    return found


def base_pii(text: str) -> list[Span]:
    """Spans of the fixed patterns, leftmost first within each kind."""
    found = _emails(text) if "@" in text else []
    if not _DIGIT.search(text):
        return found
    found += [("ip", m.start(), m.end(), True) for m in _IP.finditer(text) if all(_octet(p) for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 14:
            digits = m[0].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and luhn(digits):
                found.append(("card", m.start(), m.end(), True))
    return found + [("phone", m.start(), m.end(), True) for m in _PHONE.finditer(text) if 10 <= len(_DIGIT.findall(m[0])) <= 15]


def proposals(text: str) -> list[tuple[str, int, int]]:
    """Overlapping spans of all generators."""
    digits = _DIGIT.search(text)
    return [(kind, m.start(), m.end()) for kind, pattern in GENERATORS if (digits or kind == "email" and any(c in text for c in "[({"))
            for m in pattern.finditer(text)]


def features(text: str, kind: str, start: int, end: int) -> list[float]:
    """Format of a span and what stands around it."""
    value, before, after = text[start:end], text[max(0, start - CONTEXT):start].lower(), text[end:end + 2]
    digits = "".join(_DIGIT.findall(value))
    groups = [len(g) for g in re.findall(r"[0-9]+", value)] or [0]
    near = before[-15:]
    return [
        *(kind == k for k in KINDS), len(value), len(digits), len(groups), max(groups), groups[0], groups[-1],
        value.count("-"), value.count(" "), value.count("."), value.count(":"), "(" in value, value[0] == "+",
        sum(c.isalpha() for c in value), len(digits) >= 12 and luhn(digits), len(set(digits)) <= 2,
        any(c in before for c in CUES[kind]), any(c in before for k in KINDS if k != kind for c in CUES[k]),
        any(c in near for c in AGAINST), after[:1].isalnum() or after[:1] in ("%", "€", "$"), sum(c.isdigit() for c in before),
    ]


def _digits(r: Random, n: int) -> str:
    return "".join(r.choice("0123456789") for _ in range(n))


def _card(r: Random, good: bool) -> str:
    body = r.choice("3456") + _digits(r, 14)
    last = next(d for d in "0123456789" if luhn(body + d) == good)
    sep = r.choice([".", "/", " ", "-", ""])
    return sep.join((body + last)[i:i + 4] for i in range(0, 16, 4))


def made_up_row(r: Random) -> tuple[str, str, bool]:
    """A kind, a text with one value or look-alike in it, and which it is.

    All names and numbers are invented.
    """
    word = lambda: "".join(r.choice("abdeghilmnorstu") for _ in range(r.randint(2, 9)))
    kind, good = r.choice(KINDS), r.random() < 0.5
    n = lambda size: _digits(r, size)
    if kind == "email":
        host = r.choice([f"{word()}.{r.choice(['com', 'org', 'net', 'de'])}", f"{word()} [dot] {r.choice(['com', 'org', 'net'])}"])
        value = f"{word()}.{word()} [at] {host}" if good else f"{word()} ({r.choice(['at', '@'])}) {word()}. {word().title()}"
    elif kind == "ip":
        value = ":".join(f"{r.randrange(1 << 16):x}" for _ in range(8)) if good else f"{n(2)}:{n(2)}:{n(2)}"
    elif kind == "card":
        value = _card(r, good)
    elif kind == "phone":
        value = r.choice([f"({n(3)}) {n(3)}-{n(4)}", f"{n(3)}-{n(3)}-{n(4)}", f"{n(3)}.{n(3)}.{n(4)}", f"0{n(2)} {n(4)} {n(4)}"]) if good else r.choice(
            [f"{r.randint(1900, 2030)}-{n(4)}", n(8), n(10), f"{r.randint(1900, 2030)} {r.randint(1900, 2030)}", f"{n(2)}.{n(3)}.{n(3)}", f"{n(3)} {n(3)} {n(3)}"])
    elif kind == "ssn":
        value = f"{n(3)}-{n(2)}-{n(4)}" if good else f"{n(3)} {n(2)} {n(4)}"
    else:
        groups = [n(4) for _ in range(r.randint(3, 5))]
        value = r.choice(["DE", "FR", "ES", "GB"]) + n(2) + r.choice([" ", ""]).join(["", *groups]) if good else "".join(
            r.choice("ABCDEFGHKLMNPRSTUVWXYZ") for _ in range(2)) + n(2) + "".join(r.choice("ABCDEF0123456789") for _ in range(12))
    cue = r.choice(CUES[kind]) if good and r.random() < 0.6 else r.choice(AGAINST) if not good and r.random() < 0.6 else word()
    lead = " ".join(word() for _ in range(r.randint(1, 6)))
    return kind, f"{lead} {cue}{r.choice(['', ':'])} {value} {word()} {word()}", good


@dataclass(frozen=True)
class Detector:
    """Trained trees, their calibration and the threshold of each kind."""

    trees: BoostedTrees
    scale: tuple[float, float]
    least: dict[str, float]

    def accepted(self, text: str) -> list[Span]:
        """Proposals above their kind's threshold, most probable first."""
        found = proposals(text)
        if not found:
            return []
        p = probability(self.trees.score(np.array([features(text, *s) for s in found], dtype=float)), self.scale)
        ranked = sorted(zip(-p, found), key=lambda s: (s[0], s[1][1], KINDS.index(s[1][0]), s[1][2]))
        return [(*s, False) for q, s in ranked if -q >= self.least[s[0]]]


def train(rows: int = TRAINING_ROWS, seed: int = SEED, precision: float = PRECISION,
          example: Callable[[Random], tuple[str, str, bool]] = made_up_row) -> Detector:
    """Fits the trees on two thirds of the rows and calibrates on the rest.

    ``example`` makes a labelled row; pass your own to learn other formats.
    """
    r = Random(seed)
    x, y, kinds = [], [], []
    for _ in range(rows):
        kind, text, good = example(r)
        for span in proposals(text):
            x.append(features(text, *span))
            y.append(good and span[0] == kind)
            kinds.append(span[0])
    x, y, kinds = np.array(x, dtype=float), np.array(y, dtype=float), np.array(kinds)
    held = np.arange(len(x)) % 3 == 2
    trees = BoostedTrees().fit(x[~held], y[~held])
    scale = platt(trees.score(x[held]), y[held])
    p = probability(trees.score(x[held]), scale)
    least = {}
    for kind in KINDS:
        own = np.flatnonzero(kinds[held] == kind)
        order = own[np.argsort(-p[own], kind="stable")]
        exact = y[held][order].cumsum() / np.arange(1, len(order) + 1)
        good = np.flatnonzero(exact >= precision)
        least[kind] = max(0.5, float(p[order[good[-1]]])) if len(good) else 2.0
    return Detector(trees, scale, least)


def pii_spans(text: str, detector: Detector) -> list[Span]:
    """All personal data of one text: the fixed patterns' spans stay, accepted
    proposals are added where they overlap neither these nor a better one."""
    return in_order(add_free(base_pii(text), detector.accepted(text)), KINDS)


def find_pii(docs: DataFrame, detector: Detector, text_col: str = "text", spans_col: str = "pii") -> DataFrame:
    """``docs`` plus ``spans_col``, the personal data of each whole text, by start.

    A null text has none.  A column named ``spans_col`` is replaced, others
    pass through, and repeated rows stay repeated.
    """
    return with_spans(docs, lambda text: pii_spans(text, detector), text_col, spans_col)
