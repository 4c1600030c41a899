"""Personal data and secrets.  All names, numbers and keys here are made up for the test."""

from random import Random

import pytest

from popcover.llm import pii, secrets, spans


@pytest.fixture(scope="module")
def detector():
    return pii.train()


def found(text, detector):
    return [(k, text[a:b]) for k, a, b, _ in pii.pii_spans(text, detector)]


def test_fixed_patterns():
    text = "x a.b@c.de@f.gh 1.2.3.4 1.2.3.256 or 4111 1111 1111 1111 +1 (504) 555-2652 @b.c@d.ef 001.02.3.4"
    assert [(k, text[a:b]) for k, a, b, _ in sorted(pii.base_pii(text), key=lambda s: s[1])] == [
        ("email", "a.b@c.de"), ("ip", "1.2.3.4"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (504) 555-2652"), ("email", "b.c@d.ef"), ("ip", "001.02.3.4")]


def test_other_forms_are_added_and_look_alikes_left(detector):
    assert found("please call (504) 555-2652 today", detector) == [("phone", "(504) 555-2652")]
    assert found("write to jo.do [at] mail.example today", detector) == [("email", "jo.do [at] mail.example")]
    assert found("social security: 123-45-6789 noted", detector) == [("ssn", "123-45-6789")]
    for clean in ("order 20240115 of 2023-2024", "version 12.345.678", "see page 123 456 789 there", "at 10:20:30", "no numbers (at all)"):
        assert found(clean, detector) == []


def test_held_out_accuracy(detector):
    r = Random(99)
    right = rows = 0
    for _ in range(1500):
        kind, text, good = pii.made_up_row(r)
        rows += 1
        right += good == any(k == kind for k, _ in found(text, detector))
    assert right / rows > 0.9


def test_guess_costs():
    known = {w: i + 1 for i, w in enumerate(secrets.COMMON)}
    cost = lambda value: secrets.guess_cost(value, known)
    assert cost("") == 0 and cost("password") == pytest.approx(0.30103, abs=1e-4)
    assert cost("P4ssword2024") < 6 and cost("qwertyuiop") < 3 and cost("aaaaaaaaaaaa") < 6 and cost("changeme1990-12-31") < 8
    assert cost("xK9$vQ2!mZ7p") > 14


def test_secret_spans():
    known = {w: i + 1 for i, w in enumerate(secrets.COMMON)}

    def of(text):
        return [(k, text[a:b]) for k, a, b, _ in secrets.secret_spans(text, known)]

    assert of("API_KEY = 'abc123' token: abc") == [("assign", "API_KEY = 'abc123")]
    assert of("AKIA" + "A1" * 8 + " " + "0a" * 12) == [("access", "AKIA" + "A1" * 8), ("hex", "0a" * 12)]
    assert of("pwd: xK9$vQ2!mZ7p, ok") == [("credential", "xK9$vQ2!mZ7p")]
    assert of("pwd: changeme2024 and the passphrase is unforgettable") == []
    assert of("pwd: QzXwVkJhTrPlMnBs or passcode = 83027461950274") == [("credential", "QzXwVkJhTrPlMnBs"), ("credential", "83027461950274")]
    assert of("pwd: sunshine, passcode: 123456789012") == []


def test_redaction_and_odd_rows(spark, detector):
    text = "é pwd: xK9$vQ2!mZ7p end"
    docs = spark.createDataFrame([(1, text, 0), (1, text, 0), (2, None, 0), (3, "", 0), (4, "word " * 50_000 + "a@b.cd", 0)], "doc_id long, text string, secrets int")
    clean = spans.with_redacted(secrets.find_secrets(docs, {}), "text", "secrets")
    assert sorted((r["doc_id"], "none" if r["text"] is None else r["text"][:30]) for r in clean.collect())[:4] == [
        (1, "é pwd: <credential> end")] * 2 + [(2, "none"), (3, "")]
    marked = pii.find_pii(docs, detector)
    assert {r["doc_id"]: len(r["pii"]) for r in marked.collect()} == {1: 0, 2: 0, 3: 0, 4: 1}
    assert pii.find_pii(docs.limit(0), detector).collect() == []
    assert spans.redact("abcdef", [("x", 1, 3), ("y", 2, 4)]) == "a<x>ef"


def test_common_words(spark):
    docs = spark.createDataFrame([("River, river. RIVER! x1 of",), ("river bank bank",), (None,)], "text string")
    ranks = secrets.common_words(docs, limit=1)
    assert ranks["river"] == len(secrets.COMMON) + 1 and "bank" not in ranks and ranks["password"] == 1


def test_a_password_in_many_texts_is_found_in_each(spark):
    # Made-up credentials: the same letters-only value in a large share of the texts.
    lines = ["pwd: QzXwVkJhTrPlMnBs", "passphrase = \"QzXwVkJhTrPlMnBs\"", "auth=>QzXwVkJhTrPlMnBs"]
    docs = spark.createDataFrame([(i, f"notes of the day {lines[i % 3]} and more") for i in range(300)], "doc_id long, text string")
    known = secrets.common_words(docs)
    assert "qzxwvkjhtrplmnbs" not in known and "notes" in known
    found = secrets.find_secrets(docs, known).collect()
    assert all([s["kind"] for s in r["secrets"]] == ["credential"] for r in found)
