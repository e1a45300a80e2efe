"""Spans of personal data against plain patterns; all addresses and numbers are made up for the test."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from shopledger.llm.personal_data import _LEARNT, KINDS, _settled, personal_data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+", "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
SCHEMA = "doc_id bigint, text string, spans string, email string"


def luhn(digits):
    doubled = [int(d) * 2 if i % 2 else int(d) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def plain_spans(text):
    def fits(kind, value):
        digits = re.sub("[^0-9]", "", value)
        return {"email": True, "ip": all(int(p) < 256 for p in value.split(".")) if kind == "ip" else None,
                "card": 13 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]
    return [f"{kind}:{m.start()}:{m.end()}" for kind in KINDS
            for m in re.finditer(PATTERNS[kind], text or "") if fits(kind, m[0])]


def card(rng):
    start = "".join(rng.choice("0123456789") for _ in range(15))
    return next(start + d for d in "0123456789" if luhn(start + d))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(2)
    out = []
    for _ in range(300):
        number = f"({rng.randrange(100, 999)}) 555-{rng.randrange(1000, 9999)}"
        wrong = str(int(card(rng)) ^ 1).zfill(16)
        parts = ["plain words", f"+1 {number}", card(rng), wrong, f"me{rng.randrange(99)}@mail.example.com",
                 f"10.0.{rng.randrange(300)}.7", f"x{rng.randrange(10**9)}-555-1234z"]
        out.append(" ".join(rng.choices(parts, k=5)))
    return out + [
        "", None, "é𝄞 a@b.c_d@e.f g@h.i", "1.2.3.4.5.6.7.8", "001.002.003.0004 256.1.1.1", "+1 2 3 4 5 6 7 8 9 ", "\x01a@b.cd\x01",
        "5" * 2000, "+1" + " " * 2000, "1.2.3.4 " * 3000, "4111 1111-1111 1111"]


def test_rule_spans_match_plain_patterns(spark, texts):
    df = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)] + [(0, texts[0], "", ""), (None, "a@b.cd", "", "")], SCHEMA)
    found = personal_data(df).collect()
    assert sorted(r.doc_id for r in found if r.doc_id is not None) == [0, *range(len(texts))]
    for r in found:
        expected = plain_spans("a@b.cd" if r.doc_id is None else texts[r.doc_id])
        assert r.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest()
        assert [r[f"n_{kind}"] for kind in KINDS] == [sum(s.startswith(kind) for s in expected) for kind in KINDS]
        assert set(expected) <= set(r.spans.split(",")) | {""}


def test_trees_find_other_spellings_and_leave_the_rest(spark, texts):
    rng = random.Random(9)
    phones = [f"words before ({rng.randrange(100, 999)}) 555-{rng.randrange(1000, 9999)} and after" for _ in range(40)]
    emails = [f"write to me{i} [at] mail.example.com please" for i in range(40)]
    clean = [f"in {1900 + i} there were {i} of them, part k{i}555-12345-6789q" for i in range(40)]
    rows = [(i, t, "", "") for i, t in enumerate([*phones, *emails, *clean, *texts])]
    found = {r.doc_id: r.spans for r in personal_data(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert sum(found[i].startswith("phone:13:27") for i in range(40)) >= 36
    assert sum(found[i].startswith("email:9:") for i in range(40, 80)) >= 36
    assert all(found[80 + i] == ",".join(plain_spans(text)) for i, text in enumerate(clean))


def test_very_long_runs_take_no_longer_than_others(spark):
    rows = [(0, "5" * 1_000_000), (1, "a" * 1_000_000), (2, "a@b" + ".c" * 500_000), (3, "+1" + " " * 1_000_000), (4, "1:" * 500_000)]
    found = {r.doc_id: r.spans for r in personal_data(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    assert found == {0: "", 1: "", 2: "email:0:1000003", 3: "", 4: ""}


def test_nothing_to_learn_from(spark):
    assert personal_data(spark.createDataFrame([], SCHEMA)).count() == 0
    assert personal_data(spark.createDataFrame([(1, "call (555) 555-1234", "", "")], SCHEMA).limit(1)).first().spans == ""


def test_trees_learn_from_every_settled_proposal(spark):
    rows = spark.range(30_000).select(
        F.col("id").alias("version"), F.lit("phone").alias("kind"), F.when(F.col("id") < 29_000, F.col("id") % 2).cast("double").alias("label"),
        *(F.lit(1).alias(f) for f in _LEARNT))
    found = _settled(rows).groupBy("label").agg(F.sum("weight").alias("n"), F.count("*").alias("rows")).collect()
    assert {(r.label, r.n, r.rows) for r in found} == {(0.0, 14_500.0, 2), (1.0, 14_500.0, 2)}
