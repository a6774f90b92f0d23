"""Personal data against the plain patterns; every number and address is made up."""

from __future__ import annotations

import re

import pytest

from carelake.llm import pii

BASE = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TEXTS = [
    None, "", "no data here", "🙂 ann@example.com, bob@mail.example.org.",
    "a@b.c_d@e.f g@@h.i x@y k@-.- l@m..n o@p.q.r.s@t.u",
    "1.2.3.4.5.6.7.8 256.1.1.1 0255.1.1.01 1.2.3 é9.9.9.9 00000000000000000001.1.1.1",
    "4111 1111 1111 1111 and 4111111111111112, 4111-1111-1111-1111-4111 x",
    "7536784127813050 4845168114407329 4845168114407329",
    "+1 (017) 555-7713 ++49 30 1234567- +1 2 +123456789012345678 +1((((2345678901",
    "+4111111111111111", "7 " * 20000, "a" * 200_000, "a.b" * 50_000 + "@x.y", "1" * 200_000 + ".1.1.1",
    "same@example.com " * 3000, "tel. 555-010-0199 or 555-010-0198", "number 555-010-0199",
    "Konto DE89 3704 0044 0532 0130 00, not DE89370400440532013001", "ssn 078-05-1120, part 078-05-1120" + " x" * 40,
]


def luhn(number: str) -> bool:
    total = 0
    for i, digit in enumerate(reversed(number)):
        twice = int(digit) * (1 + i % 2)
        total += twice // 10 + twice % 10
    return total % 10 == 0


def valid(kind: str, value: str) -> bool:
    number = re.sub("[^0-9]", "", value)
    return {"email": lambda: True, "ip": lambda: all(int(x) <= 255 for x in value.split(".")),
            "card": lambda: 14 <= len(number) <= 19 and luhn(number),
            "phone": lambda: 10 <= len(number) <= 15}[kind]()


@pytest.fixture(scope="module")
def found(spark):
    rows = spark.createDataFrame([(i, t, "row", [1]) for i, t in enumerate(TEXTS)],
                                 "doc_id int, text string, whole string, pieces array<int>")
    return {r.doc_id: r for r in pii.find(rows).collect()}


def test_base_spans_equal_the_plain_patterns(found):
    assert sorted(found) == list(range(len(TEXTS)))
    for i, text in enumerate(TEXTS):
        if len(text or "") > 100_000:
            continue    # the plain patterns take hours on these
        expected = sorted((m.start(), rank, m.end()) for rank, (kind, pattern) in enumerate(BASE.items())
                          for m in re.finditer(pattern, text or "") if valid(kind, m.group()))
        kinds = list(BASE)
        assert [(s.start, kinds.index(s.kind), s.end) for s in found[i].spans if s.base] == expected, text


def test_long_runs_finish_with_the_right_spans(found):
    whole = {TEXTS[i]: [(s.kind, s.start, s.end) for s in r.spans] for i, r in found.items()}
    assert whole["a" * 200_000] == []
    assert whole["a.b" * 50_000 + "@x.y"] == [("email", 0, 150_004)]
    assert whole["1" * 200_000 + ".1.1.1"] == []


def test_checks_and_context_add_spans(found):
    texts = {i: [TEXTS[i][s.start:s.end] for s in r.spans if not s.base] for i, r in found.items()}
    at = lambda part: texts[next(i for i, t in enumerate(TEXTS) if t and part in t)]
    assert at("7536784127813050") == TEXTS[7].split()
    assert at("tel. 555") == ["555-010-0199", "555-010-0198"]
    assert at("number 555") == []
    assert at("Konto") == ["DE89 3704 0044 0532 0130 00"]
    assert at("ssn 078") == ["078-05-1120", "078-05-1120"]


def test_other_columns_stay_and_empty_tables_work(spark, found):
    assert found[0].whole == "row" and found[0].pieces == [1] and found[0].spans == []
    empty = spark.createDataFrame([], "text string, spans int")
    assert pii.find(empty).columns == ["text", "spans"] and pii.find(empty).count() == 0
