"""All addresses and numbers here are made up for the tests."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from liftframe.llm.personal_data import KINDS, find_personal_data, pattern_spans

PATTERNS = [
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    r"[0-9]([\x20-]?[0-9])+",
    r"\+[0-9][\x20().0-9-]+[0-9]",
]


def luhn(digits):
    total = 0
    for i, d in enumerate(reversed(digits)):
        d = int(d) * (1 + i % 2)
        total += d - 9 if d > 9 else d
    return total % 10 == 0


def spans_by_definition(text):
    found = []
    for kind, pattern in enumerate(PATTERNS):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            good = [True, all(int(p) <= 255 for p in m[0].split(".")) if kind == 1 else True]
            good += [12 <= len(digits) <= 19 and luhn(digits), 9 <= len(digits) <= 15]
            if good[kind]:
                found.append((m.start(), kind, m.end()))
    return sorted(found)


PIECES = ["a", "Z9", "@", ".", "..", "-", "+", " ", "(", ")", "é", "\n", "1", "255", "300", "0001", "4111 1111 1111 1111", "+1 (202) 555-0143"]


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(PIECES), max_size=30).map("".join))
def test_patterns_equal_their_definition(text):
    assert pattern_spans(text) == spans_by_definition(text)


@pytest.mark.parametrize("text", ["x" * 10**6, "1" * 10**6, "1." * 10**6, "a@" * 10**6, "+1 " * 10**6, "- " * 10**6], ids=lambda t: t[:3])
def test_very_long_texts_take_linear_time(text):
    assert len(pattern_spans(text)) <= len(text)


def made_rows():
    rows = []
    for i in range(120):
        phone = f"({200 + i}) 555-{1000 + 7 * i}"
        rows.append((i, f"some words +1 {phone} and more, then {phone} again, order {9000000 + i * 31}"))
        rows.append((1000 + i, f"only a number {phone} here, write to ann.{i}@mail.example or to ann.{i} there"))
    return rows + [(5000, None), (5001, ""), (None, "no data at all"), (5002, "été 4111 1111 1111 1111, 4111.1111.1111.1111")]


def test_repeats_take_the_label_of_the_full_form(spark):
    frame = spark.createDataFrame(made_rows(), "doc_id long, text string").selectExpr("*", "1 as spans").repartition(3)
    found = {r.doc_id: r.spans for r in find_personal_data(frame).collect()}
    texts = dict(made_rows())
    assert found.keys() == texts.keys()
    for i, spans in found.items():
        text = texts[i] or ""
        assert [(s.start, KINDS.index(s.kind), s.end) for s in spans if s.by_pattern] == spans_by_definition(text)
        added = [(s.kind, text[s.start : s.end]) for s in spans if not s.by_pattern]
        if i is not None and i < 1000:
            assert added == [("phone", text.split("then ")[1].split(" again")[0])]
        elif i is not None and i < 5000:
            assert added == [("email", f"ann.{i - 1000}")]
        else:
            assert all(kind == "card" for kind, _ in added)
    assert find_personal_data(frame.limit(0)).count() == 0
