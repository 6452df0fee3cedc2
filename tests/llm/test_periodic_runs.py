import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from liftframe.llm.periodic_runs import collapse, collapse_texts, find_runs


def runs_by_definition(words):
    """Every stretch with words q apart equal that cannot be extended, if q is its smallest period."""
    found = []
    for q in range(1, len(words) // 4 + 1):
        start = 0
        while start < len(words) - q:
            end = start
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            length = end - start + q
            stretch = words[start : start + length]
            if end > start and length >= max(6, 4 * q):
                if not any(all(x == y for x, y in zip(stretch, stretch[p:])) for p in range(1, q)):
                    found.append((start, length, q))
            start = max(end, start) + 1
    return sorted(found)


@settings(max_examples=400, deadline=None)
@given(st.lists(st.tuples(st.lists(st.sampled_from([b"a", b"b", b"c"]), min_size=1, max_size=5), st.integers(1, 7)), max_size=6))
def test_runs_are_those_of_the_definition(parts):
    words = [w for part, times in parts for w in part * times]
    assert find_runs(words) == runs_by_definition(words)


def test_long_periods_in_prose():
    rng = random.Random(3)
    prose = [b"w%d" % rng.randrange(900) for _ in range(3000)]
    words = prose[:500] + prose[500:817] * 5 + prose[500:600] + prose[900:]
    assert find_runs(words) == runs_by_definition(words) != []
    assert collapse(words, [(500, 1685, 317)]).split() == words[:817] + words[2185:]


@pytest.mark.parametrize("words", [[b"x"] * 400_000, [b"x", b"y", b"z"] * 100_000], ids=["one word", "three words"])
def test_very_long_runs(words):
    period = len(set(words))
    assert find_runs(words) == [(0, len(words), period)]
    assert collapse(words, find_runs(words)).split() == words[:period]


def test_rows_and_columns(spark):
    rows = [(1, "a B " * 4 + "end", 7), (1, "a B " * 4 + "end", 7), (2, None, 8), (None, " \n", None), (3, "é é\té\né é  é é", 9)]
    found = collapse_texts(spark.createDataFrame(rows, "doc_id long, text string, runs int")).collect()
    assert [(r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in found] == [
        (1, [(0, 8, 2)], "a B end"),
        (1, [(0, 8, 2)], "a B end"),
        (2, [], ""),
        (None, [], ""),
        (3, [(0, 7, 1)], "é"),
    ]
    assert collapse_texts(spark.createDataFrame([], "doc_id long, text string")).count() == 0
