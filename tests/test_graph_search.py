"""Patterns given as data and distances, against brute force and plain SQL."""

from __future__ import annotations

import os
import random
from collections import deque
from itertools import product

import pytest
from spindle.operators.patterns import join_order, match_pattern
from tests.reference import assert_same_rows


def _brute_force(edges, pattern):
    """Every choice of one edge for each row, kept if the variables agree."""
    found = set()
    for chosen in product(sorted(set(edges)), repeat=len(pattern)):
        values = {}
        fits = len(set(chosen)) == len(chosen)
        for (start, label, end), (src, edge, dst) in zip(pattern, chosen):
            fits = fits and edge == label and values.setdefault(start, src) == src and values.setdefault(end, dst) == dst
        if fits:
            found.add(tuple(sorted(values.items())))
    return found


PATTERNS = {
    "triangle": [("x", "knows", "y"), ("y", "knows", "z"), ("z", "knows", "x")],
    "two likes of one thing": [("a", "likes", "t"), ("b", "likes", "t")],
    "loop and path": [("a", "knows", "a"), ("a", "likes", "b"), ("b", "knows", "c")],
    "both labels between two": [("a", "knows", "b"), ("a", "likes", "b"), ("b", "knows", "a")],
    "one edge twice": [("a", "knows", "b"), ("a", "knows", "b")],
    "single": [("a", "likes", "b")],
    "unknown label": [("a", "hates", "b"), ("b", "knows", "c")],
}


@pytest.mark.parametrize("name", PATTERNS)
def test_any_pattern_matches_brute_force(spark, name):
    source = random.Random(7)
    edges = [(source.randrange(7), source.choice(["knows", "likes"]), source.randrange(7)) for _ in range(45)]
    edges += edges[:5] + [(3, "knows", 3)]
    frame = spark.createDataFrame(edges, "src long, edge string, dst long")
    pattern = PATTERNS[name]
    got = [tuple(sorted(r.asDict().items())) for r in match_pattern(frame, pattern).collect()]
    assert len(got) == len(set(got)) and set(got) == _brute_force(edges, pattern)
    source.shuffle(pattern)
    as_rows = spark.createDataFrame(pattern, "start string, edge string, end string")
    assert {tuple(sorted(r.asDict().items())) for r in match_pattern(frame, as_rows).collect()} == set(got)


def test_a_pattern_must_hang_together(spark):
    frame = spark.createDataFrame([(1, "knows", 2)], "src long, edge string, dst long")
    with pytest.raises(ValueError, match="share no variable"):
        match_pattern(frame, [("a", "knows", "b"), ("c", "knows", "d")])
    assert match_pattern(frame, [("a", "knows", "b"), ("b", "knows", "c")], two_kinds=True).count() == 0


def test_cycles_are_closed_from_short_paths():
    # Joining on "a" or "b" gives far more rows than joining on "s" or "t".
    variables = [{"a", "s"}, {"b", "s"}, {"b", "t"}, {"a", "t"}]
    sizes = {(0, 1, "s"): 200, (2, 3, "t"): 300, (0, 3, "a"): 90_000, (1, 2, "b"): 80_000}
    steps = join_order([100] * 4, variables, sizes)
    assert [set(one | two) for one, two in steps] == [{0, 1}, {2, 3}, {0, 1, 2, 3}]


def _distances(rows, start):
    groups, members = {}, {}
    for member, group in rows:
        groups.setdefault(group, set()).add(member)
        members.setdefault(member, set()).add(group)
    found, queue = {start: 0}, deque([start])
    while queue:
        here = queue.popleft()
        for group in members.get(here, ()):
            for other in groups[group] - found.keys():
                found[other] = found[here] + 1
                queue.append(other)
    return found


def _made_up_memberships():
    source = random.Random(2)
    rows = [(source.randrange(150), source.randrange(120)) for _ in range(330)]
    rows += [(0, group) for group in range(40)]  # a member of many groups
    rows += [(1000 + i, 1000 + i + k) for i in range(9) for k in (0, 1)]  # a chain of its own
    return rows + rows[:20] + [(2000, 2000)]


def _modularity(links, group):
    inside, ends = {}, {}
    for a, b in links:
        for v in (a, b):
            ends[group[v]] = ends.get(group[v], 0) + 1
        if group[a] == group[b]:
            inside[group[a]] = inside.get(group[a], 0) + 1
    return sum(inside.get(c, 0) / len(links) - (k / 2 / len(links)) ** 2 for c, k in ends.items())
