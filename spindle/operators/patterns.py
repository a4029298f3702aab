"""Matching graph patterns that are given as data.

A pattern is a list of rows (from, edge, to): two variables and the label of an
edge between them. Each row is a relation of two columns, and the matches are
the natural join of all rows. Two things keep that join small:

- a vertex stands for a variable only if it has an edge for every row that names
  the variable, so each row is first cut down to such vertices;
- the join order follows measured sizes. How many rows two relations give when
  joined on a variable is known exactly from the number of edges per vertex. The
  two relations with the smallest result are joined first, again and again, so a
  cycle is closed from two short paths and not from one that keeps growing.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spindle.session import reliable_checkpoint

PatternRow = tuple[str, str, str]


def _relation(edges: DataFrame, row: PatternRow) -> DataFrame:
    """The edges of one pattern row, as columns named after its variables."""
    start, label, end = row
    own = edges.where(F.col("edge") == label)
    if start == end:
        return own.where("src = dst").select(F.col("src").alias(start))
    return own.select(F.col("src").alias(start), F.col("dst").alias(end))


def _cut_down(relations: list[DataFrame]) -> list[DataFrame]:
    """Keep the edges whose ends occur in all relations that share the variable."""
    cut = []
    for i, relation in enumerate(relations):
        for variable in relation.columns:
            for j, other in enumerate(relations):
                if i != j and variable in other.columns:
                    relation = relation.join(other.select(variable).distinct(), variable, "left_semi")
        cut.append(reliable_checkpoint(relation))
    return cut


def _pair_sizes(relations: list[DataFrame]) -> dict[tuple[int, int, str], int]:
    """Rows that two relations give when joined on one variable, for every two that share it."""
    counts = {(i, v): r.groupBy(v).agg(F.count(F.lit(1)).alias(f"n{i}")) for i, r in enumerate(relations) for v in r.columns}
    sizes = [
        counts[i, v].join(counts[j, v], v).agg(F.sum(F.col(f"n{i}") * F.col(f"n{j}")).alias("size"))
        .select(F.lit(i).alias("i"), F.lit(j).alias("j"), F.lit(v).alias("v"), F.coalesce("size", F.lit(0)).alias("size"))
        for i, j in combinations(range(len(relations)), 2) for v in relations[i].columns if v in relations[j].columns
    ]
    return {(r.i, r.j, r.v): r["size"] for r in reduce(DataFrame.unionAll, sizes).collect()} if sizes else {}


def join_order(sizes: list[int], variables: list[set[str]], pair_sizes: dict[tuple[int, int, str], int]) -> list[tuple[frozenset[int], frozenset[int]]]:
    """Which groups of relations to join, one pair after another, smallest result first.

    Where two groups share a variable, the share of pairs that meet on it is
    taken from the relations that name it.
    """
    groups = {frozenset([i]): float(size) for i, size in enumerate(sizes)}

    def expected(one: frozenset[int], two: frozenset[int]) -> float | None:
        shared = set.union(*(variables[i] for i in one)) & set.union(*(variables[i] for i in two))
        if not shared:
            return None
        size = groups[one] * groups[two]
        for v in shared:
            size *= min(
                pair_sizes[min(i, j), max(i, j), v] / max(1, sizes[i] * sizes[j])
                for i in one for j in two if v in variables[i] and v in variables[j]
            )
        return size

    steps = []
    while len(groups) > 1:
        options = [(size, sorted(one), sorted(two)) for one, two in combinations(groups, 2) if (size := expected(one, two)) is not None]
        if not options:
            raise ValueError("the pattern falls into parts that share no variable")
        size, one, two = min(options)
        steps.append((frozenset(one), frozenset(two)))
        del groups[frozenset(one)], groups[frozenset(two)]
        groups[frozenset(one + two)] = size
    return steps


def match_pattern(edges: DataFrame, pattern: DataFrame | Iterable[PatternRow], two_kinds: bool = False) -> DataFrame:
    """All ways to put vertices for the pattern's variables, one column for each.

    ``edges`` has the columns src, edge and dst; repeated rows count once. Every
    row of the pattern must then be an edge, and no edge may serve two rows.
    Different variables may stand for one vertex. The order of the pattern's
    rows makes no difference, and the pattern must hang together. With
    ``two_kinds``, sources and targets are different things even where their
    ids are equal, so a variable on both sides has no match.
    """
    rows = [tuple(row) for row in (pattern.collect() if isinstance(pattern, DataFrame) else pattern)]
    if not rows:
        raise ValueError("a pattern has at least one row")
    names = list(dict.fromkeys(v for start, _, end in rows for v in (start, end)))
    edges = edges.where(F.col("edge").isin(sorted({label for _, label, _ in rows}))).select("src", "edge", "dst").distinct()
    both_sides = {start for start, _, _ in rows} & {end for _, _, end in rows}
    if len(set(rows)) < len(rows) or (two_kinds and both_sides):
        empty = edges.where("false")
        return empty.select(*(F.col("src").alias(name) for name in names))
    edges = reliable_checkpoint(edges)
    relations = _cut_down([_relation(edges, row) for row in rows])
    steps = join_order([r.count() for r in relations], [set(r.columns) for r in relations], _pair_sizes(relations))

    joined = {frozenset([i]): relation for i, relation in enumerate(relations)}
    for one, two in steps:
        left, right = joined.pop(one), joined.pop(two)
        together = left.join(right, [c for c in left.columns if c in right.columns])
        for i in one:
            for j in two:
                if rows[i][1] == rows[j][1]:
                    same = (F.col(rows[i][0]) == F.col(rows[j][0])) & (F.col(rows[i][2]) == F.col(rows[j][2]))
                    together = together.where(~same)
        joined[one | two] = together
    return next(iter(joined.values())).select(*names)
