"""Recommend items to users from what all users have chosen.

The matrix of users and items is factorised by alternating least squares: every
user and every item gets a short vector, and their product says how well the item
suits the user. Items are tried in blocks, the most promising first: a block of
users meets a block of items together with the choices that fall into both, and
only the best few items per user leave it. Blocks that cannot hold a better item
for a user are passed over.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from spindle.operators.frequency import global_positions
from spindle.operators.skew import heavy_keys, spread_join
from spindle.session import reliable_checkpoint, run_dir

#: Items and users in a block.
BLOCK, USERS = 4096, 512
#: Blocks of items that are sent to all tasks at once, at most.
MOST_BLOCKS = 64


@dataclass(frozen=True)
class Choices:
    """Distinct choices with numbered users and items.

    ``items`` holds (item, position, n), the most chosen item first and ties by
    id; ``users`` holds (user, number); ``pairs`` holds (number, position).
    """

    items: DataFrame
    users: DataFrame
    pairs: DataFrame


def numbered_choices(pairs: DataFrame, user: str, item: str) -> Choices:
    """Number the users and items of a table of choices; repeated rows count once."""
    pairs = reliable_checkpoint(pairs.select(F.col(user).alias("user"), F.col(item).alias("item")).distinct())
    counts = pairs.groupBy("item").agg(F.count(F.lit(1)).alias("n"))
    items = reliable_checkpoint(global_positions(counts, [F.desc("n"), F.col("item")], "position"))
    users = reliable_checkpoint(global_positions(pairs.select("user").distinct(), [F.col("user")], "number"))
    with_items = spread_join(pairs, items.drop("n"), "item", heavy_keys(pairs, "item"))
    with_both = spread_join(with_items, users, "user", heavy_keys(pairs, "user"))
    return Choices(items, users, reliable_checkpoint(with_both.select("number", "position")))


def _best_of_block(k: int, popularity: float):
    """The ``k`` best items of each block for each user, without those the user has chosen."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for users, items, chosen in zip(*(batch.column(i) for i in range(3))):
                (numbers, u), (positions, v) = (
                    (side.values.field(0).to_numpy(), np.stack(side.values.field(1).to_numpy(zero_copy_only=False)).astype(np.float64)) for side in (users, items)
                )
                order, by_number = np.argsort(positions), np.argsort(numbers)
                positions, v, share = positions[order], v[order], items.values.field(2).to_numpy()[order]
                numbers, u = numbers[by_number], u[by_number]
                who = what = np.zeros(0, np.int64)
                if chosen.is_valid and len(chosen.values):
                    who, what = (chosen.values.field(i).to_numpy() for i in range(2))
                    here = np.isin(who, numbers) & np.isin(what, positions)
                    who, what = np.searchsorted(numbers, who[here]), np.searchsorted(positions, what[here])
                scores = u @ v.T + popularity * share
                scores[who, what] = -np.inf
                open_ = np.isfinite(scores)
                if scores.shape[1] > k:
                    open_ &= scores >= np.partition(scores, -k, axis=1)[:, -k, None]
                row, column = np.nonzero(open_)
                # Ties go to the more popular item.
                best = np.lexsort((column, -scores[row, column], row))
                row, column = row[best], column[best]
                kept = np.arange(len(row)) - np.searchsorted(row, row) < k
                row, column = row[kept], column[kept]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(numbers[row], pa.int64()), pa.array(positions[column], pa.int64()), pa.array(scores[row, column], pa.float64())],
                    names=["number", "position", "score"],
                )

    return run


def _best_items(users: DataFrame, items: DataFrame, pairs: DataFrame, k: int, popularity: float) -> DataFrame:
    """The ``k`` best open items of every user, as (number, position, score), without trying all items for all users.

    ``users`` holds (id, features), ``items`` (id, features, share). No item of a block
    scores more than the product of the user's length and the block's greatest
    length, plus the block's greatest share. Blocks are tried from the highest such
    bound down, a few at first and then more, and a user leaves as soon as the
    ``k``-th best item found beats the bounds of all blocks that are left. Lengths are
    taken after stretching the vectors so that users spread evenly in all directions
    (and items the opposite way, which keeps their products): that makes bounds tight.
    """
    spark = users.sparkSession
    folder, parts = run_dir(spark, "best_items"), int(spark.conf.get("spark.sql.shuffle.partitions"))
    first = users.select(F.size("features")).first()
    if first is None:
        return spark.createDataFrame([], "number long, position long, score double")
    each = [F.col("features")[i].cast("double") for i in range(first[0])]
    products = users.agg(*(F.sum(a * b) for i, a in enumerate(each) for b in each[:i + 1])).first()
    spread = np.zeros((len(each), len(each)))
    spread[np.tril_indices(len(each))] = products
    spread += np.tril(spread, -1).T
    stretch = np.linalg.cholesky(spread + (1e-9 * np.trace(spread) + 1e-30) * np.eye(len(each)))

    def length(matrix: np.ndarray) -> Column:
        return F.sqrt(sum(F.pow(sum(float(x) * c for x, c in zip(row, each)), F.lit(2.0)) for row in matrix))

    items = reliable_checkpoint(items.withColumn("block", F.floor(F.col("id") / BLOCK)))
    users = reliable_checkpoint(users.withColumn("length", length(np.linalg.inv(stretch))))
    typical = users.agg(F.avg("length")).first()[0] or 0.0
    bounds = items.groupBy("block").agg(F.max(length(stretch.T)).alias("length"), F.max("share").alias("share")).collect()
    bounds.sort(key=lambda b: (-(typical * b["length"] + popularity * b["share"]), b["block"]))
    schema, tried, width, number = "number long, position long, score double", 0, 1, 0
    while tried < len(bounds):
        now, rest = [b["block"] for b in bounds[tried:tried + width]], bounds[tried + width:]
        blocks = items.where(F.col("block").isin(now)).groupBy("block").agg(F.collect_list(F.struct("id", "features", "share")).alias("items"))
        of = F.pmod(F.xxhash64(F.col("id").cast("long")), F.lit(users.count() // USERS + 1)).alias("of")
        groups = users.groupBy(of).agg(F.collect_list(F.struct("id", "features")).alias("users"))
        chosen = (
            pairs.where(F.floor(F.col("position") / BLOCK).isin(now)).join(users.select(F.col("id").cast("long").alias("number"), of), "number")
            .groupBy("of").agg(F.collect_list(F.struct("number", "position")).alias("chosen"))
        )
        # Few bytes make much work here, so the number of tasks is set and not left to the size.
        dealt = groups.join(chosen, "of", "left").repartition(parts)
        cells = dealt.crossJoin(F.broadcast(blocks)).select("users", "items", "chosen")
        cells.mapInArrow(_best_of_block(k, popularity), schema).write.parquet(f"{folder}/round={number}")
        if rest:
            longest, largest = max(b["length"] for b in rest), max(b["share"] for b in rest)
            found = spark.read.schema(schema).parquet(*(f"{folder}/round={i}" for i in range(number + 1)))
            # The list of a user's k best scores is as short as the result itself.
            least = found.groupBy("number").agg(F.sort_array(F.collect_list("score"), asc=False).alias("scores")).select(
                F.col("number").cast("int").alias("id"), F.try_element_at("scores", F.lit(k)).alias("least")
            )
            beaten = F.col("least") > (F.col("length") * longest + popularity * largest) * (1 + 1e-6)
            users = reliable_checkpoint(users.join(least, "id", "left").where(~F.coalesce(beaten, F.lit(False))).drop("least"))
            if users.isEmpty():
                break
        tried, width, number = tried + width, min(2 * width, MOST_BLOCKS), number + 1
    return spark.read.schema(schema).parquet(*(f"{folder}/round={i}" for i in range(number + 1 if tried < len(bounds) else number)))


def recommended(choices: Choices, k: int, rank: int = 10, strength: float = 1.0, regularised: float = 0.1, popularity: float = 1.0,
                seed: int = 1, only: DataFrame | None = None) -> DataFrame:
    """The ``k`` items that suit each user best among those not chosen yet, as (user, item, place, score).

    ``place`` counts from 1. A user with fewer items left gets them all. ``only``
    is a table of users (column ``user``) to which the result is confined; the
    model learns from all. ``rank``, ``strength`` and ``regularised`` are the
    factorisation's number of factors, its weight of a choice, and its penalty.
    ``popularity`` weighs the share of users who chose an item, which is added to
    the score: it steadies guesses about users and items with few choices.
    """
    learner = ALS(
        rank=rank, alpha=strength, regParam=regularised, seed=seed, implicitPrefs=True,
        checkpointInterval=1,  # Each checkpoint lets go of the shuffle files before it; otherwise all rounds' files stay.
        userCol="number", itemCol="position", ratingCol="chosen",
    )
    model = learner.fit(choices.pairs.select(F.col("number").cast("int"), F.col("position").cast("int"), F.lit(1.0).alias("chosen")))
    asked = choices.users if only is None else choices.users.join(only.select("user").distinct(), "user", "left_semi")

    wanted = model.userFactors.join(asked.select(F.col("number").cast("int").alias("id")), "id", "left_semi")
    everyone = max(1, choices.users.count())
    shares = choices.items.select(F.col("position").cast("int").alias("id"), (F.col("n") / everyone).alias("share"))
    best = _best_items(wanted, model.itemFactors.join(shares, "id"), choices.pairs, k, popularity)
    order = Window.partitionBy("number").orderBy(F.desc("score"), "position")
    placed = best.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k)
    return placed.join(choices.users, "number").join(choices.items.drop("n"), "position").select("user", "item", "place", "score")


def best_penalty(choices: Choices, k: int, penalties: tuple[float, ...] = (0.1, 1.0)) -> float:
    """The penalty with which a model of nine tenths of the choices finds most of the others.

    A low one suits users with tastes of their own, a high one those who choose
    what everybody does.
    """
    held = F.pmod(F.xxhash64("number", "position"), F.lit(10)) == 0
    learning = Choices(choices.items, choices.users, reliable_checkpoint(choices.pairs.where(~held)))
    asked = reliable_checkpoint(choices.pairs.where(held).join(choices.users, "number").join(choices.items, "position").select("user", "item"))
    if learning.pairs.isEmpty():
        return penalties[0]
    found = {p: recommended(learning, k, regularised=p, only=asked).join(asked, ["user", "item"], "left_semi").count() for p in penalties}
    return max(penalties, key=found.get)


def hits_of_popular(choices: Choices, held_out: DataFrame, k: int) -> int:
    """How many held-out (user, item) pairs are among the ``k`` most chosen items that the user hasn't chosen.

    No lists are built: an item at position p is on the user's list if fewer than
    ``k`` of the p items before it are open, which the user's own choices tell.
    """
    asked = held_out.join(choices.items, "item").join(choices.users, "user", "left").select("user", "number", "position", F.lit(0).alias("chosen"))
    own = choices.pairs.join(asked.select("number").distinct(), "number", "left_semi").join(choices.users, "number")
    both = asked.select("user", "position", "chosen").unionByName(own.select("user", "position", F.lit(1).alias("chosen")))
    before = Window.partitionBy("user").orderBy("position").rowsBetween(Window.unboundedPreceding, -1)
    open_before = F.col("position") - F.coalesce(F.sum("chosen").over(before), F.lit(0))
    return both.withColumn("open", open_before).where((F.col("chosen") == 0) & (F.col("open") < k)).count()
