"""Near-duplicate documents, found by a multi-index join of MinHash signatures.

A document's set holds its distinct runs of words (shingles). Its signature
has 60 components of 16 bits, each taken from one minimum hash over the set,
so two documents differ in a component about as often as their sets differ.
The signature is cut into 10 chunks of 6 components. Two signatures that
differ in up to 19 components have, by the pigeonhole principle, a chunk with
at most one error. Every chunk is therefore posted under six keys, each of
which leaves one component out, and such a pair always meets under a key.
A pair whose sets are exactly 80 % alike differs in 12 components on average
and is missed with a probability of about 2 in 100,000.

Pairs that meet are confirmed on their full sets. Groups of copies can be very
large, so pairs within a group are not all listed: documents with equal sets
are joined first; then each key links its members to one of them, over several
rounds with other centres; then each group is linked to the one most like it,
which at least halves the groups that belong together; and at last the members
that are still apart are compared in blocks, component against component.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from spindle.llm.components import connected_components
from spindle.llm.tables import written
from spindle.llm.text import id_and_text, mixed, run_hashes, slices, word_hashes, words

CHUNKS = 10
CHUNK_SIZE = 6
CHUNK_ERRORS = 1
COMPONENTS = CHUNKS * CHUNK_SIZE
#: Pairs at 80 % have 48 equal components on average; 5 standard deviations less are still compared.
LEAST_EQUAL = 32
CENTRE_ROUNDS = 2
#: Rounds in which each component is linked to its nearest; they end early without new links.
NEAREST_ROUNDS = 2
BLOCK = 256

_MULTIPLIERS = mixed(np.arange(1, COMPONENTS + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_set(raw: bytes | None, length: int) -> np.ndarray:
    """The sorted distinct hashes of a text's runs of ``length`` words."""
    return np.unique(run_hashes(word_hashes(words(raw)), length))


def signature(shingles: np.ndarray) -> np.ndarray:
    """60 components of 16 bits, each from the smallest of the set's hashes under one multiplier."""
    lowest = np.full(COMPONENTS, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(shingles), 4096):
        products = shingles[start : start + 4096, None] * _MULTIPLIERS
        np.minimum(lowest, products.min(axis=0), out=lowest)
    return (mixed(lowest) >> np.uint64(48)).astype(np.uint16)


def chunk_keys(signatures: np.ndarray) -> np.ndarray:
    """For each signature (a row), the keys of its chunks with up to one component left out."""
    keys = []
    for chunk in range(CHUNKS):
        part = signatures[:, chunk * CHUNK_SIZE : (chunk + 1) * CHUNK_SIZE].astype(np.uint64)
        for kept in combinations(range(CHUNK_SIZE), CHUNK_SIZE - CHUNK_ERRORS):
            key = np.full(len(part), len(keys) + 1, np.uint64)
            for column in kept:
                key = mixed(key + part[:, column] + np.uint64(1))
            keys.append(key)
    return np.stack(keys, axis=1).view(np.int64)


def _sign(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, signatures = [], [], []
            for raw in batch.column(1).to_pylist():
                shingles = shingle_set(raw, length)
                sizes.append(len(shingles))
                digests.append(xxh3_128_digest(shingles.tobytes()) if len(shingles) else None)
                signatures.append(signature(shingles).tobytes() if len(shingles) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(signatures, pa.binary())],
                names=["doc_id", "n_shingles", "digest", "signature"],
            )

    return run


def _post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        raw = b"".join(batch.column(1).to_pylist())
        keys = chunk_keys(np.frombuffer(raw, np.uint16).reshape(-1, COMPONENTS))
        offsets = np.arange(0, keys.size + 1, keys.shape[1], dtype=np.int32)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.ListArray.from_arrays(offsets, keys.ravel())], names=["doc_id", "keys"]
        )


def _sets(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(raw, length).view(np.int64) for raw in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sets, pa.list_(pa.int64()))], names=["doc_id", "shingles"]
            )

    return run


def _side(side: pa.Scalar) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """A block's ids, components, component sizes and signatures."""
    ids, own, members = (side.values.field(i).to_numpy() for i in range(3))
    return ids, own, members, np.frombuffer(b"".join(side.values.field(3).to_pylist()), np.uint16).reshape(-1, COMPONENTS)


def _nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From two blocks under a key: for each component, its pair of documents with another one that is most alike."""
    for batch in batches:
        found = [np.zeros((0, 4), np.int64)]
        for left, right in zip(batch.column(0), batch.column(1)):
            (ids, own, _, x), (other_ids, other, _, y) = _side(left), _side(right)
            alike = np.stack([(y == row).sum(axis=1) for row in x])
            alike[own[:, None] == other] = 0
            for table, mine, mine_ids, their_ids in ((alike, own, ids, other_ids), (alike.T, other, other_ids, ids)):
                best = table.argmax(axis=1)
                rows = np.stack([mine, table[np.arange(len(table)), best], mine_ids, their_ids[best]], axis=1)
                rows = rows[rows[:, 1] >= LEAST_EQUAL]
                rows = rows[np.lexsort((rows[:, 3], rows[:, 2], -rows[:, 1], rows[:, 0]))]
                found.append(rows[np.unique(rows[:, 0], return_index=True)[1]])
        rows = np.concatenate(found)
        yield pa.RecordBatch.from_arrays([pa.array(rows[:, i]) for i in range(4)], names=["own", "alike", "a", "b"])


def _meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From two blocks under a key: which document may belong to which other component, by signature.

    Of two components the smaller one's documents are tried on the larger.
    """
    for batch in batches:
        tries = [np.zeros((0, 3), np.int64)]
        for left, right in zip(batch.column(0), batch.column(1)):
            (ids, own, members, x), (other_ids, other, other_members, y) = _side(left), _side(right)
            for row in range(len(x)):
                near = np.flatnonzero(((y == x[row]).sum(axis=1) >= LEAST_EQUAL) & (other != own[row]))
                if not len(near):
                    continue
                larger = (other_members[near] > members[row]) | ((other_members[near] == members[row]) & (other[near] > own[row]))
                onto = np.unique(other[near[larger]])
                tries.append(np.stack([np.full(len(onto), ids[row]), np.full(len(onto), own[row]), onto], axis=1))
                from_there = near[~larger]
                tries.append(np.stack([other_ids[from_there], other[from_there], np.full(len(from_there), own[row])], axis=1))
        distinct = np.unique(np.concatenate(tries), axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(distinct[:, i]) for i in range(3)], names=["doc_id", "own", "other"])


def shared_counts(one: np.ndarray, elements: np.ndarray, holders: np.ndarray) -> np.ndarray:
    """How many elements of a sorted set each of several sets has; ``holders`` is element x set."""
    places = np.minimum(np.searchsorted(elements, one), len(elements) - 1)
    return holders[places[elements[places] == one]].sum(axis=0, dtype=np.int64)


def _try(percent: int):
    """Which components are linked, from documents of one and a block of the other with their full sets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = set()
            for other, tried, block in zip(*(batch.column(i) for i in range(3))):
                owns = tried.values.field(0).to_pylist()
                sets = [s.values.to_numpy() for s in tried.values.field(1)]
                members = [s.values.to_numpy() for s in block.values]
                # Few long sets or many short ones at once: the table of holders stays within some 64 MB.
                for part in slices(members, max(1, 64_000_000 // sum(map(len, members)))):
                    sizes = np.array([len(m) for m in part])
                    elements, places = np.unique(np.concatenate(part), return_inverse=True)
                    holders = np.zeros((len(elements), len(part)), np.uint8)
                    holders[places, np.repeat(np.arange(len(part)), sizes)] = 1
                    for own, one in zip(owns, sets):
                        shared = shared_counts(one, elements, holders)
                        if (100 * shared >= percent * (len(one) + sizes - shared)).any():
                            found.add((own, other.as_py()))
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*found) if found else [[]] * 2)], names=["a", "b"])

    return run


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those pairs whose full sets share at least ``percent`` % of their union."""
    a = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("sa"))
    b = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("sb"))
    shared = F.size(F.array_intersect("sa", "sb"))
    return (
        pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
        .join(a, "a").join(b, "b")
        .select("a", "b", shared.alias("shared"), (F.size("sa") + F.size("sb") - shared).alias("union"))
        .where(F.col("shared") * 100 >= F.col("union") * percent)
        .select("a", "b")
    )


def _merged(groups: DataFrame, links: DataFrame) -> DataFrame:
    """Give linked components (two columns of ``links``) their smallest id."""
    joined = connected_components(links.toDF("a", "b")).select(F.col("id").alias("component_id"), F.col("component_id").alias("lower"))
    return written(
        groups.join(joined, "component_id", "left").select("doc_id", "n", "signature", F.coalesce("lower", "component_id").alias("component_id")),
        "groups",
    )


def _component_links(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """The components of linked documents."""
    ids = groups.select("doc_id", "component_id")
    return pairs.join(ids.toDF("a", "ca"), "a").join(ids.toDF("b", "cb"), "b").select("ca", "cb")


def _blocks_apart(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Pairs of blocks of documents that meet under a key with several components."""
    sizes = groups.groupBy("component_id").agg(F.count("*").alias("members"))
    known = members.where("size > 2").join(groups.join(sizes, "component_id").drop("n"), "doc_id")
    apart = known.groupBy("key").agg(F.min("component_id").alias("low"), F.max("component_id").alias("high")).where("low <> high")
    blocks = (
        known.join(apart, "key", "left_semi").withColumn("block", F.pmod(F.xxhash64("doc_id"), F.ceil(F.col("size") / BLOCK)))
        .groupBy("key", "block").agg(F.collect_list(F.struct("doc_id", "component_id", "members", "signature")).alias("side"))
    )
    left, right = (blocks.select("key", F.col("block").alias(x), F.col("side").alias(f"side_{x}")) for x in "lr")
    return left.join(right, "key").where("l <= r").select("side_l", "side_r")


def _remaining_links(members: DataFrame, groups: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The links between components that still meet under a key.

    Blocks of a key's documents are compared by signature first. That gives
    documents to try on other components, and each of those brings its sets
    along once, not once for every pair.
    """
    tries = written(
        _blocks_apart(members, groups)
        .mapInArrow(_meet, "doc_id long, own long, other long").distinct(),
        "tries",
    )

    def in_blocks(rows: DataFrame, what: Column) -> DataFrame:
        """Sets gathered per component, some 64 at a time."""
        size = rows.groupBy("other").agg(F.ceil(F.count("*") / 64).alias("blocks"))
        return (
            rows.join(size, "other").join(sets, "doc_id")
            .groupBy("other", F.pmod(F.xxhash64("doc_id"), "blocks").alias("block")).agg(F.collect_list(what).alias("side"))
        )

    tried = in_blocks(tries, F.struct("own", "shingles")).select("other", F.col("side").alias("tried"))
    targets = groups.select("doc_id", F.col("component_id").alias("other")).join(tries.select("other").distinct(), "other", "left_semi")
    return (
        tried.join(in_blocks(targets, F.col("shingles")).select("other", "side"), "other").select("other", "tried", "side")
        .mapInArrow(_try(percent), "a long, b long")
    )


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 5, percent: int = 80
) -> DataFrame:
    """Assign every document to its group of near-duplicates.

    Two documents are linked when their sets of ``shingle``-word runs share at
    least ``percent`` % of their union; ``percent`` may be 80 or more. Returns
    doc_id, n_shingles, component_id (the smallest id reachable by links) and
    kept (true for that document alone), one row for each row of ``docs``.

    A text of fewer words than a run is one run. Null, empty and blank texts
    have no runs and link with nothing. Rows that repeat an id are linked like
    any copies. A row with a null id is compared with nothing and keeps a null
    component. Other columns of ``docs`` are not read.
    """
    if not 80 <= percent <= 100:
        raise ValueError("percent must lie between 80 and 100: the keys find no smaller likeness")
    texts = id_and_text(docs, id_col, text_col)
    signed = written(
        texts.mapInArrow(_sign(shingle), "doc_id long, n_shingles long, digest binary, signature binary"), "signatures"
    )
    classes = (
        signed.where("digest is not null and doc_id is not null").groupBy("digest")
        .agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n"), F.first("signature").alias("signature"))
    )
    classes = written(classes, "classes")
    posted = written(
        classes.select("doc_id", "signature").mapInArrow(_post, "doc_id long, keys array<long>"), "keys"
    ).select("doc_id", F.explode("keys").alias("key"))
    shared_keys = posted.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    members = written(posted.join(shared_keys, "key"), "members")

    involved = members.select("doc_id").distinct()
    groups = written(
        involved.join(classes, "doc_id").select("doc_id", "n", "signature", F.col("doc_id").alias("component_id")), "groups"
    )
    sets = written(
        texts.join(involved, "doc_id", "left_semi").dropDuplicates(["doc_id"])
        .mapInArrow(_sets(shingle), "doc_id long, shingles array<long>"),
        "sets",
    )
    like = F.least("n", "c.n") * 100 >= F.greatest("n", "c.n") * percent
    for number in range(CENTRE_ROUNDS):
        known = members.join(groups.select("doc_id", "n", "component_id"), "doc_id")
        centres = (
            known.groupBy("key")
            .agg(F.min(F.struct(F.xxhash64("doc_id", F.lit(number)).alias("order"), "doc_id", "n", "component_id")).alias("c"),
                 F.min("component_id").alias("low"), F.max("component_id").alias("high"))
            .where("low <> high").select("key", "c")
        )
        pairs = (
            known.join(centres, "key").where((F.col("component_id") != F.col("c.component_id")) & like)
            .select(F.col("doc_id").alias("a"), F.col("c.doc_id").alias("b"))
        )
        groups = _merged(groups, _component_links(_confirmed(pairs, sets, percent), groups))
    for number in range(NEAREST_ROUNDS):
        # Likely partners share many keys, so each round looks at another eighth of them.
        some = members.where(F.pmod("key", F.lit(8)) == number)
        nearest = (
            _blocks_apart(some, groups).mapInArrow(_nearest, "own long, alike long, a long, b long")
            .groupBy("own").agg(F.max(F.struct("alike", "a", "b")).alias("best")).select("best.a", "best.b")
        )
        links = written(_component_links(_confirmed(nearest, sets, percent), groups), "nearest_links")
        if links.isEmpty():
            break
        groups = _merged(groups, links)
    groups = _merged(groups, _remaining_links(members, groups, sets, percent))
    known = classes.select("digest", "doc_id").join(groups.select("doc_id", "component_id"), "doc_id", "left").select(
        "digest", F.coalesce("component_id", "doc_id").alias("component_id")
    )
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return (
        signed.drop("signature").join(known, "digest", "left")
        .select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(False)).alias("kept"))
    )
