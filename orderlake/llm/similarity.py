"""Group documents whose word sequences are nearly the same, without losing a link.

Two documents link if they share at least three quarters of their distinct 5-word
sequences (shingles). The steps:

1. All shingles are dealt out by hash range, and each learns in how many documents
   it occurs. A document can only link if three quarters of its shingles occur
   elsewhere too, which leaves few documents.
2. Equal sets are joined by their digest.
3. Small sets meet by the subsets that a link needs them to share; large sets meet in
   the lists of documents that hold a shingle, of which only the rarest few need to be
   looked at. Costs decide up to which size subsets are used.
4. Short lists are compared pair by pair. In long lists all are compared with the most
   typical document first; then whoever has not joined the list's largest group is
   compared with all others. Copies in their thousands so take few comparisons, and no
   pair of different groups is left out. Pairs whose sketches or places in the list
   rule a link out are dropped where they meet, before their sets are fetched.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import components
from .storage import result_only, stored
from .text import flat, parts, runs, word_hashes

SHINGLE_WORDS = 5
#: Lists of up to so many documents are compared pair by pair.
SHORT_LIST = 8
#: Subsets are never used for sets larger than this.
MOST_SMALL = 12
LOW = np.uint64(0xFFFFFFFF)
#: Parts of a set's sketch: 256 bits, each telling whether an odd number of shingles falls on it.
SKETCH = ["s0", "s1", "s2", "s3"]
#: What must hold of rows x and y of a list if their sets link: at most a seventh of both
#: sizes differs, and every differing bit is a differing shingle; and if this shingle is the
#: first that they share, enough must follow it in both.
MAY_LINK = f"""
    7 * (x.own + y.own + {" + ".join(f"bit_count(x.{s} ^ y.{s})" for s in SKETCH)}) <= x.size + y.size
    AND 7 * least(x.size - x.place, y.size - y.place) >= 3 * (x.size + y.size)
"""


def needed(size: int | np.ndarray) -> int | np.ndarray:
    """The fewest shingles that a set shares with any that it links with: 75%, rounded up."""
    return (3 * size + 3) // 4


def shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text, sorted, one text after the other, and their number."""
    data, offsets = flat(texts)
    data = np.where((data >= 65) & (data <= 90), data + 32, data)
    words, _, ends = word_hashes(data, offsets)
    grams = runs(words, SHINGLE_WORDS)
    found = []
    for start, end in zip(ends[:-1].tolist(), ends[1:].tolist()):
        if end - start >= SHINGLE_WORDS:
            of_text = np.sort(grams[start : end - SHINGLE_WORDS + 1])
            found.append(of_text[np.append(True, of_text[1:] != of_text[:-1])])
        else:
            found.append(runs(words[start:end], end - start) if end > start else grams[:0])
    sizes = np.fromiter(map(len, found), np.int64, len(found))
    return (np.concatenate(found) if found else grams[:0]), sizes


def deal_out(rows: DataFrame, ranges: int) -> DataFrame:
    """One row for each hash range and batch of documents: the shingles in that range."""

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, part in enumerate(piece for big in parts(batches) for piece in small_slices(big)):
            hashes, sizes = shingles(part.column("text"))
            owner = np.repeat(np.arange(len(sizes), dtype=np.uint16), sizes)
            of_range = ((hashes >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)).astype(np.int32)
            order = np.argsort(of_range, kind="stable")
            low, owner = (hashes & LOW).astype(np.uint32)[order], owner[order]
            bounds = np.searchsorted(of_range[order], np.arange(ranges + 1))
            batch = TaskContext.get().partitionId() << 32 | number
            ids = part.column("id").to_numpy(zero_copy_only=False).astype(np.int64).tobytes()
            cuts = list(zip(bounds[:-1].tolist(), bounds[1:].tolist()))
            home = batch % ranges
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.arange(ranges)),
                    pa.array(np.full(ranges, batch)),
                    pa.array([owner[a:b].tobytes() for a, b in cuts], pa.binary()),
                    pa.array([low[a:b].tobytes() for a, b in cuts], pa.binary()),
                    pa.array([ids if r == home else None for r in range(ranges)], pa.binary()),
                    pa.array([sizes.tobytes() if r == home else None for r in range(ranges)], pa.binary()),
                ],
                ["range", "batch", "owners", "shingles", "ids", "sizes"],
            )

    schema = "range long, batch long, owners binary, shingles binary, ids binary, sizes binary"
    return rows.mapInArrow(dealt, schema)


def small_slices(part: pa.RecordBatch, most: int = 60_000) -> Iterator[pa.RecordBatch]:
    for start in range(0, part.num_rows, most):
        yield part.slice(start, most)


def arrays(column: pa.ChunkedArray, kind: type) -> list[np.ndarray]:
    return [np.frombuffer(x or b"", kind) for x in column.to_pylist()]


def shared_only(table: pa.Table) -> pa.Table:
    """Keep the shingles of one hash range that several documents hold, with their number."""
    found, owners = arrays(table.column("shingles"), np.uint32), arrays(table.column("owners"), np.uint16)
    every = np.concatenate(found)
    order = np.argsort(every, kind="stable")
    in_order = every[order]
    first = np.flatnonzero(np.append(True, in_order[1:] != in_order[:-1])) if len(every) else np.empty(0, int)
    counts = np.empty(len(every), np.uint32)
    counts[order] = np.repeat(np.diff(np.append(first, len(every))), np.diff(np.append(first, len(every))))
    columns: list[list[bytes]] = [[], [], []]
    for values, owner, count in zip(found, owners, np.split(counts, np.cumsum([len(x) for x in found])[:-1])):
        for column, x in zip(columns, (owner, values, count)):
            column.append(x[count > 1].tobytes())
    new = [pa.array(c, pa.binary()) for c in columns]
    return pa.Table.from_arrays(
        [*(table.column(c) for c in ("range", "batch")), *new, *(table.column(c) for c in ("ids", "sizes"))],
        ["range", "batch", "owners", "shingles", "counts", "ids", "sizes"],
    )


def sets_of(table: pa.Table) -> pa.Table:
    """The documents of one batch; those that may link with their shared shingles, rarest first.

    ``digest`` tells equal sets; a set with a shingle of its own has none.
    """
    ranges = table.column("range").to_numpy().astype(np.uint64)
    found = arrays(table.column("shingles"), np.uint32)
    every = np.concatenate(found) | np.repeat(ranges, [len(x) for x in found]) << np.uint64(32)
    owners = np.concatenate(arrays(table.column("owners"), np.uint16))
    counts = np.concatenate(arrays(table.column("counts"), np.uint32))
    ids, sizes = (np.concatenate(arrays(table.column(c), np.int64)) for c in ("ids", "sizes"))
    order = np.lexsort((every, counts, owners))
    every, bounds = every[order].astype(np.int64), np.searchsorted(owners[order], np.arange(len(ids) + 1))
    shared = np.diff(bounds)
    tokens, digests = [], []
    for k, (size, count) in enumerate(zip(sizes.tolist(), shared.tolist())):
        alive = count > 0 and count >= needed(size)
        own = every[bounds[k] : bounds[k + 1]]
        tokens.append(own if alive else None)
        digests.append(blake2b(np.sort(own).tobytes(), digest_size=16).digest() if alive and count == size else None)
    return pa.Table.from_arrays(
        [pa.array(ids), pa.array(sizes), pa.array(tokens, pa.list_(pa.int64())), pa.array(digests, pa.binary())],
        ["id", "size", "tokens", "digest"],
    )


def subset_cost(size: int) -> int:
    """How many subsets a small set is listed under."""
    return sum(comb(size, k) for k in range(needed(size), size + 1))


def meeting_points(sets: DataFrame, subsets: bool = False) -> DataFrame:
    """The keys by which sets meet: any two that link have one in common.

    The larger of two linked sets, of size n, shares ``needed(n)`` shingles with the other.
    So each set needs to be listed under its rarest shingles only: all but ``needed(n)`` - 1
    of them. Small sets can meet under ``subsets`` of that size instead. ``own`` counts the
    set's shingles that no other has, and ``place`` those that come before the key.
    """

    names = ["key", "id", "size", "own", "place", *SKETCH]

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns: list[list[int]] = [[] for _ in names]
            for name, size, tokens in zip(*(batch.column(c).to_pylist() for c in ("id", "size", "tokens"))):
                own = size - len(tokens)
                keys = [] if subsets else tokens[: size - needed(size) + 1 - own]
                places = list(range(own, own + len(keys)))
                if subsets:
                    keys = [
                        int.from_bytes(blake2b(repr(s).encode(), digest_size=8).digest(), "little", signed=True)
                        for k in range(needed(size), size + 1)
                        for s in combinations(sorted(tokens), k)
                    ]
                places += [0] * (len(keys) - len(places))
                odd = np.bincount(np.array(tokens, np.int64) & 255, minlength=256) & 1
                sketch = np.packbits(odd.astype(np.uint8)).view(np.int64).tolist()
                for column, values in zip(columns, (keys, *([x] * len(keys) for x in (name, size, own)), places)):
                    column += values
                for column, value in zip(columns[-len(sketch) :], sketch):
                    column += [value] * len(keys)
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)

    return sets.select("id", "size", "tokens").mapInArrow(listed, ", ".join(f"{n} long" for n in names))


def similar(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) that link, found by comparing their whole sets."""
    for side in ("a", "b"):
        of_side = sets.select(
            F.col("id").alias(side), F.col("size").alias(f"{side}_size"), F.col("tokens").alias(f"{side}_tokens")
        )
        pairs = pairs.join(of_side, side)
    both = F.size(F.array_intersect("a_tokens", "b_tokens"))
    return pairs.filter(100 * both >= 75 * (F.col("a_size") + F.col("b_size") - both)).select("a", "b")


def pairs_of(left: DataFrame, right: DataFrame, condition: str) -> DataFrame:
    """Distinct pairs that meet under a key and whose sizes allow a link."""
    met = left.alias("x").join(right.alias("y"), "key").filter(condition)
    met = met.filter("4 * least(x.size, y.size) >= 3 * greatest(x.size, y.size)")
    return met.select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")).distinct()


def group_similar(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The group of every document: the id column, ``n_shingles`` and ``component_id``.

    Words are what stands between white space, with A to Z in lower case. A document
    with fewer than 5 words has its whole sequence as one shingle; null and empty texts
    have none and link with nothing. ``component_id`` is the smallest id reachable by
    links, a document's own included. Rows without an id are left out; repeated rows
    stay repeated. Ids are whole numbers. An empty table gives an empty table.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).filter("id IS NOT NULL")
    groups = result_only(lambda: groups_of(rows), "groups")
    return groups.select(F.col("id").alias(id_col), "n_shingles", "component_id")


def groups_of(rows: DataFrame) -> DataFrame:
    """The groups of rows that consist of an ``id`` and a ``text``."""
    ranges = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counted = deal_out(rows, ranges).groupBy("range").applyInArrow(
        shared_only, "range long, batch long, owners binary, shingles binary, counts binary, ids binary, sizes binary"
    )
    sets = stored(
        counted.groupBy("batch").applyInArrow(sets_of, "id long, size long, tokens array<bigint>, digest binary"), "sets"
    )

    alive = sets.filter("tokens IS NOT NULL")
    firsts = stored(alive.filter("digest IS NOT NULL").groupBy("digest").agg(F.min("id").alias("first")), "firsts")
    copies = alive.select("id", "digest").join(firsts, "digest").select(F.col("id").alias("a"), F.col("first").alias("b"))
    copies = stored(copies.filter("a <> b"), "copies")
    single = alive.join(copies.select(F.col("a").alias("id")).distinct(), "id", "left_anti")
    single = stored(single.dropDuplicates(["id"]).select("id", "size", "tokens"), "single")

    lists = stored(meeting_points(single), "lists")
    length = lists.groupBy("key").count().agg(F.sum(F.col("count") * F.col("count")) / F.sum("count")).first()[0] or 1
    small = 0
    while small < MOST_SMALL and subset_cost(small + 1) <= length * (small + 2 - needed(small + 1)):
        small += 1
    if small:
        # Sets meet larger ones under their rarest shingles, if some set that is not small may link with them.
        subsets = stored(meeting_points(single.filter(F.col("size") <= small), subsets=True), "subsets")
        lists = lists.filter(F.col("size") >= needed(small + 1)).union(subsets)
    typical = F.min(F.struct(F.col("own") / F.col("size"), "id", "size")).alias("typical")
    keys = stored(lists.groupBy("key").agg(F.count("*").alias("n"), typical).filter("n > 1"), "keys")
    short = lists.join(keys.filter(F.col("n") <= SHORT_LIST).select("key"), "key")
    long = keys.filter(F.col("n") > SHORT_LIST)
    centres = long.select("key", "typical.id", "typical.size")
    pairs = pairs_of(short, short, f"x.id < y.id AND {MAY_LINK}").union(pairs_of(lists, centres, "x.id <> y.id")).distinct()
    links = stored(copies.union(similar(pairs, single)), "links")
    groups = components(links)

    # what the long lists may still hold: pairs of different groups
    grouped = lists.join(long.select("key"), "key").join(groups, "id", "left")
    grouped = stored(grouped.withColumn("component", F.coalesce("component", "id")), "grouped")
    sizes = grouped.groupBy("key", "component").count()
    main = stored(sizes.groupBy("key").agg(F.max(F.struct("count", "component")).alias("main")), "main")
    others = grouped.join(main, "key").filter("component <> main.component").drop("main")
    rest = pairs_of(others, grouped, f"x.component <> y.component AND {MAY_LINK}")
    more = stored(similar(rest, single), "more")
    if not more.isEmpty():
        groups = components(groups.select(F.col("id").alias("a"), F.col("component").alias("b")).union(more))
    return (
        sets.select("id", F.col("size").alias("n_shingles"))
        .join(groups, "id", "left")
        .select("id", "n_shingles", F.coalesce("component", "id").alias("component_id"))
    )
