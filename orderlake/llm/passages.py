"""Find passages that repeat across documents, also with small changes.

A passage is at least 50 words long, which is 46 runs of five words (shingles). The
steps:

1. Only shingles that several documents hold can belong to a repeated passage, so each
   document is reduced to the regions where such shingles are dense. Equal regions are
   kept once, with a list of the places where they stand.
2. Regions are cut into compact windows: stretches that share one smallest shingle.
   Passages that are similar enough have ``RUN`` shingles in a row in common, and
   there also a window, so their regions meet.
3. Regions that meet are compared shingle by shingle. Of the regions that meet under a
   window all are compared with the first. Where the window then lies in a passage that
   was found, that place is settled. The other regions wait. A waiting region can only
   share a passage there with a region that has one of the shingles which it has and the
   first has not. So the list is split by these shingles, and each part is treated like a
   list of its own. Once few pairs are left, or hardly fewer than before,
   every waiting region is compared with all that it still meets. Large groups so take few comparisons for each of their members.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .similarity import LOW, SHINGLE_WORDS, arrays
from .storage import stored
from .text import flat, mix, parts, runs, word_hashes

PASSAGE_WORDS = 50
LEAST = PASSAGE_WORDS - SHINGLE_WORDS + 1
#: Two passages of one length have six shingles in common for each that differs at a similarity of 0.75.
COMMON = 6
DENSE = COMMON / (COMMON + 1)
#: Two passages of that similarity have so many shingles in a row in common: a word put in, left
#: out or replaced costs them 9 shingles or more, which 50 words can bear once, 68 twice, and so on.
RUN = 18
#: Places whose smallest shingle is looked for; the rest of the run follows it and makes up the key.
WINDOW = RUN // 2
NOTHING = np.uint64(2**64 - 1)
#: All pairs that are left are compared at once if there are no more than so many for each listed region.
FEW_PAIRS = 4


def dense_stretches(hit: np.ndarray) -> list[tuple[int, int]]:
    """Where places lie in a stretch of at least ``LEAST`` that is hit as densely as ``DENSE``.

    Stretches that overlap are joined. More hits never make less of a stretch.
    """
    places = np.flatnonzero(hit)
    if len(places) < DENSE * LEAST:
        return []
    # hits less COMMON times the gaps, up to each hit: a stretch is dense if this does not fall
    before = (COMMON + 1) * np.arange(len(places)) - COMMON * places
    best_later = np.maximum.accumulate((before + 1)[::-1])
    starts, ends = places, places[len(places) - 1 - np.searchsorted(best_later, before)] + 1
    long = ends - starts >= LEAST
    starts, ends = starts[long], np.maximum.accumulate(ends[long])
    apart = np.flatnonzero(starts[1:] >= ends[:-1])
    return list(zip(starts[np.append(0, apart + 1)].tolist(), ends[np.append(apart, -1)].tolist())) if len(starts) else []


def window_keys(shingles: np.ndarray, settled: Iterable[dict] = ()) -> list[int]:
    """The keys under which a region meets others that may share a passage with it.

    A key is the smallest shingle of a window together with those that follow it, so
    regions that have no more than a short line in common do not meet. Any ``RUN``
    shingles that two regions share give both the same key. 0 stands for a shingle that
    no other document has. Windows that start in a ``settled`` passage are left out.
    """
    order = np.where(shingles == 0, NOTHING, mix(shingles.astype(np.uint64)))
    smallest = np.lib.stride_tricks.sliding_window_view(order, WINDOW).argmin(1)
    roots = np.unique(smallest + np.arange(len(smallest)))
    length = RUN - WINDOW + 1
    breaks = np.concatenate([[-1], np.flatnonzero(shingles == 0), [len(shingles)]])
    after = np.searchsorted(breaks, roots)
    roots = roots[(roots + length <= breaks[after]) & (breaks[after] - breaks[after - 1] > RUN)]
    for passage in settled:
        roots = roots[(roots < passage["begin"]) | (roots >= passage["stop"])]
    return np.unique(runs(shingles.astype(np.uint64), length)[roots].view(np.int64)).tolist()


def deal_out_places(rows: DataFrame, ranges: int) -> DataFrame:
    """One row for each hash range and batch of documents: the shingles in that range and their places.

    Places count through the whole batch. They are doubled, plus one where the document has
    the shingle before, and stored as differences, which mostly fit in two bytes.
    """

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, part in enumerate(piece for big in batches for piece in parts([big])):
            data, offsets = flat(part.column("text"))
            words, _, ends = word_hashes(np.where((data >= 65) & (data <= 90), data + 32, data), offsets)
            owner = np.repeat(np.arange(len(ends) - 1), np.diff(ends))
            places = np.flatnonzero(owner[SHINGLE_WORDS - 1 :] == owner[: max(len(owner) - SHINGLE_WORDS + 1, 0)])
            hashes = runs(words, SHINGLE_WORDS)[places]
            of_text = mix(hashes + owner[places].astype(np.uint64))
            order = np.argsort(of_text, kind="stable")
            before = np.zeros(len(places), np.int64)
            before[order[1:]] = of_text[order[1:]] == of_text[order[:-1]]
            of_range = ((hashes >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)).astype(np.min_scalar_type(ranges))
            order = np.argsort(of_range, kind="stable")
            low, places = np.maximum(hashes & LOW, 1).astype(np.uint32)[order], (2 * places + before)[order]
            bounds = np.searchsorted(of_range[order], np.arange(ranges + 1)).tolist()
            batch = TaskContext.get().partitionId() << 32 | number
            steps = [np.diff(places[a:b], prepend=0) for a, b in zip(bounds, bounds[1:])]
            steps = [x.astype(np.uint16 if x.max(initial=0) < 2**16 else np.uint32).tobytes() for x in steps]
            home = [r == batch % ranges for r in range(ranges)]
            ids = part.column("id").to_numpy(zero_copy_only=False).astype(np.int64).tobytes()
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.arange(ranges)),
                    pa.array(np.full(ranges, batch)),
                    pa.array(steps, pa.binary()),
                    pa.array([low[a:b].tobytes() for a, b in zip(bounds, bounds[1:])], pa.binary()),
                    pa.array([ids if h else None for h in home], pa.binary()),
                    pa.array([ends.astype(np.int64).tobytes() if h else None for h in home], pa.binary()),
                ],
                ["range", "batch", "places", "shingles", "ids", "ends"],
            )

    return rows.mapInArrow(dealt, DEALT)


DEALT = "range long, batch long, places binary, shingles binary, ids binary, ends binary"


def held_by_several(table: pa.Table) -> pa.Table:
    """Keep the shingles of one hash range that several documents hold, with their places."""
    found = arrays(table.column("shingles"), np.uint32)
    places = [
        np.cumsum(np.frombuffer(x, np.uint16 if len(x) < 4 * len(own) else np.uint32), dtype=np.int64)
        for x, own in zip(table.column("places").to_pylist(), found)
    ]
    every = np.concatenate(found)
    order = np.argsort(every, kind="stable")
    first = np.flatnonzero(np.append(True, np.diff(every[order]) != 0)) if len(every) else np.empty(0, int)
    documents = np.add.reduceat(1 - np.concatenate(places)[order] % 2, first) if len(every) else first
    several = np.empty(len(every), bool)
    several[order] = np.repeat(documents > 1, np.diff(np.append(first, len(every))))
    kept = np.split(several, np.cumsum([len(x) for x in found])[:-1])
    columns = [[(x[k] // 2).astype(np.uint32).tobytes() for x, k in zip(places, kept)], [x[k].tobytes() for x, k in zip(found, kept)]]
    return pa.Table.from_arrays(
        [*table.select(["range", "batch"]).columns, *(pa.array(c, pa.binary()) for c in columns), *table.select(["ids", "ends"]).columns],
        ["range", "batch", "places", "shingles", "ids", "ends"],
    )


def regions_of(table: pa.Table) -> pa.Table:
    """The regions of one batch's documents where shared shingles are dense; 0 stands for the others."""
    ids, ends = (np.concatenate(arrays(table.column(c), np.int64)) for c in ("ids", "ends"))
    shingles = np.zeros(ends[-1], np.int32)
    places = np.concatenate(arrays(table.column("places"), np.uint32))
    shingles[places] = np.concatenate(arrays(table.column("shingles"), np.uint32)).view(np.int32)
    hits = np.concatenate([[0], np.cumsum(shingles != 0)])[ends]
    columns: list[list] = [[], [], [], []]
    for k in np.flatnonzero(np.diff(hits) >= DENSE * LEAST).tolist():
        own = shingles[ends[k] : ends[k + 1]]
        for a, b in dense_stretches(own != 0):
            region = own[a:b].tobytes()
            name = int.from_bytes(blake2b(region, digest_size=8).digest(), "little", signed=True)
            for column, value in zip(columns, (ids[k], a, name, region)):
                column.append(value)
    types = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
    return pa.Table.from_arrays([pa.array(*x) for x in zip(columns, types)], ["id", "start", "region", "shingles"])


LISTED = "key long, low long, high long, region long"


def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each region under its keys, but for those in settled passages."""
    for batch in batches:
        rows = zip(batch.column("shingles").to_pylist(), batch.column("settled").to_pylist())
        keys = [window_keys(np.frombuffer(x, np.int32), settled or ()) for x, settled in rows]
        owners = pa.array(np.repeat(np.arange(len(keys)), [len(x) for x in keys]))
        found = pa.array([k for x in keys for k in x], pa.int64())
        yield pa.RecordBatch.from_arrays([found, *(batch.column(c).take(owners) for c in ("low", "high", "region"))], ["key", "low", "high", "region"])


def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The passages that two regions share, seen from either."""
    known = None
    for batch in batches:
        rows = []
        for a, b, mine, theirs in zip(*(batch.column(c).to_pylist() for c in ("a", "b", "a_shingles", "b_shingles"))):
            if b != known:
                # Pairs mostly come in order of their second region.
                known, (values, places) = b, np.unique(np.frombuffer(theirs, np.int32), return_inverse=True)
            own = np.frombuffer(mine, np.int32)
            at = np.minimum(np.searchsorted(values, own), len(values) - 1)
            hit = (values[at] == own) & (own != 0)
            common = np.zeros(len(values), bool)
            common[at[hit]] = True
            for one, other, shared in ((a, b, hit), (b, a, common[places])):
                rows += [(one, start, end, other) for start, end in dense_stretches(shared)]
        columns = list(zip(*rows)) or [[]] * 4
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["region", "begin", "stop", "other"])


LISTS = "key long, root long, low long, high long, region long, open boolean"


def split_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each region under every shingle that it has and the leader of the list has not."""
    for batch in batches:
        made: list[tuple] = []
        rows = 0
        for low, high, region, leader, lists, mine, theirs in zip(*(batch.column(c).to_pylist() for c in SPLIT)):
            own = np.unique(np.frombuffer(mine, np.int32))
            lacking = mix(own[(own != 0) & ~np.isin(own, np.frombuffer(theirs, np.int32))].astype(np.uint64))
            for each in lists if len(lacking) else ():
                of_list = mix(np.array([each["key"], leader], np.int64).view(np.uint64))
                made.append((mix(lacking ^ of_list[0] ^ mix(of_list[1:])).view(np.int64), each["root"], low, high, region, each["open"]))
                rows += len(lacking)
                if rows > 100_000:
                    yield one_batch(made)
                    made, rows = [], 0
        if made:
            yield one_batch(made)


def one_batch(made: list[tuple]) -> pa.RecordBatch:
    """Rows of ``LISTS`` from arrays of keys, each with the values that its rows have in common."""
    keys, *same = zip(*made)
    counts = [len(x) for x in keys]
    columns = [np.concatenate(keys), *(np.repeat(x, counts) for x in same)]
    return pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["key", "root", "low", "high", "region", "open"])


SPLIT = ["low", "high", "region", "leader", "lists", "region_shingles", "leader_shingles"]


def with_shingles(pairs: DataFrame, regions: DataFrame, *sides: str) -> DataFrame:
    """Add the shingles of the regions that the given columns name."""
    for side in sides:
        pairs = pairs.join(regions.select(F.col("region").alias(side), F.col("shingles").alias(f"{side}_shingles")), side)
    return pairs


def two_smallest(ids: Column) -> Column:
    """The two smallest different ids of a list, or the only one."""
    return F.slice(F.array_sort(F.array_distinct(ids)), 1, 2)


def find_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All passages of at least 50 words that another document has too.

    Returns one row per passage: the id column, ``start_word`` and ``end_word`` (exclusive,
    counted in words between white space) and ``like_id``, the smallest id of a document
    that it was found in. Passages count as equal from a similarity of 0.75 of their
    5-word sequences on. Documents without repeated passages, rows without an id, and
    null, empty and short texts have no rows. Rows with the same id count as one document
    that holds all their passages. Ids are whole numbers.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).filter("id IS NOT NULL")
    ranges = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shared = deal_out_places(rows, ranges).groupBy("range").applyInArrow(held_by_several, DEALT)
    places = stored(shared.groupBy("batch").applyInArrow(regions_of, "id long, start long, region long, shingles binary"), "places")
    # Two ids are enough to tell each document that holds a region of another one.
    two = two_smallest(F.collect_set("id"))
    regions = places.groupBy("region").agg(two.alias("two"), F.first("shingles").alias("shingles"))
    regions = stored(regions.select("region", F.get("two", F.lit(0)).alias("low"), F.element_at("two", -1).alias("high"), "shingles"), "regions")

    nothing = F.lit(None).cast("array<struct<begin: bigint, stop: bigint>>").alias("settled")
    members = stored(regions.select("*", nothing).mapInArrow(listed, LISTED), "listed")
    lengths = members.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1")
    lists = stored(members.join(lengths.select("key"), "key").select("key", F.col("key").alias("root"), "low", "high", "region", F.lit(True).alias("open")), "lists")
    most, before, found_so_far = FEW_PAIRS * lists.count(), None, []
    # Two regions of one and the same document tell nothing.
    met = lambda other: F.expr(f"region <> {other}.region AND least(low, {other}.low) < greatest(high, {other}.high)")
    while True:
        sizes = lists.groupBy("key").agg(F.count("*").alias("n"), F.count_if("open").alias("waiting"))
        left = sizes.agg(F.sum(F.col("n") * F.col("waiting"))).first()[0] or 0
        last = left <= most or before is not None and 2 * left > before
        before = left
        each = F.struct("low", "high", "region", "open")
        if last:
            led = lists.join(lists.filter("open").select("key", each.alias("first")), "key").filter(met("first"))
            led = led.withColumn("leader", F.col("first.region"))
        else:
            # Where the first region is of the same document, the last one leads.
            firsts = lists.groupBy("key").agg(F.min(each).alias("first"), F.max(each).alias("final"))
            leader = F.when(met("first"), F.col("first.region")).when(met("final"), F.col("final.region"))
            led = lists.join(firsts, "key").filter("region <> first.region AND (open OR first.open)").withColumn("leader", leader)
            led = stored(led.filter("leader IS NOT NULL").select("key", "root", "region", "leader", "open"), "led")
        pairs = led.select(F.least("region", "leader").alias("a"), F.greatest("region", "leader").alias("b")).distinct()
        pairs = with_shingles(pairs, regions, "a", "b")
        found_so_far.append(stored(pairs.mapInArrow(compared, "region long, begin long, stop long, other long"), "passages"))
        if last:
            break
        found = reduce(DataFrame.union, found_so_far)
        settled = found.groupBy("region").agg(F.collect_set(F.struct("begin", "stop")).alias("settled"))
        # A region that several documents hold is a passage as a whole.
        open_places = regions.filter("low = high").join(settled, "region", "left").mapInArrow(listed, LISTED)
        open_places = open_places.select(F.col("key").alias("root"), "region")
        waiting = stored(led.filter("open").join(open_places, ["root", "region"]).select("key", "leader", "region", "open"), "waiting")
        split = lists.drop("open").join(waiting.select("key", "leader").distinct(), "key").filter("region <> leader")
        split = split.join(waiting, ["key", "leader", "region"], "left").withColumn("open", F.coalesce("open", F.lit(False)))
        split = split.groupBy("low", "high", "region", "leader").agg(F.collect_list(F.struct("key", "root", "open")).alias("lists"))
        split = stored(with_shingles(split, regions, "region", "leader").select(SPLIT).mapInArrow(split_lists, LISTS), "split")
        useful = split.groupBy("key").agg(F.count("*").alias("n"), F.max("open").alias("any")).filter("n > 1 AND any")
        lists = stored(split.join(useful.select("key"), "key").select(lists.columns), "lists")
    whole = regions.filter("low < high").select("region", F.lit(0).alias("begin"), F.expr("length(shingles) div 4").alias("stop"), F.col("region").alias("other"))
    whole = reduce(DataFrame.union, found_so_far, whole)
    others = regions.select(F.col("region").alias("other"), F.array("low", "high").alias("ids"))
    every = whole.join(others, "other").groupBy("region", "begin", "stop").agg(two_smallest(F.flatten(F.collect_set("ids"))).alias("two"))
    # Regions of large groups have very many passages, and very many places: passages that touch become one first.
    in_order = Window.partitionBy("region").orderBy("begin", "stop")
    reached = F.max("stop").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    every = every.withColumn("apart", F.when(reached + SHINGLE_WORDS - 1 >= F.col("begin"), 0).otherwise(1))
    every = every.withColumn("part", F.sum("apart").over(in_order.rowsBetween(Window.unboundedPreceding, 0))).groupBy("region", "part")
    every = every.agg(F.min("begin").alias("begin"), F.max("stop").alias("stop"), two_smallest(F.flatten(F.collect_set("two"))).alias("two"))
    every = every.join(places.select("region", "id", "start"), "region").select(
        "id",
        (F.col("start") + F.col("begin")).alias("start"),
        (F.col("start") + F.col("stop") + SHINGLE_WORDS - 1).alias("end"),
        F.when(F.get("two", F.lit(0)) != F.col("id"), F.get("two", F.lit(0))).otherwise(F.get("two", F.lit(1))).alias("other"),
    ).filter("other IS NOT NULL")
    spans = F.sort_array(F.collect_set(F.struct("start", "end", "other")))
    joined = F.aggregate(
        "spans",
        F.array().cast("array<struct<start: bigint, end: bigint, other: bigint>>"),
        lambda done, s: F.when(
            (F.size(done) > 0) & (F.element_at(done, -1)["end"] >= s["start"]),
            F.concat(
                F.slice(done, 1, F.size(done) - 1),
                F.array(
                    F.struct(
                        F.element_at(done, -1)["start"].alias("start"),
                        F.greatest(F.element_at(done, -1)["end"], s["end"]).alias("end"),
                        F.least(F.element_at(done, -1)["other"], s["other"]).alias("other"),
                    )
                ),
            ),
        ).otherwise(F.concat(done, F.array(s))),
    )
    return (
        every.groupBy("id", "start", "end").agg(F.min("other").alias("other"))
        .groupBy("id").agg(spans.alias("spans"))
        .select(F.col("id").alias(id_col), F.explode(joined).alias("span"))
        .select(id_col, F.col("span.start").alias("start_word"), F.col("span.end").alias("end_word"), F.col("span.other").alias("like_id"))
    )
