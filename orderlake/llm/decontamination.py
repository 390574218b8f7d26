"""Find benchmark passages in training texts by winnowed fingerprints.

A window of ten words is represented by the smallest hash among its six 5-word
runs. Two equal windows have equal fingerprints, and neighbouring windows mostly
share theirs, so a text has far fewer fingerprints than words and no shared
window can be missed. Texts that share a fingerprint with the benchmark are then
compared window by window, word for word.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .arrays import let, neighbours, positions
from .storage import stored

#: Words of a window, and of the runs whose hashes represent it.
WINDOW, RUN = 10, 5
NOT_WORD = "[\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def words(text: Column) -> Column:
    """Runs of digits, letters and non-ASCII characters, with A to Z in lower case."""
    lower = F.translate(text, CAPITALS, CAPITALS.lower())
    return F.filter(F.split(F.coalesce(lower, F.lit("")), NOT_WORD), lambda w: w != "")


def rough_words(text: Column) -> Column:
    """Like ``words`` and faster, for fingerprints only.

    Other alphabets are in lower case too, so equal words stay equal, and an empty
    word may stand at either end.
    """
    return F.split(F.lower(F.replace(F.coalesce(text, F.lit("")), F.lit("Σ"), F.lit("σ"))), NOT_WORD)


def fingerprints(word_array: Column, length: int) -> Column:
    """The fingerprint of each window of ``length`` words, in the order of the text."""
    hashes = F.transform(word_array, lambda w: F.xxhash64(w))
    if length < WINDOW:
        return let(hashes, lambda h: neighbours(h, length, lambda *run: F.xxhash64(*run, F.lit(length))))
    return let(
        let(hashes, lambda h: neighbours(h, RUN, F.xxhash64)), lambda g: neighbours(g, WINDOW - RUN + 1, F.least)
    )


def windows(word_array: Column, length: int, starts: Column) -> Column:
    """The windows at the given starts, as text."""
    return F.transform(
        starts,
        lambda i: F.struct(i.alias("start"), F.array_join(F.slice(word_array, i + 1, length), " ").alias("window")),
    )


def rows_of(df: DataFrame, schema: str) -> DataFrame:
    """A table without rows."""
    return df.sparkSession.createDataFrame([], schema)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """The benchmark items and the hit words of every text.

    A window is 10 consecutive words of an item; an item with fewer words, but
    not none, is one window. A word of a text is hit if it lies inside any
    occurrence of a window. Returns the id column, ``n_words``, ``n_hit`` and
    ``items`` (the items with occurring windows, as sorted strings).

    Null and empty texts have no words and no hits; items without text or id are
    left out. Repeated rows stay repeated, with the hits of all rows of their id.
    Either table may be empty.
    """
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), words(F.col(item_text_col)).alias("words"))
    items = items.filter(F.col("item").isNotNull() & (F.size("words") > 0))
    length = F.least(F.size("words"), F.lit(WINDOW)).alias("length")
    cut = items.select("item", "words", length).select(
        "item",
        "length",
        F.explode(
            F.transform(
                positions(F.size("words") - F.col("length") + 1),
                lambda i: F.array_join(F.slice("words", i + 1, F.col("length")), " "),
            )
        ).alias("window"),
    )
    known = stored(
        cut.groupBy("length", "window").agg(F.collect_set("item").alias("items")), "benchmark"
    )
    #: At most ten different lengths, since longer items are cut into windows.
    lengths = sorted(row[0] for row in known.select("length").distinct().collect())
    prints = [
        known.filter(F.col("length") == n).select(F.get(fingerprints(rough_words("window"), n), F.lit(0)).alias("print"))
        for n in lengths
    ]
    no_prints = rows_of(docs, "print long")
    shared = stored(reduce(DataFrame.union, prints, no_prints).distinct().withColumn("known", F.lit(True)), "prints")

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    #: One row without fingerprint for every text, which carries its number of words.
    own = lambda w: F.array_distinct(F.concat(F.array(F.lit(None).cast("long")), *[fingerprints(w, n) for n in lengths]))
    count = lambda w: F.size(w) - F.when(F.get(w, F.lit(0)) == "", 1).otherwise(0) - F.when(
        (F.size(w) > 1) & (F.element_at(w, -1) == ""), 1
    ).otherwise(0)
    printed = rows.select(
        "id", let(rough_words("text"), lambda w: F.struct(count(w).alias("n"), own(w).alias("prints"))).alias("of")
    ).select("id", F.col("of.n").cast("long").alias("n_words"), F.explode("of.prints").alias("print"))
    matched = stored(
        printed.join(shared, "print", "left").filter(F.col("print").isNull() | F.col("known")), "matched"
    )
    suspects = matched.filter(F.col("known")).groupBy("id").agg(F.collect_set("print").alias("prints"))

    def hits(n: int) -> DataFrame:
        """Occurrences of windows of n words in the texts that share fingerprints."""
        starts = lambda p: F.filter(positions(F.size(p)), lambda i: F.array_contains("prints", F.get(p, i)))
        placed = lambda w: windows(w, n, let(fingerprints(rough_words(F.array_join(w, " ")), n), starts))
        return (
            rows.join(suspects, "id")
            .select("id", F.explode(let(words(F.col("text")), placed)).alias("at"))
            .select("id", "at.*")
            .join(known.filter(F.col("length") == n).select("window", "items"), "window")
            .select("id", "items", F.sequence("start", F.col("start") + (n - 1)).alias("places"))
        )

    no_hits = rows_of(docs, f"id {rows.schema['id'].dataType.simpleString()}, items array<string>, places array<int>")
    by_text = (
        reduce(DataFrame.union, map(hits, lengths), no_hits)
        .groupBy("id")
        .agg(
            F.size(F.array_distinct(F.flatten(F.collect_set("places")))).cast("long").alias("n_hit"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
        )
    )
    return (
        matched.filter(F.col("print").isNull())
        .join(by_text, "id", "left")
        .select(
            F.col("id").alias(id_col),
            "n_words",
            F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
            F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        )
    )
