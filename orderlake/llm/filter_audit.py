"""What each text filter contributes to a chain of filters, in every order they can run in.

Every document is reduced to the set of filters that it fails, and documents are counted
by that set. The rest works on counts alone: in a given order, a document is removed by
the first filter that it fails, so the step of its removal is the least position among
the filters of its set. For all sets and all orders at once that is one combination of
two matrices by minimum. The steps then say where each count is added.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .arrays import let
from .storage import stored

SPACES = "\\x20\\x09-\\x0D"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
NEVER = 1_000

#: Counts carried for every set of failed filters: documents, good ones and toxic ones.
WEIGHTS = ["documents", "good", "toxic"]
COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def failures_of_text(text: Column) -> Column:
    """The filters that a text fails by itself, as bits.

    A: under 50 words. B: fewer than 65% of the words are different. C: more than 5% of
    the characters are capitals A-Z. D: the text holds one of ``#$%&*|``.
    """
    words = F.array_remove(F.split(text, f"[{SPACES}]+"), "")
    capitals = F.octet_length(text) - F.octet_length(F.translate(text, CAPITALS, ""))
    too_few_words = let(
        words,
        lambda w: F.when(F.size(w) < 50, 1).otherwise(0)
        + F.when(F.size(F.array_distinct(w)) * 100 < F.size(w) * 65, 2).otherwise(0),
    )
    return (
        too_few_words
        + F.when(capitals * 100 > F.char_length(text) * 5, 4).otherwise(0)
        + F.when(text.rlike("[#$%&*|]"), 8).otherwise(0)
    )


def failed_sets(docs: DataFrame, labels: DataFrame, part_col: str, id_col: str, text_col: str) -> DataFrame:
    """Documents counted by part and by the set of filters they fail (bit k: the k-th filter).

    The last filter, E, fails texts that a row with a smaller id has too. Texts meet by
    their SHA-256, and rows alike are counted before they travel.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    marked = docs.select(
        F.col(id_col).alias("id"),
        F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
        failures_of_text(text).alias("failed"),
    )
    graded = labels.groupBy(F.col("doc_id").alias("id")).agg(
        F.max(F.coalesce(F.col("quality") == 1, F.lit(False))).alias("good"),
        F.max(F.coalesce(F.col("toxic") == 1, F.lit(False))).alias("toxic"),
    )
    rows = stored(marked.groupBy("id", "part", "digest", "failed").agg(F.count(F.lit(1)).alias("n")), "failed-filters")
    first = rows.groupBy("digest").agg(F.min("id").alias("first"))
    repeats = F.coalesce(F.col("id") > F.col("first"), F.lit(False))
    return (
        rows.join(first, "digest")
        .join(graded, "id", "left")
        .groupBy("part", (F.col("failed") + F.when(repeats, 16).otherwise(0)).alias("failed"))
        .agg(
            F.sum("n").alias("documents"),
            F.sum(F.when(F.col("good"), F.col("n")).otherwise(0)).alias("good"),
            F.sum(F.when(F.col("toxic"), F.col("n")).otherwise(0)).alias("toxic"),
        )
    )


def removal_steps(filters: int) -> tuple[np.ndarray, np.ndarray]:
    """All orders of the filters, and the step (from 1) that removes each set of failed
    filters in each order; ``NEVER`` for the empty set."""
    orders = np.array(list(permutations(range(filters))))
    position = np.argsort(orders, axis=1) + 1  # of each filter in each order
    fails = np.arange(2**filters)[:, None] >> np.arange(filters) & 1
    penalty = np.where(fails == 1, 0, NEVER)
    return orders, np.minimum((penalty[:, None, :] + position[None, :, :]).min(axis=2), NEVER)


def count_steps(weights: np.ndarray, filters: int) -> dict[str, np.ndarray]:
    """Spread one part's counts over all orders and steps.

    ``weights`` has a row for each of ``WEIGHTS`` and a column for each set of failed
    filters. Each result has a row for each order and a column for each step.
    """
    orders, steps = removal_steps(filters)
    places = np.arange(len(orders))
    removed = np.zeros((len(WEIGHTS), len(orders), filters + 1), np.int64)
    for failed in range(2**filters):
        at = np.where(steps[failed] == NEVER, filters, steps[failed] - 1)
        removed[:, places, at] += weights[:, failed, None]
    here = removed[:, :, :filters]
    fails = np.arange(2**filters)[:, None] >> np.arange(filters) & 1
    failing = weights[0] @ fails
    alone = weights[0][1 << np.arange(filters)]
    total = np.zeros(filters, np.int64)
    np.add.at(total, orders, here[0])
    return {
        "kept": weights[0].sum() - here[0].cumsum(axis=1),
        "removed": here[0],
        # What fails here is removed here, unless a filter before was quicker.
        "redundant": failing[orders] - here[0],
        "unique_fails": alone[orders],
        "good_lost": here[1],
        "toxic_lost": here[2],
        "shapley": total[orders],
    }


def audit_filters(
    docs: DataFrame, labels: DataFrame, part_col: str = "source", id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Count for every part of the corpus, every order of the filters A to E and every
    step what that step's filter does there.

    Returns ``part``, ``filter_order``, ``step`` and the ``COUNTS``: documents left after
    the step, removed by it, failing its filter but removed before, failing its filter
    alone, good and toxic ones removed, and all that its filter removes over all orders.

    A null text is empty, a null part is the part ``''``. Rows without an id repeat
    nothing, and rows that share an id do not repeat each other. Documents without a
    label are neither good nor toxic. An empty table gives an empty table.
    """
    names = "ABCDE"
    sets = failed_sets(docs, labels, part_col, id_col, text_col)
    per_part = sets.groupBy("part").agg(F.collect_list(F.struct("failed", *WEIGHTS)).alias("sets"))  # 32 sets at most
    orders = ["".join(names[f] for f in order) for order in permutations(range(len(names)))]

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, found in zip(batch.column("part").to_pylist(), batch.column("sets").to_pylist()):
                weights = np.zeros((len(WEIGHTS), 2 ** len(names)), np.int64)
                for one in found:
                    weights[:, one["failed"]] = [one[w] for w in WEIGHTS]
                counts = count_steps(weights, len(names))
                rows = len(orders) * len(names)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([part] * rows, pa.string()),
                        pa.array(np.repeat(orders, len(names)), pa.string()),
                        pa.array(np.tile(np.arange(1, len(names) + 1, dtype=np.int32), len(orders))),
                        *[pa.array(counts[c].ravel()) for c in COUNTS],
                    ],
                    ["part", "filter_order", "step", *COUNTS],
                )

    columns = ", ".join(f"{c} long" for c in COUNTS)
    return per_part.mapInArrow(spread, f"part string, filter_order string, step int, {columns}")
