"""Grade texts by ordinal regression on hashed words.

People grade texts as 0 (junk), 1 (readable but toxic) or 2 (good). The model
has one weight per hashed feature, shared by all grades, and ordered thresholds:
P(grade > k) = sigmoid(score - threshold k). The expected grade and the tail
probability serve to select texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .text import flat, parts, runs, word_hashes

#: Hashed features, and graded texts that the model learns from (those of smallest
#: hashed id among all graded texts). Both bound the driver's memory.
FEATURES = 1 << 18
TRAINING_TEXTS = 6_000
TOP_GRADE = 2
#: Training texts that a feature has to occur in, and texts' worth of evidence that its
#: weight has to outdo.
LEAST_TEXTS, SHRINK_TEXTS = 5, 0.2
#: How many words back a pair of words counts as a repetition.
LOOP = 10
#: Long texts hold more of everything: sums are divided by this power of their length.
LENGTH_POWER = 0.5
#: A text is kept from this probability of the top grade on. Toxic texts are rare, so an
#: even chance would let too many of them pass.
KEEP_CHANCE = 0.65


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of all texts, one after the other, and where each text starts.

    Features are the words in lower case without marks around them, and for each
    run of characters between white space its shape: how many of
    its bytes are capitals or marks, and whether it and the next repeat a recent pair.
    """
    data, offsets = flat(texts)
    lower = np.where((data >= 65) & (data <= 90), data + 32, data)
    letters = ((np.arange(256) >= 97) & (np.arange(256) <= 122)) | (np.arange(256) >= 128)
    words, _, word_ends = word_hashes(lower, offsets, ~letters)
    pieces, starts, shape_ends = word_hashes(data, offsets)
    if len(starts):
        kinds = np.zeros(256, np.int64)
        kinds[65:91], kinds[33:48], kinds[58:65], kinds[91:97], kinds[123:127] = 1, 64, 64, 64, 64
        counts = np.add.reduceat(kinds[data], starts)
        pairs, repeated = runs(pieces, 2), np.zeros(len(pieces), bool)
        for back in range(1, min(LOOP, len(pairs) - 1) + 1):
            repeated[back : len(pairs)] |= pairs[back:] == pairs[:-back]
        shapes = np.minimum(counts % 64, 3) * 4 + np.minimum(counts // 64, 3) + 16 * repeated
    else:
        shapes = np.empty(0, np.int64)
    ids = np.concatenate([(words % np.uint64(FEATURES - 32)).astype(np.int64) + 32, shapes])
    text = np.concatenate([np.repeat(np.arange(len(texts)), np.diff(ends)) for ends in (word_ends, shape_ends)])
    order = np.argsort(text, kind="stable")
    return ids[order], np.searchsorted(text[order], np.arange(len(texts) + 1))


def sums(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sum of the values of each text, over a power of their number."""
    total = np.concatenate([[0.0], np.cumsum(values, dtype=np.float64)])
    return (total[ends[1:]] - total[ends[:-1]]) / np.maximum(np.diff(ends), 1) ** LENGTH_POWER


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class GradeModel:
    weights: np.ndarray
    thresholds: np.ndarray

    def above(self, texts: pa.Array) -> np.ndarray:
        """P(grade > k) for each text and each k below the top grade."""
        ids, ends = features(texts)
        return sigmoid(sums(self.weights[ids], ends)[:, None] - self.thresholds)


def fit(texts: pa.Array, grades: np.ndarray, rounds: int = 150, rate: float = 1.0) -> GradeModel:
    """Maximise the likelihood by gradient steps of adapted size.

    Features count by their rarity. Weights shrink towards 0 as if a few texts spoke
    against them, so only features that tell grades apart keep any.
    """
    ids, ends = features(texts)
    lengths = np.diff(ends)
    owner = np.repeat(np.arange(len(lengths)), lengths)
    in_texts = np.bincount(np.unique(owner * FEATURES + ids) % FEATURES, minlength=FEATURES)
    rarity = np.where(in_texts >= LEAST_TEXTS, np.log((len(lengths) + 1) / (in_texts + 1)) + 0.1, 0)
    values = rarity[ids] / np.maximum(lengths, 1)[owner] ** LENGTH_POWER
    used = values > 0
    ids, owner, values = ids[used], owner[used], values[used]
    shrink = SHRINK_TEXTS / len(grades)
    weights, thresholds = np.zeros(FEATURES), np.linspace(-3.0, -1.5, TOP_GRADE)
    squares, threshold_squares = np.full(FEATURES, 1e-8), np.full(TOP_GRADE, 1e-8)
    for _ in range(rounds):
        # slope of the log-likelihood, with P(grade = g) = P(grade > g - 1) - P(grade > g)
        p = sigmoid(np.bincount(owner, weights[ids] * values, len(lengths))[:, None] - thresholds)
        bounds = np.column_stack([np.ones(len(p)), p, np.zeros(len(p))])
        rows = np.arange(len(p))
        step = np.bincount(ids, (1 - bounds[rows, grades] - bounds[rows, grades + 1])[owner] * values, FEATURES) / len(p)
        squares += step**2
        pace = rate / np.sqrt(squares)
        weights += pace * step
        weights = np.sign(weights) * np.maximum(np.abs(weights) - pace * shrink, 0)
        pull = (p - (grades[:, None] > np.arange(TOP_GRADE))).mean(0)
        threshold_squares += pull**2
        thresholds = np.sort(thresholds + 0.3 * pull / np.sqrt(threshold_squares))
    return GradeModel(weights * rarity, thresholds)


def grade(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    quality_col: str = "quality",
    toxic_col: str = "toxic",
    training_texts: int = TRAINING_TEXTS,
) -> DataFrame:
    """Learn grades from the labelled texts and grade every whole text.

    A label's grade is 0 if its quality is 0, else 1 if it is toxic, else 2; rows
    with a null among them are left out. Returns the id column, ``expected_grade``
    (0 to 2), ``p_top`` (the probability of grade 2) and ``kept`` (p_top >= 0.65).

    A null or blank text has no features and gets the grade that the thresholds
    alone give, and is not kept. Repeated rows stay repeated; a null id stays null.
    Without any labelled text all texts get the middle of the scale.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    graded = labels.select(
        F.col(id_col).alias("id"),
        F.when(F.col(quality_col) == 0, 0).when(F.col(toxic_col) == 1, 1).otherwise(TOP_GRADE).alias("grade"),
    ).filter(F.col(quality_col).isNotNull() & F.col(toxic_col).isNotNull() & F.col("id").isNotNull())
    chosen = graded.orderBy(F.xxhash64("id"), "grade").limit(training_texts)
    sample = rows.filter("text IS NOT NULL").join(F.broadcast(chosen), "id").select("text", "grade").toArrow()
    if sample.num_rows:
        model = fit(sample.column("text").combine_chunks(), sample.column("grade").to_numpy().astype(np.int64))
    else:
        model = GradeModel(np.zeros(FEATURES), np.array([-1.0, 1.0]))
    shared = rows.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts(batches):
            above = shared.value.above(part.column("text"))
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), part.column("blank"), pa.array(above.sum(1)), pa.array(above[:, -1])],
                ["id", "blank", "expected_grade", "p_top"],
            )

    id_type = rows.schema["id"].dataType.simpleString()
    found = rows.withColumn("blank", ~F.coalesce(F.col("text").rlike("[\\p{L}\\p{N}\\p{P}\\p{S}]"), F.lit(False))).mapInArrow(
        scored, f"id {id_type}, blank boolean, expected_grade double, p_top double"
    )
    return found.withColumn("kept", ~F.col("blank") & (F.col("p_top") >= KEEP_CHANCE)).drop("blank").withColumnRenamed("id", id_col)
