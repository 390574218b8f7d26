"""Tell the language of texts by the nearest of several centroids per language.

A text is a vector of hashed 3-byte sequences, weighed by rarity and of length
1. Texts of one language form clusters (prose, lists, capitals), each with a
centroid of its own; the most similar centroid names the language. A text that is
further from it than nearly all training texts is marked as not accepted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .text import parts

#: Dimensions of the vectors, centroids per language, and texts per language that the
#: model learns from (those of smallest hashed id). They bound the driver's memory.
DIMENSIONS = 4096
CENTROIDS = 4
TRAINING_TEXTS = 1_000
UNDETERMINED = "und"
#: What each byte counts as: letters stay, other ASCII characters are spaces.
LETTERS = np.where(np.isin(np.arange(256), [*range(97, 123), *range(128, 256)]), np.arange(256), 32).astype(np.uint32)
#: Share of the training texts that lie too far from their centroid to be accepted.
REJECTED_SHARE = 0.01


def counts(texts: list[str]) -> np.ndarray:
    """How often each hashed sequence of 3 bytes occurs in each text, damped.

    Everything but letters counts as one space.
    """
    found = np.zeros((len(texts), DIMENSIONS), np.float32)
    for row, text in zip(found, texts):
        data = LETTERS[np.frombuffer(f" {text.lower()} ".encode("utf-8", "replace"), np.uint8)]
        data = data[np.append(True, (data[1:] != 32) | (data[:-1] != 32))]
        if len(data) >= 3:
            key = (data[:-2] << 16 | data[1:-1] << 8 | data[2:]) * np.uint32(2654435761)
            row += np.bincount(key >> 20, minlength=DIMENSIONS)
    return np.log1p(found)


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-9)


@dataclass
class LanguageModel:
    languages: list[str]
    rarity: np.ndarray
    centroids: np.ndarray
    #: for each centroid, its language's number and the least similarity accepted
    owner: np.ndarray
    least: np.ndarray

    def nearest(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The nearest centroid of each text and the cosine similarity to it."""
        likeness = unit(counts(texts) * self.rarity) @ self.centroids.T
        best = likeness.argmax(1)
        return best, np.clip(likeness[np.arange(len(texts)), best], 0, 1)


def clusters(vectors: np.ndarray, rounds: int = 10) -> np.ndarray:
    """Centroids of similar unit vectors; starts from vectors far from each other."""
    centroids = unit(vectors.mean(0, keepdims=True))
    while len(centroids) < min(CENTROIDS, len(vectors)):
        centroids = np.vstack([centroids, vectors[(vectors @ centroids.T).max(1).argmin()]])
    for _ in range(rounds):
        nearest = (vectors @ centroids.T).argmax(1)
        centroids = unit(
            np.stack([vectors[nearest == k].mean(0) if (nearest == k).any() else c for k, c in enumerate(centroids)])
        )
    return centroids


def fit(texts: list[str], languages: list[str]) -> LanguageModel:
    names = sorted(set(languages))
    found = counts(texts)
    rarity = np.log((1 + len(texts)) / (1 + (found > 0).sum(0))).astype(np.float32) + 1
    vectors, spoken = unit(found * rarity), np.array(languages)
    of_language = [clusters(vectors[spoken == name]) for name in names]
    centroids = np.vstack(of_language) if names else np.zeros((0, DIMENSIONS), np.float32)
    owner = np.repeat(np.arange(len(names)), [len(c) for c in of_language])
    likeness = vectors @ centroids.T
    nearest = likeness.argmax(1) if names else np.empty(0, int)
    least = [
        np.quantile(likeness[nearest == k, k], REJECTED_SHARE) if (nearest == k).any() else 0.0
        for k in range(len(centroids))
    ]
    return LanguageModel(names, rarity, centroids.astype(np.float32), owner, np.array(least))


def identify(
    docs: DataFrame, learn_from: Column, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang"
) -> DataFrame:
    """Learn languages from the rows where ``learn_from`` holds and name every text's.

    Returns the id column, ``lang_pred``, ``score`` (cosine similarity, 0 to 1) and
    ``accepted``. Only rows with a text and a language are learnt from, and only the
    text decides a prediction. Null texts and texts without any letter are ``und``,
    with score 0, as are all texts if there is nothing to learn from. Repeated rows
    stay repeated; a null id stays null.
    """
    usable = docs.filter(learn_from & F.col(text_col).isNotNull() & F.col(lang_col).isNotNull()).select(
        F.xxhash64(F.col(id_col)).alias("hash"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")
    )
    # A common language would send all its rows to one task for ranking, so only the share
    # of the hashes that holds about twice the texts needed is ranked.
    share = usable.groupBy("lang").agg((2 * TRAINING_TEXTS / F.count("*")).alias("share"))
    sample = (
        usable.join(F.broadcast(share), "lang")  # one row for each language
        .filter(F.col("hash") / 2.0**64 + 0.5 <= F.col("share"))
        .withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy("hash", "text")))
        .filter(F.col("place") <= TRAINING_TEXTS)
        .select("text", "lang")
        .toArrow()
    )
    model = fit(sample.column("text").to_pylist(), sample.column("lang").to_pylist())
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for part in parts(batches):
            for start in range(0, part.num_rows, 500):
                piece = part.slice(start, 500)
                texts = [t or "" for t in piece.column("text").to_pylist()]
                known = np.array([bool(model.languages) and any(map(str.isalpha, t)) for t in texts])
                if model.languages:
                    best, score = model.nearest(texts)
                    names = [model.languages[model.owner[b]] if k else UNDETERMINED for b, k in zip(best, known)]
                    accepted = known & (score >= model.least[best])
                else:
                    names, score, accepted = [UNDETERMINED] * len(texts), np.zeros(len(texts)), known
                columns = [names, np.where(known, score, 0).astype(float), accepted]
                yield pa.RecordBatch.from_arrays(
                    [piece.column("id"), *map(pa.array, columns)], ["id", "lang_pred", "score", "accepted"]
                )

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    found = rows.mapInArrow(named, f"id {id_type}, lang_pred string, score double, accepted boolean")
    return found.withColumnRenamed("id", id_col)
