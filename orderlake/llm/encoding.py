"""Encode texts as token ids and decode ids as text, by speculation and verification.

A word is first cut greedily into the longest tokens of the vocabulary. Such a
cut is the exact byte-pair encoding if no merge ever crosses a border between
two neighbouring tokens. That depends on the two tokens alone, so all distinct
pairs of a batch are tested together with numpy and remembered. Only words with
a failing pair are merged step by step.
"""

from __future__ import annotations

import re
import unicodedata
from collections import ChainMap
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .bpe import BITS, ENDINGS, MASK, SPACE, Vocabulary, WordFinder, byte_chars, merge_word

#: Words, stretches between white space and token pairs that a task remembers.
REMEMBERED = 500_000
NEVER = np.iinfo(np.int64).max


WORD = f"{ENDINGS}|[{{letter}}]+|[{{number}}]|[^{SPACE}{{letter}}{{number}}]+"
#: Characters that Python takes for white space and vocabularies do not.
SEPARATORS = re.compile("[\x1c-\x1f]")
STRETCH = re.compile(f"[^{SPACE}]+")


def stretches(text: str) -> list[str]:
    """The text cut at white space, which no word contains."""
    return STRETCH.findall(text) if SEPARATORS.search(text) else text.split()


def normalize(text: str) -> str:
    """Composed characters, each in lower case by itself."""
    return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()


class PairRule:
    """Tells for pairs of tokens whether a merge crosses the border between them.

    While a token is built, its outermost piece changes. The right edge of the
    left token and the left edge of the right token may merge if that merge
    comes before both pieces are merged inwards. At equal rank the leftmost
    merge goes first.
    """

    def __init__(self, vocabulary: Vocabulary):
        made = {}
        for pair, merge in vocabulary.merges.items():
            made.setdefault(merge & MASK, (merge >> BITS, pair >> BITS, pair & MASK))
        self.size = max(vocabulary.strings) + 1
        keys = np.array(list(vocabulary.merges), np.int64)
        ranks = np.array(list(vocabulary.merges.values()), np.int64) >> BITS
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], ranks[order]
        #: for each token: rank of the merge that made it, its left and right half
        self.made_at = np.full(self.size, -1, np.int64)
        self.halves = np.full((2, self.size), -1, np.int64)
        for token, (rank, left, right) in made.items():
            self.made_at[token] = rank
            self.halves[:, token] = left, right

    def merge_rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        wanted = left << BITS | right
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where((self.keys[at] == wanted) & (left >= 0) & (right >= 0), self.ranks[at], NEVER)

    def holds(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether each border stays, for token arrays of one length."""
        stays = np.ones(len(left), bool)
        edge, edge_until = left, np.full(len(left), NEVER)
        while (edge >= 0).any():
            other, other_until = right, np.full(len(right), NEVER)
            while (other >= 0).any():
                rank = self.merge_rank(edge, other)
                stays &= ~((rank < edge_until) & (rank <= other_until) & (rank < NEVER))
                other, other_until = (
                    np.where(other >= 0, self.halves[0][other], -1),
                    np.where(other >= 0, self.made_at[other], -1),
                )
            edge, edge_until = (
                np.where(edge >= 0, self.halves[1][edge], -1),
                np.where(edge >= 0, self.made_at[edge], -1),
            )
        return stays


class Encoder:
    """Encodes and decodes texts; remembers words and pairs between batches."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.rule = PairRule(vocabulary)
        self.longest = max(map(len, vocabulary.ids))
        self.stretches: dict[str, bytes] = {}
        self.words: dict[str, bytes] = {}
        self.pairs: dict[tuple[int, int], bool] = {}
        self.chars = byte_chars()
        self.find = WordFinder(WORD)

    def greedy(self, word: str) -> list[int]:
        """The longest tokens from left to right; every single byte is a token."""
        text = "".join([self.chars[b] for b in word.encode("utf-8", "replace")])
        ids, suffix, found, start, n = self.vocabulary.ids, self.vocabulary.suffix, [], 0, len(text)
        while start < n:
            for end in range(min(n, start + self.longest), start, -1):
                token = ids.get(text[start:end] + suffix if end == n else text[start:end])
                if token is not None:
                    found.append(token)
                    start = end
                    break
        return found

    def encode_words(self, words: list[str]) -> dict[str, bytes]:
        """Encode distinct words: propose, verify all pairs at once, merge what fails."""
        if len(self.pairs) > REMEMBERED:
            self.pairs.clear()
        proposed = [self.greedy(w) for w in words]
        pairs = [p for p in {q for ids in proposed for q in zip(ids, ids[1:])} if p not in self.pairs]
        if pairs:
            left, right = np.array(pairs, np.int64).T
            self.pairs.update(zip(pairs, self.rule.holds(left, right).tolist()))
        found = {}
        for word, ids in zip(words, proposed):
            if not all(map(self.pairs.__getitem__, zip(ids, ids[1:]))):
                ids = [s for s in merge_word(self.vocabulary.symbols(word), self.vocabulary.merges)[1] if s >= 0]
            found[word] = np.array(ids, "<u4").tobytes()
        return found

    def encode_stretches(self, new: list[str]) -> dict[str, bytes]:
        words = {s: self.find(s) for s in new}
        ids = self.encode_words(list({w for found in words.values() for w in found if w not in self.words}))
        known = ChainMap(ids, self.words)
        encoded = {s: b"".join([known[w] for w in found]) for s, found in words.items()}
        if len(self.words) < REMEMBERED:
            self.words |= ids
        return encoded

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        parts = [
            [([part] if special else stretches(normalize(part)), special) for part, special in self.vocabulary.parts(t)]
            for t in texts
        ]
        known = self.stretches
        wanted = set().union(*[found for text in parts for found, special in text if not special])
        new = self.encode_stretches([s for s in wanted if s not in known])
        if len(known) < REMEMBERED:
            known |= new
        else:
            known = {s: known[s] for s in wanted if s in known} | new
        special_ids = {s: np.array([i], "<u4").tobytes() for s, i in self.vocabulary.special.items()}
        return [
            b"".join([b"".join(map((special_ids if special else known).__getitem__, found)) for found, special in text])
            for text in parts
        ]

    def decode(self, ids: bytes) -> str:
        """The tokens' strings, joined as a vocabulary without a decoder joins them."""
        return " ".join(map(self.vocabulary.strings.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def encode_and_decode(docs: DataFrame, vocabulary_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every whole text, and the text that the ids decode to.

    Returns the id column, ``token_ids`` (binary: little-endian unsigned 32-bit
    integers) and ``decoded``. ``vocabulary_file`` is a ``tokenizers`` JSON file
    with word ends and lower-case letters, read where this function is called.
    Its special strings become one token each where they stand in a text.

    A null or empty text has no ids and decodes to an empty text. Repeated rows
    stay repeated; a null id stays null. An empty table gives an empty table.
    """
    with open(vocabulary_file, encoding="utf-8") as file:
        content = docs.sparkSession.sparkContext.broadcast(file.read())
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(Vocabulary(content.value))
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                ids = encoder.encode(part.column("text").to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(ids, pa.binary()), pa.array(map(encoder.decode, ids), pa.string())],
                    ["id", "token_ids", "decoded"],
                )

    id_type = rows.schema["id"].dataType.simpleString()
    found = rows.mapInArrow(encoded, f"id {id_type}, token_ids binary, decoded string")
    return found.withColumnRenamed("id", id_col)
