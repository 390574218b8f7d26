"""Count the tokens of texts without encoding them.

A word of n bytes that takes m merges has n - m tokens, so counting needs no
token ids. Words repeat, so every task remembers the counts of the words it has
seen, in a table of bounded size.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .bpe import ENDINGS, SPACE, Vocabulary, WordFinder, merge_word

#: Words, and stretches between spaces, whose counts a task remembers.
REMEMBERED = 600_000


#: Words of byte-level vocabularies: a word keeps the one space before it.
WORD = (
    f"{ENDINGS}| ?[{{letter}}]+| ?[{{number}}]+| ?[^{SPACE}{{letter}}{{number}}]+"
    f"|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
)
#: A space that does not stand alone between two other characters.
UNEVEN_SPACE = re.compile(f" (?:(?![^{SPACE}])|(?<![^{SPACE}] ))")
#: Stretches of text whose borders are borders of words too.
STRETCH = re.compile(f" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")


class WordCounts(dict):
    """Token counts of words, worked out when first asked for."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary

    def __missing__(self, word: str) -> int:
        symbols = self.vocabulary.symbols(word)
        count = len(symbols) - merge_word(symbols, self.vocabulary.merges)[0]
        if len(self) < REMEMBERED:
            self[word] = count
        return count


class StretchCounts(dict):
    """Token counts of stretches of text, each preceded by ``before``."""

    def __init__(self, words: WordCounts, before: str = ""):
        self.words, self.before, self.find = words, before, WordFinder(WORD)

    def __missing__(self, stretch: str) -> int:
        count = sum(map(self.words.__getitem__, self.find(self.before + stretch)))
        if len(self) < REMEMBERED:
            self[stretch] = count
        return count


class TokenCounter:
    """Counts the tokens of texts. Most texts are cut at their spaces, which is
    fast and never cuts a word; the rest is cut by a pattern."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.words = WordCounts(vocabulary)
        self.stretches, self.after_space = StretchCounts(self.words), StretchCounts(self.words, " ")

    def count(self, text: str) -> int:
        total = 0
        for part, special in self.vocabulary.parts(text):
            if special:
                total += 1
            elif UNEVEN_SPACE.search(part):
                total += sum(map(self.stretches.__getitem__, STRETCH.findall(part)))
            else:
                first, *others = part.split(" ")
                total += self.stretches[first] + sum(map(self.after_space.__getitem__, others))
        return total


def count_tokens(docs: DataFrame, vocabulary_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokens of every whole text: the id column, ``n_bytes`` and ``n_tokens``.

    Args:
        docs: any table with an id and a text column; other columns are left out.
        vocabulary_file: a ``tokenizers`` JSON file with a byte-level BPE model,
            read where this function is called. Its special strings count as one
            token each where they stand in a text.

    A null or empty text has 0 bytes and 0 tokens. Repeated rows stay repeated;
    a null id stays null. An empty table gives an empty table.
    """
    with open(vocabulary_file, encoding="utf-8") as file:
        content = docs.sparkSession.sparkContext.broadcast(file.read())
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(Vocabulary(content.value))
        for batch in batches:
            counts = [counter.count(text.as_py()) for text in batch.column("text")]
            lengths = pc.binary_length(batch.column("text")).cast(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), lengths, pa.array(counts, pa.int64())], ["id", "n_bytes", "n_tokens"]
            )

    id_type = rows.schema["id"].dataType.simpleString()
    found = rows.mapInArrow(counted, f"id {id_type}, n_bytes long, n_tokens long")
    return found.withColumnRenamed("id", id_col)
