"""Quality rules that vote, weighed by how right each one proves to be.

No rule decides alone. Each votes good or bad or abstains, and a two-class
model with independent rules explains the votes of the whole corpus. Expectation
maximisation estimates how often each rule votes which way on good and on bad
texts; a text stays if it is then more probably good than bad. No labels are
needed, and everything runs as DataFrame expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .arrays import covered, let, neighbours
from .storage import stored

SPACE = "\\x20\\x09-\\x0D"
GOOD, BAD, NONE = 1, -1, 0
#: Letters in lower case or of scripts without case, perhaps after a capital, with at most one
#: mark on either side. Some scripts put joiners (U+200C, U+200D) between letters.
PLAIN_WORD = "^[(\"'«¿¡]?\\p{L}?[\\p{Ll}\\p{Lo}\\p{Lm}\\p{M}\\x{200C}\\x{200D}'’-]*[.,;:!?)\"'»،؛؟।。]?$"
#: Words of a repeated passage, and the fewest words of a text that can stay.
WINDOW, FEWEST_WORDS = 8, 20

#: What each rule looks at (a share), above which share it votes bad, and up to
#: which share it votes good. Most rules only ever speak against a text.
RULES: dict[str, tuple[str, float, float]] = {
    "odd_words": ("n_odd_words / n_words", 0.4, 0.2),
    "symbols": ("n_symbols / n_words", 0.1, -1),
    "shouting": ("n_capitals / word_chars", 0.3, -1),
    "repeated_words": ("n_repeat_words / n_words", 0.2, -1),
    "repeated_lines": ("n_dup_lines / n_lines", 0.3, -1),
    "word_length": ("abs(word_chars / n_words - 6) / 6", 1.5, -1),
}


def measure(text: Column) -> list[Column]:
    """Counts over a whole text, as fields of one struct."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{SPACE}]"))
    trimmed = F.regexp_replace(text, f"\\A[{SPACE}]+|[{SPACE}]+\\z", "")
    words = F.when(F.length(trimmed) == 0, F.array().cast("array<string>")).otherwise(F.split(trimmed, f"[{SPACE}]+"))
    without = lambda pattern: (F.length(text) - F.length(F.regexp_replace(text, pattern, ""))).cast("long")

    def repeated(hashes: Column) -> Column:
        """Words in windows found twice or more; sorting brings equal windows together."""
        placed = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twice = lambda s: F.filter(
            F.transform(
                s,
                lambda x, k: F.when(
                    (F.get(s, k + 1)["h"] == x["h"]) | ((k > 0) & (F.get(s, F.greatest(k - 1, F.lit(0)))["h"] == x["h"])),
                    x["i"],
                ),
            ),
            lambda i: i.isNotNull(),
        )
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(
            covered(let(placed, twice), WINDOW)
        )

    return [
        let(
            words,
            lambda w: F.struct(
                F.size(w).cast("long").alias("n_words"),
                F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
                F.size(F.filter(w, lambda x: ~x.rlike(PLAIN_WORD))).cast("long").alias("n_odd_words"),
                let(
                    F.transform(w, lambda x: F.xxhash64(x)),
                    lambda h: let(neighbours(h, WINDOW, F.xxhash64), repeated),
                ).cast("long").alias("n_repeat_words"),
            ),
        ).alias("of_words"),
        let(
            lines,
            lambda x: F.struct(
                F.size(x).cast("long").alias("n_lines"),
                (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            ),
        ).alias("of_lines"),
        without("[#*$%&|<>]+").alias("n_symbols"),
        without("\\p{Lu}+").alias("n_capitals"),
    ]


def votes() -> Column:
    """An array with one vote per rule; a text without words gets no votes."""
    return F.array(
        *[
            F.when(F.col("n_words") == 0, NONE)
            .when(F.expr(share) > bad, BAD)
            .when(F.expr(share) <= good, GOOD)
            .otherwise(NONE)
            for share, bad, good in RULES.values()
        ]
    )


#: How probable the votes bad, none and good are taken to be at the start, on good and on
#: bad texts: rules are better than chance, and some never speak for a text.
START = [
    [[0.02, 0.18, 0.8], [0.5, 0.3, 0.2]] if good >= 0 else [[0.02, 0.97, 0.01], [0.3, 0.69, 0.01]]
    for _, _, good in RULES.values()
]
#: How many texts these first chances count for, in each class.
START_TEXTS = 10


class VoteModel:
    """How probable each vote of each rule is on good and on bad texts."""

    def __init__(self) -> None:
        self.share_good = 0.9
        self.chances = START

    def good(self) -> Column:
        """The probability that a text is good, from its array of votes.

        The numbers stand in two constant arrays, so Spark compiles the expression
        once for all rounds.
        """
        sums = []
        for k, share in enumerate((self.share_good, 1 - self.share_good)):
            logs = F.lit([math.log(p) for rule in self.chances for p in rule[k]])
            terms = F.transform("votes", lambda vote, rule: F.get(logs, rule * 3 + vote + 1))
            sums.append(F.aggregate(terms, F.lit(math.log(share)), lambda total, x: total + x))
        return 1 / (1 + F.exp(sums[1] - sums[0]))

    def fit(self, patterns: DataFrame, rounds: int) -> VoteModel:
        """Expectation maximisation over the counted vote patterns (column ``n``).

        There are at most 3 to the power of the number of rules patterns, however
        many texts there are. The first chances count for a few texts, so no
        probability becomes 0 and small tables are judged soundly.
        """
        for _ in range(rounds):
            weighed = patterns.select("votes", "n", (F.col("n") * self.good()).alias("good"))
            rows = (
                weighed.select(F.posexplode("votes").alias("rule", "vote"), "n", "good")
                .groupBy("rule", "vote")
                .agg(F.sum("good"), F.sum(F.col("n") - F.col("good")))
                .collect()
            )
            if not rows:
                break
            sums = [[[START_TEXTS * p for p in of_class] for of_class in rule] for rule in START]
            for rule, vote, good, bad in rows:
                sums[rule][0][vote + 1] += good
                sums[rule][1][vote + 1] += bad
            self.chances = [[[x / sum(of_class) for x in of_class] for of_class in rule] for rule in sums]
            self.share_good = sum(sums[0][0]) / (sum(sums[0][0]) + sum(sums[0][1]))
        return self


def judge(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rounds: int = 12) -> DataFrame:
    """Measure every text, let the rules vote and tell which texts stay.

    Returns the id column, ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, ``base_failed`` (fewer than 20 words, or
    over 30% of the words in repeated passages), ``p_good``, ``kept``, and the vote
    of each rule (1 good, -1 bad, 0 abstains).

    A null text counts as empty and fails. Repeated rows are judged each by
    itself and alike; a null id stays null. An empty table gives an empty table.
    """
    measured = docs.select(
        F.col(id_col).alias("id"), *measure(F.coalesce(F.col(text_col), F.lit("")))
    ).select("id", "of_words.*", "of_lines.*", "n_symbols", "n_capitals")
    voted = stored(measured.select("*", votes().alias("votes")), "votes")
    base_failed = (F.col("n_words") < FEWEST_WORDS) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    patterns = stored(voted.groupBy("votes").agg(F.count("*").alias("n")), "patterns")
    model = VoteModel().fit(patterns, rounds)
    return voted.select(
        F.col("id").alias(id_col),
        *["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"],
        base_failed.alias("base_failed"),
        model.good().alias("p_good"),
        (~base_failed & (model.good() >= 0.5)).alias("kept"),
        *[F.get("votes", F.lit(k)).alias(rule) for k, rule in enumerate(RULES)],
    )
