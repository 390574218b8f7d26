"""Find personal data by patterns and by a tagger that knows word shapes.

Patterns find e-mail addresses, IP addresses, card and phone numbers. A
linear-chain conditional random field, trained on a small labelled table, tags
the words around digits, at-signs, names of secrets and addresses written out, by their
shape and their neighbours, and adds what patterns miss: secrets, and numbers and
addresses written another way.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from .labelled_snippets import SNIPPETS

#: The order in which spans are listed.
KINDS = ("email", "ip", "card", "phone", "secret")
NONE = 0
LABELS = ("", *KINDS)
#: Words to either side that are tagged with a word that may be part of personal data.
CONTEXT = 2
#: How sure the tagger has to be of each word of a span.
LEAST_CHANCE = 0.8

LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
#: Every match of the number patterns lies inside one such run.
NUMBER_RUN = re.compile(r"[0-9+][\x20().+0-9-]*")
#: No match begins inside a number, so each number is tried once.
IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
#: What a tagged neighbourhood is built around: digits, at-signs, names of secrets and addresses
#: written out; and the words of it that keep it going.
SECRET_NAME = r"(?i:password|passwd|passwort|pwd|secret|token|api[_ -]?key)"
TRIGGER = re.compile(rf"[0-9@]|{SECRET_NAME}|\bat\s+\w+\s+dot\s")
TRIGGER_WORD = re.compile(rf"[0-9@]|{SECRET_NAME}|\A(at|dot)\Z")
WORD = re.compile(r"\S+")
#: A secret's name with a value of some length behind it.
ASSIGNED = re.compile(rf"\W*{SECRET_NAME}[\"']?[=:]\W*\w{{8,}}")
SECRET_VALUE = re.compile(r"[^\s=:\"']+(?=\W*\Z)")


def digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def luhn(number: str) -> bool:
    """The check sum of card numbers: every second digit from the right counts double."""
    total = sum(int(c) for c in number[-1::-2])
    return (total + sum(sum(divmod(2 * int(c), 10)) for c in number[-2::-2])) % 10 == 0


def email_spans(text: str) -> list[tuple[int, int]]:
    """Leftmost matches of ``[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\\.[A-Za-z0-9-]+)+``.

    Found from the at-signs: what lies before one is looked at once, however long it is.
    """
    found, free = [], 0
    at = text.find("@")
    while at >= 0:
        start = free + len(text[free:at].rstrip(LOCAL_PART))
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            found.append((start, domain.end()))
        free = domain.end() if domain else at + 1
        at = text.find("@", free)
    return found


def small_number(part: str) -> bool:
    """Whether digits of any length make a number up to 255."""
    part = part.lstrip("0")
    return len(part) <= 3 and int(part or 0) <= 255


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """Matches of the patterns, by kind and start."""
    found: dict[str, list[tuple[int, int]]] = {kind: [] for kind in KINDS[:4]}
    found["email"] = email_spans(text)
    for run in NUMBER_RUN.finditer(text):
        start, end = run.span()
        if end - start < 7:
            continue
        for m in IP.finditer(text, start, end):
            if all(map(small_number, m[0].split("."))):
                found["ip"].append(m.span())
        for m in CARD.finditer(text, start, end):
            if 13 <= len(number := digits(m[0])) <= 19 and luhn(number):
                found["card"].append(m.span())
        for m in PHONE.finditer(text, start, end):
            if 9 <= len(digits(m[0])) <= 15:
                found["phone"].append(m.span())
    return [(kind, *span) for kind, spans in found.items() for span in spans]


def shape(word: str) -> str:
    """Letters as a or A, digits as 0, marks as they are; repeated signs once."""
    signs = re.sub(r"[a-zß-ÿ]", "a", re.sub(r"[0-9]", "0", re.sub(r"[A-ZÀ-Þ]", "A", word[:200])))
    return re.sub(r"(.)\1+", r"\1", signs)[:12]


def word_features(word: str) -> list[str]:
    """What the tagger sees of one word."""
    count, length = len(digits(word)), len(word)
    plain = re.sub(r"[^a-z]", "", word.lower())
    return [
        f"shape {shape(word)}",
        f"digits {min(count, 4) if count < 5 else min(count // 4, 5) + 4}",
        f"share {10 * count // length // 3}",
        f"length {min(length // 4, 8)}",
        f"marks {''.join(sorted(set(re.sub('[A-Za-z0-9À-ÿ]', '', word))))[:4]}",
        f"mixed {bool(re.search('[a-z][0-9]', word))}{bool(re.search('[0-9][a-z]', word))}{length >= 12}",
        f"name {plain if count == 0 or '=' in word else ''}"[:14],
        f"assigned {bool(ASSIGNED.match(word))}",
        "secret " + str(bool(re.match(r"\W*(password|passwd|pwd|secret|token|api_?key)\W", word.lower() + " "))),
    ]


def written_out(words: list[str]) -> dict[int, list[str]]:
    """Features of words in the form "name at site dot org", by place."""
    found: dict[int, list[str]] = {}
    for k in range(1, len(words) - 3):
        if words[k] == "at" and words[k + 2] == "dot":
            end = k + 2
            while end + 1 < len(words) and words[end] == "dot":
                end += 2
            found |= dict.fromkeys(range(k, end), ["written out"]) | {k - 1: ["written out", "written out name"]}
    return found


def sequence_features(words: list[str]) -> list[list[str]]:
    """Features of each word with those of its neighbours."""
    own = [word_features(w) for w in words]
    if spelled := written_out(words):
        own = [[f[0], *spelled.get(k, ()), *f[1:]] for k, f in enumerate(own)]
    nothing = ["edge"]
    return [
        f
        + [f"before {x}" for x in (own[k - 1][0], own[k - 1][-2], own[k - 1][-1]) if k]
        + [f"after {x}" for x in (own[k + 1][0] if k + 1 < len(own) else "edge",)]
        + ([f"two before {own[k - 2][-1]}"] if k > 1 else nothing)
        for k, f in enumerate(own)
    ]


class Tagger:
    """Weights of features by label and of steps from label to label."""

    def __init__(self, names: dict[str, int], emission: np.ndarray, transition: np.ndarray):
        self.names, self.emission, self.transition = names, emission, transition

    def scores(self, sequences: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
        """Emission scores [sequence, place, label], and the sequences' lengths."""
        lengths = np.array([len(s) for s in sequences])
        found = np.zeros((len(sequences), lengths.max(), len(LABELS)))
        for scores, words in zip(found, sequences):
            for place, features in enumerate(sequence_features(words)):
                known = [self.names[f] for f in features if f in self.names]
                scores[place] = self.emission[known].sum(0)
        return found, lengths

    def chances(self, scores: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The probability of each label at each place, by sums over all paths."""
        ahead, behind = scores.copy(), np.zeros_like(scores)
        last = scores.shape[1] - 1
        for t in range(1, last + 1):
            ahead[:, t] += np.logaddexp.reduce(ahead[:, t - 1, :, None] + self.transition, axis=1)
        for t in range(last - 1, -1, -1):
            inside = (t + 1 < lengths)[:, None]
            step = np.logaddexp.reduce(self.transition + (scores + behind)[:, t + 1, None, :], axis=2)
            behind[:, t] = np.where(inside, step, 0)
        total = ahead + behind
        return np.exp(total - np.logaddexp.reduce(total, axis=2, keepdims=True))

    def best(self, scores: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The most probable label sequences (Viterbi), all sequences at once."""
        best, came = scores[:, 0], np.zeros(scores.shape, int)
        ends = [best]
        for t in range(1, scores.shape[1]):
            step = best[:, :, None] + self.transition
            came[:, t] = step.argmax(1)
            best = step.max(1) + scores[:, t]
            ends.append(best)
        rows = np.arange(len(scores))
        labels = np.zeros(scores.shape[:2], int)
        current = np.stack(ends, 1)[rows, lengths - 1].argmax(1)
        for t in range(scores.shape[1] - 1, -1, -1):
            current = np.where(t + 1 < lengths, came[rows, min(t + 1, scores.shape[1] - 1), current], current)
            labels[:, t] = np.where(t < lengths, current, NONE)
        return labels


def labelled_words(snippet: str) -> tuple[list[str], list[int]]:
    """Words of a marked-up line; a word that touches a span has the span's label."""
    words, labels, plain, spans = [], [], "", []
    for k, part in enumerate(re.split(r"\[(\w+\|[^]]*)\]", snippet)):
        if k % 2:
            kind, part = part.split("|", 1)
            spans.append((len(plain), len(plain) + len(part), LABELS.index(kind)))
        plain += part
    for word in WORD.finditer(plain):
        words.append(word[0])
        labels.append(next((label for start, end, label in spans if word.start() < end and start < word.end()), NONE))
    return words, labels


@cache
def trained(snippets: str = SNIPPETS, rounds: int = 150, rate: float = 0.3, shrink: float = 0.02) -> Tagger:
    """Maximise the likelihood of the labelled table; the same table gives the same tagger."""
    examples = [labelled_words(line) for line in snippets.strip().splitlines()]
    sequences = [words for words, _ in examples]
    features = [sequence_features(words) for words in sequences]
    names = {f: k for k, f in enumerate(sorted({f for s in features for fs in s for f in fs}))}
    tagger = Tagger(names, np.zeros((len(names), len(LABELS))), np.zeros((len(LABELS), len(LABELS))))
    ids = [(s, t, names[f]) for s, words in enumerate(features) for t, fs in enumerate(words) for f in fs]
    rows, places, columns = np.array(ids).T
    truth = np.zeros((len(sequences), max(map(len, sequences)), len(LABELS)))
    for s, (_, labels) in enumerate(examples):
        truth[s, np.arange(len(labels)), labels] = 1
    lengths = truth.sum((1, 2)).astype(int)
    steps = np.einsum("stx,sty->xy", truth[:, :-1], truth[:, 1:])
    squares = [np.full_like(tagger.emission, 1e-6), np.full_like(tagger.transition, 1e-6)]
    inside = truth.sum(2) > 0
    for _ in range(rounds):
        scores = np.zeros_like(truth)
        np.add.at(scores, (rows, places), tagger.emission[columns])
        chance = tagger.chances(scores, lengths) * inside[:, :, None]
        slopes = [np.zeros_like(tagger.emission), steps - np.einsum("stx,sty->xy", chance[:, :-1], chance[:, 1:])]
        np.add.at(slopes[0], columns, (truth - chance)[rows, places])
        for weights, slope, square in zip((tagger.emission, tagger.transition), slopes, squares):
            slope -= shrink * weights
            square += slope**2
            weights += rate * slope / np.sqrt(square)
    return tagger


def neighbourhoods(text: str) -> list[list[re.Match[str]]]:
    """Words that may be part of personal data and a few words around them, as runs of words."""
    found: list[list[re.Match[str]]] = []
    done = 0
    while trigger := TRIGGER.search(text, done):
        # go back over the word and CONTEXT words before it, but not into the last run
        start = trigger.start()
        for _ in range(CONTEXT + 1):
            while start > done and not text[start - 1].isspace():
                start -= 1
            while start > done and text[start - 1].isspace():
                start -= 1
        run, left = [], None
        for word in WORD.finditer(text, start):
            run.append(word)
            left = CONTEXT if TRIGGER_WORD.search(word[0]) else left if left is None else left - 1
            if left == 0 or len(run) >= 200:
                break
        found.append(run)
        done = run[-1].end()
    return found


def tagged_spans(texts: list[str], tagger: Tagger) -> list[list[tuple[str, int, int]]]:
    """Spans of words that the tagger labels alike and surely, without outer marks."""
    runs = [(k, run) for k, text in enumerate(texts) for run in neighbourhoods(text)]
    found: list[list[tuple[str, int, int]]] = [[] for _ in texts]
    runs.sort(key=lambda x: len(x[1]))
    for start in range(0, len(runs), 2000):
        part = runs[start : start + 2000]
        scores, lengths = tagger.scores([[w[0] for w in run] for _, run in part])
        labels, chances = tagger.best(scores, lengths), tagger.chances(scores, lengths).max(2)
        for (k, run), of_run, sure in zip(part, labels.tolist(), (chances >= LEAST_CHANCE).tolist()):
            place = 0
            while place < len(run):
                end = place + 1
                while end < len(run) and of_run[end] == of_run[place]:
                    end += 1
                if of_run[place] != NONE and all(sure[place:end]):
                    found[k].append(trim(texts[k], LABELS[of_run[place]], run[place].start(), run[end - 1].end()))
                place = end
    return [[span for span in spans if span[1] < span[2]] for spans in found]


def trim(text: str, kind: str, start: int, end: int) -> tuple[str, int, int]:
    """Leave out marks around a span, and the name before a secret's value."""
    if kind == "secret" and (value := SECRET_VALUE.search(text, start, end)):
        start = value.start()
    while start < end and not (text[start].isalnum() or text[start] in "+("):
        start += 1
    while end > start and not text[end - 1].isalnum():
        end -= 1
    return kind, start, end


def find_spans(texts: list[str], tagger: Tagger) -> list[tuple[list, list]]:
    """For each text the spans by patterns, and all spans by kind and start.

    Tagged spans that overlap a pattern's match are left out.
    """
    result = []
    for text, tagged in zip(texts, tagged_spans(texts, tagger)):
        base = pattern_spans(text)
        added = [s for s in tagged if not any(s[1] < end and start < s[2] for _, start, end in base)]
        result.append((base, sorted({*base, *added}, key=lambda s: (KINDS.index(s[0]), *s[1:]))))
    return result


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Spans of personal data in every whole text.

    Returns the id column, ``base`` (matches of the patterns) and ``spans`` (these
    and what the tagger adds), both arrays of (kind, start, end) in code points, the
    end exclusive, by kind and start. Null and empty texts have none. Repeated rows
    stay repeated; a null id stays null. An empty table gives an empty table.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
    as_rows = lambda spans: [dict(zip(("kind", "start", "end"), s)) for s in spans]

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tagger = trained()
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                spans = find_spans(part.column("text").to_pylist(), tagger)
                columns = [pa.array([as_rows(s[k]) for s in spans], span) for k in (0, 1)]
                yield pa.RecordBatch.from_arrays([part.column("id"), *columns], ["id", "base", "spans"])

    kind = ArrayType(StructType().add("kind", "string").add("start", "integer").add("end", "integer"))
    result = StructType([rows.schema["id"]]).add("base", kind).add("spans", kind)
    return rows.mapInArrow(found, result).withColumnRenamed("id", id_col)
