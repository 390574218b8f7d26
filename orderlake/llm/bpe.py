"""Byte-pair encoding: vocabulary files, splitting texts into words, exact merging.

A vocabulary file is a ``tokenizers`` JSON file with a byte-level BPE model.
Nothing here is trained. Words are merged in the order of the merge list:
``merge_word`` keeps the adjacent pairs in a heap by rank and the symbols in a
linked list, so a word of n symbols takes O(n log n) however long it is.
"""

from __future__ import annotations

import heapq
import json
import re
import sys
import unicodedata
from functools import cache

#: White space as Unicode defines it; Python's own ``\s`` also has \x1c to \x1f.
SPACE = r"\t-\r \x85\xa0  -     　"
#: English endings that are words of their own.
ENDINGS = "'s|'t|'re|'ve|'m|'ll|'d"


#: Bits for a token id where two numbers are packed into one.
BITS = 24
MASK = (1 << BITS) - 1


@cache
def char_class(kind: str, last: int = sys.maxunicode) -> str:
    """The inside of a character class for a Unicode category letter, e.g. ``L``,
    up to a last code point. Python searches classes faster that end at 0xffff."""
    ranges, start = [], None
    for code in range(last + 2):
        inside = code <= last and unicodedata.category(chr(code))[0] == kind
        if inside and start is None:
            start = code
        elif not inside and start is not None:
            ranges.append(f"\\U{start:08x}-\\U{code - 1:08x}")
            start = None
    return "".join(ranges)


@cache
def byte_chars() -> list[str]:
    """The printable character that stands for each byte in vocabulary files.

    Printable Latin-1 characters stand for themselves, the others for code
    points from 256 on, in byte order.
    """
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in plain else next(others)) for b in range(256)]


class WordFinder:
    """Cuts texts into words by a pattern with ``{letter}`` and ``{number}`` in it."""

    def __init__(self, pattern: str):
        self.usual, self.any = (
            re.compile(pattern.format(letter=char_class("L", last), number=char_class("N", last))).findall
            for last in (0xFFFF, sys.maxunicode)
        )

    def __call__(self, text: str) -> list[str]:
        return self.usual(text) if text.isascii() or max(text) <= "\uffff" else self.any(text)


class Vocabulary:
    """Tokens, merge ranks and special strings of one vocabulary file."""

    def __init__(self, content: str):
        spec = json.loads(content)
        model = spec["model"]
        self.ids: dict[str, int] = dict(model["vocab"])
        self.suffix: str = model.get("end_of_word_suffix") or ""
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.strings = {i: t for t, i in self.ids.items()} | {i: t for t, i in self.special.items()}
        #: left id and right id to rank and merged id, each packed into one number
        self.merges: dict[int, int] = {}
        for rank, pair in enumerate(model["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.merges.setdefault(self.ids[left] << BITS | self.ids[right], rank << BITS | self.ids[left + right])
        self.first = [self.ids[c] for c in byte_chars()]
        self.last = [self.ids[c + self.suffix] for c in byte_chars()]
        by_length = sorted(self.special, key=len, reverse=True)
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, by_length)) + ")") if by_length else None

    def symbols(self, word: str) -> list[int]:
        """One id for each byte of a word; the last one carries the word end."""
        raw = word.encode("utf-8", "replace")
        found = [self.first[b] for b in raw]
        if found:
            found[-1] = self.last[raw[-1]]
        return found

    def parts(self, text: str) -> list[tuple[str, bool]]:
        """The text cut at special strings: (part, whether it is a special string)."""
        if self.special_pattern is None or not any(s in text for s in self.special):
            return [(text, False)]
        return [(p, k % 2 == 1) for k, p in enumerate(self.special_pattern.split(text)) if p]


def merge_word(symbols: list[int], merges: dict[int, int]) -> tuple[int, list[int]]:
    """Merge a word's symbols pair by pair, lowest rank first, leftmost on ties.

    Returns the number of merges done and the list of symbols, in which a
    symbol that was merged into its left neighbour is -1.
    """
    n = len(symbols)
    find = merges.get
    heap = []
    for k in range(n - 1):
        if (merge := find(symbols[k] << BITS | symbols[k + 1])) is not None:
            heap.append((merge >> BITS) << 40 | k)
    if not heap:
        return 0, symbols
    heapq.heapify(heap)
    symbols = [*symbols, -1]
    after = list(range(1, n + 1))
    before = list(range(-1, n - 1))
    done = 0
    while heap:
        top = heapq.heappop(heap)
        k = top & 0xFFFFFFFFFF
        left = symbols[k]
        if left < 0 or (j := after[k]) >= n:
            continue  # merged into its neighbour meanwhile
        merge = find(left << BITS | symbols[j])
        if merge is None or merge >> BITS != top >> 40:
            continue  # one of the two has changed meanwhile
        symbols[k] = new = merge & MASK
        symbols[j] = -1
        done += 1
        after[k] = j = after[j]
        if j < n:
            before[j] = k
            if (merge := find(new << BITS | symbols[j])) is not None:
                heapq.heappush(heap, (merge >> BITS) << 40 | k)
        if (i := before[k]) >= 0 and (merge := find(symbols[i] << BITS | new)) is not None:
            heapq.heappush(heap, (merge >> BITS) << 40 | i)
    return done, symbols[:n]
