"""License notices in documents: exact phrases and notices with small spelling errors."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import regex
from pyspark.sql import DataFrame

from eventide.llm.blocks import map_texts

# Phrases that name a license wherever their words stand together, and their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
# Short notices searched with errors: text, label, and the most character edits allowed.
NOTICES = [
    ("gnu general public license", "gpl", 2),
    ("gnu lesser general public license", "lgpl", 3),
    ("licensed under the apache license", "apache", 3),
    ("released under the mit license", "mit", 2),
    ("permission is hereby granted free of charge to any person obtaining a copy", "mit", 5),
    ("licensed under cc by", "cc-by", 1),
    ("creative commons attribution", "cc-by", 2),
    ("mozilla public license", "mpl", 2),
    ("redistribution and use in source and binary forms", "bsd", 4),
    ("bsd 3 clause license", "bsd", 1),
    ("this is free and unencumbered software released into the public domain", "unlicense", 5),
    ("all rights reserved", "all-rights-reserved", 1),
]
# Bytes of lower-cased text: A-Z become a-z, other ASCII outside 0-9 and a-z become spaces.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32
                   for b in range(256))


def words_of(text: str) -> list[bytes]:
    """Lower-cased words: runs of digits, ASCII letters and non-ASCII characters."""
    return text.encode().translate(WORD_BYTES).split()


def seeds(notice: str, edits: int) -> list[tuple[int, str]]:
    """Cut a notice into ``edits + 1`` parts: with that many edits at most, one part stays exact."""
    cuts = [len(notice) * i // (edits + 1) for i in range(edits + 2)]
    return [(a, notice[a:b]) for a, b in zip(cuts, cuts[1:])]


class NoticeFinder:
    """Finds notices with a bounded number of edits in text of single-spaced words."""

    def __init__(self, notices: list[tuple[str, str, int]]):
        self.notices = notices
        self.verify = [regex.compile(f"(?b)(?<![^ ])(?:{regex.escape(n, literal_spaces=True)}){{e<={k}}}(?![^ ])")
                       for n, _, k in notices]
        self.seeds: dict[str, list[tuple[int, int]]] = {}
        for i, (notice, _, k) in enumerate(notices):
            for at, seed in seeds(notice, k):
                self.seeds.setdefault(seed, []).append((i, at))

    def matches(self, i: int, text: str, start: int, end: int) -> Iterator[regex.Match]:
        """The best match of a notice in a part of a text, and those in the words before and after it.

        A long part is searched in overlapping stretches, so that the time grows with its length.
        A match that ends in the last of a stretch is left to the next one, which holds all of it.
        """
        notice, _, k = self.notices[i]
        longest = len(notice) + k + 1
        while start < end:
            stop = min(end, start + 8 * longest)
            settled = stop if stop == end else stop - longest
            waiting, after = [(start, stop)], settled if stop == end else settled - longest
            while waiting:
                a, b = waiting.pop()
                if a < b and (m := self.verify[i].search(text, a, b)):
                    if m.end() <= settled:
                        yield m
                        after = max(after, m.end())
                    waiting += [(a, m.start() - 1), (m.end(), b)]
            start = after

    def find(self, text: str) -> list[tuple[int, int, str, int]]:
        """Start, end, label and number of edits of each notice, without overlaps per notice."""
        windows: dict[int, list[tuple[int, int]]] = {}
        for seed, places in self.seeds.items():
            at = text.find(seed)
            while at >= 0:
                for i, offset in places:
                    notice, _, k = self.notices[i]
                    start = at - offset
                    windows.setdefault(i, []).append((max(0, start - k), start + len(notice) + 2 * k + 2))
                at = text.find(seed, at + 1)
        found = []
        for i, spans in windows.items():
            merged: list[list[int]] = []
            for a, b in sorted(spans):
                if merged and a <= merged[-1][1]:
                    merged[-1][1] = max(b, merged[-1][1])
                else:
                    merged.append([a, b])
            for a, b in merged:
                for m in self.matches(i, text, a, min(b, len(text))):
                    if text[m.end():m.end() + 1] in ("", " "):
                        found.append((m.start(), m.end(), self.notices[i][1], sum(m.fuzzy_counts)))
        return sorted(found)


@lru_cache(maxsize=1)
def _finder() -> NoticeFinder:
    return NoticeFinder(NOTICES)


PHRASE_PLACES = re.compile("(?<= )(?:" + "|".join(PHRASES) + ")(?= )")


def scan(text: str) -> tuple:
    """Words, phrase places, first and last phrase word, labels, notice spans and score of one text."""
    words = words_of(text)
    line = f" {b' '.join(words).decode()} "
    places = [(m.start(), m[0]) for m in PHRASE_PLACES.finditer(line)]
    notices = _finder().find(line[1:-1])
    base = {PHRASES[p] for _, p in places}
    labels = base | {label for _, _, label, _ in notices}
    first = line.count(" ", 0, places[0][0]) - 1 if places else None
    last = line.count(" ", 0, places[-1][0]) - 1 if places else None
    score = 1.0 if places else max((1 - edits / 10 for *_, edits in notices), default=0.0)
    spans, word, seen = [], -1, 0
    for a, b, label, edits in notices:
        word, seen = word + line.count(" ", seen, a + 1), a + 1
        spans.append({"word": word, "label": label, "edits": edits, "notice": line[a + 1:b + 1]})
    return len(words), len(places), first, last, ",".join(sorted(base)), ",".join(sorted(labels)), score, spans


COLUMNS = {"n_words": "bigint", "n_base": "bigint", "first_word": "bigint", "last_word": "bigint",
           "base_labels": "string", "labels": "string", "score": "double",
           "notices": "array<struct<word: bigint, label: string, edits: int, notice: string>>"}


def license_scan(docs: DataFrame) -> DataFrame:
    """Per document: license phrases, labels, and notices found with small errors.

    Texts are read as lower-case words joined by one space.  ``n_base`` counts the
    places of the exact ``PHRASES``; ``first_word`` and ``last_word`` are the word
    numbers of the first and last.  Notices are searched with errors: each is cut
    into one part more than the edits it allows, so one part must occur exactly;
    the parts give candidate places and the ``regex`` library's bounded-error
    matching decides there.  ``notices`` lists the spans with their word number.
    ``score`` is 1 for an exact phrase and falls with the edits of the best notice.

    Null and empty texts have no words, no labels (empty strings) and score 0.
    Repeated documents each get their row.  The time grows with the length of a text,
    however many notices it holds.
    """
    def work(texts: list[str]) -> dict:
        return dict(zip(COLUMNS, map(list, zip(*map(scan, texts)))))

    return map_texts(docs, ", ".join(f"{k} {v}" for k, v in COLUMNS.items()), work)
