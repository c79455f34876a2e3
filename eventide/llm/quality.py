"""Quality rules: repetition and length, and distance to how a language is usually written."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.blocks import map_texts

SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\v\f\r"
WINDOW = 8
MIN_WORDS = 20
MIN_JUDGED_WORDS = 50
COMMON_SHARE = 0.002
# Lower-case and upper-case letters, digits, blanks, line breaks, sentence marks, other ASCII, non-ASCII.
CLASSES = np.array([7 if b >= 128 else 0 if 97 <= b <= 122 else 1 if 65 <= b <= 90 else 2 if 48 <= b <= 57
                    else 3 if b in (9, 32) else 4 if b in (10, 13) else 5 if chr(b) in ".,;:'\"?()-" else 6
                    for b in range(256)])


def class_counts(text: str) -> np.ndarray:
    """UTF-8 bytes of a text per character class."""
    by_byte = np.bincount(np.frombuffer(text.encode(), np.uint8), minlength=256)
    return np.bincount(CLASSES, by_byte, 8)


def language_references(docs: DataFrame, common_share: float = COMMON_SHARE) -> dict[str, tuple]:
    """Character-class and common-word histograms of each language over all its documents.

    A word is common when it makes up ``common_share`` of its language's words, so a
    language has at most ``1 / common_share`` of them.  Returns, per language, the
    common words, their shares with the rest as last entry, and the class shares.
    Null languages are left out.
    """
    def count(texts: list[str], langs: list[str]) -> dict:
        out = {"lang": [], "word": [], "n": []}
        for lang in sorted(set(langs)):
            own = [t for t, other in zip(texts, langs) if other == lang]
            words: Counter = Counter()
            for t in own:
                words.update(t.lower().split())
            words.update({f" {i}": int(n) for i, n in enumerate(sum(map(class_counts, own)))})
            words[" words"] = sum(n for w, n in words.items() if w[0] != " ")
            out["lang"] += [lang] * len(words)
            out["word"] += words.keys()
            out["n"] += words.values()
        return out

    counts = (map_texts(docs.where("lang is not null"), "lang string, word string, n bigint", count, "lang",
                        keep=())
              .groupBy("lang", "word").agg(F.sum("n").alias("n")).persist(StorageLevel.DISK_ONLY))
    totals = counts.where("word = ' words'").select("lang", F.col("n").alias("total"))
    rows = (counts.join(totals, "lang")
            .where(F.col("word").startswith(" ") | (F.col("n") >= common_share * F.col("total")))
            .orderBy("lang", "word").collect())
    counts.unpersist()
    references = {}
    for lang in dict.fromkeys(r["lang"] for r in rows):
        n = {r["word"]: r["n"] for r in rows if r["lang"] == lang}
        total = n.pop(" words")
        classes = np.array([n.pop(f" {i}") for i in range(8)], float)
        if total:
            shares = np.array([*n.values(), total - sum(n.values())]) / total
            references[lang] = list(n), shares, classes / classes.sum()
    return references


def divergence(p: np.ndarray, q: np.ndarray) -> float:
    """Jensen-Shannon distance of two histograms, from 0 (equal) to 1 (nothing shared)."""
    mean = (p + q) / 2
    bits = sum(float((a[a > 0] * np.log2(a[a > 0] / mean[a > 0])).sum()) for a in (p, q))
    return math.sqrt(max(0.0, bits / 2))


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """Words inside windows whose word sequence stands in the text twice or more."""
    n = len(words) - window + 1
    if n < 2 or len(set(words)) == len(words):
        return 0
    numbers: dict[bytes, int] = {}
    one = np.array([numbers.setdefault(w, len(numbers)) for w in words])
    key = one[:n]
    for i in range(1, window):
        key = np.unique(key * len(numbers) + one[i:i + n], return_inverse=True)[1]
    repeated = np.bincount(key)[key] > 1
    cover = np.zeros(len(words) + 1, np.int64)
    cover[:n] += repeated
    cover[window:] -= repeated
    return int((np.cumsum(cover) > 0).sum())


def measure(text: str, references: dict[str, tuple]) -> tuple:
    """The figures of one text, in the order of the result's columns."""
    words = text.encode().split()
    n = len(words)
    lines = [line for line in text.encode().split(b"\n") if line.strip()]
    repeats = repeated_words(words)
    failed = n < MIN_WORDS or 100 * repeats > 30 * n
    word_distance = class_distance = None
    if references and n >= MIN_JUDGED_WORDS:
        found, classes = Counter(text.lower().split()), class_counts(text)
        total = found.total() or 1
        distances = []
        for common, shares, usual in references.values():
            own = np.array([found[w] for w in common] + [0], float)
            own[-1] = total - own.sum()
            distances.append((divergence(own / total, shares), divergence(classes / classes.sum(), usual)))
        word_distance, class_distance = min(distances, key=sum)
    kept = not failed and (word_distance is None or (word_distance <= 0.12 + 2.5 / math.sqrt(n)
                                                     and class_distance <= 0.2 + 1 / math.sqrt(n)))
    return (n, len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)),
            repeats, failed, kept, word_distance, class_distance)


COLUMNS = {"n_words": "bigint", "word_chars": "bigint", "n_symbols": "bigint", "n_dup_lines": "bigint",
           "n_repeat_words": "bigint", "base_failed": "boolean", "kept": "boolean",
           "word_distance": "double", "class_distance": "double"}


def quality_rules(docs: DataFrame, references: dict[str, tuple]) -> DataFrame:
    """Per document: length and repetition figures, distances to its nearest language, and a verdict.

    ``base_failed`` marks texts of under 20 words and texts with over 30 percent of
    their words in repeated 8-word windows.  Of the rest, those of 50 words or more
    are compared with the ``references``: the Jensen-Shannon distances of their
    common-word and character-class histograms must stay below limits that widen
    for short texts, whose histograms are noisy.

    Null and empty texts have no words and fail.  Without references only the base
    rules decide.  Distances are null where they were not measured.
    """
    def work(texts: list[str]) -> dict:
        return dict(zip(COLUMNS, map(list, zip(*(measure(t, references) for t in texts)))))

    return map_texts(docs, ", ".join(f"{k} {v}" for k, v in COLUMNS.items()), work)
