"""Language identification by rank-order profiles of character n-grams."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm.blocks import map_texts

PROFILE = 300
UNKNOWN = "und"
# Letters a-z are 2 to 27, bytes of non-ASCII characters 28 to 155, everything else a word break, 1.
SYMBOLS = np.array([b - 63 if 65 <= b <= 90 else b - 95 if 97 <= b <= 122 else b - 100 if b >= 128 else 1
                    for b in range(256)], np.int32)
BASE = 156


def grams(text: str) -> np.ndarray:
    """Codes of the 1-, 2- and 3-grams of UTF-8 bytes that hold a letter's byte, word breaks merged."""
    s = SYMBOLS[np.frombuffer(f" {text} ".encode(), np.uint8)]
    s = s[np.r_[True, (s[1:] != 1) | (s[:-1] != 1)]]
    two = s[:-1] * BASE + s[1:]
    return np.concatenate([s[s != 1], two, two[:-1] * BASE + s[2:]])


def ranked(text: str, size: int) -> np.ndarray:
    """The ``size`` most frequent n-grams of a text, most frequent first; ties by code."""
    codes, counts = np.unique(grams(text), return_counts=True)
    return codes[np.argsort(-counts, kind="stable")[:size]]


def language_profiles(labelled: DataFrame, size: int = PROFILE) -> dict[str, list[int]]:
    """Each language's ``size`` most frequent n-grams over all labelled documents, most frequent first.

    Tasks send one row per language and n-gram; there are fewer than four million
    possible n-grams however large the input.  Null languages and texts are left out.
    """
    def count(texts: list[str], langs: list[str]) -> dict:
        out = {"lang": [], "gram": [], "n": []}
        for lang in sorted(set(langs)):
            total = np.zeros(BASE ** 3, np.int64)
            for t, other in zip(texts, langs):
                if other == lang:
                    codes, counts = np.unique(grams(t), return_counts=True)
                    total[codes] += counts
            found = np.flatnonzero(total)
            out["lang"] += [lang] * len(found)
            out["gram"] += found.tolist()
            out["n"] += total[found].tolist()
        return out

    usable = labelled.where("lang is not null and text is not null")
    counts = map_texts(usable, "lang string, gram int, n bigint", count, "lang", keep=())
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = (counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
           .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size)
           .groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("rank", "gram"))).alias("grams")))
    return {r["lang"]: [g["gram"] for g in r["grams"]] for r in top.collect()}


def identify_language(docs: DataFrame, profiles: dict[str, list[int]], size: int = PROFILE,
                      keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Per document: the language with the nearest profile, and a score from 0 to 1.

    The distance to a profile adds, over the document's most frequent n-grams, how
    many ranks each is out of place; one missing from the profile counts ``size``.
    The score is one less the distance as a share of the largest possible.  Equal
    distances go to the language first in the alphabet.

    Null texts and texts without letters, and all texts when no profile was
    learned, are ``und`` with score 0.  The columns of ``keep`` are returned too.
    """
    langs = sorted(profiles)
    known = np.array(sorted({g for grams_ in profiles.values() for g in grams_}), np.int64)
    ranks = np.full((len(langs), len(known) + 1), -1, np.int64)
    for row, lang in zip(ranks, langs):
        row[np.searchsorted(known, profiles[lang])] = np.arange(len(profiles[lang]))

    def identify(text: str) -> tuple[str, float]:
        if not langs or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        mine = ranked(text, size)
        at = np.searchsorted(known, mine)
        at[known[np.minimum(at, len(known) - 1)] != mine] = len(known)
        theirs = ranks[:, at]
        away = np.where(theirs < 0, size, np.abs(theirs - np.arange(len(mine)))).sum(axis=1)
        best = int(np.argmin(away))
        return langs[best], float(1 - away[best] / (size * len(mine)))

    def work(texts: list[str]) -> dict:
        return dict(zip(("lang_pred", "score"), map(list, zip(*map(identify, texts)))))

    return map_texts(docs, "lang_pred string, score double", work, keep=keep)
