"""Removal of repeated passages against looking up every window in order."""

import random
import re

import pytest

from eventide.llm.repeats import without_repeats
from tests.conftest import data_dir
from tests.llm.rows import ODD_TEXTS, by_id, documents


def expected(texts, size=20):
    seen, out = set(), {}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = set()
        for j in range(len(words) - size + 1):
            window = tuple(words[j:j + size])
            if window in seen:
                gone |= set(range(j, j + size))
            seen.add(window)
        out[i] = len(words), len(gone), " ".join(w for j, w in enumerate(words) if j not in gone)
    return out


def made_up_texts():
    """Random words with shared passages, runs of one word, and few different words."""
    draw = random.Random(5)
    passages = [[draw.choice("abcdefghijklmnop") for _ in range(draw.randrange(18, 60))] for _ in range(6)]
    texts = []
    for i in range(120):
        words = []
        for _ in range(draw.randrange(1, 6)):
            words += draw.choice([lambda: draw.choice(passages), lambda: ["run"] * draw.randrange(1, 50),
                                  lambda: [str(draw.randrange(10 ** 6)) for _ in range(draw.randrange(30))],
                                  lambda: ["x", "y"] * draw.randrange(20)])()
        texts.append(" ".join(words))
    return texts


@pytest.mark.parametrize("make", [made_up_texts, None])
def test_removal_equals_looking_up_every_window(spark, make):
    texts = make() if make else [r["text"] for r in spark.read.parquet(
        data_dir("sf0.01") + "/documents.parquet").orderBy("doc_id").collect()] + ODD_TEXTS
    got = without_repeats(documents(spark, texts).repartition(5))
    assert by_id(got, "n_words", "n_removed", "text") == expected(texts)


def test_repeated_rows_and_null_ids_keep_one_occurrence(spark):
    a, b, c = (" ".join(f"{name}{i}" for i in range(25)) for name in "abc")
    rows = [(1, a), (1, a), (2, f"{a} end"), (3, b), (3, f"{b} more"), (None, f"{c} {a}"), (None, c), (None, c), (None, None)]
    got = without_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(4)).collect()
    kept = sorted((r["doc_id"] or 9, r["text"]) for r in got)
    assert len(kept) == len(rows)
    assert kept[:3] == [(1, a), (1, a), (2, "end")]
    assert " ".join(text for i, text in kept if i == 3).split().count("b0") == 1
    unknown = [text for i, text in kept if i == 9]
    assert not any("a0" in text for text in unknown)
    assert sorted(unknown) in (["", "", "", c], ["", "", c, c])


def test_an_empty_table_gives_an_empty_result(spark):
    assert without_repeats(documents(spark, ["a"]).limit(0)).count() == 0
