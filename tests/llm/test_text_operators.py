"""Counting, matching and encoding operators against plain Python versions and the tokenizer libraries."""

import hashlib
import os
import re
from collections import Counter

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from eventide.llm.contamination import benchmark_overlap
from eventide.llm.language import identify_language, language_profiles
from eventide.llm.licenses import PHRASES, license_scan, scan
from eventide.llm.pieces import decode_pieces, encode_pieces
from eventide.llm.quality import language_references, quality_rules
from eventide.llm.tokens import token_counts
from tests.conftest import data_dir
from tests.llm.rows import ODD_TEXTS, by_id, documents

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
PLAIN_WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def corpus(spark):
    """All documents of the smallest tables, and the odd texts."""
    given = spark.read.parquet(data_dir("sf0.001") + "/documents.parquet").orderBy("doc_id").collect()
    return [r["text"] for r in given] + ODD_TEXTS


@pytest.fixture(scope="module")
def docs(spark, corpus):
    return documents(spark, corpus).repartition(3).cache()


def test_token_counts_equal_the_library(docs, corpus):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoded = Tokenizer.from_file(path).encode_batch([t or "" for t in corpus], add_special_tokens=False)
    got = by_id(token_counts(docs, path), "n_bytes", "n_tokens", "over_limit")
    assert got == {i: (len((t or "").encode()), len(e), len(e) > 512) for i, (t, e) in enumerate(zip(corpus, encoded))}


def test_pieces_equal_the_library_and_decode_to_the_text(docs, corpus):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    encoded = encode_pieces(docs, path)
    assert by_id(encoded, "pieces") == {i: (model.encode(t or ""),) for i, t in enumerate(corpus)}
    assert by_id(decode_pieces(encoded, path), "text") == {
        i: ((t or "").replace("▁", " "),) for i, t in enumerate(corpus)}


def test_license_phrases_equal_a_search_by_words(spark, corpus):
    texts = corpus + ["MIT License mit-license", "Apache\nLicense", "cc bye", "cc  BY: x cc by", "see the amit license"]
    expected = {}
    for i, text in enumerate(texts):
        words = WORDS.findall(lower(text))
        places = sorted((j, label) for phrase, label in PHRASES.items() for j in range(len(words))
                        if words[j:j + len(phrase.split())] == phrase.split())
        expected[i] = (len(words), len(places), places[0][0] if places else None, places[-1][0] if places else None,
                       ",".join(sorted({label for _, label in places})))
    got = license_scan(documents(spark, texts))
    assert by_id(got, "n_words", "n_base", "first_word", "last_word", "base_labels") == expected


def test_notices_are_found_with_spelling_errors(spark):
    texts = ["x Licenced under the Apach License y", "GNU Generl Public Licence", "released under the mitt licenses",
             "a licence to drive", "permission is hereby granted, free of charge, to any persn obtaining a copy"]
    got = by_id(license_scan(documents(spark, texts)), "labels", "n_base", "notices", "score")
    assert [got[i][0] for i in range(5)] == ["apache", "gpl", "mit", "", "mit"]
    notice = got[0][2][0]
    assert (notice["word"], notice["edits"], notice["notice"]) == (1, 2, "licenced under the apach license")
    assert got[3][3] == 0 and 0 < got[0][3] < 1


def overlap(items, text, size=13):
    windows = {}
    for item, passage in items:
        words = WORDS.findall(lower(passage))
        for j in range(max(1, len(words) - size + 1) if words else 0):
            windows.setdefault(tuple(words[j:j + size]), set()).update({item} - {None})
    words, hit, found = WORDS.findall(lower(text)), set(), set()
    for n in {len(w) for w in windows}:
        for j in range(len(words) - n + 1):
            if tuple(words[j:j + n]) in windows:
                hit |= set(range(j, j + n))
                found |= windows[tuple(words[j:j + n])]
    ids = ",".join(sorted(found))
    return (len(words), len(hit), len(found), hashlib.sha256(ids.encode()).hexdigest(),
            bool(hit) and 20 * len(hit) >= len(words))


def test_benchmark_overlap_equals_a_search_for_every_window(spark, docs, corpus):
    given = spark.read.parquet(data_dir("sf0.001") + "/benchmark.parquet").collect()
    items = [(str(r["item_id"]), r["text"]) for r in given]
    items += [("s1", "the"), ("s2", "Of the"), ("s3", None), (None, "in a"), ("s4", ""), ("s1", "the"), ("s5", "a " * 20)]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    got = by_id(benchmark_overlap(docs, benchmark), "n_words", "n_hit", "n_items", "items_sha256", "contaminated")
    assert got == {i: overlap(items, t) for i, t in enumerate(corpus)}


def test_a_benchmark_searched_in_parts_gives_the_same_result(spark):
    """Items over many parts, one of them longer than a piece, and a passage that starts two items."""
    numbers = " ".join(f"n{i % 70001}" for i in range(70100))
    items = [("long", numbers), ("short", "two words"), (None, "no id here"), ("x", "a b c d e"), ("y", "c d e f g"), ("z", None)]
    texts = ["see two words", "a b c d e f g h", "no id here", None, "", "see two words", "n69998 n69999 n70000 n0 n1 n2",
             "n65533 n65534 n65535 n65536 n65537 n65538", "clean text"]
    docs = documents(spark, texts).union(documents(spark, ["see two words"]).withColumn("doc_id", F.lit(None)))
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    expected = sorted([(i, *overlap(items, t, 4)) for i, t in enumerate(texts)] + [(-1, *overlap(items, texts[0], 4))])
    for part_bytes in (8 << 20, 150_000):
        rows = benchmark_overlap(docs, benchmark, size=4, part_bytes=part_bytes).collect()
        assert sorted((-1 if r["doc_id"] is None else r["doc_id"], *r[1:6]) for r in rows) == expected
    assert by_id(benchmark_overlap(documents(spark, ["a b", None]), benchmark.limit(0)), "n_hit", "contaminated") == {
        0: (0, False), 1: (0, False)}
    assert benchmark_overlap(docs.limit(0), benchmark).count() == 0


def quality(text):
    words, lines = PLAIN_WORDS.findall(text or ""), [x for x in (text or "").split("\n") if PLAIN_WORDS.search(x)]
    windows = [tuple(words[j:j + 8]) for j in range(len(words) - 7)]
    times = Counter(windows)
    repeated = {k for j, w in enumerate(windows) if times[w] > 1 for k in range(j, j + 8)}
    return (len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
            len(repeated), len(words) < 20 or 100 * len(repeated) > 30 * len(words))


def test_quality_figures_equal_plain_counts(docs, corpus):
    got = quality_rules(docs, {})
    figures = by_id(got, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    assert figures == {i: quality(t) for i, t in enumerate(corpus)}
    assert by_id(got, "kept") == {i: (not f[-1],) for i, f in figures.items()}


def test_quality_verdicts_agree_with_labels(spark):
    """Labelled junk is mostly rejected and labelled prose nearly always kept."""
    root = data_dir("sf0.1")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    judged = quality_rules(docs, language_references(docs)).where("not base_failed")
    kept = {r["quality"]: r["kept"] for r in judged.join(spark.read.parquet(f"{root}/labels.parquet"), "doc_id")
            .groupBy("quality").agg({"*": "count"}).withColumnRenamed("count(1)", "kept").collect()}
    good = {r["quality"]: r["n"] for r in judged.where("kept").join(
        spark.read.parquet(f"{root}/labels.parquet"), "doc_id").groupBy("quality").count()
        .withColumnRenamed("count", "n").collect()}
    assert good[1] >= 0.99 * kept[1]
    assert good.get(0, 0) <= 0.1 * kept[0]


def test_language_is_right_for_held_out_documents(spark):
    docs = spark.read.parquet(data_dir("sf0.01") + "/documents.parquet")
    profiles = language_profiles(docs.where("doc_id % 5 != 0"))
    got = identify_language(docs.where("doc_id % 5 = 0"), profiles).join(docs.select("doc_id", "lang"), "doc_id")
    rows = got.collect()
    assert sum(r["lang"] == r["lang_pred"] for r in rows) >= 0.97 * len(rows)
    assert all(0 <= r["score"] <= 1 for r in rows)


def test_language_of_odd_texts(docs, corpus, spark):
    profiles = language_profiles(docs)
    got = by_id(identify_language(docs, profiles), "lang_pred")
    assert got == {i: ("en" if any(map(str.isalpha, t or "")) else "und",) for i, t in enumerate(corpus)}
    assert language_profiles(docs.limit(0)) == {}
    assert set(by_id(identify_language(documents(spark, ["abc", None]), {}), "lang_pred", "score").values()) == {("und", 0.0)}


def test_empty_tables_give_empty_results(spark):
    none = documents(spark, ["a"]).limit(0)
    files = os.environ["TOKENIZER_DIR"]
    assert token_counts(none, f"{files}/byte_bpe_50k.json").count() == 0
    assert encode_pieces(none, f"{files}/piece_bpe_32k.model").count() == 0
    assert license_scan(none).count() == 0
    assert quality_rules(none, language_references(none)).count() == 0


def test_a_notice_with_an_error_is_found_before_an_exact_one():
    # The misspelling is made up for the test.
    notices = scan("All rihts reserved. All rights reserved. All rights reservd.")[-1]
    assert [(n["word"], n["edits"], n["notice"]) for n in notices] == [
        (0, 1, "all rihts reserved"), (3, 0, "all rights reserved"), (6, 1, "all rights reservd")]


def test_every_notice_of_a_long_text_is_found():
    # The misspelling is made up for the test.
    for gap in ("", "and ", "some other words stand here "):
        line = "released under the mitt license " + gap
        notices = scan(line * 3000)[-1]
        step = len(line.split())
        assert [(n["word"], n["edits"], n["notice"]) for n in notices] == [
            (step * i, 1, "released under the mitt license") for i in range(3000)]
