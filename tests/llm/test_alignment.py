"""Token alignment against a plain version that compares every pair of tokens."""

from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from eventide.llm.alignment import align_tokens, galloping, overlaps
from eventide.llm.queries import document_alignment, vocabulary

FILES = vocabulary("byte_bpe_50k.json"), vocabulary("piece_bpe_32k.model")

TEXTS = [
    None, "", " ", "a", "a ", " a", "the cat sat on the mat", "the cat sat on the mat", "two  spaces\n and\n\n breaks \t x",
    "<|endoftext|> <s> </s> <0x0A>", "naïve Übergröße 東京タワー 🎉🎉  x　y", "a mark ▁ here", "tail\n", "nul\x00byte\r\nx\x1c y",
    "word" * 6000, "x y " * 3000, "don't 12345,678 --- ###", "\n", "\n\n  \n", "é   z\x85 q",
]


def plain(texts: list[str | None]) -> list[tuple]:
    """Tokens and links of each text by comparing byte ranges, and counts over all texts."""
    a = Tokenizer.from_file(FILES[0])
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    byte = {}
    for i in range(256):
        plain_byte = 33 <= i < 127 or 161 <= i < 173 or i >= 174
        byte[chr(i) if plain_byte else chr(256 + len([c for c in byte if ord(c) > 255]))] = i
    docs = []
    for text in texts:
        ids, parts = [[], []], [[], []]
        if text:
            ids = [a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)]
            parts = [[bytes(byte[c] for c in a.id_to_token(i)) for i in ids[0]],
                     [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
                      for i in ids[1]]]
            if any(b"".join(p) != (" " + text).encode() for p in parts):
                ids, parts = [[], []], [[], []]
        ends = [np.cumsum([len(x) for x in p]).tolist() for p in parts]
        groups, links, i, j = [], [], 0, 0
        for end in sorted(set(ends[0]) & set(ends[1])):
            k, m = ends[0].index(end) + 1, ends[1].index(end) + 1
            groups.append(",".join(map(str, ids[0][i:k])) + "|" + ",".join(map(str, ids[1][j:m])))
            for x in range(i, k):
                for y in range(j, m):
                    if max(ends[0][x] - len(parts[0][x]), ends[1][y] - len(parts[1][y])) < min(ends[0][x], ends[1][y]):
                        links.append((ids[0][x], ids[1][y]))
            i, j = k, m
        docs.append((len(ids[0]), len(ids[1]), groups, links))
    counts = Counter(x for d in docs for x in d[3])
    best = {}
    for (_, y), n in counts.items():
        best[y] = max(best.get(y, 0), n)
    return [(n_a, n_b, len(groups), len(links), sha256(";".join(groups).encode()).hexdigest() if groups else "",
             sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links)) for n_a, n_b, groups, links in docs]


@pytest.mark.parametrize("block_bytes", [100, 8 << 20])
def test_equals_the_plain_version(spark, block_bytes):
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(TEXTS)], "doc_id bigint, text string, n_a string") \
        .repartition(3)
    rows = sorted(align_tokens(docs, *FILES, block_bytes).collect())
    assert [tuple(r[1:]) for r in rows] == plain(TEXTS)


def test_every_document_of_a_folder(spark, tmp_path):
    texts = TEXTS[:12]
    spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = document_alignment(spark, str(tmp_path)).orderBy("doc_id").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "n_best", "count_sum").collect()
    assert [tuple(r) for r in found] == [(i, *row) for i, row in enumerate(plain(texts))]


def test_repeated_rows_null_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "the cat"), (1, "the cat"), (1, "the cat")], "doc_id bigint, text string")
    assert sorted(r.count_sum for r in align_tokens(docs, *FILES).collect()) == [r[-1] for r in plain(["the cat"] * 3)]
    assert align_tokens(docs.limit(0), *FILES).collect() == []


def test_galloping_finds_what_a_scan_finds():
    random = np.random.default_rng(5)
    for _ in range(50):
        short, long = (np.unique(random.integers(0, top, n)) for top, n in ((400, 30), (500, 90)))
        long = np.append(long, 600)
        assert galloping(short, long).tolist() == [next(i for i, y in enumerate(long) if y >= x) for x in short]
    assert [x.tolist() for x in overlaps(np.array([2, 3, 7]), np.array([1, 3, 5, 7]))] == \
        [[3, 7], [0, 0, 1, 2, 2], [0, 1, 1, 2, 3]]
