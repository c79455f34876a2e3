"""Align the tokens of two tokenizers over the same texts, and count which ids stand on common ground."""

from __future__ import annotations

import json
import os
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from uuid import uuid4

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from eventide.llm.blocks import blocks
from eventide.llm.components import cut

BLOCK_BYTES = 8 << 20
ENCODED_CHARS = 100_000
MARK = "▁"
# Both tokenizers cut before a space that follows a character other than white space.
WORD_BREAK = re.compile(r"(?<=\S) (?!\Z)")
OTHER_SPACES = re.compile(r"\A |\s | \Z")


def galloping(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """For each entry of ``short``, the index of the first entry of ``long`` that is not smaller.

    Both lists ascend.  Each search starts at the entry's own rank, doubles its step until
    it has passed the entry, and ends with a binary search in the stretch it crossed.  All
    entries take their steps together.
    """
    n = len(long)
    low = np.minimum(np.arange(len(short)), n - 1)
    high = low.copy()
    step = 1
    while (open_ := (low >= 0) & (long[np.maximum(low, 0)] >= short)).any():
        low[open_] = np.maximum(low[open_] - step, -1)
        step *= 2
    step = 1
    while (open_ := (high < n) & (long[np.minimum(high, n - 1)] < short)).any():
        high[open_] = np.minimum(high[open_] + step, n)
        step *= 2
    while (open_ := high - low > 1).any():
        middle = (low + high) // 2
        below = open_ & (long[np.clip(middle, 0, n - 1)] < short)
        low = np.where(below, middle, low)
        high = np.where(open_ & ~below, middle, high)
    return high


def overlaps(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ends common to both token lists, and the ranks of all overlapping tokens of A and B.

    The shorter list looks its ends up in the longer one.  A token of the shorter list
    overlaps the tokens from the one after its start's rank up to its end's rank.
    """
    short, long = (ends_a, ends_b) if len(ends_a) <= len(ends_b) else (ends_b, ends_a)
    rank = galloping(short, long)
    common = long[rank] == short
    first = np.r_[0, (rank + common)[:-1]]
    count = rank - first + 1
    own = np.repeat(np.arange(len(short)), count)
    other = np.arange(len(own)) - np.repeat(np.cumsum(count) - count, count) + np.repeat(first, count)
    return (short[common], own, other) if short is ends_a else (short[common], other, own)


class Aligner:
    """Two tokenizers with the bytes of their entries."""

    def __init__(self, file_a: str, file_b: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        with open(file_a, encoding="utf-8") as f:
            spec = json.load(f)
        if spec["pre_tokenizer"]["type"] != "ByteLevel" or spec["pre_tokenizer"]["add_prefix_space"] or spec["normalizer"]:
            raise ValueError("the first tokenizer must be byte-level, without a normalizer or prefix space")
        self.a = Tokenizer.from_file(file_a)
        self.a.encode_special_tokens = True
        self.a.no_truncation()
        self.a.no_padding()
        # Byte-level entries write printable bytes as themselves and the others, in order, from U+0100 on.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        byte = {chr(b): b for b in plain}
        byte |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in byte.values())}
        self.bytes_a = [b""] * self.a.get_vocab_size()
        for entry, i in spec["model"]["vocab"].items():
            self.bytes_a[i] = bytes(byte[c] for c in entry)

        self.b = sentencepiece.SentencePieceProcessor(model_file=file_b)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        if any(MARK in p.lstrip(MARK) for p in pieces):
            raise ValueError("the second tokenizer must have no pieces over several words")
        self.bytes_b = [bytes([int(p[1:-1], 16)]) if self.b.is_byte(i) else p.replace(MARK, " ").encode()
                        for i, p in enumerate(pieces)]
        self.length_a, self.length_b = (np.array([len(x) for x in t]) for t in (self.bytes_a, self.bytes_b))
        # Decimal ids with what follows them in a listing of groups.
        self.listed = [f"{i}{mark}" for i in range(max(len(self.bytes_a), len(pieces))) for mark in ",|;\n"]

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray, bool]:
        """Ids of A and B for a space and ``text``, and whether both give its bytes back."""
        a = self.a.encode_batch_fast([" " + text], add_special_tokens=False)[0].ids
        b = self.b.encode(text)
        whole = (" " + text).encode()
        same = all(b"".join(map(table.__getitem__, ids)) == whole for table, ids in ((self.bytes_a, a), (self.bytes_b, b)))
        return np.array(a, np.int64), np.array(b, np.int64), same

    def align(self, words: list[str]) -> dict[str, np.ndarray | list[str]]:
        """Figures of each word: ``n_a, n_b, n_groups, n_links``, its ``groups`` as text, and whether it is ``good``.

        ``pairs`` lists the linked ids of all words in order, each as one number.  Words
        that no white space ends are encoded together, up to ``ENCODED_CHARS`` at once.
        """
        parts, size = [[]], 0
        for i, w in enumerate(words):
            alone = w[-1:].isspace() or MARK in w
            if parts[-1] and (alone or size + len(w) > ENCODED_CHARS):
                parts.append([])
                size = 0
            parts[-1].append(i)
            size = ENCODED_CHARS if alone else size + len(w) + 1
        found = [one for part in parts if part for one in self._align_part([words[i] for i in part])]
        return {name: [x for f in found for x in f[name]] if name == "groups" else np.concatenate([f[name] for f in found])
                for name in (found[0] if found else ())}

    def _align_part(self, words: list[str]) -> Iterator[dict]:
        a, b, good = self.encode(" ".join(words))
        if not good:
            if len(words) > 1:
                for w in words:
                    yield from self._align_part([w])
            else:
                none = np.zeros(1, np.int64)
                yield dict.fromkeys(("n_a", "n_b", "n_groups", "n_links"), none) | {
                    "groups": [""], "good": np.array([False]), "pairs": none[:0]}
            return
        word_ends = np.cumsum([len(w.encode()) + 1 for w in words])
        ends_a, ends_b = np.cumsum(self.length_a[a]), np.cumsum(self.length_b[b])
        common, at_a, at_b = overlaps(ends_a, ends_b)
        word = {k: np.searchsorted(word_ends, e) for k, e in (("n_a", ends_a), ("n_b", ends_b), ("n_groups", common))}
        word["n_links"] = word["n_a"][at_a]
        place = np.r_[np.searchsorted(common, ends_a) * 2, np.searchsorted(common, ends_b) * 2 + 1]
        order = np.argsort(place, kind="stable")
        place, ids = place[order], np.r_[a, b][order]
        mark = np.where(np.diff(place) == 0, 0, np.where(np.diff(place // 2) == 0, 1, 2))
        mark = np.r_[mark, 2]
        mark[np.cumsum(np.bincount(word["n_a"]) + np.bincount(word["n_b"])) - 1] = 3
        listing = "".join(map(self.listed.__getitem__, (ids * 4 + mark).tolist()))
        yield {k: np.bincount(w, minlength=len(words)) for k, w in word.items()} | {
            "groups": listing.split("\n")[:-1], "good": np.ones(len(words), bool),
            "pairs": a[at_a] * len(self.bytes_b) + b[at_b]}


@lru_cache(maxsize=2)
def _aligner(file_a: str, file_b: str) -> Aligner:
    return Aligner(file_a, file_b)


def cut_words(text: str) -> list[str]:
    """``text`` cut where both tokenizers start anew, without the space of each cut."""
    return WORD_BREAK.split(text) if OTHER_SPACES.search(text) else text.split(" ")


def ranges(sizes: np.ndarray) -> np.ndarray:
    """Where lists of these sizes start and end when they stand in a row."""
    return np.r_[0, np.cumsum(sizes)]


def sums(values: np.ndarray, borders: np.ndarray) -> np.ndarray:
    """Sums of ``values`` between neighbouring ``borders``."""
    return np.diff(np.r_[0, np.cumsum(values)][borders])


def align_block(aligner: Aligner, texts: list[str | None]) -> dict[str, list]:
    """One row per text with its figures and the numbers of its words in the block.

    The first row also lists what the words link: ``pair`` and ``n`` are the distinct
    linked ids and how often the block links them, ``links`` their places for each word
    in turn, and ``word_links`` the number of links of each word.
    """
    number: dict[str, int] = defaultdict()
    number.default_factory = number.__len__
    words = []
    for text in texts:
        cuts = cut_words(text) if text else []
        words.append(np.fromiter(map(number.__getitem__, cuts), np.int32, len(cuts)))
    found = aligner.align(list(number))
    if found:
        words = [w if found["good"][w].all() else w[:0] for w in words]
    every, borders = np.concatenate(words), ranges([len(w) for w in words])
    rows = {k: sums(found[k][every], borders) if found else np.zeros(len(texts), np.int64)
            for k in ("n_a", "n_b", "n_groups", "n_links")}
    groups = found.get("groups")
    rows["groups_sha256"] = [sha256(";".join(map(groups.__getitem__, w.tolist())).encode()).hexdigest() if len(w) else ""
                             for w in words]
    pair, links = np.unique(found["pairs"] if found else np.zeros(0, np.int64), return_inverse=True)
    word_links = found["n_links"] if found else np.zeros(0, np.int64)
    times = np.repeat(np.bincount(every, minlength=len(number)), word_links)
    n = np.bincount(links, times, len(pair)).astype(np.int64)
    rest = [None] * (len(texts) - 1)
    return rows | {"words": words, "pair": [pair, *rest], "n": [n, *rest], "links": [links.astype(np.int32), *rest],
                   "word_links": [word_links.astype(np.int32), *rest]}


FIGURES = "n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string"


def align_tokens(docs: DataFrame, file_a: str, file_b: str, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Per document: how its tokens under a byte-level BPE (A) and a SentencePiece BPE (B) line up.

    Both encode a space and the text, without special tokens.  Ends common to both cut
    the tokens into ``n_groups`` groups; ``n_links`` counts pairs of tokens that overlap.
    The count of an id pair is the number of such links in the whole corpus.  ``count_sum``
    adds it up over the document's links, and ``n_best`` counts the links whose B id has
    no pair with a higher count.  ``groups_sha256`` digests the ids of all groups.

    A task takes a block of texts, cuts them where both tokenizers start anew, and aligns
    each distinct word once: the shorter list of token ends looks its ends up in the
    longer one by galloping.  Corpus-wide counts come from one row per block and id pair,
    and go back to the blocks the same way, so no text or token is shuffled for them.

    Null and empty texts have no tokens, nor have texts that a tokenizer doesn't give
    back byte for byte (such as those with U+2581): their figures are 0 and the digest is
    empty.  Repeated rows count each.  Other columns are ignored.  A long text makes a
    block of its own.
    """
    keep = docs.select("doc_id").schema.fields
    schema = StructType(keep + StructType.fromDDL(
        f"block string, {FIGURES}, words array<int>, pair array<bigint>, n array<bigint>, links array<int>, "
        "word_links array<int>").fields)
    arrow = to_arrow_schema(schema)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, block_bytes):
            rows = align_block(_aligner(file_a, file_b), block.column("text").to_pylist())
            rows |= {"doc_id": block.column("doc_id"), "block": [uuid4().hex] * len(block)}
            yield pa.RecordBatch.from_arrays(
                [c if isinstance(c, pa.Array) else pa.array(c, f.type) for f in arrow for c in [rows[f.name]]], schema=arrow)

    aligned = cut(docs.select("doc_id", "text").mapInArrow(align, schema))
    linked = aligned.where("pair is not null").select(F.col("block").alias("of_block"), F.inline(F.arrays_zip("pair", "n")))
    n_b = _aligner(file_a, file_b).b.get_piece_size()
    counts = linked.groupBy("pair").agg(F.sum("n").alias("count"))
    highest = F.max("count").over(Window.partitionBy(F.col("pair") % n_b))
    known = linked.select("of_block", "pair").join(counts.withColumn("best", F.col("count") == highest), "pair")

    out = StructType(keep + StructType.fromDDL(f"{FIGURES}, n_best bigint, count_sum bigint").fields)
    out_arrow = to_arrow_schema(out)

    def add_counts(texts: pa.Table, pairs: pa.Table) -> pa.Table:
        texts = texts.combine_chunks()
        lexicon = texts.filter(texts["pair"].is_valid())
        pair, links, word_links = (lexicon[c].combine_chunks().flatten().to_numpy() for c in ("pair", "links", "word_links"))
        words = texts["words"].combine_chunks()
        every, borders = words.flatten().to_numpy(), ranges(words.value_lengths().to_numpy())
        order = np.argsort(pairs["pair"].to_numpy())
        for name, counted in (("n_best", "best"), ("count_sum", "count")):
            by_pair = pairs[counted].to_numpy().astype(np.int64)[order]
            by_word = sums(by_pair[links], ranges(word_links))
            texts = texts.append_column(name, pa.array(sums(by_word[every], borders)))
        return texts.select(out_arrow.names).cast(out_arrow)

    return aligned.groupBy("block").cogroup(known.groupBy("of_block")).applyInArrow(add_counts, out)
