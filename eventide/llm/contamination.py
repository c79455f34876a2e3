"""Find benchmark passages in documents by multi-pattern search with shift tables."""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from functools import lru_cache, reduce
from uuid import uuid4

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.blocks import map_texts
from eventide.llm.components import shared_folder
from eventide.llm.licenses import words_of

LANE = 4096
PART_BYTES = 8 << 20
PIECE_WORDS = 1 << 16
MIX = np.uint64(0x9E3779B97F4A7C15)
SPACE, NEWLINE = 32, 10


class ShiftTable:
    """Wu-Manber search for windows of a benchmark text, run over many lanes of a document text at once.

    The last ``block`` bytes of a place are looked up in a shift table: they say how
    far the search may jump before any window's first ``shortest`` bytes could end
    there.  Where the shift is zero, the windows with the same suffix block are a
    bucket, sorted by their bytes, in which the document's own words are looked up.
    """

    def __init__(self, text: bytes, at: np.ndarray, starts: np.ndarray, ends: np.ndarray, sizes: np.ndarray,
                 owners: np.ndarray):
        self.text = text
        self.shortest = m = int((ends - starts).min())
        self.block = block = 16 if m >= 32 else 8 if m >= 12 else min(m, 3)
        self.sizes = np.unique(sizes).tolist()
        cells = max(12, (8 * min(len(text), len(starts) * (m - block + 1))).bit_length())
        self.bits = np.uint64(64 - cells)
        self.shift = np.full(1 << cells, min(m - block + 1, 255), np.uint8)
        for first in range(0, len(text), 1 << 20):
            end = np.arange(first, min(first + (1 << 20), len(text)))
            head = starts[np.minimum(np.searchsorted(starts, end - m + 1), len(starts) - 1)]
            inside = (head >= end - m + 1) & (head <= end - block + 1)
            end, head = end[inside], head[inside]
            np.minimum.at(self.shift, self.cell(self.values(at, end)),
                          np.minimum(head + m - 1 - end, 255).astype(np.uint8))
        values = self.values(at, starts + m - 1)
        order = np.argsort(values, kind="stable")
        self.keys, self.starts, self.ends = values[order], starts[order], ends[order]
        self.owners = owners[order]
        self.sort_buckets()

    def sort_buckets(self) -> None:
        """Sort each bucket by the bytes of its windows, and note where each run of equal windows ends."""
        self.after = np.arange(1, len(self.keys) + 1)
        edges = np.flatnonzero(np.diff(self.keys, prepend=~self.keys[:1], append=~self.keys[-1:]))
        shared = np.flatnonzero(np.diff(edges) > 1)
        for lo, hi in zip(edges[shared].tolist(), edges[shared + 1].tolist()):
            order = np.array(sorted(range(lo, hi), key=self.window))
            for column in (self.starts, self.ends, self.owners):
                column[lo:hi] = column[order]
            first, value = lo, self.window(lo)
            for k in range(lo + 1, hi + 1):
                if k == hi or self.window(k) != value:
                    self.after[first:k] = k
                    first, value = k, self.window(k) if k < hi else b""

    def window(self, k: int) -> bytes:
        return self.text[self.starts[k]:self.ends[k]]

    def cell(self, values: np.ndarray) -> np.ndarray:
        return (values * MIX >> self.bits).astype(np.int64)

    def values(self, at: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The block of bytes that ends at each of ``ends``, folded to 64 bits."""
        first = at[ends - (self.block - 1)]
        if self.block < 8:
            return first & np.uint64((1 << 8 * self.block) - 1)
        return first if self.block == 8 else first * MIX ^ at[ends - 7]

    def find(self, text: bytes, at: np.ndarray, spaces: np.ndarray) -> list[tuple[int, int, int, int]]:
        """Every occurrence of a window in ``text``: first word, number of words, and its run of equal windows."""
        found = []
        lanes = np.arange(0, len(text), LANE)
        pos, stop = np.maximum(lanes, self.shortest - 1), np.minimum(lanes + LANE, len(text))
        while len(pos := pos[live := pos < stop]):
            stop = stop[live]
            values = self.values(at, pos)
            jump = self.shift[self.cell(values)]
            hit = np.flatnonzero(jump == 0)
            lo, hi = (np.searchsorted(self.keys, values[hit], side) for side in ("left", "right"))
            start = pos[hit] - self.shortest + 1
            word = np.searchsorted(spaces, start)
            real = (lo < hi) & (spaces[np.minimum(word, len(spaces) - 1)] == start)
            for j, a, b in zip(word[real].tolist(), lo[real].tolist(), hi[real].tolist()):
                for n in self.sizes:
                    if j + n < len(spaces):
                        own = text[spaces[j]:spaces[j + n] + 1]
                        k = a + bisect_left(range(a, b), own, key=self.window)
                        if k < b and self.window(k) == own:
                            found.append((j, n, k, int(self.after[k])))
            pos = pos + np.maximum(jump, 1)
        return found


def words_at(text: np.ndarray) -> np.ndarray:
    """The eight bytes from each position of ``text`` as one unsigned integer; the last seven are left out."""
    return np.ndarray((max(0, len(text) - 7),), "<u8", text, strides=(1,))


class Passages:
    """All windows of ``size`` words of benchmark passages, ready to be searched for.

    A window takes about 40 bytes and a byte of text up to 16 cells of one byte, so
    a part of ``PART_BYTES`` takes some 200 MB.
    """

    def __init__(self, items: list[tuple[str | None, str]], size: int):
        self.names = [item for item, _ in items]
        text = b"\n".join(b" " + words.encode() + b" " for _, words in items)
        raw = np.frombuffer(text + bytes(16), np.uint8)
        spaces = np.flatnonzero(raw == SPACE)
        n_words = np.array([words.count(" ") + 1 for _, words in items], np.int64)
        n_windows = np.maximum(1, n_words - size + 1)
        owners = np.repeat(np.arange(len(items)), n_windows)
        own_first = np.repeat(np.cumsum(n_windows) - n_windows, n_windows)
        first = np.repeat(np.cumsum(n_words + 1) - n_words - 1, n_windows) + np.arange(len(owners)) - own_first
        sizes = np.minimum(n_words, size)[owners]
        starts, ends = spaces[first], spaces[first + sizes] + 1
        kinds = np.searchsorted([12, 32], ends - starts, "right")
        self.tables = [ShiftTable(text, words_at(raw), *(c[kinds == kind] for c in (starts, ends, sizes, owners)))
                       for kind in np.unique(kinds)]

    def scan(self, texts: list[str]) -> tuple[list[int], list[list[tuple[int, int]]], list[list[str]]]:
        """Per text: its words, the stretches of words inside benchmark windows, and the items they come from."""
        lines = [b" " + b" ".join(words_of(t)) + b" " for t in texts]
        n_words = [0 if len(line) == 2 else line.count(b" ") - 1 for line in lines]
        text = b"\n".join(lines)
        raw = np.frombuffer(text + bytes(16), np.uint8)
        spaces = np.flatnonzero(raw[:len(text)] == SPACE)
        firsts = np.cumsum([0] + [line.count(b" ") for line in lines])
        hits: list[list[tuple[int, int]]] = [[] for _ in texts]
        runs: list[set[tuple[int, int, int]]] = [set() for _ in texts]
        for t, table in enumerate(self.tables):
            for word, n, k, after in table.find(text, words_at(raw), spaces):
                doc = int(np.searchsorted(firsts, word, "right")) - 1
                start = word - int(firsts[doc])
                hits[doc].append((start, start + n))
                runs[doc].add((t, k, after))
        items = [sorted({self.names[i] for t, k, after in run for i in self.tables[t].owners[k:after].tolist()} - {None})
                 for run in runs]
        return n_words, [joined(h) for h in hits], items


def joined(stretches: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The same words in as few stretches as possible, in order."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(stretches):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


@lru_cache(maxsize=1)
def _passages(items: tuple, size: int) -> Passages:
    return Passages(list(items), size)


def pieces(benchmark: DataFrame, size: int) -> DataFrame:
    """Items as lower-case words, long ones in pieces that share ``size - 1`` words: ``item_id``, ``piece``."""
    def work(texts: list[str]) -> dict:
        out = []
        for words in map(words_of, texts):
            n_windows = max(1, len(words) - size + 1) if words else 0
            out.append([b" ".join(words[i:min(i + PIECE_WORDS, n_windows) + size - 1]).decode()
                        for i in range(0, n_windows, PIECE_WORDS)])
        return {"pieces": out}

    items = benchmark.select(F.col("item_id").cast("string"), "text")
    return map_texts(items, "pieces array<string>", work, keep=("item_id",)).select(
        "item_id", F.explode("pieces").alias("piece")).distinct()


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, size: int = 13, share: int = 20,
                      part_bytes: int = PART_BYTES, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Per document: words that stand inside passages of the benchmark, and the items hit.

    Texts are read as lower-case words.  A passage is ``size`` consecutive words of
    an item; a shorter item is one passage.  ``contaminated`` is true when at least
    one in ``share`` words is hit.  A task searches for about ``part_bytes`` of
    benchmark text at a time.  A larger benchmark is searched in parts, with one pass
    over the documents each, and the stretches hit are joined per text.

    Null and empty texts have no words and no hits; null and empty items match
    nothing; an item without an id marks words but is not listed.  Repeated items
    count once, and repeated documents each get their row.  Texts and items may be of
    any length.  The columns of ``keep`` are returned too.
    """
    spark = docs.sparkSession
    folder = f"{shared_folder(spark)}/benchmark-{uuid4().hex}"
    pieces(benchmark, size).write.parquet(folder)
    parts = spark.read.parquet(folder)
    n_parts = -(-(parts.agg(F.sum(F.octet_length("piece"))).first()[0] or 0) // part_bytes)
    if n_parts > 1:
        return _overlap_in_parts(docs, parts, n_parts, size, share, keep)
    shared = spark.sparkContext.broadcast(tuple(map(tuple, parts.collect())))

    def work(texts: list[str]) -> dict:
        n_words, hits, items = search(shared.value, size, texts)
        n_hit = [sum(b - a for a, b in h) for h in hits]
        return {"n_words": n_words, "n_hit": n_hit, "n_items": [len(i) for i in items],
                "items_sha256": [hashlib.sha256(",".join(i).encode()).hexdigest() for i in items],
                "contaminated": [h > 0 and share * h >= n for h, n in zip(n_hit, n_words)], "items": items}

    return map_texts(docs, "n_words bigint, n_hit bigint, n_items bigint, items_sha256 string, "
                           "contaminated boolean, items array<string>", work, keep=keep)


def search(items: tuple, size: int, texts: list[str]) -> tuple[list, list, list]:
    """``Passages.scan`` for the passages of ``items``, of which there may be none."""
    if items:
        return _passages(items, size).scan(texts)
    return [len(words_of(t)) for t in texts], [[] for _ in texts], [[] for _ in texts]


def _overlap_in_parts(docs: DataFrame, parts: DataFrame, n_parts: int, size: int, share: int,
                      keep: tuple[str, ...]) -> DataFrame:
    """Search for the passages part by part.  What is hit depends on the text alone, so its digest is the key.

    Only texts with hits are shuffled, each once a part and task; a text that many
    documents share is one row when it is joined to them.
    """
    part = F.pmod(F.xxhash64("item_id", "piece"), F.lit(n_parts))

    def hits(number: int) -> DataFrame:
        shared = docs.sparkSession.sparkContext.broadcast(tuple(map(tuple, parts.where(part == number).collect())))

        def work(texts: list[str]) -> dict:
            _, found, items = search(shared.value, size, texts)
            return {"digest": digests(texts), "hits": [[{"start": a, "end": b} for a, b in h] for h in found],
                    "items": items}

        found = map_texts(docs, "digest string, hits array<struct<start: bigint, end: bigint>>, items array<string>",
                          work, keep=())
        return found.where(F.size("hits") > 0).groupBy("digest").agg(
            F.first("hits").alias("hits"), F.first("items").alias("items"))

    def count(texts: list[str]) -> dict:
        return {"digest": digests(texts), "n_words": [len(words_of(t)) for t in texts]}

    merged = reduce(DataFrame.union, map(hits, range(n_parts))).groupBy("digest").agg(
        covered(F.array_sort(F.flatten(F.collect_list("hits")))).alias("n_hit"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"))
    rows = map_texts(docs.select(F.struct(*keep).alias("row"), "text"), "digest string, n_words bigint", count, keep=("row",))
    n_hit = F.coalesce("n_hit", F.lit(0).cast("bigint"))
    items = F.coalesce("items", F.array().cast("array<string>"))
    return rows.join(merged, "digest", "left").select(
        "row.*", "n_words", n_hit.alias("n_hit"), F.size(items).cast("bigint").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        ((n_hit > 0) & (share * n_hit >= F.col("n_words"))).alias("contaminated"), items.alias("items"))


def digests(texts: list[str]) -> list[str]:
    return [hashlib.sha256(t.encode()).hexdigest() for t in texts]


def covered(stretches: Column) -> Column:
    """How many words lie in any of the stretches, which are sorted by their start."""
    def step(done: Column, s: Column) -> Column:
        end = F.greatest(done["end"], s["end"])
        return F.struct((done["n"] + end - F.greatest(done["end"], s["start"])).alias("n"), end.alias("end"))

    zero = F.lit(0).cast("bigint")
    return F.aggregate(stretches, F.struct(zero.alias("n"), zero.alias("end")), step, lambda done: done["n"])
