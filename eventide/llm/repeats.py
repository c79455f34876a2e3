"""Remove word sequences that stand earlier in the corpus, found through recompressed symbols."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.blocks import map_texts
from eventide.llm.components import cut

WINDOW = 20
ROUNDS = 2
LONGEST = 2 ** ROUNDS  # words in a symbol made of pairs alone
HASH_BYTES = 6
ODD = np.uint64(0x9E3779B97F4A7C15)
LAST = np.uint64(0xFFFFFFFFFFFFFFFF)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly; different values stay different."""
    x = (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ x >> np.uint64(32)


def compress(names: np.ndarray, at: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple:
    """One round: name runs of a symbol, then pairs of a left and a right symbol.

    Names are hashes of what they stand for and the side of a symbol is a bit of its
    name, so every task gives equal sequences the same names.

    ``at`` is the first word of a symbol; ``low`` and ``high`` bound the words that
    decide on it.  A run depends on both neighbours, a pair on none, and a symbol left
    alone on the neighbour that it might have joined.
    """
    first = np.flatnonzero(np.r_[True, names[1:] != names[:-1]])
    stop = np.r_[first[1:], len(names)]
    length = (stop - first).astype(np.uint64)
    names = np.where(length > 1, mix(names[first] + length * ODD), names[first])
    at, low, high = at[first], np.r_[-1, low][first], np.r_[high, high[-1] + 1][stop]

    right = mix(names) >> np.uint64(63) == 1
    first = np.flatnonzero(~np.r_[False, ~right[:-1] & right[1:]])
    last = np.r_[first[1:], len(names)] - 1
    alone = first == last
    names = np.where(alone, names[first], mix(names[first] * ODD + names[last]))
    return (names, at[first], np.r_[-1, low][first + 1 - (alone & right[first])],
            np.r_[high, high[-1] + 1][last + (alone & ~right[first])])


def windows(names: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash and a group key for each window of ``size`` named words.

    The key comes from the symbols that the window's words decide alone, so equal
    windows have equal keys.  Among those that stand for most words it is the one of
    least hash: neighbouring windows mostly share it, and no frequent word gathers a
    large group.  A window without such a symbol is its own key.
    """
    n = len(names) - size + 1
    hashes, spread = np.zeros(n, np.uint64), mix(names)
    for i in range(size):
        hashes *= ODD
        hashes += spread[i:i + n]
    hashes = mix(hashes)
    at = low = np.arange(len(names))
    high = low + 1
    for _ in range(ROUNDS):
        names, at, low, high = compress(names, at, low, high)
    missing = LONGEST - np.minimum(np.diff(at, append=len(hashes) + size - 1), LONGEST)
    order = mix(names + ODD) >> np.uint64(2) | missing.astype(np.uint64) << np.uint64(62)
    start = np.searchsorted(low, np.arange(n), "left")
    stop = np.searchsorted(high, np.arange(size, size + n), "right")
    keys = np.full(n, LAST)
    for i in range(int((stop - start).max(initial=0))):
        inside = np.flatnonzero(start + i < stop)
        keys[inside] = np.minimum(keys[inside], order[start[inside] + i])
    return hashes, np.where(start < stop, keys, hashes)


def _segments(texts: list[str], ids: list[int], size: int) -> dict:
    """Runs of windows with one key.  Of windows equal within the block only the first sends its hash.

    All texts are named in one row of words, with a word of its own after each text.
    """
    words = [[*text.encode().split(), b""] for text in texts]
    lengths = np.array(list(map(len, words)))
    ends = np.cumsum(lengths) - 1
    names = np.fromiter(map(xxhash.xxh64_intdigest, chain.from_iterable(words)), np.uint64, ends[-1] + 1)
    names[ends] = mix(np.arange(len(ends), dtype=np.uint64) + ODD)
    if len(names) < size:
        return {"key": [], "doc_id": [], "start": [], "n": [], "hashes": []}
    hashed, key = windows(names, size)
    whole = np.flatnonzero(np.repeat(ends, lengths)[:len(key)] - np.arange(len(key)) >= size)
    hashed, key = hashed[whole], key[whole]
    doc = np.repeat(np.array(ids), lengths)[whole]
    start = whole - np.repeat(ends + 1 - lengths, lengths)[whole]
    order = np.lexsort((start, doc, hashed))
    known = np.zeros(len(doc), bool)
    known[order[1:]] = hashed[order[1:]] == hashed[order[:-1]]
    key = np.where(known, mix(doc.astype(np.uint64) * ODD), key)
    changed = (key[1:] != key[:-1]) | (start[1:] != start[:-1] + 1) | (known[1:] != known[:-1])
    first = np.flatnonzero(np.concatenate([np.ones(min(1, len(key)), bool), changed]))
    count = np.diff(first, append=len(key))
    raw = hashed.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :HASH_BYTES].tobytes()
    return {"key": key[first].view(np.int64), "doc_id": doc[first], "start": start[first], "n": count,
            "hashes": [None if k else raw[HASH_BYTES * a:HASH_BYTES * (a + c)]
                       for k, a, c in zip(known[first].tolist(), first.tolist(), count.tolist())]}


def _repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ranges of windows seen before, from segments sorted by key and place."""
    last, seen = None, set()
    for batch in batches:
        out: dict[str, list[int]] = {"doc_id": [], "start": [], "stop": []}
        keys = batch.column("key").to_numpy()
        shared = np.r_[keys[1:] == keys[:-1], True] | np.r_[keys[:1] == last, keys[1:] == keys[:-1]]
        shared |= batch.column("hashes").is_null().to_numpy(zero_copy_only=False)
        rows = batch.filter(pa.array(shared))
        for key, doc, start, n, hashes in zip(*(c.to_pylist() for c in rows.columns)):
            if hashes is None:
                found = [(start, start + n)]
            else:
                if key != last:
                    last, seen = key, set()
                own = [hashes[i:i + HASH_BYTES] for i in range(0, len(hashes), HASH_BYTES)]
                found = [(start + i, start + i + 1) for i, h in enumerate(own) if h in seen]
                seen.update(own)
            for a, b in found:
                if out["stop"] and out["doc_id"][-1] == doc and out["stop"][-1] == a:
                    out["stop"][-1] = b
                else:
                    out["doc_id"].append(doc)
                    out["start"].append(a)
                    out["stop"].append(b)
        yield pa.RecordBatch.from_pydict({"doc_id": pa.array(out["doc_id"], pa.int64()),
                                          "start": pa.array(out["start"], pa.int32()),
                                          "stop": pa.array(out["stop"], pa.int32())})


def repeated_windows(docs: DataFrame, size: int = WINDOW) -> DataFrame:
    """Ranges ``start`` to ``stop`` of windows, by first word, whose sequence also starts earlier."""
    segments = map_texts(docs, "key bigint, doc_id bigint, start int, n int, hashes binary",
                         lambda texts, ids: _segments(texts, ids, size), "doc_id", keep=())
    return (segments.repartition("key").sortWithinPartitions("key", "doc_id", "start")
            .mapInArrow(_repeated, "doc_id bigint, start int, stop int"))


def without_repeats(docs: DataFrame, size: int = WINDOW) -> DataFrame:
    """Per document: its ``text`` without repeated words, joined by one space, and both numbers of words.

    A word goes when it stands in ``size`` consecutive words that also start earlier:
    in a document with a smaller ``doc_id``, or further up in the same one.  The first
    occurrence stays.  Null ids come last, and different texts with one id follow each
    other by their digest.  Rows equal in id and text are one document: each gets its result.

    Two rounds of recompression name runs and pairs of words.  Equal sequences hold
    equal symbols inside, so windows meet in a group named after such a symbol and are
    compared there by hash.  A task sends each window once however often its documents
    repeat it; a passage that many documents share thus adds a row per task to its
    group, not one per document.

    Null and empty texts have no words.  ``doc_id`` must be an integer.
    """
    docs = docs.select("doc_id", "text")
    if docs.groupBy("doc_id").count().where("doc_id is null or count > 1").isEmpty():
        return _without_repeats(docs, size)
    # Number the different documents in their order; the numbers must not change when read again.
    numbered = cut(docs.groupBy("doc_id", "text").agg(F.count("*").alias("copies"))
                   .orderBy(F.asc_nulls_last("doc_id"), F.sha2("text", 256))
                   .select(F.monotonically_increasing_id().alias("doc_id"), "text",
                           F.col("doc_id").alias("own_id"), "copies"))
    left = _without_repeats(numbered.select("doc_id", "text"), size)
    return (left.join(numbered.select("doc_id", "own_id", "copies"), "doc_id")
            .withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
            .select(F.col("own_id").alias("doc_id"), "text", "n_words", "n_removed"))


def _without_repeats(docs: DataFrame, size: int) -> DataFrame:
    """``without_repeats`` for documents whose ids are unique and not null."""
    ranges = (repeated_windows(docs, size).groupBy("doc_id")
              .agg(F.collect_list(F.struct("start", "stop")).alias("ranges")))

    def work(texts: list[str], ranges: list[list[dict] | None]) -> dict:
        out = {"text": [], "n_words": [], "n_removed": []}
        for text, found in zip(texts, ranges):
            words = text.encode().split()
            gone = np.zeros(len(words) + 1, np.int64)
            for r in found or ():
                gone[r["start"]] += 1
                gone[r["stop"] + size - 1] -= 1
            keep = np.cumsum(gone)[:-1] == 0
            out["text"].append(b" ".join([w for w, k in zip(words, keep.tolist()) if k]).decode())
            out["n_words"].append(len(words))
            out["n_removed"].append(len(words) - int(keep.sum()))
        return out

    marked = docs.join(ranges, "doc_id", "left")
    return map_texts(marked, "text string, n_words bigint, n_removed bigint", work, "ranges")
