"""SimHash fingerprints of documents, and groups of documents with near fingerprints."""

from __future__ import annotations

from collections.abc import Callable
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from eventide.llm.blocks import map_texts
from eventide.llm.components import connected_components, cut

BITS = 64
MAX_BUCKET = 1000
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def fingerprint(text: str, shingle: int = 3) -> int:
    """The signed 64-bit SimHash of a text's word shingles; 0 without words."""
    words = text.encode().translate(LOWER).split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(min(shingle, len(words)))))
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(s), 42) for s in shingles], ">u8")
    ones = np.unpackbits(hashes.view(np.uint8)).reshape(-1, BITS).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(">i8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (bigint) of every document; null texts count as empty."""
    return map_texts(docs, "fingerprint bigint",
                     lambda texts: {"fingerprint": [fingerprint(t, shingle) for t in texts]})


def bit_statistics(prints: DataFrame) -> np.ndarray:
    """How often each pair of bits is set together over all fingerprints; the last entry counts them."""
    def count(batches):
        total = np.zeros((BITS + 1, BITS + 1))
        for batch in batches:
            values = batch.column("fingerprint").to_numpy(zero_copy_only=False).astype(">i8")
            bits = np.unpackbits(values.view(np.uint8)).reshape(-1, BITS)
            ones = np.c_[bits, np.ones(len(bits))]
            total += ones.T @ ones
        yield pa.RecordBatch.from_pydict({"cell": np.arange(total.size, dtype=np.int32), "n": total.ravel()})

    rows = (prints.select("fingerprint").mapInArrow(count, "cell int, n double")
            .groupBy("cell").agg(F.sum("n").alias("n")).collect())
    together = np.zeros((BITS + 1) ** 2)
    for r in rows:
        together[r["cell"]] = r["n"]
    return together.reshape(BITS + 1, BITS + 1)


def correlated_parts(together: np.ndarray, parts: int) -> list[list[int]]:
    """Deal the bits into equal parts, each grown by the bit most correlated with it."""
    n = max(together[-1, -1], 1)
    share = together[-1, :-1] / n
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    related = np.abs(together[:-1, :-1] / n - np.outer(share, share)) / np.outer(spread, spread)
    left, dealt = set(range(BITS)), []
    for k in range(parts):
        part = [min(left)]
        left.discard(part[0])
        while len(part) < BITS * (k + 1) // parts - BITS * k // parts:
            best = max(sorted(left), key=lambda b: related[b, part].sum())
            part.append(best)
            left.discard(best)
        dealt.append(sorted(part))
    return dealt


def allocate(together: np.ndarray, distance: int) -> list[tuple[list[int], int]]:
    """Parts of the bits with the distance to search in each, at the least estimated cost.

    If two fingerprints differ in ``distance`` bits or fewer and the parts' thresholds
    add up to ``distance - parts + 1``, they differ in some part by its threshold or
    less; a threshold of -1 leaves a part out.  The cost of a part is its probes and
    the candidates they are expected to meet, from how often its bits are set.  The
    cheapest thresholds are found by dynamic programming over the parts, for every
    number of parts up to ``distance + 2``.
    """
    n = max(together[-1, -1], 1)
    share = together[-1, :-1] / n
    differ = 2 * share * (1 - share)
    plans = []
    for count in range(1, distance + 3):
        parts = correlated_parts(together, count)
        best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
        for part in parts:
            chance = np.zeros(distance + 2)
            chance[0] = 1
            for d in differ[part]:
                chance = chance * (1 - d) + np.r_[0, chance[:-1]] * d
            step: dict[int, tuple[float, list[int]]] = {}
            for used, (cost, chosen) in best.items():
                for t in range(-1, distance + 1):
                    own = 0 if t < 0 else n * comb(len(part), t) + n * n / 2 * chance[:t + 1].sum()
                    if used + t not in step or cost + own < step[used + t][0]:
                        step[used + t] = cost + own, [*chosen, t]
            best = step
        cost, thresholds = best[distance - count + 1]
        plans.append((cost, [(p, t) for p, t in zip(parts, thresholds) if t >= 0]))
    return min(plans, key=lambda p: p[0])[1]


def _signed(bits: list[int]) -> int:
    """A mask of bits, bit 0 being the highest, as a signed 64-bit integer."""
    value = sum(1 << (BITS - 1 - b) for b in bits)
    return value - (1 << BITS) if value >> (BITS - 1) else value


LINKS = ArrayType(StructType([StructField("a", LongType()), StructField("b", LongType())]))


@F.udf(LINKS, useArrow=True)
def _forest(bucket: list[int], distance: int) -> list[tuple[int, int]]:
    """Verified links that join all near fingerprints of a bucket, without listing every pair."""
    rest, links = np.unique(np.array(bucket, np.int64)), []
    while len(rest):
        waiting, rest = [rest[0]], rest[1:]
        while waiting and len(rest):
            one = waiting.pop()
            near = np.bitwise_count((rest ^ one).view(np.uint64)) <= distance
            links += [(int(one), int(x)) for x in rest[near]]
            waiting += rest[near].tolist()
            rest = rest[~near]
    return links


def _each(masks: list[int], combine: Callable[[Column, Column], Column]) -> Column:
    """The fingerprint combined with each of the masks."""
    return F.transform(F.lit(masks).cast("array<bigint>"), lambda m: combine(F.col("fingerprint"), m))


def near_links(prints: DataFrame, distance: int = 2, max_bucket: int = MAX_BUCKET) -> DataFrame:
    """Links ``a, b`` that connect all distinct fingerprints within ``distance`` bits of each other.

    Fingerprints that agree on a probed part, but for its threshold's bits, share a
    bucket and are compared there.  Those of a bucket with over ``max_bucket`` members
    are linked another exact way: each is listed under every value that half the
    distance away can reach, where few can meet, so no bucket grows with the data.
    """
    masks = [_signed(sorted(set(part) - set(free)))
             for part, threshold in allocate(bit_statistics(prints), distance)
             for free in combinations(part, threshold)]
    keys = prints.select("fingerprint", F.posexplode(_each(masks, Column.bitwiseAND)).alias("mask", "value"))
    sizes = keys.groupBy("mask", "value").agg(F.count("*").alias("size")).where("size > 1")
    shared = cut(keys.join(sizes, ["mask", "value"]))
    links = (shared.where(F.col("size") <= max_bucket)
             .groupBy("mask", "value").agg(F.collect_list("fingerprint").alias("bucket"))
             .select(F.inline(_forest("bucket", F.lit(distance)))))
    reach = (distance + 1) // 2
    flips = [_signed(list(bits)) for k in range(reach + 1) for bits in combinations(range(BITS), k)]
    crowded = (shared.where(F.col("size") > max_bucket).select("fingerprint").distinct()
               .select("fingerprint", F.explode(_each(flips, Column.bitwiseXOR)).alias("near"))
               .groupBy("near").agg(F.collect_list("fingerprint").alias("bucket")).where(F.size("bucket") > 1)
               .select(F.inline(_forest("bucket", F.lit(distance)))))
    return links.union(crowded).distinct()


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """Per document: its fingerprint and the smallest ``doc_id`` it is linked to, itself included.

    Documents are linked when their fingerprints differ in at most ``distance`` bits,
    and so are the documents linked to those.  Equal fingerprints are first folded
    to one, so a large group of copies costs no more than a single document.

    Null and empty texts, and texts of blanks, have fingerprint zero and link to each
    other.  An empty table gives an empty result.
    """
    prints = cut(fingerprints(docs, shingle))
    distinct = cut(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")))
    groups = connected_components(near_links(distinct, distance))
    moved = groups.join(distinct, groups["node"] == distinct["fingerprint"]).select("fingerprint", "component", "first")
    least = moved.groupBy("component").agg(F.min("first").alias("component_id"))
    linked = moved.join(least, "component").select("fingerprint", "component_id")
    labels = (distinct.join(linked, "fingerprint", "left")
              .select("fingerprint", F.coalesce("component_id", "first").alias("component_id")))
    return (prints.join(labels, "fingerprint")
            .select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"))
