"""Fingerprints, links and groups of near duplicates against comparing all pairs."""

import random
import re

import pytest
import xxhash

from eventide.llm.components import connected_components
from eventide.llm.simhash import near_duplicates, near_links
from tests.conftest import data_dir
from tests.llm.rows import ODD_TEXTS, by_id, documents


def fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def grouped(prints, distance):
    """The smallest position linked to each fingerprint, by comparing all pairs."""
    group = list(range(len(prints)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(prints):
            least = min(group[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= distance)
            if least < group[i]:
                group[i], changed = least, True
    return group


def test_groups_equal_comparing_all_pairs(spark):
    given = spark.read.parquet(data_dir("sf0.001") + "/documents.parquet").orderBy("doc_id").collect()
    texts = [r["text"] for r in given] + ODD_TEXTS
    prints = [fingerprint(t) for t in texts]
    groups = grouped(prints, 2)
    got = by_id(near_duplicates(documents(spark, texts)), "fingerprint", "component_id")
    assert got == {i: (f"{p:016x}", g) for i, (p, g) in enumerate(zip(prints, groups))}


@pytest.mark.parametrize("distance, max_bucket", [(0, 1000), (1, 3), (2, 1000), (2, 3), (3, 1000)])
def test_links_join_all_near_fingerprints(spark, distance, max_bucket):
    """Clusters around random centres, with correlated bits; small buckets force the other exact way."""
    draw = random.Random(distance)
    prints = {0}
    for _ in range(12):
        one = draw.getrandbits(32) * 0x100000001
        for _ in range(12):
            prints.add(one)
            for _ in range(draw.randrange(1, 4)):
                one ^= 1 << draw.randrange(64)
    prints = sorted(p - (1 << 64) if p >> 63 else p for p in prints)
    df = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    groups = {r["node"]: r["component"] for r in
              connected_components(near_links(df, distance, max_bucket)).collect()}
    expected = grouped([p & (1 << 64) - 1 for p in prints], distance)
    assert [groups.get(p, p) for p in prints] == [prints[g] for g in expected]


def test_components_of_a_path_a_star_and_a_ring(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 300)] + [(500, 501), (501, 502), (502, 500), (7, 7)]
    got = {r["node"]: r["component"] for r in
           connected_components(spark.createDataFrame(edges, "a long, b long").repartition(4)).collect()}
    assert got == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 300)}, 500: 500, 501: 500, 502: 500}


def test_an_empty_table_gives_an_empty_result(spark):
    assert near_duplicates(documents(spark, ["a"]).limit(0)).count() == 0
