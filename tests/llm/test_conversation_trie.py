"""The conversation trie against a plain version that lists every beginning.  The chats are made up."""

import re
from hashlib import sha256

import numpy as np
import pytest

from eventide.llm.conversation_trie import Parentheses, conversation_trie

COLUMNS = ["depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
TURNS = "conv_id bigint, turns array<struct<role:string,text:string>>, depth string"


def plain(chats):
    """Every node's figures by going through all members of every beginning."""
    chats = [(c, [(r or "", t or "") for r, t in turns or []]) for c, turns in chats if c is not None]
    members = {}
    for c, turns in chats:
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    children = {p: [q for q in members if len(q) == len(p) + 1 and q[:len(p)] == p] for p in members}

    def below(p):
        return [p] + [x for q in children[p] for x in below(q)]

    rows = []
    for p, ids in members.items():
        ends = sorted(c for c, turns in chats if tuple(turns) == p)
        saved = sum((len(members[q]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", q[-1][1])) for q in below(p) if q)
        rows.append((len(p), min(ids), min(members[p[:-1]]) if p else None, len(ids), len(children[p]),
                     sum(not children[q] for q in below(p)), saved, sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return sorted(rows, key=str)


def found(spark, chats, parts):
    """The operator's rows with the conversations in many shards."""
    old = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    try:
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        df = spark.createDataFrame([(c, t, "clash") for c, t in chats], TURNS)
        return sorted((tuple(r) for r in conversation_trie(df).select(COLUMNS).collect()), key=str)
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)


def chat(*texts):
    return [("user" if i % 2 == 0 else "assistant", t) for i, t in enumerate(texts)]


@pytest.mark.parametrize("parts", [1, 7])
def test_equals_the_plain_version(spark, parts):
    random = np.random.default_rng(parts)
    texts = ["hi", "hi there", "", " two\twords\n", "what is this"]
    chats = [(int(c), chat(*(texts[i] for i in random.integers(0, 5, random.integers(0, 5))))) for c in range(120)]
    chats += [(c, chat("hi", "copy of many")) for c in range(900, 1000)]
    chats += [(2000, chat(*["long"] * 300)), (2001, chat(*["long"] * 299, "other end"))]
    chats += [(5, None), (6, []), (7, [(None, None)]), (8, [("", "")]), (8, [("", "")]), (None, chat("hi")), (9, [("use", "rhi")])]
    assert found(spark, chats, parts) == plain(chats)


@pytest.mark.parametrize("chats", [[], [(3, [])], [(i, chat("a", "b", "c")) for i in range(40)]])
def test_few_and_equal_conversations(spark, chats):
    assert found(spark, chats, 5) == plain(chats)


def test_ends_of_subtrees():
    """Closing parentheses found by skipping blocks equal those found with a stack."""
    random = np.random.default_rng(1)
    for n in (1, 2, 40, 700, 5000):
        opens, level = [True], 1
        for _ in range(n):
            up = level == 1 or random.random() < 0.52
            opens.append(up)
            level += 1 if up else -1
        opens = np.array(opens + [False] * level)
        stack, close = [], {}
        for i, o in enumerate(opens.tolist()):
            if o:
                stack.append(i)
            else:
                close[stack.pop()] = i
        at = np.flatnonzero(opens)
        assert Parentheses(opens).find_close(at).tolist() == [close[i] for i in at.tolist()]
