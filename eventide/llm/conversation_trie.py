"""The prefix trie of conversations: what they share, and the tokens that sharing saves."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from eventide.llm.components import cut

BLOCK = 64
DIGEST = 32
NODES_AT_ONCE = 20_000
SUMS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
# A node that other shards have too has a name in ``node`` and its ends listed in ``ends``
# instead of a digest; ``parent`` names the parent if that is such a node.
NODE = ("conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, "
        "saved_tokens bigint, ends_sha256 string, node binary, parent binary, shard int, ends string")


class Parentheses:
    """A trie as balanced parentheses, one pair per node, with the lowest excess of every block.

    The lowest excesses form a binary tree, so the end of a subtree is found by skipping
    whole blocks, then ranges of blocks, that don't fall below the subtree's own level.
    """

    def __init__(self, opens: np.ndarray):
        self.excess = np.cumsum(np.where(opens, 1, -1))
        self.rank = np.cumsum(opens)
        n_blocks = 1 << max(0, (len(opens) - 1) // BLOCK).bit_length()
        padded = np.full(n_blocks * BLOCK, -1)
        padded[:len(opens)] = self.excess
        self.blocks = padded.reshape(n_blocks, BLOCK)
        self.lows = [self.blocks.min(axis=1)]
        while len(self.lows[-1]) > 1:
            self.lows.append(self.lows[-1].reshape(-1, 2).min(axis=1))

    def find_close(self, at: np.ndarray) -> np.ndarray:
        """For each opening parenthesis, the place of the one that closes it."""
        below = self.excess[at] - 1
        block, inside = at // BLOCK, np.arange(BLOCK)
        hit = (self.blocks[block] <= below[:, None]) & (inside > (at % BLOCK)[:, None])
        found = hit.any(axis=1)
        node, level = block.copy(), np.zeros(len(at), int)
        going = ~found
        for k, lows in enumerate(self.lows):  # up, until the range to the right falls low enough
            right = np.minimum(node + 1, len(lows) - 1)
            stop = going & (node % 2 == 0) & (node + 1 < len(lows)) & (lows[right] <= below)
            node[stop], level[stop] = right[stop], k
            going &= ~stop
            node[going] //= 2
        for k in range(len(self.lows) - 1, 0, -1):  # down again, to the first block that does
            here = ~found & (level == k)
            left = node[here] * 2
            node[here] = left + (self.lows[k - 1][left] > below[here])
            level[here] = k - 1
        far = ~found
        hit[far] = self.blocks[node[far]] <= below[far, None]
        return np.where(found, block, node) * BLOCK + hit.argmax(axis=1)


def lowest(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The smallest of ``values[start:end]`` for many ranges that are not empty."""
    table = [values]
    while len(table[-1]) > 1 << (len(table) - 1):
        last, half = table[-1], 1 << (len(table) - 1)
        table.append(np.minimum(last[:-half], last[half:]))
    power = np.frexp(end - start)[1] - 1
    out = np.empty(len(start), values.dtype)
    for k in np.unique(power):
        i = power == k
        out[i] = np.minimum(table[k][start[i]], table[k][end[i] - (1 << k)])
    return out


def shared_turns(a: bytes, b: bytes) -> int:
    """How many turns two paths begin with in common."""
    n = min(len(a), len(b)) // DIGEST
    if a[:n * DIGEST] == b[:n * DIGEST]:
        return n
    return next(i for i in range(n) if a[i * DIGEST:(i + 1) * DIGEST] != b[i * DIGEST:(i + 1) * DIGEST])


def names(path: bytes, depth: int) -> list[bytes]:
    """Names of the nodes of a path from the root down to ``depth``."""
    digest, found = sha256(), [sha256().digest()]
    for i in range(depth):
        digest.update(path[i * DIGEST:(i + 1) * DIGEST])
        found.append(digest.copy().digest())
    return found


def listed(ids: np.ndarray) -> str:
    return ",".join(map(str, ids.tolist()))


def shard_nodes(ids: np.ndarray, paths: list[bytes], words: list[np.ndarray], before: int, after: int) -> dict[str, list]:
    """The nodes of conversations sorted by path and id, with figures that add up over shards.

    Nodes of the first path down to depth ``before`` are also in an earlier shard, and
    those of the last path down to ``after`` in a later one (-1: none).  A shared node's
    own words are taken off once and it counts as a child once, in its first shard.  It
    can be a leaf only in its last shard, as longer paths follow shorter ones.
    """
    shared = np.array([0, *map(shared_turns, paths, paths[1:])])
    length = np.array([len(p) // DIGEST for p in paths])
    new = length - shared
    new[0] += 1  # the root
    # Each path closes what it doesn't share with the one before, then opens its own nodes.
    closing = np.r_[0, length[:-1] - shared[1:]]
    opens = np.repeat(np.r_[np.tile([False, True], len(paths)), False],
                      np.r_[np.stack([closing, new], 1).ravel(), length[-1] + 1])
    tree = Parentheses(opens)
    at = np.flatnonzero(opens)
    close = np.concatenate([tree.find_close(at[i:i + NODES_AT_ONCE]) for i in range(0, len(at), NODES_AT_ONCE)])
    node, end, depth = np.arange(len(at)), tree.rank[close], tree.excess[at] - 1

    known = (node <= length[0]) & (depth <= before)
    open_end = (end == len(at)) & (depth <= after)
    first = np.r_[0, np.cumsum(np.bincount(np.cumsum(new) - 1, minlength=len(at)))]  # the first path ending at a node
    own_words = np.concatenate([[0], *(w[n:] for w, n in zip(words, shared))]).astype(np.int64)
    n_convs = first[end] - first[node]
    saved = np.r_[0, np.cumsum((n_convs - ~known) * own_words)]

    pair = opens & ~np.r_[opens[1:], False]
    pair[at[-1]] &= not open_end[-1]
    leaf_pairs = np.r_[0, np.cumsum(pair)]

    by_depth = np.argsort(depth, kind="stable")
    level = np.split(by_depth, np.cumsum(np.bincount(depth))[:-1])
    parent = np.zeros(len(at), np.int64)
    for above, here in zip(level, level[1:]):
        parent[here] = above[np.searchsorted(above, here) - 1]
    lowest_id = lowest(ids, first[node], first[end])

    name: list[bytes | None] = [None] * len(at)
    for spine, path, down in ((np.flatnonzero(known), paths[0], before), (np.flatnonzero(open_end), paths[-1], after)):
        for i, x in zip(spine.tolist(), names(path, min(down, len(path) // DIGEST))):
            name[i] = x
    above = [None, *(name[i] for i in parent[1:].tolist())]
    ends = [listed(ids[i:j]) for i, j in zip(first.tolist(), first[1:].tolist())]
    return {
        "conv_id": lowest_id, "depth": depth, "n_convs": n_convs, "n_leaves": leaf_pairs[close] - leaf_pairs[at],
        "n_children": np.bincount(parent[1:][~known[1:]], minlength=len(at)), "saved_tokens": saved[end] - saved[node],
        "parent_conv_id": [None, *(None if x else i for x, i in zip(above[1:], lowest_id[parent[1:]].tolist()))],
        "ends_sha256": [None if x else sha256(e.encode()).hexdigest() for x, e in zip(name, ends)],
        "node": name, "parent": above, "ends": [e if x else None for x, e in zip(name, ends)]}


def merge_spines(rows: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Add up the rows of each node, which come in the order of shards, and digest its ends as they pass."""
    now, digest, some = None, None, False

    def done() -> pa.RecordBatch:
        now["ends_sha256"], now["ends"] = digest.hexdigest(), None
        return pa.RecordBatch.from_pylist([now], schema)

    for batch in rows:
        for i in range(len(batch)):
            row = batch.slice(i, 1).to_pylist()[0]
            if now is None or row["node"] != now["node"]:
                if now is not None:
                    yield done()
                now, digest, some = row, sha256(), False
            else:
                now |= {k: now[k] + row[k] for k in SUMS} | {"conv_id": min(now["conv_id"], row["conv_id"])}
            if row["ends"]:
                digest.update(("," * some + row["ends"]).encode())
                some = True
    if now is not None:
        yield done()


def path(turns: Column) -> Column:
    """The digests of all turns in a row, so that a shorter path is a prefix of its continuations."""
    def digest(turn: Column) -> Column:
        role, text = (F.coalesce(turn[c], F.lit("")) for c in ("role", "text"))
        return F.sha2(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text), 256)

    return F.unhex(F.array_join(F.transform(turns, digest), ""))


def word_counts(turns: Column) -> Column:
    return F.transform(turns, lambda t: F.size(F.filter(
        F.split(F.coalesce(t["text"], F.lit("")), r"[\x20\x09-\x0D]+"), lambda w: w != "")))


def conversation_trie(conversations: DataFrame) -> DataFrame:
    """One row per distinct beginning of the conversations in ``conv_id, turns array<struct<role, text>>``.

    A node is a sequence of first turns, from the root without a turn; its members are the
    conversations that begin so.  Per node: ``conv_id``, its smallest member; ``depth``;
    ``parent_conv_id``; ``n_convs`` members; ``n_children``; ``n_leaves`` below it or itself;
    ``saved_tokens``, the words that members need not repeat, over its whole subtree; and
    ``ends_sha256``, a digest of the members that end there, ascending and comma-joined.

    Conversations are sorted by the digests of their turns and cut into shards of even
    size, so copies and common openings spread over many tasks.  Each shard encodes its
    trie as balanced parentheses.  Only nodes on the paths between two shards are merged,
    one row per shard.  A conversation's digests must fit in a task, its texts need not.

    Null turns are none, a null role or text is empty, and rows without an id are left
    out.  Repeated rows are members each.  No conversations give no rows.  Other columns
    are ignored.
    """
    turns = F.coalesce("turns", F.array())
    order = ["path", "conv_id"]
    sorted_ = cut(conversations.where("conv_id is not null")
                  .select(F.col("conv_id").cast("bigint"), path(turns).alias("path"), word_counts(turns).alias("words"))
                  .repartitionByRange(*order).sortWithinPartitions(*order).withColumn("shard", F.spark_partition_id()))

    # Two numbers per shard: how far its first and last paths run into its neighbours.
    common = F.udf(lambda a, b: -1 if a is None or b is None else shared_turns(a, b), "int")
    by_shard = Window.orderBy("shard")
    edges = (sorted_.groupBy("shard").agg(F.min("path").alias("low"), F.max("path").alias("high"))
             .withColumns({"past": F.lag("high").over(by_shard), "next": F.lead("low").over(by_shard)})
             .select("shard", common("past", "low"), common("high", "next")).collect())
    reach = {shard: (before, after) for shard, before, after in edges}
    schema = StructType.fromDDL(NODE)
    arrow = to_arrow_schema(schema)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [b for b in batches if len(b)]
        if parts:
            rows = pa.Table.from_batches(parts)
            shard = rows["shard"][0].as_py()
            lists = [w for c in rows["words"].chunks for w in np.split(c.flatten().to_numpy(), np.cumsum(c.value_lengths())[:-1])]
            found = shard_nodes(rows["conv_id"].to_numpy(), rows["path"].to_pylist(), lists, *reach[shard])
            found["shard"] = np.full(len(found["node"]), shard)
            table = pa.table([pa.array(found[f.name]).cast(f.type) for f in arrow], schema=arrow)
            yield from table.to_batches(max_chunksize=NODES_AT_ONCE)

    nodes = cut(sorted_.mapInArrow(build, schema))
    spines = (nodes.where("node is not null").repartition("node").sortWithinPartitions("node", "shard")
              .mapInArrow(lambda rows: merge_spines(rows, arrow), schema))
    spines = cut(spines)
    whole = nodes.where("node is null").union(spines)
    parents = spines.select(F.col("node").alias("parent"), F.col("conv_id").alias("of_parent"))
    columns = schema.names[:8]
    below = whole.where("parent is not null").join(parents, "parent").withColumn("parent_conv_id", F.col("of_parent"))
    return whole.where("parent is null").select(columns).union(below.select(columns))
