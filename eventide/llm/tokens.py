"""Token counts of documents under a byte-level BPE tokenizer."""

from __future__ import annotations

import json
import os
import re
from collections import Counter
from functools import lru_cache

import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from eventide.llm.blocks import map_texts

# The pre-token pattern of byte-level BPE vocabularies.
PRE_TOKEN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
             r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
KNOWN_PRE_TOKENS = 400_000
ENCODED_AT_ONCE = 10_000


class PieceCounter:
    """Counts pieces once per distinct pre-token and remembers up to ``KNOWN_PRE_TOKENS`` of them."""

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        with open(tokenizer_file, encoding="utf-8") as f:
            spec = json.load(f)
        pre = spec["pre_tokenizer"] or {}
        added = spec.get("added_tokens", [])
        plain = not any(t[k] for t in added for k in ("single_word", "lstrip", "rstrip", "normalized"))
        if pre.get("type") != "ByteLevel" or pre["add_prefix_space"] or spec["normalizer"] or not plain:
            raise ValueError("only byte-level BPE files without a normalizer or prefix space are supported")
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.added = re.compile("(" + "|".join(re.escape(t["content"]) for t in added) + ")") if added else None
        self.pre_tokens = regex.compile(PRE_TOKEN).findall
        self.known: dict[str, int] = {}

    def frequencies(self, text: str) -> Counter:
        """Pre-tokens of one text with their frequencies; added tokens count as pre-tokens."""
        if self.added is None or not self.added.search(text):
            return Counter(self.pre_tokens(text))
        parts = self.added.split(text)
        found = Counter(parts[1::2])
        for part in parts[::2]:
            found.update(self.pre_tokens(part))
        return found

    def count(self, texts: list[str]) -> list[int]:
        frequencies = [self.frequencies(t) for t in texts]
        distinct = set().union(*frequencies)
        if len(self.known) > KNOWN_PRE_TOKENS:
            self.known.clear()
        new = list(distinct - self.known.keys())
        for i in range(0, len(new), ENCODED_AT_ONCE):
            part = new[i:i + ENCODED_AT_ONCE]
            self.known.update(zip(part, map(len, self.tokenizer.encode_batch_fast(part, add_special_tokens=False))))
        pieces = self.known
        return [sum(n * pieces[w] for w, n in f.items()) for f in frequencies]


@lru_cache(maxsize=2)
def _counter(tokenizer_file: str) -> PieceCounter:
    return PieceCounter(tokenizer_file)


def token_counts(docs: DataFrame, tokenizer_file: str, limit: int = 512) -> DataFrame:
    """Per document: UTF-8 bytes, tokens, and whether the tokens exceed ``limit``.

    A task splits a block of documents into pre-tokens, counts the pieces of each
    distinct pre-token once, and sums them over every document's pre-token
    frequencies.  The join of both is local to the block, so nothing is shuffled
    and no token ids are kept.  Counts equal those of the tokenizers library
    without added begin or end tokens; an added token's string counts as one token.

    Null and empty texts have 0 bytes and 0 tokens.  Repeated rows are counted each.
    """
    def work(texts: list[str]) -> dict:
        tokens = _counter(tokenizer_file).count(texts)
        return {"n_bytes": [len(t.encode()) for t in texts], "n_tokens": tokens,
                "over_limit": [n > limit for n in tokens]}

    return map_texts(docs, "n_bytes bigint, n_tokens bigint, over_limit boolean", work)
