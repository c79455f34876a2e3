"""Encode documents into the pieces of a SentencePiece BPE model, and decode them again."""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.blocks import map_texts

MARK = "▁"
KNOWN_WORDS = 300_000
KNOWN_PAIRS = 300_000
# A word with the spaces before it, or a line break: no piece reaches over these borders.
MARKED_WORDS = re.compile(f"\n|{MARK}+[^{MARK}\n]*|[^{MARK}\n]+")


class PieceTable:
    """The vocabulary of one model, with the encodings of words and neighbouring pieces seen so far."""

    def __init__(self, model_file: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        self.bytes = {int(model.id_to_piece(i)[1:-1], 16): i for i in ids if model.is_byte(i)}
        normal = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        self.score = {model.id_to_piece(i): model.get_score(i) for i in normal}
        self.id = {model.id_to_piece(i): i for i in normal}
        if len(self.bytes) < 256 or any(MARK in p.lstrip(MARK) or "\n" in p for p in self.id):
            raise ValueError("only models with byte pieces and without pieces over several words are supported")
        # Endings of pieces, with whether they are pieces themselves.
        self.endings = {p[i:]: p[i:] in self.id for p in self.id for i in range(len(p))}
        self.packed = {p: np.int32(i).tobytes() for p, i in self.id.items()}
        self.text = [b""] * len(ids)
        for p, i in self.id.items():
            self.text[i] = p.replace(MARK, " ").encode()
        for b, i in self.bytes.items():
            self.text[i] = bytes([b])
        self.words: dict[str, bytes] = {}
        self.pairs: dict[tuple[str, str], bool] = {}

    def merge(self, text: str) -> list[str]:
        """Join the best-scored neighbours, the leftmost first, until no two form a piece."""
        parts = list(text)
        while True:
            best, at = None, -1
            for i in range(len(parts) - 1):
                score = self.score.get(parts[i] + parts[i + 1])
                if score is not None and (best is None or score > best):
                    best, at = score, i
            if best is None:
                return parts
            parts[at:at + 2] = [parts[at] + parts[at + 1]]

    def follows(self, left: str, right: str) -> bool:
        """Whether ``right`` may stand after ``left``: their joined text is cut in just these two."""
        pair = left, right
        known = self.pairs.get(pair)
        if known is None:
            if len(self.pairs) > KNOWN_PAIRS:
                self.pairs.clear()
            known = self.pairs[pair] = self.merge(left + right) == [p for p in pair if p]
        return known

    def pack(self, piece: str) -> bytes:
        """The id of a piece, or those of its bytes, as 32-bit integers."""
        return self.packed.get(piece) or np.array([self.bytes[b] for b in piece.encode()], np.int32).tobytes()

    def encode_sorted(self, words: list[str]) -> None:
        """Encode words in alphabetical order, walking their trie depth-first.

        ``last[i]`` is the piece that ends the best cut of a word's first ``i``
        characters.  It depends on these characters only, so the next word in order
        keeps the entries of the prefix that both share.
        """
        before, last = "", [""]
        ending, follows, pack = self.endings.get, self.follows, self.pack
        for word in words:
            shared = 0
            for a, b in zip(before, word):
                if a != b:
                    break
                shared += 1
            del last[shared + 1:]
            for end in range(shared + 1, len(word) + 1):
                start, chosen = end - 1, word[end - 1]
                while start >= 0 and (whole := ending(piece := word[start:end])) is not None:
                    if whole and follows(last[start], piece):
                        chosen = piece
                        break
                    start -= 1
                last.append(chosen)
            pieces, end = [], len(word)
            while end:
                pieces.append(pack(last[end]))
                end -= len(last[end])
            self.words[word] = b"".join(reversed(pieces))
            before = word

    def encode(self, texts: list[str]) -> list[bytes]:
        """Piece ids of each text, as 32-bit integers in bytes."""
        marked = [MARKED_WORDS.findall(MARK + t.replace(" ", MARK)) if t else [] for t in texts]
        if len(self.words) > KNOWN_WORDS:
            self.words.clear()
        self.encode_sorted(sorted(set().union(*marked) - self.words.keys()))
        return [b"".join(map(self.words.__getitem__, words)) for words in marked]

    def decode(self, ids: list[int]) -> str:
        """The text of piece ids, without the space that encoding puts before it."""
        return b"".join(map(self.text.__getitem__, ids)).decode(errors="replace").removeprefix(" ")


@lru_cache(maxsize=2)
def _table(model_file: str) -> PieceTable:
    return PieceTable(model_file)


def encode_pieces(docs: DataFrame, model_file: str) -> DataFrame:
    """Per document: its piece ids, their number, and whether decoding gives the text back.

    A task gathers the distinct words of a block of documents, each marked with the
    spaces before it, sorts them into a trie and encodes them depth-first, so words
    with a common prefix share its forward pass.  Documents are then put together
    from their words.  The ids equal those of the sentencepiece library.

    Pieces of a BPE model are chosen by merge order and not by the largest sum of
    scores.  The forward pass therefore keeps, for every prefix, the one last piece
    that merging leaves there, where a unigram model would keep the best sum.

    Null and empty texts have no pieces.  A literal mark character decodes to a space.
    """
    def work(texts: list[str]) -> dict:
        table = _table(model_file)
        encoded = table.encode(texts)
        n = np.array([len(e) // 4 for e in encoded], np.int64)
        ends = np.r_[0, np.cumsum(n)].astype(np.int32)
        ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(encoded), np.int32)))
        same = [table.decode(np.frombuffer(e, np.int32).tolist()) == t for e, t in zip(encoded, texts)]
        return {"n_pieces": n, "pieces": ids, "round_trip": same}

    return map_texts(docs, "n_pieces bigint, pieces array<int>, round_trip boolean", work)


def decode_pieces(encoded: DataFrame, model_file: str) -> DataFrame:
    """``doc_id`` and the ``text`` of each row's ``pieces``; null pieces give a null text."""
    @F.udf("string", useArrow=True)
    def decode(pieces: list[int] | None) -> str | None:
        return None if pieces is None else _table(model_file).decode(pieces)

    return encoded.select("doc_id", decode("pieces").alias("text"))
