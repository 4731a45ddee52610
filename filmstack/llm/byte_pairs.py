"""Byte-level BPE encoding without a merge loop over whole texts.

Texts fall into pieces by the vocabulary's split pattern.  In each piece an
Aho-Corasick automaton over the tokens (bytes mapped to Latin-1 letters) finds
the longest token that starts at every byte.  The encoder then takes the
longest token that is compatible with the one before it, and steps back where
none fits.  Two adjacent tokens are compatible if merging their joined bytes
gives the same two tokens back.  A token sequence is the exact result of the
merges if and only if all its neighbours are compatible.  Each pair is decided
once and remembered, so the time is linear in the length of the piece.
"""

from __future__ import annotations

import base64
import hashlib
import sys
from array import array
from functools import partial

import ahocorasick
import numpy as np
import regex
from pyspark.sql import DataFrame, SparkSession

from filmstack.llm.common import append_struct, free_name, read_table, worker_table
from filmstack.llm.token_files import tokenizer_file

#: How the vocabulary splits text before merging.
PIECES = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)


class _Uneven(Exception):
    """White space that a split at single spaces would tear apart."""


def _pack(ids: list[int]) -> bytes:
    """Little-endian unsigned 32-bit integers."""
    packed = array("I", ids)
    if sys.byteorder == "big":
        packed.byteswap()
    return packed.tobytes()


class _Fits(dict):
    """Whether two tokens can stand side by side, decided once for each pair.

    While a token grows from its bytes, the part at its edge changes with every
    merge that takes it in.  ``last[t]`` lists the parts at the right edge of
    ``t`` with the rank of the merge that ends each, ``first[t]`` those at the
    left edge.  Two neighbours are incompatible if, at some time, the parts at
    their common edge would merge with each other first."""

    def __init__(self, ranks: dict[bytes, int], most: int):
        self.ranks, self.most, never = ranks, most, len(ranks)
        self.first: dict[int, list[tuple[bytes, int]]] = {}
        self.last: dict[int, list[tuple[bytes, int]]] = {}
        for token, rank in sorted(ranks.items(), key=lambda x: x[1]):
            if len(token) == 1:
                self.first[rank] = self.last[rank] = [(token, never)]
                continue
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut], never), ranks.get(token[cut:], never)
                if left < rank and right < rank and left in self.last and right in self.first and self.decide(left, right, rank):
                    self.first[rank] = [*self.first[left][:-1], (token[:cut], rank), (token, never)]
                    self.last[rank] = [*self.last[right][:-1], (token[cut:], rank), (token, never)]
                    break

    def decide(self, left: int, right: int, below: int | None = None) -> bool:
        """``below``: only merges under this rank take place."""
        ranks, never = self.ranks, len(self.ranks)
        below = never if below is None else below
        lefts, rights = iter(self.last[left]), iter(self.first[right])
        (a, a_ends), (b, b_ends) = next(lefts), next(rights)
        while True:
            rank = ranks.get(a + b, never)
            if rank < below and rank < a_ends and rank <= b_ends:
                return False
            if a_ends == b_ends == never:
                return True
            if a_ends <= b_ends:  # of equal merges the left one comes first
                a, a_ends = next(lefts)
            else:
                b, b_ends = next(rights)

    def __missing__(self, pair: tuple[int, int]) -> bool:
        fit = self.decide(*pair)
        if len(self) < self.most:
            self[pair] = fit
        return fit


class BytePairs(dict):
    """Encoder for one rank file; as a dict, the ids of words that follow a
    single space, kept up to ``most`` entries."""

    def __init__(self, rank_file: str, pattern: str = PIECES, most: int = 300_000):
        with open(rank_file, "rb") as file:
            self.ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
        self.tokens = {i: t for t, i in self.ranks.items()}
        self.find = regex.compile(pattern).findall
        self.most = most
        self.pieces: dict[str, bytes] = {}
        self.fits = _Fits(self.ranks, 2 * most)
        # Tokens that merging never builds occur as whole pieces only.
        self.length = {i: len(self.tokens[i]) for i in self.fits.first}
        self.automaton = ahocorasick.Automaton()
        for i, length in self.length.items():
            self.automaton.add_word(self.tokens[i].decode("latin-1"), (length, i))
        self.automaton.make_automaton()
        self.shorter = {
            i: next((s for n in range(length - 1, 0, -1) if (s := self.ranks.get(self.tokens[i][:n])) in self.length), None)
            for i, length in self.length.items()
        }

    def backtrack(self, data: bytes) -> list[int]:
        """Ids of one piece."""
        if data in self.ranks:
            return [self.ranks[data]]
        size, lengths, fits, shorter = len(data), self.length, self.fits, self.shorter
        longest = [-1] * (size + 1)
        for end, (length, token) in self.automaton.iter(data.decode("latin-1")):
            longest[end - length + 1] = token  # later ends are longer
        dead = bytearray(size + 1)
        found: list[int] = []
        at, token = 0, longest[0]
        while at < size:
            while token is not None:
                end = at + lengths[token]
                if not dead[end] and (not found or fits[found[-1], token]):
                    found.append(token)
                    at, token = end, longest[end]
                    break
                token = shorter[token]
            else:  # nothing fits here: shorten the token before
                dead[at] = 1
                token = found.pop()
                at -= lengths[token]
        return found

    def piece(self, piece: str) -> bytes:
        ids = self.pieces.get(piece)
        if ids is None:
            ids = _pack(self.backtrack(piece.encode()))
            if len(self.pieces) < self.most and len(piece) < 64:
                self.pieces[piece] = ids
        return ids

    def __missing__(self, word: str) -> bytes:
        if not word or word[0].isspace() or word[-1].isspace():
            raise _Uneven
        ids = b"".join(map(self.piece, self.find(" " + word)))
        if len(self) < self.most and len(word) < 64:
            self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit integers.  A piece never spans
        a single space between two words, so most texts are looked up word by
        word."""
        first, *words = text.split(" ")
        try:
            if first and first[-1].isspace() and words:
                raise _Uneven
            return b"".join([*map(self.piece, self.find(first)), *map(self.__getitem__, words)])
        except _Uneven:
            return b"".join(map(self.piece, self.find(text)))

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


byte_pairs = partial(worker_table, BytePairs)


def _round_trip(texts: list[str | None], rank_file: str, keep_ids: bool) -> list[dict]:
    coder, rows = byte_pairs(rank_file), []
    for text in texts:
        ids = coder.encode(text or "")
        rows.append({
            "ids": np.frombuffer(ids, "<i4") if keep_ids else None,
            "n_tokens": len(ids) // 4,
            "ids_sha256": hashlib.sha256(ids).hexdigest(),
            "decoded_sha256": hashlib.sha256(coder.decode(ids)).hexdigest(),
        })
    return rows


def encode_documents(docs: DataFrame, rank_file: str, text: str = "text", keep_ids: bool = True) -> DataFrame:
    """``docs`` with a struct column ``tokens`` (or ``tokens_`` if that name is
    taken): the token ids (null unless ``keep_ids``), their number, the SHA-256
    of the ids as little-endian 32-bit integers and the SHA-256 of the bytes
    decoded from them.  A null text counts as empty and has no tokens.  Every
    row is encoded on its own, repeated rows too."""
    schema = "ids array<int>, n_tokens long, ids_sha256 string, decoded_sha256 string"
    compute = partial(_round_trip, rank_file=rank_file, keep_ids=keep_ids)
    return append_struct(docs, free_name(docs, "tokens"), schema, text, compute)


def document_byte_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Token counts and checksums of all documents after a round trip."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    coded = encode_documents(docs, tokenizer_file("byte_bpe_multi_50k.tiktoken"), keep_ids=False)
    return coded.select("doc_id", "tokens.n_tokens", "tokens.ids_sha256", "tokens.decoded_sha256")
