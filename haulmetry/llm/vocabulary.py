"""A byte-level BPE vocabulary, with pre-tokenization of text into pieces and encoding of pieces as token ids."""

from __future__ import annotations

import base64
import sys
from array import array
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import accumulate, pairwise
from pathlib import Path

import regex
import tiktoken

# Pre-tokenization pattern for the supported rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Maximum number of following characters that can affect where the pattern ends a piece.
LOOKAHEAD = 3

_CACHED_PIECES = 1 << 18
_CACHED_PIECE_CHARS = 64


@dataclass(frozen=True)
class Vocabulary:
    """A mapping from each token to its merge rank, which is also its id.

    ``unassigned`` holds the letters and digits that are newer than tiktoken's Unicode tables. tiktoken treats them
    as punctuation, so text must be split the same way here for the token ids to match.
    """

    ranks: dict[bytes, int]
    unassigned: frozenset[str]

    @classmethod
    def load(cls, path: str | Path) -> Vocabulary:
        """Load a rank file with one Base64-encoded token and its rank per line."""
        lines = (
            line.split()
            for line in Path(path).read_bytes().splitlines()
            if line.strip()
        )
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines},
            _find_unassigned_in_tiktoken(),
        )

    def tokens(self) -> list[bytes | None]:
        """Return the token bytes indexed by id, with ``None`` for unused ids."""
        by_rank = {rank: token for token, rank in self.ranks.items()}
        return [by_rank.get(rank) for rank in range(max(by_rank) + 1)]


class PieceCoder(dict):
    """Splits and encodes text within a single task. The underlying dict is a bounded cache of encoded pieces."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self._unassigned = vocabulary.unassigned
        self._as_punctuation = dict.fromkeys(map(ord, vocabulary.unassigned), "!")
        self._find_pieces = regex.compile(SPLIT_PATTERN).findall
        self._merger = tiktoken.Encoding(
            "piece",
            pat_str="(?s).+",
            mergeable_ranks=vocabulary.ranks,
            special_tokens={},
        )

    def split(self, text: str) -> list[str]:
        """Split text into pieces that concatenate back to the original."""
        if text.isascii() or self._unassigned.isdisjoint(text):
            return self._find_pieces(text, concurrent=False)
        lengths = map(len, self._find_pieces(text.translate(self._as_punctuation)))
        return [
            text[start:stop] for start, stop in pairwise(accumulate(lengths, initial=0))
        ]

    def encode(self, pieces: Iterable[str]) -> bytes:
        """Return the token ids of all pieces as packed 32-bit integers."""
        return b"".join(map(self.__getitem__, pieces))

    def spell(self, packed_ids: bytes) -> str:
        """Decode packed token ids to text. The ids must represent whole pieces."""
        return self._merger.decode(array("i", packed_ids).tolist())

    def __missing__(self, piece: str) -> bytes:
        packed_ids = array("i", self._merger.encode_ordinary(piece)).tobytes()
        if len(self) == _CACHED_PIECES:
            self.clear()
        if len(piece) <= _CACHED_PIECE_CHARS:
            self[piece] = packed_ids
        return packed_ids


def _find_unassigned_in_tiktoken() -> frozenset[str]:
    """Find letters and digits unknown to tiktoken. Its encoder skips unmatched text, so a round trip drops them."""
    pattern = r"[\p{L}\p{N}]+"
    all_chars = (
        array("I", range(sys.maxunicode + 1)).tobytes().decode("utf-32", "ignore")
    )
    alphanumerics = "".join(regex.findall(pattern, all_chars))
    byte_ranks = {bytes([value]): value for value in range(256)}
    probe = tiktoken.Encoding(
        "probe", pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
    )
    return frozenset(alphanumerics).difference(
        probe.decode(probe.encode_ordinary(alphanumerics))
    )
