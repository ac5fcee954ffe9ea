"""Recompression: locally consistent parsing of word sequences, so equal substrings get the same interior symbols.

Each round first replaces every maximal run of one symbol with a new symbol. It then partitions the alphabet into
left and right symbols and replaces every adjacent left-right pair with a new symbol. A symbol's ``name`` is a hash
of its content, and one bit of that hash determines its side. Hashes are therefore consistent across all tasks in
the cluster without any coordination.

Near the boundaries of a substring, its parse depends on the surrounding text. Each symbol therefore records its
*context*: the range of words that determined it. A symbol whose context lies inside a window is *interior* to the
window, and is produced identically wherever that window occurs.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import xxhash

from haulmetry.llm.arrays import mix64, run_starts

_WINDOWS_PER_BATCH = 1 << 15
_LENGTH_BITS = 8

# Arbitrary odd multipliers that provide domain separation between the components of a hash.
_RUN = np.uint64(0x9E3779B97F4A7C15)
_PAIR = np.uint64(0xD1342543DE82EF95)
_BEFORE = np.uint64(0xC2B2AE3D27D4EB4F)
_AFTER = np.uint64(0x2545F4914F6CDD1D)


class Symbols(NamedTuple):
    """A parsed sequence. Symbol ``i`` spans the words ``start[i]:stop[i]`` and has the context ``low[i]:high[i]``."""

    name: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    low: np.ndarray
    high: np.ndarray


def hash_words(text: bytes) -> np.ndarray:
    """Hash each word to produce the terminal symbols of the parse."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, text.split()), np.uint64)


def compute_anchors(words: np.ndarray, window: int) -> np.ndarray:
    """Return each sliding window's anchor: a hash of its longest interior symbol and the word on either side.

    Equal windows always get the same anchor. Adjacent windows usually share an anchor.
    """
    starts = range(0, len(words) - window + 1, _WINDOWS_PER_BATCH)
    parts = [
        _compute_batch_anchors(
            words[start : start + _WINDOWS_PER_BATCH + window - 1], window
        )
        for start in starts
    ]
    return np.concatenate([np.empty(0, np.uint64), *parts])


def hash_windows(
    words: np.ndarray, starts: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the high and low halves of a 128-bit hash of the full window at each of ``starts``."""
    high, low = np.zeros((2, len(starts)), np.uint64)
    for offset in range(window):
        word = words[starts + offset]
        high = high * _PAIR + word
        low = (low ^ (low >> 29)) * _RUN + word
    return mix64(high), mix64(low)


def _compute_batch_anchors(words: np.ndarray, window: int) -> np.ndarray:
    padded = np.pad(words, 1)
    by_context = np.zeros((window + 1, len(words)), np.uint64)
    for symbols, is_new in _iter_parse_rounds(padded, window):
        width = symbols.high - symbols.low
        interior = np.flatnonzero(
            is_new
            & (width <= window)
            & (symbols.low > 0)
            & (symbols.high < len(padded))
        )
        hashes, start, stop, low, _ = (column[interior] for column in symbols)
        length = np.minimum(stop - start, (1 << _LENGTH_BITS) - 1).astype(np.uint64)
        anchor_hashes = (
            mix64(hashes + padded[start - 1] * _BEFORE + padded[stop] * _AFTER)
            >> _LENGTH_BITS
        )
        flat_indices = width[interior] * len(words) + low - 1
        np.maximum.at(
            by_context.ravel(),
            flat_indices,
            length << (64 - _LENGTH_BITS) | anchor_hashes,
        )

    # Dynamic programming: a context within a range either equals it or fits in it without its first or last word.
    best = by_context[1]
    for width in range(2, window + 1):
        best = np.maximum(
            np.maximum(best[:-1], best[1:]), by_context[width, : len(best) - 1]
        )

    # A window of only one or two runs has no interior symbol, so fall back to hashing its first and last words.
    return np.maximum(
        best, mix64(words[: len(best)] * _BEFORE + words[window - 1 :]) >> _LENGTH_BITS
    )


def _iter_parse_rounds(
    words: np.ndarray, window: int
) -> Iterator[tuple[Symbols, np.ndarray]]:
    """Yield each successive parse with a mask of its new symbols, until their contexts exceed the window size."""
    start = np.arange(len(words))
    symbols = Symbols(words, start, start + 1, start, start + 1)
    for round_index in range(window.bit_length() + 1):
        symbols, is_new = _compress_runs(symbols, words)
        yield symbols, is_new | (round_index == 0)
        symbols, is_new = _compress_pairs(symbols, round_index)
        yield symbols, is_new


def _compress_runs(symbols: Symbols, words: np.ndarray) -> tuple[Symbols, np.ndarray]:
    first = run_starts(symbols.name)
    last = np.append(first[1:], len(symbols.name)) - 1
    hashes = symbols.name[first]
    start = symbols.start[first]
    stop = symbols.stop[last]
    is_new = last > first
    hashes[is_new] = mix64(
        hashes[is_new] + (last - first)[is_new].astype(np.uint64) * _RUN
    )

    # One differing word establishes a run boundary; otherwise the context must include the whole adjacent symbol.
    low = np.minimum(symbols.low[first], start - 1)
    high = np.maximum(symbols.high[last], stop + 1)
    ambiguous = np.flatnonzero(words.take(start - 1, mode="clip") == words[stop - 1])
    low[ambiguous] = symbols.low.take(first[ambiguous] - 1, mode="clip")
    ambiguous = np.flatnonzero(words.take(stop, mode="clip") == words[start])
    high[ambiguous] = symbols.high.take(last[ambiguous] + 1, mode="clip")
    return Symbols(hashes, start, stop, low, high), is_new


def _compress_pairs(symbols: Symbols, round_index: int) -> tuple[Symbols, np.ndarray]:
    is_left = (symbols.name & np.uint64(1 << round_index)) != 0
    first = np.flatnonzero(np.append(True, is_left[1:] | ~is_left[:-1]))
    last = np.append(first[1:], len(is_left)) - 1
    hashes, is_new = symbols.name[first], last > first
    paired = np.flatnonzero(is_new)
    hashes[paired] = mix64(hashes[paired] * _PAIR + symbols.name[last[paired]])

    # An unpaired symbol depends on the side of the neighbour it could have paired with, so extend its context.
    low = symbols.low.take(first - ~is_left[first], mode="clip")
    high = symbols.high.take(last + is_left[last], mode="clip")
    return Symbols(hashes, symbols.start[first], symbols.stop[last], low, high), is_new
