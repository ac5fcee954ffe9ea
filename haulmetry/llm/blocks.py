"""Find all blocks of lines shared by two documents, including moved and repeated blocks.

Every line in a block of at least ``min_chars`` characters is covered by one of its *shortest blocks*: the minimal
spans that start or end at a given line and contain at least that many characters. A document has at most two
shortest blocks per line.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from itertools import accumulate

from haulmetry.llm.patience import Aligner

Span = tuple[int, int]

# Blocks are keyed by a polynomial rolling hash of their line digests, so hashing any block takes constant time.
_PRIME = (1 << 127) - 1
_RADIX = 0x1E3779B97F4A7C15F39CC0605CEDC835


def index_shortest_blocks(
    digests: Sequence[bytes], line_lengths: Sequence[int], min_chars: int
) -> dict[bytes, list[Span]]:
    """Map the content hash of each shortest block in a document to the ``(start, stop)`` spans where it occurs."""
    line_offsets = [0, *accumulate(line_lengths)]
    prefix_hashes = [0]
    spans = set()
    for i, digest in enumerate(digests):
        prefix_hashes.append(
            (prefix_hashes[i] * _RADIX + int.from_bytes(digest, "big")) % _PRIME
        )
        if line_lengths[i] >= min_chars:
            spans.add((i, i + 1))
            continue
        if (stop := bisect_left(line_offsets, line_offsets[i] + min_chars)) < len(
            line_offsets
        ):
            spans.add((i, stop))
        if (
            start := bisect_right(line_offsets, line_offsets[i + 1] - min_chars) - 1
        ) >= 0:
            spans.add((start, i + 1))

    powers, spans_by_hash = [1], {}
    for start, stop in spans:
        while len(powers) <= stop - start:
            powers.append(powers[-1] * _RADIX % _PRIME)
        block_hash = (
            prefix_hashes[stop] - prefix_hashes[start] * powers[stop - start]
        ) % _PRIME
        spans_by_hash.setdefault(block_hash.to_bytes(16, "big"), []).append(
            (start, stop)
        )
    return spans_by_hash


class BlockFinder:
    """Compares documents against one base document. Each comparison scales with the other document's length."""

    def __init__(
        self, digests: Sequence[bytes], line_lengths: Sequence[int], min_chars: int
    ):
        self._digests = digests
        self._chars = line_lengths
        self._min_chars = min_chars
        self._aligner = Aligner(digests)
        self._shortest: dict[bytes, list[Span]] | None = None

    def shared(
        self, digests: Sequence[bytes], line_lengths: Sequence[int], in_base: bool
    ) -> Iterator[Span]:
        """Yield spans covering all shared blocks, in the base if ``in_base`` and otherwise in the other document.

        Patience diff aligns the blocks that appear in the same order. The remaining lines are matched by their shortest
        blocks, which finds moved and repeated blocks. Duplicates within the base are reported only on the first match.
        """
        aligned_lines: set[int] = set()
        for start, base_start, length in self._aligner.common_blocks(digests):
            if sum(line_lengths[start : start + length]) >= self._min_chars:
                span_start = base_start if in_base else start
                aligned_lines.update(range(span_start, span_start + length))
                yield span_start, span_start + length
        if len(aligned_lines) == len(self._digests if in_base else digests):
            return

        if self._shortest is None:
            self._shortest = index_shortest_blocks(
                self._digests, self._chars, self._min_chars
            )
        matched_spans: list[Span] = []
        for block_hash, spans in index_shortest_blocks(
            digests, line_lengths, self._min_chars
        ).items():
            if base_spans := self._shortest.get(block_hash):
                matched_spans += base_spans if in_base else spans
                if in_base:
                    del base_spans[1:]
        yield from (
            span
            for span in _merge_spans(matched_spans)
            if not aligned_lines.issuperset(range(*span))
        )


def _merge_spans(spans: list[Span]) -> list[Span]:
    merged: list[Span] = []
    for start, stop in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(stop, merged[-1][1])
        else:
            merged.append((start, stop))
    return merged
