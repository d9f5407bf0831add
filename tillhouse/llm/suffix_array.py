"""Find maximal repeats with an enhanced suffix array (Abouelhoda, Kurtz and Ohlebusch, 2004).

Suffixes that share a prefix are adjacent in the array, and these longest common prefix (LCP)
intervals form a tree. A single stack-based scan traverses it bottom-up. Every interval is
right-maximal; it is a maximal repeat if it is also left-diverse, meaning that its suffixes are not
all preceded by the same byte.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np

from tillhouse.llm.pieces import window_hashes

# Sentinel for the preceding byte, used at the start of a text and when preceding bytes differ.
_DIVERSE = -1


def maximal_repeats(
    texts: Sequence[bytes], counts: Sequence[int], min_length: int
) -> Iterator[tuple[bytes, list[tuple[int, int]]]]:
    """Yield each maximal repeat of at least `min_length` bytes with its (text index, offset) pairs.

    `counts` gives the number of occurrences of each text. A duplicated text is inserted only twice,
    which produces the same intervals as inserting every copy.
    """
    suffixes = sorted(
        (texts[text_idx][offset:], text_idx, offset)
        for text_idx, offset in _candidate_suffixes(texts, min_length)
        for _ in range(min(counts[text_idx], 2))
    )
    lcp = [common_prefix_length(a[0], b[0]) for a, b in pairwise(suffixes)]
    left_bytes = [
        texts[text_idx][offset - 1] if offset else _DIVERSE
        for _, text_idx, offset in suffixes
    ]
    for length, start, stop in _left_diverse_intervals(lcp, left_bytes, min_length):
        yield suffixes[start][0][:length], list(
            {entry[1:] for entry in suffixes[start:stop]}
        )


def _left_diverse_intervals(
    lcp: list[int], left_bytes: list[int], min_length: int
) -> Iterator[tuple[int, int, int]]:
    """Yield (length, start, stop) for each left-diverse interval with an LCP >= `min_length`."""
    stack = [(0, 0, _DIVERSE)]
    for index, (left_byte, next_lcp) in enumerate(zip(left_bytes, [*lcp, 0])):
        start = index
        while stack[-1][0] > next_lcp:
            length, start, interval_left_byte = stack.pop()
            left_byte = left_byte if left_byte == interval_left_byte else _DIVERSE
            if left_byte == _DIVERSE and length >= min_length:
                yield length, start, index + 1
        if stack[-1][0] == next_lcp:
            _, start, interval_left_byte = stack.pop()
            left_byte = left_byte if left_byte == interval_left_byte else _DIVERSE
        stack.append((next_lcp, start, left_byte))


def _candidate_suffixes(
    texts: Sequence[bytes], min_length: int
) -> Iterator[tuple[int, int]]:
    """Return the (text index, offset) of each suffix that could start a maximal repeat.

    Every text must be at least `min_length` bytes long. If all occurrences of a window follow the
    same byte, none of their intervals is left-diverse, so they are pruned. Windows are grouped by
    hash; a collision can only retain extra suffixes.
    """
    data = b"".join(texts)
    lengths = np.array([len(text) for text in texts])
    window_counts = lengths - min_length + 1
    text_indices = np.repeat(np.arange(len(texts)), window_counts)
    offsets = (
        np.arange(len(text_indices))
        - (np.cumsum(window_counts) - window_counts)[text_indices]
    )
    positions = offsets + (np.cumsum(lengths) - lengths)[text_indices]
    left_bytes = np.frombuffer(data, np.uint8)[positions - 1].astype(np.int16)
    left_bytes[offsets == 0] = _DIVERSE

    hashes = window_hashes(data, min_length)[positions]
    order = np.argsort(hashes)
    group_starts = np.flatnonzero(np.append(True, np.diff(hashes[order]) != 0))
    min_left, max_left = (
        ufunc.reduceat(left_bytes[order], group_starts)
        for ufunc in (np.minimum, np.maximum)
    )
    is_diverse = (min_left != max_left) | (min_left == _DIVERSE)
    candidates = order[np.repeat(is_diverse, np.diff(group_starts, append=len(order)))]
    return zip(text_indices[candidates].tolist(), offsets[candidates].tolist())


def common_prefix_length(a: bytes, b: bytes) -> int:
    """Return the length of the longest common prefix of two byte strings."""
    length = min(len(a), len(b))
    diff_bits = int.from_bytes(a[:length], "big") ^ int.from_bytes(b[:length], "big")
    return length - (diff_bits.bit_length() + 7) // 8
