"""Character classes and packed letter n-grams shared by the text operators."""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import tiktoken

LETTER, NUMBER, SPACE, OTHER = range(4)

GRAM_BITS = 15

# Letters below DIRECT are numbered by their code point.  The others take two
# numbers, one for the code point's upper bits and one for its lower ten, from
# ranges of their own, so no two letters are alike.
DIRECT = 0x7700
LOWER = DIRECT + (0x110000 >> 10)


@functools.cache
def char_classes() -> np.ndarray:
    """The class of every code point, as the tokenizer library's patterns see it."""
    single = {bytes([i]): i for i in range(256)}
    points = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    classes = np.full(0x110000, OTHER, np.uint8)
    for kind, pattern in ((LETTER, r"\p{L}"), (NUMBER, r"\p{N}"), (SPACE, r"\s")):
        # What the pattern does not match is left out of the encoding.
        matches = tiktoken.Encoding("classes", pat_str=pattern, mergeable_ranks=single, special_tokens={})
        classes[code_points(bytes(matches.encode_ordinary(points)).decode())] = kind
    return classes


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def letter_units(points: np.ndarray) -> np.ndarray:
    """The numbers that stand for letters, given as code points; 0 is a gap."""
    points = points.astype(np.int64)
    wide = points >= DIRECT
    units = np.repeat(np.where(wide, DIRECT + (points >> 10), points), 1 + wide)
    units[(np.cumsum(1 + wide) - 1)[wide]] = LOWER + (points[wide] & 1023)
    return units


def letter_stream(text: str | None) -> np.ndarray:
    """Lower-case letters as small integers, with 0 for each gap between words.

    Starts and ends with a gap.
    """
    points = code_points(f" {(text or '').lower()} ")
    is_letter = char_classes()[points] == LETTER
    keep = is_letter.copy()
    keep[0] = True
    keep[1:] |= is_letter[:-1]
    return letter_units(np.where(is_letter, points, 0)[keep])


def grams(stream: np.ndarray, order: int) -> np.ndarray:
    """Each run of ``order`` neighbours in one integer, the last one lowest."""
    if len(stream) < order:
        return np.zeros(0, np.int64)
    packed = stream[: len(stream) - order + 1].copy()
    for i in range(1, order):
        packed <<= GRAM_BITS
        packed |= stream[i: len(stream) - order + 1 + i]
    return packed


def in_chunks(sizes: list[int], limit: int) -> Iterator[slice]:
    """Slices of neighbouring items whose sizes add up to about ``limit``."""
    start = total = 0
    for i, size in enumerate(sizes):
        total += size
        if total >= limit:
            yield slice(start, i + 1)
            start, total = i + 1, 0
    if start < len(sizes):
        yield slice(start, len(sizes))
