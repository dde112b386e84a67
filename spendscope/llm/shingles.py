"""Word shingles of whole texts as sorted 64-bit hashes, and exact Jaccard similarity on them.

Words are runs of characters other than space and U+0009 to U+000D, with A-Z lower-cased and
every other character kept.  ``bytes.split`` and ``bytes.lower`` follow exactly these rules on
UTF-8, so no pattern matching is needed.
"""

from __future__ import annotations

import numpy as np
from xxhash import xxh64_intdigest

WIDTH = 5


def words(text: str | None) -> list[bytes]:
    """The words of a text, lower-cased, as UTF-8; none for null."""
    return text.encode().lower().split() if text else []


def mix(x: np.ndarray) -> np.ndarray:
    """A fixed bijection on 64-bit integers that spreads neighbouring values."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


#: Unrelated odd multipliers, one for each word of a shingle, so that the order of words counts.
_FACTORS = mix(np.arange(1, 65, dtype=np.uint64)) | np.uint64(1)


def shingles(text: str | None, width: int = WIDTH) -> np.ndarray:
    """Sorted hashes of the distinct ``width``-word shingles.

    A text with fewer words has its whole sequence as its only shingle; one without words,
    and null, has none.
    """
    found = words(text)
    hashes = np.fromiter(map(xxh64_intdigest, found), np.uint64, len(found))
    if not len(hashes):
        return hashes
    span = min(width, len(hashes))
    count = len(hashes) - span + 1
    total = np.full(count, span, np.uint64)
    for i in range(span):
        total += hashes[i:i + count] * _FACTORS[i]
    return np.unique(mix(total))


def overlap(a: np.ndarray, b: np.ndarray) -> int:
    """Size of the intersection of two sorted arrays without repeats."""
    if len(a) > len(b):
        a, b = b, a
    if not len(a):
        return 0
    at = np.searchsorted(b, a)
    at[at == len(b)] = 0
    return int(np.count_nonzero(b[at] == a))
