"""Word-shingle hashes of one text, computed with numpy inside Spark tasks.

Words are runs of characters other than blank and the ASCII control characters
9 to 13, compared with A-Z in lower case. Every hash has 64 bits and depends on
the words alone, so it is the same in every task and every run.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

SHINGLE_WORDS = 5

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_BLANK = np.zeros(256, bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


_BYTE_CODE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_STEP, _BACK = 0xD1342543DE82EF95, pow(0xD1342543DE82EF95, -1, 1 << 64)
#: Bytes of text that are hashed at once; a longer text is hashed alone.
PIECE = 1 << 18
_powers: dict[int, np.ndarray] = {}


def _powers_of(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of an odd number modulo 2**64; kept up to the length of a piece."""
    known = _powers.get(base, np.ones(1, np.uint64))
    while len(known) < n:
        known = np.concatenate([known, known * np.uint64(pow(base, len(known), 1 << 64))])
        if len(known) <= 2 * PIECE:
            _powers[base] = known
    return known[:n]


def _word_hashes(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """First bytes and hashes of the words of an encoded text."""
    codes = np.frombuffer(text.translate(_LOWER), np.uint8)
    blank = np.concatenate([[True], _BLANK[codes], [True]])
    edges = np.flatnonzero(blank[1:] != blank[:-1])
    first, end = edges[::2], edges[1::2]
    sums = np.concatenate([[np.uint64(0)], np.cumsum(_BYTE_CODE[codes] * _powers_of(_STEP, len(codes)))])
    return first, mix((sums[end] - sums[first]) * _powers_of(_BACK, len(codes) + 1)[first] + (end - first).astype(np.uint64))


def shingle_sets(texts: Iterable[str | bytes | None], words: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """Sorted distinct hashes of every text's word shingles.

    A text of fewer words has one shingle, its whole word sequence; a text
    without words has none. Bytes are taken as UTF-8. Short texts are hashed together.
    """
    waiting: list[bytes] = []
    size = 0
    for text in texts:
        encoded = text if isinstance(text, bytes) else (text or "").encode("utf-8", "surrogatepass")
        if waiting and size + len(encoded) > PIECE:
            yield from _sets_of(waiting, words)
            waiting, size = [], 0
        waiting.append(encoded)
        size += len(encoded) + 1
    if waiting:
        yield from _sets_of(waiting, words)


def _sets_of(texts: list[bytes], words: int) -> Iterator[np.ndarray]:
    first, w = _word_hashes(b" ".join(texts))
    ends = np.searchsorted(first, np.cumsum([len(t) + 1 for t in texts]))
    rolled = np.zeros(max(0, len(w) - words + 1), np.uint64)
    for k in range(words if len(rolled) else 0):
        rolled = rolled * np.uint64(_STEP) + w[k : k + len(rolled)]
    rolled = mix(rolled + np.uint64(words))
    start = 0
    for end in ends.tolist():
        n = end - start
        if n >= words:
            yield np.unique(rolled[start : end - words + 1])
        elif n:
            short = np.zeros(1, np.uint64)
            for k in range(start, end):
                short = short * np.uint64(_STEP) + w[k : k + 1]
            yield mix(short + np.uint64(n))
        else:
            yield np.empty(0, np.uint64)
        start = end


def shingle_hashes(text: str | None, words: int = SHINGLE_WORDS) -> np.ndarray:
    """The set of one text."""
    return next(shingle_sets([text], words))
