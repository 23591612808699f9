"""Word hashes of many texts at once, as numpy arrays.

Used inside Arrow batches, where a Python loop over words would dominate the cost of a pass
over the corpus. A word is a run of letters and digits, lower-cased; everything else separates.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

SLICE_CHARS = 2_000_000
_BASE = 0x9E3779B97F4A7C15
_WORD = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
_powers: dict[str, np.ndarray] = {}


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse, modulo 2**64."""
    if "up" not in _powers or len(_powers["up"]) < size:
        size = max(size, 1 << 16)
        for key, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            factors = np.full(size, base, np.uint64)
            factors[0] = 1
            _powers[key] = np.multiply.accumulate(factors)
    return _powers["up"], _powers["down"]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of a multiplicative hash)."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return values ^ (values >> np.uint64(33))


def slices(texts: Sequence[str | None], limit: int = SLICE_CHARS) -> Iterator[slice]:
    """Cut a batch into runs of whole texts of about ``limit`` characters, to bound memory."""
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text or "")
        if size >= limit:
            yield slice(start, i + 1)
            start, size = i + 1, 0
    if start < len(texts):
        yield slice(start, len(texts))


@dataclass
class Words:
    """Words of a few texts: where each starts and ends in ``sums``, and the text it is from."""

    sums: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text: np.ndarray
    texts: int

    def hashes(self) -> np.ndarray:
        return self._hash(self.starts, self.ends)

    def prefix_hashes(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of the first ``length`` bytes of the longer words, and those words' texts."""
        long = self.ends - self.starts > length
        return self._hash(self.starts[long], self.starts[long] + length), self.text[long]

    def _hash(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        down = _power_tables(len(self.sums))[1]
        return mix((self.sums[ends] - self.sums[starts]) * down[starts])


def words_of(texts: Sequence[str | None]) -> Words:
    """Find the words of the texts; NULL counts as empty."""
    encoded = [(t or "").lower().encode("utf-8", "surrogatepass") for t in texts]
    data = np.frombuffer(b" ".join([*encoded, b""]), np.uint8)
    up = _power_tables(len(data) + 1)[0]
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[: len(data)], out=sums[1:])
    inside = np.zeros(len(data) + 1, np.int8)
    inside[1:] = _WORD[data]
    change = np.diff(inside)
    starts, ends = np.flatnonzero(change == 1), np.flatnonzero(change == -1)
    bounds = np.cumsum([len(e) + 1 for e in encoded]) if encoded else np.zeros(0, int)
    return Words(sums, starts, ends, np.searchsorted(bounds, starts, "right"), len(encoded))


def shingles_of(texts: Sequence[str | None], size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes of the runs of ``size`` words, with the text each is from, sorted by text.

    A text with fewer words has one shingle, made of all its words; one without words has none.
    """
    words = words_of(texts)
    hashes, text = words.hashes(), words.text
    counts = np.bincount(text, minlength=words.texts)
    width = np.minimum(counts, size)[text]
    first = (np.cumsum(counts) - counts)[text]
    place = np.arange(len(text)) - first
    rolled = np.zeros(len(hashes), np.uint64)
    for k in range(size):
        ahead = np.zeros(len(hashes), np.uint64)
        ahead[: max(0, len(hashes) - k)] = hashes[k:]
        rolled = np.where(k < width, rolled * np.uint64(_BASE) + ahead, rolled)
    whole = place + width <= counts[text]
    rolled, text = mix(rolled[whole]), text[whole]
    order = np.lexsort((rolled, text))
    rolled, text = rolled[order], text[order]
    new = np.ones(len(text), bool)
    new[1:] = (rolled[1:] != rolled[:-1]) | (text[1:] != text[:-1])
    return rolled[new], text[new]
