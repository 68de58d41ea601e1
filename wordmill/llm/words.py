"""Hashes of all words of a text at once, with numpy.

Words are what white space (space, tab, LF, VT, FF, CR) separates; A-Z count as a-z. A
hash is the polynomial of the word's bytes modulo 2**64, taken from running sums over the
whole text, so its cost doesn't depend on the number of words. Hashes are the same in
every process.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

BLOCK = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def _byte_values() -> np.ndarray:
    values = mixed(np.arange(1, 257, dtype=np.uint64))
    values[65:91] = values[97:123]
    return values


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_VALUES = _byte_values()
_powers: dict[str, np.ndarray] = {}


def _power(name: str, base: int, n: int) -> np.ndarray:
    """base**0 to base**(n-1) modulo 2**64."""
    if name not in _powers or len(_powers[name]) < n:
        size = 1 << max(12, n.bit_length())
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        _powers[name] = np.cumprod(steps, dtype=np.uint64)
    return _powers[name][:n]


def _blocks(data: bytes) -> Iterator[bytes]:
    """The bytes in blocks of about BLOCK, cut at white space so that no word is split."""
    start = 0
    while len(data) - start > BLOCK:
        end = max(data.rfind(b, start, start + BLOCK) for b in (b" ", b"\n", b"\t", b"\r"))
        if end <= start:
            end = min((x for b in (b" ", b"\n", b"\t", b"\r") if (x := data.find(b, start + BLOCK)) >= 0),
                      default=len(data))
        yield data[start:end]
        start = end
    yield data[start:]


def word_hashes(text: str, prefixes: tuple[int, ...] = ()) -> np.ndarray:
    """Hash of every word in order, then of the first so many bytes of every word.

    A prefix has another hash than a word of the same bytes.
    """
    found = [_block_hashes(block, prefixes) for block in _blocks(text.encode())]
    return found[0].ravel() if len(found) == 1 else np.concatenate(found, axis=1).ravel()


def _block_hashes(data: bytes, prefixes: tuple[int, ...]) -> np.ndarray:
    codes = np.frombuffer(data, np.uint8)
    inside = np.zeros(len(codes) + 2, bool)
    inside[1:-1] = ~_SPACE[codes]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(_VALUES[codes] * _power("up", _BASE, len(codes)), out=sums[1:])
    down = _power("down", _INVERSE, len(codes) + 1)[starts]
    out = np.empty((1 + len(prefixes), len(starts)), np.uint64)
    out[0] = (sums[ends] - sums[starts]) * down
    for row, size in enumerate(prefixes, 1):
        out[row] = (sums[np.minimum(ends, starts + size)] - sums[starts]) * down + np.uint64(size)
    return mixed(out)
