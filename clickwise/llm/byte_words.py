"""Hashes of the words of a UTF-8 text, computed on its bytes as arrays."""

from __future__ import annotations

import numpy as np

_PRIME = np.uint64(0x100000001B3)
_INVERSE = np.uint64(pow(int(_PRIME), -1, 1 << 64))
_POWERS = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _letters() -> bytes:
    """Each byte in lower case, 0 for ASCII characters that are neither letters nor digits."""
    return bytes(b if b >= 128 else ord(chr(b).lower()) if chr(b).isalnum() else 0 for b in range(256))


_LETTER = _letters()


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_POWERS["up"]) < n:
        size = 1 << (n - 1).bit_length()
        for name, base in (("up", _PRIME), ("down", _INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _POWERS[name] = np.cumprod(steps)
    return _POWERS["up"][:n], _POWERS["down"][:n]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(32))


def word_hashes(text: bytes) -> np.ndarray:
    """One 64-bit hash for each word; words are runs of letters, digits and non-ASCII characters."""
    letters = np.frombuffer(text.translate(_LETTER), np.uint8)
    begins = letters > 0
    begins[1:] &= letters[:-1] == 0
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.zeros(0, np.uint64)
    up, down = _powers(len(letters))
    # What stands between two words is 0, so each sum holds one word.
    return mixed(np.add.reduceat(letters * up, starts) * down[starts])
