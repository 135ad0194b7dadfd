"""Fingerprints of the words of many texts at once."""

from __future__ import annotations

import numpy as np

from orderpulse.llm.cover import Fingerprints

_WORD_BYTES = np.zeros(256, bool)
_WORD_BYTES[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


def word_prints(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit fingerprint of every word of all UTF-8 texts, and how many words each text has.

    Words are runs of ASCII letters, digits and non-ASCII characters.
    """
    raw = np.frombuffer(b"".join([t + b" " for t in texts]), np.uint8)
    change = np.diff(np.concatenate([[False], _WORD_BYTES[raw]]).view(np.int8))
    starts, ends = np.flatnonzero(change == 1), np.flatnonzero(change == -1)
    upto = np.searchsorted(starts, np.cumsum([len(t) + 1 for t in texts]))
    return Fingerprints(raw).of(starts, ends), np.diff(upto, prepend=0)
