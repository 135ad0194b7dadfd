"""Content-defined cover samples of byte strings.

Every window of ``WINDOW`` bytes holds one chosen sample: the 64-byte string in it
with the smallest fingerprint, the leftmost among equals.  The choice depends on
the window's bytes alone, so two equal windows hold their samples at the same
place: the property for which suffix sorting uses difference covers.  Runs of
neighbouring windows with a common sample make one record.
"""

from __future__ import annotations

import functools
from dataclasses import dataclass

import numpy as np

WINDOW = 200
GRAM = 64
_REACH = WINDOW - GRAM + 1
_PLACE = np.uint64((1 << 28) - 1)
_BASE = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xD6E8FEB86659FD93)


@functools.lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse modulo 2**64."""
    return tuple(
        np.multiply.accumulate(np.append(np.uint64(1), np.full(n, base, np.uint64)))
        for base in (_BASE, pow(_BASE, -1, 1 << 64))
    )


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _MIX
    return x ^ (x >> np.uint64(29))


class Fingerprints:
    """Fingerprints of any byte ranges of one buffer, from running sums."""

    def __init__(self, raw: np.ndarray) -> None:
        power, self.inverse = _powers(1 << max(20, len(raw).bit_length()))
        self.sums = np.zeros(len(raw) + 1, np.uint64)
        np.cumsum((raw.astype(np.uint64) + np.uint64(1)) * power[: len(raw)], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return _mixed((self.sums[ends] - self.sums[starts]) * self.inverse[starts])

    def rolling(self, length: int) -> np.ndarray:
        """Of every range with this length."""
        n = len(self.sums) - length
        return _mixed((self.sums[length:] - self.sums[:-length]) * self.inverse[:n])


def _sliding_least(x: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbours, by running minima over blocks of that width."""
    n = len(x)
    full = np.full(-(-n // width) * width, np.iinfo(x.dtype).max, x.dtype)
    full[:n] = x
    blocks = full.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, 1).reshape(-1)
    behind = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].reshape(-1)
    return np.minimum(behind[: n - width + 1], ahead[width - 1 : n])


@dataclass
class Runs:
    """Runs of windows with a common sample; all arrays have one entry per run."""

    text: np.ndarray  # which text
    start: np.ndarray  # first window's start in its text
    count: np.ndarray  # windows in the run
    sample: np.ndarray  # fingerprint of the sample
    content: np.ndarray  # fingerprint of all bytes that the run's windows cover


def cover_runs(raw: np.ndarray, ends: np.ndarray) -> Runs:
    """The runs of several texts that lie one after another in ``raw``."""
    starts = np.append(0, ends[:-1])
    room = np.maximum(ends - starts - WINDOW + 1, 0)
    if not room.any():
        none = np.zeros(0, np.int64)
        return Runs(none, none, none, none, none)
    prints = Fingerprints(raw)
    grams = prints.rolling(GRAM)
    keys = (grams & ~_PLACE) | np.arange(len(grams), dtype=np.uint64)
    text = np.repeat(np.arange(len(ends)), room)
    windows = np.arange(len(text)) + np.repeat(starts - (np.cumsum(room) - room), room)
    samples = (_sliding_least(keys, _REACH) & _PLACE).astype(np.int64)[windows]
    first = np.flatnonzero(np.append(True, samples[1:] != samples[:-1]))
    count = np.diff(np.append(first, len(samples)))
    at = windows[first]
    return Runs(
        text[first], at - starts[text[first]], count,
        grams[samples[first]].view(np.int64), prints.of(at, at + count - 1 + WINDOW).view(np.int64),
    )
