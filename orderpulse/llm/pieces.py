"""Pre-tokenisation for byte-level BPE: cut texts into pieces without regular expressions.

Every code point gets a symbol (letter, number, white space, contraction
start ...) from class arrays and its neighbours.  A symbol is a function from
automaton state to automaton state.  Composing such functions is associative,
so all positions of many texts are solved at once: each block is folded into
one function, the functions are combined by a scan, and a last pass marks where
pieces start.  The result equals the split pattern of the GPT-2 family::

    's|'t|'re|'ve|'m|'ll|'d| ?L+| ?N+| ?[^sLN]+|s+(?!S)|s+
"""

from __future__ import annotations

import functools
import unicodedata

import numpy as np

END_OF_TEXT = 0x110000
_END_BYTES = END_OF_TEXT.to_bytes(4, "little")

# Code points with the Unicode property White_Space.
WHITE_SPACE = [
    *range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
    0x2028, 0x2029, 0x202F, 0x205F, 0x3000,
]

# Classes of single code points.
_OTHER, _LETTER, _NUMBER, _WHITE, _END = range(5)
# Symbols: classes refined by what follows.
END, LETTER, NUMBER, OTHER, SHORT, LONG, SPACES_ON, LAST_SPACE, LAST_WHITE = range(9)
# States: what the piece in progress consists of.
NEW, LETTERS, NUMBERS, OTHERS, SPACES, GLUE, TAIL1, TAIL2 = range(8)

_BLOCK = 64


@functools.cache
def _classes() -> np.ndarray:
    table = np.zeros(END_OF_TEXT + 1, np.uint8)
    kinds = {"L": _LETTER, "N": _NUMBER}
    for code in range(END_OF_TEXT):
        kind = kinds.get(unicodedata.category(chr(code))[0])
        if kind:
            table[code] = kind
    table[WHITE_SPACE] = _WHITE
    table[END_OF_TEXT] = _END
    return table


@functools.cache
def _automaton() -> tuple[np.ndarray, np.ndarray]:
    """Next state and 'a piece starts here', both indexed by ``symbol * 8 + state``."""
    after = np.zeros(9 * 8, np.uint8)
    starts = np.ones(9 * 8, bool)

    def put(symbol: int, state: int, then: int, new: bool) -> None:
        after[symbol * 8 + state] = then
        starts[symbol * 8 + state] = new

    for state in range(8):
        put(END, state, NEW, True)
        put(LETTER, state, LETTERS, state not in (LETTERS, GLUE))
        put(NUMBER, state, NUMBERS, state not in (NUMBERS, GLUE))
        put(OTHER, state, OTHERS, state not in (OTHERS, GLUE))
        for symbol, tail in ((SHORT, TAIL1), (LONG, TAIL2)):
            inside = state in (OTHERS, GLUE)
            put(symbol, state, OTHERS if inside else tail, not inside)
        put(SPACES_ON, state, SPACES, state != SPACES)
        put(LAST_SPACE, state, GLUE, True)
        put(LAST_WHITE, state, NEW, True)
    put(LETTER, TAIL2, TAIL1, False)
    put(LETTER, TAIL1, NEW, False)
    return after, starts


def _symbols(codes: np.ndarray) -> np.ndarray:
    kind = _classes()[codes]
    follows = np.append(kind[1:], np.uint8(_END))
    symbols = np.array([OTHER, LETTER, NUMBER, SPACES_ON, END], np.uint8)[kind]
    last = (kind == _WHITE) & (follows != _WHITE) & (follows != _END)
    symbols[last] = np.where(codes[last] == 0x20, LAST_SPACE, LAST_WHITE)
    quotes = np.flatnonzero(codes == 0x27)
    if len(quotes):
        ahead = np.append(codes, [END_OF_TEXT, END_OF_TEXT])
        one, two = ahead[quotes + 1], ahead[quotes + 2]
        symbols[quotes[np.isin(one, [ord(c) for c in "stmd"])]] = SHORT
        for a, b in ("re", "ve", "ll"):
            symbols[quotes[(one == ord(a)) & (two == ord(b))]] = LONG
    return symbols


def piece_starts(codes: np.ndarray) -> np.ndarray:
    """Positions where a piece starts, for code points with END_OF_TEXT after each text."""
    after, starts = _automaton()
    n = len(codes)
    if not n:
        return np.zeros(0, np.int64)
    rows = -(-n // _BLOCK)
    symbols = np.zeros(rows * _BLOCK, np.uint8)
    symbols[:n] = _symbols(codes)
    columns = np.ascontiguousarray(symbols.reshape(rows, _BLOCK).T) << 3
    # Fold each block into one function: its end state for each of the 8 start states.
    # Most blocks forget their start state within a few symbols, and then one lane is enough.
    lanes = np.repeat(np.arange(8, dtype=np.uint8)[:, None], rows, 1)
    alike = False
    for column in columns:
        if not alike:
            lanes = after[column | lanes]
            alike = bool((lanes == lanes[0]).all())
        else:
            lanes = after[column | lanes[:1]]
    functions = np.broadcast_to(lanes, (8, rows))
    # Inclusive scan under composition: first the earlier function, then the later one.
    step = 1
    while step < rows and not alike:
        combined = functions.copy()
        combined[:, step:] = np.take_along_axis(functions[:, step:], functions[:, :-step], 0)
        functions, step = combined, step * 2
    state = np.append(np.uint8(NEW), functions[NEW, :-1])
    marks = np.empty((_BLOCK, rows), bool)
    for i, column in enumerate(columns):
        at = column | state
        marks[i] = starts[at]
        state = after[at]
    return np.flatnonzero(marks.T.reshape(-1)[:n])


def split_texts(texts: list[str]) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """The distinct pieces of all texts (UTF-8), each piece's index among them, and pieces per text."""
    codes = np.frombuffer(b"".join([t.encode("utf-32-le") + _END_BYTES for t in texts]), np.uint32)
    raw = b"".join([t.encode() + b"\0" for t in texts])
    starts = piece_starts(codes)
    if len(raw) > len(codes):
        width = 1 + (codes >= 0x80).astype(np.int8) + (codes >= 0x800) + (codes >= 0x10000)
        width[codes == END_OF_TEXT] = 1
        cuts = np.append(np.cumsum(width, dtype=np.int64) - width, len(raw))[np.append(starts, len(codes))]
    else:
        cuts = np.append(starts, len(raw))
    ends = codes[starts] == END_OF_TEXT
    counts = np.diff(np.flatnonzero(ends), prepend=-1) - 1
    first, last = cuts[:-1][~ends], cuts[1:][~ends]
    _, one, which = np.unique(_fingerprints(raw, first, last), return_index=True, return_inverse=True)
    return [raw[a:b] for a, b in zip(first[one].tolist(), last[one].tolist())], which, counts


_BASE = 0x9E3779B97F4A7C15 | 1
_LONG_PIECE = 64


@functools.lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse modulo 2**64."""
    return tuple(
        np.multiply.accumulate(np.append(np.uint64(1), np.full(n - 1, base, np.uint64)))
        for base in (_BASE, pow(_BASE, -1, 1 << 64))
    )


def _fingerprints(raw: bytes, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """64-bit polynomial fingerprints of byte ranges, from one running sum over all bytes."""
    power, inverse = _powers(1 << max(20, len(raw).bit_length()))
    terms = (np.frombuffer(raw, np.uint8).astype(np.uint64) + np.uint64(1)) * power[: len(raw)]
    sums = np.append(np.uint64(0), np.cumsum(terms))
    prints = (sums[last] - sums[first]) * inverse[first]
    for i in np.flatnonzero(last - first > _LONG_PIECE).tolist():
        prints[i] = hash(raw[first[i] : last[i]]) & 0xFFFFFFFFFFFFFFFF
    return prints
