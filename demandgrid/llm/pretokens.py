"""Pre-tokens of byte-level BPE, found without a regular expression.

The boundaries are those of the pattern

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

A small automaton reads one symbol per character. What a character does is a
function from state to state; the functions of neighbours compose, and
composition is associative, so all states come from a parallel prefix scan.
The few functions that can arise are numbered, and composing two is one table
lookup. The scan ends as soon as every function is constant, after a few steps
whatever the length of the text.
"""

from __future__ import annotations

import functools
import sys
import unicodedata

import numpy as np

# States: inside letters, digits, other signs; after a blank that opens a token; inside white space;
# after a finished token; one or two letters of a contraction still to come.
LETTERS, DIGITS, SIGNS, OPEN, SPACES, DONE, ONE_MORE, TWO_MORE = range(8)
# Symbols: letter, digit, other sign, apostrophe that could begin a contraction of one or two letters,
# blank or other white space right before a token, white space before more of it or the end.
LETTER, DIGIT, SIGN, SHORT, LONG, BLANK, BREAK, SPACE = range(8)

#: White_Space characters, as in \\s.
WHITE = [*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]


def _step(symbol: int, state: int) -> tuple[int, bool]:
    """The next state, and whether a token begins with this character."""
    if symbol == LETTER and state in (ONE_MORE, TWO_MORE):
        return (DONE if state == ONE_MORE else ONE_MORE), False
    if symbol in (SHORT, LONG):
        if state in (SIGNS, OPEN):
            return SIGNS, False
        return (ONE_MORE if symbol == SHORT else TWO_MORE), True
    if symbol in (LETTER, DIGIT, SIGN):
        return symbol, state not in (symbol, OPEN)
    return {BLANK: OPEN, BREAK: DONE, SPACE: SPACES}[symbol], symbol != SPACE or state != SPACES


BEGINS = np.array([[_step(symbol, state)[1] for symbol in range(8)] for state in range(8)])


def _monoid() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Table of compositions; the state that each constant function gives, else -1; constants by state."""
    functions = [tuple(_step(symbol, state)[0] for state in range(8)) for symbol in range(8)]
    functions = list(dict.fromkeys([*functions, *((state,) * 8 for state in range(8))]))
    # The constants for SIGN, BLANK, BREAK and SPACE are symbols' functions too.
    for f in functions:
        for g in functions[:8]:
            if (h := tuple(g[s] for s in f)) not in functions:
                functions.append(h)
    number = {f: i for i, f in enumerate(functions)}
    for f in list(functions):
        for g in functions:
            if (h := tuple(g[s] for s in f)) not in number:
                raise AssertionError("the functions are not closed under composition")
    compose = np.array([[number[tuple(g[s] for s in f)] for g in functions] for f in functions], np.uint8)
    value = np.array([f[0] if len(set(f)) == 1 else -1 for f in functions], np.int8)
    return compose, value, np.array([number[(state,) * 8] for state in range(8)], np.uint8)


COMPOSE, VALUE, CONSTANT = _monoid()


@functools.cache
def _classes() -> np.ndarray:
    """LETTER, DIGIT, SIGN or SPACE for every code point."""
    kinds = bytes({"L": LETTER, "N": DIGIT}.get(unicodedata.category(chr(c))[0], SIGN) for c in range(sys.maxunicode + 1))
    table = np.frombuffer(kinds, np.uint8).copy()
    table[WHITE] = SPACE
    return table


def boundaries(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Where tokens begin in the texts joined end to end, and the texts' offsets there, in characters."""
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    if not offsets[-1]:
        return np.zeros(0, np.int64), offsets
    points = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    symbol = _classes()[points]
    first = np.zeros(len(points) + 3, bool)
    first[offsets] = True
    first = first[: len(points)]

    at = np.flatnonzero(points == ord("'"))
    if len(at):
        end = offsets[np.searchsorted(offsets, at, "right")]
        next_two = [np.where(at + k < end, points[np.minimum(at + k, len(points) - 1)], 0) for k in (1, 2)]
        short = np.isin(next_two[0], [ord(c) for c in "stmd"])
        long = np.zeros(len(at), bool)
        for a, b in ("re", "ve", "ll"):
            long |= (next_two[0] == ord(a)) & (next_two[1] == ord(b))
        symbol[at[short]] = SHORT
        symbol[at[long]] = LONG

    white = symbol == SPACE
    opens = white.copy()
    opens[:-1] &= ~white[1:] & ~first[1:]
    opens[-1] = False
    symbol[opens] = np.where(points[opens] == 32, BLANK, BREAK)

    # Each text begins after a finished token, so its first character acts as a constant.
    scan = symbol.copy()
    scan[first] = CONSTANT[VALUE[COMPOSE[CONSTANT[DONE], symbol[first]]]]
    reach = 1
    while reach < len(scan) and (VALUE[scan] < 0).any():
        scan[reach:] = COMPOSE[scan[:-reach], scan[reach:]]
        reach *= 2
    state = np.full(len(points), DONE, np.int8)
    state[1:] = VALUE[scan[:-1]]
    state[first] = DONE
    return np.flatnonzero(BEGINS[state, symbol]), offsets


def pretokens(texts: list[str]) -> list[list[str]]:
    """The pre-tokens of each text."""
    starts, offsets = boundaries(texts)
    bounds = np.searchsorted(starts, offsets)
    out = []
    for i, text in enumerate(texts):
        cuts = (starts[bounds[i] : bounds[i + 1]] - offsets[i]).tolist()
        out.append([text[a:b] for a, b in zip(cuts, [*cuts[1:], len(text)])])
    return out
