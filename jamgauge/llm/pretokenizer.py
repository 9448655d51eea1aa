r"""Pre-tokenization for byte-level BPE, without a regex engine.

Text is split into pieces (pre-tokens) that BPE encodes independently. They are the matches of

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

The pattern is implemented as a finite-state machine. Each character maps to an input symbol that
also encodes the pattern's lookahead, and each symbol defines a state transition function. Function
composition is associative, so a prefix scan computes all states in a few vectorized steps.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from jamgauge.llm.arrays import to_binary
from jamgauge.llm.texts import TextBlock

# Input symbols. WHITE is whitespace followed by more whitespace or the end of the text; any other
# whitespace becomes LAST_SPACE or LAST_WHITE. An apostrophe that starts a contraction becomes
# QUOTE_1 or QUOTE_2, depending on the number of letters after it.
_LETTER, _NUMBER, _SIGN, _WHITE, _LAST_SPACE, _LAST_WHITE, _QUOTE_1, _QUOTE_2 = range(8)
# States. The first four continue a run of the symbol with the same value.
(
    _IN_LETTERS,
    _IN_NUMBERS,
    _IN_SIGNS,
    _IN_WHITE,
    _AFTER_SPACE,
    _FRESH,
    _OWES_1,
    _OWES_2,
) = range(8)

# The pattern's contraction suffixes, without the apostrophe.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
# Code points with the Unicode White_Space property.
_WHITE_SPACE = (
    *range(0x09, 0x0E),
    *(0x20, 0x85, 0xA0, 0x1680),
    *range(0x2000, 0x200B),
    *(0x2028, 0x2029, 0x202F, 0x205F, 0x3000),
)
_NUM_CODE_POINTS = 0x110000


def _transition(state: int, symbol: int) -> tuple[int, bool]:
    """Return the next state and whether the symbol starts a new piece."""
    if state in (_OWES_1, _OWES_2) and symbol == _LETTER:
        return (_FRESH if state == _OWES_1 else _OWES_1), False
    if symbol in (_QUOTE_1, _QUOTE_2):
        if state in (_IN_SIGNS, _AFTER_SPACE):
            return _IN_SIGNS, False
        return (_OWES_1 if symbol == _QUOTE_1 else _OWES_2), True
    if symbol in (_LAST_SPACE, _LAST_WHITE):
        return (_AFTER_SPACE if symbol == _LAST_SPACE else _FRESH), True
    return symbol, state not in (symbol, _AFTER_SPACE)


def _classify_code_points() -> np.ndarray:
    """Build a lookup table from code point to symbol using Arrow's Unicode tables."""
    code_points = np.r_[0:0xD800, 0xE000:_NUM_CODE_POINTS].astype("<u4")
    data = np.frombuffer(code_points.tobytes().decode("utf-32-le").encode(), np.uint8)
    bounds = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
    characters = to_binary(data, bounds).cast(pa.string())
    classes = np.full(_NUM_CODE_POINTS, _SIGN, np.uint8)
    for symbol, predicate in (
        (_NUMBER, pc.utf8_is_numeric),
        (_LETTER, pc.utf8_is_alpha),
    ):
        classes[code_points[predicate(characters).to_numpy(zero_copy_only=False)]] = (
            symbol
        )
    classes[list(_WHITE_SPACE)] = _WHITE
    return classes


def _decode_code_points(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Decode the 2- to 4-byte UTF-8 sequences starting at `offsets` into code points."""
    lead = data[offsets].astype(np.int32)
    n_trailing = 1 + (lead >= 0xE0) + (lead >= 0xF0)
    points = lead & (0x3F >> n_trailing)
    for k in (1, 2, 3):
        points = np.where(
            n_trailing >= k,
            points << 6 | data.take(offsets + k, mode="clip") & 0x3F,
            points,
        )
    return np.minimum(points, _NUM_CODE_POINTS - 1)


class Pretokenizer:
    """Splits text using lookup tables of code point classes and composed transition functions.

    Functions are identified by index. For a state s, function s is the constant that returns s.
    """

    def __init__(self) -> None:
        self._classes = _classify_code_points()
        transitions = [
            [_transition(state, symbol) for state in range(8)] for symbol in range(8)
        ]
        symbol_functions = [tuple(state for state, _ in row) for row in transitions]
        functions = list(
            dict.fromkeys([(state,) * 8 for state in range(8)] + symbol_functions)
        )
        for inner in functions:
            compositions = {
                tuple(outer[state] for state in inner) for outer in symbol_functions
            }
            functions.extend(sorted(compositions.difference(functions)))
        self._function_of = np.array(
            [functions.index(f) for f in symbol_functions], np.uint8
        )
        self._composed = np.array(
            [
                [functions.index(tuple(g[s] for s in f)) for g in functions]
                for f in functions
            ],
            np.uint8,
        )
        self._opens = np.array(
            [[starts_piece for _, starts_piece in row] for row in transitions]
        )

    def _symbols(
        self, data: np.ndarray, offsets: np.ndarray, is_last: np.ndarray
    ) -> np.ndarray:
        lead = data[offsets]
        symbols = self._classes.take(lead)
        multibyte = np.flatnonzero(lead >= 0x80)
        symbols[multibyte] = self._classes[
            _decode_code_points(data, offsets[multibyte])
        ]

        is_whitespace = symbols == _WHITE
        run_ends = np.flatnonzero(
            is_whitespace[:-1] & ~is_whitespace[1:] & ~is_last[:-1]
        )
        symbols[run_ends] = np.where(
            lead[run_ends] == ord(" "), _LAST_SPACE, _LAST_WHITE
        )

        apostrophes = np.flatnonzero(lead == ord("'"))
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for k, letter in enumerate(suffix):
                matches = matches[~is_last[matches + k]]
                matches = matches[lead[matches + k + 1] == letter]
            symbols[matches] = _QUOTE_1 if len(suffix) == 1 else _QUOTE_2
        return symbols

    def _states_after(self, symbols: np.ndarray, first_chars: np.ndarray) -> np.ndarray:
        """Run a doubling prefix scan until every prefix function is constant, and thus a state."""
        functions = self._function_of.take(symbols)
        functions[first_chars] = self._composed[_FRESH, functions[first_chars]]
        stride, width = 1, np.uint16(len(self._composed))
        while functions.max() >= 8:
            functions[stride:] = self._composed.take(
                functions[:-stride] * width + functions[stride:]
            )
            stride *= 2
        return functions

    def piece_bounds(self, block: TextBlock) -> np.ndarray:
        """Return the starting byte offset of each piece, followed by the block's end offset."""
        data = np.frombuffer(block.data, np.uint8)
        if not len(data):
            return np.zeros(1, np.int64)
        text_starts = block.bounds[block.bounds < len(data)]
        is_lead = data & 0xC0 != 0x80
        is_lead[text_starts] = True
        offsets = np.flatnonzero(is_lead)
        first_chars = np.searchsorted(offsets, text_starts)
        is_last = np.zeros(len(offsets), bool)
        is_last[first_chars - 1] = True

        symbols = self._symbols(data, offsets, is_last)
        prev_states = np.roll(self._states_after(symbols, first_chars), 1)
        prev_states[first_chars] = _FRESH
        return np.append(
            offsets[self._opens.take(symbols * np.uint8(8) + prev_states)], len(data)
        )
