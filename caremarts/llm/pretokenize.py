r"""Pre-tokenize text into pieces for byte-level BPE, without a regex.

The pieces are identical to the matches of the standard pattern

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Each character is mapped to a symbol based on its class and lookahead, and each symbol defines a
transition function of a small finite-state machine. Function composition is associative, so a
vectorized prefix scan computes the state after every character without a per-character loop.
"""

from functools import cache

import numpy as np

from caremarts.llm.text_arrays import BLANK, LETTER, OTHER, CharacterBuffer

# Symbols in addition to the four character classes: a space or other whitespace directly before
# non-whitespace, and an apostrophe that starts a one- or two-letter contraction.
_LEADING_SPACE, _LAST_BLANK, _SHORT_CONTRACTION, _LONG_CONTRACTION = range(4, 8)
_NUM_SYMBOLS = 8

# Additional states. States 0-3 represent a run of the character class with the same ID.
_AFTER_SPACE, _PIECE_ENDED, _ONE_LETTER_DUE, _TWO_LETTERS_DUE = range(4, 8)
_NUM_STATES = 8


def _transition(state: int, symbol: int) -> tuple[int, bool]:
    """Return the next state and whether the character starts a new piece."""
    if symbol == LETTER and state in (_ONE_LETTER_DUE, _TWO_LETTERS_DUE):
        return _PIECE_ENDED if state == _ONE_LETTER_DUE else _ONE_LETTER_DUE, False
    if symbol in (_SHORT_CONTRACTION, _LONG_CONTRACTION):
        if state in (OTHER, _AFTER_SPACE):
            return OTHER, False
        return (
            _ONE_LETTER_DUE if symbol == _SHORT_CONTRACTION else _TWO_LETTERS_DUE
        ), True
    if symbol in (_LEADING_SPACE, _LAST_BLANK):
        return _AFTER_SPACE if symbol == _LEADING_SPACE else _PIECE_ENDED, True
    return symbol, state not in (symbol, _AFTER_SPACE)


@cache
def _build_transition_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Assign an ID to every transition function that a sequence of symbols can produce.

    Returns three lookup tables: the function ID for each symbol, the ID for each pair of functions
    applied in order, and whether each (state, symbol) pair starts a piece. A constant function has
    the same ID as the state it returns.
    """
    transitions = [
        [_transition(state, symbol) for symbol in range(_NUM_SYMBOLS)]
        for state in range(_NUM_STATES)
    ]
    symbol_funcs = [
        tuple(row[symbol][0] for row in transitions) for symbol in range(_NUM_SYMBOLS)
    ]

    def compose(first: tuple, second: tuple) -> tuple:
        return tuple(second[state] for state in first)

    funcs = list(
        dict.fromkeys(
            [(state,) * _NUM_STATES for state in range(_NUM_STATES)] + symbol_funcs
        )
    )
    for func in funcs:
        candidates = dict.fromkeys(
            compose(func, symbol_func) for symbol_func in symbol_funcs
        )
        funcs += [candidate for candidate in candidates if candidate not in funcs]
    composed = [[funcs.index(compose(a, b)) for b in funcs] for a in funcs]
    return (
        np.array([funcs.index(func) for func in symbol_funcs], np.uint16),
        np.array(composed, np.uint16),
        np.array([[starts_piece for _, starts_piece in row] for row in transitions]),
    )


def _classify_symbols(text: CharacterBuffer) -> np.ndarray:
    """Map character classes to symbols, looking up to two characters ahead within each text."""
    symbols = text.classes.copy()
    is_blank = symbols == BLANK
    is_last_blank = is_blank & np.append(~is_blank[1:], False)
    is_last_blank[text.bounds[1:] - 1] = False
    symbols += is_last_blank * np.uint8(_LAST_BLANK - BLANK)
    symbols -= (is_last_blank & (text.codes == ord(" "))) * np.uint8(
        _LAST_BLANK - _LEADING_SPACE
    )

    quotes = np.flatnonzero(text.codes == ord("'"))
    text_ends = text.bounds[np.searchsorted(text.bounds, quotes, side="right")]
    first, second = (
        np.where(
            quotes + offset < text_ends,
            text.codes.take(quotes + offset, mode="clip"),
            0,
        )
        for offset in (1, 2)
    )
    symbols[quotes[np.isin(first, list(b"stmd"))]] = _SHORT_CONTRACTION
    for first_code, second_code in (b"re", b"ve", b"ll"):
        symbols[quotes[(first == first_code) & (second == second_code)]] = (
            _LONG_CONTRACTION
        )
    return symbols


def find_piece_boundaries(text: CharacterBuffer) -> np.ndarray:
    """Return the start offset of each piece, followed by the end offset of the last piece."""
    if not len(text.codes):
        return np.zeros(1, np.int64)
    symbol_func_ids, composed, starts_piece = _build_transition_tables()
    symbols = _classify_symbols(text)
    text_starts = text.bounds[text.bounds < len(symbols)]
    func_ids = symbol_func_ids.take(symbols)
    func_ids[text_starts] = composed[_PIECE_ENDED, func_ids[text_starts]]
    # Constant functions do not depend on earlier characters, so a few stride doublings suffice.
    stride = 1
    while func_ids.max() >= _NUM_STATES:
        func_ids[stride:] = composed.take(
            func_ids[:-stride] * len(composed) + func_ids[stride:]
        )
        stride *= 2
    prev_states = np.roll(func_ids, 1)
    prev_states[text_starts] = _PIECE_ENDED
    return np.flatnonzero(
        np.append(starts_piece.take(prev_states * _NUM_SYMBOLS + symbols), True)
    )
