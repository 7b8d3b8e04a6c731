r"""Regex-free pre-tokeniser that splits texts into the slices (pre-tokens) within which byte-level BPE merges.

The slices are the matches of ``'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+``.

Each code point is mapped to a symbol: its character class, refined by a two-character lookahead. A small finite
automaton over these symbols detects slice boundaries. It is not run sequentially: each symbol defines a state
transition function, and composition is associative, so a vectorised prefix scan computes all states at once.
"""

from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from wardhouse.llm import arrays
from wardhouse.llm.arrays import BLANK, LETTER, NUMBER, OTHER

# Symbols beyond the four character classes: the last space or other whitespace character before a word, and the
# apostrophe of a contraction.
_LAST_SPACE, _LAST_BLANK, _SHORT_CONTRACTION, _LONG_CONTRACTION = range(4, 8)
_SYMBOLS = range(8)
_STATES = (
    _CLOSED,
    _IN_LETTERS,
    _IN_NUMBERS,
    _IN_OTHERS,
    _IN_BLANKS,
    _AFTER_SPACE,
    _ONE_TO_GO,
    _TWO_TO_GO,
) = range(8)

_RUN_STATES = {
    LETTER: _IN_LETTERS,
    NUMBER: _IN_NUMBERS,
    OTHER: _IN_OTHERS,
    BLANK: _IN_BLANKS,
}
_CONTRACTIONS = {
    _SHORT_CONTRACTION: ("s", "t", "m", "d"),
    _LONG_CONTRACTION: ("re", "ve", "ll"),
}


def _transition(state: int, symbol: int) -> tuple[int, bool]:
    """Return the next state and whether the symbol starts a new slice."""
    if symbol == LETTER and state in (_ONE_TO_GO, _TWO_TO_GO):
        return _CLOSED if state == _ONE_TO_GO else _ONE_TO_GO, False
    if symbol in _RUN_STATES:
        return _RUN_STATES[symbol], state not in (_RUN_STATES[symbol], _AFTER_SPACE)
    if symbol in _CONTRACTIONS:
        if state in (_IN_OTHERS, _AFTER_SPACE):
            return _IN_OTHERS, False
        return _ONE_TO_GO if symbol == _SHORT_CONTRACTION else _TWO_TO_GO, True
    return _AFTER_SPACE if symbol == _LAST_SPACE else _CLOSED, True


class _TransitionMonoid(NamedTuple):
    """Lookup tables for all transition functions obtainable by composing symbols, indexed by function id.

    For ``n < len(_STATES)``, function ``n`` is the constant function that maps every state to state ``n``.
    """

    of_symbol: np.ndarray
    composed: np.ndarray
    starts_slice: np.ndarray


@cache
def _build_transition_monoid() -> _TransitionMonoid:
    def compose(first: tuple[int, ...], second: tuple[int, ...]) -> tuple[int, ...]:
        return tuple(second[state] for state in first)

    transitions = [
        tuple(_transition(state, symbol)[0] for state in _STATES) for symbol in _SYMBOLS
    ]
    functions = list(
        dict.fromkeys([(state,) * len(_STATES) for state in _STATES] + transitions)
    )
    for function in functions:
        functions.extend(
            sorted(
                {
                    compose(function, transition) for transition in transitions
                }.difference(functions)
            )
        )
    function_ids = {function: n for n, function in enumerate(functions)}
    return _TransitionMonoid(
        np.array([function_ids[transition] for transition in transitions], np.uint8),
        np.array(
            [
                [function_ids[compose(first, second)] for second in functions]
                for first in functions
            ],
            np.uint8,
        ),
        np.array(
            [
                [_transition(state, symbol)[1] for symbol in _SYMBOLS]
                for state in _STATES
            ]
        ),
    )


def _lookup_pairs(
    table: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    return table.take(rows * np.uint16(table.shape[1]) + columns)


def _classify_symbols(code_points: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    symbols = arrays.character_classes().take(code_points)
    continues_text = np.ones(len(code_points) + 2, bool)
    continues_text[offsets] = False

    is_blank = symbols == BLANK
    last_blanks = np.flatnonzero(is_blank[:-1] & ~is_blank[1:] & continues_text[1:-2])
    symbols[last_blanks] = np.where(
        code_points[last_blanks] == ord(" "), _LAST_SPACE, _LAST_BLANK
    )

    apostrophes = np.flatnonzero(code_points == ord("'"))
    for symbol, suffixes in _CONTRACTIONS.items():
        for suffix in suffixes:
            matches = apostrophes
            for lookahead, letter in enumerate(suffix, 1):
                matches = matches[
                    continues_text[matches + lookahead]
                    & (
                        code_points.take(matches + lookahead, mode="clip")
                        == ord(letter)
                    )
                ]
            symbols[matches] = symbol
    return symbols


def _scan_states(symbols: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Compute the state after each symbol with a doubling (Hillis-Steele) prefix scan.

    The scan stops once all functions are constant, since earlier symbols can no longer affect them.
    """
    monoid = _build_transition_monoid()
    function_ids = monoid.of_symbol.take(symbols)
    function_ids[text_starts] = monoid.composed[_CLOSED, function_ids[text_starts]]
    stride = 1
    while function_ids.max(initial=0) >= len(_STATES):
        function_ids[stride:] = _lookup_pairs(
            monoid.composed, function_ids[:-stride], function_ids[stride:]
        )
        stride *= 2
    return function_ids


def pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the slices of all texts as UTF-8 bytes, and each text's offsets into that array."""
    code_points, offsets = arrays.code_points(texts)
    symbols = _classify_symbols(code_points, offsets)
    states = _scan_states(symbols, offsets[offsets < len(code_points)])
    is_boundary = np.ones(len(code_points) + 1, bool)
    is_boundary[1:-1] = _lookup_pairs(
        _build_transition_monoid().starts_slice, states[:-1], symbols[1:]
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    content, _ = arrays.to_byte_buffer(texts)
    return arrays.to_binary_array(
        content, arrays.character_offsets(content)[boundaries]
    ), np.searchsorted(boundaries, offsets)
