r"""Pre-tokenize texts for byte-pair encoding (BPE) without a regex engine.

The resulting pieces (pre-tokens) are the matches of::

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Each code point is assigned a class that encodes all the lookahead the pattern needs. Each class
defines a transition function of an eight-state automaton. Function composition is associative, so a
parallel prefix scan finds the state before every character in O(log n) vectorized steps.
"""

from __future__ import annotations

from enum import IntEnum
from functools import cache

import numpy as np
import pyarrow.compute as pc

from leadtrail.llm.words import decode_code_points, all_unicode_characters


class CharClass(IntEnum):
    """Character class of a code point, using two code points of lookahead."""

    LETTER = 0
    NUMBER = 1
    SIGN = 2
    BLANK = 3  # whitespace followed by whitespace or the end of the text
    LEADING_SPACE = 4  # a space followed by non-whitespace
    LAST_BLANK = 5  # other whitespace followed by non-whitespace
    SHORT_APOSTROPHE = 6  # followed by s, t, m or d
    LONG_APOSTROPHE = 7  # followed by re, ve or ll


class State(IntEnum):
    """Input the current piece accepts. A class that starts a piece enters the state of equal value."""

    LETTERS = 0
    NUMBERS = 1
    SIGNS = 2
    BLANKS = 3
    ANY_RUN = 4
    NOTHING = 5
    ONE_MORE = 6
    TWO_MORE = 7


_SHORT_CONTRACTIONS = ("s", "t", "m", "d")
_LONG_CONTRACTIONS = ("re", "ve", "ll")
# Arrow treats these four control characters as whitespace, but Unicode does not.
_SEPARATOR_CONTROLS = slice(0x1C, 0x20)


def piece_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return piece byte offsets for the UTF-8 texts in ``data``. No piece spans two texts."""
    char_offsets = np.flatnonzero((data & 0xC0) != 0x80)
    if not len(char_offsets):
        return np.zeros(1, np.int64)
    text_starts = np.unique(np.searchsorted(char_offsets, text_offsets))[:-1]
    classes = _classify_code_points(decode_code_points(data), text_starts)
    return np.append(
        char_offsets[_get_automaton().piece_starts(classes, text_starts)], len(data)
    )


def _transition(state: State, char_class: CharClass) -> tuple[State, bool]:
    """Return the next state and whether ``char_class`` starts a new piece."""
    if (state, char_class) == (State.TWO_MORE, CharClass.LETTER):
        return State.ONE_MORE, False
    if (state, char_class) == (State.ONE_MORE, CharClass.LETTER):
        return State.NOTHING, False
    if char_class >= CharClass.SHORT_APOSTROPHE and state in (
        State.SIGNS,
        State.ANY_RUN,
    ):
        return State.SIGNS, False
    continues_piece = char_class <= CharClass.BLANK and state in (
        State(char_class),
        State.ANY_RUN,
    )
    return State(char_class), not continues_piece


class _Automaton:
    """Lookup tables for the transition functions and their compositions, keyed by one-byte ids."""

    def __init__(self) -> None:
        functions = [
            tuple(_transition(state, char_class)[0] for state in State)
            for char_class in CharClass
        ]
        for function in functions:
            for next_function in functions[: len(CharClass)]:
                if (composed := self._then(function, next_function)) not in functions:
                    functions.append(composed)
        function_ids = {
            function: function_id for function_id, function in enumerate(functions)
        }

        self._reset = function_ids[(State.NOTHING,) * len(State)]
        self._outcome = np.array(
            [function[State.NOTHING] for function in functions], np.uint8
        )
        self._starts = np.array(
            [
                _transition(state, char_class)[1]
                for state in State
                for char_class in CharClass
            ]
        )
        self._products = np.zeros(2**16, np.uint8)
        for first, first_id in function_ids.items():
            for second, second_id in function_ids.items():
                self._products[first_id << 8 | second_id] = function_ids[
                    self._then(first, second)
                ]

    def piece_starts(self, classes: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
        """Return a mask of the characters that start a piece, resetting at ``text_starts``."""
        function_ids = classes.copy()
        function_ids[text_starts] = self._compose(
            np.full(len(text_starts), self._reset), classes[text_starts]
        )
        prev_states = np.roll(self._outcome.take(self._scan(function_ids)), 1)
        prev_states[text_starts] = State.NOTHING
        return self._starts.take(prev_states * len(CharClass) + classes)

    def _scan(self, function_ids: np.ndarray) -> np.ndarray:
        """Run an inclusive prefix scan: compose adjacent pairs, recurse, then fill even positions."""
        if len(function_ids) == 1:
            return function_ids
        even, odd = function_ids[0::2], function_ids[1::2]
        pair_prefixes = self._scan(self._compose(even[: len(odd)], odd))
        prefixes = function_ids.copy()
        prefixes[1::2] = pair_prefixes
        prefixes[2::2] = self._compose(pair_prefixes[: len(even) - 1], even[1:])
        return prefixes

    def _compose(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return self._products.take(first.astype(np.uint16) << 8 | second)

    @staticmethod
    def _then(first: tuple[State, ...], second: tuple[State, ...]) -> tuple[State, ...]:
        return tuple(second[state] for state in first)


@cache
def _get_automaton() -> _Automaton:
    return _Automaton()


def _classify_code_points(
    code_points: np.ndarray, text_starts: np.ndarray
) -> np.ndarray:
    classes = _base_char_classes().take(code_points)
    has_next = np.ones(len(code_points), bool)
    has_next[text_starts - 1] = False

    is_whitespace = classes == CharClass.BLANK
    run_ends = np.flatnonzero(is_whitespace & has_next & ~np.roll(is_whitespace, -1))
    classes[run_ends] = np.where(
        code_points[run_ends] == ord(" "), CharClass.LEADING_SPACE, CharClass.LAST_BLANK
    )

    apostrophes = np.flatnonzero(code_points == ord("'"))
    for suffix in (*_SHORT_CONTRACTIONS, *_LONG_CONTRACTIONS):
        matches = apostrophes
        for offset, letter in enumerate(suffix):
            matches = matches[has_next[matches + offset]]
            matches = matches[code_points[matches + offset + 1] == ord(letter)]
        classes[matches] = (
            CharClass.SHORT_APOSTROPHE
            if len(suffix) == 1
            else CharClass.LONG_APOSTROPHE
        )
    return classes


@cache
def _base_char_classes() -> np.ndarray:
    """Classify every code point without lookahead, using Arrow's Unicode tables."""
    characters = all_unicode_characters()
    classes = np.full(len(characters), CharClass.SIGN, np.uint8)
    predicates = {
        CharClass.LETTER: pc.utf8_is_alpha,
        CharClass.NUMBER: pc.utf8_is_numeric,
        CharClass.BLANK: pc.utf8_is_space,
    }
    for char_class, predicate in predicates.items():
        classes[predicate(characters).to_numpy(zero_copy_only=False)] = char_class
    classes[_SEPARATOR_CONTROLS] = CharClass.SIGN
    return classes
