"""Build the token graph that the PII tagger labels.

A token is a run of letters and digits, optionally joined by single connectors such as ``.`` and
``@``. Tokens containing an uppercase letter, a digit or an ``@`` become nodes, as do all tokens that
match one of them in the same document. All other tokens are treated as non-PII: they contribute
context features to their neighbours and break the linear chain.

Two tokens match if they are equal ignoring case and connectors. Each mention has a skip edge to the
next matching mention in its document, unless the two are adjacent. The number of edges is therefore
linear in the number of mentions rather than quadratic.
"""

from __future__ import annotations

from dataclasses import dataclass
from enum import IntEnum
from functools import cache, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from leadtrail.llm.ragged import lengths_to_offsets, binary_to_numpy
from leadtrail.llm.skip_chain import NO_NODE, Graph
from leadtrail.llm.words import (
    decode_code_points,
    combine,
    all_unicode_characters,
    hash_spans,
)

NUM_FEATURES = 2**19
CHAIN, SKIP = range(2)

# Pad each text with two non-PII tokens per side so context features never cross text boundaries.
_BEFORE, _AFTER = "x x\n", "\nx x\n"
# Separators allowed between two tokens of the same name or number.
_GAPS = (" ", "'", "’", "/", ":", " (", ") ", ")")


class _CharClass(IntEnum):
    OTHER = 0
    DOT = 1
    DASH = 2
    AT = 3
    DIGIT = 4
    CAPITAL = 5
    SMALL = 6


@dataclass(frozen=True)
class Mentions:
    """Candidate PII mentions in a batch of texts: their text indices, offsets and graph."""

    texts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    graph: Graph

    @classmethod
    def of(cls, texts: pa.Array) -> Mentions:
        """Extract the nodes, features and edges from ``texts``."""
        padded = pc.binary_join_element_wise(_BEFORE, texts, _AFTER, "")
        text_offsets = lengths_to_offsets(pc.utf8_length(padded).to_numpy())
        tokens = _Tokens(decode_code_points(binary_to_numpy(padded)[0]), text_offsets)
        starts = tokens.starts[tokens.open]
        ends = tokens.ends[tokens.open]
        text_ids = np.searchsorted(text_offsets, starts, side="right") - 1
        skip_edges = _next_occurrence_indices(
            combine(text_ids, tokens.keys[tokens.open])
        )
        skip_edges[tokens.open[skip_edges] == tokens.open + 1] = NO_NODE
        edges = np.stack([tokens.chain(), skip_edges])
        text_starts = text_offsets[text_ids] + len(_BEFORE)
        return cls(
            text_ids,
            starts - text_starts,
            ends - text_starts,
            Graph(tokens.features(), edges),
        )


class _Tokens:
    """All tokens in a batch of padded texts. ``open`` holds the indices of the PII candidates."""

    def __init__(self, code_points: np.ndarray, text_offsets: np.ndarray) -> None:
        class_table, casefold_table = _build_char_tables()
        classes = class_table.take(code_points)
        is_alnum = classes >= _CharClass.DIGIT
        is_connector = (
            (classes > _CharClass.OTHER)
            & ~is_alnum
            & np.roll(is_alnum, 1)
            & np.roll(is_alnum, -1)
        )
        in_token = is_alnum | is_connector
        boundaries = np.flatnonzero(np.diff(in_token, prepend=False))
        self.points = code_points
        self.starts = boundaries[0::2].copy()
        self.ends = boundaries[1::2].copy()

        special_chars = np.flatnonzero(in_token & (classes != _CharClass.SMALL))
        special_tokens, rows = np.unique(
            np.searchsorted(self.starts, special_chars, side="right") - 1,
            return_inverse=True,
        )
        counts = np.bincount(
            rows * len(_CharClass) + classes[special_chars],
            minlength=len(special_tokens) * len(_CharClass),
        )
        counts = counts.reshape(-1, len(_CharClass)).T
        lengths = self.ends - self.starts
        lengths[special_tokens] -= counts[: _CharClass.DIGIT].sum(axis=0)
        self.keys = hash_spans(
            casefold_table.take(code_points[is_alnum]),
            lengths_to_offsets(lengths)[:-1],
            lengths,
        )

        self._notable = np.zeros(len(lengths), bool)
        self._notable[special_tokens] = counts[_CharClass.AT :].any(axis=0)
        text_token_keys = pa.array(
            combine(np.searchsorted(text_offsets, self.starts, side="right"), self.keys)
        )
        is_candidate = pc.is_in(
            text_token_keys, text_token_keys.filter(self._notable)
        ).to_numpy(zero_copy_only=False)
        self.open = np.flatnonzero(is_candidate)
        candidate_mask = is_candidate[special_tokens]
        self._counts = np.zeros((len(_CharClass), len(self.open)), np.int64)
        self._counts[:, np.searchsorted(self.open, special_tokens[candidate_mask])] = (
            counts[:, candidate_mask]
        )
        self._sizes = lengths[self.open]
        self._starts_capital = classes[self.starts[self.open]] == _CharClass.CAPITAL

    def features(self) -> np.ndarray:
        """Return the hashed features of the candidate tokens, one row per feature template."""
        indices, counts = self.open, self._counts
        n_digits = counts[_CharClass.DIGIT]
        n_capitals = counts[_CharClass.CAPITAL]
        flags = [
            self._starts_capital,
            n_capitals > 1,
            self._sizes > n_digits + n_capitals,
            n_digits > 0,
            counts[_CharClass.AT] > 0,
        ]
        shapes, fine_shapes = np.zeros((2, len(self.starts)), np.int64)
        shapes[indices] = shape = np.ravel_multi_index(flags, (2,) * len(flags))
        components = [shape, n_digits, counts[_CharClass.DOT], counts[_CharClass.DASH]]
        fine_shapes[indices] = fine_shape = np.ravel_multi_index(
            components, (32, 22, 5, 5), mode="clip"
        )
        # A lowercase token contributes the same context features whether or not it is a node.
        shapes[~self._notable] = fine_shapes[~self._notable] = 0

        prev_char = self.points[self.starts[indices] - 1]
        next_char = self.points[self.ends[indices]]
        char_after_prev_word = self.points[self.ends[indices - 1]]
        word = self.keys[indices]
        prev_word = self.keys[indices - 1]
        next_word = self.keys[indices + 1]
        templates = [
            (fine_shape,),
            (shape, word == prev_word, word == next_word),
            (shape, word),
            (shape, prev_word),
            (shape, next_word),
            (shape, prev_word, self.keys[indices - 2]),
            (shape, char_after_prev_word, prev_char),
            (shape, next_char),
            (fine_shape, fine_shapes[indices - 1]),
            (fine_shape, fine_shapes[indices + 1]),
            (shape, shapes[indices + 1], self.keys[indices + 2]),
        ]
        hashes = [
            reduce(combine, template, np.full(len(indices), template_id)) % NUM_FEATURES
            for template_id, template in enumerate(templates)
        ]
        return np.array(hashes, np.int64)

    def chain(self) -> np.ndarray:
        """Link each candidate to the next if only an allowed separator lies between them.

        Lowercase tokens link only to each other, so a name does not extend into the next word.
        """
        same_kind = ~np.diff(self._notable[self.open])
        ends = self.ends[self.open[:-1]]
        next_starts = self.starts[self.open[1:]]
        successors = np.full(len(self.open), NO_NODE)
        for separator in _GAPS:
            matches = np.flatnonzero(same_kind & (next_starts - ends == len(separator)))
            for offset, character in enumerate(separator):
                matches = matches[self.points[ends[matches] + offset] == ord(character)]
            successors[matches] = matches + 1
        return successors


def _next_occurrence_indices(keys: np.ndarray) -> np.ndarray:
    order = np.argsort(keys, kind="stable")
    same_key = keys[order[:-1]] == keys[order[1:]]
    successors = np.full(len(keys), NO_NODE)
    successors[order[:-1][same_key]] = order[1:][same_key]
    return successors


@cache
def _build_char_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build lookup tables from code point to character class and to a case-folded byte."""
    characters = all_unicode_characters()
    classes = np.zeros(len(characters), np.uint8)
    predicates = {
        _CharClass.SMALL: pc.utf8_is_alpha,
        _CharClass.CAPITAL: pc.utf8_is_upper,
        _CharClass.DIGIT: pc.utf8_is_decimal,
    }
    for char_class, predicate in predicates.items():
        classes[predicate(characters).to_numpy(zero_copy_only=False)] = char_class
    for connectors, char_class in (
        (".", _CharClass.DOT),
        ("-_+%", _CharClass.DASH),
        ("@", _CharClass.AT),
    ):
        classes[list(map(ord, connectors))] = char_class
    lowercase = decode_code_points(binary_to_numpy(pc.utf8_lower(characters))[0])
    return classes, np.where(lowercase < 128, lowercase, 128 + lowercase % 127).astype(
        np.uint8
    )
