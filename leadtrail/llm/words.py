"""Vectorised tokenization and word hashing for batches of texts, with no per-word Python loop."""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa

from leadtrail.llm.ragged import lengths_to_offsets, concat_ranges, binary_to_numpy

_SPACE = ord(" ")
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
# The increment and the multipliers of the SplitMix64 generator.
_STEP, _FIRST, _SECOND = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of texts split into words, with ASCII letters lowercased.

    ``data`` holds the texts' bytes with a space after each text and in place of every separator.
    Word ``i`` is ``data[starts[i]:ends[i]]``, and ``offsets`` group the words by text.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, pattern: str) -> TokenizedTexts:
        """Tokenize by a word ``pattern``: a single character class that excludes only ASCII."""
        raw, bounds = binary_to_numpy(texts)
        delimited = np.insert(raw, bounds[1:], _SPACE).tobytes()
        data = np.frombuffer(
            delimited.translate(_build_translation_table(pattern)), np.uint8
        )
        word_bounds = np.flatnonzero(np.diff(data != _SPACE, prepend=False))
        starts = word_bounds[0::2].copy()
        ends = word_bounds[1::2].copy()
        return cls(
            data, starts, ends, np.searchsorted(starts, bounds + np.arange(len(bounds)))
        )

    def joined(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the bytes of all words, each followed by one space, and each word's offset."""
        mask = self.data != _SPACE
        mask[self.ends] = True
        return self.data[mask], lengths_to_offsets(self.ends - self.starts + 1)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_spans(self.data, self.starts, self.ends - self.starts)


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each byte span in ``data``, reading in 8-byte chunks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    chunks = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    hashes = mix64(chunks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])

    long_spans = np.flatnonzero(lengths > 8)
    num_tail_chunks = (lengths[long_spans] - 1) // 8
    span = np.repeat(long_spans, num_tail_chunks)
    offsets = 8 * concat_ranges(1, num_tail_chunks)
    tail = (
        chunks[starts[span] + offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[span] - offsets, 8)]
    )
    np.add.at(hashes, span, combine(offsets, tail))
    return combine(lengths, hashes)


def combine(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each ordered pair of integers."""
    return mix64(first.astype(np.uint64) * _STEP + second.astype(np.uint64))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _FIRST
    values = (values ^ (values >> 27)) * _SECOND
    return values ^ (values >> 31)


def decode_code_points(data: np.ndarray) -> np.ndarray:
    """Decode the UTF-8 bytes in ``data`` to code points."""
    return np.frombuffer(str(data.data, "utf-8").encode("utf-32-le"), "<u4")


def all_unicode_characters() -> pa.Array:
    """Return one string per code point, for building lookup tables. Surrogates map to U+FFFD."""
    points = np.arange(0x110000, dtype="<u4")
    points[0xD800:0xE000] = 0xFFFD
    sizes = 1 + np.searchsorted([0x80, 0x800, 0x10000], points, side="right")
    offsets = lengths_to_offsets(sizes).astype(np.int32)
    data = points.tobytes().decode("utf-32-le")
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data.encode())]
    return pa.Array.from_buffers(pa.string(), len(points), buffers)


@cache
def _build_translation_table(pattern: str) -> bytes:
    lowercased = bytes(range(256)).lower()
    return bytes(
        byte if re.fullmatch(pattern, chr(byte)) else _SPACE for byte in lowercased
    )
