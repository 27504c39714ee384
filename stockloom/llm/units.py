"""Tokenization of a batch of texts into one flat sequence of units, either bytes or words.

Both classes provide `starts` (the unit offset of each text, followed by the total unit count), `codes()` (an integer
per unit, equal for equal units) and `excerpts(start, end)` (the bytes of the given unit ranges).
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stockloom.llm.arrays import (
    binary_array,
    sliding_uint64,
    mix64,
    raw_bytes,
    to_contiguous_array,
)

SPACE = ord(" ")
WHITE_SPACE = b" \t\n\v\f\r"


class Bytes:
    """The UTF-8 bytes of the texts."""

    def __init__(self, texts: pa.Array):
        self.data, self.starts = raw_bytes(texts)

    def codes(self) -> np.ndarray:
        return self.data

    def excerpts(self, start: np.ndarray, end: np.ndarray) -> pa.Array:
        return _slice_bytes(self.data, start, end)


class Words:
    """The words of the texts, split on separator bytes and stored with one trailing space each."""

    def __init__(self, texts: pa.Array, separators: bytes = WHITE_SPACE):
        data, offsets = raw_bytes(
            pc.binary_join_element_wise(
                to_contiguous_array(texts).cast(pa.binary()), b"", b" "
            )
        )
        data = np.frombuffer(
            data.tobytes().translate(
                bytes.maketrans(separators, b" " * len(separators))
            ),
            np.uint8,
        )
        in_word = data != SPACE
        after_word = np.append(False, in_word[:-1] & ~in_word[1:])[: len(data)]
        self.data = data[in_word | after_word]
        self.bounds = np.append(0, np.flatnonzero(self.data == SPACE) + 1)
        self.starts = np.searchsorted(np.flatnonzero(after_word), offsets)

    def codes(self) -> np.ndarray:
        """Hash each word by its length and its first and last eight bytes."""
        start = self.bounds[:-1]
        length = np.diff(self.bounds) - 1
        excess_bits = (8 * np.maximum(8 - length, 0)).astype(np.uint64)
        windows = sliding_uint64(self.data)
        head = windows[start] << excess_bits
        tail = windows[start + np.maximum(length - 8, 0)] << excess_bits
        return mix64(mix64(head + length.view(np.uint64)) + tail)

    def excerpts(self, start: np.ndarray, end: np.ndarray) -> pa.Array:
        return _slice_bytes(self.data, self.bounds[start], self.bounds[end])

    def spelled(self) -> pa.Array:
        """Return the bytes of each word, for exact comparison."""
        return binary_array(self.data, self.bounds)


def _slice_bytes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.Array:
    content = data.tobytes()
    return pa.array(
        [content[low:high] for low, high in zip(start.tolist(), end.tolist())],
        pa.binary(),
    )
