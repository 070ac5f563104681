"""Vectorized word splitting on the UTF-8 bytes of a batch of texts."""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from issueclock.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    from_binary,
    offsets_to_row_indices,
    concat_ranges,
)

# Character classes that define a word. Both include every non-ASCII character.
NOT_SPACE = r"[^\x20\x09-\x0D]"
ALPHANUMERIC = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"

UTF8_START_BYTE = r"[^\x80-\xBF]"


def byte_table(pattern: str) -> np.ndarray:
    """Build a boolean lookup table of which of the 256 byte values match a character class."""
    matches = re.compile(pattern.encode()).fullmatch
    return np.array([matches(bytes([byte])) is not None for byte in range(256)])


def character_offsets(content: np.ndarray, byte_offsets: np.ndarray) -> np.ndarray:
    """Convert byte offsets into UTF-8 ``content`` to code point offsets."""
    continuations = np.flatnonzero((content & 0xC0) == 0x80)
    return byte_offsets - np.searchsorted(continuations, byte_offsets)


@dataclass(frozen=True)
class Words:
    """The concatenated words of several texts.

    ``ids`` index into ``vocabulary``, and ``bounds`` holds each text's word offsets. ``starts``
    and ``ends`` are byte offsets into the concatenated texts.
    """

    vocabulary: pa.Array
    ids: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, char_class: str, *, lower_ascii: bool = False
    ) -> Words:
        """Split non-null texts into words, the maximal runs of ``char_class``."""
        text_offsets, content = from_binary(texts, np.uint8)
        raw = content.tobytes()
        table = byte_table(char_class)
        in_word = np.frombuffer(raw.translate(table.tobytes()), bool)
        continues_word = np.zeros(len(raw) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[text_offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1

        packed = raw.translate(None, bytes(np.flatnonzero(~table).tolist()))
        packed = np.frombuffer(packed.lower() if lower_ascii else packed, np.uint8)
        encoded = binary_array(
            lengths_to_offsets(ends - starts), packed
        ).dictionary_encode()
        word_offsets = np.searchsorted(starts, text_offsets)
        return cls(
            encoded.dictionary, encoded.indices.to_numpy(), word_offsets, starts, ends
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start index, length and text index of each sliding window of ``width`` words.

        A text with fewer words yields one shorter window, and a text without words yields none.
        """
        lengths = np.minimum(self.counts, width)
        window_counts = np.where(lengths > 0, self.counts - lengths + 1, 0)
        text_indices = offsets_to_row_indices(lengths_to_offsets(window_counts))
        return (
            concat_ranges(self.bounds[:-1], window_counts),
            lengths[text_indices],
            text_indices,
        )
