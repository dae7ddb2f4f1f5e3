"""Vectorized word tokenization and hashing over UTF-8 bytes, without creating a Python object per word."""

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from rowmend.llm.arrays import (
    GOLDEN_RATIO,
    sizes_to_offsets,
    mix64,
    list_parent_indices,
    pack,
    to_list_array,
    unpack,
)

SPANS_TYPE = "array<struct<start: int, end: int>>"
"""Half-open character ranges, as zero-based code point offsets."""

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 48


def byte_class(pattern: bytes) -> bytes:
    """Build a translation table that maps bytes matching ``pattern`` to 1 and all others to 0."""
    return bytes(bool(re.fullmatch(pattern, bytes([value]))) for value in range(256))


NOT_SPACE = byte_class(rb"[^\x20\x09-\x0D]")


class Words:
    """A batch of texts tokenized into maximal runs of ``word_bytes``, indexed across the batch.

    ``data`` holds the concatenated texts, each followed by a space, at the byte offsets in ``text_bounds``.
    ``starts`` and ``ends`` are each word's byte offsets, and ``bounds`` gives each text's range of word indices.
    A null text has no words. ``lower`` lowercases A-Z only.
    """

    def __init__(
        self, texts: pa.Array, word_bytes: bytes = NOT_SPACE, lower: bool = False
    ):
        padded_texts = pc.binary_join_element_wise(
            texts.cast(pa.string()).fill_null(""), "", " "
        )
        data, self.text_bounds = unpack(padded_texts, np.uint8)
        self.data = data.tobytes().lower() if lower else data.tobytes()
        self.is_inside = np.frombuffer(self.data.translate(word_bytes), bool)
        word_boundaries = np.flatnonzero(np.diff(self.is_inside, prepend=False))
        self.starts = word_boundaries[0::2]
        self.ends = word_boundaries[1::2]
        self.bounds = np.searchsorted(self.starts, self.text_bounds)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    def places(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's text index and its position within that text."""
        text_indices = list_parent_indices(self.bounds)
        return text_indices, np.arange(len(self)) - self.bounds[text_indices]

    def numbers(self, positions: pa.ListArray) -> np.ndarray:
        """Convert per-text word positions to batch-wide word indices. A null list is treated as empty."""
        sizes = pc.list_value_length(positions).fill_null(0).to_numpy()
        return np.repeat(self.bounds[:-1], sizes) + positions.flatten().to_numpy()

    def strings(self) -> pa.StringArray:
        return pack(
            np.frombuffer(self.data, np.uint8)[self.is_inside],
            sizes_to_offsets(self.ends - self.starts),
            pa.string(),
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each whole word, vectorized in 8-byte blocks. Long words fall back to xxHash."""
        uint64_view = np.ndarray(
            len(self.data), "<u8", self.data + bytes(8), strides=(1,)
        )
        lengths = self.ends - self.starts
        first_block = uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        hashes = mix64(lengths.view(np.uint64) * GOLDEN_RATIO ^ first_block)
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining_bytes = lengths[pending] - offset
            block = (
                uint64_view[self.starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            )
            hashes[pending] = mix64(hashes[pending] ^ block)
            pending = pending[remaining_bytes > 8]
        for word_idx in pending:
            hashes[word_idx] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[word_idx] : self.ends[word_idx]]
            )
        return hashes

    def runs(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the first and last index of each run of words selected by ``mask``. Runs never cross texts."""
        continues_run = np.zeros(len(self) + 1, bool)
        continues_run[1:-1] = mask[1:] & mask[:-1]
        continues_run[self.bounds] = False
        return np.flatnonzero(mask & ~continues_run[:-1]), np.flatnonzero(
            mask & ~continues_run[1:]
        )

    def spans(self, mask: np.ndarray) -> pa.ListArray:
        """Return each text's runs of words selected by ``mask`` as `SPANS_TYPE` ranges in the original text."""
        first, last = self.runs(mask)
        bounds = np.searchsorted(first, self.bounds)
        byte_offsets = np.stack(
            [
                self.text_bounds[list_parent_indices(bounds)],
                self.starts[first],
                self.ends[last],
            ]
        )
        continuation_offsets = np.flatnonzero(
            np.frombuffer(self.data, np.uint8) >> 6 == 0b10
        )
        text_start, start, end = (
            byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)
        ).astype(np.int32)
        return to_list_array(
            pa.StructArray.from_arrays(
                [start - text_start, end - text_start], ["start", "end"]
            ),
            bounds,
        )
