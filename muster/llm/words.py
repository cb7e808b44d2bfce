"""Vectorized word tokenization and hashing on Arrow buffers, without allocating a Python object per word."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from muster.llm.arrays import lengths_to_offsets, concat_ranges, slice_by_size

# Text is processed in chunks of about this size, so that temporary arrays fit in the CPU cache.
CHUNK_BYTES = 1 << 19

# The multipliers of the SplitMix64 generator.
_GOLDEN, _FIRST, _SECOND = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def build_alphabet(*char_classes: bytes) -> bytes:
    """Build a byte-to-class lookup table. A word is a run of bytes in one regex class. No class may match a space."""
    indexed_classes = list(enumerate(char_classes, 1))
    return bytes(
        next(
            (
                class_id
                for class_id, pattern in indexed_classes
                if re.match(pattern, bytes([byte]))
            ),
            0,
        )
        for byte in range(256)
    )


NON_WHITESPACE = build_alphabet(rb"[^ \t-\r]")
ALPHANUMERIC = build_alphabet(rb"[0-9A-Za-z\x80-\xff]")
ALPHANUMERIC_OR_PUNCTUATION = build_alphabet(rb"[0-9A-Za-z\x80-\xff]", rb"[^ \t\r]")


class Words(NamedTuple):
    """A tokenized batch of texts. Word ``w`` is ``data[starts[w]:ends[w]]``.

    Text ``t`` begins at ``data[origins[t]]`` and contains words ``bounds[t]:bounds[t + 1]``.
    """

    data: np.ndarray
    origins: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def strings(self) -> pa.Array:
        offsets = np.append(np.column_stack((self.starts, self.ends)), len(self.data))
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.data)]
        words_and_gaps = pa.Array.from_buffers(
            pa.large_string(), len(offsets) - 1, buffers
        )
        return words_and_gaps.take(np.arange(0, len(words_and_gaps), 2))

    def hashes(self, prefix_bytes: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first ``prefix_bytes`` bytes. Reads eight bytes at a time."""
        blocks = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        lengths = (self.ends - self.starts).clip(0, prefix_bytes)
        hashes = mix64(
            blocks[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        ) + lengths.view(np.uint64)
        long_word_idx = np.flatnonzero(lengths > 8)
        n_tail_blocks = (lengths[long_word_idx] - 1) >> 3
        word_idx = np.repeat(long_word_idx, n_tail_blocks)
        offsets = concat_ranges(1, n_tail_blocks) << 3
        tail_blocks = (
            blocks[self.starts[word_idx] + offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - offsets, 8)]
        )
        np.add.at(hashes, word_idx, mix64(mix64(tail_blocks) + offsets.view(np.uint64)))
        return mix64(hashes)


def split_words(texts: pa.Array, alphabet: bytes, lower: bool = True) -> Words:
    """Tokenize texts using a table from ``build_alphabet``, lowercasing A-Z by default. Null texts yield no words."""
    encoded = [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]
    offsets = lengths_to_offsets([len(text) + 1 for text in encoded])
    data = b" ".join((b"", *encoded, b" " * 7))
    data = data.lower() if lower else data
    class_ids = np.frombuffer(data.translate(alphabet), np.uint8)
    boundaries = np.flatnonzero(class_ids[1:] != class_ids[:-1]) + 1
    start_idx = np.flatnonzero(class_ids[boundaries] != 0)
    starts = boundaries[start_idx]
    ends = boundaries[start_idx + 1]
    return Words(
        np.frombuffer(data, np.uint8),
        offsets[:-1] + 1,
        starts,
        ends,
        np.searchsorted(starts, offsets),
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every input bit affects every output bit."""
    values = (values ^ (values >> np.uint64(30))) * _FIRST
    values = (values ^ (values >> np.uint64(27))) * _SECOND
    return values ^ (values >> np.uint64(31))


def ngram_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a hash of every n-gram of ``width`` words, indexed by the position of its first word."""
    count = max(len(hashes) - width + 1, 0)
    combined = hashes[:count]
    for offset in range(1, width):
        combined = combined * _GOLDEN + hashes[offset : offset + count]
    return mix64(combined)


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into chunks with about ``size`` bytes in the ``text`` column."""
    for batch in batches:
        for row_slice in slice_by_size(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy(), size
        ):
            yield batch[row_slice]
