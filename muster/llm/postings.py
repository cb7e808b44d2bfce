"""A segment of a positional inverted index, with phrase search by posting list intersection.

Word positions are numbered consecutively across a segment's documents. Positions and term ids fit in 32 bits, so each
posting is packed into one integer, ``term << 32 | position``, and all posting lists share one sorted array.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from muster.llm.arrays import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    slice_by_size,
    count_values,
)

# Approximate number of candidate positions per batch.
CANDIDATES = 1 << 20

_POSITION_MASK = 0xFFFFFFFF
_SENTINEL_POSITION = 1 << 31


class Spans(NamedTuple):
    """Half-open position intervals, each belonging to a phrase or an item."""

    owner: np.ndarray
    start: np.ndarray
    end: np.ndarray

    def merged(self) -> Spans:
        """Merge the overlapping spans of each owner."""
        starts = np.sort(self.owner << 32 | self.start)
        ends = np.sort(self.owner << 32 | self.end)
        boundaries = np.flatnonzero(starts[1:] >= ends[:-1])
        starts = np.concatenate((starts[:1], starts[boundaries + 1]))
        ends = np.concatenate((ends[boundaries], ends[-1:]))
        return Spans(starts >> 32, starts & _POSITION_MASK, ends & _POSITION_MASK)


def build_postings(words: pa.Array) -> tuple[pa.Array, pa.ListArray]:
    """Return the distinct terms and each term's positions in ascending order."""
    encoded = words.dictionary_encode()
    term_ids = encoded.indices.to_numpy().astype(np.int64)
    positions = np.sort(term_ids << 32 | np.arange(len(term_ids))).astype(np.int32)
    return encoded.dictionary.cast(pa.string()), pa.ListArray.from_arrays(
        lengths_to_offsets(np.bincount(term_ids)), positions
    )


class Segment:
    """A searchable index segment built from the output of ``build_postings``."""

    def __init__(
        self, terms: pa.Array, positions: pa.ListArray, words_per_document: np.ndarray
    ) -> None:
        self._terms = terms.cast(pa.large_string())
        self._counts = positions.value_lengths().to_numpy().astype(np.int64)
        self._firsts = lengths_to_offsets(self._counts)
        postings = (
            lengths_to_parent_indices(self._counts) << 32
            | positions.flatten().to_numpy()
        )
        self._postings = np.append(postings, np.iinfo(np.int64).max)
        self.document_bounds = lengths_to_offsets(words_per_document)

    def term_numbers(self, words: pa.Array) -> np.ndarray:
        """Return each word's term id, or -1 if it is not in this segment."""
        return (
            pc.index_in(words, value_set=self._terms)
            .fill_null(-1)
            .to_numpy()
            .astype(np.int64)
        )

    def document_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.document_bounds, positions, "right") - 1

    def find(self, phrases: np.ndarray, slop: int) -> Iterator[Spans]:
        """Yield spans where phrases (rows of term ids) occur in order in a document, with up to ``slop`` extra words.

        Candidate starts are the rarest term's positions minus its offset in the phrase. Each remaining term, rarest
        first, filters out candidates where it is missing from its expected offset, so frequent terms are only probed.
        """
        searchable_ids = np.flatnonzero((phrases >= 0).all(axis=1))
        phrases = phrases[searchable_ids]
        offsets_by_rarity = np.argsort(self._counts[phrases], axis=1)
        rarest_terms = phrases[np.arange(len(phrases)), offsets_by_rarity[:, 0]]
        for batch in slice_by_size(self._counts[rarest_terms] * (slop + 1), CANDIDATES):
            counts = self._counts[rarest_terms[batch]]
            phrase_ids = batch.start + lengths_to_parent_indices(counts)
            max_starts = (
                self._postings[concat_ranges(self._firsts[rarest_terms[batch]], counts)]
                & _POSITION_MASK
            ) - offsets_by_rarity[phrase_ids, 0]
            candidates, _ = count_values(
                (
                    phrase_ids << 32
                    | (max_starts - np.arange(slop + 1)[:, None]).clip(0)
                ).ravel()
            )
            phrase_ids = candidates >> 32
            start = candidates & _POSITION_MASK
            for offsets in offsets_by_rarity.T[1:]:
                expected_positions = start + offsets[phrase_ids]
                within_slop = (
                    self._next(
                        phrases[phrase_ids, offsets[phrase_ids]], expected_positions
                    )
                    <= expected_positions + slop
                )
                phrase_ids = phrase_ids[within_slop]
                start = start[within_slop]

            end = start
            for term_ids in phrases.T:
                end = self._next(term_ids[phrase_ids], end) + 1
            is_match = (self._next(phrases[phrase_ids, 0], start) == start) & (
                end - start <= phrases.shape[1] + slop
            )
            is_match &= self.document_at(start) == self.document_at(end - 1)
            yield Spans(
                searchable_ids[phrase_ids[is_match]], start[is_match], end[is_match]
            ).merged()

    def _next(self, term_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's first occurrence at or after the given position, or a sentinel past the segment's end."""
        posting = self._postings[
            np.searchsorted(self._postings, term_ids << 32 | positions)
        ]
        return np.minimum(posting - (term_ids << 32), _SENTINEL_POSITION)
