"""Encode texts as token ids with the ``tokenizers`` library.

Most words in a corpus are repeats. If a tokenizer discards whitespace and never tokenizes across it, a text's ids are
the concatenation of its words' ids, so each distinct word is encoded once and cached. Other tokenizers encode whole
texts.
"""

from __future__ import annotations

import json

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from muster.llm.arrays import lengths_to_offsets, concat_ranges, slice_by_size
from muster.llm.words import NON_WHITESPACE, split_words

# When the cache exceeds this size, the newer half is evicted, since frequent words tend to be cached early.
MEMORY_BYTES = 64 << 20

_CALL_CHARACTERS = 4096
_PROBE_TEXT = (
    " One  two,\tthree.\n\nFour's 's 12 3 (é) \u0301a - - ΟΔΟΣ 漢 字\x0b!\x0c?\r\nend "
)


class Encoder:
    """Encodes whole texts with a tokenizer loaded from a JSON definition, without adding special tokens."""

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.vocabulary_size = max(self._tokenizer.get_vocab().values()) + 1
        self._by_word = self._keeps_words_apart(json.loads(definition))
        self._words = pa.array([], pa.large_string())
        self._ids = np.empty(0, np.uint32)
        self._bounds = np.zeros(1, int)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the per-text offsets. Null texts produce no tokens."""
        if not self._by_word:
            encoded = [
                np.array(self._ids_of(text or ""), np.uint32)
                for text in texts.to_pylist()
            ]
            return np.concatenate(encoded), lengths_to_offsets(
                [len(ids) for ids in encoded]
            )

        words = split_words(texts, NON_WHITESPACE, lower=False)
        dict_encoded = words.strings().dictionary_encode()
        cache_indices = self._look_up(dict_encoded.dictionary)
        word_ids = dict_encoded.indices.to_numpy()
        starts = self._bounds[cache_indices]
        counts = self._bounds[cache_indices + 1] - self._bounds[cache_indices]
        return (
            self._ids[concat_ranges(starts[word_ids], counts[word_ids])],
            lengths_to_offsets(counts[word_ids])[words.bounds],
        )

    def _ids_of(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _keeps_words_apart(self, definition: dict) -> bool:
        """Check that no added token contains whitespace and that whitespace only separates words in the probe text."""
        if not definition["pre_tokenizer"] or definition["model"].get("dropout"):
            return False
        if any(
            token["content"].split() != [token["content"]]
            for token in definition["added_tokens"]
        ):
            return False
        return self._ids_of(_PROBE_TEXT) == [
            token_id for word in _PROBE_TEXT.split() for token_id in self._ids_of(word)
        ]

    def _look_up(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each distinct word, encoding and caching any misses."""
        if self._words.nbytes + self._ids.nbytes + self._bounds.nbytes > MEMORY_BYTES:
            half = len(self._words) // 2
            self._words, self._bounds = self._words[:half], self._bounds[: half + 1]
            self._ids = self._ids[: self._bounds[-1]]

        # Build the hash table from this batch's words rather than from the much larger cache.
        batch_indices = (
            pc.index_in(self._words, value_set=words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(words), -1)
        cache_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        self._remember(words.take(misses))
        return cache_indices

    def _remember(self, words: pa.Array) -> None:
        """Encode words in batches and cache them, using token offsets to split the ids by word."""
        ids = [self._ids]
        offsets = [self._bounds]
        sizes = pc.utf8_length(words).to_numpy() + 1
        for batch_slice in slice_by_size(sizes, _CALL_CHARACTERS):
            encoding = self._tokenizer.encode(
                " ".join(words[batch_slice].to_pylist()), add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, np.uint32))
            starts = [start for start, _ in encoding.offsets]
            offsets.append(
                offsets[-1][-1] + np.searchsorted(starts, np.cumsum(sizes[batch_slice]))
            )
        self._words = pa.concat_arrays([self._words, words])
        self._ids, self._bounds = np.concatenate(ids), np.concatenate(offsets)
