"""Document fingerprints using one-permutation MinHash, built from native column expressions that run in the JVM.

Each shingle is hashed once. The high bits of the hash select a bin, and each bin keeps its minimum hash (Li, Owen and
Zhang, NIPS 2012). An empty bin copies the first non-empty bin in its own random probe sequence (optimal
densification; Shrivastava, ICML 2017). Only a few low bits of each bin are stored, and the similarity estimate
corrects for the resulting collisions (b-bit MinHash; Li and König, WWW 2010).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from muster.functions.columns import ColumnOrName, to_column, once

# Number of random probes per empty bin before falling back to ranking all non-empty bins.
_PROBES = 8


@dataclass(frozen=True)
class Fingerprinter:
    """Builds fingerprints of ``bins * bits`` bits. They are only comparable if built with the same settings."""

    bins: int = 256
    bits: int = 4
    shingle_words: int = 5
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            self.bits not in (1, 2, 4, 8, 16, 32)
            or self.bins.bit_count() != 1
            or self.bins * self.bits < 64
        ):
            raise ValueError(
                "bins and bits must be powers of two that fill at least 64 bits, with at most 32 bits"
            )
        if self.shingle_words < 1:
            raise ValueError("shingle_words must be positive")

    def fingerprint(self, text: ColumnOrName) -> Column:
        """Return the text's packed MinHash bins as ``array<bigint>``, normalising case and whitespace.

        A text shorter than one shingle counts as a single shingle, so null, empty and blank texts share a fingerprint.
        """
        words = F.regexp_extract_all(
            F.lower(F.coalesce(to_column(text), F.lit(""))), F.lit(r"\S+"), 0
        )
        return reduce(
            once,
            (self._sorted_hashes, self._minima, self._densified, self._packed),
            words,
        )

    def likeness(self, left: ColumnOrName, right: ColumnOrName) -> Column:
        """Estimate the Jaccard similarity (0 to 1) of two texts' shingle sets from their fingerprints.

        The result is null if either fingerprint is null.
        """
        low_bit_mask = F.lit(
            -1 if self.bits == 1 else (2**64 - 1) // (2**self.bits - 1)
        )

        def count_mismatches(a: Column, b: Column) -> Column:
            shifted = (
                F.shiftrightunsigned(a.bitwiseXOR(b), shift)
                for shift in range(self.bits)
            )
            return F.bit_count(
                reduce(lambda acc, x: acc.bitwiseOR(x), shifted).bitwiseAND(
                    low_bit_mask
                )
            )

        mismatches = F.aggregate(
            F.zip_with(left, right, count_mismatches), F.lit(0), lambda acc, x: acc + x
        )
        estimate = 1 - mismatches / (self.bins * (1 - 0.5**self.bits))
        return F.when(estimate < 0, 0.0).otherwise(estimate)

    @property
    def _value_bits(self) -> int:
        return 65 - self.bins.bit_length()

    def _sorted_hashes(self, words: Column) -> Column:
        """Sort the shingle hashes along with each bin's maximum value, a sentinel used to detect empty bins."""

        def hash_shingle(start: Column) -> Column:
            return F.xxhash64(
                F.lit(self.seed),
                *(F.get(words, start + k) for k in range(self.shingle_words)),
            )

        hashes = F.transform(
            F.sequence(
                F.lit(0), F.greatest(F.size(words) - self.shingle_words, F.lit(0))
            ),
            hash_shingle,
        )
        sentinels = ", ".join(
            f"{(bin_id + 1 << self._value_bits) - 1 - 2**63}L"
            for bin_id in range(self.bins)
        )
        return F.sort_array(F.concat(hashes, F.expr(f"array({sentinels})")))

    def _minima(self, hashes: Column) -> Column:
        """Return the minimum hash of each bin, or null for an empty bin."""

        def is_bin_start(value: Column, index: Column) -> Column:
            return (index == 0) | (
                F.shiftright(
                    value.bitwiseXOR(F.get(hashes, index - 1)), self._value_bits
                )
                != 0
            )

        min_hashes = F.filter(hashes, is_bin_start)
        value_mask = (1 << self._value_bits) - 1
        return F.transform(
            min_hashes,
            lambda value: F.when(value.bitwiseAND(value_mask) != value_mask, value),
        )

    def _densified(self, min_hashes: Column) -> Column:
        """Fill each empty bin by probing a few random bins, then all bins in random order."""
        bin_mask = self.bins - 1

        def probe_bins(bin_id: Column, filled_bins: Column) -> Column:
            probes = (
                min_hashes[F.hash(bin_id, F.lit(attempt)).bitwiseAND(bin_mask)]
                for attempt in range(_PROBES)
            )
            ranked = F.transform(
                filled_bins,
                lambda other: F.xxhash64(bin_id, other)
                .bitwiseAND(~bin_mask)
                .bitwiseOR(other),
            )
            return F.coalesce(
                *probes, min_hashes[F.array_min(ranked).bitwiseAND(bin_mask)]
            )

        return once(
            F.array_compact(
                F.transform(
                    min_hashes, lambda value, bin_id: F.when(value.isNotNull(), bin_id)
                )
            ),
            lambda filled_bins: F.transform(
                min_hashes,
                lambda value, bin_id: F.coalesce(
                    value, probe_bins(bin_id, filled_bins)
                ),
            ),
        )

    def _packed(self, values: Column) -> Column:
        """Pack the bins into longs, salting each hash with its bin id so that copied values collide independently."""
        bins_per_word = 64 // self.bits

        def append_bin(acc: Column, bin_id: Column) -> Column:
            low_bits = F.xxhash64(values[bin_id], bin_id).bitwiseAND(2**self.bits - 1)
            return F.shiftleft(acc, self.bits).bitwiseOR(low_bits)

        return F.transform(
            F.sequence(F.lit(0), F.lit(self.bins - 1), F.lit(bins_per_word)),
            lambda start: F.aggregate(
                F.sequence(start, start + bins_per_word - 1),
                F.lit(0).cast("long"),
                append_bin,
            ),
        )
