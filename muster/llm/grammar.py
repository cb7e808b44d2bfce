"""Re-Pair compression of a sequence of token ids (Larsson and Moffat, DCC 1999).

Re-Pair repeatedly replaces the most frequent adjacent pair with a new symbol. Replacing one pair at a time would take
thousands of passes, so each pass replaces a batch and resolves overlaps in favour of the more frequent pair. New
symbols can be paired in later passes.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from muster.llm.arrays import lengths_to_offsets, is_run_start

MAX_RULES = 16_000
RULES_PER_PASS = 4000

# Storing a rule costs as much as four symbols, so it must replace more than four pairs to save space.
_MIN_PAIR_COUNT = 5
# Stop after the first pass that removes less than this fraction of the symbols.
_MIN_GAIN = 0.02
_TABLE_BITS = 18


class Grammar(NamedTuple):
    """A Re-Pair grammar. Symbols below ``terminals`` are token ids.

    Symbol ``terminals + r`` represents the pair ``rules[r]`` and expands to ``lengths[r]`` token ids.
    """

    terminals: int
    rules: np.ndarray
    lengths: np.ndarray

    def widths(self) -> np.ndarray:
        """Return the number of token ids that each symbol expands to."""
        return np.concatenate((np.ones(self.terminals, np.int64), self.lengths))

    def expand(self, symbols: np.ndarray) -> np.ndarray:
        """Decode symbols to token ids. Rule lengths give each half's output offset, so each id is written once."""
        widths, (left_symbols, right_symbols) = self.widths(), self.rules.T.astype(
            np.int64
        )
        offsets = lengths_to_offsets(widths[symbols])
        token_ids = np.empty(offsets[-1], "<u4")
        positions = offsets[:-1]
        while len(symbols):
            token_ids[positions] = symbols
            nonterminal_indices = np.flatnonzero(symbols >= self.terminals)
            rule_ids = symbols[nonterminal_indices] - self.terminals
            positions = positions[nonterminal_indices]
            left = left_symbols[rule_ids]
            symbols = np.concatenate((left, right_symbols[rule_ids]))
            positions = np.concatenate((positions, positions + widths[left]))
        return token_ids


def symbol_dtype(num_symbols: int) -> np.dtype:
    return np.dtype("<u2" if num_symbols <= 1 << 16 else "<u4")


def compress(
    token_ids: np.ndarray, num_terminals: int, max_rules: int = MAX_RULES
) -> tuple[Grammar, np.ndarray]:
    """Compress token ids into a grammar and a symbol sequence. All ids must be below ``num_terminals``."""
    symbols = token_ids.astype(symbol_dtype(num_terminals + max_rules))
    rules = np.empty((0, 2), symbols.dtype)
    widths = np.ones(num_terminals, np.int64)
    while len(rules) < max_rules:
        pairs = _pack_adjacent_pairs(symbols)
        frequent_pairs = _most_frequent_pairs(
            pairs, min(RULES_PER_PASS, max_rules - len(rules))
        )
        if not len(frequent_pairs):
            break
        positions, ranks = _drop_overlaps(*_find_occurrences(pairs, frequent_pairs))
        is_used = np.bincount(ranks, minlength=len(frequent_pairs)) > 0
        new_rules = frequent_pairs[is_used].view(symbols.dtype).reshape(-1, 2)

        symbols[positions] = (len(widths) + np.cumsum(is_used) - 1)[ranks]
        keep_mask = np.ones(len(symbols), bool)
        keep_mask[positions + 1] = False
        symbols = symbols.take(np.flatnonzero(keep_mask))
        rules = np.concatenate((rules, new_rules))
        widths = np.concatenate((widths, widths[new_rules].sum(axis=1)))
        if len(positions) < _MIN_GAIN * len(keep_mask):
            break
    return Grammar(num_terminals, rules, widths[num_terminals:]), symbols


def _pack_adjacent_pairs(symbols: np.ndarray) -> np.ndarray:
    """Pack each pair of adjacent symbols into one integer of twice the width."""
    return np.ndarray(
        max(len(symbols) - 1, 0),
        f"<u{2 * symbols.itemsize}",
        symbols,
        strides=symbols.strides,
    ).copy()


def _most_frequent_pairs(pairs: np.ndarray, limit: int) -> np.ndarray:
    """Return up to ``limit`` pairs that occur at least ``_MIN_PAIR_COUNT`` times, most frequent first."""
    sorted_pairs = np.sort(pairs)
    shifted = sorted_pairs[_MIN_PAIR_COUNT - 1 :]
    repeats = shifted[shifted == sorted_pairs[: len(shifted)]]
    run_starts = np.flatnonzero(is_run_start(repeats))
    return repeats[
        run_starts[
            np.argsort(-np.diff(run_starts, append=len(repeats)), kind="stable")[:limit]
        ]
    ]


def _find_occurrences(
    pairs: np.ndarray, target_pairs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and ranks of the target pairs. A hash collision defers the rarer pair to a later pass."""
    bits = 8 * pairs.itemsize
    multiplier = pairs.dtype.type(0x9E3779B97F4A7C15 >> (64 - bits))
    shift = pairs.dtype.type(bits - _TABLE_BITS)
    slots, ranks = np.unique(target_pairs * multiplier >> shift, return_index=True)
    hash_table = np.zeros(1 << _TABLE_BITS, np.uint16)
    hash_table[slots] = ranks
    ranks = hash_table.take(pairs * multiplier >> shift)
    positions = np.flatnonzero(target_pairs.take(ranks) == pairs)
    return positions, ranks[positions]


def _drop_overlaps(
    positions: np.ndarray, ranks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Drop occurrences that overlap a more frequent pair, and every second occurrence in a run of one symbol."""
    overlaps_next = np.diff(positions) == 1
    drop_mask = np.zeros(len(positions), bool)
    drop_mask[1:] = overlaps_next & (ranks[:-1] < ranks[1:])
    drop_mask[:-1] |= overlaps_next & (ranks[1:] < ranks[:-1])

    repeats = np.flatnonzero(overlaps_next & (ranks[:-1] == ranks[1:])) + 1
    first_repeat = np.maximum.accumulate(
        np.where(np.diff(repeats, prepend=-1) != 1, repeats, 0)
    )
    drop_mask[repeats[(repeats - first_repeat) % 2 == 0]] = True
    keep_indices = np.flatnonzero(~drop_mask)
    return positions[keep_indices], ranks[keep_indices]
