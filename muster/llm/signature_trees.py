"""A set similarity join over a bounded number of sets, using dual traversal of signature trees.

Each token that occurs in at least two sets is assigned its own bit. A leaf is one set's bitmap, and an internal node
stores the OR of the bitmaps below it and the range of their sizes. The AND of two nodes bounds the overlap of any two
sets below them, so a pair of nodes that cannot reach the threshold is pruned. At the leaves the bound is exact.
"""

from __future__ import annotations

import math
from collections.abc import Hashable, Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np

from muster.llm.arrays import count_values


class Member(NamedTuple):
    """A sorted token set, with its join side and the group it is already known to belong to."""

    tokens: np.ndarray
    side: int
    group: Hashable


class Link(NamedTuple):
    first: Member
    second: Member
    overlap: int


@dataclass
class _Node:
    bitmap: int
    smallest: int
    largest: int
    most_bits: int
    member: Member
    children: tuple[_Node, ...] = ()
    united: bool = False


def similar_pairs(
    members: Sequence[Member], threshold: Fraction, spanning: bool
) -> Iterator[Link]:
    """Find pairs whose Jaccard similarity meets a positive threshold, joining two sides or self-joining a single one.

    With ``spanning``, each link merges its members' groups (union-find), and subtree pairs within one group are pruned.
    The resulting spanning forest has the same connected components as the full result, but fewer links than members.
    """
    tokens, counts = count_values(np.concatenate([member.tokens for member in members]))
    shared_tokens = tokens[counts > 1]
    if not len(shared_tokens):
        return iter(())
    leaves = sorted(
        (_build_leaf(member, shared_tokens) for member in members),
        key=_locality_sort_key,
    )
    sides = {member.side for member in members}
    trees = [
        _build_tree([leaf for leaf in leaves if leaf.member.side == side])
        for side in sides
    ]
    return _Traversal(threshold, spanning).links(trees[0], trees[-1])


def _build_leaf(member: Member, shared_tokens: np.ndarray) -> _Node:
    indices = np.searchsorted(shared_tokens, member.tokens)
    bits = np.zeros(len(shared_tokens), bool)
    bits[indices[shared_tokens.take(indices, mode="clip") == member.tokens]] = True
    bitmap = int.from_bytes(np.packbits(bits), "big")
    size = len(member.tokens)
    return _Node(bitmap, size, size, bitmap.bit_count(), member, united=True)


def _locality_sort_key(leaf: _Node) -> tuple[int, int, int]:
    """Return a sort key that keeps node bounds tight: size bucket, smallest shared token, then unshared token count."""
    return (
        int(4 * math.log(leaf.smallest)),
        leaf.bitmap.bit_length(),
        leaf.smallest - leaf.most_bits,
    )


def _build_tree(leaves: list[_Node]) -> _Node:
    if len(leaves) == 1:
        return leaves[0]
    a = _build_tree(leaves[: len(leaves) // 2])
    b = _build_tree(leaves[len(leaves) // 2 :])
    sizes = (
        min(a.smallest, b.smallest),
        max(a.largest, b.largest),
        max(a.most_bits, b.most_bits),
    )
    return _Node(a.bitmap | b.bitmap, *sizes, a.member, (a, b))


class _Traversal:
    def __init__(self, threshold: Fraction, spanning: bool) -> None:
        self._part, self._whole = threshold.as_integer_ratio()
        self._spanning = spanning
        self._merged_into: dict[Hashable, Hashable] = {}

    def links(self, left: _Node, right: _Node) -> Iterator[Link]:
        stack = [(left, right)]
        while stack:
            a, b = stack.pop()
            if a is b:
                if a.children:
                    stack += (a.children, *((child, child) for child in a.children))
                continue
            overlap = min((a.bitmap & b.bitmap).bit_count(), a.most_bits, b.most_bits)
            if not self._may_reach_threshold(a, b, overlap) or (
                self._spanning and self._in_one_group(a, b)
            ):
                continue
            if a.children or b.children:
                stack += (
                    (x, y) for x in a.children or (a,) for y in b.children or (b,)
                )
                continue
            if self._spanning:
                self._merged_into[self._group(a)] = self._group(b)
            yield Link(a.member, b.member, overlap)

    def _may_reach_threshold(self, a: _Node, b: _Node, overlap: int) -> bool:
        passes_length_filter = self._whole * min(
            a.largest, b.largest
        ) >= self._part * max(a.smallest, b.smallest)
        return passes_length_filter and self._whole * overlap >= self._part * (
            a.smallest + b.smallest - overlap
        )

    def _in_one_group(self, a: _Node, b: _Node) -> bool:
        return (
            self._group(a) == self._group(b)
            and self._is_united(a)
            and self._is_united(b)
        )

    def _is_united(self, node: _Node) -> bool:
        node.united = node.united or self._in_one_group(*node.children)
        return node.united

    def _group(self, node: _Node) -> Hashable:
        parents = self._merged_into
        group = node.member.group
        while (parent := parents.get(group, group)) != group:
            parents[group] = group = parents.get(parent, parent)
        return group
