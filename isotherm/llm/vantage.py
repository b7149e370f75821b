"""Vantage-point trees over distinct 64-bit fingerprints (Yianilos, 1993).

Each node splits its points at their median Hamming distance from a vantage point. By the triangle
inequality, a probe at distance ``g`` from that boundary is at least ``g`` from every point on the
other side, so that subtree is pruned unless ``g`` is within the search radius.

Distances between full fingerprints concentrate around 32, where that bound alone would prune very
little. Each node on a path therefore measures distance on bits that its ancestors have not used,
which makes the bounds additive: crossing a boundary consumes part of the probe's *slack*, and the
number of leaves visited is polynomial in the tree's depth rather than in its size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

ALL_BITS = 2**64 - 1
LEAF_POINTS = 48


class Leaf(NamedTuple):
    """A leaf node: its points and a mask of the bits that its ancestors have not used."""

    points: np.ndarray
    unused: int


class Node(NamedTuple):
    """An internal node that splits points at ``radius`` from ``vantage``, measured on ``bits``.

    If ``reuses`` is set, the node reuses its ancestors' bits and resets the accumulated bound.
    """

    vantage: np.uint64
    bits: np.uint64
    radius: int
    reuses: bool
    inner: Node | Leaf
    outer: Node | Leaf


class Probes(NamedTuple):
    """Query fingerprints and traversal state. ``home`` is true until a probe crosses a boundary."""

    points: np.ndarray
    slack: np.ndarray
    home: np.ndarray

    @classmethod
    def at_home(cls, points: np.ndarray, max_distance: int) -> Probes:
        """Create the initial probes for querying a tree with its own points."""
        return cls(
            points,
            np.full(len(points), max_distance, np.int8),
            np.ones(len(points), bool),
        )


def bit_counts(values: np.ndarray) -> np.ndarray:
    """Count how many of the 64-bit values have each bit set, least significant bit first."""
    bits = np.unpackbits(
        values.astype("<u8", copy=False).view(np.uint8), bitorder="little"
    )
    return bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)


def build_tree(
    points: np.ndarray,
    leaf_size: int = LEAF_POINTS,
    unused: int = ALL_BITS,
    weight: float = 1,
) -> Node | Leaf:
    """Build a tree from distinct points. In a sample, each point represents ``weight`` points."""
    if len(points) <= leaf_size:
        return Leaf(points, unused)
    set_counts = bit_counts(points)
    balance = np.minimum(set_counts, len(points) - set_counts)
    informative = [
        int(bit) for bit in np.argsort(-balance) if 4 * balance[bit] >= balance.max()
    ]
    reuses_bits = not any(unused >> bit & 1 for bit in informative)
    unused = ALL_BITS if reuses_bits else unused
    usable_bits = [bit for bit in informative if unused >> bit & 1]
    levels = max(1, math.ceil(math.log2(len(points) * weight / LEAF_POINTS)))
    # Use an odd number of bits so that the median distance splits the points evenly.
    mask = sum(1 << bit for bit in usable_bits[: len(usable_bits) // levels | 1])
    vantage = points[len(points) // 2]
    distance = np.bitwise_count((points ^ vantage) & np.uint64(mask))
    radius = int(
        np.abs(2 * np.cumsum(np.bincount(distance))[:-1] - len(points)).argmin()
    )
    inner, outer = (
        build_tree(points[side], leaf_size, unused & ~mask, weight)
        for side in (distance <= radius, distance > radius)
    )
    return Node(vantage, np.uint64(mask), radius, reuses_bits, inner, outer)


def get_leaves(tree: Node | Leaf) -> list[Leaf]:
    """Return the leaves in depth-first order, inner subtree first."""
    return (
        [tree]
        if isinstance(tree, Leaf)
        else get_leaves(tree.inner) + get_leaves(tree.outer)
    )


def route_probes(
    tree: Node | Leaf, probes: Probes, max_distance: int
) -> Iterator[tuple[Leaf, Probes]]:
    """Yield each leaf with the probes that reach it after triangle-inequality pruning.

    Each pair only needs to be compared once, so a probe leaves its own path only for inner subtrees.
    """
    if not len(probes.points):
        return
    if isinstance(tree, Leaf):
        yield tree, probes
        return
    points, slack, on_own_path = probes
    slack = np.full_like(slack, max_distance) if tree.reuses else slack
    margin = (
        np.bitwise_count((points ^ tree.vantage) & tree.bits).view(np.int8)
        - tree.radius
    )
    inner_only = on_own_path & (margin <= 0)

    remaining = slack - np.maximum(margin, 0)
    idx = np.flatnonzero(remaining >= 0)
    yield from route_probes(
        tree.inner, Probes(points[idx], remaining[idx], inner_only[idx]), max_distance
    )

    remaining = slack - np.maximum(1 - margin, 0)
    idx = np.flatnonzero((remaining >= 0) & ~inner_only)
    yield from route_probes(
        tree.outer, Probes(points[idx], remaining[idx], on_own_path[idx]), max_distance
    )


def find_close_pairs(
    tree: Node | Leaf, probes: Probes, max_distance: int, batch_size: int = 4096
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of (probe, point) pairs within ``max_distance``, excluding self-matches."""
    for leaf, leaf_probes in route_probes(tree, probes, max_distance):
        for start in range(0, len(leaf_probes.points), batch_size):
            queries = leaf_probes.points[start : start + batch_size]
            is_close = np.bitwise_count(leaf.points[:, None] ^ queries) <= max_distance
            point_idx, query_idx = np.divmod(np.flatnonzero(is_close), len(queries))
            is_distinct = queries[query_idx] != leaf.points[point_idx]
            if is_distinct.any():
                yield queries[query_idx[is_distinct]], leaf.points[
                    point_idx[is_distinct]
                ]
