"""DartMinHash (Christiani, 2020): weighted MinHash at a cost nearly independent of the signature length.

Each element has a weight-by-rank plane containing random points (darts) at a density of one per unit area.
Dart positions depend only on the element's hash. A dart hits a set if it lies within the set's weight for
that element. Each dart maps to one signature coordinate, which stores the lowest-ranked hit. Two sets
agree in a coordinate with a probability equal to their weighted Jaccard similarity.

Only low-ranked darts can be the minimum, so only those are generated. The plane is partitioned into regions
that double in weight and in rank, and each region into cells of unit area with a Poisson number of darts.
"""

import math
from collections.abc import Iterator
from itertools import count

import numpy as np

from claimsift.llm.arrays import GOLDEN, repeat_indices, mix64

_POISSON_QUANTILES = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(16)])


def dart_minhash(
    set_ids: np.ndarray,
    elements: np.ndarray,
    weights: np.ndarray,
    num_sets: int,
    num_hashes: int,
) -> np.ndarray:
    """Return a ``num_sets`` by ``num_hashes`` matrix of minimum dart ranks, which are infinite for empty sets.

    Set ``set_ids[i]`` contains the 64-bit hash ``elements[i]`` with the positive weight ``weights[i]``.
    """
    total_weight = np.bincount(set_ids, weights, num_sets)
    signatures = np.full((num_sets, num_hashes), np.inf)
    # Enough hits to fill every coordinate for most sets. The remaining sets are retried with twice as many.
    num_hits = num_hashes * (math.log(num_hashes) + 2)
    while len(set_ids):
        for entries, ranks, hashes in _generate_darts(
            elements, weights, num_hits / total_weight[set_ids]
        ):
            np.minimum.at(
                signatures.ravel(),
                set_ids[entries] * num_hashes
                + (hashes * num_hashes >> 32).astype(np.int64),
                ranks,
            )
        unfilled = np.isinf(signatures).any(1)[set_ids]
        set_ids = set_ids[unfilled]
        elements = elements[unfilled]
        weights = weights[unfilled]
        num_hits = 2 * num_hits
    return signatures


def _generate_darts(
    elements: np.ndarray, weights: np.ndarray, rank_limits: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield, per region, the entry index, rank and 32-bit hash of each dart within an entry's weight and rank limit."""
    active_entries = np.arange(len(elements))
    for weight_level in count():
        active_entries = entries = active_entries[
            weights[active_entries] > 2**weight_level - 1
        ]
        if not len(active_entries):
            return
        for rank_level in count():
            entries = entries[rank_limits[entries] > 2**rank_level - 1]
            if not len(entries):
                break
            region_inputs = elements[entries], weights[entries], rank_limits[entries]
            entry_idx, ranks, hashes = _generate_region_darts(
                weight_level, rank_level, *region_inputs
            )
            yield entries[entry_idx], ranks, hashes


def _generate_region_darts(
    weight_level: int,
    rank_level: int,
    elements: np.ndarray,
    weights: np.ndarray,
    rank_limits: np.ndarray,
) -> tuple[np.ndarray, ...]:
    min_weight = 2**weight_level - 1
    min_rank = 2**rank_level - 1
    cell_width = 2.0 ** (weight_level - rank_level)
    # Each entry's extent within the region along both axes, in cells.
    weight_extent = np.minimum((weights - min_weight) / cell_width, 2**rank_level)
    rank_extent = np.minimum((rank_limits - min_rank) * cell_width, 2**weight_level)

    entry_idx, column = repeat_indices(np.ceil(weight_extent).astype(np.int64))
    parent_idx, row = repeat_indices(np.ceil(rank_extent).astype(np.int64)[entry_idx])
    entry_idx = entry_idx[parent_idx]
    column = column[parent_idx]
    cell_key = (
        (row << rank_level | column) << 12 | weight_level << 6 | rank_level
    ).astype(np.uint64)
    seeds = mix64(elements[entry_idx] + cell_key * GOLDEN)

    cell, dart_idx = repeat_indices(
        np.searchsorted(_POISSON_QUANTILES, _hash_to_uniform(seeds))
    )
    hash1 = mix64(seeds[cell] + (dart_idx + 1).astype(np.uint64) * GOLDEN)
    hash2, entry_idx = mix64(hash1), entry_idx[cell]
    rank_offset = row[cell] + _hash_to_uniform(hash1)
    hit_idx = np.flatnonzero(
        (rank_offset < rank_extent[entry_idx])
        & (column[cell] + (hash2 >> 32) / 2**32 < weight_extent[entry_idx])
    )
    return (
        entry_idx[hit_idx],
        min_rank + rank_offset[hit_idx] / cell_width,
        hash2[hit_idx] & 0xFFFFFFFF,
    )


def _hash_to_uniform(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> 11).astype(np.int64) / 2**53
