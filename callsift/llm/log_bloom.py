"""A log-frequency Bloom filter (Talbot and Osborne, 2007), sharded by key range.

Each count is rounded down to a level on a logarithmic scale, and its key is inserted once for every
level up to that one. Lookups probe successive levels until the first miss. Levels are never
underestimated, and each level of overestimation requires an additional false positive.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from callsift.llm.arrays import GOLDEN_GAMMA, mix64

# Bits set per entry. They all fall in one 64-bit cell, so a probe is a single memory read.
_NUM_HASHES = 5


def assign_shards(keys: np.ndarray, shard_count: int) -> np.ndarray:
    """Return each key's shard index. Sorted keys produce sorted indices."""
    return ((keys >> 32) * np.uint64(shard_count) >> 32).astype(np.intp)


class LogQuantizer(NamedTuple):
    """Quantize counts into levels, each about ``base`` times the previous. Level 0 means unseen."""

    base: float

    def floors(self) -> np.ndarray:
        """Return the minimum count of each level, starting at level 1."""
        return np.unique(np.ceil(self.base ** np.arange(64 / np.log2(self.base))))

    def levels(self, counts: np.ndarray) -> np.ndarray:
        """Return the quantization level of each count."""
        return np.searchsorted(self.floors(), counts, "right")

    def counts(self, levels: np.ndarray) -> np.ndarray:
        """Estimate each level's count as the geometric mean of its minimum and maximum."""
        floors = self.floors()
        return np.concatenate(
            [[0], np.sqrt(floors[:-1] * (floors[1:] - 1)), floors[-1:]]
        )[levels]


def build_shard(
    keys: np.ndarray, levels: np.ndarray, bits_per_entry: int
) -> np.ndarray:
    """Build the cell array for one shard, sized for the given keys and levels."""
    cells = np.zeros(int(levels.sum()) * bits_per_entry // 64 + 1, np.uint64)
    for level in range(1, levels.max(initial=0) + 1):
        keys = keys[levels >= level]
        levels = levels[levels >= level]
        np.bitwise_or.at(cells, *_probe_positions(keys, level, np.uint64(len(cells))))
    return cells


def probe(
    cells: np.ndarray,
    offsets: np.ndarray,
    keys: np.ndarray,
    quantizer: LogQuantizer,
    shard_indices: np.ndarray | None = None,
) -> np.ndarray:
    """Look up each key's level in the concatenated shards delimited by ``offsets``.

    If ``cells`` holds only some of the shards, ``shard_indices`` gives each key's shard among them.
    """
    if shard_indices is None:
        shard_indices = assign_shards(keys, len(offsets) - 1)
    starts = offsets[shard_indices]
    sizes = np.diff(offsets).astype(np.uint64)[shard_indices]
    levels = np.zeros(len(keys), np.int16)
    active = np.arange(len(keys))
    for level in range(1, len(quantizer.floors()) + 1):
        cell_indices, masks = _probe_positions(keys[active], level, sizes[active])
        active = active[cells[starts[active] + cell_indices] & masks == masks]
        if not len(active):
            break
        levels[active] = level
    return levels


def _probe_positions(
    keys: np.ndarray, level: int, shard_sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's cell index within its shard and its bit mask at the given level."""
    hashes = mix64(keys + np.array([level], np.uint64) * GOLDEN_GAMMA)
    masks = np.zeros(len(keys), np.uint64)
    for i in range(_NUM_HASHES):
        masks |= np.uint64(1) << (hashes >> 6 * i & 63)
    return ((hashes >> 32) * shard_sizes >> 32).astype(np.intp), masks
