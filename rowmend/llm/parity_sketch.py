"""Parity sketches of shingle sets, computed within each task of the Jaccard similarity join.

Each shingle flips the sketch bit indexed by its hash. Shingles shared by two sets cancel out, so the Hamming
distance between two sketches is at most the size of the sets' symmetric difference. If that size is at most
``slack``, then at most ``slack`` blocks of the sketches differ, and any ``slack + 1`` blocks include a match.

For the join, the sketch has one bit per hash value, because narrow blocks would collide by chance in a
large corpus. Each block is shuffled as the XOR of the hashes of its set bits. Within a task, the sketch is
XOR-folded into a few machine words and compared by popcount.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from rowmend.llm.arrays import (
    sizes_to_offsets,
    chain,
    distinct_lists,
    mix64,
    list_parent_indices,
    concat_ranges,
    hashes_to_slots,
    is_run_start,
)
from rowmend.llm.words import Words

MIN_BLOCKS = 32
SPARE_BLOCKS = 1.1
"""Multiplier on the pigeonhole minimum block count, so each set can skip its empty and most frequent blocks."""

FOLDED_BITS_PER_SHINGLE = 4


@dataclass(frozen=True)
class ShingleSets:
    """Sorted sets of 64-bit shingle hashes, stored in a flat array delimited by the offsets in ``bounds``."""

    hashes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_words: int) -> "ShingleSets":
        """Build one set per text. A text shorter than ``shingle_words`` gets one shingle, or none if it has no words."""
        words = Words(texts, lower=True)
        text_indices, positions = words.places()
        remaining_words = words.counts[text_indices] - positions
        hashes = np.append(words.hashes(), np.zeros(shingle_words, np.uint64))
        shingles = hashes[: len(words)]
        for step in range(1, shingle_words):
            shingles = chain(
                shingles, hashes[step : step + len(words)] * (remaining_words > step)
            )
        is_shingle = (remaining_words >= shingle_words) | (positions == 0)
        return cls(
            *distinct_lists(
                shingles[is_shingle], sizes_to_offsets(is_shingle)[words.bounds]
            )
        )

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def __getitem__(self, number: int) -> np.ndarray:
        return self.hashes[self.bounds[number] : self.bounds[number + 1]]

    def folded_sketches(self) -> np.ndarray:
        """Return the XOR-folded sketches, with one row of 64-bit words per set."""
        width = FOLDED_BITS_PER_SHINGLE * int(self.sizes.max()) // 64 + 1
        sketches = np.zeros(len(self.sizes) * width, np.uint64)
        bits = np.uint64(1) << (self.hashes & np.uint64(63))
        np.bitwise_xor.at(
            sketches,
            list_parent_indices(self.bounds) * width
            + hashes_to_slots(self.hashes, width),
            bits,
        )
        return sketches.reshape(-1, width)


class JaccardThreshold:
    """Jaccard similarity threshold: two sets match if their intersection is at least ``percent`` of their union.

    Set sizes are bucketed into bands such that matching sets fall in the same band or in adjacent ones.
    Each pair is joined in the band of its smaller set.
    """

    def __init__(self, percent: int):
        self.percent = percent
        upper_bounds = [0]
        while upper_bounds[-1] < 2**31:
            upper_bounds.append(
                max(upper_bounds[-1] + 1, upper_bounds[-1] * 100 // min(percent, 99))
            )
        self._band_tops = np.array(upper_bounds)
        required_blocks = self._band_tops * (100 - percent) // percent + 1
        self._block_counts = np.maximum(
            MIN_BLOCKS, np.ceil(required_blocks * SPARE_BLOCKS * 100 / percent)
        ).astype(np.int64)

    @property
    def blocks_per_shingle(self) -> float:
        """Estimated number of blocks per shingle for a typical corpus."""
        return max(0.2, 2 * SPARE_BLOCKS * 100 * (100 - self.percent) / self.percent**2)

    def blocks(self, sets: ShingleSets) -> dict[str, np.ndarray]:
        """Return each set's non-empty sketch blocks for its own band, and for the band below if it could match there.

        The columns are ``owner`` (set index), ``band``, ``place`` (block index), ``key`` (join key), ``slack`` (maximum
        symmetric difference in that band) and ``in_common`` (minimum number of blocks shared with a matching set).
        """
        sizes = sets.sizes
        distance_percent = 100 - self.percent
        bands = np.searchsorted(self._band_tops, sizes)
        lower_band_max = self._band_tops[np.maximum(bands - 1, 0)]
        non_empty = np.flatnonzero(sizes)
        replicated = non_empty[
            sizes[non_empty] * self.percent <= lower_band_max[non_empty] * 100
        ]
        set_idx = np.concatenate([non_empty, replicated])
        band = np.concatenate([bands[non_empty], bands[replicated] - 1])
        lower_band_slack = (
            (sizes + lower_band_max) * distance_percent // (100 + self.percent)
        )
        slack = np.concatenate(
            [
                sizes[non_empty] * distance_percent // self.percent,
                lower_band_slack[replicated],
            ]
        )

        hashes = sets.hashes[concat_ranges(sets.bounds[set_idx], sizes[set_idx])]
        sketch_idx = np.repeat(np.arange(len(set_idx)), sizes[set_idx])
        block_idx = hashes_to_slots(
            hashes, np.repeat(self._block_counts[band], sizes[set_idx])
        )
        starts = np.flatnonzero(is_run_start(sketch_idx, block_idx))
        sketch_idx, block_idx, block_hashes = (
            sketch_idx[starts],
            block_idx[starts],
            np.bitwise_xor.reduceat(hashes, starts),
        )

        # Two sparse sketches may match only on empty blocks, so add a sentinel block to represent those.
        num_filled_blocks = np.bincount(sketch_idx, minlength=len(set_idx))
        sparse = np.flatnonzero(num_filled_blocks <= slack)
        sketch_idx, block_idx = np.append(sketch_idx, sparse), np.append(
            block_idx, np.full(len(sparse), -1)
        )
        block_hashes = np.append(block_hashes, np.zeros(len(sparse), np.uint64))
        sketch_columns = {
            "owner": set_idx,
            "band": band,
            "slack": slack,
            "in_common": np.maximum(num_filled_blocks - slack, 1),
        }
        return {
            **{
                name: values.astype(np.int32)[sketch_idx]
                for name, values in sketch_columns.items()
            },
            "place": block_idx.astype(np.int32),
            "key": chain(
                block_hashes,
                mix64(((band[sketch_idx] << 32) + block_idx).view(np.uint64)),
            ),
        }

    def holds(self, left: np.ndarray, right: np.ndarray) -> bool:
        intersection_size = len(np.intersect1d(left, right, assume_unique=True))
        return 100 * intersection_size >= self.percent * (
            len(left) + len(right) - intersection_size
        )

    def spanning_links(
        self, sets: ShingleSets, groups: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Find the connected components of ``groups``, where similar sets form the edges.

        Yields ``(group, root)`` for each non-root group, where ``root`` is the smallest group in its component.
        Sets that are already connected are never compared, so a cluster of near-duplicates takes linear time.
        """
        sketches = sets.folded_sketches()
        sizes = sets.sizes
        unvisited = np.argsort(groups, kind="stable")
        frontier: list[int] = []
        while len(unvisited):
            if frontier:
                current, reached_groups = frontier.pop(), set()
                distances = np.bitwise_count(
                    sketches[unvisited] ^ sketches[current]
                ).sum(axis=1, dtype=np.int64)
                is_candidate = distances * (100 + self.percent) <= (
                    sizes[unvisited] + sizes[current]
                ) * (100 - self.percent)
                for candidate in unvisited[is_candidate]:
                    if groups[candidate] not in reached_groups and self.holds(
                        sets[current], sets[candidate]
                    ):
                        reached_groups.add(groups[candidate])
                        yield groups[candidate], root
            else:
                root = groups[unvisited[0]]
                reached_groups = {root}
            if reached_groups:
                is_reached = np.isin(groups[unvisited], list(reached_groups))
                frontier += unvisited[is_reached].tolist()
                unvisited = unvisited[~is_reached]
