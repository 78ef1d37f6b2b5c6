"""In-task comparison and splitting for ``find_similar_sets``, for a bucket that fits in one task.

The items of the bucket's sets are flattened into one array, smallest set first. A sub-bucket member
is represented by the position, in that array, of the last item of the sub-bucket's prefix.

This module is pickled by value for the executors, so it imports nothing from the library.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa

# Pairs and sub-buckets are processed in batches of about this many array elements.
_BATCH = 2**20

# A task cannot see which sets already have enough peers from other tasks, so its splits may be
# wasted. After generating this many members per item, it falls back to join-based splitting.
_MEMBERS_PER_ITEM = 256


def search_bucket(
    members: pa.Table, depth: int, threshold: Fraction, peers: int, bucket_size: int
) -> pa.Table:
    """Return the peers in a bucket and its sub-buckets, with the ``depth`` each was first found at.

    If the member budget is exceeded, return a single row marking the bucket as ``unfinished``.
    """
    members = members.sort_by("id", null_placement="at_start")
    id_ranks = np.argsort(members["size"].to_numpy(), kind="stable")
    members = members.take(id_ranks)
    sets = _BucketSets(members, threshold)
    num_sets = len(members)
    satisfied_depth = np.full(num_sets, np.iinfo(np.int32).max)
    member_budget = _MEMBERS_PER_ITEM * len(sets.items)
    results = []

    positions = sets.starts + members["passed"].to_numpy() - 1
    pending = [(depth, np.zeros(num_sets, np.int64), positions, np.empty(0, np.int64))]
    while pending:
        level, bucket, positions, seen_pairs = pending.pop()
        if level > depth:
            bucket, positions = sets.split(bucket, positions, level)
        member_budget -= len(positions)
        if member_budget < 0:
            null_id = pa.nulls(1, members["id"].type)
            return _rows(null_id, null_id, [None], [None], members["bucket"][:1])

        set_idx = sets.owners[positions]
        counts = np.bincount(bucket)
        start = (np.cumsum(counts) - counts)[bucket]
        is_oversized = (counts > bucket_size)[bucket]
        size = sets.sizes[set_idx]
        max_peer_size = sets.largest_partner(positions, level)
        # Offset buckets into disjoint ranges so one binary search and one running max cover all.
        offset = bucket * (max(size.max(), max_peer_size.max()) + 1)
        num_eligible = (
            np.searchsorted(offset + size, offset + max_peer_size, "right") - start
        )
        size_limit = (
            np.maximum.accumulate(offset + max_peer_size)[start + num_eligible - 1]
            - offset
        )
        probes = np.flatnonzero(
            (satisfied_depth[set_idx] >= level)
            & (num_eligible > 0)
            & (size_limit >= size)
        )
        num_candidates = np.where(
            is_oversized, np.minimum(num_eligible, peers + 1), num_eligible
        )[probes]

        matches = []
        for batch in _batch_by_cost(num_candidates):
            one = np.repeat(probes[batch], num_candidates[batch])
            other = _concat_ranges(start[probes[batch]], num_candidates[batch])
            is_candidate = (max_peer_size[other] >= size[one]) & (one != other)
            matched = sets.matches(
                set_idx[one[is_candidate]], set_idx[other[is_candidate]]
            )
            matches.append(_select_top_pairs(*matched, id_ranks, peers))
        pairs, similarity = _select_top_pairs(
            *map(np.concatenate, zip(*matches)), id_ranks, peers
        )
        results.append((pairs, similarity, np.full(len(pairs), level)))

        seen_pairs = _dedup_sorted(np.concatenate([seen_pairs, pairs]))
        is_satisfied = np.bincount(seen_pairs // num_sets, minlength=num_sets) >= peers
        satisfied_depth[is_satisfied] = np.minimum(satisfied_depth[is_satisfied], level)
        seen_pairs = seen_pairs[satisfied_depth[seen_pairs // num_sets] > level]

        unsatisfied = probes[
            is_oversized[probes] & (satisfied_depth[set_idx[probes]] > level)
        ]
        fanout = sets.choices(positions, level + 1)
        should_split = (
            np.bincount(bucket[unsatisfied], minlength=len(counts))[bucket] > 0
        ) & (fanout > 0)
        if should_split.any():
            bucket, positions = bucket[should_split], positions[should_split]
            batches = _batch_by_cost(fanout[should_split], bucket)
            pending += [
                (level + 1, bucket[batch], positions[batch], seen_pairs)
                for batch in batches
            ]

    pairs, similarity, levels = map(np.concatenate, zip(*results))
    selected = np.argsort(levels, kind="stable")
    selected = selected[
        levels[selected] <= satisfied_depth[pairs[selected] // num_sets]
    ]
    selected = selected[np.unique(pairs[selected], return_index=True)[1]]
    ids = [members["id"].take(side) for side in np.divmod(pairs[selected], num_sets)]
    return _rows(
        *ids,
        similarity[selected],
        levels[selected],
        pa.nulls(len(selected), pa.int64())
    )


class _BucketSets:
    """The sets of a bucket, indexed from 0. A pair is encoded as ``one * len(sizes) + other``."""

    def __init__(self, members: pa.Table, threshold: Fraction):
        self.items = (
            members["items"].combine_chunks().flatten().to_numpy().astype(np.int64)
        )
        self.sizes = members["size"].to_numpy().astype(np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.owners = np.repeat(np.arange(len(members)), self.sizes)
        self._top = threshold.numerator
        self._total = threshold.numerator + threshold.denominator
        self._has_id = members["id"].is_valid().to_numpy()
        self._last = self.starts + self.sizes - 1
        self._slack_end = self.starts + members["slack"].to_numpy() - 1
        self._width = self.items.max() + 1
        self._held = self.owners * self._width + self.items
        bits = np.uint64(1) << (self.items % 64).astype(np.uint64)
        self._masks = np.bitwise_or.reduceat(bits, self.starts)

    def largest_partner(self, positions: np.ndarray, depth: int) -> np.ndarray:
        """Return each member's maximum peer size, assuming all its remaining items are shared."""
        set_idx = self.owners[positions]
        return (
            depth + self._last[set_idx] - positions
        ) * self._total // self._top - self.sizes[set_idx]

    def choices(self, positions: np.ndarray, depth: int) -> np.ndarray:
        """Count each member's remaining items that could be its ``depth``-th shared item."""
        set_idx = self.owners[positions]
        return (
            np.minimum(self._slack_end[set_idx] + depth, self._last[set_idx])
            - positions
        )

    def split(
        self, bucket: np.ndarray, positions: np.ndarray, depth: int
    ) -> tuple[np.ndarray, ...]:
        """Return zero-based sub-bucket ids and member positions, smallest set first in each."""
        fanout = self.choices(positions, depth)
        positions = _concat_ranges(positions + 1, fanout)
        split_keys = np.repeat(bucket, fanout) * self._width + self.items[positions]
        order = np.argsort(split_keys, kind="stable")
        return (
            np.cumsum(np.diff(split_keys[order], prepend=-1) != 0) - 1,
            positions[order],
        )

    def matches(self, one: np.ndarray, other: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the distinct pairs that meet the threshold, and their exact Jaccard similarity."""
        # Bitmap filter: each bit that differs between two masks implies an item in only one set.
        size_sum = self.sizes[one] + self.sizes[other]
        max_overlap = (
            size_sum - np.bitwise_count(self._masks[one] ^ self._masks[other])
        ) // 2
        is_candidate = max_overlap * self._total >= size_sum * self._top
        pairs = _dedup_sorted(one[is_candidate] * len(self.sizes) + other[is_candidate])

        one, other = np.divmod(pairs, len(self.sizes))
        lengths = self.sizes[other]
        overlap = np.zeros(len(pairs), np.int64)
        for batch in _batch_by_cost(lengths):
            keys = np.repeat(one[batch] * self._width, lengths[batch])
            keys += self.items[
                _concat_ranges(self.starts[other[batch]], lengths[batch])
            ]
            is_shared = (
                self._held.take(np.searchsorted(self._held, keys), mode="clip") == keys
            )
            overlap[batch] = np.add.reduceat(
                is_shared, np.cumsum(lengths[batch]) - lengths[batch]
            )
        size_sum = self.sizes[one] + lengths
        is_peer = overlap * self._total >= size_sum * self._top
        is_peer &= self._has_id[one] & self._has_id[other]
        return pairs[is_peer], (overlap / (size_sum - overlap))[is_peer]


def _select_top_pairs(
    pairs: np.ndarray, similarity: np.ndarray, id_ranks: np.ndarray, peers: int
) -> tuple[np.ndarray, ...]:
    """Return each set's top ``peers`` distinct pairs by similarity, breaking ties by lowest id."""
    pairs, unique_idx = np.unique(pairs, return_index=True)
    one, other = np.divmod(pairs, len(id_ranks))
    order = np.lexsort((id_ranks[other], -similarity[unique_idx], one))
    selected = order[np.arange(len(one)) - np.searchsorted(one, one) < peers]
    return pairs[selected], similarity[unique_idx[selected]]


def _dedup_sorted(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.diff(values, prepend=-1) != 0]


def _concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(
        lengths.sum()
    )


def _batch_by_cost(costs: np.ndarray, groups: np.ndarray | None = None) -> list[slice]:
    """Return consecutive slices costing about ``_BATCH`` each, keeping sorted ``groups`` intact."""
    boundaries = np.searchsorted(
        np.cumsum(costs), np.arange(_BATCH, costs.sum(), _BATCH)
    )
    if groups is not None:
        boundaries = np.searchsorted(groups, groups[boundaries])
    starts = sorted({0, *boundaries.tolist()})
    return [slice(start, end) for start, end in zip(starts, [*starts[1:], len(costs)])]


def _rows(ids, peer_ids, similarity, depth, unfinished) -> pa.Table:
    measures = pa.array(similarity, pa.float64()), pa.array(depth, pa.int32())
    names = ["id", "peer_id", "similarity", "depth", "unfinished"]
    return pa.table([ids, peer_ids, *measures, unfinished], names)
