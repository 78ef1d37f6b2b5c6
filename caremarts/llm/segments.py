"""Find all maximal scoring segments of a sequence in linear time (Ruzzo and Tompa, 1999)."""

from typing import NamedTuple

import numpy as np


class _Candidate(NamedTuple):
    start: int
    end: int
    total_before: float
    total_after: float
    lower: int  # Index of the nearest preceding candidate with a lower total_before, or -1.


def find_maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """Return the start, exclusive end and sum of each maximal segment, from left to right.

    Maximal segments are defined recursively: take the segment with the highest sum, then repeat
    on either side until no positive sum remains. The Python loop only visits positive scores.
    """
    indices = np.flatnonzero(scores > 0)
    totals = np.cumsum(scores)[indices]
    candidates: list[_Candidate] = []
    for i, before, after in zip(
        indices.tolist(), (totals - scores[indices]).tolist(), totals.tolist()
    ):
        start, prev_index = i, len(candidates) - 1
        while prev_index >= 0:
            prev = candidates[prev_index]
            if prev.total_before < before:
                if prev.total_after >= after:
                    break
                start, before = prev.start, prev.total_before
                del candidates[prev_index:]
            prev_index = prev.lower
        candidates.append(_Candidate(start, i + 1, before, after, prev_index))
    return [
        (seg.start, seg.end, seg.total_after - seg.total_before) for seg in candidates
    ]
