"""Find all maximal-scoring segments of a sequence in linear time (Ruzzo and Tompa 1999)."""

from typing import NamedTuple

import numpy as np


class Segment(NamedTuple):
    start: int
    stop: int
    score: float


class _Candidate(NamedTuple):
    start: int
    stop: int
    total_before: float
    total_after: float
    # Index of the nearest earlier candidate with a lower ``total_before``. These back-pointers keep the scan linear.
    lower: int


def find_maximal_segments(scores: np.ndarray) -> list[Segment]:
    """Return, in order, segments that outscore all their proper subsegments and are not inside a longer such segment."""
    prefix_sums = np.concatenate([[0.0], np.cumsum(scores)])
    candidates: list[_Candidate] = []
    for position in np.flatnonzero(scores > 0).tolist():
        start = position
        total_before = prefix_sums.item(position)
        total_after = prefix_sums.item(position + 1)
        previous_index = len(candidates) - 1
        while previous_index >= 0:
            previous = candidates[previous_index]
            if previous.total_before < total_before:
                if previous.total_after >= total_after:
                    break
                start = previous.start
                total_before = previous.total_before
                del candidates[previous_index:]
            previous_index = previous.lower
        candidates.append(
            _Candidate(start, position + 1, total_before, total_after, previous_index)
        )
    return [
        Segment(c.start, c.stop, c.total_after - c.total_before) for c in candidates
    ]
