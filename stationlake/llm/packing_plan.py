"""Plans sequence packing from a length histogram using non-negative least squares (Krell et al., 2021).

The cost depends only on the sequence length, not on the number of documents.
"""

from bisect import bisect_left, insort
from collections import Counter

import numpy as np

Pattern = tuple[int, ...]
"""The piece lengths packed into one sequence, in descending order."""

_MAX_STEPS_PER_LENGTH = 8


def plan_sequences(histogram: np.ndarray) -> dict[Pattern, int]:
    """Return the number of sequences per pattern needed to pack ``histogram[n]`` pieces of each length ``n``.

    A sequence holds ``len(histogram) - 1`` tokens. Repeat counts of full patterns are fitted to the histogram,
    rounded down and capped by the available pieces. The remaining pieces are packed with best-fit decreasing.
    """
    capacity = len(histogram) - 1
    remaining = histogram.astype(np.int64)
    plan = Counter({(capacity,): int(remaining[capacity])})
    remaining[capacity] = 0

    patterns = enumerate_full_patterns(remaining > 0)
    # The cost of an unfitted piece is its length, so residuals for longer pieces are weighted more heavily.
    weights = np.sqrt(np.arange(capacity + 1) / capacity)
    repeats = np.floor(fit_repeat_counts(patterns, remaining, weights) + 1e-6).astype(
        np.int64
    )
    for index in np.flatnonzero(repeats):
        pattern = tuple(length for length in patterns[index].tolist() if length)
        count = int(
            min(
                repeats[index],
                *(
                    remaining[length] // occurrences
                    for length, occurrences in Counter(pattern).items()
                ),
            )
        )
        np.subtract.at(remaining, list(pattern), count)
        plan[pattern] += count
    return dict(plan + pack_residuals(remaining))


def enumerate_full_patterns(length_mask: np.ndarray) -> np.ndarray:
    """Return all combinations of two or three available lengths that exactly fill a sequence, as zero-padded rows."""
    capacity = len(length_mask) - 1
    lengths = np.flatnonzero(length_mask)[::-1]
    first, second = (
        grid.ravel()
        for grid in np.meshgrid(
            lengths, lengths[2 * lengths <= capacity], indexing="ij"
        )
    )
    third = capacity - first - second
    candidates = np.stack([first, second, third], axis=1)[
        (first >= second) & (second >= third) & (third >= 0)
    ]
    return candidates[length_mask[candidates[:, 2]] | (candidates[:, 2] == 0)]


def fit_repeat_counts(
    patterns: np.ndarray, histogram: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return the non-negative repeat counts that minimize the weighted squared error against the histogram.

    Uses the Lawson-Hanson active-set method. The solution has no more patterns than there are lengths, so the
    rounding error is small. ``weights[0]`` must be 0.
    """
    active_set = _ActiveSet(patterns, weights, histogram * weights)
    tolerance = 1e-9 * max(1, histogram.max())
    repeats = np.zeros(len(patterns))
    for _ in range(_MAX_STEPS_PER_LENGTH * len(histogram) * bool(len(patterns))):
        gradient = active_set.gradient(repeats)
        if gradient.max() <= tolerance or not active_set.add(int(gradient.argmax())):
            break
        while (solution := active_set.solve()).min(initial=1) <= 0:
            current = repeats[active_set.members]
            infeasible = np.flatnonzero(solution <= 0)
            step_sizes = current[infeasible] / np.maximum(
                current[infeasible] - solution[infeasible], 1e-300
            )
            repeats[active_set.members] = np.maximum(
                current + step_sizes.min() * (solution - current), 0
            )
            repeats[active_set.remove(infeasible[step_sizes.argmin()])] = 0
        repeats[active_set.members] = solution
    return repeats


class _ActiveSet:
    """Tracks the active patterns and their inverse Gram matrix, applying rank-one updates in batches."""

    _BATCH = 32

    def __init__(self, patterns: np.ndarray, weights: np.ndarray, target: np.ndarray):
        self._lengths = np.ascontiguousarray(patterns.T)
        self._weights = weights
        self._target = target
        self._correlation = (weights * target)[self._lengths].sum(axis=0)
        self._slots = np.full(len(weights), -1)
        self._inverse = np.zeros((len(weights), len(weights)))
        self._changes, self._scales = np.zeros((self._BATCH, len(weights))), np.zeros(
            self._BATCH
        )
        self._pending = 0
        self._solution = np.zeros(len(weights))

    @property
    def members(self) -> np.ndarray:
        return self._slots[self._slots >= 0]

    def solve(self) -> np.ndarray:
        """Return the unconstrained least-squares repeat counts of the active patterns, which may be negative."""
        return self._solution[self._slots >= 0]

    def gradient(self, repeats: np.ndarray) -> np.ndarray:
        """Return the negative loss gradient per pattern; larger values improve the fit more."""
        members = self.members
        fitted_counts = np.bincount(
            self._lengths[:, members].ravel(),
            np.tile(repeats[members], 3),
            len(self._weights),
        )
        return (
            ((self._target - fitted_counts * self._weights) * self._weights)
            .take(self._lengths)
            .sum(axis=0)
        )

    def add(self, pattern_idx: int) -> bool:
        """Add a pattern unless it is linearly dependent on the active patterns. Return whether it was added."""
        column = (
            np.bincount(self._lengths[:, pattern_idx], minlength=len(self._weights))
            * self._weights**2
        )
        gram_column = column[self._lengths[:, self._slots]].sum(axis=0) * (
            self._slots >= 0
        )
        nonzero_slots = np.flatnonzero(gram_column)
        update_vector = gram_column[nonzero_slots] @ self._inverse_rows(nonzero_slots)
        schur_complement = (
            column[self._lengths[:, pattern_idx]].sum() - gram_column @ update_vector
        )
        if schur_complement < 1e-10:
            return False
        slot = self._slots.argmin()
        self._slots[slot], update_vector[slot] = pattern_idx, -1
        self._update(update_vector, 1 / schur_complement)
        return True

    def remove(self, member_idx: int) -> int:
        """Remove the entry at ``member_idx`` in ``members`` and return its pattern index."""
        slot = np.flatnonzero(self._slots >= 0)[member_idx]
        update_vector = self._inverse_rows(np.array([slot]))[0]
        self._update(update_vector, -1 / update_vector[slot])
        pattern_idx, self._slots[slot] = self._slots[slot], -1
        return pattern_idx

    def _inverse_rows(self, slots: np.ndarray) -> np.ndarray:
        return (
            self._inverse[slots]
            + (self._changes[:, slots].T * self._scales) @ self._changes
        )

    def _update(self, update_vector: np.ndarray, scale: float) -> None:
        correlation = self._correlation[self._slots] * (self._slots >= 0)
        self._solution += update_vector * (scale * (update_vector @ correlation))
        self._changes[self._pending], self._scales[self._pending] = update_vector, scale
        self._pending += 1
        if self._pending == self._BATCH:
            self._inverse += (self._changes.T * self._scales) @ self._changes
            self._scales[:], self._pending = 0, 0


def pack_residuals(histogram: np.ndarray) -> Counter[Pattern]:
    """Pack pieces with best-fit decreasing. Identical sequences are filled in bulk, so counts can be of any size."""
    capacity = len(histogram) - 1
    sequences: list[tuple[int, Pattern, int]] = []
    for length in np.flatnonzero(histogram)[::-1].tolist():
        remaining = int(histogram[length])
        while remaining:
            best_fit_idx = bisect_left(sequences, (length,))
            free_space, pattern, count = (
                sequences.pop(best_fit_idx)
                if best_fit_idx < len(sequences)
                else (capacity, (), remaining)
            )
            per_sequence = min(free_space // length, remaining)
            num_filled = min(count, remaining // per_sequence)
            insort(
                sequences,
                (
                    free_space - per_sequence * length,
                    pattern + (length,) * per_sequence,
                    num_filled,
                ),
            )
            if pattern and num_filled < count:
                insort(sequences, (free_space, pattern, count - num_filled))
            remaining -= per_sequence * num_filled
    plan: Counter[Pattern] = Counter()
    for _, pattern, count in sequences:
        plan[pattern] += count
    return plan
