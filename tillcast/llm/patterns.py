"""Plan how many sequences to build with each packing pattern, given a length histogram."""

from bisect import bisect_left, insort
from collections import Counter, defaultdict
from typing import NamedTuple

import numpy as np

PRICING_PASSES = 12
GRADIENT_STEPS = 150


class Pattern(NamedTuple):
    """A layout for ``repeats`` sequences, each with ``copies[length]`` pieces of each length."""

    copies: dict[int, int]
    repeats: int


def plan_patterns(histogram: np.ndarray) -> list[Pattern]:
    """Return patterns that together hold exactly ``histogram[length]`` pieces of each length.

    The last index of the histogram is the sequence capacity. Repeat counts for all exact-fit
    patterns of up to three pieces are fitted by non-negative least squares and rounded. Remaining
    pieces are packed with best-fit decreasing. Runtime and plan size depend on the capacity, not
    on the number of pieces.
    """
    candidates = find_exact_fit_patterns(histogram)
    fitted_repeats = fit_repeats(candidates, histogram)
    remaining = histogram.copy()
    plan = []
    for idx in np.argsort(-fitted_repeats, kind="stable")[
        : np.count_nonzero(fitted_repeats > 0.5)
    ]:
        copies = Counter(length for length in candidates[idx].tolist() if length)
        max_repeats = min(
            remaining[length] // count for length, count in copies.items()
        )
        if repeats := int(min(round(fitted_repeats[idx]), max_repeats)):
            plan.append(Pattern(dict(copies), repeats))
            for length, count in copies.items():
                remaining[length] -= count * repeats
    return plan + best_fit_decreasing(remaining)


def find_exact_fit_patterns(histogram: np.ndarray) -> np.ndarray:
    """Return all descending triples of observed lengths (0 for no piece) that sum to capacity."""
    capacity = len(histogram) - 1
    is_present = histogram > 0
    is_present[0] = True
    triples = [np.empty((0, 3), np.int64)]
    for longest in np.flatnonzero(is_present):
        remaining = capacity - longest
        middle = np.arange((remaining + 1) // 2, min(longest, remaining) + 1)
        middle = middle[is_present[middle] & is_present[remaining - middle]]
        triples.append(
            np.column_stack([np.full(len(middle), longest), middle, remaining - middle])
        )
    return np.concatenate(triples)


def fit_repeats(patterns: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Fit non-negative repeat counts to the histogram, minimizing the squared error in tokens.

    An active set keeps the solution sparse enough to round. Each pass adds the steepest-descent
    pattern for every length, solves over the active set, and drops patterns that reach zero.
    """
    weights = np.linspace(0, 1, len(histogram)) ** 2
    repeats = np.zeros(len(patterns))
    for _ in range(PRICING_PASSES):
        active = repeats > 0
        residuals = weights * (
            histogram
            - _count_pieces_per_length(patterns[active], repeats[active], histogram)
        )
        descent = np.where(active, 0, residuals[patterns].sum(axis=1))
        active[_steepest_per_length(patterns, descent, len(histogram))] = True
        repeats[active] = _projected_gradient_descent(
            patterns[active], repeats[active], histogram, weights
        )
    return repeats


def _steepest_per_length(
    patterns: np.ndarray, descent: np.ndarray, n_lengths: int
) -> np.ndarray:
    max_descent = np.full(n_lengths, 1e-9)
    selected = np.full(n_lengths, -1)
    for lengths in patterns.T:
        np.maximum.at(max_descent, lengths, descent)
        best_indices = np.flatnonzero(descent == max_descent[lengths])
        selected[lengths[best_indices]] = best_indices
    return selected[selected >= 0]


def _count_pieces_per_length(
    patterns: np.ndarray, repeats: np.ndarray, histogram: np.ndarray
) -> np.ndarray:
    return np.bincount(patterns.ravel(), np.repeat(repeats, 3), len(histogram))


def _projected_gradient_descent(
    patterns: np.ndarray,
    repeats: np.ndarray,
    histogram: np.ndarray,
    weights: np.ndarray,
) -> np.ndarray:
    """Run accelerated projected gradient descent with a per-pattern step size of 1 / curvature."""
    first, second, third = np.ascontiguousarray(patterns.T)

    def sum_per_pattern(per_length: np.ndarray) -> np.ndarray:
        return per_length[first] + per_length[second] + per_length[third]

    curvature = sum_per_pattern(
        weights * _count_pieces_per_length(patterns, np.ones(len(patterns)), histogram)
    )
    lookahead = repeats
    for step in range(GRADIENT_STEPS):
        descent = sum_per_pattern(
            weights
            * (histogram - _count_pieces_per_length(patterns, lookahead, histogram))
        )
        previous = repeats
        repeats = np.maximum(lookahead + descent / curvature, 0)
        lookahead = repeats + step / (step + 3) * (repeats - previous)
    return repeats


def best_fit_decreasing(histogram: np.ndarray) -> list[Pattern]:
    """Run best-fit decreasing bin packing, filling sequences with identical contents in bulk."""
    capacity = len(histogram) - 1
    free_spaces: list[int] = []
    by_free_space: dict[int, list[Pattern]] = defaultdict(list)

    def add_pattern(pattern: Pattern, free_space: int) -> None:
        if pattern.repeats:
            insort(free_spaces, free_space)
            by_free_space[free_space].append(pattern)

    add_pattern(Pattern({}, int(histogram.sum())), capacity)
    for length in range(capacity, 0, -1):
        remaining = int(histogram[length])
        while remaining:
            free_space = free_spaces.pop(bisect_left(free_spaces, length))
            best_fit = by_free_space[free_space].pop()
            count = min(free_space // length, remaining)
            n_filled = min(best_fit.repeats, remaining // count)
            add_pattern(
                Pattern({**best_fit.copies, length: count}, n_filled),
                free_space - count * length,
            )
            add_pattern(
                Pattern(best_fit.copies, best_fit.repeats - n_filled), free_space
            )
            remaining -= count * n_filled
    return [
        pattern
        for free_space in sorted(by_free_space)
        for pattern in by_free_space[free_space]
        if pattern.copies
    ]
