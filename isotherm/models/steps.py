"""Detect step changes in a series from its same-day differences with neighbouring stations.

A pair's yearly difference is modelled as a baseline, plus the station's steps (common to all its
pairs), plus the neighbour's steps (specific to that pair). Model selection considers both kinds, so
a neighbour's relocation is not attributed to the station. All step sizes are estimated in a single
least-squares fit.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

# In tenths of a degree: the minimum daily and yearly standard deviations of a pair's difference,
# and the deviation from the pair's median beyond which a day counts as an error, not a shift.
_DAILY_NOISE = 15.0
_YEARLY_NOISE = 1.5
_GROSS_ERROR = 150.0


class PairYears(NamedTuple):
    """Yearly mean differences, centred on each pair's median and sorted by pair and year."""

    pair: np.ndarray
    year: np.ndarray
    difference: np.ndarray
    weight: np.ndarray


def aggregate_pair_years(
    pair: np.ndarray, year: np.ndarray, diff: np.ndarray
) -> PairYears:
    """Aggregate daily differences by pair and year. Pair indices must be contiguous from 0."""
    counts = np.bincount(pair)
    medians = diff[np.lexsort((diff, pair))][np.cumsum(counts) - counts + counts // 2]
    diff = diff - medians[pair]
    is_inlier = np.abs(diff) <= _GROSS_ERROR
    pair, diff = pair[is_inlier], diff[is_inlier]
    years, group_idx = np.unique(year[is_inlier], return_inverse=True)
    keys, group_idx, n_days = np.unique(
        pair * len(years) + group_idx, return_inverse=True, return_counts=True
    )
    means = np.bincount(group_idx, diff) / n_days
    sum_squares = np.bincount(pair, (diff - means[group_idx]) ** 2)
    pair, year = keys // len(years), years[keys % len(years)]
    daily_variance = sum_squares / np.maximum(np.bincount(pair, n_days - 1), 1)
    variance = (
        np.maximum(daily_variance[pair], _DAILY_NOISE**2) / n_days + _YEARLY_NOISE**2
    )
    # Drop single-year pairs: their baseline fits exactly, so they would only dilute other weights.
    is_multi_year = np.bincount(pair)[pair] > 1
    pair, year, means, variance, n_days = (
        column[is_multi_year] for column in (pair, year, means, variance, n_days)
    )
    # Half the noise in a difference comes from the station and does not average out over neighbours.
    group_idx = np.unique(year, return_inverse=True)[1]
    max_days = np.zeros(len(group_idx), int)
    np.maximum.at(max_days, group_idx, n_days)
    redundancy = (
        1 + np.bincount(group_idx, n_days)[group_idx] / max_days[group_idx]
    ) / 2
    return PairYears(pair, year, means, 1 / (variance * redundancy))


def detect_station_steps(pair_years: PairYears, min_z_score: float) -> dict[int, float]:
    """Return the station's step sizes, keyed by the first year after each step.

    A step must be covered by at least two pairs.
    """
    is_start = np.diff(pair_years.pair, prepend=-1) != 0
    first_year = pair_years.year[is_start]
    last_year = pair_years.year[np.roll(is_start, -1)]
    years = np.unique(pair_years.year)
    years = years[
        ((first_year[:, None] < years) & (years <= last_year[:, None])).sum(axis=0) >= 2
    ]
    if not len(years):
        return {}
    columns = np.column_stack(
        [pair_years.year[:, None] >= years, pair_years.difference]
    )
    # Penalize station steps slightly more, so that ties attribute the step to the neighbour.
    penalties = min_z_score**2 + 1e-3 * (
        np.arange(len(years) + len(is_start)) < len(years)
    )
    selected = _best_subset(
        lambda steps: _fit_step_sizes(columns, pair_years.weight, is_start, steps)[1]
        - penalties
    )
    sizes = _fit_step_sizes(columns, pair_years.weight, is_start, selected)[0]
    return {int(years[idx]): float(size) for idx, size in sizes.items()}


def _fit_step_sizes(
    columns: np.ndarray, weight: np.ndarray, is_start: np.ndarray, steps: list[int]
) -> tuple[dict[int, float], np.ndarray]:
    """Return the station's fitted step sizes and each candidate step's reduction in squared error.

    ``columns`` holds an indicator per candidate station step, followed by the differences. Indices
    in ``steps`` refer first to those indicators, then to the row where a neighbour's step begins.
    A neighbour's step only splits its pair into segments with separate means, so the cost is linear
    in the number of pairs.
    """
    n_indicators = columns.shape[1] - 1
    is_start = is_start.copy()
    station_steps = [step for step in steps if step < n_indicators]
    is_start[[step - n_indicators for step in steps if step >= n_indicators]] = True
    starts = np.flatnonzero(is_start)
    segment_idx = np.cumsum(is_start) - 1
    segment_weights = np.add.reduceat(weight, starts)
    segment_means = (
        np.add.reduceat(columns * weight[:, None], starts) / segment_weights[:, None]
    )
    centred = columns - segment_means[segment_idx]
    weighted = centred[:, [*station_steps, n_indicators]] * weight[:, None]
    # Each segment sums to zero, so its suffix sum is the negated sum of all preceding rows.
    products = np.vstack(
        [centred[:, :-1].T @ weighted, weighted - np.cumsum(weighted, axis=0)]
    )
    gram, rhs = products[:, :-1], products[:, -1]
    prefix_weight = np.cumsum(weight) - weight
    prefix_weight -= prefix_weight[starts][segment_idx]
    squared_norms = np.append(
        weight @ centred[:, :-1] ** 2,
        prefix_weight * (1 - prefix_weight / segment_weights[segment_idx]),
    )
    gram_inv = np.linalg.inv(gram[station_steps])
    sizes = gram_inv @ rhs[station_steps]
    precision = squared_norms - (gram @ gram_inv * gram).sum(axis=1)
    is_independent = precision > 1e-9 * weight.sum()
    sse_reduction = np.divide(
        (rhs - gram @ sizes) ** 2, precision, np.zeros(len(gram)), where=is_independent
    )
    return dict(zip(station_steps, sizes)), sse_reduction


def _best_subset(compute_gains: Callable[[list[int]], np.ndarray]) -> list[int]:
    """Greedily add, swap and drop steps while the penalized squared error decreases."""
    selected, visited = [], set()
    while frozenset(selected) not in visited:
        visited.add(frozenset(selected))
        for dropped in (*selected, None):
            remaining = [step for step in selected if step != dropped]
            gains = compute_gains(remaining)
            selected = (
                [*remaining, int(gains.argmax())] if gains.max() > 0 else remaining
            )
    return selected
