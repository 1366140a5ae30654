"""The in-task arithmetic of gradient-boosted trees with logistic loss.

The method is second-order boosting on quantile histograms (Chen and Guestrin, KDD 2016). One series
is too small to keep NumPy busy, so the trees of many series grow side by side in shared arrays. No
sum mixes two series and random draws depend only on a row's position, so a model is the same
whichever series it was grown with.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

# A bin number takes one byte.
MAX_BINS = 256
L2_PENALTY = 1.0
MIN_GAIN = 1e-6
LEAF = -1

# Splits are first ruled out in runs of so many neighbouring bins.
BINS_PER_BLOCK = 16
NUM_BIN_BLOCKS = MAX_BINS // BINS_PER_BLOCK
# So many rows go down a finished tree together.
ROW_BATCH_SIZE = 16_384

# A model is an array of these nodes: tree after tree, each in breadth-first order. A row goes right
# where its feature exceeds the threshold, and the value of the leaf it reaches adds to its log-odds.
NODE_DTYPE = np.dtype(
    [
        ("depth", "i4"),
        ("feature", "i4"),
        ("threshold", "f8"),
        ("gain", "f8"),
        ("value", "f8"),
    ]
)


class TreeParams(NamedTuple):
    """Settings of a fit. The defaults are those of the daily models."""

    n_estimators: int = 200
    max_depth: int = 5
    learning_rate: float = 0.05
    subsample: float = 0.5
    colsample_bytree: float = 0.8
    min_child_weight: float = 1.0
    seed: int = 42
    bins: int = MAX_BINS

    @property
    def schedule(self) -> tuple[int, float, int, int]:
        """The settings that fits must have in common to be grown side by side."""
        return self.n_estimators, self.colsample_bytree, self.seed, self.bins


class Sample(NamedTuple):
    """The rows of one series in date order. Only the first ``train_rows`` are learnt from."""

    features: np.ndarray
    labels: np.ndarray
    train_rows: int
    class_weight: float = 1.0
    params: TreeParams = TreeParams()


def probability(log_odds: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        return 1 / (1 + np.exp(-log_odds))


def fit(
    samples: Sequence[Sample], staged: bool | Sequence[int] = False
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Fit samples of one ``schedule``. Gives each one's model, and a matrix of log-odds for all its rows.

    The matrix has a line for the last tree, after one for each smaller number of trees in ``staged``, or for all.
    """
    ((trees, column_share, seed, n_bins),) = {
        sample.params.schedule for sample in samples
    }
    if any(len(sample.features) != len(sample.labels) for sample in samples):
        raise ValueError("every row needs one label")
    params = TreeParams(*np.array([sample.params for sample in samples], np.float32).T)
    edges = np.stack(
        [_bin_edges(sample.features[: sample.train_rows], n_bins) for sample in samples]
    )
    bins = np.concatenate(
        [to_bins(sample.features, own) for sample, own in zip(samples, edges)]
    ).T.copy()
    sizes = [len(sample.labels) for sample in samples]
    owner = np.repeat(np.arange(len(samples)), sizes)
    position = np.concatenate([np.arange(size) for size in sizes])
    trains = position < np.repeat([sample.train_rows for sample in samples], sizes)
    bag_chance = trains * params.subsample[owner]
    labels = np.concatenate([sample.labels for sample in samples])
    weights = np.where(
        labels == 1, np.repeat([sample.class_weight for sample in samples], sizes), 1.0
    )

    kept = stage_tree_counts(trees, staged)
    log_odds = np.zeros(len(labels))
    stages = np.zeros((len(kept), len(labels)))
    levels = []
    for tree in range(trees):
        random = np.random.default_rng([seed, tree])
        columns = sample_columns(random, len(bins), column_share)
        bag = np.flatnonzero(random.random(max(sizes)).take(position) < bag_chance)
        chance = probability(log_odds.take(bag))
        weight = weights.take(bag)
        gradients = weight * (chance - labels.take(bag))
        hessians = weight * chance * (1 - chance)
        if not np.isfinite(gradients).all():
            raise ValueError("the gradients are not finite")
        # Gradient and hessian travel as one complex number, so that a single pass sums both.
        grown, step = _grow_trees(
            bins, owner, bag, gradients + 1j * hessians, columns, params, n_bins
        )
        levels += grown
        log_odds += step
        if tree + 1 in kept:
            stages[kept.index(tree + 1)] = log_odds

    series, *fields = map(np.concatenate, zip(*levels))
    levels.clear()
    places = np.split(
        np.argsort(series, kind="stable"), np.bincount(series).cumsum()[:-1]
    )
    models = [
        _build_model(own_edges, [field[own] for field in fields])
        for own_edges, own in zip(edges, places)
    ]
    return list(zip(models, np.split(stages, np.cumsum(sizes)[:-1], axis=1)))


def _build_model(edges: np.ndarray, fields: Sequence[np.ndarray]) -> np.ndarray:
    """The nodes of one series, each split with the upper edge of its last left bin as its threshold."""
    depth, feature, cut, gain, value = fields
    threshold = np.where(feature == LEAF, 0, edges[cut, feature])
    return np.rec.fromarrays(
        [depth, feature, threshold, gain, value], dtype=NODE_DTYPE
    ).view(NODE_DTYPE, np.ndarray)


def stage_tree_counts(trees: int, staged: bool | Sequence[int]) -> list[int]:
    """The number of trees behind each line of log-odds that ``fit`` gives."""
    return [
        number
        for number in range(1, trees)
        if staged is True or number in (staged or ())
    ] + [trees]


def predict(nodes: np.ndarray, features: np.ndarray) -> np.ndarray:
    """The log-odds that a model gives to each row of ``features``."""
    return sum(predict_per_tree(nodes, features), np.zeros(len(features)))


def predict_per_tree(nodes: np.ndarray, features: np.ndarray) -> np.ndarray:
    """A line per tree of a model, with what it adds to the log-odds of each row of ``features``."""
    splits = nodes["feature"] != LEAF
    roots = nodes["depth"] == 0
    # In breadth-first order every earlier root and every earlier pair of children comes first.
    left = roots.cumsum() + 2 * (splits.cumsum() - 1)
    # Rows in a leaf stay there: it leads to itself, and no value exceeds its threshold.
    target = np.where(splits, left, np.arange(len(nodes)))
    tested = np.where(splits, nodes["feature"], 0).astype(int)
    threshold = np.where(splits, nodes["threshold"], np.inf)
    values = features.ravel()
    row_starts = np.arange(len(features)) * features.shape[1]
    at = np.repeat(np.flatnonzero(roots)[:, None], len(features), axis=1)
    for _ in range(nodes["depth"].max(initial=0)):
        at = target.take(at) + (
            values.take(row_starts + tested.take(at)) > threshold.take(at)
        )
    return nodes["value"].take(at)


def to_bins(features: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """The number of each value's bin, given the rising upper ``edges`` of each feature, the last of them infinite."""
    if len(edges) > MAX_BINS:
        raise ValueError(f"there can be at most {MAX_BINS} bins")
    return np.column_stack(list(map(np.searchsorted, edges.T, features.T))).astype(
        np.uint8
    )


def sample_columns(random: np.random.Generator, width: int, share: float) -> np.ndarray:
    """The features that one tree may split on."""
    return np.sort(random.permutation(width)[: max(1, int(share * width))])


def leaf_values(totals: np.ndarray, learning_rate: np.ndarray | float) -> np.ndarray:
    """What leaves add to the log-odds, from their summed gradients (real part) and hessians (imaginary part)."""
    return -learning_rate * totals.real / (totals.imag + L2_PENALTY)


def find_best_splits(
    sums: np.ndarray, totals: np.ndarray, min_weight: np.ndarray
) -> tuple[np.ndarray, ...]:
    """The nodes worth splitting, with the column, last left bin and loss reduction of their best split.

    ``sums`` holds the slopes up to each bin, by node, column and bin.
    """
    scores = _split_scores(sums.reshape(len(totals), -1), totals, min_weight)
    best = scores.argmax(axis=1)
    gain = scores[np.arange(len(best)), best] - _leaf_score(totals)
    chosen = np.flatnonzero(gain > MIN_GAIN)
    return chosen, *np.divmod(best[chosen], sums.shape[-1]), gain[chosen]


def _leaf_score(sums: np.ndarray) -> np.ndarray:
    """The loss reduction of giving rows with these summed slopes a leaf of their own."""
    return sums.real**2 / (sums.imag + L2_PENALTY)


def _split_scores(
    left: np.ndarray, totals: np.ndarray, min_weight: np.ndarray
) -> np.ndarray:
    """Per node and sum of slopes that goes ``left``, the ``_score`` of both sides; 0 if one of them is too light."""
    gradients = left.real.copy()
    hessians = left.imag.copy()
    other_gradients = totals.real[:, None] - gradients
    other_hessians = totals.imag[:, None] - hessians
    scores = gradients**2 / (hessians + L2_PENALTY) + other_gradients**2 / (
        other_hessians + L2_PENALTY
    )
    return scores * (np.minimum(hessians, other_hessians) >= min_weight[:, None])


def _bin_edges(features: np.ndarray, n_bins: int) -> np.ndarray:
    """Upper edges of equally filled bins per feature, halfway between neighbouring values."""
    ordered = np.sort(features, axis=0)
    above = np.maximum(np.arange(1, n_bins) * len(ordered) // n_bins, 1)
    return np.vstack(
        [
            ordered[above - 1] / 2 + ordered[above] / 2,
            np.full(features.shape[1], np.inf),
        ]
    )


def _grow_trees(
    bins: np.ndarray,
    owner: np.ndarray,
    bag: np.ndarray,
    slopes: np.ndarray,
    columns: np.ndarray,
    params: TreeParams,
    n_bins: int,
) -> tuple[list[tuple], np.ndarray]:
    """Grow one tree per series, level by level. Returns the levels' nodes and every row's leaf value.

    ``bins`` has a line per feature, and ``params`` one array entry per series. ``series`` names the owner of each
    node of the current level. ``at`` is the node of each row left of the bag, or one past the last if it is in a leaf.
    """
    series = np.arange(owner[-1] + 1)
    totals = np.zeros(owner[-1] + 1, complex)
    drawn = _take_unchecked(bins[columns], bag, axis=1)
    at = _take_unchecked(owner, bag)
    levels = []
    np.add.at(totals, at, slopes)
    while len(series):
        depth = len(levels)
        min_weight = params.min_child_weight[series]
        feature = np.full(len(series), LEAF)
        cut = np.zeros(len(series), np.uint8)
        gain = np.zeros(len(series))
        value = leaf_values(totals, params.learning_rate[series])
        levels.append((series, np.full(len(series), depth), feature, cut, gain, value))
        candidates = np.flatnonzero(
            (totals.imag >= 2 * min_weight) & (depth < params.max_depth[series])
        )
        if not len(candidates):
            break
        slot = np.full(
            len(series) + 1, len(candidates), np.min_scalar_type(len(candidates))
        )
        slot[candidates] = np.arange(len(candidates))
        node = _take_unchecked(slot, at)
        rows = node.argsort(kind="stable")
        bounds = _take_unchecked(node, rows).searchsorted(
            np.arange(len(candidates) + 1, dtype=node.dtype)
        )
        if depth or bounds[-1] < len(rows):
            drawn = _take_unchecked(drawn, rows[: bounds[-1]], axis=1)
            slopes = _take_unchecked(slopes, rows[: bounds[-1]])
        level = _TreeLevel(
            drawn.T, slopes, bounds, totals[candidates], min_weight[candidates]
        )
        chosen, column, edge, improvement, left = _search_splits(level, n_bins)
        parents = candidates[chosen]
        at = _children(level, chosen, column, edge)
        feature[parents], cut[parents], gain[parents] = (
            columns[column],
            edge,
            improvement,
        )
        totals = np.column_stack([left, totals[parents] - left]).ravel()
        series = series[parents].repeat(2)
    return levels, _predict_leaf_values(bins, owner, levels)


def _children(
    level: _TreeLevel, chosen: np.ndarray, column: np.ndarray, edge: np.ndarray
) -> np.ndarray:
    """The child that each row of a level goes to, or one past the last if its node was not ``chosen`` to split."""
    sizes = np.diff(level.bounds)
    rows = np.arange(len(level.slopes))
    target = np.full(len(sizes), 2 * len(chosen))
    tested = np.zeros(len(sizes), int)
    last_left = np.full(len(sizes), MAX_BINS - 1, np.uint8)
    target[chosen], tested[chosen], last_left[chosen] = (
        2 * np.arange(len(chosen)),
        column * len(rows),
        edge,
    )
    return target.repeat(sizes) + (
        _take_unchecked(level.bins.T, tested.repeat(sizes) + rows)
        > last_left.repeat(sizes)
    )


def _predict_leaf_values(
    bins: np.ndarray, owner: np.ndarray, levels: list[tuple]
) -> np.ndarray:
    """For every row, the value of the leaf that it reaches in the finished tree of its series."""
    _, _, feature, cut, _, value = map(np.concatenate, zip(*levels))
    splits = feature != LEAF
    reached = np.empty(len(owner))
    # Rows in a leaf stay there: it leads to itself, and no bin lies beyond its cut.
    target = np.where(
        splits, owner[-1] + 1 + 2 * (splits.cumsum() - 1), np.arange(len(splits))
    )
    tested = np.where(splits, feature * len(owner), 0)
    last_left = np.where(splits, cut, MAX_BINS - 1)
    for start in range(0, len(owner), ROW_BATCH_SIZE):
        at = owner[start : start + ROW_BATCH_SIZE]
        rows = np.arange(start, start + len(at))
        for _ in levels[1:]:
            at = _take_unchecked(target, at) + (
                _take_unchecked(bins, _take_unchecked(tested, at) + rows)
                > _take_unchecked(last_left, at)
            )
        reached[start : start + ROW_BATCH_SIZE] = _take_unchecked(value, at)
    return reached


def _take_unchecked(
    values: np.ndarray, places: np.ndarray, axis: int | None = None
) -> np.ndarray:
    """The values at places that are known to exist. Checking them would double the time."""
    return values.take(places, axis, mode="wrap")


class _TreeLevel(NamedTuple):
    """Nodes that may split. Node ``i`` has the rows of ``bins`` and ``slopes`` between ``bounds[i]`` and the next."""

    bins: np.ndarray
    slopes: np.ndarray
    bounds: np.ndarray
    totals: np.ndarray
    min_weight: np.ndarray


def _search_splits(level: _TreeLevel, n_bins: int) -> tuple[np.ndarray, ...]:
    """Exactly the ``best_splits`` of a level, and the slopes that each sends left. Only ``_contenders`` are scored."""
    with np.errstate(all="ignore"):
        pair, edge = np.divmod(_find_candidate_splits(level), MAX_BINS)
    pairs = np.bincount(pair).nonzero()[0]
    edge = np.minimum(edge, n_bins - 1)
    width = level.bins.shape[1]
    left = _cumulative_histograms(level, *np.divmod(pairs, width), n_bins)[
        pairs.searchsorted(pair), edge
    ]
    node = pair // width
    scores = _split_scores(left[:, None], level.totals[node], level.min_weight[node])[
        :, 0
    ]
    top = _max_per_node(scores, node, len(level.totals))
    gain = top - _leaf_score(level.totals)
    tied = np.flatnonzero(scores == top[node])
    chosen = np.flatnonzero(gain > MIN_GAIN)
    best = tied[node[tied].searchsorted(chosen)]
    return chosen, pair[best] % width, edge[best], gain[chosen], left[best]


def _max_per_node(values: np.ndarray, node: np.ndarray, nodes: int) -> np.ndarray:
    top = np.zeros(nodes, values.dtype)
    np.maximum.at(top, node, values)
    return top


def _cumulative_histograms(
    level: _TreeLevel, node: np.ndarray, column: np.ndarray, n_bins: int
) -> np.ndarray:
    """For each pair of ``node`` and ``column``, the summed slopes of the node's rows up to each bin."""
    sizes = np.diff(level.bounds)[node]
    rows = np.arange(sizes.sum()) + (level.bounds[node + 1] - sizes.cumsum()).repeat(
        sizes
    )
    sums = np.zeros((len(node), n_bins), complex)
    own_bins = _take_unchecked(
        level.bins.T, (column * len(level.bins)).repeat(sizes) + rows
    )
    np.add.at(
        sums.reshape(-1),
        np.arange(0, sums.size, n_bins).repeat(sizes) + own_bins,
        _take_unchecked(level.slopes, rows),
    )
    return sums.cumsum(axis=1, out=sums)


def _find_candidate_splits(level: _TreeLevel) -> np.ndarray:
    """The splits that single precision cannot tell from their node's best, numbered by node, column and bin.

    Let each side's weight be its hessians plus the penalty, and ``mean`` the gradient per weight of both. A split
    then scores ``weight * (mean**2 + excess**2 / (1/4 - tilt**2))``. Here ``excess`` is the left gradient beyond
    that mean and ``tilt`` the left weight beyond one half, both as shares of the whole weight. Within a run of bins
    the excess can at most rise by all its positive rows, or fall by all others, so few runs need a closer look.
    """
    sizes = np.diff(level.bounds)
    weight = level.totals.imag + 2 * L2_PENALTY
    mean = level.totals.real / weight
    scale = (1 / weight).repeat(sizes)
    start = np.array([-mean * L2_PENALTY / weight, L2_PENALTY / weight - 0.5])
    shares = np.empty(len(scale), np.complex64)
    shares.real = excess = (
        level.slopes.real - mean.repeat(sizes) * level.slopes.imag
    ) * scale
    shares.imag = level.slopes.imag * scale
    rounding = (sizes + 3 * BINS_PER_BLOCK) * float(np.finfo(np.float32).eps)
    slack = rounding * (
        np.add.reduceat(np.append(np.abs(excess), 0), level.bounds[:-1])
        + np.abs(start[0])
    )
    most_tilt = 0.5 - (level.min_weight.astype(float) + L2_PENALTY) / weight
    least_balance = 0.25 - most_tilt**2 - 2 * rounding
    no_gain = mean**2 * L2_PENALTY / (weight - L2_PENALTY)
    least, surely, maybe = np.array(
        [least_balance, most_tilt - rounding, most_tilt + rounding], np.float32
    )

    def to_reach(best: np.ndarray) -> np.ndarray:
        """Each node's best ratio less its worst rounding. It is NaN, which rules out nothing, if that has no bound."""
        root = np.sqrt(np.maximum(best, no_gain)) * (1 - 2 * rounding / least_balance)
        return np.square(
            np.maximum(root - 2 * slack / np.sqrt(least_balance), 0), dtype=np.float32
        )

    falling, rising = _sums_by_block(level.bins.T, shares, sizes)
    ends = np.empty((NUM_BIN_BLOCKS + 1, *rising.shape[1:]), np.complex64)
    ends[0] = start[0] + 1j * start[1]
    np.add(falling, rising, out=ends[1:])
    excess, tilt = _accumulate(ends)
    balance = np.maximum(0.25 - tilt**2, least)
    ceilings = (rising.real + np.maximum(excess[:-1], -excess[1:])) ** 2 / np.minimum(
        balance[:-1], balance[1:]
    )
    beaten = ceilings < to_reach(
        (excess**2 / balance * (np.abs(tilt) <= surely)).max(axis=0).max(axis=0)
    )
    opened = np.flatnonzero(~(beaten | (tilt[1:] < -maybe) | (tilt[:-1] > maybe)))

    by_bin = _sums_by_bin(level.bins.T, shares, sizes, opened)
    node = opened % len(sizes)
    by_bin[0] = _take_unchecked(ends, opened)
    excess, tilt = (sums[1:] for sums in _accumulate(by_bin))
    ratios = excess**2 / np.maximum(0.25 - tilt**2, least[node])
    tilt = np.abs(tilt)
    beaten = (
        ratios
        < to_reach(
            _max_per_node(
                (ratios * (tilt <= surely[node])).max(axis=0), node, len(sizes)
            )
        )[node]
    )
    offset, kept = np.divmod(
        np.flatnonzero(~(beaten | (tilt > maybe[node]))), len(opened)
    )
    run, column = np.divmod(opened[kept] // len(sizes), level.bins.shape[1])
    return np.sort(
        (node[kept] * level.bins.shape[1] + column) * MAX_BINS
        + run * BINS_PER_BLOCK
        + offset
    )


def _sums_by_block(
    bins: np.ndarray, shares: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """For the rows without and those with a positive excess, their ``shares`` by run, column and node."""
    sums = np.zeros((len(bins), 2 * NUM_BIN_BLOCKS * len(sizes)), np.complex64)
    nodes = np.min_scalar_type(sums.shape[1]).type(len(sizes))
    starts = np.arange(nodes, dtype=nodes.dtype).repeat(sizes) + (shares.real > 0) * (
        NUM_BIN_BLOCKS * nodes
    )
    for own_sums, own_bins in zip(sums, bins):
        np.add.at(
            own_sums,
            (own_bins // BINS_PER_BLOCK).astype(nodes.dtype) * nodes + starts,
            shares,
        )
    return sums.reshape(len(bins), 2, NUM_BIN_BLOCKS, -1).transpose(1, 2, 0, 3)


def _sums_by_bin(
    bins: np.ndarray, shares: np.ndarray, sizes: np.ndarray, opened: np.ndarray
) -> np.ndarray:
    """After an empty line, the ``shares`` by bin within each ``opened`` run, numbered by run, column and node."""
    pairs = len(bins) * len(sizes)
    run, pair = np.divmod(opened, pairs)
    # Each pair of column and node has a bit per run, which tells whether the run is wanted.
    wanted = np.bincount(pair, 1 << run, pairs).astype(
        np.min_scalar_type(2**NUM_BIN_BLOCKS - 1)
    )
    wanted = wanted.reshape(len(bins), -1).repeat(sizes, axis=1)
    wanted >>= bins // BINS_PER_BLOCK
    inside = np.flatnonzero((wanted.astype(np.uint8) & 1).view(bool))
    own_bins = _take_unchecked(bins, inside)
    per_column = np.diff(inside.searchsorted(np.arange(len(bins) + 1) * len(shares)))
    rows = inside - (np.arange(len(bins)) * len(shares)).repeat(per_column)
    own_runs = _take_unchecked(
        np.arange(len(sizes), dtype=np.int32).repeat(sizes), rows
    ) + own_bins // BINS_PER_BLOCK * np.int32(pairs)
    own_runs += np.arange(0, pairs, len(sizes), np.int32).repeat(per_column)
    sums = np.zeros((BINS_PER_BLOCK + 1, len(opened)), np.complex64)
    slots = np.empty(NUM_BIN_BLOCKS * pairs, np.int32)
    slots[opened] = np.arange(len(opened), dtype=np.int32)
    places = _take_unchecked(slots, own_runs) + (
        own_bins & (BINS_PER_BLOCK - 1)
    ) * np.int32(len(opened))
    np.add.at(sums[1:].reshape(-1), places, _take_unchecked(shares, rows))
    return sums


def _accumulate(shares: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Add to each line of ``shares`` all those before it. Returns the excess and the tilt of these sums."""
    for earlier, later in pairwise(shares):
        later += earlier
    return shares.real.copy(), shares.imag.copy()
