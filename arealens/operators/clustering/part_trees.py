"""Tree-based bounds on the mean distance from a point to all points with a given label.

For a node with centroid c, the mean distance from x to its points is at most
sqrt(|x - c|^2 + high), where ``high`` is the node's variance. It is at least sqrt(|x - c|^2 + low),
where ``low`` is a lower bound on the squared mean distance of its points from any line through c.
The bounds are tight for small or distant nodes, so only nearby, high-variance nodes need to be
expanded. Other labels that cannot be a point's nearest need no expansion at all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# Neighbouring rows share a frontier. Expanding fewer than MIN_EXPANDED_NODES would save no time.
BLOCK_ROWS = 256
MIN_EXPANDED_NODES = 48
# Selecting a frontier visits the whole tree, so large groups use larger blocks, up to the maximum.
BLOCKS_PER_GROUP = 32
MAX_BLOCK_ROWS = 4_096

_TARGET_RATIO = 0.9
# Number of distances computed per tile, sized to fit in the CPU cache.
_TILE_SIZE = 32_768
_NODE_FIELDS = "parent", "label", "weight", "low", "high"


def build_tree(
    points: np.ndarray,
    weights: np.ndarray,
    variances: np.ndarray,
    labels: np.ndarray,
    max_leaves: int,
) -> np.ndarray:
    """Build a partition tree from weighted grid cells.

    Nodes that loosen the bounds most are split on their highest-variance feature, up to
    ``max_leaves``. Each result row is a node: its ``_NODE_FIELDS`` followed by its centroid. The
    roots come first, one per label. Siblings are stored in adjacent rows after their parent.
    """
    sizes = np.bincount(labels, weights)
    sq_distances = ((points - np.median(points, axis=0)) ** 2).sum(axis=1)
    cells = np.column_stack(
        [labels, variances, sq_distances + np.median(sq_distances), points]
    )
    node_ids = labels.astype(np.int64)
    is_right = np.zeros(len(points), bool)
    parents = np.arange(len(sizes))
    rows = []
    split_scores = np.empty(0)
    while len(parents):
        active = np.flatnonzero(node_ids >= len(split_scores))
        active = active[np.argsort(node_ids[active], kind="stable")]
        stats, raw_scores, is_right[active] = _compute_node_stats(
            cells[active], weights[active], node_ids[active]
        )
        rows.append(np.column_stack([parents, stats]))
        split_scores = np.append(
            split_scores, raw_scores / sizes[stats[:, 0].astype(int)]
        )

        remaining_splits = max(max_leaves - (len(split_scores) + len(sizes)) // 2, 0)
        to_split = np.argsort(-split_scores, kind="stable")[:remaining_splits]
        to_split = to_split[split_scores[to_split] > split_scores.max() / 4]
        split_scores[to_split], left_child = 0, np.zeros(len(split_scores), np.int64)
        left_child[to_split] = len(split_scores) + 2 * np.arange(len(to_split))
        node_ids = np.where(
            left_child[node_ids], left_child[node_ids] + is_right, node_ids
        )
        parents = np.repeat(to_split, 2)
    return np.vstack(rows)


class PartitionTree:
    """Computes silhouette bounds using a tree from :func:`build_tree`."""

    def __init__(self, nodes: np.ndarray, n_features: int):
        nodes = nodes.reshape(-1, len(_NODE_FIELDS) + n_features)
        self.parent, self.label = nodes[:, :2].T.astype(np.int64, order="C")
        self.weight, self.low, self.high = nodes[:, 2 : len(_NODE_FIELDS)].T.copy()
        self.centre = np.asfortranarray(nodes[:, len(_NODE_FIELDS) :])
        self.roots = np.arange(self.label.max() + 1)
        self.sizes = self.weight[self.roots]

    def score(
        self, points: np.ndarray, weights: np.ndarray, own_label: int, max_gap: float
    ) -> tuple[np.ndarray, int]:
        """Return the lower bound, estimate and upper bound of the sum of silhouette scores.

        All ``points`` have the label ``own_label``, and ``weights`` gives the row count of each.
        Nodes are expanded until the bounds on the mean are at most ``max_gap`` apart or the tree is
        fully expanded. Also returns the number of distances computed.
        """
        sums = np.zeros(3)
        unused_budget = 0.0
        n_distances = 0
        gap_scale = 1.0
        if len(self.sizes) == 1 or self.sizes[own_label] <= 1:
            return sums, n_distances
        max_rows = np.clip(
            self.sizes.sum() // BLOCKS_PER_GROUP, BLOCK_ROWS, MAX_BLOCK_ROWS
        )
        for rows in _blocks(points, np.arange(len(points)), max_rows):
            block, n = points[rows], weights[rows].sum()
            sample = block[:: -(-len(block) // BLOCK_ROWS)]
            order, gaps = self._opening_order(sample, own_label)
            n_distances += len(self.label) + len(sample) * len(self.roots)
            allowed_gap = max_gap + max(unused_budget, 0) / n
            min_nodes = MIN_EXPANDED_NODES
            while True:
                n_expanded = min(
                    max(
                        np.count_nonzero(
                            gaps * gap_scale > _TARGET_RATIO * allowed_gap
                        ),
                        min_nodes,
                    ),
                    len(order),
                )
                nodes = self._frontier(order[:n_expanded])
                scores = self._scores(block, own_label, nodes) @ weights[rows]
                actual_gap = (scores[2] - scores[0]) / n
                n_distances = n_distances + len(block) * len(nodes)
                gap_scale = (actual_gap + 1e-9) / (abs(gaps[n_expanded]) + 1e-9)
                min_nodes = 3 * n_expanded // 2
                if actual_gap <= allowed_gap or n_expanded == len(order):
                    break
            sums = sums + scores
            unused_budget = unused_budget + (max_gap - actual_gap) * n
        return sums, n_distances

    def _opening_order(
        self, block: np.ndarray, own_label: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the nodes to expand, loosest first, and the estimated gap after each prefix."""
        low, _, high = self._distances(block, self.roots)
        nearest = np.delete(high, own_label, axis=1).min(axis=1)
        relevance = (low <= nearest[:, None]).mean(axis=0) * (self.roots != own_label)
        relevance = relevance / max(relevance.sum(), 1) + (self.roots == own_label)
        relevance *= np.mean(1 / (np.maximum(high[:, own_label], nearest) + 1e-150))

        sq_distances = ((self.centre - block.mean(axis=0)) ** 2).sum(
            axis=1
        ) + block.var(axis=0).sum()
        gaps = np.sqrt(sq_distances + self.high) - np.sqrt(sq_distances + self.low)
        gaps *= self.weight * (relevance / self.sizes)[self.label]
        # No node ranks above its ancestors, so every prefix of the order is a valid expansion.
        priority, ancestor = gaps, self.parent
        while (ancestor != ancestor[ancestor]).any():
            priority = np.minimum(priority, priority[ancestor])
            ancestor = ancestor[ancestor]
        children = slice(len(self.roots), None)
        internal_nodes = self.parent[children][::2]
        ranked = np.argsort(
            -np.minimum(priority, priority[ancestor])[internal_nodes], kind="stable"
        )
        gains = gaps[internal_nodes] - gaps[children].reshape(-1, 2).sum(axis=1)
        return internal_nodes[ranked], gaps[self.roots].sum() - np.append(
            0, gains[ranked].cumsum()
        )

    def _frontier(self, expanded: np.ndarray) -> np.ndarray:
        """Return unexpanded nodes with an expanded parent or none. They cover each point once."""
        is_expanded = np.zeros(len(self.parent), bool)
        is_expanded[expanded] = True
        is_reachable = is_expanded[self.parent]
        is_reachable[self.roots] = True
        return np.flatnonzero(is_reachable & ~is_expanded)

    def _scores(
        self, block: np.ndarray, own_label: int, nodes: np.ndarray
    ) -> np.ndarray:
        distances = self._distances(block, nodes)
        between = np.delete(distances, own_label, axis=2).min(axis=2)
        # The score increases with inter-cluster distance and decreases with intra-cluster distance,
        # so pair the lower bound of one with the upper bound of the other.
        within = (
            distances[::-1, :, own_label]
            * self.sizes[own_label]
            / (self.sizes[own_label] - 1)
        )
        denominator = np.maximum(within, between)
        is_nonzero = denominator > 1e-12 * np.abs(block).max(axis=1)
        return is_nonzero * (between - within) / np.where(is_nonzero, denominator, 1)

    def _distances(self, block: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Return each point's mean distance to each label: lower bound, estimate, upper bound."""
        origin = block[len(block) // 2]
        points = block - origin
        centres = self.centre[nodes] - origin
        low = self.low[nodes]
        high = self.high[nodes]
        labels = self.label[nodes]
        left = np.column_stack([points, (points**2).sum(axis=1), np.ones(len(points))])
        right = np.vstack(
            [-2 * centres.T, np.ones(len(nodes)), (centres**2).sum(axis=1) + low]
        )

        weights = np.zeros((len(nodes), len(self.sizes)))
        weights[np.arange(len(nodes)), labels] = self.weight[nodes] / self.sizes[labels]
        # Only variance perpendicular to the point-to-centroid line increases the mean distance.
        parallel_ratio = np.minimum(high / block.shape[1] / (high - low + 1e-300), 1)[
            :, None
        ]
        lower_weights, upper_weights = (
            np.hstack([weights, weights * ratio])
            for ratio in (parallel_ratio, 1 - parallel_ratio)
        )
        lower, upper = np.empty((2, len(block), 2 * len(self.sizes)))
        step = max(_TILE_SIZE // len(nodes), 16)
        gap = high - low
        for start in range(0, len(block), step):
            rows = slice(start, start + step)
            sq_distances = left[rows] @ right
            lower[rows] = (
                np.sqrt(np.abs(sq_distances, out=sq_distances)) @ lower_weights
            )
            sq_distances += gap
            upper[rows] = np.sqrt(sq_distances, out=sq_distances) @ upper_weights
        (lower, lower_term), (upper, upper_term) = np.hsplit(lower, 2), np.hsplit(
            upper, 2
        )
        return np.array([lower, lower_term + upper_term, upper])


def _compute_node_stats(
    cells: np.ndarray, weights: np.ndarray, node_ids: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each node's statistics and split score, and each cell's side of the split.

    The cells must be sorted by node.
    """
    _, starts, node_ids = np.unique(node_ids, return_index=True, return_inverse=True)
    totals = np.add.reduceat(weights, starts)

    def weighted_mean(values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values * (weights / totals[node_ids])[:, None], starts)

    means = weighted_mean(cells)
    n_features = cells.shape[1] - 3
    offsets = cells[:, 3:] - means[node_ids, 3:]
    variances = weighted_mean(offsets**2)
    high = variances.sum(axis=1) + means[:, 1]

    # An offset z is at least |z| - (u'z)^2 / |z| from the line along u. Averaged over a node, this
    # is trace(M) - u'Mu for the matrix M below, whose largest eigenvalue is bounded using
    # Wolkowicz and Styan (1980).
    scaled = offsets / ((offsets**2).sum(axis=1, keepdims=True) ** 0.25 + 1e-150)
    matrix = weighted_mean(
        (scaled[:, :, None] * scaled[:, None, :]).reshape(len(cells), -1)
    )
    trace = matrix[:, :: n_features + 1].sum(axis=1)
    anisotropy = np.maximum((matrix**2).sum(axis=1) - trace**2 / n_features, 0)
    perp_distance = trace * (1 - 1 / n_features) - np.sqrt(
        anisotropy * (1 - 1 / n_features)
    )

    is_right = offsets[np.arange(len(cells)), variances.argmax(axis=1)[node_ids]] > 0
    can_split = np.logical_or.reduceat(is_right, starts) & ~np.logical_and.reduceat(
        is_right, starts
    )
    split_scores = can_split * totals * high / np.sqrt(means[:, 2] + 1e-300)
    stats = [cells[starts, 0], totals, perp_distance.clip(0) ** 2, high, means[:, 3:]]
    return np.column_stack(stats), split_scores, is_right


def _blocks(
    points: np.ndarray, rows: np.ndarray, max_rows: int
) -> Iterator[np.ndarray]:
    """Bisect ``rows`` on their highest-variance feature until no block exceeds ``max_rows``."""
    if len(rows) <= max_rows:
        yield rows
        return
    order = np.argpartition(
        points[rows, points[rows].var(axis=0).argmax()], len(rows) // 2
    )
    for half in np.array_split(rows[order], 2):
        yield from _blocks(points, half, max_rows)
